"""Column expressions shared by the analyses."""

from metricweave.functions.dates import elapsed_days, month_start, strict_date
from metricweave.functions.money import (
    cents, percent_change, ratio_2dp, round_div_2dp, zero_fill,
)
from metricweave.functions.text import (
    mentions, missing_to_null, normalize_token, regex_capture, utm_campaign_clean,
    utm_campaign_raw,
)
from metricweave.functions.stats import (
    chi2_upper_tail, log_gamma, normal_quantile, student_t_two_sided,
)

__all__ = [
    "month_start", "strict_date", "elapsed_days",
    "cents", "ratio_2dp", "round_div_2dp", "percent_change", "zero_fill",
    "regex_capture", "utm_campaign_raw", "utm_campaign_clean", "normalize_token",
    "mentions", "missing_to_null",
    "student_t_two_sided", "chi2_upper_tail", "log_gamma", "normal_quantile",
]
