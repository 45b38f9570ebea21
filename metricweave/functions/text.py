"""Text expressions: regex capture, UTM campaign keys, survey answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The campaign key in a URL query string: the non-empty text after
# "utm_campaign=" up to "&", "#" or "$".  Case-sensitive and not decoded.
UTM_CAMPAIGN_PATTERN = r"utm_campaign=([^&#$]+)"

# The survey's marker for a question left unanswered.
MISSING_ANSWER = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_capture(col: Column | str, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the first match, NULL when nothing matches."""
    return F.nullif(F.regexp_extract(_col(col), pattern, group), F.lit(""))


def normalize_token(col: Column | str, sentinel: str = "nan") -> Column:
    """Lower-case text with ``sentinel`` turned into NULL."""
    return F.nullif(F.lower(_col(col)), F.lit(sentinel))


def utm_campaign_raw(col: Column | str) -> Column:
    """The campaign key exactly as it appears in the query string."""
    return regex_capture(col, UTM_CAMPAIGN_PATTERN)


def utm_campaign_clean(col: Column | str) -> Column:
    """The campaign key lower-cased, with the exported 'nan' as NULL."""
    return normalize_token(utm_campaign_raw(col))


def mentions(col: Column | str, pattern: str) -> Column:
    """Case-insensitive regex search; NULL stays NULL."""
    return _col(col).rlike("(?i)" + pattern)


def missing_to_null(col: Column | str, marker: str = MISSING_ANSWER) -> Column:
    """NULL when the answer is the missing-answer marker, else unchanged."""
    c = _col(col)
    return F.when(c == F.lit(marker), F.lit(None).cast("string")).otherwise(c)
