"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def month_start(col: Column | str) -> Column:
    """First day of the month, as a date (``trunc`` keeps the date type)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def strict_date(col: Column | str) -> Column:
    """A date only when the text is a real calendar date written yyyy-MM-dd.

    Anything else (other layouts, impossible days such as 2021-02-30, blank
    text) becomes NULL instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (not midnights crossed)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("DAY", s, e)
