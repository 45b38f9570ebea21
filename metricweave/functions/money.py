"""Exact ratio arithmetic for money and ad KPIs.

Reports round half away from zero to two places, computed exactly: the
ratio ``n / d`` of two integers is turned into whole cents with integer
division, so no binary floating point or intermediate decimal rounding
can move a value that sits on a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"
MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """A decimal money amount as a whole number of cents."""
    return (_col(amount) * 100).cast(WHOLE)


def round_div_2dp(num: Column, den: Column) -> Column:
    """``num / den`` for integral ``num`` and ``den``, rounded half away from
    zero to 2 places, as ``decimal(38,2)``; NULL when ``den`` is 0 or NULL."""
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    whole_cents = F.call_function("div", F.abs(n) * 200 + F.abs(d), F.abs(d) * 2)
    sign = F.signum(n) * F.signum(d)
    value = (whole_cents * sign.cast("int")).cast(MONEY) / 100
    return F.when(d != 0, value.cast(MONEY))


def ratio_2dp(num: Column, den: Column, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to 2 places, NULL
    unless ``den`` is positive.  ``num`` and ``den`` are whole numbers."""
    return F.when(den > 0, round_div_2dp(num.cast(WHOLE) * scale, den))


def money_ratio_2dp(num: Column, den: Column, scale: int = 1) -> Column:
    """``scale * num / den`` for decimal money amounts, exact, NULL unless
    ``den`` is positive."""
    return F.when(den > 0, round_div_2dp(cents(num) * scale, cents(den)))


def percent_change(current: Column, previous: Column) -> Column:
    """``100 * (current - previous) / previous`` on 2-place decimals, rounded
    to 2 places; NULL when either is NULL or ``previous`` is 0.  The
    denominator keeps its sign."""
    num = (cents(current) - cents(previous)) * 100
    return F.when(current.isNotNull() & previous.isNotNull() & (previous != 0),
                  round_div_2dp(num, cents(previous)))


def zero_fill(col: Column | str) -> Column:
    c = _col(col)
    return F.coalesce(c, F.lit(0).cast("bigint"))
