"""Exact, linearly interpolated quantiles that do not hold a group in memory.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a hot group (a campaign with a third of all rows)
would have to fit in one task.  This operator gets the exact answer in two
passes instead:

1. per group, the row count and ``percentile_approx`` bounds a little below
   and above each wanted rank.  The sketch's rank error is at most
   ``n / accuracy``, so the exact order statistics are bracketed;
2. rows are joined to their group's brackets (a small table: groups times
   quantiles); rows below a bracket are only counted, rows inside it are
   counted per distinct value.  Only that narrow slice, about
   ``6 n / accuracy`` distinct values per quantile, is ranked.  Slices too
   large for one task are ranked in ranges of values side by side.

Quantile ``p`` of ``n`` sorted values is interpolated at 0-based position
``p * (n - 1)``, as NumPy's default does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricweave.operators.joins import bounded_broadcast, keys_join, small_side
from metricweave.sources.sinks import write_table

DEFAULT_ACCURACY = 10_000
_MARGIN = 3.0
_SMALL_GROUP_RANKS = 10.0
_ALL = "__all"
# About the most distinct values that one task ranks.
RANKED_AT_ONCE = 1_000_000


def ranked_slots(slices: DataFrame, keys: Sequence[str], ranges: int) -> DataFrame:
    """``slices`` (keys, __slot, __c) with ``__start``: how many values of the
    same keys come before the slot; a NULL slot comes first.

    With more than one of ``ranges``, rows are cut into so many ranges of keys
    and slots of about equal size.  Each is ranked by itself, after the total
    of the ranges before it."""
    keys = list(keys)
    order = F.asc_nulls_first("__slot")
    if ranges <= 1:
        running = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return slices.withColumn("__start", F.sum("__c").over(running) - F.col("__c"))
    # Written, so that every use sees the same ranges, even after a lost executor.
    cut = write_table(slices.repartitionByRange(ranges, *keys, order).withColumn("__range", F.spark_partition_id()),
                      "quantile_ranges")
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = write_table(cut.groupBy(*keys, "__range").agg(F.sum("__c").alias("__total")).select(
        *keys, "__range", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before")), "quantile_range_starts")
    inside = ranked_slots(cut, [*keys, "__range"], 1)
    return keys_join(inside, small_side(before), [*keys, "__range"]).select(
        *slices.columns, (F.col("__start") + F.col("__before")).alias("__start"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    accuracy: int = DEFAULT_ACCURACY, prefix: str = "q") -> DataFrame:
    """One row per group of ``by`` with ``n`` (non-null values) and one column
    per probability, named ``f"{prefix}{i}"`` in the order of ``probs``.

    Groups with no non-null value are absent.  A NULL key is a group of its
    own.  Without ``by`` the result is one row (none if no value exists).
    """
    keys = list(by) or [_ALL]
    probs = [float(p) for p in probs]
    eps = _MARGIN / accuracy
    base = df if by else df.withColumn(_ALL, F.lit(0))
    vals = base.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())

    # One row per group, used three times below: computed once.
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", [max(0.0, p - eps) for p in probs], accuracy).alias("__lo"),
        F.percentile_approx("__v", [min(1.0, p + eps) for p in probs], accuracy).alias("__hi"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    zipped = F.arrays_zip(
        F.array(*[F.lit(i) for i in range(len(probs))]).alias("i"),
        F.array(*[F.lit(p) for p in probs]).alias("p"),
        F.col("__lo").alias("lo"), F.col("__hi").alias("hi"))
    pos = F.col("b.p") * (F.col("__n") - 1)
    # Small groups are ranked whole: the sketch's rank error is then below
    # the margin's resolution, and ranking a few thousand values is cheap.
    small = F.col("__n") * eps < _SMALL_GROUP_RANKS
    bounds = stats.select(*keys, "__n", F.explode(zipped).alias("b")).select(
        *[F.col(k).alias(f"__k{j}") for j, k in enumerate(keys)], "__n",
        F.col("b.i").alias("i"),
        F.when(small, F.lit(float("-inf"))).otherwise(F.col("b.lo")).alias("lo"),
        F.when(small, F.lit(float("inf"))).otherwise(F.col("b.hi")).alias("hi"),
        F.floor(pos).cast("long").alias("r_lo"), F.ceil(pos).cast("long").alias("r_hi"),
        (pos - F.floor(pos)).alias("frac"))

    cond = [vals[k].eqNullSafe(bounds[f"__k{j}"]) for j, k in enumerate(keys)]
    brackets = bounded_broadcast(bounds.select(*[f"__k{j}" for j in range(len(keys))], "i", "lo", "hi"))
    joined = vals.join(brackets, cond, "inner")
    # Below the bracket: one shared slot (NULL); inside: the value itself.
    slot = F.when(F.col("__v") < F.col("lo"), F.lit(None).cast("double")).otherwise(F.col("__v"))
    kcols = [f"__k{j}" for j in range(len(keys))]
    slices = (joined.where(F.col("__v") <= F.col("hi"))
              .groupBy(*kcols, "i", slot.alias("__slot"))
              .agg(F.count(F.lit(1)).alias("__c")))
    # A slice has at most 8 n / accuracy values, with the sketch's own error.
    size = stats.agg(F.max("__n").alias("largest"), F.sum("__n").alias("all")).first()
    share = 2 * (_MARGIN + 1) / accuracy
    split = (size["largest"] or 0) * share > RANKED_AT_ONCE
    ranges = math.ceil(size["all"] * share * len(probs) / RANKED_AT_ONCE) if split else 1
    ranked = ranked_slots(slices, [*kcols, "i"], ranges).where(F.col("__slot").isNotNull())
    meta = bounds.select(*kcols, "i", "__n", "r_lo", "r_hi", "frac")
    picked = ranked.join(meta, [ranked[c].eqNullSafe(meta[c]) for c in kcols + ["i"]], "inner") \
        .select(*[ranked[c].alias(c) for c in kcols + ["i"]], "__slot", "__c", "__start",
                "r_lo", "r_hi", "frac")

    def covers(rank: str):
        return (F.col("__start") <= F.col(rank)) & (F.col(rank) < F.col("__start") + F.col("__c"))

    per_q = picked.groupBy(*kcols, "i").agg(
        F.first("frac").alias("frac"),
        F.max(F.when(covers("r_lo"), F.col("__slot"))).alias("x_lo"),
        F.max(F.when(covers("r_hi"), F.col("__slot"))).alias("x_hi"),
    ).select(*kcols, "i", (F.col("x_lo") + F.col("frac") * (F.col("x_hi") - F.col("x_lo"))).alias("q"))
    wide = per_q.groupBy(*kcols).agg(*[
        F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"{prefix}{i}") for i in range(len(probs))])
    counts = stats.select(*[F.col(k).alias(f"__k{j}") for j, k in enumerate(keys)],
                          F.col("__n").alias("n"))
    out = counts.join(wide, [counts[c].eqNullSafe(wide[c]) for c in kcols], "left").select(
        *[counts[f"__k{j}"].alias(k) for j, k in enumerate(keys)], "n",
        *[f"{prefix}{i}" for i in range(len(probs))])
    return out.drop(_ALL) if not by else out
