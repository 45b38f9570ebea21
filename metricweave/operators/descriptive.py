"""Descriptive statistics as grouped DataFrame operators.

Everything here is one or two grouped aggregates over the input followed
by work on the (small) aggregated rows; nothing collects a group into one
task.  Chart helpers (histogram, box plot, kernel density) return the
numbers behind the chart, one row per bar, box or grid point.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricweave.operators.joins import bounded_broadcast, keys_join
from metricweave.operators.quantiles import exact_quantiles

_ALL = "__all"


def all_modes(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Every most frequent non-null value, one row per mode, with its count.

    Values are counted with a grouped aggregate; the per-group maximum is a
    second small aggregate joined back."""
    by = list(by)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*by, value)
              .agg(F.count(F.lit(1)).alias("mode_count")))
    if not by:
        top = counts.select(F.max("mode_count")).scalar()
        return counts.where(F.col("mode_count") == top)
    best = counts.groupBy(*by).agg(F.max("mode_count").alias("__best"))
    joined = keys_join(counts, best, by)
    return joined.where(F.col("mode_count") == F.col("__best")).drop("__best")


def group_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Count, sample standard deviation (NULL for one value), median, minimum
    and maximum of ``value`` per group."""
    by = list(by)
    simple = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        F.stddev_samp(F.col(value).cast("double")).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"))
    med = exact_quantiles(df, value, [0.5], by).select(*by, F.col("q0").alias("median"))
    return keys_join(simple, med, by, "left")


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram from each group's minimum to maximum.

    Bin ``i`` (1-based) covers ``[lower, upper)``; the last bin also holds the
    maximum.  A constant group spans ``value - 0.5`` to ``value + 0.5``.
    Empty bins are kept; groups without values give no rows.  Counts of a
    group sum to its number of non-null values."""
    keys = list(by) or [_ALL]
    base = df if by else df.withColumn(_ALL, F.lit(0))
    vals = base.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    span = vals.groupBy(*keys).agg(F.min("__v").alias("__mn"), F.max("__v").alias("__mx"))
    lo = F.when(F.col("__mn") == F.col("__mx"), F.col("__mn") - 0.5).otherwise(F.col("__mn"))
    hi = F.when(F.col("__mn") == F.col("__mx"), F.col("__mx") + 0.5).otherwise(F.col("__mx"))
    edges = bounded_broadcast(span.select(*keys, lo.alias("__lo"), hi.alias("__hi")))
    width = (F.col("__hi") - F.col("__lo")) / bins

    def edge(i: Column) -> Column:
        return F.col("__lo") + (i - 1) * width

    tagged = keys_join(vals, edges, keys)
    raw = F.floor((F.col("__v") - F.col("__lo")) / width).cast("int") + 1
    guess = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    # Floating-point division can land one bin off at an edge; compare with
    # the bin's own edges to settle it.
    fixed = (F.when((F.col("__b") > 1) & (F.col("__v") < edge(F.col("__b"))), F.col("__b") - 1)
             .when((F.col("__b") < bins) & (F.col("__v") >= edge(F.col("__b") + 1)), F.col("__b") + 1)
             .otherwise(F.col("__b")))
    counts = (tagged.withColumn("__b", guess).withColumn("__b", fixed)
              .groupBy(*keys, F.col("__b").alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = edges.select(*keys, "__lo", "__hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = keys_join(grid, counts, keys + ["bin"], "left")
    out = out.select(*keys, "bin", edge(F.col("bin")).alias("lower"),
                     F.when(F.col("bin") == bins, F.col("__hi")).otherwise(edge(F.col("bin") + 1))
                     .alias("upper"),
                     F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count"))
    return out if by else out.drop(_ALL)


def box_stats(df: DataFrame, value: str, by: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Box-plot numbers per group: n, quartiles, whiskers at the furthest
    values within ``whisker`` IQRs of the box, and the outlier count."""
    by = list(by)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by).select(
        *by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = bounded_broadcast(q.select("*", (F.col("q3") - F.col("q1")).alias("__iqr")))
    vals = df.select(*by, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    tagged = keys_join(vals, fences, by)
    lo_fence = F.col("q1") - whisker * F.col("__iqr")
    hi_fence = F.col("q3") + whisker * F.col("__iqr")
    whiskers = tagged.groupBy(*by).agg(
        F.min(F.when(F.col("__v") >= lo_fence, F.col("__v"))).alias("whisker_low"),
        F.max(F.when(F.col("__v") <= hi_fence, F.col("__v"))).alias("whisker_high"),
        F.count_if((F.col("__v") < lo_fence) | (F.col("__v") > hi_fence)).alias("outliers"))
    out = keys_join(q, whiskers, by)
    return out.select(*by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def kernel_density(df: DataFrame, value: str, by: Sequence[str], grid: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an evenly spaced grid
    from each group's minimum to maximum.

    Values are first counted per distinct value, then every distinct value
    adds its kernel to the ``grid`` points (a fixed fan-out per value, no
    join of data with data).  Groups with fewer than two values or zero
    bandwidth give grid rows with a NULL density."""
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    stats = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("__n"), F.stddev_samp("__v").alias("__sd"),
        F.min("__v").alias("__mn"), F.max("__v").alias("__mx"))
    stats = stats.select("*", (F.col("__sd") * F.pow(F.col("__n").cast("double"), -0.2)).alias("__h"))
    step = (F.col("__mx") - F.col("__mn")) / (grid - 1)
    points = stats.select(*by, "__n", "__h", "__mn", "__mx",
                          F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k"))
    points = points.select("*", (F.col("__mn") + F.col("k") * step).alias("x"))
    distinct = vals.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__c"))
    usable = stats.where((F.col("__n") >= 2) & (F.col("__h") > 0)).select(*by, "__h", "__mn", "__mx")
    spread = keys_join(distinct, usable, by).select(
        *by, "__v", "__c", "__h", "__mn", "__mx",
        F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k"))
    z = ((F.col("__mn") + F.col("k") * step) - F.col("__v")) / F.col("__h")
    sums = spread.groupBy(*by, "k").agg(
        F.sum(F.col("__c") * F.exp(-z * z / 2)).alias("__s"))
    out = keys_join(points, sums, by + ["k"], "left")
    dens = F.col("__s") / (F.col("__n") * F.col("__h") * math.sqrt(2 * math.pi))
    ok = (F.col("__n") >= 2) & (F.col("__h") > 0)
    return out.select(*by, F.col("k").cast("int").alias("k"),
                      F.when(ok, F.col("x")).when(F.col("__mn") == F.col("__mx"), F.col("__mn"))
                      .alias("x"),
                      F.when(ok, dens).alias("density"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` is planned as TakeOrderedAndProject: each task
    keeps only its best k rows, so the final merge sees tasks times k rows."""
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), "*")
