"""Poisson bootstrap without materialising resamples.

In the Poisson bootstrap every observation enters replicate ``r`` with an
independent Poisson(1) weight, which approximates drawing ``n`` rows with
replacement and needs no global coordination: a weight is a pure function
of ``(seed, key, r)``, computed from a 64-bit hash, so it does not depend
on partitioning, task retries or executor loss.

Identical observations are first counted, and ``c`` identical rows get one
Poisson(``c``) weight (a sum of ``c`` independent Poisson(1) weights):
drawn as a sum for small ``c`` and by inverting its distribution function
for large ``c``.  A 0/1 metric over millions of rows therefore costs a few
rows per replicate, not millions.

Weighted statistics per replicate are plain grouped sums, so partial
aggregation runs before the shuffle; only one row per (group, replicate)
crosses it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricweave.functions.stats import normal_quantile, regularized_gamma_q

# Above this count, a Poisson(c) weight is drawn by inverting its distribution
# function instead of as a sum of c Poisson(1) draws.  Both are exact.
SUMMED_DRAWS = 32

# Rows whose weights are drawn at once: 8 MB with 1,000 replicates.
ROWS_PER_PRODUCT = 1_000


def _poisson1_cdf(k_max: int = 12) -> list[float]:
    """P(X <= k) for X ~ Poisson(1), k = 0..k_max."""
    out, term, total = [], math.exp(-1.0), 0.0
    for k in range(k_max + 1):
        total += term
        out.append(total)
        term /= (k + 1)
    return out


def uniform_hash(seed: int, *cols: Column) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of ``seed`` and ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / float(2 ** 53)


def poisson1(u: Column) -> Column:
    """Inverse CDF of Poisson(1) at ``u``."""
    cdf = _poisson1_cdf()
    expr = F.when(u <= cdf[0], F.lit(0))
    for k, p in enumerate(cdf[1:], start=1):
        expr = expr.when(u <= p, F.lit(k))
    return expr.otherwise(F.lit(len(cdf)))


def poisson_quantile(u: Column, mean: Column) -> Column:
    """Inverse CDF of Poisson(``mean``) at ``u``, for means above about 30.

    The Cornish-Fisher expansion is within one of the answer there; the
    distribution function at the whole numbers around it decides."""
    z = normal_quantile(u)
    low = F.greatest(F.floor(mean + F.sqrt(mean) * z + (z * z - 1) / 6) - 3, F.lit(0))
    below = [F.when(regularized_gamma_q(low + i + 1, mean) < u, 1).otherwise(0) for i in range(7)]
    return low + sum(below[1:], below[0])


def _replicated(counted: DataFrame, replicates: int) -> DataFrame:
    return counted.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("r"))


def replicate_weights(counted: DataFrame, key_cols: Sequence[str], count_col: str,
                      replicates: int, seed: int) -> DataFrame:
    """Adds ``r`` (0-based replicate) and ``w``, a Poisson(``count_col``) weight
    per row and replicate.  ``key_cols`` must identify the row.

    A row counted ``c`` times gets the sum of ``c`` Poisson(1) draws, draw
    ``j`` from the uniform hash of ``(seed, keys, r, j)``; above
    ``SUMMED_DRAWS`` it gets the Poisson(``c``) quantile of one hash with
    ``j = -1``.  Single rows, the usual case, take a branch of plain
    generated code; only repeated rows need a per-row array of draws.

    Rows are only multiplied by the replicates, never shuffled: callers sum
    the weighted rows per replicate, and that sum is partially aggregated
    in the same stage, so one row per (group, replicate) leaves each task."""
    keys = [F.col(k) for k in key_cols]
    c, r = F.col(count_col), F.col("r")
    cols = [*counted.columns, "r"]

    def hashed(j: Column) -> Column:
        return uniform_hash(seed, *keys, r, j)

    # The uniform is its own column: the inverse CDF compares it many times.
    single = (_replicated(counted.where(c == 1), replicates)
              .select("*", hashed(F.lit(1)).alias("__u"))
              .select(*cols, poisson1(F.col("__u")).cast("long").alias("w")))
    uniforms = F.transform(F.sequence(F.lit(1), c.cast("int")), hashed)
    few = (_replicated(counted.where((c > 1) & (c <= SUMMED_DRAWS)), replicates)
           .select(*cols, F.aggregate(uniforms, F.lit(0).cast("long"),
                                      lambda acc, u: acc + poisson1(u).cast("long")).alias("w")))
    many = (_replicated(counted.where(c > SUMMED_DRAWS), replicates)
            .select("*", hashed(F.lit(-1)).alias("__u"))
            .select(*cols, poisson_quantile(F.col("__u"), c.cast("double")).cast("long").alias("w")))
    return single.unionByName(few).unionByName(many)


def replicate_sums(counted: DataFrame, key_cols: Sequence[str], count_col: str, values: dict[str, Column],
                   replicates: int, seed: int) -> DataFrame:
    """Per replicate ``r``: ``w``, the sum of the rows' weights, and each of ``values`` summed by
    weight.

    A row counted ``c`` times weighs Poisson(``c``) in every replicate, drawn from a generator that
    its keys seed.  Each batch of rows is one product of two matrices, weights by values, and
    a task adds up its batches, so rows are never multiplied by the replicates."""
    names = list(values)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((replicates, len(names) + 1))
        for batch in batches:
            keys, counts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            held = np.column_stack([np.ones(len(keys)), *(batch.column(i + 2).to_numpy() for i in range(len(names)))])
            for at in range(0, len(keys), ROWS_PER_PRODUCT):
                weights = [np.random.Generator(np.random.Philox(key=k % 2 ** 64)).poisson(c, replicates)
                           for k, c in zip(keys[at:at + ROWS_PER_PRODUCT], counts[at:at + ROWS_PER_PRODUCT])]
                sums += np.array(weights, dtype=np.float64).T @ held[at:at + ROWS_PER_PRODUCT]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(replicates)), *map(pa.array, sums.T.copy())], names=["r", "w", *names])

    rows = counted.select(F.xxhash64(F.lit(seed), *key_cols).alias("key"), F.col(count_col).cast("long"),
                          *[value.cast("double").alias(name) for name, value in values.items()])
    # Few bytes, much work: a given number of partitions is not merged again.
    tasks = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial = rows.repartition(tasks, "key").mapInArrow(added, ", ".join(["r long", *(f"{name} double" for name in ("w", *names))]))
    return partial.groupBy("r").agg(*[F.sum(name).alias(name) for name in ("w", *names)])


def bootstrap_mean(df: DataFrame, value: str, by: Sequence[str] = (), replicates: int = 1000,
                   seed: int = 0, level: float = 0.95) -> DataFrame:
    """Mean of ``value`` per group with a percentile bootstrap interval.

    Returns ``by``, ``n``, ``mean`` (exact), ``ci_low`` and ``ci_high``."""
    by = list(by)
    vals = df.select(*by, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    exact = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("__v").alias("mean"))
    counted = vals.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__c"))
    weighted = replicate_weights(counted, by + ["__v"], "__c", replicates, seed)
    per_rep = weighted.groupBy(*by, "r").agg(
        F.try_divide(F.sum(F.col("w") * F.col("__v")), F.sum("w")).alias("__m"))
    tail = (1.0 - level) / 2
    ci = per_rep.where(F.col("__m").isNotNull()).groupBy(*by).agg(
        F.percentile("__m", [tail, 1.0 - tail]).alias("__ci"))
    if by:
        out = exact.join(ci, [exact[k].eqNullSafe(ci[k]) for k in by], "left").select(
            *[exact[k] for k in by], "n", "mean", "__ci")
    else:
        out = exact.select("n", "mean", ci.select(F.first("__ci")).scalar().alias("__ci"))
    return out.select(*by, "n", "mean", F.col("__ci")[0].alias("ci_low"),
                      F.col("__ci")[1].alias("ci_high"))


def bootstrap_line_band(df: DataFrame, x: str, y: str, grid: int = 100, replicates: int = 1000,
                        seed: int = 0, level: float = 0.95) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` evaluated on ``grid`` evenly spaced
    points from min to max ``x``, with a percentile bootstrap band.

    Returns ``k``, ``x``, ``fitted`` (exact fit) and ``band_low`` /
    ``band_high``.  Each replicate refits the line from weighted co-moments
    of centred values, which tasks sum up for all replicates at once, without a
    shuffle of weighted rows.  All grid points are returned; the line and its band
    are null where ``x`` does not vary."""
    pts = df.select(F.col(x).cast("double").alias("__x"), F.col(y).cast("double").alias("__y")) \
        .where(F.col("__x").isNotNull() & F.col("__y").isNotNull())
    summary = pts.select(F.struct(
        F.min("__x").alias("mn"), F.max("__x").alias("mx"), F.avg("__x").alias("ax"),
        F.avg("__y").alias("ay"), F.regr_slope("__y", "__x").alias("slope"),
        F.regr_intercept("__y", "__x").alias("icpt"),
        F.regr_sxx("__y", "__x").alias("sxx"), F.count(F.lit(1)).alias("n"))).scalar()
    mn, mx = summary.getField("mn"), summary.getField("mx")
    ax, ay = summary.getField("ax"), summary.getField("ay")
    counted = pts.groupBy("__x", "__y").agg(F.count(F.lit(1)).alias("__c"))
    dx, dy = F.col("__x") - ax, F.col("__y") - ay
    fits = replicate_sums(counted, ["__x", "__y"], "__c", {"sx": dx, "sy": dy, "sxx": dx * dx, "sxy": dx * dy}, replicates, seed)
    den = F.col("w") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.try_divide(F.col("w") * F.col("sxy") - F.col("sx") * F.col("sy"), den)
    fits = fits.where(den > 0).select(
        "r", slope.alias("b"), ((F.col("sy") - slope * F.col("sx")) / F.col("w")).alias("a"))
    step = (mx - mn) / (grid - 1)
    xk = mn + F.col("k") * step
    curves = fits.select("a", "b", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("k")) \
        .select("k", (F.col("a") + F.col("b") * (xk - ax) + ay).alias("__f"))
    tail = (1.0 - level) / 2
    band = curves.groupBy("k").agg(F.percentile("__f", [tail, 1.0 - tail]).alias("__b"))
    ok = (summary.getField("n") >= 2) & (summary.getField("sxx") > 0)
    points = df.sparkSession.range(grid).select(F.col("id").cast("int").alias("k"))
    return points.join(band, "k", "left").select(
        F.col("k").cast("int").alias("k"), xk.alias("x"),
        F.when(ok, summary.getField("icpt") + summary.getField("slope") * xk).alias("fitted"),
        F.col("__b")[0].alias("band_low"), F.col("__b")[1].alias("band_high"))
