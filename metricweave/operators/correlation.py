"""Pearson correlation and least-squares fits from one aggregate pass.

Spark's ``regr_*`` aggregates skip a row unless both values are present,
which is exactly pairwise-complete correlation, and they merge partial
results with numerically stable co-moment updates.  A whole correlation
matrix is therefore one ``agg`` over the table: one scan, partial
aggregation on every task, one tiny shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pearson(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    """r from co-moments; NULL when fewer than 2 rows or a side is constant."""
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ordered pair ``(col_x, col_y)`` with the pairwise-complete
    row count ``n`` and Pearson ``r``.  The diagonal is 1 wherever defined.

    Each row is expanded in place to one row per unordered pair, and the
    co-moments are aggregated per pair: four aggregates over a short key,
    so the generated code stays small however many columns there are, and
    partial aggregation leaves at most one row per pair and task."""
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    num = {c: F.col(c).cast("double") for c in cols}
    expanded = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                 num[cols[i]].alias("y"), num[cols[j]].alias("x"))
        for i, j in pairs])).alias("p")).select("p.*")
    moments = expanded.groupBy("i", "j").agg(
        F.regr_count("y", "x").alias("n"), F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    # Every ordered pair, from the columns' list: len(columns) squared rows.
    spark = df.sparkSession
    ordered = spark.createDataFrame(
        [(cols[a], cols[b], min(a, b), max(a, b)) for a in range(len(cols)) for b in range(len(cols))],
        "col_x string, col_y string, i int, j int")
    joined = F.broadcast(ordered).join(moments, ["i", "j"], "left")
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    r = _pearson(F.col("sxy"), F.col("sxx"), F.col("syy"), n)
    r = F.when(F.col("i") == F.col("j"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    return joined.select("col_x", "col_y", n.alias("n"), r.alias("r"))


def correlation_extremes(matrix: DataFrame, target: str) -> DataFrame:
    """From a correlation matrix: the column with the highest and the one with
    the lowest signed r against ``target`` (the target itself and NULL r
    excluded; ties go to the first column name)."""
    cands = matrix.where((F.col("col_x") == target) & (F.col("col_y") != target)
                         & F.col("r").isNotNull()).select(F.col("col_y").alias("column_name"), "r")
    best = cands.agg(
        F.min_by(F.struct("column_name", "r"), F.struct(-F.col("r"), F.col("column_name"))).alias("hi"),
        F.min_by(F.struct("column_name", "r"), F.struct(F.col("r"), F.col("column_name"))).alias("lo"))
    rows = F.array(F.struct(F.lit("highest").alias("which"), F.col("hi.column_name").alias("column_name"),
                            F.col("hi.r").alias("r")),
                   F.struct(F.lit("lowest").alias("which"), F.col("lo.column_name").alias("column_name"),
                            F.col("lo.r").alias("r")))
    return (best.select(F.explode(rows).alias("c")).select("c.which", "c.column_name", "c.r")
            .where(F.col("column_name").isNotNull()))


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group, with the
    number of complete rows and r squared."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    m = df.groupBy(*by).agg(F.regr_count(ys, xs).alias("n"), F.regr_sxx(ys, xs).alias("sxx"),
                            F.regr_syy(ys, xs).alias("syy"), F.regr_sxy(ys, xs).alias("sxy"),
                            F.regr_avgx(ys, xs).alias("mx"), F.regr_avgy(ys, xs).alias("my"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    return m.select(*by, "n",
                    F.when(ok, slope).alias("slope"),
                    F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
                    F.when(ok & (F.col("syy") > 0),
                           F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"))
