"""Operators on made-up data with a hot group, against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricweave.operators import quantiles
from metricweave.operators.correlation import correlation_matrix
from metricweave.operators.descriptive import histogram
from metricweave.operators.joins import bounded_broadcast
from metricweave.operators.quantiles import exact_quantiles
from metricweave.operators.resampling import replicate_sums


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_bounded_broadcast_checks_the_size(spark):
    small = spark.range(10).toDF("k")
    assert _hinted(bounded_broadcast(small, max_rows=10))
    assert not _hinted(bounded_broadcast(small, max_rows=9))


def _skewed(spark, rng):
    # Made-up values: group 0 holds most rows, a NULL group and NULL values too.
    hot = [(0, float(v)) for v in rng.normal(10, 3, 5000).round(2)]
    cold = [(g, float(v)) for g in range(1, 6) for v in rng.integers(0, 50, 7)]
    odd = [(None, 1.0), (None, 2.0), (3, None), (5, 5.0), (5, 5.0)]
    return hot + cold + odd


@pytest.mark.parametrize("limit", [None, "0"])
def test_exact_quantiles_match_numpy(spark, limit):
    rng = np.random.default_rng(7)
    rows = _skewed(spark, rng)
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.025, 0.25, 0.5, 0.9, 1.0]
    if limit is not None:
        spark.conf.set("metricweave.broadcast.maxRows", limit)
    try:
        got = {r.g: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    finally:
        spark.conf.unset("metricweave.broadcast.maxRows")
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        want = np.quantile(np.array(vals), probs)
        assert got[g].n == len(vals)
        for i, w in enumerate(want):
            assert got[g][f"q{i}"] == pytest.approx(w, rel=1e-12, abs=1e-12), (g, probs[i])


def test_histogram_counts_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.exponential(2.0, 3000).round(3)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    got = histogram(df, "v", 20).orderBy("bin").collect()
    counts, edges = np.histogram(vals, bins=20)
    assert [r["count"] for r in got] == counts.tolist()
    assert [r.lower for r in got] == pytest.approx(edges[:-1].tolist(), rel=1e-12)


def test_correlation_matrix_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=400)
    y = 2 * x + rng.normal(size=400)
    z = np.full(400, 3.0)
    rows = [(float(a), float(b), float(c)) for a, b, c in zip(x, y, z)] + [(1.0, None, 3.0)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    got = {(r.col_x, r.col_y): (r.n, r.r) for r in correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert len(got) == 9
    assert got[("x", "y")][0] == 400 and got[("x", "x")] == (401, 1.0)
    assert got[("x", "y")][1] == pytest.approx(np.corrcoef(x, y)[0, 1], rel=1e-12)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "z")][1] is None and got[("z", "z")][1] is None


def test_empty_input_gives_no_groups(spark):
    df = spark.createDataFrame([], "g int, v double")
    assert exact_quantiles(df, "v", [0.5], ["g"]).count() == 0
    assert exact_quantiles(df.where(F.lit(False)), "v", [0.5]).count() == 0


def test_large_quantile_slices_are_ranked_in_ranges(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "RANKED_AT_ONCE", 50)
    rows = spark.range(42_000).select(
        F.when(F.col("id") < 40_000, "hot").when(F.col("id") < 41_000, "small").alias("g"),
        (F.pmod(F.xxhash64("id"), F.lit(10**9)) / 7).alias("v"))
    values = rows.toPandas()
    probs = [0.0, 0.25, 0.5, 0.999]
    got = {r.g: r for r in exact_quantiles(rows, "v", probs, ["g"], accuracy=1_000).collect()}
    for group, mine in values.groupby("g", dropna=False)["v"]:
        found = got[group if isinstance(group, str) else None]
        assert found.n == len(mine)
        np.testing.assert_allclose([found[f"q{i}"] for i in range(len(probs))], np.quantile(mine, probs), rtol=1e-12)


def test_ranges_rank_like_one_window(spark):
    # One hot key, a null key, and for each a count of the values below its slice.
    slices = spark.range(5_000).select(
        F.when(F.col("id") % 50 > 0, 1).alias("k"), F.when(F.col("id") > 1, F.col("id") * 0.5).alias("__slot"),
        (F.col("id") % 3 + 1).alias("__c"))
    one, many = (sorted(quantiles.ranked_slots(slices, ["k"], ranges).collect(), key=repr) for ranges in (1, 20))
    assert one == many and len(one) == 5_000


def test_replicate_sums_do_not_depend_on_partitions(spark):
    # Made-up points, one of them counted very often.
    points = spark.createDataFrame([(float(i), i % 7 + 1) for i in range(300)] + [(-1.0, 10 ** 9)], "x double, n long")

    def sums(rows):
        return np.array(sorted(map(tuple, replicate_sums(rows, ["x"], "n", {"sx": F.col("x")}, 200, 5).collect())))

    once, again = sums(points.repartition(1)), sums(points.repartition(9))
    assert once[:, 0].tolist() == list(range(200)) and np.allclose(once, again, rtol=1e-12)
    weights = sums(points.where("n < 8"))[:, 1]
    total = sum(i % 7 + 1 for i in range(300))
    assert abs(weights.mean() - total) < 4 * (total / 200) ** 0.5 and 0.8 < weights.var() / total < 1.25
