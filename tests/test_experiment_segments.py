"""Tests per audience segment and on revenue, against the plain tests and NumPy-free sums."""

import statistics

import pytest
from helpers import data_dir, duck
from pyspark.sql import functions as F

from metricweave.plans import experiments as ex
from metricweave.sources.tables import read_table


def _same(a, b):
    return a == b or (a is not None and b is not None and a == pytest.approx(b, rel=1e-9))


def test_segment_equals_its_own_report(spark):
    d = data_dir("sf0.001")
    ab, profiles = read_table(spark, d, "ab_test_users"), read_table(spark, d, "ab_test_profiles")
    rows = ex.significance_by_segment(ab, profiles).collect()
    assert {r.segment for r in rows} == {"language", "age"}
    language = profiles.dropDuplicates(["user_id"]).select("user_id", F.lower(F.trim("language")).alias("lang"))
    labelled = ab.join(language, "user_id", "left")
    for value in ("en", None):
        alone = {r.test: r for r in ex.significance_report(labelled.where(F.col("lang").eqNullSafe(F.lit(value)))).collect()}
        found = [r for r in rows if r.segment == "language" and r.segment_value == value]
        assert len(found) == 3
        for r in found:
            assert _same(r.statistic, alone[r.test].statistic) and _same(r.p_value, alone[r.test].p_value)


REVENUE_PER_USER = """
WITH first AS (SELECT user_id, lower(trim(test_group)) AS arm, min(exposure_ts) AS since FROM ab_test_users
               WHERE exposure_ts IS NOT NULL AND user_id IS NOT NULL AND lower(trim(test_group)) IN ('a', 'b') GROUP BY ALL),
p AS (SELECT DISTINCT * FROM ab_test_purchases)
SELECT arm, CAST(coalesce(sum(CASE WHEN purchase_ts >= since THEN amount_usd END), 0) AS DOUBLE)
FROM first LEFT JOIN p USING (user_id) GROUP BY arm, user_id
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_revenue_per_user(spark, folder):
    d = data_dir(folder)
    got = ex.revenue_test(read_table(spark, d, "ab_test_users"), read_table(spark, d, "ab_test_purchases")).first()
    spent = {"a": [], "b": []}
    for arm, value in duck(d).sql(REVENUE_PER_USER).fetchall():
        spent[arm].append(value)
    a, b = spent["a"], spent["b"]
    assert (got.n_a, got.n_b) == (len(a), len(b))
    df = len(a) + len(b) - 2
    s2 = ((len(a) - 1) * statistics.variance(a) + (len(b) - 1) * statistics.variance(b)) / df
    se = (s2 * (1 / len(a) + 1 / len(b))) ** 0.5
    assert got.t == pytest.approx((statistics.fmean(a) - statistics.fmean(b)) / se, rel=1e-7)
    half = (got.ci_high - got.ci_low) / 2
    assert half == pytest.approx(se * 1.96, rel=0.02)
    assert (got.p_value < 0.05) == (got.ci_low > 0 or got.ci_high < 0)


def test_critical_values(spark):
    # 0.975 quantiles of Student's t from printed tables.
    known = {1: 12.7062047, 2: 4.30265273, 10: 2.22813885, 1000: 1.96233908}
    rows = spark.createDataFrame([(k,) for k in known], "df bigint")
    for r in rows.select("df", ex.student_t_critical(F.col("df"), 0.05).alias("t")).collect():
        assert r.t == pytest.approx(known[r.df], rel=1e-8)


def test_tests_of_no_exposures(spark):
    none = read_table(spark, data_dir("odd"), "ab_test_users").limit(0)
    report = {r.test: r for r in ex.significance_report(none).collect()}
    assert report["student_t"].p_value is None and report["fisher_exact"].p_value == 1.0
    got = ex.revenue_test(none, read_table(spark, data_dir("odd"), "ab_test_purchases")).first()
    assert (got.n_a, got.n_b, got.mean_a, got.t, got.ci_low) == (0, 0, None, None, None)
