"""A/B test evaluation against reference SQL and textbook formulas."""

import fractions
import math
import random

import pytest
from pyspark.sql import functions as F
from helpers import assert_same, data_dir, duck

from metricweave.operators import resampling
from metricweave.plans import experiments
from metricweave.plans import experiments_sql as q

CASES = [
    ("arm_users", experiments.arm_users_job, q.ARM_USERS_SQL),
    ("arm_conversions", experiments.arm_conversions_job, q.ARM_CONVERSIONS_SQL),
    ("conversion_rate", experiments.conversion_rate_job, q.CONVERSION_RATE_SQL),
    ("conversion_uplift", experiments.conversion_uplift_job, q.CONVERSION_UPLIFT_SQL),
    ("experiment_period", experiments.experiment_period_job, q.EXPERIMENT_PERIOD_SQL),
    ("ab_contingency_table", experiments.ab_contingency_table_job, q.AB_CONTINGENCY_TABLE_SQL),
    ("arm_percentile_range", experiments.arm_percentile_range_job, q.ARM_PERCENTILE_RANGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def _log_choose(n, k):
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def _fisher(a0, a1, b0, b1):
    ra, rb, c1 = a0 + a1, b0 + b1, a1 + b1
    n = ra + rb
    if min(ra, rb, c1, n - c1) == 0:
        return None, 1.0
    def lp(k):
        return _log_choose(ra, k) + _log_choose(rb, c1 - k) - _log_choose(n, c1)
    obs = lp(a1)
    p = sum(math.exp(lp(k)) for k in range(max(0, c1 - rb), min(ra, c1) + 1)
            if lp(k) <= obs + math.log1p(1e-7))
    ratio = math.inf if a1 * b0 == 0 and a0 * b1 > 0 else (a0 * b1) / (a1 * b0)
    return ratio, min(p, 1.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fisher_exact_matches_direct_sum(spark, folder):
    d = data_dir(folder)
    a0, a1, b0, b1 = duck(d).execute(q.FISHER_CELLS_SQL).fetchone()
    got = experiments.fisher_exact_test_job(spark, d).collect()[0]
    ratio, p = _fisher(a0, a1, b0, b1)
    assert (got["a0"], got["a1"], got["b0"], got["b1"]) == (a0, a1, b0, b1)
    assert math.isclose(got["odds_ratio"], ratio, rel_tol=1e-12)
    assert math.isclose(got["p_value"], p, rel_tol=1e-6, abs_tol=1e-12)


def _betainc(a, b, x):
    """Regularised incomplete beta by its continued fraction (Lentz)."""
    if x <= 0 or x >= 1:
        return 0.0 if x <= 0 else 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _betainc(b, a, 1 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x)) / a
    f, c, dd = 1.0, 1.0, 0.0
    for i in range(0, 400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = (m * (b - m) * x) / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        dd = 1.0 + num * dd
        dd = 1.0 / (dd if abs(dd) > 1e-300 else 1e-300)
        c = 1.0 + num / c if abs(c) > 1e-300 else 1.0 + num / 1e-300
        f *= c * dd
        if abs(1.0 - c * dd) < 1e-15:
            break
    return front * (f - 1.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_t_and_chi_square_match_formulas(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    na, nb, ma, mb, va, vb = con.execute(q.STUDENT_T_TEST_MOMENTS_SQL).fetchone()
    t_row = experiments.student_t_test_job(spark, d).collect()[0]
    dof = na + nb - 2
    s2 = ((na - 1) * va + (nb - 1) * vb) / dof
    t = (ma - mb) / math.sqrt(s2 * (1 / na + 1 / nb))
    assert (t_row["n_a"], t_row["n_b"], t_row["df"]) == (na, nb, dof)
    assert math.isclose(t_row["t"], t, rel_tol=1e-9)
    assert math.isclose(t_row["p_value"], _betainc(dof / 2, 0.5, dof / (dof + t * t)), rel_tol=1e-6)
    a0, a1, b0, b1 = con.execute(q.FISHER_CELLS_SQL).fetchone()
    n = a0 + a1 + b0 + b1
    stat = 0.0
    for obs, row, col in [(a0, a0 + a1, a0 + b0), (a1, a0 + a1, a1 + b1),
                          (b0, b0 + b1, a0 + b0), (b1, b0 + b1, a1 + b1)]:
        e = row * col / n
        dev = abs(obs - e)
        dev -= min(0.5, dev)
        stat += dev * dev / e
    c_row = experiments.chi_square_test_job(spark, d).collect()[0]
    assert math.isclose(c_row["statistic"], stat, rel_tol=1e-9)
    # One degree of freedom: the upper tail is erfc(sqrt(x / 2)).
    assert math.isclose(c_row["p_value"], math.erfc(math.sqrt(stat / 2)), rel_tol=1e-7)
    assert c_row["dof"] == 1


def test_significance_report_has_three_tests(spark):
    rows = experiments.ab_significance_report_job(spark, data_dir("sf0.01")).collect()
    assert sorted(r["test"] for r in rows) == ["chi_square", "fisher_exact", "student_t"]
    for r in rows:
        assert r["significant"] == (r["p_value"] < 0.05)


def test_histogram_counts_sum_to_sample(spark):
    d = data_dir("odd")
    hist = experiments.arm_histogram_job(spark, d).collect()
    sizes = dict(duck(d).sql(
        "WITH " + q.EXPOSURES_CTE.strip() + " SELECT test_group, COUNT(conversion) FROM e GROUP BY 1").fetchall())
    for arm, n in sizes.items():
        bins = [r for r in hist if r["test_group"] == arm]
        assert len(bins) == 10 and sum(r["count"] for r in bins) == n


def test_bootstrap_interval_contains_mean(spark):
    rows = experiments.bootstrap_mean_ci_job(spark, data_dir("sf0.01")).collect()
    for r in rows:
        se = math.sqrt(r["mean"] * (1 - r["mean"]) / r["n"])
        assert r["ci_low"] <= r["mean"] <= r["ci_high"]
        # A 95% interval of a proportion spans about 3.92 standard errors.
        assert abs((r["ci_high"] - r["ci_low"]) / (3.92 * se) - 1) < 0.15


def test_density_matches_direct_sum(spark):
    """Each grid point equals the Gaussian kernel sum over all sample values."""
    d = data_dir("sf0.01")
    rows = experiments.arm_density_job(spark, d).collect()
    samples = dict(duck(d).sql(
        "WITH " + q.EXPOSURES_CTE.strip() + " SELECT test_group, list(CAST(conversion AS DOUBLE)) "
        "FROM e WHERE conversion IS NOT NULL GROUP BY 1").fetchall())
    for arm, values in samples.items():
        n = len(values)
        mean = sum(values) / n
        sd = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1))
        h = sd * n ** -0.2
        lo, hi = min(values), max(values)
        pts = sorted((r["k"], r["x"], r["density"]) for r in rows if r["test_group"] == arm)
        assert len(pts) == 200
        counts = {}
        for v in values:
            counts[v] = counts.get(v, 0) + 1
        for k, x, dens in pts:
            assert math.isclose(x, lo + k * (hi - lo) / 199, rel_tol=1e-12, abs_tol=1e-12)
            want = sum(c * math.exp(-((x - v) / h) ** 2 / 2) for v, c in counts.items()) \
                / (n * h * math.sqrt(2 * math.pi))
            assert math.isclose(dens, want, rel_tol=1e-9)


def test_fisher_window_matches_full_support(spark):
    from pyspark.sql import functions as F
    # Made-up exposures: a 2x2 table with a wide support, most of it far from the mean.
    cells = {("a", 0): 60000, ("a", 1): 240, ("b", 0): 59000, ("b", 1): 410}
    parts = []
    start = 0
    for (arm, conv), n in cells.items():
        parts.append(spark.range(start, start + n).select(
            F.col("id").alias("user_id"), F.lit("2024-01-01 00:00:00").cast("timestamp").alias("exposure_ts"),
            F.lit(arm).alias("test_group"), F.lit(conv).cast("int").alias("conversion")))
        start += n
    ab = parts[0]
    for p in parts[1:]:
        ab = ab.unionByName(p)
    got = experiments.fisher_exact_test(ab).collect()[0]
    a0, a1, b0, b1 = cells[("a", 0)], cells[("a", 1)], cells[("b", 0)], cells[("b", 1)]
    row_a, col_1, n = a0 + a1, a1 + b1, a0 + a1 + b0 + b1

    def lchoose(x, k):
        return math.lgamma(x + 1) - math.lgamma(k + 1) - math.lgamma(x - k + 1)

    def lp(k):
        return lchoose(row_a, k) + lchoose(n - row_a, col_1 - k) - lchoose(n, col_1)
    obs = lp(a1)
    p = sum(math.exp(lp(k)) for k in range(max(0, row_a + col_1 - n), min(row_a, col_1) + 1)
            if lp(k) <= obs + math.log1p(1e-7))
    assert got["p_value"] == pytest.approx(p, rel=1e-9)
    assert got["odds_ratio"] == pytest.approx((a0 * b1) / (a1 * b0), rel=1e-12)


GROUPED = [
    ("arm_stats", lambda ab, by: experiments.arm_stats(ab, by=by)),
    ("conversion_rate", experiments.conversion_rate),
    ("conversion_uplift", experiments.conversion_uplift),
    ("experiment_period", experiments.experiment_period),
    ("student_t_test", experiments.student_t_test),
    ("contingency_table", experiments.contingency_table),
    ("chi_square_test", experiments.chi_square_test),
    ("fisher_exact_test", experiments.fisher_exact_test),
    ("significance_report", lambda ab, by: experiments.significance_report(ab, by=by)),
    ("arm_percentile_range", experiments.arm_percentile_range),
    ("bootstrap_mean_ci", lambda ab, by: experiments.bootstrap_mean_ci(ab, replicates=50, by=by)),
    ("arm_histogram", lambda ab, by: experiments.arm_histogram(ab, by=by)),
    ("arm_density", lambda ab, by: experiments.arm_density(ab, grid=20, by=by)),
]


@pytest.mark.parametrize("name,fn", GROUPED, ids=[g[0] for g in GROUPED])
def test_grouped_equals_each_group_alone(spark, name, fn):
    from pyspark.sql import functions as F
    from metricweave.sources.tables import read_table
    ab = read_table(spark, data_dir("odd"), "ab_test_users")
    mid = ab.select(F.percentile_approx("exposure_ts", 0.5)).first()[0]
    ab = ab.withColumn("segment", F.when(F.col("exposure_ts") < mid, "early")
                       .when(F.col("exposure_ts") >= mid, "late"))
    grouped = fn(ab, ["segment"]).collect()
    seen = {r.segment for r in grouped}
    assert {"early", "late", None} <= seen
    for seg in seen:
        alone = fn(ab.where(F.col("segment").eqNullSafe(F.lit(seg))).drop("segment"), []).collect()
        mine = [r.asDict() for r in grouped if r.segment == seg]
        for m in mine:
            m.pop("segment")
        key = lambda d: tuple(str(v) for v in d.values())
        got, want = sorted(mine, key=key), sorted((r.asDict() for r in alone), key=key)
        assert len(got) == len(want), (seg, len(got), len(want))
        for g, w in zip(got, want):
            assert list(g) == list(w)
            if name == "bootstrap_mean_ci":
                # Replicate draws hash the group key, so only the exact parts match.
                assert g["ci_low"] is None or g["ci_low"] <= g["mean"] <= g["ci_high"]
                g = {c: g[c] for c in ("test_group", "n", "mean")}
            for c in g:
                if isinstance(w[c], float) and not (math.isinf(w[c]) or math.isnan(w[c])):
                    assert g[c] == pytest.approx(w[c], rel=1e-9, abs=1e-12), (seg, c)
                else:
                    assert g[c] == w[c], (seg, c)


def test_significance_by_week_covers_each_week(spark):
    from pyspark.sql import functions as F
    d = data_dir("odd")
    got = experiments.ab_significance_by_week_job(spark, d).collect()
    weeks = {r[0] for r in duck(d).execute(
        "SELECT DISTINCT CAST(date_trunc('week', exposure_ts) AS DATE) FROM ab_test_users "
        "WHERE lower(trim(test_group)) IN ('a', 'b')").fetchall()}
    assert {r.exposure_week for r in got} == weeks
    assert all(sorted(r.test for r in got if r.exposure_week == w) ==
               ["chi_square", "fisher_exact", "student_t"] for w in weeks)
    week = sorted(w for w in weeks if w is not None)[0]
    ab = experiments._ab(spark, d)
    alone = experiments.significance_report(
        ab.where(F.date_trunc("week", "exposure_ts").cast("date") == F.lit(week))).collect()
    mine = {r.test: r for r in got if r.exposure_week == week}
    for r in alone:
        assert mine[r.test].p_value == pytest.approx(r.p_value, rel=1e-9, abs=1e-15)


def test_hypergeometric_probabilities_sum_to_one(spark):
    for row, hits, total, step in ((7, 5, 20, 1), (10**6, 10**5, 3 * 10**6, 1), (4 * 10**11, 10**11, 10**12, 1_000)):
        mean = row * hits // total
        reach = int(12 * (mean + 1) ** 0.5)
        terms = spark.range(max(0, mean - reach), min(row, hits, mean + reach) + 1, step).select(
            F.exp(experiments._log_hypergeometric(F.col("id").cast("double"), *[F.lit(float(m)) for m in (row, hits, total)])).alias("p"))
        assert abs(step * terms.agg(F.sum("p")).first()[0] - 1) < 1e-9


def test_bootstrap_of_small_arms(spark):
    for values in ([1.0], [0.0, 1.0, 1.0]):
        row = resampling.bootstrap_mean(spark.createDataFrame([(v,) for v in values], "v double"), "v").first()
        assert row["n"] == len(values) and 0 <= row["ci_low"] <= row["mean"] <= row["ci_high"] <= 1


@pytest.mark.parametrize("chunk", [10_000, 7])
def test_fisher_equals_exact_fractions(spark, monkeypatch, chunk):
    monkeypatch.setattr(experiments, "FISHER_CHUNK", chunk)
    draw = random.Random(1)
    tables = [[draw.randint(0, most) for _ in range(4)] for most in (3, 30, 900) for _ in range(12)]
    tables = [t for t in tables if all((t[0] + t[1], t[2] + t[3], t[0] + t[2], t[1] + t[3]))]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(tables)], "g long, a0 long, a1 long, b0 long, b1 long")
    for row in experiments.with_fisher(rows, ["g"]).collect():
        drawn, hits, total = row.a0 + row.a1, row.a1 + row.b1, row.a0 + row.a1 + row.b0 + row.b1
        ways = [math.comb(hits, k) * math.comb(total - hits, drawn - k) for k in range(max(0, drawn + hits - total), min(drawn, hits) + 1)]
        seen = math.comb(hits, row.a1) * math.comb(total - hits, row.a0)
        want = fractions.Fraction(sum(w for w in ways if w <= seen), math.comb(total, drawn))
        assert math.isclose(row.fisher_p, float(want), rel_tol=1e-10)
