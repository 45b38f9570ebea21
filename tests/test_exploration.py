"""Ads export exploration against reference SQL and a brute-force bootstrap."""

import math

import pytest
from helpers import assert_same, data_dir, duck

from metricweave.operators import resampling
from metricweave.plans import exploration
from metricweave.plans import exploration_sql as q

CASES = [
    ("ads_report_ingest", exploration.ads_report_ingest, q.ADS_REPORT_INGEST_SQL),
    ("daily_spend", exploration.daily_spend_job, q.DAILY_SPEND_SQL),
    ("daily_mean_romi", exploration.daily_mean_romi_job, q.DAILY_MEAN_ROMI_SQL),
    ("campaign_summary", exploration.campaign_summary_job, q.CAMPAIGN_SUMMARY_SQL),
    ("romi_box_stats", exploration.romi_box_stats_job, q.ROMI_BOX_STATS_SQL),
    ("romi_histogram", exploration.romi_histogram_job, q.ROMI_HISTOGRAM_SQL),
    ("correlation_matrix", exploration.correlation_matrix_job, q.CORRELATION_MATRIX_SQL),
    ("correlation_extremes", exploration.correlation_extremes_job, q.CORRELATION_EXTREMES_SQL),
    ("value_spend_fit", exploration.value_spend_fit_job, q.VALUE_SPEND_FIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql, rel=1e-7, abs_=1e-9)


def test_quarantine_keeps_unreadable_dates(spark):
    """Every row lands in exactly one of the parsed table and the quarantine,
    and the quarantine holds exactly the texts the strict rule rejects."""
    from metricweave.sources.tables import read_table
    d = data_dir("odd")
    raw = read_table(spark, d, "fb_ads_report")
    good, bad = exploration.ingest_report(raw)
    assert good.count() + bad.count() == raw.count()
    got = sorted((r[0] is None, r[0] or "") for r in bad.select("ad_date_text").collect())
    want = sorted((r[0] is None, r[0] or "") for r in duck(d).sql(
        f"SELECT ad_date FROM fb_ads_report WHERE ({q.STRICT_DATE}) IS NULL").fetchall())
    assert got == want


def test_regression_band_brackets_brute_force_bootstrap(spark):
    """A multinomial bootstrap in NumPy on the same rows gives a band that
    ours matches within a tenth of its width."""
    np = pytest.importorskip("numpy")
    d = data_dir("sf0.01")
    band = {r["k"]: r for r in exploration.regression_band_job(spark, d).collect()}
    pts = duck(d).sql("SELECT total_spend, total_value FROM fb_ads_report "
                      "WHERE total_spend IS NOT NULL AND total_value IS NOT NULL").fetchnumpy()
    x, y = pts["total_spend"].astype(float), pts["total_value"].astype(float)
    n = len(x)
    rng = np.random.default_rng(7)
    grid = np.linspace(x.min(), x.max(), 100)
    fits = []
    for _ in range(1000):
        i = rng.integers(0, n, n)
        b, a = np.polyfit(x[i], y[i], 1)
        fits.append(a + b * grid)
    fits = np.array(fits)
    lo, hi = np.percentile(fits, 2.5, axis=0), np.percentile(fits, 97.5, axis=0)
    b, a = np.polyfit(x, y, 1)
    for k in range(100):
        r = band[k]
        assert math.isclose(r["x"], grid[k], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["fitted"], a + b * grid[k], rel_tol=1e-6)
        width = hi[k] - lo[k]
        assert abs(r["band_low"] - lo[k]) <= 0.1 * width
        assert abs(r["band_high"] - hi[k]) <= 0.1 * width


def test_band_has_all_grid_points_for_constant_spend(spark):
    points = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0)], "x double, y double")
    rows = resampling.bootstrap_line_band(points, "x", "y", replicates=20).collect()
    assert sorted(r["k"] for r in rows) == list(range(100))
    assert all(r["x"] == 5.0 and r["fitted"] is None and r["band_low"] is None for r in rows)


def test_report_tables_equal_their_own_jobs(spark, tmp_path):
    d = data_dir("odd")
    spark.conf.set("metricweave.tables.dir", str(tmp_path))
    try:
        index = {r.table_name: r.rows for r in exploration.ads_exploration_report(spark, d).collect()}
    finally:
        spark.conf.unset("metricweave.tables.dir")
    own = {"daily_spend": q.DAILY_SPEND_SQL, "daily_mean_romi": q.DAILY_MEAN_ROMI_SQL,
           "campaign_summary": q.CAMPAIGN_SUMMARY_SQL, "romi_box_stats": q.ROMI_BOX_STATS_SQL,
           "romi_histogram": q.ROMI_HISTOGRAM_SQL, "correlation_matrix": q.CORRELATION_MATRIX_SQL,
           "correlation_extremes": q.CORRELATION_EXTREMES_SQL, "value_spend_fit": q.VALUE_SPEND_FIT_SQL}
    for name, sql in own.items():
        written = spark.read.parquet(*[str(p) for p in (tmp_path / name).iterdir() if p.is_dir()])
        assert_same(written, duck(d), sql, rel=1e-6, abs_=1e-6)
        assert index[name] == written.count()
    assert index["regression_band"] == 100
