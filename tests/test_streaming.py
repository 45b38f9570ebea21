"""Streaming monitors and the incremental ad load.

Each monitor must end where the batch answer over all rows ends, whatever
order files arrive in, and a second run over the same checkpoint must
pick up only the new files.  Inputs arrive out of order on purpose: the
test writes the later part of a table first.
"""

import tempfile

import pytest
from helpers import assert_same, data_dir, duck
from pyspark.sql import functions as F

from metricweave.sources.tables import read_table
from metricweave.streaming import incremental, monitors

SPEND_SQL = """
SELECT platform, ad_date, COUNT(*) AS rows, SUM(COALESCE(spend, 0)) AS spend,
       SUM(COALESCE(impressions, 0)) AS impressions, SUM(COALESCE(clicks, 0)) AS clicks,
       SUM(COALESCE(value, 0)) AS value
FROM (SELECT 'facebook' AS platform, * FROM (SELECT ad_date, spend, impressions, clicks, value
                                              FROM fb_ads_daily)
      UNION ALL SELECT 'google', ad_date, spend, impressions, clicks, value FROM google_ads_daily)
GROUP BY 1, 2
"""

MRR_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, game_name,
       CAST(SUM(COALESCE(revenue_amount_usd, 0)) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT user_id) AS paid_users, COUNT(*) AS payments
FROM game_payments WHERE user_id IS NOT NULL GROUP BY 1, 2
"""

ARMS_SQL = """
WITH d AS (SELECT DISTINCT user_id, exposure_ts, test_group, conversion FROM ab_test_users),
e AS (SELECT user_id, lower(trim(test_group)) AS test_group, conversion FROM d
      WHERE lower(trim(test_group)) IN ('a', 'b')),
s AS (SELECT test_group, COUNT(DISTINCT user_id) AS users,
             CAST(COALESCE(SUM(conversion), 0) AS BIGINT) AS conversions FROM e GROUP BY 1)
SELECT g.test_group, COALESCE(s.users, 0) AS users, COALESCE(s.conversions, 0) AS conversions,
       CASE WHEN s.users > 0 THEN s.conversions / s.users END AS conversion_rate
FROM (VALUES ('a'), ('b')) g(test_group) LEFT JOIN s USING (test_group)
"""

FACT_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'facebook' AS platform, ad_date, campaign_id, CAST(NULL AS VARCHAR) AS campaign_name,
         adset_id, CAST(NULL AS VARCHAR) AS adset_name, spend, impressions, reach, clicks, leads,
         value, url_parameters, loaded_at FROM fb_ads_daily
  UNION ALL
  SELECT 'google', ad_date, NULL, campaign_name, NULL, adset_name, spend, impressions, reach,
         clicks, conversions, value, url_parameters, loaded_at FROM google_ads_daily)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monitor_jobs_equal_batch(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    assert_same(monitors.ads_spend_stream(spark, d), con, SPEND_SQL)
    assert_same(monitors.mrr_stream(spark, d), con, MRR_SQL)
    assert_same(monitors.ab_conversion_stream(spark, d), con, ARMS_SQL, rel=1e-12)


def _split_write(df, column, folder, later_first=True):
    """Writes ``df`` to ``folder`` in two appends split at the median of
    ``column``: the later half first, so the earlier half arrives late."""
    mid = df.select(F.percentile_approx(column, 0.5)).first()[0]
    is_late = F.coalesce(F.col(column) >= mid, F.lit(False))
    late, early = df.where(is_late), df.where(~is_late)
    first, second = (late, early) if later_first else (early, late)
    first.coalesce(1).write.mode("append").parquet(folder)
    yield
    second.coalesce(1).write.mode("append").parquet(folder)
    yield


def test_monitors_resume_and_take_late_files(spark):
    d = data_dir("odd")
    con = duck(d)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pay_in, fb_in, g_in, ab_in = (f"{root}/{n}" for n in ["pay", "fb", "google", "ab"])
    steps = [_split_write(read_table(spark, d, "game_payments"), "payment_date", pay_in),
             _split_write(read_table(spark, d, "fb_ads_daily"), "loaded_at", fb_in),
             _split_write(read_table(spark, d, "google_ads_daily"), "loaded_at", g_in),
             _split_write(read_table(spark, d, "ab_test_users"), "exposure_ts", ab_in)]
    mrr_p = monitors.StreamPaths.under(f"{root}/totals/mrr")
    spend_p = monitors.StreamPaths.under(f"{root}/totals/spend")
    ab_p = monitors.StreamPaths.under(f"{root}/totals/ab")

    def run_all():
        return (monitors.mrr_monitor(spark, pay_in, mrr_p),
                monitors.ads_spend_monitor(spark, fb_in, g_in, spend_p),
                monitors.ab_conversion_monitor(spark, ab_in, ab_p))

    for s in steps:
        next(s)
    run_all()
    for s in steps:
        next(s)
    # A re-sent copy of exposures already seen must not count again.
    read_table(spark, d, "ab_test_users").limit(50).write.mode("append").parquet(ab_in)
    mrr, spend, ab = run_all()
    assert_same(mrr, con, MRR_SQL)
    assert_same(spend, con, SPEND_SQL)
    assert_same(ab, con, ARMS_SQL, rel=1e-12)
    # Nothing new arrived: a third run changes nothing.
    mrr, spend, ab = run_all()
    assert_same(mrr, con, MRR_SQL)
    assert_same(ab, con, ARMS_SQL, rel=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_load_job_equals_distinct_rows(spark, folder):
    d = data_dir(folder)
    assert_same(incremental.ads_daily_incremental_load(spark, d), duck(d), FACT_SQL, rel=0, abs_=0)


def test_incremental_load_reruns_and_resends_add_nothing(spark):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fb_in, g_in = f"{root}/fb", f"{root}/google"
    fact, ckpt = f"{root}/fact", f"{root}/checkpoint"
    fb, google = read_table(spark, d, "fb_ads_daily"), read_table(spark, d, "google_ads_daily")
    steps = [_split_write(fb, "loaded_at", fb_in, later_first=False),
             _split_write(google, "loaded_at", g_in, later_first=False)]
    for s in steps:
        next(s)
    first = incremental.incremental_load(spark, fb_in, g_in, fact, ckpt).count()
    for s in steps:
        next(s)
    # Re-sent rows: the first export again, in a new file.
    fb.limit(100).write.mode("append").parquet(fb_in)
    incremental.incremental_load(spark, fb_in, g_in, fact, ckpt)
    # A rerun from a fresh checkpoint merges every file again, and adds nothing.
    out = incremental.incremental_load(spark, fb_in, g_in, fact, f"{root}/checkpoint2")
    assert first <= out.count()
    assert_same(out, duck(d), FACT_SQL, rel=0, abs_=0)


def test_compaction_keeps_totals(spark):
    d = data_dir("odd")
    con = duck(d)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pay_in = f"{root}/pay"
    paths = monitors.StreamPaths.under(f"{root}/totals/mrr")
    assert monitors.compact_updates(spark, paths, monitors.REVENUE_KEYS) is None
    step = _split_write(read_table(spark, d, "game_payments"), "payment_date", pay_in)
    next(step)
    monitors.mrr_monitor(spark, pay_in, paths)
    first = monitors.compact_updates(spark, paths, monitors.REVENUE_KEYS)
    assert first is not None
    next(step)
    out = monitors.mrr_monitor(spark, pay_in, paths)
    assert_same(out, con, MRR_SQL)
    second = monitors.compact_updates(spark, paths, monitors.REVENUE_KEYS)
    assert second > first
    assert monitors.compact_updates(spark, paths, monitors.REVENUE_KEYS) == second
    agg_schema = monitors.revenue_aggregate(read_table(spark, d, "game_payments")).schema
    current = monitors.latest_rows(spark, paths.updates, monitors.REVENUE_KEYS, agg_schema)
    assert_same(monitors.monthly_revenue_from_users(current), con, MRR_SQL)


def test_stopped_load_resumes_at_the_next_day(spark, monkeypatch):
    d = data_dir("odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fb, google = read_table(spark, d, "fb_ads_daily"), read_table(spark, d, "google_ads_daily")
    days = [r[0] for r in fb.select(F.to_date("loaded_at").alias("day")).distinct().orderBy("day").limit(5).collect()]
    con = duck(d)
    for day in days:  # one export file per load day
        for name, table in (("fb", fb), ("google", google)):
            (table.where(F.to_date("loaded_at").eqNullSafe(F.lit(day))).coalesce(1)
             .write.mode("append").parquet(f"{root}/{name}"))
    merged, merge = [], incremental.merge_into_fact

    def merge_until(stop_at):
        def run(batch, path):
            if len(merged) == stop_at:
                raise RuntimeError("stopped")
            merged.append(merge(batch, path))
        return run

    def load():
        return incremental.incremental_load(spark, f"{root}/fb", f"{root}/google", f"{root}/fact", f"{root}/state", 1)
    monkeypatch.setattr(incremental, "merge_into_fact", merge_until(2))
    with pytest.raises(Exception, match="stopped"):
        load()
    assert len(merged) == 2
    monkeypatch.setattr(incremental, "merge_into_fact", merge_until(None))
    fact = load()
    assert len(merged) == len(days)
    known = ", ".join(f"DATE '{day}'" for day in days if day) or "NULL"
    null_day = " OR loaded_at IS NULL" if None in days else ""
    assert_same(fact, con, f"SELECT * FROM ({FACT_SQL}) WHERE CAST(loaded_at AS DATE) IN ({known}){null_day}", rel=0, abs_=0)


def test_rows_without_load_time_are_stored_once(spark, tmp_path):
    # Made-up rows, sent twice.
    rows = incremental.facebook_fact_rows(read_table(spark, data_dir("odd"), "fb_ads_daily")).limit(3)
    batch = rows.withColumn("loaded_at", F.when(F.monotonically_increasing_id() > 0, F.col("loaded_at")))
    batch = spark.createDataFrame(batch.collect(), batch.schema)
    for _ in range(2):
        incremental.merge_into_fact(batch, str(tmp_path / "fact"))
    assert incremental.read_fact(spark, str(tmp_path / "fact")).count() == batch.distinct().count()
