"""Ad performance reports against their reference SQL."""

import pytest
from helpers import assert_same, data_dir, duck

from metricweave.plans import ads
from metricweave.plans import ads_sql as q

CASES = [
    ("daily_campaign_report", ads.daily_campaign_report_job, q.DAILY_CAMPAIGN_REPORT_SQL),
    ("monthly_kpi_change", ads.monthly_kpi_change_job, q.MONTHLY_KPI_CHANGE_SQL),
    ("fb_ads_matched", ads.fb_ads_matched_job, q.FB_ADS_MATCHED_SQL),
    ("ads_unified", ads.ads_unified_job, q.ADS_UNIFIED_SQL),
    ("monthly_campaign_report", ads.monthly_campaign_report_job, q.MONTHLY_CAMPAIGN_REPORT_SQL),
    ("utm_campaign_extract", ads.utm_campaign_extract_job, q.UTM_CAMPAIGN_EXTRACT_SQL),
    ("platform_comparison", ads.platform_comparison_job, q.PLATFORM_COMPARISON_SQL),
    ("rank_campaigns", ads.rank_campaigns_job, q.RANK_CAMPAIGNS_SQL),
    ("ads_orphan_audit", ads.ads_orphan_audit_job, q.ADS_ORPHAN_AUDIT_SQL),
    ("campaign_rankings", ads.campaign_rankings_job, q.CAMPAIGN_RANKINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql, rel=0, abs_=0)


def test_utm_extraction_rules(spark):
    from pyspark.sql import functions as F
    from metricweave.functions.text import utm_campaign_clean, utm_campaign_raw
    cases = [("utm_campaign=a#b", "a", "a"), ("UTM_CAMPAIGN=a", None, None),
             ("utm_campaign=&x=1", None, None), ("x=1&utm_campaign=NaN", "NaN", None),
             ("utm_campaign=Sale&utm_campaign=Other", "Sale", "sale"),
             ("utm_campaign=%D0%BF", "%D0%BF", "%d0%bf"), (None, None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "u string")
    got = df.select(utm_campaign_raw("u"), utm_campaign_clean("u")).collect()
    assert [(r[0], r[1]) for r in got] == [(c[1], c[2]) for c in cases]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weekly_totals_are_those_of_the_days(spark, folder):
    from pyspark.sql import functions as F
    totals = ["total_spend", "total_impressions", "total_clicks", "total_value"]
    week = F.date_sub("ad_date", F.weekday("ad_date")).alias("ad_week")
    days = ads.daily_campaign_report_job(spark, data_dir(folder)).groupBy(week, "campaign_name").agg(*[F.sum(t).alias(t) for t in totals])
    weeks = ads.weekly_campaign_report_job(spark, data_dir(folder)).select("ad_week", "campaign_name", *totals)
    assert sorted(map(repr, weeks.collect())) == sorted(map(repr, days.collect()))
