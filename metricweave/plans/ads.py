"""Cross-platform advertising performance.

Facebook delivery (``fb_ads_daily`` with its ad set and campaign lists) and
Google delivery (``google_ads_daily``, denormalised) are conformed to one
fact, then rolled up into CPC, CPM, CTR and ROMI reports.

Two ways to conform Facebook rows, both kept because they answer different
questions:

* **matched** - through the row's ad set and *that ad set's* campaign,
  inner joins, so rows with an unknown ad set or campaign are dropped;
* **unified** - every row kept, names looked up through the row's *own*
  campaign id and ad set id with left joins.

Scale notes.  The campaign and ad set lists grow with the business, so
their joins carry no broadcast hint: adaptive execution measures each list
at run time and broadcasts it only while it stays under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides
on the id.  All
reports are sums, so partial aggregation runs before every shuffle and a
hot campaign costs no more than a cold one.  KPIs are computed on the
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricweave.functions.dates import month_start
from metricweave.functions.money import percent_change, ratio_2dp
from metricweave.functions.text import utm_campaign_clean, utm_campaign_raw
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table

MEASURES = ["spend", "impressions", "reach", "clicks", "leads", "value"]


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias(name)


def facebook_measures(fb_daily: DataFrame) -> DataFrame:
    """Facebook rows with the six measures zero-filled."""
    return fb_daily.select(
        F.lit("facebook").alias("platform"), "ad_date", "campaign_id", "adset_id",
        *[_zero(m) for m in MEASURES], "url_parameters")


def google_measures(google_daily: DataFrame, fill_reach: bool = True) -> DataFrame:
    """Google rows with conversions as leads and measures zero-filled."""
    return google_daily.select(
        F.lit("google").alias("platform"), "ad_date", "campaign_name", "adset_name",
        _zero("spend"), _zero("impressions"),
        _zero("reach") if fill_reach else F.lit(None).cast("bigint").alias("reach"),
        _zero("clicks"), F.coalesce(F.col("conversions"), F.lit(0).cast("bigint")).alias("leads"),
        _zero("value"), "url_parameters")


def unify_ads_matched(fb_daily: DataFrame, adsets: DataFrame, campaigns: DataFrame,
                      google_daily: DataFrame) -> DataFrame:
    """Row-level fact from both platforms; a Facebook row is kept only when its
    ad set is known and that ad set's campaign is known."""
    sets = adsets.select("adset_id", "adset_name", F.col("campaign_id").alias("set_campaign_id"))
    names = campaigns.select(F.col("campaign_id").alias("set_campaign_id"), "campaign_name")
    fb = (facebook_measures(fb_daily).drop("campaign_id")
          .join(sets, "adset_id", "inner")
          .join(names, "set_campaign_id", "inner"))
    cols = ["platform", "ad_date", "campaign_name", "adset_name", *MEASURES, "url_parameters"]
    google = google_measures(google_daily, fill_reach=False).select(
        "platform", "ad_date", "campaign_name",
        F.lit(None).cast("string").alias("adset_name"),
        "spend", "impressions", "reach", "clicks", "leads", "value", "url_parameters")
    return fb.select(*cols).unionByName(google.select(*cols))


def unify_ads_all(fb_daily: DataFrame, adsets: DataFrame, campaigns: DataFrame,
                  google_daily: DataFrame) -> DataFrame:
    """Row-level fact with every Facebook row kept, names from the row's own
    campaign and ad set ids, and the month added."""
    names = campaigns.select("campaign_id", "campaign_name")
    sets = adsets.select("adset_id", "adset_name")
    fb = (facebook_measures(fb_daily)
          .join(names, "campaign_id", "left")
          .join(sets, "adset_id", "left"))
    cols = ["platform", "ad_date", "campaign_name", "adset_name", *MEASURES, "url_parameters"]
    both = fb.select(*cols).unionByName(google_measures(google_daily).select(*cols))
    return both.select("platform", "ad_date", month_start("ad_date").alias("ad_month"),
                       *cols[2:])


def all_ad_rows(fb_daily: DataFrame, google_daily: DataFrame) -> DataFrame:
    """Every delivery row of both platforms, no lookups: platform, date,
    zero-filled measures and the URL parameters."""
    cols = ["platform", "ad_date", *MEASURES, "url_parameters"]
    return (facebook_measures(fb_daily).select(*cols)
            .unionByName(google_measures(google_daily).select(*cols)))


def kpi_totals(df: DataFrame, keys: list[str], with_leads: bool = False) -> DataFrame:
    """Sums of spend, impressions, clicks and value by ``keys`` (NULL keys are
    groups), with CPC, CPM, CTR and ROMI computed exactly on the totals."""
    sums = [F.sum("spend").alias("total_spend"), F.sum("impressions").alias("total_impressions"),
            F.sum("clicks").alias("total_clicks"), F.sum("value").alias("total_value")]
    if with_leads:
        sums.append(F.sum("leads").alias("total_leads"))
    agg = df.groupBy(*keys).agg(*sums)
    return agg.select("*", *kpi_columns())


def kpi_columns() -> list[Column]:
    spend, imps = F.col("total_spend"), F.col("total_impressions")
    clicks, value = F.col("total_clicks"), F.col("total_value")
    return [
        ratio_2dp(spend, clicks).alias("cpc"),
        ratio_2dp(spend, imps, 1000).alias("cpm"),
        ratio_2dp(clicks, imps, 100).alias("ctr"),
        ratio_2dp(value - spend, spend, 100).alias("romi"),
    ]


REPORT_COLUMNS = ["total_spend", "total_impressions", "total_clicks", "total_value",
                  "cpc", "cpm", "ctr", "romi"]


def daily_campaign_report(fb_daily: DataFrame, adsets: DataFrame, campaigns: DataFrame,
                          google_daily: DataFrame) -> DataFrame:
    """Daily totals and KPIs per campaign name and cleaned UTM campaign, over
    matched Facebook rows and all Google rows."""
    ads = unify_ads_matched(fb_daily, adsets, campaigns, google_daily).select(
        "ad_date", "campaign_name", utm_campaign_clean("url_parameters").alias("utm_campaign"),
        *MEASURES)
    rep = kpi_totals(ads, ["ad_date", "campaign_name", "utm_campaign"])
    return rep.select("ad_date", "campaign_name", "utm_campaign", *REPORT_COLUMNS)


def weekly_campaign_report(fb_daily: DataFrame, adsets: DataFrame, campaigns: DataFrame,
                           google_daily: DataFrame) -> DataFrame:
    """Weekly totals and KPIs per campaign name, over the rows of the daily report.

    A week is named by its Monday."""
    ads = unify_ads_matched(fb_daily, adsets, campaigns, google_daily).select(
        F.date_trunc("week", "ad_date").cast("date").alias("ad_week"), "campaign_name", *MEASURES)
    rep = kpi_totals(ads, ["ad_week", "campaign_name"])
    return rep.select("ad_week", "campaign_name", *REPORT_COLUMNS)


def monthly_campaign_report(fb_daily: DataFrame, google_daily: DataFrame) -> DataFrame:
    """Monthly totals and KPIs per raw UTM campaign, over all rows of both
    platforms (no lookups needed, so no joins)."""
    ads = all_ad_rows(fb_daily, google_daily).select(
        month_start("ad_date").alias("ad_month"),
        utm_campaign_raw("url_parameters").alias("utm_campaign"), *MEASURES)
    rep = kpi_totals(ads, ["ad_month", "utm_campaign"])
    return rep.select("ad_month", "utm_campaign", *REPORT_COLUMNS)


def monthly_kpi_change(fb_daily: DataFrame, google_daily: DataFrame) -> DataFrame:
    """The monthly report plus the change of the rounded CPM, CTR and ROMI
    against the campaign's previous observed month.  The window runs over
    the aggregated report, partitioned by campaign."""
    rep = monthly_campaign_report(fb_daily, google_daily)
    w = Window.partitionBy("utm_campaign").orderBy("ad_month")
    out = rep.select(
        "ad_month", "utm_campaign", "total_spend", "total_impressions", "total_clicks",
        "total_value", "ctr", "cpc", "cpm", "romi",
        *[F.lag(k).over(w).alias(f"prev_{k}") for k in ("cpm", "ctr", "romi")])
    return out.select(
        "ad_month", "utm_campaign", "total_spend", "total_impressions", "total_clicks",
        "total_value", "cpc", "cpm", "ctr", "romi",
        *[percent_change(F.col(k), F.col(f"prev_{k}")).alias(f"{k}_diff_percentage")
          for k in ("cpm", "ctr", "romi")])


def utm_campaign_extract(fb_daily: DataFrame, google_daily: DataFrame) -> DataFrame:
    """Raw and cleaned UTM campaign per distinct URL parameter text, with the
    number of rows carrying it.  Texts are counted first, so the regex runs
    once per distinct text."""
    urls = (fb_daily.select("url_parameters")
            .unionByName(google_daily.select("url_parameters"))
            .where(F.col("url_parameters").isNotNull())
            .groupBy("url_parameters").agg(F.count(F.lit(1)).alias("rows")))
    return urls.select("url_parameters",
                       utm_campaign_raw("url_parameters").alias("utm_raw"),
                       utm_campaign_clean("url_parameters").alias("utm_clean"),
                       "rows")


def platform_comparison(fb_daily: DataFrame, google_daily: DataFrame) -> DataFrame:
    """Totals and KPIs of Facebook against Google over the whole period."""
    rep = kpi_totals(all_ad_rows(fb_daily, google_daily), ["platform"], with_leads=True)
    platforms = fb_daily.sparkSession.createDataFrame([("facebook",), ("google",)], "platform string")
    zero = F.lit(0).cast("bigint")
    totals = ["total_spend", "total_impressions", "total_clicks", "total_value", "total_leads"]
    return F.broadcast(platforms).join(rep, "platform", "left").select(
        "platform", *[F.coalesce(F.col(t), zero).alias(t) for t in totals],
        "cpc", "cpm", "ctr", "romi")


def rank_campaigns(fb_daily: DataFrame, adsets: DataFrame, campaigns: DataFrame,
                   google_daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the highest ROMI over the whole period.

    ``orderBy().limit()`` is planned as a top-k (TakeOrderedAndProject), so
    only k rows per task reach the final merge; ranks are numbered on those
    k rows."""
    ads = (unify_ads_matched(fb_daily, adsets, campaigns, google_daily)
           .where(F.col("campaign_name").isNotNull()))
    totals = (ads.groupBy("platform", "campaign_name")
              .agg(F.sum("spend").alias("total_spend"), F.sum("value").alias("total_value"))
              .select("*", ratio_2dp(F.col("total_value") - F.col("total_spend"),
                                     F.col("total_spend"), 100).alias("romi"))
              .where(F.col("romi").isNotNull()))
    order = [F.desc("romi"), F.desc("total_spend"), F.asc("platform"), F.asc("campaign_name")]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "platform", "campaign_name", "total_spend", "total_value", "romi")


# Measures a campaign ranking can order by, with the column that holds each.
RANK_METRICS = {"spend": "total_spend", "romi": "romi", "ctr": "ctr"}


def campaign_totals(fb_daily: DataFrame, adsets: DataFrame, campaigns: DataFrame,
                    google_daily: DataFrame) -> DataFrame:
    """Whole-period totals, CTR and ROMI per platform and named campaign
    (matched Facebook rows and all Google rows)."""
    ads = (unify_ads_matched(fb_daily, adsets, campaigns, google_daily)
           .where(F.col("campaign_name").isNotNull()))
    return kpi_totals(ads, ["platform", "campaign_name"]).select(
        "platform", "campaign_name", "total_spend", "total_impressions", "total_clicks",
        "total_value", "ctr", "romi")


def rank_campaigns_by(totals: DataFrame, metric: str = "romi", k: int = 10,
                      worst: bool = False) -> DataFrame:
    """The ``k`` best (or worst) campaigns of ``campaign_totals`` by spend,
    ROMI or CTR; campaigns whose measure is undefined are left out.  Ties go
    to the larger spend, then platform and name.  A top-k, so each task
    keeps only k rows."""
    col = F.col(RANK_METRICS[metric])
    order = [col.asc() if worst else col.desc(), F.desc("total_spend"), F.asc("platform"),
             F.asc("campaign_name")]
    top = totals.where(col.isNotNull()).orderBy(*order).limit(k)
    return top.select(F.lit(metric).alias("metric"),
                      F.lit("worst" if worst else "best").alias("direction"),
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *totals.columns)


def campaign_rankings(fb_daily: DataFrame, adsets: DataFrame, campaigns: DataFrame,
                      google_daily: DataFrame, k: int = 10) -> DataFrame:
    """Best and worst ``k`` campaigns by spend, ROMI and CTR in one table.

    The campaign totals are one aggregate; the six rankings are top-k reads
    of that same aggregate, whose shuffle Spark reuses across them."""
    totals = campaign_totals(fb_daily, adsets, campaigns, google_daily)
    parts = [rank_campaigns_by(totals, metric, k, worst)
             for metric in RANK_METRICS for worst in (False, True)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ads_orphan_audit(fb_daily: DataFrame, adsets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Facebook rows whose ad set or campaign is unknown or disagrees."""
    known_campaigns = campaigns.select("campaign_id").distinct()
    set_ok = known_campaigns.select(F.col("campaign_id").alias("set_campaign_id"),
                                    F.lit(True).alias("set_campaign_known"))
    row_ok = known_campaigns.select("campaign_id", F.lit(True).alias("row_campaign_known"))
    sets = adsets.select("adset_id", F.col("campaign_id").alias("set_campaign_id"),
                         F.lit(True).alias("adset_known"))
    rows = (fb_daily.select("adset_id", "campaign_id", F.coalesce(F.col("spend"), F.lit(0)).alias("spend"))
            .join(sets, "adset_id", "left")
            .join(set_ok, "set_campaign_id", "left")
            .join(row_ok, "campaign_id", "left"))
    adset_known = F.col("adset_known").isNotNull()
    unknown_adset = ~adset_known
    adset_campaign_missing = adset_known & F.col("set_campaign_known").isNull()
    row_campaign_missing = F.col("row_campaign_known").isNull()
    mismatch = (adset_known & F.col("campaign_id").isNotNull() & F.col("set_campaign_id").isNotNull()
                & (F.col("campaign_id") != F.col("set_campaign_id")))
    matched = ~unknown_adset & ~adset_campaign_missing
    checks = [("all_rows", F.lit(True)), ("unknown_adset", unknown_adset),
              ("adset_campaign_missing", adset_campaign_missing),
              ("row_campaign_missing", row_campaign_missing),
              ("campaign_mismatch", mismatch), ("matched", matched)]
    agg = rows.agg(*[c for i, (_, cond) in enumerate(checks) for c in (
        F.count_if(cond).alias(f"r{i}"),
        F.coalesce(F.sum(F.when(cond, F.col("spend"))), F.lit(0)).cast("bigint").alias(f"s{i}"))])
    cells = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"r{i}").alias("rows"),
                               F.col(f"s{i}").alias("spend"))
                      for i, (name, _) in enumerate(checks)])
    return agg.select(F.explode(cells).alias("c")).select("c.check_name", "c.rows", "c.spend")


# --------------------------------------------------------------------------
# jobs over a data folder


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "fb_ads_daily"), read_table(spark, data_dir, "fb_adsets"),
            read_table(spark, data_dir, "fb_campaigns"), read_table(spark, data_dir, "google_ads_daily"))


def daily_campaign_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ad tables to the written daily report, ordered by date and campaign."""
    report = daily_campaign_report(*_tables(spark, data_dir))
    return write_table(report, "daily_campaign_report",
                       order_by=["ad_date", "campaign_name", "utm_campaign"])


def monthly_kpi_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily tables to the written month-over-month KPI report."""
    fb, _, _, google = _tables(spark, data_dir)
    return write_table(monthly_kpi_change(fb, google), "monthly_kpi_change",
                       order_by=["ad_month", "utm_campaign"])


def fb_ads_matched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unify_ads_matched(*_tables(spark, data_dir))


def ads_unified_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unify_ads_all(*_tables(spark, data_dir))


def weekly_campaign_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_campaign_report(*_tables(spark, data_dir))


def monthly_campaign_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fb, _, _, google = _tables(spark, data_dir)
    return monthly_campaign_report(fb, google)


def utm_campaign_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fb, _, _, google = _tables(spark, data_dir)
    return utm_campaign_extract(fb, google)


def platform_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fb, _, _, google = _tables(spark, data_dir)
    return platform_comparison(fb, google)


def rank_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_campaigns(*_tables(spark, data_dir))


def campaign_rankings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_rankings(*_tables(spark, data_dir))


def ads_orphan_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fb, adsets, campaigns, _ = _tables(spark, data_dir)
    return ads_orphan_audit(fb, adsets, campaigns)
