"""Exploration of the flat ads export: the tables behind its charts.

The export (``fb_ads_report``) stores its date as text.  A date counts only
when it is a real calendar date written ``yyyy-MM-dd``; anything else is
missing.  Ingestion sets such rows aside in a quarantine table, keeping the
original text, so they can be inspected and re-sent.

The chart tables split in two:

* one calendar year (2021 by default): daily spend, daily mean ROMI,
  per-campaign totals and ROMI box plots;
* the whole export: ROMI histogram, the correlation heat map, its extremes,
  the value-on-spend fit and its bootstrap band.

Every table is one or two grouped aggregates over the export, so a scan
with partial aggregation does the heavy lifting; quantiles for box plots
use the bracketing operator that never holds a campaign in one buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from metricweave.functions.dates import strict_date
from metricweave.operators.correlation import correlation_extremes as _extremes
from metricweave.operators.correlation import correlation_matrix as _matrix
from metricweave.operators.correlation import linear_fit
from metricweave.operators.descriptive import box_stats, histogram
from metricweave.operators.resampling import bootstrap_line_band
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table

REPORT_YEAR = 2021

# Numeric columns of the export, in the order the heat map shows them; the
# date enters as days since 1970-01-01.
NUMERIC_COLUMNS = ["ad_date", "total_spend", "total_impressions", "total_clicks", "total_value",
                   "cpc", "cpm", "ctr", "romi"]


def ad_day(report: DataFrame) -> Column:
    """``ad_date`` as a date: as it is in the ingested table, parsed from the raw export's
    text (NULL when unreadable)."""
    return F.col("ad_date") if isinstance(report.schema["ad_date"].dataType, DateType) else strict_date("ad_date")


def in_year(report: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Rows of one calendar year, by their parsed date, on a half-open range."""
    d = ad_day(report)
    return report.where((d >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                        & (d < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))) \
        .withColumn("ad_date", d)


def daily_spend(report: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Spend per day of ``year``; a day whose spends are all missing has 0."""
    return in_year(report, year).groupBy("ad_date").agg(
        F.coalesce(F.sum("total_spend"), F.lit(0.0)).alias("total_spend"))


def daily_mean_romi(report: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Plain mean of the stored ROMI per day of ``year`` (each row weighs once)."""
    return in_year(report, year).groupBy("ad_date").agg(F.avg("romi").alias("mean_romi"))


def campaign_summary(report: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Rows, total spend and mean stored ROMI per campaign in ``year``.

    The mean of per-row ROMI is what the chart shows; the ratio-of-sums ROMI
    is in the ad performance reports."""
    return in_year(report, year).groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("total_spend"), F.lit(0.0)).alias("total_spend"),
        F.avg("romi").alias("mean_romi"))


def romi_box_stats(report: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count of ROMI per campaign."""
    return box_stats(in_year(report, year), "romi", ["campaign_name"])


def romi_histogram(report: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ROMI over the whole export."""
    return histogram(report, "romi", bins).select(
        F.col("bin").cast("int").alias("bin"), "lower", "upper", "count")


def numeric_view(report: DataFrame) -> DataFrame:
    """The export's numeric columns, the date as days since 1970-01-01."""
    return report.select(
        F.unix_date(ad_day(report)).cast("double").alias("ad_date"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS[1:]])


def correlation_matrix(report: DataFrame) -> DataFrame:
    """Pairwise-complete Pearson r for every ordered pair of numeric columns."""
    return _matrix(numeric_view(report), NUMERIC_COLUMNS)


def correlation_extremes(report: DataFrame, target: str = "total_value") -> DataFrame:
    """The columns most and least correlated with ``target``."""
    others = [c for c in NUMERIC_COLUMNS if c != target]
    return _extremes(_matrix(numeric_view(report), [target] + others), target)


def value_spend_fit(report: DataFrame) -> DataFrame:
    """Least-squares line of total value on total spend."""
    return linear_fit(report, "total_spend", "total_value")


def regression_band(report: DataFrame, grid: int = 100, replicates: int = 1000,
                    seed: int = 0) -> DataFrame:
    """The value-on-spend line on a grid with a 95% bootstrap band."""
    return bootstrap_line_band(report, "total_spend", "total_value", grid=grid,
                               replicates=replicates, seed=seed)


# --------------------------------------------------------------------------
# jobs over a data folder


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fb_ads_report")


def ingest_report(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the export into parsed rows and quarantined rows.

    The quarantine keeps every column as read, the unreadable date text in
    ``ad_date_text``."""
    parsed = strict_date("ad_date")
    good = report.where(parsed.isNotNull()).withColumn("ad_date", parsed)
    bad = report.where(parsed.isNull()).select(
        F.col("ad_date").alias("ad_date_text"), *[c for c in report.columns if c != "ad_date"])
    return good, bad


def ads_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the export with its declared schema, writes unreadable-date rows
    to the ``ads_report_quarantine`` table and the parsed rows to
    ``ads_report``, and returns the parsed table."""
    good, bad = ingest_report(_report(spark, data_dir))
    write_table(bad, "ads_report_quarantine")
    return write_table(good, "ads_report")


def daily_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_spend(_report(spark, data_dir))


def daily_mean_romi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_mean_romi(_report(spark, data_dir))


def campaign_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_summary(_report(spark, data_dir))


def romi_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return romi_box_stats(_report(spark, data_dir))


def romi_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return romi_histogram(_report(spark, data_dir))


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_matrix(_report(spark, data_dir))


def correlation_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_extremes(_report(spark, data_dir))


def value_spend_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_spend_fit(_report(spark, data_dir))


def regression_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_band(_report(spark, data_dir))


def _table_index(written: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
             for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ads_exploration_report(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Runs the whole exploration: ingests the export once (parsed table and
    quarantine), then writes every chart table from these two and returns an
    index of the written tables with their row counts.

    Reading the written parsed table back cuts the lineage, so each chart
    scans compact Parquet instead of re-parsing the text export."""
    good, bad = ingest_report(_report(spark, data_dir))
    written = {"ads_report_quarantine": write_table(bad, "ads_report_quarantine")}
    parsed = write_table(good, "ads_report")
    written["ads_report"] = parsed
    # Charts of the whole export also count the rows whose date cannot be read.
    undated = written["ads_report_quarantine"].drop("ad_date_text").withColumn("ad_date", F.lit(None).cast("date"))
    whole = parsed.unionByName(undated)
    builders: dict[str, DataFrame] = {
        "daily_spend": daily_spend(parsed, year),
        "daily_mean_romi": daily_mean_romi(parsed, year),
        "campaign_summary": campaign_summary(parsed, year),
        "romi_box_stats": romi_box_stats(parsed, year),
        "romi_histogram": romi_histogram(whole),
        "correlation_matrix": correlation_matrix(whole),
        "correlation_extremes": correlation_extremes(whole),
        "value_spend_fit": value_spend_fit(whole),
        "regression_band": regression_band(whole),
    }
    for name, df in builders.items():
        written[name] = write_table(df, name)
    return _table_index(written)
