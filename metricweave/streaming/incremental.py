"""Incremental, idempotent load of the daily ad exports into one fact table.

Both platforms' exports are mapped to one row layout (the platform, both
id and name columns with the other platform's left NULL, the six measures
as stored with Google's conversions as leads, the URL parameters and the
load time).  The fact table is Parquet partitioned by ``load_date``, the
calendar day of ``loaded_at``.

Merging a batch never duplicates: the batch's distinct rows are anti-joined,
with NULLs compared as equal, against the fact rows of the same load days
only (partition pruning keeps the merge proportional to the batch, not to
the table), and only rows not yet present are appended.  Re-running a
batch therefore appends nothing, and a batch that re-sends old rows only
adds what is new.  Nothing is ever overwritten or deleted.

New exports arrive as files; a file stream with a checkpoint feeds them to
the merge one micro-batch at a time, so a stopped load resumes at the first
batch not yet merged.  A batch that was merged but not yet recorded in the
checkpoint is merged again on restart, which the anti-join makes harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.sources.schemas import FB_ADS_DAILY, GOOGLE_ADS_DAILY
from metricweave.sources.sinks import fresh_table_path
from metricweave.streaming.monitors import _path_exists, file_stream

FACT_COLUMNS = ["platform", "ad_date", "campaign_id", "campaign_name", "adset_id", "adset_name",
                "spend", "impressions", "reach", "clicks", "leads", "value", "url_parameters",
                "loaded_at"]
PARTITION_COLUMN = "load_date"


def facebook_fact_rows(fb: DataFrame) -> DataFrame:
    return fb.select(F.lit("facebook").alias("platform"), "ad_date", "campaign_id",
                     F.lit(None).cast("string").alias("campaign_name"), "adset_id",
                     F.lit(None).cast("string").alias("adset_name"), "spend", "impressions",
                     "reach", "clicks", "leads", "value", "url_parameters", "loaded_at")


def google_fact_rows(google: DataFrame) -> DataFrame:
    return google.select(F.lit("google").alias("platform"), "ad_date",
                         F.lit(None).cast("bigint").alias("campaign_id"), "campaign_name",
                         F.lit(None).cast("bigint").alias("adset_id"), "adset_name", "spend",
                         "impressions", "reach", "clicks", F.col("conversions").alias("leads"),
                         "value", "url_parameters", "loaded_at")


def merge_into_fact(batch: DataFrame, fact_path: str) -> int:
    """Appends the batch's rows that the fact table does not hold yet.

    Returns the number of load days the batch touched.  Rows are clustered
    by load day before the write (a rebalance, which adaptive execution
    splits when one day is much larger than the rest), so each day gets a
    few well-sized files instead of one small file per task."""
    spark = batch.sparkSession
    load_date = F.to_date("loaded_at").alias(PARTITION_COLUMN)
    # The load days of one batch: a short list (one per day of exports),
    # from a partial aggregate that ships one row per day and task.
    days = [r[0] for r in batch.select(load_date).distinct().collect()]
    if not days:
        return 0
    rows = batch.select(*FACT_COLUMNS).distinct().withColumn(PARTITION_COLUMN, F.to_date("loaded_at"))
    new = rows
    if _path_exists(spark, fact_path):
        loaded = F.col(PARTITION_COLUMN).isin([day for day in days if day is not None])
        if None in days:
            loaded |= F.col(PARTITION_COLUMN).isNull()
        existing = spark.read.parquet(fact_path).where(loaded)
        cond = [rows[c].eqNullSafe(existing[c]) for c in FACT_COLUMNS + [PARTITION_COLUMN]]
        new = rows.join(existing, cond, "left_anti")
    (new.hint("rebalance", PARTITION_COLUMN)
     .write.mode("append").partitionBy(PARTITION_COLUMN).parquet(fact_path))
    return len(days)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


def incremental_load(spark: SparkSession, fb_path: str, google_path: str, fact_path: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merges every export file not yet loaded into the fact table and
    returns the fact table.  Call again with the same paths to load the
    exports that arrived since, or to go on after a stop.  With one export file per
    day, ``max_files_per_trigger=1`` merges day by day."""
    fb = facebook_fact_rows(file_stream(spark, fb_path, FB_ADS_DAILY, max_files_per_trigger))
    google = google_fact_rows(file_stream(spark, google_path, GOOGLE_ADS_DAILY, max_files_per_trigger))
    query = (fb.unionByName(google).writeStream.outputMode("append")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, _: merge_into_fact(batch, fact_path))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_fact(spark, fact_path)


def ads_daily_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the folder's two daily ad tables into a new fact table."""
    root = fresh_table_path(spark, "ads_daily_fact")
    return incremental_load(spark, f"{data_dir.rstrip('/')}/fb_ads_daily.parquet",
                            f"{data_dir.rstrip('/')}/google_ads_daily.parquet",
                            f"{root}/fact", f"{root}/checkpoint")
