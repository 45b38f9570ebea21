"""Running totals kept current by Structured Streaming.

Three monitors read their raw tables as file streams and keep totals that
always equal the batch answer over everything that has arrived, however
late a row comes:

* ``ads_spend_stream`` - spend, impressions, clicks and value per platform
  and ad day over both ad platforms;
* ``mrr_stream`` - revenue, paying users and payments per month and game;
* ``ab_conversion_stream`` - users, conversions and conversion rate per arm,
  exact repeats dropped across the whole stream.

No watermark is set: late rows must update old days and months, so state
is kept for every group.  The groups are the report's own keys (days,
months, arms) except where an exact distinct count needs finer state:
paying users and exposed users are counted from per-user groups.

Each micro-batch's changed groups (update output mode) are appended to an
update log partitioned by batch id.  Spark's checkpoint makes offsets and
state exactly-once; a micro-batch that is re-run after a failure writes
rows equal to its first attempt, so reading the log as "the row from the
highest batch per key" gives the same totals whether a batch was written
once or twice, and a restart from the checkpoint neither loses nor double
counts rows.  ``compact_updates`` snapshots the current totals so that
reads skip the log's history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricweave.functions.dates import month_start
from metricweave.sources.schemas import AB_TEST_USERS, FB_ADS_DAILY, GAME_PAYMENTS, GOOGLE_ADS_DAILY
from metricweave.sources.sinks import fresh_table_path
from metricweave.sources.tables import table_path

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class StreamPaths:
    """Where a monitor keeps its progress: the checkpoint and the update log.

    Re-using the same paths resumes a stopped monitor."""

    checkpoint: str
    updates: str

    @staticmethod
    def under(root: str) -> "StreamPaths":
        root = root.rstrip("/")
        return StreamPaths(checkpoint=f"{root}/checkpoint", updates=f"{root}/updates")

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamPaths":
        return StreamPaths.under(fresh_table_path(spark, name))


def _stream_path(spark: SparkSession, path: str) -> str:
    """A file stream watches a folder.  A single file is watched through a
    glob that matches only its own name in its folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or fs.getFileStatus(hpath).isDirectory():
        return path
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/[{name[0]}]{name[1:]}"


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def _append_updates(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy(BATCH_COLUMN).parquet(path))
    return write


def run_updates(aggregated: DataFrame, paths: StreamPaths, once: bool = True,
                processing_time: str | None = None, name: str | None = None):
    """Starts the streaming aggregate writing changed groups to the update
    log.  With ``once`` it processes everything available and returns after
    the last micro-batch; otherwise it returns the running query."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(_append_updates(paths.updates)))
    if name:
        writer = writer.queryName(name)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _snapshots_path(updates: str) -> str:
    return f"{updates.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, updates: str) -> tuple[str, int] | None:
    """The newest snapshot folder and the last batch id it covers."""
    root = _snapshots_path(updates)
    if not _path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [st.getPath().getName() for st in fs.listStatus(hpath)
            if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    ids = [int(n.split("=", 1)[1]) for n in done if n.startswith("upto=")]
    if not ids:
        return None
    last = max(ids)
    return f"{root}/upto={last}", last


def latest_rows(spark: SparkSession, updates: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Current value of every group: its row from the highest batch id.

    Reads the newest snapshot (see ``compact_updates``) and only the log
    batches after it, so the cost follows the groups and the recent
    batches, not the whole history.  ``schema`` is the aggregate's schema,
    used when nothing was written."""
    if not _path_exists(spark, updates):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(updates)
    snap = _latest_snapshot(spark, updates)
    if snap is not None:
        path, last = snap
        log = (spark.read.parquet(path).select(*log.columns)
               .unionByName(log.where(F.col(BATCH_COLUMN) > last)))
    values = [c for c in log.columns if c not in list(keys) + [BATCH_COLUMN]]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def compact_updates(spark: SparkSession, paths: StreamPaths, keys: Sequence[str]) -> int | None:
    """Writes the current value of every group, with its batch id, as a new
    snapshot covering the log up to its last batch; returns that batch id.

    The snapshot goes to a new folder (``upto=<batch>``) and nothing is
    deleted, so a compaction that fails half-way leaves no trace a reader
    would use: only folders with a completed write count."""
    if not _path_exists(spark, paths.updates):
        return None
    log = spark.read.parquet(paths.updates)
    last = log.select(F.max(BATCH_COLUMN)).first()[0]
    snap = _latest_snapshot(spark, paths.updates)
    if last is None or (snap is not None and snap[1] >= last):
        return None if last is None else snap[1]
    values = [c for c in log.columns if c not in list(keys) + [BATCH_COLUMN]]
    base = log.where(F.col(BATCH_COLUMN) <= last)
    if snap is not None:
        base = (spark.read.parquet(snap[0]).select(*log.columns)
                .unionByName(base.where(F.col(BATCH_COLUMN) > snap[1])))
    current = base.groupBy(*keys).agg(F.max_by(F.struct(*values, BATCH_COLUMN), BATCH_COLUMN).alias("__v"))
    (current.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values + [BATCH_COLUMN]])
     .write.mode("errorifexists").parquet(f"{_snapshots_path(paths.updates)}/upto={last}"))
    return int(last)


# --------------------------------------------------------------------------
# ad spend per platform and day


SPEND_KEYS = ["platform", "ad_date"]
SPEND_MEASURES = ["spend", "impressions", "clicks", "value"]


def _platform_rows(df: DataFrame, platform: str) -> DataFrame:
    return df.select(F.lit(platform).alias("platform"), "ad_date",
                     *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in SPEND_MEASURES])


def spend_aggregate(fb: DataFrame, google: DataFrame) -> DataFrame:
    """Rows and summed measures per platform and day (stream or batch)."""
    rows = _platform_rows(fb, "facebook").unionByName(_platform_rows(google, "google"))
    return rows.groupBy(*SPEND_KEYS).agg(F.count(F.lit(1)).alias("rows"),
                                         *[F.sum(m).alias(m) for m in SPEND_MEASURES])


def ads_spend_monitor(spark: SparkSession, fb_path: str, google_path: str, paths: StreamPaths,
                      once: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams both daily ad tables into the running spend totals and
    returns the totals as they stand after the run."""
    agg = spend_aggregate(file_stream(spark, fb_path, FB_ADS_DAILY, max_files_per_trigger),
                          file_stream(spark, google_path, GOOGLE_ADS_DAILY, max_files_per_trigger))
    run_updates(agg, paths, once=once)
    return latest_rows(spark, paths.updates, SPEND_KEYS, agg.schema).select(
        *SPEND_KEYS, "rows", *SPEND_MEASURES)


# --------------------------------------------------------------------------
# monthly revenue per game


REVENUE_KEYS = ["month", "game_name", "user_id"]


def revenue_aggregate(payments: DataFrame) -> DataFrame:
    """Revenue and payment count per month, game and paying user."""
    kept = payments.where(F.col("user_id").isNotNull()).select(
        month_start("payment_date").alias("month"), "game_name", "user_id",
        F.coalesce(F.col("revenue_amount_usd"), F.lit(0).cast("decimal(18,2)")).alias("amount"))
    return kept.groupBy(*REVENUE_KEYS).agg(F.sum("amount").alias("revenue"),
                                           F.count(F.lit(1)).alias("payments"))


def monthly_revenue_from_users(per_user: DataFrame) -> DataFrame:
    """Per month and game: revenue, distinct paying users and payments."""
    return per_user.groupBy("month", "game_name").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("paid_users"),
        F.sum("payments").cast("bigint").alias("payments"))


def mrr_monitor(spark: SparkSession, payments_path: str, paths: StreamPaths, once: bool = True,
                max_files_per_trigger: int | None = None) -> DataFrame:
    agg = revenue_aggregate(file_stream(spark, payments_path, GAME_PAYMENTS, max_files_per_trigger))
    run_updates(agg, paths, once=once)
    return monthly_revenue_from_users(latest_rows(spark, paths.updates, REVENUE_KEYS, agg.schema))


# --------------------------------------------------------------------------
# A/B conversions per arm


ARMS = ["a", "b"]


def conversion_aggregate(exposures: DataFrame) -> DataFrame:
    """Distinct exposure rows rolled up per arm and user (conversions summed)."""
    distinct = exposures.dropDuplicates(["user_id", "exposure_ts", "test_group", "conversion"])
    arms = distinct.select("user_id", F.lower(F.trim("test_group")).alias("test_group"),
                           "conversion").where(F.col("test_group").isin(ARMS))
    return arms.groupBy("test_group", "user_id").agg(
        F.coalesce(F.sum("conversion"), F.lit(0)).cast("bigint").alias("conversions"))


def arm_rates_from_users(per_user: DataFrame) -> DataFrame:
    spark = per_user.sparkSession
    arms = spark.createDataFrame([(a,) for a in ARMS], "test_group string")
    totals = per_user.groupBy("test_group").agg(F.count(F.lit(1)).alias("users"),
                                                F.sum("conversions").alias("conversions"))
    out = F.broadcast(arms).join(totals, "test_group", "left")
    users = F.coalesce(F.col("users"), F.lit(0).cast("bigint"))
    conv = F.coalesce(F.col("conversions"), F.lit(0)).cast("bigint")
    return out.select("test_group", users.alias("users"), conv.alias("conversions"),
                      F.when(users > 0, conv / users).alias("conversion_rate"))


def ab_conversion_monitor(spark: SparkSession, ab_path: str, paths: StreamPaths, once: bool = True,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    agg = conversion_aggregate(file_stream(spark, ab_path, AB_TEST_USERS, max_files_per_trigger))
    run_updates(agg, paths, once=once)
    return arm_rates_from_users(latest_rows(spark, paths.updates, ["test_group", "user_id"], agg.schema))


# --------------------------------------------------------------------------
# jobs over a data folder: each runs its monitor from scratch over the
# folder's tables and returns the final totals


def ads_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads_spend_monitor(spark, table_path(data_dir, "fb_ads_daily"),
                             table_path(data_dir, "google_ads_daily"),
                             StreamPaths.fresh(spark, "ads_spend_stream"))


def mrr_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return mrr_monitor(spark, table_path(data_dir, "game_payments"),
                       StreamPaths.fresh(spark, "mrr_stream"))


def ab_conversion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return ab_conversion_monitor(spark, table_path(data_dir, "ab_test_users"),
                                 StreamPaths.fresh(spark, "ab_conversion_stream"))
