"""Writing result tables.

Jobs write their results as Parquet tables under the session's shared
folder (or ``metricweave.tables.dir`` when set).  Each write goes to a fresh
folder, so nothing that already exists is ever replaced, and the returned
DataFrame reads the written table back, which also cuts the lineage.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.session import shared_dir


def tables_root(spark: SparkSession) -> str:
    configured = spark.conf.get("metricweave.tables.dir", None)
    return (configured or f"{shared_dir(spark)}/tables").rstrip("/")


def fresh_table_path(spark: SparkSession, name: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{tables_root(spark)}/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, name: str, order_by: list[str] | None = None,
                partition_by: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and return it read back.

    ``order_by`` sorts the output files (a range-partitioned sort, NULLs
    last as SQL reports list them), for reports that readers page through
    in key order.  The returned frame is
    not re-sorted: a scan packs files by size, so a reader that needs rows
    in order sorts them itself.
    """
    spark = df.sparkSession
    target = path or fresh_table_path(spark, name)
    out = df.orderBy(*[F.asc_nulls_last(c) for c in order_by]) if order_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target).select(*df.columns)
