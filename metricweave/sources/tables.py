"""Scanning the raw tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data
folder.  Scans use the declared schema, so Catalyst can prune columns and
push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from metricweave.sources.csv_records import csv_records
from metricweave.sources.schemas import SCHEMAS

# Texts that pandas' CSV reader treats as missing by default.
PANDAS_MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Scan table ``name`` from ``data_dir`` with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read CSV files with a header, with pandas' missing-value rules.

    Every field is read as text, pandas' missing-value tokens become NULL,
    then columns are cast to ``schema`` when given; timestamps without a zone are UTC.
    Without a schema, columns of whole numbers become ``bigint`` and other numeric
    columns ``double``.  Texts may hold line breaks; a large file is still read by many
    tasks.  ``multiline=False`` rules them out and reads the files directly.  All files must
    have the same columns in the same order.
    """
    if multiline:
        names, records = csv_records(spark, path)
        schema_of_texts = StructType([StructField(name, StringType()) for name in _distinct_names(names)])
        fields = F.from_csv("text", schema_of_texts.toDDL(), {"escape": '"', "multiLine": "true"})
        raw = records.select(fields.alias("r")).select("r.*")
    else:
        raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    cleaned = raw.select([
        F.when(F.col(c).isin(PANDAS_MISSING_TOKENS), F.lit(None)).otherwise(F.col(c)).alias(c)
        for c in raw.columns
    ])
    if schema is not None:
        return cleaned.select([_typed(f).alias(f.name) for f in schema.fields])
    kinds = _numeric_types(cleaned)
    return cleaned.select([F.col(c).try_cast(kinds[c]).alias(c) if kinds[c] else F.col(c) for c in cleaned.columns])


def _distinct_names(header: list[str]) -> list[str]:
    """Column names as Spark gives them: ``_c`` and the place for an empty one, and the place
    added to names that occur more than once."""
    lower = [name.lower() for name in header]
    return [f"_c{i}" if not name else f"{name}{i}" if lower.count(name.lower()) > 1 else name for i, name in enumerate(header)]


def _typed(field: StructField) -> Column:
    text = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.coalesce(F.concat(text, F.lit("Z")).try_cast("timestamp"), text.cast("timestamp"))
    return text.cast(field.dataType)


def _numeric_types(df: DataFrame) -> dict[str, str | None]:
    """The number type that fits all of a text column, as pandas infers it, or None.

    A column's type must be fixed before the plan runs, so this is one
    aggregate pass over the data, the same pass Spark's own ``inferSchema``
    makes; it returns two flags per column to the driver."""
    def whole(c: str) -> Column:
        return F.col(c).rlike(r"^\s*[+-]?[0-9]+\s*$") & F.col(c).try_cast("bigint").isNotNull()

    flags = df.agg(*[F.array(F.bool_and(whole(c)), F.bool_and(F.col(c).try_cast("double").isNotNull() | F.col(c).isNull()))
                     .alias(c) for c in df.columns]).first()
    return {c: "bigint" if flags[c][0] else "double" if flags[c][1] else None for c in df.columns}


def preview(df: DataFrame, order_by: list[str] | str, n: int = 5) -> DataFrame:
    """First ``n`` rows in key order (a top-n, planned as TakeOrderedAndProject)."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys]).limit(n)


def profile_columns(df: DataFrame, is_missing=None) -> DataFrame:
    """Per column: 1-based position, type name, non-missing count, row count.

    ``is_missing`` maps a column name to a Column that is true when the
    value counts as missing; by default only NULL does.  One aggregate
    computes every count, then the row is unpivoted into one row per column.
    """
    if is_missing is None:
        def is_missing(name: str) -> Column:
            return F.col(name).isNull()
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(~F.coalesce(is_missing(f.name), F.lit(False))).alias(f"__n{i}")
          for i, f in enumerate(fields)],
    )
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__n{i}").alias("non_missing"))
        for i, f in enumerate(fields)
    ])
    return (counts.select(F.explode(cells).alias("c"), F.col("__rows").alias("responses"))
            .select("c.position", "c.column_name", "c.data_type", "c.non_missing", "responses"))
