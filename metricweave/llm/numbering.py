"""Gapless numbers and running sums inside groups of any size.

A plain window would send each group to one task.  Here a group's rows are
dealt over blocks by a hash, numbered inside their block, and shifted by the
rows of the blocks before, so a group holding a third of all rows is numbered
by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1_000_000
LEAST_BLOCKS = 64


def number_in_groups(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with column ``name``: 0, 1, 2, ... inside each ``group``.

    ``order`` names columns that tell rows apart; rows equal in all of them may
    swap numbers.  ``group`` must not be null."""
    blocks = max(LEAST_BLOCKS, rows.count() // ROWS_PER_BLOCK)
    dealt = rows.withColumn("__block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    sizes = dealt.groupBy(F.col(group).alias("__g"), F.col("__block").alias("__b")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__g").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("__g", "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__shift"))
    inside = Window.partitionBy(group, "__block").orderBy(*order)
    return (dealt.withColumn("__i", F.row_number().over(inside) - 1)
            .join(shifts, (F.col(group) == F.col("__g")) & (F.col("__block") == F.col("__b")))
            .select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("__shift") + F.col("__i")).alias(name)))
