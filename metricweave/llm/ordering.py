"""Positions in a global order, without sending a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricweave.operators.joins import small_side
from metricweave.sources.sinks import write_table

_PART_BITS = 33  # monotonically_increasing_id holds the partition above these bits


def positions(rows: DataFrame, group: list[str], order: list[str], position: str = "position",
              size: str = "group_size") -> DataFrame:
    """``rows`` with each row's ``position`` (from 0) in its group by ``order``, nulls
    first, and the group's ``size``.

    Rows are sorted over range partitions and written.  Each partition then counts its
    rows per group, and only those counts are summed up, so a group may span any number
    of partitions.  Rows equal in all of ``order`` share their group's places in any order."""
    by = [*group, *order]
    placed = write_table(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                         .withColumn("__place", F.monotonically_increasing_id()), "sorted_rows")
    part = F.shiftright("__place", _PART_BITS)
    keys = [F.col(c).alias(f"__group{i}") for i, c in enumerate(group)]
    names = [f"__group{i}" for i in range(len(group))]
    counts = placed.groupBy(*keys, part.alias("__part")).agg(F.min("__place").alias("__first"), F.count(F.lit(1)).alias("__n"))
    whole = Window.partitionBy(*names)
    before = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = small_side(write_table(counts.select(
        *names, "__part", (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__n").over(whole).alias("__size")), "group_shifts"))
    same = part == F.col("__part")
    for name, column in zip(names, group):
        same &= F.col(column).eqNullSafe(F.col(name))
    return placed.join(shifts, same).select(
        *[F.col(f"`{c}`") for c in rows.columns], (F.col("__place") + F.col("__shift")).alias(position), F.col("__size").alias(size))
