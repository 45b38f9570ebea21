"""Joining many rows to a per-group table, with a checked broadcast.

Several operators first aggregate per group (quantile brackets, histogram
edges, box fences) and then join every raw row to its group's row.  A
shuffle join would send each group to one task, so a group holding a third
of all rows (one A/B arm, one campaign, or the single group of an
ungrouped call) would be processed by one task.  Broadcasting the per-group
table avoids the shuffle of the raw rows entirely, but only a table of a
known, bounded size may be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-group table that is broadcast: at a few dozen bytes a row,
# well inside an executor's memory.  Overridable with the session setting
# ``metricweave.broadcast.maxRows``.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_limit(df: DataFrame) -> int:
    configured = df.sparkSession.conf.get("metricweave.broadcast.maxRows", None)
    return int(configured) if configured else DEFAULT_BROADCAST_ROWS


def bounded_broadcast(per_group: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``per_group`` marked for broadcast when it has at most ``max_rows``
    rows; otherwise unchanged, so the join shuffles both sides and adaptive
    execution splits skewed partitions.

    The table is persisted and counted once (one job), so the count and
    every later use share one computation.  Pass only an aggregate - one
    row per group - never raw rows."""
    limit = broadcast_limit(per_group) if max_rows is None else max_rows
    kept = per_group.persist(StorageLevel.MEMORY_AND_DISK)
    rows = kept.limit(limit + 1).count()
    return F.broadcast(kept) if rows <= limit else kept


def small_side(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast when it has at most :func:`broadcast_limit`
    rows, otherwise unchanged.  Counts the table, so pass one that was written."""
    return F.broadcast(table) if table.count() <= broadcast_limit(table) else table


def keys_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Null-safe equi-join on ``keys``, keeping one copy of each key."""
    if not keys:
        raise ValueError("keys required")
    # Both sides often derive from one input; aliasing keeps the references
    # unambiguous in such self-joins.
    lt, rt = left.alias("__l"), right.alias("__r")
    cond = [F.col(f"__l.`{k}`").eqNullSafe(F.col(f"__r.`{k}`")) for k in keys]
    rest = [c for c in right.columns if c not in keys]
    return lt.join(rt, cond, how).select(*[F.col(f"__l.`{k}`").alias(k) for k in keys],
                                         *[F.col(f"__l.`{c}`").alias(c) for c in left.columns if c not in keys],
                                         *[F.col(f"__r.`{c}`").alias(c) for c in rest])
