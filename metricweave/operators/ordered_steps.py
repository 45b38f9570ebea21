"""How far each user gets through steps that have to come in order.

A user's events are cut into slices of time.  Each slice is summed up by the earliest ways
through it: one for every step that the user may have reached before.  A way only says
when the next steps are reached, so summaries of slices follow one another like the slices
themselves, and a user's whole history is put together from a few short rows.

Events are read and shuffled once.  A user with a large share of all events is spread over
as many tasks as they have slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600


def _slice_ways(events: DataFrame, steps: Sequence[str], slice_seconds: int) -> DataFrame:
    """user_id, slice and ways: at i (from 0), when a user who had reached i steps before the
    slice reaches the next ones in it, in microseconds; null if none."""
    at = F.unix_micros(F.col("ts").cast("timestamp"))
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(list(steps))).select(
        "user_id", "event_type", at.alias("at"), F.floor(at / (slice_seconds * 1_000_000)).alias("slice"))
    # From the last event to the first, ties included: what can still follow.
    onwards = Window.partitionBy("user_id", "slice").orderBy(F.desc("at"))
    none = F.array().cast("array<bigint>")
    after = none
    for i in range(len(steps) - 1, -1, -1):
        here = F.when(F.col("event_type") == steps[i], F.concat(F.array("at"), after))
        rows = rows.withColumn(f"way{i}", here)
        if i:
            rows = rows.withColumn(f"next{i}", F.min(f"way{i}").over(onwards))
            after = F.coalesce(F.col(f"next{i}"), none)
    return rows.groupBy("user_id", "slice").agg(F.array(*[F.min(f"way{i}") for i in range(len(steps))]).alias("ways"))


def steps_reached(events: DataFrame, steps: Sequence[str], window_hours: int | None = None,
                  slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``user_id`` and ``reached``, the number of steps reached in order, for every user who
    reaches the first; from rows of ``user_id``, ``ts`` and ``event_type``.

    A user reaches a step at its first event at or after the time they reached the step
    before, and within ``window_hours`` of the first step if given.  One event may serve
    several steps of the same type.  Rows without a user or time are left out; repeated
    rows change nothing."""
    slices = _slice_ways(events, steps, slice_seconds).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("slice", "ways"))).alias("slices"))
    none = F.array().cast("array<bigint>")
    times = F.aggregate("slices", none, lambda so_far, one: F.concat(so_far, F.coalesce(F.get(one["ways"], F.size(so_far)), none)))
    users = slices.select("user_id", times.alias("times")).where(F.size("times") > 0)
    if window_hours is None:
        return users.select("user_id", F.size("times").alias("reached"))
    end = F.get("times", 0) + window_hours * 3_600_000_000
    return users.select("user_id", F.size(F.filter("times", lambda at: at <= end)).alias("reached"))
