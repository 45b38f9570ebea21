"""Visits to the site and the campaigns that bring buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.functions.text import utm_campaign_clean
from metricweave.operators.ordered_steps import steps_reached
from metricweave.plans.revenue import FUNNEL_STEPS
from metricweave.sources.tables import read_table


def session_funnel(events: DataFrame) -> DataFrame:
    """Sessions that view, then click, then purchase, per UTM campaign.

    A session belongs to the first campaign seen in it, or to NULL.  Each campaign has a
    row for every step, also where no session reaches it."""
    rows = events.where(F.col("event_ts").isNotNull() & F.col("session_id").isNotNull())
    campaign = utm_campaign_clean("url_parameters")
    seen = F.when(campaign.isNotNull(), F.struct("event_ts", campaign.alias("name")))
    sessions = rows.groupBy("session_id").agg(F.min(seen)["name"].alias("utm_campaign"))
    furthest = steps_reached(rows.select(F.col("session_id").alias("user_id"), F.col("event_ts").alias("ts"), "event_type"),
                             FUNNEL_STEPS).withColumnRenamed("user_id", "session_id")
    counts = sessions.join(furthest, "session_id", "left").groupBy("utm_campaign").agg(
        *[F.count_if(F.col("reached") >= i).alias(step) for i, step in enumerate(FUNNEL_STEPS, start=1)])
    start = F.col(FUNNEL_STEPS[0])
    each = F.array(*[F.struct(F.lit(i).alias("step_no"), F.lit(step).alias("step"), F.col(step).alias("sessions"),
                              F.when(start > 0, F.col(step) / start).alias("share_of_start"))
                     for i, step in enumerate(FUNNEL_STEPS, start=1)])
    return counts.select("utm_campaign", F.inline(each))


def session_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_funnel(read_table(spark, data_dir, "session_events"))


SESSION_FUNNEL_SQL = """
WITH e AS (SELECT session_id, event_ts, event_type,
                  nullif(lower(nullif(regexp_extract(url_parameters, 'utm_campaign=([^&#$]+)', 1), '')), 'nan') AS c
           FROM session_events WHERE event_ts IS NOT NULL AND session_id IS NOT NULL),
s AS (SELECT session_id, min({'t': event_ts, 'c': c}) FILTER (c IS NOT NULL) AS first,
             min(event_ts) FILTER (event_type = 'view') AS v FROM e GROUP BY 1),
k AS (SELECT session_id, min(event_ts) AS k FROM e JOIN s USING (session_id) WHERE event_type = 'click' AND event_ts >= v GROUP BY 1),
b AS (SELECT DISTINCT session_id, 1 AS b FROM e JOIN k USING (session_id) WHERE event_type = 'purchase' AND event_ts >= k),
g AS (SELECT first.c AS utm_campaign, count(v) AS n1, count(k) AS n2, count(b) AS n3
      FROM s LEFT JOIN k USING (session_id) LEFT JOIN b USING (session_id) GROUP BY 1)
SELECT utm_campaign, 1 AS step_no, 'view' AS step, n1 AS sessions, CASE WHEN n1 > 0 THEN n1 / n1 END AS share_of_start FROM g
UNION ALL SELECT utm_campaign, 2, 'click', n2, CASE WHEN n1 > 0 THEN n2 / n1 END FROM g
UNION ALL SELECT utm_campaign, 3, 'purchase', n3, CASE WHEN n1 > 0 THEN n3 / n1 END FROM g
"""
