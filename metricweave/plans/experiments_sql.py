"""Reference SQL (DuckDB dialect) for the A/B test evaluation.

Each constant states what the same-named analysis in ``experiments``
returns, over the raw ``ab_test_users`` view.
"""

# Distinct exposure rows, arm label trimmed and lower-cased, arms a and b.
EXPOSURES_CTE = """
e AS (SELECT user_id, exposure_ts, lower(trim(test_group)) AS test_group, conversion
      FROM (SELECT DISTINCT user_id, exposure_ts, test_group, conversion FROM ab_test_users)
      WHERE lower(trim(test_group)) IN ('a', 'b')),
arms AS (SELECT * FROM (VALUES ('a'), ('b')) t(test_group)),
s AS (SELECT arms.test_group, COUNT(DISTINCT e.user_id) AS users,
             COALESCE(SUM(e.conversion), 0) AS conversions
      FROM arms LEFT JOIN e USING (test_group) GROUP BY arms.test_group)
"""

ARM_USERS_SQL = f"WITH {EXPOSURES_CTE} SELECT test_group, users FROM s"

ARM_CONVERSIONS_SQL = f"WITH {EXPOSURES_CTE} SELECT test_group, CAST(conversions AS BIGINT) AS conversions FROM s"

CONVERSION_RATE_SQL = f"""
WITH {EXPOSURES_CTE}
SELECT test_group, users, CAST(conversions AS BIGINT) AS conversions,
       CASE WHEN users > 0 THEN conversions / users END AS conversion_rate
FROM s
"""

CONVERSION_UPLIFT_SQL = f"""
WITH {EXPOSURES_CTE},
r AS (SELECT MAX(CASE WHEN test_group = 'a' AND users > 0 THEN conversions / users END) AS rate_a,
             MAX(CASE WHEN test_group = 'b' AND users > 0 THEN conversions / users END) AS rate_b
      FROM s)
SELECT rate_a, rate_b, rate_b - rate_a AS abs_uplift,
       CASE WHEN rate_a <> 0 THEN (rate_b - rate_a) / rate_a END AS rel_uplift
FROM r
"""

EXPERIMENT_PERIOD_SQL = """
WITH t AS (SELECT MIN(exposure_ts) AS start_ts, MAX(exposure_ts) AS end_ts FROM ab_test_users)
SELECT start_ts, end_ts,
       CAST(floor(epoch(end_ts - start_ts) / 86400) + 1 AS INTEGER) AS duration_days
FROM t
"""

AB_CONTINGENCY_TABLE_SQL = f"""
WITH {EXPOSURES_CTE},
grid AS (SELECT test_group, CAST(c AS INTEGER) AS conversion FROM arms, (VALUES (0), (1)) v(c))
SELECT g.test_group, g.conversion, COUNT(e.user_id) AS rows
FROM grid g LEFT JOIN e ON e.test_group = g.test_group AND e.conversion = g.conversion
GROUP BY g.test_group, g.conversion
"""

ARM_PERCENTILE_RANGE_SQL = f"""
WITH {EXPOSURES_CTE}
SELECT arms.test_group, COUNT(e.conversion) AS n,
       quantile_cont(CAST(e.conversion AS DOUBLE), 0.025) AS p2_5,
       quantile_cont(CAST(e.conversion AS DOUBLE), 0.975) AS p97_5
FROM arms LEFT JOIN e USING (test_group) GROUP BY arms.test_group
"""

STUDENT_T_TEST_MOMENTS_SQL = f"""
WITH {EXPOSURES_CTE}
SELECT COUNT(conversion) FILTER (WHERE test_group = 'a') AS n_a,
       COUNT(conversion) FILTER (WHERE test_group = 'b') AS n_b,
       AVG(conversion) FILTER (WHERE test_group = 'a') AS mean_a,
       AVG(conversion) FILTER (WHERE test_group = 'b') AS mean_b,
       VAR_SAMP(conversion) FILTER (WHERE test_group = 'a') AS var_a,
       VAR_SAMP(conversion) FILTER (WHERE test_group = 'b') AS var_b
FROM e
"""

FISHER_CELLS_SQL = f"""
WITH {EXPOSURES_CTE}
SELECT COUNT(*) FILTER (WHERE test_group = 'a' AND conversion = 0) AS a0,
       COUNT(*) FILTER (WHERE test_group = 'a' AND conversion = 1) AS a1,
       COUNT(*) FILTER (WHERE test_group = 'b' AND conversion = 0) AS b0,
       COUNT(*) FILTER (WHERE test_group = 'b' AND conversion = 1) AS b1
FROM e
"""
