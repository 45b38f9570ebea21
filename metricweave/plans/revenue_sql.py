"""Reference SQL (DuckDB dialect) for the revenue analyses.

Each constant states what the same-named analysis in ``revenue`` returns,
over the raw ``game_payments``, ``game_paid_users`` and ``events`` views.
"""

from metricweave.plans.ads_sql import _ratio, _round_div


def _cents(amount: str) -> str:
    return f"CAST(({amount}) * 100 AS HUGEINT)"


def _money(amount: str) -> str:
    return f"CAST(COALESCE({amount}, 0) AS DECIMAL(38,2))"


# Kept payments, per-user monthly revenue, and the calendar spine of months.
USER_MONTHS_CTE = """
p AS (SELECT user_id, game_name, CAST(date_trunc('month', payment_date) AS DATE) AS month,
             COALESCE(revenue_amount_usd, 0) AS amount
      FROM game_payments WHERE user_id IS NOT NULL),
um AS (SELECT user_id, month, SUM(amount) AS rev FROM p GROUP BY 1, 2),
span AS (SELECT MIN(month) AS lo, MAX(month) AS hi FROM um),
months AS (SELECT CAST(UNNEST(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
           FROM span WHERE lo IS NOT NULL),
firsts AS (SELECT user_id, MIN(month) AS first_month FROM um GROUP BY 1)
"""

MONTHLY_USER_GAME_REVENUE_SQL = """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS year_month, user_id, game_name,
       CAST(SUM(COALESCE(revenue_amount_usd, 0)) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS payments
FROM game_payments GROUP BY 1, 2, 3
"""

SEQUENCE_CTE = """
g AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS year_month, user_id, game_name,
             CAST(SUM(COALESCE(revenue_amount_usd, 0)) AS DECIMAL(38,2)) AS revenue
      FROM game_payments WHERE user_id IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, lag(revenue) OVER w AS prev_revenue, lag(year_month) OVER w AS prev_payment_month,
             lead(year_month) OVER w AS next_payment_month, row_number() OVER w AS rn,
             row_number() OVER (PARTITION BY user_id ORDER BY year_month DESC, game_name DESC NULLS FIRST)
                 AS rn_desc
      FROM g WINDOW w AS (PARTITION BY user_id ORDER BY year_month, game_name NULLS LAST))
"""

PAYMENT_SEQUENCE_SQL = f"""
WITH {SEQUENCE_CTE}
SELECT year_month, user_id, game_name, revenue, prev_revenue, prev_payment_month, next_payment_month
FROM s
"""

REVENUE_LEDGER_SQL = f"""
WITH {SEQUENCE_CTE},
u AS (SELECT DISTINCT user_id, language, age FROM game_paid_users),
l AS (SELECT s.*, CASE WHEN rn_desc = 1 THEN 1 ELSE 0 END AS churned_users,
             CASE WHEN rn_desc = 1 THEN revenue ELSE 0 END AS churned_revenue FROM s)
SELECT l.user_id, l.game_name, u.language, u.age, l.year_month, CAST(1 AS BIGINT) AS paid_users,
       l.revenue AS mrr, l.revenue AS arppu,
       CAST(CASE WHEN rn = 1 THEN revenue ELSE 0 END AS DECIMAL(38,2)) AS new_mrr,
       CAST(churned_users AS BIGINT) AS churned_users,
       CAST(churned_revenue AS DECIMAL(38,2)) AS churned_revenue,
       CAST(CASE WHEN rn > 1 THEN 100 * churned_users ELSE 0 END AS DECIMAL(38,2)) AS churn_rate,
       COALESCE({_ratio(_cents('churned_revenue'), _cents('prev_revenue'), 100)},
                CAST(0 AS DECIMAL(38,2))) AS revenue_churn_rate,
       CAST(CASE WHEN rn > 1 THEN greatest(revenue - prev_revenue, 0) ELSE 0 END AS DECIMAL(38,2))
           AS expansion_mrr,
       CAST(CASE WHEN rn > 1 THEN greatest(prev_revenue - revenue, 0) ELSE 0 END AS DECIMAL(38,2))
           AS contraction_mrr
FROM l LEFT JOIN u ON u.user_id = l.user_id
"""

MONTHLY_REVENUE_SUMMARY_SQL = f"""
WITH {USER_MONTHS_CTE},
a AS (SELECT um.month, SUM(rev) AS mrr, COUNT(*) AS paid_users,
             COUNT(*) FILTER (WHERE um.month = f.first_month) AS new_paid_users,
             SUM(rev) FILTER (WHERE um.month = f.first_month) AS new_mrr
      FROM um JOIN firsts f USING (user_id) GROUP BY 1)
SELECT m.month, {_money('a.mrr')} AS mrr, COALESCE(a.paid_users, 0) AS paid_users,
       CASE WHEN a.paid_users > 0 THEN {_round_div(_cents('a.mrr'), '100 * a.paid_users')} END AS arppu,
       COALESCE(a.new_paid_users, 0) AS new_paid_users, {_money('a.new_mrr')} AS new_mrr
FROM months m LEFT JOIN a USING (month)
"""

# Each user-month moved to the following month, marked when the user does
# not pay in that following month.
LOOKBACK_CTE = """
pm AS (SELECT CAST(um.month + INTERVAL 1 MONTH AS DATE) AS month, um.user_id, um.rev AS last_rev,
              nx.user_id IS NULL AS churned
       FROM um LEFT JOIN um nx ON nx.user_id = um.user_id
                              AND nx.month = CAST(um.month + INTERVAL 1 MONTH AS DATE))
"""

MONTHLY_CHURN_SQL = f"""
WITH {USER_MONTHS_CTE}, {LOOKBACK_CTE},
a AS (SELECT month, COUNT(*) AS prev_paid_users, SUM(last_rev) AS prev_mrr,
             COUNT(*) FILTER (WHERE churned) AS churned_users,
             SUM(last_rev) FILTER (WHERE churned) AS churned_revenue
      FROM pm GROUP BY 1)
SELECT m.month, COALESCE(a.prev_paid_users, 0) AS prev_paid_users, {_money('a.prev_mrr')} AS prev_mrr,
       COALESCE(a.churned_users, 0) AS churned_users, {_money('a.churned_revenue')} AS churned_revenue,
       {_ratio('COALESCE(a.churned_users, 0)', 'COALESCE(a.prev_paid_users, 0)', 100)} AS churn_rate,
       {_ratio(_cents('COALESCE(a.churned_revenue, 0)'), _cents('COALESCE(a.prev_mrr, 0)'), 100)}
           AS revenue_churn_rate
FROM months m LEFT JOIN a USING (month)
"""

MRR_BRIDGE_SQL = f"""
WITH {USER_MONTHS_CTE}, {LOOKBACK_CTE},
now AS (SELECT um.month, um.user_id, um.rev, l.rev AS last_rev, f.first_month
        FROM um JOIN firsts f USING (user_id)
        LEFT JOIN um l ON l.user_id = um.user_id AND l.month = CAST(um.month - INTERVAL 1 MONTH AS DATE)),
a AS (SELECT month, SUM(rev) AS mrr,
             SUM(rev) FILTER (WHERE month = first_month) AS new_mrr,
             SUM(rev) FILTER (WHERE month > first_month AND last_rev IS NULL) AS reactivated_mrr,
             SUM(greatest(rev - last_rev, 0)) FILTER (WHERE last_rev IS NOT NULL) AS expansion_mrr,
             SUM(greatest(last_rev - rev, 0)) FILTER (WHERE last_rev IS NOT NULL) AS contraction_mrr,
             COUNT(*) FILTER (WHERE month = first_month) AS new_users,
             COUNT(*) FILTER (WHERE month > first_month AND last_rev IS NULL) AS reactivated_users,
             COUNT(*) FILTER (WHERE last_rev IS NOT NULL) AS retained_users
      FROM now GROUP BY 1),
c AS (SELECT month, SUM(last_rev) AS prev_mrr, SUM(last_rev) FILTER (WHERE churned) AS churned_mrr,
             COUNT(*) FILTER (WHERE churned) AS churned_users
      FROM pm GROUP BY 1)
SELECT m.month, {_money('a.mrr')} AS mrr, {_money('c.prev_mrr')} AS prev_mrr,
       {_money('a.new_mrr')} AS new_mrr, {_money('a.reactivated_mrr')} AS reactivated_mrr,
       {_money('a.expansion_mrr')} AS expansion_mrr, {_money('a.contraction_mrr')} AS contraction_mrr,
       {_money('c.churned_mrr')} AS churned_mrr, COALESCE(a.new_users, 0) AS new_users,
       COALESCE(a.reactivated_users, 0) AS reactivated_users,
       COALESCE(a.retained_users, 0) AS retained_users, COALESCE(c.churned_users, 0) AS churned_users
FROM months m LEFT JOIN a USING (month) LEFT JOIN c USING (month)
"""

# Each paying user once per segment, with the trimmed, lower-cased language
# and the age as text; NULL when the payer or the field is missing.
SEGMENT_CTE = """
pu AS (SELECT DISTINCT user_id, lower(trim(language)) AS language_value,
              CAST(age AS VARCHAR) AS age_value FROM game_paid_users),
seg AS (SELECT f.user_id, 'language' AS segment, pu.language_value AS segment_value
        FROM firsts f LEFT JOIN pu USING (user_id)
        UNION ALL
        SELECT f.user_id, 'age', pu.age_value FROM firsts f LEFT JOIN pu USING (user_id))
"""

SEGMENT_METRICS_SQL = f"""
WITH {USER_MONTHS_CTE}, {LOOKBACK_CTE}, {SEGMENT_CTE},
act AS (SELECT s.segment, s.segment_value, um.month, SUM(um.rev) AS mrr, COUNT(*) AS paid_users,
               COUNT(*) FILTER (WHERE um.month = f.first_month) AS new_paid_users
        FROM um JOIN firsts f USING (user_id) JOIN seg s USING (user_id) GROUP BY 1, 2, 3),
lost AS (SELECT s.segment, s.segment_value, pm.month, COUNT(*) AS prev_paid_users,
                COUNT(*) FILTER (WHERE churned) AS churned_users
         FROM pm JOIN seg s USING (user_id) GROUP BY 1, 2, 3),
grid AS (SELECT v.segment, v.segment_value, m.month
         FROM (SELECT DISTINCT segment, segment_value FROM seg) v, months m)
SELECT g.segment, g.segment_value, g.month, {_money('a.mrr')} AS mrr,
       COALESCE(a.paid_users, 0) AS paid_users,
       CASE WHEN a.paid_users > 0 THEN {_round_div(_cents('a.mrr'), '100 * a.paid_users')} END AS arppu,
       COALESCE(a.new_paid_users, 0) AS new_paid_users,
       COALESCE(l.churned_users, 0) AS churned_users,
       {_ratio('COALESCE(l.churned_users, 0)', 'COALESCE(l.prev_paid_users, 0)', 100)} AS churn_rate
FROM grid g
LEFT JOIN act a ON a.segment = g.segment AND a.segment_value IS NOT DISTINCT FROM g.segment_value
               AND a.month = g.month
LEFT JOIN lost l ON l.segment = g.segment AND l.segment_value IS NOT DISTINCT FROM g.segment_value
                AND l.month = g.month
"""

USER_LIFETIME_SQL = """
WITH p AS (SELECT user_id, CAST(date_trunc('month', payment_date) AS DATE) AS month,
                  COALESCE(revenue_amount_usd, 0) AS amount
           FROM game_payments WHERE user_id IS NOT NULL)
SELECT user_id, MIN(month) AS first_month, MAX(month) AS last_month,
       CAST(date_diff('month', MIN(month), MAX(month)) + 1 AS INTEGER) AS lifetime_months,
       CAST(COUNT(DISTINCT month) AS INTEGER) AS paying_months,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_revenue
FROM p GROUP BY user_id
"""

LIFETIME_SUMMARY_SQL = f"""
WITH l AS ({USER_LIFETIME_SQL})
SELECT COUNT(*) AS paying_users, AVG(lifetime_months) AS mean_lifetime_months,
       AVG(CAST(total_revenue AS DOUBLE)) AS mean_lifetime_value,
       CAST(COALESCE(SUM(total_revenue), 0) AS DECIMAL(38,2)) AS total_revenue
FROM l
"""

COHORT_RETENTION_SQL = f"""
WITH {USER_MONTHS_CTE},
sizes AS (SELECT first_month AS cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY 1),
grid AS (SELECT cohort, cohort_size,
                CAST(UNNEST(range(0, date_diff('month', cohort, hi) + 1)) AS INTEGER) AS months_since
         FROM sizes, span),
act AS (SELECT f.first_month AS cohort, CAST(date_diff('month', f.first_month, um.month) AS INTEGER)
                   AS months_since, COUNT(*) AS active_users, SUM(um.rev) AS revenue
        FROM um JOIN firsts f USING (user_id) GROUP BY 1, 2)
SELECT g.cohort, g.months_since, g.cohort_size, COALESCE(a.active_users, 0) AS active_users,
       COALESCE(a.active_users, 0) / g.cohort_size AS retained_share, {_money('a.revenue')} AS revenue
FROM grid g LEFT JOIN act a USING (cohort, months_since)
"""

COHORT_REVENUE_RETENTION_SQL = f"""
WITH c AS ({COHORT_RETENTION_SQL}),
r AS (SELECT cohort, months_since, cohort_size, revenue,
             MAX(CASE WHEN months_since = 0 THEN revenue END) OVER (PARTITION BY cohort) AS cohort_revenue
      FROM c)
SELECT *, CASE WHEN cohort_revenue > 0
               THEN CAST(revenue AS DOUBLE) / CAST(cohort_revenue AS DOUBLE) END AS revenue_retention
FROM r
"""

GAME_MONTHLY_REVENUE_SQL = f"""
WITH {USER_MONTHS_CTE},
g AS (SELECT month, game_name, SUM(amount) AS revenue, COUNT(DISTINCT user_id) AS paid_users,
             COUNT(*) AS payments
      FROM p GROUP BY 1, 2)
SELECT month, game_name, CAST(revenue AS DECIMAL(38,2)) AS revenue, paid_users, payments,
       {_round_div(_cents('revenue'), '100 * paid_users')} AS arppu
FROM g
"""

PAYMENTS_ORPHAN_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM game_paid_users),
t AS (SELECT g.*, g.user_id IS NOT NULL AND u.user_id IS NULL AS unknown_user
      FROM game_payments g LEFT JOIN u ON g.user_id = u.user_id),
n AS (SELECT COUNT(*) AS total FROM game_payments),
c AS (SELECT 'null_user_id' AS check_name, COUNT(*) AS rows, SUM(revenue_amount_usd) AS revenue
      FROM t WHERE user_id IS NULL
      UNION ALL SELECT 'unknown_user', COUNT(*), SUM(revenue_amount_usd) FROM t WHERE unknown_user
      UNION ALL SELECT 'null_game_name', COUNT(*), SUM(revenue_amount_usd) FROM t WHERE game_name IS NULL
      UNION ALL SELECT 'null_amount', COUNT(*), SUM(revenue_amount_usd) FROM t
      WHERE revenue_amount_usd IS NULL)
SELECT check_name, rows, CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS revenue,
       CASE WHEN total > 0 THEN rows / total END AS share
FROM c, n
"""

CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, MIN(ts) AS start FROM e WHERE event_type = 'view' GROUP BY 1),
c AS (SELECT v.user_id, v.start, MIN(e.ts) AS click FROM v JOIN e ON e.user_id = v.user_id
      AND e.event_type = 'click' AND e.ts >= v.start AND e.ts <= v.start + INTERVAL 72 HOUR
      GROUP BY 1, 2),
b AS (SELECT DISTINCT c.user_id FROM c JOIN e ON e.user_id = c.user_id AND e.event_type = 'purchase'
      AND e.ts >= c.click AND e.ts <= c.start + INTERVAL 72 HOUR),
s AS (SELECT 1 AS step_no, 'view' AS step, (SELECT COUNT(*) FROM v) AS users
      UNION ALL SELECT 2, 'click', (SELECT COUNT(*) FROM c)
      UNION ALL SELECT 3, 'purchase', (SELECT COUNT(*) FROM b))
SELECT CAST(step_no AS INTEGER) AS step_no, step, users,
       CASE WHEN (SELECT COUNT(*) FROM v) > 0 THEN users / (SELECT COUNT(*) FROM v) END AS share_of_start
FROM s
"""
