"""DuckDB SQL that states what the acquisition reports return."""

ACQUISITION_PAYBACK_SQL = """
WITH ads AS (SELECT date_trunc('month', ad_date)::DATE AS month, CAST(sum(coalesce(spend, 0)) AS BIGINT) AS ad_spend
             FROM (SELECT ad_date, spend FROM fb_ads_daily UNION ALL SELECT ad_date, spend FROM google_ads_daily)
             WHERE ad_date IS NOT NULL GROUP BY 1),
p AS (SELECT user_id, date_trunc('month', payment_date)::DATE AS m, coalesce(revenue_amount_usd, 0) AS amount,
             min(date_trunc('month', payment_date)::DATE) OVER (PARTITION BY user_id) AS month
      FROM game_payments WHERE user_id IS NOT NULL),
c AS (SELECT month, date_diff('month', month, m) AS k, sum(amount) AS amount FROM p GROUP BY 1, 2),
r AS (SELECT month, k, sum(amount) OVER (PARTITION BY month ORDER BY k) AS so_far FROM c),
b AS (SELECT month, min(k) AS k FROM r JOIN ads USING (month) WHERE so_far >= ad_spend GROUP BY 1),
u AS (SELECT month, count(DISTINCT user_id) AS users, sum(amount) AS revenue FROM p GROUP BY 1)
SELECT month, ad_spend, coalesce(users, 0) AS new_paid_users, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS cohort_revenue,
       CASE WHEN users > 0 THEN round(ad_spend / users, 2) END AS cac,
       CASE WHEN ad_spend > 0 THEN round(100 * (coalesce(revenue, 0)::DOUBLE - ad_spend) / ad_spend, 2) END AS romi,
       CAST(k AS INT) AS payback_months
FROM ads LEFT JOIN u USING (month) LEFT JOIN b USING (month)
"""

SIGNUP_TO_PAYMENT_SQL = """
WITH s AS (SELECT user_id, min(signup_date) AS signed FROM game_signups
           WHERE signup_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1),
p AS (SELECT user_id, min(payment_date) AS paid FROM game_payments WHERE user_id IS NOT NULL GROUP BY 1),
d AS (SELECT date_trunc('month', signed)::DATE AS signup_month, date_diff('day', signed, paid) AS days
      FROM s LEFT JOIN p USING (user_id))
SELECT signup_month, count(*) AS signups, count(*) FILTER (days < 0) AS paid_before,
       count(*) FILTER (days >= 0) AS paid_users, count(*) FILTER (days >= 0) / count(*) AS paid_share,
       avg(days) FILTER (days >= 0) AS mean_days, quantile_cont(days::DOUBLE, 0.5) FILTER (days >= 0) AS median_days,
       quantile_cont(days::DOUBLE, 0.9) FILTER (days >= 0) AS p90_days
FROM d GROUP BY 1
"""
