"""Reference SQL (DuckDB dialect) for the ads export exploration.

Each constant states what the same-named analysis in ``exploration``
returns, over the raw ``fb_ads_report`` view.
"""

# ad_date as a date only when it is a real yyyy-MM-dd calendar date.
STRICT_DATE = ("CASE WHEN regexp_full_match(ad_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
               "THEN CAST(try_strptime(ad_date, '%Y-%m-%d') AS DATE) END")

YEAR_ROWS_CTE = (f"y AS (SELECT * REPLACE ({STRICT_DATE} AS ad_date) FROM fb_ads_report "
                 f"WHERE {STRICT_DATE} >= DATE '2021-01-01' AND {STRICT_DATE} < DATE '2022-01-01')")

ADS_REPORT_INGEST_SQL = (f"SELECT * REPLACE ({STRICT_DATE} AS ad_date) FROM fb_ads_report "
                         f"WHERE {STRICT_DATE} IS NOT NULL")

DAILY_SPEND_SQL = f"""
WITH {YEAR_ROWS_CTE}
SELECT ad_date, COALESCE(SUM(total_spend), 0.0) AS total_spend FROM y GROUP BY ad_date
"""

DAILY_MEAN_ROMI_SQL = f"""
WITH {YEAR_ROWS_CTE}
SELECT ad_date, AVG(romi) AS mean_romi FROM y GROUP BY ad_date
"""

CAMPAIGN_SUMMARY_SQL = f"""
WITH {YEAR_ROWS_CTE}
SELECT campaign_name, COUNT(*) AS rows, COALESCE(SUM(total_spend), 0.0) AS total_spend,
       AVG(romi) AS mean_romi
FROM y GROUP BY campaign_name
"""

ROMI_BOX_STATS_SQL = f"""
WITH {YEAR_ROWS_CTE},
v AS (SELECT campaign_name, romi FROM y WHERE romi IS NOT NULL),
q AS (SELECT campaign_name, COUNT(*) AS n, quantile_cont(romi, 0.25) AS q1,
             quantile_cont(romi, 0.5) AS median, quantile_cont(romi, 0.75) AS q3
      FROM v GROUP BY campaign_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.campaign_name, f.n, f.q1, f.median, f.q3,
       MIN(v.romi) FILTER (WHERE v.romi >= f.lo) AS whisker_low,
       MAX(v.romi) FILTER (WHERE v.romi <= f.hi) AS whisker_high,
       COUNT(*) FILTER (WHERE v.romi < f.lo OR v.romi > f.hi) AS outliers
FROM f JOIN v USING (campaign_name)
GROUP BY f.campaign_name, f.n, f.q1, f.median, f.q3
"""

ROMI_HISTOGRAM_SQL = """
WITH v AS (SELECT romi FROM fb_ads_report WHERE romi IS NOT NULL),
s AS (SELECT CASE WHEN MIN(romi) = MAX(romi) THEN MIN(romi) - 0.5 ELSE MIN(romi) END AS lo,
             CASE WHEN MIN(romi) = MAX(romi) THEN MAX(romi) + 0.5 ELSE MAX(romi) END AS hi
      FROM v HAVING COUNT(*) > 0),
g AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 20 AS lower,
             CASE WHEN i = 20 THEN hi ELSE lo + i * (hi - lo) / 20 END AS upper
      FROM s, range(1, 21) t(i))
SELECT g.bin, g.lower, g.upper,
       (SELECT COUNT(*) FROM v WHERE v.romi >= g.lower
          AND (v.romi < g.upper OR (g.bin = 20 AND v.romi <= g.upper))) AS count
FROM g
"""

NUMERIC_CTE = f"""
n AS (SELECT row_number() OVER () AS rid,
             CAST(date_diff('day', DATE '1970-01-01', {STRICT_DATE}) AS DOUBLE) AS ad_date,
             CAST(total_spend AS DOUBLE) AS total_spend,
             CAST(total_impressions AS DOUBLE) AS total_impressions,
             CAST(total_clicks AS DOUBLE) AS total_clicks, CAST(total_value AS DOUBLE) AS total_value,
             cpc, cpm, ctr, romi
      FROM fb_ads_report),
l AS (UNPIVOT n ON ad_date, total_spend, total_impressions, total_clicks, total_value,
      cpc, cpm, ctr, romi INTO NAME col VALUE val),
cols AS (SELECT * FROM (VALUES ('ad_date'), ('total_spend'), ('total_impressions'),
         ('total_clicks'), ('total_value'), ('cpc'), ('cpm'), ('ctr'), ('romi')) t(col)),
pairs AS (SELECT a.col AS col_x, b.col AS col_y, COUNT(*) AS n, CORR(b.val, a.val) AS r0,
                 VAR_POP(a.val) AS vx, VAR_POP(b.val) AS vy
          FROM l a JOIN l b ON a.rid = b.rid GROUP BY 1, 2),
m AS (SELECT x.col AS col_x, y.col AS col_y, COALESCE(p.n, 0) AS n,
             CASE WHEN p.n >= 2 AND p.vx > 0 AND p.vy > 0
                  THEN CASE WHEN x.col = y.col THEN 1.0 ELSE p.r0 END END AS r
      FROM cols x CROSS JOIN cols y LEFT JOIN pairs p ON p.col_x = x.col AND p.col_y = y.col)
"""

CORRELATION_MATRIX_SQL = f"WITH {NUMERIC_CTE} SELECT col_x, col_y, n, r FROM m"

CORRELATION_EXTREMES_SQL = f"""
WITH {NUMERIC_CTE},
c AS (SELECT col_y AS column_name, r FROM m
      WHERE col_x = 'total_value' AND col_y <> 'total_value' AND r IS NOT NULL)
SELECT * FROM (SELECT 'highest' AS which, column_name, r FROM c ORDER BY r DESC, column_name LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'lowest' AS which, column_name, r FROM c ORDER BY r ASC, column_name LIMIT 1)
"""

VALUE_SPEND_FIT_SQL = """
WITH p AS (SELECT total_spend AS x, total_value AS y FROM fb_ads_report
           WHERE total_spend IS NOT NULL AND total_value IS NOT NULL),
s AS (SELECT COUNT(*) AS n, VAR_POP(x) AS vx, VAR_POP(y) AS vy, REGR_SLOPE(y, x) AS slope,
             REGR_INTERCEPT(y, x) AS intercept, CORR(y, x) AS r FROM p)
SELECT n, CASE WHEN n >= 2 AND vx > 0 THEN slope END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r * r END AS r2
FROM s
"""
