"""Reference SQL (DuckDB dialect) for the ad performance reports.

Each constant states what the same-named analysis in ``ads`` returns, over
the raw ad tables registered as views under their own names.  Ratios are
computed on whole numbers with integer division, rounded half away from
zero to cents, as the reports define them.
"""


def _round_div(num: str, den: str) -> str:
    """``num / den`` for whole numbers, rounded half away from zero to two
    places, as DECIMAL(38,2); NULL when ``den`` is 0 or NULL."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    cents = f"sign({n}) * sign({d}) * ((abs({n}) * 200 + abs({d})) // (2 * abs({d})))"
    return (f"CASE WHEN {d} <> 0 THEN CAST({cents} AS DECIMAL(38,0)) "
            f"* CAST(0.01 AS DECIMAL(3,2)) END")


def _ratio(num: str, den: str, scale: int = 1) -> str:
    """``scale * num / den`` rounded to cents, NULL unless ``den`` is positive."""
    return f"CASE WHEN ({den}) > 0 THEN {_round_div(f'{scale} * ({num})', den)} END"


def _kpis(spend: str, impressions: str, clicks: str, value: str) -> str:
    return (f"{_ratio(spend, clicks)} AS cpc, {_ratio(spend, impressions, 1000)} AS cpm, "
            f"{_ratio(clicks, impressions, 100)} AS ctr, "
            f"{_ratio(f'{value} - {spend}', spend, 100)} AS romi")


def _pct_change(cur: str, prev: str) -> str:
    cc, pc = f"CAST({cur} * 100 AS HUGEINT)", f"CAST({prev} * 100 AS HUGEINT)"
    return (f"CASE WHEN {cur} IS NOT NULL AND {prev} IS NOT NULL AND {prev} <> 0 "
            f"THEN {_round_div(f'({cc} - {pc}) * 100', pc)} END")


UTM_PATTERN = "utm_campaign=([^&#$]+)"
UTM_RAW = f"NULLIF(regexp_extract(url_parameters, '{UTM_PATTERN}', 1), '')"
UTM_CLEAN = f"NULLIF(lower({UTM_RAW}), 'nan')"

ZERO_FILLED = ("COALESCE(spend, 0) AS spend, COALESCE(impressions, 0) AS impressions, "
               "COALESCE(reach, 0) AS reach, COALESCE(clicks, 0) AS clicks, "
               "COALESCE({leads}, 0) AS leads, COALESCE(value, 0) AS value")

# Every Facebook row and every Google row, measures zero-filled.
ALL_ROWS_CTE = f"""
a AS (SELECT 'facebook' AS platform, ad_date, url_parameters, {ZERO_FILLED.format(leads='leads')}
      FROM fb_ads_daily
      UNION ALL
      SELECT 'google', ad_date, url_parameters, {ZERO_FILLED.format(leads='conversions')}
      FROM google_ads_daily)
"""

# Facebook rows through their ad set and its campaign (orphans dropped),
# and every Google row.
MATCHED_CTE = f"""
m AS (SELECT 'facebook' AS platform, f.ad_date, c.campaign_name, s.adset_name,
             COALESCE(f.spend, 0) AS spend, COALESCE(f.impressions, 0) AS impressions,
             COALESCE(f.reach, 0) AS reach, COALESCE(f.clicks, 0) AS clicks,
             COALESCE(f.leads, 0) AS leads, COALESCE(f.value, 0) AS value, f.url_parameters
      FROM fb_ads_daily f JOIN fb_adsets s ON f.adset_id = s.adset_id
      JOIN fb_campaigns c ON s.campaign_id = c.campaign_id
      UNION ALL
      SELECT 'google', ad_date, campaign_name, CAST(NULL AS VARCHAR), COALESCE(spend, 0),
             COALESCE(impressions, 0), CAST(NULL AS BIGINT), COALESCE(clicks, 0),
             COALESCE(conversions, 0), COALESCE(value, 0), url_parameters
      FROM google_ads_daily)
"""

FB_ADS_MATCHED_SQL = f"WITH {MATCHED_CTE} SELECT * FROM m"

ADS_UNIFIED_SQL = f"""
SELECT 'facebook' AS platform, f.ad_date, CAST(date_trunc('month', f.ad_date) AS DATE) AS ad_month,
       c.campaign_name, s.adset_name, COALESCE(f.spend, 0) AS spend,
       COALESCE(f.impressions, 0) AS impressions, COALESCE(f.reach, 0) AS reach,
       COALESCE(f.clicks, 0) AS clicks, COALESCE(f.leads, 0) AS leads,
       COALESCE(f.value, 0) AS value, f.url_parameters
FROM fb_ads_daily f LEFT JOIN fb_adsets s ON f.adset_id = s.adset_id
LEFT JOIN fb_campaigns c ON f.campaign_id = c.campaign_id
UNION ALL
SELECT 'google', ad_date, CAST(date_trunc('month', ad_date) AS DATE), campaign_name, adset_name,
       COALESCE(spend, 0), COALESCE(impressions, 0), COALESCE(reach, 0), COALESCE(clicks, 0),
       COALESCE(conversions, 0), COALESCE(value, 0), url_parameters
FROM google_ads_daily
"""

DAILY_CAMPAIGN_REPORT_SQL = f"""
WITH {MATCHED_CTE},
g AS (SELECT ad_date, campaign_name, {UTM_CLEAN} AS utm_campaign,
             SUM(spend) AS total_spend, SUM(impressions) AS total_impressions,
             SUM(clicks) AS total_clicks, SUM(value) AS total_value
      FROM m GROUP BY 1, 2, 3)
SELECT ad_date, campaign_name, utm_campaign, CAST(total_spend AS BIGINT) AS total_spend,
       CAST(total_impressions AS BIGINT) AS total_impressions,
       CAST(total_clicks AS BIGINT) AS total_clicks, CAST(total_value AS BIGINT) AS total_value,
       {_kpis('total_spend', 'total_impressions', 'total_clicks', 'total_value')}
FROM g
"""

MONTHLY_TOTALS_CTE = f"""
{ALL_ROWS_CTE},
g AS (SELECT CAST(date_trunc('month', ad_date) AS DATE) AS ad_month, {UTM_RAW} AS utm_campaign,
             CAST(SUM(spend) AS BIGINT) AS total_spend,
             CAST(SUM(impressions) AS BIGINT) AS total_impressions,
             CAST(SUM(clicks) AS BIGINT) AS total_clicks, CAST(SUM(value) AS BIGINT) AS total_value
      FROM a GROUP BY 1, 2),
k AS (SELECT *, {_kpis('total_spend', 'total_impressions', 'total_clicks', 'total_value')} FROM g)
"""

MONTHLY_CAMPAIGN_REPORT_SQL = f"""
WITH {MONTHLY_TOTALS_CTE}
SELECT ad_month, utm_campaign, total_spend, total_impressions, total_clicks, total_value,
       cpc, cpm, ctr, romi
FROM k
"""

MONTHLY_KPI_CHANGE_SQL = f"""
WITH {MONTHLY_TOTALS_CTE},
p AS (SELECT *, lag(cpm) OVER w AS prev_cpm, lag(ctr) OVER w AS prev_ctr, lag(romi) OVER w AS prev_romi
      FROM k WINDOW w AS (PARTITION BY utm_campaign ORDER BY ad_month))
SELECT ad_month, utm_campaign, total_spend, total_impressions, total_clicks, total_value,
       cpc, cpm, ctr, romi,
       {_pct_change('cpm', 'prev_cpm')} AS cpm_diff_percentage,
       {_pct_change('ctr', 'prev_ctr')} AS ctr_diff_percentage,
       {_pct_change('romi', 'prev_romi')} AS romi_diff_percentage
FROM p
"""

UTM_CAMPAIGN_EXTRACT_SQL = f"""
WITH u AS (SELECT url_parameters FROM fb_ads_daily UNION ALL SELECT url_parameters FROM google_ads_daily)
SELECT url_parameters, {UTM_RAW} AS utm_raw, {UTM_CLEAN} AS utm_clean, COUNT(*) AS rows
FROM u WHERE url_parameters IS NOT NULL GROUP BY url_parameters
"""

PLATFORM_COMPARISON_SQL = f"""
WITH {ALL_ROWS_CTE},
g AS (SELECT platform, CAST(SUM(spend) AS BIGINT) AS total_spend,
             CAST(SUM(impressions) AS BIGINT) AS total_impressions,
             CAST(SUM(clicks) AS BIGINT) AS total_clicks, CAST(SUM(value) AS BIGINT) AS total_value,
             CAST(SUM(leads) AS BIGINT) AS total_leads
      FROM a GROUP BY platform)
SELECT platform, total_spend, total_impressions, total_clicks, total_value, total_leads,
       {_kpis('total_spend', 'total_impressions', 'total_clicks', 'total_value')}
FROM g
"""

RANK_CAMPAIGNS_SQL = f"""
WITH {MATCHED_CTE},
g AS (SELECT platform, campaign_name, CAST(SUM(spend) AS BIGINT) AS total_spend,
             CAST(SUM(value) AS BIGINT) AS total_value
      FROM m WHERE campaign_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, {_ratio('total_value - total_spend', 'total_spend', 100)} AS romi FROM g),
o AS (SELECT CAST(row_number() OVER (ORDER BY romi DESC, total_spend DESC, platform, campaign_name)
                  AS INTEGER) AS rank, platform, campaign_name, total_spend, total_value, romi
      FROM r WHERE romi IS NOT NULL)
SELECT * FROM o WHERE rank <= 10
"""

CAMPAIGN_RANKINGS_SQL = f"""
WITH {MATCHED_CTE},
g AS (SELECT platform, campaign_name, CAST(SUM(spend) AS BIGINT) AS total_spend,
             CAST(SUM(impressions) AS BIGINT) AS total_impressions,
             CAST(SUM(clicks) AS BIGINT) AS total_clicks, CAST(SUM(value) AS BIGINT) AS total_value
      FROM m WHERE campaign_name IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, {_ratio('total_clicks', 'total_impressions', 100)} AS ctr,
             {_ratio('total_value - total_spend', 'total_spend', 100)} AS romi FROM g),
v AS (SELECT 'spend' AS metric, CAST(total_spend AS DOUBLE) AS x, * FROM t
      UNION ALL SELECT 'romi', CAST(romi AS DOUBLE), * FROM t
      UNION ALL SELECT 'ctr', CAST(ctr AS DOUBLE), * FROM t),
d AS (SELECT 'best' AS direction, 1 AS sgn UNION ALL SELECT 'worst', -1),
o AS (SELECT metric, direction,
             CAST(row_number() OVER (PARTITION BY metric, direction
                                     ORDER BY sgn * x DESC, total_spend DESC, platform, campaign_name)
                  AS INTEGER) AS rank,
             platform, campaign_name, total_spend, total_impressions, total_clicks, total_value, ctr, romi
      FROM v, d WHERE x IS NOT NULL)
SELECT * FROM o WHERE rank <= 10
"""

ADS_ORPHAN_AUDIT_SQL = """
WITH t AS (
  SELECT f.spend, s.adset_id IS NULL AS unknown_adset,
         s.adset_id IS NOT NULL AND (s.campaign_id IS NULL OR sc.campaign_id IS NULL)
             AS adset_campaign_missing,
         f.campaign_id IS NULL OR fc.campaign_id IS NULL AS row_campaign_missing,
         s.adset_id IS NOT NULL AND f.campaign_id IS NOT NULL AND s.campaign_id IS NOT NULL
             AND f.campaign_id <> s.campaign_id AS campaign_mismatch
  FROM fb_ads_daily f
  LEFT JOIN fb_adsets s ON f.adset_id = s.adset_id
  LEFT JOIN fb_campaigns sc ON s.campaign_id = sc.campaign_id
  LEFT JOIN fb_campaigns fc ON f.campaign_id = fc.campaign_id)
SELECT 'all_rows' AS check_name, COUNT(*) AS rows, CAST(COALESCE(SUM(spend), 0) AS BIGINT) AS spend FROM t
UNION ALL SELECT 'unknown_adset', COUNT(*), CAST(COALESCE(SUM(spend), 0) AS BIGINT) FROM t WHERE unknown_adset
UNION ALL SELECT 'adset_campaign_missing', COUNT(*), CAST(COALESCE(SUM(spend), 0) AS BIGINT)
          FROM t WHERE adset_campaign_missing
UNION ALL SELECT 'row_campaign_missing', COUNT(*), CAST(COALESCE(SUM(spend), 0) AS BIGINT)
          FROM t WHERE row_campaign_missing
UNION ALL SELECT 'campaign_mismatch', COUNT(*), CAST(COALESCE(SUM(spend), 0) AS BIGINT)
          FROM t WHERE campaign_mismatch
UNION ALL SELECT 'matched', COUNT(*), CAST(COALESCE(SUM(spend), 0) AS BIGINT)
          FROM t WHERE NOT unknown_adset AND NOT adset_campaign_missing
"""
