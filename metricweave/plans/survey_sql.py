"""Reference SQL (DuckDB dialect) for the survey analyses.

Each constant states, over the raw tables registered as views under their
own names, what the same-named analysis in ``survey`` returns.  The tests
run both and compare.
"""

TEXT_COLUMNS = ["MainBranch", "Age", "Employment", "RemoteWork", "EdLevel", "LearnCode",
                "LearnCodeOnline", "YearsCode", "DevType", "Country", "Currency",
                "LanguageHaveWorkedWith", "LanguageWantToWorkWith"]
ALL_COLUMNS = ["ResponseId", "MainBranch", "Age", "Employment", "RemoteWork", "EdLevel",
               "LearnCode", "LearnCodeOnline", "YearsCode", "DevType", "Country", "Currency",
               "CompTotal", "LanguageHaveWorkedWith", "LanguageWantToWorkWith", "WorkExp",
               "ConvertedCompYearly"]
COLUMN_TYPES = {"ResponseId": "bigint", "CompTotal": "double", "WorkExp": "double",
                "ConvertedCompYearly": "double"}

# One row per response, 'NA' answers as NULL.
RESPONSES_CTE = "r AS (SELECT DISTINCT " + ", ".join(
    f"NULLIF({c}, 'NA') AS {c}" if c in TEXT_COLUMNS else c for c in ALL_COLUMNS
) + " FROM survey_responses)"

ALL_ANSWERED = " AND ".join(f"{c} IS NOT NULL" for c in ALL_COLUMNS)

SURVEY_INGEST_SQL = f"WITH {RESPONSES_CTE} SELECT * FROM r"

RESPONDENT_COUNT_SQL = "SELECT COUNT(DISTINCT ResponseId) AS respondents FROM survey_responses"

COMPLETE_RESPONSES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT COUNT(*) FILTER (WHERE {ALL_ANSWERED}) AS complete_responses, COUNT(*) AS respondents FROM r
"""

WORK_EXPERIENCE_CENTRAL_TENDENCY_SQL = f"""
WITH {RESPONSES_CTE},
v AS (SELECT WorkExp FROM r WHERE WorkExp IS NOT NULL),
c AS (SELECT WorkExp, COUNT(*) AS mode_count FROM v GROUP BY WorkExp)
SELECT CAST(WorkExp AS DOUBLE) AS mode_work_exp, mode_count,
       (SELECT AVG(WorkExp) FROM v) AS mean_work_exp,
       (SELECT quantile_cont(WorkExp, 0.5) FROM v) AS median_work_exp
FROM c WHERE mode_count = (SELECT MAX(mode_count) FROM c)
"""

STATS_BY_EXPERIENCE_SQL = f"""
WITH {RESPONSES_CTE}
SELECT WorkExp, COUNT(*) AS responses, STDDEV_SAMP(ResponseId) AS std_response_id,
       quantile_cont(CAST(ResponseId AS DOUBLE), 0.5) AS median_response_id,
       MIN(ResponseId) AS min_response_id, MAX(ResponseId) AS max_response_id
FROM r WHERE WorkExp IS NOT NULL GROUP BY WorkExp
"""

REMOTE_WORK_CARDINALITY_SQL = f"""
WITH {RESPONSES_CTE} SELECT COUNT(DISTINCT RemoteWork) AS remote_work_answers FROM r
"""

REMOTE_WORK_COUNTS_SQL = f"""
WITH {RESPONSES_CTE}
SELECT RemoteWork, COUNT(*) AS respondents,
       100.0 * COUNT(*) / (SELECT COUNT(*) FROM r) AS share_pct
FROM r WHERE RemoteWork IS NOT NULL GROUP BY RemoteWork
"""

PYTHON_SHARE_SQL = f"""
WITH {RESPONSES_CTE},
c AS (SELECT COUNT(*) FILTER (WHERE contains(lower(LanguageHaveWorkedWith), 'python')) AS python_users,
             COUNT(*) AS respondents FROM r)
SELECT python_users, respondents, 100.0 * python_users / respondents AS python_share_pct FROM c
"""

ONLINE_LEARNING_COUNT_SQL = f"""
WITH {RESPONSES_CTE}
SELECT COUNT(*) FILTER (WHERE contains(lower(LearnCodeOnline), 'online')) AS online_learners FROM r
"""

COMPENSATION_BY_COUNTRY_SQL = f"""
WITH {RESPONSES_CTE}
SELECT Country, contains(lower(LanguageHaveWorkedWith), 'python') AS uses_python,
       COUNT(*) AS respondents, COUNT(ConvertedCompYearly) AS with_pay,
       AVG(ConvertedCompYearly) AS mean_pay, quantile_cont(ConvertedCompYearly, 0.5) AS median_pay
FROM r WHERE Country IS NOT NULL AND LanguageHaveWorkedWith IS NOT NULL
GROUP BY 1, 2
"""

TOP_EARNERS_SQL = f"""
WITH {RESPONSES_CTE},
ranked AS (SELECT CAST(row_number() OVER (ORDER BY ConvertedCompYearly DESC, ResponseId) AS INTEGER) AS rank,
                  ResponseId, ConvertedCompYearly, EdLevel
           FROM r WHERE ConvertedCompYearly IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 5
"""

SURVEY_QUESTIONS_PREVIEW_SQL = "SELECT * FROM survey_questions ORDER BY qid LIMIT 5"

COLUMN_PROFILE_SQL = f"WITH {RESPONSES_CTE} " + " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"'{COLUMN_TYPES.get(c, 'string')}' AS data_type, COUNT({c}) AS non_missing, "
    f"COUNT(*) AS responses FROM r"
    for i, c in enumerate(ALL_COLUMNS))

SURVEY_OVERVIEW_SQL = f"""
WITH {RESPONSES_CTE}
SELECT COUNT(*) AS respondents,
       COUNT(*) FILTER (WHERE {ALL_ANSWERED}) AS complete_responses,
       AVG(WorkExp) AS mean_work_exp, quantile_cont(WorkExp, 0.5) AS median_work_exp,
       COUNT(DISTINCT RemoteWork) AS remote_work_answers,
       100.0 * COUNT(*) FILTER (WHERE contains(lower(LanguageHaveWorkedWith), 'python')) / COUNT(*)
           AS python_share_pct,
       COUNT(*) FILTER (WHERE contains(lower(LearnCodeOnline), 'online')) AS online_learners
FROM r
"""
