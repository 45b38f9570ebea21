"""Survey analyses against their reference SQL, on generated and odd data."""

import pytest
from helpers import assert_same, data_dir, duck

from metricweave.plans import survey
from metricweave.plans import survey_sql as q

CASES = [
    ("survey_ingest", survey.survey_ingest, q.SURVEY_INGEST_SQL),
    ("survey_overview", survey.survey_overview_job, q.SURVEY_OVERVIEW_SQL),
    ("respondent_count", survey.respondent_count_job, q.RESPONDENT_COUNT_SQL),
    ("complete_responses", survey.complete_responses_job, q.COMPLETE_RESPONSES_SQL),
    ("work_experience_central_tendency", survey.work_experience_central_tendency_job,
     q.WORK_EXPERIENCE_CENTRAL_TENDENCY_SQL),
    ("stats_by_experience", survey.stats_by_experience_job, q.STATS_BY_EXPERIENCE_SQL),
    ("remote_work_cardinality", survey.remote_work_cardinality_job, q.REMOTE_WORK_CARDINALITY_SQL),
    ("remote_work_counts", survey.remote_work_counts_job, q.REMOTE_WORK_COUNTS_SQL),
    ("python_share", survey.python_share_job, q.PYTHON_SHARE_SQL),
    ("online_learning_count", survey.online_learning_count_job, q.ONLINE_LEARNING_COUNT_SQL),
    ("compensation_by_country", survey.compensation_by_country_job, q.COMPENSATION_BY_COUNTRY_SQL),
    ("top_earners", survey.top_earners_job, q.TOP_EARNERS_SQL),
    ("survey_questions_preview", survey.survey_questions_preview_job, q.SURVEY_QUESTIONS_PREVIEW_SQL),
    ("column_profile", survey.column_profile_job, q.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, folder):
    d = data_dir(folder)
    got = {r["Country"]: r for r in survey.approx_compensation_quantiles_job(spark, d).collect()}
    con = duck(d)
    pay = con.sql(
        "WITH r AS (SELECT DISTINCT ResponseId, NULLIF(Country, 'NA') AS Country, ConvertedCompYearly "
        "FROM survey_responses) SELECT Country, list(ConvertedCompYearly ORDER BY ConvertedCompYearly) "
        "FROM r WHERE Country IS NOT NULL AND ConvertedCompYearly IS NOT NULL GROUP BY Country").fetchall()
    assert set(got) == {c for c, _ in pay}
    for country, values in pay:
        n = len(values)
        row = got[country]
        assert row["n"] == n
        for p, col in [(0.25, "p25"), (0.5, "p50"), (0.9, "p90")]:
            v = row[col]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - p * n) for r in ranks) <= max(1.0, 0.01 * n) + 1
