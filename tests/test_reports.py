"""Acquisition, session and survey reports against their reference SQL."""

import math

import pytest
from helpers import assert_same, data_dir, duck

from metricweave.plans import acquisition, sessions, survey_tables
from metricweave.plans import acquisition_sql as q

CASES = [
    (acquisition.acquisition_payback_job, q.ACQUISITION_PAYBACK_SQL),
    (acquisition.signup_to_payment_job, q.SIGNUP_TO_PAYMENT_SQL),
    (sessions.session_funnel_job, sessions.SESSION_FUNNEL_SQL),
    (survey_tables.answer_report_job, survey_tables.ANSWER_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
def test_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_associations_equal_sums_over_all_cells(spark):
    d = data_dir("sf0.001")
    found = {(r.question_x, r.question_y): r for r in survey_tables.associations_job(spark, d).collect()}
    assert len(found) == 21
    for x, y in (("MainBranch", "Age"), ("RemoteWork", "Country")):
        pairs = duck(d).sql(f"""SELECT {x}, {y} FROM (SELECT DISTINCT ON (ResponseId) * FROM survey_responses)
                                WHERE {x} <> 'NA' AND {y} <> 'NA'""").fetchall()
        xs, ys = sorted({p[0] for p in pairs}), sorted({p[1] for p in pairs})
        stat = 0.0
        for a in xs:
            for b in ys:
                expected = sum(p[0] == a for p in pairs) * sum(p[1] == b for p in pairs) / len(pairs)
                stat += (pairs.count((a, b)) - expected) ** 2 / expected
        r = found[x, y]
        assert (r.n, r.dof) == (len(pairs), (len(xs) - 1) * (len(ys) - 1))
        assert r.statistic == pytest.approx(stat, rel=1e-9)
        assert r.cramers_v == pytest.approx(math.sqrt(stat / len(pairs) / (min(len(xs), len(ys)) - 1)))


def test_associations_of_no_responses(spark):
    none = spark.createDataFrame([], ", ".join(f"{c} string" for c in survey_tables.SINGLE_CHOICE))
    rows = survey_tables.associations(survey_tables.contingency_tables(none)).collect()
    assert len(rows) == 21
    assert all((r.n, r.dof, r.statistic, r.p_value, r.cramers_v) == (0, 0, 0.0, 1.0, None) for r in rows)
