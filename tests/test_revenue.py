"""Recurring-revenue analyses against their reference SQL and brute force."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import assert_same, data_dir, duck

from metricweave.operators.ordered_steps import steps_reached
from metricweave.plans import revenue
from metricweave.plans import revenue_sql as q
from metricweave.sources.tables import read_table

CASES = [
    ("revenue_ledger", revenue.revenue_ledger_job, q.REVENUE_LEDGER_SQL),
    ("monthly_user_game_revenue", revenue.monthly_user_game_revenue_job,
     q.MONTHLY_USER_GAME_REVENUE_SQL),
    ("payment_sequence", revenue.payment_sequence_job, q.PAYMENT_SEQUENCE_SQL),
    ("monthly_revenue_summary", revenue.monthly_revenue_summary_job, q.MONTHLY_REVENUE_SUMMARY_SQL),
    ("monthly_churn", revenue.monthly_churn_job, q.MONTHLY_CHURN_SQL),
    ("mrr_bridge", revenue.mrr_bridge_job, q.MRR_BRIDGE_SQL),
    ("segment_metrics", revenue.segment_metrics_job, q.SEGMENT_METRICS_SQL),
    ("user_lifetime", revenue.user_lifetime_job, q.USER_LIFETIME_SQL),
    ("lifetime_summary", revenue.lifetime_summary_job, q.LIFETIME_SUMMARY_SQL),
    ("cohort_retention", revenue.cohort_retention_job, q.COHORT_RETENTION_SQL),
    ("cohort_revenue_retention", revenue.cohort_revenue_retention_job, q.COHORT_REVENUE_RETENTION_SQL),
    ("game_monthly_revenue", revenue.game_monthly_revenue_job, q.GAME_MONTHLY_REVENUE_SQL),
    ("payments_orphan_audit", revenue.payments_orphan_audit_job, q.PAYMENTS_ORPHAN_AUDIT_SQL),
    ("conversion_funnel", revenue.conversion_funnel_job, q.CONVERSION_FUNNEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql, rel=1e-12, abs_=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_paid_users_within_bound(spark, folder):
    d = data_dir(folder)
    got = {(r.month, r.game_name): (r.payments, r.approx_paid_users)
           for r in revenue.approx_monthly_paid_users_job(spark, d).collect()}
    exact = duck(d).sql("""
        WITH p AS (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, game_name, user_id
                   FROM game_payments WHERE user_id IS NOT NULL)
        SELECT month, game_name, COUNT(*), COUNT(DISTINCT user_id) FROM p GROUP BY 1, 2
        UNION ALL SELECT month, 'ALL', COUNT(*), COUNT(DISTINCT user_id) FROM p GROUP BY 1
    """).fetchall()
    assert len(got) == len(exact)
    for month, game, payments, users in exact:
        n, approx = got[(month, game)]
        assert n == payments
        assert abs(approx - users) <= (1 if users < 20 else 0.05 * users), (month, game, approx, users)


def _payments(spark, rows):
    return spark.createDataFrame(
        rows, "user_id bigint, game_name string, payment_date timestamp, revenue_amount_usd decimal(18,2)")


def test_bridge_parts_explain_the_change(spark):
    d = dt.datetime
    # Made-up payments: user 1 grows, 2 shrinks, 3 churns and returns, 4 is new
    # in March, 5 has a NULL amount that counts as a paying month of 0.
    rows = [(1, "g", d(2024, 1, 5), Decimal("10")), (1, "g", d(2024, 2, 5), Decimal("15")),
            (1, "h", d(2024, 3, 5), Decimal("20")), (2, "g", d(2024, 1, 9), Decimal("30")),
            (2, "g", d(2024, 2, 9), Decimal("5")), (2, "g", d(2024, 3, 9), Decimal("5")),
            (3, "g", d(2024, 1, 1), Decimal("7")), (3, "g", d(2024, 3, 31, 23), Decimal("8")),
            (4, None, d(2024, 3, 2), Decimal("1")), (5, "g", d(2024, 2, 2), None),
            (None, "g", d(2024, 2, 2), Decimal("99"))]
    bridge = {r.month: r for r in revenue.mrr_bridge(_payments(spark, rows)).collect()}
    assert sorted(bridge) == [dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)]
    for r in bridge.values():
        change = r.mrr - r.prev_mrr
        assert change == (r.new_mrr + r.reactivated_mrr + r.expansion_mrr
                          - r.contraction_mrr - r.churned_mrr)
    march = bridge[dt.date(2024, 3, 1)]
    assert (march.new_users, march.reactivated_users, march.retained_users, march.churned_users) \
        == (1, 1, 2, 1)
    assert march.reactivated_mrr == Decimal("8.00")
    assert march.expansion_mrr == Decimal("5.00")


def test_funnel_counts_within_window(spark):
    d = dt.datetime
    # Made-up click stream: user 1 completes in time, 2 clicks too late,
    # 3 buys before clicking, 4 never views, 5 repeats its view.
    rows = [(1, d(2024, 1, 1), "view"), (1, d(2024, 1, 2), "click"), (1, d(2024, 1, 3), "purchase"),
            (2, d(2024, 1, 1), "view"), (2, d(2024, 1, 5), "click"),
            (3, d(2024, 1, 1), "view"), (3, d(2024, 1, 1, 1), "purchase"), (3, d(2024, 1, 1, 2), "click"),
            (4, d(2024, 1, 1), "click"), (4, d(2024, 1, 1), "purchase"),
            (5, d(2024, 1, 1), "view"), (5, d(2024, 1, 1), "view"), (5, d(2024, 1, 4), "click"),
            (5, d(2024, 1, 4), "purchase"), (None, d(2024, 1, 1), "view")]
    events = spark.createDataFrame(rows, "user_id bigint, ts timestamp, event_type string")
    got = [(r.step, r.users) for r in revenue.conversion_funnel(events).orderBy("step_no").collect()]
    assert got == [("view", 4), ("click", 3), ("purchase", 2)]


def test_dashboard_refresh_writes_every_table(spark):
    out = {r.table_name: r.rows
           for r in revenue.revenue_dashboard_refresh(spark, data_dir("sf0.001")).collect()}
    assert set(out) == {"revenue_ledger", "monthly_revenue_summary", "monthly_churn", "mrr_bridge",
                        "user_lifetime", "cohort_retention", "cohort_revenue_retention",
                        "segment_metrics"}
    assert all(n > 0 for n in out.values())
    d = data_dir("sf0.001")
    jobs = {"revenue_ledger": revenue.revenue_ledger_job,
            "monthly_revenue_summary": revenue.monthly_revenue_summary_job,
            "monthly_churn": revenue.monthly_churn_job, "mrr_bridge": revenue.mrr_bridge_job,
            "user_lifetime": revenue.user_lifetime_job,
            "cohort_retention": revenue.cohort_retention_job,
            "cohort_revenue_retention": revenue.cohort_revenue_retention_job,
            "segment_metrics": revenue.segment_metrics_job}
    assert out == {name: job(spark, d).count() for name, job in jobs.items()}


def test_ledger_files_are_written_in_key_order(spark):
    import pyarrow.parquet as pq
    ledger = revenue.revenue_ledger_job(spark, data_dir("sf0.01"))
    files = sorted(f.removeprefix("file://") for f in ledger.inputFiles())
    keys = []
    for f in files:
        t = pq.read_table(f, columns=["year_month", "user_id", "game_name"])
        keys += [(m, u, g is None, g or "") for m, u, g in zip(*(c.to_pylist() for c in t.columns))]
    assert len(keys) == ledger.count()
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_filters_equal_sql_over_filtered_payers(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    language, age = con.execute("""
        SELECT lower(trim(language)), age FROM game_paid_users
        WHERE language IS NOT NULL AND age IS NOT NULL
        GROUP BY 1, 2 ORDER BY COUNT(*) DESC, 1, 2 LIMIT 1""").fetchone()
    months = [r[0] for r in con.execute("""
        SELECT DISTINCT CAST(date_trunc('month', payment_date) AS DATE) AS m FROM game_payments
        ORDER BY m LIMIT 3 OFFSET 1""").fetchall()]
    payers = (f"SELECT user_id FROM game_paid_users WHERE lower(trim(language)) = '{language}' "
              f"AND age = {age}")
    con.execute(f"CREATE VIEW kept AS SELECT * FROM game_payments WHERE user_id IN ({payers})")
    month_list = ", ".join(f"DATE '{m}'" for m in months)
    sql = (q.SEGMENT_METRICS_SQL.replace("FROM game_payments", "FROM kept")
           + f" WHERE g.month IN ({month_list})")
    got = revenue.segment_metrics(read_table(spark, d, "game_payments"),
                                  read_table(spark, d, "game_paid_users"),
                                  months=months, languages=[f"  {language.upper()} "], ages=[age])
    assert got.count() > 0
    assert_same(got, con, sql, rel=1e-12, abs_=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_funnel_with_repeated_rows_matches_sql(spark, folder):
    # Repeated rows must not change the funnel.
    d = data_dir(folder)
    events = read_table(spark, d, "events")
    events = events.union(events)
    assert events.where("user_id IS NOT NULL").count() > 0
    assert_same(revenue.conversion_funnel(events), duck(d), q.CONVERSION_FUNNEL_SQL,
                rel=1e-12, abs_=1e-12)


def _brute_funnel(rows, steps, hours):
    by_user = {}
    for u, ts, kind in rows:
        if u is not None and ts is not None:
            by_user.setdefault(u, []).append((ts, kind))
    reached = [0] * len(steps)
    for evs in by_user.values():
        firsts = [t for t, k in evs if k == steps[0]]
        if not firsts:
            continue
        start = at = min(firsts)
        end = start + dt.timedelta(hours=hours)
        reached[0] += 1
        for i, step in enumerate(steps[1:], start=1):
            nxt = [t for t, k in evs if k == step and at <= t <= end]
            if not nxt:
                break
            at = min(nxt)
            reached[i] += 1
    return reached


@pytest.mark.parametrize("steps,hours", [(("view", "click"), 24),
                                         (("view", "click", "cart", "purchase"), 48),
                                         (("view", "view", "click"), 2),
                                         (("click",), 72)])
def test_funnel_steps_match_brute_force(spark, steps, hours):
    import random
    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 1)
    kinds = ["view", "click", "cart", "purchase", "other"]
    # Made-up click stream: user 1 is hot, with far more events than the rest.
    rows = [(1 if i % 3 == 0 else rnd.randint(2, 60), base + dt.timedelta(minutes=rnd.randint(0, 9000)),
             rnd.choice(kinds)) for i in range(3000)]
    rows += [(None, base, "view"), (5, None, "click")]
    events = spark.createDataFrame(rows, "user_id bigint, ts timestamp, event_type string")
    want = _brute_funnel(rows, list(steps), hours)
    got = revenue.conversion_funnel(events, hours, steps).orderBy("step_no").collect()
    assert [r.step for r in got] == list(steps)
    assert [r.users for r in got] == want
    # A slice for each minute, for a few hours, and one for everything.
    for seconds in (60, 10_000, 10 ** 10):
        reached = [r.reached for r in steps_reached(events, steps, hours, seconds).collect()]
        assert [sum(r >= i for r in reached) for i in range(1, len(steps) + 1)] == want, seconds


def test_payers_are_chosen_after_the_monthly_sums(spark):
    """Otherwise all payments of one user would meet in one task."""
    d = data_dir("sf0.001")
    found = revenue.segment_metrics(read_table(spark, d, "game_payments"), read_table(spark, d, "game_paid_users"), languages=["en"])
    lines = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    sums = next(i for i, line in enumerate(lines) if "Aggregate [user_id" in line and "sum(" in line)
    below = []
    for line in lines[sums + 1:]:
        if depth(line) <= depth(lines[sums]):
            break
        below.append(line)
    assert below and not any("Join" in line for line in below)


def test_filtered_segments_keep_only_chosen_values(spark):
    rows = revenue.young_payer_metrics_job(spark, data_dir("sf0.01")).collect()
    assert {r["segment_value"] for r in rows if r["segment"] == "language"} == {"en", "uk", "de"}
    assert all(18 <= int(r["segment_value"]) <= 34 for r in rows if r["segment"] == "age")
    assert {r["month"].year for r in rows} == {2023}
    assert any(r["churned_users"] for r in rows if r["month"].month == 1)
