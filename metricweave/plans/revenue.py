"""Recurring-revenue analytics over game payments and their payers.

Two views of the same payments:

* the **row ledger** works at (month, user, game) grain, where a user's
  "previous" and "next" rows are neighbouring paying rows however many
  months apart (``revenue_ledger``, ``payment_sequence``);
* the **calendar view** first sums to (user, month) and then compares each
  calendar month with the one before (``monthly_revenue_summary``,
  ``monthly_churn``, ``mrr_bridge``, ``segment_metrics``, cohorts and
  lifetimes).

Scale notes.  Every job starts with a grouped sum whose partial aggregate
runs before the shuffle, so a hot account (one reseller can hold a large
share of all payments) collapses to one row per month on each map task.
Windows only ever run over those aggregated rows, partitioned by user, so
a partition holds at most one row per month (or per month and game).
The calendar tables come from one more grouped sum: each user-month counts in
its own month and, as "last month", in the one after.  Months without
payments are filled in on that small monthly result, so payments are read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricweave.functions.dates import month_start
from metricweave.functions.money import MONEY, cents, money_ratio_2dp, round_div_2dp
from metricweave.operators.ordered_steps import steps_reached
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table



def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")


# --------------------------------------------------------------------------
# building blocks


def kept_payments(payments: DataFrame) -> DataFrame:
    """Payments that revenue jobs count: user known, NULL amounts as 0."""
    return payments.where(F.col("user_id").isNotNull()).select(
        "user_id",
        "game_name",
        month_start("payment_date").alias("month"),
        F.coalesce(F.col("revenue_amount_usd"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
    )


def paying_users(users: DataFrame) -> DataFrame:
    """One row per payer; repeated rows of the payer list are copies."""
    return users.dropDuplicates(["user_id"])


def user_months(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue per user and month, the calendar view's grain: over all games, or for
    each value of the payment columns ``by`` on its own."""
    return (kept_payments(payments)
            .groupBy(*by, "user_id", "month")
            .agg(F.sum("amount").cast(MONEY).alias("revenue")))


def with_neighbours(um: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds the user's previous and next paying month, previous revenue and
    first paying month.  Partitions hold one row per month of one user."""
    w = Window.partitionBy(*by, "user_id").orderBy("month")
    return um.select(
        "*",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("revenue").over(w).alias("prev_revenue"),
        F.lead("month").over(w).alias("next_month"),
        F.min("month").over(Window.partitionBy(*by, "user_id")).alias("first_month"),
    )


def monthly_moves(nb: DataFrame, by: Sequence[str] = (), months: tuple[Column, Column] | None = None) -> DataFrame:
    """Money and users of every month, split by how they compare with the month before.

    ``nb`` holds ``with_neighbours`` rows.  Each counts in its own month and, as last
    month's payment, in the month after, where the user has churned unless they paid
    again.  Every group of ``by`` has a row for every month from the first to the last
    payment of any group, or within ``months`` when given."""
    both = nb.withColumn("__later", F.explode(F.array(F.lit(False), F.lit(True))))
    now, later = ~F.col("__later"), F.col("__later")
    rev, prev = F.col("revenue"), F.col("prev_revenue")
    new = now & F.col("prev_month").isNull()
    retained = now & F.coalesce(F.col("prev_month") == F.add_months("month", -1), F.lit(False))
    reactivated = now & F.col("prev_month").isNotNull() & ~retained
    churned = later & (F.col("next_month").isNull() | (F.col("next_month") > F.add_months("month", 1)))
    money = {
        "mrr": (now, rev), "prev_mrr": (later, rev), "new_mrr": (new, rev), "reactivated_mrr": (reactivated, rev),
        "expansion_mrr": (retained, F.greatest(rev - prev, zero_money())),
        "contraction_mrr": (retained, F.greatest(prev - rev, zero_money())), "churned_mrr": (churned, rev),
    }
    users = {"paid_users": now, "prev_paid_users": later, "new_users": new, "reactivated_users": reactivated,
             "retained_users": retained, "churned_users": churned}
    moves = both.groupBy(*by, F.when(later, F.add_months("month", 1)).otherwise(F.col("month")).alias("month")).agg(
        *[F.sum(F.when(kind, amount)).alias(name) for name, (kind, amount) in money.items()],
        *[F.count_if(kind).alias(name) for name, kind in users.items()])

    # From here on there is one row per group and month.
    everything = Window.partitionBy()
    in_order = Window.partitionBy(*by).orderBy("month")
    first, last = months or (F.min("month").over(everything),
                             F.max(F.when(F.col("paid_users") > 0, F.col("month"))).over(everything))
    spans = moves.select(
        "*", last.alias("__last"),
        F.when(F.lag("month").over(in_order).isNull(), first).otherwise(F.col("month")).alias("__from"),
        F.coalesce(F.add_months(F.lead("month").over(in_order), -1), last).alias("__to"))
    filled = spans.where(F.col("month") <= F.col("__last")).withColumn(
        "__month", F.explode(F.sequence("__from", F.least("__to", "__last"), one_month())))
    here = F.col("__month") == F.col("month")
    return filled.select(
        *by, F.col("__month").alias("month"),
        *[F.coalesce(F.when(here, F.col(name)), zero_money()).cast(MONEY).alias(name) for name in money],
        *[F.when(here, F.col(name)).otherwise(F.lit(0).cast("bigint")).alias(name) for name in users])


def month_bounds(df: DataFrame, column: str = "month") -> tuple[Column, Column]:
    """First and last month of ``df`` as one scalar subquery."""
    span = df.select(F.struct(F.min(column).alias("lo"), F.max(column).alias("hi"))).scalar()
    return span.getField("lo"), span.getField("hi")


def _arppu(mrr: Column, users: Column) -> Column:
    return F.when(users > 0, round_div_2dp(cents(mrr), users * 100))


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, round_div_2dp(num.cast("decimal(38,0)") * 100, den))


# --------------------------------------------------------------------------
# row ledger


def monthly_user_game_revenue(payments: DataFrame) -> DataFrame:
    """Revenue and payment count per (month, user, game); a NULL user or game
    is a group of its own."""
    return (payments
            .groupBy(month_start("payment_date").alias("year_month"), "user_id", "game_name")
            .agg(F.sum(F.coalesce(F.col("revenue_amount_usd"), F.lit(0).cast("decimal(18,2)")))
                 .cast(MONEY).alias("revenue"),
                 F.count(F.lit(1)).alias("payments")))


def _user_rows_window() -> Window:
    # Two games in one month would tie on month alone; the game name (NULL
    # last) makes the order total.
    return Window.partitionBy("user_id").orderBy("year_month", F.asc_nulls_last("game_name"))


def payment_sequence(payments: DataFrame) -> DataFrame:
    """Each (month, user, game) row with the previous row's revenue and the
    previous and next paying months of the same user."""
    rows = (kept_payments(payments)
            .groupBy(F.col("month").alias("year_month"), "user_id", "game_name")
            .agg(F.sum("amount").cast(MONEY).alias("revenue")))
    w = _user_rows_window()
    return rows.select(
        "year_month", "user_id", "game_name", "revenue",
        F.lag("revenue").over(w).alias("prev_revenue"),
        F.lag("year_month").over(w).alias("prev_payment_month"),
        F.lead("year_month").over(w).alias("next_payment_month"),
    )


def revenue_ledger(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Per-user monthly ledger by game for the revenue dashboard.

    At this grain ``paid_users`` is 1 and ``arppu`` equals ``mrr``; churn
    means "no later paying row", and rates compare with the previous row.
    Payer attributes are joined last, after the windows, from a
    de-duplicated payer list, so repeated payer rows cannot multiply rows.
    """
    seq = payment_sequence(payments)
    first = F.col("prev_payment_month").isNull()
    last = F.col("next_payment_month").isNull()
    mrr = F.col("revenue")
    prev = F.col("prev_revenue")
    ledger = seq.select(
        "user_id", "game_name", "year_month",
        F.lit(1).cast("bigint").alias("paid_users"),
        mrr.alias("mrr"),
        mrr.alias("arppu"),
        F.when(first, mrr).otherwise(zero_money()).alias("new_mrr"),
        F.when(last, 1).otherwise(0).cast("bigint").alias("churned_users"),
        F.when(last, mrr).otherwise(zero_money()).alias("churned_revenue"),
        F.when(~first & last, F.lit(100)).otherwise(0).cast(MONEY).alias("churn_rate"),
        F.coalesce(F.when(last & (prev > 0), money_ratio_2dp(mrr, prev, 100)),
                   zero_money()).alias("revenue_churn_rate"),
        F.when(first, zero_money()).otherwise(F.greatest(mrr - prev, zero_money()))
        .cast(MONEY).alias("expansion_mrr"),
        F.when(first, zero_money()).otherwise(F.greatest(prev - mrr, zero_money()))
        .cast(MONEY).alias("contraction_mrr"),
    )
    payers = paying_users(users).select("user_id", "language", "age")
    return ledger.join(payers, "user_id", "left").select(
        "user_id", "game_name", "language", "age", "year_month", "paid_users", "mrr", "arppu",
        "new_mrr", "churned_users", "churned_revenue", "churn_rate", "revenue_churn_rate",
        "expansion_mrr", "contraction_mrr",
    )


# --------------------------------------------------------------------------
# calendar view


def monthly_revenue_summary(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Calendar-month MRR, paying users, ARPPU, new payers and their MRR,
    with months without payments included.  ``by`` names payment columns
    (``game_name``) whose values are each judged by their own payments."""
    return monthly_revenue_summary_from_neighbours(with_neighbours(user_months(payments, by), by), by)


def monthly_revenue_summary_from_neighbours(nb: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``monthly_revenue_summary`` from ``with_neighbours`` rows (one per user and paying month)."""
    return monthly_moves(nb, by).select(
        *by, "month", "mrr", "paid_users", _arppu(F.col("mrr"), F.col("paid_users")).alias("arppu"),
        F.col("new_users").alias("new_paid_users"), "new_mrr")


def _churn_rates() -> list[Column]:
    return [_rate(F.col("churned_users"), F.col("prev_paid_users")).alias("churn_rate"),
            money_ratio_2dp(F.col("churned_mrr"), F.col("prev_mrr"), 100).alias("revenue_churn_rate")]


def monthly_churn(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Users who paid last month and not this month, their lost revenue,
    and both as rates over last month's totals; ``by`` as in ``monthly_revenue_summary``."""
    return monthly_churn_from_neighbours(with_neighbours(user_months(payments, by), by), by)


def monthly_churn_from_neighbours(nb: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``monthly_churn`` from ``with_neighbours`` rows (one per user and paying month)."""
    return monthly_moves(nb, by).select(
        *by, "month", "prev_paid_users", "prev_mrr", "churned_users",
        F.col("churned_mrr").alias("churned_revenue"), *_churn_rates())


BRIDGE_COLUMNS = ["mrr", "prev_mrr", "new_mrr", "reactivated_mrr", "expansion_mrr", "contraction_mrr",
                  "churned_mrr", "new_users", "reactivated_users", "retained_users", "churned_users"]


def mrr_bridge(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Splits each month's MRR change into new, reactivated, expansion,
    contraction and churned parts; ``by`` as in ``monthly_revenue_summary``.

    mrr - prev_mrr = new + reactivated + expansion - contraction - churned.
    """
    return mrr_bridge_from_neighbours(with_neighbours(user_months(payments, by), by), by)


def mrr_bridge_from_neighbours(nb: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``mrr_bridge`` from ``with_neighbours`` rows (one per user and paying month)."""
    return monthly_moves(nb, by).select(*by, "month", *BRIDGE_COLUMNS)


def game_mrr_bridge(payments: DataFrame) -> DataFrame:
    """The MRR bridge of each game with its churn rates: which games gain or lose payers."""
    by = ["game_name"]
    moves = monthly_moves(with_neighbours(user_months(payments, by), by), by)
    return moves.select(*by, "month", *BRIDGE_COLUMNS, *_churn_rates())


def _segment_values(users: DataFrame) -> DataFrame:
    """One row per payer with both segment values: language trimmed and
    lower-cased, age as text."""
    return paying_users(users).select(
        "user_id",
        F.lower(F.trim("language")).alias("language_value"),
        F.col("age").cast("string").alias("age_value"),
    )


def _attach_segments(df: DataFrame, seg_values: DataFrame, how: str = "left") -> DataFrame:
    """Repeats each row once per segment; users missing from the payer list
    get NULL segment values, or are left out by an ``inner`` join."""
    both = F.array(
        F.struct(F.lit("language").alias("segment"), F.col("language_value").alias("segment_value")),
        F.struct(F.lit("age").alias("segment"), F.col("age_value").alias("segment_value")),
    )
    return (df.join(seg_values, "user_id", how)
            .withColumn("s", F.explode(both))
            .drop("language_value", "age_value")
            .select("*", "s.segment", "s.segment_value").drop("s"))


def segment_metrics(payments: DataFrame, users: DataFrame, months: Sequence | None = None,
                    languages: Sequence[str] | None = None,
                    ages: Sequence[int] | None = None) -> DataFrame:
    """Calendar-month MRR, payers, ARPPU, new payers and churn by payer
    language and by payer age.

    The dashboard's filters: ``languages`` and ``ages`` keep only payers
    with those values (compared trimmed and lower-cased, and as whole
    numbers); ``months`` keeps only those output months.  The month filter
    applies after the month-over-month comparison, so churn in the first
    kept month still sees the month before it."""
    return segment_metrics_from_neighbours(with_neighbours(user_months(payments)), users,
                                           months, languages, ages)


def segment_metrics_from_neighbours(nb: DataFrame, users: DataFrame,
                                    months: Sequence | None = None,
                                    languages: Sequence[str] | None = None,
                                    ages: Sequence[int] | None = None) -> DataFrame:
    """``segment_metrics`` from ``with_neighbours`` rows (one per user and paying month)."""
    seg_users = _segment_values(users)
    bounds, how = None, "left"
    if languages is not None or ages is not None:
        bounds = month_bounds(nb)  # of all payers, also those that the filters leave out
        # An inner join stays above the monthly sums.  A semi join would be moved below them and
        # bring all payments of one user into one task.
        how = "inner"
        if languages is not None:
            seg_users = seg_users.where(F.col("language_value").isin([v.strip().lower() for v in languages]))
        if ages is not None:
            seg_users = seg_users.where(F.col("age_value").isin([str(int(a)) for a in ages]))
    keys = ["segment", "segment_value"]
    out = monthly_moves(_attach_segments(nb, seg_users, how), keys, bounds).select(
        *keys, "month", "mrr", "paid_users", _arppu(F.col("mrr"), F.col("paid_users")).alias("arppu"),
        F.col("new_users").alias("new_paid_users"), "churned_users", _churn_rates()[0])
    return out if months is None else out.where(F.col("month").isin(list(months)))


def user_lifetime(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per payer: first and last paying month, lifetime in calendar months
    (both ends included), paying months and lifetime revenue; with ``by``, per
    payer and value of those payment columns."""
    return user_lifetime_from_months(user_months(payments, by), by)


def user_lifetime_from_months(um: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``user_lifetime`` from (user_id, month, revenue) rows, one per paying month."""
    return (um.groupBy(*by, "user_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("paying_months"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
    ).select(
        *by, "user_id", "first_month", "last_month",
        (F.months_between("last_month", "first_month").cast("int") + 1).alias("lifetime_months"),
        "paying_months", "total_revenue",
    ))


def lifetime_summary(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean customer lifetime and mean lifetime value, each payer weighing once."""
    return user_lifetime(payments, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("paying_users"),
        F.avg(F.col("lifetime_months").cast("double")).alias("mean_lifetime_months"),
        F.avg(F.col("total_revenue").cast("double")).alias("mean_lifetime_value"),
        F.coalesce(F.sum("total_revenue"), zero_money()).cast(MONEY).alias("total_revenue"),
    )


def cohort_retention(payments: DataFrame) -> DataFrame:
    """Users and revenue by first paying month (cohort) and months since,
    with the retained share; empty cells up to the last month included."""
    return cohort_retention_from_neighbours(with_neighbours(user_months(payments)))


def cohort_retention_from_neighbours(nb: DataFrame) -> DataFrame:
    """``cohort_retention`` from ``with_neighbours`` rows (one per user and paying month)."""
    cells = nb.select(
        F.col("first_month").alias("cohort"),
        F.months_between("month", "first_month").cast("int").alias("months_since"),
        "revenue",
    ).groupBy("cohort", "months_since").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("revenue").alias("revenue"))
    # One row per cohort and month with payments; the months between are filled in.
    in_order = Window.partitionBy("cohort").orderBy("months_since")
    last = F.max(F.add_months("cohort", F.col("months_since"))).over(Window.partitionBy())
    spans = cells.select(
        "*", F.first("active_users").over(in_order).alias("cohort_size"),
        F.coalesce(F.lead("months_since").over(in_order) - 1,
                   F.months_between(last, "cohort").cast("int")).alias("__to"))
    filled = spans.withColumn("__since", F.explode(F.sequence("months_since", "__to")))
    here = F.col("__since") == F.col("months_since")
    active = F.when(here, F.col("active_users")).otherwise(F.lit(0).cast("bigint"))
    return filled.select(
        "cohort", F.col("__since").alias("months_since"), "cohort_size", active.alias("active_users"),
        (active / F.col("cohort_size")).alias("retained_share"),
        F.coalesce(F.when(here, F.col("revenue")), zero_money()).cast(MONEY).alias("revenue"),
    )


def cohort_revenue_retention(payments: DataFrame) -> DataFrame:
    """Net revenue retention per cohort: each month's revenue from a first
    paying month's users over what they paid in that first month.

    Built on the cohort table (one row per cohort and month since), so the
    window per cohort runs over a few dozen aggregated rows."""
    return cohort_revenue_retention_from_cohorts(cohort_retention(payments))


def cohort_revenue_retention_from_cohorts(cohorts: DataFrame) -> DataFrame:
    """``cohort_revenue_retention`` from ``cohort_retention`` rows."""
    first = F.max(F.when(F.col("months_since") == 0, F.col("revenue"))).over(Window.partitionBy("cohort"))
    rows = cohorts.select("cohort", "months_since", "cohort_size", "revenue",
                          first.cast(MONEY).alias("cohort_revenue"))
    return rows.select("*", F.when(F.col("cohort_revenue") > 0,
                                   F.col("revenue").cast("double") / F.col("cohort_revenue").cast("double"))
                       .alias("revenue_retention"))


def game_monthly_revenue(payments: DataFrame) -> DataFrame:
    """Revenue, distinct payers, payment count and ARPPU per month and game.

    Distinct payers are counted in two steps, (month, game, user) first,
    so a hot game is spread over many reducers instead of one."""
    per_user = (kept_payments(payments)
                .groupBy("month", "game_name", "user_id")
                .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments")))
    games = per_user.groupBy("month", "game_name").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("paid_users"),
        F.sum("payments").alias("payments"))
    return games.select("month", "game_name", "revenue", "paid_users", "payments",
                        _arppu(F.col("revenue"), F.col("paid_users")).alias("arppu"))


def approx_monthly_paid_users(payments: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct payers per month and game, plus an
    'ALL' row per month, in one grouping-sets aggregate."""
    kept = kept_payments(payments)
    agg = kept.groupingSets([["month", "game_name"], ["month"]], "month", "game_name").agg(
        F.grouping("game_name").alias("all_games"),
        F.count(F.lit(1)).alias("payments"),
        F.approx_count_distinct("user_id", relative_sd).alias("approx_paid_users"))
    return agg.select(
        "month",
        F.when(F.col("all_games") == 1, F.lit("ALL")).otherwise(F.col("game_name")).alias("game_name"),
        "payments",
        F.col("approx_paid_users").cast("bigint").alias("approx_paid_users"))


def payments_orphan_audit(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Payment rows that revenue jobs drop or cannot enrich, per check.

    Payments are pre-aggregated per user before the join with the payer
    list, so the join moves one row per user whatever the row skew."""
    amount = F.col("revenue_amount_usd")
    per_user = payments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(amount).alias("revenue"),
        F.count_if(F.col("game_name").isNull()).alias("null_game_rows"),
        F.sum(F.when(F.col("game_name").isNull(), amount)).alias("null_game_revenue"),
        F.count_if(amount.isNull()).alias("null_amount_rows"),
    )
    known = paying_users(users).select("user_id", F.lit(True).alias("known"))
    flagged = per_user.join(known, "user_id", "left")
    null_user = F.col("user_id").isNull()
    unknown = F.col("user_id").isNotNull() & F.col("known").isNull()
    totals = flagged.agg(
        F.sum("rows").alias("all_rows"),
        F.sum(F.when(null_user, F.col("rows"))).alias("null_user_rows"),
        F.sum(F.when(null_user, F.col("revenue"))).alias("null_user_revenue"),
        F.sum(F.when(unknown, F.col("rows"))).alias("unknown_rows"),
        F.sum(F.when(unknown, F.col("revenue"))).alias("unknown_revenue"),
        F.sum("null_game_rows").alias("null_game_rows"),
        F.sum("null_game_revenue").alias("null_game_revenue"),
        F.sum("null_amount_rows").alias("null_amount_rows"),
    )

    def check(name: str, rows: str, revenue: str | None) -> Column:
        rev = F.col(revenue) if revenue else zero_money()
        return F.struct(F.lit(name).alias("check_name"),
                        F.coalesce(F.col(rows), F.lit(0).cast("bigint")).alias("rows"),
                        F.coalesce(rev, zero_money()).cast(MONEY).alias("revenue"))

    checks = F.array(
        check("null_user_id", "null_user_rows", "null_user_revenue"),
        check("unknown_user", "unknown_rows", "unknown_revenue"),
        check("null_game_name", "null_game_rows", "null_game_revenue"),
        check("null_amount", "null_amount_rows", None),
    )
    return totals.select(F.explode(checks).alias("c"), "all_rows").select(
        "c.check_name", "c.rows", "c.revenue",
        (F.col("c.rows") / F.col("all_rows")).alias("share"))


FUNNEL_STEPS = ("view", "click", "purchase")


def conversion_funnel(events: DataFrame, window_hours: int = 72,
                      steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Ordered funnel: users reaching each of ``steps`` in order within
    ``window_hours`` of their first event of the first step."""
    counts = steps_reached(events, steps, window_hours).agg(
        *[F.count_if(F.col("reached") >= i).alias(f"step{i}") for i in range(1, len(steps) + 1)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("step_no"), F.lit(step).alias("step"), F.col(f"step{i}").alias("users"),
                 F.when(F.col("step1") > 0, F.col(f"step{i}") / F.col("step1")).alias("share_of_start"))
        for i, step in enumerate(steps, start=1)])))


# --------------------------------------------------------------------------
# jobs over a data folder


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_payments")


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_paid_users")


def revenue_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments and payers to the written dashboard ledger."""
    ledger = revenue_ledger(_payments(spark, data_dir), _users(spark, data_dir))
    return write_table(ledger, "revenue_ledger", order_by=["year_month", "user_id", "game_name"])


def monthly_user_game_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_user_game_revenue(_payments(spark, data_dir))


def payment_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_sequence(_payments(spark, data_dir))


def monthly_revenue_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_summary(_payments(spark, data_dir))


def monthly_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_churn(_payments(spark, data_dir))


def mrr_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mrr_bridge(_payments(spark, data_dir))


def game_mrr_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_mrr_bridge(_payments(spark, data_dir))


def segment_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_metrics(_payments(spark, data_dir), _users(spark, data_dir))


def young_payer_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment metrics of 2023 for payers aged 18 to 34 in the three main languages."""
    return segment_metrics(_payments(spark, data_dir), _users(spark, data_dir),
                           months=[date(2023, month, 1) for month in range(1, 13)],
                           languages=["en", "uk", "de"], ages=range(18, 35))


def user_lifetime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_lifetime(_payments(spark, data_dir))


def lifetime_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifetime_summary(_payments(spark, data_dir))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(_payments(spark, data_dir))


def conversion_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_funnel(read_table(spark, data_dir, "events"))


def cohort_revenue_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_revenue_retention(_payments(spark, data_dir))


def game_monthly_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_monthly_revenue(_payments(spark, data_dir))


def payments_orphan_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments_orphan_audit(_payments(spark, data_dir), _users(spark, data_dir))


def approx_monthly_paid_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_paid_users(_payments(spark, data_dir))


def revenue_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes every table behind the revenue dashboard and returns an
    index of what was written: one row per table with its row count.

    The raw payments are scanned twice: once for the ledger, once for the
    roll-up to one row per user and paying month (with each user's
    neighbouring months).  That roll-up is written first and every calendar
    table is built from the written copy, which is far smaller than the
    payments and cuts the lineage.  Each table goes to a fresh folder, so a
    failed refresh leaves earlier tables untouched and can be run again."""
    payments = _payments(spark, data_dir)
    users = _users(spark, data_dir)
    written = {"revenue_ledger": write_table(revenue_ledger(payments, users), "revenue_ledger")}
    nb = write_table(with_neighbours(user_months(payments)), "revenue_user_months")
    builders = {
        "monthly_revenue_summary": monthly_revenue_summary_from_neighbours,
        "monthly_churn": monthly_churn_from_neighbours,
        "mrr_bridge": mrr_bridge_from_neighbours,
        "user_lifetime": lambda rows: user_lifetime_from_months(rows.select("user_id", "month", "revenue")),
        "cohort_retention": cohort_retention_from_neighbours,
    }
    for name, build in builders.items():
        written[name] = write_table(build(nb), name)
    written["cohort_revenue_retention"] = write_table(
        cohort_revenue_retention_from_cohorts(written["cohort_retention"]), "cohort_revenue_retention")
    written["segment_metrics"] = write_table(segment_metrics_from_neighbours(nb, users),
                                             "segment_metrics")
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
             for name, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
