"""Churn scores on the last month, which the model has not seen."""

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from metricweave.plans import churn_risk
from metricweave.sources.tables import read_table


def test_scores_separate_churned_users(spark):
    scores = churn_risk.churn_risk_scores_job(spark, data_dir("sf0.1"))
    q = churn_risk.separation(scores).first()
    assert scores.count() == scores.select("user_id").distinct().count() == q.users
    assert q.auc > 0.68
    assert q.mean_probability == pytest.approx(q.churned_share, abs=0.15)


def test_last_month_does_not_move_the_scores(spark):
    payments = read_table(spark, data_dir("sf0.001"), "game_payments").where("user_id IS NOT NULL")
    last = payments.agg(F.trunc(F.max("payment_date"), "month")).first()[0]
    # One made-up payer stands in for all payments of the last month.
    other = payments.where(F.col("payment_date") < last).unionByName(
        payments.limit(1).withColumn("user_id", F.lit(-1).cast("bigint")).withColumn("payment_date", F.lit(last)))

    def scores(rows):
        found = churn_risk.churn_risk_scores(churn_risk.user_month_history(rows)).collect()
        return {r.user_id: r.churn_probability for r in found}
    assert scores(payments) == pytest.approx(scores(other), abs=1e-6)


def test_no_payments_give_no_scores(spark):
    none = read_table(spark, data_dir("odd"), "game_payments").limit(0)
    assert churn_risk.churn_risk_scores(churn_risk.user_month_history(none)).count() == 0
