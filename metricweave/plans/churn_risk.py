"""Which paying users are likely not to pay next month.

A logistic model learns from every user-month before the last complete month whether
the user paid in the month after.  All it sees of a user-month is what had happened by
then, so the last month in the data stays unseen and serves as the test.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricweave.plans.revenue import kept_payments
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table

FEATURES = ["active_before", "months_known", "paying_months", "months_skipped", "streak_share", "payments", "games",
            "spent", "spent_change"]


def user_month_history(payments: DataFrame) -> DataFrame:
    """One row per user and paying month: features of the user's past up to that month, and
    ``churned``, whether the month after has no payment."""
    months = kept_payments(payments).groupBy("user_id", "month").agg(
        F.sum("amount").cast("double").alias("revenue"), F.count(F.lit(1)).alias("payments"),
        F.approx_count_distinct("game_name").alias("games"))
    w = Window.partitionBy("user_id").orderBy("month")
    gap = F.months_between("month", F.lag("month").over(w))
    known = F.months_between("month", F.min("month").over(w)) + 1
    paid = F.row_number().over(w)
    spent = F.log1p(F.greatest("revenue", F.lit(0.0)))
    following = F.lead("month").over(w)
    return months.select(
        "user_id", "month",
        F.coalesce((gap == 1).cast("double"), F.lit(0.0)).alias("active_before"),
        F.log(known).alias("months_known"), F.log(paid.cast("double")).alias("paying_months"),
        F.log1p(F.coalesce(gap - 1, F.lit(0.0))).alias("months_skipped"), (paid / known).alias("streak_share"),
        F.log(F.col("payments").cast("double")).alias("payments"), F.col("games").cast("double").alias("games"),
        spent.alias("spent"), F.coalesce(spent - F.lag(spent).over(w), F.lit(0.0)).alias("spent_change"),
        (following.isNull() | (following > F.add_months("month", 1))).alias("churned"))


def churn_risk_scores(history: DataFrame) -> DataFrame:
    """Scores the users who paid in the month before the last one of ``history``.

    Where earlier months hold only one outcome, or nothing, every user gets the same
    probability.  Pass a written table: the history is read several times."""
    last = history.agg(F.max("month")).first()[0]
    base = F.add_months(F.lit(last).cast("date"), -1)
    label = F.col("churned").cast("double")
    past = history.where(F.col("month") < base).withColumn("label", label)
    scored = history.where(F.col("month") == base)
    rows, share = past.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not rows or share in (0.0, 1.0):
        probability = F.lit(0.5 if not rows else float(share))
    else:
        steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=1e-4, maxIter=50)]
        scored = Pipeline(stages=steps).fit(past).transform(scored)
        probability = vector_to_array("probability")[1]
    return scored.select("user_id", F.col("month").alias("base_month"), probability.alias("churn_probability"), "churned")


def separation(scores: DataFrame) -> DataFrame:
    """How well the scores tell churned users from others: the share of pairs in the right
    order (``auc``), and the mean probability next to the churned share."""
    labelled = scores.select("churn_probability", F.col("churned").cast("double").alias("label"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", numBins=10_000).evaluate(labelled)
    return labelled.agg(F.count(F.lit(1)).alias("users"), F.lit(auc).alias("auc"),
                        F.avg("churn_probability").alias("mean_probability"), F.avg("label").alias("churned_share"))


def churn_risk_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the scores, and how well they separate as ``churn_risk_quality``."""
    history = write_table(user_month_history(read_table(spark, data_dir, "game_payments")), "churn_history")
    scores = write_table(churn_risk_scores(history), "churn_risk_scores")
    write_table(separation(scores), "churn_risk_quality")
    return scores
