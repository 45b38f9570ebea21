"""What new players cost and how soon they pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricweave.functions.dates import month_start
from metricweave.functions.money import MONEY, money_ratio_2dp, round_div_2dp
from metricweave.operators.joins import keys_join
from metricweave.operators.quantiles import exact_quantiles
from metricweave.plans.revenue import user_months, with_neighbours
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table


def acquisition_payback(fb: DataFrame, google: DataFrame, payments: DataFrame) -> DataFrame:
    """Each month's ad spend against the users who first paid in it.

    ``payback_months`` is the number of months after which their revenue so far has
    reached the spend, NULL while it has not.  Months without ads have no row."""
    ads = fb.select("ad_date", "spend").unionByName(google.select("ad_date", "spend"))
    spend = (ads.where(F.col("ad_date").isNotNull()).groupBy(month_start("ad_date").alias("month"))
             .agg(F.coalesce(F.sum("spend"), F.lit(0).cast("bigint")).alias("ad_spend")))
    cohorts = (with_neighbours(user_months(payments))
               .groupBy(F.col("first_month").alias("month"),
                        F.months_between("month", "first_month").cast("int").alias("since"))
               .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("users")))
    so_far = Window.partitionBy("month").orderBy("since")  # a row per cohort and month
    paid = cohorts.withColumn("so_far", F.sum("revenue").over(so_far))
    back = F.when(F.col("so_far") >= F.col("ad_spend"), F.col("since"))
    out = spend.join(paid, "month", "left").groupBy("month", "ad_spend").agg(
        F.coalesce(F.max(F.when(F.col("since") == 0, F.col("users"))), F.lit(0).cast("bigint")).alias("new_paid_users"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("cohort_revenue"),
        F.min(back).alias("payback_months"))
    cost = F.col("ad_spend").cast(MONEY)
    return out.select(
        "month", "ad_spend", "new_paid_users", "cohort_revenue",
        round_div_2dp(F.col("ad_spend"), F.col("new_paid_users")).alias("cac"),
        money_ratio_2dp(F.col("cohort_revenue") - cost, cost, 100).alias("romi"), "payback_months")


def signup_to_payment(signups: DataFrame, payments: DataFrame) -> DataFrame:
    """Per sign-up month, how many players become payers and after how many days.

    A user signs up once, on the earliest date; payers whose first payment is older than
    that (accounts moved from elsewhere) are counted apart and have no waiting time."""
    joined = (signups.where(F.col("signup_date").isNotNull() & F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.min("signup_date").alias("signed")))
    first = payments.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("payment_date").alias("paid"))
    wait = F.datediff("paid", "signed")
    users = joined.join(first, "user_id", "left").select(
        month_start("signed").alias("signup_month"), F.when(wait >= 0, wait).alias("days"), (wait < 0).alias("before"))
    months = users.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("signups"), F.count_if("before").alias("paid_before"),
        F.count("days").alias("paid_users"), F.avg("days").alias("mean_days"))
    waits = exact_quantiles(users, "days", [0.5, 0.9], ["signup_month"]).select(
        "signup_month", F.col("q0").alias("median_days"), F.col("q1").alias("p90_days"))
    return keys_join(months, waits, ["signup_month"], "left").select(
        "signup_month", "signups", "paid_before", "paid_users",
        (F.col("paid_users") / F.col("signups")).alias("paid_share"), "mean_days", "median_days", "p90_days")


def acquisition_payback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ads and payments to the written payback report."""
    tables = [read_table(spark, data_dir, t) for t in ("fb_ads_daily", "google_ads_daily", "game_payments")]
    return write_table(acquisition_payback(*tables), "acquisition_payback", order_by=["month"])


def signup_to_payment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return signup_to_payment(read_table(spark, data_dir, "game_signups"), read_table(spark, data_dir, "game_payments"))
