"""Developer survey analysis.

Responses are read with a declared schema.  The survey marks an
unanswered question with the text ``NA``; such answers become NULL in
every text column, and everything else is kept exactly as stored.  Rows
that share a ``ResponseId`` are repeats of one response and count once:
``dropDuplicates`` on the id shuffles by the id alone and keeps one row.

Answers to multi-choice questions are ``;``-joined option texts, so
"has worked with Python" is a case-insensitive search of the answer text
('MicroPython' counts).  Shares are taken over *all* responses, those that
skipped the question included.

Medians are exact and interpolated (the bracketing quantile operator);
``approx_compensation_quantiles`` trades exactness for one sketch pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from metricweave.functions.text import mentions, missing_to_null
from metricweave.operators.descriptive import all_modes, group_stats, top_k
from metricweave.operators.joins import keys_join
from metricweave.operators.quantiles import exact_quantiles
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import preview, profile_columns, read_table

PYTHON_PATTERN = "python"
ONLINE_PATTERN = "online"
APPROX_ACCURACY = 10_000


def clean_responses(raw: DataFrame) -> DataFrame:
    """One row per response, the missing-answer marker turned into NULL."""
    cols = [missing_to_null(f.name).alias(f.name) if isinstance(f.dataType, StringType)
            else F.col(f.name) for f in raw.schema.fields]
    return raw.dropDuplicates(["ResponseId"]).select(*cols)


def _complete(df: DataFrame) -> Column:
    ok = None
    for c in df.columns:
        cond = F.col(c).isNotNull()
        ok = cond if ok is None else ok & cond
    return ok


def respondent_count(responses: DataFrame) -> DataFrame:
    return responses.agg(F.count_distinct("ResponseId").alias("respondents"))


def complete_responses(responses: DataFrame) -> DataFrame:
    """Responses answering all questions, next to all responses."""
    return responses.agg(F.count_if(_complete(responses)).alias("complete_responses"),
                         F.count(F.lit(1)).alias("respondents"))


def work_experience_central_tendency(responses: DataFrame, value: str = "WorkExp") -> DataFrame:
    """Every mode of ``value`` with its count, and the mean and median."""
    modes = all_modes(responses, value)
    median = exact_quantiles(responses, value, [0.5]).select("q0").scalar()
    mean = responses.select(F.avg(value)).scalar()
    return modes.select(
        F.col(value).cast("double").alias("mode_work_exp"), "mode_count",
        mean.alias("mean_work_exp"), median.alias("median_work_exp"))


def stats_by_experience(responses: DataFrame, key: str = "WorkExp",
                        value: str = "ResponseId") -> DataFrame:
    """Count, sample deviation, median, minimum and maximum of ``value`` per
    non-missing ``key``."""
    stats = group_stats(responses.where(F.col(key).isNotNull()), value, [key])
    return stats.select(key, F.col("count").alias("responses"),
                        F.col("std").alias("std_response_id"),
                        F.col("median").alias("median_response_id"),
                        F.col("min").alias("min_response_id"), F.col("max").alias("max_response_id"))


def remote_work_cardinality(responses: DataFrame, column: str = "RemoteWork") -> DataFrame:
    return responses.agg(F.count_distinct(column).alias("remote_work_answers"))


def remote_work_counts(responses: DataFrame, column: str = "RemoteWork") -> DataFrame:
    """Responses per answer and their share of all responses."""
    total = responses.select(F.count(F.lit(1))).scalar()
    counts = responses.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("respondents"))
    return counts.select(column, "respondents",
                         (F.col("respondents") * 100.0 / total).alias("share_pct"))


def python_share(responses: DataFrame, column: str = "LanguageHaveWorkedWith",
                 pattern: str = PYTHON_PATTERN) -> DataFrame:
    """Responses mentioning ``pattern`` as a percentage of all responses."""
    agg = responses.agg(F.count_if(F.coalesce(mentions(column, pattern), F.lit(False)))
                        .alias("python_users"), F.count(F.lit(1)).alias("respondents"))
    return agg.select("python_users", "respondents",
                      F.when(F.col("respondents") > 0,
                             F.col("python_users") * 100.0 / F.col("respondents"))
                      .alias("python_share_pct"))


def online_learning_count(responses: DataFrame, column: str = "LearnCodeOnline",
                          pattern: str = ONLINE_PATTERN) -> DataFrame:
    return responses.agg(F.count_if(F.coalesce(mentions(column, pattern), F.lit(False)))
                         .alias("online_learners"))


def compensation_by_country(responses: DataFrame, pay: str = "ConvertedCompYearly",
                            pattern: str = PYTHON_PATTERN, only_matching: bool = False) -> DataFrame:
    """Mean and interpolated median pay per country and Python flag.

    ``only_matching`` keeps only the respondents who use Python."""
    rows = responses.where(F.col("Country").isNotNull() & F.col("LanguageHaveWorkedWith").isNotNull()) \
        .select("Country", mentions("LanguageHaveWorkedWith", pattern).alias("uses_python"), pay)
    if only_matching:
        rows = rows.where("uses_python")
    keys = ["Country", "uses_python"]
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("respondents"),
                                     F.count(pay).alias("with_pay"),
                                     F.avg(pay).alias("mean_pay"))
    med = exact_quantiles(rows, pay, [0.5], keys).select(*keys, F.col("q0").alias("median_pay"))
    return keys_join(groups, med, keys, "left").select(*keys, "respondents", "with_pay",
                                                         "mean_pay", "median_pay")


def top_earners(responses: DataFrame, k: int = 5, pay: str = "ConvertedCompYearly") -> DataFrame:
    paid = responses.where(F.col(pay).isNotNull()).select("ResponseId", pay, "EdLevel")
    return top_k(paid, [F.desc(pay), F.asc("ResponseId")], k)


def survey_questions_preview(questions: DataFrame, n: int = 5) -> DataFrame:
    return preview(questions, "qid", n)


def column_profile(responses: DataFrame) -> DataFrame:
    """Type and answered count per column, next to the number of responses."""
    return profile_columns(responses).select(
        F.col("position").cast("int").alias("position"), "column_name", "data_type",
        "non_missing", "responses")


def approx_compensation_quantiles(responses: DataFrame, pay: str = "ConvertedCompYearly",
                                  accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quartile, median and 90th percentile of pay per country from one
    mergeable sketch per country (rank error at most n / ``accuracy``)."""
    rows = responses.where(F.col("Country").isNotNull() & F.col(pay).isNotNull())
    q = rows.groupBy("Country").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx(pay, [0.25, 0.5, 0.9], accuracy).alias("__q"))
    return q.select("Country", "n", F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"),
                    F.col("__q")[2].alias("p90"))


def survey_overview(responses: DataFrame) -> DataFrame:
    """The survey's headline figures in one row: respondents, complete
    responses, work-experience mean and median, remote-work answers, Python
    share and online learners."""
    complete = _complete(responses)
    main = responses.agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(complete).alias("complete_responses"),
        F.avg("WorkExp").alias("mean_work_exp"),
        F.count_distinct("RemoteWork").alias("remote_work_answers"),
        F.count_if(F.coalesce(mentions("LanguageHaveWorkedWith", PYTHON_PATTERN), F.lit(False)))
        .alias("__python"),
        F.count_if(F.coalesce(mentions("LearnCodeOnline", ONLINE_PATTERN), F.lit(False)))
        .alias("online_learners"))
    median = exact_quantiles(responses, "WorkExp", [0.5]).select("q0").scalar()
    return main.select(
        "respondents", "complete_responses", "mean_work_exp", median.alias("median_work_exp"),
        "remote_work_answers",
        F.when(F.col("respondents") > 0, F.col("__python") * 100.0 / F.col("respondents"))
        .alias("python_share_pct"),
        "online_learners")


# --------------------------------------------------------------------------
# jobs over a data folder


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_responses(read_table(spark, data_dir, "survey_responses"))


def survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads responses and the question list with declared schemas, writes
    the cleaned responses as ``survey_responses_clean`` and the question
    list as ``survey_dictionary``, and returns the cleaned responses."""
    questions = read_table(spark, data_dir, "survey_questions")
    write_table(questions, "survey_dictionary")
    return write_table(_responses(spark, data_dir), "survey_responses_clean")


def survey_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw responses to the written one-row overview."""
    return write_table(survey_overview(_responses(spark, data_dir)), "survey_overview")


def respondent_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return respondent_count(read_table(spark, data_dir, "survey_responses"))


def complete_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_responses(_responses(spark, data_dir))


def work_experience_central_tendency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_experience_central_tendency(_responses(spark, data_dir))


def stats_by_experience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_by_experience(_responses(spark, data_dir))


def remote_work_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remote_work_cardinality(_responses(spark, data_dir))


def remote_work_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remote_work_counts(_responses(spark, data_dir))


def python_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return python_share(_responses(spark, data_dir))


def online_learning_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_learning_count(_responses(spark, data_dir))


def compensation_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compensation_by_country(_responses(spark, data_dir))


def top_earners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_earners(_responses(spark, data_dir))


def survey_questions_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_questions_preview(read_table(spark, data_dir, "survey_questions"))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_responses(spark, data_dir))


def approx_compensation_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_compensation_quantiles(_responses(spark, data_dir))
