"""Tables over all choice questions of the survey: answer counts and associations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from metricweave.functions.stats import chi2_upper_tail
from metricweave.plans.survey import clean_responses
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table

SINGLE_CHOICE = ("MainBranch", "Age", "RemoteWork", "EdLevel", "DevType", "Country", "Currency")


def answer_report(responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Every option of every choice question with its respondents and their share of those
    who answered; answers to multi-choice questions are cut at ``;``."""
    names = [f.name for f in responses.schema.fields if isinstance(f.dataType, StringType)]
    asked = (questions.where(F.col("answer_type").isin("choice", "grid") & F.col("qname").isin(names))
             .select("qid", "qname", "question", "selector").distinct())
    answers = responses.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("qname"), F.col(c).alias("answer")) for c in names])).alias("a")).select("a.*")
    # Equal answers are counted before they are cut into options.
    counted = answers.where(F.col("answer").isNotNull()).groupBy("qname", "answer").count().join(asked, "qname")
    options = F.when(F.col("selector") == "multi", F.split("answer", ";", -1)).otherwise(F.array("answer"))
    given = F.array_distinct(F.filter(options, lambda o: o != ""))
    # The NULL option stands for the answer as a whole.
    rows = counted.select("qid", "question", "count", F.explode(F.concat(given, F.array(F.lit(None)))).alias("option"))
    totals = rows.groupBy("qid", "question", "option").agg(F.sum("count").alias("respondents"))
    answered = F.max(F.when(F.col("option").isNull(), F.col("respondents"))).over(Window.partitionBy("qid", "question"))
    return (totals.select("qid", "question", "option", "respondents", answered.alias("answered"))
            .where(F.col("option").isNotNull())
            .withColumn("share_pct", F.col("respondents") * 100.0 / F.col("answered")))


def contingency_tables(responses: DataFrame, columns: Sequence[str] = SINGLE_CHOICE) -> DataFrame:
    """Responses by both answers for every pair of questions, cells of 0 included.

    A pair has as many cells as its questions have different answers, multiplied."""
    pairs = F.array(*[F.struct(F.lit(x).alias("question_x"), F.lit(y).alias("question_y"),
                               F.col(x).alias("x"), F.col(y).alias("y")) for x, y in combinations(columns, 2)])
    keys = ["question_x", "question_y"]
    seen = (responses.groupBy(*columns).count().select("count", F.inline(pairs))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull())
            .groupBy(*keys, "x", "y").agg(F.sum("count").alias("rows")))
    across = seen.groupBy(*keys, "x").agg(F.sum("rows").alias("x_rows"))
    down = seen.groupBy(*keys, "y").agg(F.sum("rows").alias("y_rows"))
    return across.join(down, keys).join(seen, [*keys, "x", "y"], "left").fillna(0, ["rows"])


def associations(tables: DataFrame, columns: Sequence[str] = SINGLE_CHOICE) -> DataFrame:
    """Chi-square test of independence and Cramer's V for every pair of questions, from
    ``contingency_tables``; 2x2 tables take Yates' correction."""
    keys = ["question_x", "question_y"]
    sizes = tables.groupBy(*keys).agg(
        F.sum("rows").alias("n"), F.count_distinct("x").alias("r"), F.count_distinct("y").alias("c"))
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    expected = F.col("x_rows") * F.col("y_rows") / F.col("n")
    off = F.abs(F.col("rows") - expected)
    off = F.when(dof == 1, off - F.least(F.lit(0.5), off)).otherwise(off)
    found = tables.join(sizes, keys).groupBy(*keys, "n", "r", "c").agg(F.sum(off * off / expected).alias("sum"))
    asked = tables.sparkSession.createDataFrame(list(combinations(columns, 2)), "question_x string, question_y string")
    out = asked.join(found, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
        F.when(dof > 0, F.col("sum")).otherwise(F.lit(0.0)).alias("statistic"),
        F.coalesce(dof, F.lit(0)).cast("int").alias("dof"), F.least("r", "c").alias("least"))
    return out.select(
        *keys, "n", "statistic", "dof",
        F.when(F.col("dof") > 0, chi2_upper_tail(F.col("statistic"), F.greatest("dof", F.lit(1)))).otherwise(F.lit(1.0)).alias("p_value"),
        F.when(F.col("dof") > 0, F.sqrt(F.col("statistic") / (F.col("n") * (F.col("least") - 1)))).alias("cramers_v"))


def answer_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_report(clean_responses(read_table(spark, data_dir, "survey_responses")),
                         read_table(spark, data_dir, "survey_questions"))


def associations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the contingency tables and tests each pair from them."""
    responses = clean_responses(read_table(spark, data_dir, "survey_responses"))
    return associations(write_table(contingency_tables(responses), "survey_contingency"))


ANSWER_REPORT_COLUMNS = ("MainBranch", "Age", "Employment", "RemoteWork", "EdLevel", "LearnCode", "LearnCodeOnline",
                         "YearsCode", "DevType", "Country", "Currency", "LanguageHaveWorkedWith", "LanguageWantToWorkWith")
ANSWER_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (ResponseId) * FROM survey_responses),
a AS (UNPIVOT (SELECT ResponseId, {', '.join(ANSWER_REPORT_COLUMNS)} FROM r) ON {', '.join(ANSWER_REPORT_COLUMNS)} INTO NAME qname VALUE answer),
q AS (SELECT DISTINCT qid, qname, question, selector FROM survey_questions WHERE answer_type IN ('choice', 'grid')),
g AS (SELECT qid, question, ResponseId, CASE WHEN selector = 'multi' THEN string_split(answer, ';') ELSE [answer] END AS options
      FROM a JOIN q USING (qname) WHERE answer <> 'NA'),
n AS (SELECT qid, count(*) AS answered FROM g GROUP BY 1),
o AS (SELECT qid, question, unnest(list_distinct(options)) AS option FROM g)
SELECT qid, question, option, count(*) AS respondents, any_value(answered) AS answered, 100.0 * count(*) / any_value(answered) AS share_pct
FROM o JOIN n USING (qid) WHERE option <> '' GROUP BY 1, 2, 3
"""
