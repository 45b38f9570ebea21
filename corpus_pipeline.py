"""A raw corpus made ready for training, stage by stage.

Every stage reads the documents that the stage before has written and keeps their
columns; the last one returns where each document's tokens go in the training
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.contamination import contaminated_texts
from metricweave.llm.languages import UNDETERMINED, fit_on_documents, language_of
from metricweave.llm.line_dedup import remove_repeated_lines
from metricweave.llm.near_duplicates import near_duplicates
from metricweave.llm.packing import pack_documents
from metricweave.llm.tokens import tokenizer_path
from metricweave.operators.joins import small_side
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table


def keep_clear_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters (null and empty texts, too) and those whose
    language stays ambiguous.  The language is told from the text alone."""
    found = docs.withColumn("__language", language_of(F.col("text"), fit_on_documents(docs)))
    clear = (F.col("__language.lang_pred") != UNDETERMINED) & ~F.col("__language.ambiguous")
    return found.filter(clear).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes repeated passages out of the texts, and out the documents that have nothing
    else.  ``n_chars`` follows the text."""
    # Written first: filters on the new text would otherwise make it anew for every use.
    found = write_table(remove_repeated_lines(docs), "texts_without_repeats")
    changed = F.col("n_removed") > 0
    kept = found.filter(~changed | (F.length(F.trim("text")) > 0))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group; a row given twice stays once."""
    found = write_table(near_duplicates(docs), "near_duplicates")
    place = [F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")]
    dropped = small_side(write_table(found.filter(~F.col("kept")).select(*place).distinct(), "dropped_documents"))
    twice = small_side(write_table(found.filter("kept").groupBy(*place).count().filter("count > 1").drop("count"), "repeated_rows"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    kept = docs.join(dropped, same, "left_anti")
    once = kept.join(twice, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(twice, same, "left_anti").unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold an item of the benchmark."""
    found = contaminated_texts(docs, read_table(spark, data_dir, "benchmark"))
    texts = small_side(write_table(found.select(F.col("text_hash").alias("__hash")).distinct(), "contaminated_hashes"))
    return docs.join(texts, F.xxhash64("text") == F.col("__hash"), "left_anti")


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_clear_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``, each written before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
