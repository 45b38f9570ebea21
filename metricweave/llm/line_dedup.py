"""Repeated passages of lines, removed everywhere but at their first place.

Long lines are cut into sentences, and long sentences into runs of words, so that a long
passage has several parts even if it fills a single line.  Every three consecutive parts
of a document are hashed as one window.  Windows that occur more than once, in one
document or in many, are found with one global aggregation.  The occurrence with the
smallest (doc_id, position) stays; the parts that later occurrences cover are merged and
taken out of their documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table

WINDOW_LINES = 3
PART_WORDS = 16  # lines with more words are cut; so any lines with over 48 words have more than three parts
BLANK = 0
_LONG = rf"^\s*+(?:\S++\s++){{{PART_WORDS}}}\S"
_SENTENCE_END = r"([.!?]\s|[。！？])"
_RUN = rf"\s*+(?:\S++\s*+){{1,{PART_WORDS}}}+|\s++"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _cut(line: Column) -> Column:
    """The parts of a line in order."""
    # A line has no line breaks, so they can mark the ends of its sentences.
    sentences = F.split(F.regexp_replace(line, _SENTENCE_END, "$1\n"), "\n", -1)
    runs = F.transform(sentences, lambda sentence: F.regexp_extract_all(sentence, F.lit(_RUN), F.lit(0)))
    return F.when(line.rlike(_LONG), F.flatten(runs)).otherwise(F.array(line))


def _parts(text: Column) -> Column:
    """The parts of a text in order, each with the number of its line."""
    return F.flatten(F.transform(_lines(text), lambda line, i: F.transform(
        _cut(line), lambda part: F.struct(i.alias("line"), part.alias("part")))))


def part_hashes(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and parts, a hash of each part of the text; blank parts are 0.
    Spaces that end a part don't count."""
    def hashed(part: Column) -> Column:
        return F.when(F.length(part) > 0, F.xxhash64(part)).otherwise(F.lit(BLANK).cast("long"))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                       F.transform(F.flatten(F.transform(_lines(F.col("text")), _cut)), lambda p: hashed(F.rtrim(p))).alias("parts"))


def line_windows(parts: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """One row per window of :func:`part_hashes` that holds some text: hash_a, hash_b (128 bits
    together), doc_id, text_hash and position (its first part, from 0)."""
    def hashed(i: Column) -> Column:
        part = [F.get("parts", i + k) for k in range(window)]
        return F.struct(i.alias("position"), F.xxhash64(*part).alias("hash_a"),
                        F.xxhash64(F.lit(window), *reversed(part)).alias("hash_b"),
                        reduce(lambda a, b: a | b, [p != BLANK for p in part]).alias("has_text"))

    starts = F.when(F.size("parts") >= window, F.sequence(F.lit(0), F.size("parts") - window))
    windows = parts.select("doc_id", "text_hash", F.explode(F.transform(starts, hashed)).alias("w"))
    return windows.filter("w.has_text").select("w.hash_a", "w.hash_b", "doc_id", "text_hash", "w.position")


def repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Per document with repeats: doc_id, text_hash and ``covered``, the numbers
    of the parts that later occurrences cover."""
    # Texts are cut only here; both uses of the windows below start from the written hashes.
    windows = line_windows(write_table(part_hashes(docs), "part_hashes"), window)
    place = F.struct("doc_id", "text_hash", "position")
    # Written so that the join below reads two plain tables: adaptive execution can
    # then split a window that holds a large share of all rows.
    repeated = write_table(windows.groupBy("hash_a", "hash_b")
                           .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
                           .filter("times > 1").drop("times"), "repeated_windows")
    same_document = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_hash") == F.col("text_hash"))
    # Parts of the first occurrence stay also where a later one overlaps it.
    begin = F.when(same_document, F.greatest("position", F.col("first.position") + window)).otherwise(F.col("position"))
    later = (windows.join(repeated, ["hash_a", "hash_b"])
             .filter(~same_document | (F.col("position") > F.col("first.position")))
             .select("doc_id", "text_hash", begin.alias("begin"), (F.col("position") + window - 1).alias("end"))
             .filter("begin <= end"))
    return (later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
            .select("doc_id", "text_hash", F.array_distinct(F.flatten(F.transform(
                "ranges", lambda r: F.sequence(r["begin"], r["end"])))).alias("covered")))


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and the columns n_lines
    and n_removed, the lines taken out whole or in part.

    Documents with fewer parts than a window, and null or empty texts, stay as they
    are.  Windows of blank parts don't count.  Rows equal in doc_id and text are one
    document given twice: all of them get the same result.  A document that repeats
    others line by line keeps an empty text."""
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    found = repeated_lines(docs, window).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"),
                                              F.col("covered").alias("__covered"))
    joined = docs.select(*[F.col(f"`{c}`") for c in kept], F.xxhash64("text").alias("__text_hash")).join(
        found, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")), "left")
    parts = F.when(F.col("__covered").isNotNull(), _parts(F.col("text")))
    joined = joined.withColumn("__parts", parts)
    joined = joined.withColumn("__places", F.array_except(F.sequence(F.lit(0), F.size("__parts") - 1), F.col("__covered")))
    line = lambda i: F.get("__parts", i)["line"]
    new_line = lambda i, k: (k > 0) & (line(i) != line(F.get("__places", k - 1)))
    rest = F.array_join(F.transform("__places", lambda i, k: F.concat(
        F.when(new_line(i, k), "\n").otherwise(""), F.get("__parts", i)["part"])), "")
    return joined.select(
        *[(F.when(F.col("__covered").isNull(), F.col("text")).otherwise(rest).alias(c) if c == "text" else F.col(f"`{c}`"))
          for c in kept],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text")))).alias("n_lines"),
        F.when(F.col("__covered").isNull(), 0).otherwise(F.size(F.array_distinct(F.transform("__covered", line)))).alias("n_removed"))


def deduplicated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that earlier documents hold already."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
