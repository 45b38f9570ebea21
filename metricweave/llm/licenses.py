"""License notices in texts, by an exact set-similarity join with templates.

Texts are read in blocks of words that overlap by half.  A template is found in a block
that holds at least a given share of its distinct words (its containment).  Words are
ordered by how often they occur in the whole corpus, rarest first:

* prefix filter - a block that reaches the containment holds one of the template's
  first few words, so only blocks around such words are looked at;
* length filter - it has enough words of templates at all;
* positional filter - enough of them follow the word that was found.

What is left is compared word by word.  Everything runs on Spark's own functions; a
text never leaves its row, and only rows about candidate blocks are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.sources.tables import read_table

STEP = 32  # words from one block to the next, and the most a template may have
BLOCK = 2 * STEP
# Lower-casing leaves word ends where they are, so words can be cut afterwards.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words that a license notice holds; a ``phrase`` only counts where they stand
    one after another."""
    label: str
    text: str
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


PHRASES = [
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
]
# Opening words of common license notices.
NOTICES = [
    Template("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def word_ranks(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Each word's place in the order of frequency in all of ``docs``, rarest first.

    One row for each word of the templates reaches the driver."""
    found = docs.select(F.explode(F.filter(_words(F.col("text")), lambda w: w.isin(vocabulary))).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return {word: i for i, word in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}


def _index(templates: list[Template], ranks: dict[str, int], containment: float) -> list[tuple]:
    """One row per template and word of its prefix."""
    rows = []
    for number, template in enumerate(templates):
        ordered = sorted({ranks[word] for word in template.words})
        needed = len(ordered) if template.phrase else math.ceil(containment * len(ordered))
        rows += [(rank, number, template.label, template.words if template.phrase else None, ordered, needed)
                 for rank in ordered[:len(ordered) - needed + 1]]
    return rows


def scan_licenses(docs: DataFrame, phrases: list[Template] | None = None, notices: list[Template] | None = None,
                  containment: float = 0.8) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score.

    n_base counts all places of ``phrases``, first_word and last_word are the smallest and
    largest word (from 0) where one begins, else null.  ``labels`` also has those of
    ``notices`` found with ``containment``; labels are distinct, sorted and joined by commas,
    empty if there are none.  The score is the largest containment found, 0 if none.  A null
    text has no words; every row gets a result of its own, repeated ones too."""
    templates = [*(PHRASES if phrases is None else phrases), *(NOTICES if notices is None else notices)]
    if any(len(template.words) > STEP for template in templates):
        raise ValueError(f"a template may have {STEP} words at most")
    vocabulary = sorted({word for template in templates for word in template.words})
    ranks = word_ranks(docs, vocabulary)
    rows = _index(templates, ranks, containment)
    index = docs.sparkSession.createDataFrame(
        rows, "rank int, template int, label string, phrase array<string>, ordered array<int>, needed int")
    first_words = sorted({word for word in vocabulary if ranks[word] in {row[0] for row in rows}})
    rank_of = F.create_map(*[F.lit(x) for item in ranks.items() for x in item])

    words = F.col("words")
    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.get(words, i).isin(first_words))
    # Each place lies in two blocks; the first block has none before it.
    near = F.array_distinct(F.flatten(F.transform(places, lambda i: F.transform(
        F.array(F.lit(0), F.lit(1)),
        lambda back: F.struct(F.greatest(F.lit(0), F.floor(i / STEP).cast("int") - back).alias("block"), F.get(words, i).alias("word"))))))
    blocks = F.transform(near, lambda x: F.struct(
        x["block"].alias("block"), F.element_at(rank_of, x["word"]).alias("rank"), F.slice(words, x["block"] * STEP + 1, BLOCK).alias("words")))
    candidates = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.coalesce("text", F.lit(""))).alias("words"))
                  .select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                          F.when(F.size("words") > 0, blocks).alias("blocks"))
                  .select("row", "doc_id", "n_words", F.explode_outer("blocks").alias("b"))
                  .select("row", "doc_id", "n_words", "b.*"))

    known = F.array_sort(F.transform(F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary))),
                                     lambda w: F.element_at(rank_of, w)))
    follow = F.size("known") - F.array_position("known", F.col("rank")) + 1
    before = F.array_position("ordered", F.col("rank")) - 1
    share = F.size(F.array_intersect("known", "ordered"))
    starts = F.filter(F.sequence(F.lit(0), F.lit(STEP - 1)),
                      lambda i: F.slice("words", i + 1, F.size("phrase")) == F.col("phrase"))
    joined = (candidates.withColumn("known", known).join(F.broadcast(index), "rank", "left")
              .withColumn("near", (F.size("known") >= F.col("needed")) & (follow + before >= F.col("needed")))
              .withColumn("share", F.when(F.col("near") & (share >= F.col("needed")), share / F.size("ordered")))
              .withColumn("starts", F.when(F.col("share").isNotNull() & F.col("phrase").isNotNull(), starts))
              .withColumn("is_base", F.size("starts") > 0)
              .withColumn("found", F.col("is_base") | F.col("share").isNotNull() & F.col("phrase").isNull()))

    def labels(which: str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(F.col(which), F.col("label")))), ",")

    at = F.col("block") * STEP
    return joined.groupBy("row", "doc_id", "n_words").agg(
        F.coalesce(F.sum(F.when(F.col("is_base"), F.size("starts"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(F.col("is_base"), at + F.array_min("starts"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("is_base"), at + F.array_max("starts"))).cast("long").alias("last_word"),
        labels("is_base").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("share"))), F.lit(0.0)).alias("score")).drop("row")


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
