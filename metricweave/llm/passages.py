"""Passages that stand in more than one place, removed from every text that holds them.

1. Every window of consecutive words has an anchor, its phrase of eight words with the least
   hash.  Equal windows have equal anchors, so only windows whose anchor stands in several
   places can repeat.  Neighbouring windows with the same anchor form an excerpt.
2. Distinct excerpts with shared anchors are the reference.  They are dealt by anchor into
   shards of bounded size, and each shard becomes a suffix automaton that knows in how many
   places each of its passages stands.
3. Excerpts are streamed through their shard's automaton.  It tells after each word how long a
   passage of the reference ends there (matching statistics) and how often that stands
   anywhere, which gives the maximal repeated spans.
4. Spans go back to all places of their excerpt and are taken out of the texts.

An anchor may have too many different surroundings for one automaton, as when a common notice
stands in a third of all documents.  The windows around it are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.shingles import mixed
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
SHARD_WORDS = 50_000
MOST_SURROUNDINGS = 500  # distinct excerpts of an anchor that go into one automaton
_SLAB = 65_536
_FACTORS = mixed(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII white space, as they are written."""
    found = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` words."""
    total = np.zeros(max(len(words) - length + 1, 0), dtype=np.uint64)
    for k in range(length if len(total) else 0):
        total = mixed(total + words[k:len(total) + k] * _FACTORS[k % len(_FACTORS)])
    return total


def excerpts(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, anchor."""
    phrases = phrase_hashes(words, min(ANCHOR_WORDS, window))
    inside = window - min(ANCHOR_WORDS, window) + 1
    windows = len(words) - window + 1
    if windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    view = np.lib.stride_tricks.sliding_window_view(phrases, inside)
    anchors = np.concatenate([view[i:i + _SLAB].argmin(axis=1) for i in range(0, windows, _SLAB)]) + np.arange(windows)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    return starts, np.diff(starts, append=windows), phrases[anchors[starts]]


class SuffixAutomaton:
    """All passages of the added texts, each with the number of places it stands in."""

    def __init__(self):
        self.steps, self.link, self.length, self.places = [{}], [-1], [0], [0]

    def _copy(self, state: int, target: int, word: int) -> int:
        """A state for the shorter passages of ``target`` that ``state`` leads to."""
        steps, link = self.steps, self.link
        short = len(steps)
        steps.append(steps[target].copy())
        link.append(link[target])
        self.length.append(self.length[state] + 1)
        self.places.append(0)
        link[target] = short
        while state >= 0 and steps[state].get(word) == target:
            steps[state][word] = short
            state = link[state]
        return short

    def add(self, words: list[int], places: int) -> None:
        """Adds a text that stands in so many places."""
        steps, link, length = self.steps, self.link, self.length
        at = 0
        for word in words:
            known = steps[at].get(word)
            if known is not None:
                at = known if length[known] == length[at] + 1 else self._copy(at, known, word)
                self.places[at] += places
                continue
            new = len(steps)
            steps.append({})
            length.append(length[at] + 1)
            self.places.append(places)
            while at >= 0 and word not in steps[at]:
                steps[at][word] = new
                at = link[at]
            link.append(0)
            if at >= 0:
                known = steps[at][word]
                link[new] = known if length[known] == length[at] + 1 else self._copy(at, known, word)
            at = new

    def count(self) -> None:
        """Passes the places of every passage on to its endings; call once all texts are in."""
        places, link = self.places, self.link
        for state in np.argsort(self.length, kind="stable")[:0:-1].tolist():
            places[link[state]] += places[state]

    def repeated(self, words: list[int], window: int) -> list[int]:
        """Starts of the windows of a text that stand in more than one place."""
        steps, link, length, places = self.steps, self.link, self.length, self.places
        state = matched = 0
        found = []
        for i, word in enumerate(words):
            while state and word not in steps[state]:
                state = link[state]
                matched = length[state]
            if word in steps[state]:
                state, matched = steps[state][word], matched + 1
            while state and length[link[state]] >= window:  # the last words alone decide
                state = link[state]
                matched = length[state]
            if matched >= window and places[state] > 1:
                found.append(i - window + 1)
        return found


def _placed_excerpts(docs: DataFrame, window: int) -> DataFrame:
    """All excerpts of all texts: where they start, how many windows they hold, their anchor
    and a hash of their words."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, contents = [], [], []
            for text in batch.column(2):
                words = word_hashes(text.as_py())
                starts, windows, anchors = excerpts(words, window)
                sizes.append(len(starts))
                found.append((starts, windows, anchors))
                contents += [xxhash.xxh3_64_intdigest(words[i:i + n + window - 1].tobytes())
                             for i, n in zip(starts.tolist(), windows.tolist())]
            starts, windows, anchors = map(np.concatenate, zip(*found))
            owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(starts.astype(np.int32)),
                 pa.array(windows.astype(np.int32)), pa.array(anchors.view(np.int64)), pa.array(np.array(contents, np.uint64).view(np.int64))],
                names=["doc_id", "text_hash", "start", "windows", "anchor", "content"])

    return docs.mapInArrow(placed, "doc_id long, text_hash long, start int, windows int, anchor long, content long")


def _with_words(docs: DataFrame, distinct: DataFrame, window: int) -> DataFrame:
    """Distinct excerpts with the hashes of their words, read from one place of each."""
    wanted = distinct.groupBy(F.col("first.doc_id").alias("__id"), F.col("first.text_hash").alias("__hash")).agg(
        F.collect_list(F.struct("first.start", "windows", "anchor", "content", "places")).alias("wanted"))
    found = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten()
            sizes = np.diff(batch.column(1).offsets.to_numpy()).tolist()
            places, texts = zip(rows.field("start").to_pylist(), rows.field("windows").to_pylist()), []
            for text, size in zip(batch.column(0), sizes):
                words = word_hashes(text.as_py())
                for _ in range(size):
                    start, windows = next(places)
                    texts.append(words[start:start + windows + window - 1].tobytes())
            yield pa.RecordBatch.from_arrays([rows.field("anchor"), rows.field("content"), rows.field("places"), pa.array(texts, pa.binary())],
                                             names=["anchor", "content", "places", "words"])

    return found.select("text", "wanted").mapInArrow(read, "anchor long, content long, places long, words binary")


def _spans_by_automaton(reference: DataFrame, shards: int, window: int) -> DataFrame:
    """Repeated spans (begin, end) inside the excerpts of a reference."""

    def matched(shard: pa.Table) -> pa.Table:
        texts = {(a, c): (np.frombuffer(words, np.uint64), places) for a, c, words, places in zip(
            *(shard[name].to_pylist() for name in ("anchor", "content", "words", "places")))}
        _, numbers = np.unique(np.concatenate([words for words, _ in texts.values()]), return_inverse=True)
        ends = np.cumsum([len(words) for words, _ in texts.values()])
        numbered = [x.tolist() for x in np.split(numbers, ends[:-1])]
        automaton = SuffixAutomaton()
        for text, (_, places) in zip(numbered, texts.values()):
            automaton.add(text, places)
        automaton.count()
        spans = []
        for (anchor, content), text in zip(texts, numbered):
            begin = end = -1
            for start in automaton.repeated(text, window):
                if start > end:
                    if end >= 0:
                        spans.append((anchor, content, begin, end))
                    begin = start
                end = start + window
            if end >= 0:
                spans.append((anchor, content, begin, end))
        return pa.table([pa.array(x, t) for x, t in zip(zip(*spans), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))] if spans
                        else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32())],
                        names=["anchor", "content", "begin", "end"])

    return (reference.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
            .applyInArrow(matched, "anchor long, content long, begin int, end int"))


def _spans_by_window(reference: DataFrame, window: int) -> DataFrame:
    """The same, one span for each repeated window, however many excerpts share an anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(words.as_py(), np.uint64) for words in batch.column(3)]
            sizes = [len(words) - window + 1 for words in texts]
            owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            hashes = [np.concatenate([phrase_hashes(w, window) for w in (texts if not k else [mixed(w + np.uint64(k)) for w in texts])])
                      for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).take(owner) for i in range(3)] + [pa.array(h.view(np.int64)) for h in hashes]
                + [pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]))],
                names=["anchor", "content", "places", "hash_a", "hash_b", "begin"])

    windows = write_table(reference.mapInArrow(
        cut, "anchor long, content long, places long, hash_a long, hash_b long, begin int"), "windows")
    repeated = write_table(windows.groupBy("hash_a", "hash_b").agg(F.sum("places").alias("n")).filter("n > 1").drop("n"), "repeated_windows")
    return windows.join(repeated, ["hash_a", "hash_b"]).select("anchor", "content", "begin", (F.col("begin") + window).alias("end"))


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per text with repeats (doc_id, text_hash): spans, the ranges of words to take out.

    ``docs`` holds doc_id, text_hash and text."""
    places = write_table(_placed_excerpts(docs, window), "excerpts")
    anchors = write_table(places.groupBy("anchor").count().filter("count > 1").select("anchor"), "shared_anchors")
    shared = write_table(places.join(anchors, "anchor", "left_semi"), "shared_excerpts")
    distinct = write_table(shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("places"), F.min(F.struct("doc_id", "text_hash", "start")).alias("first"),
        F.any_value("windows").alias("windows")), "distinct_excerpts")
    often = write_table(distinct.groupBy("anchor").count().filter(F.col("count") > MOST_SURROUNDINGS).select("anchor"), "common_anchors")
    reference = write_table(_with_words(docs, distinct, window), "reference")
    words = distinct.agg(F.sum(F.col("windows") + window - 1)).first()[0] or 0
    found = _spans_by_automaton(reference.join(often, "anchor", "left_anti"), int(words // SHARD_WORDS) + 1, window)
    if not often.isEmpty():
        common = reference.join(often, "anchor", "left_semi").dropDuplicates(["anchor", "content"])
        found = found.unionByName(_spans_by_window(common.select(*reference.columns), window))
    found = write_table(found, "repeated_spans")
    return (shared.join(found, ["anchor", "content"])
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_set(F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))).alias("spans")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and text, the words that stay, joined
    by single spaces.

    A word goes if any ``window`` consecutive words around it stand in another place, in the
    same text or in any other; all places lose them.  Words are compared as written.  Null
    texts have no words.  Repeated rows are places of their own, so long ones lose all
    words.  Other columns are ignored."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    spans = repeated_spans(rows, window).withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                stays = np.ones(len(words), dtype=bool)
                for span in spans.as_py() or ():
                    stays[span["begin"]:span["end"]] = False
                sizes.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                texts.append(b" ".join(words if not removed[-1] else [words[i] for i in np.flatnonzero(stays)]).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "text"])

    return (rows.join(spans, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash")), "left")
            .select("doc_id", "text", "spans").mapInArrow(kept, "doc_id long, n_words long, n_removed long, text string"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 35 words that stand in more than one place."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
