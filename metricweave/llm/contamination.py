"""Benchmark passages in a corpus, by latent semantic retrieval.

1. Documents are read in passages of words that overlap by half.  How often each word of
   the benchmark stands in them gives TF-IDF weights.  Common words weigh little, but count:
   an item that stands in many documents makes its own words common.
2. A distributed randomised SVD of all passages finds the latent directions of these words;
   together with the benchmark items' own directions they span the search space.
3. Passages whose cosine with an item in that space is high enough are candidates, and so
   are those that hold enough of the item's weight, whatever else stands in them.  Only
   passages with enough of an item's rarer words around them are compared with it.
4. A candidate counts if the item's words stand in the text in order, nearly all of them
   (longest common subsequence), or most of them together with the item's answer, its last
   sentence, word for word.

A benchmark larger than ``ITEMS_AT_ONCE`` is searched in blocks of items.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table

STEP = 32  # words from one passage to the next
PASSAGE = 2 * STEP
WORDS_IN_ROW = 16_384  # of a very long text
WORDS_AT_ONCE = 32_768
RANK, OVERSAMPLED = 48, 16
LEAST_COSINE = 0.35
LEAST_HELD = 0.4  # share of an item's squared weight
WHOLE, MOST = 0.8, 0.6  # shares of an item's words in order: enough alone, enough with the answer
ITEMS_AT_ONCE = 512
_FOLD = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words between white space and ASCII punctuation."""
    return (text or "").lower().encode().translate(_FOLD).split()


def common_length(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence; rows are the bits of one integer."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _holds(item: list[int], answer: list[int], text: list[int]) -> float | None:
    """The share of the item's words that ``text`` has in order, if it counts."""
    if sum(map(set(text).__contains__, item)) < MOST * len(item):
        return None
    share = common_length(item, text) / len(item)
    told = share >= MOST and any(text[i:i + len(answer)] == answer for i in range(len(text) - len(answer) + 1))
    return share if share >= WHOLE or told else None


def _answer(text: str) -> list[bytes]:
    sentences = [found for part in re.split(r"[.!?\n]+", text) if (found := words_of(part))]
    return sentences[-1] if sentences else []


def _reach(words: int) -> int:
    """How far around a passage an item of so many words is looked for."""
    return words + STEP if words > PASSAGE else STEP


def _word_ids(docs: DataFrame, vocabulary: dict[bytes, int], longest: int) -> DataFrame:
    """text_hash and words: each text as the numbers of its words, -1 for those that
    the benchmark doesn't have.

    Very long texts take several rows.  They overlap, so that the surroundings of every
    passage lie whole in one of them."""
    overlap = PASSAGE + 2 * _reach(longest)
    width = max(WORDS_IN_ROW, 4 * overlap)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text_hash, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.fromiter(map(vocabulary.get, words_of(text.as_py()), repeat(-1)), np.int32)
                rows += [(text_hash, ids[at:at + width].tobytes()) for at in range(0, max(1, len(ids) - overlap), width - overlap)]
            columns = list(zip(*rows)) or [(), ()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, [pa.int64(), pa.binary()])), names=["text_hash", "words"])

    return docs.select(F.xxhash64("text"), "text").mapInArrow(numbered, "text_hash long, words binary")


def _row_sums(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each row of ``places`` the sum of those rows of ``table``."""
    ones, out = np.ones(places.shape[1], table.dtype), np.empty((len(places), table.shape[1]), table.dtype)
    for at in range(0, len(places), 64):
        out[at:at + 64] = ones @ table.take(places[at:at + 64], axis=0)
    return out


@dataclass
class Steps:
    """Some texts' words in rows of ``STEP``, one text after the other.

    Word -1 stands for all words outside the benchmark and fills up the rows; tables by
    word therefore end with a row of zeros.  Two empty rows lie between texts."""

    words: np.ndarray
    begin: np.ndarray  # each text's first row

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> Steps:
        rows = np.array([-(-len(text) // STEP) + 2 for text in texts])
        begin = np.cumsum(rows) - rows + 2
        words = np.full((rows.sum() + 2) * STEP, -1, np.int32)
        for at, text in zip(begin * STEP, texts):
            words[at:at + len(text)] = text
        return cls(words.reshape(-1, STEP), begin)

    def sums(self, table: np.ndarray, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The sum over each row's words of their rows in ``table``."""
        return _row_sums(table, self.words[rows])

    def norms(self, weights: np.ndarray) -> np.ndarray:
        """The length of each passage: a row and the next one."""
        squares = self.sums(weights[:, None] ** 2)[:, 0]
        return np.sqrt(squares[:-1] + squares[1:])

    def add_gram(self, basis: np.ndarray, weights: np.ndarray, total: np.ndarray) -> None:
        """Adds A'(A basis) to ``total`` for the matrix A of these texts' passages as unit
        vectors.  ``basis`` comes with its rows times ``weights``, and so does ``total``
        have to be multiplied in the end."""
        norms = self.norms(weights)
        sums = self.sums(basis)
        image = (sums[:-1] + sums[1:]) / np.where(norms > 0, norms ** 2, 1)[:, None]
        sums[:] = 0
        sums[:-1] += image
        sums[1:] += image
        # Each word's rows are added in eights, the last of them filled up with an empty row.
        rows, columns = np.nonzero(self.words >= 0)
        words = self.words[rows, columns]
        times = np.bincount(words, minlength=len(total))
        eights = -(-times // 8)
        begin = np.cumsum(eights) - eights
        places = np.full(eights.sum() * 8, len(sums))
        places[np.arange(len(words)) + np.repeat(8 * begin - np.cumsum(times) + times, times)] = rows[np.argsort(words, kind="stable")]
        used = np.flatnonzero(times)
        if len(used):
            parts = _row_sums(np.vstack([sums, np.zeros_like(sums[:1])]), places.reshape(-1, 8))
            total[used] += np.add.reduceat(parts, begin[used], axis=0)


def _some_texts(batches: Iterator[pa.RecordBatch], at_once: int = WORDS_AT_ONCE) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows whose last column holds word ids, about ``at_once`` words at a time."""
    for batch in batches:
        texts = [np.frombuffer(words, np.int32) for words in batch.columns[-1].to_pylist()]
        share = np.cumsum([len(text) for text in texts]) // at_once
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(share)) + 1):
            if len(part):
                yield batch.slice(part[0], len(part)), texts[part[0]:part[-1] + 1]


def _added_up(texts: DataFrame, zeros: np.ndarray, add: Callable[[Steps, np.ndarray], None]) -> np.ndarray:
    """``zeros`` after ``add`` has added all texts to it.

    Tasks sum their share; partial sums are added in groups of 32 until few are left, so
    neither a task nor the driver ever holds many."""

    shape, kind = zeros.shape, zeros.dtype

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for _, some in _some_texts(batches, 8 * WORDS_AT_ONCE):
            add(Steps.of(some), total)
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([total.tobytes()])],
                                         names=["part", "total"])

    def added(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), kind) for x in group["total"])
        return pa.table({"part": [group["part"][0].as_py() // 32], "total": [total.tobytes()]})

    parts = write_table(texts.select("words").mapInArrow(share, "part long, total binary"), "partial_sums")
    while parts.count() > 32:
        parts = write_table(parts.groupBy(F.floor(F.col("part") / 32)).applyInArrow(added, "part long, total binary"), "partial_sums")
    return sum((np.frombuffer(row["total"], kind).reshape(shape) for row in parts.collect()), zeros)


def _word_weights(texts: DataFrame, words: int) -> np.ndarray:
    """Inverse frequency of each word over all steps of all texts, then 0 for other words."""

    def count(steps: Steps, total: np.ndarray) -> None:
        ordered = np.sort(steps.words, axis=1)
        first = np.diff(ordered, axis=1, prepend=-1) > 0
        total[:-1] += np.bincount(ordered[first], minlength=words)
        total[-1] += len(ordered)

    counts = _added_up(texts, np.zeros(words + 1, np.int64), count)
    return np.append(np.log((counts[-1] + 1) / (counts[:-1] + 0.5)).clip(0.1), 0).astype(np.float32)


def _by_word(table: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``table`` times the words' weights, with the row of zeros for other words."""
    return (np.vstack([table, np.zeros_like(table[:1])]) * weights[:, None]).astype(np.float32)


def latent_directions(texts: DataFrame, weights: np.ndarray, seed: int = 3) -> np.ndarray:
    """The leading right singular vectors of all passages (randomised, two passes)."""
    words = len(weights) - 1
    basis = np.random.default_rng(seed).standard_normal((words, min(RANK + OVERSAMPLED, words)))
    for _ in range(2):
        scaled = _by_word(basis, weights)
        image = _added_up(texts, np.zeros(basis.shape, np.float32), lambda steps, total: steps.add_gram(scaled, weights, total))
        basis, strength, _ = np.linalg.svd(image.astype(np.float64) * weights[:-1, None], full_matrices=False)
    return basis[:, strength > 1e-6 * max(strength.max(initial=0.0), 1e-30)][:, :RANK]


@dataclass
class RareWords:
    """Tells near which passages enough words of an item stand for a match.

    An item's commonest words are taken for granted, up to three quarters of those that a
    match needs; the others must stand within a step of the passage.  No match is lost."""

    begin: np.ndarray  # where each word's parts begin in ``parts``
    parts: np.ndarray
    least: np.ndarray  # of each part

    @classmethod
    def of(cls, parts: list[list[int]], shares: list[float], weights: np.ndarray) -> RareWords:
        pairs, least = [], []
        for part, (words, share) in enumerate(zip(parts, shares)):
            needed = math.ceil(share * len(words) - 1e-9)
            granted = needed * 3 // 4
            pairs += [(word, part) for word in sorted(words, key=lambda word: -weights[word])[:len(words) - granted]]
            least.append(needed - granted)
        words, owners = np.array(sorted(pairs)).T
        return cls(np.searchsorted(words, np.arange(len(weights) + 1)), owners, np.array(least))

    def near(self, steps: Steps) -> tuple[np.ndarray, np.ndarray]:
        """Passages and the parts that they may hold."""
        rows, columns = np.nonzero(steps.words >= 0)
        words = steps.words[rows, columns]
        times = self.begin[words + 1] - self.begin[words]
        ends = np.cumsum(times)
        hits = self.parts[np.arange(times.sum()) + np.repeat(self.begin[words] - ends + times, times)]
        width = len(self.least)
        found = np.bincount(np.repeat(rows, times) * width + hits, minlength=len(steps.words) * width).reshape(-1, width).astype(np.int32)
        around = found[:-3] + found[1:-2] + found[2:-1] + found[3:]
        passages, parts = np.nonzero(around >= self.least)
        return passages + 1, parts


def _search(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """text_hash, item_id and overlap of the texts that hold one of ``items``."""
    names, split = [item for item, _ in items], [words_of(text) for _, text in items]
    vocabulary = {word: i for i, word in enumerate(sorted({w for words in split for w in words}))}
    wanted = [[vocabulary[word] for word in words] for words in split]
    answers = [[vocabulary[word] for word in _answer(text)] for _, text in items]
    texts = write_table(_word_ids(docs, vocabulary, max(map(len, wanted))), "word_ids")
    weights = _word_weights(texts, len(vocabulary))

    # Long items are looked for by their parts.  A part may hold fewer of the words that match.
    parts = [(item, words[at:at + PASSAGE]) for item, words in enumerate(wanted) for at in range(0, max(1, len(words) - STEP), STEP)]
    owner = np.array([item for item, _ in parts])
    rare = RareWords.of([words for _, words in parts], [MOST if len(wanted[item]) <= PASSAGE else MOST / 2 for item in owner], weights)
    queries = np.array([np.bincount(words, minlength=len(vocabulary)) for _, words in parts]) * weights[:-1]
    space, strength, _ = np.linalg.svd(np.column_stack([latent_directions(texts, weights), (queries / np.linalg.norm(
        queries, axis=1, keepdims=True)).T]), full_matrices=False)
    space = space[:, strength > 1e-6]
    aims = queries @ space
    sizes = np.linalg.norm(aims, axis=1)
    aims = (aims / sizes[:, None]).astype(np.float32)
    space = _by_word(space, weights)

    def candidates(steps: Steps) -> Iterator[tuple[int, int]]:
        """Passages and the items that they are near enough to in the latent space."""
        passages, found = rare.near(steps)
        used, which = np.unique(passages, return_inverse=True)
        latent = steps.sums(space, used) + steps.sums(space, used + 1)
        alike = np.einsum("ij,ij->i", latent[which], aims[found])
        least = np.minimum(LEAST_COSINE * np.linalg.norm(latent, axis=1)[which], LEAST_HELD * sizes[found])
        near = (alike > 0) & (alike >= least)
        yield from sorted(set(zip(passages[near].tolist(), owner[found[near]].tolist())))

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in _some_texts(batches):
            steps, best = Steps.of(some), {}
            for passage, item in candidates(steps):
                text = int(np.searchsorted(steps.begin, passage + 1, side="right")) - 1
                place, reach = (passage - int(steps.begin[text])) * STEP, _reach(len(wanted[item]))
                around = some[text][max(0, place - reach):place + PASSAGE + reach].tolist()
                if (share := _holds(wanted[item], answers[item], around)) is not None:
                    best[text, item] = max(share, best.get((text, item), 0.0))
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array([text for text, _ in best], pa.int64())),
                                              pa.array([names[item] for _, item in best], pa.int64()), pa.array(best.values(), pa.float64())],
                                             names=["text_hash", "item_id", "overlap"])

    found = texts.select("text_hash", "words").mapInArrow(checked, "text_hash long, item_id long, overlap double")
    return found.groupBy("text_hash", "item_id").agg(F.max("overlap").alias("overlap"))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """text_hash (Spark's xxhash64 of the text), item_id and overlap (0 to 1) for every
    text that holds an item of ``benchmark`` (item_id, text).

    Items and texts that are null or have no words match nothing."""
    found = []
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = math.ceil(items.count() / ITEMS_AT_ONCE)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        named = [(row["item_id"], row["text"]) for row in rows if words_of(row["text"])]
        if named:
            found.append(write_table(_search(docs, named), "contaminated_texts"))
    if not found:
        return docs.sparkSession.createDataFrame([], "text_hash long, item_id long, overlap double")
    return reduce(DataFrame.unionByName, found)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and overlap of every document that holds a benchmark item."""
    found = contaminated_texts(docs, benchmark)
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(found, "text_hash").select("doc_id", "item_id", "overlap")


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
