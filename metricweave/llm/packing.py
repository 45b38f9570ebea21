"""Documents into as few fixed-length token sequences as possible.

Lengths are whole numbers up to the sequence length, so the plan is made from
the count of each length alone and its size does not depend on the number of
documents:

1. Large lengths are sorted and dealt into groups of equal cardinality; each
   group is rounded up to its largest length, which leaves few sizes.
2. Configurations of those sizes are chosen one after another: the largest size
   that is left, completed by the sizes that fill the sequence best, used as
   often as the groups allow.
3. Actual lengths take the places of the rounded ones, which frees the space
   that rounding had reserved.
4. Small lengths go, largest first, where they leave the least space (best fit),
   then into sequences of their own.

Documents then find their place by their number among all of their length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.numbering import number_in_groups
from metricweave.llm.tokens import id_encoder, tokenizer_path
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = "__length int, __from long, __to long, __sequence long, __offset long"


@dataclass
class _Run:
    """``count`` sequences filled alike; items: (length, number of the first document)."""
    count: int
    items: list[tuple[int, int]]
    free: int


def _groups(counts: np.ndarray, smallest: int, groups: int) -> list[tuple[int, list[list[int]]]]:
    """Linear grouping: (rounded size, [[length, first number, count], ...]), largest first."""
    total = int(counts[smallest:].sum())
    if not total:
        return []
    each, out, room = -(-total // groups), [], 0
    for length in range(len(counts) - 1, smallest - 1, -1):
        left, first = int(counts[length]), 0
        while left:
            if not room:
                out.append((length, []))
                room = each
            taken = min(left, room)
            out[-1][1].append([length, first, taken])
            left, first, room = left - taken, first + taken, room - taken
    return out


def _completion(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """Sizes (by position, from ``first`` on) that fill ``capacity`` best with what is left.

    Reachable sums are the bits of one integer, so each size is a few shifts."""
    full = (1 << (capacity + 1)) - 1
    reached, trail = 1, []
    for k in range(first, len(sizes)):
        copies, step = min(left[k], capacity // sizes[k]), 1
        while copies > 0:
            step = min(step, copies)
            trail.append((k, step, reached))
            reached |= (reached << (sizes[k] * step)) & full
            copies, step = copies - step, step * 2
        if reached >> capacity & 1:
            break
    rest, used = reached.bit_length() - 1, defaultdict(int)
    for k, step, before in reversed(trail):
        if not before >> rest & 1:
            used[k] += step
            rest -= sizes[k] * step
    return used


def _substitute(group: list[list[int]], count: int) -> list[tuple[int, int, int]]:
    """Takes ``count`` actual documents out of a group: (length, first number, count)."""
    taken = []
    while count:
        length, first, there = group[0]
        n = min(there, count)
        taken.append((length, first, n))
        group[0] = [length, first + n, there - n]
        if n == there:
            group.pop(0)
        count -= n
    return taken


def plan_sequences(counts: np.ndarray, groups: int = 1024, small_share: int = 8) -> list[_Run]:
    """Runs of sequences for ``counts[length]`` documents of each length.

    ``len(counts) - 1`` is the sequence length.  Lengths up to its
    ``small_share``-th part are small."""
    capacity = len(counts) - 1
    smallest = capacity // small_share + 1
    grouped = _groups(counts, smallest, groups)
    sizes, members = [size for size, _ in grouped], [parts for _, parts in grouped]
    left = [sum(part[2] for part in parts) for parts in members]
    runs: list[_Run] = []
    for k, size in enumerate(sizes):
        while left[k]:
            left[k] -= 1
            used = _completion(sizes, left, k, capacity - size)
            left[k] += 1
            used[k] += 1
            times = min(left[j] // n for j, n in used.items())
            columns = []
            for j, n in used.items():
                left[j] -= n * times
                columns += [_substitute(members[j], times) for _ in range(n)]
            cuts = sorted({0, *(int(c) for column in columns for c in np.cumsum([n for _, _, n in column]))})
            for low, high in zip(cuts, cuts[1:]):
                items = []
                for column in columns:
                    at = 0
                    for length, first, n in column:
                        if at <= low < at + n:
                            items.append((length, first + low - at))
                        at += n
                runs.append(_Run(high - low, items, capacity - sum(length for length, _ in items)))
    by_free: dict[int, list[_Run]] = defaultdict(list)
    for run in runs:
        by_free[run.free].append(run)
    for length in range(smallest - 1, 0, -1):
        left_over, first = int(counts[length]), 0
        free = length
        while left_over and free <= capacity:
            if not by_free[free]:
                free += 1
                continue
            run = by_free[free].pop()
            n, fits = run.count, free // length
            # Whole runs take as many copies as fit; the last documents split a run.
            copies = min(fits, max(1, left_over // n))
            n = min(n, left_over)
            if n < run.count:
                by_free[free].append(_Run(run.count - n, [(size, at + n) for size, at in run.items], free))
            items = run.items + [(length, first + i * n) for i in range(copies)]
            by_free[free - copies * length].append(_Run(n, items, free - copies * length))
            left_over, first = left_over - n * copies, first + n * copies
        while left_over:
            copies = min(capacity // length, left_over)
            n = left_over // copies
            by_free[capacity - copies * length].append(
                _Run(n, [(length, first + i * n) for i in range(copies)], capacity - copies * length))
            left_over, first = left_over - n * copies, first + n * copies
    return [run for same in by_free.values() for run in same]


def _places(runs: list[_Run]) -> list[tuple[int, int, int, int, int]]:
    """Which documents of a length go to which sequences, at which offset."""
    out, sequence = [], 0
    for run in runs:
        offset = 0
        for length, first in run.items:
            out.append((length, first, first + run.count - 1, sequence, offset))
            offset += length
        sequence += run.count
    return out


def pack_pieces(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``sequence_length``) with sequence_id and offset.

    The count of each length is all that reaches the driver; the plan that goes
    back is bounded by the sequence length, too."""
    counts = np.zeros(sequence_length + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = _places(plan_sequences(counts))
    plan = pieces.sparkSession.createDataFrame(places, PLACES)
    numbered = number_in_groups(pieces, "length", [c for c in pieces.columns if c != "length"], "__number")
    here = (F.col("length") == F.col("__length")) & F.col("__number").between(F.col("__from"), F.col("__to"))
    return numbered.join(F.broadcast(plan), here).select(
        *pieces.columns, (F.col("__sequence") + F.col("__number") - F.col("__from")).alias("sequence_id"),
        F.col("__offset").alias("offset"))


def tokenized_pieces(docs: DataFrame, tokenizer: str, sequence_length: int, end_id: int) -> DataFrame:
    """Each document's ids and ``end_id``, cut only where longer than a sequence.

    Returns doc_id, piece, start, length and the crc32 of the piece's ids as
    little-endian unsigned 32-bit integers.  A null text is the end id alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, width = id_encoder(tokenizer), int(end_id).to_bytes(4, "little"), 4 * sequence_length
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                rows += [(doc_id, i, at // 4, min(width, len(ids) - at) // 4, zlib.crc32(ids[at:at + width]))
                         for i, at in enumerate(range(0, len(ids), width))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else ([],) * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, sequence_length: int = 2048, end_id: int = 0) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset.

    Offsets inside a sequence are gapless from 0.  Every row of ``docs`` is packed,
    repeated ones too; a null or empty text takes one place (the end id); an empty
    table gives an empty result."""
    pieces = write_table(tokenized_pieces(docs, tokenizer, sequence_length, end_id), "token_pieces")
    return pack_pieces(pieces, sequence_length)


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
