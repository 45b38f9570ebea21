"""The prefix trie of conversations: which openings are shared, by how many, and what that saves.

Every distinct sequence of first turns is a node.  The nodes are never built as a tree:

1. A conversation becomes a row of chained digests, one for each of its prefixes, so two
   conversations share a prefix exactly as far as their digests agree.  Equal conversations
   are one class from here on.
2. Classes are sorted by their digests over range partitions.  The members of a prefix then
   stand side by side, and neighbours' common lengths (LCPs) tell where they end.
3. In every partition a sparse table over the LCPs gives the least one of any range.  Each
   candidate prefix looks for its left and right end by binary search, independently of all
   others, and takes its counts from running sums.
4. Prefixes that reach over the end of a partition are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricweave.operators.joins import small_side
from metricweave.sources.sinks import write_table

DIGEST = 16  # bytes
ROOT = bytes(DIGEST)
TURNS_PER_PART = 500_000
IDS_PER_TEXT = 10_000
_WORD = r"[^\x20\x09-\x0D]+"
_NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends string, open boolean, parent_open boolean")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: conv_id, node (the digest of all its turns), path (the digests of
    its prefixes, 16 bytes each) and words (running word counts, 8 bytes each).

    Only digests are gathered by conversation, never texts."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"),
                    F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
                    F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    coded = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        coded = coded.unionByName(ids, allowMissingColumns=True)
    told = coded.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, paths = [], []
            for digests in batch.column(1):
                node, path = ROOT, []
                for turn in digests.as_py():
                    node = xxhash.xxh3_128_digest(node + turn)
                    path.append(node)
                nodes.append(node)
                paths.append(b"".join(path))
            words = [np.cumsum(counts.as_py(), dtype=np.int64).tobytes() for counts in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nodes, pa.binary()), pa.array(paths, pa.binary()),
                                              pa.array(words, pa.binary())], names=["conv_id", "node", "path", "words"])

    return told.select("conv_id", "turns.digest", "turns.words").mapInArrow(
        chained, "conv_id long, node binary, path binary, words binary")


def digests_of_ids(members: DataFrame) -> DataFrame:
    """Per ``node``: ends, the SHA-256 of its conv_ids in ascending order, joined by commas.

    Ids are sorted and joined by many tasks.  SHA-256 can only run from start to end, so one
    task reads a node's joined texts, one after another."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            starts = [i for i in range(len(ids)) if not i or nodes[i] != nodes[i - 1]] + [len(ids)]
            cuts = [(i, min(i + IDS_PER_TEXT, end)) for start, end in zip(starts, starts[1:]) for i in range(start, end, IDS_PER_TEXT)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([nodes[i] for i, _ in cuts], pa.binary()), pa.array([ids[i] for i, _ in cuts], pa.int64()),
                 pa.array([",".join(map(str, ids[i:j])) for i, j in cuts], pa.string())], names=["node", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = sha = None
        for batch in batches:
            done = []
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if sha is not None and at == node:
                    sha.update(b"," + ids.encode())
                    continue
                if sha is not None:
                    done.append((node, sha.hexdigest()))
                node, sha = at, hashlib.sha256(ids.encode())
            yield _ends(done)
        if sha is not None:
            yield _ends([(node, sha.hexdigest())])

    joined = (members.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").select("node", "conv_id")
              .mapInArrow(texts, "node binary, first long, ids string"))
    return (joined.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInArrow(hashed, "node binary, ends string"))


def _ends(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.binary()), pa.array([e for _, e in rows], pa.string())],
                                      names=["node", "ends"])


class RangeMinimum:
    """Sparse table: the least value of any range in two look-ups."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while len(self.rows[-1]) > (half := 1 << (len(self.rows) - 1)):
            last = self.rows[-1]
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Least values from ``first`` to ``last``, both included."""
        out = np.empty(len(first), dtype=self.rows[0].dtype)
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] - (1 << int(k)) + 1])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For LCPs: first and last sequence that share ``depth`` turns with the one ``at``."""
        left, right = at.copy(), at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            row, step = self.rows[k], 1 << k
            start = left - step + 1  # LCPs start..left lead to the sequence before start
            go = (start >= 1) & (row[np.clip(start, 0, len(row) - 1)] >= depth)
            left = np.where(go, start - 1, left)
            start = right + 1
            go = (start < len(row)) & (row[np.clip(start, 0, len(row) - 1)] >= depth)
            right = np.where(go, right + step, right)
        return left, right


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many turns two paths share: chained digests agree up to there and never after."""
    shared = min(len(a), len(b))
    return int((a[:shared] == b[:shared]).all(axis=1).sum())


def part_nodes(part: pa.Table) -> pa.Table:
    """The nodes of one partition of sorted classes.

    Neighbours from the partitions beside it come without members (n_convs 0); they only
    tell how far the first and last class share their turns with others."""
    part = part.sort_by("path")
    own = np.asarray(part["n_convs"].to_numpy()) > 0
    raw = [x.as_py() for x in part["path"]]
    paths = [np.frombuffer(x, np.uint64).reshape(-1, 2) for x in raw]
    lcp = np.array([-1] + [_common(a, b) for a, b in zip(paths, paths[1:])] + [-1], dtype=np.int64)
    first, last = int(own.argmax()), len(own) - 1 - int(own[::-1].argmax())
    before, after = lcp[first], lcp[last + 1]
    rows = part.slice(first, last - first + 1)
    paths, raw, lcp, following = paths[first:last + 1], raw[first:last + 1], lcp[first:last + 1], lcp[first + 1:last + 2]
    depths = np.array([len(p) for p in paths], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(depths + 1)])
    # Words up to each depth, from 0 turns on, one sequence after another.
    words = np.concatenate([np.concatenate([[0], np.frombuffer(x.as_py(), np.int64)]) for x in rows["words"]])
    members, ids = rows["n_convs"].to_numpy(), rows["conv_id"].to_numpy()
    total = words[offsets[:-1] + depths]

    def summed(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(values)])

    convs, leaves = summed(members), summed(following < depths)
    told, fresh = summed(members * total), summed(total - words[offsets[:-1] + np.maximum(lcp, 0)])

    # Candidates: of every sequence the prefixes that the one before doesn't have.
    least = np.where(np.arange(len(depths)) == 0, 0, lcp + 1)
    count = depths - least + 1
    at = np.repeat(np.arange(len(depths)), count)
    depth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + least[at]
    ranges, smallest = RangeMinimum(lcp), RangeMinimum(ids)
    left, right = ranges.extents(at, depth)
    above = np.maximum(depth - 1, 0)
    parent_left, parent_right = ranges.extents(at, above)

    def reaches_out(first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return ((first == 0) & (before >= depth)) | ((last == len(depths) - 1) & (after >= depth))

    starts = lcp[left] < depth  # else the node began in an earlier partition
    shared = words[offsets[at] + above]
    n_convs = convs[right + 1] - convs[left]
    # Words that the node's subtree holds once: those each member adds to the one before it.
    once = fresh[right + 1] - fresh[left] - np.where(starts, shared - words[offsets[left] + np.maximum(np.minimum(lcp[left], above), 0)], 0)
    # Children: members that part from the one before right at this depth, and the first.
    place = np.sort(lcp * len(lcp) + np.arange(len(lcp)))
    parted = np.searchsorted(place, depth * len(lcp) + right, "right") - np.searchsorted(place, depth * len(lcp) + left, "left")
    nodes = [ROOT if not d else raw[i][(d - 1) * DIGEST:d * DIGEST] for i, d in zip(at.tolist(), depth.tolist())]
    parents = [None if not d else ROOT if d == 1 else raw[i][(d - 2) * DIGEST:(d - 1) * DIGEST] for i, d in zip(at.tolist(), depth.tolist())]
    ends = rows["ends"].take(pa.array(at)).to_numpy(zero_copy_only=False)
    return pa.table({
        "node": pa.array(nodes, pa.binary()), "parent": pa.array(parents, pa.binary()), "depth": depth,
        "conv_id": smallest.least(left, right), "parent_conv_id": pa.array(smallest.least(parent_left, parent_right), mask=depth == 0),
        "n_convs": n_convs, "n_children": parted + (starts & (depths[left] > depth)), "n_leaves": leaves[right + 1] - leaves[left],
        "saved_tokens": told[right + 1] - told[left] - n_convs * shared - once,
        "ends": pa.array(np.where(depths[at] == depth, ends, None), pa.string()),
        "open": reaches_out(left, right, depth), "parent_open": (depth > 0) & reaches_out(parent_left, parent_right, above)})


def _sorted_classes(classes: DataFrame) -> DataFrame:
    """Classes in order of their paths, with their part and the neighbours of each part."""
    turns = classes.agg(F.sum(F.octet_length("path") / DIGEST + 1)).first()[0] or 0
    placed = write_table(classes.repartitionByRange(int(turns // TURNS_PER_PART) + 1, "path")
                         .withColumn("part", F.spark_partition_id()), "sorted_conversations")
    edges = placed.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    by_part = Window.orderBy("part")  # one row per part
    beside = (edges.select("part", F.array(F.lag("last").over(by_part), F.lead("first").over(by_part)).alias("beside"))
              .select("part", F.explode("beside").alias("path")))
    return placed.unionByName(beside.filter("path is not null").withColumn("n_convs", F.lit(0).cast("long")), allowMissingColumns=True)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on:
    conv_id (its smallest member), depth, parent_conv_id, n_convs (conversations that start
    with it), n_children, n_leaves (nodes without children in its subtree, itself included),
    saved_tokens (words that need not be encoded again, in its whole subtree, when every
    node is encoded once) and ends_sha256 (of the ids of the conversations that end here).

    ``turns`` holds conv_id, turn, role and text.  Turns are in order of ``turn``, null first,
    then of role and text; null roles and texts are empty ones.  ``conversations`` may name
    further conversations by conv_id, which have no turns.  Rows without a conv_id belong to no
    conversation.  Repeated rows are turns of their own.  Without any conversation there is no
    node.  A conversation's digests (16 bytes a turn) must fit in a task."""
    paths = write_table(conversation_paths(turns, conversations), "conversation_paths")
    classes = (paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                         F.any_value("path").alias("path"), F.any_value("words").alias("words"))
               .join(digests_of_ids(paths), "node").drop("node"))
    found = write_table(_sorted_classes(write_table(classes, "equal_conversations")).groupBy("part").applyInArrow(part_nodes, _NODES),
                        "prefixes")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = write_table(found.filter("open").groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in sums], F.max("ends").alias("ends"),
        F.bool_or("parent_open").alias("parent_open")), "open_prefixes")
    nodes = found.filter("not open").drop("open", "node").unionByName(merged.drop("node"))
    parents = small_side(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("__parent_id")))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("__parent_id", "parent_conv_id").alias("parent_conv_id"), *sums,
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
