"""Embeddings that nearly coincide, by sorted projection passes.

In each pass every vector gets a 62-bit number, the signs of its projections on
random directions, and all vectors are sorted by it.  Close vectors mostly agree in
the leading signs, so they end up near each other, and each is compared with the
next ``window`` vectors.  Links confirmed in any pass are joined to components.

A pass surely finds a pair that agrees in more leading signs than a vector shares with
the ends of its window.  How many those are is measured for every vector, as vectors that
lean the same way crowd the windows.  A vector takes part in passes until all of them miss
a pair at the threshold with a chance below ``MISS``.  Where comparing all pairs of the
remaining vectors takes fewer copies of them than the passes still needed, as in small
tables and among very close vectors, that is done instead.  Inside a component every pair
is then compared block by block, so the number of links of each vector is complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.components import connected_components, joining_links
from metricweave.llm.numbering import number_in_groups
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table

SIGNS = 62
WINDOW = 64
BLOCK = 200
MISS = 1e-4
PASSES_AT_ONCE = 64  # bounds the copies written
COMPARED_AT_ONCE = 1000  # vectors in a block where all pairs are compared
_ROWS = "pass int, sorted long, node long, unit binary"


def _same_sign(cosine: float) -> float:
    """The chance that two vectors lie on the same side of a random plane."""
    return 1 - math.acos(cosine) / math.pi


def passes_needed(vectors: int, cosine: float, window: int = WINDOW, miss: float = MISS) -> int:
    """Passes after which a pair at the threshold is missed with a chance below ``miss``,
    if the vectors point evenly in all directions."""
    near = _same_sign(cosine) ** max(1.0, math.log2(max(2, vectors) / window))
    return max(4, math.ceil(math.log(miss) / math.log(1 - min(near, 0.99))))


def _units(rows: DataFrame) -> DataFrame:
    """node and unit vector (binary, doubles) of the vectors that can link at all."""

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, found = [], []
            for node, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                vector = np.array(values.as_py() or [], dtype=np.float64)  # a null component becomes NaN
                largest = np.abs(vector).max(initial=0.0)
                if np.isfinite(largest) and largest > 0:
                    scaled = vector / largest
                    nodes.append(node)
                    found.append((scaled / np.sqrt(scaled @ scaled)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(found, pa.binary())], names=["node", "unit"])

    return rows.select("vec_id", "embedding").filter("vec_id is not null").mapInArrow(units, "node long, unit binary")


def _projected(units: DataFrame, passes: int, seed: int) -> DataFrame:
    """Every vector once per pass with its sort number; each vector length has its own passes."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[tuple[int, int], np.ndarray] = {}
        weights = 1 << np.arange(SIGNS, dtype=np.int64)[::-1]
        for batch in batches:
            units_ = batch.column(1).to_pylist()
            sizes = np.array([len(u) // 8 for u in units_])
            for size in np.unique(sizes):
                here = np.flatnonzero(sizes == size)
                matrix = np.frombuffer(b"".join(units_[i] for i in here), np.float64).reshape(len(here), size)
                part = batch.take(pa.array(here))
                for k in range(passes):
                    if (k, size) not in directions:
                        directions[k, size] = np.random.default_rng([seed, k, size]).standard_normal((size, SIGNS))
                    number = (matrix @ directions[k, size] > 0) @ weights
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(here), size * passes + k), pa.int32()), pa.array(number), part.column(0), part.column(1)],
                        names=["pass", "sorted", "node", "unit"])

    return units.mapInArrow(project, _ROWS)


def _near_pairs(passes: np.ndarray, units: list[bytes], window: int, cosine: float) -> Iterator[tuple[int, int]]:
    """Positions of linked vectors at most ``window`` apart in the same pass."""
    sizes = np.array([len(u) for u in units])
    starts = np.flatnonzero(np.r_[True, (np.diff(passes) != 0) | (np.diff(sizes) != 0)]) if len(units) else []
    for begin, end in zip(starts, [*starts[1:], len(units)]):
        matrix = np.frombuffer(b"".join(units[begin:end]), np.float64).reshape(end - begin, -1)
        for at in range(0, len(matrix), 256):
            left, right = matrix[at:at + 256], matrix[at:at + 256 + window]
            i, j = np.nonzero(left @ right.T >= cosine)
            for a, b in zip(i[near := (j > i) & (j - i <= window)].tolist(), j[near].tolist()):
                yield begin + at + a, begin + at + b


def miss_chances(passes: np.ndarray, numbers: np.ndarray, window: int, cosine: float) -> np.ndarray:
    """For each of some sorted rows, the logarithm of the chance that its pass misses a pair
    at the threshold.  Rows beyond the first and last count as equal to these."""
    at = np.arange(len(numbers))
    shared = np.full(len(numbers), -1)
    for end in (np.maximum(at - window, 0), np.minimum(at + window, len(at) - 1)):
        differ = numbers ^ numbers[end]
        # Without the bit after the first one, the conversion to a float cannot round up.
        signs = SIGNS - np.frexp((differ & ~(differ >> 1)).astype(np.float64))[1]
        shared = np.maximum(shared, np.where(passes == passes[end], signs, -1))
    return np.log(np.maximum(1 - _same_sign(cosine) ** (shared + 1.0), 1e-12))


def _window_links(projected: DataFrame, window: int, cosine: float) -> tuple[DataFrame, DataFrame]:
    """Links between neighbours in the sorted order (a, b), and per vector and pass the
    logarithm of the chance to miss a pair (node, missed)."""
    kinds = "a long, b long, border int, place int, pass int, unit binary, missed double"

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each batch starts with the last rows of the one before; the first and last rows
        # of a partition are handed on to be compared across the border.
        part, tail, place, keys = TaskContext.get().partitionId(), None, 0, []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys.append([column.to_numpy() for column in batch.columns[:3]])
            rows = pa.Table.from_batches([batch] if tail is None else [*tail.to_batches(), batch]).combine_chunks()
            nodes = rows["node"].to_pylist()
            a, b = joining_links(nodes, _near_pairs(rows["pass"].to_numpy(), rows["unit"].to_pylist(), window, cosine))
            yield _rows(a=a, b=b)
            if tail is None:
                yield _border_rows(rows.slice(0, window), part - 1, window)
            tail, place = rows.slice(max(0, rows.num_rows - window)), place + 1
        if tail is not None:
            yield _border_rows(tail, part, 0)
            passes, numbers, nodes = map(np.concatenate, zip(*keys))
            yield _rows(a=nodes, missed=miss_chances(passes, numbers, window, cosine))

    found = write_table(projected.repartitionByRange("pass", "sorted").sortWithinPartitions("pass", "sorted", "node")
                        .mapInArrow(links, kinds), "window_links")

    def across(group: pa.Table) -> pa.Table:
        rows = group.sort_by("place")
        a, b = joining_links(rows["a"].to_pylist(), _near_pairs(rows["pass"].to_numpy(), rows["unit"].to_pylist(), window, cosine))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    borders = found.filter("border is not null").groupBy("border").applyInArrow(across, "a long, b long")
    return (found.filter("b is not null").select("a", "b").unionByName(borders),
            found.filter("missed is not null").select(F.col("a").alias("node"), "missed"))


def _rows(**columns: object) -> pa.RecordBatch:
    """Rows with the given columns; the others are null."""
    kinds = {"a": pa.int64(), "b": pa.int64(), "border": pa.int32(), "place": pa.int32(), "pass": pa.int32(),
             "unit": pa.binary(), "missed": pa.float64()}
    n = len(columns["a"])
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind)
                                       for name, kind in kinds.items()], names=list(kinds))


def _border_rows(rows: pa.Table, border: int, first: int) -> pa.RecordBatch:
    n = rows.num_rows
    return _rows(a=rows["node"].to_numpy(), border=np.full(n, border), place=np.arange(first, first + n),
                 unit=rows["unit"].to_pylist(), **{"pass": rows["pass"].to_numpy()})


def _joining(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Of the links in a symmetric matrix those that lead to the same components as all."""
    a, b, left = [], [], np.ones(len(near), dtype=bool)
    for start in range(len(near)):
        reached = [start] if left[start] else []
        left[start] = False
        while reached:
            node = reached.pop()
            new = np.flatnonzero(near[node] & left)
            left[new] = False
            a += [node] * len(new)
            b += new.tolist()
            reached += new.tolist()
    return a, b


def _all_links(units: DataFrame, blocks: int, cosine: float) -> DataFrame:
    """Links (a, b) from all pairs of vectors, compared block by block."""
    dealt = units.select("node", "unit", F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block"))
    facing = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def links(group: pa.Table) -> pa.Table:
        nodes, block, units_ = group["node"].to_numpy(), group["block"].to_numpy(), group["unit"].to_pylist()
        sizes, low = np.array([len(u) for u in units_]), block == block.min()
        a, b = [], []
        for size in np.unique(sizes):
            one, two = np.flatnonzero((sizes == size) & low), np.flatnonzero((sizes == size) & ~low)
            left, right = (np.frombuffer(b"".join(units_[i] for i in side), np.float64).reshape(len(side), size // 8) for side in (one, two))
            if low.all():
                near = left @ left.T >= cosine
            else:
                near = np.zeros((len(one) + len(two),) * 2, dtype=bool)
                near[:len(one), len(one):] = left @ right.T >= cosine
                near |= near.T
            here = nodes[np.concatenate([one, two])]
            for side, found in zip((a, b), _joining(near)):
                side.extend(here[found].tolist())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return facing.groupBy(F.least("block", "other"), F.greatest("block", "other")).applyInArrow(links, "a long, b long")


def _links(units: DataFrame, cosine: float, seed: int) -> DataFrame:
    """Links (a, b) that lead to the components of all vectors."""
    rest, tried, found = units.withColumn("missed", F.lit(0.0)), 0, []
    count = units.count()
    passes = passes_needed(count, cosine)
    while count > 1:
        blocks = math.ceil(count / COMPARED_AT_ONCE)
        if tried and passes >= blocks:  # the few that may still miss a link
            found.append(_all_links(rest, blocks, cosine))
            break
        passes = min(passes, PASSES_AT_ONCE)
        links, missed = _window_links(_projected(rest.select("node", "unit"), passes, seed + tried), WINDOW, cosine)
        found.append(links)
        tried += passes
        missed = missed.groupBy("node").agg(F.sum("missed").alias("more"))
        rest = write_table(rest.join(missed, "node").select("node", "unit", (F.col("missed") + F.col("more")).alias("missed"))
                           .filter(F.col("missed") > math.log(MISS)), "vectors_to_compare")
        # Half of the rest should need no more passes than this.
        count, usual = rest.agg(F.count(F.lit(1)), F.percentile_approx("missed", 0.5)).first()
        if count:
            passes = max(4, math.ceil(tried * (math.log(MISS) / min(usual, -1e-9) - 1)))
    return reduce(DataFrame.unionByName, found) if found else units.select(F.col("node").alias("a"), F.col("node").alias("b"))


def _link_counts(units: DataFrame, labels: DataFrame, cosine: float) -> DataFrame:
    """node and n_links, from all pairs inside each component, in blocks of bounded size."""
    members = write_table(number_in_groups(labels, "component", ["node"], "number").withColumn(
        "block", (F.col("number") / BLOCK).cast("int")), "component_members")
    blocks = members.groupBy("component").agg((F.max("block") + 1).alias("blocks"))
    with_units = members.join(blocks, "component").join(units, "node")
    facing = with_units.select("component", "node", "block", "unit", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = facing.select("component", "node", "block", "unit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def counted(group: pa.Table) -> pa.Table:
        nodes, block = group["node"].to_numpy(), group["block"].to_numpy()
        units_ = group["unit"].to_pylist()
        matrix = np.frombuffer(b"".join(units_), np.float64).reshape(len(nodes), -1)
        low = block == block.min()
        near = matrix[low] @ matrix[~low if not low.all() else low].T >= cosine
        if low.all():
            np.fill_diagonal(near, False)
            return pa.table({"node": nodes, "n": near.sum(axis=1)})
        return pa.table({"node": np.concatenate([nodes[low], nodes[~low]]), "n": np.concatenate([near.sum(axis=1), near.sum(axis=0)])})

    return (pairs.groupBy("component", "low", "high").applyInArrow(counted, "node long, n long")
            .groupBy("node").agg(F.sum("n").alias("n_links")))


def similar_vectors(rows: DataFrame, cosine: float = 0.95, seed: int = 7) -> DataFrame:
    """Per row of ``rows`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Vectors are linked when their cosine, in double precision, is ``cosine`` or more;
    component_id is the smallest vec_id that links reach and ``kept`` marks it.  Null,
    zero and non-finite vectors, vectors with null components and rows without a vec_id link
    with nothing, and vectors of different length never link.  Rows that repeat a
    vec_id are one vector: the first of equal ones counts."""
    units = write_table(_units(rows).groupBy("node").agg(F.min("unit").alias("unit")), "unit_vectors")
    labels = connected_components(_links(units, cosine, seed))
    counts = write_table(_link_counts(units, labels, cosine).join(labels, "node"), "link_counts")
    return rows.select("vec_id").join(counts, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.col("vec_id").isNull() | (F.coalesce("component", "vec_id") == F.col("vec_id"))).alias("kept"))


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
