"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

1. Each document's set of word shingles gives a signature of 84 values of 16 bits.
   Equal sets are one class from here on.
2. Signatures are split into 14 chunks of 6 values.  Two signatures that differ in at
   most 27 values have, by the pigeonhole principle, a chunk with at most one
   difference.  A chunk's possible errors are enumerated: it is indexed six times,
   each time without one value.  So every pair under the threshold shares a bucket.
   Sets with a similarity of 0.8 miss it with a chance below 1 in 100,000.
3. Classes that buckets connect are a cluster of candidates.  A cluster is compared on
   the full sets block by block: each task gets two blocks of bounded size and returns only
   the links that still join groups, so no pair is lost and none is written out that
   tells nothing new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.components import connected_components, joining_links
from metricweave.llm.shingles import mixed, shingle_set
from metricweave.operators.joins import small_side
from metricweave.sources.sinks import write_table
from metricweave.sources.tables import read_table

CHUNKS, CHUNK_VALUES = 14, 6
VALUES = CHUNKS * CHUNK_VALUES
# Candidates are compared in blocks of about so many sets and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 100, 100_000
SLAB = 8_192  # shingles counted at once
_MULTIPLIERS = mixed(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """84 MinHash values of 16 bits."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[at:at + 2048] * _MULTIPLIERS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(16)).astype("<u2")


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature (a row) its keys: every chunk without each of its values."""
    values = signatures.reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.uint64)
    places = np.arange(VALUES, dtype=np.uint64).reshape(CHUNKS, CHUNK_VALUES)
    each = mixed(values + (places << np.uint64(20)) + np.uint64(1))
    keys = each.sum(axis=2, dtype=np.uint64)[:, :, None] - each
    return mixed(keys + places).view(np.int64).reshape(len(signatures), VALUES)


def signed_documents(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, content (a hash of the set; null if empty), signature."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, signatures = [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                contents.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(contents, pa.int64()),
                 pa.array(signatures, pa.binary())], names=["doc_id", "text_hash", "n_shingles", "content", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(
        signed, "doc_id long, text_hash long, n_shingles long, content long, signature binary")


def _indexed(classes: DataFrame) -> DataFrame:
    """One row per class and bucket: key, content."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = bucket_keys(np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype="<u2").reshape(-1, VALUES))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), VALUES))], names=["key", "content"])

    return classes.select("content", "signature").mapInArrow(keys, "key long, content long")


def _shingle_sets(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """content and full set of the classes, made again from one document of each."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_64_intdigest(x) - 2**63 for x in found], pa.int64()), pa.array(found, pa.binary())],
                names=["content", "shingles"])

    ids = small_side(write_table(classes.select(F.col("doc_id").alias("__id")).distinct(), "involved_documents"))
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi").select("text")
    return texts.mapInArrow(sets, "content long, shingles binary").groupBy("content").agg(F.any_value("shingles").alias("shingles"))


def _common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = np.cumsum(shared) - 1
    use = shared[column]
    owner, column = owner[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(shared.sum()), SLAB):
        begin, end = np.searchsorted(column, [first, first + SLAB])
        held = np.zeros((len(sets), SLAB), dtype=np.float32)
        held[owner[begin:end], column[begin:end] - first] = 1
        common += held @ held.T
    return common


def _confirmed_links(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between classes of a cluster with 100 * common >= percent * union.

    Of all links only those that join two groups are returned, task by task."""
    sizes = write_table(clusters.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")), "cluster_sizes")
    dealt = (clusters.select("component", "content").join(sizes, "component")
             .withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")).join(sets, "content"))
    facing = dealt.select("component", "content", "shingles", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))

    def compared(group: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_py(), np.uint64) for x in group["shingles"]]
        common, lengths = _common_shingles(found), np.array([len(x) for x in found])
        alike = 100 * common >= percent * (lengths[:, None] + lengths - common)
        a, b = joining_links(group["content"].to_pylist(), zip(*(x.tolist() for x in np.nonzero(np.triu(alike, 1)))))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return (facing.select("component", "content", "shingles", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .groupBy("component", "low", "high").applyInArrow(compared, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash (Spark's xxhash64), n_shingles, component_id
    and kept.

    Documents are linked when the sets of their runs of ``words`` words have a
    similarity of ``percent`` or more; component_id is the smallest doc_id that links
    reach, and ``kept`` marks its document.  Texts without words link with nothing.  Rows
    with a null doc_id take part, but lend a component their id only if none has one.
    Repeated rows get the same result."""
    signed = write_table(signed_documents(docs, words), "signed_documents")
    classes = write_table(
        signed.filter("content is not null").groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("signature").alias("signature")),
        "shingle_classes")
    shared = write_table(_indexed(classes).groupBy("key").agg(F.min("content").alias("first"), F.count(F.lit(1)).alias("n"))
                         .filter("n > 1").drop("n"), "shared_buckets")
    candidates = connected_components(_indexed(classes).join(shared, "key").select(F.col("content").alias("a"), F.col("first").alias("b")))
    clusters = write_table(classes.drop("signature").join(candidates.withColumnRenamed("node", "content"), "content"), "clusters")
    sets = write_table(_shingle_sets(docs, clusters, words), "shingle_sets")
    labels = connected_components(_confirmed_links(clusters, sets, percent))

    grouped = write_table(
        signed.drop("signature").join(labels.withColumnRenamed("node", "content"), "content", "left")
        .select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "content").alias("component")), "grouped_documents")
    # Null ids come last, so a group takes its id from a document that has one.
    place = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash")
    first = write_table(grouped.filter("component is not null").groupBy("component")
                        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "first_documents")
    return grouped.join(first, "component", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        (F.col("first").isNull() | F.col("first.doc_id").eqNullSafe(F.col("doc_id"))
         & (F.col("first.text_hash") == F.col("text_hash"))).alias("kept"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of four words."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=4)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
