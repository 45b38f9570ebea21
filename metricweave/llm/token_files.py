"""Token ids in files, Huffman-coded by their global counts.

Format, under one folder:

* ``codebook`` - Parquet rows ``(id, bits)``: the code length of each id in use.
  Codes are canonical: numbered in order of length, then id.
* ``blocks`` - Parquet rows in folders ``bucket=0, 1, 2, ...``, which hold
  ascending ranges of doc_id, sorted inside: ``(doc_id, n_tokens, payload,
  checkpoints)``.  The payload is the document's code bits, first bit highest;
  ``checkpoints`` has the bit offset of every 256th id as little-endian unsigned
  32-bit integers, so blocks of 256 ids are decoded independently of each other.

Parquet as the container lets Spark's committer write the files, so they reach any
store whole, also when an executor is lost.  Code lengths are limited, so one table
look-up decodes an id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricweave.llm.tokens import id_encoder, tokenizer_path
from metricweave.sources.sinks import fresh_table_path, write_table
from metricweave.sources.tables import read_table

BLOCK_IDS = 256
MAX_BITS = 18
IDS_PER_BUCKET = 32_000_000  # about 50 MB of payload
BATCH_IDS = 500_000  # ids coded or decoded at once in a task


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    items, is_leaf = leaves, [np.ones(len(leaves), dtype=bool)]
    for _ in range(limit - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        rank = np.argsort(merged, kind="stable")
        items = merged[rank]
        is_leaf.append(rank < len(leaves))
    taken = 2 * len(leaves) - 2
    for flags in reversed(is_leaf):
        n = int(flags[:taken].sum())
        lengths[order[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id, given the code lengths."""
    codes, code, last = np.zeros(len(lengths), dtype=np.uint64), 0, 0
    for bits in range(1, int(lengths.max(initial=0)) + 1):
        ids = np.flatnonzero(lengths == bits)
        code <<= bits - last
        codes[ids] = code + np.arange(len(ids), dtype=np.uint64)
        code, last = code + len(ids), bits
    return codes


def _starts(sizes: np.ndarray) -> np.ndarray:
    """Where each part begins when parts of these sizes follow each other."""
    return np.cumsum(sizes) - sizes


def encode_documents(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray,
                     lengths: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Payloads and checkpoints of documents of ``sizes`` ids, given all their ids."""
    bits = lengths[ids].astype(np.int64)
    inside = np.concatenate([[0], np.cumsum(bits)])
    first = _starts(sizes)
    size_bytes = (inside[first + sizes] - inside[first] + 7) // 8
    byte_at = _starts(size_bytes)
    at = inside[:-1] + np.repeat(byte_at * 8 - inside[first], sizes)
    word, shift = at >> 5, (64 - bits - (at & 31)).astype(np.uint64)
    placed = codes[ids] << shift
    n_words = int(size_bytes.sum() + 3) // 4 + 1
    # Codes never share a bit, so sums of up to 32 bits are exact in a double.
    words = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), n_words + 1)
    words += np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words + 1)
    buffer = words.astype(np.uint64).astype(">u4").tobytes()
    payloads = [buffer[a:a + n] for a, n in zip(byte_at.tolist(), size_bytes.tolist())]
    marks = [(at[a:a + n:BLOCK_IDS] - 8 * b).astype("<u4").tobytes()
             for a, n, b in zip(first.tolist(), sizes.tolist(), byte_at.tolist())]
    return payloads, marks


class Decoder:
    """Table-driven decoding of many blocks side by side."""

    def __init__(self, lengths: np.ndarray):
        self.bits = max(1, int(lengths.max(initial=0)))
        self.ids = np.zeros(1 << self.bits, dtype=np.uint32)
        self.steps = np.zeros(1 << self.bits, dtype=np.uint8)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = 1 << (self.bits - lengths[order].astype(np.int64))
        filled = int(spans.sum())
        self.ids[:filled] = np.repeat(order.astype(np.uint32), spans)
        self.steps[:filled] = np.repeat(lengths[order], spans)

    def decode(self, payloads: list[bytes], marks: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """All ids of the documents, one after another."""
        sizes = np.asarray(sizes, dtype=np.int64)
        data = np.frombuffer(b"".join(payloads) + bytes(8), dtype=np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        blocks = -(-sizes // BLOCK_IDS)
        at = np.frombuffer(b"".join(marks), dtype="<u4").astype(np.int64)
        at += np.repeat(8 * _starts(np.array([len(p) for p in payloads], dtype=np.int64)), blocks)
        left = np.repeat(sizes, blocks) - BLOCK_IDS * (np.arange(len(at)) - np.repeat(_starts(blocks), blocks))
        # Longest blocks first: those still being decoded stay in front.
        order = np.argsort(-left, kind="stable")
        at, left = at[order], np.minimum(left[order], BLOCK_IDS)
        out = np.empty(int(sizes.sum()), dtype=np.uint32)
        to = _starts(np.minimum(BLOCK_IDS, np.repeat(sizes, blocks) - BLOCK_IDS * (
            np.arange(len(at)) - np.repeat(_starts(blocks), blocks))))[order]
        alive = len(at) - np.searchsorted(left[::-1], np.arange(BLOCK_IDS), side="right")
        for i in range(BLOCK_IDS):
            n = int(alive[i])
            if not n:
                break
            here = at[:n]
            code = window[here >> 3] >> (32 - self.bits - (here & 7)).astype(np.uint32) & np.uint32((1 << self.bits) - 1)
            out[to[:n] + i] = self.ids[code]
            here += self.steps[code]
        return out


def _in_batches(batch: pa.RecordBatch, sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Row ranges of ``batch`` with about BATCH_IDS ids each."""
    begin, total = 0, 0
    for i, n in enumerate(sizes):
        total += n
        if total >= BATCH_IDS:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(sizes):
        yield begin, len(sizes)


def tokenize_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, n_tokens and ids of each row, the end id last; ids as little-endian
    integers of 16 bits where the vocabulary allows it, else 32."""

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = id_encoder(tokenizer), int(end_id).to_bytes(4, "little")
        for batch in batches:
            found = [encode(text.as_py() or "") + end for text in batch.column(1)]
            sizes = [len(x) // 4 for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(map(_narrow, found), pa.binary())],
                names=["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ids_of, "doc_id long, n_tokens long, ids binary")


def _narrow(ids: bytes) -> bytes:
    """16-bit integers if all fit; a first byte tells the width."""
    wide = np.frombuffer(ids, dtype="<u4")
    return b"\2" + wide.astype("<u2").tobytes() if wide.max() < 65_536 else b"\4" + ids


def _widen(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, dtype=f"<u{ids[0]}", offset=1)


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in all documents: id, n."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                more = np.bincount(_widen(ids.as_py()), minlength=len(total))
                more[:len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])

    return tokens.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize ``docs`` and write them to ``path`` in ascending doc_id order."""
    spark = docs.sparkSession
    tokens = write_table(tokenize_documents(docs, tokenizer, end_id), "token_ids")
    counted = count_ids(tokens).collect()  # one row for each id of the vocabulary at most
    counts = np.zeros(max((row["id"] for row in counted), default=0) + 1, dtype=np.int64)
    for row in counted:
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    book = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(book, "id int, bits int").coalesce(1).write.parquet(f"{path}/codebook")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_pylist()
            for begin, end in _in_batches(batch, sizes):
                part = batch.slice(begin, end - begin)
                ids = np.concatenate([_widen(x.as_py()) for x in part.column(2)])
                payloads, marks = encode_documents(ids, np.array(sizes[begin:end], dtype=np.int64), codes, lengths)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(payloads, pa.binary()), pa.array(marks, pa.binary())],
                    names=["doc_id", "n_tokens", "payload", "checkpoints"])

    blocks = tokens.mapInArrow(coded, "doc_id long, n_tokens long, payload binary, checkpoints binary")
    buckets = max(1, int(counts.sum()) // IDS_PER_BUCKET, min(spark.sparkContext.defaultParallelism * 4, tokens.count() // 64))
    cuts = tokens.agg(F.percentile_approx("doc_id", [i / buckets for i in range(1, buckets)], 100 * buckets)
                      ).first()[0] if buckets > 1 else None
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<long>")
    # The number of cuts below an id is its bucket; null ids come first.
    bucket = F.coalesce(F.size(F.filter(cuts, lambda cut: cut < F.col("doc_id"))), F.lit(0))
    (blocks.withColumn("bucket", F.when(F.col("doc_id").isNull(), 0).otherwise(bucket))
     .repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "doc_id")
     .write.partitionBy("bucket").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: bucket, doc_id, n_tokens, ids_crc32 and ids
    (binary, little-endian unsigned 32-bit integers)."""
    book = spark.read.parquet(f"{path}/codebook").collect()
    lengths = np.zeros(max((row["id"] for row in book), default=0) + 1, dtype=np.uint8)
    for row in book:
        lengths[row["id"]] = row["bits"]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            sizes = batch.column(2).to_pylist()
            for begin, end in _in_batches(batch, sizes):
                part = batch.slice(begin, end - begin)
                n = np.array(sizes[begin:end], dtype=np.int64)
                ids = decoder.decode(part.column(3).to_pylist(), part.column(4).to_pylist(), n).astype("<u4", copy=False)
                found = [ids[a:a + k].tobytes() for a, k in zip(_starts(n).tolist(), n.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(map(zlib.crc32, found), pa.int64()),
                     pa.array(found, pa.binary())], names=["bucket", "doc_id", "n_tokens", "ids_crc32", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").select(F.col("bucket").cast("int"), "doc_id", "n_tokens", "payload", "checkpoints")
    return blocks.mapInArrow(decoded, "bucket int, doc_id long, n_tokens long, ids_crc32 long, ids binary")


def with_starts(documents: DataFrame) -> DataFrame:
    """Adds ``start``: the ids of all documents before, in ascending doc_id order.

    Sums run inside each bucket; a bucket's first document starts after the total of
    the buckets before.  Rows with one doc_id follow each other by their ids' crc32."""
    totals = documents.groupBy(F.col("bucket").alias("__b")).agg(F.sum("n_tokens").alias("__n"))
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__shift"))
    inside = Window.partitionBy("bucket").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (documents.withColumn("__before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(F.broadcast(shifts), F.col("bucket") == F.col("__b"))
            .withColumn("start", F.col("__shift") + F.col("__before")).drop("__b", "__shift", "__before"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as coded token files and return what is read back:
    doc_id, start, n_tokens, ids_crc32.

    A null text is the end id alone; repeated rows are written each; an empty table
    gives an empty result."""
    path = fresh_table_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    back = write_table(read_token_files(spark, path).drop("ids"), "token_digests")
    return with_starts(back).select("doc_id", "start", "n_tokens", "ids_crc32")
