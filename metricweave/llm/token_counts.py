"""Token counts of whole texts, huge ones in overlapping chunks.

A text up to ``chunk_chars`` is encoded in one go.  A longer one is encoded in
chunks that overlap.  A byte-pair tokenizer cuts a text into pieces from left
to right, so once two neighbouring chunks start a piece at the same place, the
later chunk goes on exactly as the whole text would.  The counts are spliced at
the first such place; if an overlap has none, it is doubled, up to the chunk's
whole length, after which the chunk itself grows.  Memory thus follows the chunk,
not the text, and the sum equals the count of the text encoded whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.tokens import count_encoder, tokenizer_path
from metricweave.sources.tables import read_table

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 1_024
# A piece start this close to a chunk's end could still change with more text.
END_MARGIN = 64


def _encode(tokenizer, text: str, start: int, end: int) -> tuple[list[int], list[int], int]:
    """Places in ``text`` where pieces start, tokens before each, all tokens."""
    encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
    places, before, last = [], [], object()
    for i, (word, (at, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word != last:
            places.append(start + at)
            before.append(i)
            last = word
    return places, before, len(encoding.ids)


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, never encoding much more than ``chunk`` characters at once."""
    total, size = 0, chunk
    start, end = 0, min(chunk, len(text))
    places, before, count = _encode(tokenizer, text, start, end)
    done = 0  # tokens of the current chunk that earlier chunks have counted
    while end < len(text):
        width, joint = min(overlap, (end - start) // 2), None
        while joint is None and width < end - start:
            begin = end - width
            stop = min(begin + size, len(text))
            later = _encode(tokenizer, text, begin, stop)
            known = {place: i for i, place in enumerate(later[0]) if begin < place < end - END_MARGIN}
            joint = next((i for i in range(bisect_left(places, begin + 1), len(places))
                          if places[i] in known and before[i] >= done), None)
            width *= 2
        if joint is None:  # one piece fills the chunk: take more text
            size *= 2
            end = min(start + size, len(text))
            places, before, count = _encode(tokenizer, text, start, end)
            continue
        total += before[joint] - done
        done = later[1][known[places[joint]]]
        (places, before, count), start, end, size = later, begin, stop, chunk
    return total + count - done


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    ``tokenizer`` is a ``tokenizers`` JSON file present on every worker.  A
    null text counts as empty (0 tokens).  Every row gets a result, repeated
    ones and those with a null id too; other columns are ignored."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = count_encoder(tokenizer)
        for texts in batches:
            yield pd.Series([
                sum(encoder.encode(text)) if len(text) <= chunk_chars
                else count_in_chunks(encoder.tokenizer, text, chunk_chars) for text in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, for budgets and context limits."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
