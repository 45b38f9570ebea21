"""Documents into shards by a weighted hash tree of regions, racks and shards.

At every level a document draws a number for each child from a hash of its id
and the child's name, scaled by the child's weight, and goes down to the
smallest draw.  A child's chance is its share of the weight, and raising one
child's weight only moves documents into that child, so a change moves nothing
outside the subtrees whose weights change.  A new shard starts as a region of its
own (:func:`grow`); every document it takes goes into it and none moves
between older shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.numbering import number_in_groups
from metricweave.sources.tables import read_table


@dataclass(frozen=True)
class Shard:
    """A leaf: its number and its weight."""
    number: int
    weight: float = 1.0

    @property
    def name(self) -> str:
        return f"shard{self.number}"


@dataclass(frozen=True)
class Level:
    """A region or a rack; weighs as much as all below it."""
    name: str
    children: tuple["Level | Shard", ...]

    @property
    def weight(self) -> float:
        return sum(child.weight for child in self.children)


def even_tree(regions: int = 2, racks: int = 2, shards: int = 4) -> Level:
    """Shards 0, 1, 2, ... of equal weight, ``shards`` to a rack."""
    return Level("root", tuple(
        Level(f"region{r}", tuple(
            Level(f"region{r}/rack{k}", tuple(Shard((r * racks + k) * shards + s) for s in range(shards)))
            for k in range(racks)))
        for r in range(regions)))


def grow(tree: Level, shard: Shard) -> Level:
    """``tree`` with ``shard`` added as a region of its own."""
    region = f"region-of-{shard.name}"
    return Level(tree.name, (*tree.children, Level(region, (Level(f"{region}/rack0", (shard,)),))))


def shard_of(key: Column, tree: Level | Shard) -> Column:
    """The shard that ``key`` falls into; rows with a null key share one shard."""
    if isinstance(tree, Shard):
        return F.lit(tree.number)
    children = [child for child in tree.children if child.weight > 0]
    if len(children) == 1:
        return shard_of(key, children[0])
    # The top 53 bits of the hash as a number in (0, 1), then an exponential draw.
    draws = [-F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11) + 0.5) / float(2 ** 53)) / child.weight
             for child in children]
    smallest = F.least(*draws)
    picked = F.when(draws[0] == smallest, shard_of(key, children[0]))
    for draw, child in zip(draws[1:-1], children[1:-1]):
        picked = picked.when(draw == smallest, shard_of(key, child))
    return picked.otherwise(shard_of(key, children[-1]))


def write_shards(docs: DataFrame, path: str, tree: Level) -> None:
    """Write whole documents under ``path``, one folder ``shard=N`` for each shard."""
    placed = docs.withColumn("shard", shard_of(F.col("doc_id"), tree))
    placed.repartition("shard", F.pmod(F.xxhash64("doc_id"), F.lit(32))).write.partitionBy("shard").parquet(path)


def place_documents(docs: DataFrame, tree: Level, grown: Level | None = None) -> DataFrame:
    """Per row of ``docs``: its shard, its place there and what tells its content.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32, shard,
    slot (0, 1, 2, ... in its shard) and grown_shard (its shard in ``grown``).  A
    null text has size 1.  Rows that repeat an id fall into the same shard, each
    with a slot of its own."""
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return number_in_groups(rows, "shard", ["doc_id", "text_crc32", "size"], "slot")


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards, and where they would go with a seventeenth."""
    tree = even_tree()
    placed = place_documents(read_table(spark, data_dir, "documents"), tree, grow(tree, Shard(16)))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), "grown_shard")
