"""A Merkle tree over a dataset, with a proof for every row.

Every row is a leaf, the SHA-256 of its fields.  Each source has a tree of its own, and the
roots of the sources form the tree of the dataset, so one digest stands for all rows and a
reader can check a single row with a short proof.

Trees are cut into superblocks of eight levels.  A first pass reduces every superblock to its
top node; the tops form the next, 6,561 times smaller level, until one node is left.  Then
superblocks are cogrouped with the outer nodes that lead from their tops to the root: one
function finishes the nodes inside, joins the proofs and folds them.  A source of any size is
spread over many superblocks, and small sources share a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from metricweave.llm.ordering import positions
from metricweave.operators.joins import small_side
from metricweave.sources.sinks import write_table

RUN = 3  # nodes under one parent
LEVELS = 8  # of a superblock, which then has up to 6,561 nodes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text; null is ``-``."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-"))
                             for f in fields]), 256)


def levels_above(nodes: int) -> int:
    """Levels from so many nodes to their root."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // RUN), levels + 1
    return levels


def reduced(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and the levels above them: every run of three becomes its digest."""
    rows = [nodes]
    for _ in range(levels):
        rows.append([digest("".join(rows[-1][i:i + RUN])) for i in range(0, len(rows[-1]), RUN)])
    return rows


def proofs(rows: list[list[str]], outer: str) -> list[str]:
    """For each node of the lowest level its proof: per level the run it stands in, with
    ``*`` in its own place; levels are parted by ``/`` and end with ``outer``."""
    above = [outer]
    for row in reversed(rows[:-1]):
        below = []
        for i in range(len(row)):
            start = i - i % RUN
            step = "".join(row[start:i]) + "*" + "".join(row[i + 1:start + RUN])
            rest = above[i // RUN]
            below.append(f"{step}/{rest}" if rest else step)
        above = below
    return above


def folded(leaf: str, proof: str) -> str:
    """The root that a leaf and a proof lead to."""
    for step in filter(None, proof.split("/")):
        leaf = digest(step.replace("*", leaf))
    return leaf


def _superblocks(nodes: pd.DataFrame, levels: int) -> Iterator[tuple[tuple[int, int], slice, int]]:
    """(tree, block), its rows and its levels, for rows sorted by tree and position."""
    start = 0
    for (tree, block, size), rows in groupby(zip(nodes["tree"], nodes["position"] // RUN ** levels, nodes["tree_size"])):
        end = start + sum(1 for _ in rows)
        yield (tree, block), slice(start, end), min(levels, levels_above(size))
        start = end


def _dealt(nodes: DataFrame, block: Column, tasks: int) -> DataFrame:
    return nodes.withColumn("deal", F.pmod(F.xxhash64("tree", block), F.lit(tasks)))


def _tops(nodes: DataFrame, levels: int, tasks: int) -> DataFrame:
    """The top node of every superblock, as nodes of the next level."""

    def top(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["tree", "position"])
        found, digests = [], group["digest"].tolist()
        sizes = group["tree_size"].tolist()
        for (tree, block), rows, above in _superblocks(group, levels):
            found.append((tree, block, -(-sizes[rows.start] // RUN ** levels), reduced(digests[rows], above)[-1][0]))
        return pd.DataFrame(found, columns=["tree", "position", "tree_size", "digest"])

    block = F.floor(F.col("position") / RUN ** levels)
    return (_dealt(nodes.select("tree", "position", "tree_size", "digest"), block, tasks)
            .groupBy("deal").applyInPandas(top, "tree long, position long, tree_size long, digest string"))


def _finished(nodes: DataFrame, outer: DataFrame, levels: int, tasks: int) -> DataFrame:
    """``nodes`` with their proof up to the root; those with a ``received`` leaf also get
    the root that it leads to."""
    folds = "received" in nodes.columns
    schema = StructType(nodes.schema.fields).add("proof", StringType())
    if folds:
        schema = schema.add("folded_root", StringType())

    def finish(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        inner = inner.sort_values(["tree", "position"])
        onward = dict(zip(zip(outer["tree"], outer["position"]), outer["proof"]))
        found, digests = [], inner["digest"].tolist()
        for place, rows, above in _superblocks(inner, levels):
            found += proofs(reduced(digests[rows], above), onward[place])
        inner = inner.assign(proof=found)
        if folds:
            inner["folded_root"] = [folded(leaf, proof) for leaf, proof in zip(inner["received"], found)]
        return inner[schema.names]

    left = _dealt(nodes, F.floor(F.col("position") / RUN ** levels), tasks).groupBy("deal")
    right = _dealt(outer.select("tree", "position", "proof"), F.col("position"), tasks).groupBy("deal")
    return left.cogroup(right).applyInPandas(finish, schema)


def _climbed(nodes: DataFrame, levels: int) -> tuple[list[tuple[DataFrame, int]], DataFrame]:
    """Tables from ``nodes`` up to the roots of their trees, each with its number of tasks,
    and the roots."""
    tables = []
    while True:
        tasks = nodes.count() // RUN ** levels + 1
        tables.append((nodes, tasks))
        nodes = write_table(_tops(nodes, levels, tasks), "tree_nodes")
        if nodes.filter("tree_size > 1").isEmpty():
            return tables, nodes


def _descended(tables: list[tuple[DataFrame, int]], outer: DataFrame, levels: int) -> DataFrame:
    """The lowest nodes with their proofs, given those of the trees' roots."""
    for nodes, tasks in reversed(tables):
        outer = _finished(nodes, outer, levels, tasks)
    return outer


def manifest(docs: DataFrame, received: dict[str, str] | None = None, levels: int = LEVELS) -> DataFrame:
    """Per row of ``docs``: doc_id, source, leaf, subroot (of its source), root, proof,
    folded_root and verified.

    Leaves are in order of doc_id inside a source, and sources in order of their bytes, null
    first; rows equal in doc_id are in order of their leaf.  While a level has more than one
    node, every three become one.  ``proof`` holds the digests that lead from the leaf to the
    root, see :func:`folded`.

    ``received`` names columns that hold fields as a reader got them, for example
    ``{"text": "received_text"}``.  ``folded_root`` is what the row as received leads to,
    and ``verified`` tells whether that is the root.  Repeated rows are leaves of their
    own; an empty table gives no rows; other columns are ignored."""
    received = received or {}
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       leaf_digest(*[F.col(f) for f in FIELDS]).alias("digest"),
                       leaf_digest(*[F.col(received.get(f, f)) for f in FIELDS]).alias("received"))
    leaves = positions(rows, ["source"], ["doc_id", "digest"], "position", "tree_size")
    # As text from here on: pandas would turn whole numbers next to a null into floats.
    leaves = write_table(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), "leaves")
    sources = write_table(positions(leaves.select("source").distinct(), [], ["source"], "tree", "sources"), "sources")
    named = sources.select(F.col("source").alias("__source"), "tree")
    leaves = leaves.join(small_side(named), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")

    inner, subroots = _climbed(leaves, levels)
    subroots = write_table(subroots.select("tree", F.col("digest").alias("subroot")), "subroots")
    tree = subroots.join(sources, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"),
                                                 F.col("sources").alias("tree_size"), F.col("subroot").alias("digest"))
    upper, roots = _climbed(write_table(tree, "source_nodes"), levels)
    root = roots.first()
    top = roots.select("tree", "position", F.lit("").alias("proof"))
    outer = _descended(upper, top, levels).select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "proof")
    found = _descended(inner, write_table(outer, "source_proofs"), levels).join(small_side(subroots), "tree")
    root = F.lit(root["digest"] if root else None).cast("string")
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof",
                        "folded_root", (F.col("folded_root") == root).alias("verified"))


def proof_siblings(proof: Column) -> Column:
    """The digests of a proof, from the leaf's run up and from left to right."""
    return F.translate(proof, "*/", "")
