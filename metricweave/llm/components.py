"""Connected components of a graph held in tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricweave.sources.sinks import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (columns a, b): node and component, its smallest node.

    Each round every component that still has links joins its smallest neighbour,
    chains of such moves are followed to their end by doubling, and the links are
    rewritten between the joined components.  Rounds grow with the logarithm of the
    number of nodes.  Tables written in between cut the lineage."""
    links = write_table(links.filter("a <> b").select("a", "b").distinct(), "links")
    labels = write_table(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                         .withColumn("component", F.col("node")), "labels")
    while not links.isEmpty():
        both = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("next")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("next")))).alias("x"))
        moves = write_table(both.groupBy("x.node").agg(F.min("x.next").alias("next"))
                            .select("node", F.least("node", "next").alias("next")), "moves")
        while True:
            then = moves.select(F.col("node").alias("next"), F.col("next").alias("after"))
            longer = write_table(moves.join(then, "next", "left")
                                 .select("node", F.coalesce("after", "next").alias("next"),
                                         (F.coalesce("after", "next") < F.col("next")).alias("moved")), "moves")
            moves = longer.select("node", "next")
            if longer.filter("moved").isEmpty():
                break
        to = moves.select(F.col("node").alias("component"), "next")
        labels = write_table(labels.join(to, "component", "left")
                             .select("node", F.coalesce("next", "component").alias("component")), "labels")
        ends = links.join(moves.select(F.col("node").alias("a"), F.col("next").alias("to_a")), "a").join(
            moves.select(F.col("node").alias("b"), F.col("next").alias("to_b")), "b")
        links = write_table(ends.filter("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
                            "links")
    return labels


def joining_links(nodes: list[int], pairs: Iterable[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Of linked pairs (positions in ``nodes``) those that still join two groups.

    They lead to the same components as all pairs."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.get(node, node)) != node:
            above[node] = node = above.get(up, up)
        return node

    a, b = [], []
    for i, j in pairs:
        x, y = top(nodes[i]), top(nodes[j])
        if x != y:
            above[x] = y
            a.append(nodes[i])
            b.append(nodes[j])
    return a, b
