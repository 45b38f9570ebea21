"""Conversation tries and dataset manifests against brute force, on small tables with odd rows."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from metricweave.llm import conversation_trie, manifest

LONG = "x" * 100_000
# Turns made up for these tests: copies, a conversation that others go on from, nulls, ties and repeated rows.
TURNS = ([(c, t, "user" if t % 2 == 0 else "assistant", f"word {t} of many") for c in range(1, 41) for t in range(c % 5 + 1)]
         + [(c, t, "user", f"own {c % 3} {t}") for c in range(50, 60) for t in range(12)]
         + [(70, None, None, None), (70, 0, "user", LONG), (71, 0, "user", ""), (71, 0, "user", ""), (72, 1, None, "b"), (72, 1, None, "a"),
            (None, 0, "user", "nobody's"), (73, -5, "user", "own 0 0"), (73, 2, "us", "erown")])


def trie_by_hand(turns, more):
    told = defaultdict(list, {c: [] for c in more})
    for c, turn, role, text in turns:
        if c is not None:
            told[c].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in told.items()}
    members = defaultdict(list)
    for c, said in told.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(c)
    children = Counter(said[:-1] for said in members if said)
    leaves, saved = Counter(), Counter()
    for said, ids in members.items():
        for depth in range(len(said) + 1):
            leaves[said[:depth]] += not children[said]
            saved[said[:depth]] += (len(ids) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", said[-1][1])) if said else 0
    return {(min(ids), len(said), min(members[said[:-1]]) if said else None, len(ids), children[said], leaves[said], saved[said],
             sha256(",".join(str(c) for c in sorted(ids) if len(told[c]) == len(said)).encode()).hexdigest())
            for said, ids in members.items()}


@pytest.mark.parametrize("turns_per_part", [5, 500_000])
def test_prefix_nodes(spark, monkeypatch, turns_per_part):
    monkeypatch.setattr(conversation_trie, "TURNS_PER_PART", turns_per_part)
    turns = spark.createDataFrame([(*t, 1, "clash") for t in TURNS], "conv_id int, turn long, role string, text string, depth int, node string")
    more = spark.createDataFrame([(80,), (81,), (5,), (None,)], "conv_id long")
    assert {tuple(r) for r in conversation_trie.prefix_nodes(turns, more).collect()} == trie_by_hand(TURNS, [80, 81, 5])


def test_prefix_nodes_without_conversations(spark):
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_range_minimum_finds_extents():
    lcps = np.array([-1, 2, 3, 0, 1, 1, 4, 1])
    at, depth = np.array([1, 1, 4, 6, 6, 0]), np.array([2, 3, 1, 4, 1, 5])
    left, right = conversation_trie.RangeMinimum(lcps).extents(at, depth)
    assert left.tolist() == [0, 1, 3, 5, 3, 0] and right.tolist() == [2, 2, 7, 6, 7, 0]


def rows_by_hand(docs, received):
    """(doc_id, leaf) -> subroot, root, siblings from the leaf up and the root as received."""
    digest = lambda parts: sha256("".join(parts).encode()).hexdigest()
    leaf = lambda row: digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    def tree(nodes):
        places, steps = list(range(len(nodes))), [[] for _ in nodes]
        while len(nodes) > 1:
            for i, at in enumerate(places):
                start = at - at % 3
                steps[i].append((nodes[start:at], nodes[at + 1:start + 3]))
                places[i] = at // 3
            nodes = [digest(nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        return nodes[0], steps

    sources = defaultdict(list)
    for row, got in zip(docs, received):
        sources[row[1]].append((row[0] is not None, row[0] or 0, leaf(row), leaf(got)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, _, leaf, _ in sorted(sources[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    found = []
    for source, outer in zip(order, above):
        for (has_id, doc_id, leaf_, got), steps in zip(sorted(sources[source]), trees[source][1]):
            for before, after in steps + outer:
                got = digest([*before, got, *after])
            siblings = "".join("".join(before + after) for before, after in steps + outer)
            found.append((doc_id if has_id else None, source, leaf_, trees[source][0], root, siblings, got, got == root))
    return found


@pytest.mark.parametrize("levels", [2, 8])
def test_manifest(spark, levels):
    docs = [(i, "hot" if i % 3 else f"s{i % 24}", "en", i, f"text\n{i}") for i in range(200)]
    docs += [(None, None, None, None, None), (2**60 + 1, None, "de", 3, "ü\n"), (7, "é", None, 0, ""), (7, "é", None, 0, ""), (7, "é", None, 1, LONG)]
    received = [(*row[:4], row[4] and row[4].replace("\n", " ")) if i % 2 else row for i, row in enumerate(docs)]
    table = spark.createDataFrame([(*row, got[4], "clash") for row, got in zip(docs, received)],
                                  "doc_id long, source string, lang string, n_chars long, text string, got string, proof string").repartition(5)
    found = manifest.manifest(table, received={"text": "got"}, levels=levels)
    found = found.withColumn("proof", manifest.proof_siblings(found["proof"])).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, rows_by_hand(docs, received)))
    assert manifest.manifest(table.limit(0)).count() == 0
    one = manifest.manifest(table.limit(1)).first()
    assert one.verified and one.proof == "" and one.leaf == one.root
