"""Repeated passages against brute force, on small tables with odd rows."""

import random
from collections import Counter

import pytest

from metricweave.llm import passages

NOTICE = " ".join(f"notice{i}" for i in range(12))


def made_up_texts():
    draw = random.Random(4)
    word = lambda: draw.choice("abcdefgh") * draw.randint(1, 3)
    base = [" ".join(word() for _ in range(60)) for _ in range(4)]
    texts = [f"{word()} {word()} {draw.choice(base)[draw.randint(0, 30):]}\n{word()}" for _ in range(40)]
    texts += [" ".join(word() for _ in range(20)) + f" {NOTICE} " + " ".join(word() for _ in range(20)) for _ in range(60)]
    return texts + [None, "", " \n", "short", "a " * 50, "a b " * 40, NOTICE, NOTICE.upper(), "é\xa0ü " + NOTICE, "long " + "w v u " * 20_000]


def kept_by_hand(rows, window):
    words = [(text or "").encode().split() for _, text in rows]
    starts = [range(len(w) - window + 1) for w in words]
    times = Counter(tuple(w[i:i + window]) for w, places in zip(words, starts) for i in places)
    out = []
    for (doc_id, _), w, places in zip(rows, words, starts):
        gone = {k for i in places if times[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        out.append((doc_id, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


@pytest.mark.parametrize("most, window", [(500, 10), (3, 10), (500, 5), (3, 35)])
def test_repeated_passages(spark, monkeypatch, most, window):
    monkeypatch.setattr(passages, "MOST_SURROUNDINGS", most)
    monkeypatch.setattr(passages, "SHARD_WORDS", 400)
    rows = list(enumerate(made_up_texts())) + [(None, "no id " + NOTICE), (3, "same id " * 9), (3, "same id " * 9)]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id int, text string, anchor string, start int").repartition(4)
    found = [tuple(r) for r in passages.remove_repeated_passages(docs, window).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, kept_by_hand(rows, window)))


def test_without_documents(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_automaton_counts_places():
    automaton = passages.SuffixAutomaton()
    for text, places in [([1, 2, 3, 1, 2], 1), ([2, 3, 1], 2), ([5, 6, 7], 1)]:
        automaton.add(text, places)
    automaton.count()
    assert automaton.repeated([1, 2, 3, 1, 5, 6, 7, 2, 3], 2) == [0, 1, 2, 7]
    assert automaton.repeated([2, 3, 1, 2], 3) == [0]
