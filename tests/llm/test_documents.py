"""Corpus operators against brute force, on small tables with odd rows."""

import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from metricweave.llm import (contamination, languages, licenses, line_dedup, near_duplicates, packing, sharding,
                             token_counts, token_files)
from metricweave.llm.tokens import id_encoder, load_tokenizer, tokenizer_path

BASE = " ".join(f"word{i}" for i in range(60))
# Texts made up for these tests; ids 3 and 20 repeat and one id is missing.
TEXTS = [
    (1, BASE), (2, BASE.upper()), (3, BASE.replace("word9 ", "other ")), (3, BASE.replace("word9 ", "other ")),
    (4, None), (5, ""), (6, "two words"), (7, "two words"), (8, "a\nb\nc\nd"), (9, "x\na\nb\nc\ny"), (10, "q\nq\nq\nq\nq"),
    (11, "Under the MIT License. " + "filler " * 70 + "cc-by-nc, CC BY NC"), (12, "licensed under the gnu general public license version 3"),
    (13, "long " * 9000), (14, " \n tab\t\t, <|endoftext|> déjà 日本語"), (20, "one"), (20, "another text"), (None, "no id"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 0.5, [1]) for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, length double, words array<int>").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def ordered(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    path = tokenizer_path(name)
    library, encode = load_tokenizer(path), id_encoder(path)
    odd = ["a \n b", "\t\n b", "x\xa0\n b", "don't, it's;\t\tok  ", " ,a.b..c 1,000.5 a_,b", "a\x1cb !\x1cb", "'s 'S I'LL,", "ΑΣ, İx²,3½.", "ŞEHRİ. İ, İİ! aİ;b"]
    for text in odd + [text for _, text in TEXTS if text]:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts_and_chunks(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    library = load_tokenizer(path)
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    found = token_counts.count_tokens(docs, path, chunk_chars=500).collect()
    assert ordered(map(tuple, found)) == ordered((i, len((t or "").encode()), count(t), count(t) > 1024) for i, t in TEXTS)
    for text in ["a" * 3000 + " b" * 900, "日本" * 1500, " " * 2500 + "x", BASE * 9]:
        assert token_counts.count_in_chunks(library, text, 400, 50) == count(text)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    library = load_tokenizer(path)
    token_files.write_token_files(docs, str(tmp_path / "all"), path, end_id=2)
    found = token_files.with_starts(token_files.read_token_files(spark, str(tmp_path / "all"))).collect()
    ids = lambda text: library.encode(text or "", add_special_tokens=False).ids + [2]
    assert ordered((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == ordered((i, ids(t)) for i, t in TEXTS)
    start = 0
    for row in sorted(found, key=lambda r: r["start"]):
        assert row["start"] == start and row["ids_crc32"] == zlib.crc32(row["ids"])
        start += row["n_tokens"]
    token_files.write_token_files(empty, str(tmp_path / "none"), path, end_id=2)


def test_code_lengths_are_optimal_and_limited():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    lengths = token_files.code_lengths(counts, 4)
    assert lengths.max() == 4 and sum(2.0 ** -int(n) for n in lengths if n) == 1
    assert (token_files.code_lengths(counts, 20) * counts).sum() == 363  # plain Huffman coding of these counts


def test_shards_grow_only_into_the_new_one(docs, empty):
    tree = sharding.even_tree()
    rows = sharding.place_documents(docs, tree, sharding.grow(tree, sharding.Shard(16))).collect()
    assert len(rows) == len(TEXTS)
    assert all(r["grown_shard"] in (r["shard"], 16) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.place_documents(empty, tree).count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, sequence_length=64).collect()
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in by_sequence.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 64
    library = load_tokenizer(path)
    total = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in TEXTS)
    assert sum(row["length"] for row in rows) == total
    assert len(by_sequence) <= total / 64 + 2
    assert packing.pack_documents(empty, path).count() == 0


def test_license_scan(docs, empty):
    phrases = {t.label: t.words for t in licenses.PHRASES}

    def expected(text):
        words = re.findall(licenses.WORD, (text or "").lower())
        found = [(i, label) for i in range(len(words)) for label, p in phrases.items() if words[i:i + len(p)] == p]
        starts = [i for i, _ in found]
        return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))

    rows = licenses.scan_licenses(docs).collect()
    columns = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert ordered(tuple(r[c] for c in columns) for r in rows) == ordered((i, *expected(t)) for i, t in TEXTS)
    assert next(r["labels"] for r in rows if r["doc_id"] == 12) == "gpl-3"
    assert licenses.scan_licenses(empty).count() == 0


def test_repeated_lines_stay_at_their_first_place(docs, empty):
    rows = line_dedup.remove_repeated_lines(docs).collect()
    texts = {r["doc_id"]: r["text"] for r in rows}
    assert len(rows) == len(TEXTS)
    assert (texts[8], texts[9], texts[10], texts[4], texts[5]) == ("a\nb\nc\nd", "x\ny", "q\nq\nq", None, "")
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_long_passages_in_one_line_are_removed(spark):
    # Texts made up for this test.
    prose = " ".join(f"The {i} of them went {i} times to the sea and back." for i in range(6))
    run = " ".join(f"w{i}" for i in range(60))
    texts = [(1, prose), (2, prose), (3, f"Own start.\nBefore it. {prose} After it.\nOwn end."), (4, run), (5, f"{run}\nmore")]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in rows} == {
        1: (prose, 1, 0), 2: ("", 1, 1), 3: ("Own start.\nBefore it. After it.\nOwn end.", 3, 1), 4: (run, 1, 0), 5: ("more", 2, 1)}


def test_near_duplicates(docs, empty):
    rows = near_duplicates.near_duplicates(docs, words=4).collect()
    assert len(rows) == len(TEXTS)
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert [groups[i] for i in (1, 2, 3, 4, 5, 6, 7)] == [1, 1, 1, 4, 5, 6, 6]
    assert {r["doc_id"] for r in rows if not r["kept"]} == {2, 3, 7}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_contaminated_documents(spark, docs, empty):
    item = " ".join(f"rare{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item), (1, "something else entirely different"), (2, None), (3, "")], "item_id long, text string")
    changed = item.replace("rare3 ", "common ").upper()
    more = spark.createDataFrame([(50, "before " * 40 + item + " after" * 40), (51, changed), (52, "rare1 rare2 rare3")], "doc_id long, text string")
    found = contamination.contaminated_documents(docs.select("doc_id", "text").union(more), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(50, 1), (51, 1)}
    assert contamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0
    assert contamination.contaminated_documents(empty.select("doc_id", "text"), benchmark).count() == 0


def test_items_in_many_documents_are_found(spark):
    # Texts made up for this test: a third of them hold the same item.
    random = np.random.default_rng(8)
    filler = lambda: " ".join(f"filler{i}" for i in random.integers(0, 500, 40))
    item = " ".join(f"leaked{i}" for i in range(36))
    texts = [(i, f"{filler()} {item if i % 3 == 0 else ''} {filler()}") for i in range(90)]
    benchmark = spark.createDataFrame([(1, item), (2, " ".join(f"rare{i}" for i in range(36)))], "item_id long, text string")
    found = contamination.contaminated_documents(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, 1) for i in range(0, 90, 3)]


def test_items_without_their_rarest_words_are_found(spark):
    # Texts made up for this test: the item's usual words stand in 27 of 90 documents each.
    random = np.random.default_rng(3)
    usual = [f"usual{i}" for i in range(8)]
    texts = [[f"filler{i}" for i in random.integers(0, 500, 40)] for _ in range(90)]
    texts[0] += usual
    for word in usual:
        for i in random.choice(np.arange(1, 90), 26, replace=False):
            texts[i].insert(random.integers(0, 40), word)
    benchmark = spark.createDataFrame([(1, " ".join(["rare1", *usual, "rare2"]))], "item_id long, text string")
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert [r["doc_id"] for r in contamination.contaminated_documents(documents, benchmark).collect()] == [0]


def test_items_of_one_word_are_found(spark):
    # Texts made up for this test.
    texts = [(1, "before " * 50 + "shibboleth" + " after" * 50), (2, "before " * 70), (3, "Shibboleth!"), (4, None)]
    benchmark = spark.createDataFrame([(1, "shibboleth"), (2, "some other item of the benchmark")], "item_id long, text string")
    found = contamination.contaminated_documents(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["overlap"]) for r in found) == [(1, 1, 1.0), (3, 1, 1.0)]


def test_items_in_very_long_texts_and_very_long_items(spark):
    # Texts made up for this test: one item stands where a long text is cut, one item fills many passages.
    random = np.random.default_rng(4)
    item, book = [f"rare{i}" for i in range(40)], [f"book{i}" for i in random.integers(0, 900, 700)]
    filler = [f"filler{i}" for i in random.integers(0, 500, 50_000)]
    texts = [(at, " ".join(filler[:at] + item + filler[at:])) for at in (16_100, 16_192, 16_370)]
    texts += [(1, " ".join(filler[:90] + [w for i, w in enumerate(book) if i % 9] + filler[:90])), (2, " ".join(book[:300]))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(book))], "item_id long, text string")
    found = contamination.contaminated_documents(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 2), (16_100, 1), (16_192, 1), (16_370, 1)]


def test_passages_multiply_like_a_matrix():
    random = np.random.default_rng(5)
    weights = np.append(random.uniform(0.5, 3, 30), 0).astype(np.float32)
    texts = [random.integers(-1, 30, n).astype(np.int32) for n in (0, 1, 32, 33, 200)] + [np.full(70, -1, np.int32)]
    rows = []
    for text in texts:
        for start in range(-contamination.STEP, len(text), contamination.STEP):
            inside = text[max(0, start):start + contamination.PASSAGE]
            if len(inside := inside[inside >= 0]):
                rows.append(np.bincount(inside, weights[inside], 30) / np.linalg.norm(weights[inside]))
    matrix, basis = np.array(rows), random.standard_normal((30, 4))
    total = np.zeros((30, 4), np.float32)
    contamination.Steps.of(texts).add_gram((np.vstack([basis, np.zeros(4)]) * weights[:, None]).astype(np.float32), weights, total)
    np.testing.assert_allclose(total * weights[:-1, None], matrix.T @ matrix @ basis, atol=1e-4)


def test_passages_with_words_of_any_frequency():
    rng = np.random.default_rng(5)
    # Words that occur once, 8, 9 and 300 times among others; word 4 never does.
    words = rng.permutation(np.repeat([0, 1, 2, 3, -1], [1, 8, 9, 300, 400])).astype(np.int32)
    basis, weights = rng.standard_normal((5, 3)).astype(np.float32), np.array([1, 2, 1, 0.5, 1, 0], np.float32)
    steps, total = contamination.Steps.of([words]), np.ones((5, 3), np.float32)
    counts = np.stack([(steps.words == word).sum(axis=1) for word in range(5)], axis=1)
    passages = (counts[:-1] + counts[1:]) * weights[:-1]
    lengths = np.sqrt((counts[:-1] + counts[1:]) @ weights[:-1] ** 2)
    matrix = passages / np.where(lengths > 0, lengths, 1)[:, None]
    steps.add_gram(contamination._by_word(basis, weights), weights, total)
    np.testing.assert_allclose((total - 1) * weights[:-1, None], matrix.T @ matrix @ basis, rtol=1e-3, atol=1e-3)


def test_languages_on_texts_not_learned_from(spark):
    rng = np.random.default_rng(2)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ich"], "cc": ["eau", "oi", "que", "men"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(30))
    labelled = spark.createDataFrame([(text(x), x) for x in syllables for _ in range(40)] + [(None, "aa"), ("12", "bb")], "text string, lang string")
    model = languages.fit_languages(labelled)
    new = [(text(x), x) for x in syllables for _ in range(20)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    rows = spark.createDataFrame(new, "text string, lang string").select("lang", languages.language_of("text", model).alias("p")).collect()
    assert all(r["p"]["lang_pred"] == r["lang"] and 0 <= r["p"]["score"] <= 1 for r in rows)
    assert languages.fit_languages(labelled.limit(0)) is None
    copies = spark.createDataFrame([("kalo mitu", "aa")] * 20_000, "text string, lang string")
    assert languages.fit_languages(labelled.union(copies), per_language=20).languages == list(syllables)


def test_languages_need_little_memory_for_many_texts():
    model = languages.LanguageModel(["aa", "bb"], np.array([[1.0], [-1.0]]), np.ones((languages.FEATURES + 1, 1)), np.ones(1))
    texts = pd.Series(["some words", None, "12"] * 2000)
    languages.classify(texts[:3], model)
    tracemalloc.start()
    found = languages.classify(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["lang_pred"].tolist() == ["aa", "und", "und"] * 2000
    assert peak < 16 * 2 ** 20  # features of all texts at once take 32 MB, and their matrix as much
