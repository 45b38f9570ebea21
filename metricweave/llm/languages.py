"""The language of whole texts, by error-correcting output codes.

Each language has a codeword of signs.  One linear classifier per sign predicts it
from the text's letter n-grams; the language whose codeword has the smallest
loss over all signs, weighted by how reliable each classifier is, wins.  A wrong sign
or two is thereby corrected.  Where two codewords are about as near, the text is
flagged as ambiguous.

The classifiers are fitted on a bounded sample of labelled texts; every text is then
classified whole.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.sources.tables import read_table

FEATURES = 2_048
TEXTS_PER_LANGUAGE = 500  # labelled texts to learn from, about so many of each language
MOST_LANGUAGES = 200  # the most frequent ones; bounds the sample
AMBIGUOUS_BELOW = 0.6  # score
TEXTS_AT_ONCE = 256  # classified together; 16 KB of features each
UNDETERMINED = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_features(text: str) -> np.ndarray | None:
    """Hashed counts of runs of one to three letters, as a unit vector; None without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letter = _letters()[points]
    if not letter.any():
        return None
    # Any run of other characters is one space (0), also before and after the text.
    keep = letter | np.r_[True, letter[:-1]]
    codes = np.concatenate([[0], np.where(letter, points, 0)[keep], [0]]).astype(np.uint32)
    total = np.zeros(FEATURES)
    run = np.zeros(len(codes), dtype=np.uint32)
    for n in range(3):
        run = (run[:len(codes) - n] + codes[n:]) * np.uint32(2_654_435_761) + np.uint32(n + 1)
        total += np.bincount(run >> np.uint32(21), minlength=FEATURES)
    total = np.sqrt(total)
    return total / np.sqrt(total @ total)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # a row of signs for each language
    weights: np.ndarray  # a column for each sign; the last row is the constant
    reliability: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """For each row of ``features`` a share for each language; shares sum to 1."""
        signs = features @ self.weights[:-1] + self.weights[-1]
        loss = np.stack([(np.maximum(0, 1 - signs * word) ** 2) @ self.reliability for word in self.code], axis=1)
        share = np.exp(-10 * (loss - loss.min(axis=1, keepdims=True)))
        return share / share.sum(axis=1, keepdims=True)


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """Signs for each language; of some random codes the one whose rows differ most."""
    length = max(15, 6 * int(np.ceil(np.log2(max(2, languages)))))
    best, distance, rng = None, -1, np.random.default_rng(seed)
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (languages, length))
        apart = (length - code @ code.T) / 2 + length * np.eye(languages)
        even = np.abs(code.sum(axis=0)).max() < languages or languages < 2
        if even and apart.min() > distance:
            best, distance = code, apart.min()
    return code if best is None else best


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learns from ``labelled`` (text, lang); None if it holds no text with letters.

    Texts are picked by a hash, about ``per_language`` of each language, and reduced
    to features on the executors.  Copies of a text count once."""
    labelled = labelled.filter("text is not null and lang is not null").select("text", "lang")
    different = labelled.select("lang", F.xxhash64("text")).distinct()
    counts = different.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], per_language / row["count"])])
    draw = (F.shiftrightunsigned(F.xxhash64("text"), 11)) / float(2 ** 53)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if (x := ngram_features(text)) is None else x.astype(np.float32).tobytes())

    sample = (labelled.filter(draw < F.element_at(shares, F.col("lang"))).distinct().select("lang", features("text").alias("x"))
              .filter("x is not null").limit(2 * per_language * len(counts)).collect())
    languages = sorted({row["lang"] for row in sample})
    if not languages:
        return None
    x = np.array([np.frombuffer(row["x"], np.float32) for row in sample], dtype=np.float64)
    x = np.column_stack([x, np.ones(len(x))])
    truth = np.array([languages.index(row["lang"]) for row in sample])
    code = codewords(len(languages))
    balance = (len(truth) / (len(languages) * np.bincount(truth)))[truth]
    # Ridge regression on the signs, each language with equal weight.
    gram = (x * balance[:, None]).T @ x + 0.01 * len(x) / FEATURES * np.eye(x.shape[1])
    weights = np.linalg.solve(gram, (x * balance[:, None]).T @ code[truth])
    error = (np.abs(code[truth] - np.clip(x @ weights, -1, 1)) * balance[:, None]).mean(axis=0) / 2
    reliability = np.maximum(0.01, 1 - 2 * error)
    return LanguageModel(languages, code, weights, reliability / reliability.sum())


def classify(texts: pd.Series, model: LanguageModel | None) -> pd.DataFrame:
    """lang_pred, score and ambiguous of each text.  Only the features of
    ``TEXTS_AT_ONCE`` texts are in memory together."""
    found = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": False}, index=range(len(texts)))
    if model is None:
        return found
    names, texts = np.array(model.languages, dtype=object), texts.tolist()
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        features = {i: x for i, text in enumerate(texts[at:at + TEXTS_AT_ONCE], at) if text is not None and (x := ngram_features(text)) is not None}
        if features:
            rows, shares = list(features), model.scores(np.array(list(features.values())))
            found.loc[rows, "lang_pred"] = names[shares.argmax(axis=1)]
            found.loc[rows, "score"] = shares.max(axis=1)
            found.loc[rows, "ambiguous"] = shares.max(axis=1) < AMBIGUOUS_BELOW
    return found


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct of lang_pred (``und`` for null texts and texts without letters), score
    (0 to 1) and ambiguous."""

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield classify(texts, model)

    return predict(text)


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter, by its id's crc32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel | None:
    """Learns from the labelled documents that are not held out."""
    return fit_languages(docs.filter(F.col("doc_id").isNotNull() & ~held_out()))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document: doc_id, held_out, lang_pred, score
    and ambiguous.  Repeated rows get the same result."""
    docs = read_table(spark, data_dir, "documents")
    return (docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), fit_on_documents(docs)).alias("p"))
            .select("doc_id", "held_out", "p.*"))
