"""Near-duplicate vectors and components against brute force."""

import numpy as np
import pytest

from metricweave.llm import similar_vectors as module
from metricweave.llm.components import connected_components
from metricweave.llm.similar_vectors import similar_vectors


def test_similar_vectors(spark):
    rng = np.random.default_rng(4)
    centre = rng.standard_normal((40, 16))
    vectors = np.repeat(centre, 8, axis=0) + 0.12 * rng.standard_normal((320, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] + [1.0] * 15), (1004, []), (None, vectors[0].tolist()), (1005, [1.0])]
    found = similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    component = np.arange(len(rows))
    for _ in rows:
        component = np.array([component[linked].min() for linked in near])
    assert len(found) == len(rows) + len(odd)
    for row in found:
        i = row["vec_id"]
        if i is not None and i < 1000:
            assert (row["n_links"], row["component_id"]) == (near[i].sum() - 1, component[i])
        else:
            assert (row["n_links"], row["component_id"], row["kept"]) == (0, i, True)
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


@pytest.mark.parametrize("together", [1000, 50])
def test_pairs_among_vectors_that_lean_the_same_way(spark, monkeypatch, together):
    monkeypatch.setattr(module, "COMPARED_AT_ONCE", together)  # small blocks: passes come first
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    shared, n = unit(rng.standard_normal((1, 64))), 8000
    first = unit(0.85 ** 0.5 * shared + 0.15 ** 0.5 * unit(rng.standard_normal((n, 64))))
    away = rng.standard_normal((1000, 64))
    away = unit(away - (away * first[:1000]).sum(axis=1, keepdims=True) * first[:1000])
    vectors = np.concatenate([first, 0.955 * first[:1000] + (1 - 0.955 ** 2) ** 0.5 * away])
    links = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in similar_vectors(rows).collect()}
    assert links.sum() >= 2000 and sum(found[i] != n for i, n in enumerate(links)) <= 2


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(50, 60)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 21)} | {i: 50 for i in [*range(50, 60), 100]}
