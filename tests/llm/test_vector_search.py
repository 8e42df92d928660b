"""Exact search against computing every inner product."""

import numpy as np

from canopy.llm import vector_search
from canopy.llm.vector_search import build, search, top_matches


def test_one_tree_matches_all_products():
    rng = np.random.default_rng(3)
    for n, spread in ((1, 1), (30, 2), (3000, 30)):
        vectors = np.floor(rng.normal(size=(n, 8)) * spread + 9 * rng.integers(0, 3, (n, 1)))
        ids = rng.permutation(n)
        tree = build(ids, vectors)
        rows, scores = search(tree, tree.vectors[:50], np.arange(len(tree.vectors[:50])))
        products = tree.vectors[:50] @ tree.vectors.T
        products[np.arange(len(products)), np.arange(len(products))] = -np.inf
        for i, own in enumerate(products):
            best = [k for k in np.lexsort((tree.ids, -own))[:20] if np.isfinite(own[k])]
            assert rows[i][rows[i] >= 0].tolist() == best and scores[i][:len(best)].tolist() == own[best].tolist()


def test_odd_vectors(spark):
    rows = [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 0.0]), (None, [1.0, 1.0]), (40, [1.0, 2.0, 3.0]), (7, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    found = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in top_matches(vectors).collect())
    assert found == sorted(2 * [(20, 1, 20, 4096), (20, 2, 1, 2048), (20, 3, 2, 2048)])
    assert top_matches(vectors.limit(0)).count() == 0


def test_several_blocks_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 6)).round(1)
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 64)
    expected = []
    for q in range(0, 1500, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != q][:20]
        expected += [(q, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, top_matches(docs).collect())) == expected
