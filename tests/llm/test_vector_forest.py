"""Recall of the vector forest against products with all vectors."""

from __future__ import annotations

import numpy as np

from tourwise.llm import vector_forest

VECTORS = "vec_id long, embedding array<float>, shard string, score string"


def test_recall_within_a_large_shard():
    random = np.random.default_rng(4)
    vectors = random.standard_normal((50_000, 64)) * random.uniform(0.5, 1.5, (50_000, 1))
    forest = vector_forest.Forest(np.arange(50_000), vectors)
    queries = random.standard_normal((60, 64))
    found = [set(ids) for _, ids, _ in forest.nearest(np.full(60, -1), queries, 20)]
    true = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert np.mean([len(f & set(t)) / 20 for f, t in zip(found, true)]) >= 0.9


def test_small_tables_are_searched_whole(spark, monkeypatch):
    """Copies of one vector, ties, unusable vectors and vectors of another length, over several shards."""
    monkeypatch.setattr(vector_forest, "SHARD_VECTORS", 100)
    random = np.random.default_rng(1)
    vectors = [random.standard_normal(8).astype(np.float32).tolist() for _ in range(250)] + [[0.5] * 8] * 60
    rows = [(k, v, "x", "y") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows += [(1000 + 20 * k, v, "x", "y") for k, v in enumerate(odd)] + [(2000, [1.0, 2.0], "x", "y"), (2001, [3.0, 4.0], "x", "y"), (None, [1.0] * 8, "x", "y")]
    table = spark.createDataFrame(rows, VECTORS)
    got = [tuple(r) for r in vector_forest.nearest_vectors(table, table.where("vec_id % 20 = 0")).collect()]
    matrix, want = np.array(vectors, np.float32).astype(float), [(2000, 1, 2001, 11.0)]
    for query in range(0, len(vectors), 20):
        scores = (matrix * matrix[query]).sum(axis=1)
        order = [k for k in np.lexsort((np.arange(len(vectors)), -scores)) if k != query][:20]
        want += [(query, rank, k, scores[k]) for rank, k in enumerate(order, 1)]
    assert sorted(got) == sorted(want)


def test_nothing_to_search(spark):
    assert vector_forest.nearest_vectors(*[spark.createDataFrame([], VECTORS)] * 2).count() == 0
