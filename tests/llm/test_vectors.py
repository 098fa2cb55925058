"""Nearest neighbours and largest inner products, against all pairs."""

from __future__ import annotations

import numpy as np

from lumenfold.llm import inner_products, neighbours

# made-up vectors that take no part: null, empty, with a null, not finite
UNUSABLE = [(9001, None), (9002, []), (9003, [1.0, None] + [0.0] * 14), (9004, [float("nan")] * 16), (9005, [float("inf")] * 16)]


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)) + rng.normal(size=(10, 16))[rng.integers(0, 10, 3000)] * 2
    vectors[100:140] = vectors[100]  # many copies: ties go to the smaller ids
    df = spark.createDataFrame([*enumerate(vectors.tolist()), *UNUSABLE, (9006, [0.0] * 16)], "vec_id bigint, v array<double>")
    index = neighbours.build_index(df, "vec_id", "v", copies=11)
    got: dict = {}
    for r in neighbours.nearest(index, df.filter("vec_id % 100 = 0"), "vec_id", "v", k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 100):
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        best = np.lexsort((np.arange(3000), away))[:10]
        hits += len({v for v, _ in got[q]} & set(best.tolist()))
        assert len(got[q]) == 10 and all(abs(away[v] - s) < 1e-12 for v, s in got[q])
    assert hits >= 0.9 * 300 and [v for v, _ in got[100]] == list(range(101, 111))
    assert set(got) == set(range(0, 3000, 100))


def test_neighbours_over_many_shards_and_parts(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SMALLEST_SHARD", 200)
    monkeypatch.setattr(neighbours, "SHARDS", 5)
    monkeypatch.setattr(neighbours, "QUERIES_PER_PART", 20)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(4000, 12)).astype(np.float32).astype(float)
    rare = [(5000, [3.0, 4.0]), (5100, [0.0, 1.0])]  # too few of their size to be drawn as hubs for sure
    df = spark.createDataFrame([*enumerate(vectors.tolist()), *rare], "vec_id bigint, v array<float>")
    index = neighbours.build_index(df, "vec_id", "v", copies=11)
    # one row a vector, however many there are, and no more shards to copy the queries to than needed
    assert index.vectors.count() == 4002 and index.vectors.select("shard").distinct().count() == index.shards == 5
    found = neighbours.nearest(index, df.filter("vec_id % 100 = 0"), "vec_id", "v", k=10).collect()
    got = {(r.query_id, r.vec_id): r.score for r in found}
    assert got.pop((5000, 5100)) == got.pop((5100, 5000)) == np.sqrt(18)
    hits = 0
    for q in range(0, 4000, 100):
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        hits += sum((q, int(v)) in got for v in away.argsort()[:10])
        assert all(abs(away[v] - s) < 1e-12 for (a, v), s in got.items() if a == q)
    assert len(got) == 400 and hits >= 0.9 * 400


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id bigint, v array<double>")
    for table, rows in ((df, 2), (df.limit(1), 0), (df.filter("false"), 0)):
        index = neighbours.build_index(table, "vec_id", "v", copies=4)
        assert neighbours.nearest(index, table, "vec_id", "v", k=3).count() == rows
        assert inner_products.largest_inner_products(table, table, "vec_id", "v", k=3).count() == rows


def test_inner_products_are_exact(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(2000, 16)) * rng.uniform(1, 60, (2000, 1)))
    vectors[50:70] = vectors[50]
    df = spark.createDataFrame([*enumerate(vectors.tolist()), *UNUSABLE], "vec_id bigint, v array<double>").repartition(7)
    got: dict = {}
    found = inner_products.largest_inner_products(df, df.filter("vec_id % 50 = 0"), "vec_id", "v", k=5)
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 2000, 50):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(2000), -scores))[:5]
        assert got[q] == [(int(i), int(scores[i])) for i in best]
