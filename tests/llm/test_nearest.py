from __future__ import annotations

import numpy as np

from cardwatch.llm import nearest


def test_neighbours_equal_brute_force(spark, tmp_path):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(700, 8)).astype(np.float32)
    x[100:140] = x[5]  # ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(800, None, 0), (900, [1.0, None], 0), (1000, [float("nan")] * 8, 0), (None, x[0].tolist(), 0), (1100, [float("inf")] * 8, 0), (1200, [], 0)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = nearest.embedding_neighbours(spark, str(tmp_path)).collect()
    whole = np.floor(x.astype(float) * 1024).astype(int)
    expected = set()
    for q in range(0, 700, 100):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:10]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_many_query_blocks_and_few_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 2)
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(6)], "vec_id long, vector array<long>")
    found = nearest.exact_top_k(vectors, vectors).collect()
    assert len(found) == 30 and {r.vec_id for r in found if r["rank"] == 1} == {1, 4, 5}
    assert nearest.exact_top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_search_through_several_levels(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PAGE_ROWS", 4)
    draw = np.random.default_rng(5)
    x = (draw.integers(0, 12, (900, 1)) * 400 + draw.integers(0, 60, (900, 6))).astype(int)
    ids = np.arange(900)
    nodes = list(nearest._tree(ids, x.astype(float)))
    parents = {n[1]: n[2] for n in nodes}
    depth = lambda node: 0 if node is None else 1 + depth(parents[node])
    assert max(map(depth, parents)) >= 4
    assert sorted(i for n in nodes for i in n[6] or []) == ids.tolist()
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    # Small batches part nodes from their parents.
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    for batch in ("10000", "50"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        found = nearest.exact_top_k(vectors, vectors.where("vec_id % 9 = 0"), 5).collect()
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
        expected = {
            (q, k + 1, i, -s)
            for q in range(0, 900, 9)
            for k, (s, i) in enumerate(sorted((-s, i) for i, s in enumerate((x @ x[q]).tolist()) if i != q)[:5])
        }
        assert {tuple(r) for r in found} == expected


def test_different_vectors_with_one_id(spark):
    vectors = spark.createDataFrame([(0, [1, 0]), (7, [5, 0]), (7, [3, 0]), (8, [4, 0])], "vec_id long, vector array<long>")
    found = nearest.exact_top_k(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(7, 5), (8, 4), (7, 3)]
