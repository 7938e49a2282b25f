"""Nearest vectors against a full comparison, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from arenaflow.llm import neighbours
from arenaflow.llm.neighbours import (CURVES, Curves, hilbert_index, nearest_vectors,
                                      window_reach)

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_ranges_divide_a_tight_cluster_and_none_is_empty():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 24))
    vectors[:2000] = vectors[0] + 1e-4 * rng.normal(size=(2000, 24))
    vectors[2000:3000] = vectors[2000]
    curves = Curves(vectors, 50)
    distinct = np.delete(vectors, np.arange(2001, 3000), axis=0)
    for curve in range(CURVES):
        rows = np.bincount(curves.range_of(curve, distinct), minlength=50)
        assert 0 < rows.min() and rows.max() <= 2 * len(distinct) / 50


def test_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:160] = vectors[99]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, ""), (5100, [0.0] * 24, ""), (5200, [float("nan")] * 24, ""),
           (5300, [None] * 24, ""), (None, [1.0] * 24, ""), (5400, [1.0], ""), rows[7], rows[0]]
    found = nearest_vectors(spark.createDataFrame(rows + odd, SCHEMA),
                            lambda vec_id: vec_id % 100 == 0, k=5).collect()
    exact, hits = vectors.astype(float), 0
    assert sorted((r.query_id, r["rank"]) for r in found) == [
        (q, k) for q in range(0, 3000, 100) for k in range(1, 6)]
    near = {}
    for row in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        distance = np.sqrt(((exact[row.query_id] - exact[row.vec_id]) ** 2).sum())
        assert abs(row.score - distance) < 1e-12
        near.setdefault(row.query_id, []).append((row.score, row.vec_id))
    for query, some in near.items():
        assert some == sorted(some)
        distances = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), distances)) if i != query][:5]
        hits += len({i for _, i in some} & set(order))
    assert hits >= 0.9 * 5 * 30
    assert [i for _, i in near[100]] == [99, 101, 102, 103, 104]


def test_window_holds_its_share_at_every_size(spark, monkeypatch):
    for ranges in (20, 100, 101, 150, 600, 20_000):
        assert (2 * window_reach(ranges) + 1) / ranges >= 0.03
    monkeypatch.setattr(neighbours, "ROWS_PER_RANGE", 10)
    test_recall_and_scores(spark)


def test_few_and_no_vectors(spark):
    docs = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.0, 1.0], "")], SCHEMA)
    found = nearest_vectors(docs, lambda vec_id: vec_id == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(0, 1, 1)]
    assert nearest_vectors(docs.limit(0), lambda vec_id: vec_id == 0).collect() == []
