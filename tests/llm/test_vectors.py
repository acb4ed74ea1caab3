"""Vector searches against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.llm import exact_search, neighbours


def vector_rows(copies: int = 60) -> list[tuple]:
    """Made-up vectors in loose clusters, with copies, and rows that no search may use."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 16))
    data = centres[rng.integers(0, 6, 700)] + 0.7 * rng.standard_normal((700, 16))
    data[100:100 + copies] = data[100]
    rows = [(k, [float(x) for x in np.float32(v)]) for k, v in enumerate(data)]
    return rows + [(1000, None), (1020, [None] * 16), (1040, [float("nan")] * 16), (1060, []), (None, rows[0][1])]


def brute(rows, k: int, whole: bool) -> dict[int, list[tuple[int, float]]]:
    kept = [(i, v) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    ids, data = np.array([i for i, _ in kept]), np.array([v for _, v in kept])
    data = np.floor(64 * data) if whole else data
    out = {}
    for at in np.flatnonzero(ids % 20 == 0):
        scores = data @ data[at]
        order = [j for j in np.lexsort((ids, -scores)) if j != at][:k]
        out[int(ids[at])] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def test_exact_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 20)
    rows = vector_rows()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in exact_search.top_k(df, F.col("id") % 20 == 0, 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, float(r.score)))
    assert found == brute(rows, 20, True)


def test_neighbour_graph_finds_most_neighbours(spark):
    rows = vector_rows()
    df = spark.createDataFrame([*rows, (1080, [0.0] * 16)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, F.col("id") % 20 == 0, 20).toPandas()
    want = brute(rows, 20, False)
    assert set(found["query_id"]) == set(want) and (found.groupby("query_id").size() == 20).all()
    floor = {q: best[-1][1] - 1e-6 for q, best in want.items()}
    assert (found["score"] >= found["query_id"].map(floor)).mean() > 0.9
    assert (found["query_id"] != found["vec_id"]).all()


@pytest.mark.parametrize("count", [0, 1, 5])
def test_searches_of_few_vectors_return_all_others(spark, count):
    rows = [(20 * k, [1.0, float(k)]) for k in range(count)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for search in (exact_search.top_k, neighbours.nearest):
        assert search(df, F.col("id") % 20 == 0, 20).count() == count * (count - 1)


def share_found(spark, data: np.ndarray) -> float:
    """Part of the 10 best vectors of every hundredth one that the graph search finds."""
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(data)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 100 == 0, 10).collect()
    scores = data[::100] @ data.T
    scores[np.arange(len(scores)), np.arange(len(scores)) * 100] = -np.inf
    best = np.argsort(-scores, 1)[:, :10]
    return sum(r.vec_id in best[r.query_id // 100] for r in found) / best.size


def test_search_goes_on_until_nothing_changes(spark, monkeypatch):
    # Made-up vectors whose first lists are poor, because the bins are small.
    monkeypatch.setattr(neighbours, "BIN_ROWS", 4)
    monkeypatch.setattr(neighbours, "DEGREE", 8)
    monkeypatch.setattr(neighbours, "BEAM", 24)
    data = np.random.default_rng(5).standard_normal((6000, 8))
    assert share_found(spark, data / np.linalg.norm(data, axis=1, keepdims=True)) > 0.95


def test_one_very_long_vector_does_not_hide_the_others(spark):
    # Made-up vectors; one is ten million times as long as the rest.
    data = np.random.default_rng(6).standard_normal((1500, 8))
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    data[7] *= 1e7
    assert share_found(spark, data) > 0.95
