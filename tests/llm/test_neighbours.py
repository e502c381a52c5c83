"""Neighbour search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from procurelens.llm import neighbours

VECTORS = "vec_id long, embedding array<float>, score int"


def by_hand(rows: list[tuple], query: int, k: int) -> list[tuple[int, float]]:
    vectors = {i: np.array(x, np.float32).astype(float) for i, x, _ in rows}
    scored = [(i, float(v @ vectors[query])) for i, v in vectors.items() if i != query]
    return sorted(scored, key=lambda x: (-round(x[1], 12), x[0]))[:k]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random directions; a third of the rows are one and the same vector."""
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(900, 16))
    vectors[::3] = vectors[0]
    return [(i, x.tolist(), 1) for i, x in enumerate(vectors)]


def test_recall_and_order(spark, rows):
    table = spark.createDataFrame(rows, VECTORS)
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), k=20).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        own, expected = own.sort_values("rank"), by_hand(rows, query, 20)
        assert own["rank"].tolist() == list(range(1, 21)) and query not in own["vec_id"].tolist()
        assert own["score"].tolist() == sorted(own["score"], reverse=True)
        hits += len({i for i, _ in expected} & set(own["vec_id"]))
    assert found["query_id"].nunique() == 45 and hits >= 0.9 * 45 * 20


def test_equal_vectors_come_by_id(spark, rows):
    table = spark.createDataFrame(rows, VECTORS)
    found = neighbours.nearest(table, table.filter("vec_id in (0, 60)"), k=20).toPandas()
    for query in (0, 60):
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["vec_id"].tolist() == [i for i in range(0, 66, 3) if i != query][:20]


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [0.5, 0.5], 0), (3, None, 0), (4, [0.0, 0.0], 0), (5, [1.0, None], 0), (6, [float("nan"), 1.0], 0),
            (7, [float("inf"), 1.0], 0), (8, [1.0], 0), (None, [1.0, 1.0], 0), (2, [0.5, 0.5], 0), (9, [], 0)]
    table = spark.createDataFrame(rows, VECTORS)
    found = {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in neighbours.nearest(table, table, k=3).collect()}
    assert found == {(1, 1, 2, 0.5), (2, 1, 1, 0.5)}
    assert neighbours.nearest(table.filter("false"), table, k=3).count() == 0
    assert neighbours.nearest(table, table.filter("false"), k=3).count() == 0
