"""Price jumps, bursts of orders and similar descriptions, against SQL and plain Python."""

from __future__ import annotations

import random

import pytest

from procurelens.plans import patterns
from procurelens.sources.extract import records

from .helpers import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [("price_before_order", "PRICE_BEFORE_ORDER_SQL"), ("supplier_order_bursts", "SUPPLIER_ORDER_BURSTS_SQL")])
def test_jobs_match_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(patterns, job)(spark, path), path, getattr(patterns, sql))


def groups_of(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(max(1, len(text) - 2))}


def similar_pairs(counts: dict[str, int], least: float) -> list[tuple]:
    texts, out = sorted(counts, key=str.encode), []
    for i, a in enumerate(texts):
        for b in texts[i + 1 :]:
            shared = len(groups_of(a) & groups_of(b))
            if (similarity := shared / len(groups_of(a) | groups_of(b))) >= least:
                out.append((a, b, similarity, counts[a], counts[b]))
    return sorted(out)


@pytest.mark.parametrize("least", [0.3, 0.6, 1.0])
def test_no_similar_pair_is_missing(spark, least):
    draw = random.Random(4)
    texts = {"".join(draw.choices("abñ ", k=draw.randint(1, 14))) for _ in range(250)} | {"🙂a", "🙂ab", "abababab", "ababab"}
    counts = {t: draw.randint(1, 9) for t in texts}
    found = patterns.similar_texts(spark.createDataFrame([*counts.items()], "text string, lines long"), least)
    assert sorted(map(tuple, found.collect())) == similar_pairs(counts, least)


def test_descriptions_of_extracts(spark, sf001):
    counts: dict[str, int] = {}
    for (cell,) in records(spark.read.parquet(f"{sf001}/csv_lines.parquet")).select("expense_desc").collect():
        if text := " ".join((cell or "").lower().split()):
            counts[text] = counts.get(text, 0) + 1
    found = patterns.similar_expense_descriptions(spark, sf001)
    assert found.columns == ["description_a", "description_b", "similarity", "lines_a", "lines_b"]
    assert sorted(map(tuple, found.collect())) == similar_pairs(counts, 0.6)
