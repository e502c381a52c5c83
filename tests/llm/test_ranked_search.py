"""Ranked search against scores of every document, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from procurelens.llm import ranked_search

DOCS = "doc_id long, text string, term string, bundle long"
ITEMS = "item_id string, text string, query long"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    texts = [(name, Counter(words_of(text))) for name, text, *_ in docs]
    n_docs, n_words = sum(1 for _, c in texts if c), sum(c.total() for _, c in texts)
    df, out = Counter(w for _, c in texts for w in c), []
    for item, text, *_ in items:
        scores = []
        for name, words in texts:
            mean = 100 - 50 + 50 * words.total() * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * words[w] // (1000 * words[w] + 20 * mean))
                        for w in set(words_of(text)) if words[w])
            scores += [(-score, name is None, name or 0, name)] if score else []
        out += [(item, rank, name, -score) for rank, (score, _, _, name) in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize(("bundle_words", "first_read", "block"), [(2_000_000, 512, 1000), (3_000, 2, 7)])
def test_ranks_match_all_scores(spark, bundle_words, first_read, block):
    draw = random.Random(bundle_words)
    vocabulary = ["the", "The", "of", "é", "2"] * 20 + [f"w{i}" for i in range(300)]
    text = lambda n: draw.choice([" ", ", ", "-"]).join(draw.choices(vocabulary, k=n))
    docs = [(i, text(draw.choice([0, 1, 5, 50, 400])), "clashing", 7) for i in range(500)]
    docs += [(600 + i, docs[3][1], "x", 7) for i in range(80)]  # ties
    docs += [(None, text(9), "x", 7), (700, None, "x", 7), docs[4], (701, text(30_000), "x", 7)]
    items = [(f"i{i}", text(draw.choice([0, 1, 6, 40])), 5) for i in range(30)] + [(None, "the w1", 5), ("n", None, 5), ("odd", "unknown words", 5)]
    index = ranked_search.build_index(spark.createDataFrame(docs, DOCS), bundle_words)
    found = ranked_search.search(index, spark.createDataFrame(items, ITEMS), 12, block, first_read)
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items, 12)


def test_bounds_agree_before_the_end():
    """A few high impacts decide the search, whatever the order in which lists show their documents."""
    draw = np.random.default_rng(1)
    for first_read in (1, 3, 50):
        lists, sums = [], np.zeros(400, np.int64)
        for _ in range(6):
            docs = draw.permutation(400)[: draw.integers(1, 400)]
            impacts = np.sort(draw.integers(0, 30, len(docs)) ** 3)[::-1]
            sums[docs] += impacts
            lists.append((docs, impacts))
        best = np.lexsort((np.arange(400), -sums))[:10]
        found, scores = ranked_search.best_documents(lists, np.arange(400), 10, first_read)
        assert found.tolist() == best.tolist() and scores.tolist() == sums[best].tolist()


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([("a", "the", 1)], ITEMS)
    assert ranked_search.search(ranked_search.build_index(docs), items).count() == 0
    docs = spark.createDataFrame([(1, "the", "x", 1)], DOCS)
    assert ranked_search.search(ranked_search.build_index(docs), items.limit(0)).count() == 0
