"""Word counts: SQL statements at scale, the tokenizer edge rows, written output, and sketch accuracy."""

from __future__ import annotations

import os

import pytest

from procurelens import schema as S
from procurelens.plans import words as W
from tests.helpers import assert_matches_sql, sql_rows

WITH_SQL = [
    ("word_frequencies", "WORD_FREQUENCIES_SQL"),
    ("last_20_words", "LAST_20_WORDS_SQL"),
    ("top_words", "TOP_WORDS_SQL"),
    ("vocabulary_size", "VOCABULARY_SIZE_SQL"),
    ("word_frequencies_by_file", "WORD_FREQUENCIES_BY_FILE_SQL"),
    ("line_stats_by_file", "LINE_STATS_BY_FILE_SQL"),
    ("document_word_frequencies", "DOCUMENT_WORD_FREQUENCIES_SQL"),
]


@pytest.mark.parametrize("job,sql", WITH_SQL)
def test_words_match_sql(spark, sf001, job, sql):
    assert_matches_sql(getattr(W, job)(spark, sf001), sf001, getattr(W, sql))


@pytest.fixture()
def token_lines(spark, scratch_dir):
    values = ["Luz luz  luz.", "a\tb", "\t", "", None, "DÍA día"]
    rows = [("f.txt", i + 1, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, S.TEXT_LINES_SCHEMA).write.parquet(f"{scratch_dir}/text_lines.parquet")
    return scratch_dir


def test_frequency_and_count_tokenizers_differ(spark, token_lines):
    freq = {r.word: r.n for r in W.word_frequencies(spark, token_lines).collect()}
    assert freq == {"día": 2, "luz": 2, "a\tb": 1, "luz.": 1}
    counts = [(r.word, r.n) for r in W.word_counts_to(spark, token_lines, f"{token_lines}/out").collect()]
    assert counts == [("DÍA", 1), ("Luz", 1), ("a", 1), ("b", 1), ("día", 1), ("luz", 1), ("luz.", 1)]


def test_word_counts_written_in_byte_order(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/wc"
    back = W.word_counts_to(spark, sf001, out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    expected = sql_rows(sf001, W.WORD_COUNTS_SQL)
    assert lines == [f"{w}\t{n}" for w, n in expected]
    assert back.count() == len(expected)


def test_document_word_counts_written(spark, sf001, scratch_dir):
    back = W.document_word_counts_to(spark, sf001, f"{scratch_dir}/dwc")
    assert_matches_sql(back, sf001, W.DOCUMENT_WORD_COUNTS_SQL)


def test_approximate_vocabulary_and_top_words(spark, sf001):
    tokens, distinct = sql_rows(sf001, W.VOCABULARY_SIZE_SQL)[0]
    est = W.approx_vocabulary_size(spark, sf001).first()
    assert est.tokens == tokens and abs(est.distinct_words_estimate - distinct) <= 0.03 * distinct
    exact = dict(sql_rows(sf001, f"SELECT word, count(*) FROM ({W.FREQUENCY_WORDS_SQL}) GROUP BY word"))
    top = W.approx_top_words(spark, sf001).collect()
    assert len(top) == 20
    assert [r.n_estimate for r in top] == sorted((r.n_estimate for r in top), reverse=True)
    for r in top:
        assert abs(r.n_estimate - exact[r.word]) <= 0.001 * tokens
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {w for w, c in exact.items() if c > twentieth + 0.002 * tokens}
    assert must <= {r.word for r in top}


def test_heavy_hitters_with_tiny_capacity_stay_within_bound(spark):
    from procurelens.operators.sketches import heavy_hitters
    words = ["hot"] * 500 + ["warm"] * 200 + [f"w{i}" for i in range(300)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    est = {r.word: r.n for r in heavy_hitters(df, "word", k=2, capacity=16).collect()}
    bound = 3.5 * len(words) / 16  # the sketch's error for this many counters
    assert abs(est["hot"] - 500) <= bound and abs(est["warm"] - 200) <= bound
