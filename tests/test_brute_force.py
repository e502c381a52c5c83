"""Distributed operators against brute force on generated tables with repeated rows, NULLs and a dominant key."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from procurelens.operators.pairs import later_order_pair_counts, later_order_pairs
from procurelens.operators.sketches import lower_median_by

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

line = st.tuples(st.one_of(st.none(), st.sampled_from([1, 1, 1, 2, 3])),
                 st.one_of(st.none(), st.integers(1, 6)),
                 st.one_of(st.none(), st.sampled_from([0.0, 4999.0, 5000.0, 5000.01, 12000.0])))


@SETTINGS
@given(st.lists(line, min_size=0, max_size=40))
def test_pair_counts_and_samples(spark, rows):
    df = spark.createDataFrame(rows, "supplier_id bigint, order_no bigint, amount double").repartition(3)
    expected = {}
    pairs = set()
    for i, (s, o, a) in enumerate(rows):
        for j, (s2, o2, a2) in enumerate(rows):
            if s is not None and s == s2 and o is not None and o2 is not None and a is not None and a > 5000 and o < o2:
                expected[s] = expected.get(s, 0) + 1
                pairs.add((s, o, a, o2, a2))
    got = {r.supplier_id: r.pairs for r in later_order_pair_counts(df).collect()}
    assert got == expected
    sample = [tuple(r) for r in later_order_pairs(df, 15).collect()]
    assert len(sample) == min(15, sum(expected.values()))
    assert all(p in pairs for p in sample)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from([7, 7, 7, 8, 9])),
                          st.one_of(st.none(), st.sampled_from([float("nan"), 1.0, 2.0, 2.0, 5.0, 10.0]))),
                min_size=0, max_size=40))
def test_lower_median(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, v double").repartition(3)
    got = {r.k: r.median for r in lower_median_by(df, "k", "v").collect()}
    groups = {}
    for k, v in rows:
        if k is not None and v is not None and not math.isnan(v):
            groups.setdefault(k, []).append(v)
    expected = {k: sorted(vs)[math.ceil(len(vs) / 2) - 1] for k, vs in groups.items()}
    assert got == expected


file_rows = st.lists(st.sampled_from([20240101, 20240201, 20240301]), min_size=1, max_size=4)
