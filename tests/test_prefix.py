"""Ordered ids and per-group prefix sums against brute force, with one group holding a third of the rows."""

from __future__ import annotations

import random

from procurelens.operators.prefix import group_prefix_sums, ordered_ids


def test_ordered_ids_are_dense_and_ordered(spark):
    rows = [(f"f{random.Random(i).randint(0, 3)}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "file_name string, line_no long").repartition(7)
    got = ordered_ids(df, ["file_name", "line_no"], 101).orderBy("id").collect()
    assert [r.id for r in got] == list(range(101, 101 + len(rows)))
    assert [(r.file_name, r.line_no) for r in got] == sorted(rows)


def test_group_prefix_sums_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(4000):
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 50)}"
        rows.append((g, i, rnd.randint(0, 5)))
    df = spark.createDataFrame(rows, "g string, o long, w long").repartition(5)
    got = {(r.g, r.o): r.w_before for r in group_prefix_sums(df, ["g"], ["o"], ["w"], num_partitions=6).collect()}
    expected = {}
    running = {}
    for g, o, w in sorted(rows, key=lambda r: (r[0], r[1])):
        expected[(g, o)] = running.get(g, 0)
        running[g] = running.get(g, 0) + w
    assert got == expected


def test_positional_ids_across_blocks(spark):
    from procurelens.operators.prefix import positional_ids
    rows = [("b" if i % 4 else "a", i) for i in range(1, 2000)]
    df = spark.createDataFrame(rows, "f string, n long").repartition(3)
    got = positional_ids(df, "f", "n", 11, block_rows=64).orderBy("id").collect()
    assert [r.id for r in got] == list(range(11, 11 + len(rows)))
    assert [(r.f, r.n) for r in got] == sorted(rows)
    per = positional_ids(df, "f", "n", 1, per_group=True, block_rows=64).collect()
    for f in ("a", "b"):
        ns = sorted(n for g, n in rows if g == f)
        assert sorted((r.n, r.id) for r in per if r.f == f) == [(n, i + 1) for i, n in enumerate(ns)]
