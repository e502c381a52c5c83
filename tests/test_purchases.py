"""Reports over the line table: SQL statements at scale, hand-built edge rows, and plan shape."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from procurelens import schema as S
from procurelens.plans import purchases as P
from tests.helpers import assert_matches_sql, sql_rows

WITH_SQL = [
    ("order_date_amounts", "ORDER_DATE_AMOUNTS_SQL"),
    ("lines_above_10000", "LINES_ABOVE_10000_SQL"),
    ("lines_by_amount_desc", "LINES_BY_AMOUNT_DESC_SQL"),
    ("count_by_item_type", "COUNT_BY_ITEM_TYPE_SQL"),
    ("mean_amount_by_item_type", "MEAN_AMOUNT_BY_ITEM_TYPE_SQL"),
    ("amount_stats_by_funding_source", "AMOUNT_STATS_BY_FUNDING_SOURCE_SQL"),
    ("top10_amounts", "TOP10_AMOUNTS_SQL"),
    ("later_order_pair_totals", "LATER_ORDER_PAIR_COUNTS_SQL"),
    ("ranked_item_type_counts", "RANKED_ITEM_TYPE_COUNTS_SQL"),
    ("top20_above_10000", "TOP20_ABOVE_10000_SQL"),
    ("distinct_lines", "DISTINCT_LINES_SQL"),
    ("repeated_lines", "REPEATED_LINES_SQL"),
    ("supplier_activity_span", "SUPPLIER_ACTIVITY_SPAN_SQL"),
    ("lines_by_cutoff", "LINES_BY_CUTOFF_SQL"),
    ("goods_share_by_month", "GOODS_SHARE_BY_MONTH_SQL"),
    ("order_supplier_conflicts", "ORDER_SUPPLIER_CONFLICTS_SQL"),
    ("expense_code_description_conflicts", "EXPENSE_CODE_DESCRIPTION_CONFLICTS_SQL"),
    ("supplier_spend_totals", "SUPPLIER_SPEND_TOTALS_SQL"),
    ("top_suppliers_by_spend", "TOP_SUPPLIERS_BY_SPEND_SQL"),
    ("order_totals", "ORDER_TOTALS_SQL"),
    ("monthly_spend_by_funding_source", "MONTHLY_SPEND_BY_FUNDING_SOURCE_SQL"),
    ("spend_by_expense_code", "SPEND_BY_EXPENSE_CODE_SQL"),
    ("spend_by_function_and_type", "SPEND_BY_FUNCTION_AND_TYPE_SQL"),
    ("daily_running_spend", "DAILY_RUNNING_SPEND_SQL"),
    ("top_suppliers_per_function", "TOP_SUPPLIERS_PER_FUNCTION_SQL"),
    ("amount_outliers_by_expense_code", "AMOUNT_OUTLIERS_BY_EXPENSE_CODE_SQL"),
    ("supplier_spend_concentration", "SUPPLIER_SPEND_CONCENTRATION_SQL"),
    ("split_order_suspects", "SPLIT_ORDER_SUSPECTS_SQL"),
    ("supplier_category_mix", "SUPPLIER_CATEGORY_MIX_SQL"),
]


@pytest.mark.parametrize("job,sql", WITH_SQL)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(getattr(P, job)(spark, folder), folder, getattr(P, sql))


def _edge_table(spark, folder):
    """The eight edge rows: ties, a boundary amount, NULL amount, NULL supplier and NULL type."""
    rows = [
        (1, 1, dt.datetime(2024, 2, 2), 12000.0, 10.0, "B", "F1"),
        (1, 1, dt.datetime(2024, 2, 2), 5000.0, 5.0, "B", "F1"),
        (1, 2, dt.datetime(2024, 2, 8), 10000.0, 10000.0, "S", "F1"),
        (1, 3, dt.datetime(2024, 2, 9), 0.0, 4.0, "B", "F2"),
        (2, 1, dt.datetime(2024, 1, 18), 30000.0, 30000.0, "S", "F2"),
        (2, 4, dt.datetime(2024, 3, 5), 12000.0, 12000.0, "S", "F2"),
        (3, 5, dt.datetime(2024, 3, 7), None, 1.0, "S", "F3"),
        (None, 6, dt.datetime(2024, 3, 14), 8000.0, None, None, None),
    ]
    full = [(dt.datetime(2025, 1, 13), s, d, o, "C", "desc", a, 7, f, 100 + o, "e", q, t, "Q", "FN", 1, 2, 3)
            for s, o, d, a, q, t, f in rows]
    df = spark.createDataFrame(full, S.PURCHASE_LINES_SCHEMA)
    df.write.mode("overwrite").parquet(f"{folder}/purchase_lines.parquet")


@pytest.fixture()
def edge(spark, scratch_dir):
    _edge_table(spark, scratch_dir)
    return scratch_dir


def test_filter_boundary_and_null(spark, edge):
    got = sorted(r.amount for r in P.lines_above_10000(spark, edge).collect())
    assert got == [12000.0, 12000.0, 30000.0]


def test_counts_and_means_keep_null_group(spark, edge):
    counts = {r.item_type: r.n for r in P.count_by_item_type(spark, edge).collect()}
    assert counts == {"B": 3, "S": 4, None: 1}
    means = {r.item_type: r.mean_amount for r in P.mean_amount_by_item_type(spark, edge).collect()}
    assert math.isclose(means["B"], 17000 / 3) and math.isclose(means["S"], 52000 / 3) and means[None] == 8000
    ranked = [(r.item_type, r.total) for r in P.ranked_item_type_counts(spark, edge).collect()]
    assert ranked == [("S", 4), ("B", 3)]


def test_stats_by_funding_source(spark, edge):
    stats = {r.funding_source: tuple(r)[1:] for r in P.amount_stats_by_funding_source(spark, edge).collect()}
    assert stats["F1"] == (12000.0, 5000.0, 9000.0, 27000.0, 3)
    assert stats["F2"] == (30000.0, 0.0, 14000.0, 42000.0, 3)
    assert stats["F3"] == (None, None, None, None, 1)
    assert stats[None] == (8000.0, 8000.0, 8000.0, 8000.0, 1)


def test_sort_puts_nulls_last(spark, edge):
    amounts = [r.amount for r in P.lines_by_amount_desc(spark, edge).collect()]
    assert amounts[:6] == [30000.0, 12000.0, 12000.0, 10000.0, 8000.0, 5000.0] and amounts[-1] is None


def test_two_key_top(spark, edge):
    got = [(r.amount, r.order_no) for r in P.top20_above_10000(spark, edge).collect()]
    assert got == [(30000.0, 1), (12000.0, 1), (12000.0, 4)]


def test_pairs_and_pair_counts(spark, edge):
    pairs = {(r.supplier_id, r.order_no, r.order_no_2) for r in P.later_order_pairs_sample(spark, edge).collect()}
    assert pairs == {(1, 1, 2), (1, 1, 3), (1, 2, 3), (2, 1, 4)}
    counts = {r.supplier_id: r.pairs for r in P.later_order_pair_totals(spark, edge).collect()}
    assert counts == {1: 3, 2: 1}


def test_pair_sample_is_limited_and_valid(spark, sf001):
    rows = P.later_order_pairs_sample(spark, sf001).collect()
    assert len(rows) == 15
    assert all(r.amount > 5000 and r.order_no < r.order_no_2 for r in rows)


def test_profile_columns(spark, sf001):
    prof = P.profile_line_columns(spark, sf001).orderBy("position").collect()
    assert [r.column_name for r in prof] == S.LINE_COLUMNS
    assert prof[0].data_type == "timestamp_ntz" and prof[1].data_type == "bigint"
    counts = sql_rows(sf001, "SELECT count(*), count(amount) FROM purchase_lines")[0]
    assert all(r.rows == counts[0] for r in prof)
    assert prof[6].non_null == counts[1]


def test_first_rows_are_table_rows(spark, sf001):
    rows = P.first_rows(spark, sf001)
    assert rows.count() == 20
    assert rows.exceptAll(spark.read.parquet(f"{sf001}/purchase_lines.parquet")).count() == 0


def test_approximate_reports_within_bounds(spark, sf001):
    est = {r.funding_source: (r.lines, r.suppliers_estimate)
           for r in P.approx_distinct_suppliers_by_funding(spark, sf001).collect()}
    exact = dict(((k, (n, d)) for k, n, d in sql_rows(
        sf001, "SELECT funding_source, count(*), count(DISTINCT supplier_id) FROM purchase_lines GROUP BY 1")))
    for k, (n, d) in exact.items():
        assert est[k][0] == n and abs(est[k][1] - d) <= 0.1 * d + 1
    qs = P.approx_amount_quantiles_by_item_type(spark, sf001).collect()
    values = {}
    for t, a in sql_rows(sf001, "SELECT item_type, amount FROM purchase_lines WHERE amount IS NOT NULL"):
        values.setdefault(t, []).append(a)
    for r in qs:
        vals = sorted(values[r.item_type])
        n = len(vals)
        assert r.n == n
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.9, r.q90), (0.99, r.q99)]:
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(x - exact_rank) for x in ranks) <= 0.01 * n + 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_fuse_top_k(spark, sf001):
    above = P.lines_above_10000(spark, sf001)
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,10000.0)]" in _plan(above)
    top = P.top10_amounts(spark, sf001)
    plan = _plan(top)
    assert "TakeOrderedAndProject" in plan and "ReadSchema: struct<order_date:timestamp_ntz,order_no:bigint," \
        "amount:double,item_type:string>" in plan


def test_plans_have_no_python_or_cartesian_steps(spark, sf001):
    for job, _ in WITH_SQL:
        plan = _plan(getattr(P, job)(spark, sf001))
        assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job


def test_top_per_group_limits_before_shuffle(spark, sf001):
    df = P.top_suppliers_per_function(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()
