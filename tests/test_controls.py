"""Controls against SQL statements of the same results."""

from __future__ import annotations

import pytest

from procurelens.plans import controls
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (controls.load_reconciliation, controls.LOAD_RECONCILIATION_SQL),
    (controls.possible_double_billing, controls.POSSIBLE_DOUBLE_BILLING_SQL),
    (controls.budget_spend_rollup, controls.BUDGET_SPEND_ROLLUP_SQL),
    (controls.categories_bought_together, controls.CATEGORIES_BOUGHT_TOGETHER_SQL),
])
def test_matches_sql(spark, request, data, job, sql):
    folder = request.getfixturevalue(data)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_empty_table_has_a_root(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/purchase_lines.parquet").limit(0)
    assert [tuple(r) for r in controls.spend_by_node(lines).collect()] == [(0, None, None, None, 0, None, None)]
