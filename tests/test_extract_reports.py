"""Revised orders and extract spending against plain Python over the same records; the reporting table against SQL."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from procurelens import schema as S
from procurelens.plans import controls, extracts as E, reporting_table as R
from procurelens.sources.versions import next_version, read_latest
from tests.helpers import assert_matches_sql


def _amounts(spark, folder):
    """(file, order_no, item_type, funding_source, amount) of every record of the quarterly extracts."""
    lines = spark.read.parquet(f"{folder}/csv_lines.parquet")
    cells = E.read_extract_csv(spark, folder).drop("amount").join(E.clean_numeric_cells(spark, folder).select("file_name", "line_no", "amount"), ["file_name", "line_no"])
    files = {r.file_name: r for r in E.extract_chain(lines).collect()}
    return files, [r for r in cells.collect() if r.file_name in files]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_order_revisions(spark, request, data):
    folder = request.getfixturevalue(data)
    files, records = _amounts(spark, folder)
    orders = defaultdict(lambda: defaultdict(list))
    for r in records:
        if r.order_no is not None and r.item_type is not None:
            orders[r.file_name][r.order_no, r.item_type].append(r.amount)

    def figures(found):
        known = [a for a in found or [] if a is not None]
        return len(found or []), sum(known) if known else None

    expected = set()
    for name, chain in files.items():
        if chain.previous is None:
            continue
        before, after = orders[chain.previous], orders[name]
        for order in before.keys() | after.keys():
            old, new = figures(before.get(order)), figures(after.get(order))
            if old != new:
                change = "new" if order not in before else "withdrawn" if order not in after else "revised"
                expected.add((name, *order, change, old[0], new[0], old[1], new[1]))
    got = [tuple(r) for r in E.order_revisions(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_extract_spending(spark, request, data):
    folder = request.getfixturevalue(data)
    files, records = _amounts(spark, folder)
    rejected = {r.file_name for r in E.validate_extract(spark, folder).collect()}
    valid = {r.file_name for r in records} - rejected
    latest = {max(f for f in valid if f.startswith(unit + "/")) for unit in {f.rpartition("/")[0] for f in valid}}
    groups = defaultdict(list)
    for r in records:
        if r.file_name in latest:
            for column in ("funding_source", "item_type"):
                value = None if r[column] in ("NA", "N/A", "NULL", "null", "nan", "NaN", "None") else r[column]
                groups[r.file_name, column, value].append(r.amount)
    expected = {}
    for key, found in groups.items():
        known = [a for a in found if a is not None]
        total = sum(known)
        expected[key] = (max(known), min(known), float(total) / len(known), total, len(found)) if known else (None,) * 4 + (len(found),)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in E.extract_spending_report(spark, folder).collect()}
    assert got == expected and got


def test_latest_acceptable_extract_counts(spark):
    """Made-up extracts: the newest file of a unit is rejected, a resent copy is ignored, another unit has no records."""
    def line(source, amount, order_no=7):
        return f"20240331,20100000001,20240105,{order_no},B01,D,{amount},1,{source},231001,G,1,B,Q,FN,1,2,3"

    files = {"a/compras_20240331.csv": [line("F", "1.005"), line("F", "x"), line("NA", "")], "a/compras_20240630.csv": [line("F", 5, "bad")],
             "a/compras_20240930_reenvio.csv": [line("F", 9)], "b/compras_20240331.csv": []}
    rows = [(f, n, text) for f, lines in files.items() for n, text in enumerate([",".join(S.EXTRACT_HEADER_NAMES), *lines], 1)]
    got = {tuple(r)[1:] for r in E.latest_extract_spending(spark.createDataFrame(rows, S.CSV_LINES_SCHEMA)).collect()}
    one = Decimal("1.01")
    assert got == {("funding_source", "F", one, one, 1.01, one, 2), ("funding_source", None, None, None, None, None, 1),
                   ("item_type", "B", one, one, 1.01, one, 3)}


def test_spending_of_other_sources(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/purchase_lines.parquet")
    got = E.spend_statistics(lines, ["funding_source", "item_type"]).collect()
    assert {g: sum(r.lines for r in got if r.grouped_by == g) for g in ("funding_source", "item_type")} == dict.fromkeys(("funding_source", "item_type"), lines.count())


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_refreshed_reports(spark, request, data):
    folder = request.getfixturevalue(data)
    once = R.refresh_report_lines(spark, folder)
    assert_matches_sql(once, folder, R.REFRESH_REPORT_LINES_SQL)
    loaded = spark.read.parquet(f"{folder}/loaded_lines.parquet")
    twice = R.refreshed(once, loaded)
    assert twice.exceptAll(once).count() == once.exceptAll(twice).count() == 0
    differing = controls.reconcile(loaded, once).where("cutoff_date IS NOT NULL AND (missing_rows > 0 OR changed_rows > 0)")
    assert differing.count() == 0


def test_reports_read_the_refreshed_table(spark, sf001, scratch_dir):
    """Refresh, reconcile, load more rows and refresh again, on one stored table."""
    table, loaded = f"{scratch_dir}/report_lines", spark.read.parquet(f"{sf001}/loaded_lines.parquet")
    earlier = loaded.where("id % 3 > 0")
    R.refresh_table(spark, table, earlier, spark.read.parquet(f"{sf001}/report_lines.parquet").where("line_id % 3 > 0"))
    differing = "missing_rows > 0 OR changed_rows > 0"
    assert controls.reconcile(earlier, read_latest(spark, table)).where(differing).count() == 0
    assert controls.reconcile(loaded, read_latest(spark, table)).where(differing).count() > 0
    again = R.refresh_table(spark, table, loaded)
    assert controls.reconcile(loaded, read_latest(spark, table)).where(differing).count() == 0
    assert again.where("line_id IS NOT NULL").dropDuplicates(["line_id"]).count() >= loaded.count()


def test_dates_that_name_no_day(spark):
    days = spark.createDataFrame([(20240229,), (20230229,), (0,), (-20240101,), (202401011,), (None,)], "d int")
    assert [str(r[0]) for r in days.select(R.day_of("d")).collect()] == ["2024-02-29 00:00:00"] + ["None"] * 5


def test_readers_skip_unfinished_versions(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    with pytest.raises(FileNotFoundError):
        read_latest(spark, table)
    for rows in (1, 2):
        spark.range(rows).write.parquet(next_version(spark, table))
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(next_version(spark, table))
    assert read_latest(spark, table).count() == 2 and next_version(spark, table).endswith("/v4")
