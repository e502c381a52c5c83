"""CSV export and database copies give back the table exactly."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from procurelens import schema as S
from procurelens.sources.csv_files import write_csv


def _odd_lines(spark):
    base = [dt.datetime(2025, 1, 13), 20100000001, dt.datetime(2024, 1, 2), 1, "B01", "DESC", 10.5, 7,
            "31 F", 231001, "G", 1.0, "B", "Q", "20 S", 1, 2, 3]
    variants = [("category_desc", "  padded  "), ("category_desc", ""), ("category_desc", None),
                ("category_desc", 'a,b "q"\nnext'), ("category_desc", "ÑÚ ÁÉÍÓ"), ("amount", None),
                ("amount", 21542480.67), ("amount", 0.1), ("order_date", None), ("supplier_id", None)]
    rows = [tuple(base)]
    for col, value in variants:
        row = list(base)
        row[S.LINE_COLUMNS.index(col)] = value
        rows.append(tuple(row))
    rows.append(tuple(base))
    return spark.createDataFrame(rows, S.PURCHASE_LINES_SCHEMA)


def test_lines_of_files_across_splits(spark, scratch_dir):
    """Made-up text files large enough to be read in several splits: line numbers stay exact."""
    import os
    from procurelens.sources.tables import lines_of_files
    os.makedirs(f"{scratch_dir}/many")
    expected = set()
    for f in range(3):
        rows = [f"file {f} line {i} " + "x" * (i % 50) for i in range(1, 3001)]
        with open(f"{scratch_dir}/many/f{f}.txt", "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")
        expected |= {(f"f{f}.txt", i, r) for i, r in enumerate(rows, start=1)}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = lines_of_files(spark, f"{scratch_dir}/many")
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no, r.line) for r in df.collect()}
        splits = spark.read.text(f"{scratch_dir}/many").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected
    assert splits > 3


def test_lines_of_files_with_windows_line_ends(spark, scratch_dir):
    """A made-up file written with CRLF line ends: breaks are dropped, text is kept."""
    import os
    from procurelens.sources.tables import lines_of_files
    os.makedirs(f"{scratch_dir}/crlf")
    with open(f"{scratch_dir}/crlf/a.csv", "wb") as fh:
        fh.write("h1,h2\r\nx, y \r\n\r\nÑ,2\r\n".encode("utf-8"))
    got = sorted((r.line_no, r.line) for r in lines_of_files(spark, f"{scratch_dir}/crlf").collect())
    assert got == [(1, "h1,h2"), (2, "x, y "), (3, ""), (4, "Ñ,2")]


def test_query_view_with_parameters(spark, sf001):
    from procurelens.sources.tables import purchase_lines, query_view
    df = query_view(spark, purchase_lines(spark, sf001), "lines_view",
                    "SELECT count(*) AS n FROM lines_view WHERE amount > :t", {"t": 10000})
    expected = purchase_lines(spark, sf001).where("amount > 10000").count()
    assert df.first().n == expected


def test_exported_csv_files_are_small(spark, scratch_dir):
    """A file may hold line breaks in its cells and is read by one task, so one large part of a table becomes many files."""
    write_csv(spark.range(0, 250_000, 1, 1), f"{scratch_dir}/rows")
    files = spark.read.text(f"{scratch_dir}/rows").groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in files) <= 100_001 and sum(r["count"] - 1 for r in files) == 250_000
