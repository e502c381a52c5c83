"""Values at the edge of what types and formats hold."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from procurelens.functions.cells import csv_fields, integer_cast
from procurelens.functions.money import exact_mean, exact_sum
from procurelens.plans import extracts, models, words
from tests.helpers import sql_rows


def test_sums_keep_very_large_and_very_small_amounts(spark):
    df = spark.createDataFrame([("a", 1e27), ("a", 5.0), ("b", 1e-15), ("b", 2e-15), ("c", float("inf")), ("c", 1.0), ("d", None)], "k string, v double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(exact_sum("v").alias("s"), exact_mean("v").alias("m")).collect()}
    assert got["a"] == (1e27 + 5, (1e27 + 5) / 2) and math.isclose(got["b"][0], 3e-15) and got["c"][0] == math.inf and got["d"] == (None, None)


def test_text_after_a_closing_quote_stays(spark):
    df = spark.createDataFrame([('"ab"cd,x,"e""f"g"h,"",""""',)], "line string")
    assert df.select(csv_fields("line").alias("f")).first().f == ["abcd", "x", 'e"fg"h', "", '"']


def test_trailing_line_break_is_no_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",)], "c string")
    assert [r.v for r in df.select(integer_cast("c", "int").alias("v")).collect()] == [12, None]


def test_numbers_beyond_64_bits_break_a_rule(spark):
    """A made-up extract whose supplier number has 20 digits."""
    record = "20240331,{},20240105,77,B01,desc,10.00,1,00 X,261,desc,1,B,0,fn,1,2,3"
    lines = spark.createDataFrame(
        [("u/compras_20240331.csv", n, line) for n, line in enumerate(["header", record.format("10" * 10), record.format("10123456789")], 1)],
        "file_name string, line_no long, line string")
    assert [(r.rule, r.records) for r in extracts.violations_by_file(lines).collect()] == [("bigint_out_of_range", 1)]


def test_regression_metrics_need_no_order_number(spark, scratch_dir, sf001):
    lines = spark.read.parquet(f"{sf001}/purchase_lines.parquet")
    values = [(10.0, 8.0, None), (20.0, 24.0, 5), (30.0, None, 5), (0.0, 1.0, 5), (float("nan"), 1.0, 5)]
    few = spark.createDataFrame(values, "amount double, quantity double, order_no long")
    few.select(*[(F.col(f.name) if f.name in few.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in lines.schema]) \
        .write.parquet(f"{scratch_dir}/purchase_lines.parquet")
    got = models.regression_metrics(spark, scratch_dir).first()
    assert (got.rows, got.mae) == (2, 3.0) and math.isclose(got.rmse, math.sqrt(10)) and math.isclose(got.r2, 1 - 20 / 50)


def test_good_records_go_on_to_the_load(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/csv_lines.parquet")
    good = extracts.split_bad_records(lines, f"{scratch_dir}/bad")
    bad = spark.read.parquet(f"{scratch_dir}/bad")
    assert bad.count() > 0 and good.count() + bad.count() == extracts.checked_records(lines).count()
    assert good.join(bad, ["file_name", "line_no"]).count() == 0


def test_words_of_text_files_match_the_table(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    lines.select("file_name", "value").write.partitionBy("file_name").text(f"{scratch_dir}/files")
    got = {(r.counting, r.word): r.n for r in words.count_words_under(spark, f"{scratch_dir}/files").collect()}
    expected = {("lower", w): n for w, n in sql_rows(sf001, words.WORD_FREQUENCIES_SQL)}
    expected |= {("exact", w): n for w, n in sql_rows(sf001, f"SELECT word, count(*) FROM ({words.COUNT_WORDS_SQL}) GROUP BY word")}
    assert got == expected
