"""Streams stopped and restarted between arrivals end with the same results as the batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F
from procurelens.plans import words as W
from procurelens.streaming import daily_spend, word_stream
from tests.helpers import same_rows, sql_rows


def _arrive(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _drain(query):
    query.awaitTermination()


def test_daily_spend_survives_restart(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/purchase_lines.parquet")
    src, ck, out = f"{scratch_dir}/src", f"{scratch_dir}/ck", f"{scratch_dir}/out"
    _arrive(lines.where("order_no % 3 = 0"), src, "part_a")
    _drain(daily_spend.start_daily_spend(spark, src, ck, out, files_per_batch=1))
    _arrive(lines.where("order_no % 3 <> 0 OR order_no IS NULL"), src, "part_b")
    _drain(daily_spend.start_daily_spend(spark, src, ck, out, files_per_batch=1))
    _drain(daily_spend.start_daily_spend(spark, src, ck, out, files_per_batch=1))
    got = daily_spend.read_daily_spend(spark, out).collect()
    assert same_rows(got, sql_rows(sf001, daily_spend.STREAM_DAILY_SPEND_SQL))


def test_word_counts_survive_restart(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    src, ck, out = f"{scratch_dir}/src", f"{scratch_dir}/ck", f"{scratch_dir}/out"
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    for i, name in enumerate(names):
        _arrive(lines.where(F.col("file_name") == name), src, f"f{i}")
        _drain(word_stream.start_word_counts(spark, src, ck, out, files_per_batch=1))
    got = word_stream.read_word_counts(spark, out).collect()
    assert same_rows(got, sql_rows(sf001, W.WORD_FREQUENCIES_SQL))
