"""Spend per order date, kept up to date while order lines arrive as Parquet files.

The stream reads new files of a folder and keeps per-day line counts and exact amount sums in Spark's state store;
each micro-batch appends the days it changed to the results folder (see ``streaming.batches``), and
``read_daily_spend`` gives the current totals. Progress and state live in the checkpoint folder: a restarted query
resumes after the last committed batch, and a batch that was cut short is replayed into a folder of its own, so no
line is lost or counted twice. Late lines, with old order dates, simply update their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procurelens import schema as S
from procurelens.functions.money import exact_sum
from procurelens.session import new_run_dir
from procurelens.sources.tables import arriving
from procurelens.streaming.batches import append_batch, latest_per_key, read_batches


def daily_totals(lines: DataFrame) -> DataFrame:
    """order_date (as a date), day_lines and day_amount over lines with an order date."""
    return (lines.where(F.col("order_date").isNotNull())
            .groupBy(F.col("order_date").cast("date").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("day_lines"), exact_sum("amount").alias("day_amount")))


def start_daily_spend(spark: SparkSession, source_dir: str, checkpoint_dir: str, results_path: str,
                      file_glob: str = "*.parquet", files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet files under ``source_dir`` (subfolders included) matching ``file_glob``."""
    reader = spark.readStream.schema(S.PURCHASE_LINES_SCHEMA).option("pathGlobFilter", file_glob) \
        .option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = daily_totals(reader.parquet(source_dir))

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, results_path, batch_id)

    writer = (totals.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over the line table of ``folder`` until it has caught up; return the results table."""
    run = new_run_dir(spark, "stream_daily_spend")
    query = start_daily_spend(spark, arriving(folder, "purchase_lines"), f"{run}/checkpoint", f"{run}/results")
    query.awaitTermination()
    return read_daily_spend(spark, f"{run}/results")


RESULT_SCHEMA = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("day_lines", T.LongType()),
                              T.StructField("day_amount", T.DoubleType())])


def read_daily_spend(spark: SparkSession, results_path: str) -> DataFrame:
    """The current per-day totals of a daily-spend stream."""
    return latest_per_key(read_batches(spark, results_path, RESULT_SCHEMA), ["order_date"])


STREAM_DAILY_SPEND_SQL = """
SELECT CAST(order_date AS DATE) AS order_date, count(*) AS day_lines, sum(amount) AS day_amount
FROM purchase_lines WHERE order_date IS NOT NULL GROUP BY 1
"""
