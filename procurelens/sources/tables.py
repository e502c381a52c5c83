"""Readers for the Parquet tables of a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens import schema as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def arriving(folder: str, name: str) -> str:
    """The path of a table for a stream, as a pattern: it then may be a single file or a folder of part files."""
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any table of ``folder`` by name."""
    return spark.read.parquet(table_path(folder, name))


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting table of order lines, with its declared schema (no inference pass over the files)."""
    return spark.read.schema(S.PURCHASE_LINES_SCHEMA).parquet(table_path(folder, "purchase_lines"))


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw extract files, one row per physical line."""
    return spark.read.schema(S.CSV_LINES_SCHEMA).parquet(table_path(folder, "csv_lines"))


def loaded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The typed load target as earlier loads left it."""
    return spark.read.schema(S.LOADED_LINES_SCHEMA).parquet(table_path(folder, "loaded_lines"))


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text files, one row per line."""
    return spark.read.schema(S.TEXT_LINES_SCHEMA).parquet(table_path(folder, "text_lines"))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document collection; only the text column is used for word counts."""
    return read_table(spark, folder, "documents")


def query_view(spark: SparkSession, df: DataFrame, name: str, sql: str, args: dict | None = None) -> DataFrame:
    """Register ``df`` as the session view ``name`` and run ``sql`` (which may use named parameters) over it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def lines_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` (subfolders included) as (file_name, line_no, line), line numbers from 1, line
    breaks dropped.

    Large files are read in splits by many tasks, as Spark's text reader does. A line's number is the count of
    lines in the earlier splits of its file (a small table: one row per split) plus its position inside its split,
    which comes from the ids Spark gives rows in read order. A split belongs to one task, so no task holds more
    than one split of a file.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path, recursiveFileLookup=True).select(
        F.input_file_name().alias("file_name"), F.input_file_block_start().alias("_split"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    splits = raw.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_split", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return raw.join(offsets, ["file_name", "_split"]).select(
        "file_name", (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line")
