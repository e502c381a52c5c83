"""Tables and raw files that a job writes under the shared work folder, in a folder of its own."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.session import new_run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: cuts its lineage and outlives lost executors."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (a URI such as ``file:``, ``hdfs:`` or ``s3:``, or a plain path) and the path on it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def create_file(path: str):
    """An output stream to a new file; its folder is made when missing."""
    system, name = file_system(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None)


def open_file(path: str):
    """A seekable input stream."""
    system, name = file_system(path)
    return system.open_input_file(name)


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The two columns that the text operators read, a null text as the empty one."""
    return docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
