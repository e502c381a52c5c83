"""Tables replaced as a whole: each state is a numbered folder below the table's folder, and readers take the newest.

Earlier versions stay readable while a new one is written, and a version that its writer did not finish is skipped.
One writer at a time; pruning old versions is left to the owner of the table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from procurelens.session import work_root


def work_table(spark: SparkSession, folder: str, name: str) -> str:
    """The place below the work folder for the versions of table ``name`` of the data folder ``folder``."""
    return f"{work_root(spark)}/tables/{re.sub(r'[^A-Za-z0-9.]+', '_', folder.strip('/'))}/{name}"


def _versions(spark: SparkSession, table: str) -> dict[int, bool]:
    """The version numbers found, each with whether its write finished."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(table).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path(table)):
        return {}
    found = [status.getPath() for status in files.listStatus(path(table))]
    return {int(p.getName()[1:]): files.exists(path(p, "_SUCCESS")) for p in found if re.fullmatch(r"v[0-9]+", p.getName())}


def next_version(spark: SparkSession, table: str) -> str:
    """The folder to write the next version of ``table`` to."""
    return f"{table}/v{max(_versions(spark, table), default=0) + 1}"


def has_version(spark: SparkSession, table: str) -> bool:
    """Whether ``table`` has a finished version."""
    return any(_versions(spark, table).values())


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished version of ``table``."""
    finished = [number for number, done in _versions(spark, table).items() if done]
    if not finished:
        raise FileNotFoundError(f"{table} has no finished version")
    return spark.read.parquet(f"{table}/v{max(finished)}")
