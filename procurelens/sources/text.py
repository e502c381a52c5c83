"""Plain text in and out: lines of a text folder, and ``key<TAB>value`` output files in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, subfolders included (column ``value``)."""
    return spark.read.option("recursiveFileLookup", "true").text(path)


def write_key_values(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines sorted by key (UTF-8 byte order) into a new folder ``path``.

    The sort is a range shuffle; part files come out in key order, so concatenating them in name order gives the
    sorted file, with no single task holding the whole output.
    """
    lines = df.orderBy(F.col(key).asc()).select(F.concat_ws("\t", F.col(key), F.col(value).cast("string"))
                                                .alias("value"))
    lines.write.text(path)


def read_key_values(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read ``key<TAB>value`` lines back into (key string, value bigint); the value is after the last tab."""
    raw = spark.read.text(path)
    cut = F.length("value") - F.length(F.regexp_extract("value", r"[^\t]*$", 0))
    return raw.select(F.col("value").substr(F.lit(1), cut - 1).alias(key),
                      F.regexp_extract("value", r"[^\t]*$", 0).cast("bigint").alias(value))
