"""CSV files in and out, with settings that keep text exactly as written.

Spark's CSV defaults differ from the usual spreadsheet dialect: the writer escapes quotes with a backslash and
trims cells, and the reader cannot tell an empty string from a missing value. These settings write quotes doubled,
keep leading and trailing spaces, write NULL as an empty cell and the empty string as ``""``, and read both back
as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The parser reports an unquoted empty cell as this text and a quoted one ("") as the empty string; only the
# former is NULL.
_UNQUOTED_EMPTY = "\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """Write ``df`` as a new folder of CSV part files with a header line (the folder must not exist yet).

    A file has at most ``file_rows`` rows: cells may hold line breaks, so one task has to read a whole file.
    """
    (df.write.options(**_COMMON).option("maxRecordsPerFile", file_rows)
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false").option("escapeQuotes", "true")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True,
             null_tokens: Sequence[str] = (), infer_types: bool = True) -> DataFrame:
    """Read the CSV files under ``path`` (subfolders included), each with a header. With no schema the types are
    inferred (one extra pass over the files) unless ``infer_types`` is false, in which case every column is text.

    ``multi_line`` allows line breaks inside quoted cells; it reads each file in one task, so write many files.
    ``null_tokens`` are cell texts that also mean NULL (compared exactly, after reading).
    """
    reader = spark.read.options(**_COMMON).option("multiLine", str(multi_line).lower()) \
        .option("recursiveFileLookup", "true") \
        .option("nullValue", _UNQUOTED_EMPTY).option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if null_tokens:
        from pyspark.sql import functions as F
        tokens = list(null_tokens)
        df = df.select(*[F.when(F.col(f.name).isin(tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])
    return df
