"""Projection, filter, grouping and ordering operators over a table of lines.

Each operator is a plain ``DataFrame -> DataFrame`` function that chains with ``df.transform``. Column names and
thresholds are arguments; filters stay column expressions so that Catalyst pushes them into the Parquet scan, and
limits stay next to their sort so that the plan becomes a top-k (``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.money import exact_mean, exact_sum


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns; every row stays, duplicates included."""
    return df.select(*cols)


def filter_above(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Rows strictly above ``threshold``; NULL fails, NaN (larger than any number) passes."""
    return df.where(F.col(col) > F.lit(threshold))


def filter_not_null(df: DataFrame, cols: Sequence[str], extra: Column | None = None) -> DataFrame:
    """Rows where every named column is non-null, optionally ANDed with another predicate."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    if extra is not None:
        cond = cond & extra
    return df.where(cond)


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or a NaN in a floating column, among ``cols`` (all columns by default)."""
    return df.na.drop(subset=list(cols) if cols else None)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names not in the table are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace all column names in order; a wrong count is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per key value; NULL is a group of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def ranked_counts(df: DataFrame, key: str, name: str = "total") -> DataFrame:
    """Rows per non-NULL key value, largest count first."""
    return count_by(df.where(F.col(key).isNotNull()), key, name).orderBy(F.col(name).desc())


def mean_by(df: DataFrame, key: str, value: str, name: str = "mean") -> DataFrame:
    """Mean of the non-NULL values per key; NULL key is a group."""
    return df.groupBy(key).agg(exact_mean(value).alias(name))


def stats_by(df: DataFrame, key: str, value: str, prefix: str = "amount") -> DataFrame:
    """Max, min, mean and total of the non-NULL values and the row count per key, in one pass."""
    return df.groupBy(key).agg(
        F.max(value).alias(f"{prefix}_max"),
        F.min(value).alias(f"{prefix}_min"),
        exact_mean(value).alias(f"{prefix}_mean"),
        exact_sum(value).alias(f"{prefix}_total"),
        F.count(F.lit(1)).alias("rows"),
    )


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "n") -> DataFrame:
    """Integer sum per key, combined map-side before the shuffle."""
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias(name))


def sort_rows(df: DataFrame, col: str, descending: bool = True, tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """The whole table in order of ``col``, NULLs last."""
    key = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    return df.orderBy(key, *tie_breakers)


def top_k(df: DataFrame, col: str, k: int, cols: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` rows with the largest non-NULL ``col``, largest first."""
    picked = df.where(F.col(col).isNotNull())
    if cols:
        picked = picked.select(*cols)
    return picked.orderBy(F.col(col).desc()).limit(k)


def top_k_multi(df: DataFrame, order: Sequence[Column], k: int, cols: Sequence[str] | None = None,
                where: Column | None = None) -> DataFrame:
    """The first ``k`` rows in the order of several sort keys, after an optional filter, with chosen columns."""
    picked = df.where(where) if where is not None else df
    if cols:
        picked = picked.select(*cols)
    return picked.orderBy(*order).limit(k)


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, in no stated order."""
    return df.limit(n)


def last_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the greatest key, in ascending key order (the tail of a key-ordered file)."""
    return df.orderBy(F.col(key).desc()).limit(n).orderBy(F.col(key).asc())


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), with their 1-based rank.

    The limit runs as a top-k on each partition; the rank window then sees at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type, non-NULL count, and the table's row count.

    A single aggregation computes every count; the result is then unpivoted into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}")
                                                        for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return (counts.select(F.explode(entries).alias("e"), F.col("_rows").alias("rows"))
            .select(F.col("e.position").cast("int").alias("position"), "e.column_name", "e.data_type",
                    F.col("e.non_null").cast("bigint").alias("non_null"), F.col("rows").cast("bigint")))
