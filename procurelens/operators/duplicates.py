"""Exact repeated rows: finding them, collapsing them, and dropping copies a repeated load added.

All three are hash aggregations on the full row. Such a table of whole rows is as large as the rows a task meets, so a large
table is first dealt into parts of bounded size. The deal spreads the copies of one row over several parts, and each part
keeps one of them, so a group of many identical rows never lands in one task. Grouping treats two NULLs as equal and NaN as
equal to NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_ROWS = 250_000
_SPREAD = 64  # parts that the copies of one row are dealt to, at most


def _grouped(df: DataFrame, columns: Sequence[str], first: Sequence[Column], again: Sequence[Column], part_rows: int) -> DataFrame:
    """``df`` grouped by ``columns``; ``again`` merges the results that ``first`` has for the parts of a large table."""
    parts = -(-df.count() // part_rows)
    if parts <= 1:
        return df.groupBy(*columns).agg(*first)
    keyed = df.withColumn("_key", F.xxhash64(*columns)).withColumn("_deal", F.monotonically_increasing_id() % _SPREAD)
    dealt = keyed.repartition(parts, "_key", "_deal").groupBy("_key", "_deal", *columns).agg(*first)
    return dealt.repartition(parts, "_key").groupBy("_key", *columns).agg(*again).drop("_key")


def distinct_rows(df: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """One row for each distinct row."""
    return repeated_rows(df, "_copies", 1, part_rows).select(*df.columns)


def repeated_rows(df: DataFrame, name: str = "copies", at_least: int = 2, part_rows: int = PART_ROWS) -> DataFrame:
    """Each row that occurs at least twice (or ``at_least`` times), with its number of copies."""
    counted = _grouped(df, df.columns, [F.count(F.lit(1)).alias(name)], [F.sum(name).alias(name)], part_rows)
    return counted.where(F.col(name) >= at_least) if at_least > 1 else counted


def keep_first_copy(df: DataFrame, ignore: Sequence[str] = ("id", "created_at"), order_col: str = "id",
                    part_rows: int = PART_ROWS) -> DataFrame:
    """Rows equal in every column except ``ignore`` are copies; keep the copy with the smallest ``order_col``."""
    compared = [c for c in df.columns if c not in ignore]
    carried = [c for c in df.columns if c in ignore]
    first = [F.min(c).alias(c) if c == order_col else F.min_by(c, order_col).alias(c) for c in carried]
    return _grouped(df, compared, first, first, part_rows).select(*df.columns)
