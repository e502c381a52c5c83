"""Approximate and order-statistic aggregates that stay bounded per task.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), merged map-side;
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``), merged map-side;
* frequent items use Spark's frequent-items sketch (``approx_top_k``), merged map-side;
* exact lower medians use prefix sums over a (group, value) histogram, so a large group is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.operators.prefix import group_prefix_sums


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.02,
                       lines_name: str = "lines", estimate_name: str = "estimate") -> DataFrame:
    """Exact rows and an estimate of distinct non-NULL ``value`` per key (relative standard deviation ``rsd``)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(lines_name),
                               F.approx_count_distinct(value, rsd).alias(estimate_name))


def approx_quantiles_by(df: DataFrame, key: str, value: str, probabilities: Sequence[float],
                        names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles of the non-NULL, non-NaN ``value`` per key.

    With ``accuracy`` a, the rank of each returned value is within n / a of the exact rank.
    """
    clean = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    qs = F.percentile_approx(value, list(probabilities), accuracy)
    agg = clean.groupBy(key).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, k: int = 20, capacity: int = 10000) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col`` and estimates of their counts, from Spark's frequent-items sketch.

    Tasks keep at most ``capacity`` counters each and merge them.
    """
    top = df.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k({col}, {k}, {capacity})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias(col), F.col("count").alias("n"))


def lower_median_by(df: DataFrame, key: str, value: str, name: str = "median") -> DataFrame:
    """Per non-NULL key, the value at ascending position ceil(n / 2) of its non-NULL, non-NaN values.

    Rows are first collapsed to a (key, value) histogram, then positions come from prefix sums, so no task ever
    holds all values of one key.
    """
    clean = df.where(F.col(key).isNotNull() & F.col(value).isNotNull() & ~F.isnan(value))
    histogram = clean.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = group_prefix_sums(histogram, [key], [value], ["_n"], with_totals=True)
    target = F.ceil(F.col("_n_total") / 2)
    hit = (F.col("_n_before") < target) & (F.col("_n_before") + F.col("_n") >= target)
    return placed.where(hit).select(key, F.col(value).alias(name))
