"""Same-supplier line pairs: a line above a threshold and a line of a later order number.

The pair set is quadratic per supplier (hundreds of millions of pairs on a few hundred thousand lines), so it is
never materialised. Counting uses prefix sums over the (supplier, order number) histogram; sampling a few pairs looks at
a bounded number of lines per supplier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.operators.prefix import group_prefix_sums


def _eligible(df: DataFrame, key: str, seq: str) -> DataFrame:
    return df.where(F.col(key).isNotNull() & F.col(seq).isNotNull())


def later_order_pair_counts(df: DataFrame, key: str = "supplier_id", seq: str = "order_no",
                            value: str = "amount", threshold: float = 5000) -> DataFrame:
    """Per key, the number of ordered row pairs (a, b) with a.value > threshold and a.seq < b.seq.

    pairs(key) = sum over order numbers v of rows(v) * left_rows_before(v), where left_rows_before(v) counts the
    lines above the threshold with a smaller order number. Repeated rows count separately.
    """
    histogram = (_eligible(df, key, seq).groupBy(key, seq)
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col(value) > F.lit(threshold)).alias("left_rows")))
    with_before = group_prefix_sums(histogram, [key], [seq], ["left_rows"])
    return (with_before.groupBy(key)
            .agg(F.sum(F.col("rows") * F.col("left_rows_before")).cast("bigint").alias("pairs"))
            .where(F.col("pairs") > 0))


def later_order_pairs(df: DataFrame, n: int = 15, key: str = "supplier_id", seq: str = "order_no",
                      value: str = "amount", threshold: float = 5000) -> DataFrame:
    """Up to ``n`` distinct pairs (all of them if fewer): key, a.seq, a.value, b.seq as seq_2, b.value as value_2.

    Each key takes part with its ``n`` lines above the threshold with the lowest order numbers and its ``n`` lines with the
    highest. Between them these hold ``n`` pairs, or all pairs of the key if it has fewer. Spark applies the rank filters
    inside each partition before the shuffle, so a key with a third of the table sends few lines.
    """
    lines = _eligible(df, key, seq).select(key, seq, value)
    first, last = Window.partitionBy(key).orderBy(seq, value), Window.partitionBy(key).orderBy(F.desc(seq), F.desc(value))
    left = lines.where(F.col(value) > F.lit(threshold)).withColumn("_i", F.row_number().over(first)).where(F.col("_i") <= n)
    right = (lines.withColumn("_j", F.row_number().over(last)).where(F.col("_j") <= n)
             .select(key, F.col(seq).alias(f"{seq}_2"), F.col(value).alias(f"{value}_2")))
    pairs = left.join(right, key).where(F.col(seq) < F.col(f"{seq}_2"))
    return pairs.select(key, seq, value, f"{seq}_2", f"{value}_2").limit(n)
