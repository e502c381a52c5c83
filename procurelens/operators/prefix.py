"""Positions and running totals that stay balanced when one group holds a large share of the rows.

A window partitioned by a key sends every row of that key to one task. When one supplier, file or expense class
holds a third of the table, that task holds a third of the table. The operators here instead range-partition on
(group, order), so a large group is cut across many partitions, compute positions inside each partition, and add
per-partition offsets that come from a table with one row per (partition, group).

Range boundaries come from a sample, so the partitioned rows are checkpointed before they are used twice; a stage
recomputed after a lost executor then sees the same partitions. When the order is an integer position inside a
group (a line number inside a file), ``positional_ids`` needs neither sampling nor a checkpoint: fixed blocks of
positions play the part of the range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.session import checkpointed

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    return num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_ids(df: DataFrame, order_cols: Sequence[str | Column], first_id: int, id_col: str = "id",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = first_id, first_id + 1, ... in the total order ``order_cols`` (which must be unique).

    One range shuffle; the partition-local position comes from ``monotonically_increasing_id`` over rows sorted
    within their partition, and the offsets table has one row per partition, so broadcasting it is bounded.
    """
    ranged = (df.repartitionByRange(_partitions(df, num_partitions), *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_row_key", F.monotonically_increasing_id()))
    ranged = checkpointed(ranged)
    part = F.shiftright("_row_key", _POSITION_BITS)
    with_part = ranged.withColumn("_part", part)
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local_pos = F.col("_row_key") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return (with_part.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.lit(first_id) + F.col("_offset") + local_pos).cast("bigint"))
            .drop("_row_key", "_part", "_offset"))


def positional_ids(df: DataFrame, group_col: str, position_col: str, first_id: int, id_col: str = "id",
                   per_group: bool = False, block_rows: int = 1 << 16) -> DataFrame:
    """Add dense ids in (group, position) order, where ``position`` is an integer unique within its group.

    Positions are cut into fixed blocks of ``block_rows``; a row's id is the number of rows in earlier blocks plus
    its rank inside its block. Block counts are a small aggregate (one row per block), the rank window holds at
    most one block, and nothing depends on sampling or on partition numbers, so a recomputed stage gives the same
    ids without a checkpoint. With ``per_group`` the ids restart at ``first_id`` in every group.
    """
    keyed = df.withColumn("_block", F.floor(F.col(position_col) / F.lit(block_rows)).cast("bigint"))
    counts = keyed.groupBy(group_col, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    spec = Window.partitionBy(group_col).orderBy("_block") if per_group else Window.orderBy(group_col, "_block")
    earlier = spec.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group_col, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group_col, "_block").orderBy(position_col)
    ranked = keyed.withColumn("_rank", F.row_number().over(within))
    return (ranked.join(offsets, [group_col, "_block"])
            .withColumn(id_col, (F.lit(first_id) + F.col("_offset") + F.col("_rank") - 1).cast("bigint"))
            .drop("_block", "_rank", "_offset"))


def group_prefix_sums(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      sum_cols: Sequence[str], num_partitions: int | None = None,
                      with_totals: bool = False) -> DataFrame:
    """For each row add ``<c>_before``: the sum of ``c`` over the rows of its group that come earlier, and with
    ``with_totals`` also ``<c>_total``: the sum over the whole group.

    ``(group_cols, order_cols)`` must be unique and the group columns non-null. Work per task is bounded by the
    range partition size; the offsets table has at most one row per (partition, group), and it is joined back on
    (partition, group), never on the group alone.
    """
    group_cols, order_cols, sum_cols = list(group_cols), list(order_cols), list(sum_cols)
    ranged = (df.repartitionByRange(_partitions(df, num_partitions), *group_cols, *order_cols)
              .withColumn("_part", F.spark_partition_id()))
    ranged = checkpointed(ranged)

    inside = Window.partitionBy("_part", *group_cols).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_local_{c}")
                                 for c in sum_cols])
    totals = ranged.groupBy("_part", *group_cols).agg(*[F.sum(c).alias(f"_total_{c}") for c in sum_cols])
    earlier_parts = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole_group = Window.partitionBy(*group_cols)
    offsets = totals.select("_part", *group_cols,
                            *[F.coalesce(F.sum(f"_total_{c}").over(earlier_parts), F.lit(0)).alias(f"_offset_{c}")
                              for c in sum_cols],
                            *[F.sum(f"_total_{c}").over(whole_group).alias(f"_group_{c}") for c in sum_cols])
    joined = local.join(offsets, ["_part", *group_cols])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_offset_{c}") + F.col(f"_local_{c}")).alias(f"{c}_before") for c in sum_cols],
        *([F.col(f"_group_{c}").alias(f"{c}_total") for c in sum_cols] if with_totals else []),
    )
