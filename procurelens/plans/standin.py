"""A stand-in order-line table built from the shared order tables (lineitem, orders, part).

It imitates three traits of the purchasing data: about one line in eight is goods, one in forty has a zero
amount, and service lines repeat their amount as their quantity. The reports and models run on it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.operators import reports as R
from procurelens.plans.models import classify_lines
from procurelens.sources.tables import read_table


def standin_lines(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """One row per lineitem row that has its order and part, in the 18 columns of an order line.

    Only the needed columns are read; the joins are on the keys of orders and part, so the planner may broadcast
    part (and orders) when their measured size allows, and otherwise shuffles on the keys.
    """
    li = lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice",
                         "l_returnflag")
    od = orders.select("o_orderkey", "o_custkey", "o_orderstatus", "o_orderdate", "o_orderpriority")
    pt = part.select("p_partkey", "p_name", "p_brand", "p_type", "p_size")
    joined = li.join(od, li["l_orderkey"] == od["o_orderkey"]).join(pt, li["l_partkey"] == pt["p_partkey"])
    goods = F.col("l_partkey") % 8 == 0
    return joined.select(
        F.lit("2001-12-31").cast("date").alias("cutoff_date"),
        (F.lit(20000000000) + F.col("l_suppkey")).cast("bigint").alias("supplier_id"),
        F.col("o_orderdate").cast("date").alias("order_date"),
        F.col("l_orderkey").cast("bigint").alias("order_no"),
        F.col("p_brand").alias("category_code"),
        F.col("p_type").alias("category_desc"),
        F.when(F.col("l_partkey") % 40 == 0, F.lit(0.0)).otherwise(F.col("l_extendedprice")).cast("double")
        .alias("amount"),
        F.col("o_custkey").cast("bigint").alias("file_no"),
        F.col("o_orderpriority").alias("funding_source"),
        F.col("l_partkey").cast("bigint").alias("expense_code"),
        F.col("p_name").alias("expense_desc"),
        F.when(goods, F.col("l_quantity")).otherwise(F.col("l_extendedprice")).cast("double").alias("quantity"),
        F.when(goods, F.lit("B")).otherwise(F.lit("S")).alias("item_type"),
        F.col("l_returnflag").alias("resource_type"),
        F.col("o_orderstatus").alias("function_name"),
        F.col("p_size").cast("bigint").alias("goal_code"),
        (F.col("l_suppkey") % 25).cast("bigint").alias("program_code"),
        F.col("l_linenumber").cast("bigint").alias("subprogram_code"),
    )


def build_purchases_standin(spark: SparkSession, folder: str) -> DataFrame:
    """The stand-in order-line table over the shared tables of ``folder``."""
    return standin_lines(read_table(spark, folder, "lineitem"), read_table(spark, folder, "orders"),
                         read_table(spark, folder, "part"))


BUILD_PURCHASES_STANDIN_SQL = """
SELECT
  DATE '2001-12-31' AS cutoff_date,
  20000000000 + l_suppkey AS supplier_id,
  CAST(o_orderdate AS DATE) AS order_date,
  l_orderkey AS order_no,
  p_brand AS category_code,
  p_type AS category_desc,
  CASE WHEN l_partkey % 40 = 0 THEN CAST(0 AS DOUBLE) ELSE l_extendedprice END AS amount,
  o_custkey AS file_no,
  o_orderpriority AS funding_source,
  l_partkey AS expense_code,
  p_name AS expense_desc,
  CASE WHEN l_partkey % 8 = 0 THEN l_quantity ELSE l_extendedprice END AS quantity,
  CASE WHEN l_partkey % 8 = 0 THEN 'B' ELSE 'S' END AS item_type,
  l_returnflag AS resource_type,
  o_orderstatus AS function_name,
  CAST(p_size AS BIGINT) AS goal_code,
  l_suppkey % 25 AS program_code,
  CAST(l_linenumber AS BIGINT) AS subprogram_code
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
"""


def standin_amount_stats_by_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Max, min, mean, exact total amount and line count per funding source of the stand-in table."""
    return R.stats_by(build_purchases_standin(spark, folder), "funding_source", "amount")


STANDIN_AMOUNT_STATS_BY_FUNDING_SQL = f"""
SELECT funding_source, max(amount) AS amount_max, min(amount) AS amount_min, avg(amount) AS amount_mean,
       sum(amount) AS amount_total, count(*) AS rows
FROM ({BUILD_PURCHASES_STANDIN_SQL}) GROUP BY funding_source
"""


def standin_classify_item_type(spark: SparkSession, folder: str) -> DataFrame:
    """The item-type decision tree job on the stand-in table."""
    return classify_lines(spark, build_purchases_standin(spark, folder))
