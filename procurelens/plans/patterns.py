"""Patterns in purchases that need neighbouring rows: price jumps, bursts of orders, and spellings of one description."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens.sources.extract import records
from procurelens.sources.tables import csv_lines, purchase_lines


def with_price_before(lines: DataFrame) -> DataFrame:
    """Each goods line with the unit price of its catalogue group on the last earlier day that has one.

    The days' prices are aggregated first, so looking back passes one row per group and day, and a group with most of the lines
    is spread over its days when lines meet prices.
    """
    known = [F.col(c).isNotNull() for c in ("category_code", "order_date")]
    above_zero = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("amount", "quantity")]
    day = F.to_date("order_date")
    goods = lines.where(F.col("item_type") == "B")
    for condition in known + above_zero:
        goods = goods.where(condition)
    goods = goods.select("supplier_id", "order_no", "category_code", day.alias("order_date"), "amount", "quantity")
    daily = goods.groupBy("category_code", "order_date").agg((F.sum("amount") / F.sum("quantity")).alias("price"))
    earlier = Window.partitionBy("category_code").orderBy("order_date")
    before = daily.select("category_code", "order_date", F.lag("order_date").over(earlier).alias("previous_date"),
                          F.lag("price").over(earlier).alias("previous_price"))
    price = F.col("amount") / F.col("quantity")
    return goods.join(before, ["category_code", "order_date"]).select(
        "supplier_id", "order_no", "category_code", "order_date", price.alias("unit_price"), "previous_date", "previous_price",
        (price / F.col("previous_price") - 1).alias("price_change"))


def price_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """Unit prices of goods against what their catalogue group last cost."""
    return with_price_before(purchase_lines(spark, folder))


PRICE_BEFORE_ORDER_SQL = """
WITH g AS (SELECT supplier_id, order_no, category_code, CAST(order_date AS DATE) AS order_date, amount, quantity FROM purchase_lines
           WHERE item_type = 'B' AND category_code IS NOT NULL AND order_date IS NOT NULL
             AND isfinite(amount) AND amount > 0 AND isfinite(quantity) AND quantity > 0),
d AS (SELECT category_code, order_date AS previous_date, sum(amount) / sum(quantity) AS previous_price FROM g GROUP BY ALL)
SELECT supplier_id, order_no, g.category_code, order_date, amount / quantity AS unit_price, previous_date, previous_price,
       amount / quantity / previous_price - 1 AS price_change
FROM g ASOF LEFT JOIN d ON g.category_code = d.category_code AND g.order_date > d.previous_date
"""


def order_bursts(lines: DataFrame, gap_days: int = 7) -> DataFrame:
    """Each supplier's longest runs of order days that are at most ``gap_days`` apart.

    Only one row per supplier and day is put in order. Lines then find their run by supplier and day.
    """
    lines = lines.dropna(subset=["supplier_id", "order_date", "order_no"]).withColumn("day", F.to_date("order_date"))
    days = lines.groupBy("supplier_id", "day").agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    by_day = Window.partitionBy("supplier_id").orderBy("day")
    gap = F.date_diff("day", F.lag("day").over(by_day))
    days = days.withColumn("start", F.when(F.coalesce(gap > gap_days, F.lit(True)), F.col("day")))
    days = days.withColumn("first_date", F.last("start", ignorenulls=True).over(by_day))
    bursts = days.groupBy("supplier_id", "first_date").agg(
        F.max("day").alias("last_date"), F.count("*").alias("order_days"), F.sum("lines").alias("lines"), F.sum("amount").alias("total_amount"))
    orders = lines.select("supplier_id", "day", "order_no", "item_type").distinct().join(days.select("supplier_id", "day", "first_date"), ["supplier_id", "day"])
    orders = orders.select("supplier_id", "first_date", "order_no", "item_type").distinct()
    orders = orders.groupBy("supplier_id", "first_date").agg(F.count("*").alias("orders"))
    return bursts.join(orders, ["supplier_id", "first_date"]).select(
        "supplier_id", "first_date", "last_date", "order_days", "orders", "lines", "total_amount")


def supplier_order_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of orders in quick succession, which may show one need bought piece by piece."""
    return order_bursts(purchase_lines(spark, folder))


SUPPLIER_ORDER_BURSTS_SQL = """
WITH l AS (SELECT *, CAST(order_date AS DATE) AS d FROM purchase_lines
           WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL AND order_no IS NOT NULL),
g AS (SELECT supplier_id, d, coalesce(d - lag(d) OVER (PARTITION BY supplier_id ORDER BY d) > 7, true) AS opens
      FROM (SELECT DISTINCT supplier_id, d FROM l)),
b AS (SELECT supplier_id, d, count_if(opens) OVER (PARTITION BY supplier_id ORDER BY d) AS burst FROM g)
SELECT supplier_id, min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS order_days,
       count(DISTINCT (order_no, coalesce('=' || item_type, ''))) AS orders, count(*) AS lines, sum(amount) AS total_amount
FROM l JOIN b USING (supplier_id, d) GROUP BY supplier_id, burst
"""


def letter_groups(text: str | Column) -> Column:
    """The distinct runs of three neighbouring characters; a shorter text is its own only one."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1))), lambda i: F.substring(text, i, F.lit(3))))


def similar_texts(texts: DataFrame, least: float = 0.6) -> DataFrame:
    """``(text_a, text_b, similarity, lines_a, lines_b)`` for all pairs of ``(text, lines)`` that share enough letter groups.

    The similarity is the share of common groups among all groups of both. Groups are ordered by how many texts have them,
    rarest first. Two similar texts then share one of their first groups, so only these are joined, and a pair counts at the
    first group that both have. Texts of too different lengths are not compared.
    """
    groups = texts.withColumn("found", letter_groups("text"))
    ranks = groups.select(F.explode("found").alias("group")).groupBy("group").agg(F.count("*").alias("n"))
    ordered = groups.select("text", "lines", F.explode("found").alias("group")).join(ranks, "group").groupBy("text", "lines").agg(
        F.array_sort(F.collect_list(F.struct("n", "group"))).alias("found"))
    size = F.size("found")
    first = F.slice("found", F.lit(1), size - F.ceil(size * F.lit(least) - F.lit(1e-9)).cast("int") + 1)
    index = ordered.select("text", "lines", F.col("found.group").alias("found"), F.explode(first).alias("first"))
    a, b = (index.withColumnsRenamed({c: f"{c}_{side}" for c in ("text", "lines", "found")}) for side in "ab")
    size_a, size_b = F.size("found_a"), F.size("found_b")
    near = (F.col("text_a") < F.col("text_b")) & (F.least(size_a, size_b) >= least * F.greatest(size_a, size_b) - 1e-9)
    pairs = a.join(b, "first").where(near).withColumn("common", F.array_intersect("found_a", "found_b"))
    pairs = pairs.where(F.element_at("common", 1) == F.col("first.group"))
    shared = F.size("common")
    return pairs.withColumn("similarity", shared / (size_a + size_b - shared)).where(F.col("similarity") >= least).select(
        "text_a", "text_b", "similarity", "lines_a", "lines_b")


def similar_expense_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Expense descriptions of the raw extracts that are nearly the same, whatever their case and spacing."""
    text = F.trim(F.regexp_replace(F.lower("expense_desc"), r"(?U)\s+", " "))
    texts = records(csv_lines(spark, folder)).select(text.alias("text")).where(F.length("text") > 0)
    return similar_texts(texts.groupBy("text").agg(F.count("*").alias("lines"))).withColumnsRenamed(
        {"text_a": "description_a", "text_b": "description_b"})
