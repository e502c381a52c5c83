"""Controls over purchases and loads: reconciliation, repeated bills, spend down the budget tree, joint purchases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.money import exact_sum
from procurelens.sources.tables import loaded_lines, purchase_lines, read_table


def reconcile(loaded: DataFrame, reported: DataFrame) -> DataFrame:
    """Per cutoff date, what the load target holds, what the reports hold, and where they differ.

    A reported row matches the loaded row whose id and cutoff it has. ``missing_rows`` have no match, ``changed_rows`` no match
    with the same amount, and ``extra_rows`` are reported beyond one per matched row.
    """
    loaded = loaded.select("id", "cutoff_date", "amount")
    reported = reported.select(
        "line_id", F.date_format("cutoff_date", "yyyyMMdd").cast("int").alias("cutoff_date"), F.col("amount").alias("reported"))
    same = F.coalesce(F.abs(F.col("reported") - F.col("amount").cast("double")) < 0.005, F.col("reported").isNull() & F.col("amount").isNull())
    found = reported.withColumnsRenamed({"line_id": "id"}).withColumn("match", F.lit(True))
    lines = loaded.join(found, ["id", "cutoff_date"], "left").groupBy("id", "cutoff_date", "amount").agg(
        F.coalesce(F.bool_or("match"), F.lit(False)).alias("matched"), F.bool_or(same).alias("same"))
    target = lines.groupBy("cutoff_date").agg(
        F.count("*").alias("loaded_rows"), F.sum("amount").cast("decimal(25,2)").alias("loaded_amount"),
        F.count_if(~F.col("matched")).alias("missing_rows"), F.count_if(F.col("matched") & ~F.col("same")).alias("changed_rows"))
    reports = reported.groupBy("cutoff_date").agg(F.count("*").alias("reported_rows"), exact_sum("reported").alias("reported_amount"))
    both = target.unionByName(reports, allowMissingColumns=True).groupBy("cutoff_date").agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("loaded_rows", "reported_rows", "missing_rows", "changed_rows")),
        F.max("loaded_amount").alias("loaded_amount"), F.max("reported_amount").alias("reported_amount"))
    extra = F.col("reported_rows") - F.col("loaded_rows") + F.col("missing_rows")
    return both.select("cutoff_date", "loaded_rows", "loaded_amount", "reported_rows", "reported_amount", "missing_rows",
                       "changed_rows", extra.alias("extra_rows"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every loaded extract reached the reporting table."""
    return reconcile(loaded_lines(spark, folder), read_table(spark, folder, "report_lines"))


LOAD_RECONCILIATION_SQL = """
WITH r AS (SELECT line_id, CAST(strftime(cutoff_date, '%Y%m%d') AS INTEGER) AS cutoff_date, amount FROM report_lines),
l AS (SELECT id, cutoff_date, amount,
        EXISTS (SELECT 1 FROM r WHERE r.line_id = l.id AND r.cutoff_date = l.cutoff_date) AS matched,
        EXISTS (SELECT 1 FROM r WHERE r.line_id = l.id AND r.cutoff_date = l.cutoff_date
                AND (abs(r.amount - l.amount) < 0.005 OR (r.amount IS NULL AND l.amount IS NULL))) AS same
      FROM loaded_lines l),
a AS (SELECT cutoff_date, count(*) AS n, sum(amount) AS amount, count(*) FILTER (WHERE NOT matched) AS missing,
             count(*) FILTER (WHERE matched AND NOT same) AS changed FROM l GROUP BY 1),
b AS (SELECT cutoff_date, count(*) AS n, sum(amount) AS amount FROM r GROUP BY 1)
SELECT coalesce(a.cutoff_date, b.cutoff_date) AS cutoff_date, coalesce(a.n, 0) AS loaded_rows,
       CAST(a.amount AS DECIMAL(25, 2)) AS loaded_amount, coalesce(b.n, 0) AS reported_rows, b.amount AS reported_amount,
       coalesce(missing, 0) AS missing_rows, coalesce(changed, 0) AS changed_rows,
       coalesce(b.n, 0) - (coalesce(a.n, 0) - coalesce(missing, 0)) AS extra_rows
FROM a FULL JOIN b ON a.cutoff_date IS NOT DISTINCT FROM b.cutoff_date
"""


def possible_double_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of the same catalogue group, amount and quantity from one supplier on two or more orders."""
    bill = ["supplier_id", "category_code", "amount", "quantity"]
    lines = purchase_lines(spark, folder).dropna(subset=[*bill[:3], "order_no"]).where((F.col("amount") > 0) & ~F.isnan("amount"))
    bills = lines.groupBy(*bill).agg(
        F.count_distinct("order_no").alias("orders"), F.count("*").alias("lines"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return bills.where("orders > 1").withColumn("excess_amount", F.col("amount") * (F.col("orders") - 1))


POSSIBLE_DOUBLE_BILLING_SQL = """
SELECT supplier_id, category_code, amount, quantity, count(DISTINCT order_no) AS orders, count(*) AS lines,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date, amount * (count(DISTINCT order_no) - 1) AS excess_amount
FROM purchase_lines
WHERE supplier_id IS NOT NULL AND category_code IS NOT NULL AND order_no IS NOT NULL AND amount > 0 AND NOT isnan(amount)
GROUP BY supplier_id, category_code, amount, quantity HAVING count(DISTINCT order_no) > 1
"""

TREE = ["function_name", "program_code", "subprogram_code"]


def spend_by_node(lines: DataFrame) -> DataFrame:
    """Lines and spend of the whole table and of each function, programme and sub-programme, with the share of the node above."""
    figures = [F.count("*").alias("lines"), exact_sum("amount").alias("total_amount")]
    none = [F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in TREE]
    levels = [
        lines.groupBy(*TREE[:level]).agg(*figures).select(F.lit(level).alias("level"), *TREE[:level], *none[level:], "lines", "total_amount")
        for level in range(len(TREE) + 1)
    ]
    nodes = reduce(DataFrame.unionByName, levels)
    above = reduce(DataFrame.unionByName, levels[:-1]).select(
        (F.col("level") + 1).alias("_level"), *(F.col(c).alias(f"_{c}") for c in TREE[:-1]), F.col("total_amount").alias("_total"))
    under = F.col("level") == F.col("_level")
    for depth, c in enumerate(TREE[:-1], 2):  # a node shares the columns of the node above it
        under = under & F.when(F.col("level") >= depth, F.col(c)).eqNullSafe(F.col(f"_{c}"))
    share = F.when(F.col("_total") != 0, F.col("total_amount") / F.col("_total"))
    return nodes.join(above, under, "left").select("level", *TREE, "lines", "total_amount", share.alias("share_of_parent"))


def budget_spend_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Spend down the budget tree, with subtotals."""
    return spend_by_node(purchase_lines(spark, folder))


BUDGET_SPEND_ROLLUP_SQL = """
WITH n AS (
  SELECT 0 AS level, NULL AS f, NULL AS p, NULL AS s, count(*) AS lines, sum(amount) AS total FROM purchase_lines
  UNION ALL SELECT 1, function_name, NULL, NULL, count(*), sum(amount) FROM purchase_lines GROUP BY function_name
  UNION ALL SELECT 2, function_name, program_code, NULL, count(*), sum(amount) FROM purchase_lines GROUP BY function_name, program_code
  UNION ALL SELECT 3, function_name, program_code, subprogram_code, count(*), sum(amount) FROM purchase_lines
            GROUP BY function_name, program_code, subprogram_code)
SELECT n.level, n.f AS function_name, n.p AS program_code, n.s AS subprogram_code, n.lines, n.total AS total_amount,
       n.total / nullif(u.total, 0) AS share_of_parent
FROM n LEFT JOIN n u ON u.level = n.level - 1 AND (u.level < 1 OR u.f IS NOT DISTINCT FROM n.f)
  AND (u.level < 2 OR u.p IS NOT DISTINCT FROM n.p)
"""


def categories_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of catalogue groups on the same order, with how much more often than chance they meet.

    An order lists each of its groups once, and the catalogue bounds how many that can be.
    """
    lines = purchase_lines(spark, folder).dropna(subset=["order_no", "item_type", "category_code"])
    orders = lines.groupBy("item_type", "order_no").agg(F.array_sort(F.collect_set("category_code")).alias("found"))
    totals = orders.groupBy("item_type").agg(F.count("*").alias("all_orders"))
    single = orders.select("item_type", F.explode("found").alias("category")).groupBy("item_type", "category").agg(F.count("*").alias("n"))
    first = orders.select("item_type", "found", F.posexplode("found").alias("place", "category_a"))
    later = F.slice("found", F.col("place") + 2, F.size("found"))
    pairs = first.select("item_type", "category_a", F.explode(later).alias("category_b"))
    pairs = pairs.groupBy("item_type", "category_a", "category_b").agg(F.count("*").alias("orders"))
    for side in "ab":
        pairs = pairs.join(single.withColumnsRenamed({"category": f"category_{side}", "n": f"orders_{side}"}), ["item_type", f"category_{side}"])
    lift = F.col("orders") * F.col("all_orders") / (F.col("orders_a") * F.col("orders_b"))
    return pairs.join(totals, "item_type").select("item_type", "category_a", "category_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


CATEGORIES_BOUGHT_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT item_type, order_no, category_code AS c FROM purchase_lines
           WHERE item_type IS NOT NULL AND order_no IS NOT NULL AND category_code IS NOT NULL),
n AS (SELECT item_type, c, count(*) AS n FROM c GROUP BY ALL),
t AS (SELECT item_type, count(DISTINCT order_no) AS t FROM c GROUP BY ALL),
p AS (SELECT a.item_type, a.c AS category_a, b.c AS category_b, count(*) AS orders
      FROM c a JOIN c b ON a.item_type = b.item_type AND a.order_no = b.order_no AND a.c < b.c GROUP BY ALL)
SELECT p.*, a.n AS orders_a, b.n AS orders_b, orders * t / (a.n * b.n) AS lift
FROM p JOIN n a ON a.item_type = p.item_type AND a.c = category_a JOIN n b ON b.item_type = p.item_type AND b.c = category_b
JOIN t ON t.item_type = p.item_type
"""
