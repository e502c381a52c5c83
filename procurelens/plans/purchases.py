"""Reports over the reporting table of order lines (``purchase_lines``).

Every job is a function of ``(spark, folder)`` that reads the table from ``folder`` and returns a lazy DataFrame.
Where the result can be stated in SQL, the statement sits next to the job as ``<NAME>_SQL``; it is written for any
engine that has the table registered as ``purchase_lines`` and is what the tests compare the job with.

Money is summed exactly (see ``functions.money``), so totals do not depend on how the table is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelens import schema as S
from procurelens.functions.money import combine_parts, exact_sum, money_parts
from procurelens.operators import reports as R
from procurelens.operators.duplicates import distinct_rows, repeated_rows
from procurelens.operators.pairs import later_order_pair_counts, later_order_pairs
from procurelens.operators.prefix import group_prefix_sums
from procurelens.operators.sketches import approx_distinct_by, approx_quantiles_by, lower_median_by
from procurelens.sources.tables import purchase_lines

LINE_COLS = ", ".join(S.LINE_COLUMNS)


def _month(c: str = "order_date"):
    return F.trunc(F.col(c).cast("date"), "month")


def _order_key_present():
    return F.col("order_no").isNotNull() & F.col("item_type").isNotNull()


# ---------------------------------------------------------------- steps of the spending report script


def order_date_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Order date, order number and amount of every line, repeated lines kept."""
    return R.select_columns(purchase_lines(spark, folder), ["order_date", "order_no", "amount"])


ORDER_DATE_AMOUNTS_SQL = "SELECT order_date, order_no, amount FROM purchase_lines"


def lines_above_10000(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with amount strictly above 10,000 (NULL dropped, NaN kept), all columns."""
    return R.filter_above(purchase_lines(spark, folder), "amount", 10000)


LINES_ABOVE_10000_SQL = "SELECT * FROM purchase_lines WHERE amount > 10000"


def lines_by_amount_desc(spark: SparkSession, folder: str) -> DataFrame:
    """All lines, largest amount first, NULL amounts last."""
    return R.sort_rows(purchase_lines(spark, folder), "amount", descending=True)


LINES_BY_AMOUNT_DESC_SQL = "SELECT * FROM purchase_lines ORDER BY amount DESC NULLS LAST"


def count_by_item_type(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per item type, the NULL type included."""
    return R.count_by(purchase_lines(spark, folder), "item_type", "n")


COUNT_BY_ITEM_TYPE_SQL = "SELECT item_type, count(*) AS n FROM purchase_lines GROUP BY item_type"


def mean_amount_by_item_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean amount per item type, the NULL type included."""
    return R.mean_by(purchase_lines(spark, folder), "item_type", "amount", "mean_amount")


MEAN_AMOUNT_BY_ITEM_TYPE_SQL = "SELECT item_type, avg(amount) AS mean_amount FROM purchase_lines GROUP BY item_type"


def amount_stats_by_funding_source(spark: SparkSession, folder: str) -> DataFrame:
    """Max, min, mean, total amount and line count per funding source, in one pass."""
    return R.stats_by(purchase_lines(spark, folder), "funding_source", "amount")


AMOUNT_STATS_BY_FUNDING_SOURCE_SQL = """
SELECT funding_source, max(amount) AS amount_max, min(amount) AS amount_min, avg(amount) AS amount_mean,
       sum(amount) AS amount_total, count(*) AS rows
FROM purchase_lines GROUP BY funding_source
"""


def top10_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The ten lines with the largest non-NULL amounts; ties at the cut settled by order number, date and type."""
    df = purchase_lines(spark, folder).where(F.col("amount").isNotNull())
    return (df.select("order_date", "order_no", "amount", "item_type")
            .orderBy(F.col("amount").desc(), F.col("order_no").asc_nulls_first(),
                     F.col("order_date").asc_nulls_first(), F.col("item_type").asc_nulls_first())
            .limit(10))


TOP10_AMOUNTS_SQL = """
SELECT order_date, order_no, amount, item_type FROM purchase_lines WHERE amount IS NOT NULL
ORDER BY amount DESC, order_no ASC NULLS FIRST, order_date ASC NULLS FIRST, item_type ASC NULLS FIRST LIMIT 10
"""


def first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any 20 lines, unchanged, in no particular order."""
    return R.first_rows(purchase_lines(spark, folder), 20)


# ---------------------------------------------------------------- statements of the SQL report script


def later_order_pairs_sample(spark: SparkSession, folder: str) -> DataFrame:
    """15 pairs of lines of one supplier: the first above 5,000, the second of a higher order number."""
    return later_order_pairs(purchase_lines(spark, folder), 15)


def later_order_pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier, how many such pairs exist, counted without building them."""
    return later_order_pair_counts(purchase_lines(spark, folder))


LATER_ORDER_PAIR_COUNTS_SQL = """
SELECT a.supplier_id, count(*) AS pairs
FROM purchase_lines a JOIN purchase_lines b ON a.supplier_id = b.supplier_id AND a.order_no < b.order_no
WHERE a.amount > 5000
GROUP BY a.supplier_id
"""


def ranked_item_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per non-NULL item type, largest count first."""
    return R.ranked_counts(purchase_lines(spark, folder), "item_type", "total")


RANKED_ITEM_TYPE_COUNTS_SQL = """
SELECT item_type, count(*) AS total FROM purchase_lines WHERE item_type IS NOT NULL
GROUP BY item_type ORDER BY total DESC
"""


def top20_above_10000(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 lines above 10,000 by amount descending then order number ascending (NULL first)."""
    order = [F.col("amount").desc(), F.col("order_no").asc_nulls_first(), F.col("supplier_id").asc_nulls_first(),
             F.col("item_type").asc_nulls_first()]
    return R.top_k_multi(purchase_lines(spark, folder), order, 20, ["supplier_id", "order_no", "amount", "item_type"],
                         where=F.col("amount") > 10000)


TOP20_ABOVE_10000_SQL = """
SELECT supplier_id, order_no, amount, item_type FROM purchase_lines WHERE amount > 10000
ORDER BY amount DESC, order_no ASC NULLS FIRST, supplier_id ASC NULLS FIRST, item_type ASC NULLS FIRST LIMIT 20
"""


# ---------------------------------------------------------------- table profile and repeated rows


def profile_line_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each column with its position, type and non-NULL count, and the table's row count."""
    return R.profile_columns(purchase_lines(spark, folder))


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct line."""
    return distinct_rows(purchase_lines(spark, folder))


DISTINCT_LINES_SQL = "SELECT DISTINCT * FROM purchase_lines"


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines occurring more than once, identical in all 18 columns, with their number of copies."""
    return repeated_rows(purchase_lines(spark, folder), "copies")


REPEATED_LINES_SQL = f"""
SELECT {LINE_COLS}, count(*) AS copies FROM purchase_lines GROUP BY ALL HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- spending by supplier, order, month and class


def supplier_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: first and last order date, active months, and distinct (order number, item type) orders."""
    df = purchase_lines(spark, folder).where(F.col("supplier_id").isNotNull())
    return df.groupBy("supplier_id").agg(
        F.min("order_date").cast("date").alias("first_order_date"),
        F.max("order_date").cast("date").alias("last_order_date"),
        F.count_distinct(_month()).alias("active_months"),
        F.count_distinct("order_no", "item_type").alias("orders"),
    )


SUPPLIER_ACTIVITY_SPAN_SQL = """
SELECT supplier_id, CAST(min(order_date) AS DATE) AS first_order_date, CAST(max(order_date) AS DATE) AS last_order_date,
       count(DISTINCT date_trunc('month', order_date)) AS active_months,
       count(DISTINCT CASE WHEN order_no IS NOT NULL AND item_type IS NOT NULL THEN (order_no, item_type) END) AS orders
FROM purchase_lines WHERE supplier_id IS NOT NULL GROUP BY supplier_id
"""


def lines_by_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract cutoff date: lines, order-date range and amount total; late lines show as old order dates."""
    df = purchase_lines(spark, folder)
    return (df.groupBy("cutoff_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("order_date").alias("min_order_date"),
                 F.max("order_date").alias("max_order_date"), exact_sum("amount").alias("total_amount"))
            .orderBy(F.col("cutoff_date").asc_nulls_last()))


LINES_BY_CUTOFF_SQL = """
SELECT cutoff_date, count(*) AS lines, min(order_date) AS min_order_date, max(order_date) AS max_order_date,
       sum(amount) AS total_amount
FROM purchase_lines GROUP BY cutoff_date ORDER BY cutoff_date NULLS LAST
"""


def goods_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month: spend on goods, on services, on anything else, and the goods share of goods + services."""
    df = purchase_lines(spark, folder).where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    item = F.col("item_type")
    agg = (df.groupBy(_month().alias("month"))
           .agg(exact_sum(F.when(item == "B", F.col("amount"))).alias("goods_amount"),
                exact_sum(F.when(item == "S", F.col("amount"))).alias("services_amount"),
                exact_sum(F.when(item.isNull() | ~item.isin("B", "S"), F.col("amount"))).alias("other_amount")))
    goods, services = (F.coalesce(c, F.lit(0.0)) for c in ("goods_amount", "services_amount"))
    return (agg.withColumn("goods_share", F.when(goods + services != 0, goods / (goods + services)))
            .orderBy("month"))


GOODS_SHARE_BY_MONTH_SQL = """
SELECT month, goods_amount, services_amount, other_amount,
       coalesce(goods_amount, 0) / nullif(coalesce(goods_amount, 0) + coalesce(services_amount, 0), 0) AS goods_share
FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         sum(amount) FILTER (WHERE item_type = 'B') AS goods_amount,
         sum(amount) FILTER (WHERE item_type = 'S') AS services_amount,
         sum(amount) FILTER (WHERE item_type IS NULL OR item_type NOT IN ('B', 'S')) AS other_amount
  FROM purchase_lines WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1
) ORDER BY month
"""


def order_supplier_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders (order number, item type) whose lines name two or more suppliers or order dates."""
    df = purchase_lines(spark, folder).where(_order_key_present())
    agg = df.groupBy("order_no", "item_type").agg(
        F.count_distinct("supplier_id").alias("suppliers"), F.count_distinct("order_date").alias("order_dates"),
        F.count(F.lit(1)).alias("lines"))
    return agg.where((F.col("suppliers") >= 2) | (F.col("order_dates") >= 2))


ORDER_SUPPLIER_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT order_no, item_type, count(DISTINCT supplier_id) AS suppliers, count(DISTINCT order_date) AS order_dates,
         count(*) AS lines
  FROM purchase_lines WHERE order_no IS NOT NULL AND item_type IS NOT NULL GROUP BY order_no, item_type
) WHERE suppliers >= 2 OR order_dates >= 2
"""


def expense_code_description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Expense classes recorded with two or more descriptions, listed in byte order, with their line counts."""
    df = purchase_lines(spark, folder).where(F.col("expense_code").isNotNull() & F.col("expense_desc").isNotNull())
    per_desc = df.groupBy("expense_code", "expense_desc").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_desc.groupBy("expense_code").agg(
        F.array_sort(F.collect_list("expense_desc")).alias("descriptions"), F.sum("_n").alias("lines"))
    return agg.where(F.size("descriptions") >= 2)


EXPENSE_CODE_DESCRIPTION_CONFLICTS_SQL = """
SELECT expense_code, list_sort(list(DISTINCT expense_desc)) AS descriptions, count(*) AS lines
FROM purchase_lines WHERE expense_code IS NOT NULL AND expense_desc IS NOT NULL
GROUP BY expense_code HAVING count(DISTINCT expense_desc) >= 2
"""


def supplier_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: lines, orders, total spend, spend on goods and the goods share."""
    df = purchase_lines(spark, folder).where(F.col("supplier_id").isNotNull())
    agg = df.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_no", "item_type").alias("orders"),
        exact_sum("amount").alias("total_amount"),
        F.coalesce(exact_sum(F.when(F.col("item_type") == "B", F.col("amount"))), F.lit(0.0)).alias("goods_amount"))
    share = F.when(F.col("total_amount") != 0, F.col("goods_amount") / F.col("total_amount"))
    return agg.withColumn("goods_share", share)


SUPPLIER_SPEND_TOTALS_SQL = """
SELECT *, CASE WHEN total_amount <> 0 THEN goods_amount / total_amount END AS goods_share FROM (
  SELECT supplier_id, count(*) AS lines,
         count(DISTINCT CASE WHEN order_no IS NOT NULL AND item_type IS NOT NULL THEN (order_no, item_type) END)
           AS orders,
         sum(amount) AS total_amount, coalesce(sum(amount) FILTER (WHERE item_type = 'B'), 0) AS goods_amount
  FROM purchase_lines WHERE supplier_id IS NOT NULL GROUP BY supplier_id)
"""


def top_suppliers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 suppliers with the largest total amount, ranked, ties by supplier number."""
    df = purchase_lines(spark, folder).where(F.col("supplier_id").isNotNull() & F.col("amount").isNotNull())
    totals = df.groupBy("supplier_id").agg(exact_sum("amount").alias("total_amount"),
                                           F.count(F.lit(1)).alias("lines"))
    ranked = R.ranked_top(totals, [F.col("total_amount").desc(), F.col("supplier_id").asc()], 20)
    return ranked.select("rank", "supplier_id", "total_amount", "lines")


TOP_SUPPLIERS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, supplier_id) AS INTEGER) AS rank, supplier_id,
       total_amount, lines
FROM (SELECT supplier_id, sum(amount) AS total_amount, count(*) AS lines FROM purchase_lines
      WHERE supplier_id IS NOT NULL AND amount IS NOT NULL GROUP BY supplier_id)
ORDER BY rank LIMIT 20
"""


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines rolled up to orders (order number, item type): date, supplier, suppliers, lines and total."""
    df = purchase_lines(spark, folder).where(_order_key_present())
    return df.groupBy("order_no", "item_type").agg(
        F.min("order_date").alias("order_date"), F.min("supplier_id").alias("supplier_id"),
        F.count_distinct("supplier_id").alias("suppliers"), F.count(F.lit(1)).alias("lines"),
        exact_sum("amount").alias("total_amount"))


ORDER_TOTALS_SQL = """
SELECT order_no, item_type, min(order_date) AS order_date, min(supplier_id) AS supplier_id,
       count(DISTINCT supplier_id) AS suppliers, count(*) AS lines, sum(amount) AS total_amount
FROM purchase_lines WHERE order_no IS NOT NULL AND item_type IS NOT NULL GROUP BY order_no, item_type
"""


def monthly_spend_by_funding_source(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and total amount per order month and funding source."""
    df = purchase_lines(spark, folder).where(F.col("order_date").isNotNull())
    return df.groupBy(_month().alias("month"), "funding_source").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("amount").alias("total_amount"))


MONTHLY_SPEND_BY_FUNDING_SOURCE_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, funding_source, count(*) AS lines,
       sum(amount) AS total_amount
FROM purchase_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
"""


def spend_by_expense_code(spark: SparkSession, folder: str) -> DataFrame:
    """Per expense class: its most common description (ties to the smallest), lines, total and mean amount.

    The table is first rolled up per (class, description); the second aggregation then runs on that much
    smaller table and picks the description with the largest count, then the smallest text.
    """
    df = purchase_lines(spark, folder)
    per_desc = df.groupBy("expense_code", "expense_desc").agg(
        F.count(F.lit(1)).alias("_lines"), exact_sum("amount").alias("_total"), F.count("amount").alias("_amounts"))
    best = F.min(F.when(F.col("expense_desc").isNotNull(),
                        F.struct((-F.col("_lines")).alias("k"), F.col("expense_desc").alias("d"))))
    agg = per_desc.groupBy("expense_code").agg(
        best.alias("_best"), F.sum("_lines").alias("lines"), exact_sum("_total").alias("total_amount"),
        F.sum("_amounts").alias("_amounts"))
    return agg.select("expense_code", F.col("_best.d").alias("expense_desc"), F.col("lines").cast("bigint"),
                      "total_amount",
                      F.when(F.col("_amounts") > 0, F.col("total_amount") / F.col("_amounts")).alias("mean_amount"))


SPEND_BY_EXPENSE_CODE_SQL = """
WITH d AS (
  SELECT expense_code, expense_desc, count(*) AS n FROM purchase_lines WHERE expense_desc IS NOT NULL GROUP BY 1, 2),
best AS (
  SELECT expense_code, expense_desc FROM (
    SELECT *, row_number() OVER (PARTITION BY expense_code ORDER BY n DESC, expense_desc) AS r FROM d) WHERE r = 1)
SELECT t.expense_code, b.expense_desc, t.lines, t.total_amount, t.mean_amount
FROM (SELECT expense_code, count(*) AS lines, sum(amount) AS total_amount, avg(amount) AS mean_amount
      FROM purchase_lines GROUP BY expense_code) t
LEFT JOIN best b ON t.expense_code IS NOT DISTINCT FROM b.expense_code
"""


def spend_by_function_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, total amount and zero-amount lines per budget function and item type."""
    df = purchase_lines(spark, folder)
    return df.groupBy("function_name", "item_type").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("amount").alias("total_amount"),
        F.count_if(F.col("amount") == 0).alias("zero_lines"))


SPEND_BY_FUNCTION_AND_TYPE_SQL = """
SELECT function_name, item_type, count(*) AS lines, sum(amount) AS total_amount,
       count(*) FILTER (WHERE amount = 0) AS zero_lines
FROM purchase_lines GROUP BY 1, 2
"""


def daily_running_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per order date and the running total since the first day.

    The running total runs over the per-day table, one row per calendar day, which is small enough for a
    single ordered window whatever the size of the line table.
    """
    df = purchase_lines(spark, folder).where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    cents, rest, odd = money_parts("amount")
    days = df.groupBy(F.col("order_date").cast("date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("day_lines"), cents.alias("_cents"), rest.alias("_rest"), odd.alias("_odd"))
    running = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return (days.select("order_date", "day_lines",
                        combine_parts(F.col("_cents"), F.col("_rest"), F.col("_odd")).alias("day_amount"),
                        combine_parts(F.sum("_cents").over(running), F.sum("_rest").over(running),
                                      F.sum("_odd").over(running)).alias("running_amount"))
            .orderBy("order_date"))


DAILY_RUNNING_SPEND_SQL = """
SELECT order_date, day_lines, day_amount, sum(day_amount) OVER (ORDER BY order_date) AS running_amount FROM (
  SELECT CAST(order_date AS DATE) AS order_date, count(*) AS day_lines, sum(amount) AS day_amount
  FROM purchase_lines WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1)
ORDER BY order_date
"""


def top_suppliers_per_function(spark: SparkSession, folder: str) -> DataFrame:
    """The five suppliers with the largest spend within each budget function.

    The rank filter lets Spark insert a per-partition group limit before the shuffle, so at most five rows per
    function and partition move, however many suppliers a function has.
    """
    df = purchase_lines(spark, folder).where(
        F.col("function_name").isNotNull() & F.col("supplier_id").isNotNull() & F.col("amount").isNotNull())
    totals = df.groupBy("function_name", "supplier_id").agg(exact_sum("amount").alias("total_amount"))
    w = Window.partitionBy("function_name").orderBy(F.col("total_amount").desc(), F.col("supplier_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
    return ranked.select("function_name", F.col("rank").cast("int"), "supplier_id", "total_amount")


TOP_SUPPLIERS_PER_FUNCTION_SQL = """
SELECT function_name, CAST(rank AS INTEGER) AS rank, supplier_id, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY function_name ORDER BY total_amount DESC, supplier_id) AS rank FROM (
    SELECT function_name, supplier_id, sum(amount) AS total_amount FROM purchase_lines
    WHERE function_name IS NOT NULL AND supplier_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""


def amount_outliers_by_expense_code(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose amount is more than ten times the lower median amount of their expense class (median > 0)."""
    df = purchase_lines(spark, folder)
    medians = lower_median_by(df, "expense_code", "amount", "median_amount").where(F.col("median_amount") > 0)
    joined = df.join(medians, "expense_code")
    return (joined.where(F.col("amount") > F.col("median_amount") * 10)
            .select(*S.LINE_COLUMNS, "median_amount"))


AMOUNT_OUTLIERS_BY_EXPENSE_CODE_SQL = f"""
WITH ranked AS (
  SELECT expense_code, amount, row_number() OVER (PARTITION BY expense_code ORDER BY amount) AS pos,
         count(*) OVER (PARTITION BY expense_code) AS n
  FROM purchase_lines WHERE expense_code IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)),
medians AS (SELECT expense_code, amount AS median_amount FROM ranked WHERE pos = CAST(ceil(n / 2.0) AS BIGINT))
SELECT {", ".join("p." + c for c in S.LINE_COLUMNS)}, m.median_amount
FROM purchase_lines p JOIN medians m ON p.expense_code = m.expense_code
WHERE m.median_amount > 0 AND p.amount > 10 * m.median_amount
"""


def approx_distinct_suppliers_by_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and an estimate of distinct suppliers per funding source (HyperLogLog++, about 1% error)."""
    df = purchase_lines(spark, folder)
    return approx_distinct_by(df, "funding_source", "supplier_id", 0.01, "lines", "suppliers_estimate")


def approx_amount_quantiles_by_item_type(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and estimated quartile, median, 90th and 99th percentile of amounts per item type."""
    df = purchase_lines(spark, folder)
    return approx_quantiles_by(df, "item_type", "amount", [0.25, 0.5, 0.9, 0.99], ["q25", "q50", "q90", "q99"])


def supplier_spend_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How concentrated spending is: suppliers by falling total spend, with the cumulative share of all spend.

    Per supplier (non-NULL supplier and amount): rank (1 = largest total, ties by supplier number), total_amount,
    share of the grand total, and cumulative_share up to and including this supplier. The running total uses
    range-partitioned prefix sums over the per-supplier table, so no single task orders all suppliers.
    """
    df = purchase_lines(spark, folder).where(F.col("supplier_id").isNotNull() & F.col("amount").isNotNull())
    totals = (df.groupBy("supplier_id")
              .agg(exact_sum("amount").cast("decimal(38,12)").alias("_exact"))
              .withColumn("_all", F.lit(1)).withColumn("_neg", -F.col("_exact"))
              .withColumn("_one", F.lit(1)))
    placed = group_prefix_sums(totals, ["_all"], ["_neg", "supplier_id"], ["_exact", "_one"])
    grand = totals.agg(F.sum("_exact")).first()[0]
    if not grand:
        return placed.select((F.col("_one_before") + 1).cast("int").alias("rank"), "supplier_id",
                             F.col("_exact").cast("double").alias("total_amount"),
                             F.lit(None).cast("double").alias("share"),
                             F.lit(None).cast("double").alias("cumulative_share"))
    share = F.col("_exact").cast("double") / F.lit(float(grand))
    cumulative = (F.col("_exact_before") + F.col("_exact")).cast("double") / F.lit(float(grand))
    return placed.select((F.col("_one_before") + 1).cast("int").alias("rank"), "supplier_id",
                         F.col("_exact").cast("double").alias("total_amount"), share.cast("double").alias("share"),
                         cumulative.cast("double").alias("cumulative_share"))


SUPPLIER_SPEND_CONCENTRATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t DESC, supplier_id) AS INTEGER) AS rank, supplier_id, t AS total_amount,
       t / sum(t) OVER () AS share,
       sum(t) OVER (ORDER BY t DESC, supplier_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(t) OVER ()
         AS cumulative_share
FROM (SELECT supplier_id, sum(amount) AS t FROM purchase_lines
      WHERE supplier_id IS NOT NULL AND amount IS NOT NULL GROUP BY supplier_id)
"""


def split_order_suspects(spark: SparkSession, folder: str, threshold: float = 10000.0,
                         near: float = 0.9) -> DataFrame:
    """Supplier-days with two or more orders just under a purchase threshold that together reach it.

    A common check on public buying: one purchase split into several orders, each kept below the amount that
    would need a tender. Orders are (order number, item type) roll-ups with a supplier and a date; an order is near
    the threshold when its total lies in [near * threshold, threshold). Output per (supplier_id, order_date):
    orders (near-threshold orders that day) and combined_amount, kept when there are at least two and together
    they reach the threshold.
    """
    df = purchase_lines(spark, folder).where(_order_key_present())
    orders = df.groupBy("order_no", "item_type").agg(
        F.min("supplier_id").alias("supplier_id"), F.min("order_date").cast("date").alias("order_date"),
        exact_sum("amount").alias("total"))
    near_orders = orders.where(F.col("supplier_id").isNotNull() & F.col("order_date").isNotNull()
                               & (F.col("total") >= near * threshold) & (F.col("total") < threshold))
    days = near_orders.groupBy("supplier_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("total").alias("combined_amount"))
    return days.where((F.col("orders") >= 2) & (F.col("combined_amount") >= threshold))


SPLIT_ORDER_SUSPECTS_SQL = """
SELECT supplier_id, order_date, count(*) AS orders, sum(total) AS combined_amount FROM (
  SELECT min(supplier_id) AS supplier_id, CAST(min(order_date) AS DATE) AS order_date, sum(amount) AS total
  FROM purchase_lines WHERE order_no IS NOT NULL AND item_type IS NOT NULL GROUP BY order_no, item_type)
WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL AND total >= 9000 AND total < 10000
GROUP BY supplier_id, order_date HAVING count(*) >= 2 AND sum(total) >= 10000
"""


def supplier_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How concentrated each supplier's sales are on one catalogue group.

    Per supplier (lines with supplier and amount): total_amount, categories (distinct non-null category codes),
    top_category (the code with the largest spend, ties to the smallest code) and top_share, its share of the
    supplier's total (null when the total is 0). A supplier billing across many unrelated groups stands out with
    a low top_share. Two aggregations: per (supplier, code), then per supplier over that much smaller table.
    """
    df = purchase_lines(spark, folder).where(F.col("supplier_id").isNotNull() & F.col("amount").isNotNull())
    per_code = df.groupBy("supplier_id", "category_code").agg(exact_sum("amount").alias("_spend"))
    top = F.min(F.when(F.col("category_code").isNotNull(),
                       F.struct((-F.col("_spend")).alias("s"), F.col("category_code").alias("c"))))
    per_supplier = per_code.groupBy("supplier_id").agg(
        exact_sum("_spend").alias("total_amount"), F.count("category_code").alias("categories"), top.alias("_top"))
    share = F.when(F.col("total_amount") != 0, -F.col("_top.s") / F.col("total_amount"))
    return per_supplier.select("supplier_id", "total_amount", "categories",
                               F.col("_top.c").alias("top_category"), share.alias("top_share"))


SUPPLIER_CATEGORY_MIX_SQL = """
WITH per_code AS (
  SELECT supplier_id, category_code, sum(amount) AS spend FROM purchase_lines
  WHERE supplier_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2),
top AS (
  SELECT supplier_id, category_code, spend FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY spend DESC, category_code) AS r
    FROM per_code WHERE category_code IS NOT NULL) WHERE r = 1)
SELECT p.supplier_id, sum(p.spend) AS total_amount, count(p.category_code) AS categories,
       any_value(t.category_code) AS top_category,
       CASE WHEN sum(p.spend) <> 0 THEN any_value(t.spend) / sum(p.spend) END AS top_share
FROM per_code p LEFT JOIN top t ON p.supplier_id = t.supplier_id
GROUP BY p.supplier_id
"""
