"""Model jobs: predict goods or services with a decision tree, and amounts with least squares.

Input rows come from the line table; the fits and predictions run on MLlib, whose training aggregates histograms
(tree) or the Gram matrix (least squares) per partition, so only model-sized data reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens import schema as S
from procurelens.operators import models as M
from procurelens.session import new_run_dir
from procurelens.sources.tables import purchase_lines

CLASS_FEATURES = ["amount", "order_no", "quantity"]
REGRESSION_FEATURES = ["quantity", "order_no"]
MODEL_COLUMNS = ["amount", "order_no", "quantity", "item_type"]
SEED = 123


def model_ready_lines(lines: DataFrame) -> DataFrame:
    """amount, order_no, quantity and item_type of lines that have all four and no NaN."""
    return M.model_ready(lines, MODEL_COLUMNS, ["amount", "quantity"])


def model_ready_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines usable by the item-type model."""
    return model_ready_lines(purchase_lines(spark, folder))


MODEL_READY_ROWS_SQL = """
SELECT amount, order_no, quantity, item_type FROM purchase_lines
WHERE amount IS NOT NULL AND order_no IS NOT NULL AND quantity IS NOT NULL AND item_type IS NOT NULL
  AND NOT isnan(amount) AND NOT isnan(quantity)
"""


def item_type_index(spark: SparkSession, folder: str) -> DataFrame:
    """Item-type labels numbered from 0 by falling frequency over the model-ready lines, ties alphabetically."""
    return M.label_frequencies(model_ready_rows(spark, folder), "item_type").select("item_type", "n", "label_index")


ITEM_TYPE_INDEX_SQL = f"""
SELECT item_type, n, CAST(row_number() OVER (ORDER BY n DESC, item_type) - 1 AS DOUBLE) AS label_index
FROM (SELECT item_type, count(*) AS n FROM ({MODEL_READY_ROWS_SQL}) GROUP BY item_type)
"""


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every model-ready line with is_train: about 70% training rows, seed 123, the same on every run."""
    return model_ready_rows(spark, folder).withColumn("is_train", M.split_flag(MODEL_COLUMNS, SEED))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, weighted F1 and weighted recall of the rule "a service when quantity equals amount"."""
    rows = model_ready_rows(spark, folder)
    pred = rows.withColumn("_rule", F.when(F.col("quantity") == F.col("amount"), F.lit("S")).otherwise(F.lit("B")))
    return M.classification_metrics(pred, "item_type", "_rule")


def positive_amount_rows(lines: DataFrame) -> DataFrame:
    """amount, quantity and order_no of lines with amount above 0 and the other two present, no NaN."""
    return (M.model_ready(lines, ["amount", "quantity", "order_no"], ["amount", "quantity"])
            .where(F.col("amount") > 0))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE, R-squared and MAE of quantity taken as a prediction of amount, over positive-amount lines."""
    lines = M.model_ready(purchase_lines(spark, folder), ["amount", "quantity"], ["amount", "quantity"])
    return M.regression_metrics(lines.where(F.col("amount") > 0), "amount", "quantity")


REGRESSION_METRICS_SQL = """
SELECT count(*) AS rows, sqrt(avg((quantity - amount) * (quantity - amount))) AS rmse,
       CASE WHEN var_pop(amount) > 0 THEN 1 - sum((quantity - amount) * (quantity - amount))
            / (var_pop(amount) * count(*)) END AS r2,
       avg(abs(quantity - amount)) AS mae
FROM purchase_lines WHERE amount > 0 AND quantity IS NOT NULL
  AND NOT isnan(amount) AND NOT isnan(quantity)
"""


def fit_amount_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of amount on quantity and order number over all positive-amount lines."""
    rows = positive_amount_rows(purchase_lines(spark, folder))
    model = M.linear_pipeline(REGRESSION_FEATURES, "amount").fit(rows)
    intercept, (coef_quantity, coef_order_no) = M.linear_coefficients(model)
    n = rows.count()
    return spark.createDataFrame([(n, intercept, coef_quantity, coef_order_no)],
                                 "rows bigint, intercept double, coef_quantity double, coef_order_no double")


def classify_lines(spark: SparkSession, lines: DataFrame, predictions_path: str | None = None) -> DataFrame:
    """Fit the item-type tree on about 70% of the model-ready lines and score the rest.

    The model-ready lines are persisted for the passes that read them (label index, fit, scoring, counts).
    Labels are indexed on all model-ready lines before the split. The held-out rows with their predicted item
    type are written to ``predictions_path`` when given. Returns one row of counts and metrics.
    """
    rows = model_ready_lines(lines).persist()
    indexer = M.index_labels(rows, "item_type")
    labelled = rows.withColumn("is_train", M.split_flag(MODEL_COLUMNS, SEED))
    train, test = M.split_train_test(rows, MODEL_COLUMNS, SEED)
    model = M.fit_decision_tree(train, CLASS_FEATURES, indexer, seed=SEED)
    scored = M.predicted_labels(indexer, M.score_rows(model, test), "predicted_item_type")
    if predictions_path:
        scored.select(*MODEL_COLUMNS, "predicted_item_type").write.parquet(predictions_path)
    metrics = M.classification_metrics(scored, "label", "prediction").first()
    counts = labelled.agg(F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("test")).first()
    rows.unpersist()
    return spark.createDataFrame(
        [(counts["train"], counts["test"], metrics["accuracy"], metrics["weighted_f1"], metrics["weighted_recall"])],
        "train_rows bigint, test_rows bigint, accuracy double, weighted_f1 double, weighted_recall double")


def classify_item_type(spark: SparkSession, folder: str) -> DataFrame:
    """Decision-tree item-type job with its held-out predictions kept under the work folder."""
    out = f"{new_run_dir(spark, 'classify_item_type')}/predictions"
    return classify_lines(spark, purchase_lines(spark, folder), out)


def regress_lines(spark: SparkSession, lines: DataFrame, predictions_path: str | None = None) -> DataFrame:
    """Fit least squares on about 70% of the positive-amount lines and score the rest; one row of results."""
    rows = positive_amount_rows(lines).withColumn("is_train", M.split_flag(["amount", "quantity", "order_no"], SEED)) \
        .persist()
    train, test = rows.where("is_train"), rows.where(~F.col("is_train"))
    model = M.fit_linear_regression(train, REGRESSION_FEATURES, "amount")
    intercept, (coef_quantity, coef_order_no) = M.linear_coefficients(model)
    scored = M.score_rows(model, test)
    if predictions_path:
        scored.select("amount", "quantity", "order_no", "prediction").write.parquet(predictions_path)
    metrics = M.regression_metrics(scored, "amount", "prediction").first()
    counts = rows.agg(F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("test")).first()
    rows.unpersist()
    return spark.createDataFrame(
        [(counts["train"], counts["test"], intercept, coef_quantity, coef_order_no, metrics["rmse"], metrics["r2"],
          metrics["mae"])],
        "train_rows bigint, test_rows bigint, intercept double, coef_quantity double, coef_order_no double, "
        "rmse double, r2 double, mae double")


def regress_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares amount job with its held-out predictions kept under the work folder."""
    out = f"{new_run_dir(spark, 'regress_amount')}/predictions"
    return regress_lines(spark, purchase_lines(spark, folder), out)


def score_regression_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every positive-amount line with its split flag and the prediction of the model fitted on the training rows."""
    rows = (positive_amount_rows(purchase_lines(spark, folder))
            .withColumn("is_train", M.split_flag(["amount", "quantity", "order_no"], SEED)))
    model = M.linear_pipeline(REGRESSION_FEATURES, "amount").fit(rows.where("is_train"))
    intercept, (coef_quantity, coef_order_no) = M.linear_coefficients(model)
    prediction = F.lit(intercept) + F.lit(coef_quantity) * F.col("quantity") + \
        F.lit(coef_order_no) * F.col("order_no")
    return rows.select("amount", "quantity", "order_no", "is_train", prediction.alias("prediction"))


def flag_item_type_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose recorded item type differs from the tree fitted on all model-ready lines."""
    lines = purchase_lines(spark, folder)
    rows = model_ready_lines(lines)
    indexer = M.index_labels(rows, "item_type")
    model = M.fit_decision_tree(rows, CLASS_FEATURES, indexer, seed=SEED)
    ready = lines.where(F.col("amount").isNotNull() & F.col("order_no").isNotNull() & F.col("quantity").isNotNull()
                        & F.col("item_type").isNotNull() & ~F.isnan("amount") & ~F.isnan("quantity"))
    scored = M.predicted_labels(indexer, model.transform(ready), "predicted_item_type")
    return (scored.where(F.col("predicted_item_type") != F.col("item_type"))
            .select(*S.LINE_COLUMNS, "predicted_item_type"))
