"""Model building blocks on MLlib: label index, features, a reproducible split, fits and metrics.

* The train/test split hashes each row's values with the seed, so a row lands in the same set however the table
  is partitioned and whenever a stage is recomputed; ``randomSplit`` samples per partition and can move rows
  between sets when a lost partition is rebuilt in a different order.
* Metrics come from one aggregation each: a confusion matrix (one row per label pair) for classification, and
  sums of errors for regression, instead of one pass over the predictions per metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_BUCKETS = 1_000_000


def model_ready(df: DataFrame, cols: Sequence[str], not_nan: Sequence[str]) -> DataFrame:
    """Project to ``cols`` and keep rows where all are non-NULL and the ``not_nan`` columns are not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    for c in not_nan:
        cond = cond & ~F.isnan(c)
    return df.select(*cols).where(cond)


def label_frequencies(df: DataFrame, label: str) -> DataFrame:
    """label, n and label_index: 0 for the most frequent label, ties in ascending label order."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col(label).asc())
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def index_labels(df: DataFrame, label: str, out: str = "label") -> StringIndexerModel:
    """Number labels by falling frequency, ties alphabetically; an unseen label is an error when applied."""
    return StringIndexer(inputCol=label, outputCol=out, stringOrderType="frequencyDesc").fit(df)


def split_flag(cols: Sequence[str], seed: int = 123, train_share: float = 0.7) -> Column:
    """True for the training set: a hash of the seed and the row's values falls below ``train_share``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(SPLIT_BUCKETS))
    return bucket < F.lit(int(round(train_share * SPLIT_BUCKETS)))


def split_train_test(df: DataFrame, cols: Sequence[str], seed: int = 123,
                     train_share: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test rows that together are all of ``df`` (see ``split_flag``)."""
    flag = split_flag(cols, seed, train_share)
    return df.where(flag), df.where(~flag)


def assemble_features(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    """Pack numeric columns, in order and unscaled, into one vector column; a NULL is an error when applied."""
    return VectorAssembler(inputCols=list(cols), outputCol=out)


def tree_pipeline(features: Sequence[str], label: str = "label", seed: int = 123, max_depth: int = 5,
                  max_bins: int = 32, indexer: StringIndexerModel | None = None) -> Pipeline:
    """[label index,] assemble unscaled features, one Gini decision tree."""
    tree = DecisionTreeClassifier(labelCol=label, featuresCol="features", impurity="gini", maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed)
    return Pipeline(stages=([indexer] if indexer else []) + [assemble_features(features), tree])


def linear_pipeline(features: Sequence[str], label: str) -> Pipeline:
    """Ordinary least squares with an intercept, no regularisation, solved through the normal equations."""
    lr = LinearRegression(labelCol=label, featuresCol="features", maxIter=10, regParam=0.0, elasticNetParam=0.0,
                          fitIntercept=True, solver="normal")
    return Pipeline(stages=[assemble_features(features), lr])


def fit_decision_tree(train: DataFrame, features: Sequence[str], indexer: StringIndexerModel, seed: int = 123,
                      max_depth: int = 5, max_bins: int = 32) -> PipelineModel:
    """Fit the index, assemble, tree pipeline on ``train``; the indexer was fitted beforehand on all rows."""
    return tree_pipeline(features, indexer.getOutputCol(), seed, max_depth, max_bins, indexer).fit(train)


def fit_linear_regression(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Fit the assemble, least-squares pipeline on ``train``."""
    return linear_pipeline(features, label).fit(train)


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted pipeline: adds ``features`` and ``prediction`` (and the classifier's label and scores)."""
    return model.transform(rows)


def linear_coefficients(model: PipelineModel) -> tuple[float, list[float]]:
    lr = model.stages[-1]
    return float(lr.intercept), [float(x) for x in lr.coefficients]


def predicted_labels(indexer: StringIndexerModel, predictions: DataFrame, out: str) -> DataFrame:
    """Map predicted label indexes back to the label text."""
    return IndexToString(inputCol="prediction", outputCol=out, labels=indexer.labels).transform(predictions)


def classification_metrics(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, accuracy, weighted_f1 and weighted_recall, weights being the true label shares.

    Precision of a label never predicted is 0, and F1 is 0 when precision and recall are both 0.
    """
    cm = pred.groupBy(F.col(label).alias("_t"), F.col(prediction).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    per_true = cm.groupBy("_t").agg(F.sum("_n").alias("_true_n"),
                                    F.coalesce(F.sum(F.when(F.col("_t") == F.col("_p"), F.col("_n"))), F.lit(0))
                                    .alias("_tp"))
    per_pred = cm.groupBy(F.col("_p").alias("_t")).agg(F.sum("_n").alias("_pred_n"))
    joined = per_true.join(per_pred, "_t", "left")
    precision = F.when(F.col("_pred_n") > 0, F.col("_tp") / F.col("_pred_n")).otherwise(F.lit(0.0))
    recall = F.col("_tp") / F.col("_true_n")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    scored = joined.select("_true_n", "_tp", recall.alias("_recall"), f1.alias("_f1"))
    rows = F.sum("_true_n")
    return scored.agg(rows.cast("bigint").alias("rows"), (F.sum("_tp") / rows).alias("accuracy"),
                      (F.sum(F.col("_true_n") * F.col("_f1")) / rows).alias("weighted_f1"),
                      (F.sum(F.col("_true_n") * F.col("_recall")) / rows).alias("weighted_recall"))


def regression_metrics(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, rmse, r2 (NULL when every label is equal) and mae."""
    err = F.col(prediction) - F.col(label)
    agg = pred.agg(F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("_sse"), F.sum(F.abs(err)).alias("_sae"),
                   (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"))
    return agg.select("rows", F.sqrt(F.col("_sse") / F.col("rows")).alias("rmse"),
                      F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
                      (F.col("_sae") / F.col("rows")).alias("mae"))
