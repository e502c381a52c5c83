"""Models: metrics against MLlib's evaluators and known values, least squares against the closed form."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from procurelens.operators import models as M
from procurelens.plans import models as Mo
from procurelens.plans import standin as St
from tests.helpers import assert_matches_sql, sql_rows


@pytest.mark.parametrize("job,sql", [("model_ready_rows", "MODEL_READY_ROWS_SQL"),
                                     ("item_type_index", "ITEM_TYPE_INDEX_SQL"),
                                     ("regression_metrics", "REGRESSION_METRICS_SQL")])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(getattr(Mo, job)(spark, folder), folder, getattr(Mo, sql))


def test_confusion_counts_reproduce_known_scores(spark):
    pairs = [(0.0, 0.0)] * 903 + [(0.0, 1.0)] + [(1.0, 1.0)] * 122
    df = spark.createDataFrame(pairs, "label double, prediction double")
    m = M.classification_metrics(df, "label", "prediction").first()
    assert m.accuracy == pytest.approx(0.9990253411306043, abs=1e-15)
    assert m.weighted_f1 == pytest.approx(0.9990270605405565, abs=1e-15)
    assert m.weighted_recall == pytest.approx(0.9990253411306043, abs=1e-15)


def test_classification_metrics_equal_mllib(spark, sf001):
    rows = Mo.model_ready_rows(spark, sf001)
    pred = rows.select((F.col("item_type") == "S").cast("double").alias("label"),
                       (F.col("quantity") == F.col("amount")).cast("double").alias("prediction"))
    ours = Mo.classification_metrics(spark, sf001).first()
    for metric, value in [("accuracy", ours.accuracy), ("f1", ours.weighted_f1),
                          ("weightedRecall", ours.weighted_recall)]:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert value == pytest.approx(ev.evaluate(pred), rel=1e-12)
    assert ours.weighted_recall == pytest.approx(ours.accuracy, rel=1e-15)


def test_regression_metrics_known_and_mllib(spark, sf001):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (6.0, 4.0)], "label double, prediction double")
    m = M.regression_metrics(df, "label", "prediction").first()
    assert (m.rmse, m.r2, m.mae) == (pytest.approx(math.sqrt(1.5)), pytest.approx(4 / 7), pytest.approx(1.0))
    rows = Mo.positive_amount_rows(spark.read.parquet(f"{sf001}/purchase_lines.parquet"))
    ours = M.regression_metrics(rows, "amount", "quantity").first()
    for metric, value in [("rmse", ours.rmse), ("r2", ours.r2), ("mae", ours.mae)]:
        ev = RegressionEvaluator(labelCol="amount", predictionCol="quantity", metricName=metric)
        assert value == pytest.approx(ev.evaluate(rows), rel=1e-9)


def closed_form(folder, where):
    v = sql_rows(folder, f"""
        SELECT var_pop(quantity), var_pop(order_no), covar_pop(quantity, order_no), covar_pop(quantity, amount),
               covar_pop(order_no, amount), avg(amount), avg(quantity), avg(order_no), count(*)
        FROM purchase_lines WHERE {where}""")[0]
    va, vb, cab, cay, cby, my, ma, mb, n = v
    d = va * vb - cab ** 2
    wa = (cay * vb - cby * cab) / d
    wb = (cby * va - cay * cab) / d
    return my - wa * ma - wb * mb, wa, wb, n


POSITIVE = ("amount > 0 AND quantity IS NOT NULL AND order_no IS NOT NULL AND NOT isnan(amount) "
            "AND NOT isnan(quantity)")


def test_fit_equals_closed_form(spark, sf001):
    fit = Mo.fit_amount_regression(spark, sf001).first()
    w0, wa, wb, n = closed_form(sf001, POSITIVE)
    assert fit.rows == n
    assert (fit.intercept, fit.coef_quantity, fit.coef_order_no) == (
        pytest.approx(w0, rel=1e-6), pytest.approx(wa, rel=1e-6), pytest.approx(wb, rel=1e-6))


def test_split_is_stable_and_near_seventy_percent(spark, sf001):
    a = Mo.train_test_split(spark, sf001)
    b = Mo.train_test_split(spark, sf001).repartition(3)
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert abs(share - 0.7) <= 0.01


def test_regress_amount_fits_its_training_rows(spark, sf001):
    out = Mo.regress_amount(spark, sf001).first()
    scored = Mo.score_regression_all(spark, sf001)
    train = scored.where("is_train")
    n_train, n_all = train.count(), scored.count()
    assert (out.train_rows, out.train_rows + out.test_rows) == (n_train, n_all)
    assert 0.68 <= n_train / n_all <= 0.72
    stats = train.agg(F.var_pop("quantity"), F.var_pop("order_no"), F.covar_pop("quantity", "order_no"),
                      F.covar_pop("quantity", "amount"), F.covar_pop("order_no", "amount"), F.avg("amount"),
                      F.avg("quantity"), F.avg("order_no")).first()
    va, vb, cab, cay, cby, my, ma, mb = stats
    d = va * vb - cab ** 2
    wa, wb = (cay * vb - cby * cab) / d, (cby * va - cay * cab) / d
    assert out.coef_quantity == pytest.approx(wa, rel=1e-6) and out.coef_order_no == pytest.approx(wb, rel=1e-6)
    assert out.intercept == pytest.approx(my - wa * ma - wb * mb, rel=1e-6)
    test = scored.where(~F.col("is_train"))
    m = M.regression_metrics(test, "amount", "prediction").first()
    assert (out.rmse, out.mae) == (pytest.approx(m.rmse, rel=1e-6), pytest.approx(m.mae, rel=1e-6))


def test_classify_item_type(spark, sf001):
    out = Mo.classify_item_type(spark, sf001).first()
    n = sql_rows(sf001, f"SELECT count(*) FROM ({Mo.MODEL_READY_ROWS_SQL})")[0][0]
    assert out.train_rows + out.test_rows == n and 0.68 <= out.train_rows / n <= 0.72
    assert out.accuracy >= 0.97 and out.weighted_recall == pytest.approx(out.accuracy, rel=1e-12)


def test_flagged_mismatches(spark, sf001):
    flagged = Mo.flag_item_type_mismatches(spark, sf001).collect()
    n = sql_rows(sf001, f"SELECT count(*) FROM ({Mo.MODEL_READY_ROWS_SQL})")[0][0]
    assert all(r.predicted_item_type != r.item_type for r in flagged) and len(flagged) <= 0.02 * n


def test_standin(spark, sf001):
    assert_matches_sql(St.build_purchases_standin(spark, sf001), sf001, St.BUILD_PURCHASES_STANDIN_SQL)
    stats = {r.funding_source: (r.amount_total, r.rows) for r in
             St.standin_amount_stats_by_funding(spark, sf001).collect()}
    assert stats["2-HIGH"] == (624911877.18, 12034) and stats["5-LOW"] == (622709980.0, 12017)
    out = St.standin_classify_item_type(spark, sf001).first()
    assert out.train_rows + out.test_rows == 60000 and out.accuracy >= 0.98
