"""Delivery models on held-out orders: ranking quality and error against a median guess."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from souk.operators import learning as L
from souk.operators.star import sales_lines
from souk.plans import jobs
from souk.plans.inputs import silver
from tests.conftest import SF01


@pytest.fixture(scope="module")
def held_out(spark):
    s = silver(spark, SF01)
    fact = sales_lines(s.items, s.orders, s.customers, s.products, customer_attrs=("customer_state", "customer_zip_code_prefix"))
    train, test = L.split(L.order_features(s.orders, fact))
    return train, test


def test_classifier_ranks_late_orders(spark, held_out, scratch):
    train, test = held_out
    p = jobs.late_delivery_classifier(spark, SF01, root=scratch)
    assert p.count() == test.count()
    scored = p.join(test.select("order_id", "late"), "order_id")
    assert scored.count() == test.count()
    assert scored.where("p_late < 0 OR p_late > 1").count() == 0
    auc = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="p_late").evaluate(scored)
    assert auc >= 0.65


def test_regression_beats_the_training_median(spark, held_out, scratch):
    train, test = held_out
    median = train.select(F.percentile("delivery_days", 0.5)).first()[0]
    pred = jobs.delivery_days_regression(spark, SF01, root=scratch).join(test.select("order_id", "delivery_days"), "order_id")
    assert pred.count() == test.count()
    err = pred.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("delivery_days"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("delivery_days"))).alias("median"),
    ).first()
    assert err.model <= 0.9 * err.median


def test_features_are_known_at_purchase():
    banned = {"order_status", "order_delivered_carrier_date", "order_delivered_customer_date", "order_approved_at"}
    assert not banned & set(L.NUMERIC_FEATURES)


def test_forecast_starts_after_the_last_complete_month(spark):
    first = jobs.monthly_revenue_forecast(spark, SF01).where("kind = 'forecast'").orderBy("year", "month").first()
    assert (first.year, first.month) == (2018, 11)  # sales end within November
