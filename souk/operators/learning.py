"""Models over orders: late-delivery chance, delivery time and a monthly revenue forecast.

Training uses Spark ML, so feature building and fitting are distributed. Features are
limited to what is known when the order is placed: the purchase time, the promised
delivery date, the customer's state and the order's lines. Status and the approval,
carrier and delivery times are never used as features.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from statistics import median

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import days_between
from souk.functions.columns import wall_time
from souk.session import shared_folder

TS = "order_purchase_timestamp"
TRAIN_END = dt.datetime(2018, 7, 1)
TEST_END = dt.datetime(2019, 1, 1)

NUMERIC_FEATURES = [
    "promised_days",
    "purchase_month",
    "purchase_dow",
    "purchase_hour",
    "lines",
    "items_price",
    "items_freight",
    "sellers",
    "zip_region",
    "seller_late_rate",
    "seller_mean_days",
]


def order_features(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Delivered silver orders with at least one fact line, with purchase-time features
    and the two targets (``delivery_days`` and ``late``)."""
    per_order = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("items_price"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("items_freight"),
        F.count_distinct("seller_id").alias("sellers"),
        F.first("customer_state", ignorenulls=True).alias("customer_state"),
        F.first("customer_zip_code_prefix", ignorenulls=True).alias("zip"),
    )
    known = orders.where(F.col(TS).isNotNull() & F.col("order_delivered_customer_date").isNotNull())
    return known.join(per_order, "order_id", "inner").select(
        "order_id",
        TS,
        days_between("order_estimated_delivery_date", TS).cast("double").alias("promised_days"),
        F.month(TS).cast("double").alias("purchase_month"),
        F.dayofweek(TS).cast("double").alias("purchase_dow"),
        F.hour(TS).cast("double").alias("purchase_hour"),
        F.col("lines").cast("double").alias("lines"),
        "items_price",
        "items_freight",
        F.col("sellers").cast("double").alias("sellers"),
        F.coalesce(F.col("customer_state"), F.lit("unknown")).alias("customer_state"),
        F.coalesce(F.substring("zip", 1, 1).try_cast("double"), F.lit(-1.0)).alias("zip_region"),
        F.col("delivery_days").cast("double").alias("delivery_days"),
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"))
        .cast("double")
        .alias("late"),
    )


def split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training orders bought before 2018-07-01; test orders bought in 2018's second half."""
    train = features.where(F.col(TS) < wall_time(TRAIN_END))
    test = features.where((F.col(TS) >= wall_time(TRAIN_END)) & (F.col(TS) < wall_time(TEST_END)))
    return train, test


def add_seller_encoding(features: DataFrame, fact: DataFrame, train: DataFrame, smoothing: float = 20.0) -> DataFrame:
    """Add each order's mean seller late rate and delivery days, learnt from training orders.

    Seller statistics come only from training orders and are shrunk towards the overall
    training mean by ``smoothing`` pseudo-orders, so a seller with few orders gets a
    value near the mean and test labels never leak into the features.
    """
    labelled = fact.select("order_id", "seller_id").distinct().join(
        train.select("order_id", "late", "delivery_days"), "order_id"
    )
    overall = train.agg(F.avg("late").alias("l"), F.avg("delivery_days").alias("d"))
    late_mean = overall.select("l").scalar()
    days_mean = overall.select("d").scalar()
    m = F.lit(smoothing)
    per_seller = labelled.groupBy("seller_id").agg(
        ((F.sum("late") + m * late_mean) / (F.count(F.lit(1)) + m)).alias("s_late"),
        ((F.sum("delivery_days") + m * days_mean) / (F.count(F.lit(1)) + m)).alias("s_days"),
    )
    per_order = (
        fact.select("order_id", "seller_id")
        .distinct()
        .join(per_seller, "seller_id", "left")
        .groupBy("order_id")
        .agg(F.avg("s_late").alias("seller_late_rate"), F.avg("s_days").alias("seller_mean_days"))
    )
    return features.join(per_order, "order_id", "left").select(
        *features.columns,
        F.coalesce(F.col("seller_late_rate"), late_mean).alias("seller_late_rate"),
        F.coalesce(F.col("seller_mean_days"), days_mean).alias("seller_mean_days"),
    )


def add_region_encoding(features: DataFrame, train: DataFrame, smoothing: float = 20.0) -> DataFrame:
    """Add training medians of delivery days and late rates per state and per state and month.

    A state's median is shrunk towards that of all training orders by ``smoothing``
    pseudo-orders, and a month's towards its state's, so small groups count for little
    without a size at which the rule changes. Only training labels are used.
    """
    overall = train.agg(F.percentile("delivery_days", 0.5).alias("m"), F.avg("late").alias("l"))
    med_all = overall.select("m").scalar()
    late_all = overall.select("l").scalar()
    by_state = train.groupBy("customer_state").agg(
        F.percentile("delivery_days", 0.5).alias("_sm"), F.count(F.lit(1)).alias("_sn")
    )
    by_state_month = train.groupBy("customer_state", "purchase_month").agg(
        F.percentile("delivery_days", 0.5).alias("_smm"),
        F.avg("late").alias("_sml"),
        F.count(F.lit(1)).alias("_smn"),
    )

    def shrunk(value: str, orders: str, towards: Column) -> Column:
        n = F.coalesce(F.col(orders), F.lit(0))
        return (n * F.coalesce(F.col(value), F.lit(0.0)) + smoothing * towards) / (n + smoothing)

    out = features.join(by_state, "customer_state", "left").join(by_state_month, ["customer_state", "purchase_month"], "left")
    out = out.withColumn("state_median_days", shrunk("_sm", "_sn", med_all))
    return out.select(
        *features.columns,
        "state_median_days",
        shrunk("_smm", "_smn", F.col("state_median_days")).alias("state_month_median_days"),
        shrunk("_sml", "_smn", late_all).alias("state_month_late_rate"),
    )


def _stages() -> list:
    return [
        StringIndexer(inputCol="customer_state", outputCol="state_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_idx", "purchase_month"], outputCols=["state_vec", "month_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "state_vec", "month_vec"], outputCol="features"),
    ]


def fit_late_classifier(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees for the chance that an order arrives after its promised day."""
    gbt = GBTClassifier(labelCol="late", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed)
    return Pipeline(stages=[*_stages(), gbt]).fit(train)


def predict_late(model: PipelineModel, orders: DataFrame) -> DataFrame:
    return model.transform(orders).select("order_id", vector_to_array("probability")[1].alias("p_late"))


def fit_delivery_regressor(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees for delivery days, fitted on absolute error.

    The per-region medians are not tree inputs: on training rows they contain each
    row's own label, and the trees would learn to trust them too much.
    """
    gbt = GBTRegressor(
        labelCol="delivery_days", featuresCol="features", lossType="absolute", maxIter=120, maxDepth=4, stepSize=0.1, seed=seed
    )
    return Pipeline(stages=[*_stages(), gbt]).fit(train)


def predict_days(model: PipelineModel, orders: DataFrame, blend: float = 0.5) -> DataFrame:
    """Predicted delivery days: the trees' estimate averaged with the training median of
    the order's state and purchase month (``blend`` is the median's weight)."""
    prediction = (F.lit(1.0 - blend) * F.col("prediction")) + (F.lit(blend) * F.col("state_month_median_days"))
    return model.transform(orders).select("order_id", prediction.alias("predicted_days"))


FORECAST_MONTHS = 6
# The calendar of the date dimension; purchases outside it are artefacts.
_CALENDAR = (dt.datetime(2016, 1, 1), dt.datetime(2021, 1, 1))


def monthly_series(fact: DataFrame) -> DataFrame:
    """Price-plus-freight revenue per complete month, by month index (year * 12 + month - 1).

    A month is complete if it lies wholly between the first and the last day with a line; a
    complete month without sales has 0.0. Checkpointed: one row per month of the calendar at most.
    """
    shared_folder(fact.sparkSession)
    start, end = (wall_time(t) for t in _CALENDAR)
    index = lambda day: (F.year(day) * F.lit(12) + F.month(day) - F.lit(1)).cast("int")
    days = (
        fact.where((F.col(TS) >= start) & (F.col(TS) < end))
        .groupBy(F.to_date(TS).alias("day"))
        .agg(F.sum(F.col("total_sales").cast("decimal(18,4)")).alias("revenue"))
        .checkpoint(eager=True)
    )
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        # The first month counts if it began with a sale, the last if it ended with one.
        index(F.date_sub("first", 1)).alias("before"),
        index(F.date_add("last", 1)).alias("after"),
    )
    months = span.where("after - before > 1").select(F.explode(F.sequence(F.col("before") + 1, F.col("after") - 1)).alias("ym"))
    sums = days.groupBy(index("day").alias("ym")).agg(F.sum("revenue").cast("double").alias("revenue"))
    return months.join(sums, "ym", "left").select("ym", F.coalesce("revenue", F.lit(0.0)).alias("revenue")).checkpoint(eager=True)


def forecast_series(series: DataFrame, horizon: int = FORECAST_MONTHS, holdout: int = 0) -> DataFrame:
    """Forecast the ``horizon`` months after the end of ``series`` (ym, revenue).

    With ``holdout`` the last ``holdout`` months are left out of the fit and forecast instead,
    for back-testing. The trend is the median slope between any two months, set at the median
    level, so that a single month with a mistyped price does not bend it. The series has one row
    per month, at most the calendar's, and is fitted on the driver.
    """
    known = sorted((r.ym, r.revenue) for r in series.collect())
    fitted = known[: len(known) - holdout]
    rows = []
    if len(fitted) > 1:
        slope = median((b[1] - a[1]) / (b[0] - a[0]) for a, b in combinations(fitted, 2))
        level = median(revenue - slope * ym for ym, revenue in fitted)
        end = fitted[-1][0]
        rows = [(ym // 12, ym % 12 + 1, max(0.0, level + slope * ym)) for ym in range(end + 1, end + 1 + (holdout or horizon))]
    elif fitted:
        end, revenue = fitted[0]
        rows = [(ym // 12, ym % 12 + 1, max(0.0, revenue)) for ym in range(end + 1, end + 1 + (holdout or horizon))]
    return series.sparkSession.createDataFrame(rows, "year int, month int, forecast_revenue double")


def monthly_revenue_forecast(fact: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """The last ``horizon`` complete months, each predicted from those before them all (kind
    'test', with the actual revenue), and as many months after them (kind 'forecast').

    With too few complete months to test on, there are no rows.
    """
    series = monthly_series(fact)
    if series.count() <= horizon:
        return series.sparkSession.createDataFrame([], "year int, month int, kind string, predicted_revenue double, actual_revenue double")
    actual = series.select((F.floor(F.col("ym") / 12)).cast("int").alias("year"), (F.col("ym") % 12 + 1).alias("month"), F.col("revenue").alias("actual_revenue"))

    def kind(name: str, predicted: DataFrame) -> DataFrame:
        return predicted.join(actual, ["year", "month"], "left").select(
            "year", "month", F.lit(name).alias("kind"), F.col("forecast_revenue").alias("predicted_revenue"), "actual_revenue"
        )

    return kind("test", forecast_series(series, holdout=horizon)).unionByName(kind("forecast", forecast_series(series, horizon)))
