"""Approximate queries against their exact counterparts, within the stated bounds."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from souk.operators import learning as L
from souk.operators.approx import approx_heavy_hitters
from souk.plans import jobs
from souk.plans.inputs import sales
from tests.conftest import ODD, SF001, SF01


def test_distinct_customers_within_five_percent(spark):
    approx = {(r.year, r.month): r.approx_customers for r in jobs.approx_distinct_customers_by_month(spark, SF01).collect()}
    exact = {(r.year, r.month): r.customers for r in jobs.monthly_active_customers(spark, SF01).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_have_small_rank_error(spark):
    orders = jobs.clean_orders(spark, SF01).where("delivery_days IS NOT NULL")
    month = [F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month")]
    values = {}
    for r in orders.select(*month, "delivery_days").collect():
        values.setdefault((r.year, r.month), []).append(r.delivery_days)
    for r in jobs.approx_delivery_days_quantiles(spark, SF01).collect():
        vals = values[(r.year, r.month)]
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n


def test_heavy_sellers_against_exact_counts(spark):
    fact = sales(spark, SF01)
    n = fact.count()
    exact = {r.seller_id: r["count"] for r in fact.groupBy("seller_id").count().collect()}
    got = {r.seller_id: r for r in jobs.approx_heavy_sellers(spark, SF01).collect()}
    for seller, lines in exact.items():
        if lines >= 0.05 * n:
            assert seller in got
    for seller, r in got.items():
        assert exact[seller] >= 0.04 * n
        assert abs(r.approx_lines - exact[seller]) <= 0.005 * n
        assert abs(r.approx_share - r.approx_lines / n) < 1e-12


def test_heavy_hitters_with_one_value_holding_a_third(spark):
    # Made-up column: one value holds a third of the rows, the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"v{i % 3000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r.k: r.approx_rows for r in approx_heavy_hitters(df, "k", min_share=0.05).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.0025 * 9000


def test_sample_estimates_are_close_to_exact(spark):
    est = jobs.sampled_fact_by_month(spark, SF01).agg(F.sum("estimated_lines")).first()[0]
    exact = sales(spark, SF01).count()
    assert abs(est - exact) <= 5 * (exact * 0.9 / 0.1) ** 0.5


@pytest.mark.parametrize("source", [SF001, SF01, ODD])
def test_forecast_is_tested_on_the_last_complete_months(spark, source):
    rows = jobs.monthly_revenue_forecast(spark, source).orderBy("year", "month").collect()
    assert [r.kind for r in rows] == ["test"] * 6 + ["forecast"] * 6
    months = [r.year * 12 + r.month - 1 for r in rows]
    assert months == list(range(months[0], months[0] + 12))
    assert all(r.predicted_revenue >= 0 and (r.actual_revenue is None) == (r.kind == "forecast") for r in rows)
    earlier = [r.revenue for r in L.monthly_series(sales(spark, source)).where(f"ym < {months[0]}").collect()]
    error = median(abs(r.predicted_revenue - r.actual_revenue) for r in rows[:6])
    assert error <= 0.7 * median(abs(median(earlier) - r.actual_revenue) for r in rows[:6])


def test_forecast_follows_the_end_of_a_series_with_gaps(spark):
    # Made-up sales: daily in 2016, none in February 2017, the last on 2018-01-31.
    days = spark.sql("select explode(sequence(date'2016-01-10', date'2018-01-31')) as day").where("day not between '2017-02-01' and '2017-02-28'")
    fact = days.select(F.col("day").cast("timestamp_ntz").alias("order_purchase_timestamp"), F.lit(1.0).alias("total_sales"))
    stray = spark.sql("select timestamp_ntz'2030-01-01' as order_purchase_timestamp, 9.0D as total_sales")
    series = {r.ym: r.revenue for r in L.monthly_series(fact.unionByName(stray)).collect()}
    assert (min(series), max(series), series[2017 * 12 + 1]) == (2016 * 12 + 1, 2018 * 12, 0.0)
    rows = L.monthly_revenue_forecast(fact).where("kind = 'forecast'").collect()
    assert sorted((r.year, r.month) for r in rows) == [(2018, m) for m in range(2, 8)]
    assert L.monthly_revenue_forecast(fact.limit(0)).count() == 0


def test_forecast_beats_repeating_the_last_month_on_held_out_months(spark):
    series = L.monthly_series(sales(spark, SF01))
    actual = {r.ym: r.revenue for r in series.collect()}
    last = max(actual)
    held = {r.year * 12 + r.month - 1: r.forecast_revenue for r in L.forecast_series(series, holdout=6).collect()}
    assert sorted(held) == list(range(last - 5, last + 1))
    model = sum(abs(held[m] - actual[m]) for m in held)
    naive = sum(abs(actual[last - 6] - actual[m]) for m in held)
    assert model < naive


def test_distinct_estimates_repeat_exactly(spark):
    first = {tuple(r) for r in jobs.approx_distinct_customers_by_month(spark, SF01).collect()}
    again = {tuple(r) for r in jobs.approx_distinct_customers_by_month(spark, SF01).collect()}
    assert first == again
