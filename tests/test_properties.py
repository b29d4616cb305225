"""Properties: keys, partition independence, count identities and plan shape."""

from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from souk.operators import silver as S
from souk.operators.cleaning import keep_first_per_key
from souk.operators.keys import number_rows, with_successor
from souk.operators.star import sales_lines
from souk.plans import jobs
from souk.plans.inputs import silver
from tests.conftest import ODD, SF01, assert_same_rows


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_number_rows_is_gapless_and_partition_independent(spark, parts):
    df = spark.read.parquet(f"{SF01}/customers.parquet").where("customer_id IS NOT NULL").select("customer_id").distinct()
    numbered = number_rows(df.repartition(parts), [F.col("customer_id").asc()], "k")
    expected = df.select("customer_id", F.row_number().over(Window.orderBy("customer_id")).cast("bigint").alias("k"))
    assert_same_rows(numbered.collect(), expected.collect())


def test_number_rows_descending_with_ties_broken(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 9), ("d", None)], "id string, v int")
    got = number_rows(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "r").orderBy("r").collect()
    assert [(r.id, r.r) for r in got] == [("c", 1), ("a", 2), ("b", 3), ("d", 4)]


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "id string")
    assert number_rows(df, [F.col("id").asc()], "k").count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_survivor_does_not_depend_on_row_order(spark, parts):
    items = spark.read.parquet(f"{ODD}/order_items.parquet")
    a = keep_first_per_key(items, ["order_id", "order_item_id"])
    b = keep_first_per_key(items.orderBy(F.rand(7)).repartition(parts), ["order_id", "order_item_id"])
    assert_same_rows(a.collect(), b.collect())


def test_survivor_sorts_nulls_last(spark):
    df = spark.createDataFrame([("k", None, 1.0), ("k", "x", 2.0), ("k", "x", None)], "key string, a string, b double")
    assert [tuple(r) for r in keep_first_per_key(df, ["key"]).collect()] == [("k", "x", 2.0)]


def test_cleaning_is_idempotent(spark):
    s = silver(spark, ODD, ingested_at=datetime(2024, 1, 1))
    again = S.silver_customers(s.customers)
    assert_same_rows(again.collect(), s.customers.collect())


def test_keys_are_unique_and_counts_add_up(spark):
    s = silver(spark, ODD)
    assert s.items.groupBy("order_id", "order_item_id").count().where("count > 1").count() == 0
    assert s.orders.groupBy("order_id").count().where("count > 1").count() == 0
    metrics = jobs.data_quality_metrics(spark, ODD).collect()
    assert all(m.total_rows == m.clean_rows + m.rejected_rows for m in metrics)
    quarantine = {r.table_name: r["count"] for r in jobs.silver_rejects_quarantine(spark, ODD).groupBy("table_name").count().collect()}
    assert quarantine == {m.table_name: m.rejected_rows for m in metrics if m.rejected_rows}


def test_fact_never_exceeds_silver_and_status_counts_add_up(spark):
    s = silver(spark, ODD)
    fact = sales_lines(s.items, s.orders, s.customers, s.products)
    assert fact.count() <= s.items.count()
    status = jobs.kpi_order_status(spark, ODD).agg(F.sum("order_count")).first()[0]
    assert status == fact.select("order_id").distinct().count()


def test_month_groups_sum_to_the_monthly_kpi(spark):
    by_cat = jobs.revenue_by_category_month(spark, SF01).groupBy("year", "month").agg(F.sum("revenue").alias("r"))
    trend = {(r.year, r.month): r.revenue for r in jobs.kpi_revenue_trends(spark, SF01).collect()}
    for r in by_cat.collect():
        assert r.r == pytest.approx(trend[(r.year, r.month)])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_plans_stay_in_the_jvm(spark):
    for job in (jobs.kpi_revenue_trends, jobs.kpi_top_products, jobs.kpi_delivery_delays, jobs.seller_delivery_performance):
        plan = _plan(job(spark, SF01))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.delivery_days_distribution(spark, SF01))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    variants = _plan(jobs.city_spelling_variants(spark, SF01))
    assert "ReadSchema: struct<customer_city:string>" in variants
    assert "PushedFilters: [IsNotNull(customer_city)]" in variants


def test_successor_matches_lead_and_splits_a_hot_group(spark):
    # Made-up events: one group holds most rows, so it spans many range partitions.
    rows = [("hot", i, f"s{i % 7}") for i in range(3000)] + [(f"g{i % 50}", i, f"s{i % 3}") for i in range(500)]
    df = spark.createDataFrame(rows, "grp string, t int, v string").repartition(9)
    got = with_successor(df, "grp", ["t"], ["t", "v"])
    w = Window.partitionBy("grp").orderBy("t")
    expected = df.select("grp", "t", "v", F.lead("t").over(w).alias("next_t"), F.lead("v").over(w).alias("next_v"))
    assert_same_rows(got.collect(), expected.collect())


def test_dedup_reduces_copies_before_the_shuffle(spark):
    items = spark.read.parquet(f"{SF01}/order_items.parquet")
    plan = _plan(keep_first_per_key(items, ["order_id", "order_item_id"]))
    exchange_at = plan.index("Exchange hashpartitioning")
    assert "partial_min" in plan[exchange_at:]


def test_hot_key_dedup_keeps_one_row(spark):
    # Made-up table where one key holds a third of the rows, spread over many tasks.
    rows = [("hot", i % 5, float(i)) for i in range(3000)] + [(f"k{i}", 0, float(i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string, a int, b double").repartition(12)
    got = {r.key: (r.a, r.b) for r in keep_first_per_key(df, ["key"]).collect()}
    assert got["hot"] == (0, 0.0) and len(got) == 6001


def test_one_scan_per_source_in_a_kpi(spark):
    from souk.operators import kpis
    from souk.plans.inputs import sales

    for build in (kpis.kpi_delivery_delays, kpis.kpi_customer_retention):
        plan = _plan(build(sales(spark, SF01)))
        for table in ("order_items", "shop_orders", "customers", "products"):
            assert plan.count(f"{table}.parquet") == 1, table
