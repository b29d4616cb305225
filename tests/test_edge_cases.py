"""Edge cases: empty sources, NULL line numbers and purchase times, padded statuses,
extra source columns, tied revenue and raw category labels. All rows are made up."""

from datetime import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.operators import silver as S
from souk.plans import jobs
from souk.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


def _write(spark, folder, tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    return _write(spark, folder, {"customers": ([], CUSTOMERS), "products": ([], PRODUCTS), "shop_orders": ([], ORDERS), "order_items": ([], ORDER_ITEMS)})


def test_empty_sources_give_zero_counts_and_null_shares(spark, empty):
    assert [tuple(r) for r in jobs.kpi_customer_retention(spark, empty).collect()] == [(0, 0, None)]
    assert [tuple(r) for r in jobs.kpi_delivery_delays(spark, empty).collect()] == [(0, 0, None, None, None)]
    assert jobs.kpi_revenue_trends(spark, empty).count() == 0
    assert jobs.kpi_order_status(spark, empty).count() == 0
    metrics = {r.table_name: tuple(r)[1:] for r in jobs.data_quality_metrics(spark, empty).collect()}
    assert metrics == {t: (0, 0, 0) for t in ("customers", "products", "orders", "OrderItems")}
    assert jobs.fact_sales(spark, empty).count() == 0
    assert [tuple(r) for r in jobs.repeat_customers_by_person(spark, empty).collect()] == [(0, 0, None)]


WITH_EXTRA = T.StructType(CUSTOMERS.fields + [T.StructField("loyalty_tier", T.StringType())])


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    customers = [("c1", "u1", "00001", "a", "SP", "gold"), ("c2", "u2", "00002", "b", "RJ", None)]
    products = [
        ("p1", " toys ", 1, 1, 1, 100, 1, 1, 1),
        ("p2", "Toys", 1, 1, 1, 100, 1, 1, 1),
        ("p3", "books", 1, 1, 1, 100, 1, 1, 1),
    ]
    orders = [
        ("o1", "c1", " delivered ", dt(2018, 1, 1), None, None, dt(2018, 1, 5), dt(2018, 1, 10)),
        ("o2", "c1", "delivered", None, None, None, dt(2018, 1, 5), dt(2018, 1, 10)),
        ("o3", "c2", "shipped", dt(2018, 2, 1), None, None, None, dt(2018, 2, 10)),
    ]
    items = [
        ("o1", None, "p1", "s1", None, 10.0, 1.0),
        ("o1", None, "p2", "s1", None, 12.0, 1.0),
        ("o1", 1, "p2", "s1", None, 20.0, 1.0),
        ("o2", 1, "p3", "s2", None, 30.0, 1.0),
        ("o3", 1, "p1", "s2", None, 20.0, 2.0),
        ("o3", 2, "p3", "s2", None, 10.0, None),
    ]
    return _write(
        spark,
        folder,
        {
            "customers": (customers, WITH_EXTRA),
            "products": (products, PRODUCTS),
            "shop_orders": (orders, ORDERS),
            "order_items": (items, ORDER_ITEMS),
        },
    )


def test_null_line_numbers_collapse_into_one_line(spark, odd):
    lines = jobs.silver_order_items(spark, odd).where("order_id = 'o1'").collect()
    assert sorted((r.order_item_id or 0, r.product_id) for r in lines) == [(0, "p1"), (1, "p2")]
    assert sum(r.order_item_id is None for r in lines) == 1


def test_null_purchase_time_is_its_own_month(spark, odd):
    trends = [tuple(r) for r in jobs.kpi_revenue_trends(spark, odd).collect()]
    assert trends[0][:2] == (None, None) and trends[0][2] == pytest.approx(31.0)
    assert [t[:2] for t in trends] == [(None, None), (2018, 1), (2018, 2)]


def test_padded_status_is_its_own_status(spark, odd):
    statuses = {r.order_status: r.order_count for r in jobs.kpi_order_status(spark, odd).collect()}
    assert statuses == {" DELIVERED ": 1, "DELIVERED": 1, "SHIPPED": 1}


def test_extra_source_column_passes_to_silver_and_dimension_only(spark, odd):
    assert jobs.silver_customers(spark, odd).columns[-2:] == ["loyalty_tier", "ingestion_time"]
    assert "loyalty_tier" in jobs.dim_customer(spark, odd).columns
    assert "loyalty_tier" not in jobs.fact_sales(spark, odd).columns


def test_top_products_rank_price_revenue(spark, odd):
    # p3 sells 30 + 10, p1 sells 10 (the surviving unnumbered o1 line) + 20, p2 sells 20.
    top = [tuple(r) for r in jobs.kpi_top_products(spark, odd).collect()]
    assert top == [("BOOKS", 40.0), ("TOYS", 30.0), ("TOYS", 20.0)]


def test_equal_revenue_ties_follow_product_key(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ties"))
    _write(
        spark,
        folder,
        {
            "customers": ([("c1", "u1", "1", "a", "SP")], CUSTOMERS),
            "products": ([("pb", "b", 1, 1, 1, 1, 1, 1, 1), ("pa", "a", 1, 1, 1, 1, 1, 1, 1)], PRODUCTS),
            "shop_orders": ([("o1", "c1", "delivered", dt(2018, 1, 1), None, None, None, dt(2018, 1, 2))], ORDERS),
            "order_items": ([("o1", 1, "pb", "s", None, 5.0, 0.0), ("o1", 2, "pa", "s", None, 5.0, 0.0)], ORDER_ITEMS),
        },
    )
    assert [r.product_category_name for r in jobs.kpi_top_products(spark, folder).collect()] == ["A", "B"]


def test_raw_category_labels_on_request(spark, odd):
    raw = S.silver_products(spark.read.parquet(f"{odd}/products.parquet").withColumn("ingestion_time", F.current_timestamp()), normalize_category=False)
    assert sorted(r.product_category_name for r in raw.collect()) == [" toys ", "Toys", "books"]


def test_bronze_keeps_every_row_and_extra_columns_in_order(spark, odd, tmp_path):
    landed = jobs.bronze_customers(spark, odd, root=str(tmp_path))
    assert landed.columns == [*WITH_EXTRA.fieldNames(), "ingestion_time"]
    assert landed.count() == 2
    assert landed.select("ingestion_time").distinct().count() == 1


def test_stored_silver_products_can_keep_raw_labels(spark, odd, tmp_path):
    raw = jobs.silver_products(spark, odd, root=str(tmp_path), normalize_category=False)
    assert sorted(r.product_category_name for r in raw.collect()) == [" toys ", "Toys", "books"]
