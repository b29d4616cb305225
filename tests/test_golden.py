"""The whole chain, raw rows to KPIs, on the hand-sized marketplace of tests.golden."""

import pytest

from souk.plans import jobs
from tests.golden import write_golden


@pytest.fixture(scope="module")
def src(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def test_quality_counts(spark, src):
    got = {r.table_name: (r.total_rows, r.clean_rows, r.rejected_rows) for r in jobs.data_quality_metrics(spark, src).collect()}
    assert got == {"customers": (6, 4, 2), "products": (7, 3, 4), "orders": (8, 6, 2), "OrderItems": (13, 8, 5)}


def test_dimensions(spark, src):
    dc = [(r.customer_id, r.customer_city, r.customer_key) for r in jobs.dim_customer(spark, src).orderBy("customer_key").collect()]
    assert dc == [("c1", "SAO PAULO", 1), ("c2", "RIO", 2), ("c3", None, 3), ("c4", "RECIFE", 4)]
    dp = [(r.product_id, r.product_category_name, r.product_key) for r in jobs.dim_product(spark, src).orderBy("product_key").collect()]
    assert dp == [("p1", "TOYS", 1), ("p2", "TOYS", 2), ("p3", None, 3)]


def test_orders_and_invalid_orders(spark, src):
    days = {r.order_id: r.delivery_days for r in jobs.silver_orders(spark, src).collect()}
    assert days == {"o1": 11, "o2": 9, "o3": None, "o4": 0, "o5": None, "o6": 2}
    assert [r.order_id for r in jobs.invalid_orders(spark, src).collect()] == ["o4"]


def test_silver_items_survivor_and_rounding(spark, src):
    items = {(r.order_id, r.order_item_id): r for r in jobs.silver_order_items(spark, src).collect()}
    assert items[("o1", 1)].price == 100.0
    assert ("o3", 2) not in items
    assert items[("o4", 1)].revenue == 1.01
    assert items[("o3", 1)].total_order_value is None


def test_fact(spark, src):
    fact = {(r.order_id, r.order_item_id): (r.total_sales, r.delivery_delay_days) for r in jobs.fact_sales(spark, src).collect()}
    assert set(fact) == {("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o4", 1)}
    assert fact[("o1", 1)] == (110.0, 2)
    assert fact[("o1", 2)] == (55.0, 2)
    assert fact[("o2", 1)] == (33.0, 0)
    assert fact[("o3", 1)] == (None, None)
    assert fact[("o4", 1)][0] == pytest.approx(2.005)
    assert fact[("o4", 1)][1] == -5


def test_kpis(spark, src):
    trends = [tuple(r) for r in jobs.kpi_revenue_trends(spark, src).collect()]
    assert [(y, m) for y, m, _ in trends] == [(2018, 1), (2018, 2), (2018, 3)]
    assert [v for _, _, v in trends] == pytest.approx([165.0, 33.0, 2.005])
    assert [tuple(r) for r in jobs.kpi_top_products(spark, src).collect()] == [("TOYS", 130.0), ("TOYS", 70.0), (None, 1.01)]
    assert [tuple(r) for r in jobs.kpi_customer_retention(spark, src).collect()] == [(3, 1, "33.33")]
    assert [tuple(r) for r in jobs.kpi_delivery_delays(spark, src).collect()] == [(5, 2, "40.00", -0.25, 2)]
    status = {tuple(r) for r in jobs.kpi_order_status(spark, src).collect()}
    assert status == {("DELIVERED", 3, 75.0), ("SHIPPED", 1, 25.0)}


def test_quarantine_reasons(spark, src):
    got = {}
    for r in jobs.silver_rejects_quarantine(spark, src).collect():
        got.setdefault(r.table_name, []).append((r.reason, r.business_key))
    assert sorted(got["OrderItems"]) == sorted(
        [("duplicate", "o1|1"), ("duplicate", "o3|2"), ("non_positive", "o3|2"), ("null_key", "|1"), ("null_key", "o4|2")]
    )
    assert sorted(got["products"]) == sorted(
        [("duplicate", "p1"), ("non_positive", "p4"), ("non_positive", "p5"), ("null_key", "")]
    )


def test_join_losses_and_orphans(spark, src):
    loss = {r.stage: r.lines for r in jobs.fact_join_loss_report(spark, src).collect()}
    assert loss == {"silver_lines": 8, "no_order": 1, "no_customer": 1, "no_product": 1, "fact_lines": 5}
    orphans = {(r.order_id, r.order_item_id): r.missing for r in jobs.orphan_order_items(spark, src).collect()}
    assert orphans == {("o9", 1): "order", ("o2", 2): "product"}
    missing = {r.order_id: r.has_silver_lines for r in jobs.orders_missing_lines(spark, src).collect()}
    assert missing == {"o5": False, "o6": True}


def test_calendar(spark):
    cal = jobs.dim_date(spark)
    assert cal.count() == 1827
    first, last = cal.orderBy("date").first(), cal.orderBy(cal.date.desc()).first()
    assert (first.date_key, first.day_name) == ("20160101", "Friday")
    assert (last.date_key, last.day_name) == ("20201231", "Thursday")


def test_repeat_by_person(spark, src):
    # c1 and c3 are the same person u1, with orders o1, o2 and o4.
    assert [tuple(r) for r in jobs.repeat_customers_by_person(spark, src).collect()] == [(2, 1, "50.00")]
