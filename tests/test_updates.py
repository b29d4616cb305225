"""Later loads, status changes, failures and restores against refreshes from scratch."""

from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import functions as F
from souk.plans import jobs, refresh
from souk.sources.tables import read_source, read_table, restore_version
from tests.conftest import SF001, assert_same_rows

TABLES = ("customers", "products", "shop_orders", "order_items")
KPIS = refresh.KPIS


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory):
    """The rows of each table dealt into three loads, copies of a key into different ones."""
    folder = str(tmp_path_factory.mktemp("loads"))
    for table in TABLES:
        raw = read_source(spark, SF001, table)
        for i in range(3):
            raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == i).write.parquet(f"{folder}/{i}/{table}.parquet")
    return [f"{folder}/{i}" for i in range(3)]


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("whole"))
    refresh.full_refresh(spark, SF001, root)
    return root


def same(spark, a, b, name, *without):
    x, y = (read_table(spark, f"{root}/{name}").drop("ingestion_time", *without) for root in (a, b))
    assert x.columns == y.columns
    assert_same_rows(x.collect(), y.collect())


def test_a_failure_stops_only_what_needs_it_and_is_logged(spark, scratch):
    broken, root = f"{scratch}/broken", f"{scratch}/tables"
    for table in TABLES:
        raw = read_source(spark, SF001, table)
        (raw.drop("price") if table == "order_items" else raw.limit(100)).write.parquet(f"{broken}/{table}.parquet")
    refresh.full_refresh(spark, SF001, root)
    facts = read_table(spark, f"{root}/fact_sales").collect()
    with pytest.raises(Exception, match="price"):
        refresh.full_refresh(spark, broken, root)
    assert read_table(spark, f"{root}/silver_products").count() == read_table(spark, f"{root}/silver_products", version=1).count()
    refresh.full_refresh(spark, broken, root, keep_going=True)
    log = {(r.run, r.table_name): r for r in read_table(spark, f"{root}/{refresh.LOG}").collect()}
    assert len(log) == 3 * 18
    lost = {"silver_order_items", "data_quality_metrics", "dim_customer", "dim_product", "fact_sales", *KPIS}
    for name in refresh.REFRESH_ORDER:
        status = "failed" if name == "bronze_order_items" else "skipped" if name in lost else "succeeded"
        assert (log[1, name].status, log[3, name].status) == ("succeeded", status)
        assert (log[3, name].row_count is None) == (status != "succeeded")
    assert "price" in log[3, "bronze_order_items"].error and log[2, "fact_sales"].status == "skipped"
    assert read_table(spark, f"{root}/bronze_products").count() == 100
    assert_same_rows(read_table(spark, f"{root}/fact_sales").collect(), facts)


def test_an_earlier_refresh_is_restored_whole(spark, scratch):
    at = [datetime(2024, 1, day) for day in (1, 2)]
    for when in at:
        refresh.full_refresh(spark, SF001, scratch, when)
    assert restore_version(spark, scratch, 1, keep=[refresh.LOG]) == 3
    times = lambda v: [r[0] for r in read_table(spark, f"{scratch}/bronze_orders", version=v).select("ingestion_time").distinct().collect()]
    assert [times(v) for v in (1, 2, 3)] == [[at[0]], [at[1]], [at[0]]]
    assert read_table(spark, f"{scratch}/{refresh.LOG}").count() == 36
    assert jobs.revenue_by_version(spark, scratch, [1, 3]).groupBy("year", "month").count().where("count != 2").count() == 0


def test_pairs_of_a_very_large_order(spark):
    from souk.operators.baskets import bought_together

    # Made-up orders: one of 2,000 products, and many that share two of them.
    large = spark.range(2000).select(F.lit("big").alias("order_id"), F.format_string("p%04d", "id").alias("product_id"))
    small = [spark.range(50).select(F.format_string("o%d", "id").alias("order_id"), F.lit(p).alias("product_id")) for p in ("p0001", "p0002", "p0002")]
    pairs = bought_together(reduce(lambda a, b: a.unionByName(b), small, large)).persist()
    assert pairs.count() == pairs.select("product_a", "product_b").distinct().count() == 2000 * 1999 // 2
    top = pairs.orderBy(F.desc("orders_together")).first()
    assert tuple(top)[:5] == ("p0001", "p0002", 51, 51, 51) and top.lift == 1.0
    assert pairs.where("orders_together > 1").count() == 1 and pairs.where("product_a >= product_b").count() == 0
    pairs.unpersist()
