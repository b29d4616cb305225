"""Stored tables: CSV round trips, overwrite, schema widening, self-reads and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from souk.plans import jobs, refresh
from souk.plans.inputs import star
from souk.sources.schemas import CUSTOMERS, ORDER_ITEMS
from souk.sources.tables import (
    Release, SchemaMismatch, latest_version, overwrite_table, read_csv_source, read_source, read_table, restore_version, write_csv,
)
from tests.conftest import SF001, assert_same_rows

# Made-up customers that are hard to round-trip through CSV.
ODD_CUSTOMERS = [
    ("k1", "u1", "01234", " padded city ", "SP"),
    ("k2", "u2", "00007", "tab ending\t", "RJ"),
    ("k3", "u3", "10000", "São Paulo", None),
    ("k4", "u4", "20000", "x" * 1200, "MG"),
    ("k5", "u5", "30000", 'comma, "quote"\nnew line', "BA"),
    ("k6", "u6", "40000", "", "PE"),
    (None, "u7", "50000", None, None),
]


def test_csv_round_trip_keeps_values(spark, scratch):
    df = spark.createDataFrame(ODD_CUSTOMERS, CUSTOMERS)
    write_csv(df, f"{scratch}/customers")
    back = read_csv_source(spark, f"{scratch}/customers", "customers")
    assert_same_rows(back.collect(), df.collect())


def test_one_csv_file_is_read_by_many_tasks(spark, scratch):
    # Made-up names with line breaks and quotes at every place of a field, some longer than a block.
    texts = ["a", '"', '""\n"', "\n\n", "x,\ny", '\n"', "", None, "long\n" * 1500, "end\r"]
    rows = [(f"k{i}", f"u{i}", "01234", texts[i * 7 % 10], texts[i % 7]) for i in range(400)]
    df = spark.createDataFrame(rows, CUSTOMERS)
    write_csv(df.coalesce(1), f"{scratch}/customers")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        back = read_csv_source(spark, f"{scratch}/customers", "customers")
        assert back.rdd.getNumPartitions() > 20
        assert_same_rows(back.collect(), df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_with_another_header_fails(spark, scratch):
    os.makedirs(f"{scratch}/customers")
    with open(f"{scratch}/customers/part.csv", "w") as fh:
        fh.write("customer_unique_id,customer_id,customer_zip_code_prefix,customer_city,customer_state\nu,k,1,c,s\n")
    with pytest.raises(Exception, match="header"):
        read_csv_source(spark, f"{scratch}/customers", "customers").collect()


def test_csv_round_trip_of_a_whole_source(spark, scratch):
    src = spark.read.parquet(f"{SF001}/order_items.parquet")
    write_csv(src, f"{scratch}/order_items")
    back = read_csv_source(spark, f"{scratch}/order_items", "order_items")
    assert back.schema == ORDER_ITEMS
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_malformed_csv_record_fails(spark, scratch):
    folder = f"{scratch}/bad"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w") as fh:
        # Made-up broken record: text where the line number must be an integer.
        fh.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n")
        fh.write("o1,one,p1,s1,2018-01-01 00:00:00.000000,1.0,1.0\n")
    with pytest.raises(Exception):
        read_csv_source(spark, folder, "order_items").collect()


def test_csv_ingest_lands_every_record(spark, scratch):
    for table in ("customers", "products", "shop_orders", "order_items"):
        write_csv(spark.read.parquet(f"{SF001}/{table}.parquet"), f"{scratch}/csv/{table}")
    got = {r.table_name: r.rows_read for r in jobs.ingest_csv_sources(spark, f"{scratch}/csv", f"{scratch}/t").collect()}
    expected = {"customers": 483, "products": 164, "orders": 551, "OrderItems": 836}
    assert got == expected
    bronze = read_table(spark, f"{scratch}/t/bronze_customers").drop("ingestion_time")
    assert bronze.exceptAll(spark.read.parquet(f"{SF001}/customers.parquet")).count() == 0


def test_bronze_rerun_replaces(spark, scratch):
    first = jobs.bronze_customers(spark, SF001, root=scratch, ingested_at=datetime(2024, 1, 1)).count()
    second = jobs.bronze_customers(spark, SF001, root=scratch, ingested_at=datetime(2024, 1, 2))
    assert second.count() == first == 483
    assert [r[0] for r in second.select("ingestion_time").distinct().collect()] == [datetime(2024, 1, 2)]


def test_widening_keeps_old_columns_first(spark, scratch):
    path = f"{scratch}/t"
    overwrite_table(spark.createDataFrame([(1, "a", "old")], "id int, v string, legacy string"), path)
    overwrite_table(spark.createDataFrame([(2, "b", 3.5)], "id int, v string, extra double"), path, widen=True)
    back = read_table(spark, path)
    assert back.columns == ["id", "v", "legacy", "extra"]
    assert [tuple(r) for r in back.collect()] == [(2, "b", None, 3.5)]
    with pytest.raises(SchemaMismatch):
        overwrite_table(spark.createDataFrame([("x", "b")], "id string, v string"), path, widen=True)


def test_stored_ids_take_little_more_than_their_bits(spark, scratch):
    ids = spark.range(20000).select(F.md5(F.col("id").cast("string")).alias("id")).coalesce(1)
    overwrite_table(ids, f"{scratch}/ids")
    size = sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(f"{scratch}/ids") for f in names if f.endswith(".parquet"))
    assert size < 24 * 20000  # 16 bytes of content in 32 characters each


def test_self_reading_overwrite_keeps_the_table(spark, scratch):
    path = f"{scratch}/t"
    overwrite_table(spark.range(10).withColumn("v", F.col("id") * 2), path)
    overwrite_table(read_table(spark, path).withColumn("v", F.col("v") + 1), path)
    assert sorted(r.v for r in read_table(spark, path).collect()) == [2 * i + 1 for i in range(10)]


def test_readers_see_whole_versions_while_a_table_is_replaced(spark, scratch):
    path, rows = f"{scratch}/t", 2000
    write = lambda i: overwrite_table(spark.range(rows).select(F.lit(i).alias("version")).repartition(4), path)
    write(0)
    seen, done = [], []

    def read():
        while not done:
            found = read_table(spark, path).groupBy("version").count().collect()
            assert [r["count"] for r in found] == [rows]
            seen.append(found[0].version)

    with ThreadPoolExecutor(3) as pool:
        readers = [pool.submit(read) for _ in range(3)]
        try:
            for i in range(1, 11):
                write(i)
        finally:
            done.append(True)
        for reader in readers:
            reader.result()
    assert len(set(seen)) > 2
    assert [read_table(spark, path, version=i + 1).first().version for i in range(11)] == list(range(11))


def test_readers_leave_a_stopped_write_alone(spark, scratch):
    path = f"{scratch}/t"
    overwrite_table(spark.range(5), path)
    spark.range(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/stored=half")
    with open(f"{scratch}/_versions/000000000002.json", "w") as half:  # a version that was being written
        half.write('{"t": {"schema')
    files_of = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names)
    before = files_of()
    with ThreadPoolExecutor(3) as pool:
        assert [r.result() for r in [pool.submit(lambda: read_table(spark, path).count()) for _ in range(3)]] == [5] * 3
    assert files_of() == before
    overwrite_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7


def test_tables_of_a_release_appear_together(spark, scratch):
    release = Release(spark, scratch)
    release.overwrite("a", spark.range(3))
    release.append("a", spark.range(3, 5))
    release.overwrite("b", release.read("a").where("id > 3"))
    assert latest_version(spark, scratch) == 0
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{scratch}/a")
    assert release.publish() == 1
    assert (read_table(spark, f"{scratch}/a").count(), read_table(spark, f"{scratch}/b").count()) == (5, 1)


def test_merge_schema_refresh_of_older_silver_orders(spark, scratch):
    older = jobs.clean_orders(spark, SF001).drop("delivery_days").withColumn("legacy_flag", F.lit("x"))
    overwrite_table(older, f"{scratch}/silver_orders")
    back = jobs.refresh_silver_orders(spark, SF001, scratch)
    assert back.columns[-2:] == ["legacy_flag", "delivery_days"]
    assert back.where("legacy_flag IS NOT NULL").count() == 0
    assert back.count() == jobs.clean_orders(spark, SF001).count()


def test_refresh_twice_and_restart_after_stop(spark, scratch):
    at = datetime(2024, 1, 1)
    once = {r.table_name: r.row_count for r in refresh.full_refresh(spark, SF001, f"{scratch}/a", at).collect()}
    twice = {r.table_name: r.row_count for r in refresh.full_refresh(spark, SF001, f"{scratch}/a", at).collect()}
    assert once == twice and len(once) == 18
    root = f"{scratch}/b"
    refresh.full_refresh(spark, SF001, root, at, tables=refresh.REFRESH_ORDER[:9], publish=False)
    assert latest_version(spark, root) == 0
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/dim_customer/stored=half")
    resumed = {r.table_name: r.row_count for r in refresh.resume_refresh(spark, SF001, root, at).collect()}
    assert resumed == once
    # The resumed run kept what was finished, so every table was written once.
    for name in ("bronze_orders", "silver_orders", "fact_sales", "order_status"):
        assert len([n for n in os.listdir(f"{root}/{name}") if not n.endswith("=half")]) == 1
    for name in ("fact_sales", "dim_customer", "revenue_trends"):
        a = read_table(spark, f"{scratch}/a/{name}")
        b = read_table(spark, f"{root}/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_resumed_refresh_keeps_nothing_of_an_earlier_one(spark, scratch):
    at, changed, root = datetime(2024, 1, 1), f"{scratch}/changed", f"{scratch}/kept"
    for table in ("customers", "products", "shop_orders", "order_items"):
        rows = spark.read.parquet(f"{SF001}/{table}.parquet")
        rows = rows.where(F.col("customer_state") == "SP") if table == "customers" else rows
        rows.write.parquet(f"{changed}/{table}.parquet")
    refresh.full_refresh(spark, SF001, root, at)
    refresh.full_refresh(spark, changed, root, at, tables=["bronze_customers"])
    refresh.resume_refresh(spark, changed, root, at)
    refresh.full_refresh(spark, changed, f"{scratch}/clean", at)
    for name in ("silver_customers", "dim_customer", "fact_sales"):
        a, b = read_table(spark, f"{root}/{name}"), read_table(spark, f"{scratch}/clean/{name}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_jobs_store_tables_and_one_metrics_row_each(spark, scratch):
    silver_jobs = (jobs.silver_customers, jobs.silver_products, jobs.silver_orders, jobs.silver_order_items)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda job: job(spark, SF001, root=scratch), silver_jobs))
    jobs.silver_customers(spark, SF001, root=scratch)
    stored = jobs.cleaning_counts(spark, scratch)
    assert_same_rows(stored.collect(), jobs.data_quality_metrics(spark, SF001).collect())
    assert read_table(spark, f"{scratch}/silver_order_items").count() == stored.where("table_name = 'OrderItems'").first().clean_rows


def test_dimensions_and_fact_are_stored_together(spark, scratch):
    fact = jobs.fact_sales(spark, SF001, root=scratch)
    dims = read_table(spark, f"{scratch}/dim_customer")
    assert fact.join(dims, ["customer_key", "customer_id"], "left_anti").count() == 0
    kpi = jobs.kpi_revenue_trends(spark, SF001, root=scratch)
    assert read_table(spark, f"{scratch}/revenue_trends").count() == kpi.count()


def test_partitioned_fact_reads_back_as_the_fact(spark, scratch):
    counts = jobs.fact_sales_partitioned_write(spark, SF001, root=scratch)
    stored = read_table(spark, f"{scratch}/fact_sales_by_month").drop("purchase_year", "purchase_month")
    fact = star(spark, SF001).fact
    assert counts.agg(F.sum("rows")).first()[0] == fact.count()
    assert stored.select(*fact.columns).exceptAll(fact).count() == 0


def test_failed_overwrite_keeps_the_stored_rows(spark, scratch):
    path = f"{scratch}/kept"
    overwrite_table(spark.range(5), path)
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="made up"):
        overwrite_table(failing, path)
    assert read_table(spark, path).count() == 5


def test_replaced_partitions_leave_the_others_in_place(spark, scratch):
    rows = spark.range(20).select("id", F.when(F.col("id") % 4 > 0, F.col("id") % 4).alias("part"), F.lit(0).alias("v"))
    release = Release(spark, scratch)
    release.overwrite("t", rows, partition_by=["part"])
    before = set(release.entry("t")["folders"])
    release.replace_partitions("t", rows.where("part = 1").withColumn("v", F.lit(1)), [(1,), (2,), (None,)])
    assert len(before & set(release.entry("t")["folders"])) == 1
    assert sorted((r.id, r.v) for r in release.read("t").collect()) == sorted((i, int(i % 4 == 1)) for i in range(20) if i % 4 in (1, 3))


def test_stored_tables_serve_upserts_and_kpis(spark, scratch):
    refresh.full_refresh(spark, SF001, scratch)
    for kpi in (jobs.kpi_revenue_trends, jobs.kpi_top_products, jobs.kpi_customer_retention, jobs.kpi_delivery_delays, jobs.kpi_order_status):
        assert_same_rows(kpi(spark, "unused", tables=scratch).collect(), kpi(spark, SF001).collect())
    changes = spark.read.parquet(f"{SF001}/order_status_changes.parquet")
    once = jobs.incremental_order_upsert(spark, SF001, root=scratch).collect()
    assert_same_rows(once, jobs.incremental_order_upsert(spark, SF001).collect())
    one = jobs.upsert_order_changes(spark, f"{scratch}/silver_orders", changes.limit(1)).collect()
    assert_same_rows(one, once)
    assert_same_rows(jobs.streaming_order_status_upsert(spark, SF001, root=scratch).collect(), once)


def test_refresh_from_csv_equals_parquet(spark, scratch):
    at = datetime(2024, 1, 1)
    for table in ("customers", "products", "shop_orders", "order_items"):
        write_csv(read_source(spark, SF001, table), f"{scratch}/csv/{table}")
    counts = refresh.full_refresh(spark, f"{scratch}/csv", f"{scratch}/a", at, csv=True)
    assert_same_rows(counts.collect(), refresh.full_refresh(spark, SF001, f"{scratch}/b", at).collect())
    for name in ("silver_orders", "fact_sales", "revenue_trends"):
        a, b = (read_table(spark, f"{scratch}/{root}/{name}") for root in "ab")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_rows_stay_in_the_months_of_their_survivors(spark, scratch, monkeypatch):
    plans, write = {}, Release._write

    def watched(self, name, df, *rest):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(self, name, df, *rest)

    monkeypatch.setattr(Release, "_write", watched)
    tables = ["bronze_orders", "silver_orders"]
    refresh.full_refresh(spark, SF001, scratch, tables=tables)
    assert "Rebalance" in plans["survivors_orders"] and "Rebalance" not in plans["silver_orders"]
    months = lambda name: {f.split("/")[1] for f in Release(spark, scratch).entry(name)["folders"]}
    assert months("silver_orders") == months("survivors_orders")
