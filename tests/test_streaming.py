"""Streams read in several micro-batches, stopped and restarted, against batch answers."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from souk.operators import changes, kpis
from souk.plans import jobs
from souk.sources.tables import read_table
from souk.streaming import feeds
from tests.conftest import SF01, assert_same_rows, duck

STATIC = ("customers", "products", "shop_orders", "order_items", "order_status_changes")


@pytest.fixture
def source(scratch):
    for t in STATIC:
        shutil.copy(f"{SF01}/{t}.parquet", f"{scratch}/{t}.parquet")
    return scratch


def _to_folder(source: str, table: str, parts: int, extra_rows=None) -> None:
    """Turn ``table`` into a folder of ``parts`` files in row (arrival) order."""
    os.rename(f"{source}/{table}.parquet", f"{source}/{table}.single")
    data = pq.read_table(f"{source}/{table}.single")
    if extra_rows is not None:
        data = pa.concat_tables([data, pa.Table.from_pylist(extra_rows, schema=data.schema)])
    step = -(-data.num_rows // parts)
    os.makedirs(f"{source}/{table}.parquet")
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), f"{source}/{table}.parquet/part-{i:03d}.parquet")


def test_change_landing_and_daily_counts_over_batches(spark, source, scratch):
    _to_folder(source, "order_status_changes", 4)
    landed = jobs.streaming_change_dedup(spark, source, root=f"{scratch}/out", files_per_batch=1)
    con = duck(SF01)
    assert_same_rows(landed.collect(), con.execute(feeds.DISTINCT_CHANGES_SQL).fetchall())
    counts = jobs.streaming_daily_status_counts(spark, source, root=f"{scratch}/out", files_per_batch=1)
    assert_same_rows(counts.collect(), con.execute(feeds.DAILY_STATUS_COUNTS_SQL).fetchall())


def test_order_upsert_restarts_without_loss(spark, source, scratch):
    _to_folder(source, "order_status_changes", 4)
    held = f"{scratch}/held"
    os.makedirs(held)
    for name in ("part-002.parquet", "part-003.parquet"):
        os.rename(f"{source}/order_status_changes.parquet/{name}", f"{held}/{name}")
    root = f"{scratch}/out"
    jobs.streaming_order_status_upsert(spark, source, root=root, files_per_batch=1)
    for name in ("part-002.parquet", "part-003.parquet"):
        os.rename(f"{held}/{name}", f"{source}/order_status_changes.parquet/{name}")
    final = jobs.streaming_order_status_upsert(spark, source, root=root, files_per_batch=1)
    expected = duck(SF01).execute(changes.INCREMENTAL_ORDER_UPSERT_SQL).fetchall()
    assert_same_rows(final.collect(), expected)
    again = jobs.streaming_order_status_upsert(spark, source, root=root, files_per_batch=1)
    assert_same_rows(again.collect(), expected)


def test_revenue_stream_with_a_later_cheaper_copy(spark, source, scratch):
    first = pq.read_table(f"{SF01}/order_items.parquet").slice(0, 1).to_pylist()[0]
    # A made-up later copy of the first line, cheaper, so it replaces the survivor.
    copy = dict(first, price=first["price"] / 2)
    _to_folder(source, "order_items", 5, extra_rows=[copy])
    got = jobs.streaming_revenue_trends(spark, source, root=f"{scratch}/out", files_per_batch=1)
    con = duck(SF01)
    con.execute("DROP VIEW order_items")
    con.execute(f"CREATE VIEW order_items AS SELECT * FROM read_parquet('{source}/order_items.parquet/*.parquet')")
    assert_same_rows(got.collect(), con.execute(kpis.REVENUE_TRENDS_SQL).fetchall(), ordered=True)


def test_revenue_stream_restarts_without_loss(spark, source, scratch):
    _to_folder(source, "order_items", 4)
    held = f"{scratch}/held"
    os.makedirs(held)
    for name in ("part-002.parquet", "part-003.parquet"):
        os.rename(f"{source}/order_items.parquet/{name}", f"{held}/{name}")
    root = f"{scratch}/out"
    jobs.streaming_revenue_trends(spark, source, root=root, files_per_batch=1)
    for name in ("part-002.parquet", "part-003.parquet"):
        os.rename(f"{held}/{name}", f"{source}/order_items.parquet/{name}")
    got = jobs.streaming_revenue_trends(spark, source, root=root, files_per_batch=1)
    assert_same_rows(got.collect(), duck(SF01).execute(kpis.REVENUE_TRENDS_SQL).fetchall(), ordered=True)


def test_daily_counts_survive_a_stray_future_date(spark, scratch):
    """The changes are made up for the test; the first batch holds a date far in the future."""
    schema = "change_id long, order_status string, status_at timestamp_ntz"
    for batch in range(3):
        day = "2030-01-01" if batch == 0 else f"2018-01-0{batch}"
        rows = spark.sql(f"select id + {10 * batch} as change_id, 'shipped' as order_status, timestamp_ntz'{day} 10:00:00' as status_at from range(4)")
        rows.union(rows).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    feed = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed")
    feeds.run(lambda: feeds.store_daily_status_counts(feed, f"{scratch}/counts", f"{scratch}/ck"))
    assert sum(r.changes for r in read_table(spark, f"{scratch}/counts").collect()) == 12
