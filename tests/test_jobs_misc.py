"""Upsert idempotence, schema checks that stop landing, and the command line."""

import pytest
from pyspark.sql import functions as F

from souk.__main__ import main
from souk.plans import jobs, upserts
from souk.sources.tables import SchemaMismatch, read_source
from tests.conftest import SF001, assert_same_rows


def test_applying_the_same_changes_twice_changes_nothing(spark, scratch):
    path = f"{scratch}/orders"
    upserts.store_orders(jobs.clean_orders(spark, SF001), path)
    changes = spark.read.parquet(f"{SF001}/order_status_changes.parquet")
    once = jobs.upsert_order_changes(spark, path, changes).collect()
    twice = jobs.upsert_order_changes(spark, path, changes).collect()
    assert_same_rows(twice, once)


def test_an_older_change_never_overrides_a_newer_one(spark, scratch):
    path = f"{scratch}/orders"
    upserts.store_orders(jobs.clean_orders(spark, SF001), path)
    changes = spark.read.parquet(f"{SF001}/order_status_changes.parquet").where("order_id IS NOT NULL")
    latest = changes.groupBy("order_id").agg(F.max(F.struct("status_at", "change_id")).alias("w"))
    newest = (
        changes.join(latest, "order_id")
        .where((F.col("status_at") == F.col("w.status_at")) & (F.col("change_id") == F.col("w.change_id")))
        .select(*changes.columns)
    )
    older = changes.exceptAll(newest)
    jobs.upsert_order_changes(spark, path, newest)
    after_older = jobs.upsert_order_changes(spark, path, older).collect()
    expected = jobs.upsert_order_changes(spark, path, changes).collect()
    assert_same_rows(after_older, expected)


def test_mismatched_source_stops_landing(spark, scratch):
    bad = spark.read.parquet(f"{SF001}/customers.parquet").withColumn("customer_zip_code_prefix", F.lit(1))
    bad.write.parquet(f"{scratch}/customers.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, scratch, "customers")
    rows = {r.column_name: r.status for r in jobs.source_schema_check(spark, SF001).collect()}
    assert set(rows.values()) == {"ok"}


def test_command_line_runs_a_job(spark, capsys):
    main(["run", "kpi_customer_retention", SF001, "--show", "5"])
    assert "retention_rate" in capsys.readouterr().out
