"""Replacing stored rows by key, and upserting status changes into the stored orders.

Large tables are partitioned by month in a hidden column. Replacing rows first finds the
months that hold them (a scan of the key columns), then reads, merges and rewrites only
those; Parquet has no in-place update, so this keeps the rewrite proportional to the months
that a change touches rather than to the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import pack_ids, unpack_ids
from souk.operators import changes as H
from souk.operators.cleaning import keep_first_per_key
from souk.session import shared_folder
from souk.sources.tables import Release, read_table

MONTH = "month_index"
# From this share of all orders on, finding their rows and putting others in place moves more
# rows than building the whole table again.
SHARE_TO_REBUILD = 0.1


def month_index(ts: str) -> Column:
    """Months since year 0, the partition that a row with time ``ts`` belongs to."""
    return F.year(ts) * F.lit(12) + F.month(ts) - F.lit(1)


def order_columns() -> dict[str, Column]:
    """Hidden columns of stored silver orders: their month, and which changes were applied."""
    types = {"last_change_id": "bigint", "last_change_at": "timestamp_ntz", "delivery_change_at": "timestamp_ntz", "delivery_change_id": "bigint"}
    return {MONTH: month_index("order_purchase_timestamp"), **{c: F.lit(None).cast(t) for c, t in types.items()}}


def touches_many(orders: DataFrame, stored: DataFrame) -> bool:
    """Whether a table is better built again as a whole than searched for the rows of these orders."""
    return orders.count() > SHARE_TO_REBUILD * stored.count()


def with_keys(df: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``on`` columns are among those of ``keys`` (or not, with left_anti).

    A NULL part of a key is a value like any other."""
    wanted = pack_ids(keys.select(*on)).distinct().select(*[F.col(c).alias(f"_{c}") for c in on])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on]
    return unpack_ids(pack_ids(df).join(wanted, reduce(Column.__and__, same), how))


def changed_survivors(stored: DataFrame, load: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``load``, one per key, that take the place of the stored survivor or are new."""
    rivals = with_keys(stored, load, keys).withColumn("_new", F.lit(False))
    both = rivals.unionByName(load.withColumn("_new", F.lit(True)))
    # The flag is compared last, so an equal row changes nothing.
    return keep_first_per_key(both, keys).where("_new").drop("_new")


def replace_rows(release: Release, name: str, gone: DataFrame, rows: DataFrame, on: Sequence[str]) -> None:
    """Take the rows with a key of ``gone`` out of a stored table and put ``rows`` in.

    Columns that ``rows`` lacks become NULL. Only partitions that hold such rows are rewritten.
    """
    entry, stored = release.entry(name), release.read(name, hidden=True)
    new = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema])
    by = entry["partition_by"]
    if not by:
        return release.overwrite(name, with_keys(stored, gone, on, "left_anti").unionByName(new))
    held = with_keys(stored.select(*on, *by), gone, on).select(*by).distinct()
    # One row for each partition at most: it is looked up, not joined, to prune the scan.
    touched = held.unionByName(new.select(*by)).distinct().collect()
    there = [reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(row[c])) for c in by]) for row in touched]
    part = stored.where(reduce(Column.__or__, there, F.lit(False)))
    kept = with_keys(part, gone, on, "left_anti").unionByName(new)
    release.replace_partitions(name, kept, [tuple(row) for row in touched])


def store_upsert_target(release: Release, orders: DataFrame, name: str = "silver_orders") -> None:
    """Store silver orders so that status changes can be merged into them."""
    release.overwrite(name, orders, hidden=order_columns(), partition_by=[MONTH])


def store_orders(orders: DataFrame, path: str) -> None:
    """Store and publish silver orders at ``path``, ready for status changes."""
    root, _, name = path.rstrip("/").rpartition("/")
    release = Release(orders.sparkSession, root)
    store_upsert_target(release, orders, name)
    release.publish()


def merge_into_orders(release: Release, changes: DataFrame, name: str = "silver_orders") -> DataFrame:
    """Merge a batch of changes into the stored orders; returns the ids of the orders it touched.

    Silver orders that were stored without the hidden columns get them first. Applying a
    batch again gives the same table."""
    if MONTH not in release.entry(name)["partition_by"]:
        store_upsert_target(release, release.read(name), name)
    shared_folder(release.spark)
    touched = changes.where(F.col("order_id").isNotNull()).select("order_id").distinct().checkpoint()
    stored = release.read(name, hidden=True)
    whole = touches_many(touched, stored)
    if not whole:
        stored = with_keys(stored, touched, ["order_id"])
    extra = [c for c in stored.columns if c not in (*H.ORDER_COLUMNS, *H.TRACKING_COLUMNS, MONTH)]  # such as the load time
    merged = unpack_ids(H.merge_changes(pack_ids(stored), pack_ids(changes), extra)).withColumn(MONTH, month_index("order_purchase_timestamp"))
    if whole:
        release.replace_partitions(name, merged)
    else:
        replace_rows(release, name, touched, merged, ["order_id"])
    return touched


def apply_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Merge a batch of changes into the stored orders at ``path`` and publish them."""
    root, _, name = path.rstrip("/").rpartition("/")
    release = Release(spark, root)
    merge_into_orders(release, changes, name)
    release.publish()


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """The stored orders with the upsert output columns."""
    return read_table(spark, path, hidden=True).select(*H.ORDER_COLUMNS)
