"""Streaming jobs: change landing, daily status counts, order upserts, live revenue."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.operators.cleaning import drop_null_keys, keep_first_per_key
from souk.plans.upserts import MONTH, apply_changes, changed_survivors, replace_rows, with_keys
from souk.sources import files
from souk.sources.schemas import DECLARED
from souk.sources.tables import Release, overwrite_table, read_table


def read_feed(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files of one raw table, or one such file, read as a stream
    with the table's declared schema. New files in the folder are picked up in later
    micro-batches; ``files_per_batch`` caps how many files one micro-batch reads."""
    reader = spark.readStream.schema(DECLARED[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if not files.is_dir(spark, path):
        # A stream source must be a folder or a pattern; a one-item brace pattern
        # names exactly this file.
        parent, _, name = path.rstrip("/").rpartition("/")
        path = f"{parent}/{{{name}}}"
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- change landing


def land_distinct_changes(feed: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Append each change once to a Parquet table, whatever number of copies arrive.

    Every ``change_id`` seen is kept in the state store, so copies arriving in any later
    batch or after a restart are dropped exactly.
    """
    deduped = feed.dropDuplicates(["change_id"])
    return (
        deduped.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- daily counts


def daily_status_counts(feed: DataFrame) -> DataFrame:
    """Distinct changes per event day (of ``status_at``) and upper-cased status.

    Copies are dropped by ``change_id``, all of which stay in the state store: a watermark
    would drop changes that arrive late, or all others after one stray future date.
    """
    deduped = feed.dropDuplicates(["change_id"])
    return deduped.groupBy(
        F.to_date("status_at").alias("status_date"), F.upper("order_status").alias("order_status")
    ).agg(F.count(F.lit(1)).alias("changes"))


def store_daily_status_counts(feed: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the stored daily counts equal to the counts over everything read so far."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch, table_path)

    return (
        daily_status_counts(feed)
        .writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- order upserts


def upsert_changes_stream(feed: DataFrame, orders_path: str, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch of changes into the stored orders table.

    The merge (:func:`souk.operators.changes.merge_changes`) is order-independent and
    idempotent, so micro-batch sizes, arrival order and a replayed batch after a
    restart all give the same stored table. Each batch rewrites only the purchase
    months of the orders it touches (:mod:`souk.plans.upserts`).
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_changes(batch.sparkSession, orders_path, batch)

    return (
        feed.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- live revenue

_LINE_KEYS = ["order_id", "order_item_id"]
_LINE_VALUES = ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
_TOTALS = "year int, month int, lines bigint, valued_lines bigint, revenue decimal(38,4)"


def revenue_contributions(lines: DataFrame, order_months: DataFrame, products: DataFrame) -> DataFrame:
    """What each line adds to its purchase month: one fact line and its price plus freight,
    times the line's ``_sign`` (+1 for a new survivor, -1 for the one it replaces).

    Lines count only with a positive price, a known product and an order in
    ``order_months`` (silver orders with a known customer), exactly as in the fact.
    """
    fact_lines = (
        lines.where(F.col("price") > 0)
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(order_months, "order_id", "inner")
    )
    total = (F.col("price") + F.col("freight_value")).cast("decimal(18,4)")
    sign = F.col("_sign")
    return fact_lines.select(
        "year",
        "month",
        sign.cast("bigint").alias("lines"),
        F.when(total.isNotNull(), sign).otherwise(F.lit(0)).cast("bigint").alias("valued_lines"),
        (total * sign).cast("decimal(38,4)").alias("revenue"),
    )


def _month_sums(rows: DataFrame) -> DataFrame:
    """Per-month sums of lines, valued lines and revenue (NULL months included)."""
    return rows.groupBy("year", "month").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("valued_lines").cast("bigint").alias("valued_lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
    )


def start_revenue(root: str, order_months: DataFrame, products: DataFrame) -> None:
    """Store what live revenue needs under ``root``: the static side, and its own two tables
    unless an earlier stream filled them.

    ``order_months`` has order_id, year and month of silver orders with a known customer,
    ``products`` the product_id of silver products.
    """
    spark = order_months.sparkSession
    release = Release(spark, root)
    release.overwrite("order_months", order_months)
    release.overwrite("product_ids", products)
    if release.entry("line_survivors") is None:
        items = spark.createDataFrame([], DECLARED["order_items"]).select(*_LINE_KEYS, *_LINE_VALUES)
        release.overwrite("line_survivors", items.withColumn(MONTH, F.lit(None).cast("int")), partition_by=[MONTH])
        release.overwrite("month_totals", spark.createDataFrame([], _TOTALS))
    release.publish()


def maintain_revenue(feed: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep monthly revenue current as order lines arrive.

    The surviving copy of every line is stored by purchase month, by the rule of silver:
    smallest by the other columns, NULLs last. A micro-batch is compared with the stored lines
    of its months only; where a new copy takes over, the month's totals change by the new
    contribution minus the old one. Lines and totals are published together, so a batch that
    is replayed after a stop finds its lines stored and changes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        release = Release(batch.sparkSession, root)
        order_months = release.read("order_months")
        index = (F.col("year") * F.lit(12) + F.col("month") - F.lit(1)).alias(MONTH)
        arrived = keep_first_per_key(drop_null_keys(batch, "order_id", "product_id").select(*_LINE_KEYS, *_LINE_VALUES), _LINE_KEYS)
        arrived = arrived.join(order_months.select("order_id", index), "order_id", "left").checkpoint()
        # Distinct month numbers only: at most one per calendar month.
        months = [r[0] for r in arrived.select(MONTH).distinct().collect()]
        in_months = F.coalesce(F.col(MONTH).isin([m for m in months if m is not None]), F.lit(None in months))
        stored = release.read("line_survivors").where(in_months)
        new = changed_survivors(stored, arrived, _LINE_KEYS).checkpoint()
        old = with_keys(stored, new, _LINE_KEYS)
        signed = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)))
        delta = revenue_contributions(signed.drop(MONTH), order_months, release.read("product_ids"))
        totals = _month_sums(release.read("month_totals").unionByName(delta)).where(F.col("lines") > 0)
        release.overwrite("month_totals", totals.coalesce(1))
        replace_rows(release, "line_survivors", new, new, _LINE_KEYS)
        release.publish()

    return feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def live_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue as of the last micro-batch: months with lines, in time order, revenue
    NULL where none of a month's lines had a value."""
    revenue = F.when(F.col("valued_lines") > 0, F.col("revenue").cast("double"))
    return read_table(spark, f"{root}/month_totals").select("year", "month", revenue.alias("revenue")).orderBy(
        F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


def run(query_factory: Callable[[], StreamingQuery]) -> None:
    """Start a stream that processes what is available, and wait for it to finish."""
    _run(query_factory())


# Expected-result SQL (DuckDB) for what the streams must hold once the whole feed is read.
DISTINCT_CHANGES_SQL = "SELECT DISTINCT * FROM order_status_changes"

DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(status_at AS DATE) AS status_date, upper(order_status) AS order_status, count(*) AS changes
FROM (SELECT DISTINCT * FROM order_status_changes) GROUP BY 1, 2"""
