"""Order status change feed: history, point-in-time state, transitions and upserts.

The feed is delivered at least once and out of event order. Copies of a change share
its ``change_id`` (and all other values), so each change counts once; within an order
changes are ordered by ``status_at`` and then ``change_id``, never by arrival.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import days_between
from souk.functions.columns import wall_time
from souk.operators.keys import with_successor
from souk.operators.silver import SILVER_CTES_SQL

ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_days",
    "last_change_id",
]

# Bookkeeping kept in the stored orders table next to ORDER_COLUMNS, so a later batch
# can tell whether its changes are newer than the ones already applied.
TRACKING_COLUMNS = ["last_change_at", "delivery_change_at", "delivery_change_id"]


def distinct_changes(changes: DataFrame, with_order: bool = True) -> DataFrame:
    """One row per ``change_id``; with ``with_order``, changes without an order are dropped."""
    if with_order:
        changes = changes.where(F.col("order_id").isNotNull())
    return changes.dropDuplicates(["change_id"])


def status_history(changes: DataFrame) -> DataFrame:
    """Slowly changing history: one version per change, valid until the order's next
    change; the last version of each order is current. Equal consecutive statuses
    stay separate versions. The next change is found without a per-order window, so an
    order with an enormous number of changes is still spread over many tasks."""
    d = distinct_changes(changes)
    nxt = with_successor(d, "order_id", ["status_at", "change_id"], ["status_at"])
    return nxt.select(
        "change_id",
        "order_id",
        F.upper("order_status").alias("order_status"),
        F.col("status_at").alias("valid_from"),
        F.col("next_status_at").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def state_as_of(changes: DataFrame, as_of: dt.datetime = dt.datetime(2018, 6, 30, 23, 59, 59)) -> DataFrame:
    """Each order's latest change with ``status_at <= as_of``, whatever its arrival.

    A max over (status_at, change_id) per order: copies give the same max, and the
    aggregation combines map-side, so no dedup pass or window is needed.
    """
    latest = (
        changes.where(F.col("order_id").isNotNull() & (F.col("status_at") <= wall_time(as_of)))
        .groupBy("order_id")
        .agg(F.max(F.struct("status_at", "change_id", "order_status")).alias("_w"))
    )
    return latest.select(
        "order_id",
        F.col("_w.change_id").alias("change_id"),
        F.upper(F.col("_w.order_status")).alias("order_status"),
        F.col("_w.status_at").alias("status_at"),
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Count and mean hours of each status-to-status step between consecutive changes."""
    d = distinct_changes(changes).select("order_id", "change_id", "status_at", F.upper("order_status").alias("status"))
    pairs = with_successor(d, "order_id", ["status_at", "change_id"], ["status", "status_at"]).where(
        F.col("next_status_at").isNotNull()
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("status_at"), F.col("next_status_at")) / F.lit(3_600_000_000.0)
    return pairs.groupBy(F.col("status").alias("from_status"), F.col("next_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.avg(hours).alias("avg_hours")
    )


def feed_lateness(changes: DataFrame) -> DataFrame:
    """Per arrival day: distinct changes, those arriving over a day after they happened,
    and the largest lag in whole seconds."""
    d = distinct_changes(changes, with_order=False)
    lag_us = F.timestamp_diff("MICROSECOND", F.col("status_at"), F.col("received_at"))
    return d.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(lag_us > F.lit(86_400_000_000)).alias("late_changes"),
        F.floor(F.max(lag_us) / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def latest_per_order(changes: DataFrame) -> DataFrame:
    """Per order, the winning change and the latest change that carries a delivery date.

    Max-aggregations are associative and idempotent, so batches can be folded in any
    order and replayed without changing the result.
    """
    carries = F.col("order_delivered_customer_date").isNotNull()
    return (
        changes.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max(F.struct("status_at", "change_id", "order_status")).alias("_win"),
            F.max(F.when(carries, F.struct("status_at", "change_id", "order_delivered_customer_date"))).alias("_dlv"),
        )
    )


def with_tracking(orders: DataFrame) -> DataFrame:
    """Silver orders shaped as an upsert target: no load time, change bookkeeping empty."""
    base = [c for c in ORDER_COLUMNS if c != "last_change_id"]
    return orders.select(
        *base,
        F.lit(None).cast("bigint").alias("last_change_id"),
        F.lit(None).cast("timestamp_ntz").alias("last_change_at"),
        F.lit(None).cast("timestamp_ntz").alias("delivery_change_at"),
        F.lit(None).cast("bigint").alias("delivery_change_id"),
    )


def _newer(at: str, cid: str, old_at: str, old_id: str):
    """True when change (at, cid) comes after the stored (old_at, old_id), or none is stored."""
    return F.col(old_at).isNull() | (F.col(at) > F.col(old_at)) | ((F.col(at) == F.col(old_at)) & (F.col(cid) > F.col(old_id)))


def merge_changes(target: DataFrame, changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Upsert a batch of changes into orders shaped by :func:`with_tracking`.

    The latest change per order sets the upper-cased status and ``last_change_id``;
    the latest change carrying a delivery date sets that date, and ``delivery_days``
    is recomputed. A change older than the one already applied never wins, and
    applying a batch twice changes nothing. Orders unknown to the target are added
    with only these columns set. Returns the target columns plus bookkeeping, then the
    ``keep`` columns of the target as they were.
    """
    batch = latest_per_order(changes).select(
        "order_id",
        F.col("_win.status_at").alias("_w_at"),
        F.col("_win.change_id").alias("_w_id"),
        F.col("_win.order_status").alias("_w_status"),
        F.col("_dlv.status_at").alias("_d_at"),
        F.col("_dlv.change_id").alias("_d_id"),
        F.col("_dlv.order_delivered_customer_date").alias("_d_date"),
    )
    joined = target.join(batch, "order_id", "full_outer")
    status_wins = F.col("_w_id").isNotNull() & _newer("_w_at", "_w_id", "last_change_at", "last_change_id")
    date_wins = F.col("_d_id").isNotNull() & _newer("_d_at", "_d_id", "delivery_change_at", "delivery_change_id")
    delivered = F.when(date_wins, F.col("_d_date")).otherwise(F.col("order_delivered_customer_date"))
    merged = joined.select(
        "order_id",
        "customer_id",
        F.when(status_wins, F.upper("_w_status")).otherwise(F.col("order_status")).alias("order_status"),
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        delivered.alias("order_delivered_customer_date"),
        "order_estimated_delivery_date",
        F.when(status_wins, F.col("_w_id")).otherwise(F.col("last_change_id")).alias("last_change_id"),
        F.when(status_wins, F.col("_w_at")).otherwise(F.col("last_change_at")).alias("last_change_at"),
        F.when(date_wins, F.col("_d_at")).otherwise(F.col("delivery_change_at")).alias("delivery_change_at"),
        F.when(date_wins, F.col("_d_id")).otherwise(F.col("delivery_change_id")).alias("delivery_change_id"),
        *keep,
    )
    merged = merged.withColumn(
        "delivery_days", days_between("order_delivered_customer_date", "order_purchase_timestamp")
    )
    return merged.select(*ORDER_COLUMNS, *TRACKING_COLUMNS, *keep)


# Expected-result SQL (DuckDB) over the raw change feed.
_DISTINCT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_status_changes WHERE order_id IS NOT NULL)"""

SCD2_ORDER_STATUS_HISTORY_SQL = _DISTINCT_CHANGES_SQL + """
SELECT change_id, order_id, upper(order_status) AS order_status, status_at AS valid_from,
       lead(status_at) OVER (PARTITION BY order_id ORDER BY status_at, change_id) AS valid_to,
       lead(status_at) OVER (PARTITION BY order_id ORDER BY status_at, change_id) IS NULL AS is_current
FROM d"""

ORDER_STATE_AS_OF_SQL = _DISTINCT_CHANGES_SQL + """
SELECT order_id, change_id, upper(order_status) AS order_status, status_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_at DESC, change_id DESC) AS rn
      FROM d WHERE status_at <= TIMESTAMP '2018-06-30 23:59:59') WHERE rn = 1"""

STATUS_TRANSITION_DURATIONS_SQL = _DISTINCT_CHANGES_SQL + """
, p AS (SELECT lag(upper(order_status)) OVER w AS from_status, upper(order_status) AS to_status,
               lag(status_at) OVER w AS from_at, status_at AS to_at
        FROM d WINDOW w AS (PARTITION BY order_id ORDER BY status_at, change_id))
SELECT from_status, to_status, count(*) AS transitions,
       avg(epoch_us(to_at) - epoch_us(from_at)) / 3600000000.0 AS avg_hours
FROM p WHERE from_at IS NOT NULL GROUP BY 1, 2"""

CHANGE_FEED_LATENESS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_status_changes)
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS changes,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(status_at) > 86400000000) AS late_changes,
       CAST(floor(max(epoch_us(received_at) - epoch_us(status_at)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM d GROUP BY 1"""

MERGED_ORDERS_CTES_SQL = """,
d AS (SELECT DISTINCT * FROM order_status_changes WHERE order_id IS NOT NULL),
w AS (SELECT order_id, change_id, order_status
      FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_at DESC, change_id DESC) AS rn FROM d)
      WHERE rn = 1),
dl AS (SELECT order_id, order_delivered_customer_date AS dd
       FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY status_at DESC, change_id DESC) AS rn
             FROM d WHERE order_delivered_customer_date IS NOT NULL)
       WHERE rn = 1),
m AS (SELECT coalesce(o.order_id, w.order_id) AS order_id, o.customer_id,
             coalesce(upper(w.order_status), o.order_status) AS order_status,
             o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
             coalesce(dl.dd, o.order_delivered_customer_date) AS order_delivered_customer_date,
             o.order_estimated_delivery_date, w.change_id AS last_change_id
      FROM silver_orders o FULL OUTER JOIN w ON o.order_id = w.order_id
      LEFT JOIN dl ON dl.order_id = coalesce(o.order_id, w.order_id))"""

MERGED_ORDERS_SELECT_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
       last_change_id
FROM m"""

INCREMENTAL_ORDER_UPSERT_SQL = "WITH" + SILVER_CTES_SQL + MERGED_ORDERS_CTES_SQL + MERGED_ORDERS_SELECT_SQL

CANCELLATION_RATE_BY_MONTH_SQL = (
    "WITH"
    + SILVER_CTES_SQL
    + MERGED_ORDERS_CTES_SQL
    + ",\nmerged AS ("
    + MERGED_ORDERS_SELECT_SQL
    + """)
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       count(*) AS orders,
       count(*) FILTER (WHERE trim(upper(order_status), ' ') IN ('CANCELED', 'UNAVAILABLE')) AS cancelled_orders,
       round((count(*) FILTER (WHERE trim(upper(order_status), ' ') IN ('CANCELED', 'UNAVAILABLE')))::DOUBLE
             / count(*) * 100, 2) AS cancel_rate_pct
FROM merged GROUP BY 1, 2"""
)
