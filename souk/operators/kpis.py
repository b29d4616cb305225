"""The five KPI tables computed from the sales fact.

Each KPI is one lazy plan: the fact is scanned once and every count, share and
formatted percentage stays in Spark, with no value pulled into Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import exact_sum, percent_text, round_half_up, round_money_sum
from souk.operators.star import STAR_CTES_SQL


def purchase_month(df: DataFrame, ts: str = "order_purchase_timestamp") -> list:
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


def kpi_revenue_trends(fact: DataFrame) -> DataFrame:
    """Unrounded exact sum of ``total_sales`` (price plus freight) per purchase year and
    month, every status included, in time order with the NULL month first."""
    return (
        fact.groupBy(*purchase_month(fact))
        .agg(exact_sum("total_sales").alias("revenue"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def kpi_top_products(fact: DataFrame, products: DataFrame, n: int | None = None, key: str = "product_key") -> DataFrame:
    """Price revenue per product, rounded to cents, labelled with the product's category,
    highest first with ties by key; the key is not shown, so labels can repeat.

    ``key`` is ``product_key`` for the keyed dimension; ``product_id`` gives the same
    groups and order, since keys are numbered in ``product_id`` order.
    """
    totals = fact.groupBy(key).agg(round_money_sum("revenue").alias("total_revenue"))
    labelled = totals.join(products.select(key, "product_category_name"), key, "left")
    ranked = labelled.orderBy(F.col("total_revenue").desc_nulls_last(), F.col(key).asc())
    if n is not None:
        ranked = ranked.limit(n)
    return ranked.select("product_category_name", "total_revenue")


def kpi_customer_retention(fact: DataFrame) -> DataFrame:
    """Fact customers, those with more than one distinct order, and their share as text."""
    per_customer = fact.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    counts = per_customer.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("orders") > 1).alias("retained_customers"),
    )
    return counts.select(
        "total_customers",
        "retained_customers",
        percent_text("retained_customers", "total_customers").alias("retention_rate"),
    )


def kpi_delivery_delays(fact: DataFrame) -> DataFrame:
    """Lateness over fact lines: lines, lines with a positive delay, their share as text,
    mean delay to two places (early deliveries lower it) and the maximum delay."""
    delay = F.col("delivery_delay_days")
    stats = fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(delay > 0).alias("late_orders"),
        F.avg(delay).alias("avg_delay"),
        F.max(delay).alias("max_delay_days"),
    )
    return stats.select(
        "total_orders",
        "late_orders",
        percent_text("late_orders", "total_orders").alias("late_delivery_percentage"),
        round_half_up("avg_delay", 2).alias("avg_delay_days"),
        "max_delay_days",
    )


def kpi_order_status(fact: DataFrame) -> DataFrame:
    """Distinct orders per status and their share of all distinct fact orders.

    Every order has exactly one status, so the distinct orders of the whole fact are the
    sum of the per-status counts; that sum runs over the few status rows, not the fact.
    """
    per_status = fact.groupBy("order_status").agg(F.count_distinct("order_id").alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy())
    return per_status.select(
        "order_status",
        "order_count",
        F.round(F.try_divide(F.col("order_count"), total) * F.lit(100), 2).alias("percentage"),
    )


def late_lines_by_status(fact: DataFrame) -> DataFrame:
    """The order-status KPI with the number of late lines of each status."""
    late = fact.groupBy("order_status").agg(F.count_if(F.col("delivery_delay_days") > 0).alias("late_lines"))
    shares = kpi_order_status(fact)
    # A NULL status is a group like any other.
    late = late.withColumnRenamed("order_status", "_status")
    return shares.join(late, F.col("order_status").eqNullSafe(F.col("_status"))).drop("_status")


# Expected-result SQL (DuckDB) for each KPI over the raw tables.
def round_mean_sql(col: str) -> str:
    """SQL for the mean of an integer column rounded half away from zero to 2 places,
    computed exactly from the integer sum and count (NULL when there is no value)."""
    s, n = f"sum({col})", f"count({col})"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL ELSE "
        f"sign({s}) * ((abs({s}) * 200 + {n}) // (2 * {n})) / 100.0 END)"
    )


REVENUE_TRENDS_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       CAST(sum(CAST(total_sales AS DECIMAL(18,4))) AS DOUBLE) AS revenue
FROM fact_sales GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
)

TOP_PRODUCTS_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """
SELECT p.product_category_name, t.total_revenue
FROM (SELECT product_key, CAST(round(sum(CAST(revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_revenue
      FROM fact_sales GROUP BY product_key) t
LEFT JOIN dim_product p ON t.product_key = p.product_key
ORDER BY t.total_revenue DESC NULLS LAST, t.product_key"""
)

CUSTOMER_RETENTION_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """
, per_customer AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM fact_sales GROUP BY customer_id)
SELECT count(*) AS total_customers, count(*) FILTER (WHERE n > 1) AS retained_customers,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE printf('%.2f', (count(*) FILTER (WHERE n > 1))::DOUBLE / count(*) * 100) END AS retention_rate
FROM per_customer"""
)

DELIVERY_DELAYS_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE delivery_delay_days > 0) AS late_orders,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE printf('%.2f', (count(*) FILTER (WHERE delivery_delay_days > 0))::DOUBLE / count(*) * 100)
       END AS late_delivery_percentage,
       """
    + round_mean_sql("delivery_delay_days")
    + """ AS avg_delay_days,
       max(delivery_delay_days) AS max_delay_days
FROM fact_sales"""
)

ORDER_STATUS_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """
SELECT order_status, count(DISTINCT order_id) AS order_count,
       round(count(DISTINCT order_id)::DOUBLE / (SELECT count(DISTINCT order_id) FROM fact_sales) * 100, 2)
         AS percentage
FROM fact_sales GROUP BY order_status"""
)
