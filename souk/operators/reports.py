"""Sales and delivery reports over the fact.

Each report is one aggregate plan over the fact (with customer or product attributes
joined in by the fact build where needed). Sums and counts combine map-side before
the shuffle, so a seller or product holding a large share of lines does not overload
one task. Distinct counts are planned by Spark as a two-level aggregation, which is
also combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import exact_sum, round_half_up, round_money_sum
from souk.operators.keys import number_rows
from souk.operators.kpis import round_mean_sql
from souk.operators.silver import SILVER_CTES_SQL
from souk.operators.star import STAR_CTES_SQL

TS = "order_purchase_timestamp"
DELAY_COL = "delivery_delay_days"


def _month() -> list:
    return [F.year(TS).alias("year"), F.month(TS).alias("month")]


def revenue_by_category_month(fact: DataFrame) -> DataFrame:
    """Price-plus-freight revenue and lines per product category and purchase month."""
    return fact.groupBy("product_category_name", *_month()).agg(
        exact_sum("total_sales").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def orders_and_buyers(fact: DataFrame, *by: Column) -> DataFrame:
    """Revenue, distinct orders and distinct buyers per group.

    An order has one buyer, so lines are summed to orders, orders to buyers and buyers to
    groups; two distinct counts in one aggregation would copy every line.
    """
    revenue = F.sum("revenue").alias("revenue")
    lines = fact.select("order_id", "customer_id", *by, F.col("total_sales").cast("decimal(18,4)").alias("revenue"))
    keys = [c for c in lines.columns if c not in ("order_id", "customer_id", "revenue")]
    buyers = lines.groupBy(*keys, "customer_id", "order_id").agg(revenue).groupBy(*keys, "customer_id").agg(revenue, F.count(F.lit(1)).alias("orders"))
    return buyers.groupBy(*keys).agg(F.sum("revenue").cast("double").alias("revenue"), F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"))


def revenue_by_state(fact: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct buyers per customer state as stored."""
    return orders_and_buyers(fact, F.col("customer_state"))


def category_share_of_revenue(fact: DataFrame) -> DataFrame:
    """Each category's price revenue and its share of all price revenue.

    The whole-fact total is the sum of the per-category sums, taken over the small
    category table rather than a second pass over the fact.
    """
    per = fact.groupBy("product_category_name").agg(F.sum(F.col("revenue").cast("decimal(18,4)")).alias("_rev"))
    total = F.sum("_rev").over(Window.partitionBy())
    return per.select(
        "product_category_name",
        F.col("_rev").cast("double").alias("revenue"),
        round_half_up(F.try_divide(F.col("_rev").cast("double"), total.cast("double")) * F.lit(100), 2).alias("share_pct"),
    )


def daily_revenue_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines and revenue for every calendar day, zero on days without sales."""
    daily = (
        fact.where(F.col(TS).isNotNull())
        .groupBy(F.to_date(TS).alias("date"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("total_sales").cast("decimal(18,4)")).alias("_rev"))
    )
    return calendar.select("date", "date_key", "day_name").join(daily, "date", "left").select(
        "date",
        "date_key",
        "day_name",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def weekday_revenue(fact: DataFrame) -> DataFrame:
    """Lines and revenue per weekday name of the purchase date."""
    return fact.groupBy(F.date_format(TS, "EEEE").alias("day_name")).agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("total_sales").alias("revenue")
    )


def quarterly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and distinct orders per purchase year and quarter."""
    return fact.groupBy(F.year(TS).alias("year"), F.quarter(TS).alias("quarter")).agg(
        exact_sum("total_sales").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )


def average_order_value_by_month(fact: DataFrame) -> DataFrame:
    """Distinct orders, revenue and revenue per order for each purchase month."""
    per = fact.groupBy(*_month()).agg(
        F.count_distinct("order_id").alias("orders"), exact_sum("total_sales").alias("revenue")
    )
    return per.withColumn("avg_order_value", F.col("revenue") / F.col("orders"))


def freight_ratio_by_category(fact: DataFrame) -> DataFrame:
    """Freight relative to price per category, over lines with a known freight."""
    per = (
        fact.where(F.col("freight_value").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("lines"), exact_sum("price").alias("price_sum"), exact_sum("freight_value").alias("freight_sum"))
    )
    return per.withColumn("freight_ratio", F.col("freight_sum") / F.col("price_sum"))


# Upper bounds (grams, exclusive) of the product weight bands, and their labels.
WEIGHT_BANDS = [(500, "under_500"), (2000, "500_1999"), (10000, "2000_9999")]
TOP_WEIGHT_BAND = "10000_plus"


def weight_band(col: str = "product_weight_g"):
    band = F.when(F.col(col).isNull(), F.lit(None))
    for upper, label in WEIGHT_BANDS:
        band = band.when(F.col(col) < upper, label)
    return band.otherwise(TOP_WEIGHT_BAND)


def product_weight_band_revenue(fact: DataFrame, product_key: str = "product_key") -> DataFrame:
    """Lines, price revenue and distinct products per product weight band."""
    return fact.groupBy(weight_band().alias("weight_band")).agg(
        F.count(F.lit(1)).alias("lines"),
        exact_sum("price").alias("revenue"),
        F.count_distinct(product_key).alias("products"),
    )


def top_products_per_category(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest rounded price revenue in each category.

    The rank filter lets Spark keep only the top ``k`` rows per category in each task
    before the shuffle (a partial window group limit), so a large category is cut
    down map-side.
    """
    per = fact.groupBy("product_category_name", "product_id").agg(round_money_sum("revenue").alias("total_revenue"))
    w = Window.partitionBy("product_category_name").orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("product_category_name", "rank", "product_id", "total_revenue")


def seller_revenue_ranking(fact: DataFrame) -> DataFrame:
    """Every seller's lines, distinct orders and price revenue, ranked 1..N by revenue
    (ties by seller_id). The ranking is a distributed numbering, not a single-task sort."""
    per = fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("price").cast("decimal(18,4)")).alias("_rev"),
    )
    ranked = number_rows(per, [F.col("_rev").desc_nulls_last(), F.col("seller_id").asc()], "_rank")
    return ranked.select(
        "seller_id", "lines", "orders", F.col("_rev").cast("double").alias("revenue"), F.col("_rank").cast("int").alias("revenue_rank")
    )


def seller_delivery_performance(fact: DataFrame) -> DataFrame:
    """Per seller: lines, delivered lines, late lines, late share and mean delay."""
    per = fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col(DELAY_COL)).alias("delivered_lines"),
        F.count_if(F.col(DELAY_COL) > 0).alias("late_lines"),
        F.avg(F.col(DELAY_COL)).alias("avg_delay_days"),
    )
    return per.select(
        "seller_id",
        "lines",
        "delivered_lines",
        "late_lines",
        round_half_up(F.try_divide(F.col("late_lines"), F.col("lines")) * F.lit(100), 2).alias("late_pct"),
        "avg_delay_days",
    )


def delivery_delay_by_state(fact: DataFrame) -> DataFrame:
    """The delivery-delay KPI split by customer state."""
    return fact.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(DELAY_COL) > 0).alias("late_lines"),
        round_half_up(F.avg(F.col(DELAY_COL)), 2).alias("avg_delay_days"),
        F.max(F.col(DELAY_COL)).alias("max_delay_days"),
    )


def delay_by_purchase_month(fact: DataFrame) -> DataFrame:
    """Lines, late lines and mean delay per purchase month."""
    return fact.groupBy(*_month()).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(DELAY_COL) > 0).alias("late_lines"),
        round_half_up(F.avg(F.col(DELAY_COL)), 2).alias("avg_delay_days"),
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have each number of fact lines."""
    per_order = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return per_order.groupBy("line_count").agg(F.count(F.lit(1)).alias("orders"))


def monthly_active_customers(fact: DataFrame) -> DataFrame:
    """Distinct buying customers and distinct orders per purchase month."""
    return orders_and_buyers(fact, *_month()).select("year", "month", "customers", "orders")


def order_status_by_month(fact: DataFrame) -> DataFrame:
    """Distinct orders per purchase month and status."""
    return fact.groupBy(*_month(), "order_status").agg(F.count_distinct("order_id").alias("orders"))


def delivery_days_distribution(orders: DataFrame) -> DataFrame:
    """Silver orders per number of days from purchase to delivery (negatives included)."""
    return (
        orders.where(F.col("delivery_days").isNotNull())
        .groupBy("delivery_days")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def _hours(end: str, start: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(3_600_000_000.0)


def order_funnel_timing(orders: DataFrame) -> DataFrame:
    """Mean hours between order milestones per purchase month; each mean uses the
    orders that have both of its times."""
    return orders.groupBy(*_month()).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(_hours("order_approved_at", TS)).alias("hours_to_approve"),
        F.avg(_hours("order_delivered_carrier_date", "order_approved_at")).alias("hours_to_carrier"),
        F.avg(_hours("order_delivered_customer_date", "order_delivered_carrier_date")).alias("hours_to_customer"),
    )


def seller_monthly_scorecard(fact: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines, distinct orders, price revenue, late lines,
    late share of lines and mean delay (both rounded to 2 places), to follow sellers
    over time."""
    per = fact.groupBy("seller_id", *_month()).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        exact_sum("price").alias("revenue"),
        F.count_if(F.col(DELAY_COL) > 0).alias("late_lines"),
        round_half_up(F.avg(F.col(DELAY_COL)), 2).alias("avg_delay_days"),
    )
    late_pct = round_half_up(F.try_divide(F.col("late_lines"), F.col("lines")) * F.lit(100), 2)
    return per.select("seller_id", "year", "month", "lines", "orders", "revenue", "late_lines", late_pct.alias("late_pct"), "avg_delay_days")


# Statuses that end an order without a delivery.
CANCELLED_STATUSES = ["CANCELED", "UNAVAILABLE"]


def cancellation_rate_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: orders, those whose current status (outer spaces ignored) ends
    them without delivery, and that share in percent rounded to 2 places."""
    cancelled = F.trim(F.upper("order_status")).isin(CANCELLED_STATUSES)
    per = orders.groupBy(*_month()).agg(F.count(F.lit(1)).alias("orders"), F.count_if(cancelled).alias("cancelled_orders"))
    rate = round_half_up(F.try_divide(F.col("cancelled_orders"), F.col("orders")) * F.lit(100), 2)
    return per.withColumn("cancel_rate_pct", rate)


# Expected-result SQL (DuckDB) for the reports, over the raw tables.
def _with_fact(body: str) -> str:
    return "WITH" + STAR_CTES_SQL + body


_YM = "CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month"
_DEC = "CAST(sum(CAST({c} AS DECIMAL(18,4))) AS DOUBLE)"

REVENUE_BY_CATEGORY_MONTH_SQL = _with_fact(f"""
SELECT p.product_category_name, {_YM}, {_DEC.format(c='f.total_sales')} AS revenue, count(*) AS lines
FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY 1, 2, 3""")

REVENUE_BY_STATE_SQL = _with_fact(f"""
SELECT c.customer_state, {_DEC.format(c='f.total_sales')} AS revenue,
       count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers
FROM fact_sales f JOIN dim_customer c USING (customer_key) GROUP BY 1""")

CATEGORY_SHARE_OF_REVENUE_SQL = _with_fact("""
, per AS (SELECT p.product_category_name, sum(CAST(f.revenue AS DECIMAL(18,4))) AS rev
          FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY 1)
SELECT product_category_name, CAST(rev AS DOUBLE) AS revenue,
       round(CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) * 100, 2) AS share_pct FROM per""")

DAILY_REVENUE_CALENDAR_SQL = _with_fact("""
, cal AS (SELECT CAST(d AS DATE) AS date, strftime(d, '%Y%m%d') AS date_key, dayname(d) AS day_name
          FROM range(DATE '2016-01-01', DATE '2021-01-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT CAST(order_purchase_timestamp AS DATE) AS date, count(*) AS lines,
                 sum(CAST(total_sales AS DECIMAL(18,4))) AS rev
          FROM fact_sales WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT cal.date, cal.date_key, cal.day_name, coalesce(daily.lines, 0) AS lines,
       coalesce(CAST(daily.rev AS DOUBLE), 0.0) AS revenue
FROM cal LEFT JOIN daily USING (date)""")

WEEKDAY_REVENUE_SQL = _with_fact(f"""
SELECT dayname(order_purchase_timestamp) AS day_name, count(*) AS lines, {_DEC.format(c='total_sales')} AS revenue
FROM fact_sales GROUP BY 1""")

QUARTERLY_REVENUE_SQL = _with_fact(f"""
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(quarter(order_purchase_timestamp) AS INTEGER) AS quarter,
       {_DEC.format(c='total_sales')} AS revenue, count(DISTINCT order_id) AS orders
FROM fact_sales GROUP BY 1, 2""")

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = _with_fact(f"""
SELECT {_YM}, count(DISTINCT order_id) AS orders, {_DEC.format(c='total_sales')} AS revenue,
       {_DEC.format(c='total_sales')} / count(DISTINCT order_id) AS avg_order_value
FROM fact_sales GROUP BY 1, 2""")

FREIGHT_RATIO_BY_CATEGORY_SQL = _with_fact(f"""
SELECT p.product_category_name, count(*) AS lines, {_DEC.format(c='f.price')} AS price_sum,
       {_DEC.format(c='f.freight_value')} AS freight_sum,
       {_DEC.format(c='f.freight_value')} / {_DEC.format(c='f.price')} AS freight_ratio
FROM fact_sales f JOIN dim_product p USING (product_key) WHERE f.freight_value IS NOT NULL GROUP BY 1""")

PRODUCT_WEIGHT_BAND_REVENUE_SQL = _with_fact(f"""
SELECT CASE WHEN p.product_weight_g < 500 THEN 'under_500' WHEN p.product_weight_g < 2000 THEN '500_1999'
            WHEN p.product_weight_g < 10000 THEN '2000_9999' ELSE '10000_plus' END AS weight_band,
       count(*) AS lines, {_DEC.format(c='f.price')} AS revenue, count(DISTINCT f.product_key) AS products
FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY 1""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _with_fact("""
, per AS (SELECT p.product_category_name, f.product_id,
                 CAST(round(sum(CAST(f.revenue AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_revenue
          FROM fact_sales f JOIN dim_product p USING (product_key) GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_category_name
                  ORDER BY total_revenue DESC, product_id) AS INTEGER) AS rank FROM per)
SELECT product_category_name, rank, product_id, total_revenue FROM ranked WHERE rank <= 3""")

SELLER_REVENUE_RANKING_SQL = _with_fact(f"""
, per AS (SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
                 {_DEC.format(c='price')} AS revenue, sum(CAST(price AS DECIMAL(18,4))) AS rev_exact
          FROM fact_sales GROUP BY 1)
SELECT seller_id, lines, orders, revenue,
       CAST(row_number() OVER (ORDER BY rev_exact DESC, seller_id) AS INTEGER) AS revenue_rank FROM per""")

SELLER_DELIVERY_PERFORMANCE_SQL = _with_fact("""
SELECT seller_id, count(*) AS lines, count(delivery_delay_days) AS delivered_lines,
       count(*) FILTER (WHERE delivery_delay_days > 0) AS late_lines,
       round((count(*) FILTER (WHERE delivery_delay_days > 0))::DOUBLE / count(*) * 100, 2) AS late_pct,
       avg(delivery_delay_days) AS avg_delay_days
FROM fact_sales GROUP BY 1""")

DELIVERY_DELAY_BY_STATE_SQL = _with_fact(f"""
SELECT c.customer_state, count(*) AS lines, count(*) FILTER (WHERE f.delivery_delay_days > 0) AS late_lines,
       {round_mean_sql("f.delivery_delay_days")} AS avg_delay_days, max(f.delivery_delay_days) AS max_delay_days
FROM fact_sales f JOIN dim_customer c USING (customer_key) GROUP BY 1""")

DELAY_BY_PURCHASE_MONTH_SQL = _with_fact(f"""
SELECT {_YM}, count(*) AS lines, count(*) FILTER (WHERE delivery_delay_days > 0) AS late_lines,
       {round_mean_sql("delivery_delay_days")} AS avg_delay_days
FROM fact_sales GROUP BY 1, 2""")

BASKET_SIZE_DISTRIBUTION_SQL = _with_fact("""
SELECT line_count, count(*) AS orders
FROM (SELECT order_id, count(*) AS line_count FROM fact_sales GROUP BY 1) GROUP BY 1""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = _with_fact(f"""
SELECT {_YM}, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM fact_sales GROUP BY 1, 2""")

ORDER_STATUS_BY_MONTH_SQL = _with_fact(f"""
SELECT {_YM}, order_status, count(DISTINCT order_id) AS orders FROM fact_sales GROUP BY 1, 2, 3""")

DELIVERY_DAYS_DISTRIBUTION_SQL = _with_fact("""
SELECT delivery_days, count(*) AS orders FROM silver_orders WHERE delivery_days IS NOT NULL GROUP BY 1""")

ORDER_FUNNEL_TIMING_SQL = _with_fact(f"""
SELECT {_YM}, count(*) AS orders,
       avg(epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600000000.0 AS hours_to_approve,
       avg(epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3600000000.0 AS hours_to_carrier,
       avg(epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 3600000000.0
         AS hours_to_customer
FROM silver_orders GROUP BY 1, 2""")

SELLER_MONTHLY_SCORECARD_SQL = _with_fact(f"""
SELECT seller_id, {_YM}, count(*) AS lines, count(DISTINCT order_id) AS orders, {_DEC.format(c='price')} AS revenue,
       count(*) FILTER (WHERE delivery_delay_days > 0) AS late_lines,
       round((count(*) FILTER (WHERE delivery_delay_days > 0))::DOUBLE / count(*) * 100, 2) AS late_pct,
       {round_mean_sql("delivery_delay_days")} AS avg_delay_days
FROM fact_sales GROUP BY 1, 2, 3""")


def changes_by_month(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two states of the fact compared: per purchase month, the revenue of both and the lines
    that only one has there or that differ in any column."""
    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select("order_id", "order_item_id", *_month(), F.struct(*sorted(fact.columns)).alias("line"), F.lit(name).alias("side"))

    at = lambda name: F.max(F.when(F.col("side") == name, F.col("line"))).alias(name)
    both = side(before, "old").unionByName(side(after, "new"))
    lines = both.groupBy("order_id", "order_item_id", "year", "month").agg(at("old"), at("new"))
    return lines.groupBy("year", "month").agg(
        exact_sum("old.total_sales").alias("revenue_before"),
        exact_sum("new.total_sales").alias("revenue_after"),
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("changed_lines"),
    )


def payment_reconciliation(items: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """For every order with a silver line or a payment: what was due, what was paid, and whether
    they match. Copies of a payment count once; one unknown amount makes a sum unknown."""
    def total(rows: DataFrame, amount: Column, name: str) -> DataFrame:
        whole = F.when(F.count_if(amount.isNull()) == 0, F.sum(amount.cast("decimal(18,4)")))
        return rows.groupBy("order_id").agg(F.round(whole, 2).cast("double").alias(name), F.lit(True).alias(f"has_{name}"))

    due = total(items, F.col("price") + F.col("freight_value"), "due")
    distinct = payments.where(F.col("order_id").isNotNull()).dropDuplicates(["payment_id"])
    both = due.join(total(distinct, F.col("amount"), "paid"), "order_id", "full_outer")
    result = (
        F.when(F.col("has_due").isNull(), "no_lines")
        .when(F.col("has_paid").isNull(), "unpaid")
        .when(F.col("due").isNull() | F.col("paid").isNull(), "unclear")
        .when(F.col("paid") == F.col("due"), "settled")
        .when(F.col("paid") < F.col("due"), "underpaid")
        .otherwise("overpaid")
    )
    paid = F.when(F.col("has_paid").isNull(), 0.0).otherwise(F.col("paid"))
    return both.join(orders.select("order_id", "order_status"), "order_id", "left").select(
        "order_id", "order_status", "due", paid.alias("paid"), result.alias("result")
    )


PAYMENT_RECONCILIATION_SQL = (
    "WITH"
    + SILVER_CTES_SQL
    + """,
due AS (SELECT order_id, CASE WHEN count(*) = count(price + freight_value)
                              THEN CAST(round(sum(CAST(price + freight_value AS DECIMAL(18,4))), 2) AS DOUBLE) END AS due
        FROM silver_order_items GROUP BY 1),
paid AS (SELECT order_id, CASE WHEN count(*) = count(amount) THEN CAST(round(sum(CAST(amount AS DECIMAL(18,4))), 2) AS DOUBLE) END AS paid
         FROM (SELECT DISTINCT * FROM payments) WHERE order_id IS NOT NULL GROUP BY 1)
SELECT order_id, o.order_status, due, CASE WHEN p.order_id IS NULL THEN 0.0 ELSE paid END AS paid,
       CASE WHEN d.order_id IS NULL THEN 'no_lines' WHEN p.order_id IS NULL THEN 'unpaid' WHEN due IS NULL OR paid IS NULL THEN 'unclear'
            WHEN paid = due THEN 'settled' WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS result
FROM due d FULL JOIN paid p USING (order_id) LEFT JOIN silver_orders o USING (order_id)"""
)
