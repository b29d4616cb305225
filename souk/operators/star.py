"""Star schema: keyed dimensions, the calendar and the sales fact.

Join plan of the fact, chosen for the largest table (order lines):

* lines meet products first; a small product table is broadcast by adaptive
  execution from its measured size, so this filter costs no shuffle of the lines;
* orders meet customers on ``customer_id`` (orders, not lines, are shuffled for it);
* lines then meet that order context on ``order_id``.

So the lines are shuffled once for their deduplication and once for the order join,
whatever the order of the joins in the business definition; inner joins commute.
Skewed keys (a reseller customer, best-selling products) are split by adaptive
skew-join handling, since every join here is many-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import days_between, id_text, pack_ids, unpack_ids
from souk.operators.keys import number_rows
from souk.operators.silver import SILVER_CTES_SQL

FACT_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_key",
    "product_key",
    "customer_id",
    "product_id",
    "seller_id",
    "order_status",
    "order_purchase_timestamp",
    "price",
    "freight_value",
    "revenue",
    "shipping_cost",
    "total_sales",
    "delivery_delay_days",
]


def dim_customer(silver_customers: DataFrame) -> DataFrame:
    """Silver customers plus ``customer_key``, 1..N in ``customer_id`` order."""
    return unpack_ids(number_rows(pack_ids(silver_customers), [id_text("customer_id").asc()], "customer_key"))


def dim_product(silver_products: DataFrame) -> DataFrame:
    """Silver products plus ``product_key``, 1..N in ``product_id`` order."""
    return unpack_ids(number_rows(pack_ids(silver_products), [id_text("product_id").asc()], "product_key"))


def dim_date(spark: SparkSession, start: str = "2016-01-01", end: str = "2020-12-31") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with calendar labels.

    Days are generated by ``spark.range``, so a long calendar is produced in parallel.
    """
    first = date.fromisoformat(start)
    days = (date.fromisoformat(end) - first).days + 1
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    return (
        spark.range(0, max(days, 0))
        .select(day.alias("date"))
        .select(
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            F.quarter("date").alias("quarter"),
            F.date_format("date", "EEEE").alias("day_name"),
            F.date_format("date", "yyyyMMdd").alias("date_key"),
        )
    )


def _measures() -> list[Column]:
    return [
        F.col("price").alias("revenue"),
        F.col("freight_value").alias("shipping_cost"),
        (F.col("price") + F.col("freight_value")).alias("total_sales"),
        days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("delivery_delay_days"),
    ]


def sales_lines(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    customer_attrs: Sequence[str] = (),
    product_attrs: Sequence[str] = (),
    order_attrs: Sequence[str] = (),
) -> DataFrame:
    """Fact rows: silver lines with a silver order, a known customer and a known product.

    ``customers`` and ``products`` may be silver tables or keyed dimensions; their
    ``customer_key`` / ``product_key`` columns are carried when present. The ``*_attrs``
    columns of each side are appended after the fact columns, for reports that label
    or split the fact; Catalyst prunes whatever a report does not use.
    """
    cust_cols = [c for c in ("customer_key",) if c in customers.columns] + list(customer_attrs)
    prod_cols = [c for c in ("product_key",) if c in products.columns] + list(product_attrs)
    order_cols = [
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ]
    order_cols += [c for c in order_attrs if c not in order_cols]
    context = orders.select(*order_cols).join(customers.select("customer_id", *cust_cols), "customer_id", "inner")
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value").join(
        products.select("product_id", *prod_cols), "product_id", "inner"
    )
    fact = lines.join(context, "order_id", "inner")
    keep = [c for c in FACT_COLUMNS[:11] if c in fact.columns]
    extras = [c for c in (*customer_attrs, *product_attrs, *order_attrs) if c not in FACT_COLUMNS]
    return fact.select(*keep, *_measures(), *extras)


def fact_sales(items: DataFrame, orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The 15-column sales fact, one row per surviving silver line."""
    return sales_lines(items, orders, dim_customer, dim_product).select(*FACT_COLUMNS)


# Expected-result SQL (DuckDB): common table expressions for the keyed dimensions and the
# fact, to follow the silver ones in a WITH clause.
STAR_CTES_SQL = (
    SILVER_CTES_SQL
    + """,
dim_customer AS (
  SELECT *, row_number() OVER (ORDER BY customer_id) AS customer_key FROM silver_customers
),
dim_product AS (
  SELECT *, row_number() OVER (ORDER BY product_id) AS product_key FROM silver_products
),
fact_sales AS (
  SELECT i.order_id, i.order_item_id, c.customer_key, p.product_key, o.customer_id, i.product_id,
         i.seller_id, o.order_status, o.order_purchase_timestamp, i.price, i.freight_value,
         i.price AS revenue, i.freight_value AS shipping_cost, i.price + i.freight_value AS total_sales,
         CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                        CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_delay_days
  FROM silver_order_items i
  JOIN silver_orders o ON i.order_id = o.order_id
  JOIN dim_customer c ON o.customer_id = c.customer_id
  JOIN dim_product p ON i.product_id = p.product_id
)"""
)

FACT_SALES_SQL = "WITH" + STAR_CTES_SQL + "\nSELECT * FROM fact_sales"

DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
       dayname(d) AS day_name, strftime(d, '%Y%m%d') AS date_key
FROM range(DATE '2016-01-01', DATE '2021-01-01', INTERVAL 1 DAY) AS t(d)"""

FACT_SALES_PREVIEW_SQL = (
    "WITH" + STAR_CTES_SQL + "\nSELECT * FROM fact_sales ORDER BY order_id, order_item_id NULLS LAST LIMIT 10"
)


def fact_preview(fact: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` fact rows by (order_id, order_item_id), NULL item numbers last."""
    return fact.orderBy(F.col("order_id").asc(), F.col("order_item_id").asc_nulls_last()).limit(n)
