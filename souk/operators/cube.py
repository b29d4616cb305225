"""The sales cube of a dashboard: every combination of month, state and category, with totals.

Distinct counts are made additive before the combinations are formed, so no fact row is copied
for each of the eight. An order has one month and one customer, a customer one state; only
categories vary within an order. One row for each order and category, then one for each
customer, month and category, carries marks that count an order or customer exactly once in
whichever dimensions are totalled later. Summing marks is then all that the cube does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.columns import MONEY
from souk.operators.star import STAR_CTES_SQL

_MONTH = ["year", "month"]
_CATEGORY = "product_category_name"


def _once_per(*keys: str, order: list[str]) -> Column:
    """1 on one row of each group of ``keys``, 0 on its others."""
    return F.when(F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1, 1).otherwise(0)


def sales_cube(fact: DataFrame) -> DataFrame:
    """Lines, orders, customers and revenue for each way to keep or total the three dimensions.

    ``fact`` also has customer_state and product_category_name. A totalled dimension is NULL
    and flagged; a NULL value of a kept one is a group of its own.
    """
    lines = fact.select(
        "order_id",
        "customer_id",
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
        "customer_state",
        _CATEGORY,
        F.col("total_sales").cast(MONEY).alias("revenue"),
    )
    sums = [F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")]
    orders = (
        lines.groupBy("order_id", "customer_id", *_MONTH, "customer_state", _CATEGORY)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
        .withColumn("order_once", _once_per("order_id", order=[_CATEGORY]))
    )
    # At most one row for each month and category of a customer, however much they bought.
    customers = (
        orders.groupBy("customer_id", *_MONTH, "customer_state", _CATEGORY)
        .agg(*sums, F.count(F.lit(1)).alias("order_in_category"), F.sum("order_once").alias("order_once"))
        .withColumns(
            {
                "buyer_once": _once_per("customer_id", order=[*_MONTH, _CATEGORY]),
                "buyer_in_month": _once_per("customer_id", *_MONTH, order=[_CATEGORY]),
                "buyer_in_category": _once_per("customer_id", _CATEGORY, order=_MONTH),
            }
        )
    )
    marks = ["order_in_category", "order_once", "buyer_once", "buyer_in_month", "buyer_in_category"]
    cells = customers.groupBy(*_MONTH, "customer_state", _CATEGORY).agg(
        *sums, *[F.sum(m).alias(m) for m in marks], F.count(F.lit(1)).alias("buyer_in_both")
    )
    # One column for the month, so that year and month are totalled together.
    by_month = cells.select(F.struct(*_MONTH).alias("_month"), "*")
    totalled = {name: F.grouping(column) == 1 for name, column in {"all_months": "_month", "all_states": "customer_state", "all_categories": _CATEGORY}.items()}
    cube = by_month.cube("_month", "customer_state", _CATEGORY).agg(
        *[flag.alias(name) for name, flag in totalled.items()],
        *sums,
        *[F.sum(m).alias(m) for m in (*marks, "buyer_in_both")],
    )
    buyers = (
        F.when(F.col("all_months") & F.col("all_categories"), F.col("buyer_once"))
        .when(F.col("all_categories"), F.col("buyer_in_month"))
        .when(F.col("all_months"), F.col("buyer_in_category"))
        .otherwise(F.col("buyer_in_both"))
    )
    return cube.where(F.col("lines") > 0).select(
        *totalled,
        F.col("_month.year").alias("year"),
        F.col("_month.month").alias("month"),
        "customer_state",
        _CATEGORY,
        "lines",
        F.when(F.col("all_categories"), F.col("order_once")).otherwise(F.col("order_in_category")).alias("orders"),
        buyers.alias("customers"),
        F.col("revenue").cast("double").alias("revenue"),
    )


SALES_CUBE_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """,
labelled AS (
  SELECT f.*, {'y': CAST(year(order_purchase_timestamp) AS INTEGER), 'm': CAST(month(order_purchase_timestamp) AS INTEGER)} AS ym,
         c.customer_state, p.product_category_name
  FROM fact_sales f JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
)
SELECT grouping(ym) = 1 AS all_months, grouping(customer_state) = 1 AS all_states, grouping(product_category_name) = 1 AS all_categories,
       ym.y AS year, ym.m AS month, customer_state, product_category_name, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(CAST(total_sales AS DECIMAL(18,4))) AS DOUBLE) AS revenue
FROM labelled GROUP BY CUBE (ym, customer_state, product_category_name) HAVING count(*) > 0"""
)
