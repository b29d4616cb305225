"""Silver cleaning: one valid row per business key, plus derived columns.

Each job drops rows with a NULL required key, keeps one deterministic survivor per
key (see :func:`souk.operators.cleaning.keep_first_per_key`) and only then applies
its value check, so a key whose surviving copy fails the check is rejected even when
another copy would have passed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import days_between, normalize_text, round_money
from souk.operators.cleaning import drop_null_keys, keep_first_per_key, keep_positive

# Chooses one row for each key.
Keep = Callable[[DataFrame, list[str]], DataFrame]


def surviving_customers(bronze: DataFrame, keep: Keep = keep_first_per_key) -> DataFrame:
    """One raw row for each ``customer_id``."""
    return keep(drop_null_keys(bronze, "customer_id"), ["customer_id"])


def surviving_products(bronze: DataFrame, keep: Keep = keep_first_per_key) -> DataFrame:
    """One raw row for each ``product_id``."""
    return keep(drop_null_keys(bronze, "product_id"), ["product_id"])


def surviving_orders(bronze: DataFrame, keep: Keep = keep_first_per_key) -> DataFrame:
    """One raw row for each ``order_id``."""
    return keep(drop_null_keys(bronze, "order_id"), ["order_id"])


def surviving_order_items(bronze: DataFrame, keep: Keep = keep_first_per_key) -> DataFrame:
    """One raw row for each (order_id, order_item_id) of the lines with an order and a product.

    A NULL ``order_item_id`` is one key value, so an order's unnumbered lines collapse."""
    return keep(drop_null_keys(bronze, "order_id", "product_id"), ["order_id", "order_item_id"])


def clean_customers(survivors: DataFrame) -> DataFrame:
    """City trimmed and upper-cased."""
    return survivors.withColumn("customer_city", normalize_text("customer_city"))


def clean_products(survivors: DataFrame, normalize_category: bool = True) -> DataFrame:
    """Only positive weights; the category label is trimmed and upper-cased unless
    ``normalize_category`` is false."""
    kept = keep_positive(survivors, "product_weight_g")
    return kept.withColumn("product_category_name", normalize_text("product_category_name")) if normalize_category else kept


def clean_orders(survivors: DataFrame) -> DataFrame:
    """Status upper-cased without trimming, and ``delivery_days`` from purchase to delivery date."""
    return survivors.withColumn("order_status", F.upper("order_status")).withColumn(
        "delivery_days", days_between("order_delivered_customer_date", "order_purchase_timestamp")
    )


def clean_order_items(survivors: DataFrame) -> DataFrame:
    """Only positive prices; adds ``revenue`` (price rounded to cents) and ``total_order_value``."""
    return keep_positive(survivors, "price").withColumns(
        {
            "revenue": round_money("price"),
            "total_order_value": F.col("price") + F.col("freight_value"),
        }
    )


def silver_customers(bronze: DataFrame) -> DataFrame:
    """Customers with a key, one per ``customer_id``, city trimmed and upper-cased."""
    return clean_customers(surviving_customers(bronze))


def silver_products(bronze: DataFrame, normalize_category: bool = True) -> DataFrame:
    """Products with a key, one per ``product_id``, then only positive weights."""
    return clean_products(surviving_products(bronze), normalize_category)


def silver_orders(bronze: DataFrame) -> DataFrame:
    """Orders with a key, one per ``order_id`` (chosen on the raw status), then cleaned.

    Orders delivered before their purchase stay; :func:`invalid_orders` reports them.
    """
    return clean_orders(surviving_orders(bronze))


def silver_order_items(bronze: DataFrame) -> DataFrame:
    """Lines with an order and a product, one per (order_id, order_item_id), then only
    positive prices."""
    return clean_order_items(surviving_order_items(bronze))


def invalid_orders(silver: DataFrame) -> DataFrame:
    """Silver orders delivered before they were bought, comparing full timestamps."""
    return silver.where(F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"))


# Expected-result SQL (DuckDB) for the silver tables over the raw tables customers, products,
# shop_orders and order_items. These are common table expressions for a WITH clause;
# ingestion_time is left out because it is the time of each run.
SILVER_CTES_SQL = """
silver_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         upper(trim(customer_city, ' ')) AS customer_city, customer_state
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
          customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
          customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
        FROM customers WHERE customer_id IS NOT NULL)
  WHERE rn = 1
),
silver_products AS (
  SELECT product_id, upper(trim(product_category_name, ' ')) AS product_category_name,
         product_name_length, product_description_length, product_photos_qty,
         product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
          product_category_name ASC NULLS LAST, product_name_length ASC NULLS LAST,
          product_description_length ASC NULLS LAST, product_photos_qty ASC NULLS LAST,
          product_weight_g ASC NULLS LAST, product_length_cm ASC NULLS LAST,
          product_height_cm ASC NULLS LAST, product_width_cm ASC NULLS LAST) AS rn
        FROM products WHERE product_id IS NOT NULL)
  WHERE rn = 1 AND product_weight_g > 0
),
silver_orders AS (
  SELECT order_id, customer_id, upper(order_status) AS order_status,
         order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
         order_delivered_customer_date, order_estimated_delivery_date,
         CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                        CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
          customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
          order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
          order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
          order_estimated_delivery_date ASC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1
),
silver_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
         CAST(round(CAST(price AS DECIMAL(18,4)), 2) AS DOUBLE) AS revenue,
         price + freight_value AS total_order_value
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY
          product_id ASC NULLS LAST, seller_id ASC NULLS LAST, shipping_limit_date ASC NULLS LAST,
          price ASC NULLS LAST, freight_value ASC NULLS LAST) AS rn
        FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1 AND price > 0
)"""

INVALID_ORDERS_SQL = (
    "WITH"
    + SILVER_CTES_SQL
    + """
SELECT * FROM silver_orders
WHERE order_delivered_customer_date < order_purchase_timestamp"""
)
