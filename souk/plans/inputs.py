"""Lazy inputs shared by the jobs: bronze, silver, the fact and the keyed star."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from souk.operators import silver as S
from souk.operators.star import dim_customer, dim_product, fact_sales, sales_lines
from souk.session import new_work_folder
from souk.sources.tables import read_csv_source, read_source, read_table, stamp_load_time


def bronze(spark: SparkSession, source_dir: str, table: str, ingested_at: datetime | None = None, csv: bool = False) -> DataFrame:
    """A raw table validated against its declared schema and stamped with its load time.

    With ``csv`` the table is the folder ``source_dir/<table>`` of header CSV files."""
    raw = read_csv_source(spark, f"{source_dir.rstrip('/')}/{table}", table) if csv else read_source(spark, source_dir, table)
    return stamp_load_time(raw, ingested_at)


@dataclass
class Silver:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame


def silver(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None) -> Silver:
    """The four silver tables, lazily, from the raw tables of ``source_dir``."""
    return Silver(
        customers=S.silver_customers(bronze(spark, source_dir, "customers", ingested_at)),
        products=S.silver_products(bronze(spark, source_dir, "products", ingested_at)),
        orders=S.silver_orders(bronze(spark, source_dir, "shop_orders", ingested_at)),
        items=S.silver_order_items(bronze(spark, source_dir, "order_items", ingested_at)),
    )


def sales(
    spark: SparkSession,
    source_dir: str,
    customer_attrs: Sequence[str] = (),
    product_attrs: Sequence[str] = (),
    order_attrs: Sequence[str] = (),
) -> DataFrame:
    """Fact rows without surrogate keys, plus the requested customer/product/order columns.

    The rows are exactly those of the keyed fact: joining silver customers and products
    on their business keys matches the same rows as joining the dimensions, and a report
    that groups by product can use ``product_id`` where the fact has ``product_key``
    (keys follow ``product_id`` order). Skipping the numbering saves a range sort and a
    checkpoint of both dimensions.
    """
    s = silver(spark, source_dir)
    return sales_lines(s.items, s.orders, s.customers, s.products, customer_attrs, product_attrs, order_attrs)


def kpi_fact(spark: SparkSession, source_dir: str, tables: str | None = None) -> DataFrame:
    """The fact stored under ``tables``, or the same rows from the raw tables if none is given."""
    return read_table(spark, f"{tables.rstrip('/')}/fact_sales") if tables else sales(spark, source_dir)


@dataclass
class Star:
    silver: Silver
    dim_customer: DataFrame
    dim_product: DataFrame
    fact: DataFrame


def star(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None) -> Star:
    """Keyed dimensions and the 15-column fact; the dimensions are checkpointed once."""
    s = silver(spark, source_dir, ingested_at)
    dc = dim_customer(s.customers)
    dp = dim_product(s.products)
    return Star(s, dc, dp, fact_sales(s.items, s.orders, dc, dp))


def work_root(spark: SparkSession, root: str | None) -> str:
    """``root`` if given, else a fresh folder under the shared checkpoint folder."""
    return root.rstrip("/") if root else new_work_folder(spark, "souk-tables")
