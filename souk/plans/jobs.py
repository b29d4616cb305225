"""Jobs over a folder of raw tables: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds ``customers``, ``products``, ``shop_orders``, ``order_items`` and
``order_status_changes`` as Parquet. Jobs that store tables take a ``root`` folder; by
default a fresh folder under the session's shared checkpoint folder is used.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from souk.functions import pack_ids
from souk.operators import approx as A
from souk.operators import baskets as B
from souk.operators import changes as H
from souk.operators import cube
from souk.operators import customers as C
from souk.operators import distance as D
from souk.operators import graph as G
from souk.operators import history as V
from souk.operators import kpis as K
from souk.operators import learning as L
from souk.operators import quality as Q
from souk.operators import reports as R
from souk.operators import silver as S
from souk.operators.star import STAR_CTES_SQL, fact_preview, sales_lines
from souk.operators.star import dim_date as build_dim_date
from souk.operators.star import fact_sales as build_fact
from souk.plans import refresh, updates, upserts
from souk.plans.inputs import bronze, kpi_fact, sales, silver, star, work_root
from souk.streaming import feeds as streams
from souk.sources.schemas import BUSINESS_KEYS, DECLARED, TABLE_LABELS
from souk.sources.tables import (
    Release,
    compare_schema,
    has_table,
    overwrite_table,
    read_csv_source,
    read_source,
    read_table,
    source_path,
    stamp_load_time,
)

SOURCE_TABLES = ("customers", "products", "shop_orders", "order_items")


# ---------------------------------------------------------------- bronze landing


def land_bronze(
    spark: SparkSession,
    source_dir: str,
    table: str,
    root: str | None = None,
    ingested_at: datetime | None = None,
) -> DataFrame:
    """Land one raw table as the stored bronze table ``bronze_<table>`` and read it back.

    Every row is kept as it is, stamped with one load time; a rerun replaces the table.
    """
    name = {"shop_orders": "bronze_orders"}.get(table, f"bronze_{table}")
    path = f"{work_root(spark, root)}/{name}"
    overwrite_table(bronze(spark, source_dir, table, ingested_at), path)
    return read_table(spark, path)


def bronze_customers(spark: SparkSession, source_dir: str, root: str | None = None, ingested_at: datetime | None = None) -> DataFrame:
    """Land raw customers as the stored bronze customers table."""
    return land_bronze(spark, source_dir, "customers", root, ingested_at)


def bronze_products(spark: SparkSession, source_dir: str, root: str | None = None, ingested_at: datetime | None = None) -> DataFrame:
    """Land raw products as the stored bronze products table."""
    return land_bronze(spark, source_dir, "products", root, ingested_at)


def bronze_orders(spark: SparkSession, source_dir: str, root: str | None = None, ingested_at: datetime | None = None) -> DataFrame:
    """Land raw orders as the stored bronze orders table."""
    return land_bronze(spark, source_dir, "shop_orders", root, ingested_at)


def bronze_order_items(spark: SparkSession, source_dir: str, root: str | None = None, ingested_at: datetime | None = None) -> DataFrame:
    """Land raw order lines as the stored bronze order-items table."""
    return land_bronze(spark, source_dir, "order_items", root, ingested_at)


# ---------------------------------------------------------------- silver

_SILVER = {
    "customers": ("silver_customers", S.silver_customers),
    "products": ("silver_products", S.silver_products),
    "shop_orders": ("silver_orders", S.silver_orders),
    "order_items": ("silver_order_items", S.silver_order_items),
}
_WIDENED_SOURCES = ("shop_orders", "order_items")
_METRICS_SCHEMA = "table_name string, total_rows bigint, clean_rows bigint, rejected_rows bigint"


def cleaning_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts that the silver jobs recorded under ``root``, one row for each job.

    Every job has a table of its own, so jobs that run at once can't lose each other's row.
    """
    paths = [f"{root.rstrip('/')}/cleaning_counts/{name}" for name, _ in _SILVER.values()]
    rows = spark.createDataFrame([], _METRICS_SCHEMA)
    for path in paths:
        if has_table(spark, path):
            rows = rows.unionByName(read_table(spark, path))
    return rows


def store_silver(
    spark: SparkSession,
    source_dir: str,
    table: str,
    root: str | None = None,
    ingested_at: datetime | None = None,
    clean_fn=None,
) -> DataFrame:
    """Clean one raw table, overwrite its stored silver table and record its counts.

    Rows in and rows kept are counted from the source and the committed table, which Parquet
    answers from its footers. Silver orders and lines widen their stored schema.
    Returns the stored silver table.
    """
    base = work_root(spark, root)
    name, default_clean = _SILVER[table]
    clean_fn = clean_fn or default_clean
    raw = bronze(spark, source_dir, table, ingested_at)
    overwrite_table(clean_fn(raw), f"{base}/{name}", widen=table in _WIDENED_SOURCES)
    stored = read_table(spark, f"{base}/{name}")
    total, kept = raw.count(), stored.count()
    counts = spark.createDataFrame([(TABLE_LABELS[table], total, kept, total - kept)], _METRICS_SCHEMA)
    overwrite_table(counts, f"{base}/cleaning_counts/{name}")
    return stored


def silver_customers(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None, root: str | None = None) -> DataFrame:
    """Cleaned customers: one per customer_id, city trimmed and upper-cased; stored."""
    return store_silver(spark, source_dir, "customers", root, ingested_at)


def silver_products(
    spark: SparkSession,
    source_dir: str,
    ingested_at: datetime | None = None,
    root: str | None = None,
    normalize_category: bool = True,
) -> DataFrame:
    """Cleaned products: one per product_id, positive weight, category normalised
    (raw with ``normalize_category=False``); stored."""
    return store_silver(
        spark, source_dir, "products", root, ingested_at, lambda raw: S.silver_products(raw, normalize_category)
    )


def clean_orders(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None) -> DataFrame:
    """Cleaned orders, lazily: one per order_id, status upper-cased, delivery_days added."""
    return S.silver_orders(bronze(spark, source_dir, "shop_orders", ingested_at))


def silver_orders(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None, root: str | None = None) -> DataFrame:
    """Cleaned orders, stored with schema widening and their counts recorded."""
    return store_silver(spark, source_dir, "shop_orders", root, ingested_at)


def silver_order_items(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None, root: str | None = None) -> DataFrame:
    """Cleaned order lines: one per (order_id, order_item_id), positive price; stored."""
    return store_silver(spark, source_dir, "order_items", root, ingested_at)


def invalid_orders(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None) -> DataFrame:
    """Silver orders delivered before they were bought (reported, not removed)."""
    return S.invalid_orders(clean_orders(spark, source_dir, ingested_at))


def data_quality_metrics(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rows in, kept and rejected by each of the four silver cleaning jobs, stored as
    one metrics table of four rows."""
    path = f"{work_root(spark, root)}/data_quality_metrics"
    overwrite_table(quality_counts(spark, source_dir), path)
    return read_table(spark, path)


def quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four cleaning-count rows, lazily."""
    s = silver(spark, source_dir)
    raw = {t: read_source(spark, source_dir, t) for t in SOURCE_TABLES}
    return Q.data_quality_metrics(
        [
            (TABLE_LABELS["customers"], raw["customers"], s.customers),
            (TABLE_LABELS["products"], raw["products"], s.products),
            (TABLE_LABELS["shop_orders"], raw["shop_orders"], s.orders),
            (TABLE_LABELS["order_items"], raw["order_items"], s.items),
        ]
    )


# ---------------------------------------------------------------- star schema


def store_star(spark: SparkSession, source_dir: str, root: str | None = None, ingested_at: datetime | None = None) -> str:
    """Store the customer and product dimensions and the fact, published together, so the
    fact's surrogate keys always match the dimensions that readers see. Returns the root."""
    base = work_root(spark, root)
    st = star(spark, source_dir, ingested_at)
    release = Release(spark, base)
    release.overwrite("dim_customer", st.dim_customer)
    release.overwrite("dim_product", st.dim_product)
    release.overwrite("fact_sales", build_fact(st.silver.items, st.silver.orders, release.read("dim_customer"), release.read("dim_product")))
    release.publish()
    return base


def dim_customer(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None, root: str | None = None) -> DataFrame:
    """Customer dimension with customer_key 1..N in customer_id order; stored with the fact."""
    return read_table(spark, f"{store_star(spark, source_dir, root, ingested_at)}/dim_customer")


def dim_product(spark: SparkSession, source_dir: str, ingested_at: datetime | None = None, root: str | None = None) -> DataFrame:
    """Product dimension with product_key 1..N in product_id order; stored with the fact."""
    return read_table(spark, f"{store_star(spark, source_dir, root, ingested_at)}/dim_product")


def dim_date(spark: SparkSession, source_dir: str | None = None) -> DataFrame:
    """The calendar dimension, 2016-01-01 to 2020-12-31."""
    return build_dim_date(spark)


def fact_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The 15-column sales fact with surrogate keys, stored with its dimensions."""
    return read_table(spark, f"{store_star(spark, source_dir, root)}/fact_sales")


def fact_sales_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` fact rows in key order, for inspection."""
    return fact_preview(star(spark, source_dir).fact, n)


# ---------------------------------------------------------------- KPIs
# Each KPI job reads the fact stored under ``tables``, if given, in place of the raw tables.


def store_kpi(spark: SparkSession, df: DataFrame, name: str, root: str | None, order_by: list | None = None) -> DataFrame:
    """Overwrite the stored KPI table ``name`` and return the KPI rows in their order.

    When the row order can be rebuilt from the stored columns (``order_by``; an empty
    list for unordered results) the KPI is computed once by the write and read back.
    Otherwise (a tie-break on a column that is not stored) it is checkpointed to the
    shared folder first, so the write and the caller share one computed, ordered result.
    """
    path = f"{work_root(spark, root)}/{name}"
    if order_by is None:
        df = df.checkpoint(eager=True)
        overwrite_table(df, path)
        return df
    overwrite_table(df, path)
    stored = read_table(spark, path)
    return stored.orderBy(*order_by) if order_by else stored


def kpi_revenue_trends(spark: SparkSession, source_dir: str, root: str | None = None, tables: str | None = None) -> DataFrame:
    """Monthly revenue (price plus freight) in time order; stored as revenue_trends."""
    in_time = [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()]
    return store_kpi(spark, K.kpi_revenue_trends(kpi_fact(spark, source_dir, tables)), "revenue_trends", root, in_time)


def entry_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tables to monthly revenue in one plan, storing nothing."""
    return K.kpi_revenue_trends(sales(spark, source_dir))


def kpi_top_products(
    spark: SparkSession, source_dir: str, n: int | None = None, root: str | None = None, tables: str | None = None
) -> DataFrame:
    """Products by rounded price revenue, labelled with their category; stored as top_products."""
    if tables:
        products = read_table(spark, f"{tables.rstrip('/')}/dim_product")
        return store_kpi(spark, K.kpi_top_products(kpi_fact(spark, source_dir, tables), products, n=n), "top_products", root)
    s = silver(spark, source_dir)
    fact = sales_lines(s.items, s.orders, s.customers, s.products)
    return store_kpi(spark, K.kpi_top_products(fact, s.products, n=n, key="product_id"), "top_products", root)


def kpi_customer_retention(spark: SparkSession, source_dir: str, root: str | None = None, tables: str | None = None) -> DataFrame:
    """Share of fact customers with more than one distinct order; stored as customer_retention."""
    return store_kpi(spark, K.kpi_customer_retention(kpi_fact(spark, source_dir, tables)), "customer_retention", root, [])


def kpi_delivery_delays(spark: SparkSession, source_dir: str, root: str | None = None, tables: str | None = None) -> DataFrame:
    """Lateness of fact lines against the estimated delivery date; stored as delivery_delays."""
    return store_kpi(spark, K.kpi_delivery_delays(kpi_fact(spark, source_dir, tables)), "delivery_delays", root, [])


def kpi_order_status(spark: SparkSession, source_dir: str, root: str | None = None, tables: str | None = None) -> DataFrame:
    """Distinct orders per status and their share of all fact orders; stored as order_status."""
    return store_kpi(spark, K.kpi_order_status(kpi_fact(spark, source_dir, tables)), "order_status", root, [])


# ---------------------------------------------------------------- quality reports


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys per raw table, identical versus conflicting, and surplus rows."""
    parts = []
    for table in SOURCE_TABLES:
        raw = read_source(spark, source_dir, table)
        nullable = ("order_item_id",) if table == "order_items" else ()
        parts.append(Q.duplicate_key_report(TABLE_LABELS[table], raw, BUSINESS_KEYS[table], nullable))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_rejects_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every raw row the silver jobs drop, with the first rule it failed, stored as the
    quarantine table."""
    path = f"{work_root(spark, root)}/silver_rejects"
    overwrite_table(rejected_raw_rows(spark, source_dir), path)
    return read_table(spark, path)


def rejected_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row the silver jobs drop, with the first rule it failed, lazily."""
    rules = {
        "customers": (("customer_id",), None),
        "products": (("product_id",), "product_weight_g"),
        "shop_orders": (("order_id",), None),
        "order_items": (("order_id", "product_id"), "price"),
    }
    parts = [
        Q.rejected_rows(TABLE_LABELS[t], read_source(spark, source_dir, t), rules[t][0], BUSINESS_KEYS[t], rules[t][1])
        for t in SOURCE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw city spellings folded into each normalised city."""
    raw = read_source(spark, source_dir, "customers")
    return Q.spelling_variants(raw, "customer_city", "normalised_city")


def category_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw category labels folded into each normalised category."""
    raw = read_source(spark, source_dir, "products")
    return Q.spelling_variants(raw, "product_category_name", "normalised_category")


def fact_join_loss_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines lost at each inner join of the fact build."""
    s = silver(spark, source_dir)
    return Q.fact_join_loss(s.items, s.orders, s.customers, s.products)


def orphan_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines dropped by the fact because their order or product is missing."""
    s = silver(spark, source_dir)
    return Q.orphan_order_items(s.items, s.orders, s.products)


def orders_missing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders that no fact line refers to."""
    s = silver(spark, source_dir)
    fact = sales_lines(s.items, s.orders, s.customers, s.products)
    return Q.orders_missing_lines(s.orders, s.items, fact)


def source_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each declared and found column of the four raw tables, with its status."""
    rows = []
    for table in SOURCE_TABLES:
        found = spark.read.parquet(source_path(source_dir, table)).schema
        for col, expected, got, status in compare_schema(found, DECLARED[table]):
            rows.append((TABLE_LABELS[table], col, expected, got, status))
    schema = "table_name string, column_name string, expected_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)



# ---------------------------------------------------------------- sales reports


def _by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales(spark, source_dir, product_attrs=("product_category_name",))


def _by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales(spark, source_dir, customer_attrs=("customer_state",))


def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price-plus-freight revenue and lines per product category."""
    return R.revenue_by_category_month(_by_category(spark, source_dir))


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and buyers per customer state."""
    return R.revenue_by_state(_by_state(spark, source_dir))


def category_share_of_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of all price revenue."""
    return R.category_share_of_revenue(_by_category(spark, source_dir))


def daily_revenue_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines for every day of the calendar, zero on days without sales."""
    return R.daily_revenue_calendar(sales(spark, source_dir), build_dim_date(spark))


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per weekday of purchase."""
    return R.weekday_revenue(sales(spark, source_dir))


def quarterly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct orders per purchase year and quarter."""
    return R.quarterly_revenue(sales(spark, source_dir))


def average_order_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per distinct order for each purchase month."""
    return R.average_order_value_by_month(sales(spark, source_dir))


def freight_ratio_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight relative to price per product category."""
    return R.freight_ratio_by_category(_by_category(spark, source_dir))


def product_weight_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, price revenue and products per product weight band."""
    fact = sales(spark, source_dir, product_attrs=("product_weight_g",))
    return R.product_weight_band_revenue(fact, product_key="product_id")


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-selling products of each category."""
    return R.top_products_per_category(_by_category(spark, source_dir))


def seller_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every seller ranked by price revenue."""
    return R.seller_revenue_ranking(sales(spark, source_dir))


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller: lines, late lines, late share and mean delay."""
    return R.seller_delivery_performance(sales(spark, source_dir))


def delivery_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery-delay KPI per customer state."""
    return R.delivery_delay_by_state(_by_state(spark, source_dir))


def delay_by_purchase_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late lines and mean delay per purchase month."""
    return R.delay_by_purchase_month(sales(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per number of fact lines."""
    return R.basket_size_distribution(sales(spark, source_dir))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers and orders per purchase month."""
    return R.monthly_active_customers(sales(spark, source_dir))


def order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders per purchase month and status."""
    return R.order_status_by_month(sales(spark, source_dir))


def delivery_days_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders per number of delivery days."""
    return R.delivery_days_distribution(clean_orders(spark, source_dir))


def order_funnel_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean hours between order milestones per purchase month."""
    return R.order_funnel_timing(clean_orders(spark, source_dir))


def seller_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller and purchase month: lines, orders, revenue, lateness."""
    return R.seller_monthly_scorecard(sales(spark, source_dir))


def order_cancellation_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders per purchase month that end cancelled or unavailable, after the
    status change feed is applied to the order snapshot."""
    current = H.merge_changes(H.with_tracking(clean_orders(spark, source_dir)), _changes(spark, source_dir))
    return R.cancellation_rate_by_month(current)


# ---------------------------------------------------------------- customer analytics


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, spend and first and last purchase per customer."""
    return C.customer_lifetime_value(sales(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer, as of 2019-01-01."""
    return C.customer_rfm_scores(sales(spark, source_dir))


def cohort_retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per first-purchase cohort and months since."""
    return C.cohort_retention_matrix(sales(spark, source_dir))


def customer_state_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per state, first-purchase cohort and months since."""
    return C.customer_state_cohort_retention(_by_state(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every order, whether what the buyer paid matches price plus freight."""
    s = silver(spark, source_dir)
    return R.payment_reconciliation(s.items, s.orders, read_source(spark, source_dir, "payments"))


def fact_shipping_distance(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store how far each sales line travelled, with its order's delivery time, and read it back."""
    lines = sales(spark, source_dir, customer_attrs=["customer_zip_code_prefix"], order_attrs=["delivery_days"])
    path = f"{work_root(spark, root)}/fact_shipping_distance"
    overwrite_table(D.shipping_distance(lines, read_source(spark, source_dir, "sellers"), read_source(spark, source_dir, "zip_locations")), path)
    return read_table(spark, path)


def load_customer_history(spark: SparkSession, source_dir: str, root: str, valid_from: datetime | None = None) -> DataFrame:
    """Add the customers of a load, as they are from ``valid_from`` on, to the stored history."""
    path = f"{root.rstrip('/')}/customer_history"
    release = Release(spark, root)
    stored = release.read("customer_history") if has_table(spark, path) else None
    release.append("customer_history", V.new_versions(silver(spark, source_dir).customers, stored, valid_from))
    release.publish()
    return read_table(spark, path)


def sales_by_customer_history(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Revenue per state where buyers lived at purchase, and where they live now, from the history under ``root``."""
    return V.sales_by_history(sales(spark, source_dir), read_table(spark, f"{root.rstrip('/')}/customer_history"))


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """New versus returning buyers per purchase month."""
    return C.new_vs_returning_customers(sales(spark, source_dir))


def repeat_customers_by_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeat-buyer share counted by person rather than by account."""
    return C.repeat_customers_by_person(sales(spark, source_dir, customer_attrs=("customer_unique_id",)))


# ---------------------------------------------------------------- change feed


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "order_status_changes")


def scd2_order_status_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store and return the order status history with validity intervals."""
    path = f"{work_root(spark, root)}/order_status_history"
    overwrite_table(H.status_history(_changes(spark, source_dir)), path)
    return read_table(spark, path)


def order_state_as_of(spark: SparkSession, source_dir: str, as_of: datetime = datetime(2018, 6, 30, 23, 59, 59)) -> DataFrame:
    """Each order's latest known status as of ``as_of``."""
    return H.state_as_of(_changes(spark, source_dir), as_of)


def status_transition_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and mean hours of each status-to-status transition."""
    return H.status_transitions(_changes(spark, source_dir))


def change_feed_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes received per day and how many arrived over a day late."""
    return H.feed_lateness(_changes(spark, source_dir))


def upsert_order_changes(spark: SparkSession, orders_path: str, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into the stored orders table at ``orders_path``.

    The stored table keeps its change bookkeeping columns, so later batches apply only
    newer changes; only the purchase months of the touched orders are rewritten.
    """
    upserts.apply_changes(spark, orders_path, changes)
    return upserts.read_orders(spark, orders_path)


def incremental_order_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the change feed as one batch into the stored silver orders, which are stored
    from the raw tables first if ``root`` has none."""
    path = f"{work_root(spark, root)}/silver_orders"
    if not has_table(spark, path):
        upserts.store_orders(clean_orders(spark, source_dir), path)
    return upsert_order_changes(spark, path, _changes(spark, source_dir))


# ---------------------------------------------------------------- approximate, graph, models


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct buyers per purchase month."""
    return A.approx_distinct_customers_by_month(sales(spark, source_dir))


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate delivery-day percentiles per purchase month."""
    return A.approx_delivery_days_quantiles(clean_orders(spark, source_dir))


def approx_heavy_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers holding at least 5% of fact lines, from bounded per-task summaries."""
    heavy = A.approx_heavy_hitters(sales(spark, source_dir), "seller_id", min_share=0.05)
    return heavy.select("seller_id", F.col("approx_rows").alias("approx_lines"), "approx_share")


def sampled_fact_by_month(spark: SparkSession, source_dir: str, fraction: float = 0.1) -> DataFrame:
    """Monthly revenue estimated from a tenth of the orders."""
    return A.sampled_revenue_by_month(sales(spark, source_dir), fraction)


def product_copurchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of products bought in the same order."""
    return G.copurchase_components(sales(spark, source_dir))


def _order_features(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test orders with purchase-time features, checkpointed once."""
    s = silver(spark, source_dir)
    fact = sales_lines(
        s.items, s.orders, s.customers, s.products, customer_attrs=("customer_state", "customer_zip_code_prefix")
    )
    base = L.order_features(s.orders, fact).checkpoint(eager=True)
    train, _ = L.split(base)
    encoded = L.add_region_encoding(L.add_seller_encoding(base, fact, train), train)
    train, test = L.split(encoded.checkpoint(eager=True))
    return train, test


def late_delivery_classifier(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Chance of late arrival for each test order, from a model fitted on earlier orders."""
    train, test = _order_features(spark, source_dir)
    model = L.fit_late_classifier(train)
    model.write().overwrite().save(f"{work_root(spark, root)}/models/late_delivery_classifier")
    return L.predict_late(model, test)


def delivery_days_regression(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Predicted delivery days for each test order, from a model fitted on earlier orders."""
    train, test = _order_features(spark, source_dir)
    model = L.fit_delivery_regressor(train)
    model.write().overwrite().save(f"{work_root(spark, root)}/models/delivery_days_regression")
    return L.predict_days(model, test)


def monthly_revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 6) -> DataFrame:
    """Revenue forecast for the months after the sales data ends."""
    return L.monthly_revenue_forecast(sales(spark, source_dir), horizon)


# ---------------------------------------------------------------- stored outputs


def full_refresh(
    spark: SparkSession, source_dir: str, root: str | None = None, ingested_at: datetime | None = None, csv: bool = False
) -> DataFrame:
    """Rebuild and store every table from raw sources to KPIs; row count per table."""
    return refresh.full_refresh(spark, source_dir, work_root(spark, root), ingested_at, csv=csv)


def store_partitioned_fact(fact: DataFrame, path: str) -> DataFrame:
    """Store the fact partitioned by purchase year and month; rows per stored partition.

    A NULL purchase time lands in the NULL partition. The counts are read back from the
    stored table, so they describe what was written.
    """
    keyed = fact.withColumns(
        {"purchase_year": F.year("order_purchase_timestamp"), "purchase_month": F.month("order_purchase_timestamp")}
    )
    overwrite_table(keyed, path, partition_by=["purchase_year", "purchase_month"])
    stored = read_table(fact.sparkSession, path)
    return stored.groupBy("purchase_year", "purchase_month").agg(F.count(F.lit(1)).alias("rows"))


def fact_sales_partitioned_write(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the keyed fact partitioned by purchase year and month; rows per partition."""
    return store_partitioned_fact(star(spark, source_dir).fact, f"{work_root(spark, root)}/fact_sales_by_month")


def refresh_silver_orders(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Overwrite the stored silver orders under ``root``, widening an older stored schema.

    Columns the stored table had keep their place (NULL where silver no longer has
    them); new columns follow. The stored table is read back.
    """
    path = f"{root.rstrip('/')}/silver_orders"
    overwrite_table(clean_orders(spark, source_dir), path, widen=True)
    return read_table(spark, path)


def ingest_csv_sources(spark: SparkSession, csv_root: str, root: str, ingested_at: datetime | None = None) -> DataFrame:
    """Land the four raw tables from header CSV folders under ``csv_root`` as bronze tables.

    Each folder ``csv_root/<table>`` is read with the table's declared schema; a record
    that does not parse stops the job. Returns the records read per table.
    """
    rows = []
    for table in SOURCE_TABLES:
        name = {"shop_orders": "bronze_orders"}.get(table, f"bronze_{table}")
        observation = Observation(name)
        df = stamp_load_time(read_csv_source(spark, f"{csv_root.rstrip('/')}/{table}", table), ingested_at)
        overwrite_table(df.observe(observation, F.count(F.lit(1)).alias("rows")), f"{root.rstrip('/')}/{name}")
        rows.append((TABLE_LABELS[table], int(observation.get["rows"])))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint")


# ---------------------------------------------------------------- refreshes


def refresh_kpis_from_stored_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge the change feed into the stored orders and carry it through to fact and KPIs;
    orders, their share and late lines per status of the renewed fact.

    A ``root`` without tables gets them from a full refresh first."""
    root = work_root(spark, root)
    if not has_table(spark, f"{root}/fact_sales"):
        refresh.full_refresh(spark, source_dir, root)
    updates.refresh_kpis(spark, root, _changes(spark, source_dir))
    return K.late_lines_by_status(pack_ids(read_table(spark, f"{root}/fact_sales")))


def stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact without surrogate keys, whose numbering depends on the order of loads."""
    return read_table(spark, f"{root.rstrip('/')}/fact_sales").drop("customer_key", "product_key")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """What each refresh under ``root`` did with each table, apart from the quality metrics."""
    log = read_table(spark, f"{root.rstrip('/')}/{refresh.LOG}")
    return log.where("table_name != 'data_quality_metrics'").select("run", "table_name", "status", "row_count")


def revenue_by_version(spark: SparkSession, root: str, versions: list[int]) -> DataFrame:
    """The stored monthly revenue of several versions of the tables under ``root``."""
    root = root.rstrip("/")
    parts = [read_table(spark, f"{root}/revenue_trends", version=v).select(F.lit(v).alias("version"), "*") for v in versions]
    return reduce(DataFrame.unionByName, parts)


def fact_changes(spark: SparkSession, root: str, before: int, after: int | None = None) -> DataFrame:
    """Revenue and changed fact lines per purchase month between two versions of the tables."""
    path = f"{root.rstrip('/')}/fact_sales"
    return R.changes_by_month(read_table(spark, path, version=before), read_table(spark, path, version=after))


def dashboard_sales_cube(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Sales for every combination of month, state and category, totals included; stored."""
    path = f"{work_root(spark, root)}/sales_cube"
    fact = sales(spark, source_dir, customer_attrs=("customer_state",), product_attrs=("product_category_name",))
    overwrite_table(cube.sales_cube(fact), path)
    return read_table(spark, path)


def frequently_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often every two products are bought in one order, and how much above chance."""
    return B.bought_together(sales(spark, source_dir))


# ---------------------------------------------------------------- streams


def _feed(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    return streams.read_feed(spark, source_path(source_dir, table), table, files_per_batch)


def streaming_change_dedup(spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Land the change feed as a stream, each change once; return the stored table."""
    base = work_root(spark, root)
    table = f"{base}/order_status_changes_distinct"
    feed = _feed(spark, source_dir, "order_status_changes", files_per_batch)
    streams.run(lambda: streams.land_distinct_changes(feed, table, f"{base}/_checkpoints/change_dedup"))
    return spark.read.parquet(table)


def streaming_daily_status_counts(spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Count distinct changes per event day and status from the feed read as a stream."""
    base = work_root(spark, root)
    table = f"{base}/daily_status_counts"
    feed = _feed(spark, source_dir, "order_status_changes", files_per_batch)
    streams.run(lambda: streams.store_daily_status_counts(feed, table, f"{base}/_checkpoints/daily_status_counts"))
    return read_table(spark, table)


def streaming_order_status_upsert(spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Apply the change feed as a stream to the stored silver orders; return them."""
    base = work_root(spark, root)
    path = f"{base}/silver_orders"
    if not has_table(spark, path):
        upserts.store_orders(clean_orders(spark, source_dir), path)
    feed = _feed(spark, source_dir, "order_status_changes", files_per_batch)
    streams.run(lambda: streams.upsert_changes_stream(feed, path, f"{base}/_checkpoints/order_status_upsert"))
    return upserts.read_orders(spark, path)


def streaming_revenue_trends(spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Monthly revenue kept current while order lines arrive as a stream."""
    base = work_root(spark, root)
    s = silver(spark, source_dir)
    order_months = s.orders.join(s.customers.select("customer_id"), "customer_id", "left_semi").select(
        "order_id", F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month")
    )
    streams.start_revenue(base, order_months, s.products.select("product_id"))
    feed = _feed(spark, source_dir, "order_items", files_per_batch)
    streams.run(lambda: streams.maintain_revenue(feed, base, f"{base}/_checkpoints/revenue_trends"))
    return streams.live_revenue(spark, base)


# Expected-result SQL (DuckDB) for the stored-output jobs over the raw tables.
FACT_SALES_PARTITIONED_WRITE_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month, count(*) AS rows
FROM fact_sales GROUP BY 1, 2"""
)

BRONZE_CSV_INGEST_SQL = """
SELECT 'customers' AS table_name, count(*) AS rows_read FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'OrderItems', count(*) FROM order_items"""


def _schema_check_sql() -> str:
    """DuckDB SQL comparing the declared schemas with the found column types."""
    declared = ",\n".join(
        f"('{TABLE_LABELS[t]}', '{f.name}', '{f.dataType.simpleString()}')"
        for t in SOURCE_TABLES
        for f in DECLARED[t].fields
    )
    found = "\nUNION ALL ".join(
        f"SELECT '{TABLE_LABELS[t]}' AS table_name, column_name, column_type FROM (DESCRIBE {t})" for t in SOURCE_TABLES
    )
    return f"""
WITH declared(table_name, column_name, expected_type) AS (VALUES
{declared}),
found AS (SELECT table_name, column_name,
                 CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                                  WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'DATE' THEN 'date'
                                  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                                  WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(column_type) END AS found_type
          FROM ({found}))
SELECT coalesce(d.table_name, f.table_name) AS table_name, coalesce(d.column_name, f.column_name) AS column_name,
       d.expected_type, f.found_type,
       CASE WHEN f.found_type IS NULL THEN 'missing' WHEN d.expected_type IS NULL THEN 'extra'
            WHEN d.expected_type = f.found_type THEN 'ok' ELSE 'mismatch' END AS status
FROM declared d FULL OUTER JOIN found f ON d.table_name = f.table_name AND d.column_name = f.column_name"""


SOURCE_SCHEMA_CHECK_SQL = _schema_check_sql()
