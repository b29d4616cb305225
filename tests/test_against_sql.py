"""Every query that SQL can state exactly, against that SQL run by DuckDB.

Both engines read the same Parquet tables: a regular scale and the odd copy with NULLs,
repeated rows and repeated keys.
"""

from datetime import datetime

import pytest

from souk.operators import baskets, changes, cube, customers, graph, kpis, quality, reports, silver, star
from souk.plans import jobs, refresh
from souk.streaming import feeds
from tests.conftest import ODD, SF01, assert_same_rows, duck

CASES = {
    "fact_sales": (jobs.fact_sales, star.FACT_SALES_SQL),
    "fact_sales_preview": (jobs.fact_sales_preview, star.FACT_SALES_PREVIEW_SQL),
    "dim_date": (jobs.dim_date, star.DIM_DATE_SQL),
    "kpi_revenue_trends": (jobs.kpi_revenue_trends, kpis.REVENUE_TRENDS_SQL),
    "entry_monthly_revenue": (jobs.entry_monthly_revenue, kpis.REVENUE_TRENDS_SQL),
    "kpi_top_products": (jobs.kpi_top_products, kpis.TOP_PRODUCTS_SQL),
    "kpi_customer_retention": (jobs.kpi_customer_retention, kpis.CUSTOMER_RETENTION_SQL),
    "kpi_delivery_delays": (jobs.kpi_delivery_delays, kpis.DELIVERY_DELAYS_SQL),
    "kpi_order_status": (jobs.kpi_order_status, kpis.ORDER_STATUS_SQL),
    "data_quality_metrics": (jobs.data_quality_metrics, quality.DATA_QUALITY_METRICS_SQL),
    "duplicate_key_report": (jobs.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    "city_spelling_variants": (jobs.city_spelling_variants, quality.CITY_SPELLING_VARIANTS_SQL),
    "category_label_variants": (jobs.category_label_variants, quality.CATEGORY_LABEL_VARIANTS_SQL),
    "fact_join_loss_report": (jobs.fact_join_loss_report, quality.FACT_JOIN_LOSS_SQL),
    "orphan_order_items": (jobs.orphan_order_items, quality.ORPHAN_ORDER_ITEMS_SQL),
    "orders_missing_lines": (jobs.orders_missing_lines, quality.ORDERS_MISSING_LINES_SQL),
    "scd2_order_status_history": (jobs.scd2_order_status_history, changes.SCD2_ORDER_STATUS_HISTORY_SQL),
    "order_state_as_of": (jobs.order_state_as_of, changes.ORDER_STATE_AS_OF_SQL),
    "status_transition_durations": (jobs.status_transition_durations, changes.STATUS_TRANSITION_DURATIONS_SQL),
    "change_feed_lateness": (jobs.change_feed_lateness, changes.CHANGE_FEED_LATENESS_SQL),
    "incremental_order_upsert": (jobs.incremental_order_upsert, changes.INCREMENTAL_ORDER_UPSERT_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    "customer_rfm_scores": (jobs.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    "cohort_retention_matrix": (jobs.cohort_retention_matrix, customers.COHORT_RETENTION_MATRIX_SQL),
    "new_vs_returning_customers": (jobs.new_vs_returning_customers, customers.NEW_VS_RETURNING_CUSTOMERS_SQL),
    "repeat_customers_by_person": (jobs.repeat_customers_by_person, customers.REPEAT_CUSTOMERS_BY_PERSON_SQL),
    "full_refresh": (jobs.full_refresh, refresh.FULL_REFRESH_SQL),
    "fact_sales_partitioned_write": (jobs.fact_sales_partitioned_write, jobs.FACT_SALES_PARTITIONED_WRITE_SQL),
    "streaming_change_dedup": (jobs.streaming_change_dedup, feeds.DISTINCT_CHANGES_SQL),
    "streaming_daily_status_counts": (jobs.streaming_daily_status_counts, feeds.DAILY_STATUS_COUNTS_SQL),
    "streaming_order_status_upsert": (jobs.streaming_order_status_upsert, changes.INCREMENTAL_ORDER_UPSERT_SQL),
    "streaming_revenue_trends": (jobs.streaming_revenue_trends, kpis.REVENUE_TRENDS_SQL),
    "seller_monthly_scorecard": (jobs.seller_monthly_scorecard, reports.SELLER_MONTHLY_SCORECARD_SQL),
    "silver_rejects_quarantine": (jobs.silver_rejects_quarantine, quality.SILVER_REJECTS_QUARANTINE_SQL),
    "source_schema_check": (jobs.source_schema_check, jobs.SOURCE_SCHEMA_CHECK_SQL),
    "product_copurchase_components": (jobs.product_copurchase_components, graph.COPURCHASE_COMPONENTS_SQL),
    "order_cancellation_rate_by_month": (jobs.order_cancellation_rate_by_month, changes.CANCELLATION_RATE_BY_MONTH_SQL),
}
CASES["dashboard_sales_cube"] = (jobs.dashboard_sales_cube, cube.SALES_CUBE_SQL)
CASES["frequently_bought_together"] = (jobs.frequently_bought_together, baskets.BOUGHT_TOGETHER_SQL)
CASES["customer_state_cohort_retention"] = (jobs.customer_state_cohort_retention, customers.CUSTOMER_STATE_COHORT_RETENTION_SQL)
CASES["payment_reconciliation"] = (jobs.payment_reconciliation, reports.PAYMENT_RECONCILIATION_SQL)
for _name in [
    "revenue_by_category_month",
    "revenue_by_state",
    "category_share_of_revenue",
    "daily_revenue_calendar",
    "weekday_revenue",
    "quarterly_revenue",
    "average_order_value_by_month",
    "freight_ratio_by_category",
    "product_weight_band_revenue",
    "top_products_per_category",
    "seller_revenue_ranking",
    "seller_delivery_performance",
    "delivery_delay_by_state",
    "delay_by_purchase_month",
    "basket_size_distribution",
    "monthly_active_customers",
    "order_status_by_month",
    "delivery_days_distribution",
    "order_funnel_timing",
]:
    CASES[_name] = (getattr(jobs, _name), getattr(reports, f"{_name.upper()}_SQL"))

ORDERED = {"kpi_revenue_trends", "entry_monthly_revenue", "kpi_top_products", "fact_sales_preview", "streaming_revenue_trends"}


@pytest.mark.parametrize("source", [SF01, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, source, name):
    job, sql = CASES[name]
    got = job(spark, source)
    cur = duck(source).execute(sql)
    assert got.columns == [d[0] for d in cur.description]
    assert_same_rows(got.collect(), cur.fetchall(), ordered=name in ORDERED)


LOAD_TIME = datetime(2024, 1, 2, 3, 4, 5)
SILVER_SQL = {
    "silver_customers": (jobs.silver_customers, "silver_customers"),
    "silver_products": (jobs.silver_products, "silver_products"),
    "silver_orders": (jobs.silver_orders, "silver_orders"),
    "silver_order_items": (jobs.silver_order_items, "silver_order_items"),
    "invalid_orders": (jobs.invalid_orders, None),
    "dim_customer": (jobs.dim_customer, "dim_customer"),
    "dim_product": (jobs.dim_product, "dim_product"),
}


@pytest.mark.parametrize("source", [SF01, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SILVER_SQL))
def test_silver_and_dimensions_match_sql(spark, source, name):
    job, cte = SILVER_SQL[name]
    got = job(spark, source, ingested_at=LOAD_TIME)
    assert {r[0] for r in got.select("ingestion_time").distinct().collect()} <= {LOAD_TIME}
    sql = silver.INVALID_ORDERS_SQL if cte is None else "WITH" + star.STAR_CTES_SQL + f"\nSELECT * FROM {cte}"
    cur = duck(source).execute(sql)
    cols = [d[0] for d in cur.description]
    assert [c for c in got.columns if c != "ingestion_time"] == cols
    assert_same_rows(got.select(*cols).collect(), cur.fetchall())
