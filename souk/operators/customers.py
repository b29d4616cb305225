"""Customer analytics over the fact: lifetime value, RFM scores, cohorts, repeat buyers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import exact_sum, percent_text
from souk.operators.keys import number_rows
from souk.operators.star import STAR_CTES_SQL

TS = "order_purchase_timestamp"


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer: distinct orders, lines, exact spend, first and last purchase."""
    return fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum("total_sales").alias("total_sales"),
        F.min(TS).alias("first_purchase"),
        F.max(TS).alias("last_purchase"),
    )


def _score(position: str, total) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * (F.col(position) - F.lit(1)) / total)).cast("int")


def customer_rfm_scores(fact: DataFrame, as_of: dt.date = dt.date(2019, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer; higher is better.

    Each score splits the customers, sorted on one measure (ties by customer_id), into
    five equal runs of positions. Positions come from a distributed numbering, so no
    single task sorts all customers.
    """
    per = (
        fact.where(F.col(TS).isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.to_date(F.max(TS))).alias("recency_days"),
            F.count_distinct("order_id").alias("frequency"),
            F.sum(F.col("total_sales").cast("decimal(18,4)")).alias("_money"),
        )
    )
    cid = F.col("customer_id").asc()
    r = number_rows(per, [F.col("recency_days").desc(), cid], "_r")
    f = number_rows(r, [F.col("frequency").asc(), cid], "_f")
    m = number_rows(f, [F.col("_money").asc_nulls_first(), cid], "_m")
    total = m.select(F.max("_m")).scalar()
    return m.select(
        "customer_id",
        "recency_days",
        "frequency",
        F.col("_money").cast("double").alias("monetary"),
        _score("_r", total).alias("r_score"),
        _score("_f", total).alias("f_score"),
        _score("_m", total).alias("m_score"),
    )


def _activity(fact: DataFrame, *attrs: str) -> DataFrame:
    """Distinct (customer, purchase month index) pairs, with the customer's first month and
    the ``attrs`` that every customer has one value of.

    A customer has at most one row per calendar month here, so the per-customer window
    that finds the first month works on small groups even for the largest buyer.
    """
    month_index = F.year(TS) * F.lit(12) + F.month(TS) - F.lit(1)
    active = fact.where(F.col(TS).isNotNull()).select("customer_id", *attrs, month_index.alias("ym")).distinct()
    return active.withColumn("first_ym", F.min("ym").over(Window.partitionBy("customer_id")))


def _year_month(col: str, prefix: str = "") -> list:
    return [
        F.floor(F.col(col) / F.lit(12)).cast("int").alias(f"{prefix}year"),
        (F.col(col) % F.lit(12) + F.lit(1)).cast("int").alias(f"{prefix}month"),
    ]


def cohort_retention_matrix(fact: DataFrame) -> DataFrame:
    """Customers active in each month after their first purchase month, per cohort."""
    act = _activity(fact)
    per = act.groupBy("first_ym", (F.col("ym") - F.col("first_ym")).cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    return per.select(*_year_month("first_ym", "cohort_"), "month_offset", "customers")


def customer_state_cohort_retention(fact: DataFrame) -> DataFrame:
    """The retention matrix split by customer state, as stored; no state is a group of its own."""
    act = _activity(fact, "customer_state")
    per = act.groupBy("customer_state", "first_ym", (F.col("ym") - F.col("first_ym")).cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    return per.select("customer_state", *_year_month("first_ym", "cohort_"), "month_offset", "customers")


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per purchase month: buyers in their first month versus earlier buyers returning."""
    act = _activity(fact)
    per = act.groupBy("ym").agg(
        F.count_if(F.col("ym") == F.col("first_ym")).alias("new_customers"),
        F.count_if(F.col("ym") > F.col("first_ym")).alias("returning_customers"),
    )
    return per.select(*_year_month("ym"), "new_customers", "returning_customers")


def repeat_customers_by_person(fact: DataFrame) -> DataFrame:
    """Retention by person (customer_unique_id) across all of the person's accounts."""
    per = (
        fact.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    counts = per.agg(
        F.count(F.lit(1)).alias("total_persons"), F.count_if(F.col("orders") > 1).alias("repeat_persons")
    )
    return counts.select("total_persons", "repeat_persons", percent_text("repeat_persons", "total_persons").alias("repeat_rate"))


# Expected-result SQL (DuckDB) over the raw tables.
def _with_fact(body: str) -> str:
    return "WITH" + STAR_CTES_SQL + body


CUSTOMER_LIFETIME_VALUE_SQL = _with_fact("""
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(CAST(total_sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM fact_sales GROUP BY 1""")

CUSTOMER_RFM_SCORES_SQL = _with_fact("""
, per AS (SELECT customer_id,
                 CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), DATE '2019-01-01') AS INTEGER)
                   AS recency_days,
                 count(DISTINCT order_id) AS frequency, sum(CAST(total_sales AS DECIMAL(18,4))) AS money
          FROM fact_sales WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
pos AS (SELECT *, row_number() OVER (ORDER BY recency_days DESC, customer_id) AS r,
               row_number() OVER (ORDER BY frequency, customer_id) AS f,
               row_number() OVER (ORDER BY money NULLS FIRST, customer_id) AS m,
               count(*) OVER () AS n FROM per)
SELECT customer_id, recency_days, frequency, CAST(money AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * (r - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (f - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (m - 1) / n) AS INTEGER) AS m_score
FROM pos""")

_ACTIVITY_SQL = """
, act AS (SELECT DISTINCT customer_id,
                 year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS ym
          FROM fact_sales WHERE order_purchase_timestamp IS NOT NULL),
act1 AS (SELECT *, min(ym) OVER (PARTITION BY customer_id) AS first_ym FROM act)"""

COHORT_RETENTION_MATRIX_SQL = _with_fact(_ACTIVITY_SQL + """
SELECT CAST(first_ym // 12 AS INTEGER) AS cohort_year, CAST(first_ym % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(ym - first_ym AS INTEGER) AS month_offset, count(*) AS customers
FROM act1 GROUP BY first_ym, ym - first_ym""")

CUSTOMER_STATE_COHORT_RETENTION_SQL = _with_fact(_ACTIVITY_SQL + """
SELECT customer_state, CAST(first_ym // 12 AS INTEGER) AS cohort_year, CAST(first_ym % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(ym - first_ym AS INTEGER) AS month_offset, count(*) AS customers
FROM act1 JOIN dim_customer USING (customer_id) GROUP BY customer_state, first_ym, ym - first_ym""")

NEW_VS_RETURNING_CUSTOMERS_SQL = _with_fact(_ACTIVITY_SQL + """
SELECT CAST(ym // 12 AS INTEGER) AS year, CAST(ym % 12 + 1 AS INTEGER) AS month,
       count(*) FILTER (WHERE ym = first_ym) AS new_customers,
       count(*) FILTER (WHERE ym > first_ym) AS returning_customers
FROM act1 GROUP BY ym""")

REPEAT_CUSTOMERS_BY_PERSON_SQL = _with_fact("""
, per AS (SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS n
          FROM fact_sales f JOIN dim_customer c USING (customer_key)
          WHERE c.customer_unique_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS total_persons, count(*) FILTER (WHERE n > 1) AS repeat_persons,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE printf('%.2f', (count(*) FILTER (WHERE n > 1))::DOUBLE / count(*) * 100) END AS repeat_rate
FROM per""")
