"""Data-quality reports: cleaning counts, repeated keys, rejected rows, join losses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import normalize_text
from souk.operators.cleaning import survivor_struct
from souk.operators.star import STAR_CTES_SQL
from souk.sources.schemas import BUSINESS_KEYS, DECLARED, TABLE_LABELS


def cleaning_counts(label: str, raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row (table_name, total_rows, clean_rows, rejected_rows) for one cleaning job.

    Both counts are global aggregates, which always return a row, so empty input gives
    zeros; the two rows are merged by a group on the label instead of a join.
    """
    zero = F.lit(0).cast("bigint")
    counted = raw.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(label).alias("table_name"), F.col("n").alias("total_rows"), zero.alias("clean_rows")
    ).unionByName(
        clean.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(label).alias("table_name"), zero.alias("total_rows"), F.col("n").alias("clean_rows")
        )
    )
    return counted.groupBy("table_name").agg(
        F.sum("total_rows").alias("total_rows"),
        F.sum("clean_rows").alias("clean_rows"),
        (F.sum("total_rows") - F.sum("clean_rows")).alias("rejected_rows"),
    )


def data_quality_metrics(jobs: Sequence[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Rows in, rows kept and rows rejected for each (label, raw, clean) cleaning job."""
    return reduce(DataFrame.unionByName, [cleaning_counts(*job) for job in jobs])


def duplicate_key_report(label: str, raw: DataFrame, keys: Sequence[str], nullable_keys: Sequence[str] = ()) -> DataFrame:
    """Keys of ``raw`` that occur more than once, split into identical and conflicting.

    Rows with a NULL key column are ignored, except for columns in ``nullable_keys``,
    where NULL is one value. First every distinct row is counted, then the variants of
    each key: both steps aggregate map-side, so a key repeated across a huge share of
    the table is reduced before it is shuffled.
    """
    required = [k for k in keys if k not in nullable_keys]
    rows = raw.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in required], F.lit(True)))
    variants = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = variants.groupBy(*keys).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("variants"))
    return per_key.agg(
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.count_if((F.col("rows") > 1) & (F.col("variants") > 1)).alias("conflicting_keys"),
        F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
    ).select(F.lit(label).alias("table_name"), "repeated_keys", "conflicting_keys", "surplus_rows")


# JSON text of a raw row keeps NULL fields.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def _json_value(df: DataFrame, col: str):
    """A raw value for the JSON text; timestamps as 'yyyy-MM-dd HH:mm:ss', with
    microseconds only when the time has a fraction of a second."""
    dtype = df.schema[col].dataType.simpleString()
    if not dtype.startswith("timestamp"):
        return F.col(col)
    whole = F.date_format(col, "SSSSSS") == F.lit("000000")
    text = F.when(whole, F.date_format(col, "yyyy-MM-dd HH:mm:ss")).otherwise(F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return text.alias(col)


def rejected_rows(
    label: str,
    raw: DataFrame,
    required: Sequence[str],
    keys: Sequence[str],
    check_col: str | None,
) -> DataFrame:
    """Raw rows that a silver job drops, each with the first rule it failed.

    ``raw`` holds the source columns only, read from Parquet files. A row's id is its file
    and its place in it, which stays the same however a scan is split. With it, the survivor of
    each key is chosen exactly as the silver job chooses it, with the id breaking ties
    between identical copies; so exactly one physical row survives per key and the
    multiset difference raw - silver is a plain anti-match on ids. Reasons: 'null_key',
    'duplicate' (lost deduplication) and 'non_positive' (survivor failed ``check_col`` > 0).
    """
    cols = raw.columns
    tagged = raw.withColumn("_rid", F.struct("_metadata.file_path", "_metadata.row_index"))
    has_keys = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in required])
    others = [c for c in cols if c not in keys]
    survivors = (
        tagged.where(has_keys)
        .groupBy(*keys)
        .agg(F.min(survivor_struct([*others, "_rid"])).alias("_s"))
        .select(F.col(f"_s.v{len(others)}").alias("_rid"), F.lit(True).alias("_survived"))
    )
    passes = (F.col(check_col) > 0) if check_col else F.lit(True)
    reason = (
        F.when(~has_keys, "null_key")
        .when(F.col("_survived").isNull(), "duplicate")
        .when(~F.coalesce(passes, F.lit(False)), "non_positive")
    )
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    flagged = tagged.join(survivors, "_rid", "left").select(
        F.lit(label).alias("table_name"),
        reason.alias("reason"),
        key_text.alias("business_key"),
        F.to_json(F.struct(*[_json_value(raw, c) for c in cols]), JSON_OPTIONS).alias("raw_row"),
    )
    return flagged.where(F.col("reason").isNotNull())


def spelling_variants(raw: DataFrame, col: str, out: str) -> DataFrame:
    """Per normalised value of ``col`` (trim spaces, upper-case): distinct raw spellings
    and raw rows; NULLs ignored. Counted in two map-side-combined steps."""
    per_spelling = raw.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy(normalize_text(col).alias(out)).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("raw_rows")
    )


def fact_join_loss(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver lines lost at each inner join of the fact build, in join order.

    One pass over the lines with three left lookups sets a flag per join; a single
    aggregate then counts each stage.
    """
    o = orders.select("order_id", "customer_id", F.lit(True).alias("_o"))
    c = customers.select("customer_id", F.lit(True).alias("_c"))
    p = products.select("product_id", F.lit(True).alias("_p"))
    flags = (
        items.select("order_id", "product_id")
        .join(p, "product_id", "left")
        .join(o.join(c, "customer_id", "left"), "order_id", "left")
    )
    has_o = F.col("_o").isNotNull()
    has_c = has_o & F.col("_c").isNotNull()
    has_p = has_c & F.col("_p").isNotNull()
    counts = flags.agg(
        F.count(F.lit(1)).alias("silver_lines"),
        F.count_if(~has_o).alias("no_order"),
        F.count_if(has_o & ~has_c).alias("no_customer"),
        F.count_if(has_c & ~has_p).alias("no_product"),
        F.count_if(has_p).alias("fact_lines"),
    )
    stages = ["silver_lines", "no_order", "no_customer", "no_product", "fact_lines"]
    return counts.unpivot([], stages, "stage", "lines")


def orphan_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Silver lines whose order or product is missing: missing = order, product or both."""
    o = orders.select("order_id", F.lit(True).alias("_o"))
    p = products.select("product_id", F.lit(True).alias("_p"))
    flags = items.select("order_id", "order_item_id", "product_id").join(p, "product_id", "left").join(o, "order_id", "left")
    no_o = F.col("_o").isNull()
    no_p = F.col("_p").isNull()
    missing = F.when(no_o & no_p, "both").when(no_o, "order").when(no_p, "product")
    return flags.select("order_id", "order_item_id", "product_id", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )


def orders_missing_lines(orders: DataFrame, items: DataFrame, fact: DataFrame) -> DataFrame:
    """Silver orders with no fact line, and whether silver lines existed for them."""
    in_fact = fact.select("order_id").distinct()
    with_lines = items.select("order_id").distinct().select("order_id", F.lit(True).alias("_l"))
    missing = orders.select("order_id", "order_status").join(in_fact, "order_id", "left_anti")
    return missing.join(with_lines, "order_id", "left").select(
        "order_id", "order_status", F.col("_l").isNotNull().alias("has_silver_lines")
    )


# Expected-result SQL (DuckDB) for the quality reports.
DATA_QUALITY_METRICS_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS total_rows,
       (SELECT count(*) FROM silver_customers) AS clean_rows,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM silver_customers) AS rejected_rows
UNION ALL
SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM silver_products),
       (SELECT count(*) FROM products) - (SELECT count(*) FROM silver_products)
UNION ALL
SELECT 'orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM silver_orders),
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM silver_orders)
UNION ALL
SELECT 'OrderItems', (SELECT count(*) FROM order_items), (SELECT count(*) FROM silver_order_items),
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM silver_order_items)"""
)

FACT_JOIN_LOSS_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """
, flags AS (
  SELECT o.order_id IS NOT NULL AS has_o,
         o.order_id IS NOT NULL AND c.customer_id IS NOT NULL AS has_c,
         o.order_id IS NOT NULL AND c.customer_id IS NOT NULL AND p.product_id IS NOT NULL AS has_p
  FROM silver_order_items i
  LEFT JOIN silver_orders o ON i.order_id = o.order_id
  LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
  LEFT JOIN dim_product p ON i.product_id = p.product_id
)
SELECT 'silver_lines' AS stage, count(*) AS lines FROM flags
UNION ALL SELECT 'no_order', count(*) FILTER (WHERE NOT has_o) FROM flags
UNION ALL SELECT 'no_customer', count(*) FILTER (WHERE has_o AND NOT has_c) FROM flags
UNION ALL SELECT 'no_product', count(*) FILTER (WHERE has_c AND NOT has_p) FROM flags
UNION ALL SELECT 'fact_lines', count(*) FILTER (WHERE has_p) FROM flags"""
)

ORPHAN_ORDER_ITEMS_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """
SELECT i.order_id, i.order_item_id, i.product_id,
       CASE WHEN o.order_id IS NULL AND p.product_id IS NULL THEN 'both'
            WHEN o.order_id IS NULL THEN 'order' ELSE 'product' END AS missing
FROM silver_order_items i
LEFT JOIN silver_orders o ON i.order_id = o.order_id
LEFT JOIN dim_product p ON i.product_id = p.product_id
WHERE o.order_id IS NULL OR p.product_id IS NULL"""
)

ORDERS_MISSING_LINES_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """
SELECT o.order_id, o.order_status,
       EXISTS (SELECT 1 FROM silver_order_items i WHERE i.order_id = o.order_id) AS has_silver_lines
FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.order_id = o.order_id)"""
)

CITY_SPELLING_VARIANTS_SQL = """
SELECT upper(trim(customer_city, ' ')) AS normalised_city,
       count(DISTINCT customer_city) AS variants, count(*) AS raw_rows
FROM customers WHERE customer_city IS NOT NULL GROUP BY 1"""

CATEGORY_LABEL_VARIANTS_SQL = """
SELECT upper(trim(product_category_name, ' ')) AS normalised_category,
       count(DISTINCT product_category_name) AS variants, count(*) AS raw_rows
FROM products WHERE product_category_name IS NOT NULL GROUP BY 1"""


def _duplicate_sql(label: str, table: str, keys: str, where: str) -> str:
    return f"""
SELECT '{label}' AS table_name,
       count(*) FILTER (WHERE n > 1) AS repeated_keys,
       count(*) FILTER (WHERE n > 1 AND v > 1) AS conflicting_keys,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS surplus_rows
FROM (SELECT {keys}, sum(c) AS n, count(*) AS v
      FROM (SELECT *, count(*) AS c FROM {table} WHERE {where} GROUP BY ALL) GROUP BY {keys})"""


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    [
        _duplicate_sql("customers", "customers", "customer_id", "customer_id IS NOT NULL"),
        _duplicate_sql("products", "products", "product_id", "product_id IS NOT NULL"),
        _duplicate_sql("orders", "shop_orders", "order_id", "order_id IS NOT NULL"),
        _duplicate_sql("OrderItems", "order_items", "order_id, order_item_id", "order_id IS NOT NULL"),
    ]
)


def _quarantine_sql(table: str, required: list[str], check: str | None) -> str:
    label, keys = TABLE_LABELS[table], list(BUSINESS_KEYS[table])
    cols = [f.name for f in DECLARED[table].fields]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols if c not in keys)
    has_keys = " AND ".join(f"{k} IS NOT NULL" for k in required)
    key_text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
    raw = ", ".join(f"'{c}', {c}" for c in cols)
    fails = f"NOT coalesce({check} > 0, false)" if check else "false"
    return f"""
SELECT '{label}' AS table_name,
       CASE WHEN NOT ({has_keys}) THEN 'null_key' WHEN rn > 1 THEN 'duplicate' ELSE 'non_positive' END AS reason,
       {key_text} AS business_key, CAST(json_object({raw}) AS VARCHAR) AS raw_row
FROM (SELECT *, CASE WHEN {has_keys} THEN row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {order}) END AS rn
      FROM {table})
WHERE NOT ({has_keys}) OR rn > 1 OR {fails}"""


SILVER_REJECTS_QUARANTINE_SQL = " UNION ALL ".join(
    [
        _quarantine_sql("customers", ["customer_id"], None),
        _quarantine_sql("products", ["product_id"], "product_weight_g"),
        _quarantine_sql("shop_orders", ["order_id"], None),
        _quarantine_sql("order_items", ["order_id", "product_id"], "price"),
    ]
)
