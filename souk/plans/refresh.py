"""End-to-end refresh: raw sources to stored bronze, silver, star schema and KPIs.

Tables are built in dependency order under one root folder and published together at the
end, so readers see the tables of one refresh, never a mix. While it runs, a refresh records
each table that it finished under ``refresh_runs``. With ``resume=True`` the newest run goes
on: it keeps the tables that it has a record of, unless their raw files changed since, and
rebuilds all others together with everything downstream of them. So a refresh stopped midway
ends exactly as one uninterrupted run, whatever an earlier refresh left under the same root.

Every refresh adds its outcome, table by table, to the stored ``refresh_log``.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from souk.functions import pack_ids, unpack_ids
from souk.operators import kpis as K
from souk.operators import quality as Q
from souk.operators import silver as S
from souk.operators.cleaning import keep_first_in_place
from souk.operators.star import dim_customer, dim_date, dim_product, fact_sales
from souk.plans.inputs import bronze
from souk.plans.upserts import MONTH, month_index, order_columns
from souk.sources import files
from souk.sources.schemas import DECLARED, TABLE_LABELS
from souk.sources.tables import Release, source_path

REFRESH_ORDER = [
    "bronze_customers",
    "bronze_products",
    "bronze_orders",
    "bronze_order_items",
    "silver_customers",
    "silver_products",
    "silver_orders",
    "silver_order_items",
    "data_quality_metrics",
    "dim_customer",
    "dim_product",
    "dim_date",
    "fact_sales",
    "revenue_trends",
    "top_products",
    "customer_retention",
    "delivery_delays",
    "order_status",
]

BRONZE_SOURCE = {
    "bronze_customers": "customers",
    "bronze_products": "products",
    "bronze_orders": "shop_orders",
    "bronze_order_items": "order_items",
}
# Silver table -> its bronze table, the choice of one row per key, and the cleaning of that row.
SILVER_STEPS = {
    "silver_customers": ("bronze_customers", S.surviving_customers, S.clean_customers),
    "silver_products": ("bronze_products", S.surviving_products, S.clean_products),
    "silver_orders": ("bronze_orders", S.surviving_orders, S.clean_orders),
    "silver_order_items": ("bronze_order_items", S.surviving_order_items, S.clean_order_items),
}

# The dimensions are rebuilt only together with the fact, so they need its inputs as well.
_STAR_INPUTS = ["silver_customers", "silver_products", "silver_orders", "silver_order_items"]
DEPENDS_ON = {
    **{name: [] for name in BRONZE_SOURCE},
    **{name: [src] for name, (src, *_) in SILVER_STEPS.items()},
    "data_quality_metrics": [*BRONZE_SOURCE, *SILVER_STEPS],
    "dim_customer": _STAR_INPUTS,
    "dim_product": _STAR_INPUTS,
    "dim_date": [],
    "fact_sales": [*_STAR_INPUTS, "dim_customer", "dim_product"],
    "revenue_trends": ["fact_sales"],
    "top_products": ["fact_sales", "dim_product"],
    "customer_retention": ["fact_sales"],
    "delivery_delays": ["fact_sales"],
    "order_status": ["fact_sales"],
}
KPIS = REFRESH_ORDER[-5:]

# Silver tables whose stored schema is widened rather than replaced.
WIDENED = {"silver_orders", "silver_order_items"}
LOG = "refresh_log"
_LOG_SCHEMA = "run int, table_name string, status string, row_count bigint, started_at timestamp, ended_at timestamp, error string"


def survivors_of(silver_table: str) -> str:
    """The stored table of the raw rows that a silver table was cleaned from."""
    return silver_table.replace("silver_", "survivors_")


def partition_month(silver_table: str) -> Column | None:
    """The month by which a large table is laid out; None for the others."""
    by = {"silver_orders": "order_purchase_timestamp", "silver_order_items": "shipping_limit_date"}.get(silver_table)
    return month_index(by) if by else None


def content(table: str) -> list[Column]:
    """Aggregates that tell one load of a raw table from another, whatever its files and order."""
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*DECLARED[table].names).cast("decimal(20,0)")).alias("hash")]


def land(release: Release, name: str, rows: DataFrame, append: bool = False) -> None:
    """Store one load of a bronze table and remember what it contained."""
    seen = Observation()
    loads = (release.entry(name) or {}).get("loads", []) if append else []
    watched = rows.observe(seen, *content(BRONZE_SOURCE[name]))
    (release.append if append else release.overwrite)(name, watched)
    release.changed[name]["loads"] = [*loads, load_mark(seen.get)]


def load_mark(found: dict) -> str:
    return f"{found['rows']}:{found['hash']}"


def build_silver(release: Release, name: str) -> None:
    """Store a silver table and the raw rows behind it, which later loads are compared with."""
    src, survive, clean = SILVER_STEPS[name]
    month = partition_month(name)
    by = {"partition_by": [MONTH], "hidden": {MONTH: month}} if month is not None else {}
    release.overwrite(survivors_of(name), survive(release.read(src), keep_first_in_place), **by)
    if name == "silver_orders":
        by["hidden"] = order_columns()
    release.overwrite(name, clean(release.read(survivors_of(name))), widen=name in WIDENED, in_place=True, **by)


def build_quality(release: Release) -> None:
    jobs = [(TABLE_LABELS[BRONZE_SOURCE[b]], release.read(b), release.read(s)) for b, s in zip(BRONZE_SOURCE, SILVER_STEPS)]
    release.overwrite("data_quality_metrics", Q.data_quality_metrics(jobs))


def build_fact(release: Release) -> None:
    parts = [pack_ids(release.read(name)) for name in ("silver_order_items", "silver_orders", "dim_customer", "dim_product")]
    by_month = {"partition_by": [MONTH], "hidden": {MONTH: month_index("order_purchase_timestamp")}}
    release.overwrite("fact_sales", unpack_ids(fact_sales(*parts)), in_place=True, **by_month)


def build_kpi(release: Release, name: str) -> None:
    """Compute one KPI table from the stored fact."""
    fact = pack_ids(release.read("fact_sales"))
    if name == "top_products":
        return release.overwrite(name, K.kpi_top_products(fact, release.read("dim_product")))
    release.overwrite(name, getattr(K, f"kpi_{name}")(fact))


def _builders(release: Release, source_dir: str, ingested_at: datetime | None, csv: bool) -> dict[str, Callable[[], None]]:
    spark = release.spark
    return {
        **{name: (lambda n=name, t=table: land(release, n, bronze(spark, source_dir, t, ingested_at, csv))) for name, table in BRONZE_SOURCE.items()},
        **{name: (lambda n=name: build_silver(release, n)) for name in SILVER_STEPS},
        "data_quality_metrics": lambda: build_quality(release),
        "dim_customer": lambda: release.overwrite("dim_customer", dim_customer(release.read("silver_customers"))),
        "dim_product": lambda: release.overwrite("dim_product", dim_product(release.read("silver_products"))),
        "dim_date": lambda: release.overwrite("dim_date", dim_date(spark)),
        "fact_sales": lambda: build_fact(release),
        **{name: (lambda n=name: build_kpi(release, n)) for name in KPIS},
    }


class Run:
    """One refresh's records of finished tables, which a later process can go on from."""

    def __init__(self, release: Release, resume: bool):
        self.release, runs = release, f"{release.root}/refresh_runs"
        earlier = files.list_names(release.spark, runs) if resume else []
        self.folder = f"{runs}/{max(earlier, default=f'{time.time_ns():020d}')}"
        self.found = set(files.list_names(release.spark, self.folder)) if earlier else set()
        files.create_text(release.spark, f"{self.folder}/started", "")

    def _records(self, name: str, source: str) -> list[str]:
        return sorted(n for n in self.found if n.startswith(f"{name}-{source}-"))

    def take(self, name: str, source: str) -> bool:
        """Use the table that this run stored from the same source before it stopped, if any."""
        if not (found := self._records(name, source)):
            return False
        self.release.changed |= json.loads(files.read_text(self.release.spark, f"{self.folder}/{found[-1]}"))
        return True

    def finish(self, name: str, source: str) -> None:
        """Record a stored table, with the rows it was cleaned from."""
        stored = {n: self.release.changed[n] for n in (name, survivors_of(name)) if n in self.release.changed}
        files.create_text(self.release.spark, f"{self.folder}/{name}-{source}-{time.time_ns():020d}", json.dumps(stored))


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str,
    ingested_at: datetime | None = None,
    resume: bool = False,
    tables: Sequence[str] | None = None,
    parallelism: int = 4,
    csv: bool = False,
    keep_going: bool = False,
    publish: bool = True,
) -> DataFrame:
    """Rebuild and store the 18 tables; return (table_name, row_count) per stored table.

    Tables are built in dependency waves; the tables of one wave (say the four bronze
    landings, or the five KPIs) run as concurrent Spark jobs from up to ``parallelism``
    threads, so small jobs share the cluster instead of queueing. ``tables`` limits the
    run to a subset whose missing inputs are already stored; ``resume`` goes on with the
    newest run under ``root`` and keeps the tables that it finished. With ``csv`` the raw
    tables are folders of header CSV files.

    A failure stops the refresh, and the tables published before stay current. With
    ``keep_going`` it stops only the tables that need the missing one: they keep their last
    rows, and the others are published. Without ``publish`` the finished tables wait, unseen,
    for a resumed refresh to publish them.
    """
    release = Release(spark, root)
    run = Run(release, resume)
    wanted = [t for t in REFRESH_ORDER if tables is None or t in tables]
    builders = _builders(release, source_dir, ingested_at, csv)
    log: dict[str, tuple] = {}
    rebuilt: set[str] = set()
    errors: list[Exception] = []

    def source_of(name: str) -> str:
        raw = BRONZE_SOURCE.get(name)
        return files.fingerprint(spark, f"{source_dir}/{raw}" if csv else source_path(source_dir, raw)) if raw else "stored"

    def build(name: str) -> None:
        began = datetime.now(timezone.utc)
        status, rows, error = "succeeded", None, None
        if any(log[d][0] != "succeeded" for d in DEPENDS_ON[name] if d in log):
            status = "skipped"
        else:
            try:
                # Taken before the build: files that change during it lead to a rebuild on resume.
                source = source_of(name)
                if any(d in rebuilt for d in DEPENDS_ON[name]) or not run.take(name, source):
                    builders[name]()
                    rebuilt.add(name)
                    run.finish(name, source)
                rows = release.read(name).count()
            except Exception as e:
                errors.append(e)
                status, error = "failed", str(e)
        log[name] = (status, rows, began, datetime.now(timezone.utc), error)

    remaining = list(wanted)
    while remaining and (keep_going or not errors):
        wave = [t for t in remaining if all(d in log or d not in wanted for d in DEPENDS_ON[t])]
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(wave)))) as pool:
            list(pool.map(build, wave))
        remaining = [t for t in remaining if t not in log]
    for name in remaining:
        log[name] = ("skipped", None, None, None, None)
    if "fact_sales" in log and log["fact_sales"][0] != "succeeded":
        # Without their fact, new dimensions would not match the stored one.
        for name in {"dim_customer", "dim_product"} & set(log):
            if log[name][0] == "succeeded":
                log[name] = ("skipped", None, *log[name][2:])

    stopped = bool(errors) and not keep_going
    for name, (status, *_) in log.items():
        if stopped or status != "succeeded":
            release.changed.pop(name, None)
            release.changed.pop(survivors_of(name), None)
    if publish:
        write_log(release, log)
        release.publish()
    if stopped:
        raise errors[0]
    return spark.createDataFrame([(n, log[n][1]) for n in wanted if log[n][0] == "succeeded"], "table_name string, row_count bigint")


def write_log(release: Release, outcomes: dict[str, tuple]) -> None:
    """Append one run's outcome for each table to the log; earlier runs stay as they are."""
    spark = release.spark
    last = release.read(LOG).agg(F.max("run")).first()[0] if release.entry(LOG) else None
    rows = [((last or 0) + 1, name, *outcome) for name, outcome in outcomes.items()]
    release.append(LOG, spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1))


def resume_refresh(spark: SparkSession, source_dir: str, root: str, ingested_at: datetime | None = None) -> DataFrame:
    """Finish a refresh that stopped midway; the stored tables end as after one clean run."""
    return full_refresh(spark, source_dir, root, ingested_at, resume=True)


# Expected-result SQL (DuckDB): the row count each stored table of a refresh must have.
FULL_REFRESH_SQL = (
    "WITH"
    + K.STAR_CTES_SQL
    + """
SELECT 'bronze_customers' AS table_name, (SELECT count(*) FROM customers) AS row_count
UNION ALL SELECT 'bronze_products', (SELECT count(*) FROM products)
UNION ALL SELECT 'bronze_orders', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'bronze_order_items', (SELECT count(*) FROM order_items)
UNION ALL SELECT 'silver_customers', (SELECT count(*) FROM silver_customers)
UNION ALL SELECT 'silver_products', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'silver_orders', (SELECT count(*) FROM silver_orders)
UNION ALL SELECT 'silver_order_items', (SELECT count(*) FROM silver_order_items)
UNION ALL SELECT 'data_quality_metrics', 4
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM range(DATE '2016-01-01', DATE '2021-01-01', INTERVAL 1 DAY))
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
UNION ALL SELECT 'revenue_trends', (SELECT count(*) FROM (SELECT DISTINCT year(order_purchase_timestamp),
                                      month(order_purchase_timestamp) FROM fact_sales))
UNION ALL SELECT 'top_products', (SELECT count(DISTINCT product_key) FROM fact_sales)
UNION ALL SELECT 'customer_retention', 1
UNION ALL SELECT 'delivery_delays', 1
UNION ALL SELECT 'order_status', (SELECT count(DISTINCT order_status) FROM fact_sales)"""
)
