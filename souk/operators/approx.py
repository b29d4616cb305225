"""Approximate aggregates for very large facts: sketches instead of exact state."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import shared_folder

TS = "order_purchase_timestamp"


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per purchase month.

    The sketch is merged map-side and is deterministic for the same input, with a
    relative standard deviation of ``rsd`` (small counts are near exact).
    """
    return fact.groupBy(F.year(TS).alias("year"), F.month(TS).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    )


def approx_delivery_days_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of delivery days per purchase month.

    Each result is a value of the group whose rank error is at most 1/``accuracy``
    of the group size; the exact order count comes with it.
    """
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    per = (
        orders.where(F.col("delivery_days").isNotNull())
        .groupBy(F.year(TS).alias("year"), F.month(TS).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    )
    return per.select(
        "year",
        "month",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def _misra_gries(col: str, counters: int):
    """Per-task Misra-Gries summary: at most ``counters`` (value, count) pairs, each
    count at most the true count and short of it by at most rows/(counters+1). Each
    task also emits one row (value NULL) carrying how many rows it read."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict = {}
        seen = 0
        for batch in batches:
            seen += len(batch)
            for value, n in batch[col].value_counts(dropna=True).items():
                kept[value] = kept.get(value, 0) + int(n)
            if len(kept) > counters:
                cut = sorted(kept.values(), reverse=True)[counters]
                kept = {v: n - cut for v, n in kept.items() if n > cut}
        values = [*kept.keys(), None]
        yield pd.DataFrame(
            {
                col: pd.Series(values, dtype=object),
                "approx": pd.Series([*kept.values(), 0], dtype="int64"),
                "task_rows": pd.Series([0] * len(kept) + [seen], dtype="int64"),
            }
        )

    return summarise


def approx_heavy_hitters(
    df: DataFrame, col: str, min_share: float = 0.05, error: float = 0.0025
) -> DataFrame:
    """Non-NULL values of ``col`` holding at least ``min_share`` of the rows, from bounded summaries.

    Every task keeps a Misra-Gries summary of at most 1/``error`` counters, so memory
    per task is fixed however skewed the column is; only those small summaries are
    shuffled and added up, together with each task's row count, so the data is read
    once. An estimate undercounts by at most ``error`` of the rows, so every value at
    ``min_share`` or above is reported (threshold lowered by ``error``) and no value
    below ``min_share - error`` can be. Returns (col, approx_rows, approx_share).
    """
    shared_folder(df.sparkSession)  # the summaries are checkpointed
    counters = int(1 / error)
    schema = f"{col} string, approx bigint, task_rows bigint"
    summaries = (
        df.select(F.col(col).cast("string").alias(col))
        .mapInPandas(_misra_gries(col, counters), schema)
        .checkpoint(eager=True)
    )
    total = summaries.select(F.sum("task_rows")).scalar()
    merged = summaries.where(F.col(col).isNotNull()).groupBy(col).agg(F.sum("approx").alias("approx_rows"))
    share = F.try_divide(F.col("approx_rows"), total)
    return merged.select(col, "approx_rows", share.alias("approx_share")).where(
        F.col("approx_share") >= F.lit(min_share - error)
    )


def sampled_revenue_by_month(fact: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Monthly revenue and line count estimated from a random sample of orders.

    An order's lines are kept together, with probability ``fraction``; sums of the sample
    divided by the fraction are unbiased estimates of the full sums. The hash of the order key
    decides, so the filter moves below the fact's joins and deduplication, to the scans of
    orders and lines: only the sample is shuffled. Reruns draw the same orders.
    """
    sample = fact.where(F.pmod(F.xxhash64(F.lit(seed), "order_id"), F.lit(1_000_000)) < round(fraction * 1_000_000))
    per = sample.groupBy(F.year(TS).alias("year"), F.month(TS).alias("month")).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        F.sum(F.col("total_sales").cast("decimal(18,4)")).alias("_rev"),
    )
    return per.select(
        "year",
        "month",
        "sampled_lines",
        (F.col("sampled_lines") / F.lit(fraction)).alias("estimated_lines"),
        (F.col("_rev").cast("double") / F.lit(fraction)).alias("estimated_revenue"),
    )
