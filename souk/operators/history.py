"""Customer versions over time, and sales credited to the version that held at purchase.

The history only grows: a load adds a version for each customer that it changes, and no
stored row is rewritten. A version holds until the customer's next one begins, which
``intervals`` works out on reading.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.columns import MONEY, wall_time
from souk.operators.keys import number_rows

ATTRIBUTES = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def new_versions(load: DataFrame, history: DataFrame | None, valid_from: datetime | None = None) -> DataFrame:
    """The versions that a load of silver customers adds to ``history``.

    A customer gets one if they are new, or if an attribute differs from the version that
    holds at ``valid_from`` (None: since ever). Loading the same customers again for the
    same time therefore adds nothing. Loads come in order of time. ``customer_key`` goes on
    after the largest stored one, in ``customer_id`` order; customers missing from the load
    keep their last version.
    """
    begin = F.lit(None).cast("timestamp_ntz") if valid_from is None else wall_time(valid_from)
    first_key = 1
    if history is not None:
        first_key += history.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
        held = history.where(F.col("valid_from").isNull() | F.coalesce(F.col("valid_from") <= begin, F.lit(False)))
        age = F.struct("valid_from", "customer_key")  # NULL, since ever, is the smallest
        current = held.groupBy("customer_id").agg(F.max_by(F.struct(*ATTRIBUTES), age).alias("_held"))
        same = F.col("_held").isNotNull() & F.struct(*ATTRIBUTES).eqNullSafe(F.col("_held"))
        load = load.join(current, "customer_id", "left").where(~same).drop("_held")
    return number_rows(load.withColumn("valid_from", begin), [F.col("customer_id").asc()], "customer_key", first_key)


def intervals(history: DataFrame) -> DataFrame:
    """Each version with ``valid_to``, whether it is the customer's first or latest, and their latest state.

    A customer's first version also stands for all earlier times."""
    ordered = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first(), "customer_key")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return history.withColumns({
        "valid_to": F.lead("valid_from").over(ordered),
        "is_first": F.row_number().over(ordered) == 1,
        "is_latest": F.lead("customer_key").over(ordered).isNull(),
        "latest_state": F.last("customer_state").over(whole),
    })


def sales_by_history(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue per customer state, by where buyers lived at purchase and by where they live now.

    A line without a purchase time counts for the customer's latest version. Lines are summed
    once by both states together; only those few sums are then split into the two columns.
    """
    bought = F.col("order_purchase_timestamp")
    since = F.col("is_first") | (bought >= F.col("valid_from"))
    until = F.col("is_latest") | (bought < F.col("valid_to"))
    held = F.when(bought.isNull(), F.col("is_latest")).otherwise(since & until)
    versions = intervals(history).select("customer_id", "customer_state", "valid_from", "valid_to", "is_first", "is_latest", "latest_state")
    lines = fact.select("customer_id", "order_purchase_timestamp", "total_sales").join(versions, "customer_id").where(held)
    sums = lines.groupBy("customer_state", "latest_state").agg(F.sum(F.col("total_sales").cast(MONEY)).alias("total"))
    none = F.lit(None).cast(sums.schema["total"].dataType)
    side = lambda state, then, now: F.struct(F.col(state).alias("customer_state"), then.alias("then"), now.alias("now"))
    split = sums.select(F.inline(F.array(side("customer_state", F.col("total"), none), side("latest_state", none, F.col("total")))))
    return split.groupBy("customer_state").agg(
        F.sum("then").cast("double").alias("revenue_at_purchase"), F.sum("now").cast("double").alias("revenue_now")
    )
