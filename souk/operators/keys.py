"""Gapless sequence numbers over a total order, computed in parallel.

A global ``row_number()`` without a partition runs in a single task. Instead the rows
are range-partitioned on the order and sorted within each partition; each row then
knows its partition and its position in it. Adding the row counts of all earlier
partitions (one small row per partition) gives the global number.

Range boundaries come from a sample, so two evaluations could disagree; the numbered
rows are therefore checkpointed once to the shared checkpoint folder before the
offsets are computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.session import shared_folder

_POSITION_BITS = 33  # monotonically_increasing_id(): partition index << 33 | row position


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str, start: int = 1) -> DataFrame:
    """Append ``name`` (bigint): ``start`` for the first row of ``order_by``, then +1.

    ``order_by`` must be a total order (add a unique tie-breaker), otherwise tied rows
    are numbered arbitrarily.
    """
    shared_folder(df.sparkSession)  # the checkpoint below needs the shared folder
    order_by = list(order_by)
    ranked = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_rowid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rowid"), _POSITION_BITS)
    position = F.col("_rowid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    # One row per partition; the running sum over them is tiny and bounded by the
    # partition count, so it is broadcast back to the rows.
    sizes = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = ranked.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    return numbered.select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("_before"), F.lit(0)) + position + F.lit(start)).cast("bigint").alias(name),
    )


def with_successor(df: DataFrame, group: str, order_by: Sequence[str], carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add, for every row, the ``carry`` columns of the next row of its ``group`` in
    ``order_by`` order (NULL for a group's last row) — a ``lead`` that splits large groups.

    A window partitioned by ``group`` would put a group holding a third of the table into
    one task. Instead the rows are range-partitioned on (group, order_by), so a large
    group spans many partitions, and sorted within each. The successor is found inside
    each partition; a group's last row in a partition takes the first row of the next
    non-empty partition when that row continues the same group. Those first rows (one
    per partition) are the only data that moves between partitions, and are broadcast.
    ``(group, order_by)`` must identify rows uniquely.
    """
    shared_folder(df.sparkSession)
    sort = [F.col(group).asc(), *[F.col(c).asc() for c in order_by]]
    ranked = (
        df.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .withColumn("_rowid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rowid"), _POSITION_BITS))
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_part", group).orderBy("_rowid")
    local = ranked.select(
        *df.columns,
        "_part",
        F.lead("_rowid").over(inside).isNull().alias("_last_here"),
        *[F.lead(c).over(inside).alias(f"{prefix}{c}") for c in carry],
    )
    firsts = ranked.groupBy("_part").agg(F.min_by(F.struct(group, *carry), F.col("_rowid")).alias("_first"))
    following = firsts.select(
        "_part", F.lead("_first").over(Window.orderBy("_part")).alias("_next_first")
    ).where(F.col("_next_first").isNotNull())
    joined = local.join(F.broadcast(following), "_part", "left")
    continues = F.col("_last_here") & (F.col(f"_next_first.{group}") == F.col(group))
    return joined.select(
        *df.columns,
        *[
            F.when(continues, F.col(f"_next_first.{c}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
            for c in carry
        ],
    )
