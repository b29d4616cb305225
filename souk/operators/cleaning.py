"""Required-key checks, deterministic deduplication and value checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import shared_folder

# Marks of repeated keys that are sent to every task: about 100 MB there.
MOST_REPEATED = 2_000_000


def drop_null_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def survivor_struct(cols: Sequence[str]):
    """A struct whose natural order is: ``cols`` compared in turn, ascending, NULLs last.

    Each column is preceded by its NULL flag (false sorts first), so a NULL value sorts
    after every non-NULL one. Strings compare by UTF-8 bytes, which is code-point order.
    """
    parts = []
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """Keep one whole row per key: the smallest by ``order_by`` then all other columns.

    Columns are compared in table order, ascending, NULLs last, so the survivor does not
    depend on partitioning or arrival order. A NULL key is one key value.

    This is an aggregation, not a window: each task first reduces its own rows per key
    (partial aggregation), so a key repeated across a third of the table reaches the
    shuffle as one row per task instead of landing whole on one task.
    """
    keys = list(keys)
    rest = list(order_by) + [c for c in df.columns if c not in keys and c not in order_by]
    if not rest:
        return df.dropDuplicates(keys)
    best = df.groupBy(*keys).agg(F.min(survivor_struct(rest)).alias("_survivor"))
    position = {c: i for i, c in enumerate(rest)}
    return best.select(
        *[F.col(c) if c in keys else F.col(f"_survivor.v{position[c]}").alias(c) for c in df.columns]
    )


def keep_first_in_place(df: DataFrame, keys: Sequence[str], most: int = MOST_REPEATED) -> DataFrame:
    """The rows of :func:`keep_first_per_key` for a stored table, most of them without a shuffle.

    First only a hash of each key is counted. Rows whose hash occurs once have a key of their own
    and stay where they are; the others, few in most tables, are compared in full. With more than
    ``most`` repeated hashes all rows are compared."""
    shared_folder(df.sparkSession)
    marked = df.withColumn("_mark", F.xxhash64(*keys))
    repeated = marked.groupBy("_mark").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_mark").checkpoint()
    if repeated.count() > most:
        return keep_first_per_key(df, keys)
    alone = marked.join(F.broadcast(repeated), "_mark", "left_anti").drop("_mark")
    rivals = marked.join(F.broadcast(repeated), "_mark", "left_semi").drop("_mark")
    return alone.unionByName(keep_first_per_key(rivals, keys))


def keep_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is above zero; NULLs are dropped."""
    return df.where(F.col(col) > 0)
