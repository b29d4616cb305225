"""Stable shards for documents by jump consistent hashing.

The shard follows from the key and the number of shards alone: there is no table of
ranges to keep, and adding a shard moves only the rows that land in the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 24
SLOT_GROUPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to shards - 1) of ``key``.

    A key jumps from shard b to the next shard it would move to while shards are added,
    floor((b + 1) / r) with r uniform in (0, 1] drawn from the key and b, and stays at the
    last one below ``shards``. Every jump is upward, so ``shards`` steps always suffice.
    A NULL key is a key like any other.
    """
    last, following = F.lit(-1).cast("bigint"), F.lit(0).cast("bigint")

    def jump(state: Column, _: Column) -> Column:
        at = state["following"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(float(1 << 31))
        moved = F.struct(at.alias("last"), F.floor((at + 1) / draw).cast("bigint").alias("following"))
        return F.when(at < shards, moved).otherwise(state)

    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, F.struct(last.alias("last"), following.alias("following")), jump, lambda s: s["last"].cast("int"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text", slot_groups: int = SLOT_GROUPS) -> DataFrame:
    """Place every row of ``docs`` in a shard and give it a gapless slot there.

    Returns ``key``, size (UTF-8 bytes of the text plus 8; a NULL text has none),
    text_crc32, law, shard, slot (0, 1, ... within the shard) and grown_shard (the shard
    once there is one more). Other columns are not carried, so their names cannot clash.
    Rows with equal or NULL keys are all kept, in one shard, with slots of their own; an
    empty table gives an empty result.

    Slots are counted in ``slot_groups`` hash groups per shard, so no task numbers a whole
    shard; raise it with the corpus. The group sizes joined back are shards x slot_groups
    rows at most, whatever the input.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(body) + 8).cast("bigint").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
        _slot_group(key, slot_groups).alias("_group"),
    )
    sizes = docs.select(jump_shard(F.col(key), shards).alias("_shard"), _slot_group(key, slot_groups).alias("_part")).groupBy("_shard", "_part").count()
    earlier = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    position = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(key, "text_crc32", "size")) - 1
    return (
        placed.withColumn("_position", position)
        .join(F.broadcast(offsets), (F.col("shard") == F.col("_shard")) & (F.col("_group") == F.col("_part")))
        .select(key, "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("_before") + F.col("_position")).cast("bigint").alias("slot"), "grown_shard")
    )


def _slot_group(key: str, groups: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(groups)).cast("int")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 shards."""
    return shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
