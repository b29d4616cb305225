"""Products bought together: pair counts over orders of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.star import STAR_CTES_SQL
from souk.session import shared_folder

BLOCK = 256  # products of an order that one task pairs with as many others


def _blocks(baskets: DataFrame, block: int) -> DataFrame:
    """Each product of an order with its block, and the number of blocks of the order.

    An order of up to ``block`` products has one; of a larger one, products are dealt by hash.
    """
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    large = sizes.where("blocks > 1")
    dealt = baskets.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return dealt.withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))


def bought_together(fact: DataFrame, block: int = BLOCK) -> DataFrame:
    """For every two products that share an order: orders with both, with each, and the lift.

    Lines of an order count once for each product. Pairs are formed within an order only; a
    large order is cut into blocks and every two of its blocks meet on a key of their own, so
    its pairs are spread over many tasks.
    """
    shared_folder(fact.sparkSession)
    baskets = fact.select("order_id", "product_id").distinct().checkpoint()
    orders = baskets.select(F.count_distinct("order_id")).scalar()
    dealt = _blocks(baskets, block)
    # Every pair of blocks (i <= j) has a key; a product goes to all keys of its block.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    keyed = dealt.select("order_id", "product_id", "block", others.alias("other")).select(
        "order_id", "product_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    left = keyed.select("order_id", "low", "high", F.col("product_id").alias("product_a"), F.col("block").alias("block_a"))
    right = keyed.select("order_id", "low", "high", F.col("product_id").alias("product_b"), F.col("block").alias("block_b"))
    # Under a key of two blocks, products of the same block were paired under its own key.
    across = (F.col("low") == F.col("high")) | (F.col("block_a") != F.col("block_b"))
    pairs = (
        left.join(right, ["order_id", "low", "high"])
        .where((F.col("product_a") < F.col("product_b")) & across)
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    single = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.join(single.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(single.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") * orders / (F.col("orders_a") * F.col("orders_b"))).cast("double").alias("lift"),
        )
    )


BOUGHT_TOGETHER_SQL = (
    "WITH"
    + STAR_CTES_SQL
    + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM fact_sales),
single AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, sa.n AS orders_a, sb.n AS orders_b,
       CAST(orders_together * (SELECT count(DISTINCT order_id) FROM baskets) AS DOUBLE) / (sa.n * sb.n) AS lift
FROM pairs JOIN single sa ON sa.product_id = product_a JOIN single sb ON sb.product_id = product_b"""
)
