"""Connected components of the product co-purchase graph.

Products are linked when one order holds both. Listing every pair of products of an
order grows with the square of the order's size, so each product of an order is linked
to the order's smallest product only, which connects the same products. Orders are
needed for these links alone: an order with one product adds none, and orders with the
same products add them once. Labels then spread over the links as minimums,

    product label = min of its own and its neighbours' labels

until no label changes, and each product also takes its label's own label (pointer
jumping), which halves long chains every round. Each round is a few joins and
min-aggregations; the aggregations combine map-side, so a product with a huge number
of links costs one row per task before the shuffle. The labels are checkpointed every
round to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.keys import number_rows
from souk.operators.star import STAR_CTES_SQL
from souk.session import shared_folder


def product_links(lines: DataFrame) -> DataFrame:
    """Each product with the smallest one (``first``) of an order that holds both; each pair once."""
    firsts = lines.groupBy("order_id").agg(F.min("product_id").alias("first"), F.max("product_id").alias("last"))
    several = firsts.where("first != last").select("order_id", "first")
    return lines.join(several, "order_id").where("product_id != first").select("product_id", "first").distinct()


def copurchase_components(fact: DataFrame) -> DataFrame:
    """(product_id, component_id): the smallest product_id reachable from each product."""
    shared_folder(fact.sparkSession)
    lines = fact.select("order_id", "product_id").checkpoint(eager=True)
    # Numbers in product_id order have the same minimums and are far shorter than the ids.
    numbers = number_rows(lines.select("product_id").distinct(), [F.col("product_id").asc()], "node").checkpoint(eager=True)
    other = numbers.select(F.col("product_id").alias("first"), F.col("node").alias("other"))
    numbered = product_links(lines).join(numbers, "product_id").join(other, "first").select("node", "other")
    both = F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))
    links = numbered.select(F.inline(both)).checkpoint(eager=True)
    labels = numbers.select("node", F.col("node").alias("label"))
    while True:
        around = links.join(labels.withColumnRenamed("node", "other"), "other").select("node", "label")
        spread = around.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: a label is itself a product of the component, so taking the
        # label's own label shortcuts long chains (rounds grow with log of the diameter).
        via = spread.select(F.col("node").alias("_via"), F.col("label").alias("_via_label"))
        relabelled = (
            spread.join(via, spread["label"] == via["_via"], "left")
            .select("node", F.least("label", F.coalesce("_via_label", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        changed = (
            relabelled.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = relabelled
        if changed == 0:
            break
    smallest = numbers.select(F.col("node").alias("label"), F.col("product_id").alias("component_id"))
    return labels.join(numbers, "node").join(smallest, "label").select("product_id", "component_id")


# Expected-result SQL (DuckDB): reachability by recursion over product pairs, fine for
# checking small tables (it lists pairs, which the Spark job avoids).
COPURCHASE_COMPONENTS_SQL = (
    "WITH RECURSIVE"
    + STAR_CTES_SQL
    + """,
links AS (SELECT DISTINCT a.product_id AS p, b.product_id AS q
          FROM fact_sales a JOIN fact_sales b ON a.order_id = b.order_id),
reach(p, q) AS (SELECT p, q FROM links
                UNION
                SELECT r.p, l.q FROM reach r JOIN links l ON r.q = l.p)
SELECT p AS product_id, min(q) AS component_id FROM reach GROUP BY p"""
)
