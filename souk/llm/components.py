"""Connected components by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import new_work_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: computed once, and safe
    when executors are lost."""
    path = new_work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (two columns of equal type) with the smallest node it reaches.

    Returns node and component. Loops and repeated edges do no harm, rows with a NULL end are
    ignored, and no edges give no rows. Each round links neighbours to the smallest node
    around them and keeps at most one row for each link, so a star of any size stays
    balanced; rounds grow with the logarithm of the longest chain.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    nodes = edges.where(a.isNotNull() & b.isNotNull())
    links = stored(nodes.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links")
    before = None
    while (now := _state(links)) != before:
        before = now
        # Large star: a node's larger neighbours move to the smallest node around it.
        around = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component"))).where("node != component")
        centre = around.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = around.join(centre, "node").where("component > node").select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        centre = large.groupBy("node").agg(F.min("component").alias("least"))
        joined = large.join(centre, "node").where("component != least").select(F.col("component").alias("node"), F.col("least").alias("component"))
        links = stored(joined.unionByName(centre.withColumnRenamed("least", "component")).distinct(), "links")
    roots = links.select(F.col("component").alias("node"), "component").distinct()
    return links.unionByName(roots).distinct()
