"""Connected components of a link table, found by Spark jobs over the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.sources.tables import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has a link; the component is its smallest node.

    Links are undirected; NULL ends, loops and repeated links change nothing. Every round
    links each node's larger neighbours, then its smaller ones, to the smallest node near it,
    so paths shrink geometrically: the rounds grow with the logarithm of the longest path,
    and the loop ends when a round changes nothing. The state between rounds is a checkpoint,
    with at most one row per link.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct()
    )
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (
            both.where("v > u").join(nearest, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        )
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = (
            larger.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(least.select("hi", F.col("m").alias("lo")))
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("lo").alias("node")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
