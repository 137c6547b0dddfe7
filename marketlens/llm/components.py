"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for the ends of ``links`` (a, b): linked nodes have the same root.

    In each round a node takes over the smallest neighbour of its smallest
    neighbour, and links between nodes that met disappear. Nodes should be
    random numbers, such as hashes; few rounds then do for any shape.
    """
    links = stored(links.where("a != b").distinct(), "links")
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("up"))
        above = up.select(F.col("a").alias("up"), F.col("up").alias("top"))
        step = stored(up.join(above, "up").select("a", "top"), "steps")
        roots = stored(roots.join(step.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots")
        moved = links.join(step.withColumnRenamed("top", "x"), "a").select("b", "x")
        moved = moved.join(step.select(F.col("a").alias("b"), F.col("top").alias("y")), "b")
        links = stored(moved.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return roots
