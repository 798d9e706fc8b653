"""Connected components of a graph given as a table of links.

Two kinds of steps alternate until nothing changes: every node's larger
neighbours are re-linked to the smallest node it knows, then every node and
its smaller neighbours are.  Each step is a grouped minimum and a join, whose
large keys adaptive execution splits, and the number of rounds grows with the
logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.session import new_run_dir


def _larger_to_least(links: DataFrame) -> DataFrame:
    """``links`` (a, b), a > b: neighbours larger than a node move to the least of its neighbourhood."""
    smallest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    upward = links.select(F.col("b").alias("node"), F.col("a").alias("larger"))
    alone = upward.select("node", F.col("node").alias("least"))  # a node without a smaller neighbour stays the least
    least = smallest.union(alone).groupBy("node").agg(F.min("least").alias("least"))
    return upward.join(least, "node").select(F.col("larger").alias("a"), F.col("least").alias("b"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """``links`` (a, b), a > b: a node's smaller neighbours, and the node, move to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = (links.join(least, "a").filter(F.col("b") != F.col("least"))
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return moved.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: bigint) but the roots themselves.

    The root is the smallest node of the component.  Nulls and links of a
    node to itself are ignored; without links the result is empty.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    current = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct())
    seen, step = None, 0
    while True:
        current.write.parquet(f"{folder}/{step}")
        current = spark.read.parquet(f"{folder}/{step}")
        state = tuple(current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, step = state, step + 1
        current = _smaller_to_least(_larger_to_least(current))
