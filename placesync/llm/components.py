"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placesync.llm.batches import Scratch

MOST_ROUNDS = 60


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    `links` has the columns a and b. Returns node and root; a root is its own
    root. Every round hangs the neighbours of a node on the smallest of them,
    by larger and by smaller neighbours in turn, until only stars are left. A
    node's neighbours are never gathered in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = scratch.store(edges)
    for _ in range(MOST_ROUNDS):
        # A star's center has no smaller neighbour, and its leaves have one each.
        sides = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(0).alias("up")).distinct()
        )
        counts = sides.groupBy("node").agg(F.sum("up").alias("ups"), F.count("*").alias("n"))
        if counts.where("ups > 0 and n > 1").isEmpty():
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = scratch.store(smaller.unionByName(least.withColumnRenamed("m", "b")).where("a <> b").distinct())
    else:
        raise RuntimeError(f"components are still changing after {MOST_ROUNDS} rounds")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
