"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared_folder import SharedFolder


def connected_components(links: DataFrame, shared: SharedFolder) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component), a node linked to none is absent.

    links has the columns a and b.  Large-star links every node's larger neighbours to its smallest
    one, small-star its smaller neighbours; taken in turn they shrink each component to a star around
    its smallest node.  No task ever holds a whole component.
    """
    edges = shared.keep(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = shared.keep(small.union(least).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(edges.select("b", "b").distinct())
        before = state
