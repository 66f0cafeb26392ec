"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.plans.reuse import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst), component the smallest reachable node.

    Alternates two steps that hang neighbours on the smallest one they know: larger neighbours
    first, then smaller ones. Trees get flat in a number of passes that grows with the logarithm
    of the graph. Every pass is written to the shared folder; hubs are aggregated, never gathered.
    """

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())

    links = edges.filter("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    links = materialize(links.distinct(), "components")
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("root"))
        larger = both.filter("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
        down = larger.distinct()
        lowest = down.groupBy("src").agg(F.min("dst").alias("root"))
        smaller = down.join(lowest, "src").filter("dst <> root").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
        links = materialize(smaller.union(lowest).distinct(), "components")
        before, now = now, state(links)
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(roots.distinct())
