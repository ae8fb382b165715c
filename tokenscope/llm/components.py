"""Connected components of a large link table, by alternating star contractions.

Each pass points the neighbours of a node at the smallest node among them, so long chains shrink
by a constant factor per pass. Links stay distributed; only one count per pass reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Points every ``a`` and its neighbours ``b`` at the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = links.join(smallest, "a")
    return joined.select(F.explode(F.array("a", "b")).alias("node"), "m").where("node <> m")


def connected_components(links: DataFrame) -> DataFrame:
    """Returns (node, component) for every node of ``links`` (a, b); component is its smallest node.

    Nodes may be of any orderable type. Nulls and self links are ignored; repeated links are fine;
    an empty table gives an empty result.
    """
    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "links")
    while True:
        # Larger neighbours first, then smaller ones: a forest of stars is the fixed point of both.
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).select(F.col("node").alias("a"), F.col("m").alias("b")).distinct()
        small = stored(_to_smallest(large).select(F.col("node").alias("a"), F.col("m").alias("b")).distinct(),
                       "links")
        # Done when every node has one target and no target has a target of its own.
        open_links = small.select("a").unionAll(small.select("b").distinct()).groupBy("a").count().where("count > 1")
        if open_links.isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("component"))
        current = small
