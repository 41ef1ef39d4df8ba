"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crible.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``edges`` (columns ``a`` and ``b``).

    The component is the smallest node that can be reached.  Each round every
    node joins its smallest neighbour, if that is smaller, and takes over where
    that one went; edges then connect what nodes have joined.  At least half of
    the nodes go in a round, so edges shrink fast and the rounds grow with the
    logarithm of the graph.  Nothing is gathered on the driver.
    """
    edges = materialize(edges.where("a is not null and b is not null and a != b").select("a", "b").distinct())
    reached = None
    while reached is None or not edges.isEmpty():
        nearest = (edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("node"))
                   .agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("near")))
        further = nearest.select(F.col("node").alias("near"), F.col("near").alias("joined"))
        joined = materialize(nearest.join(further, "near").select("node", "joined"))
        edges = materialize(
            edges.join(joined.toDF("a", "from"), "a").join(joined.toDF("b", "to"), "b")
            .where("from != to").select(F.col("from").alias("a"), F.col("to").alias("b")).distinct())
        if reached is None:
            reached = joined.toDF("node", "component")
        else:
            reached = (reached.join(joined.toDF("component", "next"), "component", "left")
                       .select("node", F.coalesce("next", "component").alias("component")))
    return materialize(reached)
