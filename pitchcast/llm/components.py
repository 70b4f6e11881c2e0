"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for every linked id.

    ``links`` has the columns ``a`` and ``b``. In each round every node moves to the first, in a
    new random order, of its neighbours and itself, and takes its links along. Nodes that meet are
    one from then on, so even long chains are gone after few rounds. Rounds are stored as tables,
    whose sizes Spark knows, so it can plan the joins of the many small ones well.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        return materialize(links.sparkSession, df, "components", name)

    both = stored(links.select("a", "b").unionByName(links.select(
        F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    nodes = both.select(F.col("a").alias("id"), F.col("a").alias("node")).distinct()
    number = 0
    while not both.isEmpty():
        number += 1

        def placed(node: str, order: int = number) -> Column:
            return F.struct(F.xxhash64(F.lit(order), node).alias("place"), F.col(node).alias("to"))

        moves = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(placed("b")).alias("near"))
                       .select("node", F.least("near", placed("node")).getField("to").alias("to")),
                       "moves")
        both = stored(both.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b")
                      .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                      .where("a != b").distinct(), "links")
        nodes = nodes.join(moves, "node", "left").select("id", F.coalesce("to", "node").alias("node"))
    nodes = stored(nodes, "nodes")
    names = nodes.groupBy("node").agg(F.min("id").alias("component"))
    return stored(nodes.join(names, "node").select("id", "component"), "components")
