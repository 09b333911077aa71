"""Connected components of a graph that no single task holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.storage import stored


def _place(column: str, round_: int) -> Column:
    """A node's place in the order of one round, with the node."""
    return F.struct(F.xxhash64(F.col(column), F.lit(round_)), F.col(column).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, in either direction).

    ``component`` is the smallest node that it holds.  In each round every node joins the neighbour
    that comes first in an order drawn anew, and edges between joined nodes go.  So also long
    chains shrink by a constant factor a round.  Rounds are written to shared storage.
    """
    edges = edges.where("a <> b")
    edges = stored(edges.union(edges.select("b", "a")).distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).distinct()
    labels = nodes.withColumn("label", F.col("node"))
    round_ = 0
    while not edges.isEmpty():
        joined = stored(
            edges.groupBy("a").agg(F.min(_place("b", round_)).alias("b"))
            .select("a", F.least(_place("a", round_), F.col("b"))["node"].alias("into")),
            "joined-nodes",
        )
        labels = stored(
            labels.join(joined, F.col("label") == F.col("a"), "left")
            .select("node", F.coalesce("into", "label").alias("label")),
            "component-labels",
        )
        other = joined.select(F.col("a").alias("b"), F.col("into").alias("other"))
        edges = stored(
            edges.join(joined, "a").join(other, "b").where("into <> other")
            .select(F.col("into").alias("a"), F.col("other").alias("b")).distinct(),
            "edges",
        )
        round_ += 1
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
