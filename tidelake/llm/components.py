"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.llm.stored import stored


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches: ``node, smallest``.

    ``edges`` has two columns ``a`` and ``b``. Alternates between pointing a node's
    larger neighbours and its smaller ones at its smallest neighbour, which needs a
    number of rounds logarithmic in the component size. Only minima are aggregated,
    so a node with very many edges is never gathered. Nodes without edges are left
    out, as are edges with a null end.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(edges.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = (both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        nearest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(nearest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(nearest.withColumnRenamed("m", "b")).distinct())
        edges = stored(edges, "edges")
        before, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
