"""Connected components of a large graph, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) is connected with.

    Every node takes its smallest neighbour as its parent, if that is smaller
    than itself, and edges are redrawn between parents until none is left. Nodes
    should be numbered in no order, by hashes for instance: then a good part of
    them is nobody's parent and disappears, whatever the graph looks like, so the
    number of steps grows with its logarithm. Each step works on distinct edges, summed up
    before they are shuffled, and is written out: neither a star with very many
    leaves nor a lost executor stops it. Returns ``node`` and ``component``.
    """
    different = lambda df: df.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    left = stored(different(edges), "edges")
    components = None
    while not left.isEmpty():
        both = left.union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        parents = stored(parents.withColumn("parent", F.least("node", "parent")), "parents")
        if components is None:
            components = parents.withColumnRenamed("parent", "component")
        else:
            higher = parents.select(F.col("node").alias("component"), "parent")
            components = components.join(higher, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            )
        up = lambda df, end: df.join(
            parents.select(F.col("node").alias(end), F.col("parent").alias(f"{end}_up")), end
        )
        redrawn = up(up(left, "a"), "b").select(F.col("a_up").alias("a"), F.col("b_up").alias("b"))
        left = stored(different(redrawn), "edges")
    if components is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stored(components, "components")
