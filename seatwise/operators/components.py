"""Connected components of a graph given as edges, by star contraction.

Each round links every node's larger neighbours to its smallest one, then
hangs each node and its other parents below its smallest parent.  Long chains
shrink by halves, so few rounds suffice; no node's edges are gathered in one
place.  Groups whose nodes all hang below one root are done: without others,
no round is run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.session import stored


def _are_stars(links: DataFrame) -> bool:
    """Whether every node of the distinct ``links`` has one parent, which has none itself."""
    end = lambda node, up: F.struct(F.col(node).alias("node"), F.lit(up).alias("up"))
    ends = links.select(F.inline(F.array(end("node", 1), end("parent", 0)))).groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return not ends.agg(F.count_if(F.expr("up > 1 or up = 1 and n > 1"))).first()[0]


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge to another; the component
    is its smallest node.  Nulls link nothing; repeated edges and loops are harmless."""
    links = stored(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct(), "links")
    while not _are_stars(links):
        both = links.union(links.select("parent", "node"))
        least = both.groupBy("node").agg(F.min("parent").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("parent > node").select(F.col("parent").alias("node"), F.col("least").alias("parent")).distinct()
        root = large.groupBy("node").agg(F.min("parent").alias("root"))
        links = stored(large.join(root, "node").select(F.explode(F.array(F.struct("node", "root"), F.struct(F.col("parent").alias("node"), "root"))).alias("x"))
                       .select("x.node", F.col("x.root").alias("parent")).where("node != parent").distinct(), "links")
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.withColumnRenamed("parent", "component").union(roots)
