"""Connected components by alternating stars.

Edges are rewired until every node points straight at the least id of its
component. In a large-star step each node hands its larger neighbours to the
least node around it; in a small-star step it hands over the smaller ones. Both
keep the graph connected and bring the ends of long chains together, so the
rounds grow with the logarithm of the longest chain and not with its length.
The loop ends when a round changes nothing.

Least neighbours come from a map-side combined ``min``, and the hubs that grow
around them are ordinary skewed join keys, which adaptive execution splits.
Each round's edges are checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashkit.session import ensure_checkpoint_dir


def _stars(edges: DataFrame) -> DataFrame:
    """Join every neighbour ``b`` of a node ``a`` to the least node around ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").select("a", "b", F.least("a", "m").alias("m"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges``: the least id that
    can be reached from it. Both columns hold ids of one type; rows with a null
    on either side are ignored, and an edge from a node to itself makes it a
    component of its own."""
    ensure_checkpoint_dir(edges.sparkSession)
    links = (
        edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .distinct()
        .checkpoint()
    )
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    current, seen = links.where("a <> b"), None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _stars(large)
        current = (
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now
    return nodes.join(current.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def shared_value_components(links: DataFrame, node: str, shared: str) -> DataFrame:
    """(``node``, ``component``) where nodes are linked by having a value of
    ``shared`` in common. Each value links its nodes to the least one of them,
    so a value that very many nodes share costs one edge for each and no pairs."""
    rows = links.select(node, shared).distinct()
    least = rows.groupBy(shared).agg(F.min(node).alias("_least"))
    return connected_components(rows.join(least, shared), node, "_least").withColumnRenamed("node", node)
