"""Connected components by alternating large-star and small-star steps, as Spark joins.

Edges always point from the larger node to the smaller one. A large-star step links every larger
neighbour of a node to the smallest node in its neighbourhood; a small-star step does the same for
the smaller neighbours and the node itself. Each pair of steps shortens paths to the smallest node
by a constant factor, so the number of repetitions grows with the logarithm of the longest chain
and needs no bound. Neighbourhoods are only ever reduced to their minimum (an aggregation) and
joined back, never collected, so a node with a large share of all links needs no task of its own.
Each repetition is written to the checkpoint folder, which keeps plans and lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bronzelake.operators.durable import stored


def _star(neighbours: DataFrame) -> DataFrame:
    """``neighbours(node, other)`` with ``least``: the smallest of the node and its neighbours."""
    least = neighbours.groupBy("node").agg(F.min("other").alias("least"))
    return neighbours.join(least.select("node", F.least("node", "least").alias("least")), "node")


def _shorten(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = _star(both).where(F.col("other") > F.col("node")).select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).distinct()
    small = _star(large).select(
        F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")
    )
    return small.where(F.col("node") > F.col("other")).distinct()


def smallest_reachable(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)`` that can reach a smaller node.

    ``component`` is the smallest node reachable over the links in either direction. Nodes that
    are the smallest of their component do not appear; links with a null end are ignored.
    """
    edges = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")
    ).distinct()
    before = None
    while True:
        seen = Observation()
        edges = stored(
            edges.observe(
                seen,
                F.count(F.lit(1)).alias("links"),
                F.sum(F.xxhash64("node", "other").cast("decimal(20,0)")).alias("digest"),
            ),
            "links",
        )
        after = seen.get
        if after == before or not after["links"]:
            return edges.withColumnRenamed("other", "component")
        before = after
        edges = _shorten(edges)


def connected_components(links: DataFrame, entity: str = "entity", key: str = "key") -> DataFrame:
    """Label every entity of ``links(entity, key)`` with the smallest entity of its component.

    Entities sharing a key value are linked. Returns (entity, component). Entities appear once; an
    entity linked to no other entity is its own component. A key shared by many entities costs one
    link per entity, not one per pair.
    """
    links = links.select(F.col(entity).alias("entity"), F.col(key).alias("key")).where(F.col("entity").isNotNull())
    first = links.groupBy("key").agg(F.min("entity").alias("first"))
    edges = links.join(first, "key").select("entity", "first")
    reached = smallest_reachable(edges, "entity", "first").withColumnRenamed("node", "entity")
    return links.select("entity").distinct().join(reached, "entity", "left").select(
        "entity", F.coalesce("component", "entity").alias("component")
    )
