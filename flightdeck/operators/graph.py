"""Graph jobs over the route network, as iterated DataFrame joins.

Edges are the distinct airport pairs, far fewer than flight rows. Each
round is one join and one aggregate; the frontier is checkpointed every
round, so lineage stays one round deep and a lost executor recomputes one
round, not the whole walk.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.session import checkpoint_root, stage


def route_edges(feed: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) links of rows with both airport codes."""
    return (feed.where(F.col("departure_iata").isNotNull() & F.col("arrival_iata").isNotNull())
            .select(F.col("departure_iata").alias("src"), F.col("arrival_iata").alias("dst")).distinct())


def airport_nodes(feed: DataFrame) -> DataFrame:
    """Every non-null departure or arrival code."""
    dep = feed.select(F.col("departure_iata").alias("iata"))
    arr = feed.select(F.col("arrival_iata").alias("iata"))
    return dep.unionByName(arr).where(F.col("iata").isNotNull()).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id connected to it (min-label propagation).

    Links are taken in both directions. Rounds stop when no label changes;
    the number of rounds is bounded by the network's diameter.
    """
    checkpoint_root(nodes.sparkSession)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = stage(both, "graph-edges")
    labels = stage(nodes.select("iata", F.col("iata").alias("component")), "graph-labels")
    while True:
        offered = (labels.join(both, labels["iata"] == both["src"])
                   .select(both["dst"].alias("iata"), labels["component"].alias("offer")))
        best = offered.groupBy("iata").agg(F.min("offer").alias("offer"))
        updated = (labels.join(best, "iata", "left")
                   .select("iata", F.least("component", F.coalesce("offer", "component")).alias("component"),
                           (F.col("offer") < F.col("component")).alias("changed")))
        updated = stage(updated, "graph-labels")
        labels = updated.select("iata", "component")
        if updated.where("changed").isEmpty():
            break
    return labels


def shortest_legs(edges: DataFrame, source: str) -> DataFrame:
    """Fewest directed links from ``source`` to every reachable node (breadth-first)."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = stage(edges, "graph-edges")
    visited = spark.createDataFrame([(source, 0)], "iata string, legs int")
    frontier = visited
    for step in count(1):
        reached = (frontier.join(edges, frontier["iata"] == edges["src"]).select(edges["dst"].alias("iata"))
                   .distinct().join(visited, "iata", "left_anti")
                   .select("iata", F.lit(step).alias("legs")))
        reached = stage(reached, "graph-frontier")
        if reached.isEmpty():
            break
        visited = stage(visited.unionByName(reached), "graph-visited")
        frontier = reached
    return visited


def busiest_departure(feed: DataFrame) -> str | None:
    """The departure code with the most rows, ties by the smallest code (one row to the driver)."""
    top = (feed.where(F.col("departure_iata").isNotNull()).groupBy("departure_iata").count()
           .orderBy(F.col("count").desc(), F.col("departure_iata").asc()).first())
    return None if top is None else top["departure_iata"]


def airport_network_components(feed: DataFrame) -> DataFrame:
    """Each airport with the smallest code of the network it belongs to."""
    return connected_components(airport_nodes(feed), route_edges(feed))


def hub_reachability(feed: DataFrame) -> DataFrame:
    """Fewest legs from the busiest departure hub to every airport it reaches."""
    hub = busiest_departure(feed)
    if hub is None:
        return feed.sparkSession.createDataFrame([], "iata string, legs int")
    return shortest_legs(route_edges(feed), hub)
