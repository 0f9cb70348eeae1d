"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import Scratch

# Rounds that contract towards the smallest id. They finish star-shaped graphs; later rounds order
# vertices by a hash that changes every round, so that long chains shrink by a constant factor too.
ID_ROUNDS = 3


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, component) for every vertex of ``edges`` (a, b); component is its smallest vertex.

    Every round points each vertex at the first of itself and its neighbours, follows that pointer
    once more and contracts the edges accordingly, until no edge is left. All steps are grouped
    minima and joins, so no component or neighbourhood is ever gathered in one task.
    """
    edges = scratch.store(edges.select("a", "b").where("a != b").distinct())
    members = None
    turn = 0
    while not edges.isEmpty():
        order = F.col("b") if turn < ID_ROUNDS else F.xxhash64("b", F.lit(turn))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        loops = both.select("a", F.col("a").alias("b"))
        first = (both.unionByName(loops).groupBy("a").agg(F.min(F.struct(order.alias("o"), "b")).alias("m"))
                 .select(F.col("a").alias("id"), F.col("m.b").alias("to")))
        first = scratch.store(first)
        onward = first.select(F.col("id").alias("to"), F.col("to").alias("further"))
        moved = scratch.store(first.join(onward, "to").select("id", F.col("further").alias("to")))
        step = moved.select(F.col("id").alias("component"), "to")
        members = (moved.withColumnRenamed("to", "component") if members is None else
                   members.join(step, "component", "left")
                   .select("id", F.coalesce("to", "component").alias("component")))
        members = scratch.store(members)
        ends = edges
        for end in ("a", "b"):
            ends = ends.join(moved.select(F.col("id").alias(end), F.col("to").alias(f"{end}_to")), end)
        edges = scratch.store(ends.select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
                              .where("a != b").distinct())
        turn += 1
    if members is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = members.groupBy("component").agg(F.min("id").alias("smallest"))
    return members.join(smallest, "component").select("id", F.col("smallest").alias("component"))
