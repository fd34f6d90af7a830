"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresight.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every id that occurs in ``links`` (columns ``a`` and ``b``), as columns id and component_id.

    ``component_id`` is the smallest id of the component.  In each step every node moves to one neighbour, or
    stays, and nodes that meet become one; the link table shrinks by a constant share each time.  Steps alternate
    between the smallest neighbour, which folds a star at once, and a random one, which halves a chain.
    """
    edges = saved(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        order = F.col("b") if len(moves) % 2 == 0 else F.xxhash64("b", F.lit(len(moves)))
        nodes = edges.union(edges.select("b", "a")).union(edges.select("a", "a")).union(edges.select("b", "b")).toDF("a", "b")
        move = saved(nodes.groupBy("a").agg(F.min_by("b", order).alias("to")), "moves")
        moves.append(move)
        ends = edges.join(move, "a").select("b", F.col("to").alias("x")).join(move.withColumnRenamed("a", "b"), "b")
        edges = saved(ends.filter("x != to").select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b")).distinct(), "links")
    if not moves:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))

    def follow(found: DataFrame, move: DataFrame) -> DataFrame:
        return (found.join(move.select(F.col("a").alias("last"), F.col("to").alias("next")), "last", "left")
                .select("id", F.coalesce("next", "last").alias("last")))

    found = reduce(follow, moves[1:], moves[0].select(F.col("a").alias("id"), F.col("to").alias("last")))
    found = saved(found, "component-nodes")
    return found.join(found.groupBy("last").agg(F.min("id").alias("component_id")), "last").select("id", "component_id")
