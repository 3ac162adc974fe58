"""Connected components by contracting a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import saved


def follow_pointers(points: DataFrame) -> DataFrame:
    """Let every ``node`` point where its pointers lead ``to`` in the end; each round doubles the way a pointer goes.

    The last node of every way has to be there and to point to itself.
    """
    while True:
        further = points.select(F.col("node").alias("to"), F.col("to").alias("next"))
        points = saved(points.select("node", "to").join(further, "to")
                       .select("node", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")), "points")
        if points.where("moved").isEmpty():
            return points.select("node", "to")


def connected_components(links: DataFrame) -> DataFrame:
    """For each ``a`` and ``b`` of ``links``: ``node`` and ``component``, the smallest id it is linked to.

    Every node points to its smallest neighbour, pointers are followed to their
    end, and the links are redrawn between the ends. A node nobody points to
    and that points to nobody has a smaller neighbour in the next round, so two
    rounds at least halve the nodes; following a chain takes rounds in the
    logarithm of its length. All steps are joins and partial aggregates over
    ids: a node with very many links is no obstacle.
    """
    levels = []
    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        points = follow_pointers(saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                                   .select("node", F.least("node", "low").alias("to")), "points"))
        levels.append(points)
        links = saved(links.join(points.toDF("a", "a_to"), "a").join(points.toDF("b", "b_to"), "b")
                      .where("a_to <> b_to").select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                      .distinct(), "links")
    if not levels:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = levels.pop().toDF("node", "component")
    while levels:
        below = levels.pop()
        found = (below.join(found.toDF("to", "component"), "to", "left")
                 .select(below["node"], F.coalesce("component", "to").alias("component")))
    return found
