"""Connected components of links held in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.common import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node: node and component (smallest node reachable).

    ``links`` has the columns a and b, of any type that has an order. Each round puts the nodes in another
    random order, points every node at the first among itself and its neighbours, and
    merges them. That about halves the nodes of a chain, so the rounds grow with the
    logarithm of its length; no node's links ever have to meet in one task."""
    links = settle(links.select("a", "b").where("a != b").distinct(), "links")
    steps = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        place = {c: F.struct(F.xxhash64(c, F.lit(len(steps))), F.col(c).alias("node")) for c in "ab"}
        step = settle(both.groupBy("a").agg(F.min(place["b"]).alias("b"))
                      .select(F.col("a").alias("node"), F.least(place["a"], "b")["node"].alias("to")), "links-step")
        steps.append(step)
        ends = (links.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b"))
        links = settle(ends.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    for step in reversed(steps):  # the later, the smaller
        later = found.select(F.col("node").alias("to"), F.col("to").alias("end"))
        found = settle(step.join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to")), "links-found")
    least = found.groupBy("to").agg(F.min("node").alias("component"))
    return settle(found.join(least, "to").select("node", "component"), "components")
