"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """Return ``node, component`` for every node of ``links (a, b)``: the smallest node reachable.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. The number of rounds grows with the logarithm of
    the number of nodes. Each step is a grouped minimum and a join, so a node with very many
    links is never gathered in one place. An empty table gives an empty table.
    """
    stars = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), name)
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.join(nearest, "a").where("b > a and b != m")
                  .select(F.col("m").alias("a"), "b").distinct())
        smallest = larger.groupBy("b").agg(F.min("a").alias("m"))
        smaller = larger.join(smallest, "b").where("a != m").select(F.col("m").alias("a"), F.col("a").alias("b"))
        stars = stored(smaller.unionByName(smallest.select(F.col("m").alias("a"), "b")).distinct(), name)
        before, state = state, _state(stars)
        if state == before:
            break
    members = stars.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.unionByName(stars.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
