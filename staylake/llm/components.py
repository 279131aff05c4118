"""Connected components of a link table, by alternating large-star and
small-star steps.

Every node ends up linked to the smallest id it can reach.  A step only ever
joins a node's links with that node's smallest neighbour, so a component of
any size is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.storage import stored


def _smallest(neighbours: DataFrame) -> DataFrame:
    # Written out, so that the join that follows shuffles both of its sides
    # and adaptive execution can split a node with very many links.
    smallest = neighbours.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return stored(smallest, "star-roots")


def large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    stars = both.join(_smallest(both), "node").where(F.col("other") > F.col("node"))
    return stars.select(F.col("other").alias("node"), F.col("root").alias("other")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.

    ``links`` must point from the larger to the smaller node."""
    roots = _smallest(links)
    stars = links.join(roots, "node").where(F.col("other") != F.col("root"))
    return (
        stars.select(F.col("other").alias("node"), F.col("root").alias("other"))
        .unionByName(roots.select("node", F.col("root").alias("other")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id it reaches) for every node
    of ``links`` (columns ``a`` and ``b``) that is not itself the smallest.

    Links of a node with itself, repeated links and nulls do no harm."""
    pointed = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges, seen = stored(pointed.distinct(), "links"), None
    while True:
        # An order-free fingerprint tells whether a round changed anything.
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")), F.sum(F.col("node").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select("node", F.col("other").alias("component"))
        seen = state
        edges = stored(small_star(large_star(edges)), "stars")
