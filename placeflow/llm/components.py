"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeflow.llm.common import saved


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """Pairs (u, v) with the least of u and all its partners. Minima are combined
    before the shuffle, and the join splits nodes with very many partners."""
    least = pairs.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("least"))
    return pairs.join(least, F.col("u") == F.col("node")).select(
        "u", "v", F.least("u", "least").alias("least")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected links (a, b); a component
    is named by its smallest node.

    Each step hangs nodes onto smaller ones without ever losing a connection, until
    every node hangs directly on the smallest of its component; the number of rounds
    grows with the logarithm of the component size. Links of a node to itself,
    repeated links and links with a null end add nothing; no links give no rows.
    """
    links = links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    links = saved(links.distinct(), "components")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            _least_neighbour(both)
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("least").alias("v"))
            .distinct()
        )
        small = _least_neighbour(large)
        hung = small.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            small.select("u", F.col("least").alias("v"))
        )
        links = saved(hung.where("u <> v").distinct(), "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            break
        state = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
