"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.sources.store import materialize


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`(node, component)` for every node of `links`: component is the smallest node it can reach.

    `links` holds pairs of bigint nodes in any direction; repeats, links of a
    node to itself and null ends do no harm (rows with a null end are left out).

    Each round hangs every neighbour below the smallest node in reach, first for
    the larger neighbours of each node and then for its smaller ones, which
    turns a component into a star in a logarithmic number of rounds. No
    neighbour list is ever gathered: a round only needs minimums per node and
    joins, whose skewed sides adaptive execution splits. Each round is written
    to the checkpoint folder, so a lost executor costs one round at most.
    """
    pairs = materialize(links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).cast("bigint").alias("high"), F.least(a, b).cast("bigint").alias("low")).distinct())
    selves = pairs.where("high = low").select(F.col("high").alias("node"))
    before = None
    while True:
        state = pairs.where("high > low").agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        pairs = materialize(_hang_smaller(_hang_larger(pairs)))
    stars = pairs.where("high > low")
    roots = stars.select(F.col("low").alias("node")).union(selves).distinct()
    roots = roots.join(stars.select(F.col("high").alias("node")), "node", "left_anti")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _hang_larger(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node next to it, or to itself."""
    ends = pairs.select(F.col("high").alias("node"), F.col("low").alias("next")).union(
        pairs.select(F.col("low").alias("node"), F.col("high").alias("next")))
    least = ends.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
    return pairs.join(least.withColumnRenamed("node", "low"), "low").select(
        "high", F.col("least").alias("low")).distinct()


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moved = pairs.join(least, "high").where(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
