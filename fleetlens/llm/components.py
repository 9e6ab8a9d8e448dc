"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Moves the links of every node to the least node beside it.

    A large star moves its greater neighbours, a small star its lesser ones and itself. The
    least neighbour comes from an aggregate, so a node with very many links needs no large group.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.join(least, "a").where((F.col("b") > F.col("a")) if large else (F.col("b") != F.col("least")))
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is connected with, for every node with a link.

    ``links`` has two columns of node numbers in any order; links of a node with itself and
    repeated links change nothing. The number of steps grows with the logarithm of the nodes.
    """
    a, b = links.columns
    state = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        # Every link now leads from the greater node to the lesser one.
        state = stored(_star(_star(state, large=True), large=False), "links")
        after = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
