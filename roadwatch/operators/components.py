"""Connected components of large graphs by DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.workspace import saved


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of each node ``u`` (with or without the smaller ones) to the smallest of them."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger_only else edges
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
    tied = both.join(least, "u")
    if larger_only:
        moved = tied.where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    else:
        moved = (tied.select(F.col("v").alias("u"), F.col("root").alias("v"))
                 .unionByName(least.select("u", F.col("root").alias("v"))))
    return moved.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (``u``, ``root``): every node with an edge except the smallest of each component.

    ``edges`` has two columns of whole numbers, ``u`` and ``v``.  Two kinds of
    star operations alternate until nothing changes, which takes about the
    logarithm of the longest path.  A hub's edges are never gathered in one
    task: its minimum is combined before the shuffle, and the join that hands
    it out can be split.
    """
    edges = saved(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct(), "edges")
    state = None
    while True:
        edges = saved(_towards_smallest(_towards_smallest(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("u", F.col("v").alias("root"))
        state = now
