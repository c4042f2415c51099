"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.plans.storage import checkpointed


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id within reach, of every id in ``links`` (``a``, ``b``).

    Each round hangs the neighbours of every node below its smallest neighbour,
    first the larger ones, then the smaller ones, until all hang below the
    smallest node of their component; the rounds grow with the logarithm of the
    links.  Rounds are saved in the checkpoint folder.
    """
    greater = F.greatest("a", "b").alias("u")
    edges = checkpointed(links.where("a != b").select(greater, F.least("a", "b").alias("v")).distinct())
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("root"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        large = large.distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("root"))
        small = large.join(smallest, "u").where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v"))
        hung = small.unionByName(smallest.select("u", F.col("root").alias("v"))).distinct()
        edges = checkpointed(hung)
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)
