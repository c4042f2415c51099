"""How central each zone is to the players' journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questline.plans.storage import checkpointed


def zone_importance(moves: DataFrame, follow: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """``zone`` and ``importance``: the share of time a wanderer would spend in each zone.

    The wanderer moves on as players do (``moves`` counts them by ``from_zone`` and
    ``to_zone``) with the chance ``follow``, and else, or where no way leads on, goes to any
    zone.  Steps are repeated until all shares together change by no more than ``tolerance``.
    The shares add up to 1; without moves there are no rows.
    """
    leaving = moves.groupBy("from_zone").agg(F.sum("moves").alias("leaving"))
    ways = checkpointed(moves.join(leaving, "from_zone").select("from_zone", "to_zone", (F.col("moves") / F.col("leaving")).alias("chance")))
    zones = checkpointed(ways.select(F.col("from_zone").alias("zone")).union(ways.select("to_zone")).distinct())
    count = max(zones.count(), 1)
    ranks, change = zones.withColumn("rank", F.lit(1 / count)), 1.0
    while change > tolerance:
        arriving = (
            ways.join(ranks.withColumnRenamed("zone", "from_zone"), "from_zone")
            .groupBy(F.col("to_zone").alias("zone"))
            .agg(F.sum(F.col("rank") * F.col("chance")).alias("arriving"))
        )
        rank = (1 - follow) / count + follow * F.coalesce("arriving", F.lit(0.0))
        moved = checkpointed(ranks.join(arriving, "zone", "left").select("zone", rank.alias("rank"), F.col("rank").alias("before")))
        change = moved.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0] or 0.0
        ranks = moved.select("zone", "rank")
    # What dead ends lose goes to all zones in the same proportions, so scaling the sum to 1 restores it.
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("zone", (F.col("rank") / F.lit(total)).alias("importance"))
