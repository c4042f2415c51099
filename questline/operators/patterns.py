"""What often happens together: items looted in one session, and routes through the world."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.operators.events import LOGIN, ZONE_CHANGE
from questline.plans.storage import checkpointed

NO_SETS = "items array<string>, baskets bigint, share double, lift double"
NO_ROUTES = "route array<string>, characters bigint, share double"


def _least(share: float, count: int) -> int:
    """The smallest number that makes up ``share`` of ``count``; the share is read as written, in decimals."""
    return max(1, math.ceil(Fraction(str(share)) * count))


def items_looted_together(baskets: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Sets of two or more items that are all in at least ``min_share`` of the ``baskets``.

    ``baskets`` has a column ``items``, an array without repeats.  ``lift`` compares the
    set's share with what chance would give: the product of its items' own shares.
    """
    baskets = checkpointed(baskets.select("items"))
    count = baskets.count()
    if not count:
        return baskets.sparkSession.createDataFrame([], NO_SETS)
    least = _least(min_share, count)
    # Half a basket less, so that rounding can't raise the threshold.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / count).fit(baskets).freqItemsets
    found = checkpointed(found.select(F.array_sort("items").alias("items"), "freq"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("alone"))
    sets = found.where(F.size("items") > 1)
    by_chance = (
        sets.select("items", F.explode("items").alias("item"))
        .join(single, "item")
        .groupBy("items")
        .agg(F.product(F.col("alone") / count).alias("by_chance"))
    )
    share = F.col("freq") / count
    return sets.join(by_chance, "items").select(
        "items", F.col("freq").alias("baskets"), share.alias("share"), (share / F.col("by_chance")).alias("lift")
    )


def loot_baskets(loot: DataFrame) -> DataFrame:
    """The set of items of each session, from its own loot lines."""
    own = loot.where(F.col("is_loot") & F.col("item_name").isNotNull())
    return own.groupBy("session_id").agg(F.collect_set("item_name").alias("items"))


def frequent_zone_routes(sess: DataFrame, sessions: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Routes that at least ``min_share`` of the characters travel within one session.

    A route lists zones in order, neighbours differing; other zones may lie between.
    Routes grow by one zone at a time: of each frequent route, every session remembers
    where it is first complete, and only the zones after that can continue it.
    """
    spark: SparkSession = sess.sparkSession
    characters = sessions.agg(F.count_distinct("character")).first()[0]
    least = _least(min_share, characters)
    in_order = Window.partitionBy("session_id").orderBy("ts", "seq")
    entered = F.col("event").isin(LOGIN, ZONE_CHANGE) & (F.col("zone") != "")
    path = checkpointed(
        sess.where(entered).select("session_id", "character", "zone", F.row_number().over(in_order).alias("place"))
    )

    def frequent(grown: DataFrame) -> tuple[DataFrame, DataFrame]:
        counts = grown.groupBy("route").agg(F.count_distinct("character").alias("characters"))
        counts = checkpointed(counts.where(F.col("characters") >= least))
        return checkpointed(grown.join(counts.select("route"), "route", "left_semi")), counts

    first = path.groupBy("session_id", "character", F.array("zone").alias("route")).agg(F.min("place").alias("end"))
    open_, _ = frequent(first)
    # A zone that few characters visit is on no frequent route.
    path = path.join(open_.select(F.col("route")[0].alias("zone")).distinct(), "zone", "left_semi").drop("character")
    found = spark.createDataFrame([], NO_ROUTES)
    while not open_.isEmpty():
        onward = open_.join(path, "session_id").where(
            (F.col("place") > F.col("end")) & (F.col("zone") != F.element_at("route", -1))
        )
        longer = onward.groupBy("session_id", "character", F.concat("route", F.array("zone")).alias("route")).agg(
            F.min("place").alias("end")
        )
        open_, counts = frequent(longer)
        found = found.unionByName(counts.withColumn("share", F.col("characters") / characters))
    return found
