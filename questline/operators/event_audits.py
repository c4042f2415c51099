"""Audits and rollups over the event log: lost sessions, daily activity, moves, top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.operators.events import LOGIN, ZONE_CHANGE


def unclosed_session_audit(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per character with a login: logins, sessions closed by a logout, and the rest."""
    logins = events.filter(F.col("event") == LOGIN).groupBy("character").agg(
        F.count(F.lit(1)).alias("logins")
    )
    closed = sessions.groupBy("character").agg(F.count(F.lit(1)).alias("closed_sessions"))
    joined = logins.join(closed, "character", "left")
    closed_n = F.coalesce(F.col("closed_sessions"), F.lit(0)).cast("long")
    return joined.select(
        "character",
        "logins",
        closed_n.alias("closed_sessions"),
        (F.col("logins") - closed_n).alias("unclosed"),
    )


def daily_activity_rollup(bounds: DataFrame, kills: DataFrame) -> DataFrame:
    """Per calendar day of session start: characters, sessions, play time and own kills.

    ``bounds`` comes from ``session_bounds`` and ``kills`` from
    ``session_kill_counts``; both are keyed by ``(character, session_start)``.
    """
    per_session = bounds.join(
        kills.select("character", "session_start", "kills"), ["character", "session_start"], "left"
    )
    return per_session.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count_distinct("character").alias("active_characters"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("session_duration").cast("long").alias("play_seconds"),
        F.coalesce(F.sum("kills"), F.lit(0)).cast("long").alias("kills"),
    )


def zone_transition_counts(sess: DataFrame) -> DataFrame:
    """How often players move from one zone to another inside closed sessions.

    Consecutive rows among the login and the zone changes of a session form
    a move; moves from or to a null or empty zone, or within one zone, are
    skipped.
    """
    rows = sess.filter(F.col("event").isin(LOGIN, ZONE_CHANGE))
    order = Window.partitionBy("session_id").orderBy("ts", "seq")
    moves = rows.select(
        F.col("zone").alias("from_zone"), F.lead("zone").over(order).alias("to_zone")
    )
    real = moves.filter(
        F.col("from_zone").isNotNull()
        & F.col("to_zone").isNotNull()
        & (F.col("from_zone") != "")
        & (F.col("to_zone") != "")
        & (F.col("from_zone") != F.col("to_zone"))
    )
    return real.groupBy("from_zone", "to_zone").agg(F.count(F.lit(1)).alias("moves"))


def top_looted_items(parsed_loot: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` items looted in the largest total quantity, ranked 1..top.

    The ``orderBy(...).limit(top)`` is planned as a per-task top-k followed
    by one small merge, so no step sorts all items.
    """
    totals = (
        parsed_loot.filter(F.col("is_loot") & F.col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(F.sum("quantity").cast("long").alias("total_quantity"))
    )
    best = totals.orderBy(F.desc("total_quantity"), F.asc("item_name")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("total_quantity"), F.asc("item_name")))
    return best.select(rank.cast("int").alias("rank"), "item_name", "total_quantity")


def kill_leaderboard(kill_counts: DataFrame, top: int = 5) -> DataFrame:
    """Per month, the ``top`` characters with the most own kills in closed sessions.

    The rank filter lets Spark apply a per-task group limit before the
    shuffle, so each month sends at most ``top`` rows per task onward.
    """
    monthly = kill_counts.groupBy(
        F.date_format("session_start", "yyyy-MM").alias("month"), "character"
    ).agg(F.sum("kills").cast("long").alias("kills"))
    order = Window.partitionBy("month").orderBy(F.desc("kills"), F.asc("character"))
    ranked = monthly.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("month", F.col("rank").cast("int"), "character", "kills")
