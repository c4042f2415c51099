"""Progress over sessions: the pace of levelling, dungeon runs and sessions that were never saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.config import DEFAULT, TrackerConfig
from questline.functions import loot
from questline.functions.time import format_time, whole_seconds_between
from questline.operators.dimensions import dungeon_names
from questline.operators.events import LEVEL_UP, LOGIN, LOGOUT, LOOT, ZONE_CHANGE
from questline.operators.numbering import ordinal_within, running_sums
from questline.operators.sessions import (
    kill_target_asof,
    session_gold_flows,
    session_kill_counts,
    session_loot_counts,
    session_progress_counts,
)


def level_pace(sess: DataFrame, sessions: DataFrame) -> DataFrame:
    """When each character first reached each level, and the play time until then.

    Play time counts closed sessions only.  ``level_seconds`` is the play time
    since the level reached before, null for a character's first.
    """
    lengths = sessions.select(
        "session_id",
        "character",
        "session_start",
        "start_seq",
        whole_seconds_between("session_start", "session_end").alias("length"),
    )
    played = running_sums(
        lengths,
        "character",
        [F.col("session_start"), F.col("start_seq")],
        F.to_date("session_start"),
        {"played": "length"},
    ).select("session_id", (F.col("played") - F.col("length")).alias("played_before"))
    first = Window.partitionBy("character", "level").orderBy("ts", "seq")
    reached = (
        sess.filter((F.col("event") == LEVEL_UP) & F.col("level").isNotNull())
        .withColumn("_report", F.row_number().over(first))
        .filter(F.col("_report") == 1)
        .join(played, "session_id")
        .withColumn("played_seconds", F.col("played_before") + whole_seconds_between("session_start", "ts"))
    )
    # One row per level is left of each character.
    before = F.lag("played_seconds").over(Window.partitionBy("character").orderBy("ts", "seq"))
    return reached.select(
        "character",
        "level",
        F.col("ts").alias("reached_at"),
        "played_seconds",
        (F.col("played_seconds") - before).alias("level_seconds"),
    )


def dungeon_stays(sess: DataFrame, zone_catalog: DataFrame) -> DataFrame:
    """Every stay in a dungeon, from the row that enters it to ``_end``, the row that ends it.

    A run lasts until the session's next row in another zone, or the logout;
    entering the same dungeon again without leaving it goes on with the run.
    """
    in_order = Window.partitionBy("session_id").orderBy("ts", "seq")
    places = sess.filter(F.col("event").isin(LOGIN, ZONE_CHANGE, LOGOUT)).select(
        "session_id", "event_id", "character", "session_start", "ts", "seq", "event", "zone"
    )
    stays = places.withColumn("_before", F.lag("zone").over(in_order)).filter(
        F.col("event").isin(LOGIN, LOGOUT) | ~F.col("zone").eqNullSafe(F.col("_before"))
    )
    stays = stays.withColumn("_end", F.lead(F.struct("ts", "seq")).over(in_order)).filter(F.col("event") != LOGOUT)
    names = dungeon_names(zone_catalog)
    return stays.join(names, stays["zone"] == names["dungeon_name"]).select(
        "session_id",
        "event_id",
        "character",
        "session_start",
        "dungeon_name",
        F.col("ts").alias("entered_at"),
        "seq",
        "_end",
    )


def dungeon_runs(sess: DataFrame, zone_catalog: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Every stay in a dungeon, with its length and kills, numbered per character and dungeon."""
    runs = dungeon_stays(sess, zone_catalog)
    kills = kill_target_asof(sess, config).select(
        F.col("session_id").alias("_session"), F.struct("ts", "seq").alias("_at"), "is_elite"
    )
    start = F.struct(F.col("entered_at").alias("ts"), F.col("seq"))
    inside = (F.col("session_id") == F.col("_session")) & (F.col("_at") > start) & (F.col("_at") < F.col("_end"))
    counted = (
        runs.join(kills, inside, "left")
        .groupBy(*runs.columns)
        .agg(F.count("_at").alias("kills"), F.count_if("is_elite").alias("elite_kills"))
        .withColumn("_visits", F.struct("character", "dungeon_name"))
    )
    numbered = ordinal_within(
        counted, "_visits", [F.col("entered_at"), F.col("seq")], F.to_date("entered_at"), "run_number"
    )
    return numbered.select(
        "event_id",
        "character",
        "session_start",
        "dungeon_name",
        "run_number",
        "entered_at",
        whole_seconds_between(F.col("entered_at"), F.col("_end.ts")).alias("seconds"),
        "kills",
        "elite_kills",
    )


def dungeon_elite_funnel(
    sess: DataFrame, zone_catalog: DataFrame, time_limit: int = 600, config: TrackerConfig = DEFAULT
) -> DataFrame:
    """Per dungeon: runs, those with an elite kill in time, and those with own loot in time after it.

    In time means within the run and at most ``time_limit`` seconds after entering.
    """
    stays = dungeon_stays(sess, zone_catalog)
    at = F.struct("ts", "seq")
    elites = kill_target_asof(sess, config).where("is_elite").select("session_id", at.alias("_at"), F.lit(False).alias("_loot"))
    own = sess.where((F.col("event") == LOOT) & loot.is_loot_line(F.col("message"), F.col("character")))
    steps = elites.unionByName(own.select("session_id", at.alias("_at"), F.lit(True).alias("_loot")))
    start = F.struct(F.col("entered_at").alias("ts"), F.col("seq"))
    until = F.col("entered_at") + F.make_dt_interval(secs=F.lit(time_limit))
    in_time = (F.col("_at") > start) & (F.col("_at") < F.col("_end")) & (F.col("_at.ts") <= until)
    # Loot counts if any of it comes after the first elite kill, that is, if the last does.
    reached = (
        stays.join(steps, "session_id")
        .where(in_time)
        .groupBy("event_id")
        .agg(F.min(F.when(~F.col("_loot"), F.col("_at"))).alias("_elite"), F.max(F.when(F.col("_loot"), F.col("_at"))).alias("_last"))
    )
    return (
        stays.join(reached, "event_id", "left")
        .groupBy("dungeon_name")
        .agg(
            F.count("*").alias("runs"),
            F.count("_elite").alias("elite_runs"),
            F.count_if(F.col("_last") > F.col("_elite")).alias("loot_runs"),
        )
    )


def lost_session_records(sess: DataFrame, lost: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """The progress made in sessions without a logout, up to their last event."""
    last = sess.groupBy("session_id").agg(F.max("ts").alias("last_event_at"))
    records = lost.select("session_id", "character", "session_start", "start_level").join(last, "session_id")
    for metrics in (
        session_progress_counts(sess, lost),
        session_kill_counts(sess, lost, config),
        session_loot_counts(sess, lost, config),
        session_gold_flows(sess, lost, config),
    ):
        records = records.join(metrics.drop("character", "session_start"), "session_id")
    return records.select(
        F.col("session_id").alias("event_id"),
        "character",
        format_time("session_start").alias("date"),
        "last_event_at",
        whole_seconds_between("session_start", "last_event_at").alias("session_duration"),
        "start_level",
        "levels_gained",
        "quests_turned_in",
        "kills",
        "elite_kills",
        "items_looted",
        "gold_earned",
        "gold_spent",
    )
