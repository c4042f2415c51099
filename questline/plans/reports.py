"""The five reports, over current session records and the zone catalog.

With ``character=None`` every report covers all characters and carries a
leading ``character_name`` column; with a name it covers that character and
has the per-character columns only.  Reports are lazy DataFrames; the export
module writes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questline.config import DEFAULT, TIME_FORMAT, TrackerConfig
from questline.functions.text import duration_text
from questline.operators.dimensions import dungeon_names, not_in
from questline.operators.numbering import ordinal_within, running_sums
from questline.operators.records import (
    build_session_fact,
    filter_character,
    herb_count,
    qualifying,
)


def gold_masked(column: str, config: TrackerConfig = DEFAULT) -> Column:
    """Gold is trusted only for sessions that began after the cutoff; earlier ones show 0."""
    cutoff = F.to_timestamp_ntz(F.lit(config.gold_valid_after), F.lit(TIME_FORMAT))
    return F.when(F.col("session_date_time") > cutoff, F.col(column)).otherwise(F.lit(0.0))


def qualifying_sessions(
    current: DataFrame, config: TrackerConfig = DEFAULT, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Fact rows of qualifying sessions; ``herbs_gathered`` already falls back to the
    older profession-map count (and may still be null)."""
    kept = qualifying(filter_character(current, "character", config.character), config)
    herbs = herb_count(F.col("herbGathering"), F.col("spellProfessionCount"), None).cast("int")
    return build_session_fact(kept.withColumn("herbGathering", herbs), keep)


def numbered_sessions(
    current: DataFrame, config: TrackerConfig = DEFAULT, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Qualifying sessions with ``adventure_day``, 1..n per character by start time (then by its text)."""
    return ordinal_within(
        qualifying_sessions(current, config, ("date", *keep)),
        "character_name",
        [F.col("session_date_time"), F.col("date")],
        F.to_date("session_date_time"),
        "adventure_day",
    )


def session_report(current: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """One row per qualifying session, numbered 1..n per character by start time."""
    return numbered_sessions(current, config).select(
        "character_name",
        "adventure_day",
        "session_date_time",
        "session_duration_seconds",
        duration_text("session_duration_seconds").alias("session_duration_text"),
        "monster_kills",
        "monster_elite_kills",
        "items_looted",
        "levels_gained",
        "quests_completed",
        gold_masked("gold_earned", config).alias("total_gold_earned"),
        gold_masked("gold_spent", config).alias("total_gold_spent"),
        "shadow_bolts_casts",
        "demons_summoned",
        "alchemy_creations",
        F.coalesce(F.col("herbs_gathered"), F.lit(0)).alias("herb_gathered"),
        F.coalesce(F.col("jump_count"), F.lit(0)).cast("long").alias("jump_count"),
    )


def adventure_day_numbering(current: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Each qualifying session's position among its character's sessions (1..n)."""
    return session_report(current, config).select("character_name", "session_date_time", "adventure_day")


def character_journey(current: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Each character's progress up to every adventure day: running totals and zones discovered.

    A zone counts from the first day whose record names it.
    """
    rows = numbered_sessions(current, config, ("zoneDurations",))
    day = ["character_name", "adventure_day"]
    zones = rows.select(*day, F.explode(F.map_keys("zoneDurations")).alias("zone")).where("zone != ''")
    discovered = zones.groupBy("character_name", "zone").agg(F.min("adventure_day").alias("adventure_day"))
    discovered = discovered.groupBy(*day).agg(F.count("*").alias("new_zones"))
    days = rows.join(discovered, day, "left").withColumn("new_zones", F.coalesce("new_zones", F.lit(0)))
    sums = {
        "levels": "levels_gained",
        "play_seconds": "session_duration_seconds",
        "total_monster_kills": "monster_kills",
        "total_quests_completed": "quests_completed",
        "total_shadow_bolts_casts": "shadow_bolts_casts",
        "total_demons_summoned": "demons_summoned",
        "zones_discovered": "new_zones",
    }
    summed = running_sums(
        days, "character_name", [F.col("adventure_day")], F.floor(F.col("adventure_day") / 1000), sums
    )
    return summed.select(
        *day, "session_date_time", (F.col("levels") + 1).cast("long").alias("character_level"), *list(sums)[1:]
    )


def character_totals_report(current: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Lifetime totals per character over qualifying sessions.

    Aggregated straight from the qualifying fact rows (the day numbering of
    the session report does not affect any total), partially per task first.
    """
    rows = qualifying_sessions(current, config).select(
        "*",
        gold_masked("gold_earned", config).alias("_earned"),
        gold_masked("gold_spent", config).alias("_spent"),
    )
    totals = rows.groupBy("character_name").agg(
        (F.sum("levels_gained") + 1).alias("character_level"),
        F.floor(F.avg("session_duration_seconds")).cast("long").alias("avg_session_duration_seconds"),
        F.max("session_duration_seconds").alias("longest_session_seconds"),
        F.sum("monster_kills").alias("total_monster_kills"),
        F.sum("monster_elite_kills").alias("total_monster_elite_kills"),
        F.sum("items_looted").alias("total_items_looted"),
        F.sum("quests_completed").alias("total_quests_completed"),
        F.sum("_earned").alias("total_gold_earned"),
        F.sum("_spent").alias("total_gold_spent"),
        F.sum("shadow_bolts_casts").alias("total_shadow_bolts_casts"),
        F.sum("demons_summoned").alias("total_demons_summoned"),
        F.sum("alchemy_creations").alias("total_alchemy_creations"),
        F.sum("herbs_gathered").alias("total_herb_gathered"),
        F.sum(F.coalesce(F.col("jump_count"), F.lit(0))).alias("total_jump_count"),
    )
    return totals.select(
        "character_name",
        F.col("character_level").cast("long"),
        "avg_session_duration_seconds",
        duration_text("avg_session_duration_seconds").alias("avg_session_duration_text"),
        "longest_session_seconds",
        duration_text("longest_session_seconds").alias("longest_session_text"),
        *[
            F.col(c).cast("long")
            for c in (
                "total_monster_kills",
                "total_monster_elite_kills",
                "total_items_looted",
                "total_quests_completed",
            )
        ],
        "total_gold_earned",
        "total_gold_spent",
        *[
            F.col(c).cast("long")
            for c in (
                "total_shadow_bolts_casts",
                "total_demons_summoned",
                "total_alchemy_creations",
                "total_herb_gathered",
                "total_jump_count",
            )
        ],
    )


def _per_character(df: DataFrame, config: TrackerConfig) -> DataFrame:
    """Drop the character column when the report is for one named character."""
    return df.drop("character_name") if config.character is not None else df


def combat_spell_report(current: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Casts per character and combat spell over all sessions, short ones included."""
    rows = filter_character(current, "character", config.character).select(
        F.col("character").alias("character_name"),
        F.explode("spellCombatCount").alias("spell_name", "spell_count"),
    )
    report = (
        rows.groupBy("character_name", "spell_name")
        .agg(F.sum("spell_count").cast("long").alias("total_spell_count"))
        .orderBy("character_name", "spell_name")
    )
    return _per_character(report, config)


def _zone_entries(current: DataFrame, config: TrackerConfig, name: str, seconds: str) -> DataFrame:
    return filter_character(current, "character", config.character).select(
        F.col("character").alias("character_name"),
        F.explode("zoneDurations").alias(name, seconds),
    )


def zone_report(
    current: DataFrame, zone_catalog: DataFrame, config: TrackerConfig = DEFAULT
) -> DataFrame:
    """Time per character and open-world zone, without flyovers and without dungeons.

    An entry counts when it is strictly longer than ``min_zone_seconds`` and
    its zone is NOT IN the catalog's dungeon names.
    """
    entries = _zone_entries(current, config, "zone_name", "seconds").filter(
        F.col("seconds") > F.lit(config.min_zone_seconds)
    )
    open_world = not_in(entries, "zone_name", dungeon_names(zone_catalog), "dungeon_name")
    report = (
        open_world.groupBy("character_name", "zone_name")
        .agg(F.sum("seconds").alias("zone_duration_seconds"))
        .select(
            "character_name",
            "zone_name",
            "zone_duration_seconds",
            duration_text("zone_duration_seconds").alias("zone_duration_text"),
        )
        .orderBy(F.desc("zone_duration_seconds"), "zone_name", "character_name")
    )
    return _per_character(report, config)


def dungeon_report(
    current: DataFrame, zone_catalog: DataFrame, config: TrackerConfig = DEFAULT
) -> DataFrame:
    """Time per character and dungeon, with no minimum visit length."""
    entries = _zone_entries(current, config, "dungeon_name", "seconds")
    names = dungeon_names(zone_catalog)
    dungeons = entries.join(names, "dungeon_name", "left_semi")
    report = (
        dungeons.groupBy("character_name", "dungeon_name")
        .agg(F.sum("seconds").alias("dungeon_duration_seconds"))
        .select(
            "character_name",
            "dungeon_name",
            "dungeon_duration_seconds",
            duration_text("dungeon_duration_seconds").alias("dungeon_duration_text"),
        )
        .orderBy(F.desc("dungeon_duration_seconds"), "dungeon_name", "character_name")
    )
    return _per_character(report, config)


# Report names as the export and dashboards call them.
REPORT_NAMES = ("session_data", "combat_spells", "zones", "dungeons", "totals")


def report_builders(
    current: DataFrame, zone_catalog: DataFrame, config: TrackerConfig = DEFAULT
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "session_data": lambda: session_report(current, config),
        "combat_spells": lambda: combat_spell_report(current, config),
        "zones": lambda: zone_report(current, zone_catalog, config),
        "dungeons": lambda: dungeon_report(current, zone_catalog, config),
        "totals": lambda: character_totals_report(current, config),
    }


def report_by_name(
    name: str, current: DataFrame, zone_catalog: DataFrame, config: TrackerConfig = DEFAULT
) -> DataFrame:
    """One of the five reports by its name; an unknown name raises ``KeyError``."""
    builders = report_builders(current, zone_catalog, config)
    if name not in builders:
        raise KeyError(f"unknown report {name!r}; expected one of {', '.join(REPORT_NAMES)}")
    return builders[name]()


def register_reports(
    spark, current: DataFrame, zone_catalog: DataFrame, config: TrackerConfig = DEFAULT
) -> list[str]:
    """Register the five reports as temporary views named after the reports."""
    for name, build in report_builders(current, zone_catalog, config).items():
        build().createOrReplaceTempView(name)
    return list(REPORT_NAMES)
