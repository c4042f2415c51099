"""Comparisons of saved sessions with the event log and with the catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.config import DEFAULT, TrackerConfig
from questline.functions.time import format_time
from questline.operators.dimensions import zone_levels
from questline.operators.sessions import combat_spell_map

KEY = ("character", "date")


def spell_reconciliation(
    sess: DataFrame, sessions: DataFrame, saves: DataFrame, config: TrackerConfig = DEFAULT
) -> DataFrame:
    """Casts in the log and in the newest save, per session and tracked combat spell with casts on either side.

    A side without the session has a null count, a side without the spell has 0.
    ``missed_casts`` is above 0 where the client missed casts.
    """
    date = format_time("session_start").alias("date")
    casts = combat_spell_map(sess, config).select("character", date, "spell_name", "cast_count")
    per_spell = casts.groupBy(*KEY, "spell_name").agg(F.sum("cast_count").alias("n"))
    counts = per_spell.groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("spell_name", "n"))).alias("log"))
    logged = sessions.select("character", date).distinct().join(counts, list(KEY), "left").withColumn("in_log", F.lit(True))
    newest = Window.partitionBy(*KEY).orderBy(F.desc("saved_at"), F.desc("save_id"))
    saved = (
        saves.where("character IS NOT NULL AND date IS NOT NULL")
        .withColumn("_version", F.row_number().over(newest))
        .where("_version = 1")
        .select(*KEY, F.col("spellCombatCount").alias("saved"), F.lit(True).alias("in_saves"))
    )
    spells = F.explode(F.array(*map(F.lit, config.combat_spells))).alias("spell_name")
    both = logged.join(saved, list(KEY), "full_outer").select("*", spells)

    def count(side: str, present: str):
        number = F.coalesce(F.try_element_at(side, F.col("spell_name")).cast("long"), F.lit(0))
        return F.when(F.col(present), number)

    compared = both.select(
        *KEY, "spell_name", count("log", "in_log").alias("log_count"), count("saved", "in_saves").alias("saved_count")
    )
    cast = (F.coalesce("log_count", F.lit(0)) != 0) | (F.coalesce("saved_count", F.lit(0)) != 0)
    return compared.where(cast).withColumn("missed_casts", F.col("log_count") - F.col("saved_count"))


def zone_level_fit(current: DataFrame, zone_catalog: DataFrame) -> DataFrame:
    """Per character: seconds in all zones, and in zones made for the level it had at login."""
    times = current.select("character", "startLevel", F.explode("zoneDurations").alias("zone", "seconds"))
    known = times.join(zone_levels(zone_catalog), F.col("zone") == F.col("known_zone"), "left")
    fits = F.exists("levels", lambda span: F.col("startLevel").between(span["low"], span["high"]))
    seconds = F.coalesce("seconds", F.lit(0))
    sums = known.groupBy("character").agg(
        F.sum(seconds).alias("zone_seconds"),
        F.sum(F.when(F.coalesce(fits, F.lit(False)), seconds).otherwise(0)).alias("fit_seconds"),
    )
    share = F.when(F.col("zone_seconds") != 0, F.col("fit_seconds") / F.col("zone_seconds"))
    return sums.withColumn("fit_share", share)
