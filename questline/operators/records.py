"""Operators over saved session records (one row per saved session).

Records arrive repeated and revised; :func:`current_records` reduces them to
one row per ``(character, date)``.  The long staging tables are narrow
explodes of the record maps, so none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.config import DEFAULT, HERB_GATHERING, SHADOW_BOLT, SUMMON_MARK, TrackerConfig
from questline.functions.text import (
    duration_text,
    map_entries_sorted,
    map_to_text,
    same_entries,
    text_to_map,
)
from questline.functions.time import parse_time
from questline.operators.dimensions import dungeon_names, not_in

KEY = ("character", "date")
MAP_FIELDS = ("spellCombatCount", "spellProfessionCount", "zoneDurations", "zonesVisited")


def keyed_records(records: DataFrame) -> DataFrame:
    """Records that carry a session key (non-null character and date)."""
    return records.filter(F.col("character").isNotNull() & F.col("date").isNotNull())


def current_records(records: DataFrame, order_column: str = "ingested_at") -> DataFrame:
    """One record per ``(character, date)``: the one with the latest ``order_column``.

    Equal copies collapse; between different rows with the same latest time
    any one is kept.  The ``= 1`` filter on the row number lets Spark keep
    one row per key in each task before the shuffle, so a key repeated many
    times costs one row per task, not one row per copy.
    """
    latest = Window.partitionBy(*KEY).orderBy(F.col(order_column).desc_nulls_last())
    return (
        keyed_records(records)
        .withColumn("_version", F.row_number().over(latest))
        .filter(F.col("_version") == 1)
        .drop("_version")
    )


def dedupe_session_records(records: DataFrame) -> DataFrame:
    """Per ``(character, date)``: latest ingest time, row count and distinct versions.

    Versions compare every column, maps as sets of entries.
    """
    keyed = keyed_records(records)
    comparable = [
        map_entries_sorted(c).alias(c) if c in MAP_FIELDS else F.col(c)
        for c in keyed.columns
        if c not in KEY
    ]
    per_version = keyed.groupBy(*KEY, F.struct(*comparable).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("ingested_at").alias("_at")
    )
    return per_version.groupBy(*KEY).agg(
        F.max("_at").alias("ingested_at"),
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
    )


def flatten_session_records(records: DataFrame) -> DataFrame:
    """The wide staging table: 14 scalars and three maps as text."""
    return records.select(
        "character",
        "date",
        "kills",
        "eliteKills",
        "startLevel",
        "levelsGained",
        "questsTurnedIn",
        "goldEarned",
        "goldSpent",
        "sessionDuration",
        "itemsLooted",
        "alchemyCreations",
        "herbGathering",
        "jumpCount",
        map_to_text("zoneDurations").alias("zoneDurations"),
        map_to_text("spellCombatCount").alias("spellCombatCount"),
        map_to_text("spellProfessionCount").alias("spellProfessionCount"),
    )


def map_text_roundtrip(records: DataFrame) -> DataFrame:
    """Each zone map written as staging text and read back; ``same`` must always hold."""
    with_text = records.select("character", "date", "zoneDurations", map_to_text("zoneDurations").alias("zone_text"))
    return with_text.select(
        "character",
        "date",
        "zone_text",
        same_entries(text_to_map("zone_text"), F.col("zoneDurations")).alias("same"),
    )


def _explode_map(records: DataFrame, map_col: str, key_name: str, value_name: str) -> DataFrame:
    return records.select(
        "character", "date", F.explode(map_col).alias(key_name, value_name)
    )


def zone_duration_rows(records: DataFrame) -> DataFrame:
    """One row per zone entry of each record (``character, date, zone, duration``)."""
    return _explode_map(records, "zoneDurations", "zone", "duration")


def combat_spell_rows(records: DataFrame) -> DataFrame:
    return _explode_map(records, "spellCombatCount", "spell", "count")


def profession_spell_rows(records: DataFrame) -> DataFrame:
    return _explode_map(records, "spellProfessionCount", "spell", "count")


def dungeon_visit_rows(zone_rows: DataFrame, zone_catalog: DataFrame) -> DataFrame:
    """Zone rows whose zone is exactly a catalog dungeon; they also stay in the zone table."""
    names = dungeon_names(zone_catalog)
    return zone_rows.join(names, zone_rows["zone"] == names["dungeon_name"], "left_semi")


def zones_excluding_dungeons(zone_rows: DataFrame, dungeon_rows: DataFrame) -> DataFrame:
    """Zone rows whose zone is NOT IN the dungeon rows' zones (SQL null semantics)."""
    names = dungeon_rows.select(F.col("zone").alias("dungeon_name")).distinct()
    return not_in(zone_rows, "zone", names, "dungeon_name")


def spell_totals(spells: Column) -> tuple[Column, Column]:
    """Shadow Bolt casts and casts of spells whose name contains ``Summon``.

    Summed over the map's entries as SQL would sum them (null counts skipped);
    both are null when the map is null or empty.
    """
    entries = F.map_entries(spells)

    def total(pred) -> Column:
        chosen = F.filter(entries, pred)
        summed = F.aggregate(
            chosen, F.lit(0).cast("long"), lambda acc, e: acc + F.coalesce(e["value"].cast("long"), F.lit(0))
        )
        return F.when(F.size(entries) > 0, summed)

    shadow = total(lambda e: e["key"] == F.lit(SHADOW_BOLT))
    demons = total(lambda e: e["key"].contains(SUMMON_MARK))
    return shadow, demons


def session_spell_totals(current: DataFrame) -> DataFrame:
    """Per current record with at least one combat spell: Shadow Bolts and demon summons."""
    shadow, demons = spell_totals(F.col("spellCombatCount"))
    return current.filter(F.size("spellCombatCount") > 0).select(
        "character", "date", shadow.alias("shadow_bolts"), demons.alias("demons")
    )


def herb_count(herb_gathering: Column, profession_spells: Column, default: Column | None) -> Column:
    """The new herb field, else the older profession-map entry, else ``default``."""
    legacy = F.try_element_at(profession_spells, F.lit(HERB_GATHERING))
    parts = [herb_gathering, legacy] + ([default] if default is not None else [])
    return F.coalesce(*parts)


def herb_count_fallback(current: DataFrame) -> DataFrame:
    return current.select(
        "character",
        "date",
        herb_count(F.col("herbGathering"), F.col("spellProfessionCount"), F.lit(0)).cast("int").alias("herbs"),
    )


def build_session_fact(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed session fact table, one row per current record; ``keep`` adds columns of the record."""
    shadow, demons = spell_totals(F.col("spellCombatCount"))
    return current.select(
        F.col("character").alias("character_name"),
        parse_time("date").alias("session_date_time"),
        F.col("sessionDuration").alias("session_duration_seconds"),
        F.col("kills").alias("monster_kills"),
        F.col("eliteKills").alias("monster_elite_kills"),
        F.col("itemsLooted").alias("items_looted"),
        F.col("levelsGained").alias("levels_gained"),
        F.col("questsTurnedIn").alias("quests_completed"),
        F.col("goldEarned").alias("gold_earned"),
        F.col("goldSpent").alias("gold_spent"),
        shadow.cast("int").alias("shadow_bolts_casts"),
        demons.cast("int").alias("demons_summoned"),
        F.col("alchemyCreations").alias("alchemy_creations"),
        F.col("herbGathering").alias("herbs_gathered"),
        F.col("jumpCount").alias("jump_count"),
        *keep,
    )


def duration_text_format(records: DataFrame) -> DataFrame:
    return records.select(
        "character", "date", "sessionDuration", duration_text("sessionDuration").alias("duration_text")
    )


def gold_reconciliation(current: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Drift between the net gold change and earned minus spent, per current record."""
    drift = F.col("goldNetChange") - (F.col("goldEarned") - F.col("goldSpent"))
    return current.select(
        "character",
        "date",
        drift.alias("drift"),
        (F.abs(drift) <= F.lit(tolerance)).alias("consistent"),
    )


COUNT_FIELDS = (
    "kills",
    "eliteKills",
    "levelsGained",
    "questsTurnedIn",
    "itemsLooted",
    "herbGathering",
    "alchemyCreations",
    "sessionDuration",
    "jumpCount",
)


def _any_negative_value(m: str) -> Column:
    return F.coalesce(F.exists(F.map_values(F.col(m)), lambda v: v < 0), F.lit(False))


def violation_rules(records: DataFrame) -> Column:
    """The names of the rules a record breaks, as an array (empty when it breaks none)."""
    missing_key = F.col("character").isNull() | F.col("date").isNull()
    bad_date = F.col("date").isNotNull() & parse_time("date").isNull()
    negative = F.lit(False)
    for c in COUNT_FIELDS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    for m in ("spellCombatCount", "spellProfessionCount", "zoneDurations"):
        negative = negative | _any_negative_value(m)
    elite_over = F.coalesce(F.col("eliteKills") > F.col("kills"), F.lit(False))
    zone_sum = F.aggregate(F.map_values("zoneDurations"), F.lit(0).cast("long"), lambda a, v: a + F.coalesce(v, F.lit(0)))
    zone_over = F.coalesce(zone_sum > F.col("sessionDuration"), F.lit(False))
    rules = [
        ("missing_key", missing_key),
        ("bad_date", bad_date),
        ("negative_value", negative),
        ("elite_over_kills", elite_over),
        ("zone_time_over_session", zone_over),
    ]
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(tagged, lambda r: r.isNotNull())


def validate_session_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (violations, clean rows).

    ``violations`` has one row per record and broken rule
    (``character, date, ingested_at, rule``); ``clean`` holds the records that
    break no rule, unchanged, ready to pass on.
    """
    tagged = records.withColumn("_rules", violation_rules(records))
    violations = tagged.select("character", "date", "ingested_at", F.explode("_rules").alias("rule"))
    clean = tagged.filter(F.size("_rules") == 0).drop("_rules")
    return violations, clean


def approx_session_length_quantiles(
    current: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of session length (rank error at most n / accuracy)."""
    qs = list(quantiles)
    approx = current.agg(
        F.percentile_approx("sessionDuration", qs, accuracy).alias("_v")
    )
    return approx.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("_v").alias("seconds")))
    ).select(F.col("quantile").cast("double"), F.col("seconds").cast("long"))


def approx_distinct_characters_per_zone(records: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct characters per zone, from mergeable HLL sketches.

    Each task builds a sketch per zone and only sketches are shuffled, so a
    zone visited by every character costs one sketch, not one row each.
    """
    entries = records.filter(F.col("character").isNotNull()).select(
        # Sketches skip empty strings, so every name gets a prefix.
        F.concat(F.lit("name "), "character").alias("character"),
        F.explode(F.map_keys("zoneDurations")).alias("zone"),
    )
    sketches = entries.groupBy("zone").agg(F.hll_sketch_agg("character", lg_config_k).alias("_s"))
    return sketches.select(
        "zone", F.round(F.hll_sketch_estimate("_s")).cast("long").alias("characters")
    )


def filter_character(df: DataFrame, column: str, character: str | None) -> DataFrame:
    """Keep one character's rows; ``None`` keeps everyone."""
    if character is None:
        return df
    return df.filter(F.col(column) == F.lit(character))


def qualifying(current: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Current records strictly longer than the minimum session length."""
    return current.filter(F.col("sessionDuration") > F.lit(config.min_session_seconds))
