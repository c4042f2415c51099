"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas, never inferred, so a malformed
file fails at the scan instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


GAME_EVENTS = _schema(
    ("event_id", L),
    ("character", S),
    ("ts", TS_NTZ),
    ("seq", L),
    ("event", S),
    ("money_copper", L),
    ("level", I),
    ("zone", S),
    ("message", S),
    ("subevent", S),
    ("source_name", S),
    ("source_guid", S),
    ("dest_guid", S),
    ("player_guid", S),
    ("spell_name", S),
    ("unit", S),
    ("spell_id", I),
    ("target_guid", S),
    ("target_class", S),
    ("is_falling", B),
    ("received_at", TS_NTZ),
)

COUNT_MAP = T.MapType(S, I, True)
SECONDS_MAP = T.MapType(S, L, True)
FLAG_MAP = T.MapType(S, B, True)

# The 19 fields a client saves per session, in the client's order.
SESSION_RECORD_FIELDS = (
    ("date", S),
    ("character", S),
    ("kills", I),
    ("eliteKills", I),
    ("goldEarned", D),
    ("goldSpent", D),
    ("goldNetChange", D),
    ("startLevel", I),
    ("levelsGained", I),
    ("questsTurnedIn", I),
    ("itemsLooted", I),
    ("spellCombatCount", COUNT_MAP),
    ("spellProfessionCount", COUNT_MAP),
    ("herbGathering", I),
    ("alchemyCreations", I),
    ("zonesVisited", FLAG_MAP),
    ("zoneDurations", SECONDS_MAP),
    ("sessionDuration", L),
    ("jumpCount", L),
)
SESSION_RECORD = _schema(*SESSION_RECORD_FIELDS)

SESSION_RECORDS = _schema(
    ("character", S),
    ("date", S),
    ("kills", I),
    ("eliteKills", I),
    ("goldEarned", D),
    ("goldSpent", D),
    ("goldNetChange", D),
    ("startLevel", I),
    ("levelsGained", I),
    ("questsTurnedIn", I),
    ("itemsLooted", I),
    ("herbGathering", I),
    ("alchemyCreations", I),
    ("sessionDuration", L),
    ("jumpCount", L),
    ("spellCombatCount", COUNT_MAP),
    ("spellProfessionCount", COUNT_MAP),
    ("zoneDurations", SECONDS_MAP),
    ("zonesVisited", FLAG_MAP),
    ("source_file", S),
    ("ingested_at", TS_NTZ),
)

SESSION_FILES = _schema(
    ("upload_id", L),
    ("account_name", S),
    ("file_name", S),
    ("uploaded_at", TS_NTZ),
    ("body", S),
)

SESSION_SAVES = _schema(
    ("save_id", L),
    ("character", S),
    ("date", S),
    ("spellCombatCount", T.MapType(S, I)),
    ("saved_at", TS_NTZ),
)

SPELL_CATALOG = _schema(("spell_id", I), ("spell_name", S), ("spell_kind", S), ("spell_rank", I))

ZONE_CATALOG = _schema(
    ("zone_id", I), ("zone_name", S), ("zone_type", S), ("min_level", I), ("max_level", I)
)

TABLE_SCHEMAS = {
    "game_events": GAME_EVENTS,
    "session_records": SESSION_RECORDS,
    "session_files": SESSION_FILES,
    "session_saves": SESSION_SAVES,
    "spell_catalog": SPELL_CATALOG,
    "zone_catalog": ZONE_CATALOG,
}

# Staging: one wide table with maps as text, four long tables.
STAGING_SESSIONS = _schema(
    ("character", S),
    ("date", S),
    ("kills", I),
    ("eliteKills", I),
    ("startLevel", I),
    ("levelsGained", I),
    ("questsTurnedIn", I),
    ("goldEarned", D),
    ("goldSpent", D),
    ("sessionDuration", L),
    ("itemsLooted", I),
    ("alchemyCreations", I),
    ("herbGathering", I),
    ("jumpCount", L),
    ("zoneDurations", S),
    ("spellCombatCount", S),
    ("spellProfessionCount", S),
)
STAGING_ZONES = _schema(("character", S), ("date", S), ("zone", S), ("duration", L))
STAGING_SPELLS = _schema(("character", S), ("date", S), ("spell", S), ("count", I))

# Production: the session fact table and its child tables.
SESSION_DATA = _schema(
    ("character_name", S),
    ("session_date_time", TS_NTZ),
    ("session_duration_seconds", L),
    ("monster_kills", I),
    ("monster_elite_kills", I),
    ("items_looted", I),
    ("levels_gained", I),
    ("quests_completed", I),
    ("gold_earned", D),
    ("gold_spent", D),
    ("shadow_bolts_casts", I),
    ("demons_summoned", I),
    ("alchemy_creations", I),
    ("herbs_gathered", I),
    ("jump_count", L),
)
SESSION_COMBAT_SPELLS = _schema(
    ("character_name", S), ("session_date_time", TS_NTZ), ("spell_name", S), ("spell_count", I)
)
SESSION_PROFESSION_SPELLS = _schema(
    ("character_name", S), ("session_date_time", TS_NTZ), ("spell_name", S), ("spell_count", I)
)
SESSION_DUNGEONS = _schema(
    ("character_name", S), ("session_date_time", TS_NTZ), ("dungeon_name", S), ("duration_seconds", L)
)
SESSION_ZONES = _schema(
    ("character_name", S), ("session_date_time", TS_NTZ), ("zone_name", S), ("duration_seconds", L)
)

PRODUCTION_TABLES = {
    "session_data": SESSION_DATA,
    "session_zones": SESSION_ZONES,
    "session_dungeons": SESSION_DUNGEONS,
    "session_combat_spells": SESSION_COMBAT_SPELLS,
    "session_profession_spells": SESSION_PROFESSION_SPELLS,
}

REFRESH_LOG = _schema(
    ("procedure_name", S),
    ("status", S),
    ("message", S),
    ("run_id", S),
    ("logged_at", T.TimestampType()),
)
