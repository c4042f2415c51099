"""Reference SQL (DuckDB dialect) for the session-record operators.

Each constant states, over tables registered as views under their own names
(``session_records``, ``zone_catalog``), exactly what the matching operator in
:mod:`questline.operators.records` returns.  The tests run both and compare.
"""

# Current records: per (character, date) the row ingested last.
CURRENT_RECORDS_CTE = """
current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY character, date ORDER BY ingested_at DESC) AS rn
        FROM session_records
        WHERE character IS NOT NULL AND date IS NOT NULL)
    WHERE rn = 1
)"""

DUNGEON_NAMES_CTE = """
dungeon_names AS (
    SELECT DISTINCT zone_name AS dungeon_name FROM zone_catalog WHERE zone_type = 'dungeon'
)"""


def map_text(m: str) -> str:
    """SQL for the staging text of a map: sorted JSON-quoted keys, ': ', value, ', '."""
    return (
        f"coalesce(array_to_string(list_transform(list_sort(map_entries({m})), "
        f"lambda e: CAST(to_json(e.key) AS VARCHAR) || ': ' || CAST(e.value AS VARCHAR)), ', '), '')"
    )


def duration_text(s: str) -> str:
    return (
        f"concat(CAST(floor({s} / 3600) AS BIGINT), 'h ', "
        f"CAST(floor(({s} - 3600 * floor({s} / 3600)) / 60) AS BIGINT), 'm')"
    )


DEDUPE_SESSION_RECORDS = f"""
WITH versions AS (
    SELECT character, date,
           max(ingested_at) AS last_at, count(*) AS n
    FROM session_records
    WHERE character IS NOT NULL AND date IS NOT NULL
    GROUP BY character, date, kills, eliteKills, goldEarned, goldSpent, goldNetChange,
             startLevel, levelsGained, questsTurnedIn, itemsLooted, herbGathering,
             alchemyCreations, sessionDuration, jumpCount,
             list_sort(map_entries(spellCombatCount)), list_sort(map_entries(spellProfessionCount)),
             list_sort(map_entries(zoneDurations)), list_sort(map_entries(zonesVisited)),
             source_file, ingested_at
)
SELECT character, date, max(last_at) AS ingested_at, CAST(sum(n) AS BIGINT) AS copies,
       CAST(count(*) AS BIGINT) AS versions
FROM versions GROUP BY character, date
"""

FLATTEN_SESSION_RECORDS = f"""
SELECT character, date, kills, eliteKills, startLevel, levelsGained, questsTurnedIn,
       goldEarned, goldSpent, sessionDuration, itemsLooted, alchemyCreations,
       herbGathering, jumpCount,
       {map_text('zoneDurations')} AS zoneDurations,
       {map_text('spellCombatCount')} AS spellCombatCount,
       {map_text('spellProfessionCount')} AS spellProfessionCount
FROM session_records
"""

MAP_TEXT_ROUNDTRIP = f"""
SELECT character, date, {map_text('zoneDurations')} AS zone_text, true AS same
FROM session_records
"""

ZONE_DURATION_ROWS = """
SELECT character, date, unnest(map_keys(zoneDurations)) AS zone,
       unnest(map_values(zoneDurations)) AS duration
FROM session_records
"""

COMBAT_SPELL_ROWS = """
SELECT character, date, unnest(map_keys(spellCombatCount)) AS spell,
       unnest(map_values(spellCombatCount)) AS count
FROM session_records
"""

PROFESSION_SPELL_ROWS = """
SELECT character, date, unnest(map_keys(spellProfessionCount)) AS spell,
       unnest(map_values(spellProfessionCount)) AS count
FROM session_records
"""

DUNGEON_VISIT_ROWS = f"""
WITH zones AS ({ZONE_DURATION_ROWS}), {DUNGEON_NAMES_CTE.strip()}
SELECT * FROM zones WHERE zone IN (SELECT dungeon_name FROM dungeon_names)
"""

ZONES_EXCLUDING_DUNGEONS = f"""
WITH zones AS ({ZONE_DURATION_ROWS}), {DUNGEON_NAMES_CTE.strip()},
dungeon_rows AS (SELECT * FROM zones WHERE zone IN (SELECT dungeon_name FROM dungeon_names))
SELECT * FROM zones WHERE zone NOT IN (SELECT zone FROM dungeon_rows)
"""

SESSION_SPELL_TOTALS = f"""
WITH {CURRENT_RECORDS_CTE.strip()}
SELECT character, date,
       CAST(coalesce(sum(CASE WHEN e.key = 'Shadow Bolt' THEN e.value ELSE 0 END), 0) AS BIGINT) AS shadow_bolts,
       CAST(coalesce(sum(CASE WHEN contains(e.key, 'Summon') THEN e.value ELSE 0 END), 0) AS BIGINT) AS demons
FROM (SELECT character, date, unnest(map_entries(spellCombatCount)) AS e FROM current)
GROUP BY character, date
"""

HERB_COUNT_FALLBACK = f"""
WITH {CURRENT_RECORDS_CTE.strip()}
SELECT character, date,
       CAST(coalesce(herbGathering, element_at(spellProfessionCount, 'Herb Gathering')[1], 0) AS INT) AS herbs
FROM current
"""

_SPELL_TOTALS = """
spell_totals AS (
    SELECT character, date,
           sum(CASE WHEN e.key = 'Shadow Bolt' THEN e.value ELSE 0 END) AS shadow,
           sum(CASE WHEN contains(e.key, 'Summon') THEN e.value ELSE 0 END) AS demons
    FROM (SELECT character, date, unnest(map_entries(spellCombatCount)) AS e FROM current)
    GROUP BY character, date
)"""

SESSION_FACT_CTE = f"""
{CURRENT_RECORDS_CTE.strip()},
{_SPELL_TOTALS.strip()},
fact AS (
    SELECT c.character AS character_name,
           CAST(try_strptime(c.date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS session_date_time,
           c.sessionDuration AS session_duration_seconds,
           c.kills AS monster_kills, c.eliteKills AS monster_elite_kills,
           c.itemsLooted AS items_looted, c.levelsGained AS levels_gained,
           c.questsTurnedIn AS quests_completed, c.goldEarned AS gold_earned,
           c.goldSpent AS gold_spent,
           CAST(t.shadow AS INT) AS shadow_bolts_casts, CAST(t.demons AS INT) AS demons_summoned,
           c.alchemyCreations AS alchemy_creations, c.herbGathering AS herbs_gathered,
           c.jumpCount AS jump_count,
           element_at(c.spellProfessionCount, 'Herb Gathering')[1] AS legacy_herbs
    FROM current c LEFT JOIN spell_totals t ON c.character = t.character AND c.date = t.date
)"""

BUILD_SESSION_FACT = f"""
WITH {SESSION_FACT_CTE.strip()}
SELECT * EXCLUDE (legacy_herbs) FROM fact
"""

DURATION_TEXT_FORMAT = f"""
SELECT character, date, sessionDuration, {duration_text('sessionDuration')} AS duration_text
FROM session_records
"""

GOLD_RECONCILIATION = f"""
WITH {CURRENT_RECORDS_CTE.strip()}
SELECT character, date, goldNetChange - (goldEarned - goldSpent) AS drift,
       abs(goldNetChange - (goldEarned - goldSpent)) <= 0.0001 AS consistent
FROM current
"""

VALIDATE_SESSION_RECORDS = """
WITH checks AS (
    SELECT character, date, ingested_at,
        character IS NULL OR date IS NULL AS missing_key,
        date IS NOT NULL AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL AS bad_date,
        coalesce(kills < 0, false) OR coalesce(eliteKills < 0, false)
            OR coalesce(levelsGained < 0, false) OR coalesce(questsTurnedIn < 0, false)
            OR coalesce(itemsLooted < 0, false) OR coalesce(herbGathering < 0, false)
            OR coalesce(alchemyCreations < 0, false) OR coalesce(sessionDuration < 0, false)
            OR coalesce(jumpCount < 0, false)
            OR coalesce(list_bool_or(list_transform(map_values(spellCombatCount), lambda v: v < 0)), false)
            OR coalesce(list_bool_or(list_transform(map_values(spellProfessionCount), lambda v: v < 0)), false)
            OR coalesce(list_bool_or(list_transform(map_values(zoneDurations), lambda v: v < 0)), false)
            AS negative_value,
        coalesce(eliteKills > kills, false) AS elite_over_kills,
        coalesce(coalesce(list_sum(map_values(zoneDurations)), 0) > sessionDuration, false)
            AND zoneDurations IS NOT NULL AS zone_time_over_session
    FROM session_records
)
SELECT character, date, ingested_at, 'missing_key' AS rule FROM checks WHERE missing_key
UNION ALL SELECT character, date, ingested_at, 'bad_date' FROM checks WHERE bad_date
UNION ALL SELECT character, date, ingested_at, 'negative_value' FROM checks WHERE negative_value
UNION ALL SELECT character, date, ingested_at, 'elite_over_kills' FROM checks WHERE elite_over_kills
UNION ALL SELECT character, date, ingested_at, 'zone_time_over_session' FROM checks WHERE zone_time_over_session
"""

CURRENT_RECORD_HISTORY = f"""
WITH {CURRENT_RECORDS_CTE.strip()}
SELECT character, date, kills, sessionDuration, ingested_at FROM current
"""

CHARACTER_TOTALS = f"""
WITH {CURRENT_RECORDS_CTE.strip()}
SELECT character, count(*) AS sessions, CAST(sum(sessionDuration) AS BIGINT) AS play_seconds,
       max(date) AS last_session
FROM current GROUP BY character
"""

PRODUCTION_ROW_COUNTS = f"""
WITH {CURRENT_RECORDS_CTE.strip()}, {DUNGEON_NAMES_CTE.strip()},
zones AS (SELECT unnest(map_keys(zoneDurations)) AS zone FROM current)
SELECT 'session_data' AS table_name, count(*) AS row_count FROM current
UNION ALL SELECT 'session_zones', count(*) FROM zones
UNION ALL SELECT 'session_dungeons', count(*) FROM zones WHERE zone IN (SELECT dungeon_name FROM dungeon_names)
UNION ALL SELECT 'session_combat_spells', count(*)
          FROM (SELECT unnest(map_keys(spellCombatCount)) FROM current)
"""
