"""Reference SQL (DuckDB dialect) for the five reports, over all characters.

Tables are registered as views under their own names (``session_records``,
``zone_catalog``).  The tests compare each report with its statement here.
"""

from questline.operators.records_sql import (
    CURRENT_RECORDS_CTE,
    DUNGEON_NAMES_CTE,
    SESSION_FACT_CTE,
    duration_text,
)

_QUALIFYING = f"""
WITH {SESSION_FACT_CTE.strip()},
rows AS (
    SELECT *,
        CASE WHEN session_date_time > TIMESTAMP '2025-11-05 00:00:00' THEN gold_earned ELSE 0.0 END AS masked_earned,
        CASE WHEN session_date_time > TIMESTAMP '2025-11-05 00:00:00' THEN gold_spent ELSE 0.0 END AS masked_spent,
        CAST(coalesce(herbs_gathered, legacy_herbs) AS INT) AS herbs_or_null
    FROM fact WHERE session_duration_seconds > 480
)"""

SESSION_REPORT = f"""
{_QUALIFYING.strip()}
SELECT character_name,
       CAST(row_number() OVER (PARTITION BY character_name ORDER BY session_date_time) AS BIGINT) AS adventure_day,
       session_date_time, session_duration_seconds,
       {duration_text('session_duration_seconds')} AS session_duration_text,
       monster_kills, monster_elite_kills, items_looted, levels_gained, quests_completed,
       masked_earned AS total_gold_earned, masked_spent AS total_gold_spent,
       shadow_bolts_casts, demons_summoned, alchemy_creations,
       CAST(coalesce(herbs_or_null, 0) AS INT) AS herb_gathered,
       CAST(coalesce(jump_count, 0) AS BIGINT) AS jump_count
FROM rows
"""

ADVENTURE_DAY_NUMBERING = f"""
{_QUALIFYING.strip()}
SELECT character_name, session_date_time,
       CAST(row_number() OVER (PARTITION BY character_name ORDER BY session_date_time) AS BIGINT) AS adventure_day
FROM rows
"""

CHARACTER_JOURNEY = f"""
{_QUALIFYING.strip()},
days AS (
    SELECT *, row_number() OVER (PARTITION BY character_name ORDER BY session_date_time) AS adventure_day FROM rows
),
zones AS (
    SELECT d.character_name, d.adventure_day, unnest(map_keys(c.zoneDurations)) AS zone
    FROM days d JOIN current c ON c.character = d.character_name
     AND try_strptime(c.date, '%Y-%m-%d %H:%M:%S') = d.session_date_time
),
discovered AS (
    SELECT character_name, zone, min(adventure_day) AS first_day FROM zones WHERE zone != '' GROUP BY ALL
)
SELECT character_name, adventure_day, session_date_time,
       CAST(1 + sum(levels_gained) OVER w AS BIGINT) AS character_level,
       CAST(sum(session_duration_seconds) OVER w AS BIGINT) AS play_seconds,
       CAST(sum(monster_kills) OVER w AS BIGINT) AS total_monster_kills,
       CAST(sum(quests_completed) OVER w AS BIGINT) AS total_quests_completed,
       CAST(sum(shadow_bolts_casts) OVER w AS BIGINT) AS total_shadow_bolts_casts,
       CAST(sum(demons_summoned) OVER w AS BIGINT) AS total_demons_summoned,
       (SELECT count(*) FROM discovered z
        WHERE z.character_name = days.character_name AND z.first_day <= days.adventure_day) AS zones_discovered
FROM days
WINDOW w AS (PARTITION BY character_name ORDER BY adventure_day)
"""

CHARACTER_TOTALS_REPORT = f"""
{_QUALIFYING.strip()},
totals AS (
    SELECT character_name,
           CAST(sum(levels_gained) + 1 AS BIGINT) AS character_level,
           CAST(floor(avg(session_duration_seconds)) AS BIGINT) AS avg_s,
           max(session_duration_seconds) AS max_s,
           CAST(sum(monster_kills) AS BIGINT) AS total_monster_kills,
           CAST(sum(monster_elite_kills) AS BIGINT) AS total_monster_elite_kills,
           CAST(sum(items_looted) AS BIGINT) AS total_items_looted,
           CAST(sum(quests_completed) AS BIGINT) AS total_quests_completed,
           sum(masked_earned) AS total_gold_earned,
           sum(masked_spent) AS total_gold_spent,
           CAST(sum(shadow_bolts_casts) AS BIGINT) AS total_shadow_bolts_casts,
           CAST(sum(demons_summoned) AS BIGINT) AS total_demons_summoned,
           CAST(sum(alchemy_creations) AS BIGINT) AS total_alchemy_creations,
           CAST(sum(herbs_or_null) AS BIGINT) AS total_herb_gathered,
           CAST(sum(coalesce(jump_count, 0)) AS BIGINT) AS total_jump_count
    FROM rows GROUP BY character_name
)
SELECT character_name, character_level,
       avg_s AS avg_session_duration_seconds, {duration_text('avg_s')} AS avg_session_duration_text,
       max_s AS longest_session_seconds, {duration_text('max_s')} AS longest_session_text,
       total_monster_kills, total_monster_elite_kills, total_items_looted, total_quests_completed,
       total_gold_earned, total_gold_spent, total_shadow_bolts_casts, total_demons_summoned,
       total_alchemy_creations, total_herb_gathered, total_jump_count
FROM totals
"""

COMBAT_SPELL_REPORT = f"""
WITH {CURRENT_RECORDS_CTE.strip()}
SELECT character AS character_name, spell AS spell_name, CAST(sum(n) AS BIGINT) AS total_spell_count
FROM (SELECT character, unnest(map_keys(spellCombatCount)) AS spell,
             unnest(map_values(spellCombatCount)) AS n FROM current)
GROUP BY character, spell
ORDER BY character_name, spell_name
"""

ZONE_REPORT = f"""
WITH {CURRENT_RECORDS_CTE.strip()}, {DUNGEON_NAMES_CTE.strip()},
entries AS (
    SELECT character, unnest(map_keys(zoneDurations)) AS zone, unnest(map_values(zoneDurations)) AS s
    FROM current
)
SELECT character AS character_name, zone AS zone_name, sum(s) AS zone_duration_seconds,
       {duration_text('sum(s)')} AS zone_duration_text
FROM entries
WHERE s > 180 AND zone NOT IN (SELECT dungeon_name FROM dungeon_names)
GROUP BY character, zone
ORDER BY zone_duration_seconds DESC, zone_name, character_name
"""

DUNGEON_REPORT = f"""
WITH {CURRENT_RECORDS_CTE.strip()}, {DUNGEON_NAMES_CTE.strip()},
entries AS (
    SELECT character, unnest(map_keys(zoneDurations)) AS zone, unnest(map_values(zoneDurations)) AS s
    FROM current
)
SELECT character AS character_name, zone AS dungeon_name, sum(s) AS dungeon_duration_seconds,
       {duration_text('sum(s)')} AS dungeon_duration_text
FROM entries
WHERE zone IN (SELECT dungeon_name FROM dungeon_names)
GROUP BY character, zone
ORDER BY dungeon_duration_seconds DESC, dungeon_name, character_name
"""

REPORT_ROW_COUNTS = f"""
WITH s AS ({SESSION_REPORT}), c AS ({COMBAT_SPELL_REPORT}), z AS ({ZONE_REPORT}),
     d AS ({DUNGEON_REPORT}), t AS ({CHARACTER_TOTALS_REPORT})
SELECT 'session_data' AS report, count(*) AS row_count FROM s
UNION ALL SELECT 'combat_spells', count(*) FROM c
UNION ALL SELECT 'zones', count(*) FROM z
UNION ALL SELECT 'dungeons', count(*) FROM d
UNION ALL SELECT 'totals', count(*) FROM t
"""
