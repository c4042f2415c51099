"""The comparisons of ``reconciliation.py`` as DuckDB statements over the input tables."""

from __future__ import annotations

from questline.config import COMBAT_SPELLS
from questline.operators.events_sql import OWN_CAST, SESSIONS_CTE

_TRACKED = ", ".join(f"('{spell}')" for spell in COMBAT_SPELLS)

SPELL_RECONCILIATION = f"""
WITH {SESSIONS_CTE.strip()},
tracked AS (SELECT * FROM (VALUES {_TRACKED}) t(spell_name)),
logged AS (SELECT DISTINCT character, strftime(session_start, '%Y-%m-%d %H:%M:%S') AS date FROM sessions),
casts AS (
    SELECT character, strftime(session_start, '%Y-%m-%d %H:%M:%S') AS date, spell_name, count(*) AS n
    FROM sess WHERE {OWN_CAST} GROUP BY ALL
),
saved AS (
    SELECT character, date, spellCombatCount AS counts FROM session_saves
    WHERE character IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY character, date ORDER BY saved_at DESC, save_id DESC) = 1
),
compared AS (
    SELECT coalesce(l.character, s.character) AS character, coalesce(l.date, s.date) AS date, t.spell_name,
           CASE WHEN l.date IS NOT NULL THEN coalesce(c.n, 0) END AS log_count,
           CASE WHEN s.date IS NOT NULL THEN coalesce(s.counts[t.spell_name], 0)::BIGINT END AS saved_count
    FROM logged l FULL JOIN saved s ON l.character = s.character AND l.date = s.date
    CROSS JOIN tracked t
    LEFT JOIN casts c ON c.character = l.character AND c.date = l.date AND c.spell_name = t.spell_name
)
SELECT *, log_count - saved_count AS missed_casts FROM compared
WHERE coalesce(log_count, 0) <> 0 OR coalesce(saved_count, 0) <> 0
"""

ZONE_LEVEL_FIT = """
WITH current AS (
    SELECT * FROM session_records WHERE character IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY character, date ORDER BY ingested_at DESC) = 1
),
times AS (SELECT character, startLevel, unnest(map_entries(zoneDurations)) AS e FROM current),
marked AS (
    SELECT character, coalesce(e.value, 0) AS seconds,
           EXISTS (SELECT 1 FROM zone_catalog z
                   WHERE z.zone_name = e.key AND startLevel BETWEEN z.min_level AND z.max_level) AS fits
    FROM times
)
SELECT character, sum(seconds)::BIGINT AS zone_seconds,
       coalesce(sum(seconds) FILTER (WHERE fits), 0)::BIGINT AS fit_seconds,
       CASE WHEN sum(seconds) <> 0 THEN coalesce(sum(seconds) FILTER (WHERE fits), 0) / sum(seconds) END AS fit_share
FROM marked GROUP BY character
"""
