"""Reference SQL (DuckDB dialect) for level pace, dungeon runs and recovered sessions."""

from questline.operators.events_sql import (
    _DELTA_PARTS,
    _KILL_PARTS,
    _LOOT_PARSE,
    DEDUP_CTE,
    SESSIONS_CTE,
    whole_seconds,
)

LEVEL_PACE = f"""
WITH {SESSIONS_CTE.strip()},
played AS (
    SELECT s.session_id, coalesce(sum({whole_seconds('e.session_start', 'e.session_end')}), 0) AS before
    FROM sessions s LEFT JOIN sessions e ON e.character = s.character
     AND (e.session_start, e.start_seq) < (s.session_start, s.start_seq)
    GROUP BY s.session_id
),
reached AS (
    SELECT character, level, ts, seq,
           CAST(before + {whole_seconds('session_start', 'ts')} AS BIGINT) AS played_seconds
    FROM sess JOIN played USING (session_id)
    WHERE event = 'PLAYER_LEVEL_UP' AND level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY character, level ORDER BY ts, seq) = 1
)
SELECT character, level, ts AS reached_at, played_seconds,
       played_seconds - lag(played_seconds) OVER (PARTITION BY character ORDER BY ts, seq) AS level_seconds
FROM reached
"""

DUNGEON_RUNS = f"""
WITH {SESSIONS_CTE.strip()},
{_KILL_PARTS.strip()},
places AS (
    SELECT *, lag(zone) OVER w AS zone_before, row_number() OVER w AS place FROM sess
    WHERE event IN ('PLAYER_LOGIN', 'ZONE_CHANGED_NEW_AREA', 'PLAYER_LOGOUT')
    WINDOW w AS (PARTITION BY session_id ORDER BY ts, seq)
),
runs AS (
    SELECT p.event_id, p.session_id, p.character, p.session_start, p.zone, p.ts, p.seq,
           (SELECT min((n.ts, n.seq)) FROM places n
            WHERE n.session_id = p.session_id AND n.place > p.place
              AND (n.event = 'PLAYER_LOGOUT' OR n.zone IS DISTINCT FROM p.zone)) AS run_end
    FROM places p
    WHERE p.event != 'PLAYER_LOGOUT' AND (p.place = 1 OR p.zone IS DISTINCT FROM p.zone_before)
      AND p.zone IN (SELECT zone_name FROM zone_catalog WHERE zone_type = 'dungeon')
),
placed_kills AS (SELECT k.*, d.ts, d.seq FROM kills k JOIN dedup d USING (event_id))
SELECT r.event_id, r.character, r.session_start, r.zone AS dungeon_name,
       row_number() OVER (PARTITION BY r.character, r.zone ORDER BY r.ts, r.seq) AS run_number,
       r.ts AS entered_at, {whole_seconds('r.ts', 'r.run_end[1]')} AS seconds,
       count(k.event_id) AS kills, count(k.event_id) FILTER (WHERE k.is_elite) AS elite_kills
FROM runs r LEFT JOIN placed_kills k ON k.session_id = r.session_id
 AND (k.ts, k.seq) > (r.ts, r.seq) AND (k.ts, k.seq) < r.run_end
GROUP BY r.event_id, r.character, r.session_start, r.zone, r.ts, r.seq, r.run_end
"""

RECOVERED_SESSIONS = f"""
WITH {DEDUP_CTE.strip()},
sessions AS (
    SELECT event_id AS session_id, character, ts AS session_start, seq AS start_seq, level AS start_level, next_login
    FROM (
        SELECT *, lead(event) OVER w AS n_event, lead((ts, seq)) OVER w AS next_login
        FROM dedup WHERE event IN ('PLAYER_LOGIN', 'PLAYER_LOGOUT')
        WINDOW w AS (PARTITION BY character ORDER BY ts, seq)
    )
    WHERE event = 'PLAYER_LOGIN' AND coalesce(n_event, 'PLAYER_LOGIN') = 'PLAYER_LOGIN'
),
sess AS (
    SELECT d.*, s.session_id, s.session_start
    FROM dedup d JOIN sessions s ON d.character = s.character
     AND (d.ts, d.seq) >= (s.session_start, s.start_seq)
     AND (s.next_login IS NULL OR (d.ts, d.seq) < s.next_login)
),
{_KILL_PARTS.strip()},
{_DELTA_PARTS.strip()},
flows AS (
    SELECT session_id, sum(greatest(delta_copper, 0)) AS earned, sum(greatest(-delta_copper, 0)) AS spent
    FROM deltas GROUP BY session_id
),
loot AS (
    SELECT session_id, sum(quantity) FILTER (WHERE is_loot) AS looted
    FROM ({_LOOT_PARSE.format(source='sess')}) GROUP BY session_id
),
counts AS (
    SELECT session_id, max(ts) AS last_event_at,
           CAST(count(*) FILTER (WHERE event = 'PLAYER_LEVEL_UP') AS INT) AS levels_gained,
           CAST(count(*) FILTER (WHERE event = 'QUEST_TURNED_IN') AS INT) AS quests_turned_in
    FROM sess GROUP BY session_id
)
SELECT s.session_id AS event_id, s.character, strftime(s.session_start, '%Y-%m-%d %H:%M:%S') AS date,
       c.last_event_at, {whole_seconds('s.session_start', 'c.last_event_at')} AS session_duration,
       s.start_level, c.levels_gained, c.quests_turned_in, k.kills, k.elite_kills,
       CAST(coalesce(l.looted, 0) AS BIGINT) AS items_looted,
       coalesce(f.earned, 0) / 10000.0 AS gold_earned, coalesce(f.spent, 0) / 10000.0 AS gold_spent
FROM sessions s JOIN counts c USING (session_id) JOIN kill_counts k USING (session_id)
LEFT JOIN loot l USING (session_id) LEFT JOIN flows f USING (session_id)
"""
