"""Reference SQL (DuckDB dialect) for crowds in zones, returns after a session, and the dungeon funnel."""

from questline.operators.events_sql import _KILL_PARTS, _LOOT_PARSE, SESSIONS_CTE

ZONE_PEAKS = f"""
WITH {SESSIONS_CTE.strip()},
stays AS (
    SELECT zone, ts AS entered_at, lead(ts) OVER (PARTITION BY session_id ORDER BY ts, seq) AS left_at
    FROM sess WHERE event IN ('PLAYER_LOGIN', 'ZONE_CHANGED_NEW_AREA', 'PLAYER_LOGOUT')
),
named AS (SELECT * FROM stays WHERE zone != '' AND left_at > entered_at),
crowds AS (
    SELECT a.zone, a.entered_at, count(*) AS there
    FROM (SELECT DISTINCT zone, entered_at FROM named) a
    JOIN named b ON b.zone = a.zone AND b.entered_at <= a.entered_at AND a.entered_at < b.left_at
    GROUP BY a.zone, a.entered_at
)
SELECT zone, there AS peak_characters, entered_at AS peak_at FROM crowds
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY there DESC, entered_at) = 1
"""

RETURN_CURVE = f"""
WITH {SESSIONS_CTE.strip()},
away AS (
    SELECT session_end, (SELECT min((l.ts, l.seq)) FROM dedup l
            WHERE l.event = 'PLAYER_LOGIN' AND l.character = s.character
              AND (l.ts, l.seq) > (s.session_end, s.end_seq)) AS back
    FROM sessions s
),
lengths AS (
    SELECT (epoch_us(coalesce(back[1], (SELECT max(ts) FROM game_events))) - epoch_us(session_end)) // 86400000000 AS day,
           back IS NOT NULL AS returned
    FROM away
),
days AS (SELECT day, count(*) FILTER (WHERE returned) AS returned FROM lengths GROUP BY day),
risk AS (
    SELECT day, (SELECT count(*) FROM lengths l WHERE l.day >= d.day) AS at_risk, returned
    FROM days d WHERE returned > 0
)
SELECT day, at_risk, returned,
       (SELECT product(1 - e.returned / e.at_risk) FROM risk e WHERE e.day <= r.day) AS still_away
FROM risk r
"""

DUNGEON_FUNNEL = f"""
WITH {SESSIONS_CTE.strip()},
{_KILL_PARTS.strip()},
places AS (
    SELECT *, lag(zone) OVER w AS zone_before, row_number() OVER w AS place FROM sess
    WHERE event IN ('PLAYER_LOGIN', 'ZONE_CHANGED_NEW_AREA', 'PLAYER_LOGOUT')
    WINDOW w AS (PARTITION BY session_id ORDER BY ts, seq)
),
runs AS (
    SELECT p.event_id, p.session_id, p.zone, p.ts, p.seq,
           (SELECT min((n.ts, n.seq)) FROM places n
            WHERE n.session_id = p.session_id AND n.place > p.place
              AND (n.event = 'PLAYER_LOGOUT' OR n.zone IS DISTINCT FROM p.zone)) AS run_end
    FROM places p
    WHERE p.event != 'PLAYER_LOGOUT' AND (p.place = 1 OR p.zone IS DISTINCT FROM p.zone_before)
      AND p.zone IN (SELECT zone_name FROM zone_catalog WHERE zone_type = 'dungeon')
),
steps AS (
    SELECT k.session_id, d.ts, d.seq, 'elite' AS step FROM kills k JOIN dedup d USING (event_id) WHERE k.is_elite
    UNION ALL
    SELECT l.session_id, d.ts, d.seq, 'loot' FROM ({_LOOT_PARSE.format(source='sess')}) l JOIN dedup d USING (event_id)
    WHERE l.is_loot
),
in_time AS (
    SELECT r.event_id, s.* FROM runs r JOIN steps s ON s.session_id = r.session_id
     AND (s.ts, s.seq) > (r.ts, r.seq) AND (s.ts, s.seq) < r.run_end AND s.ts <= r.ts + INTERVAL 600 SECOND
)
SELECT zone AS dungeon_name, count(*) AS runs,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM in_time k WHERE k.event_id = r.event_id AND k.step = 'elite')) AS elite_runs,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM in_time k JOIN in_time l USING (event_id)
            WHERE k.event_id = r.event_id AND k.step = 'elite' AND l.step = 'loot' AND (l.ts, l.seq) > (k.ts, k.seq))) AS loot_runs
FROM runs r GROUP BY zone
"""
