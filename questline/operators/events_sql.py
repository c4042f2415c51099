"""Reference SQL (DuckDB dialect) for the event-log operators.

``game_events`` and ``spell_catalog`` are registered as views under their own
names.  ``dedup`` keeps the earliest-received copy of each event id;
``sessions`` pairs each login with the next marker when that marker is a
logout; ``sess`` holds the events inside those sessions.
"""

DEDUP_CTE = """
dedup AS (
    SELECT * FROM game_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)"""

SESSIONS_CTE = f"""
{DEDUP_CTE.strip()},
markers AS (
    SELECT event_id, character, ts, seq, event, level, zone, money_copper,
           lead(event) OVER w AS n_event, lead(ts) OVER w AS n_ts,
           lead(seq) OVER w AS n_seq, lead(money_copper) OVER w AS n_money
    FROM dedup WHERE event IN ('PLAYER_LOGIN', 'PLAYER_LOGOUT')
    WINDOW w AS (PARTITION BY character ORDER BY ts, seq)
),
sessions AS (
    SELECT event_id AS session_id, character, ts AS session_start, seq AS start_seq,
           n_ts AS session_end, n_seq AS end_seq, level AS start_level,
           money_copper AS login_money, n_money AS logout_money
    FROM markers WHERE event = 'PLAYER_LOGIN' AND n_event = 'PLAYER_LOGOUT'
),
sess AS (
    SELECT d.*, s.session_id, s.session_start
    FROM dedup d JOIN sessions s ON d.character = s.character
     AND (d.ts > s.session_start OR (d.ts = s.session_start AND d.seq >= s.start_seq))
     AND (d.ts < s.session_end OR (d.ts = s.session_end AND d.seq <= s.end_seq))
)"""

OWN_KILL = (
    "event = 'COMBAT_LOG_EVENT_UNFILTERED' AND subevent = 'PARTY_KILL' AND source_guid = player_guid"
)
OWN_CAST = (
    "event = 'COMBAT_LOG_EVENT_UNFILTERED' AND subevent = 'SPELL_CAST_SUCCESS' AND source_name = character"
)
COMBAT_SPELL_LIST = (
    "('Shadow Bolt', 'Summon Imp', 'Summon Voidwalker', 'Summon Succubus', "
    "'Summon Felhunter', 'Create Healthstone')"
)


def whole_seconds(start: str, end: str) -> str:
    return f"CAST(epoch(date_trunc('second', {end})) - epoch(date_trunc('second', {start})) AS BIGINT)"


SCAN_SUBSCRIBED_EVENTS = """
SELECT event_id, character, ts, seq, event FROM game_events
WHERE event IN ('PLAYER_LOGIN', 'PLAYER_MONEY', 'PLAYER_LEVEL_UP', 'QUEST_TURNED_IN',
                'CHAT_MSG_LOOT', 'COMBAT_LOG_EVENT_UNFILTERED', 'UNIT_SPELLCAST_SUCCEEDED',
                'ZONE_CHANGED_NEW_AREA', 'PLAYER_LOGOUT', 'TARGET_CHANGED', 'FALL_SAMPLE')
"""

DEDUPE_EVENTS = f"""
WITH {DEDUP_CTE.strip()}
SELECT event_id, character, ts, seq, event, received_at FROM dedup
"""

SESSIONIZE_EVENTS = f"""
WITH {SESSIONS_CTE.strip()}
SELECT event_id, character, session_start, ts, seq, event FROM sess
"""

OWN_EVENTS_FILTER = f"""
WITH {DEDUP_CTE.strip()}
SELECT event_id, character, event, subevent FROM dedup
WHERE ({OWN_CAST}) OR ({OWN_KILL}) OR (event = 'UNIT_SPELLCAST_SUCCEEDED' AND unit = 'player')
"""

RESOLVE_SPELL_NAMES = f"""
WITH {DEDUP_CTE.strip()}
SELECT d.event_id, d.character, d.ts, d.spell_id, c.spell_name
FROM dedup d JOIN spell_catalog c ON d.spell_id = c.spell_id
WHERE d.event = 'UNIT_SPELLCAST_SUCCEEDED' AND d.unit = 'player' AND c.spell_name IN ('Herb Gathering')
"""

_KILL_PARTS = f"""
held AS (
    SELECT *, last_value(CASE WHEN event = 'TARGET_CHANGED'
                              THEN struct_pack(g := target_guid, c := target_class) END IGNORE NULLS)
              OVER (PARTITION BY session_id ORDER BY ts, seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS h
    FROM sess WHERE event = 'TARGET_CHANGED' OR ({OWN_KILL})
),
kills AS (
    SELECT event_id, session_id, character, session_start, h.g AS target_guid,
           CASE WHEN h.g IS NOT NULL THEN h.c END AS target_class,
           coalesce(h.g = dest_guid AND h.c IN ('elite', 'rareelite'), false) AS is_elite
    FROM held WHERE {OWN_KILL}
),
kill_counts AS (
    SELECT s.session_id, s.character, s.session_start,
           CAST(count(k.event_id) AS INT) AS kills,
           CAST(count(k.event_id) FILTER (WHERE k.is_elite) AS INT) AS elite_kills
    FROM sessions s LEFT JOIN kills k ON s.session_id = k.session_id
    GROUP BY s.session_id, s.character, s.session_start
)"""
_KILLS_CTE = f"{SESSIONS_CTE.strip()},\n{_KILL_PARTS.strip()}"

KILL_TARGET_ASOF = f"""
WITH {_KILLS_CTE.strip()}
SELECT event_id, character, session_start, target_guid, target_class, is_elite FROM kills
"""

SESSION_KILL_COUNTS = f"""
WITH {_KILLS_CTE.strip()}
SELECT character, session_start, kills, elite_kills FROM kill_counts
"""

SESSION_BOUNDS = f"""
WITH {SESSIONS_CTE.strip()}
SELECT character, session_start, strftime(session_start, '%Y-%m-%d %H:%M:%S') AS date,
       start_level, {whole_seconds('session_start', 'session_end')} AS session_duration
FROM sessions
"""

SESSION_PROGRESS_COUNTS = f"""
WITH {SESSIONS_CTE.strip()}
SELECT character, session_start,
       CAST(count(*) FILTER (WHERE event = 'PLAYER_LEVEL_UP') AS INT) AS levels_gained,
       CAST(count(*) FILTER (WHERE event = 'QUEST_TURNED_IN') AS INT) AS quests_turned_in
FROM sess GROUP BY session_id, character, session_start
"""

_LOOT_PARSE = """
SELECT event_id, character, session_id, item_name,
       CAST(coalesce(try_cast(nullif(regexp_extract(message, 'x(\\d+)', 1), '') AS INT),
                     try_cast(nullif(regexp_extract(message, '(\\d+)\\s*\\[', 1), '') AS INT), 1) AS INT) AS quantity,
       coalesce(contains(message, 'You receive loot:')
                OR coalesce(contains(message, character || ' receives loot'), false), false) AS is_loot,
       coalesce(contains(message, 'You create:'), false) AS is_craft,
       CAST(coalesce(contains(item_name, 'Flask'), false) AS INT)
         + CAST(coalesce(contains(item_name, 'Elixir'), false) AS INT)
         + CAST(coalesce(contains(item_name, 'Potion'), false) AS INT) AS keyword_hits
FROM (
    SELECT *, CASE WHEN regexp_matches(message, '\\[[^\\]]*\\]')
                   THEN regexp_extract(message, '\\[([^\\]]*)\\]', 1) END AS item_name
    FROM {source} WHERE event = 'CHAT_MSG_LOOT'
)"""

LOOT_MESSAGE_PARSE = f"""
WITH {DEDUP_CTE.strip()}, src AS (SELECT *, NULL AS session_id FROM dedup)
SELECT event_id, character, item_name, quantity, is_loot, is_craft, keyword_hits
FROM ({_LOOT_PARSE.format(source='src')})
"""

SESSION_LOOT_COUNTS = f"""
WITH {SESSIONS_CTE.strip()},
parsed AS ({_LOOT_PARSE.format(source='sess')})
SELECT s.character, s.session_start,
       CAST(coalesce(sum(p.quantity) FILTER (WHERE p.is_loot), 0) AS BIGINT) AS items_looted,
       CAST(coalesce(sum(p.quantity * p.keyword_hits) FILTER (WHERE p.is_craft), 0) AS BIGINT) AS alchemy_creations
FROM sessions s LEFT JOIN parsed p ON s.session_id = p.session_id
GROUP BY s.session_id, s.character, s.session_start
"""

TOP_LOOTED_ITEMS = f"""
WITH {DEDUP_CTE.strip()}, src AS (SELECT *, NULL AS session_id FROM dedup),
parsed AS ({_LOOT_PARSE.format(source='src')}),
totals AS (
    SELECT item_name, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM parsed WHERE is_loot AND item_name IS NOT NULL GROUP BY item_name
)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, item_name) AS INT) AS rank,
       item_name, total_quantity
FROM totals ORDER BY total_quantity DESC, item_name LIMIT 10
"""

COMBAT_SPELL_MAP = f"""
WITH {SESSIONS_CTE.strip()}
SELECT character, session_start, spell_name, CAST(count(*) AS INT) AS cast_count
FROM sess WHERE {OWN_CAST} AND spell_name IN {COMBAT_SPELL_LIST}
GROUP BY session_id, character, session_start, spell_name
"""

PROFESSION_SPELL_MAP = f"""
WITH {SESSIONS_CTE.strip()},
per_spell AS (
    SELECT s.session_id, s.character, s.session_start, c.spell_name, CAST(count(*) AS INT) AS cast_count
    FROM sess s JOIN spell_catalog c ON s.spell_id = c.spell_id
    WHERE s.event = 'UNIT_SPELLCAST_SUCCEEDED' AND s.unit = 'player' AND c.spell_name IN ('Herb Gathering')
    GROUP BY s.session_id, s.character, s.session_start, c.spell_name
)
SELECT character, session_start, spell_name, cast_count,
       CAST(sum(cast_count) OVER (PARTITION BY session_id) AS INT) AS herb_gathering
FROM per_spell
"""

_DELTA_PARTS = """
chain AS (
    SELECT event_id, session_id, character, session_start, event,
           money_copper - lag(money_copper) OVER (PARTITION BY session_id ORDER BY ts, seq) AS delta_copper
    FROM sess
    WHERE event = 'PLAYER_LOGIN' OR (event = 'PLAYER_MONEY' AND money_copper IS NOT NULL)
),
deltas AS (SELECT * FROM chain WHERE event = 'PLAYER_MONEY')"""
_DELTAS_CTE = f"{SESSIONS_CTE.strip()},\n{_DELTA_PARTS.strip()}"

BALANCE_DELTAS = f"""
WITH {_DELTAS_CTE.strip()}
SELECT event_id, character, session_start, delta_copper FROM deltas
"""

SESSION_GOLD_FLOWS = f"""
WITH {_DELTAS_CTE.strip()},
per AS (
    SELECT session_id,
           sum(CASE WHEN delta_copper > 0 THEN delta_copper ELSE 0 END) AS earned,
           sum(CASE WHEN delta_copper < 0 THEN -delta_copper ELSE 0 END) AS spent
    FROM deltas GROUP BY session_id
)
SELECT s.character, s.session_start,
       coalesce(p.earned, 0) / 10000.0 AS gold_earned,
       coalesce(p.spent, 0) / 10000.0 AS gold_spent,
       (s.logout_money - s.login_money) / 10000.0 AS gold_net_change
FROM sessions s LEFT JOIN per p ON s.session_id = p.session_id
"""

_INTERVAL_PARTS = f"""
steps AS (
    SELECT event_id, session_id, character, session_start, event, zone, ts,
           lead(event) OVER w AS n_event, lead(ts) OVER w AS n_ts
    FROM sess WHERE event IN ('PLAYER_LOGIN', 'ZONE_CHANGED_NEW_AREA', 'PLAYER_LOGOUT')
    WINDOW w AS (PARTITION BY session_id ORDER BY ts, seq)
),
intervals AS (
    SELECT event_id, session_id, character, session_start, zone,
           {whole_seconds('ts', 'n_ts')} AS seconds
    FROM steps
    WHERE event <> 'PLAYER_LOGOUT' AND n_event IS NOT NULL
      AND CASE WHEN n_event = 'PLAYER_LOGOUT' THEN zone IS NOT NULL
               ELSE zone IS NOT NULL AND zone <> '' END
)"""
_INTERVALS_CTE = f"{SESSIONS_CTE.strip()},\n{_INTERVAL_PARTS.strip()}"

ZONE_INTERVALS = f"""
WITH {_INTERVALS_CTE.strip()}
SELECT event_id, character, session_start, zone, seconds FROM intervals
"""

SESSION_ZONE_MAPS = f"""
WITH {_INTERVALS_CTE.strip()},
secs AS (
    SELECT session_id, character, session_start, zone, sum(seconds) AS seconds
    FROM intervals GROUP BY ALL
),
entered AS (
    SELECT DISTINCT session_id, character, session_start, zone FROM sess
    WHERE event = 'ZONE_CHANGED_NEW_AREA' AND zone IS NOT NULL AND zone <> ''
)
SELECT coalesce(a.character, b.character) AS character,
       coalesce(a.session_start, b.session_start) AS session_start,
       coalesce(a.zone, b.zone) AS zone, a.seconds,
       b.zone IS NOT NULL AS visited
FROM secs a FULL OUTER JOIN entered b ON a.session_id = b.session_id AND a.zone = b.zone
"""

ZONE_TRANSITION_COUNTS = f"""
WITH {SESSIONS_CTE.strip()},
moves AS (
    SELECT zone AS from_zone, lead(zone) OVER (PARTITION BY session_id ORDER BY ts, seq) AS to_zone
    FROM sess WHERE event IN ('PLAYER_LOGIN', 'ZONE_CHANGED_NEW_AREA')
)
SELECT from_zone, to_zone, count(*) AS moves FROM moves
WHERE from_zone IS NOT NULL AND to_zone IS NOT NULL AND from_zone <> '' AND to_zone <> ''
  AND from_zone <> to_zone
GROUP BY from_zone, to_zone
"""

LATE_EVENT_AUDIT = f"""
WITH {DEDUP_CTE.strip()}
SELECT CAST(ts AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600000000) AS late_events,
       CAST(trunc(max(epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM dedup GROUP BY CAST(ts AS DATE)
"""

UNCLOSED_SESSION_AUDIT = f"""
WITH {SESSIONS_CTE.strip()},
logins AS (SELECT character, count(*) AS logins FROM dedup WHERE event = 'PLAYER_LOGIN' GROUP BY character),
closed AS (SELECT character, count(*) AS closed FROM sessions GROUP BY character)
SELECT l.character, l.logins, coalesce(c.closed, 0) AS closed_sessions,
       l.logins - coalesce(c.closed, 0) AS unclosed
FROM logins l LEFT JOIN closed c ON l.character = c.character
"""

DAILY_ACTIVITY_ROLLUP = f"""
WITH {_KILLS_CTE.strip()}
SELECT CAST(s.session_start AS DATE) AS day, count(DISTINCT s.character) AS active_characters,
       count(*) AS sessions,
       CAST(sum({whole_seconds('s.session_start', 's.session_end')}) AS BIGINT) AS play_seconds,
       CAST(coalesce(sum(k.kills), 0) AS BIGINT) AS kills
FROM sessions s LEFT JOIN kill_counts k ON s.session_id = k.session_id
GROUP BY CAST(s.session_start AS DATE)
"""

KILL_LEADERBOARD = f"""
WITH {_KILLS_CTE.strip()},
monthly AS (
    SELECT strftime(session_start, '%Y-%m') AS month, character, CAST(sum(kills) AS BIGINT) AS kills
    FROM kill_counts GROUP BY ALL
)
SELECT month, CAST(rank AS INT) AS rank, character, kills FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY kills DESC, character) AS rank FROM monthly
) WHERE rank <= 5
"""

HOURLY_EVENT_COUNTS = f"""
WITH {DEDUP_CTE.strip()}
SELECT date_trunc('hour', ts) AS hour, event, count(*) AS events
FROM dedup GROUP BY date_trunc('hour', ts), event
"""

APPENDED_SESSIONS = f"""
WITH {SESSIONS_CTE.strip()}
SELECT DISTINCT ON (character, strftime(session_start, '%Y-%m-%d %H:%M:%S'))
       character, strftime(session_start, '%Y-%m-%d %H:%M:%S') AS date,
       {whole_seconds('session_start', 'session_end')} AS sessionDuration
FROM sessions
"""

# The sampler walks each session's samples in order, carrying the last kept
# time: a sample is kept when it is more than 0.1 s (100,000 us) after it.
_THROTTLE_PARTS = """
samples AS (
    SELECT session_id, character, session_start, event_id, ts, is_falling, epoch_us(ts) AS us,
           row_number() OVER (PARTITION BY session_id ORDER BY ts, seq) AS n
    FROM sess WHERE event = 'FALL_SAMPLE'
),
walk(session_id, n, last_us, kept) AS (
    SELECT session_id, 0, epoch_us(session_start), false FROM sessions
    UNION ALL
    SELECT w.session_id, x.n,
           CASE WHEN x.us - w.last_us > 100000 THEN x.us ELSE w.last_us END,
           x.us - w.last_us > 100000
    FROM walk w JOIN samples x ON x.session_id = w.session_id AND x.n = w.n + 1
),
kept AS (
    SELECT x.* FROM walk w JOIN samples x ON x.session_id = w.session_id AND x.n = w.n
    WHERE w.kept
)"""
_THROTTLE_CTE = f"{SESSIONS_CTE.strip()},\n{_THROTTLE_PARTS.strip()}"

THROTTLE_FALL_SAMPLES = f"""
WITH RECURSIVE {_THROTTLE_CTE.strip()}
SELECT event_id, character, session_start, ts, is_falling FROM kept
"""

SESSION_JUMP_COUNTS = f"""
WITH RECURSIVE {_THROTTLE_CTE.strip()},
edges AS (
    SELECT session_id,
           coalesce(is_falling, false)
             AND NOT coalesce(lag(coalesce(is_falling, false)) OVER (PARTITION BY session_id ORDER BY n), false)
             AS jump
    FROM kept
)
SELECT s.character, s.session_start, CAST(count(*) FILTER (WHERE e.jump) AS BIGINT) AS jump_count
FROM sessions s LEFT JOIN edges e ON s.session_id = e.session_id
GROUP BY s.session_id, s.character, s.session_start
"""

# The full saved record of every closed session, from the same parts.
SESSION_RECORDS = f"""
WITH RECURSIVE {SESSIONS_CTE.strip()},
{_KILL_PARTS.strip()},
{_DELTA_PARTS.strip()},
{_INTERVAL_PARTS.strip()},
{_THROTTLE_PARTS.strip()},
parsed AS ({_LOOT_PARSE.format(source='sess')}),
progress AS (
    SELECT session_id,
           CAST(count(*) FILTER (WHERE event = 'PLAYER_LEVEL_UP') AS INT) AS levels,
           CAST(count(*) FILTER (WHERE event = 'QUEST_TURNED_IN') AS INT) AS quests
    FROM sess GROUP BY session_id
),
loot AS (
    SELECT session_id,
           CAST(coalesce(sum(quantity) FILTER (WHERE is_loot), 0) AS INT) AS looted,
           CAST(coalesce(sum(quantity * keyword_hits) FILTER (WHERE is_craft), 0) AS INT) AS crafted
    FROM parsed GROUP BY session_id
),
gold AS (
    SELECT session_id,
           sum(CASE WHEN delta_copper > 0 THEN delta_copper ELSE 0 END) AS earned,
           sum(CASE WHEN delta_copper < 0 THEN -delta_copper ELSE 0 END) AS spent
    FROM deltas GROUP BY session_id
),
combat AS (
    SELECT session_id, map_from_entries(list(struct_pack(k := spell_name, v := n))) AS m
    FROM (SELECT session_id, spell_name, CAST(count(*) AS INT) AS n FROM sess
          WHERE {OWN_CAST} AND spell_name IN {COMBAT_SPELL_LIST} GROUP BY ALL)
    GROUP BY session_id
),
profession AS (
    SELECT session_id, map_from_entries(list(struct_pack(k := spell_name, v := n))) AS m,
           CAST(sum(n) AS INT) AS total
    FROM (SELECT s.session_id, c.spell_name, CAST(count(*) AS INT) AS n
          FROM sess s JOIN spell_catalog c ON s.spell_id = c.spell_id
          WHERE s.event = 'UNIT_SPELLCAST_SUCCEEDED' AND s.unit = 'player'
            AND c.spell_name IN ('Herb Gathering')
          GROUP BY ALL)
    GROUP BY session_id
),
zone_time AS (
    SELECT session_id, map_from_entries(list(struct_pack(k := zone, v := seconds))) AS m
    FROM (SELECT session_id, zone, sum(seconds) AS seconds FROM intervals GROUP BY ALL)
    GROUP BY session_id
),
zone_seen AS (
    SELECT session_id, map_from_entries(list(struct_pack(k := zone, v := true))) AS m
    FROM (SELECT DISTINCT session_id, zone FROM sess
          WHERE event = 'ZONE_CHANGED_NEW_AREA' AND zone IS NOT NULL AND zone <> '')
    GROUP BY session_id
),
jumps AS (
    SELECT session_id, count(*) FILTER (WHERE jump) AS n FROM (
        SELECT session_id,
               coalesce(is_falling, false)
                 AND NOT coalesce(lag(coalesce(is_falling, false)) OVER (PARTITION BY session_id ORDER BY n), false)
                 AS jump
        FROM kept)
    GROUP BY session_id
)
SELECT strftime(s.session_start, '%Y-%m-%d %H:%M:%S') AS date, s.character,
       coalesce(k.kills, 0) AS kills, coalesce(k.elite_kills, 0) AS eliteKills,
       coalesce(g.earned, 0) / 10000.0 AS goldEarned, coalesce(g.spent, 0) / 10000.0 AS goldSpent,
       (s.logout_money - s.login_money) / 10000.0 AS goldNetChange,
       s.start_level AS startLevel,
       coalesce(p.levels, 0) AS levelsGained, coalesce(p.quests, 0) AS questsTurnedIn,
       coalesce(l.looted, 0) AS itemsLooted,
       coalesce(c.m, MAP {{}}) AS spellCombatCount,
       coalesce(pr.m, MAP {{}}) AS spellProfessionCount,
       coalesce(pr.total, 0) AS herbGathering,
       coalesce(l.crafted, 0) AS alchemyCreations,
       coalesce(zs.m, MAP {{}}) AS zonesVisited,
       coalesce(zt.m, MAP {{}}) AS zoneDurations,
       {whole_seconds('s.session_start', 's.session_end')} AS sessionDuration,
       CAST(coalesce(j.n, 0) AS BIGINT) AS jumpCount
FROM sessions s
LEFT JOIN kill_counts k ON s.session_id = k.session_id
LEFT JOIN gold g ON s.session_id = g.session_id
LEFT JOIN progress p ON s.session_id = p.session_id
LEFT JOIN loot l ON s.session_id = l.session_id
LEFT JOIN combat c ON s.session_id = c.session_id
LEFT JOIN profession pr ON s.session_id = pr.session_id
LEFT JOIN zone_time zt ON s.session_id = zt.session_id
LEFT JOIN zone_seen zs ON s.session_id = zs.session_id
LEFT JOIN jumps j ON s.session_id = j.session_id
"""
