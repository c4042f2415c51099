"""Reference SQL (DuckDB dialect) for the session history, record versions and monthly refreshes."""

from questline.operators.events_sql import SESSION_RECORDS
from questline.operators.progress_sql import RECOVERED_SESSIONS
from questline.operators.records_sql import CURRENT_RECORDS_CTE

_COLUMNS = """character, date, {place} AS place, sessionDuration AS session_duration, startLevel AS start_level,
       levelsGained AS levels_gained, questsTurnedIn AS quests_turned_in, kills, eliteKills AS elite_kills,
       CAST(itemsLooted AS BIGINT) AS items_looted, goldEarned AS gold_earned, goldSpent AS gold_spent"""

SESSION_HISTORY = f"""
WITH {CURRENT_RECORDS_CTE.strip()},
every AS (
    SELECT {_COLUMNS.format(place=1)} FROM current
    UNION ALL SELECT {_COLUMNS.format(place=2)} FROM ({SESSION_RECORDS})
    UNION ALL SELECT character, date, 3, session_duration, start_level, levels_gained, quests_turned_in,
                     kills, elite_kills, items_looted, gold_earned, gold_spent FROM ({RECOVERED_SESSIONS})
)
SELECT character, date, ['saved', 'closed', 'recovered'][place] AS origin, * EXCLUDE (character, date, place) FROM every
QUALIFY row_number() OVER (PARTITION BY character, date ORDER BY place) = 1
"""

RECORD_VERSIONS = """
WITH keyed AS (
    SELECT *, [CAST(x AS VARCHAR) FOR x IN [struct_pack(
               a := kills, b := eliteKills, c := goldEarned, d := goldSpent, e := goldNetChange, f := startLevel,
               g := levelsGained, h := questsTurnedIn, i := itemsLooted, j := herbGathering, k := alchemyCreations,
               l := sessionDuration, m := jumpCount, n := list_sort(map_entries(spellCombatCount)),
               o := list_sort(map_entries(spellProfessionCount)), p := list_sort(map_entries(zoneDurations)),
               q := list_sort(map_entries(zonesVisited)))]][1] AS saved
    FROM session_records WHERE character IS NOT NULL AND date IS NOT NULL
),
times AS (
    SELECT character, date, ingested_at, list_sort(list(DISTINCT saved)) AS values_then,
           first({'k': kills, 's': sessionDuration} ORDER BY kills DESC NULLS LAST, sessionDuration DESC NULLS LAST) AS best
    FROM keyed GROUP BY character, date, ingested_at
),
changed AS (
    SELECT * FROM times
    QUALIFY values_then IS DISTINCT FROM lag(values_then) OVER (PARTITION BY character, date ORDER BY ingested_at)
)
SELECT character, date, row_number() OVER w AS version, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to,
       best.k AS kills, best.s AS session_duration
FROM changed WINDOW w AS (PARTITION BY character, date ORDER BY ingested_at)
"""

MONTHLY_REFRESHES = """
WITH months AS (SELECT DISTINCT date_trunc('month', ingested_at) AS m FROM session_records)
SELECT CAST(m AS DATE) AS month,
       (SELECT count(DISTINCT (character, date)) FROM session_records
        WHERE character IS NOT NULL AND date IS NOT NULL AND ingested_at < m + INTERVAL 1 MONTH) AS session_rows,
       m = max(m) OVER () AS kept
FROM months
"""
