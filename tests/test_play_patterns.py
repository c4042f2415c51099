"""Progress, presence and patterns over a small made-up event log, and against plain loops."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from questline import jobs
from questline.operators import habits, patterns, presence
from questline.schemas import GAME_EVENTS, SPELL_CATALOG, ZONE_CATALOG

START = dt.datetime(2025, 11, 3, 12)
ELITE = {"target_guid": "boss", "target_class": "elite"}


def write_log(spark, folder, rows):
    """Rows of (character, minutes after the start, event, other values) as the tables of a log."""
    log = []
    for number, (character, minutes, event, values) in enumerate(rows):
        at = START + dt.timedelta(minutes=minutes)
        row = dict.fromkeys(GAME_EVENTS.fieldNames()) | {
            "event_id": number, "character": character, "ts": at, "seq": number, "event": event, "received_at": at
        }
        log.append(row | values)
    spark.createDataFrame(log + log[:3], GAME_EVENTS).write.parquet(f"{folder}/game_events.parquet")
    zones = [(1, "Vale", "zone", 1, 9), (2, "Crypt", "dungeon", 5, 9)]
    spark.createDataFrame(zones, ZONE_CATALOG).write.parquet(f"{folder}/zone_catalog.parquet")
    spark.createDataFrame([], SPELL_CATALOG).write.parquet(f"{folder}/spell_catalog.parquet")
    return folder


def kill(guid):
    return {"subevent": "PARTY_KILL", "source_guid": "me", "player_guid": "me", "dest_guid": guid}


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    day = 24 * 60
    loot = {"message": "You receive loot: [Cloth]x2."}
    rows = [
        ("Ann", 0, "PLAYER_LOGIN", {"level": 4, "zone": "Vale", "money_copper": 100}),
        ("Ann", 5, "PLAYER_LEVEL_UP", {"level": 5}),
        ("Ann", 10, "ZONE_CHANGED_NEW_AREA", {"zone": "Crypt"}),
        ("Ann", 11, "CHAT_MSG_LOOT", loot),
        ("Ann", 12, "TARGET_CHANGED", ELITE),
        ("Ann", 13, "COMBAT_LOG_EVENT_UNFILTERED", kill("boss")),
        ("Ann", 20, "CHAT_MSG_LOOT", loot),
        ("Ann", 21, "COMBAT_LOG_EVENT_UNFILTERED", kill("rat")),
        ("Ann", 30, "ZONE_CHANGED_NEW_AREA", {"zone": "Vale"}),
        ("Ann", 40, "PLAYER_LOGOUT", {"money_copper": 100}),
        ("Bob", 30, "PLAYER_LOGIN", {"level": 7, "zone": "Crypt", "money_copper": 0}),
        ("Bob", 35, "PLAYER_MONEY", {"money_copper": 20_000}),
        ("Bob", 36, "CHAT_MSG_LOOT", loot),
        ("Bob", 3 * day, "PLAYER_LOGIN", {"level": 7, "zone": "Vale", "money_copper": 20_000}),
        ("Bob", 3 * day + 10, "PLAYER_LOGOUT", {"money_copper": 20_000}),
        ("Ann", 2 * day + 41, "PLAYER_LOGIN", {"level": 5, "zone": "Vale", "money_copper": 100}),
        ("Ann", 2 * day + 50, "PLAYER_LEVEL_UP", {"level": 6}),
        ("Ann", 2 * day + 60, "PLAYER_LOGOUT", {"money_copper": 100}),
        ("Cat", 35, "PLAYER_LOGIN", {"level": 1, "zone": "Vale", "money_copper": 0}),
        ("Cat", 40, "PLAYER_LOGOUT", {"money_copper": 0}),
        ("Cat", 9 * day, "BAG_UPDATE", {}),
    ]
    return write_log(spark, str(tmp_path_factory.mktemp("log")), rows)


def rows_of(frame, *columns):
    return sorted(tuple(row) for row in frame.select(*columns).collect())


def test_level_pace(spark, log):
    found = rows_of(jobs.level_pace_report(spark, log), "character", "level", "played_seconds", "level_seconds")
    assert found == [("Ann", 5, 300, None), ("Ann", 6, 2400 + 540, 2640)]


def test_dungeon_runs_and_funnel(spark, log):
    found = rows_of(jobs.dungeon_run_log(spark, log), "character", "dungeon_name", "run_number", "seconds", "kills", "elite_kills")
    assert found == [("Ann", "Crypt", 1, 1200, 2, 1)]
    for limit, funnel in ((600, (1, 1, 1)), (599, (1, 1, 0)), (180, (1, 1, 0)), (179, (1, 0, 0))):
        assert rows_of(jobs.dungeon_elite_funnel(spark, log, limit), "runs", "elite_runs", "loot_runs") == [funnel]


def test_lost_sessions_enter_the_history_once(spark, log):
    for _ in range(2):
        found = jobs.recover_lost_sessions(spark, log)
        assert rows_of(found, "character", "session_duration", "items_looted", "gold_earned") == [("Bob", 360, 2, 2.0)]
    history = jobs.history.read_sessions(spark, jobs._history(spark, log)).where("origin = 'recovered'")
    assert rows_of(history, "character", "sessionDuration", "startLevel") == [("Bob", 360, 7)]


def test_zone_peaks(spark, log):
    found = rows_of(jobs.zone_peak_population(spark, log), "zone", "peak_characters", "peak_at")
    assert found == [("Crypt", 1, START + dt.timedelta(minutes=10)), ("Vale", 2, START + dt.timedelta(minutes=35))]


def test_who_leaves_when_another_arrives_does_not_meet_them(spark):
    stays = [("Vale", 0, 5), ("Vale", 5, 9), ("Vale", 8, 9), ("Vale", 20, 30), ("Vale", 25, 40)]
    rows = [(zone, START + dt.timedelta(days=a), START + dt.timedelta(days=b)) for zone, a, b in stays]
    frame = spark.createDataFrame(rows, "zone string, entered_at timestamp_ntz, left_at timestamp_ntz")
    assert rows_of(presence.zone_peak_population(frame), "peak_characters", "peak_at") == [(2, START + dt.timedelta(days=8))]


def test_return_curve(spark, log):
    # Four closed sessions: one player is back after 2 days, three are still away when the log ends.
    assert rows_of(jobs.player_return_curve(spark, log), "day", "at_risk", "returned", "still_away") == [(2, 4, 1, 0.75)]


def test_item_sets_by_enumeration(spark):
    rng = random.Random(2)
    baskets = [set(rng.sample("abcdefgh", rng.randrange(1, 6))) for _ in range(60)]
    frame = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>")
    for share in (0.05, 0.2):
        expected = {}
        for size in range(2, 9):
            for items in itertools.combinations("abcdefgh", size):
                held = sum(set(items) <= b for b in baskets)
                if held >= share * 60 - 1e-9 and held:
                    chance = np.prod([sum(i in b for b in baskets) / 60 for i in items])
                    expected[items] = (held, held / 60, held / 60 / chance)
        found = {tuple(r["items"]): tuple(r)[1:] for r in patterns.items_looted_together(frame, share).collect()}
        assert found.keys() == expected.keys()
        assert all(found[items] == pytest.approx(expected[items]) for items in found)
    assert patterns.items_looted_together(frame.limit(0)).count() == 0


def test_routes_by_enumeration(spark):
    rng = random.Random(3)
    sessions = {i: (f"c{i % 12}", [rng.choice(["A", "B", "C", "", None]) for _ in range(rng.randrange(1, 6))]) for i in range(40)}
    rows = [
        (i, character, "ZONE_CHANGED_NEW_AREA" if place else "PLAYER_LOGIN", START, place, zone)
        for i, (character, path) in sessions.items()
        for place, zone in enumerate(path)
    ]
    sess = spark.createDataFrame(rows, "session_id long, character string, event string, ts timestamp_ntz, seq long, zone string")
    travelled = defaultdict(set)
    for character, path in sessions.values():
        path = [zone for zone in path if zone]
        for size in range(2, len(path) + 1):
            for route in itertools.combinations(path, size):
                if all(a != b for a, b in zip(route, route[1:])):
                    travelled[route].add(character)
    for share in (0.1, 0.25):
        expected = {route: (len(who), len(who) / 12) for route, who in travelled.items() if len(who) >= share * 12}
        found = patterns.frequent_zone_routes(sess, sess.select("session_id", "character").distinct(), share)
        assert {tuple(r["route"]): tuple(r)[1:] for r in found.collect()} == expected and expected


def plain_cuts(series):
    n, mean = len(series), np.mean(series)
    penalty = 3 * np.mean((series - mean) ** 2) * np.log(n)
    options = []
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            parts = np.split(series, cuts)
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * count
            options.append((round(cost, 6), count, (0, *cuts)))
    return list(min(options)[2])


def test_best_cuts_by_enumeration():
    rng = np.random.default_rng(4)
    for _ in range(60):
        n = int(rng.integers(1, 10))
        series = rng.integers(0, 4, n).astype(float) + 10 * (np.arange(n) >= rng.integers(0, 10))
        assert habits.best_cuts(series) == plain_cuts(series) == habits.best_cuts(2 * series)
    assert habits.best_cuts(np.full(50, 7.1)) == [0]
    assert habits.best_cuts(np.repeat([100.0, 5000.0, 100.0], 20)) == [0, 20, 40]


def test_habits_count_empty_weeks(spark):
    rows = [("Ann", f"2025-09-{day:02d} 10:00:00", seconds) for day, seconds in ((1, 10), (7, 20), (22, None), (29, 30))]
    rows += [("Ann", "not a time", 5), ("Bob", "2025-09-03 00:00:00", 8)]
    frame = spark.createDataFrame(rows, "character string, date string, sessionDuration long")
    found = rows_of(habits.play_habit_changes(frame), "character", "first_week", "weeks", "mean_seconds")
    assert found == [("Ann", dt.date(2025, 9, 1), 5, 12.0), ("Bob", dt.date(2025, 9, 1), 1, 8.0)]
