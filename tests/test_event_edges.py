"""Hand-built event logs through the sessionizer and the per-session metrics.

Characters, GUIDs and chat lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from questline.config import TrackerConfig
from questline.operators import event_audits, events, sessions
from questline.schemas import GAME_EVENTS

T0 = dt.datetime(2025, 11, 16, 14, 31, 18)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(microseconds=round(seconds * 1_000_000))


class Log:
    """Builds event rows for one character in true order."""

    def __init__(self, character: str = "Ann", start_id: int = 1):
        self.character = character
        self.rows: list[dict] = []
        self.next_id = start_id

    def add(self, seconds: float, event: str, **values) -> int:
        row = {f.name: None for f in GAME_EVENTS.fields}
        eid = self.next_id
        self.next_id += 1
        row.update(
            event_id=eid,
            character=self.character,
            ts=at(seconds),
            seq=eid,
            event=event,
            received_at=at(seconds + 1),
        )
        row.update(values)
        self.rows.append(row)
        return eid


def frame(spark, *logs: Log):
    rows = [r for log in logs for r in log.rows]
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, GAME_EVENTS)


def sessionized(spark, *logs: Log):
    deduped = events.dedupe_events(frame(spark, *logs))
    found = events.closed_sessions(deduped)
    return events.sessionize(deduped, found), found


def test_session_opens_at_login_and_closes_at_first_logout(spark):
    log = Log()
    log.add(0, "QUEST_TURNED_IN")  # before any login: no session
    log.add(1, "PLAYER_LOGIN", level=10, zone="A", money_copper=100)
    log.add(2, "QUEST_TURNED_IN")
    log.add(3, "PLAYER_LOGOUT", money_copper=100)
    log.add(4, "QUEST_TURNED_IN")  # between logout and next login
    log.add(5, "PLAYER_LOGIN", level=10, zone="A", money_copper=100)  # never closed
    log.add(6, "QUEST_TURNED_IN")
    log.add(7, "PLAYER_LOGIN", level=10, zone="A", money_copper=100)
    log.add(8, "PLAYER_LOGOUT", money_copper=100)
    log.add(9, "PLAYER_LOGOUT", money_copper=100)  # second logout is outside
    sess, found = sessionized(spark, log)
    got = sorted((r["seq"], r["session_start"]) for r in sess.collect())
    assert got == [(2, at(1)), (3, at(1)), (4, at(1)), (8, at(7)), (9, at(7))]
    assert found.count() == 2


def test_redelivered_events_count_once(spark):
    log = Log()
    log.add(0, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
    quest = log.add(1, "QUEST_TURNED_IN")
    log.add(2, "PLAYER_LOGOUT", money_copper=0)
    copy = dict(log.rows[1], received_at=at(5000))
    log.rows.append(copy)
    sess, found = sessionized(spark, log)
    counts = sessions.session_progress_counts(sess, found).collect()
    assert [(r["levels_gained"], r["quests_turned_in"]) for r in counts] == [(0, 1)]
    deduped = events.dedupe_events(frame(spark, log)).filter(f"event_id = {quest}").collect()
    assert deduped[0]["received_at"] == at(2)


def test_session_bounds_truncate_each_end(spark):
    log = Log()
    log.add(0.9, "PLAYER_LOGIN", level=33, zone="A", money_copper=0)
    log.add(2.1, "PLAYER_LOGOUT", money_copper=0)
    _, found = sessionized(spark, log)
    row = sessions.session_bounds(found).collect()[0]
    assert row["session_duration"] == 2
    assert row["start_level"] == 33
    assert row["date"] == at(0.9).strftime("%Y-%m-%d %H:%M:%S")


def test_gold_flows_from_balance_changes(spark):
    log = Log()
    log.add(0, "PLAYER_LOGIN", level=1, zone="A", money_copper=100)
    log.add(1, "PLAYER_MONEY", money_copper=250)
    log.add(2, "PLAYER_MONEY", money_copper=250)
    log.add(3, "PLAYER_MONEY", money_copper=40)
    log.add(4, "PLAYER_LOGOUT", money_copper=55)
    sess, found = sessionized(spark, log)
    row = sessions.session_gold_flows(sess, found).collect()[0]
    assert row["gold_earned"] == pytest.approx(0.015)
    assert row["gold_spent"] == pytest.approx(0.021)
    assert row["gold_net_change"] == pytest.approx(-0.0045)
    deltas = sorted(r["delta_copper"] for r in sessions.balance_deltas(sess).collect())
    assert deltas == [-210, 0, 150]


def test_zone_intervals_and_visits(spark):
    log = Log()
    log.add(0, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
    log.add(10, "ZONE_CHANGED_NEW_AREA", zone="B")
    log.add(30, "ZONE_CHANGED_NEW_AREA", zone="A")
    log.add(35, "PLAYER_LOGOUT", money_copper=0)
    sess, _ = sessionized(spark, log)
    maps = {r["zone"]: (r["seconds"], r["visited"]) for r in sessions.session_zone_maps(sess).collect()}
    assert maps == {"A": (15, True), "B": (20, True)}


def test_login_zone_alone_is_timed_but_not_visited(spark):
    log = Log()
    log.add(0, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
    log.add(50, "PLAYER_LOGOUT", money_copper=0)
    sess, _ = sessionized(spark, log)
    maps = {r["zone"]: (r["seconds"], r["visited"]) for r in sessions.session_zone_maps(sess).collect()}
    assert maps == {"A": (50, False)}


def test_empty_zone_is_dropped_except_before_logout(spark):
    log = Log()
    log.add(0, "PLAYER_LOGIN", level=1, zone="", money_copper=0)
    log.add(10, "ZONE_CHANGED_NEW_AREA", zone="B")
    log.add(20, "ZONE_CHANGED_NEW_AREA", zone="")
    log.add(25, "PLAYER_LOGOUT", money_copper=0)
    sess, _ = sessionized(spark, log)
    got = sorted((r["zone"], r["seconds"]) for r in sessions.zone_intervals(sess).collect())
    assert got == [("", 5), ("B", 10)]


def test_elite_kill_needs_the_victim_to_be_the_held_target(spark):
    log = Log()
    log.add(0, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
    log.add(1, "TARGET_CHANGED", target_guid="mob-1", target_class="elite")
    log.add(2, "COMBAT_LOG_EVENT_UNFILTERED", subevent="PARTY_KILL", source_guid="me", player_guid="me", dest_guid="mob-2")
    log.add(3, "COMBAT_LOG_EVENT_UNFILTERED", subevent="PARTY_KILL", source_guid="me", player_guid="me", dest_guid="mob-1")
    log.add(4, "TARGET_CHANGED")  # target cleared
    log.add(5, "COMBAT_LOG_EVENT_UNFILTERED", subevent="PARTY_KILL", source_guid="me", player_guid="me", dest_guid="mob-1")
    log.add(6, "COMBAT_LOG_EVENT_UNFILTERED", subevent="PARTY_KILL", source_guid="pet", player_guid="me", dest_guid="mob-3")
    log.add(7, "PLAYER_LOGOUT", money_copper=0)
    sess, found = sessionized(spark, log)
    kills = sorted(
        (r["target_guid"] or "", r["is_elite"]) for r in sessions.kill_target_asof(sess).collect()
    )
    assert kills == [("", False), ("mob-1", False), ("mob-1", True)]
    counts = sessions.session_kill_counts(sess, found).collect()[0]
    assert (counts["kills"], counts["elite_kills"]) == (3, 1)


LOOT_LINES = [
    ("You receive loot: [Linen Cloth].", 1, 0),
    ("You receive loot: [Linen Cloth]x3.", 3, 0),
    ("Ann receives loot: 2 [Peacebloom].", 2, 0),
    ("Bob receives loot: [Peacebloom]x4.", 0, 0),
    ("You create: [Healing Potion]x2.", 0, 2),
    ("You create: [Elixir Potion].", 0, 2),
    ("You create: [Linen Bandage].", 0, 0),
]


def test_loot_lines(spark):
    log = Log("Ann")
    log.add(0, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
    for i, (message, _, _) in enumerate(LOOT_LINES):
        log.add(1 + i, "CHAT_MSG_LOOT", message=message)
    log.add(20, "CHAT_MSG_LOOT", message="You create: ")
    log.add(21, "CHAT_MSG_LOOT")
    log.add(30, "PLAYER_LOGOUT", money_copper=0)
    sess, found = sessionized(spark, log)
    row = sessions.session_loot_counts(sess, found).collect()[0]
    assert row["items_looted"] == sum(x[1] for x in LOOT_LINES)
    assert row["alchemy_creations"] == sum(x[2] for x in LOOT_LINES)
    parsed = {r["message"]: r for r in events.parse_loot(frame(spark, log)).collect()}
    assert parsed["You create: "]["item_name"] is None
    assert parsed["You create: "]["keyword_hits"] == 0
    assert parsed[None]["quantity"] == 1 and parsed[None]["is_loot"] is False


def throttle_by_hand(start_us: int, samples: list[int], interval_us: int) -> list[int]:
    kept, last = [], start_us
    for us in samples:
        if us - last > interval_us:
            kept.append(us)
            last = us
    return kept


def test_throttle_example(spark):
    log = Log()
    log.add(0, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
    for ms in (40, 80, 120, 160, 200, 240, 340, 341):
        log.add(ms / 1000, "FALL_SAMPLE", is_falling=True)
    log.add(5, "PLAYER_LOGOUT", money_copper=0)
    sess, found = sessionized(spark, log)
    kept = sorted(r["ts"] for r in sessions.throttle_fall_samples(sess, found).collect())
    assert kept == [at(0.12), at(0.24), at(0.341)]


def test_throttle_matches_a_plain_loop(spark):
    rng = random.Random(11)
    logs, expected = [], {}
    for c in range(4):
        log = Log(f"Char{c}", start_id=1 + 10_000 * c)
        log.add(0, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
        t, stamps = 0.0, []
        for _ in range(300):
            t += rng.choice([0.012, 0.03, 0.06, 0.09, 0.1, 0.101, 0.35, 2.0])
            stamps.append(round(t * 1_000_000))
            log.add(t, "FALL_SAMPLE", is_falling=rng.random() < 0.5)
        log.add(t + 1, "PLAYER_LOGOUT", money_copper=0)
        logs.append(log)
        expected[log.character] = throttle_by_hand(0, stamps, 100_000)
    sess, found = sessionized(spark, *logs)
    kept = sessions.throttle_fall_samples(sess, found).collect()
    got: dict[str, list[int]] = {}
    for r in kept:
        got.setdefault(r["character"], []).append(round((r["ts"] - T0).total_seconds() * 1_000_000))
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_jumps_count_rising_edges(spark):
    log = Log()
    log.add(0, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
    for i, flag in enumerate([True, True, False, True, None]):
        log.add(1 + i, "FALL_SAMPLE", is_falling=flag)
    log.add(10, "PLAYER_LOGOUT", money_copper=0)
    other = Log("Bob", start_id=100)
    other.add(0, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
    other.add(1, "PLAYER_LOGOUT", money_copper=0)
    sess, found = sessionized(spark, log, other)
    kept = sessions.throttle_fall_samples(sess, found)
    jumps = {r["character"]: r["jump_count"] for r in sessions.session_jump_counts(kept, found).collect()}
    assert jumps == {"Ann": 2, "Bob": 0}


def test_no_logout_means_no_record(spark):
    log = Log()
    log.add(0, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
    log.add(1, "QUEST_TURNED_IN")
    sess, found = sessionized(spark, log)
    assert found.count() == 0 and sess.count() == 0
    audit = event_audits.unclosed_session_audit(events.dedupe_events(frame(spark, log)), found).collect()
    assert [(r["logins"], r["closed_sessions"], r["unclosed"]) for r in audit] == [(1, 0, 1)]


def test_full_session_record(spark):
    log = Log("Ann")
    log.add(0, "PLAYER_LOGIN", level=33, zone="A", money_copper=1000)
    log.add(1, "PLAYER_LEVEL_UP", level=34)
    log.add(2, "COMBAT_LOG_EVENT_UNFILTERED", subevent="SPELL_CAST_SUCCESS", source_name="Ann", spell_name="Shadow Bolt")
    log.add(3, "COMBAT_LOG_EVENT_UNFILTERED", subevent="SPELL_CAST_SUCCESS", source_name="Bob", spell_name="Shadow Bolt")
    log.add(4, "UNIT_SPELLCAST_SUCCEEDED", unit="player", spell_id=7)
    log.add(5, "ZONE_CHANGED_NEW_AREA", zone="B")
    log.add(6, "PLAYER_MONEY", money_copper=1500)
    log.add(600, "PLAYER_LOGOUT", money_copper=1500)
    sess, found = sessionized(spark, log)
    spells = spark.createDataFrame([(7, "Herb Gathering")], "spell_id int, spell_name string")
    rec = sessions.build_session_records(sess, found, spells, TrackerConfig()).collect()[0]
    assert rec["levelsGained"] == 1 and rec["startLevel"] == 33
    assert rec["spellCombatCount"] == {"Shadow Bolt": 1}
    assert rec["spellProfessionCount"] == {"Herb Gathering": 1} and rec["herbGathering"] == 1
    assert rec["zoneDurations"] == {"A": 5, "B": 595}
    assert rec["zonesVisited"] == {"B": True}
    assert rec["sessionDuration"] == 600
    assert rec["goldEarned"] == pytest.approx(0.05) and rec["goldNetChange"] == pytest.approx(0.05)
    assert rec["kills"] == 0 and rec["jumpCount"] == 0


def test_sessions_cross_midnight_and_empty_days(spark):
    log = Log()
    day = 86400
    log.add(day - 60, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
    log.add(day + 30, "QUEST_TURNED_IN")
    log.add(day + 600, "PLAYER_LOGOUT", money_copper=0)
    log.add(3 * day, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)  # closed two days later
    log.add(5 * day + 5, "PLAYER_LOGOUT", money_copper=0)
    log.add(6 * day, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)  # followed by a login
    log.add(8 * day, "PLAYER_LOGIN", level=1, zone="A", money_copper=0)
    log.add(8 * day + 1, "PLAYER_LOGOUT", money_copper=0)
    sess, found = sessionized(spark, log)
    bounds = sorted((r["session_start"], r["session_duration"]) for r in sessions.session_bounds(found).collect())
    assert bounds == [(at(day - 60), 660), (at(3 * day), 2 * day + 5), (at(8 * day), 1)]
    assert sess.count() == 2 + 1 + 2 + 2


def test_live_session_records_equal_batch(spark, scratch):
    import datetime as _dt

    from questline.streaming import session_stream
    from questline.streaming import sources as stream_sources

    rng = random.Random(5)
    logs = []
    for c in range(3):
        log = Log(f"Char{c}", start_id=1 + 100_000 * c)
        t = 0.0
        for _ in range(3):
            log.add(t, "PLAYER_LOGIN", level=10, zone="A", money_copper=1000)
            for _ in range(30):
                t += rng.choice([1.0, 30.0, 400.0])
                kind = rng.choice(["ZONE_CHANGED_NEW_AREA", "PLAYER_MONEY", "QUEST_TURNED_IN", "FALL_SAMPLE"])
                extra = {
                    "ZONE_CHANGED_NEW_AREA": {"zone": rng.choice(["A", "B", ""])},
                    "PLAYER_MONEY": {"money_copper": rng.randint(0, 5000)},
                    "QUEST_TURNED_IN": {},
                    "FALL_SAMPLE": {"is_falling": rng.random() < 0.5},
                }[kind]
                log.add(t, kind, **extra)
            t += 10
            log.add(t, "PLAYER_LOGOUT", money_copper=rng.randint(0, 5000))
            t += 3600
        logs.append(log)
    later = Log("Late", start_id=900_000)
    later.add(2 * 86400, "QUEST_TURNED_IN")  # pushes event time past every session
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    events = frame(spark, *logs, later)
    arrival = events.withColumn("_chunk", F.ntile(3).over(Window.orderBy("received_at", "event_id")))
    chunks = [arrival.filter(F.col("_chunk") == i).drop("_chunk") for i in (1, 2, 3)]
    spells = spark.createDataFrame([(7, "Herb Gathering")], "spell_id int, spell_name string")
    root, ckpt, incoming = f"{scratch}/root", f"{scratch}/ckpt", f"{scratch}/in"
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{incoming}/part={i}")
        stream = stream_sources.folder_stream(spark, incoming, GAME_EVENTS)
        session_stream.run_session_stream(stream, spells, root, ckpt, _dt.timedelta(hours=2))
    live = session_stream.emitted_sessions(spark, root)
    sess, found = sessionized(spark, *logs, later)
    batch = sessions.build_session_records(sess, found, spells).drop("session_start")
    assert live.count() == 9
    assert sorted(map(repr, live.select(*batch.columns).collect())) == sorted(map(repr, batch.collect()))
