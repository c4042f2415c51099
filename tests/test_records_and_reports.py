"""Session records through staging text, the fact table and the five reports.

The sample session and the edge-case records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from questline.config import TrackerConfig
from questline.operators import records as rec
from questline.plans import reports
from questline.schemas import SESSION_RECORDS, ZONE_CATALOG

SAMPLE = {
    "character": "Corwen",
    "date": "2025-11-16 14:31:18",
    "kills": 112,
    "eliteKills": 0,
    "goldEarned": 6.095400000000002,
    "goldSpent": 0.8287000000000013,
    "goldNetChange": -16.4336,
    "startLevel": 33,
    "levelsGained": 1,
    "questsTurnedIn": 10,
    "itemsLooted": 175,
    "herbGathering": 15,
    "alchemyCreations": 0,
    "sessionDuration": 9314,
    "jumpCount": 1030,
    "spellCombatCount": {"Shadow Bolt": 140, "Summon Succubus": 3, "Summon Voidwalker": 2},
    "spellProfessionCount": {"Herb Gathering": 15},
    "zoneDurations": {
        "Hillsbrad Foothills": 2727,
        "Alterac Mountains": 2277,
        "Arathi Highlands": 1738,
        "Thousand Needles": 998,
        "The Barrens": 635,
        "Tirisfal Glades": 421,
        "Undercity": 289,
        "Orgrimmar": 92,
        "Durotar": 89,
        "Silverpine Forest": 47,
    },
    "zonesVisited": None,
    "source_file": "SessionLog.lua",
    "ingested_at": dt.datetime(2025, 11, 17, 9, 0, 0),
}


def records(spark, *rows):
    full = []
    for row in rows:
        base = {f.name: None for f in SESSION_RECORDS.fields}
        base.update(row)
        full.append(base)
    return spark.createDataFrame(full, SESSION_RECORDS)


def catalog(spark, dungeons=("Ragefire Chasm", "Wailing Caverns"), zones=("Durotar",)):
    rows = [(i, n, "dungeon", 1, 60) for i, n in enumerate(dungeons)]
    rows += [(100 + i, n, "zone", 1, 60) for i, n in enumerate(zones)]
    return spark.createDataFrame(rows, ZONE_CATALOG)


def test_sample_through_all_reports(spark):
    current = rec.current_records(records(spark, SAMPLE))
    zones = catalog(spark)
    r1 = reports.session_report(current).collect()
    assert len(r1) == 1
    row = r1[0]
    assert (row["adventure_day"], row["session_duration_text"]) == (1, "2h 35m")
    assert (row["monster_kills"], row["items_looted"], row["levels_gained"]) == (112, 175, 1)
    assert round(row["total_gold_earned"], 4) == 6.0954 and round(row["total_gold_spent"], 4) == 0.8287
    assert (row["shadow_bolts_casts"], row["demons_summoned"], row["herb_gathered"], row["jump_count"]) == (
        140,
        5,
        15,
        1030,
    )
    r2 = [(r["spell_name"], r["total_spell_count"]) for r in reports.combat_spell_report(current).collect()]
    assert r2 == [("Shadow Bolt", 140), ("Summon Succubus", 3), ("Summon Voidwalker", 2)]
    r3 = [(r["zone_name"], r["zone_duration_seconds"], r["zone_duration_text"]) for r in reports.zone_report(current, zones).collect()]
    assert r3 == [
        ("Hillsbrad Foothills", 2727, "0h 45m"),
        ("Alterac Mountains", 2277, "0h 37m"),
        ("Arathi Highlands", 1738, "0h 28m"),
        ("Thousand Needles", 998, "0h 16m"),
        ("The Barrens", 635, "0h 10m"),
        ("Tirisfal Glades", 421, "0h 7m"),
        ("Undercity", 289, "0h 4m"),
    ]
    assert reports.dungeon_report(current, zones).count() == 0
    r5 = reports.character_totals_report(current).collect()[0]
    assert (r5["character_level"], r5["avg_session_duration_seconds"], r5["longest_session_text"]) == (2, 9314, "2h 35m")
    assert (r5["total_demons_summoned"], r5["total_herb_gathered"], r5["total_jump_count"]) == (5, 15, 1030)


def test_named_character_reports_drop_the_character_column(spark):
    current = rec.current_records(records(spark, SAMPLE, dict(SAMPLE, character="Other")))
    one = reports.zone_report(current, catalog(spark), TrackerConfig(character="Corwen"))
    assert one.columns == ["zone_name", "zone_duration_seconds", "zone_duration_text"]
    assert one.count() == 7


def test_thresholds_are_strict(spark):
    rows = [
        dict(SAMPLE, date="2025-11-20 10:00:00", sessionDuration=480, zoneDurations={"Flyover": 180}),
        dict(SAMPLE, date="2025-11-21 10:00:00", sessionDuration=481, zoneDurations={"Flyover": 180, "Wailing Caverns": 10}),
        dict(SAMPLE, date="2025-11-22 10:00:00", sessionDuration=482, zoneDurations={}),
    ]
    current = rec.current_records(records(spark, *rows))
    durations = sorted(r["session_duration_seconds"] for r in reports.session_report(current).collect())
    assert durations == [481, 482]
    assert reports.character_totals_report(current).collect()[0]["avg_session_duration_seconds"] == 481
    assert reports.zone_report(current, catalog(spark)).count() == 0
    dungeons = reports.dungeon_report(current, catalog(spark)).collect()
    assert [(r["dungeon_name"], r["dungeon_duration_seconds"]) for r in dungeons] == [("Wailing Caverns", 10)]


def test_gold_is_masked_up_to_the_cutoff(spark):
    rows = [
        dict(SAMPLE, date="2025-11-05 00:00:00"),
        dict(SAMPLE, date="2025-11-05 00:00:01"),
    ]
    got = {
        r["session_date_time"].second: r["total_gold_earned"]
        for r in reports.session_report(rec.current_records(records(spark, *rows))).collect()
    }
    assert got[0] == 0.0 and got[1] == pytest.approx(6.0954)


def test_herb_fallback(spark):
    rows = [
        dict(SAMPLE, date="2025-12-01 10:00:00", herbGathering=None, spellProfessionCount={"Herb Gathering": 7}),
        dict(SAMPLE, date="2025-12-02 10:00:00", herbGathering=0, spellProfessionCount={"Herb Gathering": 7}),
        dict(SAMPLE, date="2025-12-03 10:00:00", herbGathering=None, spellProfessionCount={"Mining Sweep": 3}),
    ]
    current = rec.current_records(records(spark, *rows))
    herbs = {r["date"]: r["herbs"] for r in rec.herb_count_fallback(current).collect()}
    assert herbs == {"2025-12-01 10:00:00": 7, "2025-12-02 10:00:00": 0, "2025-12-03 10:00:00": 0}
    totals = reports.character_totals_report(current).collect()[0]
    assert totals["total_herb_gathered"] == 7


def test_spell_totals_null_without_spells(spark):
    rows = [
        dict(SAMPLE, date="2025-12-01 10:00:00", spellCombatCount={}),
        dict(SAMPLE, date="2025-12-02 10:00:00", spellCombatCount={"Create Healthstone": 2}),
        dict(SAMPLE, date="2025-12-03 10:00:00", spellCombatCount=None),
    ]
    fact = rec.build_session_fact(rec.current_records(records(spark, *rows))).collect()
    got = {r["session_date_time"].day: (r["shadow_bolts_casts"], r["demons_summoned"]) for r in fact}
    assert got == {1: (None, None), 2: (0, 0), 3: (None, None)}


def test_same_login_second_stays_apart(spark):
    rows = [dict(SAMPLE), dict(SAMPLE, character="Twin", spellCombatCount={"Shadow Bolt": 1})]
    totals = {r["character"]: r["shadow_bolts"] for r in rec.session_spell_totals(rec.current_records(records(spark, *rows))).collect()}
    assert totals == {"Corwen": 140, "Twin": 1}


def test_current_record_is_the_latest_revision(spark):
    later = dt.datetime(2025, 12, 1)
    rows = [dict(SAMPLE), dict(SAMPLE), dict(SAMPLE, kills=5, ingested_at=later), dict(SAMPLE, character=None)]
    current = rec.current_records(records(spark, *rows)).collect()
    assert [(r["kills"], r["ingested_at"]) for r in current] == [(5, later)]
    dedupe = rec.dedupe_session_records(records(spark, *rows)).collect()
    assert [(r["copies"], r["versions"]) for r in dedupe] == [(3, 2)]


@pytest.mark.parametrize(
    "seconds,text", [(59, "0h 0m"), (3600, "1h 0m"), (90000, "25h 0m"), (9314, "2h 35m"), (None, "h m")]
)
def test_duration_text_values(spark, seconds, text):
    df = records(spark, dict(SAMPLE, sessionDuration=seconds))
    assert rec.duration_text_format(df).collect()[0]["duration_text"] == text


def test_not_in_with_a_null_name_keeps_nothing(spark):
    zones = spark.createDataFrame([("a", "d", "X", 5)], "character string, date string, zone string, duration long")
    dungeons = spark.createDataFrame([("a", "d", None, 1)], "character string, date string, zone string, duration long")
    assert rec.zones_excluding_dungeons(zones, dungeons).count() == 0
    clean = spark.createDataFrame([("a", "d", "Y", 1)], "character string, date string, zone string, duration long")
    assert rec.zones_excluding_dungeons(zones, clean).count() == 1


def test_validation_rules(spark):
    rows = [
        dict(SAMPLE, date="2025-13-01 10:00:00"),
        dict(SAMPLE, date="2025-12-01 10:00:01", eliteKills=200),
        dict(SAMPLE, date="2025-12-01 10:00:02", zoneDurations={"A": -1}),
        dict(SAMPLE, date="2025-12-01 10:00:03", sessionDuration=10),
        dict(SAMPLE, character=None),
        dict(SAMPLE, date="2025-12-01 10:00:04", kills=None, eliteKills=None),
    ]
    violations, clean = rec.validate_session_records(records(spark, *rows))
    got = sorted((r["date"] or "", r["rule"]) for r in violations.collect())
    assert got == [
        ("2025-11-16 14:31:18", "missing_key"),
        ("2025-12-01 10:00:01", "elite_over_kills"),
        ("2025-12-01 10:00:02", "negative_value"),
        ("2025-12-01 10:00:03", "zone_time_over_session"),
        ("2025-13-01 10:00:00", "bad_date"),
    ]
    assert clean.count() == 1


ODD_KEYS = st.one_of(
    st.text(alphabet=list('ab "\\,:=é{}[]\n'), max_size=12),
    st.sampled_from(["nil", "Vanilshade Reach", "Reach, Upper", "Gate: North", "Kel'dara", ""]),
)


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(ODD_KEYS, st.integers(min_value=-(2**40), max_value=2**40), max_size=6))
def test_map_text_round_trip(spark, zones):
    df = records(spark, dict(SAMPLE, zoneDurations=zones))
    row = rec.map_text_roundtrip(df).collect()[0]
    assert row["same"] is True
    if not zones:
        assert row["zone_text"] == ""
