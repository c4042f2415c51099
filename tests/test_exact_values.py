"""Results written out by hand: upload formats, staging, exported names, history, streams over several files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from questline import jobs
from questline.config import DEFAULT
from questline.operators import records as rec
from questline.operators import sessions as ss
from questline.operators.dimensions import tracked_spells
from questline.plans import export, warehouse
from questline.schemas import GAME_EVENTS, SESSION_RECORDS
from questline.sources import session_files as sf
from questline.sources import tables
from questline.streaming import session_stream
from questline.streaming import sources as stream_sources

START = dt.datetime(2025, 9, 1, 12)


def parse(spark, body):
    row = [(1, "account", "SessionLog.lua", START, body)]
    files = spark.createDataFrame(row, "upload_id long, account_name string, file_name string, uploaded_at timestamp_ntz, body string")
    return sf.parse_uploads(files, spread=False).first()


@pytest.mark.parametrize(
    ("field", "name", "value"),
    [
        ('["zoneDurations"] = { ["X"] = nil, ["Y"] = 5 }', "zoneDurations", {"Y": 5}),
        ('["extra"] = { ["a"] = { ["b"] = { ["c"] = { ["d"] = 1, }, }, }, }', "kills", None),
        (r'''["character"] = "a\\'b"''', "character", "a\\'b"),
        (r'["character"] = "\065b\195\169\n\"q\" é"', "character", 'Abé\n"q" é'),
        ('["character"] = "tab\there"', "character", "tab\there"),
        ('["goldEarned"] = .5', "goldEarned", 0.5),
        ('["goldEarned"] = -.25', "goldEarned", -0.25),
        ('["kills"] = 3.0', "kills", 3),
        ('["kills"] = 3.', "kills", 3),
        ('["kills"] = 007', "kills", 7),
        ('["kills"] = 0', "kills", 0),
        ('["sessionDuration"] = 1e3', "sessionDuration", 1000),
        ('["kills"] = nil', "kills", None),
    ],
)
def test_upload_values(spark, field, name, value):
    # Bodies made up for this test.
    found = parse(spark, f"SessionLogDB = {{\r\n {{ {field}, }}, -- [1]\r\n}}")
    assert found["status"] == "parsed", found["reason"]
    assert found["records"][0][name] == value


def test_hostile_uploads_do_not_stop_the_others(spark):
    # Bodies made up for this test.
    escapes = r"\"\\" * 50_000
    nested = '["a"] = {' * 3_000 + "}" * 3_000
    bodies = [f'X = {{ {{ ["character"] = "{escapes}" }} }}', f"X = {{ {{ {nested} }} }}", '"' * 100_001, "X = { { } }"]
    frame = spark.createDataFrame(list(enumerate(bodies)), "upload_id long, body string")
    found = {r["upload_id"]: r for r in sf.parse_uploads(frame).collect()}
    assert [found[i]["status"] for i in range(4)] == ["parsed", "rejected", "rejected", "parsed"]
    assert found[0]["records"][0]["character"] == '"\\' * 50_000


@pytest.mark.parametrize(
    "body", ["", "X = {", "X = { { [\"a\"] = 1 }", "X = { [\"a\"] = 1 }", "X = { {,} }", "X = { { [\"a\"] 1 } }", "<html>"]
)
def test_other_texts_are_rejected(spark, body):
    assert parse(spark, body)["status"] == "rejected"


def test_staging_and_backup_hold_every_parsed_record(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    uploaded = jobs.ingest_session_files(spark, tables_dir).agg(F.sum("sessions"), F.sum("zone_rows")).first()
    backup = {r["dataset"]: r["row_count"] for r in jobs.backup_staging_snapshot(spark, tables_dir).collect()}
    assert backup[warehouse.STAGING_NAMES["sessions"]] == uploaded[0]
    assert backup[warehouse.STAGING_NAMES["zone_durations"]] == uploaded[1]


def test_exported_names_come_back_unchanged(spark, scratch):
    rows = [("Ann", " Cinderforge ", 5), ("Ann", "", 6), ("A,\"b\"", "x\\y", 7)]
    frame = spark.createDataFrame(rows, "character_name string, zone_name string, seconds long")
    export.export_csv(frame, f"{scratch}/report")
    assert sorted(map(tuple, export.read_csv(spark, f"{scratch}/report", frame.schema).collect())) == sorted(rows)


def test_sampler_on_a_long_unbroken_session(spark):
    n, step, interval = 100_000, 16_000, DEFAULT.sample_interval_micros
    start = F.lit(START).cast("timestamp_ntz")
    sess = spark.range(n).select(
        F.lit(0).cast("long").alias("session_id"),
        F.lit("Ann").alias("character"),
        start.alias("session_start"),
        F.col("id").alias("event_id"),
        (start + F.make_dt_interval(secs=(F.col("id") + 1) * step / 1e6)).alias("ts"),
        F.col("id").alias("seq"),
        ((F.col("id") / 40).cast("long") % 2 == 1).alias("is_falling"),
        F.lit("FALL_SAMPLE").alias("event"),
    )
    sessions = sess.limit(1).select("session_id", "character", "session_start", F.lit(-1).cast("long").alias("start_seq"))
    kept = ss.throttle_fall_samples(sess, sessions)
    last, expected = 0, []
    for i in range(n):
        if (i + 1) * step - last > interval:
            last = (i + 1) * step
            expected.append(i)
    assert sorted(r["event_id"] for r in kept.select("event_id").collect()) == expected
    falling = [i // 40 % 2 == 1 for i in expected]
    jumps = sum(now and not before for before, now in zip([False, *falling], falling))
    assert ss.session_jump_counts(kept, sessions).first()["jump_count"] == jumps


def test_history_with_malformed_dates(spark, scratch):
    dates = ["", "bad/date", "12:30 x", "2025-09-01 12:00:00"]
    empty = dict.fromkeys(SESSION_RECORDS.fieldNames())
    rows = [empty | {"character": "Ann", "date": d, "kills": 1, "ingested_at": START, "source_file": "f"} for d in dates]
    later = [r | {"kills": 2, "ingested_at": START + dt.timedelta(days=1)} for r in rows[:2]]
    for batch in (rows, later, later):
        history = warehouse.upsert_history(spark, f"{scratch}/history", spark.createDataFrame(batch, SESSION_RECORDS))
    assert {r["date"]: r["kills"] for r in history.collect()} == {"": 2, "bad/date": 2, "12:30 x": 1, dates[3]: 1}
    for batch in (rows, rows):
        log = warehouse.append_new_sessions(spark, f"{scratch}/log", spark.createDataFrame(batch, SESSION_RECORDS))
    assert log.count() == len(dates)


def test_empty_character_names_are_counted(spark):
    rows = [(name, {"Vale": 1}) for name in ("", "Ann", "Ann", None)]
    frame = spark.createDataFrame(rows, "character string, zoneDurations map<string,bigint>")
    assert rec.approx_distinct_characters_per_zone(frame).first()["characters"] == 2


def test_session_length_quantiles_of_a_plain_range(spark):
    frame = spark.range(1, 1001).select(F.col("id").alias("sessionDuration"))
    found = {r["quantile"]: r["seconds"] for r in rec.approx_session_length_quantiles(frame).collect()}
    assert found == {0.5: 500, 0.9: 900, 0.99: 990}


def test_live_sessions_over_interleaved_files_and_long_times(spark, data_root, scratch):
    """Every event of the table and its copy 500 days later, dealt over four files; one session stays open at each end."""
    events = tables.read_events(spark, f"{data_root}/sf0.001")
    shift = F.expr("INTERVAL 500 DAYS")
    later = events.withColumns(
        {"event_id": F.col("event_id") + 10**9, "seq": F.col("seq") + 10**9, "ts": F.col("ts") + shift, "received_at": F.col("received_at") + shift}
    )
    end = dict.fromkeys(GAME_EVENTS.fieldNames()) | {
        "event_id": -1, "character": "", "ts": START + dt.timedelta(days=900), "seq": 0
    }
    end["received_at"] = end["ts"]
    both = events.unionByName(later).unionByName(spark.createDataFrame([end], GAME_EVENTS))
    both.repartition(4, "event_id").write.parquet(f"{scratch}/tables/game_events.parquet")
    spells = tracked_spells(tables.read_spell_catalog(spark, f"{data_root}/sf0.001"), DEFAULT.profession_spells)
    stream = stream_sources.table_stream(spark, f"{scratch}/tables", "game_events")
    session_stream.run_session_stream(stream, spells, f"{scratch}/out", f"{scratch}/checkpoint", dt.timedelta(days=4))
    live = session_stream.emitted_sessions(spark, f"{scratch}/out").groupBy("character").agg(
        F.count("*"), F.sum("sessionDuration"), F.sum("kills"), F.sum("jumpCount")
    )
    batch = ss.session_bounds(jobs.ev.closed_sessions(jobs.ev.events_for(both.where("event IS NOT NULL"), [], ())))
    expected = {r[0]: (r[1], r[2]) for r in batch.groupBy("character").agg(F.count("*"), F.sum("session_duration")).collect()}
    assert {r[0]: (r[1], r[2]) for r in live.collect()} == expected


def test_open_session_is_carried_from_batch_to_batch(spark, data_root, scratch):
    def row(i, event, at, **values):
        return dict.fromkeys(GAME_EVENTS.fieldNames()) | {
            "event_id": i, "character": "Ann", "seq": i, "event": event, "ts": at, "received_at": at
        } | values

    day = dt.timedelta(days=1)
    batches = [
        [row(1, "PLAYER_LOGIN", START, level=3, money_copper=0, zone="Vale"), row(2, "PLAYER_LEVEL_UP", START + day, level=4)],
        [row(3, "QUEST_TURNED_IN", START + 300 * day)],
        [row(4, "PLAYER_LOGOUT", START + 400 * day, money_copper=5), row(5, "PLAYER_LOGIN", START + 410 * day, level=4)],
        [row(1, "PLAYER_LOGIN", START, level=3, money_copper=0, zone="Vale"), row(6, "BAG_UPDATE", START + 420 * day)],
    ]
    spells = tracked_spells(tables.read_spell_catalog(spark, f"{data_root}/sf0.001"), DEFAULT.profession_spells)
    run = session_stream.session_batch(spells, scratch, dt.timedelta(hours=6))
    for number, rows in enumerate(batches):
        for _ in range(2 if number == 2 else 1):
            run(spark.createDataFrame(rows, GAME_EVENTS), number)
    found = session_stream.emitted_sessions(spark, scratch).collect()
    assert [(r["levelsGained"], r["questsTurnedIn"], r["sessionDuration"]) for r in found] == [(1, 1, 400 * 86400)]


def test_a_wrong_clock_changes_no_other_session(spark, data_root, scratch):
    events = tables.read_events(spark, f"{data_root}/sf0.001")
    middle = events.agg(F.expr("percentile_approx(CAST(received_at AS TIMESTAMP), 0.5)")).first()[0]
    early = F.col("received_at") < F.lit(middle).cast("timestamp_ntz")
    wrong = dict.fromkeys(GAME_EVENTS.fieldNames()) | {
        "event_id": -1, "character": "Ann", "ts": dt.datetime(2099, 1, 1), "seq": 0, "event": "BAG_UPDATE", "received_at": START
    }
    last = wrong | {"event_id": -2, "character": "", "ts": dt.datetime(2100, 1, 1), "event": None, "received_at": dt.datetime(2100, 1, 1)}
    spells = tracked_spells(tables.read_spell_catalog(spark, f"{data_root}/sf0.001"), DEFAULT.profession_spells)
    run = session_stream.session_batch(spells, scratch, dt.timedelta(days=4))
    run(events.where(early).unionByName(spark.createDataFrame([wrong], GAME_EVENTS)), 0)
    run(events.where(~early), 1)
    run(spark.createDataFrame([last], GAME_EVENTS), 2)
    closed = jobs.ev.closed_sessions(jobs.ev.events_for(events, [], ()))
    assert session_stream.emitted_sessions(spark, scratch).count() == closed.count() > 50
