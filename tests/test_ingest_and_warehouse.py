"""Uploaded session files through parsing, staging, the refresh and the export.

All file bodies below are made up for the tests, including the broken ones.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from questline.operators.dimensions import dungeon_names
from questline.plans import export, refresh_run, reports, warehouse
from questline.schemas import SESSION_FILES, ZONE_CATALOG
from questline.sources import session_files as sf

GOOD = "\ufeff" + """-- saved by the client
SessionLogDB = {\r
\t{\r
\t\t["character"] = "Ann",\r
\t\t["date"] = "2025-11-16 14:31:18",\r
\t\t["kills"] = 3,\r
\t\t["goldEarned"] = 0.5,\r
\t\t["herbGathering"] = nil,\r
\t\t["sessionDuration"] = 900,\r
\t\t["zoneDurations"] = {\r
\t\t\t["Vanilshade Reach"] = 600,\r
\t\t\t["Gate: North"] = 200,\r
\t\t\t["Reach, Upper"] = 50,\r
\t\t\t["a = b"] = 1,\r
\t\t\t["Élan \\"Hollow\\""] = 2,\r
\t\t\t["Crypt"] = 30,\r
\t\t},\r
\t\t["spellCombatCount"] = {\r
\t\t\t["Shadow Bolt"] = 4,\r
\t\t},\r
\t\t["zonesVisited"] = {\r
\t\t\t["Gate: North"] = true,\r
\t\t},\r
\t}, -- [1]\r
\t{\r
\t\t["date"] = "2025-11-17 10:00:00",\r
\t\t["character"] = "Ann",\r
\t\t["sessionDuration"] = 60,\r
\t\t["spellProfessionCount"] = {\r
\t\t},\r
\t}, -- [2]\r
}\r
"""

FILES = [
    (1, "acct-1", "SessionLog.lua", GOOD),
    (2, "acct-2", "SessionLog.lua", 'SessionLogDB = {\n\t{\n\t\t["kills"] = 3,\n\t\t["zoneDur'),
    (3, "acct-3", "SessionLog.lua", ""),
    (4, "acct-4", "SessionLog.lua", "<html><head><title>502</title></head></html>"),
    (5, "acct-5", "SessionLog.lua.bak", "SessionLogDB = {\n}\n"),
]


@pytest.fixture()
def files(spark):
    rows = [(i, a, n, dt.datetime(2026, 1, i), b) for i, a, n, b in FILES]
    return spark.createDataFrame(rows, SESSION_FILES)


@pytest.fixture()
def zone_catalog(spark):
    return spark.createDataFrame([(1, "Crypt", "dungeon", 1, 60), (2, "Gate: North", "zone", 1, 60)], ZONE_CATALOG)


def test_good_awkward_and_broken_files_are_sorted(spark, files, zone_catalog):
    uploads = sf.parse_uploads(files)
    status = {r["upload_id"]: r["status"] for r in uploads.collect()}
    assert status == {1: "parsed", 2: "rejected", 3: "rejected", 4: "rejected", 5: "parsed"}
    counts = {r["upload_id"]: tuple(r)[1:] for r in sf.upload_counts(uploads, dungeon_names(zone_catalog)).collect()}
    assert counts[1] == ("parsed", 2, 6, 1, 1, 0)
    assert counts[5] == ("parsed", 0, 0, 0, 0, 0)
    assert counts[2] == ("rejected", 0, 0, 0, 0, 0)
    rejects = {r["upload_id"]: r["prefix"] for r in sf.quarantine_bad_files(uploads).collect()}
    assert set(rejects) == {2, 3, 4}
    assert rejects[4] == FILES[3][3][:100]


def test_strings_are_kept_exactly(spark, files):
    rows = sf.parse_session_files(sf.parse_uploads(files)).orderBy("record_no").collect()
    first, second = rows
    assert first["record_no"] == 1 and second["record_no"] == 2
    assert first["zoneDurations"] == {
        "Vanilshade Reach": 600,
        "Gate: North": 200,
        "Reach, Upper": 50,
        "a = b": 1,
        'Élan "Hollow"': 2,
        "Crypt": 30,
    }
    assert first["herbGathering"] is None and first["goldEarned"] == 0.5
    assert first["zonesVisited"] == {"Gate: North": True}
    assert second["spellProfessionCount"] == {} and second["zoneDurations"] is None


def test_staging_tables_keep_their_schema_when_empty(spark, zone_catalog):
    empty = spark.createDataFrame([(9, "a", "f", dt.datetime(2026, 1, 1), "SessionLogDB = {\n}\n")], SESSION_FILES)
    parsed = sf.parse_session_files(sf.parse_uploads(empty))
    tables = warehouse.staging_tables(sf.latest_sessions(parsed), zone_catalog)
    for name, df in tables.items():
        want = [(f.name, f.dataType) for f in warehouse.STAGING_SCHEMAS[name].fields]
        assert [(f.name, f.dataType) for f in df.schema.fields] == want, name
        assert df.count() == 0


def test_refresh_is_all_or_nothing(spark, scratch, files, zone_catalog):
    root = f"{scratch}/warehouse"
    parsed = sf.parse_session_files(sf.parse_uploads(files))
    current = sf.latest_sessions(parsed)
    counts = {r["table_name"]: r["row_count"] for r in warehouse.refresh_production(spark, current, zone_catalog, root, "run-1").collect()}
    assert counts == {"session_data": 2, "session_zones": 6, "session_dungeons": 1, "session_combat_spells": 1}
    assert warehouse.published_run(spark, root) == "run-1"

    tables = warehouse.production_tables(current, zone_catalog)
    broken = dict(tables)
    broken["session_dungeons"] = tables["session_dungeons"].withColumn(
        "duration_seconds", F.raise_error(F.lit("disk full"))
    )
    with pytest.raises(Exception):
        warehouse.publish_tables(spark, broken, root, "run-2")
    assert warehouse.published_run(spark, root) == "run-1"
    assert warehouse.read_production(spark, root, "session_data").count() == 2
    log = warehouse.read_log(spark, root).orderBy("logged_at").collect()
    assert [r["status"] for r in log] == ["Success", "Error"]
    assert log[1]["message"].startswith("Error: ") and log[1]["run_id"] == "run-2"

    again = warehouse.refresh_production(spark, current, zone_catalog, root, "run-3").collect()
    assert {r["table_name"]: r["row_count"] for r in again} == counts


def test_full_run_exports_reports(spark, scratch, files, zone_catalog):
    root = f"{scratch}/full"
    manifest = refresh_run.run_full_refresh(spark, files, zone_catalog, root, run_id="r1").collect()
    by_name = {r["report"]: r for r in manifest}
    assert set(by_name) == set(reports.REPORT_NAMES)
    assert by_name["session_data"]["row_count"] == 1
    back = export.read_csv(
        spark,
        by_name["zones"]["path"],
        "character_name string, zone_name string, zone_duration_seconds long, zone_duration_text string",
    ).collect()
    assert [(r["zone_name"], r["zone_duration_seconds"]) for r in back] == [("Vanilshade Reach", 600), ("Gate: North", 200)]
    backups = {r["dataset"]: r["row_count"] for r in warehouse.backup_staging(spark, f"{root}/runs/r1", f"{root}/backups/again").collect()}
    assert backups == {"Sessions": 2, "ZoneDurations": 6, "Dungeons": 1, "CombatSpells": 1, "professionSpells": 0}
    rerun = refresh_run.run_full_refresh(spark, files, zone_catalog, root, run_id="r2").collect()
    assert {r["report"]: r["row_count"] for r in rerun} == {r["report"]: r["row_count"] for r in manifest}


def test_history_upsert_keeps_the_newest_and_is_idempotent(spark, scratch):
    schema = "character string, date string, kills int, ingested_at timestamp_ntz"
    first = spark.createDataFrame(
        [("Ann", "d1", 1, dt.datetime(2025, 1, 1)), ("Ann", "d2", 2, dt.datetime(2025, 1, 1))], schema
    )
    second = spark.createDataFrame(
        [("Ann", "d1", 9, dt.datetime(2025, 2, 1)), ("Ann", "d2", 7, dt.datetime(2024, 1, 1))], schema
    )
    root = f"{scratch}/history"
    warehouse.upsert_history(spark, root, first)
    warehouse.upsert_history(spark, root, second)
    once = sorted(tuple(r) for r in warehouse.read_history(spark, root).select("date", "kills").collect())
    warehouse.upsert_history(spark, root, second)
    twice = sorted(tuple(r) for r in warehouse.read_history(spark, root).select("date", "kills").collect())
    assert once == twice == [("d1", 9), ("d2", 2)]


def test_session_log_appends_only_new_sessions(spark, scratch):
    schema = "character string, date string, sessionDuration long"
    root = f"{scratch}/log"
    a = spark.createDataFrame([("Ann", "d1", 5), ("Ann", "d2", 6)], schema)
    b = spark.createDataFrame([("Ann", "d2", 6), ("Ann", "d3", 7)], schema)
    warehouse.append_new_sessions(spark, root, a)
    warehouse.append_new_sessions(spark, root, b)
    after = warehouse.append_new_sessions(spark, root, b)
    assert sorted(r["date"] for r in after.collect()) == ["d1", "d2", "d3"]


def test_folder_of_raw_files_reads_whole_texts(spark, scratch, zone_catalog):
    import pathlib

    folder = pathlib.Path(scratch) / "uploads" / "acct-9"
    folder.mkdir(parents=True)
    (folder / "SessionLog.lua").write_text(GOOD, encoding="utf-8")
    (folder / "SessionLog.lua.bak").write_text("SessionLogDB = {\n}\n", encoding="utf-8")
    files = sf.read_session_file_folder(spark, str(folder))
    rows = {r["file_name"]: r for r in files.collect()}
    assert set(rows) == {"SessionLog.lua", "SessionLog.lua.bak"}
    assert rows["SessionLog.lua"]["body"] == GOOD and rows["SessionLog.lua"]["account_name"] == "acct-9"
    status = sorted(r["status"] for r in sf.parse_uploads(files).collect())
    assert status == ["parsed", "parsed"]


def test_declared_tables_start_empty_and_reports_register_by_name(spark, scratch, files, zone_catalog):
    root = f"{scratch}/declared"
    warehouse.create_tables(spark, root)
    assert warehouse.published_run(spark, root) == "initial"
    assert warehouse.read_production(spark, root, "session_zones").count() == 0
    current = sf.latest_sessions(sf.parse_session_files(sf.parse_uploads(files)))
    names = reports.register_reports(spark, current, zone_catalog)
    assert names == list(reports.REPORT_NAMES)
    assert spark.sql("SELECT count(*) FROM zones").first()[0] == 2
    with pytest.raises(KeyError):
        reports.report_by_name("nope", current, zone_catalog)
