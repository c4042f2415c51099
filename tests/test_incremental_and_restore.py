"""Incremental loads of uploads, and production rebuilt from a backup.

The uploads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from questline import jobs
from questline.plans import incremental, refresh_run, warehouse
from questline.schemas import SESSION_FILES, ZONE_CATALOG


def record(date: str, kills: int, zone_seconds: int = 10, character: str = "Ann") -> str:
    return (
        f'{{ ["character"] = "{character}", ["date"] = "{date}", ["kills"] = {kills}, ["goldEarned"] = 0.25, '
        f'["zoneDurations"] = {{ ["Crypt"] = {zone_seconds}, ["Vale \\"High\\""] = 5 }} }},'
    )


def upload(upload_id: int, account: str, day: int, *records: str, end: str = "}") -> dict:
    return {
        "upload_id": upload_id,
        "account_name": account,
        "file_name": "SessionLog.lua",
        "body": "SessionLogDB = {" + "".join(records) + end,
        "uploaded_at": dt.datetime(2025, 11, day),
    }


@pytest.fixture()
def files(spark):
    rows = [
        upload(1, "a", 1, record("d1", 1), record("d2", 2)),
        # Broken: never compared with.
        upload(2, "a", 2, record("d1", 1), end=""),
        # d1 is there twice and its last record counts; d2 is lost; d3 is new.
        upload(3, "a", 3, record("d1", 9), record("d1", 1), record("d3", 3)),
        upload(4, "a", 3, record("d1", 1, zone_seconds=11), record("d3", 3)),
        upload(5, "b", 1),
        upload(6, "b", 2, record("d1", 1)),
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in SESSION_FILES.fields) for r in rows], SESSION_FILES)


def test_only_changes_against_the_previous_upload_are_loaded(spark, scratch, files):
    counts = incremental.load_changes(spark, files, scratch)
    assert sorted(tuple(r) for r in counts.collect()) == [
        (1, "a", None, 2, 0, 0, 0),
        (3, "a", 1, 1, 0, 1, 1),
        (4, "a", 3, 0, 1, 1, 0),
        (5, "b", None, 0, 0, 0, 0),
        (6, "b", 5, 1, 0, 0, 0),
    ]
    loaded = spark.read.parquet(f"{scratch}/sessions")
    assert sorted((r["upload_id"], r["date"], r["zoneDurations"]["Crypt"]) for r in loaded.collect()) == [
        (1, "d1", 10), (1, "d2", 10), (3, "d3", 10), (4, "d1", 11), (6, "d1", 10)
    ]


def test_backup_alone_restores_production(spark, scratch, files):
    zones = spark.createDataFrame([(1, "Crypt", "dungeon", 1, 9)], ZONE_CATALOG)
    refresh_run.ingest_uploads(spark, files, zones, scratch, "one")
    warehouse.backup_staging(spark, f"{scratch}/runs/one", f"{scratch}/backup")
    for run_id in ("two", "three"):
        restored = warehouse.restore_from_backup(spark, f"{scratch}/backup", scratch, run_id)
        rows = restored.select("character_name", "gold_earned").collect()
        assert [tuple(r) for r in rows] == [("Ann", 0.25)] * 3
        zones_back = warehouse.read_production(spark, scratch, "session_zones")
        assert sorted(r["zone_name"] for r in zones_back.collect()) == ["Crypt"] * 3 + ['Vale "High"'] * 3
        dungeons = warehouse.read_production(spark, scratch, "session_dungeons")
        assert [r["dungeon_name"] for r in dungeons.collect()] == ["Crypt"] * 3


def test_restored_sessions_are_those_uploaded(spark, sf001):
    uploaded = jobs.parse_session_files(spark, sf001).where("character IS NOT NULL AND date IS NOT NULL")
    restored = jobs.restore_from_backup(spark, sf001)
    assert restored.count() == uploaded.select("character", "date").distinct().count()
    assert restored.columns == jobs.build_session_fact(spark, sf001).columns


def test_incremental_counts_cover_each_upload(spark, sf001):
    counts = jobs.incremental_upload_load(spark, sf001)
    sessions = jobs.parse_session_files(spark, sf001).where("character IS NOT NULL AND date IS NOT NULL")
    distinct = sessions.groupBy("upload_id").agg(F.countDistinct("character", "date").alias("n"))
    keys = {r["upload_id"]: r["n"] for r in distinct.collect()}
    for row in counts.collect():
        assert row["new_sessions"] + row["changed_sessions"] + row["unchanged_sessions"] == keys.get(row["upload_id"], 0)
