"""Record versions, clean-up after refreshes, and the session history, on small made-up records."""

from __future__ import annotations

import datetime as dt

import pytest

from questline.plans import history, retention, versions, warehouse
from questline.plans.storage import folder_exists
from questline.schemas import SESSION_RECORDS, ZONE_CATALOG

DAY = dt.datetime(2025, 11, 1)


def record(date, day, **values):
    row = dict.fromkeys(SESSION_RECORDS.fieldNames()) | {"character": "Ann", "date": date, "source_file": f"f{day}"}
    return row | {"ingested_at": DAY + dt.timedelta(days=day), "kills": 1, "zoneDurations": {"Vale": 5, "Crypt": 6}} | values


def test_values_that_change_back_give_three_versions(spark, scratch):
    first = [record("a", 0), record("a", 1), record("a", 2, kills=2), record("a", 2, kills=None), record("b", 0, kills=None)]
    later = [record("a", 3), record("a", 4, zoneDurations={"Crypt": 6, "Vale": 5}), record("b", 3, zoneDurations=None), record(None, 1)]
    for rows in (first, first, first + later, later[::-1] + first):
        stored = versions.store_versions(spark, f"{scratch}/versions", spark.createDataFrame(rows, SESSION_RECORDS))
        found = sorted((r["date"], r["version"], (r["valid_from"] - DAY).days, r["kills"]) for r in stored.collect())
        if rows is first:
            assert found == [("a", 1, 0, 1), ("a", 2, 2, 2), ("b", 1, 0, None)]
    assert found == [("a", 1, 0, 1), ("a", 2, 2, 2), ("a", 3, 3, 1), ("b", 1, 0, None), ("b", 2, 3, 1)]
    then = versions.records_as_of(stored, DAY + dt.timedelta(days=2, hours=5)).collect()
    assert sorted((r["date"], r["kills"], r["zoneDurations"]["Crypt"]) for r in then) == [("a", 2, 6), ("b", None, 6)]
    assert versions.records_as_of(stored, DAY - dt.timedelta(seconds=1)).count() == 0


def test_clean_up_keeps_what_is_published(spark, scratch, monkeypatch):
    zones = spark.createDataFrame([(1, "Crypt", "dungeon", 1, 9)], ZONE_CATALOG)
    rows = [record(f"2025-11-{i + 1:02d} 10:00:00", i * 20) for i in range(5)]
    records = spark.createDataFrame(rows, SESSION_RECORDS)
    earlier = warehouse.refresh_production(spark, records, zones, scratch, "earlier").count()
    runs = retention.refresh_by_month(spark, records, zones, scratch)
    assert [count for _, _, count in runs] == [2, 4, 5] and earlier == 4
    made = [run_id for _, run_id, _ in runs]
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(warehouse, "write_counted", lambda *_: 1 / 0)
        warehouse.refresh_production(spark, records, zones, scratch, "failed")
    before = warehouse.read_production(spark, scratch, "session_zones").collect()
    for _ in range(2):
        assert retention.purge_runs(spark, scratch, [*made, "failed"], keep_runs=2) == made[1:]
        assert [retention.can_be_read(spark, scratch, run_id) for run_id in ["earlier", *made, "failed"]] == [True, False, True, True, False]
    assert sorted(warehouse.read_production(spark, scratch, "session_zones").collect()) == sorted(before) and before
    assert warehouse.read_log(spark, scratch).count() == 5
    assert not folder_exists(spark, f"{scratch}/runs/{made[2]}")


def test_saved_sessions_come_first_in_any_order(spark, tmp_path):
    saved = spark.createDataFrame([record("a", 0, kills=1), record("a", 1, kills=2)], SESSION_RECORDS)
    events = spark.createDataFrame([record("a", 0, kills=7), record("b", 0, kills=8)], SESSION_RECORDS).drop("ingested_at", "source_file")
    steps = {
        "saved": lambda root: history.add_saved_records(spark, root, saved),
        "closed": lambda root: history.add_event_sessions(spark, root, history.CLOSED, events),
        "recovered": lambda root: history.add_event_sessions(spark, root, history.RECOVERED, events),
    }
    for number, order in enumerate((["saved", "closed", "recovered"], ["recovered", "closed", "saved", "closed", "saved"])):
        root = f"{tmp_path}/{number}"
        assert history.read_sessions(spark, root).count() == 0
        for name in order:
            steps[name](root)
        found = sorted((r["date"], r["origin"], r["kills"]) for r in history.read_sessions(spark, root).collect())
        assert found == [("a", "saved", 2), ("b", "closed", 8)]
