"""The return forecast: hand-calculated habits, no look into the future, and error on sessions it hasn't seen."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from questline import jobs
from questline.operators import events as ev
from questline.operators import forecast
from questline.plans.storage import output_root

START = dt.datetime(2025, 11, 3, 12)
WEEK = dt.timedelta(days=7)


def habits_of(spark, sessions):
    """Habits from made-up sessions: (character, login, logout), times as offsets from the start."""
    rows = []
    for character, login, logout in sessions:
        for event, at in (("PLAYER_LOGIN", login), ("PLAYER_LOGOUT", logout)):
            rows.append((len(rows), character, START + at, len(rows), event, 1, "Vale", 0))
    columns = "event_id long, character string, ts timestamp_ntz, seq long, event string, level int, zone string, money_copper long"
    markers = spark.createDataFrame(rows, columns)
    return forecast.session_habits(markers, ev.closed_sessions(markers))


def test_habits_and_returns_by_hand(spark):
    hour, day, second = dt.timedelta(hours=1), dt.timedelta(days=1), dt.timedelta(seconds=1)
    sessions = [
        ("Ann", 0 * day, hour),
        # Exactly a week after the logout before it: just in time.
        ("Ann", hour + WEEK, 2 * hour + WEEK),
        ("Ann", 3 * hour + WEEK, 5 * hour + WEEK),
        # A second late.
        ("Ann", 5 * hour + 2 * WEEK + second, 6 * hour + 2 * WEEK),
        ("Bob", 0 * day, 2 * hour),
    ]
    found = {r["session_id"]: r for r in habits_of(spark, sessions).collect()}
    assert {i: r["returned"] for i, r in found.items()} == {0: True, 2: True, 4: False, 6: False, 8: False}
    third, last = found[4], found[6]
    assert third["pace"] == pytest.approx(math.log(3.5 / 21)) and third["recent_pace"] == pytest.approx(math.log(1.5 / 21))
    assert third["log_gap"] == pytest.approx(math.log(8)) and third["hours"] == 2
    assert last["recent_pace"] == pytest.approx(math.log(3.5 / 28)) and last["log_played"] == pytest.approx(math.log(4))
    assert found[8]["log_gap"] == 0 and found[8]["next_login"] is None


def test_later_sessions_dont_change_a_forecasts_grounds(spark):
    hour = dt.timedelta(hours=1)
    sessions = [("Ann", i * i * 5 * hour, i * i * 5 * hour + hour) for i in range(12)]
    columns = ["session_id", *forecast.FEATURES]
    whole = {tuple(r) for r in habits_of(spark, sessions).select(columns).collect()}
    for known in (1, 5, 9):
        part = {tuple(r) for r in habits_of(spark, sessions[:known]).select(columns).collect()}
        assert len(part) == known and part < whole


def test_nothing_to_learn_from(spark):
    habits = habits_of(spark, [("Ann", dt.timedelta(0), dt.timedelta(hours=1))])
    assert forecast.train_forecast(habits, START) == (None, 0.5)
    assert [r["return_probability"] for r in forecast.forecast_returns(habits, None).collect()] == [0.5]
    model, share = forecast.train_forecast(habits, START + 3 * WEEK)
    assert share == 0 and forecast.forecast_returns(habits, model).first()["return_probability"] == 0


def test_forecasts_work_after_an_observed_write(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    hour = dt.timedelta(hours=1)
    habits = habits_of(spark, [("Ann", 0 * hour, hour), ("Bob", 0 * hour, hour), ("Bob", 2 * hour, 3 * hour)])
    model, share = forecast.train_forecast(habits, START + 3 * WEEK)
    chances = [r["return_probability"] for r in forecast.forecast_returns(habits, model).collect()]
    assert share == pytest.approx(1 / 3) and len(chances) == 3 and all(0 < chance < 1 for chance in chances)


def test_forecasts_beat_a_constant_and_the_model_is_kept(spark, data_root, scratch):
    before = spark.conf.get("spark.questline.output.dir", None)
    spark.conf.set("spark.questline.output.dir", scratch)
    try:
        found = jobs.return_forecast(spark, f"{data_root}/sf0.1")
        runs = f"{output_root(spark)}/return_forecast/*"
        errors = spark.read.parquet(f"{runs}/errors").first()
        rows = {r["event_id"]: r for r in found.collect()}
        habits = spark.read.parquet(f"{runs}/habits")
        run = habits.inputFiles()[0].rsplit("/", 2)[0]
        again = forecast.forecast_returns(habits, PipelineModel.load(f"{run}/model")).collect()
    finally:
        if before is None:
            spark.conf.unset("spark.questline.output.dir")
        else:
            spark.conf.set("spark.questline.output.dir", before)
    assert len(rows) == errors["sessions"] >= 500
    squares = [(r["return_probability"] - r["returned"]) ** 2 for r in rows.values()]
    assert sum(squares) / len(squares) == pytest.approx(errors["squared_error"])
    assert errors["squared_error"] <= 0.9 * errors["constant_squared_error"]
    kept = {r["session_id"]: r["return_probability"] for r in again}
    assert all(kept[i] == pytest.approx(r["return_probability"]) for i, r in rows.items())
