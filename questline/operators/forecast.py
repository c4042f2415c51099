"""Forecast after a play session whether the player will be back within a week."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.functions.time import epoch_seconds
from questline.operators.numbering import ordinal_within
from questline.operators.presence import next_logins
from questline.plans.storage import new_run_id, output_root

RECENT_DAYS = 28
PULL = 10.0
FEATURES = ["pace", "recent_pace", "log_gap", "log_played", "hours"]


def week() -> Column:
    return F.expr("INTERVAL '7' DAY")


def session_habits(markers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each closed session with what was known of its player when it ended, and when the player came back.

    ``pace`` is the log of the sessions a day since the player's first one,
    ``recent_pace`` that of the last four weeks, ``log_gap`` the log of the days since
    the last earlier day with a session (the player's whole time if there is none).
    Only sessions up to this one count.  ``next_login`` is null if there is none yet.
    """
    day = F.unix_date(F.to_date("session_start"))
    own = sessions.select("session_id", "character", "session_start", "start_seq", "session_end", day.alias("day"))
    played = ordinal_within(own, "character", [F.col("session_start"), F.col("start_seq")], F.col("day"), "played")
    # One row per character and calendar day, so no window holds a player's sessions.
    daily = own.groupBy("character", "day").agg(F.count("*").alias("sessions"))
    earlier = Window.partitionBy("character").orderBy("day")
    recent = earlier.rangeBetween(-RECENT_DAYS, -1)
    days = daily.select(
        "character",
        "day",
        F.coalesce(F.sum("sessions").over(recent), F.lit(0)).alias("recent"),
        F.lag("day").over(earlier).alias("last_day"),
        F.min("day").over(earlier).alias("first_day"),
    )
    age = F.col("day") - F.col("first_day")
    habits = played.join(days, ["character", "day"]).select(
        "session_id",
        "character",
        "session_end",
        F.log((F.col("played") + 0.5) / (age + 14)).alias("pace"),
        F.log((F.col("recent") + 0.5) / (F.least(age, F.lit(RECENT_DAYS)) + 14)).alias("recent_pace"),
        F.log(F.coalesce(F.col("day") - F.col("last_day"), age) + 1.0).alias("log_gap"),
        F.log(F.col("played").cast("double")).alias("log_played"),
        ((epoch_seconds("session_end") - epoch_seconds("session_start")) / 3600).alias("hours"),
    )
    return habits.join(next_logins(markers), "session_id").withColumn(
        "returned", F.coalesce(F.col("next_login") <= F.col("session_end") + week(), F.lit(False))
    )


def train_forecast(habits: DataFrame, cutoff: dt.datetime) -> tuple[PipelineModel | None, float]:
    """A logistic model of ``returned``, and the share that returned.

    It learns from the sessions whose week was over at ``cutoff``.  Without any, there
    is no model, and the share is one half.  The model is saved below the output root and
    read back: one fresh from training refers to its session, which can't be sent to tasks
    once any write in it has been observed.
    """
    known = habits.where(F.col("session_end") < F.lit(cutoff).cast("timestamp_ntz") - week())
    sessions, share = known.agg(F.count("*"), F.avg(F.col("returned").cast("double"))).first()
    if not sessions:
        return None, 0.5
    # The same pull towards the share whatever the number of sessions: it counts less the more there are.
    regression = LogisticRegression(labelCol="label", regParam=PULL / sessions)
    steps = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression])
    path = f"{output_root(habits.sparkSession)}/saved/{new_run_id()}"
    steps.fit(known.withColumn("label", F.col("returned").cast("double"))).save(path)
    return PipelineModel.load(path), share


def forecast_returns(habits: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``habits`` with ``return_probability``; one half where there was nothing to learn from."""
    if model is None:
        return habits.withColumn("return_probability", F.lit(0.5))
    found = model.transform(habits).withColumn("return_probability", vector_to_array("probability")[1])
    return found.select(*habits.columns, "return_probability")


def forecast_errors(forecasts: DataFrame, constant: float) -> DataFrame:
    """One row: the forecasts' mean squared error, and that of giving every session the ``constant`` chance."""
    returned = F.col("returned").cast("double")
    return forecasts.agg(
        F.count("*").alias("sessions"),
        F.avg(F.pow(F.col("return_probability") - returned, F.lit(2.0))).alias("squared_error"),
        F.avg(F.pow(F.lit(constant) - returned, F.lit(2.0))).alias("constant_squared_error"),
    )
