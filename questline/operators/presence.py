"""Where and when players are there: crowds in zones, and how long players stay away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from questline.functions.time import epoch_micros
from questline.operators.events import LOGIN, LOGOUT, ZONE_CHANGE
from questline.operators.numbering import ordinal_within, running_sums

DAY_MICROS = 86_400_000_000


def zone_stays(sess: DataFrame) -> DataFrame:
    """``zone``, ``entered_at`` and ``left_at`` of every stay that lasts; unnamed zones don't count."""
    in_order = Window.partitionBy("session_id").orderBy("ts", "seq")
    places = sess.where(F.col("event").isin(LOGIN, ZONE_CHANGE, LOGOUT)).withColumn("left_at", F.lead("ts").over(in_order))
    return places.where((F.col("zone") != "") & (F.col("left_at") > F.col("ts"))).select(
        "zone", F.col("ts").alias("entered_at"), "left_at"
    )


def zone_peak_population(stays: DataFrame) -> DataFrame:
    """The most characters that were in each zone at one moment, and the first such moment.

    Arrivals and departures are added up per moment first, so who leaves when another
    arrives doesn't meet them.  Running totals go day by day, so a busy zone isn't one task.
    """
    one = F.lit(1)
    moves = stays.select("zone", F.col("entered_at").alias("ts"), one.alias("change")).unionByName(
        stays.select("zone", F.col("left_at").alias("ts"), (-one).alias("change"))
    )
    moments = moves.groupBy("zone", "ts").agg(F.sum("change").alias("change"))
    there = running_sums(moments, "zone", [F.col("ts")], F.to_date("ts"), {"there": "change"})
    return there.groupBy("zone").agg(
        F.max("there").alias("peak_characters"),
        F.max_by("ts", F.struct("there", -epoch_micros("ts"))).alias("peak_at"),
    )


def next_logins(markers: DataFrame) -> DataFrame:
    """When the character of each login (``session_id``) logged in next; null for the last one."""
    logins = markers.where(F.col("event") == LOGIN).select("event_id", "character", "ts", "seq")
    numbered = ordinal_within(logins, "character", [F.col("ts"), F.col("seq")], F.to_date("ts"), "number")
    later = numbered.select("character", (F.col("number") - 1).alias("number"), F.col("ts").alias("next_login"))
    return numbered.join(later, ["character", "number"], "left").select(F.col("event_id").alias("session_id"), "next_login")


def player_return_curve(markers: DataFrame, sessions: DataFrame, log_end: dt.datetime | None) -> DataFrame:
    """How many players are still away so many days after a session.

    ``markers`` are the log's logins and logouts.  A session whose player hasn't logged
    in again by ``log_end`` counts as one at risk up to then, not as one who stayed away.
    """
    end = F.coalesce("next_login", F.lit(log_end).cast("timestamp_ntz"))
    away = sessions.join(next_logins(markers), "session_id").select(
        F.floor((epoch_micros(end) - epoch_micros("session_end")) / DAY_MICROS).alias("day"),
        F.col("next_login").isNotNull().alias("back"),
    )
    days = away.groupBy("day").agg(F.count("*").alias("ended"), F.count_if("back").alias("returned"))
    # One row per day of the log is left.
    longer = Window.orderBy(F.desc("day"))
    risk = days.withColumn("at_risk", F.sum("ended").over(longer)).where("returned > 0")
    staying = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("day"))
    return risk.select("day", "at_risk", "returned", staying.alias("still_away"))
