"""Live versions of the event and record jobs, as Structured Streaming queries.

* :func:`dedupe_event_stream` drops redelivered events with state bounded by
  a horizon of arrival time.
* :func:`hourly_event_counts` counts events per hour of event time and kind,
  closing each hour once the watermark passes it.
* :func:`newest_sessions` keeps the newest version of every session while
  records are revised; :func:`character_totals` adds them up when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_event_stream(events: DataFrame, horizon: str = "3 hours") -> DataFrame:
    """Each delivered event once: copies arriving within ``horizon`` of the first are dropped.

    State per event id is evicted once the arrival-time watermark passes
    the first copy's arrival plus the horizon; a copy arriving later than
    that may be emitted again.
    """
    arrival = events.withColumn("_arrival", F.col("received_at").cast("timestamp"))
    kept = arrival.withWatermark("_arrival", horizon).dropDuplicatesWithinWatermark(["event_id"])
    return kept.select("event_id", "character", "ts", "event", "received_at")


def hourly_event_counts(events: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Events per hour of event time and kind; copies of an event id count once.

    An event arriving within ``lateness`` of its event time is counted; an
    hour's count is final, and appended, once the watermark passes the end
    of the hour.  An event dated after its arrival counts at its arrival, so that a wrong
    clock can't close the hours of all others.
    """
    timed = events.withColumn("_ts", F.least("ts", "received_at").cast("timestamp")).withWatermark("_ts", lateness)
    # A heartbeat has an event time but no kind: it closes hours on a quiet stream
    # and is never counted.  The predicate names the event-time column, so the
    # optimizer keeps it above the watermark.
    real = F.col("_ts").isNull() | F.col("event").isNotNull()
    counted = timed.filter(real).dropDuplicatesWithinWatermark(["event_id"])
    per_hour = counted.groupBy(F.window("_ts", "1 hour").alias("_w"), "event").agg(
        F.count(F.lit(1)).alias("events")
    )
    return per_hour.select(
        F.col("_w.start").cast("timestamp_ntz").alias("hour"), "event", "events"
    )


def newest_sessions(records: DataFrame) -> DataFrame:
    """The newest version of every session's length, for update-mode output.

    Keeps one row per ``(character, date)`` in checkpointed state; a revision
    replaces its earlier version and an exact repeat changes nothing.
    """
    keyed = records.filter(F.col("character").isNotNull() & F.col("date").isNotNull())
    version = F.struct("ingested_at", "sessionDuration")
    newest = keyed.groupBy("character", "date").agg(F.max(version).alias("_newest"))
    return newest.select("character", "date", F.col("_newest.sessionDuration").alias("sessionDuration"))


def character_totals(sessions: DataFrame) -> DataFrame:
    """Play totals per character over the newest versions of its sessions."""
    return sessions.groupBy("character").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("sessionDuration").alias("play_seconds"),
        F.max("date").alias("last_session"),
    )
