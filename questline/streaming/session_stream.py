"""Live session records from the event stream.

A session is emitted once its logout is older than the newest event time seen (of an
event dated after its arrival, the arrival) minus ``lateness``, so events that arrive up to ``lateness`` late still count.
Between micro-batches only the events that may still belong to an unfinished
session are carried over: those newer than that horizon, and for a character
whose last login isn't followed by a logout, everything since that login.  The
work of a batch thus grows with the sessions open, never with the history, and
a session may last as long as it likes.

Every write of a batch goes under ``batch_id=<id>`` and reads only what the
batch before it wrote, so a replayed batch after a restart changes nothing.  A
login or logout that arrives more than ``lateness`` late is ignored.  A session
that never logs out is never emitted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.config import DEFAULT, TrackerConfig
from questline.operators import events as ev
from questline.operators import sessions as ss
from questline.plans.storage import persist_table, read_parquet_if_exists

EVENT_COLUMNS = (
    *ev.CORE_COLUMNS,
    *ev.MARKER_COLUMNS,
    "message",
    "subevent",
    "source_name",
    "source_guid",
    "dest_guid",
    "player_guid",
    "spell_name",
    "unit",
    "spell_id",
    "target_guid",
    "target_class",
    "is_falling",
    "received_at",
)


def _still_open(events: DataFrame, horizon: Column) -> DataFrame:
    """The events that a later logout or a late event may still need."""
    markers = events.where(F.col("event").isin(ev.LOGIN, ev.LOGOUT) & (F.col("ts") <= horizon))
    last = markers.groupBy(F.col("character").alias("_of")).agg(
        F.max_by(F.struct("event", "ts"), F.struct("ts", "seq")).alias("_last")
    )
    since_login = (F.col("_last.event") == ev.LOGIN) & (F.col("ts") >= F.col("_last.ts"))
    joined = events.join(last, F.col("character") == F.col("_of"), "left")
    return joined.where((F.col("ts") > horizon) | F.coalesce(since_login, F.lit(False))).select(*events.columns)


def session_batch(spells: DataFrame, root: str, lateness: dt.timedelta, config: TrackerConfig = DEFAULT):
    """The ``foreachBatch`` function of :func:`run_session_stream`."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part, before = f"batch_id={batch_id}", f"batch_id={batch_id - 1}"
        # An event can't have happened after it was received, whatever a wrong clock says.
        events, newest = batch.select(*EVENT_COLUMNS), batch.select(F.max(F.least("ts", "received_at")).alias("ts"))
        carried = read_parquet_if_exists(spark, f"{root}/open/{before}")
        if carried is not None:
            seen = read_parquet_if_exists(spark, f"{root}/progress/{before}")
            newest = newest.unionByName(seen).select(F.max("ts").alias("ts"))
            done = seen.first()["ts"]
            if done is not None:
                marker = F.col("event").isin(ev.LOGIN, ev.LOGOUT)
                events = events.where(~marker | (F.col("ts") > F.lit(done - lateness)))
            events = carried.unionByName(events)
        newest = persist_table(newest, f"{root}/progress/{part}").first()["ts"]
        events = persist_table(ev.dedupe_events(events.where("event IS NOT NULL")), f"{root}/events/{part}")
        if newest is None:
            events.write.mode("overwrite").parquet(f"{root}/open/{part}")
            return
        horizon = F.lit(newest - lateness)
        closed = ev.closed_sessions(events).where(F.col("session_end") <= horizon)
        closed = persist_table(closed, f"{root}/closed/{part}")
        records = ss.build_session_records(ev.sessionize(events, closed), closed, spells, config)
        records.write.mode("overwrite").parquet(f"{root}/emitted/{part}")
        _still_open(events, horizon).write.mode("overwrite").parquet(f"{root}/open/{part}")

    return run


def run_session_stream(
    events: DataFrame,
    spells: DataFrame,
    root: str,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(hours=6),
    config: TrackerConfig = DEFAULT,
    once: bool = True,
) -> None:
    """Start (and with ``once``, drain) the live session builder over an event stream."""
    batch_fn = session_batch(spells, root, lateness, config)
    writer = events.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", checkpoint
    )
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()


def emitted_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every session record emitted so far, in the saved-record layout."""
    stored = read_parquet_if_exists(spark, f"{root}/emitted")
    if stored is None:
        raise FileNotFoundError(f"no sessions emitted under {root}")
    return stored.drop("batch_id", "session_start")
