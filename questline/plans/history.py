"""One stored history of play sessions, whatever they come from.

A session may be saved by the client, closed in the event log, or recovered after a
crash.  Each origin has a folder of its own below the history's root, with full session
records and their maps, so the order in which sources arrive doesn't matter.  Readers see
one session per character and login time: that of the first origin which has it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.functions.time import format_time
from questline.operators.records import KEY, keyed_records
from questline.plans.storage import read_parquet_if_exists
from questline.plans.warehouse import append_new_sessions, read_history, upsert_history
from questline.schemas import SESSION_RECORD, SESSION_RECORD_FIELDS

SAVED, CLOSED, RECOVERED = ORIGINS = ("saved", "closed", "recovered")


def first_logins(sessions: DataFrame) -> DataFrame:
    """Of event-log sessions that began in the same second, the one with the earlier login."""
    same = Window.partitionBy("character", format_time("session_start")).orderBy("session_start", "start_seq")
    return sessions.withColumn("_login", F.row_number().over(same)).where("_login = 1").drop("_login")


def add_saved_records(spark: SparkSession, root: str, records: DataFrame) -> DataFrame:
    """Merge records that clients saved; newer versions replace older ones."""
    return upsert_history(spark, f"{root}/{SAVED}", keyed_records(records))


def add_event_sessions(spark: SparkSession, root: str, origin: str, records: DataFrame) -> DataFrame:
    """Add session records built from the event log; returns all of this origin."""
    return append_new_sessions(spark, f"{root}/{origin}", records)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every session once, as a full record with its ``origin``."""
    stored = {
        SAVED: read_history(spark, f"{root}/{SAVED}"),
        CLOSED: read_parquet_if_exists(spark, f"{root}/{CLOSED}"),
        RECOVERED: read_parquet_if_exists(spark, f"{root}/{RECOVERED}"),
    }
    names = [name for name, _ in SESSION_RECORD_FIELDS]
    none = spark.createDataFrame([], SESSION_RECORD).select(*names, F.lit(SAVED).alias("origin"), F.lit(0).alias("_place"))
    parts = [
        stored[origin].select(*names, F.lit(origin).alias("origin"), F.lit(place).alias("_place"))
        for place, origin in enumerate(ORIGINS)
        if stored[origin] is not None
    ]
    first = Window.partitionBy(*KEY).orderBy("_place")
    every = reduce(DataFrame.unionByName, parts, none)
    return every.withColumn("_rank", F.row_number().over(first)).where("_rank = 1").drop("_rank", "_place")
