"""Operators over the client event log: de-duplication and sessionisation.

A session opens at a ``PLAYER_LOGIN`` and closes at the first
``PLAYER_LOGOUT`` before the next login, in ``(ts, seq)`` order per
character; a session that never closes is never saved.

Scale plan.  Only the login/logout markers (a few percent of the log) are
ordered, per character and day, to find each session's bounds.  Events are then
matched to sessions by an equi-join on ``(character, hour)`` plus a range
condition, after each session is expanded to the hours it spans.  A
character that holds a large share of the log is therefore spread over
many hour keys instead of one task, and no step sorts a whole character's
history.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.config import DEFAULT, TrackerConfig
from questline.functions import loot
from questline.functions.time import epoch_micros, hour_bucket
from questline.plans.storage import checkpointed

LOGIN = "PLAYER_LOGIN"
LOGOUT = "PLAYER_LOGOUT"
MONEY = "PLAYER_MONEY"
LEVEL_UP = "PLAYER_LEVEL_UP"
QUEST = "QUEST_TURNED_IN"
LOOT = "CHAT_MSG_LOOT"
COMBAT = "COMBAT_LOG_EVENT_UNFILTERED"
SPELLCAST = "UNIT_SPELLCAST_SUCCEEDED"
ZONE_CHANGE = "ZONE_CHANGED_NEW_AREA"
TARGET = "TARGET_CHANGED"
FALL = "FALL_SAMPLE"

CAST_SUCCESS = "SPELL_CAST_SUCCESS"
PARTY_KILL = "PARTY_KILL"

CORE_COLUMNS = ("event_id", "character", "ts", "seq", "event")
MARKER_COLUMNS = ("level", "zone", "money_copper")


def dedupe_events(events: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``event_id``: its earliest-received copy.

    ``received_at`` is therefore the earliest among the copies.  ``columns``
    limits the carried columns (``event_id`` and ``received_at`` are always
    kept), so only what a job needs crosses the shuffle.  The ``= 1`` filter
    on the row number lets Spark keep one row per id in each task before the
    shuffle, so an id repeated many times costs one row per task.
    """
    cols = list(columns) if columns is not None else list(events.columns)
    others = [c for c in cols if c not in ("event_id", "received_at")]
    first = Window.partitionBy("event_id").orderBy("received_at")
    return (
        events.select("event_id", *others, "received_at")
        .withColumn("_copy", F.row_number().over(first))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )


def events_for(
    events: DataFrame, kinds: Iterable[str] | None, columns: Iterable[str]
) -> DataFrame:
    """De-duplicated events of the given kinds (plus the session markers).

    The kind list becomes an ``IN`` filter in the Parquet scan, so a job that
    needs loot lines never reads frame samples.
    """
    wanted = list(dict.fromkeys([*CORE_COLUMNS, *MARKER_COLUMNS, *columns]))
    src = events
    if kinds is not None:
        src = src.filter(F.col("event").isin(sorted({*kinds, LOGIN, LOGOUT})))
    return dedupe_events(src.select(*wanted, "received_at"), wanted)


def _logins(events: DataFrame) -> DataFrame:
    """Each login with ``_next``, the character's next login or logout (null if none)."""
    markers = events.filter(F.col("event").isin(LOGIN, LOGOUT)).select(
        "event_id",
        "character",
        "ts",
        "seq",
        "event",
        "level",
        "zone",
        "money_copper",
        F.unix_date(F.to_date("ts")).alias("_day"),
    )
    marker = F.struct("event", "ts", "seq", "event_id", "money_copper")
    # The next marker of each marker, found per (character, day) so that no
    # task orders a whole character's history; the last marker of a day takes
    # the first marker of the character's next day with markers, looked up in
    # a table with one row per (character, day).
    in_day = Window.partitionBy("character", "_day").orderBy("ts", "seq")
    ordered = markers.withColumn("_next", F.lead(marker, 1).over(in_day)).withColumn(
        "_rank", F.row_number().over(in_day)
    )
    day_first = ordered.filter(F.col("_rank") == 1).select("character", "_day", marker.alias("_first"))
    by_day = Window.partitionBy("character").orderBy("_day")
    carried = day_first.select(
        F.col("character").alias("_c"), F.col("_day").alias("_d"), F.lead("_first", 1).over(by_day).alias("_carry")
    )
    paired = ordered.join(
        carried, (F.col("character") == F.col("_c")) & (F.col("_day") == F.col("_d")), "left"
    ).withColumn("_next", F.coalesce(F.col("_next"), F.col("_carry")))
    return paired.filter(F.col("event") == LOGIN)


def closed_sessions(events: DataFrame) -> DataFrame:
    """One row per closed session, from de-duplicated events.

    Columns: ``session_id`` (the login's event id), ``character``,
    ``session_start``/``start_seq`` (the login), ``session_end``/``end_seq``
    (the closing logout), ``start_level``, ``login_zone``, ``login_money``,
    ``logout_money`` and ``logout_event_id``.
    """
    return _logins(events).filter(F.col("_next.event") == LOGOUT).select(
        F.col("event_id").alias("session_id"),
        "character",
        F.col("ts").alias("session_start"),
        F.col("seq").alias("start_seq"),
        F.col("_next.ts").alias("session_end"),
        F.col("_next.seq").alias("end_seq"),
        F.col("level").alias("start_level"),
        F.col("zone").alias("login_zone"),
        F.col("money_copper").alias("login_money"),
        F.col("_next.money_copper").alias("logout_money"),
        F.col("_next.event_id").alias("logout_event_id"),
    )


def lost_sessions(events: DataFrame, log: DataFrame) -> DataFrame:
    """One row per session without a logout, with the columns of :func:`closed_sessions`.

    Such a session reaches up to the character's next login or, without one,
    to the character's last event in ``log``.  Its logout columns are null.
    """
    last = log.groupBy(F.col("character").alias("_who")).agg(F.max("ts").alias("_last"))
    lost = _logins(events).filter(F.col("_next").isNull() | (F.col("_next.event") == LOGIN))
    none = F.lit(None).cast("long")
    return lost.join(last, F.col("character") == F.col("_who"), "left").select(
        F.col("event_id").alias("session_id"),
        "character",
        F.col("ts").alias("session_start"),
        F.col("seq").alias("start_seq"),
        F.coalesce("_next.ts", "_last").alias("session_end"),
        F.coalesce(F.col("_next.seq") - 1, F.lit(2**63 - 1)).alias("end_seq"),
        F.col("level").alias("start_level"),
        F.col("zone").alias("login_zone"),
        F.col("money_copper").alias("login_money"),
        none.alias("logout_money"),
        none.alias("logout_event_id"),
    )


def sessionize(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events that fall inside a closed session, with ``session_id`` and ``session_start``.

    An event belongs to a session when ``(ts, seq)`` lies between the login
    and the closing logout, both included.  Events before the first login,
    between a logout and the next login, or in a session that never closes
    get no row.
    """
    spans = sessions.select(
        F.col("character").alias("_c"),
        "session_id",
        "session_start",
        "start_seq",
        "session_end",
        "end_seq",
        F.explode(F.sequence(hour_bucket("session_start"), hour_bucket("session_end"))).alias("_h"),
    )
    bucketed = events.withColumn("_hour", hour_bucket("ts"))
    at_or_after_start = F.struct(F.col("ts"), F.col("seq")) >= F.struct(
        F.col("session_start"), F.col("start_seq")
    )
    at_or_before_end = F.struct(F.col("ts"), F.col("seq")) <= F.struct(
        F.col("session_end"), F.col("end_seq")
    )
    joined = bucketed.join(
        spans,
        (F.col("character") == F.col("_c"))
        & (F.col("_hour") == F.col("_h"))
        & at_or_after_start
        & at_or_before_end,
        "inner",
    )
    return joined.drop("_c", "_h", "_hour", "start_seq", "session_end", "end_seq")


def sessionized_events(
    events: DataFrame, kinds: Iterable[str] | None = None, columns: Iterable[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """``(sessionized events, closed sessions)`` from the raw event log.

    The sessions are found from the logins and logouts alone and saved, so the events
    are read and shuffled once.
    """
    sessions = checkpointed(closed_sessions(events_for(events, [], ())))
    return sessionize(events_for(events, kinds, columns), sessions), sessions


def own_events(events: DataFrame) -> DataFrame:
    """The player's own actions: casts by name, kills by GUID, profession casts by unit.

    Comparisons are exact and a null on either side never matches, so pet
    and party kills and other players' casts are dropped.
    """
    combat = F.col("event") == COMBAT
    own_cast = combat & (F.col("subevent") == CAST_SUCCESS) & (F.col("source_name") == F.col("character"))
    own_kill = combat & (F.col("subevent") == PARTY_KILL) & (F.col("source_guid") == F.col("player_guid"))
    own_profession = (F.col("event") == SPELLCAST) & (F.col("unit") == "player")
    return events.filter(F.coalesce(own_cast | own_kill | own_profession, F.lit(False)))


def own_kill_condition() -> Column:
    return F.coalesce(
        (F.col("event") == COMBAT)
        & (F.col("subevent") == PARTY_KILL)
        & (F.col("source_guid") == F.col("player_guid")),
        F.lit(False),
    )


def own_cast_condition() -> Column:
    return F.coalesce(
        (F.col("event") == COMBAT)
        & (F.col("subevent") == CAST_SUCCESS)
        & (F.col("source_name") == F.col("character")),
        F.lit(False),
    )


def resolve_spell_names(events: DataFrame, spells: DataFrame) -> DataFrame:
    """Own profession casts named through the spell catalog.

    ``spells`` holds ``spell_id, spell_name`` of the tracked spells (already
    bounded and broadcast); an id missing from it drops the cast.
    """
    casts = events.filter((F.col("event") == SPELLCAST) & (F.col("unit") == "player"))
    if "spell_name" in casts.columns:
        casts = casts.drop("spell_name")
    return casts.join(spells, "spell_id", "inner")


def parse_loot(events: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Loot lines with ``item_name, quantity, is_loot, is_craft, keyword_hits`` added."""
    lines = events.filter(F.col("event") == LOOT)
    msg = F.col("message")
    item = loot.loot_item_name(msg)
    return (
        lines.withColumn("item_name", item)
        .withColumn("quantity", loot.loot_quantity(msg))
        .withColumn("is_loot", loot.is_loot_line(msg, F.col("character")))
        .withColumn("is_craft", loot.is_craft_line(msg))
        .withColumn("keyword_hits", loot.keyword_hits(F.col("item_name"), config.craft_keywords))
    )


def late_event_audit(events: DataFrame, lateness_seconds: int = 600) -> DataFrame:
    """Per calendar day of event time: events, late arrivals and the largest delay."""
    delay_us = epoch_micros("received_at") - epoch_micros("ts")
    return (
        events.withColumn("_delay", delay_us)
        .groupBy(F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("_delay") > F.lit(lateness_seconds * 1_000_000)).alias("late_events"),
            F.max("_delay").alias("_max"),
        )
        .select(
            "day",
            "events",
            "late_events",
            F.when(F.col("_max") >= 0, F.floor(F.col("_max") / F.lit(1_000_000)))
            .otherwise(F.ceil(F.col("_max") / F.lit(1_000_000)))
            .cast("long")
            .alias("max_delay_seconds"),
        )
    )
