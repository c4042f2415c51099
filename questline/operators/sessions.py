"""Per-session metrics over sessionized events, and the full session record.

Inputs are the two frames of :func:`questline.operators.events.sessionized_events`:
``sess`` (events inside closed sessions, with ``session_id`` and
``session_start``) and ``sessions`` (one row per closed session).  Each
metric reads only the event kinds it needs (a filter on ``event`` that
reaches the scan) and is joined back to ``sessions`` by ``session_id``, so a
session without such events still gets its zero.

Order-dependent metrics (balance deltas, zone intervals, the held target,
the falling-state sampler) use windows partitioned by ``session_id``: one
session is the largest unit a task ever has to hold in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questline.config import DEFAULT, TrackerConfig
from questline.functions import loot
from questline.functions.time import epoch_micros, format_time, whole_seconds_between
from questline.operators.events import (
    FALL,
    LEVEL_UP,
    LOGIN,
    LOGOUT,
    LOOT,
    MONEY,
    QUEST,
    TARGET,
    ZONE_CHANGE,
    own_cast_condition,
    own_kill_condition,
    resolve_spell_names,
)

GROUP = ("session_id", "character", "session_start")


def _in_order() -> Window:
    return Window.partitionBy("session_id").orderBy("ts", "seq")


def _onto_sessions(sessions: DataFrame, metrics: DataFrame, zeros: dict[str, Column]) -> DataFrame:
    """Every closed session with its metrics; sessions without any get ``zeros``."""
    base = sessions.select(*GROUP)
    joined = base.join(metrics.drop("character", "session_start"), "session_id", "left")
    return joined.select(
        "session_id",
        "character",
        "session_start",
        *[F.coalesce(F.col(name), value).alias(name) for name, value in zeros.items()],
    )


def session_bounds(sessions: DataFrame) -> DataFrame:
    """Start time, start level and length in whole seconds of each closed session."""
    return sessions.select(
        "character",
        "session_start",
        format_time("session_start").alias("date"),
        "start_level",
        whole_seconds_between("session_start", "session_end").alias("session_duration"),
    )


def session_progress_counts(sess: DataFrame, sessions: DataFrame) -> DataFrame:
    """Level-ups (whatever level they carry) and quests turned in, 0 when none."""
    counts = sess.filter(F.col("event").isin(LEVEL_UP, QUEST)).groupBy("session_id").agg(
        F.count_if(F.col("event") == LEVEL_UP).cast("int").alias("levels_gained"),
        F.count_if(F.col("event") == QUEST).cast("int").alias("quests_turned_in"),
    )
    zero = F.lit(0).cast("int")
    return _onto_sessions(sessions, counts, {"levels_gained": zero, "quests_turned_in": zero})


def kill_target_asof(sess: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Each own kill with the target held at that moment (a backward as-of lookup).

    The held target is the latest ``TARGET_CHANGED`` of the session at or
    before the kill; a change to no target still replaces the previous one and
    leaves neither a target nor a class.
    """
    relevant = sess.filter((F.col("event") == TARGET) | own_kill_condition())
    change = F.when(F.col("event") == TARGET, F.struct("target_guid", "target_class"))
    upto_now = _in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = relevant.withColumn("_held", F.last(change, ignorenulls=True).over(upto_now))
    kills = held.filter(own_kill_condition())
    target_guid, target_class = F.col("_held.target_guid"), F.col("_held.target_class")
    is_elite = (target_guid == F.col("dest_guid")) & target_class.isin(list(config.elite_classes))
    return kills.select(
        "event_id",
        "session_id",
        "character",
        "session_start",
        "ts",
        "seq",
        target_guid.alias("target_guid"),
        F.when(target_guid.isNotNull(), target_class).alias("target_class"),
        F.coalesce(is_elite, F.lit(False)).alias("is_elite"),
    )


def session_kill_counts(sess: DataFrame, sessions: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Own kills and own elite kills of the held target, per closed session."""
    kills = kill_target_asof(sess, config).groupBy("session_id").agg(
        F.count(F.lit(1)).cast("int").alias("kills"),
        F.count_if("is_elite").cast("int").alias("elite_kills"),
    )
    zero = F.lit(0).cast("int")
    return _onto_sessions(sessions, kills, {"kills": zero, "elite_kills": zero})


def session_loot_counts(sess: DataFrame, sessions: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Items looted, and alchemy items crafted (once per keyword hit), per closed session."""
    msg = F.col("message")
    qty = loot.loot_quantity(msg)
    hits = loot.keyword_hits(loot.loot_item_name(msg), config.craft_keywords)
    looted = F.when(loot.is_loot_line(msg, F.col("character")), qty)
    crafted = F.when(loot.is_craft_line(msg), qty * hits)
    sums = sess.filter(F.col("event") == LOOT).groupBy("session_id").agg(
        F.sum(looted).cast("long").alias("items_looted"),
        F.sum(crafted).cast("long").alias("alchemy_creations"),
    )
    zero = F.lit(0).cast("long")
    return _onto_sessions(sessions, sums, {"items_looted": zero, "alchemy_creations": zero})


def combat_spell_map(sess: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Own successful casts per session and tracked combat spell; uncast spells have no row."""
    casts = sess.filter(own_cast_condition() & F.col("spell_name").isin(list(config.combat_spells)))
    return casts.groupBy(*GROUP, "spell_name").agg(F.count(F.lit(1)).cast("int").alias("cast_count"))


def profession_spell_map(sess: DataFrame, spells: DataFrame) -> DataFrame:
    """Own profession casts per session and tracked spell, plus the session's total."""
    casts = resolve_spell_names(sess, spells)
    per_spell = casts.groupBy(*GROUP, "spell_name").agg(F.count(F.lit(1)).cast("int").alias("cast_count"))
    session_total = F.sum("cast_count").over(Window.partitionBy("session_id"))
    return per_spell.withColumn("herb_gathering", session_total.cast("int"))


def balance_deltas(sess: DataFrame) -> DataFrame:
    """Each money change minus the balance before it, starting from the login balance."""
    chain = sess.filter(
        (F.col("event") == LOGIN) | ((F.col("event") == MONEY) & F.col("money_copper").isNotNull())
    )
    delta = F.col("money_copper") - F.lag("money_copper").over(_in_order())
    return (
        chain.withColumn("delta_copper", delta)
        .filter(F.col("event") == MONEY)
        .select("event_id", "session_id", "character", "session_start", "delta_copper")
    )


def session_gold_flows(sess: DataFrame, sessions: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    """Gold earned and spent (summed in whole copper, divided once) and net change."""
    per = balance_deltas(sess).groupBy("session_id").agg(
        F.sum(F.greatest(F.col("delta_copper"), F.lit(0))).alias("_earned"),
        F.sum(F.greatest(-F.col("delta_copper"), F.lit(0))).alias("_spent"),
    )
    gold = F.lit(float(config.copper_per_gold))
    joined = sessions.join(per, "session_id", "left")
    return joined.select(
        "session_id",
        "character",
        "session_start",
        (F.coalesce(F.col("_earned"), F.lit(0)) / gold).alias("gold_earned"),
        (F.coalesce(F.col("_spent"), F.lit(0)) / gold).alias("gold_spent"),
        ((F.col("logout_money") - F.col("login_money")) / gold).alias("gold_net_change"),
    )


def zone_intervals(sess: DataFrame) -> DataFrame:
    """Time from each zone entry (or the login) to the next entry or the logout.

    An interval ending at a zone change is dropped when its zone is null or
    empty; the last one, ending at the logout, only when its zone is null.
    """
    rows = sess.filter(F.col("event").isin(LOGIN, ZONE_CHANGE, LOGOUT))
    nxt = F.lead(F.struct("event", "ts"), 1).over(_in_order())
    with_next = rows.withColumn("_next", nxt).filter(
        (F.col("event") != LOGOUT) & F.col("_next").isNotNull()
    )
    zone = F.col("zone")
    kept = F.when(F.col("_next.event") == LOGOUT, zone.isNotNull()).otherwise(
        zone.isNotNull() & (zone != "")
    )
    return with_next.filter(kept).select(
        "event_id",
        "session_id",
        "character",
        "session_start",
        "zone",
        whole_seconds_between(F.col("ts"), F.col("_next.ts")).alias("seconds"),
    )


def session_zone_maps(sess: DataFrame) -> DataFrame:
    """Per session and zone: total seconds there and whether a zone change entered it."""
    seconds = zone_intervals(sess).groupBy(*GROUP, "zone").agg(F.sum("seconds").alias("seconds"))
    entered = (
        sess.filter((F.col("event") == ZONE_CHANGE) & F.col("zone").isNotNull() & (F.col("zone") != ""))
        .select(*GROUP, "zone")
        .distinct()
        .withColumn("_entered", F.lit(True))
    )
    both = seconds.join(entered, [*GROUP, "zone"], "full_outer")
    return both.select(
        *GROUP,
        "zone",
        "seconds",
        F.coalesce(F.col("_entered"), F.lit(False)).alias("visited"),
    )


def throttle_fall_samples(
    sess: DataFrame, sessions: DataFrame, config: TrackerConfig = DEFAULT
) -> DataFrame:
    """The falling-state samples a sampling clock of ``interval`` would keep.

    A sample is kept when it is strictly more than the interval after the
    last kept sample (or after the login, before any is kept).  Each task
    passes once over its sessions in time order and remembers only the time
    of the last kept sample.
    """
    interval = config.sample_interval_micros

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = 0
        for batch in batches:
            kept = []
            times, event_ids = batch.column("us").to_pylist(), batch.column("event_id").to_pylist()
            for row, (us, event_id) in enumerate(zip(times, event_ids)):
                if event_id is None:
                    last = us
                elif us - last > interval:
                    last = us
                    kept.append(row)
            yield batch.take(pa.array(kept, pa.int64()))

    samples = sess.filter(F.col("event") == FALL).select(*GROUP, "event_id", "ts", "seq", "is_falling")
    # The login starts the clock; it sorts before every sample of its session.
    starts = sessions.join(samples.select("session_id").distinct(), "session_id", "left_semi").select(
        *GROUP,
        F.lit(None).cast("long").alias("event_id"),
        F.col("session_start").alias("ts"),
        F.col("start_seq").alias("seq"),
        F.lit(None).cast("boolean").alias("is_falling"),
    )
    points = samples.unionByName(starts).withColumn("us", epoch_micros("ts"))
    in_order = points.repartition("session_id").sortWithinPartitions("session_id", "us", "seq")
    return in_order.mapInArrow(keep, in_order.schema).drop("us")


def session_jump_counts(kept: DataFrame, sessions: DataFrame) -> DataFrame:
    """Jumps per session: kept samples that fall while the previous kept one did not."""
    falling = F.coalesce(F.col("is_falling"), F.lit(False))
    before = F.lag(falling).over(_in_order())
    jumps = kept.withColumn("_jump", falling & ~F.coalesce(before, F.lit(False))).groupBy("session_id").agg(
        F.count_if("_jump").alias("jump_count")
    )
    return _onto_sessions(sessions, jumps, {"jump_count": F.lit(0).cast("long")})


def _as_map(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    return df.groupBy("session_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value)))).alias(name)
    )


def build_session_records(
    sess: DataFrame, sessions: DataFrame, spells: DataFrame, config: TrackerConfig = DEFAULT
) -> DataFrame:
    """The 19-field session record a client saves at logout, one per closed session.

    All metrics are keyed by ``session_id`` and joined to the session list,
    so every join is on one key and sessions without some kind of event get
    zeros and empty maps.
    """
    counts = session_progress_counts(sess, sessions).select(
        "session_id",
        F.col("levels_gained").alias("levelsGained"),
        F.col("quests_turned_in").alias("questsTurnedIn"),
    )
    loot_counts = session_loot_counts(sess, sessions, config).select(
        "session_id",
        F.col("items_looted").cast("int").alias("itemsLooted"),
        F.col("alchemy_creations").cast("int").alias("alchemyCreations"),
    )
    kills = session_kill_counts(sess, sessions, config).select(
        "session_id", F.col("kills"), F.col("elite_kills").alias("eliteKills")
    )
    gold = session_gold_flows(sess, sessions, config).select(
        "session_id",
        F.col("gold_earned").alias("goldEarned"),
        F.col("gold_spent").alias("goldSpent"),
        F.col("gold_net_change").alias("goldNetChange"),
    )
    combat = _as_map(combat_spell_map(sess, config), "spell_name", "cast_count", "spellCombatCount")
    profession_rows = profession_spell_map(sess, spells)
    profession = profession_rows.groupBy("session_id").agg(
        F.map_from_entries(F.collect_list(F.struct("spell_name", "cast_count"))).alias("spellProfessionCount"),
        F.sum("cast_count").cast("int").alias("herbGathering"),
    )
    zones = session_zone_maps(sess)
    zone_maps = zones.groupBy("session_id").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("seconds").isNotNull(), F.struct("zone", "seconds")))
        ).alias("zoneDurations"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("visited"), F.struct("zone", F.lit(True).alias("v"))))
        ).alias("zonesVisited"),
    )
    jumps = session_jump_counts(throttle_fall_samples(sess, sessions, config), sessions).select(
        "session_id", F.col("jump_count").alias("jumpCount")
    )
    record = (
        sessions.join(counts, "session_id", "left")
        .join(loot_counts, "session_id", "left")
        .join(kills, "session_id", "left")
        .join(gold, "session_id", "left")
        .join(combat, "session_id", "left")
        .join(profession, "session_id", "left")
        .join(zone_maps, "session_id", "left")
        .join(jumps, "session_id", "left")
    )
    zero = F.lit(0)

    def empty(key_type: T.DataType, value_type: T.DataType) -> Column:
        return F.create_map().cast(T.MapType(key_type, value_type))

    return record.select(
        format_time("session_start").alias("date"),
        "character",
        F.coalesce("kills", zero).cast("int").alias("kills"),
        F.coalesce("eliteKills", zero).cast("int").alias("eliteKills"),
        "goldEarned",
        "goldSpent",
        "goldNetChange",
        F.col("start_level").alias("startLevel"),
        F.coalesce("levelsGained", zero).cast("int").alias("levelsGained"),
        F.coalesce("questsTurnedIn", zero).cast("int").alias("questsTurnedIn"),
        F.coalesce("itemsLooted", zero).cast("int").alias("itemsLooted"),
        F.coalesce("spellCombatCount", empty(T.StringType(), T.IntegerType())).alias("spellCombatCount"),
        F.coalesce("spellProfessionCount", empty(T.StringType(), T.IntegerType())).alias("spellProfessionCount"),
        F.coalesce("herbGathering", zero).cast("int").alias("herbGathering"),
        F.coalesce("alchemyCreations", zero).cast("int").alias("alchemyCreations"),
        F.coalesce("zonesVisited", empty(T.StringType(), T.BooleanType())).alias("zonesVisited"),
        F.coalesce("zoneDurations", empty(T.StringType(), T.LongType())).alias("zoneDurations"),
        whole_seconds_between("session_start", "session_end").alias("sessionDuration"),
        F.coalesce("jumpCount", zero).cast("long").alias("jumpCount"),
        "session_start",
    )
