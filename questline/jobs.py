"""Named jobs: each reads the input tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir)``, where ``tables_dir``
holds ``game_events.parquet``, ``session_records.parquet``,
``session_files.parquet``, ``spell_catalog.parquet`` and
``zone_catalog.parquet``.  Jobs that write data put it under
:func:`questline.plans.storage.output_root`, a folder on the shared file
system named by the session configuration.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.config import DEFAULT
from questline.operators import dimensions as dims
from questline.operators import event_audits as audits
from questline.operators import events as ev
from questline.operators import forecast, habits, patterns, presence, progress, reconciliation, zone_ranks
from questline.operators import records as rec
from questline.operators import sessions as ss
from questline.plans import export, history, incremental, refresh_run, reports, retention, versions, warehouse
from questline.plans.storage import new_run_id, output_root, persist_table
from questline.sources import session_files as sf
from questline.sources import tables
from questline.streaming import file_ingest, live
from questline.streaming import sources as stream_sources


# Event columns each family of event jobs carries past the de-duplication.
KILL_COLUMNS = ("subevent", "source_guid", "dest_guid", "player_guid", "target_guid", "target_class")
RECORD_COLUMNS = (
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
)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.current_records(tables.read_records(spark, tables_dir))


# Session records and the staging tables.


def dedupe_session_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.dedupe_session_records(tables.read_records(spark, tables_dir))


def flatten_session_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.flatten_session_records(tables.read_records(spark, tables_dir))


def map_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.map_text_roundtrip(tables.read_records(spark, tables_dir))


def zone_duration_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.zone_duration_rows(tables.read_records(spark, tables_dir))


def combat_spell_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.combat_spell_rows(tables.read_records(spark, tables_dir))


def profession_spell_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.profession_spell_rows(tables.read_records(spark, tables_dir))


def dungeon_visit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = rec.zone_duration_rows(tables.read_records(spark, tables_dir))
    return rec.dungeon_visit_rows(zones, tables.read_zone_catalog(spark, tables_dir))


def zones_excluding_dungeons(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = rec.zone_duration_rows(tables.read_records(spark, tables_dir))
    dungeons = rec.dungeon_visit_rows(zones, tables.read_zone_catalog(spark, tables_dir))
    return rec.zones_excluding_dungeons(zones, dungeons)


def session_spell_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.session_spell_totals(_current(spark, tables_dir))


def herb_count_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.herb_count_fallback(_current(spark, tables_dir))


def build_session_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the fact table as ``session_data``, sorted by session time, and returns it."""
    fact = rec.build_session_fact(_current(spark, tables_dir)).sortWithinPartitions("session_date_time")
    return persist_table(fact, f"{_root(spark, 'build_session_fact')}/{new_run_id()}/session_data")


def duration_text_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.duration_text_format(tables.read_records(spark, tables_dir))


def gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.gold_reconciliation(_current(spark, tables_dir))


def validate_session_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the rows that break a rule and the clean rows to folders of their own; returns the violations."""
    root = f"{_root(spark, 'validate_session_records')}/{new_run_id()}"
    violations, clean = rec.validate_session_records(tables.read_records(spark, tables_dir))
    clean.write.parquet(f"{root}/clean")
    return persist_table(violations, f"{root}/quarantine")


def approx_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.approx_session_length_quantiles(_current(spark, tables_dir))


def approx_distinct_characters_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.approx_distinct_characters_per_zone(tables.read_records(spark, tables_dir))


# Reports.


def session_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.session_report(_current(spark, tables_dir), DEFAULT)


def adventure_day_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.adventure_day_numbering(_current(spark, tables_dir), DEFAULT)


def combat_spell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.combat_spell_report(_current(spark, tables_dir), DEFAULT)


def zone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_report(
        _current(spark, tables_dir), tables.read_zone_catalog(spark, tables_dir), DEFAULT
    )


def dungeon_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dungeon_report(
        _current(spark, tables_dir), tables.read_zone_catalog(spark, tables_dir), DEFAULT
    )


def character_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.character_totals_report(_current(spark, tables_dir), DEFAULT)


def character_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of each character over its adventure days."""
    # Written once: the zones and the totals must number the same records alike.
    path = f"{_root(spark, 'character_journey')}/{new_run_id()}/current"
    return reports.character_journey(persist_table(_current(spark, tables_dir), path), DEFAULT)


def report_by_name(spark: SparkSession, tables_dir: str, name: str = "zones") -> DataFrame:
    return reports.report_by_name(
        name, _current(spark, tables_dir), tables.read_zone_catalog(spark, tables_dir), DEFAULT
    )


# The event log.


def _sessionized(spark: SparkSession, tables_dir: str, kinds, columns):
    return ev.sessionized_events(tables.read_events(spark, tables_dir), kinds, columns)


def scan_subscribed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.scan_event_log(spark, tables_dir).select("event_id", "character", "ts", "seq", "event")


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = tables.read_events(spark, tables_dir)
    return ev.dedupe_events(events, ["event_id", "character", "ts", "seq", "event", "received_at"])


def sessionize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, _sessions = _sessionized(spark, tables_dir, None, ())
    return sess.select("event_id", "character", "session_start", "ts", "seq", "event")


def own_events_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["event_id", "character", "event", "subevent", "source_name", "source_guid", "player_guid", "unit"]
    src = tables.read_events(spark, tables_dir).filter(F.col("event").isin(ev.COMBAT, ev.SPELLCAST))
    return ev.own_events(ev.dedupe_events(src.select(*cols, "received_at"), cols)).select(
        "event_id", "character", "event", "subevent"
    )


def resolve_spell_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["event_id", "character", "ts", "event", "unit", "spell_id"]
    src = tables.read_events(spark, tables_dir).filter(F.col("event") == ev.SPELLCAST)
    spells = dims.tracked_spells(tables.read_spell_catalog(spark, tables_dir), DEFAULT.profession_spells)
    named = ev.resolve_spell_names(ev.dedupe_events(src.select(*cols, "received_at"), cols), spells)
    return named.select("event_id", "character", "ts", "spell_id", "spell_name")


def kill_target_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, _sessions = _sessionized(spark, tables_dir, [ev.COMBAT, ev.TARGET], KILL_COLUMNS)
    return ss.kill_target_asof(sess).select(
        "event_id", "character", "session_start", "target_guid", "target_class", "is_elite"
    )


def session_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = ev.events_for(tables.read_events(spark, tables_dir), [], ())
    return ss.session_bounds(ev.closed_sessions(events))


def session_progress_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, sessions = _sessionized(spark, tables_dir, [ev.LEVEL_UP, ev.QUEST], ())
    return ss.session_progress_counts(sess, sessions).drop("session_id")


def session_kill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, sessions = _sessionized(spark, tables_dir, [ev.COMBAT, ev.TARGET], KILL_COLUMNS)
    return ss.session_kill_counts(sess, sessions).drop("session_id")


def loot_message_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["event_id", "character", "event", "message"]
    src = tables.read_events(spark, tables_dir).filter(F.col("event") == ev.LOOT)
    parsed = ev.parse_loot(ev.dedupe_events(src.select(*cols, "received_at"), cols))
    return parsed.select("event_id", "character", "item_name", "quantity", "is_loot", "is_craft", "keyword_hits")


def session_loot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, sessions = _sessionized(spark, tables_dir, [ev.LOOT], ["message"])
    return ss.session_loot_counts(sess, sessions).drop("session_id")


def combat_spell_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, _sessions = _sessionized(spark, tables_dir, [ev.COMBAT], ["subevent", "source_name", "spell_name"])
    return ss.combat_spell_map(sess).drop("session_id")


def profession_spell_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, _sessions = _sessionized(spark, tables_dir, [ev.SPELLCAST], ["unit", "spell_id"])
    spells = dims.tracked_spells(tables.read_spell_catalog(spark, tables_dir), DEFAULT.profession_spells)
    return ss.profession_spell_map(sess, spells).drop("session_id")


def balance_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, _sessions = _sessionized(spark, tables_dir, [ev.MONEY], ())
    return ss.balance_deltas(sess).drop("session_id")


def session_gold_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, sessions = _sessionized(spark, tables_dir, [ev.MONEY], ())
    return ss.session_gold_flows(sess, sessions).drop("session_id")


def zone_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, _sessions = _sessionized(spark, tables_dir, [ev.ZONE_CHANGE], ())
    return ss.zone_intervals(sess).drop("session_id")


def session_zone_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, _sessions = _sessionized(spark, tables_dir, [ev.ZONE_CHANGE], ())
    return ss.session_zone_maps(sess).drop("session_id")


def throttle_fall_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, sessions = _sessionized(spark, tables_dir, [ev.FALL], ["is_falling"])
    return ss.throttle_fall_samples(sess, sessions).select(
        "event_id", "character", "session_start", "ts", "is_falling"
    )


def session_jump_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, sessions = _sessionized(spark, tables_dir, [ev.FALL], ["is_falling"])
    kept = ss.throttle_fall_samples(sess, sessions)
    return ss.session_jump_counts(kept, sessions).drop("session_id")


def _session_records(spark: SparkSession, tables_dir: str, job: str, keyed: bool = False) -> DataFrame:
    """Full session records; the sessionized events are written once, by event kind,
    and every metric reads only its kinds and columns from there.  With ``keyed``,
    one session per character and login second."""
    work = f"{_root(spark, job)}/{new_run_id()}"
    events = tables.read_events(spark, tables_dir)
    closed = ev.closed_sessions(ev.events_for(events, [], ()))
    sessions = persist_table(history.first_logins(closed) if keyed else closed, f"{work}/sessions")
    sess = ev.sessionize(ev.events_for(events, None, RECORD_COLUMNS), sessions)
    sess = persist_table(sess, f"{work}/events", ["event"])
    spells = dims.tracked_spells(tables.read_spell_catalog(spark, tables_dir), DEFAULT.profession_spells)
    return ss.build_session_records(sess, sessions, spells).drop("session_start")


def build_session_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _session_records(spark, tables_dir, "build_session_records")


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = tables.read_events(spark, tables_dir)
    return ev.late_event_audit(ev.dedupe_events(events, ["event_id", "ts", "received_at"]))


def unclosed_session_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = ev.events_for(tables.read_events(spark, tables_dir), [], ())
    return audits.unclosed_session_audit(events, ev.closed_sessions(events))


def daily_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, sessions = _sessionized(spark, tables_dir, [ev.COMBAT, ev.TARGET], KILL_COLUMNS)
    return audits.daily_activity_rollup(ss.session_bounds(sessions), ss.session_kill_counts(sess, sessions))


def zone_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, _sessions = _sessionized(spark, tables_dir, [ev.ZONE_CHANGE], ())
    return audits.zone_transition_counts(sess)


def zone_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How central each zone is to the ways players take through the world."""
    return zone_ranks.zone_importance(zone_transition_counts(spark, tables_dir))


def top_looted_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["event_id", "character", "event", "message"]
    src = tables.read_events(spark, tables_dir).filter(F.col("event") == ev.LOOT)
    return audits.top_looted_items(ev.parse_loot(ev.dedupe_events(src.select(*cols, "received_at"), cols)))


def kill_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    sess, sessions = _sessionized(spark, tables_dir, [ev.COMBAT, ev.TARGET], KILL_COLUMNS)
    return audits.kill_leaderboard(ss.session_kill_counts(sess, sessions))


def level_pace_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play time that each character needed to reach each level."""
    sess, sessions = _sessionized(spark, tables_dir, [ev.LEVEL_UP], ())
    return progress.level_pace(sess, sessions)


def dungeon_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dungeon run with its length and kills."""
    sess, _sessions = _sessionized(spark, tables_dir, [ev.COMBAT, ev.TARGET, ev.ZONE_CHANGE], KILL_COLUMNS)
    return progress.dungeon_runs(sess, tables.read_zone_catalog(spark, tables_dir))


def dungeon_elite_funnel(spark: SparkSession, tables_dir: str, time_limit: int = 600) -> DataFrame:
    """How many dungeon runs lead to an elite kill and then to loot within ``time_limit`` seconds."""
    kinds = [ev.COMBAT, ev.TARGET, ev.ZONE_CHANGE, ev.LOOT]
    sess, _sessions = _sessionized(spark, tables_dir, kinds, (*KILL_COLUMNS, "message"))
    return progress.dungeon_elite_funnel(sess, tables.read_zone_catalog(spark, tables_dir), time_limit)


def zone_peak_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each zone was most crowded, and by how many characters."""
    sess, _sessions = _sessionized(spark, tables_dir, [ev.ZONE_CHANGE], ())
    return presence.zone_peak_population(presence.zone_stays(sess))


def player_return_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long players stay away after a session, those not yet back counted fairly."""
    events = tables.read_events(spark, tables_dir)
    markers = ev.events_for(events, [], ())
    return presence.player_return_curve(markers, ev.closed_sessions(markers), events.agg(F.max("ts")).first()[0])


def return_forecast(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 1, 1)
) -> DataFrame:
    """The chance, after each session from ``cutoff`` on, that its player is back within a week.

    The model learns from earlier sessions.  It is saved as ``model`` for later forecasts,
    and its error as ``errors``, beside the error of one constant chance for all.
    """
    run = f"{_root(spark, 'return_forecast')}/{new_run_id()}"
    events = tables.read_events(spark, tables_dir)
    markers = ev.events_for(events, [], ())
    habits = persist_table(forecast.session_habits(markers, ev.closed_sessions(markers)), f"{run}/habits")
    model, share = forecast.train_forecast(habits, cutoff)
    if model is not None:
        model.save(f"{run}/model")
    log_end = F.lit(events.agg(F.max("ts")).first()[0]).cast("timestamp_ntz")
    ended = F.col("session_end").between(F.lit(cutoff).cast("timestamp_ntz"), log_end - forecast.week())
    found = persist_table(forecast.forecast_returns(habits.where(ended), model), f"{run}/forecasts")
    forecast.forecast_errors(found, share).write.parquet(f"{run}/errors")
    return found.select(
        F.col("session_id").alias("event_id"), "character", F.col("session_end").alias("logout_at"), "returned", "return_probability"
    )


def items_looted_together(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Sets of items often looted in the same session."""
    sess, _sessions = _sessionized(spark, tables_dir, [ev.LOOT], ["message"])
    return patterns.items_looted_together(patterns.loot_baskets(ev.parse_loot(sess)), min_share)


def frequent_zone_routes(spark: SparkSession, tables_dir: str, min_share: float = 0.02) -> DataFrame:
    """Routes that many characters travel within one session."""
    sess, sessions = _sessionized(spark, tables_dir, [ev.ZONE_CHANGE], ())
    return patterns.frequent_zone_routes(sess, sessions, min_share)


def play_habit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each character's weekly play time changed for good."""
    return habits.play_habit_changes(_current(spark, tables_dir))


def recover_lost_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild sessions without a logout and add them, marked as recovered, to the session history."""
    work = f"{_root(spark, 'recover_lost_sessions')}/{new_run_id()}"
    events = tables.read_events(spark, tables_dir)
    lost = persist_table(ev.lost_sessions(ev.events_for(events, [], ()), events), f"{work}/sessions")
    sess = ev.sessionize(ev.events_for(events, None, RECORD_COLUMNS), lost)
    sess = persist_table(sess, f"{work}/events", ["event"])
    found = persist_table(progress.lost_session_records(sess, lost), f"{work}/recovered")
    ended = found.select(F.col("event_id").alias("session_id"), F.col("last_event_at").alias("session_end"))
    spells = dims.tracked_spells(tables.read_spell_catalog(spark, tables_dir), DEFAULT.profession_spells)
    keyed = history.first_logins(lost).drop("session_end").join(ended, "session_id")
    records = ss.build_session_records(sess, keyed, spells).drop("session_start")
    history.add_event_sessions(spark, _history(spark, tables_dir), history.RECOVERED, records)
    return found


def session_spell_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the client's saved spell counts differ from the event log."""
    sess, sessions = _sessionized(spark, tables_dir, [ev.COMBAT], ["subevent", "source_name", "spell_name"])
    return reconciliation.spell_reconciliation(sess, sessions, tables.read_table(spark, tables_dir, "session_saves"))


def zone_level_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of its time each character spends in zones made for its level."""
    return reconciliation.zone_level_fit(_current(spark, tables_dir), tables.read_zone_catalog(spark, tables_dir))


# Uploaded session files, the warehouse and the exports.  These jobs write
# under ``output_root(spark)``, each run in its own folder.

PARSED_RECORD_COLUMNS = (
    "upload_id",
    "record_no",
    "date",
    "character",
    "kills",
    "eliteKills",
    "goldEarned",
    "goldSpent",
    "goldNetChange",
    "startLevel",
    "levelsGained",
    "questsTurnedIn",
    "itemsLooted",
    "herbGathering",
    "alchemyCreations",
    "sessionDuration",
    "jumpCount",
    "spellCombatCount",
    "spellProfessionCount",
    "zoneDurations",
    "zonesVisited",
)


def _root(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/{job}"


def _source_id(tables_dir: str) -> str:
    """Names what is kept from run to run: one history and one warehouse per source folder."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]


def _warehouse(spark: SparkSession, tables_dir: str) -> str:
    """Where refreshes, full runs and restores publish the same production tables."""
    return f"{_root(spark, 'warehouse')}/{_source_id(tables_dir)}"


def _history(spark: SparkSession, tables_dir: str) -> str:
    return f"{_root(spark, 'session_history')}/{_source_id(tables_dir)}"


def parse_session_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    uploads = sf.parse_uploads(tables.read_session_files(spark, tables_dir))
    return sf.parse_session_files(uploads).select(*PARSED_RECORD_COLUMNS)


def quarantine_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _root(spark, "quarantine_bad_files")
    run_id = new_run_id()
    rejects = sf.quarantine_bad_files(sf.parse_uploads(tables.read_session_files(spark, tables_dir)))
    rejects.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{root}/rejects")
    written = spark.read.parquet(f"{root}/rejects").filter(F.col("run_id") == run_id)
    return written.select("upload_id", "account_name", "file_name", "prefix", "reason")


def ingest_session_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _root(spark, "ingest_session_files")
    counts, _latest = refresh_run.ingest_uploads(
        spark,
        tables.read_session_files(spark, tables_dir),
        tables.read_zone_catalog(spark, tables_dir),
        root,
        new_run_id(),
    )
    return counts


def backup_staging_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _warehouse(spark, tables_dir)
    run_id = new_run_id()
    refresh_run.ingest_uploads(
        spark,
        tables.read_session_files(spark, tables_dir),
        tables.read_zone_catalog(spark, tables_dir),
        root,
        run_id,
    )
    return warehouse.backup_staging(spark, f"{root}/runs/{run_id}", f"{root}/backups/{run_id}")


def restore_from_backup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back up the staging tables, then rebuild production from that backup alone."""
    root, run_id = _warehouse(spark, tables_dir), new_run_id()
    refresh_run.ingest_uploads(
        spark,
        tables.read_session_files(spark, tables_dir),
        tables.read_zone_catalog(spark, tables_dir),
        root,
        run_id,
    )
    backup = f"{root}/backups/{run_id}"
    warehouse.backup_staging(spark, f"{root}/runs/{run_id}", backup)
    return warehouse.restore_from_backup(spark, backup, root, run_id)


def incremental_upload_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load what each upload adds or changes against the account's previous upload."""
    root = f"{_root(spark, 'incremental_upload_load')}/{new_run_id()}"
    return incremental.load_changes(spark, tables.read_session_files(spark, tables_dir), root)


def refresh_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    root, run_id = _warehouse(spark, tables_dir), new_run_id()
    # Written once, so that all tables hold the same version of every session.
    current = persist_table(_current(spark, tables_dir), f"{root}/runs/{run_id}/current")
    return warehouse.refresh_production(
        spark, current, tables.read_zone_catalog(spark, tables_dir), root, run_id
    )


def export_reports_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _root(spark, "export_reports_csv")
    run = f"{root}/runs/{new_run_id()}"
    current = persist_table(_current(spark, tables_dir), f"{run}/current")
    built = reports.report_builders(current, tables.read_zone_catalog(spark, tables_dir), DEFAULT)
    return export.export_reports_csv(
        spark,
        {name: build() for name, build in built.items()},
        f"{run}/csv",
        f"{root}/export_manifest",
    )


def run_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_run.run_full_refresh(
        spark,
        tables.read_session_files(spark, tables_dir),
        tables.read_zone_catalog(spark, tables_dir),
        _warehouse(spark, tables_dir),
    )


def purge_old_runs(spark: SparkSession, tables_dir: str, keep_runs: int = 1) -> DataFrame:
    """Refresh month by month in a warehouse of this run's own, then clean it up."""
    return retention.purge_old_runs(
        spark,
        tables.read_records(spark, tables_dir),
        tables.read_zone_catalog(spark, tables_dir),
        f"{_root(spark, 'purge_old_runs')}/{new_run_id()}",
        keep_runs,
    )


def append_session_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the closed sessions of the event log to the session history; returns those of the history."""
    built = _session_records(spark, tables_dir, "append_session_log", keyed=True)
    closed = history.add_event_sessions(spark, _history(spark, tables_dir), history.CLOSED, built)
    return closed.select("character", "date", "sessionDuration")


def session_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the session history up to date from all sources; every session once, with its origin."""
    root = _history(spark, tables_dir)
    history.add_saved_records(spark, root, tables.read_records(spark, tables_dir))
    append_session_log(spark, tables_dir)
    recover_lost_sessions(spark, tables_dir)
    return history.read_sessions(spark, root).select(
        "character",
        "date",
        "origin",
        F.col("sessionDuration").alias("session_duration"),
        F.col("startLevel").alias("start_level"),
        F.col("levelsGained").alias("levels_gained"),
        F.col("questsTurnedIn").alias("quests_turned_in"),
        "kills",
        F.col("eliteKills").alias("elite_kills"),
        F.col("itemsLooted").cast("long").alias("items_looted"),
        F.col("goldEarned").alias("gold_earned"),
        F.col("goldSpent").alias("gold_spent"),
    )


def session_record_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each version of each session record once; when it was valid, and its main values."""
    root = f"{_root(spark, 'session_record_versions')}/{_source_id(tables_dir)}"
    stored = versions.store_versions(spark, root, tables.read_records(spark, tables_dir))
    return stored.select(
        "character", "date", "version", "valid_from", "valid_to", "kills", F.col("sessionDuration").alias("session_duration")
    )


def upsert_session_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges all session records into the history as one arriving batch, read once."""
    root = f"{_root(spark, 'upsert_session_history')}/{new_run_id()}"
    history = warehouse.upsert_history(spark, root, rec.keyed_records(tables.read_records(spark, tables_dir)))
    return history.select("character", "date", "kills", "sessionDuration", "ingested_at")


# Live jobs: each drains the table as a stream (all files present now) and
# returns what its sink holds afterwards.


def _stream_run(spark: SparkSession, job: str) -> str:
    return f"{_root(spark, job)}/{new_run_id()}"


def stream_dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _stream_run(spark, "stream_dedupe_events")
    events = stream_sources.table_stream(spark, tables_dir, "game_events")
    stream_sources.run_append(live.dedupe_event_stream(events), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final hourly counts appended so far; hours within the lateness of the
    newest event stay open until later events (or a heartbeat) close them."""
    run = _stream_run(spark, "stream_hourly_event_counts")
    events = stream_sources.table_stream(spark, tables_dir, "game_events")
    stream_sources.run_append(live.hourly_event_counts(events), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_character_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _stream_run(spark, "stream_character_totals")
    records = stream_sources.table_stream(spark, tables_dir, "session_records")
    stream_sources.run_update(live.newest_sessions(records), f"{run}/out", f"{run}/checkpoint")
    return live.character_totals(stream_sources.latest_per_key(spark, f"{run}/out", ["character", "date"]))


def stream_session_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _stream_run(spark, "stream_session_files_ingest")
    files = stream_sources.table_stream(spark, tables_dir, "session_files")
    file_ingest.run_file_ingest(files, tables.read_zone_catalog(spark, tables_dir), run, f"{run}/checkpoint")
    return file_ingest.ingest_status(spark, run)
