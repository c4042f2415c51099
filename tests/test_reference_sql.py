"""Each job against its reference SQL (DuckDB) over the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import diff, duck
from questline import jobs
from questline.operators import events_sql, presence_sql, progress_sql, reconciliation_sql, records_sql
from questline.plans import history_sql, reports_sql

CASES = {
    "scan_subscribed_events": events_sql.SCAN_SUBSCRIBED_EVENTS,
    "dedupe_events": events_sql.DEDUPE_EVENTS,
    "sessionize_events": events_sql.SESSIONIZE_EVENTS,
    "own_events_filter": events_sql.OWN_EVENTS_FILTER,
    "resolve_spell_names": events_sql.RESOLVE_SPELL_NAMES,
    "kill_target_asof": events_sql.KILL_TARGET_ASOF,
    "session_bounds": events_sql.SESSION_BOUNDS,
    "session_progress_counts": events_sql.SESSION_PROGRESS_COUNTS,
    "session_kill_counts": events_sql.SESSION_KILL_COUNTS,
    "loot_message_parse": events_sql.LOOT_MESSAGE_PARSE,
    "session_loot_counts": events_sql.SESSION_LOOT_COUNTS,
    "combat_spell_map": events_sql.COMBAT_SPELL_MAP,
    "profession_spell_map": events_sql.PROFESSION_SPELL_MAP,
    "balance_deltas": events_sql.BALANCE_DELTAS,
    "session_gold_flows": events_sql.SESSION_GOLD_FLOWS,
    "zone_intervals": events_sql.ZONE_INTERVALS,
    "session_zone_maps": events_sql.SESSION_ZONE_MAPS,
    "throttle_fall_samples": events_sql.THROTTLE_FALL_SAMPLES,
    "session_jump_counts": events_sql.SESSION_JUMP_COUNTS,
    "build_session_records": events_sql.SESSION_RECORDS,
    "late_event_audit": events_sql.LATE_EVENT_AUDIT,
    "unclosed_session_audit": events_sql.UNCLOSED_SESSION_AUDIT,
    "daily_activity_rollup": events_sql.DAILY_ACTIVITY_ROLLUP,
    "zone_transition_counts": events_sql.ZONE_TRANSITION_COUNTS,
    "top_looted_items": events_sql.TOP_LOOTED_ITEMS,
    "kill_leaderboard": events_sql.KILL_LEADERBOARD,
    "session_spell_reconciliation": reconciliation_sql.SPELL_RECONCILIATION,
    "zone_level_fit": reconciliation_sql.ZONE_LEVEL_FIT,
    "level_pace_report": progress_sql.LEVEL_PACE,
    "dungeon_run_log": progress_sql.DUNGEON_RUNS,
    "recover_lost_sessions": progress_sql.RECOVERED_SESSIONS,
    "zone_peak_population": presence_sql.ZONE_PEAKS,
    "player_return_curve": presence_sql.RETURN_CURVE,
    "dungeon_elite_funnel": presence_sql.DUNGEON_FUNNEL,
    "session_history": history_sql.SESSION_HISTORY,
    "session_record_versions": history_sql.RECORD_VERSIONS,
    "purge_old_runs": history_sql.MONTHLY_REFRESHES,
    "character_journey": reports_sql.CHARACTER_JOURNEY,
    "map_text_roundtrip": records_sql.MAP_TEXT_ROUNDTRIP,
    "flatten_session_records": records_sql.FLATTEN_SESSION_RECORDS,
    "zone_duration_rows": records_sql.ZONE_DURATION_ROWS,
    "combat_spell_rows": records_sql.COMBAT_SPELL_ROWS,
    "profession_spell_rows": records_sql.PROFESSION_SPELL_ROWS,
    "dungeon_visit_rows": records_sql.DUNGEON_VISIT_ROWS,
    "session_spell_totals": records_sql.SESSION_SPELL_TOTALS,
    "herb_count_fallback": records_sql.HERB_COUNT_FALLBACK,
    "zones_excluding_dungeons": records_sql.ZONES_EXCLUDING_DUNGEONS,
    "build_session_fact": records_sql.BUILD_SESSION_FACT,
    "duration_text_format": records_sql.DURATION_TEXT_FORMAT,
    "dedupe_session_records": records_sql.DEDUPE_SESSION_RECORDS,
    "validate_session_records": records_sql.VALIDATE_SESSION_RECORDS,
    "gold_reconciliation": records_sql.GOLD_RECONCILIATION,
    "session_report": reports_sql.SESSION_REPORT,
    "adventure_day_numbering": reports_sql.ADVENTURE_DAY_NUMBERING,
    "combat_spell_report": reports_sql.COMBAT_SPELL_REPORT,
    "zone_report": reports_sql.ZONE_REPORT,
    "dungeon_report": reports_sql.DUNGEON_REPORT,
    "character_totals_report": reports_sql.CHARACTER_TOTALS_REPORT,
    "report_by_name": reports_sql.ZONE_REPORT,
    "refresh_production": records_sql.PRODUCTION_ROW_COUNTS,
    "append_session_log": events_sql.APPENDED_SESSIONS,
    "upsert_session_history": records_sql.CURRENT_RECORD_HISTORY,
    "stream_character_totals": records_sql.CHARACTER_TOTALS,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, con, name):
    result = getattr(jobs, name)(spark, sf001)
    problem = diff(result, con, CASES[name])
    assert problem is None, problem


def test_sorted_reports_keep_their_order(spark, sf001, con):
    for name, sql in [
        ("zone_report", reports_sql.ZONE_REPORT),
        ("dungeon_report", reports_sql.DUNGEON_REPORT),
        ("combat_spell_report", reports_sql.COMBAT_SPELL_REPORT),
    ]:
        got = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
        want = [tuple(r) for r in con.sql(sql).fetchall()]
        assert got == want, name


def test_export_counts_match_reports(spark, sf001, con):
    manifest = jobs.export_reports_csv(spark, sf001)
    got = {r["report"]: r["row_count"] for r in manifest.collect()}
    want = dict(con.sql(reports_sql.REPORT_ROW_COUNTS).fetchall())
    assert got == want
