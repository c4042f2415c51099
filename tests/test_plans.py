"""Physical plans: batch jobs stay in the JVM, and event scans are pruned."""

from __future__ import annotations

import pytest

from questline import jobs

BATCH_JOBS = [
    "sessionize_events",
    "session_loot_counts",
    "zone_report",
    "session_report",
    "character_totals_report",
    "kill_leaderboard",
    "parse_session_files",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_run_no_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow"):
        assert node not in text, f"{name} plans {node}"


def test_event_scan_reads_only_needed_kinds_and_columns(spark, sf001):
    text = jobs.session_loot_counts(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "PushedFilters: [In(event, [CHAT_MSG_LOOT,PLAYER_LOGIN,PLAYER_LOGOUT])]" in text
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert read_schemas and all("is_falling" not in line and "target_guid" not in line for line in read_schemas)


def test_no_window_orders_a_whole_character_history(spark, sf001):
    """A window keyed by the character alone may only order the small per-day table."""
    text = plan_text(jobs.sessionize_events(spark, sf001))
    windows = [line.strip() for line in text.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        parts = line.split("], [")
        partition, order = parts[-2], parts[-1].rstrip("]")
        keys = [k.split("#")[0] for k in partition.split(", ") if k]
        if keys == ["character"]:
            assert order.startswith("_day"), line
