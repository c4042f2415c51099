"""One full refresh: uploaded files -> staging -> production -> CSV reports.

Every step writes under the run's own folder or publishes by appending a log
row, so a failed step leaves the earlier published tables readable, and the
error is logged and re-raised.  Parsed records are written once and read
back, which cuts the parse out of the lineage of every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.config import DEFAULT, TrackerConfig
from questline.operators.dimensions import dungeon_names
from questline.plans import export, reports, warehouse
from questline.plans.storage import new_run_id, persist_table, write_counted
from questline.sources import session_files as sf

RUN_PROCEDURE = "run_full_refresh"


def ingest_uploads(
    spark: SparkSession, files: DataFrame, zone_catalog: DataFrame, root: str, run_id: str
) -> tuple[DataFrame, DataFrame]:
    """Parse uploads, quarantine the rejects and stage every parsed record under the run's folder.

    Returns ``(upload status counts, latest session per (character, date))``.
    A rejected file is recorded and the run goes on.
    """
    run_root = f"{root}/runs/{run_id}"
    uploads = sf.without_bodies(sf.parse_uploads(files))
    write_counted(uploads, f"{run_root}/uploads")
    parsed_uploads = spark.read.parquet(f"{run_root}/uploads")
    sf.quarantine_bad_files(parsed_uploads).withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(
        f"{root}/rejects"
    )
    write_counted(sf.parse_session_files(parsed_uploads), f"{run_root}/parsed")
    parsed = spark.read.parquet(f"{run_root}/parsed")
    warehouse.write_staging(warehouse.staging_tables(parsed, zone_catalog), run_root)
    # The refresh and the reports start from the latest record of each session.
    latest = persist_table(sf.latest_sessions(parsed), f"{run_root}/latest")
    counts = sf.upload_counts(parsed_uploads, dungeon_names(zone_catalog))
    return counts, latest


def run_full_refresh(
    spark: SparkSession,
    files: DataFrame,
    zone_catalog: DataFrame,
    root: str,
    config: TrackerConfig = DEFAULT,
    run_id: str | None = None,
) -> DataFrame:
    """Run ingest, backup, production refresh and CSV export under one run id.

    Returns the export manifest (one row per report).
    """
    run_id = run_id or new_run_id()
    run_root = f"{root}/runs/{run_id}"
    try:
        _counts, latest = ingest_uploads(spark, files, zone_catalog, root, run_id)
        warehouse.backup_staging(spark, run_root, f"{root}/backups/{run_id}")
        warehouse.refresh_production(spark, latest, zone_catalog, root, run_id)
        built = reports.report_builders(latest, zone_catalog, config)
        manifest = export.export_reports_csv(
            spark,
            {name: build() for name, build in built.items()},
            f"{run_root}/csv",
            f"{root}/export_manifest",
        )
    except Exception as exc:
        message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        warehouse.append_log(spark, root, RUN_PROCEDURE, "Error", f"Error: {message}", run_id)
        raise
    warehouse.append_log(spark, root, RUN_PROCEDURE, "Success", "run complete", run_id)
    return manifest
