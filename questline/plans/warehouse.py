"""Staging, backups, the production refresh and the session history.

Production is a set of Parquet tables written under a new ``run_id`` each
refresh.  A refresh publishes its run only by appending a ``Success`` row to
the refresh log after all tables are written, so readers (which resolve the
latest successful run) see either the complete new set or the previous one,
never a mix.  A failure appends an ``Error`` row and re-raises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questline.functions.text import text_to_map
from questline.functions.time import parse_time
from questline.operators import records as rec
from questline.operators.dimensions import dungeon_names
from questline.plans.storage import persist_table, read_parquet_if_exists, write_counted
from questline.schemas import (
    PRODUCTION_TABLES,
    REFRESH_LOG,
    STAGING_SESSIONS,
    STAGING_SPELLS,
    STAGING_ZONES,
)

# Staging table names and the names their backups keep.
STAGING_NAMES = {
    "sessions": "Sessions",
    "zone_durations": "ZoneDurations",
    "dungeons": "Dungeons",
    "combat_spells": "CombatSpells",
    "profession_spells": "professionSpells",
}
STAGING_SCHEMAS = {
    "sessions": STAGING_SESSIONS,
    "zone_durations": STAGING_ZONES,
    "dungeons": STAGING_ZONES,
    "combat_spells": STAGING_SPELLS,
    "profession_spells": STAGING_SPELLS,
}
REFRESH_PROCEDURE = "refresh_production"
REPORTED_TABLES = ("session_data", "session_zones", "session_dungeons", "session_combat_spells")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``df`` cast to ``schema``'s types, in its order (a bad value fails the write)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def staging_tables(sessions: DataFrame, zone_catalog: DataFrame) -> dict[str, DataFrame]:
    """The five staging tables of a set of session records."""
    zones = rec.zone_duration_rows(sessions)
    tables = {
        "sessions": rec.flatten_session_records(sessions),
        "zone_durations": zones,
        "dungeons": rec.dungeon_visit_rows(zones, zone_catalog),
        "combat_spells": rec.combat_spell_rows(sessions),
        "profession_spells": rec.profession_spell_rows(sessions),
    }
    return {name: conform(df, STAGING_SCHEMAS[name]) for name, df in tables.items()}


def write_staging(tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Replace each staging table under ``root/staging``; returns rows written per table."""
    return {name: write_counted(df, f"{root}/staging/{name}") for name, df in tables.items()}


def read_staging(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(STAGING_SCHEMAS[name]).parquet(f"{root}/staging/{name}")


def backup_staging(spark: SparkSession, root: str, backup_root: str) -> DataFrame:
    """Copy the five staging tables to one folder per named dataset; ``(dataset, row_count)``.

    Maps stay as their staging text.  Re-running the same backup overwrites it.
    """
    rows = []
    for name, dataset in STAGING_NAMES.items():
        n = write_counted(read_staging(spark, root, name), f"{backup_root}/{dataset}")
        rows.append((dataset, n))
    schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


def production_tables(current: DataFrame, zone_catalog: DataFrame) -> dict[str, DataFrame]:
    """The typed production tables of the current session records."""
    keyed = current.select("*", parse_time("date").alias("session_date_time"))

    def child(map_col: str, name_col: str, value_col: str) -> DataFrame:
        return keyed.select(
            F.col("character").alias("character_name"),
            "session_date_time",
            F.explode(map_col).alias(name_col, value_col),
        )

    zones = child("zoneDurations", "zone_name", "duration_seconds")
    names = dungeon_names(zone_catalog)
    dungeons = zones.join(names, zones["zone_name"] == names["dungeon_name"], "left_semi").select(
        "character_name",
        "session_date_time",
        F.col("zone_name").alias("dungeon_name"),
        "duration_seconds",
    )
    tables = {
        "session_data": rec.build_session_fact(current).sortWithinPartitions("session_date_time"),
        "session_zones": zones,
        "session_dungeons": dungeons,
        "session_combat_spells": child("spellCombatCount", "spell_name", "spell_count"),
        "session_profession_spells": child("spellProfessionCount", "spell_name", "spell_count"),
    }
    return {name: conform(df, PRODUCTION_TABLES[name]) for name, df in tables.items()}


def log_path(root: str) -> str:
    return f"{root}/refresh_log"


def append_log(
    spark: SparkSession, root: str, procedure: str, status: str, message: str, run_id: str
) -> None:
    row = [(procedure, status, message, run_id, dt.datetime.now())]
    spark.createDataFrame(row, REFRESH_LOG).write.mode("append").parquet(log_path(root))


def read_log(spark: SparkSession, root: str) -> DataFrame | None:
    return read_parquet_if_exists(spark, log_path(root), REFRESH_LOG)


def published_run(spark: SparkSession, root: str, procedure: str = REFRESH_PROCEDURE) -> str | None:
    """The run id of the latest successful refresh, or ``None`` before the first one."""
    log = read_log(spark, root)
    if log is None:
        return None
    latest = (
        log.filter((F.col("procedure_name") == procedure) & (F.col("status") == "Success"))
        .agg(F.max_by("run_id", F.struct("logged_at", "run_id")).alias("run_id"))
        .first()
    )
    return latest["run_id"] if latest else None


def production_path(root: str, table: str, run_id: str) -> str:
    return f"{root}/production/{table}/run_id={run_id}"


def read_production(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A production table as of the latest successful refresh."""
    run_id = published_run(spark, root)
    if run_id is None:
        return spark.createDataFrame([], PRODUCTION_TABLES[table])
    return spark.read.schema(PRODUCTION_TABLES[table]).parquet(production_path(root, table, run_id))


def create_tables(spark: SparkSession, root: str) -> None:
    """Declare the typed production tables: an empty published set if none exists yet."""
    if published_run(spark, root) is not None:
        return
    publish_tables(
        spark,
        {name: spark.createDataFrame([], schema) for name, schema in PRODUCTION_TABLES.items()},
        root,
        "initial",
    )


def publish_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    run_id: str,
    procedure: str = REFRESH_PROCEDURE,
) -> dict[str, int]:
    """Write every table under ``run_id``, then publish the run with a ``Success`` log row.

    On any error nothing is published (readers keep the previous run), an
    ``Error`` row with ``'Error: ' + message`` is logged, and the error is
    re-raised.
    """
    counts: dict[str, int] = {}
    try:
        for name, df in tables.items():
            counts[name] = write_counted(df, production_path(root, name, run_id))
    except Exception as exc:
        message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
        append_log(spark, root, procedure, "Error", f"Error: {message}", run_id)
        raise
    append_log(spark, root, procedure, "Success", "production tables refreshed", run_id)
    return counts


def refresh_production(
    spark: SparkSession, current: DataFrame, zone_catalog: DataFrame, root: str, run_id: str
) -> DataFrame:
    """Reload all production tables from the current session records, all or nothing.

    Returns ``(table_name, row_count)`` for the four report-facing tables;
    the profession counts are written in the same run.
    """
    counts = publish_tables(spark, production_tables(current, zone_catalog), root, run_id)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(name, counts[name]) for name in REPORTED_TABLES], schema)


def restore_from_backup(spark: SparkSession, backup_root: str, root: str, run_id: str) -> DataFrame:
    """Reload all production tables from the backed-up staging tables alone; returns ``session_data``.

    The backup holds every uploaded copy of a session; one of them is kept, for
    all tables.
    """

    def dataset(name: str) -> DataFrame:
        return spark.read.schema(STAGING_SCHEMAS[name]).parquet(f"{backup_root}/{STAGING_NAMES[name]}")

    sessions = rec.keyed_records(dataset("sessions")).dropDuplicates(list(rec.KEY)).withColumns(
        {
            "zoneDurations": text_to_map("zoneDurations"),
            "spellCombatCount": text_to_map("spellCombatCount", T.IntegerType()),
            "spellProfessionCount": text_to_map("spellProfessionCount", T.IntegerType()),
        }
    )
    # Written once, so that all tables hold the same copy of every session.
    kept = persist_table(sessions, f"{root}/runs/{run_id}/restored")
    dungeons = dataset("dungeons").select(F.col("zone").alias("zone_name"), F.lit("dungeon").alias("zone_type"))
    publish_tables(spark, production_tables(kept, dungeons), root, run_id)
    return read_production(spark, root, "session_data")


# Session history kept by (character, date), stored by month of the login
# text.  Each merge rewrites only the months its batch touches, as a new
# version of those months; a manifest row per (month, version) commits them.

HISTORY_KEY = ("character", "date")
_MONTH = "_month"


def _manifest_path(root: str) -> str:
    return f"{root}/manifest"


def _month_of(date: str = "date"):
    """The month of a login text, safe as a folder name; malformed texts share one."""
    month = F.regexp_extract(F.col(date), r"^\d{4}-\d{2}(?=-)", 0)
    return F.when(month != "", month).otherwise(F.lit("unknown"))


def _latest_versions(spark: SparkSession, root: str) -> dict[str, int]:
    manifest = read_parquet_if_exists(spark, _manifest_path(root))
    if manifest is None:
        return {}
    rows = manifest.groupBy("month").agg(F.max("version").alias("version")).collect()
    return {r["month"]: int(r["version"]) for r in rows}


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The committed history (latest version of every month), or ``None`` if absent."""
    latest = _latest_versions(spark, root)
    if not latest:
        return None
    paths = [f"{root}/v={v}/{_MONTH}={m}" for m, v in sorted(latest.items())]
    return spark.read.option("basePath", root).parquet(*paths).drop("v", _MONTH)


def upsert_history(spark: SparkSession, root: str, batch: DataFrame, order_column: str = "ingested_at") -> DataFrame:
    """Merge a batch of records into the history by ``(character, date)``.

    A new key is inserted; an existing one is replaced only by a row with a
    later ``order_column``; nothing is deleted.  Only the months present in
    the batch are read and rewritten, under a new version, and the manifest
    rows that point readers at them are appended last: a crash mid-write
    leaves the previous versions in force, and merging the same batch again
    gives the same history.
    """
    incoming = rec.current_records(batch, order_column).withColumn(_MONTH, _month_of())
    months = [r[_MONTH] for r in incoming.select(_MONTH).distinct().collect()]
    latest = _latest_versions(spark, root)
    version = max(latest.values(), default=0) + 1
    touched = [f"{root}/v={latest[m]}/{_MONTH}={m}" for m in months if m in latest]
    merged = incoming
    if touched:
        before = spark.read.option("basePath", root).parquet(*touched).drop("v")
        merged = rec.current_records(before.unionByName(incoming, allowMissingColumns=True), order_column)
        merged = merged.withColumn(_MONTH, _month_of())
    merged.write.mode("overwrite").partitionBy(_MONTH).parquet(f"{root}/v={version}")
    now = dt.datetime.now()
    commit = spark.createDataFrame([(m, version, now) for m in months], "month string, version long, committed_at timestamp")
    commit.write.mode("append").parquet(_manifest_path(root))
    return read_history(spark, root)


def append_new_sessions(spark: SparkSession, root: str, sessions: DataFrame) -> DataFrame:
    """Append sessions whose ``(character, date)`` is not yet in the log; create it if absent.

    Returns the whole log after the append.  Appending the same sessions
    again adds nothing.  The log is stored by month, and only the months of the
    arriving sessions are read.
    """
    fresh = sessions.dropDuplicates(list(HISTORY_KEY)).withColumn(_MONTH, _month_of())
    existing = read_parquet_if_exists(spark, root)
    if existing is not None:
        months = [row[_MONTH] for row in fresh.select(_MONTH).distinct().collect()]
        known = existing.filter(F.col(_MONTH).isin(months)).select(*HISTORY_KEY)
        fresh = fresh.join(known, list(HISTORY_KEY), "left_anti")
    fresh.write.mode("append").partitionBy(_MONTH).parquet(root)
    return spark.read.parquet(root).drop(_MONTH)
