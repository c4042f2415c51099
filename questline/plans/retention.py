"""Clean-up after repeated refreshes, and the refreshes of past months it is shown on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.operators import records as rec
from questline.plans import warehouse
from questline.plans.storage import folder_exists, new_run_id, persist_table, remove_folder
from questline.schemas import PRODUCTION_TABLES


def refresh_by_month(
    spark: SparkSession, records: DataFrame, zone_catalog: DataFrame, root: str
) -> list[tuple[dt.date, str, int]]:
    """Refresh production once per month of ``ingested_at``, each time from all records until its end.

    Returns month, run id and rows of ``session_data``, in time order.
    """
    month = F.trunc("ingested_at", "month").alias("month")
    runs = []
    for row in records.select(month).where("month IS NOT NULL").distinct().orderBy("month").collect():
        run_id = new_run_id()
        until = F.add_months(F.lit(row["month"]), 1)
        arrived = rec.current_records(records.where(F.to_date("ingested_at") < until))
        current = persist_table(arrived, f"{root}/runs/{run_id}/current")
        counts = warehouse.refresh_production(spark, current, zone_catalog, root, run_id)
        rows = counts.where("table_name = 'session_data'").first()["row_count"]
        runs.append((row["month"], run_id, rows))
    return runs


def purge_runs(spark: SparkSession, root: str, made: list[str], keep_runs: int = 1) -> list[str]:
    """Remove the stored data of all runs in ``made`` but the last ``keep_runs`` successful ones.

    ``made`` are the ids of runs that the caller itself has written; nothing else is
    touched.  Failed and unfinished runs go too, and working copies of every run.  The
    refresh log keeps its rows, and the published run always stays.  Returns the ids that are kept.
    """
    log = warehouse.read_log(spark, root)
    done = set()
    if log is not None:
        mine = log.where((F.col("status") == "Success") & F.col("run_id").isin(made))
        done = {row["run_id"] for row in mine.select("run_id").distinct().collect()}
    successful = [run_id for run_id in made if run_id in done]
    kept = successful[-max(keep_runs, 1) :]
    for run_id in made:
        remove_folder(spark, f"{root}/runs/{run_id}")
        if run_id not in kept:
            for table in PRODUCTION_TABLES:
                remove_folder(spark, warehouse.production_path(root, table, run_id))
    return kept


def can_be_read(spark: SparkSession, root: str, run_id: str) -> bool:
    """Whether the four tables that reports read are all there."""
    paths = (warehouse.production_path(root, table, run_id) for table in warehouse.REPORTED_TABLES)
    return all(folder_exists(spark, f"{path}/_SUCCESS") for path in paths)


def purge_old_runs(
    spark: SparkSession, records: DataFrame, zone_catalog: DataFrame, root: str, keep_runs: int = 1
) -> DataFrame:
    """Refresh production month by month, clean up, and tell which months can still be read."""
    runs = refresh_by_month(spark, records, zone_catalog, root)
    purge_runs(spark, root, [run_id for _, run_id, _ in runs], keep_runs)
    rows = [(month, rows, can_be_read(spark, root, run_id)) for month, run_id, rows in runs]
    return spark.createDataFrame(rows, "month date, session_rows bigint, kept boolean")
