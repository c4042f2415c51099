"""Continuous ingest of uploaded session files.

New upload rows (or files) are parsed in each micro-batch.  Every output of
a batch (upload status, rejects, the five staging tables) is written under
``batch_id=<id>``; a replayed batch rewrites exactly its own folders, so with
the query checkpoint each upload lands once, even across a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from questline.operators.dimensions import dungeon_names
from questline.plans import warehouse
from questline.sources import session_files as sf


def ingest_batch(zone_catalog: DataFrame, root: str):
    """The ``foreachBatch`` function: parse, quarantine, stage and record status."""
    names = dungeon_names(zone_catalog)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch_id={batch_id}"
        sf.parse_uploads(batch).write.mode("overwrite").parquet(f"{root}/uploads/{part}")
        uploads = spark.read.parquet(f"{root}/uploads/{part}")
        sf.quarantine_bad_files(uploads).write.mode("overwrite").parquet(f"{root}/rejects/{part}")
        parsed = sf.parse_session_files(uploads)
        for name, table in warehouse.staging_tables(parsed, zone_catalog).items():
            table.write.mode("overwrite").parquet(f"{root}/staging/{name}/{part}")
        sf.upload_counts(uploads, names).write.mode("overwrite").parquet(f"{root}/status/{part}")

    return run


def run_file_ingest(
    files: DataFrame, zone_catalog: DataFrame, root: str, checkpoint: str, once: bool = True
) -> None:
    """Start (and with ``once``, drain) the ingest stream over ``files``."""
    writer = files.writeStream.foreachBatch(ingest_batch(zone_catalog, root)).option(
        "checkpointLocation", checkpoint
    )
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()


def ingest_status(spark: SparkSession, root: str) -> DataFrame:
    """Status and staging row counts of every upload ingested so far."""
    return spark.read.parquet(f"{root}/status").drop("batch_id")
