"""Streaming sources and sinks shared by the live jobs.

Sources are file streams over a folder into which new Parquet files arrive;
each file is read once, tracked by the query's checkpoint.  Sinks run with a
checkpoint on the shared file system, so a restarted query resumes where it
stopped.  Update-mode results go through :func:`write_batches`, which stores
each micro-batch under its batch id (rewritten whole if the batch is
replayed) so the latest row per key is the current answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from questline.schemas import TABLE_SCHEMAS
from questline.sources.tables import table_stream_path


def folder_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files under ``folder`` as a stream, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Sub-folders named key=value add partition columns; keep the declared ones only.
    return reader.parquet(folder).select(*schema.fieldNames())


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One input table of ``tables_dir``, a file or a folder of files, as a stream with its declared schema."""
    return folder_stream(spark, table_stream_path(tables_dir, name), TABLE_SCHEMAS[name], max_files_per_trigger)


def run_append(df: DataFrame, out: str, checkpoint: str, once: bool = True) -> None:
    """Append the stream's rows to Parquet at ``out``; with ``once``, process what is there and stop."""
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer).start(out)
    if once:
        query.awaitTermination()


def write_batches(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each micro-batch under ``out/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def run_update(df: DataFrame, out: str, checkpoint: str, once: bool = True) -> None:
    """Run an update-mode stream whose changed rows land in per-batch folders under ``out``."""
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(write_batches(out))
        .option("checkpointLocation", checkpoint)
    )
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()


def latest_per_key(spark: SparkSession, out: str, key: list[str]) -> DataFrame:
    """The most recent row per key over all stored micro-batches of :func:`write_batches`."""
    stored = spark.read.parquet(out)
    newest = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    return stored.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") == 1).drop("_n", "batch_id")
