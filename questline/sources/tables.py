"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.config import DEFAULT, TrackerConfig
from questline.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_stream_path(root: str, name: str) -> str:
    """A pattern for the same path: file streams take a single file only through a pattern, a folder either way."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of ``root`` (a folder of ``<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_events")


def read_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "session_records")


def read_session_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "session_files")


def read_spell_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spell_catalog")


def read_zone_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zone_catalog")


def scan_event_log(
    spark: SparkSession,
    root: str,
    kinds: tuple[str, ...] | None = None,
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The event log restricted to the subscribed and polled event kinds.

    Reads with the declared schema, in batch or as a file stream; the kind
    filter is an ``IN`` list that Spark pushes into the Parquet scan.
    """
    kinds = tuple(kinds or DEFAULT.subscribed_events)
    schema = TABLE_SCHEMAS["game_events"]
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(table_stream_path(root, "game_events")).select(*schema.fieldNames())
    else:
        df = spark.read.schema(schema).parquet(table_path(root, "game_events"))
    return df.filter(F.col("event").isin(list(kinds)))


def subscribed_events(events: DataFrame, config: TrackerConfig = DEFAULT) -> DataFrame:
    return events.filter(F.col("event").isin(list(config.subscribed_events)))
