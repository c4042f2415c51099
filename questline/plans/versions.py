"""Every version of each session record, with the time from which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.functions.text import map_entries_sorted
from questline.operators.records import KEY, MAP_FIELDS, keyed_records
from questline.plans.storage import read_parquet_if_exists
from questline.schemas import SESSION_RECORD_FIELDS


def _digest() -> Column:
    """One value for all saved fields; null differs from empty, and the order of map entries doesn't matter."""
    fields = [
        (map_entries_sorted(name) if name in MAP_FIELDS else F.col(name)).alias(name) for name, _ in SESSION_RECORD_FIELDS
    ]
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)


def record_versions(records: DataFrame) -> DataFrame:
    """Full records with ``valid_from``, one for each time at which a session's values changed.

    Rows of one ingestion time count as a set of values.  If they differ, the record with
    most kills stands for them, then the one with the longest duration.
    """
    names = [name for name, _ in SESSION_RECORD_FIELDS]
    distinct = keyed_records(records).withColumn("_digest", _digest()).dropDuplicates([*KEY, "ingested_at", "_digest"])
    best = F.struct("kills", "sessionDuration", "_digest")
    times = distinct.groupBy(*KEY, "ingested_at").agg(
        F.array_sort(F.collect_set("_digest")).alias("_values"),
        F.max_by(F.struct(*names), best).alias("_record"),
    )
    in_time = Window.partitionBy(*KEY).orderBy("ingested_at")
    changed = ~F.col("_values").eqNullSafe(F.lag("_values").over(in_time))
    return times.withColumn("_changed", changed).where("_changed").select("_record.*", F.col("ingested_at").alias("valid_from"))


def store_versions(spark: SparkSession, root: str, records: DataFrame) -> DataFrame:
    """Append the versions that aren't stored yet; returns all of them, as :func:`read_versions`."""
    found = record_versions(records)
    stored = read_parquet_if_exists(spark, root)
    if stored is not None:
        found = found.join(stored.select(*KEY, "valid_from"), [*KEY, "valid_from"], "left_anti")
    found.write.mode("append").parquet(root)
    return read_versions(spark, root)


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """Stored versions, numbered in time, with ``valid_to``: the moment the next one replaced them."""
    in_time = Window.partitionBy(*KEY).orderBy("valid_from")
    return spark.read.parquet(root).select(
        "*",
        F.row_number().over(in_time).cast("long").alias("version"),
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )


def records_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The session records as they were at ``moment``."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(valid).drop("version", "valid_from", "valid_to")
