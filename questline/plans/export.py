"""Report export: CSV folders with a manifest, and database tables over JDBC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from questline.config import TIME_FORMAT
from questline.plans.storage import write_counted

# CSV that spreadsheet tools and pandas read back unchanged: a header row,
# quotes escaped by doubling, empty strings as empty fields, names with their
# outer spaces, plain timestamps.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
}

MANIFEST = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)


def export_csv(df: DataFrame, path: str) -> int:
    """Write one report as a CSV folder; returns the data rows written (counted in the same pass)."""
    return write_counted(df, path, fmt="csv", options=CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An exported report with its rows as they were; names are never null, so an empty one is an empty string."""
    read = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    names = [name for name in read.columns if name.endswith("_name")]
    return read.fillna("", subset=names) if names else read


def export_reports_csv(
    spark: SparkSession, reports: dict[str, DataFrame], folder: str, manifest_path: str | None = None
) -> DataFrame:
    """Write each report to ``folder/<name>`` and return (and append) the manifest.

    The manifest has one row per report: its name, the rows written, the
    folder and when it was written.
    """
    rows = []
    for name, df in reports.items():
        path = f"{folder.rstrip('/')}/{name}"
        written = export_csv(df, path)
        rows.append((name, written, path, dt.datetime.now()))
    manifest = spark.createDataFrame(rows, MANIFEST)
    if manifest_path:
        manifest.write.mode("append").parquet(manifest_path)
    return manifest


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 5000
) -> None:
    """Replace a database table with ``df``'s rows, inserted in batches of ``batch_size``."""
    (
        df.write.mode("overwrite")
        .option("batchsize", str(batch_size))
        .option("truncate", "false")
        .jdbc(url, table, properties=properties or {})
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database table as a DataFrame, read by ``num_partitions`` tasks when a
    numeric ``partition_column`` and its bounds are given (every row is read once)."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )
