"""Where jobs write, and writes that count their rows on the way.

Jobs write under one root on the shared file system: the folder named by
``spark.questline.output.dir`` when set, else a ``questline`` folder in the
checkpoint folder or, where that is unset too, in the SQL warehouse.
All are read from the session; nothing goes to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

OUTPUT_DIR_CONF = "spark.questline.output.dir"


def output_root(spark: SparkSession) -> str:
    """The folder all writing jobs use (shared by every executor)."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    shared = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{shared.rstrip('/')}/questline"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved in the session's checkpoint folder.

    Every executor can read it there, so a lost one costs a re-read, not a
    recomputation.  A session without such a folder gets one below the output root.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{output_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def saved_table(df: DataFrame) -> DataFrame:
    """``df`` saved as Parquet below the output root and read back.

    Unlike a checkpoint, a table has a size that Spark knows, so it broadcasts a small one
    by itself instead of shuffling what it is joined with.
    """
    return persist_table(df, f"{output_root(df.sparkSession)}/saved/{new_run_id()}")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def read_parquet_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet data at ``path``, or ``None`` when nothing has been written there."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the files now, so a missing path fails here
        return df
    except AnalysisException:
        return None


def write_counted(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> int:
    """Write ``df`` and return how many rows were written, from the same pass.

    The count is an observed metric of the write itself, so the data is
    never scanned a second time to count it.
    """
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(seen.get.get("rows", 0) or 0)


def persist_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    Used where one intermediate result feeds many branches of a plan: each
    branch then scans the written table (pruning columns and partitions)
    instead of recomputing the shared lineage, and a lost executor costs a
    re-read, not a recomputation.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Partition columns come back last; select restores the original order.
    return df.sparkSession.read.parquet(path).select(*df.columns)


def _folder(spark: SparkSession, path: str):
    """The file system of ``path``, and ``path`` as it names it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, folder = _folder(spark, path)
    return files.exists(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself; one that isn't there is fine."""
    files, folder = _folder(spark, path)
    files.delete(folder, True)
