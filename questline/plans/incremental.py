"""Load only what an upload adds to, or changes against, the account's previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.functions.text import map_entries_sorted
from questline.operators.numbering import ordinal_within
from questline.operators.records import KEY, MAP_FIELDS, keyed_records
from questline.plans.storage import persist_table
from questline.schemas import SESSION_RECORD_FIELDS
from questline.sources import session_files as sf


def previous_uploads(uploads: DataFrame) -> DataFrame:
    """``upload_id``, ``account_name`` and ``previous_upload_id``, the account's upload before."""
    numbered = ordinal_within(
        uploads.select("upload_id", "account_name", "uploaded_at"),
        "account_name",
        [F.col("uploaded_at"), F.col("upload_id")],
        F.to_date("uploaded_at"),
        "number",
    )
    before = numbered.select(
        "account_name", (F.col("number") + 1).alias("number"), F.col("upload_id").alias("previous_upload_id")
    )
    return numbered.join(before, ["account_name", "number"], "left").select(
        "upload_id", "account_name", "previous_upload_id"
    )


def session_changes(sessions: DataFrame, chain: DataFrame) -> DataFrame:
    """``upload_id``, ``record_no`` and ``change`` (new, changed, unchanged, lost) of each session.

    ``sessions`` holds one record per upload and session key.
    """
    fields = [name for name, _ in SESSION_RECORD_FIELDS if name not in KEY]
    saved = F.struct(*[map_entries_sorted(f).alias(f) if f in MAP_FIELDS else F.col(f) for f in fields])
    now = sessions.select("upload_id", *KEY, "record_no", saved.alias("now"))
    follows = chain.select(F.col("upload_id").alias("next_id"), F.col("previous_upload_id").alias("upload_id"))
    then = sessions.join(follows, "upload_id").select(F.col("next_id").alias("upload_id"), *KEY, saved.alias("then"))
    change = (
        F.when(F.col("then").isNull(), "new")
        .when(F.col("now").isNull(), "lost")
        .when(F.col("now") == F.col("then"), "unchanged")
        .otherwise("changed")
    )
    return now.join(then, ["upload_id", *KEY], "full_outer").select("upload_id", "record_no", change.alias("change"))


def load_changes(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Write the new and changed sessions of every upload to ``root/sessions``; returns the counts per upload.

    Rejected uploads are passed over.  Sessions that an upload no longer holds
    are counted, never deleted.
    """
    uploads = persist_table(sf.without_bodies(sf.parse_uploads(files)), f"{root}/uploads")
    uploads = uploads.filter(F.col("status") == "parsed")
    last = Window.partitionBy("upload_id", *KEY).orderBy(F.col("record_no").desc())
    sessions = (
        keyed_records(sf.parse_session_files(uploads))
        .withColumn("_copy", F.row_number().over(last))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )
    chain = previous_uploads(uploads)
    changes = persist_table(session_changes(sessions, chain), f"{root}/changes")
    fresh = changes.filter(F.col("change").isin("new", "changed")).select("upload_id", "record_no")
    sessions.join(fresh, ["upload_id", "record_no"], "left_semi").write.parquet(f"{root}/sessions")
    kinds = ("new", "changed", "unchanged", "lost")
    counts = changes.groupBy("upload_id").agg(
        *[F.count_if(F.col("change") == kind).alias(f"{kind}_sessions") for kind in kinds]
    )
    return chain.join(counts, "upload_id", "left").na.fill(0, [f"{kind}_sessions" for kind in kinds])
