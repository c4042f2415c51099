"""Live jobs give the batch answer, whatever the micro-batches and across a restart."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff, duck
from questline.operators import records_sql
from questline.schemas import GAME_EVENTS, SESSION_FILES, SESSION_RECORDS
from questline.sources import tables
from questline.streaming import file_ingest, live
from questline.streaming import sources as stream_sources


def _split(df, order_col: str, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` folders in ``order_col`` order (one arrival each)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, "event_id" if "event_id" in df.columns else order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part={p:03d}"
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_character_totals_stream_equals_batch(spark, sf001, scratch):
    records = tables.read_records(spark, sf001)
    incoming = f"{scratch}/in"
    _split(records, "ingested_at", f"{scratch}/all", 6)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    all_parts = sorted(p for p in os.listdir(f"{scratch}/all") if p.startswith("part="))
    for p in all_parts[:3]:
        spark.read.parquet(f"{scratch}/all/{p}").write.parquet(f"{incoming}/{p}")
    stream = stream_sources.folder_stream(spark, incoming, SESSION_RECORDS, max_files_per_trigger=1)
    stream_sources.run_update(live.newest_sessions(stream), out, ckpt)
    for p in all_parts[3:]:
        spark.read.parquet(f"{scratch}/all/{p}").write.parquet(f"{incoming}/{p}")
    restarted = stream_sources.folder_stream(spark, incoming, SESSION_RECORDS, max_files_per_trigger=2)
    stream_sources.run_update(live.newest_sessions(restarted), out, ckpt)
    result = live.character_totals(stream_sources.latest_per_key(spark, out, ["character", "date"]))
    problem = diff(result, duck(sf001), records_sql.CHARACTER_TOTALS)
    assert problem is None, problem


def test_dedupe_stream_emits_each_event_once(spark, sf001, scratch):
    events = tables.read_events(spark, sf001)
    _split(events, "received_at", f"{scratch}/in", 4)
    stream = stream_sources.folder_stream(spark, f"{scratch}/in", GAME_EVENTS, max_files_per_trigger=1)
    stream_sources.run_append(live.dedupe_event_stream(stream), f"{scratch}/out", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out")
    distinct = events.select("event_id").distinct().count()
    assert got.select("event_id").distinct().count() == distinct
    assert got.count() == distinct


def test_file_ingest_runs_each_upload_once(spark, sf001, scratch):
    files = tables.read_session_files(spark, sf001)
    zone_catalog = tables.read_zone_catalog(spark, sf001)
    parts = _split(files, "uploaded_at", f"{scratch}/all", 3)
    incoming, root, ckpt = f"{scratch}/in", f"{scratch}/root", f"{scratch}/ckpt"
    spark.read.parquet(parts[0]).write.parquet(f"{incoming}/part=a")
    stream = stream_sources.folder_stream(spark, incoming, SESSION_FILES)
    file_ingest.run_file_ingest(stream, zone_catalog, root, ckpt)
    for i, p in enumerate(parts[1:]):
        spark.read.parquet(p).write.parquet(f"{incoming}/part=b{i}")
    file_ingest.run_file_ingest(stream_sources.folder_stream(spark, incoming, SESSION_FILES), zone_catalog, root, ckpt)
    status = file_ingest.ingest_status(spark, root)
    assert status.count() == files.count()
    assert status.select("upload_id").distinct().count() == files.count()


def test_event_scan_is_the_same_in_batch_and_stream(spark, sf001, scratch):
    batch = tables.scan_event_log(spark, sf001)
    stream = tables.scan_event_log(spark, sf001, streaming=True)
    stream_sources.run_append(stream.select(*batch.columns), f"{scratch}/out", f"{scratch}/ckpt")
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
