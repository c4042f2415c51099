"""Exact de-duplication of documents through cuckoo-filter indexes of text digests.

An index keeps 16-bit fingerprints of its live digests in buckets of four, each
digest in one of two buckets.  A fingerprint that matches is checked against the
stored digest, so equal fingerprints never join different texts.  Digests can be
deleted again.  When a new digest finds no place, the table doubles and is filled
anew from the stored digests.

Documents meet such an index twice: first within their own task, which leaves
one row per distinct text and task, and, dealt out by digest, within the task
that holds all rows of the digest.  A text with any number of copies therefore
sends one row per task.

Texts are equal when identical after each run of white space became one space.
Null counts as empty, so null and empty texts are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.flat_text import mix
from questline.plans.storage import checkpointed

SLOTS = 4
DIGEST_BYTES = 32
MOVES = 64
ENTRIES = "digest binary, keep_id bigint, group_size bigint"


class CuckooIndex:
    """Live digests with the smallest id and the number of rows seen for each."""

    def __init__(self, buckets: int = 1024):
        self.digests = np.empty((0, DIGEST_BYTES // 8), np.uint64)
        self.keep_ids = np.empty(0, np.int64)
        self.sizes = np.empty(0, np.int64)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.entries = np.full((buckets, SLOTS), -1, np.int64)
        self.prints = np.zeros((buckets, SLOTS), np.uint16)

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, first and second bucket."""
        prints = (digests[:, 0] >> np.uint64(48)).astype(np.uint16)
        first = (digests[:, 1] & np.uint64(len(self.entries) - 1)).astype(np.int64)
        return prints, first, self._other(prints, first)

    def _other(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mix(prints.astype(np.uint64) + np.uint64(1)).astype(np.int64) & (len(self.entries) - 1))

    def _find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entry (-1: none), bucket and slot of each digest; fingerprint hits are checked against the digest."""
        prints, *both = self._places(digests)
        entry, bucket, slot = (np.full(len(digests), -1, np.int64) for _ in range(3))
        for buckets in both:
            for s in range(SLOTS):
                hits = np.flatnonzero((self.prints[buckets, s] == prints) & (self.entries[buckets, s] >= 0))
                found = self.entries[buckets[hits], s]
                same = (self.digests[found] == digests[hits]).all(axis=1)
                entry[hits[same]], bucket[hits[same]], slot[hits[same]] = found[same], buckets[hits[same]], s
        return entry, bucket, slot

    def find(self, digests: np.ndarray) -> np.ndarray:
        return self._find(digests)[0]

    def delete(self, digests: np.ndarray) -> np.ndarray:
        """Take distinct digests out; says which were live."""
        entry, bucket, slot = self._find(digests)
        live = entry >= 0
        self.entries[bucket[live], slot[live]] = -1
        self.sizes[entry[live]] = 0
        return live

    def add(self, digests: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Count rows of digests, which may repeat; new ones are inserted."""
        if not len(digests):
            return
        order = np.lexsort((ids, *digests.T))
        digests, ids, sizes = digests[order], ids[order], sizes[order]
        first = np.flatnonzero(np.append(True, (digests[1:] != digests[:-1]).any(axis=1)))
        digests, ids, sizes = digests[first], ids[first], np.add.reduceat(sizes, first)
        entry = self.find(digests)
        old, new = entry >= 0, entry < 0
        self.keep_ids[entry[old]] = np.minimum(self.keep_ids[entry[old]], ids[old])
        self.sizes[entry[old]] += sizes[old]
        begin = len(self.digests)
        self.digests = np.concatenate([self.digests, digests[new]])
        self.keep_ids = np.append(self.keep_ids, ids[new])
        self.sizes = np.append(self.sizes, sizes[new])
        if not self._insert(np.arange(begin, len(self.digests))):
            self._grow()

    def _grow(self) -> None:
        live = np.flatnonzero(self.sizes > 0)
        self.digests, self.keep_ids, self.sizes = self.digests[live], self.keep_ids[live], self.sizes[live]
        buckets = len(self.entries)
        while True:
            buckets *= 2
            self._clear(buckets)
            if self._insert(np.arange(len(live))):
                return

    def _insert(self, entries: np.ndarray) -> bool:
        """Place entries, moving others to their second bucket where both are full."""
        if len(entries) > (self.entries < 0).sum():
            return False
        prints, buckets, _ = self._places(self.digests[entries])
        for move in range(MOVES):
            if not len(entries):
                return True
            order = np.argsort(buckets, kind="stable")
            entries, prints, buckets = entries[order], prints[order], buckets[order]
            starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
            rank = np.arange(len(buckets)) - np.repeat(starts, np.diff(np.append(starts, len(buckets))))
            free = self.entries[buckets] < 0
            room = free.sum(axis=1)
            fits = rank < room
            slot = (free.cumsum(axis=1) == (rank + 1)[:, None]).argmax(axis=1)
            self.entries[buckets[fits], slot[fits]] = entries[fits]
            self.prints[buckets[fits], slot[fits]] = prints[fits]
            # The first without room takes a slot and its holder moves on; the rest try their second bucket.
            taking = rank == room
            into, taken = buckets[taking], (mix(entries[taking].astype(np.uint64) + np.uint64(move)) % SLOTS).astype(int)
            out_entries, out_prints = self.entries[into, taken], self.prints[into, taken]
            self.entries[into, taken], self.prints[into, taken] = entries[taking], prints[taking]
            rest = rank > room
            entries = np.append(out_entries, entries[rest])
            prints = np.append(out_prints, prints[rest])
            buckets = self._other(prints, np.append(into, buckets[rest]))
        return not len(entries)


def merge_copies(rows: DataFrame) -> DataFrame:
    """One row per digest and task, of rows with ``digest``, ``keep_id`` and ``group_size``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CuckooIndex()
        for batch in batches:
            data = b"".join(batch.column("digest").to_pylist())
            index.add(
                np.frombuffer(data, np.uint64).reshape(-1, DIGEST_BYTES // 8),
                batch.column("keep_id").to_numpy(),
                batch.column("group_size").to_numpy(),
            )
        for begin in range(0, len(index.digests), 1 << 16):
            part = slice(begin, begin + (1 << 16))
            digests = pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(DIGEST_BYTES), len(index.digests[part]), [None, pa.py_buffer(index.digests[part].tobytes())]
            )
            yield pa.RecordBatch.from_arrays(
                [digests.cast(pa.binary()), pa.array(index.keep_ids[part]), pa.array(index.sizes[part])],
                ["digest", "keep_id", "group_size"],
            )

    return rows.select("digest", "keep_id", "group_size").mapInArrow(merge, ENTRIES)


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text in which each run of white space is one space."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.sha2(spaced.cast("binary"), 256)


def find_copies(documents: DataFrame) -> DataFrame:
    """Each row's ``doc_id`` with ``keep_id``, the smallest id of its group of equal texts, and the group's size."""
    digests = checkpointed(documents.select("doc_id", F.unhex(text_digest(F.col("text"))).alias("digest")))
    single = digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = merge_copies(merge_copies(single).repartition("digest"))
    return digests.join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    return find_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
