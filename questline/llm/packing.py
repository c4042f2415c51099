"""Pack documents into fixed-size training sequences by harmonic classes.

Each document becomes the ids of its text plus one end id.  It is cut into
pieces whose lengths are reciprocal fractions of the sequence size (1/1, 1/2,
1/3, ...; only fractions that leave almost no gap are used), so a sequence of
the class 1/k holds exactly k pieces.  Every task fills its own sequences, so
nothing is shuffled and a lost task is simply run again.  What remains in a
task's unfinished sequences is cut to powers of two and closed as sequences
whose size is a power of two, which need no padding.

Null text counts as empty: such a document is one end id.  Repeated rows are
packed as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.flat_text import SpanCodes, text_slices, token_chunks

PIECES = (
    "doc_id bigint, start bigint, length bigint, token_bytes binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
ARROW_PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("token_bytes", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)
END_ID = 0
ROWS_PER_BATCH = 4096


def class_lengths(capacity: int, gap: int) -> list[int]:
    """Piece lengths ``capacity // k``, longest first, of which k leave at most ``gap`` ids free."""
    return [capacity // k for k in range(1, capacity + 1) if capacity - k * (capacity // k) <= gap]


def cut_lengths(length: int, classes: list[int]) -> list[int]:
    """Cut a length into class lengths, the longest first."""
    cuts = []
    for size in classes:
        while length >= size:
            cuts.append(size)
            length -= size
    return cuts


class SequenceFiller:
    """Collects pieces by length and releases each sequence once it has all of its pieces."""

    def __init__(self, capacity: int, gap: int, first_id: int):
        self.capacity = capacity
        self.classes = class_lengths(capacity, gap)
        self.cuts = [cut_lengths(n, self.classes) for n in range(capacity)]
        self.waiting: dict[int, list[tuple]] = {size: [] for size in self.classes}
        self.next_id = first_id

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        start, total = 0, len(ids)
        for size in [self.capacity] * (total // self.capacity) + self.cuts[total % self.capacity]:
            waiting = self.waiting[size]
            # A copy, as a view would keep the whole document in memory until its last piece is packed.
            waiting.append((doc_id, start, ids[start : start + size].copy(), total))
            start += size
            if len(waiting) == self.capacity // size:
                yield from self._close(waiting)
                waiting.clear()

    def finish(self) -> Iterator[tuple]:
        """Close what is left in sequences of a power of two each."""
        powers = [1 << bit for bit in range(self.capacity.bit_length() - 1, -1, -1)]
        by_size: dict[int, list[tuple]] = {size: [] for size in powers}
        for pieces in self.waiting.values():
            for doc_id, start, ids, total in pieces:
                done = 0
                for size in cut_lengths(len(ids), powers):
                    by_size[size].append((doc_id, start + done, ids[done : done + size], total))
                    done += size
            pieces.clear()
        for size, pieces in by_size.items():
            done = 0
            for count in cut_lengths(len(pieces), [p for p in powers if p * size <= self.capacity]):
                yield from self._close(pieces[done : done + count])
                done += count


@lru_cache(maxsize=2)
def _span_codes(tokenizer_file: str) -> SpanCodes:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return SpanCodes(
        lambda spans: [
            np.array(x.ids, np.int32) for x in tokenizer.encode_batch_fast(spans, add_special_tokens=False)
        ]
    )


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 1024, gap: int = 4
) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``) with its place in a sequence.

    ``capacity`` is the sequence size, a power of two; ``gap`` the most ids that a
    full sequence may leave free.  ``token_bytes`` holds the piece's ids as
    little-endian unsigned 32-bit numbers.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _span_codes(tokenizer_file)
        filler = SequenceFiller(capacity, gap, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []

        def table() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(ARROW_PIECES)
            batch = pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, ARROW_PIECES)], schema=ARROW_PIECES)
            rows.clear()
            return batch

        for part, data, offsets in text_slices(batches, "text"):
            starts, ends, first = token_chunks(data, offsets)
            ids, lengths = codes.ids(data, starts, ends)
            bounds = np.append(0, np.cumsum(lengths))[first].tolist()
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), bounds, bounds[1:]):
                rows.extend(filler.add(doc_id, np.append(ids[a:b], np.int32(END_ID)).astype("<u4")))
                if len(rows) >= ROWS_PER_BATCH:
                    yield table()
        rows.extend(filler.finish())
        yield table()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 1024 ids; each piece with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_bytes").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
