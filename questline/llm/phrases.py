"""Find the phrases of two to four words that hold together in each language.

Every run of words gets a Rabin-Karp fingerprint: a polynomial in the hashes of its
words, read off prefix sums, so that a task fingerprints all runs of many texts with
a few numpy operations.  Passes over the texts count the fingerprints of words, then
of pairs, then of longer runs; a run is only counted if all its parts were frequent,
since it can't be more frequent than they are.  Frequent fingerprints reach the tasks
as a bitmap of fixed size.  Counts go by shortened fingerprints, since a false hit
costs a row of shuffle, never a result.

The last pass reads the text of each frequent run at one of its occurrences and
compares it with every other occurrence.  Runs that only share a fingerprint are
told apart, and the final counts are grouped by the text itself.

Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line breaks; no phrase spans
such a split.  Words are separated by spaces and tabs.  Null text counts as empty,
null ``lang`` as ``und``.  Repeated rows count as often as they occur.  An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from questline.llm.flat_text import LOWER_ASCII, mix, ragged_take, span_hashes, text_slices, word_spans
from questline.plans.storage import checkpointed

LONGEST = 4
UNKNOWN = "und"
#: Bits of the bitmap of frequent fingerprints (16 MB).
FILTER_BITS = 27
#: Bits of a fingerprint by which runs are counted, and how many of them name a part of the counts.
KEY_BITS, PART_BITS = 32, 12
#: Fingerprints a task collects before it counts them and passes the counts on.
FLUSH = 1 << 21

_LINE_BREAK = 0x0A
#: Lower-cases A-Z and turns every byte that ends a piece into a line break.
PIECE_BYTES = LOWER_ASCII.copy()
PIECE_BYTES[[ord(c) for c in ".,;:!?\n\v\f\r"]] = _LINE_BREAK


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=4096)
def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class WordRuns:
    """The words of many texts and the fingerprints of their runs, told apart by language."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: list[str]):
        self.data = PIECE_BYTES[data]
        self.starts, self.ends, first = word_spans(self.data, offsets)
        self.text = np.repeat(np.arange(len(langs)), np.diff(first))
        # Two words share a piece if they share a text and no line break lies between them.
        breaks = np.cumsum(self.data == _LINE_BREAK)
        self.piece = breaks[self.starts] + self.text
        up, down = _powers(1 << max(int(len(self.starts)).bit_length(), 20))
        self._down = down
        self._sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(span_hashes(self.data, self.starts, self.ends) * up[: len(self.starts)], out=self._sums[1:])
        self._seeds = np.array([_seed(lang) for lang in langs], np.uint64)[self.text]

    def runs(self, size: int) -> np.ndarray:
        """First words of all runs of ``size`` words."""
        if size == 1:
            return np.arange(len(self.starts))
        return np.flatnonzero(self.piece[: 1 - size] == self.piece[size - 1 :])

    def keys(self, runs: np.ndarray, size: int) -> np.ndarray:
        raw = (self._sums[runs + size] - self._sums[runs]) * self._down[runs]
        return mix(raw ^ (self._seeds[runs] + np.uint64(size)))


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def _languages(part: pa.RecordBatch) -> list[str]:
    return pc.fill_null(part.column("lang"), UNKNOWN).to_pylist()


def packed_counts(keys: np.ndarray, most: int) -> pa.RecordBatch:
    """How often each key occurs, up to ``most``, in one row for each part of the keys.

    The sorted keys of a part are stored as steps from one to the next, first the low
    bytes of all steps, then the higher ones, most of which are zero and compress well.
    """
    found, n = np.unique(keys, return_counts=True)
    n = np.minimum(n, most).astype(np.uint16)
    bounds = np.searchsorted(found >> np.uint32(KEY_BITS - PART_BITS), np.arange((1 << PART_BITS) + 1))
    places = found & np.uint32((1 << (KEY_BITS - PART_BITS)) - 1)
    parts = np.flatnonzero(np.diff(bounds))
    steps = [np.diff(places[a:b], prepend=np.uint32(0)) for a, b in zip(bounds[parts], bounds[parts + 1])]
    return pa.RecordBatch.from_pydict(
        {
            "part": parts.astype(np.int32),
            "steps": pa.array([s.view(np.uint8).reshape(-1, 4).T.tobytes() for s in steps], pa.binary()),
            "n": pa.array([n[a:b].tobytes() for a, b in zip(bounds[parts], bounds[parts + 1])], pa.binary()),
        }
    )


def frequent_bits(texts: DataFrame, sizes: Sequence[int], least: int, known: Broadcast | None) -> np.ndarray:
    """Bitmap of the fingerprints that occur ``least`` times or more, for runs of ``sizes`` words.

    With ``known``, the bitmap of shorter runs, only runs whose parts of
    ``min(sizes) - 1`` words all are marked in it are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for part, data, offsets in text_slices(batches, "text"):
            words = WordRuns(data, offsets, _languages(part))
            length = sizes[0] - 1
            if known is not None:
                shorter = words.runs(length)
                usable = np.zeros(len(words.starts), bool)
                usable[shorter] = _marked(known.value, words.keys(shorter, length))
            for size in sizes:
                runs = words.runs(size)
                if known is not None:
                    for step in range(size - length + 1):
                        runs = runs[usable[runs + step]]
                waiting.append((words.keys(runs, size) >> np.uint64(64 - KEY_BITS)).astype(np.uint32))
            if sum(map(len, waiting)) > FLUSH:
                yield packed_counts(np.concatenate(waiting), least)
                waiting = []
        if waiting:
            yield packed_counts(np.concatenate(waiting), least)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, counts = None, np.zeros(1 << (KEY_BITS - PART_BITS), np.int64)

        def marks() -> pa.RecordBatch:
            slots = counts.reshape(1 << (FILTER_BITS - PART_BITS), -1).max(axis=1) >= least
            return pa.RecordBatch.from_pydict({"part": [open_], "bits": [np.packbits(slots, bitorder="little").tobytes()]})

        for batch in batches:
            for part, steps, n in zip(*(batch.column(name).to_pylist() for name in ("part", "steps", "n"))):
                if part != open_:
                    if open_ is not None:
                        yield marks()
                    open_ = part
                    counts[:] = 0
                places = np.cumsum(np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0])
                counts[places] += np.frombuffer(n, np.uint16)
        if open_ is not None:
            yield marks()

    counted = texts.mapInArrow(count, "part int, steps binary, n binary").repartition("part")
    marked = counted.sortWithinPartitions("part").mapInArrow(add_up, "part bigint, bits binary").toArrow()
    bits = np.zeros((1 << PART_BITS, 1 << (FILTER_BITS - PART_BITS - 6)), np.uint64)
    for part, found in zip(marked.column("part").to_pylist(), marked.column("bits").to_pylist()):
        bits[part] = np.frombuffer(found, np.uint64)
    return bits.ravel()


def _same_words(words: WordRuns, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Whether runs ``a`` and ``b`` have the same text, word by word, in the same language."""
    same = words._seeds[a] == words._seeds[b]
    for step in range(size):
        lengths = words.ends[a + step] - words.starts[a + step]
        same &= lengths == words.ends[b + step] - words.starts[b + step]
        rows = np.flatnonzero(same)
        mine = ragged_take(words.data, words.starts[a[rows] + step], lengths[rows])
        other = ragged_take(words.data, words.starts[b[rows] + step], lengths[rows])
        if (mine != other).any():
            same[np.repeat(rows, lengths[rows])[mine != other]] = False
    return same


def _run_texts(words: WordRuns, runs: np.ndarray, size: int) -> pa.Array:
    """The words of each run, joined by single spaces."""
    columns = []
    for step in range(size):
        starts = words.starts[runs + step]
        lengths = words.ends[runs + step] - starts
        ends = np.append(0, np.cumsum(lengths)).astype(np.int64)
        columns.append(
            pa.LargeStringArray.from_buffers(
                len(runs), pa.py_buffer(ends), pa.py_buffer(ragged_take(words.data, starts, lengths).tobytes())
            )
        )
    return pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string())).cast(pa.string())


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f``, how often it occurs, of all runs of up to four words with ``f >= least``.

    The empty phrase of a language counts all of its words.
    """
    share = texts.sparkSession.sparkContext.broadcast
    bits = frequent_bits(texts, (1,), least, None)
    for sizes in ((2,), (3, 4)):
        bits = bits | frequent_bits(texts, sizes, least, share(bits))
    known = share(bits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text"):
            langs = np.array(_languages(part), object)
            words = WordRuns(data, offsets, langs.tolist())
            totals = np.bincount(words.text, minlength=len(langs))
            yield pa.RecordBatch.from_pydict({"lang": langs, "phrase": np.full(len(langs), "", object), "f": totals})
            for size in range(1, LONGEST + 1):
                runs = words.runs(size)
                keys = words.keys(runs, size)
                marked = _marked(known.value, keys)
                runs, keys = runs[marked], keys[marked]
                while len(runs):
                    _, first, back = np.unique(keys, return_index=True, return_inverse=True)
                    same = _same_words(words, runs, runs[first][back], size)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "lang": langs[words.text[runs[first]]],
                            "phrase": _run_texts(words, runs[first], size),
                            "f": np.bincount(back[same], minlength=len(first)),
                        }
                    )
                    runs, keys = runs[~same], keys[~same]

    counts = texts.mapInArrow(read, "lang string, phrase string, f bigint").groupBy("lang", "phrase")
    return counts.agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("phrase") == ""))


def collocations(texts: DataFrame, least: int = 30, top: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur mostly together.

    ``texts`` has ``lang`` and ``text``.  A phrase found ``a`` times is cut in two in
    every way; with ``l`` and ``r`` the counts of the parts, the lowest ``2000000 * a /
    (l + r)`` is its ``score`` (ties: the earliest cut).  A phrase is left out if a
    longer one that holds it occurs at least ``absorbed_percent`` as often.
    """
    counts = checkpointed(phrase_counts(texts.select("lang", "text"), least))
    part = F.split("phrase", " ")
    phrases = counts.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("f").alias("a"), part.alias("words"))

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("tail"),
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    score = F.expr("2000000 * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (
        cuts.join(heads, ["lang", "head"])
        .join(tails, ["lang", "tail"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    size = F.size("words")
    places = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice("words", at, n), " ")),
        )
    )
    within = phrases.where(size > 2).select("lang", F.explode(places).alias("phrase"), "a")
    longer = within.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    absorbed = F.expr(f"100 * CAST(longest AS DECIMAL(20, 0)) >= {absorbed_percent} * CAST(a AS DECIMAL(20, 0))")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return (
        scored.join(longer, ["lang", "phrase"], "left")
        .where(~F.coalesce(absorbed, F.lit(False)))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
