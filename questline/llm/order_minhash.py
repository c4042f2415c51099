"""Find near-duplicate documents by Order MinHash and alignment.

A text is the sequence of its runs of five words (lower case), each labelled with
how often it occurred before.  Each sketch takes the three runs that a hash
function ranks lowest and keeps them in text order, so texts share a sketch only
if they share runs in the same order.  Texts that share a sketch are candidates.

Candidates are verified by aligning their runs in order, within the band that an
alignment of the wanted similarity cannot leave.  Similarity is the number of
aligned runs over the number of different ones; at 0.8 a pair shares at least one
of twelve sketches with a chance of 99.98 percent.

Texts with the same words are one candidate.  In a large group of texts with the
same sketch, each is compared with the group's most central text first; texts that
share two or four sketches in a row meet again in smaller groups.  Where a group
has texts that end up in another class than its central text, such as pages that
fill in one template, these are matched with the whole group by their rarest runs:
two texts of the wanted similarity always have one of them in common.

Documents linked directly or through others form a class, named by its smallest
id.  Documents without words (or with null text) are classes of their own.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.components import connected_components
from questline.llm.flat_text import LOWER_ASCII, mix, span_hashes, text_slices, word_spans
from questline.plans.storage import checkpointed, saved_table

RUN_WORDS = 5
SKETCHES = 12
RUNS_PER_SKETCH = 3
#: How many sketches in a row make up a group's key.
KEY_SKETCHES = (1, 2, 4)
#: Groups up to this size are compared in full.
SMALL_GROUP = 12
#: Bytes of text whose runs a task holds at once; they take many times that much.
SLICE_BYTES = 1 << 19
POSITION_BITS = np.uint64(24)
LAST = np.uint64(2**64 - 1)
#: At most so many runs are told apart by how common they are.
COMMON_RUNS = 1 << 20
#: 64-bit words that hold the parities of a text's runs.
PARITY_WORDS = 4


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all labelled runs of words, and each text's first run; a shorter text is one run."""
    data = LOWER_ASCII[data]
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    sizes = np.diff(first)
    counts = np.where(sizes > 0, np.maximum(sizes - RUN_WORDS + 1, 1), 0)
    bounds = np.append(0, np.cumsum(counts))
    places = np.repeat(first[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    last = np.repeat(first[1:], counts)
    runs = np.zeros(len(places), np.uint64)
    for i in range(RUN_WORDS):
        inside = places + i < last
        runs = mix(runs + np.where(inside, words[np.minimum(places + i, max(len(words) - 1, 0))], 0).astype(np.uint64))
    texts = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((runs, texts))
    same = np.append(False, (runs[order][1:] == runs[order][:-1]) & (texts[order][1:] == texts[order][:-1]))
    begin = np.maximum.accumulate(np.where(same[: len(order)], 0, np.arange(len(order)))) if len(order) else order
    repeats = np.zeros(len(runs), np.uint64)
    repeats[order] = (np.arange(len(order)) - begin).astype(np.uint64)
    return np.where(repeats > 0, mix(runs + repeats), runs), bounds


def order_sketches(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sketches of every text that has runs, one row each."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    sizes = np.diff(np.append(starts, len(runs)))
    positions = (np.arange(len(runs)) - np.repeat(starts, sizes)).astype(np.uint64) & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))
    sketches = np.empty((len(starts), SKETCHES), np.uint64)
    for sketch in range(SKETCHES):
        ranks = mix(runs ^ np.uint64(0x9E3779B97F4A7C15 * (sketch + 1) % 2**64)) >> POSITION_BITS << POSITION_BITS
        ranks |= positions
        lowest = np.empty((len(starts), RUNS_PER_SKETCH), np.uint64)
        for i in range(RUNS_PER_SKETCH):
            lowest[:, i] = np.minimum.reduceat(ranks, starts)
            found = lowest[:, i] != LAST
            at = starts[found] + (lowest[found, i] & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)
            ranks[at] = LAST
        order = np.argsort(np.where(lowest == LAST, LAST, lowest & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))), axis=1)
        ordered = np.take_along_axis(lowest, order, axis=1) >> POSITION_BITS
        key = np.full(len(starts), sketch + 1, np.uint64)
        for i in range(RUNS_PER_SKETCH):
            key = mix(key + ordered[:, i])
        sketches[:, sketch] = key
    return sketches


def sketch_texts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``words`` (a hash of the whole word sequence) and ``groups`` (keys) of texts with words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text", SLICE_BYTES):
            runs, bounds = word_runs(data, offsets)
            filled = np.flatnonzero(np.diff(bounds))
            if not len(filled):
                continue
            sketches = order_sketches(runs, bounds)
            keys = [sketches]
            for row in KEY_SKETCHES[1:]:
                joined = sketches
                for i in range(1, row):
                    joined = mix(joined + np.roll(sketches, -i, axis=1))
                keys.append(joined)
            keys = np.concatenate(keys, axis=1)
            whole = [np.add.reduceat(mix(runs * np.uint64(2 * k + 3) + np.arange(len(runs), dtype=np.uint64) - np.repeat(
                bounds[:-1].astype(np.uint64), np.diff(bounds))), bounds[:-1][filled]) for k in (0, 1)]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(filled)),
                    pa.array([f"{a:x}-{b:x}" for a, b in zip(*(w.tolist() for w in whole))]),
                    lists.cast(pa.list_(pa.int64())),
                ],
                ["doc_id", "words", "groups"],
            )

    return documents.select("doc_id", "text").mapInArrow(sketch, "doc_id bigint, words string, groups array<bigint>")


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair of ``id`` and ``other`` once, as ``a`` < ``b``."""
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def candidate_pairs(sketched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` of texts (``id``, ``groups``) to compare first, and the members of large groups.

    Members come as ``id`` and ``other``, the central text of a group.
    """
    members = sketched.select("id", F.explode("groups").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = checkpointed(members.join(sizes, "key"))
    central = members.groupBy("id").agg(F.sum(F.log2("size")).alias("weight"))
    leaders = (
        members.where(F.col("size") > SMALL_GROUP)
        .join(central, "id")
        .groupBy("key")
        .agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("leader"))
        .select("key", (-F.col("leader.id")).alias("other"))
    )
    # Saved first: a join with a table that stands alone can split a large group.
    leaders = checkpointed(leaders)
    small = members.where(F.col("size") <= SMALL_GROUP)
    others = small.select("key", F.col("id").alias("other"))
    led = checkpointed(members.where(F.col("size") > SMALL_GROUP).join(leaders, "key").select("id", "other").distinct())
    within = small.join(others, "key").where("id < other").select("id", "other")
    return ordered_pairs(led.where("id != other").unionByName(within)), led


def unsettled_texts(led: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of large groups that have texts outside their central text's class.

    ``id``, ``class_id`` and ``apart``: whether the text itself is in another class than a central text.
    """
    central = classes.select(F.col("id").alias("other"), F.col("component_id").alias("central_id"))
    found = led.join(classes, "id", "left").join(central, "other", "left").select(
        "id", "other", F.coalesce("component_id", "id").alias("class_id"), F.coalesce("central_id", "other").alias("central_id")
    )
    found = checkpointed(found.withColumn("apart", F.col("class_id") != F.col("central_id")))
    divided = found.where("apart").select("other").distinct()
    return found.join(divided, "other", "left_semi").groupBy("id", "class_id").agg(F.max("apart").alias("apart"))


def rare_run_pairs(texts: DataFrame, least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``texts`` in different classes, at least one ``apart``, that may be as similar as ``least``.

    All texts order their runs alike, rare ones first.  What follows the first run
    that two texts share bounds how many they share, so it must come early in both.
    Each run flips one of 256 bits of its text; bits that differ bound from below how
    many runs do.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, "text", SLICE_BYTES):
            runs, counts = np.unique(word_runs(data, offsets)[0], return_counts=True)
            runs, counts = runs[counts > 1], counts[counts > 1]
            yield pa.RecordBatch.from_pydict({"run": runs.view(np.int64), "n": counts.astype(np.int64)})

    # The order decides how many pairs are compared, not which are found, so estimates will do.
    counted = checkpointed(texts.mapInArrow(repeated, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n")))
    everything = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counted.where(F.col("n") > max(SMALL_GROUP, everything / COMMON_RUNS)).toPandas().sort_values("run")
    shared = texts.sparkSession.sparkContext.broadcast((common["run"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))

    def first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers = shared.value
        for part, data, offsets in text_slices(batches, "text", SLICE_BYTES):
            runs, bounds = word_runs(data, offsets)
            sizes = np.diff(bounds)
            bits = 64 * PARITY_WORDS
            flipped = np.repeat(np.arange(len(sizes)), sizes) * bits + (runs >> np.uint64(8)).astype(np.int64) % bits
            odd = np.bincount(flipped, minlength=len(sizes) * bits).astype(np.uint8).reshape(-1, bits) & 1
            parities = np.packbits(odd, axis=1).view(np.int64)
            runs = runs.view(np.int64)
            rank = np.zeros(len(runs), np.int64)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
                rank = np.where(keys[at] == runs, numbers[at], 0)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            runs = runs[np.lexsort((runs, rank, rows))]
            left = np.repeat(bounds[1:], sizes) - np.arange(len(runs))
            early = left >= least * sizes[rows] - 1e-6
            rows = rows[early]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).take(pa.array(rows)) for c in ("id", "class_id", "apart")),
                 pa.array(runs[early]), pa.array(sizes[rows].astype(np.int64)), pa.array(left[early].astype(np.int64)),
                 *(pa.array(parities[rows, i]) for i in range(PARITY_WORDS))],
                ["id", "class_id", "apart", "run", "size", "left", *parity],
            )

    parity = [f"parity{i}" for i in range(PARITY_WORDS)]
    columns = "id bigint, class_id bigint, apart boolean, run bigint, size bigint, left bigint"
    columns += "".join(f", {name} bigint" for name in parity)
    # Saved first: a join of tables that stand alone can split a frequent run.
    longer = checkpointed(texts.mapInArrow(first_runs, columns))
    share = least / (1 + least)
    # The shorter text of a pair has the run earlier still.
    shorter = longer.where(F.col("left") >= 2 * share * F.col("size") - 1e-6).select(
        "run", *[F.col(c).alias(f"{c}_s") for c in ("id", "class_id", "apart", "size", "left", *parity)]
    )
    differing = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_s"))) for c in parity), F.lit(0))
    both = shorter.join(
        longer,
        (shorter["run"] == longer["run"])
        & (F.col("size_s") <= F.col("size"))
        & (F.col("class_id_s") != F.col("class_id"))
        & (F.col("apart_s") | F.col("apart"))
        & (F.least("left_s", "left") >= share * (F.col("size_s") + F.col("size")) - 1e-6)
        & (differing <= (1 - 2 * share) * (F.col("size_s") + F.col("size")) + 1e-6),
    )
    return ordered_pairs(both.select("id", F.col("id_s").alias("other")))


def aligned_share(first: np.ndarray, second: np.ndarray, least: float) -> float:
    """Aligned runs over different runs of two texts; exact from ``least`` on, else possibly lower."""
    total = len(first) + len(second)
    if min(len(first), len(second)) < least * max(len(first), len(second)):
        return 0.0
    _, at, to = np.intersect1d(first, second, return_indices=True)
    # With this similarity, no more runs than this can be without a partner, so none shifts further.
    band = total * (1 - least) / (1 + least)
    near = np.abs(at - to) <= band
    to = to[near][np.argsort(at[near])]
    aligned = len(to)
    if aligned and (np.diff(to) < 0).any() and aligned >= least * (total - aligned):
        tails: list[int] = []
        for place in to.tolist():
            i = bisect_left(tails, place)
            tails[i : i + 1] = [place]
        aligned = len(tails)
    return aligned / (total - aligned) if total > aligned else 1.0


def verify_pairs(pairs: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts align with a similarity of at least ``least``."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_slices(batches, "text", SLICE_BYTES):
            hashes, bounds = word_runs(data, offsets)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            coded = [short[a:b].tobytes() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(coded, pa.binary())], ["id", "runs"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(c)] for c in ("runs_a", "runs_b")]
            linked = pa.array([aligned_share(a, b, least) >= least for a, b in zip(*sides)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(linked)

    # Few texts have candidates: as a table of known size, their ids go to the texts, not the texts to them.
    wanted = saved_table(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())
    texts = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(runs, "id bigint, runs binary")
    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("runs").alias("runs_b")), "b").join(
        texts.select(F.col("id").alias("a"), F.col("runs").alias("runs_a")), "a"
    )
    return both.select("a", "b", "runs_a", "runs_b").mapInArrow(align, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: the smallest id of its class of near-duplicates."""
    sketched = checkpointed(sketch_texts(documents))
    # Saved first: a join with a table that stands alone can split a large group of copies.
    same_words = checkpointed(sketched.groupBy("words").agg(F.min("doc_id").alias("id")))
    groups = sketched.join(same_words, "words").select("doc_id", "id", "groups")
    pairs, led = candidate_pairs(groups.where("doc_id = id").select("id", "groups"))
    classes = connected_components(verify_pairs(checkpointed(pairs), documents, least))
    unsettled = saved_table(unsettled_texts(led, classes))
    if not unsettled.isEmpty():
        texts = documents.select(F.col("doc_id").alias("id"), "text").join(unsettled, "id")
        links = verify_pairs(checkpointed(rare_run_pairs(texts, least)), documents, least)
        known = classes.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
        classes = connected_components(known.unionByName(links))
    named = groups.select("doc_id", "id").dropDuplicates(["doc_id"]).join(classes, "id", "left").select(
        F.col("doc_id").alias("member"), F.coalesce("component_id", "id").alias("class_id")
    )
    return documents.select("doc_id").join(named, F.col("doc_id") == F.col("member"), "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it's the one that stays."""
    classes = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
