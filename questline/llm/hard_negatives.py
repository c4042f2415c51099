"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

A score is the inner product of two vectors of whole numbers.  Of every row, the mean
and deviation of each segment of its vector are stored.  The product of two segments is
the product of their means, give or take at most the product of their deviations, which
bounds the score of the whole pair.  Bounds over a few long segments come first, then
over many short ones; only pairs that may still enter a result are scored exactly.

The anchors are a stated query set.  They are taken in blocks of bounded size, each sent
to all tasks and compared with every row; only the best matches of a task leave it.

Rows with a null label or vector, an empty vector, or null, NaN or infinite components
take no part.  Rows that repeat a ``vec_id`` count once.  Vectors of different lengths
never match.  Components should stay below 2**63, and scores beyond the range of a long
are set to its end.  An empty table, or one without anchors, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questline.plans.storage import checkpointed

#: Components in a segment, by level.
SEGMENTS = (8, 2)
#: Anchors sent to all tasks at once.
ANCHORS_AT_ONCE = 1 << 16
#: Anchors and rows compared in one step of a task.
STEP = 1024
LEAST, MOST = -(2**63), 2**63 - 1
#: Whole numbers below this are exact in double precision.
EXACT = 2**53


def segment_summary(values: np.ndarray, length: int) -> np.ndarray:
    """Mean, then deviation, of each segment, both times the root of its length."""
    starts = np.arange(0, values.shape[1], length)
    sizes = np.diff(np.append(starts, values.shape[1]))
    sums = np.add.reduceat(values, starts, axis=1)
    centred = values - np.repeat(sums / sizes, sizes, axis=1)
    spread = np.add.reduceat(centred * centred, starts, axis=1)
    return np.concatenate([sums / np.sqrt(sizes), np.sqrt(spread)], axis=1)


def products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of ``a[i]`` and ``b[j]``; where most pairs are asked for, all are multiplied at once."""
    if 8 * len(i) > len(a) * len(b):
        return (a @ b.T)[i, j]
    return np.einsum("ij,ij->i", a[i], b[j])


def exact_scores(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < EXACT:
        return products(a.astype(float), b.astype(float), i, j).astype(np.int64)
    return np.clip((a[i].astype(object) * b[j].astype(object)).sum(axis=1), LEAST, MOST).astype(np.int64)


@dataclass(frozen=True)
class Rows:
    """Vectors of one length with their segment summaries by level."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: list[np.ndarray]

    def part(self, first: int, count: int) -> Rows:
        cut = slice(first, first + count)
        return Rows(self.ids[cut], self.labels[cut], self.values[cut], [s[cut] for s in self.summaries])


def rows_by_length(table: pa.Table) -> dict[int, Rows]:
    """The rows of a table of :func:`summarised_vectors`, by the length of their vectors."""
    sizes = pc.list_value_length(table.column("whole")).to_numpy()
    found = {}
    for size in np.unique(sizes).tolist():
        some = table.filter(pa.array(sizes == size))
        flat = lambda name: pc.list_flatten(some.column(name)).to_numpy().reshape(len(some), -1)
        found[size] = Rows(
            some.column("vec_id").to_numpy(),
            some.column("label").to_numpy(),
            flat("whole"),
            [flat(f"summary_{length}") for length in SEGMENTS],
        )
    return found


class Matches:
    """The best ``count`` matches of each anchor in each of its windows of scores."""

    def __init__(self, anchors: Rows, low: np.ndarray, high: np.ndarray, count: int, same_label: bool):
        self.anchors, self.high, self.count, self.same_label = anchors, high, count, same_label
        #: The least score that may still enter.
        self.bar = low.copy()
        self.slot, self.score, self.match = (np.empty(0, np.int64) for _ in range(3))

    def add(self, rows: Rows) -> None:
        anchors, windows = self.anchors, self.bar.shape[1]
        wanted = (anchors.labels[:, None] == rows.labels) == self.same_label
        i, j = np.nonzero(wanted & (anchors.ids[:, None] != rows.ids))
        bar, top = self.bar.min(axis=1).astype(float), self.high.max(axis=1).astype(float)
        for mine, other in zip(anchors.summaries, rows.summaries):
            half = mine.shape[1] // 2
            middle = products(mine[:, :half], other[:, :half], i, j)
            reach = products(mine[:, half:], other[:, half:], i, j)
            # Room for rounding, so that no pair is passed over for it.
            reach = reach * (1 + 1e-9) + np.abs(middle) * 1e-9 + 1e-3
            open_ = (middle + reach >= bar[i]) & (middle - reach <= top[i])
            i, j = i[open_], j[open_]
        scores = exact_scores(anchors.values, rows.values, i, j)
        slots, found, ids = [self.slot], [self.score], [self.match]
        for window in range(windows):
            hit = (scores >= self.bar[i, window]) & (scores <= self.high[i, window])
            slots.append(i[hit] * windows + window)
            found.append(scores[hit])
            ids.append(rows.ids[j[hit]])
        slot, score, match = np.concatenate(slots), np.concatenate(found), np.concatenate(ids)
        order = np.lexsort((match, ~score, slot))
        slot, score, match = slot[order], score[order], match[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        full = rank == self.count - 1
        self.bar.ravel()[slot[full]] = score[full]
        kept = rank < self.count
        self.slot, self.score, self.match = slot[kept], score[kept], match[kept]

    def rows(self) -> pa.RecordBatch:
        anchor, window = np.divmod(self.slot, self.bar.shape[1])
        return pa.RecordBatch.from_pydict(
            {"anchor_id": self.anchors.ids[anchor], "place": window, "match_id": self.match, "score": self.score}
        )


def summarised_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Usable rows with ``whole``, the components times ``scale``, rounded down, and the segment summaries."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wholes = [np.array(v, float)[None] for v in batch.column("whole").to_pylist()]
            for length in SEGMENTS:
                summaries = pa.array([segment_summary(v, length)[0] for v in wholes], pa.list_(pa.float64()))
                batch = batch.append_column(f"summary_{length}", summaries)
            yield batch

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id",
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("whole"),
    )
    # The work grows with pairs, not bytes, so it is spread over all tasks of a shuffle.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = "vec_id bigint, label bigint, whole array<bigint>"
    columns += "".join(f", summary_{length} array<double>" for length in SEGMENTS)
    return usable.repartition(tasks, "vec_id").dropDuplicates(["vec_id"]).mapInArrow(summarise, columns)


def best_matches(rows: DataFrame, anchors: pa.Table, windows: dict[int, list], count: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``place``, ``match_id``, ``score`` and ``rank`` of the best rows within each window.

    ``windows`` holds the least and highest score of each place of an anchor; without
    any, an anchor has one place for all scores.
    """
    sent = rows.sparkSession.sparkContext.broadcast((anchors, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = sent.value
        places = max(map(len, windows.values()), default=1)
        found: dict[int, list[Matches]] = {}
        for size, mine in rows_by_length(anchors).items():
            bounds = np.full((len(mine.ids), places, 2), [MOST, LEAST]) if windows else np.full((len(mine.ids), 1, 2), [LEAST, MOST])
            for row, anchor in enumerate(mine.ids.tolist()):
                for place, bound in enumerate(windows.get(anchor, ())):
                    bounds[row, place] = bound
            found[size] = [
                Matches(mine.part(first, STEP), *np.moveaxis(bounds[first : first + STEP], 2, 0), count, same_label)
                for first in range(0, len(mine.ids), STEP)
            ]
        for batch in batches:
            for size, others in rows_by_length(pa.Table.from_batches([batch])).items():
                for first in range(0, len(others.ids), STEP):
                    for matches in found.get(size, ()):
                        matches.add(others.part(first, STEP))
        for blocks in found.values():
            for matches in blocks:
                yield matches.rows()

    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "match_id")
    matches = rows.mapInArrow(search, "anchor_id bigint, place bigint, match_id bigint, score bigint")
    return matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: float = 256.0,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels near it.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on
    these.  A negative's score lies between ``least_percent`` and ``most_percent`` of the
    positive's; ties go to the smaller ``vec_id``.
    """
    rows = checkpointed(summarised_vectors(vectors, scale))
    anchors = rows.where(is_anchor)
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE)
    found = []
    for block in range(max(blocks, 1)):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))) == block).toArrow()
        near = checkpointed(best_matches(rows, some, {}, positives, same_label=True))
        windows: dict[int, list] = {}
        for row in near.orderBy("anchor_id", "rank").collect():
            low = -(-least_percent * row["score"] // 100)
            windows.setdefault(row["anchor_id"], []).append((low, most_percent * row["score"] // 100))
        if not windows:
            continue
        known = near.select(
            "anchor_id",
            (F.col("rank") - 1).cast("long").alias("place"),
            F.col("match_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )
        found.append(best_matches(rows, some, windows, negatives, same_label=False).join(known, ["anchor_id", "place"]))
    if not found:
        columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        return vectors.sparkSession.createDataFrame([], columns)
    return reduce(DataFrame.unionByName, found).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("match_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
