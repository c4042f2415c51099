"""Link embedding vectors of nearly the same direction by lattice hashing.

Several tables each project the vectors to eight random directions and round them
to the nearest point of the E8 lattice.  A vector is filed under its own lattice
cell and under the neighbouring cells it lies closest to; two vectors are compared
if one's own cell is among the other's.  Every comparison is the exact cosine in
double precision.  At cosine 0.95 a pair of 64-dimensional vectors meets with a
chance of over 99 percent, closer ones more often.

Equal vectors are compared as one.  Large cells are dealt out in blocks that meet
pairwise, so no task holds a whole cell, and of the pairs found only their numbers
and the links of a spanning forest leave a task.

Vectors that are null, zero, or hold null, NaN or infinite components link with
nothing.  Vectors of different lengths never link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.llm.components import connected_components
from questline.llm.flat_text import mix
from questline.plans.storage import checkpointed

TABLES = 5
NEIGHBOURS = 8
CELLS = NEIGHBOURS + 1
#: Spread of the projected vectors, in units of the lattice.
SCALE = 1.0
#: Cells with more members are dealt out in blocks of about this size.
BLOCK = 1000
PAIRS_AT_ONCE = 1 << 17

#: The 240 steps from a lattice point to its nearest neighbours.
STEPS = np.array(
    [
        [sign[pair.index(i)] if i in pair else 0 for i in range(8)]
        for pair in combinations(range(8), 2)
        for sign in product((1, -1), repeat=2)
    ]
    + [[s / 2 for s in signs] for signs in product((1, -1), repeat=8) if signs.count(-1) % 2 == 0]
)


def _even_point(points: np.ndarray) -> np.ndarray:
    """Nearest whole-number point with an even sum."""
    nearest = np.rint(points)
    error = points - nearest
    odd = np.flatnonzero(nearest.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    nearest[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return nearest


def lattice_point(points: np.ndarray) -> np.ndarray:
    """Nearest point of the E8 lattice: all coordinates whole, or all halves, with an even sum."""
    whole, half = _even_point(points), _even_point(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def lattice_keys(units: np.ndarray, seed: int = 11) -> np.ndarray:
    """Cell keys of each vector: for every table its own cell, then the nearest neighbouring cells."""
    size = units.shape[1]
    keys = np.empty((len(units), TABLES, CELLS), np.int64)
    for table in range(TABLES):
        points = units @ (np.random.default_rng([seed, table, size]).normal(size=(size, 8)) * SCALE)
        own = lattice_point(points)
        nearest = np.argpartition(-((points - own) @ STEPS.T), NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        cells = np.concatenate([own[:, None], own[:, None] + STEPS[nearest]], axis=1)
        key = np.full(cells.shape[:2], table * 100_003 + size, np.uint64)
        for axis in range(8):
            key = mix(key + (2 * cells[:, :, axis]).astype(np.int64).view(np.uint64))
        keys[:, table] = key.view(np.int64)
    return keys


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``id``, ``unit`` (binary, little-endian doubles) of length one, and ``cells``, of all usable vectors."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, ids = batch.column("embedding"), batch.column("vec_id").to_numpy()
            sizes = np.nan_to_num(pc.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(int)
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows = np.flatnonzero(sizes == size)
                flat = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                values = flat.reshape(len(rows), size)
                # Scaled first, so that the squares of very large or small components stay finite.
                largest = np.abs(values).max(axis=1)
                good = np.isfinite(largest) & (largest > 0)
                values = values[good] / largest[good, None]
                values /= np.sqrt((values * values).sum(axis=1))[:, None]
                keys = lattice_keys(values).reshape(len(values), TABLES * CELLS)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[rows[good]]),
                        pa.array([x.tobytes() for x in values], pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(values) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel())
                        ),
                    ],
                    ["id", "unit", "cells"],
                )

    return vectors.select("vec_id", "embedding").mapInArrow(scale, "id bigint, unit binary, cells array<bigint>")


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first cell in which each pair of vectors (their cell keys) meets."""
    found = np.zeros(len(a), np.int64)
    open_ = np.ones(len(a), bool)
    for table in range(TABLES):
        mine, other = a[:, table], b[:, table]
        in_mine = np.where((mine[:, :1] == other).any(axis=1), mine[:, 0], np.iinfo(np.int64).max)
        in_other = np.where((other[:, :1] == mine).any(axis=1), other[:, 0], np.iinfo(np.int64).max)
        cell = np.minimum(in_mine, in_other)
        now = open_ & (cell != np.iinfo(np.int64).max)
        found[now] = cell[now]
        open_ &= ~now
    return found


def link_members(members: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the members of each group (rows in order of ``place``).

    Returns the vectors with links, how many each has, and one vector for each to
    hang on, so that what is linked hangs together.  A pair counts only in the first cell in which it meets.
    """
    column = lambda name: members.column(name).to_numpy()
    cell, place, ids, own, weight, block = (column(c) for c in ("cell", "place", "id", "own", "weight", "block"))
    units = members.column("unit").to_pylist()
    sizes = np.array([len(u) // 8 for u in units])
    width = int(sizes.max(initial=0))
    vectors = np.zeros((len(units), width))
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        vectors[rows, :size] = np.frombuffer(b"".join(units[i] for i in rows), "<f8").reshape(-1, size)
    cells = members.column("cells").combine_chunks().flatten().to_numpy().reshape(len(ids), TABLES, CELLS)
    crossing = column("crossing")
    ends: list[tuple[np.ndarray, np.ndarray]] = []
    starts = np.arange(len(ids))
    step = 1
    while len(starts):
        starts = starts[starts + step < len(ids)]
        starts = starts[place[starts] == place[starts + step]]
        wanted = starts[(own[starts] | own[starts + step]) & (~crossing[starts] | (block[starts] != block[starts + step]))]
        for begin in range(0, len(wanted), PAIRS_AT_ONCE):
            i = wanted[begin : begin + PAIRS_AT_ONCE]
            i = i[(np.einsum("ij,ij->i", vectors[i], vectors[i + step]) >= least) & (sizes[i] == sizes[i + step])]
            i = i[_first_meeting(cells[i], cells[i + step]) == cell[i]]
            ends.append((i, i + step))
        step += 1
    a = np.concatenate([x for x, _ in ends]) if ends else np.empty(0, int)
    b = np.concatenate([x for _, x in ends]) if ends else np.empty(0, int)
    links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
    # Give all linked members their smallest row, from neighbour to neighbour.
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(links)
    return ids[linked], links[linked].astype(np.int64), ids[root[linked]]


def compare_members(members: DataFrame, least: float) -> DataFrame:
    """Rows ``id``, ``n`` (links) and ``root``, from members that tasks hold in order of ``place``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest is not None else table
            places = rest.column("place").to_numpy()
            # The last group may go on in the next batch.
            full = int(np.argmax(places == places[-1])) if len(places) else 0
            if full:
                yield result(rest.slice(0, full))
                rest = rest.slice(full)
        if rest is not None and len(rest):
            yield result(rest)

    def result(table: pa.Table) -> pa.RecordBatch:
        ids, links, roots = link_members(table, least)
        return pa.RecordBatch.from_pydict({"id": ids, "n": links, "root": roots})

    return members.mapInArrow(compare, "id bigint, n bigint, root bigint")


def linked_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors`` (``vec_id``, ``embedding``)."""
    units = checkpointed(unit_vectors(vectors).withColumn("digest", F.sha2("unit", 256)))
    equal = units.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("weight"))
    named = checkpointed(units.select("id", "digest").join(equal, "digest").select("id", "first_id", "weight").distinct())
    firsts = units.join(named.where("id = first_id").select("id", "weight"), "id").dropDuplicates(["id"])
    firsts = firsts.select("id", "unit", "cells", "weight")

    filed = firsts.select("id", F.posexplode("cells").alias("position", "cell"))
    filed = filed.select("id", "cell", (F.col("position") % CELLS == 0).alias("own"))
    busy = filed.groupBy("cell").agg(F.count("*").alias("size"), F.max("own").alias("used")).where("size > 1 and used")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = filed.join(busy.select("cell", blocks.alias("blocks")), "cell").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    members = members.withColumn("meeting", F.explode(meetings)).select(
        "id",
        "cell",
        "own",
        "block",
        (F.col("meeting.low") != F.col("meeting.high")).alias("crossing"),
        F.xxhash64("cell", "meeting.low", "meeting.high").alias("place"),
    )
    dealt = members.join(firsts, "id").repartition("place").sortWithinPartitions("place")
    found = checkpointed(compare_members(dealt, least))
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    result = (
        named.join(links.withColumnRenamed("id", "first_id"), "first_id", "left")
        .join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select(
            F.col("id").alias("member"),
            (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    return vectors.select("vec_id").join(result, F.col("vec_id") == F.col("member"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding, and whether it's the one of its component that stays."""
    linked = linked_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
