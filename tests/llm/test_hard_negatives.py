"""Hard negatives against brute force on small vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from questline.llm import hard_negatives as hn

NAN, INF = float("nan"), float("inf")


def brute_force(rows, is_anchor, positives=5, negatives=10):
    usable = {}
    for vec_id, vector, label in rows:
        if label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = ([math.floor(256 * x) for x in vector], label)
    result = []
    for anchor, (vector, label) in usable.items():
        if not is_anchor(anchor):
            continue
        scores = [
            (-sum(a * b for a, b in zip(vector, other)), i, other_label)
            for i, (other, other_label) in usable.items()
            if i != anchor and len(other) == len(vector)
        ]
        scores.sort()
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            near = [(-n, i) for n, i, other in scores if other != label and -30 * p <= -100 * n <= -90 * p]
            result += [(anchor, positive, rank, i, -p, n) for rank, (n, i) in enumerate(near[:negatives], 1)]
    return sorted(result)


def made_up_rows():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12)).tolist(), int(rng.integers(4))) for i in range(400)]
    rows += [(400 + i, rows[i][1], i % 4) for i in range(60)]
    rows += [(500 + i, rng.integers(-3, 3, 3).astype(float).tolist(), i % 2) for i in range(40)]
    odd = [None, [], [NAN, 1.0], [INF, 1.0], [None, 1.0], [0.0, 0.0], [1.0, 0.0], [1.0, 0.5], [0.5, 0.5]]
    return rows + [(600 + i, v, 1 + i % 2) for i, v in enumerate(odd)] + [(620, [1.0, 1.0], None), (621, [7e15, 1.0], 1)]


@pytest.mark.parametrize("at_once, step", [(1 << 16, 1024), (20, 16)])
def test_negatives_by_brute_force(spark, monkeypatch, at_once, step):
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(hn, "STEP", step)
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hn.hard_negatives(frame, is_anchor=F.col("vec_id") % 10 == 0)
    expected = brute_force(rows, lambda i: i % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 500
    again = hn.hard_negatives(frame.unionByName(frame.limit(50)), is_anchor=F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_bounds_hold():
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(50, 13)), rng.normal(size=(50, 13))
    for length in (8, 2, 1):
        x, y = hn.segment_summary(a, length), hn.segment_summary(b, length)
        half = x.shape[1] // 2
        middle = (x[:, :half] * y[:, :half]).sum(axis=1)
        reach = (x[:, half:] * y[:, half:]).sum(axis=1)
        assert (np.abs((a * b).sum(axis=1) - middle) <= reach + 1e-9).all()


def test_no_anchors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hn.hard_negatives(empty, is_anchor=F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], 1)], empty.schema)
    assert hn.hard_negatives(one, is_anchor=F.lit(True)).count() == 0
