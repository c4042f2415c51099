"""Zone importance against the solution of the dense equations."""

from __future__ import annotations

import numpy as np
import pytest

from questline.operators.zone_ranks import zone_importance

COLUMNS = "from_zone string, to_zone string, moves long"


def test_importance_solves_the_dense_equations(spark):
    # Made-up moves; zone 5 is a dead end, and nobody moves to zone 0.
    moves = [(0, 1, 3), (0, 2, 1), (1, 2, 5), (2, 1, 2), (2, 3, 2), (3, 4, 1), (4, 1, 7), (3, 5, 4), (1, 5, 1)]
    follow, ways = 0.85, np.zeros((6, 6))
    for a, b, n in moves:
        ways[b, a] = n
    ways[:, 5] = 1
    ways /= ways.sum(axis=0)
    expected = np.linalg.solve(np.eye(6) - follow * ways, np.full(6, (1 - follow) / 6))
    frame = spark.createDataFrame([(f"z{a}", f"z{b}", n) for a, b, n in moves], COLUMNS)
    found = {r["zone"]: r["importance"] for r in zone_importance(frame).collect()}
    assert found == pytest.approx({f"z{i}": x for i, x in enumerate(expected)}, abs=1e-5)


def test_no_moves(spark):
    assert zone_importance(spark.createDataFrame([], COLUMNS)).count() == 0
