"""Links between embedding vectors against brute force, and components of graphs."""

from __future__ import annotations

import numpy as np

from questline.llm.components import connected_components
from questline.llm.vector_links import STEPS, lattice_point, linked_vectors


def test_links_by_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 64))
    vectors = np.concatenate([c + rng.normal(size=(int(n), 64)) * 0.12 for c, n in zip(centres, rng.integers(1, 12, 60))])
    vectors = np.concatenate([vectors, vectors[:50], vectors[:20] * 3])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = linked_vectors(frame).toPandas().set_index("vec_id").sort_index()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert (found["n_links"].to_numpy() <= links).all()
    assert found["n_links"].sum() >= 0.97 * links.sum()
    reached = units @ units.T >= 0.95
    for _ in range(10):
        reached = (reached.astype(int) @ reached) > 0
    assert (found["component_id"].to_numpy() == reached.argmax(axis=1)).mean() >= 0.97


def test_unusable_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0], [2.0, 0.0], None, [], [0.0, 0.0], [nan, 1.0], [None, 1.0], [inf, 1.0], [1.0, 0.0, 0.0], [1.0, 0.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in linked_vectors(frame).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 9: (2, 0)} | {i: (0, i) for i in range(2, 9)}
    assert linked_vectors(frame.limit(0)).count() == 0


def test_lattice_points_are_nearest():
    points = np.random.default_rng(4).normal(size=(500, 8)) * 2
    nearest = lattice_point(points)
    distance = ((points - nearest) ** 2).sum(axis=1)
    others = ((points[:, None] - nearest[:, None] - STEPS) ** 2).sum(axis=2).min(axis=1)
    assert len(STEPS) == 240 and (distance <= others + 1e-9).all() and distance.max() <= 1 + 1e-9


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(30)]
    star = [(100, i) for i in range(101, 140)]
    frame = spark.createDataFrame([*path, *star, (200, 200), (301, 300), (300, 301)], "a long, b long")
    found = {r["id"]: r["component_id"] for r in connected_components(frame).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}
