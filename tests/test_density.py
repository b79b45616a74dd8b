"""Density clustering against a version that compares all points.  All points are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tillwise.functions.components import connected_components
from tillwise.operators.density import density_clusters


def _check(spark, points, eps, min_samples):
    """The result must be one that all-pairs DBSCAN allows."""
    names = [f"c{i}" for i in range(points.shape[1])]
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)],
                               "id int, " + ", ".join(f"{c} double" for c in names))
    got = sorted(density_clusters(df, names, "id", eps, min_samples).collect())
    assert [r.id for r in got] == list(range(len(points)))
    near = ((points[:, None] - points[None]) ** 2).sum(-1) <= eps * eps
    core = near.sum(1) >= min_samples
    label = np.array([r.Cluster for r in got])
    assert [r.is_core for r in got] == core.tolist()
    assert [r.is_noise for r in got] == (~(near & core).any(1)).tolist() == (label == -1).tolist()
    left, groups = set(np.flatnonzero(core)), []
    while left:
        group = todo = {left.pop()}
        while todo:
            todo = {j for i in todo for j in np.flatnonzero(near[i] & core)} - group
            group = group | todo
        groups.append(group)
        left -= group
    assert sorted({label[i] for g in groups for i in g}) == list(range(len(groups)))
    assert all(len({label[i] for i in g}) == 1 for g in groups)
    for i in np.flatnonzero(~core & (label >= 0)):
        assert label[i] in label[near[i] & core]


@pytest.mark.parametrize("dims", [2, 3])
def test_equals_comparison_of_all_points(spark, dims):
    rng = np.random.default_rng(dims)
    blobs = [rng.normal(c, s, (n, dims)) for c, s, n in ((0, 0.3, 700), (3, 0.8, 500), (-4, 1.5, 500), (9, 4, 300))]
    _check(spark, np.concatenate(blobs), 0.5, 5)


def test_crowded_groups_just_beyond_reach_stay_apart(spark):
    rng = np.random.default_rng(1)
    wall = rng.uniform(0, 1, (300, 2))
    flat = np.column_stack([np.zeros(300), wall])
    _check(spark, np.concatenate([flat, flat + [0.5001, 0, 0], flat + [1.0, 0, 0]]), 0.5, 5)


def test_equal_points_and_odd_rows(spark):
    rows = [(i, 1.0, 2.0) for i in range(10000)] + [(10000, None, 2.0), (10001, 40.0, 40.0)]
    out = density_clusters(spark.createDataFrame(rows, "id int, a double, b double"), ["a", "b"], "id")
    found = {tuple(r) for r in out.groupBy("Cluster", "is_core", "is_noise").count().collect()}
    assert found == {(0, True, False, 10000), (-1, False, True, 2)}
    assert density_clusters(out.selectExpr("id", "1.0 a", "2.0 b").limit(0), ["a", "b"], "id").count() == 0


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(200)] + [(300, 301), (301, 302), (302, 300), (400, 400)]
    got = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.component, set()).add(r.node)
    assert sorted(map(len, groups.values())) == [3, 201]
