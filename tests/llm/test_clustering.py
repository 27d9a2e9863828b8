"""Clusters against plain integer arithmetic over all centroids."""

import hashlib
import math

import numpy as np
import pytest

from marketflow.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, clusters, rounds, dims):
    kept = [(i, [math.floor(1024 * float(v)) for v in x]) for i, x in rows
            if x is not None and len(x) == dims and all(v is not None and math.isfinite(v) for v in x)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [x for _, x in kept[:clusters]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for _, x in kept:
            groups.setdefault(nearest(x)[1], []).append(x)
        for n, members in groups.items():
            centres[n] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(x)[::-1]) for i, x in kept]
    inertia = {n: sum(d for _, m, d in found if m == n) for n in range(len(centres))}
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, n, d, inertia[n], sum(inertia.values()), sha[n]) for i, n, d in found)


@pytest.mark.parametrize("clusters", [1, 8, 40])
def test_matches_plain_arithmetic(spark, clusters):
    rng = np.random.default_rng(4)
    # Few distinct values make many equal distances.
    rows = [(i, [float(v) for v in rng.integers(-2, 3, 6) / 8]) for i in range(300)]
    rows += [(500, rows[0][1]), (7, rows[1][1]), (7, rows[1][1]), (501, None), (502, [0.5] * 5), (503, [math.nan] * 6),
             (504, [None] * 6), (505, [math.inf] * 6), (506, []), (507, [0.0] * 6)]
    table = spark.createDataFrame([(i, x, None) for i, x in rows], SCHEMA).repartition(5)
    got = clustering.cluster_vectors(spark, table, clusters, 4, 6)
    assert sorted(map(tuple, got.collect())) == plain(rows, clusters, 4, 6)


def test_tree_finds_the_nearest_of_many_centroids():
    rng = np.random.default_rng(5)
    centres, x = rng.integers(-40, 40, (200, 3)), rng.integers(-50, 50, (2000, 3))
    number, square = clustering.VantageTree(centres).nearest(x)
    every = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (square == every.min(axis=1)).all()


def test_far_vectors_and_few_vectors(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1e9, 0.0], 0), (3, [131071.0, -131071.0], 0)]
    got = clustering.cluster_vectors(spark, spark.createDataFrame(rows, SCHEMA), dims=2).collect()
    assert {(r.vec_id, r.distance) for r in got} == {(1, 0), (3, 0)}
    assert clustering.cluster_vectors(spark, spark.createDataFrame([], SCHEMA)).count() == 0
