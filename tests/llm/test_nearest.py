"""Nearest vectors against all pairs."""

import math
import os

import numpy as np
import pytest

from marketflow.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_pairs(rows, k):
    valid = [(i, np.array(x, dtype=float)) for i, x in rows if x and None not in x and np.isfinite(x).all() and any(x)]
    length = max({len(x) for _, x in valid}, key=[len(x) for _, x in valid].count)
    valid = [(i, x) for i, x in valid if len(x) == length]
    ids, matrix = np.array([i for i, _ in valid]), np.array([x for _, x in valid])
    out = {}
    for i, x in valid:
        if i % 20 == 0:
            score = np.einsum("ij,j->i", matrix, x)
            order = [n for n in np.lexsort((ids, -score)) if ids[n] != i][:k]
            out[i] = [(int(ids[n]), float(score[n])) for n in order]
    return out


def answers(spark, table, k=20):
    got = {}
    for r in nearest.nearest_vectors(spark, table, table.vec_id % 20 == 0, k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    return got


def recall(got, want):
    assert got.keys() == want.keys()
    assert all(len(got[i]) == len(want[i]) for i in want)
    assert all(a >= b for found in got.values() for (_, a), (_, b) in zip(found, found[1:]))
    near = sum(bool(w) for found in want.values() for w in found)
    return sum(len({v for v, _ in got[i]} & {v for v, _ in want[i]}) for i in want) / near


@pytest.mark.parametrize("sample,block,queries", [(32_768, 32_768, 16_384), (400, 150, 20), (60, 64, 16_384)])
def test_recall_on_clusters_of_any_length(spark, monkeypatch, sample, block, queries):
    for name, value in (("SAMPLE", sample), ("BLOCK", block), ("QUERIES", queries)):
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16)) * rng.uniform(0.2, 3, (40, 1))
    points = centres[rng.integers(0, 40, 2000)] + 0.2 * rng.standard_normal((2000, 16))
    rows = [(i, [float(v) for v in np.float32(p)]) for i, p in enumerate(points)]
    table = spark.createDataFrame([(i, x, 0) for i, x in rows], SCHEMA)
    assert recall(answers(spark, table), all_pairs(rows, 20)) >= 0.9


def test_given_vectors(spark, test_data_dir):
    for scale in ("odd", "sf0.1"):
        table = spark.read.parquet(os.path.join(test_data_dir, scale, "embeddings.parquet"))
        rows = [(r.vec_id, r.embedding) for r in table.collect()]
        assert recall(answers(spark, table), all_pairs(rows, 20)) >= 0.9


def test_copies_ties_and_unsound_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(100, [2.0, 0.0]), (120, [0.0, 1.0]), (121, [0.0, -1.0])]
    odd = [(140, None), (160, [0.0, 0.0]), (180, [math.nan, 1.0]), (200, [None, 1.0]), (220, [math.inf, 1.0]), (240, [1.0]), (260, [])]
    table = spark.createDataFrame([(i, x, None) for i, x in rows + odd], SCHEMA)
    assert answers(spark, table, 5) == all_pairs(rows, 5)


def test_few_and_no_vectors(spark):
    few = [(20, [1.0, 2.0], 0), (1, [3.0, 0.0], 0)]
    assert answers(spark, spark.createDataFrame(few, SCHEMA)) == {20: [(1, 3.0)]}
    assert answers(spark, spark.createDataFrame(few[:1], SCHEMA)) == {}
    assert answers(spark, spark.createDataFrame([], SCHEMA)) == {}
