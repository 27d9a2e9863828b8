"""Near-duplicate vectors against all pairs."""

import math
import os

import numpy as np
import pytest

from marketflow.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int"


def all_pairs(rows):
    """Links and components by comparing every pair of valid vectors."""
    valid = {}
    for i, x, label in rows:
        x = np.array(x if x is not None else [math.nan], dtype=float)
        if label is not None and len(x) and np.isfinite(x).all() and x.any():
            valid[i] = (label, x / np.linalg.norm(x))
    links = {i: [j for j in valid if j != i and valid[i][0] == valid[j][0] and len(valid[i][1]) == len(valid[j][1])
                 and valid[i][1] @ valid[j][1] >= 0.98] if i in valid else [] for i, _, _ in rows}
    out = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            n = todo.pop()
            if n not in out:
                out[n] = i
                todo += links[n]
    return {i: (len(links[i]), out[i], i == out[i]) for i in links}


def clustered(rng, n, dims=24):
    centres = rng.standard_normal((n // 6, dims))
    points = centres[rng.integers(0, len(centres), n)] + 0.08 * rng.standard_normal((n, dims))
    return [(int(i), [float(v) for v in np.float32(p)], int(rng.integers(0, 2))) for i, p in enumerate(points)]


@pytest.mark.parametrize("block,cell", [(2048, 16_384), (50, 16_384), (64, 40)])
def test_matches_all_pairs(spark, monkeypatch, block, cell):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    monkeypatch.setattr(embeddings, "CELL", cell)
    rows = clustered(np.random.default_rng(1), 400)
    rows += [(1000 + i, rows[3][1], rows[3][2]) for i in range(30)]
    rows += [(2000, [2 * v for v in rows[3][1]], rows[3][2]), (2001, None, 0), (2002, [0.0] * 24, 0), (2003, [1.0], 0),
             (2004, [math.nan] * 24, 0), (2005, rows[3][1], None), (2006, [], 1), (2007, [None, 1.0], 0), (2008, [math.inf] * 24, 0)]
    want = all_pairs([r for r in rows if r[0] != 2007]) | {2007: (0, 2007, True)}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == want.keys()
    pairs = sum(w[0] for w in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(g[0] for g in got.values()) >= 0.995 * pairs
    if cell > 40:
        assert got == want


def test_real_vectors(spark, test_data_dir):
    table = spark.read.parquet(os.path.join(test_data_dir, "odd", "embeddings.parquet"))
    want = all_pairs([(r.vec_id, r.embedding, r.label) for r in table.collect()])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(spark, table).collect()}
    assert got == want


def test_empty_table(spark):
    assert embeddings.near_vectors(spark, spark.createDataFrame([], SCHEMA)).count() == 0
