"""Centroid clustering of vectors in exact integer arithmetic.

Vectors are scaled to integers once.  Every round builds a vantage-point tree
over the centroids and sends it to all tasks: a node holds one centroid and how
far those on either side of it are.  A vector searches the tree best first and
leaves out a side only if nothing there can be as near as the best centroid so
far; distances are compared as integers, and the lower centroid number wins a
tie.  Tasks return sums per centroid, so what reaches the driver depends on the
number of centroids alone.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import saved
from marketflow.workspace import new_work_dir

CLUSTERS = 8
ROUNDS = 10
DIMS = 64
SCALE = 1024
SEED = 3
#: Scaled components stay below this, so that squared distances fit a long.
LARGEST = 1 << 27
#: Centroids in a leaf of the tree at most.
LEAF = 3
#: Vectors that search the tree together, and the cells of their table of open nodes.
TOGETHER = 1 << 14
OPEN_CELLS = 1 << 22


@dataclass
class VantageTree:
    """``centroids`` and nodes ``(numbers, [(child, least, most)])`` with each child's range of distances to ``numbers[0]``."""

    centroids: np.ndarray
    nodes: list[tuple[np.ndarray, list[tuple[int, float, float]]]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._add(np.arange(len(self.centroids)))

    def _add(self, numbers: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append((numbers, []))
        if len(numbers) > LEAF:
            away = np.sqrt(_squares(self.centroids[numbers[1:]], self.centroids[numbers[0]]).astype(float))
            order = np.argsort(away, kind="stable")
            sides = []
            for side in np.array_split(order, 2):
                sides.append((self._add(numbers[1:][side]), away[side].min(), away[side].max()))
            self.nodes[at] = (numbers[:1], sides)
        return at

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of every row."""
        best = np.full(len(x), np.iinfo(np.int64).max)
        number = np.zeros(len(x), dtype=np.int64)
        bound = np.full((len(x), len(self.nodes)), np.inf)
        bound[:, 0] = 0
        while True:
            node = bound.argmin(axis=1)
            open_rows = np.flatnonzero(bound[np.arange(len(x)), node] <= np.sqrt(best.astype(float)))
            if not len(open_rows):
                return number, best
            for at in np.unique(node[open_rows]):
                rows = open_rows[node[open_rows] == at]
                low, numbers = bound[rows, at], self.nodes[at][0]
                bound[rows, at] = np.inf
                for n in numbers:
                    square = _squares(x[rows], self.centroids[n])
                    better = (square < best[rows]) | ((square == best[rows]) & (n < number[rows]))
                    best[rows[better]], number[rows[better]] = square[better], n
                for child, least, most in self.nodes[at][1]:  # the node's only centroid was the last one compared
                    away = np.sqrt(square.astype(float))
                    gap = np.maximum(away - most, least - away) - 1e-9 * (away + most)  # never too large by rounding
                    bound[rows, child] = np.maximum(low, gap)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    gap = x - y
    return np.einsum("ij,ij->i", gap, gap)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _assigned(tree: VantageTree, column: pa.Array):
    """Rows of at most ``TOGETHER`` vectors, with the number and squared distance of their centroids."""
    step = max(1, min(TOGETHER, OPEN_CELLS // len(tree.nodes)))
    for at in range(0, len(column), step):
        x = _matrix(column.slice(at, step))
        yield x, *tree.nearest(x)


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose identifiers have the smallest hashes; equal identifiers go by their components."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return np.array([r.x for r in points.orderBy(key, "x").limit(clusters).select("x").collect()], dtype=np.int64)


def moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors; one without vectors stays."""
    tree = VantageTree(centroids)

    def sums(batches):
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            for x, number, _ in _assigned(tree, batch["x"]):
                np.add.at(total, number, x)
                count += np.bincount(number, minlength=len(count))
        some = np.flatnonzero(count)
        if len(some):
            arrays = [pa.array(some), pa.array(count[some]), pa.array(total[some].tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["cluster", "n", "sums"])

    parts = points.select("x").mapInArrow(sums, "cluster long, n long, sums array<long>")
    exact = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")
    )
    after = centroids.copy()
    for r in exact.collect():
        after[r.cluster, r.place] = int(r.total) // r.n
    return after


def cluster_vectors(
    spark: SparkSession, vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dims: int = DIMS, seed: int = SEED
) -> DataFrame:
    """One row per vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    Vectors that are null, have another length than ``dims``, or hold a null,
    NaN or infinite component are left out, as are those with a component of
    131,072 or more, whose distances would not fit a long.  Repeated rows count
    as often as they occur.  With fewer vectors than ``clusters`` each starts a
    cluster.  ``distance`` is squared and belongs to the scaled integers.
    """
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE).cast("int"))
    sound = (F.size("embedding") == dims) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < LARGEST // SCALE)
    )
    folder = new_work_dir(spark, "vectors")
    vectors.filter(sound).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")).write.parquet(folder)
    points = spark.read.parquet(folder)
    centroids = first_centroids(points, clusters, seed).reshape(-1, dims)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(points, centroids)
    tree = VantageTree(centroids)

    def assign(batches):
        for batch in batches:
            at = 0
            for x, number, square in _assigned(tree, batch["x"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].slice(at, len(x)), pa.array(number.astype(np.int32)), pa.array(square)], ["vec_id", "cluster", "distance"]
                )
                at += len(x)

    found = saved(spark, points.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {
        r.cluster: int(r.inertia)
        for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    }
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(n, total, sum(inertia.values()), digest[n]) for n, total in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
