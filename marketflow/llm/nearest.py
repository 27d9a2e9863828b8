"""Nearest neighbours by inner product from a forest of hash prefixes.

Every tree hashes each vector to a long string of bits, the sides of random
planes on which it lies, and keeps the strings sorted; vectors that share a
prefix lie next to each other.  A query descends every tree to its longest
matching prefix and then climbs all trees at the same pace until the prefixes
it has reached hold enough candidates.  These are compared with the query
exactly.

How many are enough is learned: queries from a bounded sample of the vectors
look for their true neighbours in it, and the smallest share of candidates that
finds ``RECALL`` of them is used for all.  The sample's sorted strings also
tell how far to climb, and cut each tree into blocks of similar size.  Every
vector is in one block of each tree, and a query visits the blocks that its
prefix spans; one that climbs to the root needs a single tree.

So that inner products follow angles, vectors get one more component that
brings them all to the length of the longest.  Equal vectors are searched, and
found, once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketflow.llm.common import saved

NEIGHBOURS = 20
TREES = 8
BITS = 60
#: Vectors that the index is fitted on, about, and queries among them.
SAMPLE = 32_768
TRIALS = 256
RECALL = 0.95
#: Vectors and queries that one task compares, about.
BLOCK = 32_768
QUERIES = 16_384
#: Inner products held at a time.
PRODUCTS = 1 << 22
SEED = 23


@dataclass
class Forest:
    """Planes of all trees, the sample's sorted bit strings in each tree, and the blocks they are cut into."""

    planes: np.ndarray
    longest: float
    strings: list[np.ndarray]
    cuts: list[np.ndarray]
    parts: int = 1
    enough: float = 0.0
    least: int = NEIGHBOURS + 1

    @classmethod
    def of(cls, sample: np.ndarray, longest: float, vectors: int, least: int) -> Forest:
        planes = np.random.default_rng(SEED).standard_normal((sample.shape[1] + 1, TREES * BITS))
        forest = cls(planes, longest, [], [], least=least)
        strings = forest.hashes(sample)
        forest.strings = [np.sort(own) for own in strings.T]
        blocks = -(-vectors // BLOCK)
        cuts = min(blocks, max(1, len(sample) // 8))
        forest.parts = -(-blocks // cuts)
        forest.cuts = [s[len(s) * np.arange(1, cuts) // cuts] for s in forest.strings]
        forest.enough = forest._enough(sample, strings)
        return forest

    def hashes(self, x: np.ndarray, queries: bool = False) -> np.ndarray:
        """Bit strings as numbers, one column per tree."""
        size = np.linalg.norm(x, axis=1, keepdims=True)
        x = x / (size if queries else self.longest)
        rest = np.zeros_like(size) if queries else np.sqrt(np.maximum(0, 1 - (size / self.longest) ** 2))
        bits = (np.hstack([x, rest]) @ self.planes > 0).reshape(len(x), TREES, BITS)
        return bits @ (1 << np.arange(BITS, dtype=np.int64)[::-1])

    def depths(self, strings: np.ndarray, enough: float) -> np.ndarray:
        """Length of the prefix at which each query has climbed far enough."""
        depth = np.zeros(len(strings), dtype=np.int64)
        climbing = np.arange(len(strings))
        for length in range(self._longest_match(strings), 0, -1):
            low, high = prefix_range(strings[climbing], length)
            held = np.array([np.searchsorted(s, high[:, t]) - np.searchsorted(s, low[:, t]) for t, s in enumerate(self.strings)])
            there = (held.sum(axis=0) >= enough) & (held.max(axis=0) >= self.least)
            depth[climbing[there]] = length
            climbing = climbing[~there]
        return depth

    def _longest_match(self, strings: np.ndarray) -> int:
        differing = [
            np.minimum(*(own ^ s[np.clip(np.searchsorted(s, own) - back, 0, len(s) - 1)] for back in (0, 1)))
            for own, s in zip(strings.T, self.strings)
        ]
        return BITS - int(np.min(differing, initial=1 << (BITS - 1))).bit_length()

    def _enough(self, sample: np.ndarray, strings: np.ndarray) -> float:
        """The fewest candidates with which queries find ``RECALL`` of their neighbours in the sample."""
        asked = sample[: TRIALS]
        scores = asked @ sample.T
        scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
        k = min(self.least - 1, len(sample) - 1)
        true = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(asked), 0), dtype=np.int64)
        own = self.hashes(asked, queries=True)
        differing = (own[:, None, :] ^ strings[true]).min(axis=2, initial=1 << BITS)
        for enough in len(sample) * 2.0 ** np.arange(-12, np.log2(TREES), 0.25):
            low = BITS - self.depths(own, enough)
            if not k or (differing >> low[:, None] == 0).mean() >= RECALL:
                return enough
        return np.inf

    def blocks(self, tree: int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last block in which strings from ``low`` up to ``high`` may be."""
        return np.searchsorted(self.cuts[tree], low, "left"), np.searchsorted(self.cuts[tree], high, "right")


def prefix_range(strings: np.ndarray, length: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strings that share a prefix of that length lie from the first number up to, not including, the second."""
    rest = BITS - length
    low = (strings >> rest) << rest
    return low, low + (np.int64(1) << rest)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _lists(rows: int, at: np.ndarray, fields: dict[str, np.ndarray]) -> pa.Array:
    """One list of structs per row; ``at`` gives each struct's row, in order."""
    structs = pa.StructArray.from_arrays([pa.array(v) for v in fields.values()], list(fields))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, np.arange(rows + 1)).astype(np.int32)), structs)


def _best(x: np.ndarray, ids: np.ndarray, q: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``q``, identifier and score of the ``k`` nearest of ``x``, ties to smaller identifiers."""
    rows, found, scores = [], [], []
    for at in range(0, len(q), max(1, PRODUCTS // len(x))):
        products = q[at : at + max(1, PRODUCTS // len(x))] @ x.T
        last = np.partition(products, max(0, len(x) - k), axis=1)[:, max(0, len(x) - k)]
        for i, (line, limit) in enumerate(zip(products, last), at):
            near = np.flatnonzero(line >= limit - 1e-12 * (1 + abs(limit)))
            exact = np.einsum("ij,j->i", x[near], q[i])  # the same for a pair wherever it meets
            order = np.lexsort((ids[near], -exact))[:k]
            rows.append(np.full(len(order), i))
            found.append(ids[near[order]])
            scores.append(exact[order])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def _compare(key: tuple, held: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The nearest vectors of one block for each query that visits it."""
    out = {"query": pa.array([], pa.int64()), "rep": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
    if len(held) and len(asked):
        strings = held["string"].to_numpy()
        order = np.argsort(strings, kind="stable")
        strings, x, ids = strings[order], _matrix(held["embedding"])[order], held["rep"].to_numpy()[order]
        low, high = prefix_range(asked["string"].to_numpy(), asked["depth"].to_numpy())
        spans = np.column_stack([np.searchsorted(strings, low), np.searchsorted(strings, high)])
        spans, which = np.unique(spans, axis=0, return_inverse=True)
        q, names, found = _matrix(asked["embedding"]), asked["rep"].to_numpy(), []
        for n, (start, stop) in enumerate(spans):
            if start < stop:
                here = np.flatnonzero(which.ravel() == n)
                row, rep, score = _best(x[start:stop], ids[start:stop], q[here], k)
                found.append((names[here[row]], rep, score))
        if found:
            out = dict(zip(out, map(np.concatenate, zip(*found))))
    return pa.table(out)


def nearest_vectors(spark: SparkSession, vectors: DataFrame, asked: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors of every row that ``asked`` picks.

    ``score`` is the inner product in double precision; equal scores rank by
    ``vec_id``, and a query never finds its own identifier.  Vectors that are
    null, zero or empty, or hold a null, NaN or infinite component take no
    part, nor do those of another length than most.  Rows that share an
    identifier count as one, as near as the nearest of them.
    """
    sound = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    valid = vectors.filter(sound).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(asked, F.lit(False)).alias("asked"))
    usual = valid.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    valid = valid.filter(F.size("embedding") == (usual.n if usual else 0))
    # No query needs more than k + 1 copies of one vector.
    copy = Window.partitionBy("embedding").orderBy("vec_id")
    copies = valid.withColumn("place", F.row_number().over(copy)).filter(F.col("place") <= k + 1)
    copies = saved(spark, copies.withColumn("rep", F.min("vec_id").over(Window.partitionBy("embedding"))))
    distinct = copies.filter("place = 1").select("rep", "embedding")
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    size = distinct.agg(F.count("*").alias("n"), F.sqrt(F.max(square)).alias("longest")).first()
    if not size.n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    picked = distinct.filter(F.pmod(F.xxhash64("rep", F.lit(SEED)), F.lit(size.n)) < SAMPLE).orderBy("rep")
    forest = Forest.of(_matrix(picked.select("embedding").toArrow()["embedding"]), size.longest, size.n, k + 1)
    shared = spark.sparkContext.broadcast(forest)

    @F.arrow_udf("array<struct<tree:int,block:long,string:long>>")
    def places(embedding: pa.Array, rep: pa.Array) -> pa.Array:
        forest, n = shared.value, len(embedding)
        strings = forest.hashes(_matrix(embedding))
        spread = rep.to_numpy() % (1 << 20)
        block = np.empty_like(strings)
        for tree, own in enumerate(strings.T):
            first, last = forest.blocks(tree, own, own)  # several if very many strings are equal
            block[:, tree] = (first + spread % (last - first + 1)) * forest.parts + spread % forest.parts
        fields = {"tree": np.tile(np.arange(TREES, dtype=np.int32), n), "block": block.ravel(), "string": strings.ravel()}
        return _lists(n, np.repeat(np.arange(n), TREES), fields)

    @F.arrow_udf("array<struct<tree:int,block:long,string:long,depth:long>>")
    def visits(embedding: pa.Array) -> pa.Array:
        forest = shared.value
        strings = forest.hashes(_matrix(embedding), queries=True)
        depth = forest.depths(strings, forest.enough)
        found = []
        for tree, own in enumerate(strings.T):
            rows = np.flatnonzero((depth > 0) | (tree == 0))
            low, high = prefix_range(own[rows], depth[rows])
            first, last = forest.blocks(tree, low, high - 1)
            count = (last - first + 1) * forest.parts
            start = np.repeat(np.cumsum(count) - count, count)
            block = np.repeat(first * forest.parts, count) + np.arange(count.sum()) - start
            row = np.repeat(rows, count)
            found.append((row, np.full(len(row), tree, dtype=np.int32), block, own[row], depth[row]))
        row, *fields = (np.concatenate(f) for f in zip(*found))
        order = np.argsort(row, kind="stable")
        return _lists(len(embedding), row[order], {n: f[order] for n, f in zip(("tree", "block", "string", "depth"), fields)})

    queries = saved(spark, valid.filter("asked").join(distinct, "embedding").select("vec_id", "rep"))
    wanted = distinct.join(queries.select("rep").distinct(), "rep")
    visiting = saved(spark, wanted.select("rep", "embedding", F.inline(visits("embedding"))))
    # There are at most TREES x SAMPLE / 8 x parts blocks.
    crowds = visiting.groupBy("tree", "block").agg(F.ceil(F.count("*") / QUERIES).alias("groups"))
    key = ["tree", "block", "group"]
    held = distinct.select("rep", "embedding", F.inline(places("embedding", "rep"))).join(crowds, ["tree", "block"])
    held = held.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group")).drop("groups")
    visiting = visiting.join(crowds, ["tree", "block"]).select(
        "tree", "block", F.pmod(F.xxhash64("rep"), "groups").alias("group"),
        *(F.col(c).alias(c) for c in ("rep", "embedding", "string", "depth")),
    )
    met = held.groupBy(*key).cogroup(visiting.groupBy(*key)).applyInArrow(
        lambda key, a, b: _compare(key, a, b, k + 1), "query long, rep long, score double"
    )
    nearer = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = (
        met.distinct().join(copies.select("rep", "vec_id"), "rep")
        .groupBy("query", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(nearer)).filter(F.col("place") <= k + 1)
    )
    answers = (
        queries.select(F.col("vec_id").alias("query_id"), F.col("rep").alias("query")).join(found, "query")
        .filter("query_id != vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
