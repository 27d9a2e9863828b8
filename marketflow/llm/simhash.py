"""SimHash near-duplicates: fingerprints that differ in few bits, found on binary tries.

A text's words (ASCII letters lower-cased, split at white space) form shingles
of ``shingle`` words, repeats included; a shorter text is one shingle, a text
without words has fingerprint zero.  A bit of the 64-bit fingerprint is set if
it is set in over half of the shingles' XXH64 hashes (seed 42).  Two
fingerprints are linked when at most ``max_bits`` bits differ.

Links are found by a self-join of binary tries of the distinct fingerprints:
pairs of nodes are walked down together, the differing bits add up, and a pair
is dropped once they exceed the budget.  To spread the tries over a cluster,
the 64 bits are cut into ``max_bits + 1`` blocks.  Linked fingerprints agree in
one block at least, so every block gives a forest whose trees hold the
fingerprints with one value of it.  A tree with very many fingerprints is cut
again, by blocks of its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import saved, with_hint
from marketflow.llm.components import connected_components

SHINGLE = 3
MAX_BITS = 3
SEED = 42
#: The documents of a fingerprint that more of them share are spread over so many tasks.
MANY_COPIES = 10_000
SPREAD = 64
#: Trees with more fingerprints are cut again.
TREE_SIZE = 20_000
#: Node pairs that are walked at a time, to bound a task's memory.
WALK_SIZE = 1 << 19


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a : b - 1], SEED) for a, b in zip(starts, stops)], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, n, 1 << 16):  # a long text's bits are counted in parts
        bits = np.unpackbits(hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fp long")


def trie_links(prints: np.ndarray, tree: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions whose fingerprints lie in one tree and differ in at most ``max_bits`` bits.

    ``prints`` (unsigned, distinct in a tree) are sorted by tree, then value, so
    a trie node is a run of positions.  Every pair of nodes is (first and end of
    one run, first and end of the other, differing bits so far, depth).
    """
    cuts = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1], True])
    roots = np.stack([cuts[:-1], cuts[1:], cuts[:-1], cuts[1:], np.zeros(len(cuts) - 1, dtype=np.int64)])
    ones = [np.r_[0, np.cumsum((prints >> np.uint64(63 - d)) & np.uint64(1), dtype=np.int64)] for d in range(64)]
    todo = [(0, roots[:, roots[1] - roots[0] > 1])]
    while todo:
        depth, pairs = todo.pop()
        if depth == 64:
            yield pairs[0], pairs[2]
            continue
        if pairs.shape[1] > WALK_SIZE:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a2, b0, b2, bits = pairs
        # Sorted runs have the children with a zero bit first.
        a1, b1 = (end - (ones[depth][end] - ones[depth][start]) for start, end in ((a0, a2), (b0, b2)))
        apart = a0 != b0  # a node with itself needs its two children as a pair once
        below = np.concatenate([
            np.stack([a0, a1, b0, b1, bits]),
            np.stack([a1, a2, b1, b2, bits]),
            np.stack([a0, a1, b1, b2, bits + 1]),
            np.stack([a1, a2, b0, b1, bits + 1])[:, apart],
        ], axis=1)
        full = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        alone = (below[0] == below[2]) & (below[1] - below[0] == 1)
        below = below[:, full & ~alone]
        if below.shape[1]:
            todo.append((depth + 1, below))


def forest(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the links connect it with."""
    root = np.arange(n)
    for a, b in links:
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    return root


def _blocks(low: int, high: int, parts: int) -> list[tuple[int, int]]:
    """First bit and width of ``parts`` blocks of the bits from ``low`` to ``high``."""
    cuts = [low + (high - low) * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _bits(first: int, width: int):
    return F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1))


def fingerprint_links(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect whatever the distinct fingerprints ``fp`` within ``max_bits`` connect."""
    blocks = _blocks(0, 64, max_bits + 1)
    trees = prints.select(
        "fp", F.explode(F.array(*(F.struct(F.lit(i).alias("block"), _bits(*b).alias("value")) for i, b in enumerate(blocks)))).alias("t")
    ).select("fp", "t.*")
    large = saved(spark, trees.groupBy("block", "value").count().filter(F.col("count") > TREE_SIZE).drop("count"))
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("rest")))
    again = whole
    for i, (first, width) in enumerate(blocks):
        # The block's bits agree already; rotated to the front, the others are cut evenly.
        turned = F.shiftleft("fp", 64 - first - width).bitwiseOR(F.shiftrightunsigned("fp", first + width)) if first + width < 64 else F.col("fp")
        parts = [
            F.struct(F.lit(j).alias("part"), F.shiftrightunsigned(turned, a).bitwiseAND(F.lit((1 << w) - 1)).alias("rest"))
            for j, (a, w) in enumerate(_blocks(0, 64 - width, max_bits + 1))
        ]
        again = F.when(F.col("block") == i, F.array(*parts)).otherwise(again)
    keys = ["block", "value"]
    trees = trees.join(large.withColumn("large", F.lit(True)), keys, "left").withColumn(
        "sub", F.explode(F.when(F.col("large"), again).otherwise(whole))
    )
    tree = F.xxhash64(*keys, "sub.part", "sub.rest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for value, ids in whole_trees(batches):
            order = np.lexsort((value.view(np.uint64), ids))
            value, ids = value[order], ids[order]
            root = forest(len(value), trie_links(value.view(np.uint64), ids, max_bits))
            linked = root != np.arange(len(value))
            yield pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[root[linked]])], ["a", "b"])

    return (
        trees.select("fp", tree.alias("tree")).repartition("tree").sortWithinPartitions("tree").mapInArrow(run, "a long, b long")
    )


def whole_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of one or more batches at a time, so that no tree is split between two."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        value, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("fp", "tree"))
        if not len(ids):
            continue
        cut = np.searchsorted(ids, ids[-1])
        if cut or held and held[-1][1][-1] != ids[-1]:
            held.append((value[:cut], ids[:cut]))
            yield tuple(np.concatenate(x) for x in zip(*held))
            held = []
        held.append((value[cut:], ids[cut:]))
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def join_labels(prints: DataFrame, labels: DataFrame, frequent: DataFrame) -> DataFrame:
    """``prints`` with the label of their fingerprint; documents of ``frequent`` fingerprints meet copies of it in many tasks."""
    part = F.when(F.col("spread"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")).otherwise(0)
    parts = F.when(F.col("spread"), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    left = with_hint(prints, "spread", ["fp"], frequent).withColumn("part", part).drop("spread")
    right = with_hint(labels, "spread", ["fp"], frequent).withColumn("part", F.explode(parts)).drop("spread")
    return left.join(right, ["fp", "part"]).drop("part")


def near_copies(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` in hex and ``component_id``.

    ``component_id`` is the smallest identifier that links connect the document
    with, null only if no document of the component has one.
    """
    prints = saved(spark, with_fingerprint(docs, shingle))
    distinct = saved(spark, prints.groupBy("fp").agg(F.min("doc_id").alias("low"), F.count("*").alias("copies")))
    groups = connected_components(spark, fingerprint_links(spark, distinct.select("fp"), max_bits))
    frequent = distinct.filter(F.col("copies") > MANY_COPIES).select("fp")
    linked = distinct.join(groups.withColumnRenamed("node", "fp"), "fp")
    lows = linked.groupBy("component").agg(F.min("low").alias("component_low"))
    joined = linked.join(lows, "component").select("fp", "component_low")
    labels = distinct.join(joined, "fp", "left").select("fp", F.coalesce("component_low", "low").alias("component_id"))
    return join_labels(prints, labels, frequent).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
