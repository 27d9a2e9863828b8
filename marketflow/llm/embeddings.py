"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are compared within a label.  Each one is projected on ``PROJECTIONS``
random directions, and every projection is sorted.  Two vectors collide in a
projection when one lies in a window centred on the other.  Pairs that collide
often enough are verified by their cosine.  Window and count are calibrated:
a pair right at the cosine threshold passes with probability ``RECALL``, closer
pairs more surely.

Equal vectors are compared once.  Labels with very many vectors are first dealt
to cells of a few coarse projections, in several independent tables, with the
same calibrated recall; a pair counts in the first table where it meets.  The
vectors of a cell are compared block by block, so no cell has to fit in a task,
and a task returns sums and spanning links, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import saved
from marketflow.llm.components import connected_components
from marketflow.llm.simhash import forest

MIN_COSINE = 0.98
PROJECTIONS = 32
RECALL = 0.9999
#: Half a window, in distances of a pair at the threshold.
HALF_WINDOW = 1.5
#: Vectors compared with each other at a time.
BLOCK = 2048
#: Cells are made so fine that about so many spread vectors share one.
CELL = 16_384
#: Width of a cell in one projection, in distances of a pair at the threshold.
CELL_WIDTH = 4.0
SEED = 11


def needed_collisions(half_window: float = HALF_WINDOW, recall: float = RECALL) -> int:
    """The highest count that a pair at the threshold reaches with probability ``recall``."""
    hit = math.erf(half_window / math.sqrt(2))
    chance = [math.comb(PROJECTIONS, k) * hit**k * (1 - hit) ** (PROJECTIONS - k) for k in range(PROJECTIONS + 1)]
    return max(k for k in range(PROJECTIONS + 1) if sum(chance[k:]) >= recall)


def cell_tables(vectors: int) -> tuple[int, int]:
    """Projections per cell and tables needed for a label with so many vectors."""
    far = CELL_WIDTH * math.sqrt(2 - 2 * MIN_COSINE) / math.sqrt(4 * math.pi)  # two spread vectors in one cell
    depth = max(0, math.ceil(math.log(vectors / CELL) / -math.log(far))) if vectors > CELL else 0
    near = 1 - math.sqrt(2 / math.pi) / CELL_WIDTH
    tables = 1 if not depth else math.ceil(math.log(1 - RECALL) / math.log(1 - near**depth))
    return depth, tables


def block_links(unit: np.ndarray, copies: np.ndarray, cells: np.ndarray, table: int, second: np.ndarray, same: bool,
                min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within one block, or between a block and the rows marked ``second``.

    Gives for every row how many vectors it is linked with, and the linked
    pairs' positions.
    """
    rng = np.random.default_rng(SEED)
    line = unit @ rng.standard_normal((unit.shape[1], PROJECTIONS))
    a = np.arange(len(unit)) if same else np.flatnonzero(~second)
    b = a if same else np.flatnonzero(second)
    links = np.zeros(len(unit), dtype=np.int64)
    count = np.zeros((len(a), len(b)), dtype=np.uint8)
    reach = HALF_WINDOW * math.sqrt(2 - 2 * min_cosine)
    for values in line.T:
        order = np.argsort(values[b])
        place = np.empty(len(b), dtype=np.uint16)
        place[order] = np.arange(len(b))
        low = np.searchsorted(values[b][order], values[a] - reach, "left").astype(np.uint16)
        high = np.searchsorted(values[b][order], values[a] + reach, "right").astype(np.uint16)
        # A place before the window wraps around to a number beyond its width.
        count += (place[None, :] - low[:, None]) < (high - low)[:, None]
    found_a, found_b = [], []
    for at in range(0, len(a), 64):
        i, j = np.nonzero(count[at : at + 64] >= needed_collisions())
        i, j = a[i + at], b[j]
        if same:
            i, j = i[i < j], j[i < j]
        near = np.einsum("ij,ij->i", unit[i], unit[j]) >= min_cosine
        i, j = i[near], j[near]
        first_meeting = ~(cells[i, :table] == cells[j, :table]).any(axis=1)
        i, j = i[first_meeting], j[first_meeting]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        found_a.append(i)
        found_b.append(j)
    return links, np.concatenate(found_a or [a[:0]]), np.concatenate(found_b or [a[:0]])


def near_vectors(spark: SparkSession, vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    A vector links with nothing when it, its label or its identifier is null,
    when it is zero or empty, or holds a null, NaN or infinite component;
    vectors of different length don't link either.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    valid = vectors.withColumn("label", F.struct(F.size("embedding").alias("size"), "label")).filter(sound)
    distinct = saved(spark, valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    most = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    depth, tables = cell_tables(most)

    def dealt(batches):
        """Adds each vector's cell in every table."""
        for batch in batches:
            cells = np.zeros((len(batch), tables), dtype=np.int64)
            for row, vector in enumerate(batch["embedding"]):
                if depth:
                    x = np.array(vector.as_py())
                    rng = np.random.default_rng([SEED, len(x)])
                    line = x / np.linalg.norm(x) @ rng.standard_normal((len(x), depth * tables))
                    width = CELL_WIDTH * math.sqrt(2 - 2 * min_cosine)
                    steps = np.floor(line / width + rng.random(depth * tables)).astype(np.int64).reshape(tables, depth)
                    for step in steps.T:
                        cells[row] = cells[row] * 1_000_003 + step
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    schema = f"label {distinct.schema['label'].dataType.simpleString()}, embedding array<double>, rep long, copies long"
    placed = distinct.mapInArrow(dealt, schema + ", cells array<long>").select("*", F.posexplode("cells").alias("table", "cell"))
    cell = ["label", "table", "cell"]
    sizes = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).filter("blocks > 1")
    block = F.pmod(F.xxhash64("rep"), F.coalesce("blocks", F.lit(1)))
    pairs = (
        placed.join(sizes, cell, "left")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)).cast("long") - 1)))
        .withColumns({"first": F.least("block", "other"), "last": F.greatest("block", "other")})
        .select(*cell, "first", "last", "block", "embedding", "rep", "copies", "cells")
    )

    def compare(key, table):
        unit = np.array(table["embedding"].to_pylist())
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        rep, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        cells = np.array(table["cells"].to_pylist()).reshape(len(rep), -1)
        first, last = key[3].as_py(), key[4].as_py()
        order = np.argsort(rep)
        unit, rep, copies, cells, own = unit[order], rep[order], copies[order], cells[order], table["block"].to_numpy()[order]
        links, a, b = block_links(unit, copies, cells, key[1].as_py(), own != first, first == last, min_cosine)
        root = forest(len(rep), iter([(a, b)]))
        found = links > 0
        return pa.table({"rep": rep[found], "links": links[found], "root": rep[root[found]]})

    links = saved(spark, pairs.groupBy(*cell, "first", "last").applyInArrow(compare, "rep long, links long, root long"))
    groups = connected_components(spark, links.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    found = (
        distinct.select("label", "embedding", "rep", "copies")
        .join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
        .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    )
    member = valid.join(found, ["label", "embedding"]).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"),
    )
    alone = vectors.withColumn("sound", sound).filter(~F.coalesce("sound", F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return member.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
