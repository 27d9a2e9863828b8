"""Ordered-sequence operations that do not put a whole series in one task.

A window partitioned only by a series key (a topic partition, a broker, a
product) sends that series' entire history to one task; when one key holds a
large share of the data that task becomes the job.  These helpers cut each
series into buckets of its ordering key, work inside each (series, bucket)
window, and stitch the bucket edges with a per-bucket summary that is smaller
than the data by the bucket size:

* ``with_neighbors``: the previous and next row of each row (lag / lead);
* ``with_running_max``: the running maximum of a column (a prefix max).

Both are exact.  ``bucket`` must be non-decreasing in the ordering, so that
rows of a bucket are contiguous in the series order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_neighbors(df: DataFrame, series: Sequence[str], order: Sequence[str], bucket: Column,
                   carry: Sequence[str], prev: bool = True, nxt: bool = True) -> DataFrame:
    """Adds ``prev_<c>`` and ``next_<c>`` for every ``c`` in ``carry``: the
    values of the previous and next row of the same series in ``order``,
    null at the ends of the series."""
    series, order, carry = list(series), list(order), list(carry)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*series, "_bucket").orderBy(*order)
    cols = ["*"]
    if prev:
        cols += [F.lag(c).over(w).alias(f"prev_{c}") for c in carry]
        cols.append(F.lag(F.lit(1)).over(w).isNull().alias("_first_in_bucket"))
    if nxt:
        cols += [F.lead(c).over(w).alias(f"next_{c}") for c in carry]
        cols.append(F.lead(F.lit(1)).over(w).isNull().alias("_last_in_bucket"))
    inner = b.select(*cols)

    key = F.struct(*[F.col(o) for o in order])
    row = F.struct(*[F.col(c) for c in carry])
    aggs = []
    if prev:
        aggs.append(F.max_by(row, key).alias("_bucket_last"))
    if nxt:
        aggs.append(F.min_by(row, key).alias("_bucket_first"))
    summary = b.groupBy(*series, "_bucket").agg(*aggs)
    ws = Window.partitionBy(*series).orderBy("_bucket")
    edge_cols = [*series, "_bucket"]
    if prev:
        edge_cols.append(F.lag("_bucket_last").over(ws).alias("_before"))
    if nxt:
        edge_cols.append(F.lead("_bucket_first").over(ws).alias("_after"))
    edges = summary.select(*edge_cols)
    joined = _edge_join(inner, edges, series)
    out = []
    for c in joined.columns:
        if c in ("_before", "_after", "_first_in_bucket", "_last_in_bucket", "_bucket"):
            continue
        if prev and c.startswith("prev_") and c[5:] in carry:
            out.append(F.when(F.col("_first_in_bucket"), F.col("_before")[c[5:]]).otherwise(F.col(c)).alias(c))
        elif nxt and c.startswith("next_") and c[5:] in carry:
            out.append(F.when(F.col("_last_in_bucket"), F.col("_after")[c[5:]]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def with_running_max(df: DataFrame, series: Sequence[str], order: Sequence[str], bucket: Column,
                     col: str, out: str) -> DataFrame:
    """Adds ``out``: the maximum of ``col`` over all rows of the series up to
    and including this one in ``order`` (nulls ignored)."""
    series, order = list(series), list(order)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*series, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = b.withColumn("_within", F.max(col).over(w))
    summary = b.groupBy(*series, "_bucket").agg(F.max(col).alias("_bucket_max"))
    ws = Window.partitionBy(*series).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*series, "_bucket", F.max("_bucket_max").over(ws).alias("_carry"))
    joined = _edge_join(inner, carried, series)
    return joined.withColumn(out, F.greatest("_within", "_carry")).drop("_within", "_carry", "_bucket")


def _edge_join(rows: DataFrame, edges: DataFrame, series: list[str]) -> DataFrame:
    """Left-join each row to its bucket's edge values; a null series key is
    a series of its own, so keys are compared null-safely."""
    keys = [*series, "_bucket"]
    renamed = edges.select(*[F.col(k).alias(f"_edge_{k}") for k in keys],
                           *[c for c in edges.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_edge_{k}")) for k in keys]
    return rows.join(renamed, cond, "left").drop(*[f"_edge_{k}" for k in keys])
