"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising failures."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def trigger_options(once: bool, interval: str) -> dict:
    """``availableNow`` to drain what is there and stop, else a processing-time trigger."""
    return {"availableNow": True} if once else {"processingTime": interval}


def latest_batch(df: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Rows of the highest batch id only (the latest full snapshot)."""
    top = df.agg(F.max(batch_col).alias("_b"))
    return df.join(F.broadcast(top), F.col(batch_col) == F.col("_b")).drop("_b")


def latest_per_key(df: DataFrame, key: str, batch_col: str = "batch_id") -> DataFrame:
    """Upsert view of an append-only change log: the row of the highest batch
    per key.  The max of a struct is a partial aggregate, so hot keys stay cheap."""
    cols = [c for c in df.columns if c not in (key, batch_col)]
    best = df.groupBy(key).agg(F.max(F.struct(F.col(batch_col), *[F.col(c) for c in cols])).alias("_r"))
    return best.select(key, *[F.col("_r")[c].alias(c) for c in cols])
