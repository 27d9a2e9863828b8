"""Target-down episodes maintained from scrape attempts read as a stream.

Attempts arrive out of time order and some minutes late.  A watermark of
``lateness`` behind the newest attempt decides when a tick is complete: every
attempt of a tick older than the watermark has arrived.  Per target, a small
state keeps the last complete up tick and the up ticks not yet complete; each
time ticks complete, the gaps between consecutive up ticks become down runs,
a run of five ticks fires, and it resolves at the next up tick.  An episode is
emitted when it fires and again when it resolves.

The control input opens and closes a monitoring window.  An opening row per
target starts its state, so a target that is never scraped is down as well.  A
closing row (``close_idx`` set) says no attempt up to that tick is still on its
way, so the remaining runs are settled against the window's last tick.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketflow.operators import monitoring as mon
from marketflow.sources.tables import read_table, stream_table
from marketflow.sources.topics import FILES_PER_BATCH
from marketflow.streaming.common import run_available, trigger_options
from marketflow.workspace import new_work_dir

LATENESS = "20 minutes"
CONTROL_SCHEMA = "instance string, ts timestamp, ok boolean, close_idx bigint"
EMIT_SCHEMA = "instance string, active_idx bigint, fired_idx bigint, resolved_idx bigint, settled_idx bigint"
STATE_SCHEMA = "last_up bigint, pending array<bigint>, open_fired bigint, close_idx bigint"
TICK_MS = mon.TICK_SECONDS * 1000


def episode_updates(window_start: int, hold_ticks: int = mon.HOLD_TICKS):
    """The per-target state function for ``applyInPandasWithState``.

    Besides episodes it emits ``settled_idx``, the last complete tick.
    """

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (instance,) = key
        if state.exists:
            last_up, pending, open_fired, close_idx = state.get
            pending = set(pending or [])
        else:
            last_up, pending, open_fired, close_idx = window_start - 1, set(), None, None
        if not state.hasTimedOut:
            for pdf in batches:
                ups = pdf.loc[pdf["ok"].eq(True), "idx"]
                pending.update(int(i) for i in ups if int(i) > last_up)
                closes = pdf["close_idx"].dropna()
                if len(closes):
                    close_idx = int(closes.max())
        watermark = state.getCurrentWatermarkMs()
        complete = watermark // TICK_MS  # ticks below this index are complete
        if close_idx is not None:
            complete = max(complete, close_idx + 1)
        out = []
        for u in sorted(i for i in pending if i < complete):
            if u <= last_up:
                continue
            start, end = last_up + 1, u - 1
            if end - start + 1 >= hold_ticks:
                if open_fired != start:
                    out.append((instance, start, start + hold_ticks - 1, None, None))
                out.append((instance, start, start + hold_ticks - 1, u, None))
            last_up = u
            open_fired = None
        pending = {i for i in pending if i >= complete}
        limit = complete - 1 if close_idx is None else min(complete - 1, close_idx)
        start = last_up + 1
        if limit - start + 1 >= hold_ticks and open_fired != start:
            out.append((instance, start, start + hold_ticks - 1, None, None))
            open_fired = start
        out.append((instance, None, None, None, limit))
        state.update((last_up, sorted(pending), open_fired, close_idx))
        # Due as soon as the watermark reaches the end of the next tick.
        state.setTimeoutTimestamp((max(watermark, 0) // TICK_MS + 1) * TICK_MS - 1)
        columns = ["instance", "active_idx", "fired_idx", "resolved_idx", "settled_idx"]
        yield pd.DataFrame(out, columns=columns).astype({c: "Int64" for c in columns[1:]})

    return step


def episode_stream(spark: SparkSession, data_dir: str, control_dir: str, window_start: int, jobs: Sequence[str],
                   lateness: str, files_per_batch: int) -> DataFrame:
    """Episodes of the targets of ``jobs`` as they fire and resolve, and each target's settled ticks."""
    watched = read_table(spark, data_dir, "scrape_targets").where(F.col("job").isin(list(jobs))).select("instance")
    log = stream_table(spark, data_dir, "scrape_log", files_per_batch).select(
        "instance", "ts", "ok", F.lit(None).cast("bigint").alias("close_idx")
    )
    control = spark.readStream.schema(CONTROL_SCHEMA).parquet(control_dir)
    rows = log.unionByName(control).join(watched, "instance", "left_semi")
    rows = rows.withWatermark("ts", lateness).select(
        "instance", "ts", "ok", "close_idx", mon.tick_index(F.col("ts")).alias("idx")
    )
    return rows.groupBy("instance").applyInPandasWithState(
        episode_updates(window_start), EMIT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def start_episode_stream(spark: SparkSession, data_dir: str, control_dir: str, target: str, checkpoint: str,
                         window_start: int, lateness: str = LATENESS, once: bool = False,
                         interval: str = "15 seconds", files_per_batch: int = FILES_PER_BATCH):
    """Run the per-broker episode state machine over the scrape log stream."""
    emitted = episode_stream(spark, data_dir, control_dir, window_start, [mon.BROKER_JOB], lateness, files_per_batch)
    return (
        emitted.where("fired_idx is not null").drop("settled_idx").writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", f"{checkpoint}/query")
        .trigger(**trigger_options(once, interval))
        .start()
    )


def open_window(spark: SparkSession, data_dir: str, control_dir: str, first_idx: int) -> None:
    """Write the rows that start every target's state at tick ``first_idx``."""
    _mark(spark, data_dir, control_dir, first_idx * mon.TICK_SECONDS, None)


def close_window(spark: SparkSession, data_dir: str, control_dir: str, last_idx: int, lateness_seconds: int = 1200) -> None:
    """Write the rows that close the monitoring window at tick ``last_idx``."""
    _mark(spark, data_dir, control_dir, (last_idx + 2) * mon.TICK_SECONDS + lateness_seconds, last_idx)


def _mark(spark: SparkSession, data_dir: str, control_dir: str, seconds: int, close_idx: int | None) -> None:
    read_table(spark, data_dir, "scrape_targets").select(
        "instance", F.timestamp_seconds(F.lit(seconds)).alias("ts"), F.lit(None).cast("boolean").alias("ok"),
        F.lit(close_idx).cast("bigint").alias("close_idx"),
    ).write.mode("append").parquet(control_dir)


def drain_window(spark: SparkSession, data_dir: str, control_dir: str, start: Callable[[int], StreamingQuery]) -> None:
    """Run a stream over the whole scrape log, then close the window at the log's last tick.

    ``start`` starts the job, to stop when it has read what is there, for a
    window that begins at the given tick.
    """
    first, last = mon.tick_range(read_table(spark, data_dir, "scrape_log"))
    open_window(spark, data_dir, control_dir, first)
    run_available(start(first))
    close_window(spark, data_dir, control_dir, last)
    run_available(start(first))


def read_episodes(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Episodes as last emitted: a resolved emission supersedes the open one."""
    em = spark.read.parquet(target)
    g = em.groupBy("instance", "active_idx").agg(F.min("fired_idx").alias("fired_idx"), F.max("resolved_idx").alias("resolved_idx"))
    targets = read_table(spark, data_dir, "scrape_targets").select("instance", "job")
    return g.join(targets, "instance").select(
        F.lit(mon.ALERT_NAME).alias("alertname"),
        F.lit(mon.SEVERITY).alias("severity"),
        "job",
        "instance",
        mon.tick_start(F.col("active_idx")).alias("active_at"),
        mon.tick_start(F.col("fired_idx")).alias("fired_at"),
        mon.tick_start(F.col("resolved_idx")).alias("resolved_at"),
    )


def alert_episodes_stream(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Broker-down episodes kept by the stream over the whole scrape log.

    The monitoring window is the log's own span.  Files are read in the order
    in which they were written, and attempts count up to 20 minutes late.
    """
    work = new_work_dir(spark, "alerts")
    control, out, cp = f"{work}/control", f"{work}/out", f"{work}/checkpoint"
    drain_window(spark, data_dir, control, lambda first: start_episode_stream(
        spark, data_dir, control, out, cp, first, once=True, files_per_batch=files_per_batch))
    return read_episodes(spark, data_dir, out)
