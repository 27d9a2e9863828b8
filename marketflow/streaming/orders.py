"""Running order totals as Structured Streaming jobs.

Both jobs decode the orders topic with the fixed order schema, count each
record position once (see ``streaming.positions``), and keep the sum per
product id in the state store with no expiry, so a restart on the same
checkpoint resumes the totals.  State grows with the products, not the orders.  For many products, run
them with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import orders as ops
from marketflow.plans.orders import EVENT_SECONDS_MAX, EVENT_SECONDS_MIN
from marketflow.sources.topics import read_topic
from marketflow.streaming.common import latest_batch, latest_per_key, run_available, trigger_options
from marketflow.streaming.positions import once_per_position
from marketflow.workspace import new_work_dir


def _order_stream(spark: SparkSession, source: str | DataFrame, state_dir: str, starting: str) -> DataFrame:
    """Orders read as a stream from ``starting``, decoded, one row per position."""
    rows = read_topic(spark, source, ["orders"], starting, state_dir)
    return once_per_position(ops.decode_orders(rows, ["partition", "offset"]))


def start_running_totals(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                         starting: str = "latest", once: bool = False, interval: str = "10 seconds",
                         fmt: str = "parquet", options: dict | None = None):
    """Keep per-product totals and publish the whole table after each batch.

    Each micro-batch's full snapshot is written to ``target/snapshots/batch_id=N``
    as order_stats records (key, value) next to the totals; a replayed batch
    overwrites its own snapshot, so delivery is effectively once.  With
    ``fmt="kafka"`` the snapshot records go to the ``order_stats`` topic in
    complete mode, with the caller's producer ``options``.
    """
    totals = ops.order_totals(_order_stream(spark, source, checkpoint, starting))
    if fmt == "kafka":
        w = ops.encode_stats(totals).writeStream.outputMode("complete").format("kafka").option("topic", "order_stats")
        for k, v in (options or {}).items():
            w = w.option(k, v)
        return w.option("checkpointLocation", f"{checkpoint}/query").trigger(**trigger_options(once, interval)).start()

    def publish(batch: DataFrame, batch_id: int) -> None:
        snap = batch.select(
            "productId",
            "totalQuantity",
            F.col("productId").alias("key"),
            F.to_json(F.struct("productId", "totalQuantity")).alias("value"),
        )
        snap.write.mode("overwrite").parquet(f"{target}/snapshots/batch_id={batch_id}")

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint}/query")
        .trigger(**trigger_options(once, interval))
        .start()
    )


def read_latest_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The order_stats snapshot of the latest micro-batch."""
    return latest_batch(spark.read.parquet(f"{target}/snapshots"))


def order_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-product totals over the whole orders topic, as a stream
    started from the earliest record; the result is the last snapshot."""
    work = new_work_dir(spark, "order-totals")
    q = start_running_totals(spark, data_dir, f"{work}/out", f"{work}/checkpoint", starting="earliest", once=True)
    run_available(q)
    return read_latest_snapshot(spark, f"{work}/out").select("productId", "totalQuantity")


def start_changed_totals(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                         starting: str = "latest", once: bool = False, interval: str = "10 seconds"):
    """Keep per-product totals and emit only the products changed in each batch.

    Changed rows are appended to ``target/changes/batch_id=N``; the totals
    table is the upsert of that log by productId (see ``read_totals_table``).
    """
    totals = ops.order_totals(_order_stream(spark, source, checkpoint, starting), with_count=True)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/changes/batch_id={batch_id}")

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoint}/query")
        .trigger(**trigger_options(once, interval))
        .start()
    )


def read_totals_table(spark: SparkSession, target: str) -> DataFrame:
    """Current totals: the last emitted row of every product id."""
    return latest_per_key(spark.read.parquet(f"{target}/changes"), "productId")


def order_totals_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product totals kept by the update-mode stream, read as the upserted table."""
    work = new_work_dir(spark, "order-updates")
    q = start_changed_totals(spark, data_dir, f"{work}/out", f"{work}/checkpoint", starting="earliest", once=True)
    run_available(q)
    return read_totals_table(spark, f"{work}/out").select("productId", "totalQuantity", "orders")


def start_hourly_units(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                       starting: str = "earliest", once: bool = False, interval: str = "1 minute"):
    """Units per product per event-time hour as a stream.

    Each micro-batch writes its own sums to ``target/batch_id=N`` and
    ``read_hourly_units`` adds them up, so an order counts in its hour however
    late it arrives and a wrong event time affects no other order.
    """
    decoded = _order_stream(spark, source, checkpoint, starting)

    def add(batch: DataFrame, batch_id: int) -> None:
        sums = ops.hourly_units(batch, EVENT_SECONDS_MIN, EVENT_SECONDS_MAX)
        sums.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return (
        decoded.writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{checkpoint}/query")
        .trigger(**trigger_options(once, interval))
        .start()
    )


def read_hourly_units(spark: SparkSession, target: str) -> DataFrame:
    """Units and orders per product and hour over all micro-batches."""
    return spark.read.parquet(target).groupBy("productId", "hour_start").agg(
        F.sum("units").alias("units"), F.sum("orders").alias("orders")
    )
