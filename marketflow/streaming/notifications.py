"""Grouped notifications about targets that are down, while scrape attempts arrive.

The episode stream settles all targets up to the same tick in every
micro-batch.  What fired and resolved since is added to the alerts still
firing, and the batch operators for alert groups and notifications give the
rows to send up to that tick.  Between batches the job keeps the firing alerts
and the time of each group's last change, which don't grow with the log.  A
batch that is replayed after a restart starts from the same state and
overwrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import monitoring as mon
from marketflow.sources.tables import read_table
from marketflow.sources.topics import FILES_PER_BATCH
from marketflow.streaming.alerts import LATENESS, drain_window, episode_stream
from marketflow.streaming.common import trigger_options
from marketflow.workspace import new_work_dir, work_root

#: The alert raised for the targets of each job.
ALERTS = {mon.BROKER_JOB: mon.ALERT_NAME, "kafka_connect": "KafkaConnectDown", "zookeeper": "ZookeeperDown"}
FIRING_SCHEMA = "alertname string, instance string, fired_at timestamp, changed_at timestamp, sent_until timestamp"


def due_notifications(firing: DataFrame, episodes: DataFrame, settled: int, repeat_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Notifications that are due by tick ``settled`` and were not sent, and the alerts firing then.

    ``firing`` is what the last call gave; ``episodes`` (alertname, instance,
    fired_at, resolved_at) fired or resolved since.
    """
    sent_until = firing.agg(F.max("sent_until")).first()[0]
    known = firing.select("alertname", "instance", "fired_at", F.lit(None).cast("timestamp").alias("resolved_at"), "changed_at")
    all_now = known.unionByName(episodes.withColumn("changed_at", F.lit(None).cast("timestamp")))
    now = all_now.groupBy("alertname", "instance", "fired_at").agg(
        F.max("resolved_at").alias("resolved_at"), F.max("changed_at").alias("changed_at")
    ).checkpoint()
    # An alert known before has been firing at the group's last change, where its repeats start.
    since = now.withColumn("fired_at", F.coalesce("changed_at", "fired_at"))
    changes = mon.group_changes(since).checkpoint()
    due = mon.notifications(changes, settled * mon.TICK_SECONDS, repeat_seconds)
    if sent_until is not None:
        due = due.where(F.col("ts") > F.lit(sent_until))
    last_change = changes.groupBy("alertname").agg(F.max("ts").alias("changed_at"))
    still = now.where(F.col("resolved_at").isNull()).drop("changed_at").join(last_change, "alertname").select(
        "alertname", "instance", "fired_at", "changed_at", mon.tick_start(F.lit(settled)).alias("sent_until")
    )
    return due, still


def start_notifications(spark: SparkSession, data_dir: str, control_dir: str, target: str, checkpoint: str,
                        window_start: int, alerts: dict[str, str] | None = None, repeat_seconds: int = 1800,
                        lateness: str = LATENESS, once: bool = False, interval: str = "15 seconds",
                        files_per_batch: int = FILES_PER_BATCH):
    """Write the notifications to send to ``target/sent/batch_id=N`` as soon as they are settled.

    ``alerts`` maps each watched job to its alert name, by default ``ALERTS``.
    """
    alerts = alerts or ALERTS
    work_root(spark)
    emitted = episode_stream(spark, data_dir, control_dir, window_start, list(alerts), lateness, files_per_batch)
    named = F.create_map(*[F.lit(x) for pair in alerts.items() for x in pair])
    names = read_table(spark, data_dir, "scrape_targets").select("instance", named[F.col("job")].alias("alertname"))

    def state(batch_id: int) -> str:  # that of the batch before stays until this one is done
        return f"{target}/firing/{batch_id % 2}"

    def notify(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        firing = spark.read.schema(FIRING_SCHEMA).parquet(state(batch_id - 1)) if batch_id else spark.createDataFrame([], FIRING_SCHEMA)
        settled = batch.agg(F.max("settled_idx")).first()[0]
        if settled is not None:
            episodes = batch.where("fired_idx is not null").join(names, "instance").select(
                "alertname", "instance", mon.tick_start(F.col("fired_idx")).alias("fired_at"),
                mon.tick_start(F.col("resolved_idx")).alias("resolved_at"),
            )
            due, firing = due_notifications(firing, episodes, settled, repeat_seconds)
            due.write.mode("overwrite").parquet(f"{target}/sent/batch_id={batch_id}")
        firing.write.mode("overwrite").parquet(state(batch_id))

    return (
        emitted.writeStream.foreachBatch(notify)
        .option("checkpointLocation", f"{checkpoint}/query")
        .trigger(**trigger_options(once, interval))
        .start()
    )


def read_notifications(spark: SparkSession, target: str) -> DataFrame:
    """All notifications sent so far."""
    return spark.read.parquet(f"{target}/sent").drop("batch_id")


def alert_notifications_stream(spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Notifications about brokers, connectors and ZooKeeper nodes over the whole scrape log."""
    work = new_work_dir(spark, "notifications")
    control, out, cp = f"{work}/control", f"{work}/out", f"{work}/checkpoint"
    drain_window(spark, data_dir, control, lambda first: start_notifications(
        spark, data_dir, control, out, cp, first, once=True, files_per_batch=files_per_batch))
    return read_notifications(spark, out)
