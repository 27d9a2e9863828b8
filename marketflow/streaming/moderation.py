"""Continuous catalog moderation: products_raw -> products.

Each micro-batch re-reads the saved term-list versions, so an edit applies to
later records without a restart.  A record is judged by the list in force at
its own timestamp.  When the list cannot be read the last good list is used;
it is kept as a table next to the output, so it also survives a restart.
Every batch records which list versions it applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketflow.operators import moderation as mod
from marketflow.sources.tables import read_table, table_path
from marketflow.sources.topics import distinct_positions, read_topic, topic_rows
from marketflow.streaming.common import run_available, trigger_options
from marketflow.workspace import new_work_dir

KEPT_COLUMNS = ["partition", "offset", "key", "value", "timestamp"]


def start_moderation(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                     once: bool = False, interval: str = "10 seconds",
                     read_versions=None, starting: str = "earliest", term_file: str | None = None):
    """Moderate products_raw continuously into ``target/products``.

    ``source`` is a data folder or a stream of records (see ``read_topic``).
    ``read_versions`` returns the current term-list versions; by default it
    reads the ``term_list_versions`` table of the ``source`` folder afresh.
    With ``term_file``, a text file of one term per line, its current terms
    judge every record instead.  Kept records form the products topic of the
    data folder ``target``, at their own positions, so the next job can start
    from it (a replayed batch overwrites its own output, and a redelivered
    record repeats its position).  The lists read go to
    ``target/_lists/batch_id=N`` and the list versions applied to
    ``target/_batches/batch_id=N``.
    """
    if term_file:
        def read_versions() -> DataFrame:
            lines = spark.read.text(term_file)
            return lines.select(
                F.lit(1).alias("version"), F.timestamp_seconds(F.lit(0)).alias("saved_at"), F.lit(True).alias("readable"),
                F.lit(0).alias("line_no"), F.col("value").alias("line"),
            )
    elif read_versions is None:
        def read_versions() -> DataFrame:
            return read_table(spark, source, "term_list_versions")
    records = read_topic(spark, source, ["products_raw"], starting, checkpoint).select(*KEPT_COLUMNS)
    lists_root = f"{target}/_lists"

    def last_good() -> DataFrame | None:
        try:
            saved = spark.read.parquet(lists_root)
        except AnalysisException:  # no list was ever readable
            return None
        top = saved.agg(F.max("batch_id")).first()[0]
        return saved.where(F.col("batch_id") == top).drop("batch_id") if top is not None else None

    def moderate(batch: DataFrame, batch_id: int) -> None:
        # Read the saved versions afresh and keep a copy, which is the last good
        # list for later batches and for a restart.
        try:
            read_versions().write.mode("overwrite").parquet(f"{lists_root}/batch_id={batch_id}")
            versions = spark.read.parquet(f"{lists_root}/batch_id={batch_id}")
        except (AnalysisException, Py4JJavaError, OSError):
            versions = last_good()
        if versions is None:
            kept, used = batch, spark.createDataFrame([], "list_version int")
        else:
            timed = mod.timed_terms(versions)
            kept = mod.drop_banned_timed(batch, timed)
            spans = mod.version_intervals(versions).select("valid_from", "valid_to", "list_version")
            used = batch.join(
                F.broadcast(spans),
                (F.col("timestamp") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to"))),
            ).select("list_version").distinct()
        kept = kept.withColumn("topic", F.lit("products"))
        kept.write.mode("overwrite").parquet(f"{table_path(target, 'topic_records')}/batch_id={batch_id}")
        used.write.mode("overwrite").parquet(f"{target}/_batches/batch_id={batch_id}")

    return (
        records.writeStream.foreachBatch(moderate)
        .option("checkpointLocation", f"{checkpoint}/query")
        .trigger(**trigger_options(once, interval))
        .start()
    )


def read_moderated(spark: SparkSession, target: str) -> DataFrame:
    """The products topic written by the job, one row per position."""
    return distinct_positions(topic_rows(spark, target, ["products"], KEPT_COLUMNS))


def catalog_moderation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """products_raw moderated as a stream from the earliest record, each record
    judged by the list in force at its timestamp."""
    work = new_work_dir(spark, "moderation")
    q = start_moderation(spark, data_dir, f"{work}/out", f"{work}/checkpoint", once=True)
    run_available(q)
    return read_moderated(spark, f"{work}/out").select(*KEPT_COLUMNS)
