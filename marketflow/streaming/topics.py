"""Streaming copies of topics: the mirror and the document index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators.documents import INDEXED_TOPICS
from marketflow.operators.topics import MIRRORED_TOPICS
from marketflow.sources.tables import table_path
from marketflow.sources.topics import distinct_positions, doc_id, read_topic, topic_rows
from marketflow.streaming.common import latest_per_key, run_available, trigger_options
from marketflow.workspace import new_work_dir


def start_mirror(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                 topics=MIRRORED_TOPICS, once: bool = False, interval: str = "10 seconds",
                 fmt: str = "parquet", options: dict | None = None, starting: str = "earliest"):
    """Copy the allowed topics to ``target``, each record to the topic of the same name.

    ``source`` is a data folder or a stream of records (see ``read_topic``).
    With the Parquet sink ``target`` becomes a data folder that other jobs can
    start from; the sink commits every batch in its own log, so a restart
    neither loses nor repeats records.  With ``fmt="kafka"`` the ``topic``
    column routes each record and ``options`` configure the producer (delivery
    is then at least once, as for any Kafka sink).  A redelivered record is
    copied at its own position, by which readers drop it; so the job keeps no
    state.
    """
    rows = read_topic(spark, source, topics, starting, checkpoint)
    trigger = trigger_options(once, interval)
    if fmt == "kafka":
        w = rows.select("topic", "key", "value").writeStream.format("kafka")
        for k, v in (options or {}).items():
            w = w.option(k, v)
        return w.option("checkpointLocation", f"{checkpoint}/query").trigger(**trigger).start()
    return (
        rows.writeStream.format("parquet")
        .option("path", table_path(target, "topic_records"))
        .option("checkpointLocation", f"{checkpoint}/query")
        .trigger(**trigger)
        .start()
    )


def topic_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products and orders topics as copied by the mirror stream."""
    work = new_work_dir(spark, "mirror")
    run_available(start_mirror(spark, data_dir, f"{work}/out", f"{work}/checkpoint", once=True))
    columns = ["topic", "partition", "offset", "key", "value", "timestamp"]
    return distinct_positions(topic_rows(spark, f"{work}/out", MIRRORED_TOPICS, columns))


def start_indexing(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                   topics=INDEXED_TOPICS, once: bool = False, interval: str = "10 seconds",
                   starting: str = "earliest"):
    """Index the listed topics as documents partitioned by index name.

    Null values are skipped and keys ignored; the document id is the record
    position, so a replay writes the same ids again and the upsert view
    (``read_index``) keeps one document per id.
    """
    topics = list(topics)
    rows = read_topic(spark, source, topics, starting, checkpoint).where(F.col("value").isNotNull())
    docs = rows.select(F.col("topic").alias("index"), doc_id().alias("doc_id"), F.col("value").alias("source"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # One open file for each index, else a task first sorts all it has read by index.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", len(topics))
        batch.write.mode("overwrite").partitionBy("index").parquet(f"{target}/batch_id={batch_id}")

    return (
        docs.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{checkpoint}/query")
        .trigger(**trigger_options(once, interval))
        .start()
    )


def read_index(spark: SparkSession, target: str) -> DataFrame:
    """The document index: the latest write of every document id.

    Few ids are written twice, so documents are shuffled before they are sorted
    by id: a task sorts its share, not whole files.
    """
    return latest_per_key(spark.read.parquet(target).repartition("doc_id"), "doc_id").select("index", "doc_id", "source")


def document_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the products and orders topics indexed by a stream."""
    work = new_work_dir(spark, "index")
    run_available(start_indexing(spark, data_dir, f"{work}/out", f"{work}/checkpoint", once=True))
    return read_index(spark, f"{work}/out")
