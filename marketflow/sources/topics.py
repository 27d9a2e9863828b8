"""Message-bus topics: reading, position handling and writing.

A topic is modelled on Spark's Kafka source: rows of ``key, value, topic,
partition, offset, timestamp`` with key and value as text.  A record's position
is ``(topic, partition, offset)``; a redelivered record repeats its position
with identical content, so deduplicating on the position is exact.

The tested transport is a Parquet table with the envelope schema.  For Kafka,
``read_kafka`` subscribes with the caller's connector options (key and value
cast to text the same way) and ``write_topic(..., fmt="kafka")`` publishes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.sources.tables import read_table, stream_table, table_path
from marketflow.workspace import path_exists

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

# Files a micro-batch takes at most, so that a first run over a long topic
# is many batches of bounded size.
FILES_PER_BATCH = 1000


def topic_rows(
    spark: SparkSession, data_dir: str, topics: Iterable[str], columns: Iterable[str] | None = None
) -> DataFrame:
    """Rows of the named topics from the ``topic_records`` table (batch).

    The topic filter is pushed into the Parquet scan and only ``columns`` are
    read.
    """
    df = read_table(spark, data_dir, "topic_records").where(F.col("topic").isin(list(topics)))
    return df.select(*(columns or ENVELOPE_COLUMNS))


def stream_topic_rows(
    spark: SparkSession, data_dir: str, topics: Iterable[str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """The same rows read as a stream, from the earliest record."""
    df = stream_table(spark, data_dir, "topic_records", max_files_per_trigger)
    return df.where(F.col("topic").isin(list(topics)))


def read_topic(spark: SparkSession, source: str | DataFrame, topics: Iterable[str], starting: str = "earliest",
               state_dir: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Subscribe to topics as a stream.

    ``source`` is a folder holding a ``topic_records`` table, of which each
    micro-batch takes at most ``max_files_per_trigger`` files, or a stream in
    the envelope shape, such as ``read_kafka`` returns, which has its own
    start and limits.

    For a folder, ``starting="earliest"`` reads every record.  ``starting="latest"`` skips
    the records present at the first start: their highest offset per topic
    partition is saved under ``state_dir`` (next to the job's checkpoint) and
    reused by every later run, as a broker's committed start offsets would
    be.  After the first run the checkpoint decides what is new either way.
    """
    topics = list(topics)
    if isinstance(source, DataFrame):
        return source.where(F.col("topic").isin(topics))
    rows = stream_topic_rows(spark, source, topics, max_files_per_trigger)
    if starting == "earliest":
        return rows
    if starting != "latest" or state_dir is None:
        raise ValueError("starting must be 'earliest', or 'latest' with a state_dir")
    start_path = f"{state_dir}/start_offsets"
    if not path_exists(spark, start_path):
        ends = (
            read_table(spark, source, "topic_records")
            .where(F.col("topic").isin(topics))
            .groupBy("topic", "partition")
            .agg(F.max("offset").alias("start_offset"))
        )
        ends.write.mode("overwrite").parquet(start_path)
    # One row per topic partition: a small, fixed table next to the stream.
    starts = spark.read.parquet(start_path)
    kept = rows.join(F.broadcast(starts), ["topic", "partition"], "left")
    return kept.where(F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset"))).drop("start_offset")


def read_kafka(spark: SparkSession, topics: Iterable[str], starting: str, options: dict) -> DataFrame:
    """Subscribe to Kafka topics as a stream in the envelope shape.

    ``starting`` is ``"earliest"`` or ``"latest"`` and applies on the first
    start only; afterwards the checkpoint decides.  Connection and security
    options come from the caller and are never logged.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per record position.

    Copies of a position are identical rows, so distinct rows over columns
    that include the position are exactly one row per position.  Grouping on
    every column keeps the aggregate a hash aggregate (no sort).  Rows are
    shuffled by position first, which spreads evenly even when one product
    dominates: few are copies, so grouping whole input files before the shuffle
    would fill a task's memory and drop next to nothing.
    Project to the needed columns, or to values decoded from them, first: the
    narrower the rows, the smaller the shuffle.
    """
    missing = {"partition", "offset"} - set(df.columns)
    if missing:
        raise ValueError(f"distinct_positions needs the position columns, missing {sorted(missing)}")
    return df.repartition("partition", "offset").distinct()


def doc_id(topic: str | None = None) -> F.Column:
    """Document id ``topic+partition+offset`` of a record position."""
    t = F.lit(topic) if topic else F.col("topic")
    return F.concat_ws("+", t, F.col("partition").cast("string"), F.col("offset").cast("string"))


def write_topic(records: DataFrame, data_dir: str, topic: str, fmt: str = "parquet", options: dict | None = None,
                order_by: str | None = None) -> None:
    """Append records, key and value unchanged, to a topic (batch).

    For files the records join the ``topic_records`` table of ``data_dir``,
    where every job that takes a folder finds them.  Each gets a position and
    the current time.  Offsets continue after the topic's last one; with
    ``order_by``, a column of distinct whole numbers from 0, they follow that
    column, so readers can restore the order.  One writer at a time may append.
    For Kafka ``data_dir`` is ignored, ``options`` configure the producer and
    the broker gives the positions.
    """
    out = records.withColumn("topic", F.lit(topic))
    if fmt == "kafka":
        w = out.select("key", "value", "topic").write.format("kafka")
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return
    spark = records.sparkSession
    path = table_path(data_dir, "topic_records")
    first = 0
    if path_exists(spark, path):
        last = topic_rows(spark, data_dir, [topic], ["offset"]).agg(F.max("offset")).first()[0]
        first = 0 if last is None else last + 1
    if order_by:
        partition, place = F.lit(0), F.col(order_by)
    else:  # each task writes its own partition, numbered from its first row
        partition = F.spark_partition_id()
        place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    out.select(
        "key", "value", "topic", partition.cast("int").alias("partition"),
        (place + F.lit(first)).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
    ).write.mode("append").parquet(path)


def write_topic_stream(records: DataFrame, target: str, topic: str, checkpoint: str, fmt: str = "parquet",
                       options: dict | None = None, trigger: dict | None = None):
    """Append a stream of topic records, key and value unchanged, to another topic.

    For files they keep their positions and times and form the
    ``topic_records`` table of the folder ``target``, whose sink log makes a
    restart exactly-once; Kafka targets publish with the caller's producer
    options (at least once).  Returns the started query.
    """
    out = records.withColumn("topic", F.lit(topic)).select(*ENVELOPE_COLUMNS)
    if fmt == "kafka":
        w = out.select("key", "value", "topic").writeStream.format("kafka")
        for k, v in (options or {}).items():
            w = w.option(k, v)
    else:
        w = out.writeStream.format("parquet").option("path", table_path(target, "topic_records"))
    return w.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
