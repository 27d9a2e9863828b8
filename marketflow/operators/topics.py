"""Topic-level operators: mirroring, delivery accounting and offsets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.operators.sequences import with_neighbors

# Offsets per sequence bucket when walking a topic partition in order.
OFFSETS_PER_BUCKET = 100_000

# Topics the mirror copies, matched against the whole name.
MIRRORED_TOPICS = ("products", "orders")


def utc_hour(ts: F.Column) -> F.Column:
    """Start of the UTC hour holding ``ts``, independent of the session zone."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar day of ``ts``, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def mirror_topics(envelope: DataFrame, allow: Iterable[str] = MIRRORED_TOPICS) -> DataFrame:
    """Records of the allowed topics, unchanged (whole-name, case-sensitive match)."""
    return envelope.where(F.col("topic").isin(list(allow)))


def duplicate_deliveries(envelope: DataFrame) -> DataFrame:
    """Per topic: rows, distinct positions, redeliveries, and positions whose
    non-null value equals the value at the nearest lower offset present in
    the same partition."""
    rows = envelope.groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
    # A digest stands for the value, so no text is shuffled.
    digest = F.unhex(F.sha2(F.col("value"), 256)).alias("value")
    positions = envelope.select("topic", "partition", "offset", digest).distinct()
    # Each (topic, partition) is one ordered sequence of offsets; neighbours
    # are found in offset buckets so a large partition spreads over tasks.
    bucket = F.floor(F.col("offset") / OFFSETS_PER_BUCKET)
    prev = with_neighbors(positions, ["topic", "partition"], ["offset"], bucket, ["value"], nxt=False)
    flagged = prev.select(
        "topic",
        F.when(F.col("value").isNotNull() & (F.col("value") == F.col("prev_value")), 1).otherwise(0).alias("resent"),
    )
    per_topic = flagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("resent").cast("long").alias("resent")
    )
    return rows.join(per_topic, "topic").select(
        "topic",
        "rows",
        "positions",
        (F.col("rows") - F.col("positions")).alias("redeliveries"),
        "resent",
    )


def end_offsets(envelope: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, distinct offsets, gaps and
    the latest arrival time."""
    g = envelope.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("records"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return g.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("gaps"),
        "last_timestamp",
    )


def hourly_volume(records: DataFrame) -> DataFrame:
    """Records, null values and UTF-8 bytes per topic and UTC arrival hour;
    ``value_bytes`` is the length of each record's value, null for none."""
    hour = utc_hour(F.col("timestamp"))
    return records.groupBy("topic", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("value_bytes").isNull(), 1).otherwise(0)).cast("long").alias("null_values"),
        F.coalesce(F.sum(F.col("value_bytes").cast("long")), F.lit(0)).alias("bytes"),
    )


def stream_lag(commits: DataFrame, positions: DataFrame) -> DataFrame:
    """Per job, topic and partition: the committed offset in force, the last
    offset, their distance, and how many records wait since when.

    The latest commit holds, also after a step back; a partition without a
    commit of the job waits from its first offset.  Each record is counted
    once, in the interval between two jobs' offsets that it falls into, and the
    jobs then add up intervals, so the log is never multiplied by the jobs.
    """
    spot = ["topic", "partition"]
    held = commits.groupBy("job", *spot).agg(F.max_by("next_offset", "committed_at").alias("next_offset"))
    ends = positions.groupBy(*spot).agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    expected = (
        commits.select("job", "topic").distinct().join(ends, "topic").join(held, ["job", *spot], "left")
        .withColumn("start", F.coalesce("next_offset", "first_offset"))
    )
    starts = expected.groupBy(*spot).agg(F.collect_set("start").alias("starts"))
    reached = F.array_max(F.filter("starts", lambda s: s <= F.col("offset")))
    waiting = (
        positions.join(starts, spot).withColumn("reached", reached).where(F.col("reached").isNotNull())
        .select(*spot, "offset", "timestamp", "reached").distinct()
        .groupBy(*spot, "reached").agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("oldest"))
    )
    later = [expected[c] == waiting[c] for c in spot] + [waiting["reached"] >= expected["start"]]
    keys = [expected[c] for c in ("job", *spot, "next_offset", "last_offset", "start")]
    return expected.join(waiting, later, "left").groupBy(*keys).agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("pending"), F.min("oldest").alias("oldest_pending_at")
    ).select(
        "job", *spot, "next_offset", "last_offset",
        F.greatest(F.col("last_offset") + 1 - F.col("start"), F.lit(0)).alias("lag"), "pending", "oldest_pending_at",
    )
