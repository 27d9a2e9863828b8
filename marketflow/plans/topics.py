"""Jobs over the message-bus log as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import with_string_fields
from marketflow.operators import topics as ops
from marketflow.sources.tables import read_table
from marketflow.sources.topics import distinct_positions, topic_rows


def envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the message-bus log."""
    return read_table(spark, data_dir, "topic_records")


def topic_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """products and orders records as copied to the mirror, one per position."""
    rows = ops.mirror_topics(envelope(spark, data_dir))
    return distinct_positions(rows).select("topic", "partition", "offset", "key", "value", "timestamp")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivery and resend counts per topic."""
    return ops.duplicate_deliveries(envelope(spark, data_dir))


def topic_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last offsets, gaps and latest arrival per topic partition."""
    return ops.end_offsets(envelope(spark, data_dir).select("topic", "partition", "offset", "timestamp"))


def topic_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes per topic per arrival hour."""
    sizes = envelope(spark, data_dir).select(
        "topic", "partition", "offset", "timestamp", F.octet_length("value").alias("value_bytes")
    )
    return ops.hourly_volume(distinct_positions(sizes))


def stream_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each job's committed offsets trail each partition of its topics."""
    return ops.stream_lag(
        read_table(spark, data_dir, "committed_offsets"),
        envelope(spark, data_dir).select("topic", "partition", "offset", "timestamp"),
    )


def recommendation_requests_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per user on the recommendations topic, the null user one group."""
    rows = topic_rows(spark, data_dir, ["recommendations"], ["partition", "offset", "value", "timestamp"])
    users = with_string_fields(rows, {"user": "user"}).select("partition", "offset", "timestamp", "user")
    return (
        distinct_positions(users)
        .groupBy("user")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

TOPIC_MIRROR_SQL = """
SELECT DISTINCT topic, "partition", "offset", "key", value, "timestamp"
FROM topic_records WHERE topic IN ('products', 'orders')
"""

DUPLICATE_DELIVERIES_SQL = """
WITH pos AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_records),
flag AS (
  SELECT topic, CASE WHEN value IS NOT NULL AND value = lag(value) OVER (
      PARTITION BY topic, "partition" ORDER BY "offset") THEN 1 ELSE 0 END AS resent
  FROM pos
),
rows_per AS (SELECT topic, COUNT(*) AS n FROM topic_records GROUP BY topic),
pos_per AS (SELECT topic, COUNT(*) AS positions, CAST(SUM(resent) AS BIGINT) AS resent FROM flag GROUP BY topic)
SELECT r.topic, r.n AS "rows", p.positions, r.n - p.positions AS redeliveries, p.resent
FROM rows_per r JOIN pos_per p USING (topic)
"""

TOPIC_END_OFFSETS_SQL = """
SELECT topic, "partition", MIN("offset") AS first_offset, MAX("offset") AS last_offset,
  COUNT(DISTINCT "offset") AS records,
  MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS gaps,
  MAX("timestamp") AS last_timestamp
FROM topic_records GROUP BY 1, 2
"""

TOPIC_HOURLY_VOLUME_SQL = """
WITH pos AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM topic_records)
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour_start, COUNT(*) AS records,
  CAST(SUM(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_values,
  CAST(COALESCE(SUM(octet_length(encode(value))), 0) AS BIGINT) AS bytes
FROM pos GROUP BY 1, 2
"""

RECOMMENDATION_REQUESTS_PER_USER_SQL = """
WITH pos AS (SELECT DISTINCT "partition", "offset", value, "timestamp" FROM topic_records WHERE topic = 'recommendations'),
obj AS (
  SELECT "partition", "offset", json_extract_string(value, '$.user') AS u FROM pos
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.user') = 'VARCHAR'
)
SELECT o.u AS "user", COUNT(*) AS requests, MIN(p."timestamp") AS first_at, MAX(p."timestamp") AS last_at
FROM pos p LEFT JOIN obj o USING ("partition", "offset") GROUP BY 1
"""

STREAM_LAG_REPORT_SQL = """
WITH commits AS (
  SELECT job, topic, "partition", arg_max(next_offset, committed_at) AS next_offset
  FROM committed_offsets GROUP BY ALL
), positions AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
ends AS (SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset FROM positions GROUP BY ALL),
expected AS (
  SELECT j.job, e.*, c.next_offset, coalesce(c.next_offset, e.first_offset) AS start
  FROM (SELECT DISTINCT job, topic FROM committed_offsets) j JOIN ends e USING (topic)
  LEFT JOIN commits c ON c.job = j.job AND c.topic = e.topic AND c."partition" = e."partition"
)
SELECT x.job, x.topic, x."partition", x.next_offset, x.last_offset, greatest(x.last_offset + 1 - x.start, 0) AS lag,
  count(p."offset") AS pending, min(p."timestamp") AS oldest_pending_at
FROM expected x LEFT JOIN positions p ON p.topic = x.topic AND p."partition" = x."partition" AND p."offset" >= x.start
GROUP BY ALL
"""
