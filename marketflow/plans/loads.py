"""Jobs that write: loading, quarantining, publishing and merging.

Each reads its inputs, writes its outputs with Spark and returns nothing but
the paths it wrote.  Topic targets are data folders, whose
``topic_records`` table the next job reads (see ``sources.topics.write_topic``); quarantine targets keep the
rejected rows with their reason, so nothing is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import commands as cmd
from marketflow.operators import documents as docs
from marketflow.operators import orders as order_ops
from marketflow.plans import catalog as catalog_jobs
from marketflow.plans import commands as command_jobs
from marketflow.plans import orders as order_jobs
from marketflow.sources.files import ingest_lines
from marketflow.sources.tables import read_table
from marketflow.sources.topics import distinct_positions, topic_rows, write_topic
from marketflow.workspace import path_exists


def load_catalog_file(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Append every line of a catalog file to products_raw as a keyless record.

    A missing or unreadable file fails the job (Spark raises on the read).
    Returns the records written, in line order by ``line_no``.
    """
    records = ingest_lines(spark, path)
    write_topic(records, target, "products_raw", order_by="line_no")
    return records


def load_checked_catalog(spark: SparkSession, data_dir: str, target: str, quarantine: str) -> None:
    """Check every catalog line, write the unusable ones with their status to
    ``quarantine`` and append the usable ones, unchanged, to products_raw."""
    lines = read_table(spark, data_dir, "catalog_lines")
    status = catalog_jobs.catalog_line_validation(spark, data_dir)
    checked = lines.join(status, "line_no")
    checked.where(F.col("status") != "ok").select("line_no", "status", "line").write.mode("append").parquet(quarantine)
    ok = checked.where(F.col("status") == "ok").select("line_no", F.lit(None).cast("string").alias("key"), F.col("line").alias("value"))
    write_topic(ok, target, "products_raw", order_by="line_no")


def quarantine_commands(spark: SparkSession, data_dir: str, quarantine: str) -> None:
    """Write every command that is not ok, with its status, to ``quarantine``."""
    commands = cmd.distinct_commands(read_table(spark, data_dir, "client_commands"))
    checked = cmd.validate(commands)
    checked.where(F.col("status") != "ok").write.mode("append").parquet(quarantine)


def quarantine_orders(spark: SparkSession, data_dir: str, quarantine: str, passed: str) -> None:
    """Split the orders topic: records that fail decoding go to ``quarantine``
    with their first reason, the others pass on unchanged to ``passed``."""
    rows = distinct_positions(topic_rows(spark, data_dir, ["orders"]))
    flagged = order_ops.quarantine_reasons(rows)
    flagged.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine)
    write_topic(flagged.where(F.col("reason").isNull()), passed, "orders")


def publish_command_events(spark: SparkSession, data_dir: str, target: str) -> None:
    """Append order events to the orders topic and recommendation requests to
    the recommendations topic, as the client would send them."""
    write_topic(command_jobs.order_command_events(spark, data_dir), target, "orders")
    write_topic(command_jobs.recommendation_command_events(spark, data_dir), target, "recommendations")


def client_totals_via_topic(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Publish the client's order events, read them back from the topic and
    keep totals per product, as the live system does end to end."""
    write_topic(command_jobs.order_command_events(spark, data_dir), target, "orders")
    return order_ops.order_totals(order_jobs.decoded_orders(spark, target, keep=()), with_count=True)


CATALOG_TABLE_COLUMNS = ["id", "name", "category", "price", "description", "updated_at"]


def merge_catalog(spark: SparkSession, records: DataFrame, table: str) -> str:
    """Upsert products records into the current catalog table at ``table``.

    The table keeps each id's winning record (greatest timestamp, then
    partition, then offset) with its position, so merging new records later
    gives the same table as one merge over all of them.  Each merge writes a
    new version folder ``table/version=N``; readers take the highest version
    (``read_catalog``), so a failed merge leaves the last one intact.
    """
    fresh = catalog_jobs.current_catalog_rows(records)
    version = 0
    if path_exists(spark, table):
        current = spark.read.parquet(table)
        version = current.agg(F.max("version")).first()[0] + 1
        previous = current.where(F.col("version") == version - 1).drop("version")
        fresh = fresh.unionByName(previous)
    merged = docs.latest_by_key(fresh, "id", [F.col("updated_at"), F.col("partition"), F.col("offset")])
    out = f"{table}/version={version}"
    merged.write.mode("overwrite").parquet(out)
    return out


def read_catalog(spark: SparkSession, table: str) -> DataFrame:
    """The latest merged version of the catalog table."""
    t = spark.read.parquet(table)
    top = t.agg(F.max("version")).first()[0]
    return t.where(F.col("version") == top).select(*CATALOG_TABLE_COLUMNS)
