"""Approximate daily and per-product statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import with_string_fields
from marketflow.operators import sketches as sk
from marketflow.operators.topics import utc_day
from marketflow.plans.orders import decoded_orders
from marketflow.sources.topics import distinct_positions, topic_rows


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordered products per UTC arrival day (within 5%)."""
    d = decoded_orders(spark, data_dir, keep=("timestamp",))
    return d.groupBy(utc_day(F.col("arrival")).alias("day")).agg(sk.approx_distinct(F.col("productId")).alias("products"))


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile order quantity per product."""
    d = decoded_orders(spark, data_dir, keep=()).where(
        F.col("productId").isNotNull() & F.col("quantity").isNotNull()
    )
    g = d.groupBy("productId").agg(
        F.count(F.lit(1)).alias("n"), sk.approx_quantiles(F.col("quantity"), [0.5, 0.9, 0.99]).alias("q")
    )
    return g.select("productId", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def approx_recommendation_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users asking for recommendations per UTC day."""
    rows = topic_rows(spark, data_dir, ["recommendations"], ["partition", "offset", "value", "timestamp"])
    users = distinct_positions(
        with_string_fields(rows, {"user": "user"}).select("partition", "offset", "timestamp", "user")
    ).where(F.col("user").isNotNull())
    return users.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(sk.approx_distinct(F.col("user")).alias("users"))
