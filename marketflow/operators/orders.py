"""Order events: building, decoding, validating and aggregating.

The order total is the system's one aggregate: units summed per product id,
with no catalog check, no deduplication of values and no expiry.  Negative
quantities subtract, and records that do not decode form the null-id group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketflow.functions.json import with_order_fields


def order_events(df: DataFrame, product: Column, quantity: Column, ts: Column | None = None) -> DataFrame:
    """Order records ``(key, value)``: null key, compact JSON value with
    productId, quantity and timestamp (epoch seconds, now by default).

    Null fields are omitted and strings are JSON-escaped by ``to_json``.
    """
    seconds = ts if ts is not None else F.unix_seconds(F.current_timestamp())
    value = F.to_json(
        F.struct(
            product.alias("productId"),
            quantity.alias("quantity"),
            seconds.alias("timestamp"),
        )
    )
    return df.withColumn("key", F.lit(None).cast("string")).withColumn("value", value)


def recommendation_requests(df: DataFrame, user: Column) -> DataFrame:
    """Recommendation request records: null key, JSON ``{"user", "action"}``."""
    value = F.to_json(F.struct(user.alias("user"), F.lit("recommendation_request").alias("action")))
    return df.withColumn("key", F.lit(None).cast("string")).withColumn("value", value)


def decode_orders(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode the ``value`` text of order records into productId, quantity and
    timestamp, keeping ``keep`` columns.  No row is dropped."""
    keep = keep or []
    d = with_order_fields(records.select(*keep, "value"))
    return d.select(*keep, "productId", "quantity", "timestamp")


def order_totals(orders: DataFrame, with_count: bool = False) -> DataFrame:
    """Sum of quantity per productId, the null id being one group.

    Partial sums are taken before the shuffle, so a product that holds a large
    share of all orders costs one row per input partition, not a hot task.
    """
    aggs = [F.sum(F.col("quantity").cast("long")).alias("totalQuantity")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("orders"))
    return orders.groupBy("productId").agg(*aggs)


def encode_stats(totals: DataFrame) -> DataFrame:
    """order_stats records: key is the product id, value the compact JSON of
    productId and totalQuantity with null fields omitted."""
    return totals.select(
        F.col("productId").cast("string").alias("key"),
        F.to_json(F.struct("productId", "totalQuantity")).alias("value"),
    )


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Adds ``reason``, the first check an order record fails, null when it
    decodes cleanly: null_value, not_json, no_product, bad_quantity,
    bad_timestamp.  ``records`` holds ``value`` and any envelope columns,
    which are returned unchanged."""
    decoded_names = ("productId", "quantity", "timestamp")
    kept = records
    for c in decoded_names:
        if c in records.columns:
            kept = kept.withColumnRenamed(c, f"_record_{c}")
    checked = with_order_fields(kept, object_col="_is_object")
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("_is_object"), "not_json")
        .when(F.col("productId").isNull(), "no_product")
        .when(F.col("quantity").isNull(), "bad_quantity")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
    )
    original = [F.col(f"_record_{c}").alias(c) if c in decoded_names else F.col(c) for c in records.columns]
    return checked.select(*original, reason.alias("reason"))


def top_products(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units; ties by productId ascending."""
    w = Window.orderBy(F.col("totalQuantity").desc(), F.col("productId").asc())
    ranked = totals.where(F.col("productId").isNotNull() & F.col("totalQuantity").isNotNull())
    # A global order over a k-limited set: Spark plans TakeOrderedAndProject,
    # which keeps k rows per partition before the single final merge.
    top = ranked.orderBy(F.col("totalQuantity").desc(), F.col("productId").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "productId", "totalQuantity")


def hourly_units(decoded: DataFrame, min_seconds: int, max_seconds: int) -> DataFrame:
    """Units and order count per productId and event-time UTC hour, for orders
    with productId, quantity and an event time in ``[min_seconds, max_seconds)``."""
    ok = (
        F.col("productId").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("timestamp").between(min_seconds, max_seconds - 1)
    )
    hour = F.timestamp_seconds(F.col("timestamp") - F.col("timestamp") % 3600)
    return (
        decoded.where(ok)
        .groupBy("productId", hour.alias("hour_start"))
        .agg(F.sum(F.col("quantity").cast("long")).alias("units"), F.count(F.lit(1)).alias("orders"))
    )
