"""Order analytics jobs over the orders topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import with_string_fields
from marketflow.operators import orders as ops
from marketflow.sources.tables import read_table
from marketflow.sources.topics import distinct_positions, topic_rows

# Valid event-time range for hourly windows: [2000-01-01, 2100-01-01) UTC.
EVENT_SECONDS_MIN = 946684800
EVENT_SECONDS_MAX = 4102444800


def decoded_orders(spark: SparkSession, data_dir: str, keep=("partition", "offset")) -> DataFrame:
    """Order records, one per position, decoded with the fixed order schema.

    ``keep`` names envelope columns to carry along; the envelope's arrival
    ``timestamp`` is carried as ``arrival``.  Values are decoded before the
    positions are deduplicated, so the shuffle moves a few narrow columns
    instead of the JSON text.
    """
    cols = sorted(set(keep) | {"partition", "offset", "value"})
    rows = topic_rows(spark, data_dir, ["orders"], cols)
    if "timestamp" in keep:
        rows = rows.withColumnRenamed("timestamp", "arrival")
    kept = ["arrival" if c == "timestamp" else c for c in keep]
    decoded = ops.decode_orders(rows, sorted(set(kept) | {"partition", "offset"}))
    out = distinct_positions(decoded)
    return out.select(*kept, "productId", "quantity", "timestamp")


def order_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order position with its decoded productId, quantity and
    timestamp; undecodable values give nulls and are kept."""
    return decoded_orders(spark, data_dir)


def units_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ordered units per product over the whole orders topic."""
    return ops.order_totals(decoded_orders(spark, data_dir, keep=()))


def order_stats_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product totals encoded as order_stats records (key, JSON value)."""
    return ops.encode_stats(units_per_product(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with the most ordered units."""
    return ops.top_products(units_per_product(spark, data_dir), k)


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order positions that do not decode cleanly, with the first reason."""
    flagged = ops.quarantine_reasons(topic_rows(spark, data_dir, ["orders"], ["partition", "offset", "value"]))
    bad = flagged.where(F.col("reason").isNotNull())
    return distinct_positions(bad.select("partition", "offset", "reason", "value"))


def late_orders(spark: SparkSession, data_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Orders whose own event time is more than ``max_lag_seconds`` older than
    their arrival on the bus; ``lag_seconds`` is null where it exceeds a long."""
    d = decoded_orders(spark, data_dir, keep=("partition", "offset", "timestamp"))
    arrival_seconds = F.unix_seconds(F.col("arrival"))
    lag = F.try_subtract(arrival_seconds, F.col("timestamp"))
    return d.where(F.col("timestamp") < arrival_seconds - max_lag_seconds).select(
        "partition",
        "offset",
        "productId",
        F.col("timestamp").alias("event_seconds"),
        "arrival",
        lag.alias("lag_seconds"),
    )


def hourly_order_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and orders per product per event-time UTC hour; late records count
    in their event hour."""
    d = decoded_orders(spark, data_dir, keep=())
    return ops.hourly_units(d, EVENT_SECONDS_MIN, EVENT_SECONDS_MAX)


def lineitem_units_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-totals job on stand-in orders, one per lineitem row."""
    li = read_table(spark, data_dir, "lineitem")
    orders = li.select(
        F.concat(F.lit("p"), F.col("l_partkey").cast("string")).alias("productId"),
        F.col("l_quantity").try_cast("int").alias("quantity"),
    )
    return ops.order_totals(orders)


def catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct string ids of every catalog record on the bus."""
    rows = topic_rows(spark, data_dir, ["products_raw", "products"], ["value"])
    ids = with_string_fields(rows, {"id": "id"}).select("id")
    return ids.where(F.col("id").isNotNull()).distinct()


def orders_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered product ids that no catalog record carries, with order counts
    and units."""
    per_product = ops.order_totals(decoded_orders(spark, data_dir, keep=()), with_count=True)
    known = catalog_ids(spark, data_dir)
    unknown = per_product.where(F.col("productId").isNotNull()).join(
        known, per_product["productId"] == known["id"], "left_anti"
    )
    return unknown.select("productId", "orders", F.col("totalQuantity").alias("units"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) used by
# the tests to check the jobs above.  Order values are decoded the same way:
# a JSON object's productId as text, quantity a 32-bit JSON integer, timestamp
# a 64-bit JSON integer; anything else null.

ORDER_RECORDS_SQL = """
orders_pos AS (
  SELECT DISTINCT "partition", "offset", value, "timestamp" AS arrival
  FROM topic_records WHERE topic = 'orders'
),
orders_obj AS (
  SELECT "partition", "offset", value FROM orders_pos
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
orders_fields AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(value, '$.productId') NOT IN ('NULL') THEN json_extract_string(value, '$.productId') END AS productId,
    CASE WHEN json_type(value, '$.quantity') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(value, '$.quantity') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract_string(value, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract_string(value, '$.timestamp') AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
         THEN CAST(json_extract_string(value, '$.timestamp') AS BIGINT) END AS ts
  FROM orders_obj
),
orders_decoded AS (
  SELECT p."partition", p."offset", p.value, p.arrival, f.productId, f.quantity, f.ts
  FROM orders_pos p LEFT JOIN orders_fields f USING ("partition", "offset")
)
"""

ORDER_DECODE_SQL = (
    "WITH " + ORDER_RECORDS_SQL
    + 'SELECT "partition", "offset", productId, quantity, ts AS "timestamp" FROM orders_decoded'
)

UNITS_PER_PRODUCT_SQL = (
    "WITH " + ORDER_RECORDS_SQL
    + "SELECT productId, CAST(SUM(quantity) AS BIGINT) AS totalQuantity FROM orders_decoded GROUP BY productId"
)

TOP_PRODUCTS_SQL = (
    "WITH " + ORDER_RECORDS_SQL
    + """, totals AS (
  SELECT productId, CAST(SUM(quantity) AS BIGINT) AS totalQuantity FROM orders_decoded
  WHERE productId IS NOT NULL GROUP BY productId HAVING SUM(quantity) IS NOT NULL
)
SELECT CAST(rank AS INTEGER) AS rank, productId, totalQuantity FROM (
  SELECT row_number() OVER (ORDER BY totalQuantity DESC, productId ASC) AS rank, productId, totalQuantity FROM totals
) WHERE rank <= 10"""
)

LATE_ORDERS_SQL = (
    "WITH " + ORDER_RECORDS_SQL
    + """SELECT "partition", "offset", productId, ts AS event_seconds, arrival,
       CAST(floor(epoch_us(arrival) / 1000000) AS BIGINT) - ts AS lag_seconds
FROM orders_decoded
WHERE ts IS NOT NULL AND CAST(floor(epoch_us(arrival) / 1000000) AS BIGINT) - ts > 3600"""
)

HOURLY_ORDER_UNITS_SQL = (
    "WITH " + ORDER_RECORDS_SQL
    + """SELECT productId, to_timestamp(ts - ts % 3600) AS hour_start,
       CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS orders
FROM orders_decoded
WHERE productId IS NOT NULL AND quantity IS NOT NULL AND ts >= 946684800 AND ts < 4102444800
GROUP BY 1, 2"""
)

ORDER_QUARANTINE_SQL = (
    "WITH " + ORDER_RECORDS_SQL
    + """, flagged AS (
  SELECT d."partition", d."offset", d.value,
    CASE WHEN d.value IS NULL THEN 'null_value'
         WHEN o."offset" IS NULL THEN 'not_json'
         WHEN d.productId IS NULL THEN 'no_product'
         WHEN d.quantity IS NULL THEN 'bad_quantity'
         WHEN d.ts IS NULL THEN 'bad_timestamp' END AS reason
  FROM orders_decoded d LEFT JOIN orders_obj o USING ("partition", "offset")
)
SELECT "partition", "offset", reason, value FROM flagged WHERE reason IS NOT NULL"""
)

ORDERS_UNKNOWN_PRODUCTS_SQL = (
    "WITH " + ORDER_RECORDS_SQL
    + """, catalog_obj AS (
  SELECT value FROM topic_records
  WHERE topic IN ('products_raw', 'products') AND json_valid(value) AND json_type(value) = 'OBJECT'
), catalog_ids AS (
  SELECT DISTINCT json_extract_string(value, '$.id') AS id FROM catalog_obj WHERE json_type(value, '$.id') = 'VARCHAR'
)
SELECT productId, COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS units
FROM orders_decoded
WHERE productId IS NOT NULL AND productId NOT IN (SELECT id FROM catalog_ids)
GROUP BY productId"""
)

LINEITEM_UNITS_PER_PRODUCT_SQL = """
SELECT 'p' || CAST(l_partkey AS VARCHAR) AS productId,
       CAST(SUM(CAST(trunc(l_quantity) AS INTEGER)) AS BIGINT) AS totalQuantity
FROM lineitem GROUP BY 1
"""

UNITS_AND_ORDERS_PER_PRODUCT_SQL = (
    "WITH " + ORDER_RECORDS_SQL
    + "SELECT productId, CAST(SUM(quantity) AS BIGINT) AS totalQuantity, COUNT(*) AS orders "
    "FROM orders_decoded GROUP BY productId"
)

ORDER_STATS_RECORDS_SQL = (
    "WITH " + ORDER_RECORDS_SQL
    + """, totals AS (
  SELECT productId, CAST(SUM(quantity) AS BIGINT) AS total FROM orders_decoded GROUP BY productId
)
SELECT productId AS "key",
  '{' || concat_ws(',',
    CASE WHEN productId IS NOT NULL THEN '"productId":' || to_json(productId) END,
    CASE WHEN total IS NOT NULL THEN '"totalQuantity":' || CAST(total AS VARCHAR) END) || '}' AS value
FROM totals"""
)
