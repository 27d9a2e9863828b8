"""Sales reports that relate orders to prices and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import number_field, string_field, with_object
from marketflow.operators import commands as cmd
from marketflow.operators.sequences import with_running_max
from marketflow.operators.topics import utc_day
from marketflow.plans.orders import ORDER_RECORDS_SQL, decoded_orders
from marketflow.plans.search import name_documents, name_search_commands
from marketflow.sources.tables import read_table
from marketflow.sources.topics import distinct_positions, topic_rows

# Prices of this size and above are taken for errors.
PRICE_LIMIT = 10**14


def price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(productId, at, partition, offset, price)`` of every usable price on the products topic."""
    rows = topic_rows(spark, data_dir, ["products"], ["partition", "offset", "value", "timestamp"])
    obj = F.col("_obj")
    price = number_field(obj, "price", "decimal(38,18)")
    prices = with_object(rows).select(
        string_field(obj, "id").alias("productId"), F.col("timestamp").alias("at"), "partition", "offset",
        F.when(F.abs(price) < PRICE_LIMIT, F.round(price, 6).cast("decimal(21,6)")).alias("price"),
    )
    return distinct_positions(prices.where(F.col("productId").isNotNull() & F.col("price").isNotNull()))


def daily_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per product and UTC day, each order at the price in
    force when it arrived.

    Prices and orders of a product form one series in time order, along which
    the latest price record is carried.  The series is cut into hours, so a
    product with very many orders spreads over tasks.
    """
    orders = decoded_orders(spark, data_dir, keep=("partition", "offset", "timestamp")).where(
        F.col("productId").isNotNull() & F.col("quantity").isNotNull()
    )
    changes = price_records(spark, data_dir).select(
        "productId", "at", F.struct("at", "partition", "offset", "price").alias("record"),
        F.lit(None).cast("int").alias("quantity"), F.lit(False).alias("is_order"),
    )
    sold = orders.select(
        "productId", F.col("arrival").alias("at"), F.lit(None).cast(changes.schema["record"].dataType).alias("record"),
        "quantity", F.lit(True).alias("is_order"),
    )
    hour = F.floor(F.unix_seconds("at") / 3600)
    series = with_running_max(changes.unionByName(sold), ["productId"], ["at", "is_order"], hour, "record", "latest")
    price = F.col("latest.price")
    return series.where("is_order").groupBy("productId", utc_day(F.col("at")).alias("day")).agg(
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum(F.when(price.isNull(), F.col("quantity")).otherwise(0).cast("long")).alias("unpriced_units"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * price).cast("decimal(38,6)").alias("revenue"),
    )


def search_click_through(spark: SparkSession, data_dir: str, window_seconds: int = 1800) -> DataFrame:
    """Search results followed by an order for that product from the same host
    within ``window_seconds``.

    Results and orders meet on host, product and a time slice as long as the
    window: an order can only follow results of its own slice or the one
    before, so even a busy host compares few pairs.
    """
    log = cmd.distinct_commands(read_table(spark, data_dir, "visit_commands"))
    searches = log.select("command_id", "host", F.col("issued_at").alias("searched_at"))
    products = name_documents(spark, data_dir).select("doc_id", "product_id").where(F.col("product_id").isNotNull())
    results = (
        name_search_commands(spark, data_dir, log="visit_commands").select("command_id", "rank", "doc_id")
        .join(products, "doc_id").join(searches, "command_id")
    )
    micros = window_seconds * 1_000_000

    def slice_of(at: str) -> F.Column:
        return F.floor(F.unix_micros(at) / F.lit(micros))

    first = slice_of("searched_at")
    results = results.withColumn("slice", F.explode(F.array(first, first + 1)))
    orders = cmd.order_commands(log).select(
        "host", F.col("productId").alias("product_id"), F.col("command_id").alias("order_id"),
        F.col("issued_at").alias("ordered_at"), slice_of("issued_at").alias("slice"),
    )
    wait = F.unix_micros("ordered_at") - F.unix_micros("searched_at")
    followed = results.join(orders, ["host", "product_id", "slice"]).where((wait > 0) & (wait <= micros))
    found = followed.groupBy("command_id", "rank", "doc_id", "product_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min(F.struct("ordered_at", "order_id")).alias("earliest")
    )
    return found.select("command_id", "rank", "doc_id", "product_id", "orders", "earliest.order_id", "earliest.ordered_at")


DAILY_PRODUCT_REVENUE_SQL = (
    "WITH " + ORDER_RECORDS_SQL
    + """, catalog AS (
  SELECT DISTINCT "partition", "offset", value, "timestamp" AS priced_at FROM topic_records
  WHERE topic = 'products' AND json_valid(value) AND json_type(value) = 'OBJECT'
), prices AS (
  SELECT json_extract_string(value, '$.id') AS id, priced_at, "partition", "offset",
    CAST(round(TRY_CAST(json_extract_string(value, '$.price') AS DECIMAL(38,18)), 6) AS DECIMAL(21,6)) AS price
  FROM catalog
  WHERE json_type(value, '$.id') = 'VARCHAR' AND json_type(value, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND abs(CAST(json_extract_string(value, '$.price') AS DOUBLE)) < 1e14
), priced AS (
  SELECT o."partition", o."offset", any_value(o.productId) AS productId, any_value(o.arrival) AS arrival,
    any_value(o.quantity) AS quantity,
    arg_max(p.price, (p.priced_at, p."partition", p."offset")) AS price
  FROM orders_decoded o LEFT JOIN prices p ON p.id = o.productId AND p.priced_at <= o.arrival
  WHERE o.productId IS NOT NULL AND o.quantity IS NOT NULL
  GROUP BY o."partition", o."offset"
)
SELECT productId, CAST(to_timestamp(floor(epoch_us(arrival) / 1000000)) AT TIME ZONE 'UTC' AS DATE) AS day,
  CAST(SUM(quantity) AS BIGINT) AS units,
  CAST(SUM(CASE WHEN price IS NULL THEN quantity ELSE 0 END) AS BIGINT) AS unpriced_units,
  CAST(SUM(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(21,6))) AS DECIMAL(38,6)) AS revenue
FROM priced GROUP BY 1, 2"""
)
