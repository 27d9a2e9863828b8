"""Catalog jobs: file ingestion, validation, current catalog and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import number_field, string_field, with_object, with_string_fields
from marketflow.functions.text import trim_control
from marketflow.operators import documents as docs
from marketflow.operators import orders as order_ops
from marketflow.operators.sequences import with_neighbors
from marketflow.sources.tables import read_table
from marketflow.plans.orders import ORDER_RECORDS_SQL, decoded_orders
from marketflow.sources.topics import distinct_positions, topic_rows


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog line as one keyless, unparsed products_raw record."""
    lines = read_table(spark, data_dir, "catalog_lines")
    return lines.select("line_no", F.lit(None).cast("string").alias("key"), F.col("line").alias("value"))


def catalog_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every catalog line before loading: blank, invalid, no_id or ok.

    A byte order mark and characters U+0000..U+0020 at both ends are ignored
    for the check only.
    """
    lines = read_table(spark, data_dir, "catalog_lines")
    body = lines.select("line_no", trim_control(F.regexp_replace("line", "^\ufeff", "")).alias("body"))
    parsed = with_object(body, "body")
    pid = string_field(F.col("_obj"), "id")
    status = (
        F.when(F.col("body") == "", "blank")
        .when(F.col("_obj").isNull(), "invalid")
        .when(pid.isNull(), "no_id")
        .otherwise("ok")
    )
    checked = parsed.select("line_no", status.alias("status"), pid.alias("_pid"))
    return checked.select("line_no", "status", F.when(F.col("status") == "ok", F.col("_pid")).alias("product_id"))


def resent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products loaded more than once onto products_raw."""
    rows = topic_rows(spark, data_dir, ["products_raw"], ["partition", "offset", "value", "timestamp"])
    with_id = distinct_positions(with_string_fields(rows, {"product_id": "id"})).where(
        F.col("product_id").isNotNull()
    )
    g = with_id.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.sha2(F.col("value"), 256)).alias("distinct_values"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return g.where(F.col("records") >= 2)


def current_catalog_rows(records: DataFrame) -> DataFrame:
    """Candidate catalog rows of products records: id, fields, price rounded
    half away from zero to decimal(12,2) (null when not a number or too
    large), updated_at and the record position."""
    recs = docs.product_fields(records).where(F.col("id").isNotNull())
    # Half away from zero; a value that does not fit 12 digits becomes null.
    price = F.round(F.col("_price"), 2).try_cast("decimal(12,2)")
    return recs.select(
        "id", "name", "category", "description", price.alias("price"),
        F.col("timestamp").alias("updated_at"), "partition", "offset",
    )


def current_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current catalog keyed by product id: the latest products record wins."""
    latest = docs.latest_by_key(  # copies of a position do not change a maximum
        current_catalog_rows(topic_rows(spark, data_dir, ["products"])), "id", [F.col("updated_at"), F.col("partition"), F.col("offset")]
    )
    return latest.select("id", "name", "category", "price", "description", "updated_at")


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's price changes across catalog loads on the bus."""
    rows = topic_rows(spark, data_dir, ["products_raw", "products"],
                      ["topic", "partition", "offset", "value", "timestamp"])
    v = F.col("_obj")
    priced = distinct_positions(
        with_object(rows).select(
            "topic", "partition", "offset", "timestamp",
            string_field(v, "id").alias("product_id"),
            number_field(v, "price", "decimal(38,18)").alias("price"),
        )
    ).where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    # Each product's records in time order; neighbours are found in
    # one-minute buckets so a product loaded very often does not fill one task.
    minute = F.floor(F.unix_micros("timestamp") / F.lit(60_000_000))
    prev = with_neighbors(priced, ["product_id"], ["timestamp", "topic", "partition", "offset"], minute, ["price"],
                          nxt=False).withColumnRenamed("prev_price", "previous_price")
    changed = prev.where(
        F.col("previous_price").isNull() | (F.col("price") != F.col("previous_price"))
    )
    return changed.select(
        "product_id", "topic", "partition", "offset",
        F.col("timestamp").alias("changed_at"),
        F.col("price").try_cast("decimal(20,6)").alias("price"),
        F.col("previous_price").try_cast("decimal(20,6)").alias("previous_price"),
    )


def document_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index documents of the products and orders topics (batch form)."""
    rows = topic_rows(spark, data_dir, docs.INDEXED_TOPICS)
    return docs.index_documents(rows)


def field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields and JSON types per indexed topic."""
    return docs.infer_fields(document_index(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

CATALOG_INGEST_SQL = "SELECT line_no, CAST(NULL AS VARCHAR) AS \"key\", line AS value FROM catalog_lines"

CATALOG_LINE_VALIDATION_SQL = """
WITH body AS (
  SELECT line_no, regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS b
  FROM catalog_lines
),
obj AS (
  SELECT line_no, b FROM body WHERE b <> '' AND json_valid(b) AND json_type(b) = 'OBJECT'
),
ids AS (
  SELECT line_no, CASE WHEN json_type(b, '$.id') = 'VARCHAR' THEN json_extract_string(b, '$.id') END AS id FROM obj
)
SELECT body.line_no,
  CASE WHEN body.b = '' THEN 'blank' WHEN obj.line_no IS NULL THEN 'invalid' WHEN ids.id IS NULL THEN 'no_id' ELSE 'ok' END AS status,
  ids.id AS product_id
FROM body LEFT JOIN obj USING (line_no) LEFT JOIN ids USING (line_no)
"""

RESENT_PRODUCTS_SQL = """
WITH pos AS (SELECT DISTINCT "partition", "offset", value, "timestamp" FROM topic_records WHERE topic = 'products_raw'),
obj AS (
  SELECT "partition", "offset", value, "timestamp", json_extract_string(value, '$.id') AS id FROM pos
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR'
)
SELECT id AS product_id, COUNT(*) AS records, COUNT(DISTINCT value) AS distinct_values,
  MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM obj GROUP BY id HAVING COUNT(*) >= 2
"""

DOCUMENT_INDEX_SQL = """
SELECT DISTINCT topic AS "index", topic || '+' || CAST("partition" AS VARCHAR) || '+' || CAST("offset" AS VARCHAR) AS doc_id,
  value AS source
FROM topic_records WHERE topic IN ('products', 'orders') AND value IS NOT NULL
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM topic_records WHERE topic IN ('products_raw', 'products')
),
obj AS (
  SELECT topic, "partition", "offset", "timestamp", json_extract_string(value, '$.id') AS product_id,
    CAST(json_extract(value, '$.price') AS VARCHAR) AS price_text
  FROM pos
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR'
    AND json_type(value, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
priced AS (SELECT *, CAST(price_text AS DECIMAL(38, 10)) AS price FROM obj),
seq AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY "timestamp", topic, "partition", "offset") AS previous_price
  FROM priced
)
SELECT product_id, topic, "partition", "offset", "timestamp" AS changed_at,
  CAST(price AS DECIMAL(20, 6)) AS price, CAST(previous_price AS DECIMAL(20, 6)) AS previous_price
FROM seq WHERE previous_price IS NULL OR price <> previous_price
"""

CURRENT_CATALOG_MERGE_SQL = """
WITH pos AS (SELECT DISTINCT "partition", "offset", value, "timestamp" FROM topic_records WHERE topic = 'products'),
obj AS (
  SELECT * FROM pos WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR'
),
winner AS (
  SELECT json_extract_string(value, '$.id') AS id,
    arg_max(value, ("timestamp", "partition", "offset")) AS value, MAX("timestamp") AS updated_at
  FROM obj GROUP BY 1
)
SELECT id,
  CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name,
  CASE WHEN json_type(value, '$.category') = 'VARCHAR' THEN json_extract_string(value, '$.category') END AS category,
  CASE WHEN json_type(value, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TRY_CAST(round(TRY_CAST(CAST(json_extract(value, '$.price') AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(12, 2)) END AS price,
  CASE WHEN json_type(value, '$.description') = 'VARCHAR' THEN json_extract_string(value, '$.description') END AS description,
  updated_at
FROM winner
"""

FIELD_INVENTORY_SQL = """
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM topic_records
  WHERE topic IN ('products', 'orders') AND value IS NOT NULL
),
obj AS (SELECT topic, value FROM pos WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
fields AS (SELECT topic, value, unnest(json_keys(value)) AS field FROM obj),
typed AS (
  SELECT topic, field, json_type(value, '$."' || replace(field, '"', '\\"') || '"') AS t FROM fields
)
SELECT topic AS "index", field,
  CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
         WHEN 'DOUBLE' THEN 'decimal' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS type,
  COUNT(*) AS docs
FROM typed GROUP BY 1, 2, 3
"""


def category_order_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered units per category of the current catalog.

    Orders are summed per product first (partial aggregates, so a hot product
    costs nothing extra), then the per-product totals meet the current
    catalog.
    Ordered products missing from the catalog fall under a null category.
    """
    totals = order_ops.order_totals(decoded_orders(spark, data_dir, keep=()), with_count=True)
    cat = current_catalog_merge(spark, data_dir).select(F.col("id").alias("productId"), "category")
    joined = totals.where(F.col("productId").isNotNull()).join(cat, "productId", "left")
    return joined.groupBy("category").agg(
        F.sum("totalQuantity").alias("units"),
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("products"),
    )


CATEGORY_ORDER_UNITS_SQL = (
    "WITH " + ORDER_RECORDS_SQL
    + ", catalog AS (" + CURRENT_CATALOG_MERGE_SQL + """),
per_product AS (
  SELECT productId, SUM(quantity) AS units, COUNT(*) AS orders FROM orders_decoded
  WHERE productId IS NOT NULL GROUP BY productId
)
SELECT c.category, CAST(SUM(p.units) AS BIGINT) AS units, CAST(SUM(p.orders) AS BIGINT) AS orders, COUNT(*) AS products
FROM per_product p LEFT JOIN catalog c ON c.id = p.productId
GROUP BY c.category"""
)
