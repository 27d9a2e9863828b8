"""Catalog moderation jobs: term lists, filtering and what-if reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import with_string_fields
from marketflow.operators import moderation as mod
from marketflow.operators import orders as order_ops
from marketflow.sources.tables import read_table
from marketflow.plans.orders import ORDER_RECORDS_SQL
from marketflow.sources.topics import distinct_positions, topic_rows

KEPT_COLUMNS = ["partition", "offset", "key", "value", "timestamp"]


def banned_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicated term set of every readable saved version."""
    return mod.version_terms(read_table(spark, data_dir, "term_list_versions"))


def catalog_moderation(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """products_raw records kept by the term list of ``version`` (default the
    highest; an unreadable one falls back to the nearest earlier readable)."""
    terms = mod.terms_of_version(read_table(spark, data_dir, "term_list_versions"), version)
    return distinct_positions(mod.drop_banned(topic_rows(spark, data_dir, ["products_raw"], KEPT_COLUMNS), terms))


def _matches(spark: SparkSession, data_dir: str, version: int | None) -> tuple[DataFrame, DataFrame]:
    terms = mod.terms_of_version(read_table(spark, data_dir, "term_list_versions"), version)
    records = topic_rows(spark, data_dir, ["products_raw"], ["partition", "offset", "value"])
    return terms, mod.term_matches(records, terms)


def banned_products_report(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Every products_raw record moderation drops, with its product id and the
    sorted distinct terms that caught it."""
    _, matches = _matches(spark, data_dir, version)
    grouped = matches.groupBy("partition", "offset", "value").agg(
        F.array_sort(F.collect_set("term")).alias("matched_terms")
    )
    return with_string_fields(grouped, {"product_id": "id"}).select(
        "partition", "offset", "product_id", "matched_terms"
    )


def term_hit_counts(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Per term of a version: records it would drop, and records only it drops.

    Matches are grouped per record once (the shuffle moves matches only), and
    each record's term list is then counted per term.
    """
    terms, matches = _matches(spark, data_dir, version)
    per_record = matches.groupBy("partition", "offset").agg(F.collect_set("term").alias("terms"))
    exploded = per_record.select(
        F.explode("terms").alias("term"), (F.size("terms") == 1).cast("long").alias("only")
    )
    counts = exploded.groupBy("term").agg(F.count(F.lit(1)).alias("records"), F.sum("only").alias("only_term"))
    return terms.join(counts, "term", "left").select(
        "term",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("only_term", F.lit(0)).cast("long").alias("only_term"),
    )


def term_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each readable version after the first: records newly dropped and
    newly admitted against the previous readable list, and records dropped.

    Each record's set of dropping versions is gathered once; every edit
    (a pair of consecutive readable versions, as many as saved versions) is
    then scored on that set in one grouped pass.
    """
    versions = read_table(spark, data_dir, "term_list_versions")
    vt = mod.version_terms(versions)
    readable = sorted(r.version for r in versions.where(F.col("readable")).select("version").distinct().collect())
    pairs = list(zip(readable, readable[1:]))
    schema = "from_version int, to_version int, newly_dropped long, newly_kept long, dropped long"
    if not pairs:
        return spark.createDataFrame([], schema)
    records = topic_rows(spark, data_dir, ["products_raw"], ["partition", "offset", "value"])
    dropped = mod.term_matches(records, vt).groupBy("partition", "offset").agg(F.collect_set("version").alias("vs"))
    edits = F.array(*[F.struct(F.lit(a).alias("f"), F.lit(b).alias("t")) for a, b in pairs])
    per_edit = dropped.select("vs", F.explode(edits).alias("e"))
    in_to = F.array_contains("vs", F.col("e.t"))
    in_from = F.array_contains("vs", F.col("e.f"))
    counted = per_edit.groupBy(F.col("e.t").alias("to_version")).agg(
        F.sum((in_to & ~in_from).cast("long")).alias("newly_dropped"),
        F.sum((in_from & ~in_to).cast("long")).alias("newly_kept"),
        F.sum(in_to.cast("long")).alias("dropped"),
    )
    all_pairs = spark.createDataFrame(pairs, "from_version int, to_version int")
    return all_pairs.join(counted, "to_version", "left").select(
        "from_version",
        "to_version",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("newly_dropped", "newly_kept", "dropped")],
    )


def orders_for_banned_products(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Units ordered for products whose every products_raw load is dropped."""
    terms = mod.terms_of_version(read_table(spark, data_dir, "term_list_versions"), version)
    records = topic_rows(spark, data_dir, ["products_raw"], ["partition", "offset", "value"])
    with_id = with_string_fields(records, {"id": "id"}).where(F.col("id").isNotNull())
    kept_ids = mod.drop_banned(with_id, terms).select("id").distinct()
    banned_ids = with_id.select("id").distinct().join(kept_ids, "id", "left_anti")
    from marketflow.plans.orders import decoded_orders

    per_product = order_ops.order_totals(decoded_orders(spark, data_dir, keep=()), with_count=True)
    return per_product.join(banned_ids, per_product["productId"] == banned_ids["id"], "left_semi").select(
        "productId", "orders", F.col("totalQuantity").alias("units")
    )


# Stand-in term file lines of the part-based moderation check.
PART_TERM_LINES = [" PROMO ", "anvil", "", "Anvil"]


def part_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in product records ``(id, name, value)`` built from part rows."""
    part = read_table(spark, data_dir, "part")
    value = F.to_json(
        F.struct(
            F.concat(F.lit("p"), F.col("p_partkey").cast("string")).alias("id"),
            F.col("p_name").alias("name"),
            F.col("p_type").alias("category"),
            F.col("p_retailprice").alias("price"),
            F.col("p_brand").alias("description"),
        )
    )
    return part.select(
        F.concat(F.lit("p"), F.col("p_partkey").cast("string")).alias("id"),
        F.col("p_name").alias("name"),
        value.alias("value"),
    )


def part_catalog_moderation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderation of stand-in part products with a small fixed term list."""
    lines = spark.createDataFrame([(x,) for x in PART_TERM_LINES], "line string")
    kept = mod.drop_banned(part_products(spark, data_dir), mod.load_terms(lines), keys=["id"])
    return kept.select("id", "name")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.  Terms: lines stripped of U+0000..U+0020
# at both ends, blanks dropped, lower-cased; the default version is the
# highest readable one at or below the highest saved version.

VERSION_TERMS_SQL = """
version_terms AS (
  SELECT DISTINCT version, lower(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS term
  FROM term_list_versions WHERE readable AND line IS NOT NULL
),
version_terms_clean AS (SELECT version, term FROM version_terms WHERE term <> ''),
chosen AS (
  SELECT MAX(version) AS version FROM term_list_versions
  WHERE readable AND version <= (SELECT MAX(version) FROM term_list_versions)
),
terms AS (SELECT term FROM version_terms_clean WHERE version = (SELECT version FROM chosen)),
raw AS (
  SELECT DISTINCT "partition", "offset", "key", value, "timestamp" FROM topic_records WHERE topic = 'products_raw'
)
"""

BANNED_TERMS_SQL = "WITH " + VERSION_TERMS_SQL + "SELECT version, term FROM version_terms_clean"

CATALOG_MODERATION_SQL = (
    "WITH " + VERSION_TERMS_SQL
    + """SELECT "partition", "offset", "key", value, "timestamp" FROM raw r
WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE contains(lower(r.value), t.term))"""
)

TERM_HIT_COUNTS_SQL = (
    "WITH " + VERSION_TERMS_SQL
    + """, hits AS (
  SELECT r."partition", r."offset", t.term FROM raw r JOIN terms t ON contains(lower(r.value), t.term)
), per_record AS (
  SELECT "partition", "offset", COUNT(*) AS n, MIN(term) AS term FROM hits GROUP BY 1, 2
)
SELECT t.term,
  (SELECT COUNT(*) FROM hits h WHERE h.term = t.term) AS records,
  (SELECT COUNT(*) FROM per_record p WHERE p.term = t.term AND p.n = 1) AS only_term
FROM terms t"""
)

TERM_CHANGE_IMPACT_SQL = (
    "WITH " + VERSION_TERMS_SQL
    + """, readable AS (SELECT DISTINCT version FROM term_list_versions WHERE readable),
pairs AS (
  SELECT t.version AS to_version, MAX(f.version) AS from_version
  FROM readable t JOIN readable f ON f.version < t.version GROUP BY t.version
),
dropped AS (
  SELECT DISTINCT r."partition", r."offset", v.version
  FROM raw r JOIN version_terms_clean v ON contains(lower(r.value), v.term)
)
SELECT p.from_version, p.to_version,
  (SELECT COUNT(*) FROM dropped d WHERE d.version = p.to_version AND NOT EXISTS (
     SELECT 1 FROM dropped e WHERE e.version = p.from_version AND e."partition" = d."partition" AND e."offset" = d."offset")) AS newly_dropped,
  (SELECT COUNT(*) FROM dropped d WHERE d.version = p.from_version AND NOT EXISTS (
     SELECT 1 FROM dropped e WHERE e.version = p.to_version AND e."partition" = d."partition" AND e."offset" = d."offset")) AS newly_kept,
  (SELECT COUNT(*) FROM dropped d WHERE d.version = p.to_version) AS dropped
FROM pairs p"""
)

PART_CATALOG_MODERATION_SQL = """
SELECT 'p' || CAST(p_partkey AS VARCHAR) AS id, p_name AS name FROM part
WHERE NOT (contains(lower(coalesce(p_name, '') || '|' || coalesce(p_type, '') || '|' || coalesce(p_brand, '')), 'promo')
        OR contains(lower(coalesce(p_name, '') || '|' || coalesce(p_type, '') || '|' || coalesce(p_brand, '')), 'anvil'))
"""

# Each record judged by the list in force at its own timestamp: the latest
# version saved at or before it, an unreadable save keeping the list before it.
CATALOG_MODERATION_IN_FORCE_SQL = (
    "WITH " + VERSION_TERMS_SQL
    + """, saves AS (SELECT DISTINCT version, saved_at, readable FROM term_list_versions),
spans AS (
  SELECT version, saved_at AS valid_from, lead(saved_at) OVER (ORDER BY saved_at, version) AS valid_to,
    (SELECT MAX(s2.version) FROM saves s2 WHERE s2.readable AND (s2.saved_at < s.saved_at
       OR (s2.saved_at = s.saved_at AND s2.version <= s.version))) AS list_version
  FROM saves s
)
SELECT "partition", "offset", "key", value, "timestamp" FROM raw r
WHERE NOT EXISTS (
  SELECT 1 FROM spans sp JOIN version_terms_clean vt ON vt.version = sp.list_version
  WHERE r."timestamp" >= sp.valid_from AND (sp.valid_to IS NULL OR r."timestamp" < sp.valid_to)
    AND contains(lower(r.value), vt.term)
)"""
)

BANNED_PRODUCTS_REPORT_SQL = (
    "WITH " + VERSION_TERMS_SQL
    + """, hits AS (
  SELECT r."partition", r."offset", r.value, t.term FROM raw r JOIN terms t ON contains(lower(r.value), t.term)
), grouped AS (
  SELECT "partition", "offset", value, list_sort(list(DISTINCT term)) AS matched_terms FROM hits GROUP BY 1, 2, 3
), ids AS (
  SELECT "partition", "offset", json_extract_string(value, '$.id') AS product_id FROM grouped
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR'
)
SELECT g."partition", g."offset", i.product_id, g.matched_terms
FROM grouped g LEFT JOIN ids i USING ("partition", "offset")"""
)

ORDERS_FOR_BANNED_PRODUCTS_SQL = (
    "WITH " + VERSION_TERMS_SQL + ", " + ORDER_RECORDS_SQL
    + """, raw_ids AS (
  SELECT "partition", "offset", value, json_extract_string(value, '$.id') AS id FROM raw
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.id') = 'VARCHAR'
), judged AS (
  SELECT id, EXISTS (SELECT 1 FROM terms t WHERE contains(lower(r.value), t.term)) AS dropped FROM raw_ids r
), banned AS (SELECT id FROM judged GROUP BY id HAVING bool_and(dropped))
SELECT productId, COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS units
FROM orders_decoded WHERE productId IN (SELECT id FROM banned) GROUP BY productId"""
)
