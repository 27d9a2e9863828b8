"""Document index over topics, and catalog views derived from product records.

A schemaless index keeps one document per record position: the id is
``topic+partition+offset``, so a replay of the same position overwrites its
document while the same content re-sent at a new position becomes a second
document.  Null values are skipped; keys are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.json import json_type_name, number_field, string_field, with_object
from marketflow.sources.topics import doc_id

# Topics routed to an index of the same name.
INDEXED_TOPICS = ("products", "orders")


def index_documents(envelope: DataFrame, topics: Iterable[str] = INDEXED_TOPICS) -> DataFrame:
    """``(index, doc_id, source)``: one document per position of the listed
    topics, null values skipped."""
    rows = envelope.where(F.col("topic").isin(list(topics)) & F.col("value").isNotNull())
    # A repeated position is an identical row, so distinct rows are one per id.
    # Few are repeated: grouping before the shuffle would only fill memory.
    return rows.select(
        F.col("topic").alias("index"), doc_id().alias("doc_id"), F.col("value").alias("source")
    ).repartition("doc_id").distinct()


def infer_fields(documents: DataFrame) -> DataFrame:
    """``(index, field, type, docs)``: top-level fields and JSON types found in
    the documents of each index, counting documents that are JSON objects."""
    obj = F.col("_obj")
    fields = with_object(documents, "source").select(
        "index", "source", F.explode(F.try_variant_get(obj, "$", "map<string,variant>")).alias("field", "v")
    )
    text = F.try_element_at(F.from_json("source", "map<string,string>"), F.col("field"))
    typed = fields.select("index", "field", json_type_name(F.schema_of_variant("v"), text).alias("type"))
    return typed.groupBy("index", "field", "type").agg(F.count(F.lit(1)).alias("docs"))


def product_fields(records: DataFrame) -> DataFrame:
    """Adds ``id``, ``name``, ``category``, ``description`` (JSON strings only)
    and ``price`` (JSON numbers only, as decimal(20,6)) parsed from ``value``."""
    v = F.col("_obj")
    return with_object(records).select(
        "*",
        string_field(v, "id").alias("id"),
        string_field(v, "name").alias("name"),
        string_field(v, "category").alias("category"),
        string_field(v, "description").alias("description"),
        number_field(v, "price", "decimal(38,18)").alias("_price"),
    )


def latest_by_key(records: DataFrame, key: str, order: list[F.Column]) -> DataFrame:
    """The record with the greatest ``order`` per ``key``.

    A max over a struct is a hash aggregate with partial results, so a key
    holding many records adds one row per input partition to the shuffle,
    not its whole history.
    """
    cols = [c for c in records.columns if c != key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    best = records.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(key, *[F.col("_best")[c].alias(c) for c in cols])
