"""From a catalog file to search answers, stage by stage over topics.

The file's lines go to products_raw, moderation copies what is allowed to
products, the index follows products, and the client's searches are answered
from the index.  Each stage reads only what the one before wrote, so each can
run on its own; with Kafka, pass ``read_kafka`` streams to the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import string_field, with_object
from marketflow.operators import moderation as mod
from marketflow.plans.search import search_names
from marketflow.sources.tables import read_table
from marketflow.sources.topics import FILES_PER_BATCH, read_topic, write_topic
from marketflow.streaming.common import run_available
from marketflow.streaming.moderation import start_moderation
from marketflow.streaming.topics import read_index, start_indexing
from marketflow.workspace import new_work_dir


def save_term_file(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the terms of the latest readable list version as text, one per line."""
    terms = mod.terms_of_version(read_table(spark, data_dir, "term_list_versions"))
    terms.select("term").write.text(path)


def indexed_names(index: DataFrame) -> DataFrame:
    """``(doc_id, name, source)`` of the indexed products with a string name.

    ``doc_id`` is the record's offset, the line's number in the file.  A byte
    order mark before the object is ignored.
    """
    docs = index.select(
        F.substring_index("doc_id", "+", -1).cast("long").alias("doc_id"), "source",
        F.regexp_replace("source", "^\ufeff", "").alias("value"),
    )
    named = with_object(docs).select("doc_id", string_field(F.col("_obj"), "name").alias("name"), "source")
    return named.where(F.col("name").isNotNull())


def catalog_file_to_search(spark: SparkSession, data_dir: str, k: int = 10,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The k best catalog lines per client search, after loading, moderating
    and indexing the catalog file in micro-batches of ``files_per_batch`` files."""
    work = new_work_dir(spark, "catalog-search")
    raw, products, index, terms = (f"{work}/{name}" for name in ("raw", "products", "index", "terms"))
    lines = read_table(spark, data_dir, "catalog_lines")
    records = lines.select("line_no", F.lit(None).cast("string").alias("key"), F.col("line").alias("value"))
    write_topic(records, raw, "products_raw", order_by="line_no")
    save_term_file(spark, data_dir, terms)

    loaded = read_topic(spark, raw, ["products_raw"], max_files_per_trigger=files_per_batch)
    run_available(start_moderation(spark, loaded, products, f"{work}/moderation", once=True, term_file=terms))
    allowed = read_topic(spark, products, ["products"], max_files_per_trigger=files_per_batch)
    run_available(start_indexing(spark, allowed, index, f"{work}/indexing", once=True))

    names = indexed_names(read_index(spark, index))
    found = search_names(spark, names, data_dir, k)
    return found.join(names.select("doc_id", "source"), "doc_id").select(
        "command_id", "rank", F.col("doc_id").alias("line_no"), "source", "score"
    )
