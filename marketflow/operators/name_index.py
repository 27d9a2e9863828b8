"""A saved index of product names that new records extend, day by day.

The index is a folder of Parquet tables in segments, one for each UTC day on
which records arrived: the documents' words, their postings sorted by word, how
many documents have each word, and how many words there are in all.  Adding
records writes the segments of their days and touches no other; adding a day
again replaces it by the same rows.  A search can be limited to the segments
before a day, which is the index as it stood that morning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import string_field, with_object
from marketflow.functions.text import tokens, wildcard_regex
from marketflow.operators import search as s
from marketflow.sources.topics import distinct_positions, doc_id

SCHEMAS = {
    "documents": "doc_id string, words array<string>, day date",
    "postings": "term string, doc_id string, tf int, positions array<int>, doc_len int, day date",
    "terms": "term string, docs long, day date",
    "totals": "docs long, words long, day date",
}


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def read(spark: SparkSession, index: str, table: str) -> DataFrame:
    """One of the index's tables."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{index}/{table}")


def _write(rows: DataFrame, index: str, table: str) -> None:
    """Replace the segments that ``rows`` belong to."""
    columns = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    rows.select(columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{index}/{table}")


def add_records(spark: SparkSession, records: DataFrame, index: str) -> None:
    """Index product records (``partition, offset, value, timestamp``), all of one day or of several.

    A document is a record whose value is a JSON object with a string name of
    at least one word.
    """
    day = utc_day(F.col("timestamp"))
    named = with_object(distinct_positions(records.select("partition", "offset", "value", day.alias("day"))))
    words = tokens(string_field(F.col("_obj"), "name"))
    docs = named.select(doc_id("products").alias("doc_id"), words.alias("words"), "day").where(F.size("words") > 0)
    _write(docs, index, "documents")
    days = [r.day for r in records.select(day.alias("day")).distinct().collect()]  # a row for each new day
    new = F.col("day").isin(days)
    docs = read(spark, index, "documents").where(new)
    _write(docs.groupBy("day").agg(F.count("*").alias("docs"), F.sum(F.size("words")).alias("words")), index, "totals")
    postings = s.word_postings(docs)
    _write(postings.repartitionByRange("day", "term").sortWithinPartitions("day", "term"), index, "postings")
    _write(read(spark, index, "postings").where(new).groupBy("day", "term").agg(F.count("*").alias("docs")), index, "terms")


def best_matches(spark: SparkSession, index: str, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents by BM25 for every ``(query, day)``, among those of earlier days.

    ``query`` is a text's ``word_key``.  Each search counts only those documents
    for the frequency of words and the average length.  Gives ``query, day,
    rank, doc_id, score``.
    """
    asked = searches.select("query", "day").where("query != ''").distinct()
    words = asked.select("query", "day", F.explode(F.split("query", " ")).alias("term"))
    terms, totals, postings = (read(spark, index, t).withColumnRenamed("day", "added") for t in ("terms", "totals", "postings"))
    earlier = F.col("added") < F.col("day")
    # The totals have one row a day.
    corpus = asked.select("day").distinct().join(totals, earlier).groupBy("day").agg(
        F.sum("docs").alias("n"), (F.sum("words") / F.sum("docs")).alias("avgdl")
    )
    wanted = words.select("term", "day").distinct()
    frequency = terms.join(wanted, "term").where(earlier).groupBy("term", "day").agg(F.sum("docs").alias("df"))
    queries = s.counted_words(words.join(frequency, ["term", "day"]), ["query", "day"], "df").join(corpus, "day")
    hits = postings.join(wanted.select("term").distinct(), "term", "left_semi")
    return s.best_documents(queries, s.counted_words(hits, ["doc_id", "doc_len", "added"], "tf"), k)


def with_matching_word(spark: SparkSession, index: str, matches: Column) -> DataFrame:
    """``(doc_id, term)`` of documents with a word for which ``matches``, on column ``term``, is true.

    Each distinct word is tested once, not once for every document that has it.
    """
    found = read(spark, index, "terms").select("term").distinct().where(matches)
    return read(spark, index, "postings").select("doc_id", "term").join(found, "term").select("doc_id", "term")


def wildcard_documents(spark: SparkSession, index: str, pattern: str) -> DataFrame:
    """Documents with a word that matches a wildcard pattern."""
    return with_matching_word(spark, index, F.col("term").rlike(wildcard_regex(pattern.lower()))).select("doc_id").distinct()


def fuzzy_documents(spark: SparkSession, index: str, word: str, max_edits: int = 2) -> DataFrame:
    """Documents with a word within ``max_edits`` of ``word``, and the least distance."""
    distance = F.levenshtein("term", F.lit(word.lower()), max_edits)
    near = with_matching_word(spark, index, distance >= 0)
    return near.groupBy("doc_id").agg(F.min(distance).alias("distance"))


def phrase_documents(spark: SparkSession, index: str, words: Sequence[str]) -> DataFrame:
    """Documents that have ``words`` next to each other, in order: their positions point to one start."""
    places = spark.createDataFrame([(w.lower(), i) for i, w in enumerate(words)], "term string, place int")
    starts = read(spark, index, "postings").join(F.broadcast(places), "term").select(
        "doc_id", "place", F.explode(F.transform("positions", lambda p: p - F.col("place"))).alias("start")
    )
    whole = starts.groupBy("doc_id", "start").agg(F.count("*").alias("n")).where(F.col("n") == len(words))
    return whole.select("doc_id").distinct()
