"""Product search jobs: the name index, client searches and search variants."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import number_field, string_field, with_object
from marketflow.functions.text import SIMPLE_WORD_PATTERN, WORD_PATTERN, tokens
from marketflow.operators import commands as cmd
from marketflow.operators import moderation as mod
from marketflow.operators import name_index
from marketflow.operators import search as s
from marketflow.sources.tables import read_table
from marketflow.sources.topics import distinct_positions, doc_id, topic_rows
from marketflow.workspace import new_work_dir, work_root


def name_documents(spark: SparkSession, data_dir: str, topic: str = "products",
                   records: DataFrame | None = None) -> DataFrame:
    """Product documents ``(doc_id, name, product_id, source, price)``: one per position of
    ``topic`` whose value is a JSON object with a string name."""
    rows = records if records is not None else distinct_positions(
        topic_rows(spark, data_dir, [topic], ["partition", "offset", "value"])
    )
    v = F.col("_obj")
    docs = with_object(rows).select(
        doc_id(topic).alias("doc_id"),
        string_field(v, "name").alias("name"),
        string_field(v, "id").alias("product_id"),
        F.col("value").alias("source"),
        number_field(v, "price", "decimal(38,18)").alias("price"),
    )
    return docs.where(F.col("name").isNotNull())


def search_texts(spark: SparkSession, data_dir: str, log: str = "client_commands") -> DataFrame:
    """``(command_id, text)`` of every distinct search command in the ``log`` table."""
    commands = cmd.distinct_commands(read_table(spark, data_dir, log))
    return cmd.search_commands(commands).drop("issued_at")


def name_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index of product names."""
    return s.postings(name_documents(spark, data_dir), "doc_id", "name")


def _text_words(spark: SparkSession, data_dir: str, log: str = "client_commands") -> tuple[DataFrame, DataFrame]:
    """Search commands and the distinct words of each distinct text.

    Many commands repeat a text; matching runs once per distinct text and is
    joined back to the commands afterwards.
    """
    texts = search_texts(spark, data_dir, log).where(F.col("text").isNotNull())
    words = s.query_word_table(texts.select("text").distinct(), "text", "text")
    return texts, words.withColumnRenamed("query_id", "text")


def name_search_commands(spark: SparkSession, data_dir: str, k: int = 10, log: str = "client_commands") -> DataFrame:
    """The k best product documents per search command of ``log`` by BM25 on names."""
    return search_names(spark, name_documents(spark, data_dir), data_dir, k, log)


def search_names(spark: SparkSession, documents: DataFrame, data_dir: str, k: int = 10,
                 log: str = "client_commands") -> DataFrame:
    """The k best of ``documents`` (``doc_id``, ``name``) per search command."""
    terms = s.doc_terms(s.with_words(documents, "name").select("doc_id", "words"))
    n, avgdl = s.corpus_stats(terms)
    texts = search_texts(spark, data_dir, log).select("command_id", s.word_key(F.col("text")).alias("query")).where("query != ''")
    words = texts.select("query").distinct().select("query", F.explode(F.split("query", " ")).alias("term"))
    hits = s.word_hits(terms, words.select("term").distinct())
    frequency = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    # All documents are there before any search.
    queries = s.counted_words(words.join(frequency, "term"), ["query"], "df").select(
        "query", F.lit(1).alias("day"), F.lit(n).alias("n"), F.lit(avgdl).alias("avgdl"), "words")
    docs = s.counted_words(hits, ["doc_id", "doc_len"], "tf").withColumn("added", F.lit(0))
    return texts.join(s.best_documents(queries, docs, k), "query").select("command_id", "rank", "doc_id", "score")


def index_products(spark: SparkSession, data_dir: str, index: str, since: dt.date | None = None, until: dt.date | None = None) -> None:
    """Add the product records that arrived from ``since`` up to, not including, ``until`` to a saved name index."""
    records = topic_rows(spark, data_dir, ["products"], ["partition", "offset", "value", "timestamp"])
    for day, after in ((since, True), (until, False)):
        if day:
            start = F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86_400))
            records = records.where(F.col("timestamp") >= start if after else F.col("timestamp") < start)
    name_index.add_records(spark, records, index)


def search_saved_index(spark: SparkSession, data_dir: str, index: str, k: int = 10) -> DataFrame:
    """The k best documents per client search, from the index as it stood on the morning of the search."""
    commands = cmd.search_commands(cmd.distinct_commands(read_table(spark, data_dir, "client_commands")))
    searches = commands.where(F.col("text").isNotNull()).select(
        "command_id", s.word_key(F.col("text")).alias("query"), name_index.utc_day(F.col("issued_at")).alias("day")
    )
    best = name_index.best_matches(spark, index, searches, k)
    return searches.join(best, ["query", "day"]).select("command_id", "rank", "doc_id", "score")


def saved_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all product records and answer every client search from the saved index."""
    index = new_work_dir(spark, "name-index")
    index_products(spark, data_dir, index)
    return search_saved_index(spark, data_dir, index)


def _matches(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """Every client search with each of ``docs`` (``doc_id``, ``words``) that shares a word with it."""
    searches = s.with_words(search_texts(spark, data_dir), "text").select("command_id", "words")
    found = s.all_matches(docs, s.grouped_searches(searches))
    return found.withColumn("command_id", F.explode("commands")).drop("commands")


def name_word_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product document sharing a name word with each search text."""
    docs = s.with_words(name_documents(spark, data_dir), "name").select("doc_id", "source", "words")
    return _matches(spark, data_dir, docs).select("command_id", "doc_id", "source")


def zero_result_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search texts that match no product name, with how often each was typed."""
    vocab = s.document_words(name_documents(spark, data_dir), "doc_id", "name").select("term").distinct()
    texts, words = _text_words(spark, data_dir)
    hit = words.join(vocab, "term", "left_semi").select("text").distinct()
    failing = texts.join(hit, "text", "left_anti")
    return failing.groupBy("text").agg(F.count_distinct("command_id").alias("commands"))


def search_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched word: commands whose text holds it and names holding it."""
    texts = search_texts(spark, data_dir).where(F.col("text").isNotNull())
    per_cmd = s.query_word_table(texts, "command_id", "text")
    counts = per_cmd.groupBy(F.col("term").alias("word")).agg(F.count(F.lit(1)).alias("commands"))
    df = (
        s.document_words(name_documents(spark, data_dir), "doc_id", "name")
        .join(counts.select(F.col("word").alias("term")), "term", "left_semi")
        .groupBy(F.col("term").alias("word"))
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    return counts.join(df, "word", "left").select(
        "word", "commands", F.coalesce("documents", F.lit(0)).alias("documents")
    )


def moderated_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client searches against products_raw after the banned-term filter."""
    terms = mod.terms_of_version(read_table(spark, data_dir, "term_list_versions"))
    raw = topic_rows(spark, data_dir, ["products_raw"], ["partition", "offset", "value"])
    kept = distinct_positions(mod.drop_banned(raw, terms))
    docs = name_documents(spark, data_dir, "products_raw", records=kept)
    named = s.with_words(docs, "name").select("doc_id", "words")
    return _matches(spark, data_dir, named).select("command_id", "doc_id")


def _doc_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every delivered product record; the searches below drop
    repeated positions after matching, when little more than ids is left."""
    rows = topic_rows(spark, data_dir, ["products"], ["partition", "offset", "value"])
    return s.with_words(name_documents(spark, data_dir, records=rows), "name")


def wildcard_search(spark: SparkSession, data_dir: str, pattern: str = "lam*") -> DataFrame:
    """Product documents with a name word matching a wildcard pattern."""
    d = _doc_words(spark, data_dir)
    return d.where(s.wildcard_match(F.col("words"), pattern)).select("doc_id").distinct()


def boolean_search(spark: SparkSession, data_dir: str, all_of: Sequence[str] = ("red",),
                   any_of: Sequence[str] = ("lamp", "kettle"), none_of: Sequence[str] = ("mini",),
                   price_from: float = 10, price_to: float = 100) -> DataFrame:
    """Product documents by required, optional and excluded words and price."""
    d = _doc_words(spark, data_dir)
    cond = s.boolean_match(F.col("words"), all_of, any_of, none_of) & F.col("price").between(
        F.lit(price_from), F.lit(price_to)
    )
    return d.where(F.coalesce(cond, F.lit(False))).select("doc_id").distinct()


def phrase_search(spark: SparkSession, data_dir: str, phrase: str = "red lamp") -> DataFrame:
    """Product documents whose name holds the phrase's words in order."""
    d = _doc_words(spark, data_dir)
    words = _split_words(spark, phrase, WORD_PATTERN)
    return d.where(s.phrase_match(F.col("words"), words)).select("doc_id").distinct()


def fuzzy_search(spark: SparkSession, data_dir: str, word: str = "kettel", max_edits: int = 2) -> DataFrame:
    """Product documents with a name word within ``max_edits`` edits of ``word``."""
    d = _doc_words(spark, data_dir)
    dist = s.fuzzy_distance(F.col("words"), word.lower(), max_edits)
    return d.select("doc_id", dist.alias("distance")).where(F.col("distance").isNotNull()).distinct()


def _split_words(spark: SparkSession, text: str, pattern: str) -> list[str]:
    """Words of a parameter string, split by the same pattern as the documents."""
    row = spark.range(1).select(tokens(F.lit(text), pattern).alias("w")).first()
    return list(row["w"])


def documents_bm25_top10(spark: SparkSession, data_dir: str, queries: Sequence[str] = ("que",),
                         k: int = 10) -> DataFrame:
    """BM25 top-k over the shared document table for a list of word queries."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    q = spark.createDataFrame([(i, t) for i, t in enumerate(queries)], "query_id int, text string")
    qwords = s.query_word_table(q, "query_id", "text", SIMPLE_WORD_PATTERN)
    vocabulary = sorted({w for t in queries for w in _split_words(spark, t, SIMPLE_WORD_PATTERN)})
    # One tokenizing pass: each document's length and its query-word
    # occurrences are saved (small), then counted and scored from there.
    work_root(spark)
    words = s.with_words(docs, "text", SIMPLE_WORD_PATTERN).select("doc_id", "words")
    terms = s.doc_terms(words, vocabulary).checkpoint()
    n, avgdl = s.corpus_stats(terms)
    scores = s.bm25_scores(qwords, terms, n, avgdl)
    return s.top_k(scores, k).select("query_id", "rank", "doc_id", "score")


def _part_words(spark: SparkSession, data_dir: str) -> DataFrame:
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_name")
    return s.with_words(part, "p_name", SIMPLE_WORD_PATTERN)


def part_name_search(spark: SparkSession, data_dir: str, word: str = "widget") -> DataFrame:
    """Part rows whose name holds the word."""
    return _part_words(spark, data_dir).where(s.has_word(F.col("words"), word.lower())).select("p_partkey")


def part_wildcard_search(spark: SparkSession, data_dir: str, pattern: str = "g*") -> DataFrame:
    """Part rows with a name word matching the wildcard pattern."""
    return _part_words(spark, data_dir).where(s.wildcard_match(F.col("words"), pattern)).select("p_partkey")


def part_boolean_search(spark: SparkSession, data_dir: str, all_of: Sequence[str] = ("red",),
                        any_of: Sequence[str] = (), none_of: Sequence[str] = ("widget",)) -> DataFrame:
    """Part rows by required, optional and excluded name words."""
    cond = s.boolean_match(F.col("words"), all_of, any_of, none_of)
    return _part_words(spark, data_dir).where(cond).select("p_partkey")


def part_phrase_search(spark: SparkSession, data_dir: str, phrase: str = "red widget") -> DataFrame:
    """Part rows whose name holds the phrase's words in order."""
    words = _split_words(spark, phrase, SIMPLE_WORD_PATTERN)
    return _part_words(spark, data_dir).where(s.phrase_match(F.col("words"), words)).select("p_partkey")


def part_fuzzy_search(spark: SparkSession, data_dir: str, word: str = "bold", max_edits: int = 1) -> DataFrame:
    """Part rows with a name word within ``max_edits`` edits of ``word``."""
    dist = s.fuzzy_distance(F.col("words"), word.lower(), max_edits)
    return _part_words(spark, data_dir).where(dist.isNotNull()).select("p_partkey")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests, with words as maximal runs of letters
# and digits, lower-cased.

PART_WORDS_SQL = """
part_words AS (
  SELECT p_partkey, regexp_extract_all(lower(p_name), '[\\p{L}\\p{N}]+') AS words FROM part
)
"""

PART_NAME_SEARCH_SQL = "WITH " + PART_WORDS_SQL + "SELECT p_partkey FROM part_words WHERE list_contains(words, 'widget')"

PART_WILDCARD_SEARCH_SQL = (
    "WITH " + PART_WORDS_SQL
    + "SELECT p_partkey FROM part_words WHERE len(list_filter(words, lambda w: regexp_full_match(w, 'g.*'))) > 0"
)

PART_BOOLEAN_SEARCH_SQL = (
    "WITH " + PART_WORDS_SQL
    + "SELECT p_partkey FROM part_words WHERE list_contains(words, 'red') AND NOT list_contains(words, 'widget')"
)

PART_PHRASE_SEARCH_SQL = (
    "WITH " + PART_WORDS_SQL
    + "SELECT p_partkey FROM part_words WHERE contains(' ' || array_to_string(words, ' ') || ' ', ' red widget ')"
)

PART_FUZZY_SEARCH_SQL = (
    "WITH " + PART_WORDS_SQL
    + "SELECT p_partkey FROM part_words WHERE len(list_filter(words, lambda w: levenshtein(w, 'bold') <= 1)) > 0"
)

DOCUMENTS_BM25_TOP10_SQL = """
WITH words AS (
  SELECT doc_id, regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+') AS w FROM documents
),
lens AS (SELECT doc_id, len(w) AS dl FROM words WHERE len(w) > 0),
stats AS (SELECT COUNT(*) AS n, AVG(dl) AS avgdl FROM lens),
tf AS (
  SELECT doc_id, len(list_filter(w, lambda x: x = 'que')) AS tf FROM words
),
hits AS (SELECT tf.doc_id, tf.tf, lens.dl FROM tf JOIN lens USING (doc_id) WHERE tf.tf > 0),
df AS (SELECT COUNT(*) AS df FROM hits),
scored AS (
  SELECT doc_id, ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * tf * 2.2
         / (tf + 1.2 * (0.25 + 0.75 * dl / stats.avgdl)) AS score
  FROM hits, stats, df
)
SELECT 0 AS query_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM (
  SELECT doc_id, score, row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS rank FROM scored
) WHERE rank <= 10
"""
