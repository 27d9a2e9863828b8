"""Word search over documents: inverted index, BM25 ranking and matchers.

Matching is by whole lower-cased words (see ``functions.text``): no stemming,
no stop words, no Unicode normalization.  BM25 follows Robertson and Zaragoza
(2009) with k1 = 1.2 and b = 0.75:

    score(d, q) = sum over distinct words w of q found in d of
        ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1)
        / (tf + k1 * (1 - b + b * dl / avgdl))

where N counts documents with at least one word, df those holding w, tf the
occurrences of w in d, dl the words of d and avgdl the mean dl over the N.

Matchers that look at one document at a time (wildcard, boolean, phrase,
fuzzy) are array expressions on the document's word list, so they run inside
the scan stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketflow.functions.text import WORD_PATTERN, tokens, wildcard_regex

K1 = 1.2
B = 0.75
# Queries and documents of so many searched words at most are matched by sets of words.
SET_WORDS = 8
# Tasks, at least, over which the documents of one word are spread when all matches are listed.
WORD_SLICES = 16
# Searches among which those for the same words are matched as one.
GROUPED_SEARCHES = 4_096


def with_words(docs: DataFrame, text_col: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """Adds ``words``: the document's lower-cased word list."""
    return docs.withColumn("words", tokens(F.col(text_col), pattern))


def postings(docs: DataFrame, id_col: str, text_col: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """Inverted index ``(term, doc_id, tf, positions, doc_len)``.

    Every word is looked at once, however long a text is.
    """
    return word_postings(with_words(docs, text_col, pattern).select(F.col(id_col).alias("doc_id"), "words"))


def word_postings(docs: DataFrame) -> DataFrame:
    """The inverted index of documents given as ``doc_id`` and ``words``; other columns are kept."""
    kept = [c for c in docs.columns if c not in ("doc_id", "words")]
    placed = docs.select("doc_id", *kept, F.size("words").alias("doc_len"), F.posexplode("words").alias("place", "term"))
    found = placed.groupBy("term", "doc_id", "doc_len", *kept).agg(F.sort_array(F.collect_list("place")).alias("positions"))
    return found.select("term", "doc_id", F.size("positions").alias("tf"), "positions", "doc_len", *kept)


def document_words(docs: DataFrame, id_col: str, text_col: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """``(term, doc_id)``: each document's distinct words, in time linear in its length."""
    words = F.explode(F.array_distinct(tokens(F.col(text_col), pattern)))
    return docs.select(words.alias("term"), F.col(id_col).alias("doc_id"))


def corpus_stats(doc_terms: DataFrame) -> tuple[int, float]:
    """(N, avgdl) over documents with at least one word; one aggregate row.
    ``doc_terms`` has ``doc_len``, the document's word count."""
    n = F.col("doc_len")
    row = doc_terms.where(n > 0).agg(F.count(F.lit(1)).alias("n"), F.avg(n).alias("avgdl")).first()
    return int(row["n"]), float(row["avgdl"] or 0.0)


def doc_terms(doc_words: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """``(doc_id, doc_len, words)`` from ``(doc_id, words)``.  With a (small,
    parameter-sized) ``vocabulary`` only its words are kept in ``words``,
    while ``doc_len`` still counts every word."""
    words = F.col("words")
    if vocabulary is not None:
        vocab = F.array(*[F.lit(w) for w in sorted(set(vocabulary))]).cast("array<string>")
        words = F.filter(words, lambda w: F.array_contains(vocab, w))
    return doc_words.select("doc_id", F.size("words").alias("doc_len"), words.alias("words"))


def bm25_weight(tf: Column, doc_len: Column, df: Column, n_docs: Column, avgdl: Column) -> Column:
    """What one word adds to a document's score."""
    idf = F.log(1 + (n_docs - df + 0.5) / (df + 0.5))
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * doc_len / avgdl))


def word_hits(terms: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(doc_id, term, doc_len, tf)``: how often documents have each of the ``wanted`` words (``term``)."""
    words = terms.select("doc_id", "doc_len", F.explode("words").alias("term")).join(wanted, "term", "left_semi")
    return words.groupBy("doc_id", "term", "doc_len").agg(F.count(F.lit(1)).alias("tf"))


def bm25_scores(query_words: DataFrame, terms: DataFrame, n_docs: int, avgdl: float) -> DataFrame:
    """``(query_id, doc_id, score)`` for documents holding at least one query word.

    ``query_words`` is ``(query_id, term)`` with distinct words per query and
    ``terms`` is ``(doc_id, doc_len, words)`` (see ``doc_terms``).  Word
    occurrences are cut down to the query vocabulary before they are counted,
    so only matching words are shuffled; document frequencies are partial
    counts per word.
    """
    hits = word_hits(terms, query_words.select("term").distinct())
    df = hits.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = bm25_weight(F.col("tf"), F.col("doc_len"), F.col("df"), F.lit(n_docs), F.lit(avgdl))
    scored = query_words.join(hits, "term").join(df, "term").select("query_id", "doc_id", weight.alias("s"))
    return scored.groupBy("query_id", "doc_id").agg(F.sum("s").alias("score"))


def top_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """Best k per query by score rounded to 6 decimals, then doc_id.

    The rank filter over a window is planned as a WindowGroupLimit, which
    keeps only k rows per query in each partition before the shuffle, so a
    query matching most documents does not move them all.
    """
    w = Window.partitionBy("query_id").orderBy(F.round("score", 6).desc(), F.col("doc_id").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def word_key(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """The distinct words of a text, sorted, with a space between them; texts with equal keys have equal matches."""
    return F.array_join(F.sort_array(F.array_distinct(tokens(text, pattern))), " ")


def counted_words(hits: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """``keys`` and ``words``: the terms of each key with their ``number``, sorted by term."""
    entry = F.struct("term", F.col(number).cast("long").alias("number"))
    return hits.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("words"))


def _word_sets(words: Column) -> Column:
    """Every set of at least one of the words: ``terms``, in one text, and their ``numbers``."""
    nothing = F.array(F.struct(F.lit("").alias("terms"), F.array().cast("array<bigint>").alias("numbers")))

    def with_word(sets: Column, word: Column) -> Column:
        return F.concat(sets, F.transform(sets, lambda x: F.struct(
            F.concat(x["terms"], word["term"], F.lit(" ")).alias("terms"),
            F.concat(x["numbers"], F.array(word["number"])).alias("numbers"),
        )))

    return F.filter(F.aggregate(words, nothing, with_word), lambda x: x["terms"] != "")


def best_documents(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``(query, day, rank, doc_id, score)``: the k best documents by BM25 of earlier days for each query.

    ``queries`` has ``query, day, n, avgdl`` and, as ``counted_words`` gives
    them, ``words`` with the documents that have each; ``docs`` has ``doc_id,
    doc_len, added`` and ``words`` with their occurrences.

    A document that shares exactly the words S with a query can only be among
    its k best if it is among the k best for S alone, as further words only add
    to a score.  So each set of words is ranked once, for all queries that hold
    it, and a query looks at k documents for each of its sets, however many
    match.  For a set, documents of equal length and occurrences are equal, so
    the first k of these are enough on any day.  Queries and documents with
    more than ``SET_WORDS`` words have too many sets and are compared directly.
    """
    few = F.size("words") <= SET_WORDS
    sets = queries.where(few).select("query", "day", "n", "avgdl", F.inline(_word_sets(F.col("words")))).withColumnRenamed("numbers", "df")
    ranked = sets.select("terms", "df", "day", "n", "avgdl").distinct()
    alike = ["terms", "numbers", "doc_len", "added"]
    place = F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))
    held = docs.where(few).select("doc_id", "doc_len", "added", F.inline(_word_sets(F.col("words"))))
    first = held.join(sets.select("terms").distinct(), "terms", "left_semi").withColumn("_place", place).where(F.col("_place") <= k)

    def weight(tf: Column, df: Column) -> Column:
        return bm25_weight(tf, F.col("doc_len"), df, F.col("n"), F.col("avgdl"))

    score = F.aggregate(F.zip_with("numbers", "df", weight), F.lit(0.0), lambda a, b: a + b)
    earlier = F.col("added") < F.col("day")
    of_set = first.join(ranked, "terms").where(earlier).select(F.struct("terms", "day").alias("query_id"), "doc_id", score.alias("score"))
    lists = top_k(of_set, k).select("query_id.terms", "query_id.day", "doc_id", "score")
    by_set = sets.select("query", "day", "terms").join(lists, ["terms", "day"]).select("query", "day", "doc_id", "score")

    def directly(queries: DataFrame, docs: DataFrame) -> DataFrame:
        asked = queries.select("query", "day", "n", "avgdl", F.inline("words")).withColumnRenamed("number", "df")
        met = asked.join(docs.select("doc_id", "doc_len", "added", F.inline("words")), "term").where(earlier)
        return met.groupBy("query", "day", "doc_id").agg(F.sum(weight(F.col("number"), F.col("df"))).alias("score"))

    found = by_set.unionByName(directly(queries.where(~few), docs)).unionByName(directly(queries.where(few), docs.where(~few)))
    # A document may be in the lists of several sets; the one with all shared words gives its score.
    scores = found.groupBy(F.struct("query", "day").alias("query_id"), "doc_id").agg(F.max("score").alias("score"))
    return top_k(scores, k).select("query_id.query", "query_id.day", "rank", "doc_id", "score")


def all_matches(docs: DataFrame, searches: DataFrame) -> DataFrame:
    """Every pair of a document and a search that share a word, once, with the other columns of both.

    Both have ``words``.  A pair meets on each shared word and counts on the
    first in the search's order, so the pairs, which may be far more than
    documents and searches together, are never shuffled to make them distinct.
    ``docs`` has a ``doc_id``, by which the documents of a frequent word spread
    over ``WORD_SLICES`` tasks.

    The merge join goes through the searches and gives the documents of a word
    in the same order for each of them.  Written to Parquet, such rows take a
    small part of the space of pairs in any other order.
    """
    named = docs.withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.lit(WORD_SLICES)).cast("int"))
    named = named.withColumn("_term", F.explode(F.array_distinct("words")))
    asked = searches.withColumn("_asked", F.array_distinct("words")).drop("words")
    asked = asked.select("*", F.posexplode("_asked").alias("_at", "_term")).withColumn("_before", F.slice("_asked", F.lit(1), F.col("_at")))
    asked = asked.drop("_asked", "_at").withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(WORD_SLICES - 1))))
    first = (F.size("_before") == 0) | ~F.arrays_overlap("words", "_before")
    return asked.join(named.hint("merge"), ["_term", "_slice"]).where(first).drop("_term", "_slice", "_before", "words")


def grouped_searches(searches: DataFrame) -> DataFrame:
    """``(words, commands)``: searches (``command_id``, ``words``) for the same words, up to ``GROUPED_SEARCHES`` in a row.

    A group is matched once.  Only neighbours form one, so no group grows with
    the number of searches.
    """
    near = F.floor(F.monotonically_increasing_id() / GROUPED_SEARCHES).alias("_near")
    placed = searches.select("command_id", F.array_sort(F.array_distinct("words")).alias("words"), near)
    return placed.groupBy("words", "_near").agg(F.collect_list("command_id").alias("commands")).drop("_near")


def query_word_table(queries: DataFrame, id_col: str, text_col: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """``(query_id, term)``: the distinct words of each query text."""
    return (
        queries.select(F.col(id_col).alias("query_id"), F.explode(F.array_distinct(tokens(F.col(text_col), pattern))).alias("term"))
        .distinct()
    )


def has_word(words: Column, word: str) -> Column:
    """The word list holds ``word``."""
    return F.array_contains(words, word)


def wildcard_match(words: Column, pattern: str) -> Column:
    """A word matches the whole wildcard pattern ('*' any run, '?' one char)."""
    rx = wildcard_regex(pattern.lower())
    return F.exists(words, lambda t: t.rlike(rx))


def boolean_match(words: Column, all_of: Sequence[str] = (), any_of: Sequence[str] = (),
                  none_of: Sequence[str] = ()) -> Column:
    """Every all_of word, at least one any_of word (when given), no none_of word."""
    cond = F.lit(True)
    for w in all_of:
        cond = cond & F.array_contains(words, w.lower())
    if any_of:
        cond = cond & F.arrays_overlap(words, F.array(*[F.lit(w.lower()) for w in any_of]))
    for w in none_of:
        cond = cond & ~F.array_contains(words, w.lower())
    return F.coalesce(cond, F.lit(False))


def phrase_match(words: Column, phrase_words: Sequence[str]) -> Column:
    """The phrase's words appear adjacent and in order.  Words never hold a
    space, so a space-joined, space-padded containment test is exact."""
    if not phrase_words:
        return F.lit(False)
    hay = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return hay.contains(" " + " ".join(phrase_words) + " ")


def fuzzy_distance(words: Column, word: str, max_edits: int) -> Column:
    """Least edit distance from ``word`` over the words within ``max_edits``,
    null when none is.  Words whose length differs by more than ``max_edits``
    are skipped before the distance is computed."""
    n = len(word)
    near = F.filter(words, lambda t: F.abs(F.length(t) - n) <= max_edits)
    d = F.transform(near, lambda t: F.levenshtein(t, F.lit(word), max_edits))
    return F.array_min(F.filter(d, lambda x: x >= 0))
