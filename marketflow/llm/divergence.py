"""How far the word use of sources diverges, within each language.

Every group of a language and a source gives each kept term a smoothed share of
its words, which depends on the term's count there alone.  Two groups therefore
differ by a sum over pairs of counts: how many terms have count i in one and j
in the other, times the gap between the two shares.  Those joint tables of all
groups are one matrix product.  A row per term marks, for each group, which of
the group's count levels the term has; the transpose times the matrix counts
every pair of levels at once.  The product is taken in blocks of terms, whose
priced tables add up.

Terms are counted inside the tasks before anything is shuffled.  A language's
terms are dealt to blocks, and its sources to chunks where there are many, so
that a task holds a bounded part of the table however large a language is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketflow.llm.common import saved

#: A term is kept if so many of its language's documents have it.
MIN_DOCS = 30
#: Added to every count, so that a term which a source lacks has a share too.
SMOOTHING = 5
#: Shares are whole numbers of so many parts.
PARTS = 1_000_000_000
#: Terms listed for each group.
TOP = 50
#: Terms and sources that one task compares.
BLOCK_TERMS = 8192
CHUNK_SOURCES = 32
#: Terms in one matrix product: few, because frequent terms hardly share a count.
PRODUCT_TERMS = 48
#: Different terms and groups that a task counts before it passes them on.
HELD_COUNTS = 500_000

#: Upper-case ASCII letters become lower-case; all else in ASCII separates terms.
_FOLD = bytes(i if i >= 0x80 else ord(chr(i).lower()) if chr(i).isalpha() else 0x20 for i in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences of each term and documents that have it, in parts to be summed.

    A group's documents are counted under an empty term, so groups without terms appear as well.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (words, having) in groups.items():
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(having), pa.string()),
                        pa.array([source] * len(having), pa.string()),
                        pa.array(list(having), pa.binary()).cast(pa.string()),
                        pa.array([words[w] for w in having], pa.int64()),
                        pa.array(list(having.values()), pa.int64()),
                    ],
                    ["lang", "source", "term", "n", "docs"],
                )
            groups.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                words, having = groups.setdefault((lang, source), (Counter(), Counter()))
                found = text.translate(_FOLD).split(b" ")
                words.update(found)
                having.update({*found, b""})
            if sum(len(having) for _, having in groups.values()) > HELD_COUNTS:
                yield from counted()
        yield from counted()

    whole = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    return whole.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def smoothed_share(count: Column, total: Column, terms: Column) -> Column:
    """The share, in whole parts and at least one, of a term with ``count`` of ``total`` words."""
    exact = "decimal(30,0)"
    part = F.call_function("div", (count + SMOOTHING).cast(exact) * F.lit(PARTS), (total + SMOOTHING * terms).cast(exact))
    return F.when(terms > 0, 1 + part).otherwise(1).cast("long")


def joint_gaps(shares: np.ndarray, level: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of absolute gaps between all groups over the terms of one product.

    ``level`` (groups x terms) numbers each term's count level, consecutively
    over all groups; ``shares`` has the share of each level, and ``first`` each
    group's first level.
    """
    marks = np.zeros((level.shape[1], len(shares)), dtype=np.float32)
    marks[np.arange(level.shape[1])[None, :], level] = 1
    joint = marks.T @ marks  # whole numbers of at most PRODUCT_TERMS, exact in single precision
    gaps = np.zeros((len(first), len(first)), dtype=np.int64)
    stops = [*first[1:].tolist(), len(shares)]
    for g, (start, stop) in enumerate(zip(first.tolist(), stops)):
        a, b = np.nonzero(joint[start:stop])
        priced = joint[a + start, b].astype(np.int64) * np.abs(shares[a + start] - shares[b])
        np.add.at(gaps[g], np.searchsorted(first, b, "right") - 1, priced)
    return gaps


def _compare(key: tuple, rows: pa.Table) -> pa.Table:
    """Gaps between the sources of two chunks over a block of terms."""
    first_chunk, second_chunk = key[2].as_py(), key[3].as_py()
    is_term = rows["term"].is_valid().to_numpy()
    groups = rows.filter(pa.array(~is_term))  # each source once, with the share of an absent term
    names, chunks = groups["source"].to_pylist(), groups["chunk"].to_numpy()
    found = rows.filter(pa.array(is_term))
    place = {name: i for i, name in enumerate(names)}
    group = np.array([place[s] for s in found["source"].to_pylist()], dtype=np.int64)
    term = found["term"].combine_chunks().dictionary_encode()
    terms = len(term.dictionary)
    absent = groups["share"].to_numpy()
    table = np.repeat(absent[:, None], terms, axis=1)
    table[group, term.indices.to_numpy()] = found["share"].to_numpy()
    table = table[:, np.argsort(table.sum(axis=0), kind="stable")]  # terms of like frequency share more levels
    # Terms of the block that none of these sources has.
    others = (groups["terms"][0].as_py() or 0) - terms
    gaps = others * np.abs(absent[:, None] - absent[None, :])
    for at in range(0, terms, PRODUCT_TERMS):
        part = table[:, at : at + PRODUCT_TERMS]
        shares, level, first = [], np.empty(part.shape, dtype=np.int64), []
        for g, row in enumerate(part):
            values, index = np.unique(row, return_inverse=True)
            first.append(sum(map(len, shares)))
            level[g] = index + first[g]
            shares.append(values)
        gaps += joint_gaps(np.concatenate(shares), level, np.array(first))
    a, b = np.nonzero((chunks == first_chunk)[:, None] & (chunks == second_chunk)[None, :])
    if first_chunk != second_chunk:
        a, b = np.r_[a, b], np.r_[b, a]
    a, b = a[a != b], b[a != b]
    named = pa.array(names, pa.string())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": named.take(pa.array(a)),
                     "item": named.take(pa.array(b)), "value": gaps[a, b]})


def source_divergence(spark: SparkSession, docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every group of a language and a source.

    ``part`` is ``pair`` for the group's distance from each other source of its
    language, all of them ranked, and ``term`` for the ``top`` terms that it
    uses more than its language does.  Terms are runs of ASCII letters, in
    lower case, and of all other characters outside ASCII.  A null language,
    source or text counts as empty; repeated documents count as often as they
    occur.  A language without kept terms has pairs of value 0.
    """
    parts = term_counts(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = saved(spark, parts)
    of_language = counts.filter("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    terms = saved(spark, of_language.filter(F.col("docs") >= min_docs).select("lang", "term", "lang_n"))
    kept = counts.filter("term != ''").select("lang", "source", "term", "n").join(terms, ["lang", "term"])
    languages = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    groups = saved(
        spark,
        counts.filter("term = ''").select("lang", "source")
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .fillna(0, ["total", "v", "lang_total"])
        .withColumn("chunks", F.ceil(F.count("*").over(Window.partitionBy("lang")) / CHUNK_SOURCES).cast("int"))
        .withColumn("chunk", F.pmod(F.xxhash64("source"), "chunks").cast("int"))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("v") / BLOCK_TERMS)).cast("int")),
    )
    shares = saved(
        spark,
        kept.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", "chunk", "chunks", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"),
            smoothed_share(F.col("n"), F.col("total"), F.col("v")).alias("share"),
            smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("v")).alias("lang_share"),
        ),
    )
    columns = ["lang", "source", "chunk", "chunks", "block", "term", "share", "terms"]
    sizes = shares.groupBy("lang", "block").agg(F.count_distinct("term").alias("terms"))
    absent = (
        groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(sizes, ["lang", "block"], "left")
        .withColumns({"term": F.lit(None).cast("string"), "share": smoothed_share(F.lit(0), F.col("total"), F.col("v"))})
    )
    compared = (
        shares.withColumn("terms", F.lit(None).cast("long")).select(columns)
        .union(absent.select(columns))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumns({"a": F.least("chunk", "other"), "b": F.greatest("chunk", "other")})
        .groupBy("lang", "block", "a", "b")
        .applyInArrow(_compare, "lang string, source string, item string, value long")
    )
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    above = shares.filter("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"), F.lit("term").alias("part")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = above.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked).select("lang", "source", "part", "item", "value", "rank")


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), terms AS (
  SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), langs AS (
  SELECT lang, count(*) AS v, sum(n) AS total FROM terms GROUP BY lang
), counts AS (
  SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN terms USING (lang, term) GROUP BY ALL
), groups AS (
  SELECT lang, source, coalesce(sum(n), 0) AS total
  FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY ALL
), shares AS (
  SELECT lang, g.source, term, coalesce(c.n, 0) AS n,
         1 + 1000000000 * (coalesce(c.n, 0) + 5)::HUGEINT // (g.total + 5 * v)::HUGEINT AS p,
         1 + 1000000000 * (t.n + 5)::HUGEINT // (l.total + 5 * v)::HUGEINT AS q
  FROM groups g JOIN terms t USING (lang) JOIN langs l USING (lang) LEFT JOIN counts c USING (lang, source, term)
), pairs AS (
  SELECT lang, a.source, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b USING (lang) LEFT JOIN (
    SELECT lang, x.source, y.source AS item, sum(abs(x.p - y.p)) AS value
    FROM shares x JOIN shares y USING (lang, term) GROUP BY ALL
  ) s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  WHERE a.source <> b.source
), ranked AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM ranked QUALIFY part = 'pair' OR rank <= 50
"""
