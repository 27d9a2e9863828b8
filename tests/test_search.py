"""Tokenizing, the name index and the matchers, checked against plain Python."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from marketflow.functions.text import tokens
from marketflow.operators import search as s
from marketflow.plans import search as jobs


@pytest.mark.parametrize(
    "text,words",
    [
        ("Фитнес-браслет 3", ["фитнес", "браслет", "3"]),
        ("Кефир 3.2%", ["кефир", "3.2"]),
        ("Диск 32ГБ", ["диск", "32гб"]),
        ("Атлас «Мир»", ["атлас", "мир"]),
        ("Kid's 8K lamp", ["kid's", "8k", "lamp"]),
        ("a.b. 1,5,6 x'", ["a.b", "1,5,6", "x"]),
        ("red*lamp -mini \"AND\"", ["red", "lamp", "mini", "and"]),
        (None, []),
    ],
)
def test_tokens(spark, text, words):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tokens(F.col("t")).alias("w")).first().w == words


# Small made-up catalog of names for the brute-force comparisons.
VOCAB = ["red", "lamp", "kettle", "mini", "blue", "kettel", "lam", "lamps", "rde", "ёлка", "елка", "3.5mm"]


def sample_docs(seed=7, n=60):
    rnd = random.Random(seed)
    docs = []
    for i in range(n):
        words = [rnd.choice(VOCAB) for _ in range(rnd.randint(0, 5))]
        docs.append((f"d{i}", " ".join(w.upper() if rnd.random() < 0.2 else w for w in words)))
    docs.append(("dnull", None))
    return docs


def py_words(text):
    return [] if text is None else text.lower().split()


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(sample_docs(), "doc_id string, name string")
    return s.with_words(df, "name")


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_postings_match_brute_force(spark):
    data = sample_docs()
    df = spark.createDataFrame(data, "doc_id string, name string")
    got = {(r.term, r.doc_id): (r.tf, list(r.positions), r.doc_len) for r in s.postings(df, "doc_id", "name").collect()}
    want = {}
    for d, t in data:
        w = py_words(t)
        for term in set(w):
            want[(term, d)] = (w.count(term), [i for i, x in enumerate(w) if x == term], len(w))
    assert got == want


def test_wildcard_boolean_phrase_fuzzy(spark, docs):
    data = {d: py_words(t) for d, t in sample_docs()}
    assert ids(docs.where(s.wildcard_match(F.col("words"), "lam*"))) == sorted(
        d for d, w in data.items() if any(re.fullmatch("lam.*", x) for x in w))
    assert ids(docs.where(s.wildcard_match(F.col("words"), "k?tt?l"))) == sorted(
        d for d, w in data.items() if any(re.fullmatch("k.tt.l", x) for x in w))
    cond = s.boolean_match(F.col("words"), ["red"], ["lamp", "kettle"], ["mini"])
    assert ids(docs.where(cond)) == sorted(
        d for d, w in data.items() if "red" in w and ({"lamp", "kettle"} & set(w)) and "mini" not in w)
    assert ids(docs.where(s.phrase_match(F.col("words"), ["red", "lamp"]))) == sorted(
        d for d, w in data.items() if any(w[i:i + 2] == ["red", "lamp"] for i in range(len(w))))
    got = {r.doc_id: r.d for r in docs.select("doc_id", s.fuzzy_distance(F.col("words"), "kettel", 2).alias("d"))
           .where(F.col("d").isNotNull()).collect()}
    want = {}
    for d, w in data.items():
        ds = [lev(x, "kettel") for x in w if lev(x, "kettel") <= 2]
        if ds:
            want[d] = min(ds)
    assert got == want


def test_fuzzy_counts_a_swap_as_two_edits(spark):
    df = spark.createDataFrame([("a", ["rde"]), ("b", ["ред"])], "doc_id string, words array<string>")
    got = {r.doc_id: r.d for r in df.select("doc_id", s.fuzzy_distance(F.col("words"), "red", 2).alias("d")).collect()}
    assert got == {"a": 2, "b": None}


def test_bm25_matches_the_formula(spark):
    data = sample_docs()
    df = spark.createDataFrame(data, "doc_id string, name string")
    q = spark.createDataFrame([(0, "red lamp"), (1, "ЁЛКА"), (2, "nothing")], "query_id int, text string")
    qw = s.query_word_table(q, "query_id", "text")
    terms = s.doc_terms(s.with_words(df, "name").select("doc_id", "words"))
    n, avgdl = s.corpus_stats(terms)
    got = {(r.query_id, r.doc_id): r.score for r in s.bm25_scores(qw, terms, n, avgdl).collect()}
    words = {d: py_words(t) for d, t in data if py_words(t)}
    N = len(words)
    avg = sum(len(w) for w in words.values()) / N
    want = {}
    for qid, text in [(0, "red lamp"), (1, "ЁЛКА")]:
        for d, w in words.items():
            score = 0.0
            for term in set(text.lower().split()):
                if term in w:
                    df_ = sum(1 for x in words.values() if term in x)
                    tf = w.count(term)
                    score += math.log(1 + (N - df_ + 0.5) / (df_ + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(w) / avg))
            if score:
                want[(qid, d)] = score
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def test_top_k_breaks_ties_by_doc_id(spark):
    scores = spark.createDataFrame(
        [(0, f"d{i}", 1.0 + (1e-9 if i == 5 else 0.0)) for i in range(15)], "query_id int, doc_id string, score double"
    )
    got = [r.doc_id for r in s.top_k(scores, 10).orderBy("rank").collect()]
    assert got == sorted(f"d{i}" for i in range(15))[:10]


def test_documents_bm25_reference_values(spark, test_data_dir):
    rows = jobs.documents_bm25_top10(spark, f"{test_data_dir}/sf0.01").orderBy("rank").collect()
    assert [(r.doc_id, round(r.score, 6)) for r in rows[:3]] == [(856, 3.419613), (828, 3.321517), (98, 3.310187)]


def test_part_search_reference_counts(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    assert jobs.part_name_search(spark, folder).count() == 261
    assert jobs.part_wildcard_search(spark, folder).count() == 501
    assert jobs.part_boolean_search(spark, folder).count() == 220
    assert jobs.part_boolean_search(spark, folder, all_of=(), any_of=("red", "widget"), none_of=()).count() == 481
    assert jobs.part_phrase_search(spark, folder).count() == 37
    assert jobs.part_fuzzy_search(spark, folder).count() == 664


def test_name_search_commands_rank_at_most_ten(spark, test_data_dir):
    df = jobs.name_search_commands(spark, f"{test_data_dir}/sf0.01")
    worst = df.groupBy("command_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("r")).agg(
        F.max("n"), F.max("r")).first()
    assert worst[0] <= 10 and worst[1] <= 10


def test_name_matches_agree_with_postings(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    matches = {(r.command_id, r.doc_id) for r in jobs.name_word_matches(spark, folder).collect()}
    post = jobs.name_postings(spark, folder).collect()
    by_term = {}
    for r in post:
        by_term.setdefault(r.term, set()).add(r.doc_id)
    texts = jobs.search_texts(spark, folder).where(F.col("text").isNotNull())
    words = texts.select("command_id", tokens(F.col("text")).alias("w")).collect()
    want = {(r.command_id, d) for r in words for t in set(r.w) for d in by_term.get(t, ())}
    assert matches == want


@pytest.mark.parametrize("most", [0, 2, 8])
def test_best_documents_are_those_of_all_scores(spark, monkeypatch, most):
    """Ranking by sets of words gives what scoring every match gives, on each day, also for long texts."""
    monkeypatch.setattr(s, "SET_WORDS", most)
    data = [(d, t, i % 3) for i, (d, t) in enumerate(sample_docs(n=150))]
    df = spark.createDataFrame(data, "doc_id string, name string, added int")
    texts = ["red lamp", "LAMP red mini blue", "kettle", "rde ёлка 3.5mm lamps lam", "none"]
    asked = spark.createDataFrame([(t,) for t in texts], "text string").select(s.word_key(F.col("text")).alias("query"))
    words = asked.select("query", F.explode(F.split("query", " ")).alias("term")).localCheckpoint()
    queries, want = None, {}
    for day in (1, 2):
        terms = s.doc_terms(s.with_words(df.where(F.col("added") < day), "name").select("doc_id", "words"))
        n, avgdl = s.corpus_stats(terms)
        scores = s.top_k(s.bm25_scores(words.withColumnRenamed("query", "query_id"), terms, n, avgdl), 5)
        want |= {(r.query_id, day, r["rank"]): (r.doc_id, round(r.score, 9)) for r in scores.collect()}
        counts = s.word_hits(terms, words.select("term").distinct()).groupBy("term").agg(F.count("*").alias("df"))
        new = s.counted_words(words.join(counts, "term"), ["query"], "df").select(
            "query", F.lit(day).alias("day"), F.lit(n).alias("n"), F.lit(avgdl).alias("avgdl"), "words")
        queries = new if queries is None else queries.unionByName(new)
    terms = s.doc_terms(s.with_words(df, "name").select("doc_id", "words"))
    docs = s.counted_words(s.word_hits(terms, words.select("term").distinct()), ["doc_id", "doc_len"], "tf").join(df.select("doc_id", "added"), "doc_id")
    got = {(r.query, r.day, r["rank"]): (r.doc_id, round(r.score, 9)) for r in s.best_documents(queries, docs, 5).collect()}
    assert got == want and len(got) == 40


def test_search_cost_follows_the_texts_not_their_matches(spark):
    """2,000 equal names and 300 searches for them: 600,000 matches, of which ten a search are looked at."""
    df = spark.range(2000).selectExpr("concat('d', id) as doc_id", "1 as doc_len", "0 as added",
                                      "array(named_struct('term', 'lamp', 'number', 1L)) as words")
    queries = spark.range(300).selectExpr("concat('lamp q', id) as query", "1 as day", "2000L as n", "1.0D as avgdl",
                                          "array(named_struct('term', 'lamp', 'number', 2000L)) as words")
    best = s.best_documents(queries, df, 10)
    assert best.count() == 3000
    assert {r.doc_id for r in best.collect()} == set(sorted(f"d{i}" for i in range(2000))[:10])


def test_all_matches_come_once_and_are_not_shuffled(spark):
    docs = spark.createDataFrame([("a", ["red", "lamp", "red"]), ("b", ["mini"]), ("c", [])], "doc_id string, words array<string>")
    searches = spark.createDataFrame([(1, ["lamp", "red"]), (2, ["red", "mini", "mini"]), (2, ["red", "mini", "mini"]), (3, [])],
                                     "command_id long, words array<string>")
    found = s.all_matches(docs, searches)
    assert sorted(map(tuple, found.select("command_id", "doc_id").collect())) == [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (2, "b")]
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_matches_take_little_space(spark, tmp_path):
    """320 equal names and 10,001 searches: less than half a byte for each of their pairs."""
    docs = spark.range(320).selectExpr("concat('products+0+', id * 7919 % 100003) as doc_id", "array('lamp') as words")
    searches = spark.range(10_001).selectExpr("id * 7919 % 100003 as command_id", "array('lamp', concat('q', id)) as words")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        s.all_matches(docs, searches).write.parquet(str(tmp_path / "matches"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert spark.read.parquet(str(tmp_path / "matches")).count() == 3_200_320
    assert sum(f.stat().st_size for f in (tmp_path / "matches").glob("*.parquet")) < 1_600_000


def test_searches_for_the_same_words_form_groups(spark):
    rows = [(1, ["red", "lamp"]), (2, ["lamp", "red", "red"]), (3, ["mini"]), (3, ["mini"]), (4, [])]
    searches = spark.createDataFrame(rows, "command_id long, words array<string>").coalesce(1)
    got = {tuple(r.words): sorted(r.commands) for r in s.grouped_searches(searches).collect()}
    assert got == {("lamp", "red"): [1, 2], ("mini",): [3, 3], (): [4]}
