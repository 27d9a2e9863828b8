"""Toxicity: the automaton against plain edit distance, quotations, and held-out accuracy."""

import os
import random

import pytest
from pyspark.sql import functions as F

from marketflow.llm import toxicity
from marketflow.llm.common import in_split


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_what_edit_distance_does():
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(3, 8)))
    terms = {word() for _ in range(60)}
    lexicon = toxicity.Lexicon(terms)
    for _ in range(1500):
        w = word()
        want = w if w in terms else min((t for t in terms if len(t) >= 5 and edits(w, t) == 1), default=None)
        assert lexicon.find(w) == want, w


def test_quotation_is_told_from_abuse():
    judge = toxicity.Judge(toxicity.Lexicon(["blockhead"]), {("blockhead", False, False): (20, 0)}, 50, 500)
    assert judge.score("You are a blockhead, really") > 0.5
    assert judge.score("You are a blokhead") > 0.5
    assert judge.score('They shouted "blockhead" at us') < 0.5
    assert judge.score("A kind text") < 0.5 and judge.score(None) == judge.score("") < 0.5


def test_held_out_accuracy(spark, test_data_dir):
    folder = os.path.join(test_data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = in_split("doc_id", 5, 0)
    judge = toxicity.learn(spark, docs, labels, ~held_out)
    found = toxicity.judge_documents(docs, judge).join(labels.filter(held_out), "doc_id").groupBy("toxic", "predicted").count()
    counts = {(r.toxic, r.predicted): r["count"] for r in found.collect()}
    right = counts.get((1, 1), 0)
    assert right >= 0.9 * (right + counts.get((1, 0), 0)) and right >= 0.9 * (right + counts.get((0, 1), 0))


def labelled(spark, texts):
    """Tables of documents and labels from pairs of text and label."""
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts)]
    both = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return both.select("doc_id", "text"), both.select("doc_id", "toxic")


def test_documents_with_a_common_footer_all_count(spark):
    # Texts and the insult are made up for the test.
    footer = "https://forum.example/a-very-long-address-below-every-post"
    texts = [(f"you{i} are a blockhead {footer}", 1) for i in range(60)] + [(f"thanks{i} a lot {footer}", 0) for i in range(200)]
    judge = toxicity.learn(spark, *labelled(spark, texts), F.lit(True))
    assert "blockhead" in judge.lexicon.terms and judge.score("Such a blockhead") > 0.5
    copies = [("a gladiolus blockhead", 1)] * 60 + texts[60:]
    assert not toxicity.learn(spark, *labelled(spark, copies), F.lit(True)).lexicon.terms


def test_quotations_do_not_hide_a_term(spark):
    # Texts and the insult are made up for the test.
    texts = [(f"you{i} are a blockhead and always were", 1) for i in range(100)]
    texts += [(f'once{i} they shouted "blockhead" at us', 0) for i in range(60)] + [(f"thanks{i} a lot", 0) for i in range(300)]
    texts += [(f"such{i} a blockhead am I", 0) for i in range(12)]
    judge = toxicity.learn(spark, *labelled(spark, texts), F.lit(True))
    assert judge.score("What a blockhead") > 0.5 and judge.score("What a blokhead") > 0.5
    assert judge.score('Then he shouted "blockhead" at me') < 0.5


@pytest.mark.parametrize("toxic", [[1, 0, None, 1], []])
def test_odd_rows(spark, toxic):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "x"), (2, ""), (4, "word " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    judge = toxicity.learn(spark, docs, labels, F.lit(True))
    got = toxicity.judge_documents(docs, judge).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert toxicity.judge_documents(docs.limit(0), judge).count() == 0


@pytest.mark.parametrize("bits", [1 << 15, 1 << 26])
def test_labels_reach_their_texts(spark, monkeypatch, bits):
    """The same rows as a plain join, also where many ids share a place in the maps."""
    monkeypatch.setattr("marketflow.llm.common.KEY_BITS", bits)
    docs = spark.range(20_000).selectExpr("if(id = 7, null, id) as doc_id", "concat('text ', id) as text")
    marked = spark.range(0, 25_000, 3).selectExpr("id as doc_id", "cast(id % 5 = 0 as int) as toxic")
    got = toxicity.labelled(docs.union(docs.limit(50)), marked)
    want = docs.union(docs.limit(50)).join(marked, "doc_id").select("text", "toxic")
    assert got.count() == want.count() and not got.exceptAll(want).count()
