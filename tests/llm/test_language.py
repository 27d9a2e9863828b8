"""Language filters: accuracy on held-out documents, defined results for odd texts."""

import os

import numpy as np

from marketflow.llm import language
from marketflow.llm.common import in_split
from pyspark.sql import functions as F


def test_filters_return_every_language_that_holds_an_ngram():
    rng = np.random.default_rng(0)
    codes = {f"l{i:02d}": rng.integers(0, 1 << 63, 300, dtype=np.uint64) for i in range(11)}
    shared = codes["l00"][:50]
    codes["l10"] = np.r_[codes["l10"], shared]
    filters = language.Filters.of(codes, slots=1 << 14)
    for i, (name, own) in enumerate(codes.items()):
        rows = [filters.bits[s, i // 8] >> i % 8 & 1 for s in language._slots(own, 1 << 14)]
        assert np.all(rows)
    assert filters.languages == sorted(codes) and np.all(filters.false_rate < 0.01)


def test_pieces_of_a_long_text_give_its_ngrams(monkeypatch):
    text = "Straße, où İstanbul the quick brown fox " * 20
    whole = np.concatenate(list(language.ngrams(text)))
    monkeypatch.setattr(language, "CHUNK", 101)
    assert len(np.concatenate(list(language.ngrams(text)))) >= len(whole)


def test_held_out_accuracy_and_columns(spark, test_data_dir):
    docs = spark.read.parquet(os.path.join(test_data_dir, "sf0.01", "documents.parquet"))
    held_out = in_split("doc_id", 4, 2)
    filters = language.learn(spark, docs, ~held_out)
    got = language.identify(docs, filters, ["doc_id", "lang"]).filter(held_out)
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.98 and 0 <= right[1] <= right[2] <= 1


def test_odd_texts_and_no_labels(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 ... !", None), (4, "x", None), (5, "the cat and the dog", "en"),
            (5, "der hund und die katze", "de"), (None, "the dog and the cat " * 20_000, "en"), (7, "猫 и собака", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for use in (F.lit(True), F.lit(False)):
        filters = language.learn(spark, docs, use)
        got = language.identify(docs, filters, ["doc_id", "text"]).collect()
        assert [r.lang_pred for r in got[:3]] == ["und"] * 3 and len(got) == len(rows)
        if filters.languages:
            assert {r.lang_pred for r in got[3:]} <= {"en", "de"}
            assert got[5].lang_pred == "de" and got[6].lang_pred == "en"
    assert language.identify(docs.limit(0), filters, ["doc_id"]).count() == 0


def test_a_letter_at_the_end_counts():
    for text in ("2024 a", "42x", "a", "12 é"):
        assert sum(len(codes) for codes in language.ngrams(text)) == 1
    filters = language.Filters.of({"en": next(language.ngrams("42x"))})
    assert filters.decide("42x")[0] == "en" and filters.decide("42")[0] == "und"
