"""Language model scores: slopes, window scoring, probabilities and plain unigram sums."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketflow.llm import attention, scoring
from marketflow.llm.common import in_split
from marketflow.llm.tokens import default_tokenizer, word_encoder


def small_model(ids=9):
    rng = np.random.default_rng(2)
    following = rng.random((ids + 1, ids)) + 0.05
    model = attention.Model.of_bigrams(following / following.sum(axis=1, keepdims=True), np.arange(ids))
    for k, v in model.weights.items():
        model.weights[k] = v + rng.standard_normal(v.shape).astype(np.float32) * 0.2
    return model


def plain_log(model, line, i):
    """Log probabilities of all ids after position i, by hand in double precision."""
    w = {k: v.astype(float) for k, v in model.weights.items()}
    x = w["token"][line]
    s = np.array([x[i] @ w["match"] @ x[j] + w["place"][i, j] for j in range(i + 1)])
    a = np.exp(s - s.max())
    h = (a / a.sum()) @ x[: i + 1]
    logits = np.r_[x[i], h] @ w["out"] + model.log_class[line[i]]
    classes = np.exp(logits) / np.exp(logits).sum()
    return np.log(classes[model.class_of]) + model.log_next[line[i]]


def test_probabilities_sum_to_one_and_scores_match():
    model = small_model()
    text = np.array([1, 4, 2, 2, 7, 0, 3])
    line = np.r_[9, text]
    logs = [plain_log(model, line, i) for i in range(len(line))]
    assert np.allclose([np.exp(p).sum() for p in logs], 1, atol=1e-4)
    want = sum(p[t] for p, t in zip(logs, [*text, 8]))
    got = model.score([text, text[:0], text], 9, 8)
    assert got[0] == pytest.approx(want, abs=1e-3) and got[2] == pytest.approx(want, abs=1e-3)


@pytest.mark.parametrize("length", [0, 62, 63, 64, 110, 111, 112, 500])
def test_every_token_is_scored_once(length):
    following = np.full((4, 3), 1 / 3)
    model = attention.Model.of_bigrams(following, np.ones(3))
    got = model.score([np.zeros(length, dtype=int), np.zeros(5, dtype=int)], 3, 2)
    assert got == pytest.approx([(length + 1) * math.log(1 / 3), 6 * math.log(1 / 3)], rel=1e-4)


def test_slopes_match_differences():
    model = small_model()
    rng = np.random.default_rng(3)
    ids, after = rng.integers(0, 9, (2, attention.WINDOW)), rng.integers(-1, 9, (2, attention.WINDOW))
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def loss():
        x, _, _, h = model.attend(ids)
        logs = model.log_classes(ids.ravel(), np.concatenate([x, h], axis=2).reshape(-1, 2 * attention.WIDTH))
        real = np.flatnonzero(after.ravel() >= 0)
        return -logs[real, model.class_of[after.ravel()[real]]].mean()

    slopes = model._slopes(ids, after)
    for name, at in (("token", (4, 3)), ("place", (9, 2)), ("match", (1, 5)), ("out", (20, 6))):
        w = model.weights[name]
        w[at] += 1e-4
        up = loss()
        w[at] -= 2e-4
        assert (up - loss()) / 2e-4 == pytest.approx(slopes[name][at], rel=0.02, abs=1e-6)
        w[at] += 1e-4


def test_base_score_is_the_smoothed_unigram_sum(spark, test_data_dir, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 50)
    docs = spark.read.parquet(os.path.join(test_data_dir, "odd", "documents.parquet"))
    held_out = in_split("doc_id", 7, 2)
    out = {r.doc_id: r for r in docs.select("doc_id", held_out.alias("out"), "text").collect()}
    words = {i: (r.text or "").encode().lower().split() + [None] for i, r in out.items()}
    counts = Counter(w for i, ws in words.items() if not out[i].out for w in ws)
    total = sum(counts.values())
    got = scoring.score_documents(spark, docs, ~held_out).collect()
    assert len(got) == len(out)
    for r in got:
        ws = words[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_attention_learns_more_than_bigrams(spark, test_data_dir):
    docs = spark.read.parquet(os.path.join(test_data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text")
    held_out = in_split("doc_id", 7, 2)
    encoder = word_encoder(default_tokenizer())
    rows = [(encoder.encode(r.text.encode().lower().split()),) for r in docs.filter(~held_out).collect()]
    encoded = spark.createDataFrame(rows, "ids binary")
    pairs = scoring.subword_pairs(encoded).cache()
    ids = lambda df: [encoder.encode(r.text.encode().lower().split()) for r in df.orderBy("doc_id").limit(400).collect()]
    scorer = scoring.Scorer(pairs, 850)
    unseen = [scorer.numbers(i)[0] for i in ids(docs.filter(held_out))]
    before = scorer.model.score(unseen, scorer.start, scorer.end).sum()
    scorer.train(ids(docs.filter(~held_out)))
    sampled = scorer.model.score(unseen, scorer.start, scorer.end).sum()
    assert sampled > 0.97 * before
    scorer.train_everywhere(encoded)
    after = scorer.model.score(unseen, scorer.start, scorer.end).sum()
    assert after != sampled and after > 0.97 * before


def test_attention_trains_on_every_text(spark):
    texts = [np.array([3 * i, 3 * i + 1, 3 * i + 2], "<u4").tobytes() for i in range(40)]
    encoded = spark.createDataFrame([(t,) for t in texts], "ids binary").repartition(3)
    scorer = scoring.Scorer(scoring.subword_pairs(encoded), len(texts))
    weights = scorer.model.weights
    weights["out"] += np.random.default_rng(4).standard_normal(weights["out"].shape).astype(np.float32)
    before = weights["token"].copy()
    scorer.train_everywhere(encoded)
    moved = (scorer.model.weights["token"] != before).any(axis=1)
    assert moved[np.concatenate([scorer.numbers(t)[0] for t in texts])].all()


@pytest.mark.parametrize("length", [0, 1, 62, 63, 64, 127, 128, 500])
def test_training_windows_hold_every_subword_once(spark, length):
    text = np.arange(length, dtype="<u4") % 7
    pairs = spark.createDataFrame([(-1, i, 1) for i in range(7)], "a long, b long, n long")
    scorer = scoring.Scorer(pairs, 1)
    ids, after = scorer._whole(text.tobytes())
    own = scorer.numbers(text.tobytes())[0]
    assert after[after >= 0].tolist() == [*own, scorer.end]
    assert ids[after >= 0].tolist() == [scorer.start, *own]


def test_neighbours_across_words_are_learned_from_all_texts(spark, monkeypatch):
    monkeypatch.setattr(scoring, "TRAIN_DOCS", 0)
    rows = [(i, "red apple" if i % 2 else "green pear") for i in range(400)] + [(400, "red apple"), (401, "red pear")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in scoring.score_documents(spark, docs, F.col("doc_id") < 400).collect()}
    assert got[400] > got[401] + 1


def test_odd_rows_and_no_training_rows(spark):
    rows = [(1, None), (1, ""), (None, "a b"), (2, "word " * 3000), (2, "word " * 3000)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, score int")
    for use in (F.lit(True), F.lit(False)):
        got = scoring.score_documents(spark, docs, use).collect()
        assert sorted(r.n_tokens for r in got) == [1, 1, 3, 3001, 3001]
        assert all(r.score < 0 and math.isfinite(r.score) and r.base_score <= 0 for r in got)
    assert scoring.score_documents(spark, docs.limit(0), F.lit(True)).count() == 0
