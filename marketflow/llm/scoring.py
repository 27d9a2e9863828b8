"""Score documents with language models learned from the corpus.

Texts are words split at white space, ASCII letters lower-cased, and one end.
Word counts come from all training documents and give the base score, a
smoothed unigram model.  So do the counts of neighbouring subwords, within and
across words, that a causal self-attention model starts from.  The model is then
trained in numpy: a few documents set it on its way, then every partition trains
it on each subword of all its training texts.  It scores every text in
overlapping context windows.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.attention import WINDOW, Model
from marketflow.llm.common import saved
from marketflow.llm.tokens import default_tokenizer, word_encoder

#: Subword ids that the model tells apart.
KNOWN_IDS = 2048
#: Ids of the vocabulary, over which the chance of an unseen one is spread.
VOCABULARY = 49_408
#: Weight of the unigram distribution in a bigram's estimate, in tokens.
SMOOTHING = 5.0
#: Documents, and windows of each at most, that set the attention on its way.
TRAIN_DOCS = 3_000
TRAIN_WINDOWS = 12
#: Then partitions train on all their texts, in smaller steps.
LATER_RATE = 0.001
#: Windows that a partition trains on together.
HELD_WINDOWS = 20_000
#: Frequent words, whose counts every task has at hand; the others are joined.
FREQUENT_WORDS = 200_000
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000
#: Subwords that are scored together.
HELD_IDS = 1 << 17
#: Subwords that a task holds before it counts their pairs.
HELD_PAIRS = 1 << 21


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts; the empty word counts the texts' ends."""

    def table(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update((text.as_py() or b"").lower().split())
                counts[b""] += 1
                if len(counts) > HELD_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def subword_pairs(encoded: DataFrame) -> DataFrame:
    """``(a, b, n)``: how often subword b follows a in texts given as ``ids``; -1 stands for a text's start and end."""

    def counted(lines: list[np.ndarray]) -> pa.RecordBatch:
        line = np.concatenate([np.empty(0, np.int64), *lines]).astype(np.int64)
        before = np.r_[-1, line[:-1]][: len(line)]
        code, n = np.unique((before + 1) << 32 | (line + 1), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array((code >> 32) - 1), pa.array((code & 0xFFFFFFFF) - 1), pa.array(n)], ["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([-1])
        lines: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for ids in batch["ids"]:
                lines += (np.frombuffer(ids.as_py(), "<u4"), end)
                held += len(lines[-2]) + 1
                if held > HELD_PAIRS:
                    yield counted(lines)
                    lines, held = [], 0
        yield counted(lines)

    return encoded.select("ids").mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


class Scorer:
    """The model with the numbers that its ids have in the vocabulary."""

    def __init__(self, pairs: DataFrame, texts: int):
        """``pairs`` is what ``subword_pairs`` gives, ``texts`` the number of training texts."""
        by_id = pairs.filter("b >= 0").groupBy("b").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "b").toArrow()
        ids, n = by_id["b"].to_numpy(), by_id["n"].to_numpy().astype(float)
        known = ids[:KNOWN_IDS]
        self.other, self.end, self.start = len(known), len(known) + 1, len(known) + 2
        self.number = np.full(max([VOCABULARY, *ids + 1]), self.other)
        self.number[known] = np.arange(len(known))
        rest = np.ones(len(self.number))
        rest[ids] += n
        rest[known] = 1  # never asked for
        self.log_rest = np.log(rest / (rest.sum() - len(known)))
        frequency = np.r_[n[:KNOWN_IDS], n[KNOWN_IDS:].sum() + 1, texts + 1]

        among = [int(i) for i in known]
        kept = pairs.withColumns({c: F.when(F.col(c).isin(among) | (F.col(c) < 0), F.col(c)).otherwise(VOCABULARY) for c in ("a", "b")})
        found = kept.groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()  # at most the square of KNOWN_IDS
        number = np.r_[self.number, np.full(2, self.other)]
        a, b, n = (found[c].to_numpy() for c in ("a", "b", "n"))
        following = np.zeros((self.start + 1, self.end + 1))
        np.add.at(following, (np.where(a < 0, self.start, number[a]), np.where(b < 0, self.end, number[b])), n)
        following += SMOOTHING * frequency / frequency.sum()
        self.model = Model.of_bigrams(following / following.sum(axis=1, keepdims=True), frequency)

    def numbers(self, ids: bytes) -> tuple[np.ndarray, float]:
        """The model's ids of a text, and the log of the chance of those it doesn't tell apart."""
        real = np.frombuffer(ids, "<u4")
        own = self.number[real]
        return own, float(self.log_rest[real[own == self.other]].sum())

    def train(self, texts: list[bytes]) -> None:
        """Train the attention on up to ``TRAIN_WINDOWS`` windows of each text."""
        rng = np.random.default_rng(7)
        self._train([w for ids in texts for w in self._windows(ids, rng, TRAIN_WINDOWS)])

    def _windows(self, ids: bytes, rng: np.random.Generator, most: int) -> Iterator[np.ndarray]:
        line = np.r_[self.start, self.numbers(ids)[0], self.end]
        for at in rng.permutation(max(1, len(line) - WINDOW))[:most]:
            part = line[at : at + WINDOW + 1]
            yield np.r_[part, np.full(WINDOW + 1 - len(part), -1)]

    def _train(self, windows: list[np.ndarray]) -> None:
        if windows:
            both = np.array(windows)
            self.model.train(np.maximum(both[:, :-1], 0), both[:, 1:])

    def _whole(self, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Windows with each of a text's ids once, and the ids after them; -1 stands for none."""
        own = self.numbers(ids)[0]
        line = np.full((len(own) // WINDOW + 1) * WINDOW + 1, -1)
        line[0], line[1 : len(own) + 1], line[len(own) + 1] = self.start, own, self.end
        return np.maximum(line[:-1], 0).reshape(-1, WINDOW), line[1:].reshape(-1, WINDOW)

    def train_everywhere(self, encoded: DataFrame) -> None:
        """Train on in each partition, on every subword of its texts, and average the weights."""
        shared = encoded.sparkSession.sparkContext.broadcast(self)  # the square of KNOWN_IDS at most

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = copy.deepcopy(shared.value.model)
            windows: list[tuple[np.ndarray, np.ndarray]] = []
            held = total = 0
            for ids in (ids for batch in batches for ids in batch["ids"]):
                windows.append(shared.value._whole(ids.as_py()))
                held += len(windows[-1][0])
                if held > HELD_WINDOWS:
                    model.train(*map(np.concatenate, zip(*windows)), rounds=1, rate=LATER_RATE)
                    windows, held, total = [], 0, total + held
            if windows:
                model.train(*map(np.concatenate, zip(*windows)), rounds=1, rate=LATER_RATE)
                total += held
            if total:
                weights = np.concatenate([w.ravel() for w in model.weights.values()]).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(weights))), pa.array(weights * total), pa.array(np.full(len(weights), total))], ["at", "w", "n"]
                )

        found = encoded.select("ids").mapInArrow(run, "at long, w double, n long").groupBy("at").agg((F.sum("w") / F.sum("n")).alias("w"))
        mean = found.orderBy("at").toArrow()["w"].to_numpy()  # one row per weight
        if len(mean):
            at = 0
            for k, w in self.model.weights.items():
                self.model.weights[k] = mean[at : at + w.size].reshape(w.shape).astype(np.float32)
                at += w.size


def score_documents(spark: SparkSession, docs: DataFrame, use: Column, tokenizer: str | None = None) -> DataFrame:
    """One row per document, with models learned from the documents that ``use`` picks.

    Columns: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    Scores are log10 probabilities.  A null text counts as empty: only its end
    is scored.
    """
    tokenizer = tokenizer or default_tokenizer()
    learned = docs.filter(use)
    counts = saved(spark, word_counts(learned))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    logs = np.log10(frequent["n"].to_numpy() + 1.0)
    at_hand = dict(zip(frequent["word"].to_pylist(), logs.tolist()))
    texts = counts.filter(F.col("word") == F.lit(b"")).select("n").first()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_hand = shared_words.value
        encoder = word_encoder(tokenizer)
        row = TaskContext.get().partitionId() << 40
        types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.binary()]
        names = ["row", "doc_id", "learn", "n_tokens", "n_known", "base", "rare", "ids"]
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, learn, text in zip(batch["doc_id"].to_pylist(), batch["learn"].to_pylist(), batch["text"]):
                words = (text.as_py() or b"").lower().split()
                known = [at_hand.get(w) for w in words]
                rare = [w for w, k in zip(words, known) if k is None]
                known = [k for k in known if k is not None] + [at_hand.get(b"", 0.0)]
                rows.append((row, doc_id, learn, len(words) + 1, len(known) - (b"" not in at_hand), sum(known), rare, encoder.encode(words)))
                row += 1
                held += len(words)
                if held > HELD_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    shared_words = spark.sparkContext.broadcast(at_hand)  # FREQUENT_WORDS at most
    given = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(use, F.lit(False)).alias("learn"), F.col("text").cast("binary").alias("text")
    )
    # Texts are encoded once; learning and scoring read their ids.
    encoded = saved(spark, given.mapInArrow(
        encode, "row long, doc_id long, learn boolean, n_tokens long, n_known long, base double, rare array<binary>, ids binary"))
    training = encoded.filter("learn")
    scorer = Scorer(saved(spark, subword_pairs(training)), texts[0] if texts else 0)

    # A few documents set the attention on its way; then it learns from all training texts.
    share = F.lit(min(1.0, TRAIN_DOCS / max(1, texts[0] if texts else 1)) * (1 << 20))
    sample = training.filter(F.pmod(F.xxhash64("doc_id", F.lit("attention sample")), F.lit(1 << 20)) < share)
    stretch = F.expr(f"substring(ids, 1 + 4 * pmod(xxhash64(doc_id), greatest(1, length(ids) div 4 - {12 * WINDOW})), {48 * WINDOW})")
    scorer.train(sorted(sample.select(stretch.cast("binary").alias("ids")).toArrow()["ids"].to_pylist()))
    scorer.train_everywhere(training)
    shared = spark.sparkContext.broadcast(scorer)  # the square of KNOWN_IDS at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        for batch in batches:
            logs: list[np.ndarray] = []
            texts: list[tuple[np.ndarray, float]] = []
            held = 0
            for ids in batch["ids"]:
                texts.append(scorer.numbers(ids.as_py()))
                held += len(texts[-1][0])
                if held > HELD_IDS:
                    logs.append(scored(scorer, texts))
                    texts, held = [], 0
            if texts:
                logs.append(scored(scorer, texts))
            score = pa.array(np.concatenate([np.empty(0), *logs]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], score], [*batch.schema.names[:-1], "score"])

    def scored(scorer: Scorer, texts: list[tuple[np.ndarray, float]]) -> np.ndarray:
        ids, unknown = zip(*texts)
        return (scorer.model.score(ids, scorer.start, scorer.end) + np.array(unknown)) / np.log(10)

    found = encoded.select("row", "doc_id", "n_tokens", "n_known", "base", "ids").mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_known long, base double, score double")
    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .groupBy("word", "row").agg(F.count("*").alias("times"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_base"))
    )
    none = F.lit(0)
    return found.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", none)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", none) - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        "score",
    )
