"""Language identification with bit-sliced Bloom filters of letter n-grams.

One table holds the Bloom filters of all languages side by side: every slot has
one bit per language.  Combining an n-gram's slots by AND gives the languages
that contain it, all at once.  A text's n-grams are looked up and counted per
language, the counts are corrected for the filters' false positives, and the
language with the highest corrected count wins.

The filters are learned from a bounded sample of labelled documents; every
document's whole text is then classified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from marketflow.llm.common import saved

NGRAM = 4
HASHES = 3
#: Slots of the filters, each with one bit per language.
SLOTS = 1 << 21
#: About so many labelled documents of each language are learned from.
TRAIN_DOCS = 4_000
#: N-grams that a language's filter takes at most, the most frequent first.
TRAIN_NGRAMS = 60_000
#: A language contains an n-gram if its share there is at least so much of its highest share in any language.
RELATIVE_SHARE = 0.3
#: Characters that are looked up at a time.
CHUNK = 1 << 18
#: N-grams that a task holds before it counts them.
HELD_NGRAMS = 1 << 22
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(text: str) -> Iterator[np.ndarray]:
    """64-bit codes of the n-grams of a text's lower-cased words, word ends included."""
    for at in range(0, len(text), CHUNK):
        part = text[max(0, at - NGRAM + 1) : at + CHUNK].lower()
        end = " " * (NGRAM - 1) if at + CHUNK >= len(text) else " "  # so that the last letters begin an n-gram too
        points = np.frombuffer(f" {part}{end}".encode("utf-32-le", "surrogatepass"), dtype="<u4")
        letter = _letters()[points]
        code = np.where(letter, points, 0).astype(np.uint64)
        n = len(code) - NGRAM + 1
        mixed = np.zeros(n, dtype=np.uint64)
        for i in range(NGRAM):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + code[i : i + n]
        yield _spread(mixed[letter[1 : n + 1]])


def _spread(code: np.ndarray) -> np.ndarray:
    code = (code ^ (code >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return code ^ (code >> np.uint64(29))


def _slots(code: np.ndarray, slots: int) -> list[np.ndarray]:
    step = (code >> np.uint64(32)) | np.uint64(1)
    return [((code + step * np.uint64(i)) % np.uint64(slots)).astype(np.int64) for i in range(HASHES)]


@dataclass
class Filters:
    """Bloom filters of all languages, and each one's rate of false positives."""

    languages: list[str]
    bits: np.ndarray  # slots x bytes, one bit per language
    false_rate: np.ndarray

    @classmethod
    def of(cls, found: dict[str, np.ndarray], slots: int = SLOTS) -> Filters:
        languages = sorted(found)
        bits = np.zeros((slots, max(1, -(-len(languages) // 8))), dtype=np.uint8)
        fill = np.zeros(len(languages))
        for i, language in enumerate(languages):
            for at in _slots(found[language], slots):
                bits[at, i // 8] |= np.uint8(1 << i % 8)
            fill[i] = np.count_nonzero(bits[:, i // 8] & (1 << i % 8)) / slots
        return cls(languages, bits, fill**HASHES)

    def decide(self, text: str | None) -> tuple[str | None, float]:
        """The language and its share of the n-grams, from 0 to 1; no language if letters are there but can't be told."""
        hits, total = np.zeros(8 * self.bits.shape[1]), 0
        for code in ngrams(text or ""):
            first, *others = _slots(code, len(self.bits))
            mask = self.bits[first]
            for at in others:
                mask &= self.bits[at]
            for byte in range(mask.shape[1]):
                seen = np.bincount(mask[:, byte], minlength=256)
                hits[8 * byte : 8 * byte + 8] += seen @ _BIT_OF_BYTE
            total += len(code)
        if not total or not self.languages:
            return None if any(map(str.isalpha, text or "")) else UNKNOWN, 0.0
        share = (hits[: len(self.languages)] / total - self.false_rate) / (1 - self.false_rate)
        best = int(np.argmax(share))
        return self.languages[best], float(np.clip(share[best], 0, 1))


_BIT_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def learn(spark: SparkSession, docs: DataFrame, use: Column) -> Filters:
    """Filters from the documents that ``use`` picks and that have a text and a language."""
    labelled = docs.filter(use & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Filters.of({})
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, TRAIN_DOCS / n))))
    picked = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def counted(language: str, codes: list[np.ndarray]) -> pa.RecordBatch:
        code, n = np.unique(np.concatenate(codes), return_counts=True)
        columns = [pa.array([language] * len(code), pa.string()), pa.array(code.view(np.int64)), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "code", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for codes in ngrams(text.as_py()):
                    held.setdefault(language, []).append(codes)
                    size += len(codes)
                if size > HELD_NGRAMS:
                    yield from (counted(*x) for x in held.items())
                    held, size = {}, 0
        yield from (counted(*x) for x in held.items())

    counts = labelled.filter(picked).select("lang", "text").mapInArrow(count, "lang string, code long, n long")
    counts = saved(spark, counts.groupBy("lang", "code").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    often = (
        counts.join(totals, "lang")
        .withColumn("share", F.col("n") / F.col("total"))
        .withColumn("top", F.max("share").over(Window.partitionBy("code")))
        .filter((F.col("share") >= RELATIVE_SHARE * F.col("top")) & (F.col("n") > 1))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= TRAIN_NGRAMS)
        .select("lang", "code")
    ).toArrow()
    language, code = np.array(often["lang"].to_pylist(), dtype=object), often["code"].to_numpy().view(np.uint64)
    return Filters.of({k: code[language == k] for k in sizes})


def identify(docs: DataFrame, filters: Filters, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document, ``lang_pred`` and ``score``.

    ``und`` with score 0 stands for a null text or one without letters, null
    with score 0 for letters whose language can't be told, as when none was learned.
    """
    given = docs.select(*keep, F.col("text").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # fixed size: SLOTS times a bit per language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.decide(t.as_py()) for t in batch.columns[-1]]
            language, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(language, pa.string()), pa.array(score, pa.float64())],
                [*batch.schema.names[:-1], "lang_pred", "score"],
            )

    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return given.mapInArrow(run, StructType(given.schema.fields[:-1] + added))
