"""Remove passages that repeat across documents, by windows of three sentences.

Sentences end at a line's end too, and blank lines don't count.  Every three
consecutive sentences of a document form a window, and so do one or two that
have ``LONG`` words; windows overlap.  Of a window that occurs more than once,
the first occurrence stays (smallest identifier, then position) and the
sentences of all later ones go.  Overlapping windows cover a passage of any
length, wherever in a line it starts or ends.  Only hashes of windows are
compared across documents; copies meet as partial minima, so a passage in every
document loads no single task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from marketflow.llm.common import saved, saved_compressed, with_hint

SENTENCES = 3
#: Words that make a window of fewer sentences.
LONG = 50
#: Windows that a task holds before it passes them on.
HELD_WINDOWS = 100_000
#: The end of a sentence with the white space after it.
END = re.compile(r"""[.!?…]["'”’»)\]]*\s+|[。！？][”’」』）]*\s*""")


def sentences(text: str | None) -> list[tuple[int, str]]:
    """The sentences of a text that aren't blank, each with the place of its line."""
    found = []
    for place, line in enumerate((text or "").split("\n")):
        at = 0
        for stop in (*(m.end() for m in END.finditer(line)), len(line)):
            if line[at:stop].strip():
                found.append((place, line[at:stop]))
            at = stop
    return found


def without(text: str, gone: set[int]) -> tuple[str, list[int]]:
    """The text without some of its sentences, and the places of the lines that nothing is left of."""
    lines = text.split("\n")
    left: dict[int, list[str]] = {}
    cut = set()
    for i, (place, sentence) in enumerate(sentences(text)):
        kept = left.setdefault(place, [])
        if i in gone:
            cut.add(place)
        else:
            kept.append(sentence)
    removed = sorted(place for place in cut if not left[place])
    for place in cut:
        lines[place] = "".join(left[place]).rstrip()
    return "\n".join(x for i, x in enumerate(lines) if i not in cut or left[i]), removed


def windows(docs: DataFrame) -> DataFrame:
    """``(id, body, at, size, window)``: a 128-bit hash of each window of ``size`` sentences from ``at`` on."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 5
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "body", "at", "size", "window"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, body, text in zip(batch["id"].to_pylist(), batch["body"].to_pylist(), batch["text"]):
                own = [x.strip() for _, x in sentences(text.as_py())]
                hashes = [xxhash.xxh3_128_digest(x.encode("utf-8", "replace")) for x in own]
                until = [0, *accumulate(len(x.split()) for x in own)]
                for at in range(len(own)):
                    for size in range(1, min(SENTENCES, len(own) - at) + 1):
                        if size == SENTENCES or until[at + size] - until[at] >= LONG:
                            rows.append((doc_id, body, at, size, xxhash.xxh3_128_digest(b"".join(hashes[at : at + size]))))
                    if len(rows) >= HELD_WINDOWS:
                        yield table(rows)
                        rows = []
        yield table(rows)

    return docs.select("id", "body", "text").mapInArrow(run, "id long, body long, at int, size int, window binary")


def without_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document with its ``text`` cleaned, ``removed`` and ``n_lines``.

    ``removed`` lists the places of the lines that are gone, from 0, of
    ``n_lines`` in all; a line that keeps some of its sentences isn't among
    them.  Texts without a window stay as they are, null too.
    Rows that repeat both identifier and text count as one document; a null
    identifier comes first.  The other columns stay, except those two names.
    """
    columns = [c for c in docs.columns if c not in ("removed", "n_lines")]
    keyed = docs.select(
        *(F.col(c).alias(f"_{c}") for c in columns if c != "text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64("text").alias("body"),
        "text",
    )
    found = saved_compressed(spark, windows(keyed), "windows")
    place = F.struct("id", "body", "at")
    # Both sides of each join are saved tables, so that Spark can split a common passage's rows over tasks.
    repeated = saved(spark, found.groupBy("window").count().filter("count > 1").select("window"))
    likely = with_hint(found, "likely", ["window"], repeated).filter("likely").drop("likely")
    again = saved(spark, likely.join(repeated.hint("shuffle_hash"), "window", "left_semi"))
    first = saved(spark, again.groupBy("window").agg(F.min(place).alias("first")))
    later = again.join(first, "window").filter(place != F.col("first"))
    # Where a passage overlaps its own first occurrence, the sentences of that one stay.
    own = (F.col("first.id") == F.col("id")) & (F.col("first.body") == F.col("body"))
    gone = F.sequence(F.when(own, F.greatest("at", F.col("first.at") + F.col("size"))).otherwise(F.col("at")), F.col("at") + F.col("size") - 1)
    spans = saved(spark, later.groupBy("id", "body").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(gone)))).alias("gone")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, sizes = [], [], []
            for text, gone in zip(batch["text"], batch["gone"].to_pylist()):
                text = text.as_py()
                cleaned, places = without(text, set(gone)) if gone else (text, [])
                texts.append(cleaned)
                removed.append(places)
                sizes.append(0 if text is None else text.count("\n") + 1)
            arrays = [pa.array(texts, pa.string()) if c == "text" else batch[f"_{c}"] for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(removed, pa.list_(pa.int32())), pa.array(sizes, pa.int32())], [*columns, "removed", "n_lines"]
            )

    schema = docs.select(columns).schema.add("removed", ArrayType(IntegerType())).add("n_lines", IntegerType())
    # Texts that lose nothing stay where they are.
    loses = with_hint(keyed, "loses", ["id", "body"], spans)
    cut = loses.filter("loses").drop("loses").join(spans, ["id", "body"], "left")
    whole = loses.filter("not loses").drop("loses").withColumn("gone", F.lit(None).cast("array<int>"))
    return cut.unionByName(whole).mapInArrow(run, schema)
