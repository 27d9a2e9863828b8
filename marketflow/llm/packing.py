"""Pack documents into as few training sequences of fixed length as possible.

Documents are tokenized, closed with an end token and, only if longer than a
sequence, cut into pieces.  Pieces of one length are alike, so packing needs
no more than the number of pieces of each length: a table as long as a
sequence, whatever the input's size.  Bin completion searches on that table.
It takes the longest piece left, lists fillings for the room beside it that no
other filling dominates, and uses one for as many sequences as there are pieces
for.  The first descent takes the best fit every time and is the first
solution; the search then goes back and prunes whatever wastes too much to beat
the best solution so far.  Pieces find their places by their rank among those
of their length.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import bucket_sums, saved, with_total_before
from marketflow.llm.tokens import default_tokenizer, word_encoder

SEQUENCE = 2048
END = 0
#: Steps in search of fillings beside one piece, and of sequences in all.
FILLING_STEPS = 3_000
SEARCH_STEPS = 20_000
#: Fillings tried beside one piece.
FILLINGS = 3
#: The pieces of one length are ranked in so many parts.
BUCKETS = 256

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: ``doc_id, piece, start, length, ids_crc32``, and ``ids`` if asked for."""
    width = 4 * sequence
    end = np.array([END], dtype="<u4").tobytes()
    schema = PIECES + ", ids binary" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode((text.as_py() or b"").split()) + end
                for i in range(0, len(ids), width):
                    part = ids[i : i + width]
                    rows.append((doc_id, i // width, i // 4, len(part) // 4, zlib.crc32(part), part)[: 5 + keep_ids])
            columns = zip(*rows) if rows else [()] * (5 + keep_ids)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, names[: len(arrays)])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, schema)


class Supply:
    """How many pieces of each length are left."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter(counts)
        self.lengths = sorted(n for n, c in counts.items() if c)
        self.tokens = sum(n * c for n, c in counts.items())

    def use(self, filling: Counter, times: int) -> None:
        """Take the pieces of so many sequences; a negative number gives them back."""
        for n, c in filling.items():
            before = self.counts[n]
            self.counts[n] = after = before - c * times
            self.tokens -= n * c * times
            if before and not after:
                del self.lengths[bisect_left(self.lengths, n)]
            elif after and not before:
                insort(self.lengths, n)


def exact_fillings(supply: Supply, sequence: int) -> list[Counter]:
    """Fillings that leave no room, of the longest piece and one or two others, long ones first."""
    longest, found = supply.lengths[-1], []
    room = sequence - longest
    for n in reversed(supply.lengths[: bisect_right(supply.lengths, room)]):
        if 2 * n < room or len(found) == FILLINGS:
            break
        filling = Counter((longest, n, room - n) if n < room else (longest, n))
        if all(c <= supply.counts[m] for m, c in filling.items()):
            found.append(filling)
    return found


def fillings(supply: Supply, sequence: int) -> list[Counter]:
    """Undominated fillings of a sequence around the longest piece, the best fit first."""
    exact = exact_fillings(supply, sequence)
    if exact:
        return exact
    lengths, counts = supply.lengths, supply.counts
    longest = lengths[-1]
    found: list[tuple[int, tuple[int, ...]]] = []
    # Depth first, longest pieces first: the first leaf is the greedy best fit.
    todo = [((longest,), sequence - longest, longest)]
    for _ in range(FILLING_STEPS):
        if not todo:
            break
        chosen, room, most = todo.pop()
        at = bisect_right(lengths, min(room, most))
        options = [n for n in lengths[max(0, at - 4) : at] if chosen.count(n) < counts[n]]
        if not options:
            smaller = bisect_right(lengths, min(room, most)) - 5
            while smaller >= 0 and chosen.count(lengths[smaller]) >= counts[lengths[smaller]]:
                smaller -= 1
            if smaller >= 0:
                options = [lengths[smaller]]
        if options:
            todo += [((*chosen, n), room - n, n) for n in options]
            continue
        if len(found) < FILLINGS or room < found[-1][0]:
            if not _dominated(chosen, room, lengths, counts):
                found = sorted({*found, (room, chosen)}, key=lambda f: (f[0], [-n for n in f[1]]))[:FILLINGS]
        if found and found[0][0] == 0:
            break
    return [Counter(chosen) for _, chosen in found] or [Counter((longest,))]


def _dominated(chosen: tuple[int, ...], room: int, lengths: list[int], counts: Counter) -> bool:
    """Whether a longer piece that is left could take the place of one of the filling's."""
    for n in set(chosen[1:]):
        above = bisect_right(lengths, n)
        if above < len(lengths) and lengths[above] <= n + room and chosen.count(lengths[above]) < counts[lengths[above]]:
            return True
    return False


def complete_bins(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[Counter, int]]:
    """Fillings, each with the number of sequences it is used for, that hold all pieces."""
    supply = Supply(counts)
    least = math.ceil(supply.tokens / sequence)
    best: list[tuple[Counter, int]] = []
    fewest = math.inf
    path: list[tuple[Counter, int, list[Counter]]] = []
    used = steps = 0
    while True:
        hopeless = used + math.ceil(supply.tokens / sequence) >= fewest
        if not supply.lengths and used < fewest:
            best, fewest = [(f, t) for f, t, _ in path], used
        if fewest == least or steps >= SEARCH_STEPS and best:
            return best
        if supply.lengths and not hopeless:
            first, *others = fillings(supply, sequence)
        else:  # go back to the last piece beside which another filling is left to try
            others = []
            while path and not others:
                filling, times, others = path.pop()
                supply.use(filling, -times)
                used -= times
            if not others:
                return best
            first, *others = others
        times = min(supply.counts[n] // c for n, c in first.items())
        supply.use(first, times)
        used += times
        path.append((first, times, others))
        steps += 1


def places(plan: list[tuple[Counter, int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, pieces of this length in each, offset), sorted."""
    rows, taken, sequence = [], Counter(), 0
    for filling, times in plan:
        offset = 0
        for n, c in sorted(filling.items(), reverse=True):
            rows.append((n, taken[n], sequence, c, offset))
            taken[n] += c * times
            offset += n * c
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(
    spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, sequence: int = SEQUENCE, keep_ids: bool = False
) -> DataFrame:
    """One row per piece with its place: the columns of ``pieces``, ``sequence_id`` and ``offset``.

    An empty or null text is a document of one end token.  Repeated rows are
    packed as often as they occur.
    """
    cut = saved(spark, pieces(docs, tokenizer or default_tokenizer(), sequence, keep_ids))
    order, one = ["doc_id", "piece", "ids_crc32"], F.lit(1)
    sums = saved(spark, bucket_sums(cut, one, ["length"], order, BUCKETS))
    counts = {r["length"]: r["n"] for r in sums.groupBy("length").agg(F.sum("_sum").alias("n")).collect()}
    table = places(complete_bins(counts, sequence))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "_rank"))
            _, start, sequence_id, each, offset = table[np.searchsorted(first, length << 48 | rank, "right") - 1].T
            there = [sequence_id + (rank - start) // each, offset + (rank - start) % each * length]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, there)], [*batch.schema.names[:-1], "sequence_id", "offset"]
            )

    ranked = with_total_before(cut, "_rank", sums, one, ["length"], order, BUCKETS)
    schema = PIECES + ", ids binary" * keep_ids + ", sequence_id long, offset long"
    columns = [c.split()[0] for c in (PIECES + ", ids binary" * keep_ids).split(", ")]
    return ranked.select(*columns, F.col("_rank").cast("long").alias("_rank")).mapInArrow(run, schema)
