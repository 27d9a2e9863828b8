"""Token sequences in training order, in binary shards of fixed stride.

All documents' tokens, each closed with an end token, form one line that is cut
into sequences of equal length.  A keyed Feistel permutation gives every
sequence its slot in the training order, without a table of slots and without
sorting.  Each shard file holds a range of slots, every sequence at its slot
times the stride, so a reader can start at any slot and read on, and a broken
run can be taken up where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.tokens import default_tokenizer, word_encoder
from marketflow.workspace import new_work_dir

SEQUENCE = 2048
END = 0
#: Sequences in a shard file.
SHARD = 8192
#: Ids are below 65,536.
ID = np.dtype("<u2")
ROUNDS = 4


def slots(sequence: np.ndarray, count: int, key: int) -> np.ndarray:
    """The slot of each sequence: a permutation of 0 to ``count - 1`` that the key picks."""
    half = max(1, (max(1, count - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, dtype=np.uint64)
    out = sequence.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():  # walk the cycle until the value is a slot
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = left << np.uint64(half) | right
        todo = out >= np.uint64(count)
    return out.astype(np.int64)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_shards(
    spark: SparkSession, docs: DataFrame, folder: str, key: int = 1, tokenizer: str | None = None,
    sequence: int = SEQUENCE, per_shard: int = SHARD,
) -> DataFrame:
    """Write the shards into ``folder`` and return where every document's tokens lie.

    The texts are encoded once and their ids saved; the order in which they are
    read is that of the tokens.  ``folder`` is a path or URI that all executors
    can write to.  The result has a row per document and sequence:
    ``doc_id, start`` (the document's tokens before), ``length, slot, offset``
    (place in the sequence) and ``shard``.  A null text is one end token.  The
    last sequence is filled up with end tokens.  The files are written when the
    result is computed; a file that is there in full is not written again, so a
    broken run is taken up with the same ``docs``, read in the same splits.
    """
    tokenizer = tokenizer or default_tokenizer()
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    end = np.array([END], dtype=ID)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's ids and their place among those of its input split."""
        encoder = word_encoder(tokenizer)
        split, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.r_[np.frombuffer(encoder.encode((t.as_py() or b"").split()), "<u4").astype(ID), end] for t in batch["text"]]
            stops = at + np.cumsum([len(i) for i in ids], dtype=np.int64)
            columns = [pa.array([split] * len(ids), pa.int32()), pa.array(stops), batch["doc_id"], pa.array([i.tobytes() for i in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["split", "stop", "doc_id", "ids"])
            at = int(stops[-1]) if len(stops) else at

    saved = new_work_dir(spark, "token-ids")
    lines = given.mapInArrow(encoded, "split int, stop long, doc_id long, ids binary")
    lines.write.option("compression", "zstd").parquet(saved)
    lines = spark.read.parquet(saved)
    # One number per input split, not per document.
    totals = {r["split"]: r["n"] for r in lines.groupBy("split").agg(F.max("stop").alias("n")).collect()}
    before, tokens = {}, 0
    for split in sorted(totals):
        before[split] = tokens
        tokens += totals[split]
    sequences = -(-tokens // sequence)
    shards = max(1, -(-sequences // per_shard))
    last = int(slots(np.array([max(0, sequences - 1)]), max(1, sequences), key)[0])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parts of documents, each within one sequence."""
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for split, stop, doc_id, ids in zip(*(batch[c].to_pylist() for c in ("split", "stop", "doc_id")), batch["ids"]):
                ids = np.frombuffer(ids.as_buffer(), ID)
                at = before[split] + stop - len(ids)
                start = 0
                while start < len(ids):
                    offset = at % sequence
                    part = ids[start : start + sequence - offset]
                    rows.append((doc_id, start, len(part), at // sequence, offset, part.tobytes()))
                    start += len(part)
                    at += len(part)
                    held += len(part)
                if held > 1 << 20:
                    yield parts(rows)
                    rows, held = [], 0
        if rows:
            yield parts(rows)

    def parts(rows: list[tuple]) -> pa.RecordBatch:
        doc_id, start, length, number, offset, ids = zip(*rows)
        slot = slots(np.array(number), sequences, key)
        columns = [pa.array(doc_id, pa.int64()), pa.array(start), pa.array(length), pa.array(slot), pa.array(offset)]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(slot // per_shard), pa.array(ids, pa.binary())],
            ["doc_id", "start", "length", "slot", "offset", "shard", "ids"],
        )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = Target(folder, sequence, sequences, per_shard)
        for batch in batches:
            for slot, offset, ids in zip(batch["slot"].to_pylist(), batch["offset"].to_pylist(), batch["ids"]):
                fill = sequence - tokens % sequence if slot == last and offset + len(ids.as_py()) // ID.itemsize == tokens % sequence else 0
                target.put(slot, ids.as_py() + end.tobytes() * fill)
            yield pa.RecordBatch.from_arrays(batch.columns[:-1], batch.schema.names[:-1])
        target.close()

    places = "doc_id long, start long, length long, slot long, offset long, shard long"
    return (
        lines.mapInArrow(cut, places + ", ids binary")
        .repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("slot", "offset")
        .mapInArrow(write, places)
    )


class Target:
    """Writes sequences, which come in order of their slots, to their shard files."""

    def __init__(self, folder: str, sequence: int, sequences: int, per_shard: int):
        self.files, self.root = fs.FileSystem.from_uri(folder)
        self.stride, self.sequences, self.per_shard = sequence * ID.itemsize, sequences, per_shard
        self.shard, self.out = -1, None

    def put(self, slot: int, ids: bytes) -> None:
        if slot // self.per_shard != self.shard:
            self.close()
            self.shard = slot // self.per_shard
            self.path = f"{self.root}/{shard_name(self.shard)}"
            self.size = (min(self.sequences, (self.shard + 1) * self.per_shard) - self.shard * self.per_shard) * self.stride
            there = self.files.get_file_info(self.path)
            self.files.create_dir(self.root, recursive=True)
            self.own = f"{self.root}/_{uuid.uuid4().hex}"
            self.out = None if there.size == self.size else self.files.open_output_stream(self.own)
        if self.out:
            self.out.write(ids)

    def close(self) -> None:
        """Give a finished shard its name; until then readers don't see it."""
        if self.out:
            self.out.close()
            self.files.move(self.own, self.path)
            self.out = None


def read_sequences(
    folder: str, first: int = 0, count: int | None = None, sequence: int = SEQUENCE, per_shard: int = SHARD
) -> Iterator[np.ndarray]:
    """Sequences in training order from slot ``first`` on."""
    files, root = fs.FileSystem.from_uri(folder)
    stride = sequence * ID.itemsize
    shard, at = divmod(first, per_shard)
    while count is None or count > 0:
        path = f"{root}/{shard_name(shard)}"
        if files.get_file_info(path).type == fs.FileType.NotFound:
            return
        with files.open_input_file(path) as file:
            file.seek(at * stride)
            while (count is None or count > 0) and (data := file.read(stride)):
                yield np.frombuffer(data, ID)
                count = None if count is None else count - 1
        shard, at = shard + 1, 0
