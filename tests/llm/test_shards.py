"""Shards: a true permutation, an exact round trip, reading on from any slot."""

import os

import numpy as np
import pytest

from marketflow.llm import shards, tokens


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5, 17, 64, 65, 1000])
def test_slots_are_a_permutation(count):
    got = shards.slots(np.arange(count), count, 3)
    assert sorted(got) == list(range(count))
    if count > 60:
        assert list(got) != list(shards.slots(np.arange(count), count, 4)) and list(got) != list(range(count))


@pytest.mark.parametrize("shard", [8192, 7])
def test_round_trip(spark, tmp_path, shard):
    size = {"sequence": 32, "per_shard": shard}
    texts = [None, "", "one two", "word " * 900, "and so on", *(f"text {i} goes here" for i in range(60)), "one two"]
    rows = [(min(i, 64), t, 7) for i, t in enumerate(texts)] + [(None, "no identifier", None)]
    source, folder = str(tmp_path / "docs"), str(tmp_path / "out")
    spark.createDataFrame(rows, "doc_id long, text string, slot int").write.parquet(source)
    docs = spark.read.parquet(source)
    placed = shards.write_shards(spark, docs, folder, **size).collect()
    read = list(shards.read_sequences(folder, **size))
    assert all(len(r) == 32 for r in read) and len(read) == -(-sum(p.length for p in placed) // 32)
    encoder = tokens.WordEncoder(tokens.default_tokenizer())
    want = sorted([*np.frombuffer(encoder.encode((t or "").encode().split()), "<u4").tolist(), 0] for _, t, _ in rows)
    got, used = [], set()
    for p in sorted(placed, key=lambda p: (str(p.doc_id), p.start)):
        part = read[p.slot][p.offset : p.offset + p.length].tolist()
        used |= {(p.slot, p.offset + i) for i in range(p.length)}
        got.append((p.doc_id, p.start, part))
    assert len(used) == sum(p.length for p in placed)
    assert all(read[s][o] == 0 for s in range(len(read)) for o in range(32) if (s, o) not in used)
    assert sorted(t for _, _, part in got for t in part) == sorted(t for ids in want for t in ids)
    alone = [part for i, _, part in got if i == 3]
    assert sum(alone, []) == [*np.frombuffer(encoder.encode(b"word " .split() * 900), "<u4").tolist(), 0]
    later = list(shards.read_sequences(folder, 5, 9, **size))
    assert [x.tolist() for x in later] == [x.tolist() for x in read[5:14]]
    stamps = {f: os.stat(f"{folder}/{f}").st_mtime_ns for f in os.listdir(folder)}
    assert all(f.startswith("shard-") for f in stamps)
    shards.write_shards(spark, docs, folder, **size).collect()
    assert stamps == {f: os.stat(f"{folder}/{f}").st_mtime_ns for f in os.listdir(folder)}


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shards.write_shards(spark, docs, str(tmp_path / "out")).count() == 0
