"""Packing: exact token round trip, gapless sequences, and few of them."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from marketflow.llm import packing, tokens

TEXTS = [None, "", " \n\t", "Hello WORLD it's 2048", "naïve café ΑΣ ΟΔΟΣ", "<|endoftext|>x <|startoftext|>", "a b c\x1fd",
         "'s 't ' s don't", "a$$$ é|> b<| c<|endoftext|> d'. e.' (f)* '''g", "it's. (x). x).. é, É! İx, Ǆ; ”. 3.5, <|ENDOFTEXT|>. e\u0301. fiancée's?", "ALİ. İYİ! (İ) ALİ", "猫が好き", "word " * 2047, "word " * 2048, "word " * 9000, "same", "same"]


@cache
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer())


def plain_ids(text):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def test_word_by_word_ids_are_the_texts_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 5)
    encoder = tokens.WordEncoder(tokens.default_tokenizer())
    for text in TEXTS:
        assert [*np.frombuffer(encoder.encode((text or "").encode().split()), "<u4"), 0] == plain_ids(text)


def test_ids_of_real_texts(test_data_dir):
    encoder = tokens.WordEncoder(tokens.default_tokenizer())
    table = pq.read_table(os.path.join(test_data_dir, "odd", "documents.parquet"), columns=["text"])
    for text in table["text"].to_pylist()[::3]:
        assert [*np.frombuffer(encoder.encode((text or "").encode().split()), "<u4"), 0] == plain_ids(text)


def test_round_trip(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(0, None), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, length int")
    got = packing.pack(spark, docs, keep_ids=True).collect()
    by_sequence = defaultdict(list)
    texts = defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32 and r.start == 2048 * r.piece
        by_sequence[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.piece, ids.tolist()))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    for i, t in rows[:-2][1:] + rows[-1:]:
        assert sum((ids for _, ids in sorted(texts[i])), []) == plain_ids(t)
    assert texts[0] == [(0, [0]), (0, [0])]
    total = sum(r.length for r in got)
    assert len(by_sequence) <= math.ceil(total / 2048) + 1


def fewest(sizes, room):
    """The best number of bins by trying everything."""
    best = len(sizes)

    def put(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] + sizes[i] <= room:
                put(i + 1, [*bins[:j], bins[j] + sizes[i], *bins[j + 1 :]])
        put(i + 1, [*bins, sizes[i]])

    put(0, [])
    return best


@pytest.mark.parametrize("seed", range(30))
def test_bin_completion_finds_the_fewest_sequences(seed):
    rng = random.Random(seed)
    sizes = sorted((rng.randint(1, 40) for _ in range(rng.randint(1, 9))), reverse=True)
    plan = packing.complete_bins(dict(Counter(sizes)), 40)
    held = Counter()
    for filling, times in plan:
        assert sum(n * c for n, c in filling.items()) <= 40
        held += Counter({n: c * times for n, c in filling.items()})
    assert held == Counter(sizes)
    assert sum(t for _, t in plan) == fewest(sizes, 40)


def test_pieces_that_fill_the_room_together_are_found():
    counts = {1000: 1, 999: 1, 998: 1, 997: 1, 996: 1, 648: 1, 649: 1, 650: 1, 651: 1, 652: 1, 400: 5}
    plan = packing.complete_bins(counts)
    assert sum(times for _, times in plan) == 5
    assert sum((Counter({n: c * times for n, c in f.items()}) for f, times in plan), Counter()) == counts


def test_real_documents_fill_their_sequences(spark, test_data_dir):
    docs = spark.read.parquet(os.path.join(test_data_dir, "odd", "documents.parquet"))
    got = packing.pack(spark, docs).select("sequence_id", "length").collect()
    assert len({r.sequence_id for r in got}) <= 1.01 * sum(r.length for r in got) / 2048 + 1


def test_empty_table(spark):
    assert packing.pack(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
