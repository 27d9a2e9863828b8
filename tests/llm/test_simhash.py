"""SimHash fingerprints, trie links and components against plain versions."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketflow.llm import simhash
from marketflow.llm.components import connected_components


def plain_fingerprint(text, k=3):
    words = ((text or "").encode().lower()).split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \n", "one", "One  two", "a b c", "a b c d e a b c", "É x\x1fy z w", "w " * 70_000])
def test_fingerprint(text):
    assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_hash_is_sparks_xxhash64(spark):
    h = spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0]
    assert simhash.fingerprint(b"One two three") == h % 2**64


def near_prints(rng, centres=40, each=6):
    out = {0, 2**64 - 1, 1, 7, 15}
    for _ in range(centres):
        centre = rng.getrandbits(64)
        for _ in range(each):
            value = centre
            for _ in range(rng.randrange(5)):
                value ^= 1 << rng.randrange(64)
            out.add(value)
    return sorted(out)


@pytest.mark.parametrize("tree_size", [20_000, 3])
def test_links_connect_what_all_pairs_do(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    monkeypatch.setattr(simhash, "WALK_SIZE", 64)
    prints = near_prints(random.Random(5))
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    table = spark.createDataFrame([(s,) for s in signed], "fp long")
    got = {r.node: r.component for r in connected_components(spark, simhash.fingerprint_links(spark, table)).collect()}
    want = plain_components(sorted(signed), lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert {s: got.get(s, s) for s in signed} == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5)]
    rows = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows}) == 61 + 300
    assert all(r.component == (0 if r.node < 1000 else 1000) for r in rows)


@pytest.mark.parametrize("many", [10_000, 1])
def test_documents(spark, monkeypatch, many):
    monkeypatch.setattr(simhash, "MANY_COPIES", many)
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghijklmnop") * 3 + str(rng.randrange(50)) for _ in range(300)) for _ in range(6)]
    texts = [None, "", "x", "X", *base, *(b + " end" for b in base), *(b.replace("aaa", "zzz", 1) for b in base), base[0]]
    rows = [(len(texts) - i, t) for i, t in enumerate(texts)] + [(1, texts[-1]), (None, "alone here now")]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, fp string, component_id int")
    got = simhash.near_copies(spark, docs).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    want = plain_components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    for r in got:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", want[r.doc_id])


def test_empty_table(spark):
    assert simhash.near_copies(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
