"""Exact deduplication against plain Python, also where digests clash."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketflow.llm import exact_dedup

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for body, members in groups.items():
        best = min(members)
        out += [(m[2], best[2], len(members), m == best, hashlib.sha256(body.encode()).hexdigest()) for m in members]
    return sorted(out, key=repr)


ROWS = [
    (5, "a b c"), (2, "abc"), (9, "a  b c"), (4, "a b\tc "), (1, "ABC"), (3, None), (7, ""), (8, " \n"),
    (None, "abc d"), (10, "abc  d"), (11, "abcd"), (12, "é x"), (13, "éx"), (14, "x" * 300_000), (15, "x " * 300_000),
] + [(100 + i, "many copies") for i in range(200)]


def weak_digest(body):
    return (F.crc32(body.cast("binary")) % 3).cast("string")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, weak_digest])
def test_matches_grouping_by_text(spark, digest):
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in ROWS], SCHEMA)
    got = exact_dedup.mark_copies(spark, docs, digest)
    sha = exact_dedup.sha256(exact_dedup.content())
    rows = [tuple(r) for r in got.select("doc_id", "keep_id", "group_size", "kept", sha).collect()]
    assert sorted(rows, key=repr) == expected(ROWS)


def test_repeated_rows_leave_one_and_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a", "x", 7), (1, "a", "x", 7), (1, "a ", "y", 8), (2, "b", None, None)],
                                 "doc_id long, text string, kept string, n long")
    got = exact_dedup.mark_copies(spark, docs)
    assert sorted((r.doc_id, r.n) for r in got.filter("kept").collect()) == [(1, 8), (2, None)]
    assert got.count() == 4


def test_empty_table(spark):
    assert exact_dedup.mark_copies(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_state_goes_on_where_it_stood(spark, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    for part in ([(1, "a"), (2, "b")], [(3, "a"), (4, "a ")]):
        rows = spark.createDataFrame(part, "doc_id long, text string")
        exact_dedup.digest_rows(rows).write.mode("append").parquet(folder)
        exact_dedup.drain_digests(spark, folder, state)
    groups = {r.keep_id: r.group_size for r in exact_dedup.digest_groups(spark, state).collect()}
    assert groups == {4: 3, 2: 1}


def test_real_documents(spark, test_data_dir):
    docs = spark.read.parquet(os.path.join(test_data_dir, "odd", "documents.parquet"))
    want = expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    got = exact_dedup.mark_copies(spark, docs).select("doc_id", "keep_id", "group_size", "kept", "digest").collect()
    assert sorted(map(tuple, got), key=repr) == want
