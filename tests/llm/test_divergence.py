"""Source divergence against SQL over all pairs, and on small hand-built tables."""

import pytest

from marketflow.llm import divergence
from marketflow.sources.tables import read_table
from tests import oracle

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sources,terms", [(32, 8192), (6, 500)])
def test_matches_sql(spark, monkeypatch, scale, sources, terms):
    monkeypatch.setattr(divergence, "CHUNK_SOURCES", sources)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", terms)
    folder = oracle.data_dir(scale)
    oracle.compare(divergence.source_divergence(spark, read_table(spark, folder, "documents")), divergence.SOURCE_DIVERGENCE_SQL, folder)


def test_counts_and_empty_groups(spark):
    docs = [(1, "Ab ab, cd1cd", "x", "one"), (2, "ab É", "x", "two"), (3, None, "x", None), (4, "", None, None), (4, "", None, None)]
    got = {(r.lang, r.source, r.part, r.item): r.value for r in
           divergence.source_divergence(spark, spark.createDataFrame(docs, SCHEMA), min_docs=2).collect()}
    # "ab" alone is in two documents, so every share is the whole.
    assert got == {("x", a, "pair", b): 0 for a in ("one", "two", "") for b in ("one", "two", "") if a != b}
    got = {(r.source, r.item): r.value for r in
           divergence.source_divergence(spark, spark.createDataFrame(docs, SCHEMA), min_docs=1).filter("part = 'pair'").collect()}
    one, two, none = ([10**9 * (n + 5) // (sum(c) + 15) for n in c] for c in ((2, 2, 0), (1, 0, 1), (0, 0, 0)))
    gap = lambda a, b: sum(abs(x - y) for x, y in zip(a, b))
    assert (got["one", "two"], got["two", "one"], got["one", ""]) == (gap(one, two), gap(one, two), gap(one, none))


def test_empty_table(spark):
    assert divergence.source_divergence(spark, spark.createDataFrame([], SCHEMA)).count() == 0
