"""Source mixing against a plain resharing loop, and the inverse of the demand curve."""

import re

import pytest
from pyspark.sql import functions as F

from marketflow.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes):
    """Share by weight; stop sources at three times their size; share what is over again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, targets, open_ = float(sum(sizes.values())), {}, set(names)
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * each >= 3 * sizes[s]}
        for s in full or open_:
            targets[s] = 3.0 * sizes[s] if full else weight[s] * each
            left -= targets[s]
        open_ -= full or set(open_)
    return targets


def documents(spark):
    rows = [(100 * k + i, "w " * (i % 7 + 1), s, "clash") for k, (s, n) in enumerate(
        [("a", 40), ("b", 3), ("Z", 200), ("é", 9), (None, 12), ("", 1)]) for i in range(n)]
    rows += [(9000, "word " * 50_000, "big", None), (9001, None, "big", None), (9002, "", "empty", None),
             (1, "w w", "a", None), (1, "w w", "a", None), (None, "x y z", "a", None)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_targets_and_taken_words(spark):
    rows, docs = documents(spark)
    got = mixing.mix(spark, docs).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 3 * r.size
        assert all(0 <= t < 1 for t in r.moments) and list(r.moments) == sorted(r.moments)
        taken[r.source] += r.taken
    for source, words in taken.items():
        assert abs(words - targets[source]) <= 1


def test_reruns_agree_and_order_is_by_moment(spark):
    _, docs = documents(spark)
    first, second = (mixing.mix(spark, d).select("doc_id", "taken", "moments") for d in (docs, docs.repartition(5)))
    assert first.exceptAll(second).isEmpty()
    moments = [r.moment for r in mixing.training_order(mixing.mix(spark, docs)).collect()]
    assert moments == sorted(moments) and moments


@pytest.mark.parametrize("drift", [-1.0, -0.5, 0.0, 0.5, 1.0])
def test_moment_inverts_demand(spark, drift):
    share = F.col("id") / 50
    t = mixing.moment(share, F.lit(drift))
    back = t + drift * (t * t - t)
    assert spark.range(51).filter(F.abs(back - share) > 1e-9).isEmpty()


def test_empty_table(spark):
    assert mixing.mix(spark, spark.createDataFrame([], SCHEMA)).count() == 0
