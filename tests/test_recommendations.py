"""Recommendation scores against the documented formula on built rows."""

import datetime as dt

import pytest

from marketflow.operators import recommend as rec
from marketflow.plans.recommendations import product_recommendations

T = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def orders_row(pid, qty, offset):
    return (None, '{"productId":"%s","quantity":%d,"timestamp":1}' % (pid, qty), "orders", 0, offset, T)


def request_row(user, offset):
    return (None, '{"user":"%s","action":"recommendation_request"}' % user, "recommendations", 0, offset, T)


def test_scores_follow_host_affinity_and_popularity(spark, make_tables):
    # Made-up client log: two hosts, three users, one without history.
    commands = [
        (1, T, "h1", ["recommend", "u1"]),
        (2, T, "h1", ["recommend", "u1"]),
        (3, T, "h2", ["recommend", "u1"]),
        (4, T, "h2", ["recommend", "u2"]),
        (5, T, "h1", ["order", "p1", "5"]),
        (6, T, "h1", ["order", "p2", "1"]),
        (7, T, "h2", ["order", "p3", "2"]),
        (8, T, "h2", ["order", "p3", "x"]),
    ]
    topic = [orders_row("p1", 10, 1), orders_row("p4", 30, 2), orders_row("p3", 10, 3),
             request_row("u1", 10), request_row("u2", 11), request_row("u3", 12), request_row("u3", 13)]
    folder = make_tables(client_commands=commands, topic_records=topic)
    got = {(r.offset, r.rank): (r.user, r.productId, r.score) for r in product_recommendations(spark, folder).collect()}

    pop = {"p4": 30 / 50, "p1": 10 / 50, "p3": 10 / 50}
    host_share = {"h1": {"p1": 5 / 6, "p2": 1 / 6}, "h2": {"p3": 1.0}}
    user_hosts = {"u1": {"h1": 2 / 3, "h2": 1 / 3}, "u2": {"h2": 1.0}, "u3": {}}

    def expected(user):
        scores = {p: rec.POPULARITY_WEIGHT * s for p, s in pop.items()}
        for h, w in user_hosts[user].items():
            for p, s in host_share[h].items():
                scores[p] = max(scores.get(p, 0.0), w * s)
        ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[: rec.ANSWER_TOP]
        return [(user, p, s) for p, s in ranked]

    for offset, user in [(10, "u1"), (11, "u2"), (12, "u3"), (13, "u3")]:
        rows = [got[(offset, k)] for k in range(1, len(expected(user)) + 1)]
        for (u, p, s), (eu, ep, es) in zip(rows, expected(user)):
            assert (u, p) == (eu, ep) and s == pytest.approx(es)
        assert (offset, len(expected(user)) + 1) not in got


def test_no_candidate_is_cut_too_early(spark):
    """Plain scoring of every product gives the same answers, many products or few."""
    units = {(h, f"p{i:02d}"): 100 - i if h == "h1" else 50 + i for h in ("h1", "h2") for i in range(30)}
    orders = spark.createDataFrame([(h, p, q) for (h, p), q in units.items()], "host string, productId string, quantity int")
    hosts = spark.createDataFrame([("u", "h1", 0.5), ("u", "h2", 0.5)], "user string, host string, weight double")
    totals = spark.createDataFrame([(f"p{i:02d}", 10 + i) for i in range(30)], "productId string, totalQuantity long")
    users = spark.createDataFrame([("u",)], "user string")
    got = rec.recommend(users, rec.host_affinity(orders), hosts, rec.popularity(totals)).orderBy("rank").collect()
    sums = {h: sum(q for (x, _), q in units.items() if x == h) for h in ("h1", "h2")}
    scores = {f"p{i:02d}": max([0.5 * units[h, f"p{i:02d}"] / sums[h] for h in sums] + [0.2 * (10 + i) / 735]) for i in range(30)}
    assert [r.productId for r in got] == sorted(scores, key=lambda p: (-scores[p], p))[: rec.ANSWER_TOP]
