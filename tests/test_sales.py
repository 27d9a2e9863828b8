"""Revenue, click-through, lag and recommendation reports on small hand-built tables."""

import datetime as dt
from decimal import Decimal

from marketflow.plans import recommendations, sales, topics

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def order(pid, qty, offset, minutes):
    return (None, '{"productId":"%s","quantity":%d,"timestamp":1}' % (pid, qty), "orders", 0, offset, at(minutes))


def product(pid, price, offset, minutes, name="lamp"):
    return (None, '{"id":"%s","name":"%s","price":%s}' % (pid, name, price), "products", 0, offset, at(minutes))


def test_orders_are_valued_at_the_price_in_force(spark, make_tables):
    folder = make_tables(topic_records=[
        order("a", 1, 1, 0), order("a", 2, 2, 10), order("a", 3, 3, 500), order("a", -1, 4, 700), order("b", 5, 5, 1),
        order("a", 2, 2, 10),  # delivered again
        product("a", "2.5", 1, 10), product("a", "1e15", 2, 20), product("a", "4.0000005", 3, 600), product("a", '"9"', 4, 650),
    ])
    got = {r.productId: (r.day, r.units, r.unpriced_units, r.revenue) for r in sales.daily_product_revenue(spark, folder).collect()}
    day = dt.date(2026, 3, 1)
    assert got == {"a": (day, 5, 1, Decimal("8.499999")), "b": (day, 5, 5, None)}


def test_click_through_counts_orders_after_a_search(spark, make_tables):
    folder = make_tables(
        topic_records=[product("a", "1", 1, 0), product("A", "1", 2, 0), product("c", "1", 3, 0, name="cup")],
        visit_commands=[
            (1, at(0), "h1", ["search", "lamp"]), (1, at(0), "h1", ["search", "lamp"]),
            (2, at(0), "h1", ["order", "a", "1"]),  # not later than the search
            (4, at(30), "h1", ["order", "a", "x"]), (3, at(30), "h1", ["order", "a", "1"]),
            (5, at(31), "h1", ["order", "a", "1"]),  # too late for the first search
            (6, at(5), "h2", ["order", "a", "1"]), (7, at(5), "h1", ["order", "c", "1"]),
            (8, at(29), "h1", ["search", "lamp"]), (9, at(40), "h1", []),
        ],
    )
    got = sorted((r.command_id, r.doc_id, r.product_id, r.orders, r.order_id)
                 for r in sales.search_click_through(spark, folder).collect())
    assert got == [(1, "products+0+1", "a", 2, 3), (8, "products+0+1", "a", 3, 3)]


def test_lag_follows_the_latest_commit(spark, make_tables):
    rows = [order("a", 1, n, n) for n in (3, 4, 7, 7)] + [(None, "x", "orders", 1, 5, at(50))]
    folder = make_tables(topic_records=rows, committed_offsets=[
        ("j", "orders", 0, 8, at(1)), ("j", "orders", 0, 4, at(2)), ("k", "orders", 1, 6, at(2)), ("k", "orders", 1, 6, at(2)),
    ])
    got = {(r.job, r.partition): tuple(r)[3:7] + (r.oldest_pending_at and r.oldest_pending_at.minute,)
           for r in topics.stream_lag_report(spark, folder).collect()}
    assert got == {
        ("j", 0): (4, 7, 4, 2, 4), ("j", 1): (None, 5, 1, 1, 50), ("k", 0): (None, 7, 5, 3, 3), ("k", 1): (6, 5, 0, 0, None),
    }


def test_recommended_products_are_new_known_and_full(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    rows = recommendations.recommendation_backtest(spark, folder).collect()
    assert len(rows) > 500
    for r in rows:
        assert len(set(r.recommended)) == 10 and r.bought == sorted(r.bought)
        assert r.hits == len(set(r.recommended) & set(r.bought))


def test_recommendations_ignore_later_orders(spark, make_tables):
    late = 60 * 24 * 40
    early = [order("a", 1, 1, 0), order("b", 1, 2, 0), order("a", 1, 3, 0), order("c", 1, 4, 0)]
    folder = make_tables(
        topic_records=early + [order("b", 1, 5, late), order("z", 1, 6, late)],
        order_users=[(0, 1, "u"), (0, 2, "v"), (0, 3, "v"), (0, 4, "w"), (0, 5, "u"), (0, 6, "w")],
    )
    got = {r.user: tuple(r)[1:] for r in recommendations.recommendation_backtest(spark, folder).collect()}
    assert got == {"u": (["b"], ["b", "c"], 1), "w": (["z"], ["a", "b"], 0)}
