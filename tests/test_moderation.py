"""Banned-term rules on hand-written records."""

import datetime as dt

import pytest
from marketflow.plans import moderation as jobs


def versions_table(make_tables):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return make_tables(term_list_versions=[
        (1, t0, True, 1, " Rum "),
        (2, t0 + dt.timedelta(days=1), True, 1, "gin"),
        (3, t0 + dt.timedelta(days=2), False, None, None),
        (4, t0 + dt.timedelta(days=3), True, 1, "   "),
    ])


def test_part_stand_in_moderation(spark, test_data_dir):
    assert jobs.part_catalog_moderation(spark, f"{test_data_dir}/sf0.01").count() == 1478


WORDS = ["rum", "Gin", "НОЖ", "p70", "price", "a.c", "kid's"]


def test_reports_on_hand_written_records(spark, make_tables):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    lists = [(1, t0, True, 1, "rum"), (1, t0, True, 2, "gin"), (2, t0 + dt.timedelta(days=1), True, 1, "Gin"),
             (2, t0 + dt.timedelta(days=1), True, 2, "lamp"), (2, t0 + dt.timedelta(days=1), True, 3, "oak")]
    values = ['{"id":"a","name":"Rum"}', '{"id":"b","name":"Gin lamp"}', '{"id":"c","name":"Lamp"}', '{"id":"c","name":"Desk"}',
              'gin, not JSON', None]
    raw = [(None, v, "products_raw", 0, i, t0) for i, v in enumerate(values)] + [(None, values[1], "products_raw", 0, 1, t0)]
    orders = [(None, '{"productId":"%s","quantity":%d,"timestamp":1772323200}' % o, "orders", 0, i, t0)
              for i, o in enumerate([("b", 2), ("b", 3), ("c", 1), ("a", 9)])]
    folder = make_tables(term_list_versions=lists, topic_records=raw + orders)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(jobs.banned_products_report(spark, folder)) == [
        (0, 1, "b", ["gin", "lamp"]), (0, 2, "c", ["lamp"]), (0, 4, None, ["gin"])]
    assert rows(jobs.term_hit_counts(spark, folder)) == [("gin", 2, 1), ("lamp", 2, 1), ("oak", 0, 0)]
    assert rows(jobs.term_change_impact(spark, folder)) == [(1, 2, 1, 1, 3)]
    assert rows(jobs.orders_for_banned_products(spark, folder)) == [("b", 2, 5)]
