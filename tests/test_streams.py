"""Streaming jobs across micro-batches and restarts."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketflow.plans import monitoring as monitoring_jobs
from marketflow.sources.topics import distinct_positions, read_topic, topic_rows, write_topic
from marketflow.streaming import alerts, moderation, notifications, orders, positions, topics
from marketflow.streaming.catalog_search import catalog_file_to_search
from marketflow.streaming.common import run_available

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def order(pid, qty, offset):
    return (None, '{"productId":"%s","quantity":%d,"timestamp":1}' % (pid, qty), "orders", 0, offset, T0)


def snapshot(spark, target):
    return {r.productId: r.totalQuantity for r in orders.read_latest_snapshot(spark, target).collect()}


def test_running_totals_resume_after_restart(spark, make_tables, tmp_path):
    folder = make_tables(topic_records=[order("a", 2, 1), order("b", 1, 2), order("b", 1, 2)])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_available(orders.start_running_totals(spark, folder, out, cp, starting="earliest", once=True))
    assert snapshot(spark, out) == {"a": 2, "b": 1}
    make_tables(topic_records=[order("a", 3, 3)])
    run_available(orders.start_running_totals(spark, folder, out, cp, starting="earliest", once=True))
    assert snapshot(spark, out) == {"a": 5, "b": 1}
    before = spark.read.parquet(f"{out}/snapshots").select("batch_id").distinct().count()
    run_available(orders.start_running_totals(spark, folder, out, cp, starting="earliest", once=True))
    assert spark.read.parquet(f"{out}/snapshots").select("batch_id").distinct().count() == before


def test_latest_start_skips_existing_records(spark, make_tables, tmp_path):
    folder = make_tables(topic_records=[order("a", 2, 1)])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_available(orders.start_running_totals(spark, folder, out, cp, starting="latest", once=True))
    make_tables(topic_records=[order("a", 3, 2)])
    run_available(orders.start_running_totals(spark, folder, out, cp, starting="latest", once=True))
    assert snapshot(spark, out) == {"a": 3}


def test_update_stream_emits_only_changed_products(spark, make_tables, tmp_path):
    folder = make_tables(topic_records=[order("a", 2, 1), order("b", 1, 2)])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_available(orders.start_changed_totals(spark, folder, out, cp, starting="earliest", once=True))
    make_tables(topic_records=[order("a", 3, 3)])
    run_available(orders.start_changed_totals(spark, folder, out, cp, starting="earliest", once=True))
    changes = spark.read.parquet(f"{out}/changes")
    last = changes.agg(F.max("batch_id")).first()[0]
    assert [(r.productId, r.totalQuantity, r.orders) for r in changes.where(F.col("batch_id") == last).collect()] == [("a", 5, 2)]
    table = {r.productId: (r.totalQuantity, r.orders) for r in orders.read_totals_table(spark, out).collect()}
    assert table == {"a": (5, 2), "b": (1, 1)}


def product(offset, name, ts):
    return (None, '{"id":"p%d","name":"%s"}' % (offset, name), "products_raw", 0, offset, ts)


def test_term_edits_apply_to_later_records_only(spark, make_tables, tmp_path):
    folder = make_tables(
        term_list_versions=[(1, T0, True, 1, "rum")],
        topic_records=[product(1, "rum cake", T0 + dt.timedelta(hours=1))],
    )
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_available(moderation.start_moderation(spark, folder, out, cp, once=True))
    make_tables(
        term_list_versions=[(2, T0 + dt.timedelta(days=1), True, 1, "gin")],
        topic_records=[product(2, "rum cake", T0 + dt.timedelta(days=2)), product(3, "gin", T0 + dt.timedelta(days=2))],
    )
    run_available(moderation.start_moderation(spark, folder, out, cp, once=True))
    kept = sorted(r.offset for r in moderation.read_moderated(spark, out).collect())
    assert kept == [2]
    used = {r.list_version for r in spark.read.parquet(f"{out}/_batches").collect()}
    assert used == {1, 2}


def test_unreadable_list_keeps_the_last_good_one(spark, make_tables, tmp_path):
    folder = make_tables(
        term_list_versions=[(1, T0, True, 1, "rum")],
        topic_records=[product(1, "rum cake", T0 + dt.timedelta(hours=1))],
    )
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_available(moderation.start_moderation(spark, folder, out, cp, once=True))
    make_tables(topic_records=[product(2, "rum cake", T0 + dt.timedelta(hours=2))])

    def unreadable():
        return spark.read.parquet(str(tmp_path / "no-such-term-file"))

    run_available(moderation.start_moderation(spark, folder, out, cp, once=True, read_versions=unreadable))
    assert moderation.read_moderated(spark, out).count() == 0


def test_mirror_restart_neither_loses_nor_repeats(spark, make_tables, tmp_path):
    rows = [(None, "v%d" % i, t, 0, i, T0) for i, t in enumerate(["products", "orders", "products_raw", "recommendations"])]
    folder = make_tables(topic_records=rows + rows[:1])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_available(topics.start_mirror(spark, folder, out, cp, once=True))
    make_tables(topic_records=[(None, "v9", "orders", 0, 9, T0), rows[1]])
    run_available(topics.start_mirror(spark, folder, out, cp, once=True))
    got = sorted((r.topic, r.offset) for r in distinct_positions(topic_rows(spark, out, ["products", "orders", "products_raw"])).collect())
    assert got == [("orders", 1), ("orders", 9), ("products", 0)]


def test_index_replay_adds_nothing(spark, make_tables, tmp_path):
    rows = [("k", "{}", "products", 0, 1, T0), (None, None, "orders", 0, 2, T0), (None, "x", "order_stats", 0, 3, T0),
            (None, "{}", "products", 0, 4, T0)]
    folder = make_tables(topic_records=rows)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_available(topics.start_indexing(spark, folder, out, cp, once=True))
    first = sorted(tuple(r) for r in topics.read_index(spark, out).collect())
    run_available(topics.start_indexing(spark, folder, out, str(tmp_path / "cp2"), once=True))
    assert sorted(tuple(r) for r in topics.read_index(spark, out).collect()) == first
    assert [r[1] for r in first] == ["products+0+1", "products+0+4"]


def test_indexing_writes_without_sorting_what_it_reads(spark, make_tables, tmp_path):
    folder = make_tables(topic_records=[(None, "{}", t, 0, i, T0) for i, t in enumerate(["orders", "products"] * 3)])
    out = str(tmp_path / "sortless")
    run_available(topics.start_indexing(spark, folder, out, str(tmp_path / "cp"), once=True))
    assert topics.read_index(spark, out).count() == 6
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    writes = [p for p in plans if f"{out}/batch_id=" in p and "InsertInto" in p]
    assert writes and not any("Sort" in p for p in writes)


def test_alert_stream_agrees_with_batch_despite_disorder(spark, make_tables, tmp_path):
    targets = [("b1", "kafka_brokers", "c1"), ("b2", "kafka_brokers", "c1"), ("z1", "zookeeper", "c1")]
    base = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    rows = []
    for inst in ("b1", "b2", "z1"):
        for k in range(0, 240):
            if inst == "b1" and 40 <= k < 52:
                continue  # missed attempts
            ok = not (inst == "b2" and (100 <= k < 108 or k >= 235))
            rows.append((inst, "kafka_brokers", base + dt.timedelta(seconds=15 * k + 0.3), ok, None))
    rnd = random.Random(3)
    # Arrival order: mostly in time, each row up to five minutes out of place.
    rows.sort(key=lambda r: r[2] + dt.timedelta(seconds=rnd.uniform(0, 300)))
    folder = make_tables(scrape_targets=targets, scrape_log=rows[:300])
    first, last = 0, 0
    from marketflow.operators import monitoring as mon

    first = mon.tick_index(F.lit(base)).cast("long")
    first = spark.range(1).select(first.alias("f")).first().f
    last = first + 239
    control, out, cp = str(tmp_path / "control"), str(tmp_path / "out"), str(tmp_path / "cp")
    spark.createDataFrame([], alerts.CONTROL_SCHEMA).write.parquet(control)
    for chunk in (rows[300:500], rows[500:]):
        run_available(alerts.start_episode_stream(spark, folder, control, out, cp, first, once=True))
        make_tables(scrape_log=chunk)
    run_available(alerts.start_episode_stream(spark, folder, control, out, cp, first, once=True))
    alerts.close_window(spark, folder, control, last)
    run_available(alerts.start_episode_stream(spark, folder, control, out, cp, first, once=True))
    got = sorted(tuple(r) for r in alerts.read_episodes(spark, folder, out).collect())
    want = sorted(tuple(r) for r in monitoring_jobs.instance_down_episodes(spark, folder).collect())
    assert got == want and len(want) == 3
    emitted = {(r.instance, r.active_idx, r.resolved_idx is None) for r in spark.read.parquet(out).collect()}
    assert len(emitted) == 5  # each of the two that resolved came twice
    assert sum(1 for r in got if r[-1] is None) == 1


def test_hourly_stream_counts_late_orders_in_their_hour(spark, make_tables, tmp_path):
    base = 1772323200  # 2026-03-01 00:00 UTC

    def rec(pid, qty, event, offset, arrival):
        value = '{"productId":"%s","quantity":%d,"timestamp":%d}' % (pid, qty, event)
        return (None, value, "orders", 0, offset, T0 + dt.timedelta(seconds=arrival))

    folder = make_tables(topic_records=[rec("a", 2, base + 10, 1, 10), rec("a", 3, base + 3700, 2, 3700)])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_available(orders.start_hourly_units(spark, folder, out, cp, once=True))
    # Two days later: a late order for the first hour, one dated 2096, and another late one.
    make_tables(topic_records=[rec("a", 4, base + 20, 3, 2 * 86400), rec("b", 1, 3976214400, 4, 9 * 86400)])
    make_tables(topic_records=[rec("a", 5, base + 30, 5, 10 * 86400)])
    run_available(orders.start_hourly_units(spark, folder, out, cp, once=True))
    got = sorted((r.productId, int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.units, r.orders)
                 for r in orders.read_hourly_units(spark, out).collect())
    assert got == [("a", base, 11, 3), ("a", base + 3600, 3, 1), ("b", 3976214400, 1, 1)]


def test_stream_topic_writer_appends_records(spark, make_tables, tmp_path):
    from marketflow.sources.topics import write_topic_stream

    folder = make_tables(topic_records=[order("a", 2, 1), order("b", 1, 2)])
    out = str(tmp_path / "topics")
    q = write_topic_stream(read_topic(spark, folder, ["orders"]), out, "orders_copy", str(tmp_path / "cp"))
    run_available(q)
    got = sorted(r.value for r in topic_rows(spark, out, ["orders_copy"]).collect())
    assert got == sorted([order("a", 2, 1)[1], order("b", 1, 2)[1]])


def test_catalog_file_is_searchable_in_any_batch_size(spark, make_tables):
    lines = ['﻿{"id":"p1","name":"Red Lamp"}', "not json", '{"id":"p2","name":"Lamp rum"}', '{"id":"p3","name":"Lamp"}']
    folder = make_tables(
        catalog_lines=list(enumerate(lines, start=1)),
        term_list_versions=[(1, T0, True, 1, "lamp"), (2, T0, True, 1, " RUM\t"), (3, T0, False, 1, None)],
        client_commands=[(7, T0, "h", ["search", "lamp"]), (8, T0, "h", ["search", "rum"])],
    )
    for files in (1, 1000):
        got = catalog_file_to_search(spark, folder, files_per_batch=files).orderBy("rank").collect()
        assert [(r.command_id, r.rank, r.line_no, r.source) for r in got] == [(7, 1, 4, lines[3]), (7, 2, 1, lines[0])]


def test_published_order_changes_the_running_total(spark, make_tables, tmp_path):
    folder = make_tables(topic_records=[order("a", 2, 1)])
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    run_available(orders.start_running_totals(spark, folder, out, cp, starting="earliest", once=True))
    write_topic(spark.createDataFrame([order("a", 3, 0)[:2]], "key string, value string"), folder, "orders")
    run_available(orders.start_running_totals(spark, read_topic(spark, folder, ["orders"]), out, cp, once=True))
    assert snapshot(spark, out) == {"a": 5}


def test_unreadable_first_list_lets_records_pass(spark, make_tables, tmp_path):
    folder = make_tables(topic_records=[product(1, "rum cake", T0)])
    out = str(tmp_path / "out")
    missing = str(tmp_path / "no-such-term-file")
    run_available(moderation.start_moderation(spark, folder, out, str(tmp_path / "cp"), once=True, term_file=missing))
    assert [r.offset for r in moderation.read_moderated(spark, out).collect()] == [1]


@pytest.fixture
def split_log(spark, test_data_dir, tmp_path):
    """The small monitoring tables with the log in several files, written one after the other."""
    folder = f"{test_data_dir}/sf0.001"
    log = spark.read.parquet(f"{folder}/scrape_log.parquet").toPandas().sort_values("ts", kind="stable")
    for i in range(4):
        part = spark.createDataFrame(log.iloc[i * len(log) // 4 : (i + 1) * len(log) // 4])
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "scrape_log.parquet"))
    spark.read.parquet(f"{folder}/scrape_targets.parquet").write.parquet(str(tmp_path / "scrape_targets.parquet"))
    return str(tmp_path)


def test_alert_stream_reads_the_log_in_many_batches(spark, split_log):
    got = sorted(tuple(r) for r in alerts.alert_episodes_stream(spark, split_log, files_per_batch=1).collect())
    want = sorted(tuple(r) for r in monitoring_jobs.instance_down_episodes(spark, split_log).collect())
    assert got == want


def test_notifications_agree_with_the_batch_job_for_every_alert(spark, split_log, make_tables, tmp_path_factory):
    got = {}
    for r in notifications.alert_notifications_stream(spark, split_log, files_per_batch=1).collect():
        got.setdefault(r.alertname, []).append(tuple(r)[1:])
    assert len(got) >= 2 and set(got) <= set(notifications.ALERTS.values())
    log, targets = (spark.read.parquet(f"{split_log}/{t}.parquet") for t in ("scrape_log", "scrape_targets"))
    for job, name in notifications.ALERTS.items():
        # The batch job watches brokers, so the other targets pose as brokers for it.
        folder = str(tmp_path_factory.mktemp(job))
        log.write.parquet(f"{folder}/scrape_log.parquet")
        targets.where(F.col("job") == job).withColumn("job", F.lit("kafka_brokers")).write.parquet(f"{folder}/scrape_targets.parquet")
        assert sorted(got.get(name, [])) == sorted(map(tuple, monitoring_jobs.broker_down_notifications(spark, folder).collect()))


def test_notifications_continue_from_what_was_sent(spark):
    at = lambda tick: dt.datetime.fromtimestamp(15 * tick, dt.timezone.utc).replace(tzinfo=None)
    schema = "alertname string, instance string, fired_at timestamp, resolved_at timestamp"
    steps = [
        (10, [("down", "a", at(4), None)], [(4, "firing", ["a"], [], False)]),
        (130, [], [(124, "firing", ["a"], [], True)]),
        (244, [], [(244, "firing", ["a"], [], True)]),
        (260, [("down", "b", at(250), None), ("down", "a", at(4), at(255))],
         [(250, "firing", ["a", "b"], [], False), (255, "firing", ["b"], ["a"], False)]),
        (400, [("down", "b", at(250), at(390))], [(375, "firing", ["b"], [], True), (390, "resolved", [], ["b"], False)]),
        (999, [], []),
    ]
    firing = spark.createDataFrame([], notifications.FIRING_SCHEMA)
    for settled, episodes, want in steps:
        due, firing = notifications.due_notifications(firing, spark.createDataFrame(episodes, schema), settled, 1800)
        firing = firing.checkpoint()
        got = sorted((int(r.s) // 15, r.status, r.firing, r.resolved, r.is_repeat)
                     for r in due.withColumn("s", F.unix_seconds("ts")).collect())
        assert got == want
    assert firing.count() == 0


def test_seen_offsets_stay_one_range():
    rng = np.random.default_rng(1)
    starts = ends = np.array([], dtype=np.int64)
    seen = set()
    for at in range(0, 5000, 500):
        offsets = np.unique(rng.permutation(np.arange(max(0, at - 300), at + 500)))
        new, starts, ends = positions.add_offsets(starts, ends, offsets)
        assert set(offsets[new]) == set(offsets) - seen
        seen |= set(offsets)
        assert (starts.tolist(), ends.tolist()) == ([0], [at + 499])
    for offsets in ([7000, 7002], [6000, 7001], [7000, 7002]):
        new, starts, ends = positions.add_offsets(starts, ends, np.array(offsets))
    assert not new.any() and (starts.tolist(), ends.tolist()) == ([0, 6000, 7000], [4999, 6000, 7002])


def test_redelivered_orders_count_once_and_state_stays_flat(spark, make_tables, tmp_path):
    out, cp, entries = str(tmp_path / "out"), str(tmp_path / "cp"), []
    for batch in range(3):
        again = [order("a", 1, i) for i in range(max(0, 40 * batch - 25), 40 * batch + 40)]
        folder = make_tables(topic_records=again + again[:5])
        query = orders.start_running_totals(spark, folder, out, cp, starting="earliest", once=True)
        run_available(query)
        entries.append([s["numRowsTotal"] for s in query.lastProgress["stateOperators"]])
        assert snapshot(spark, out) == {"a": 40 * batch + 40}
    assert entries[0] == entries[2]
