"""Alert rules, grouping and notifications on planted outages."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from marketflow.operators.monitoring import relabel_metrics, tick_range, up_samples
from marketflow.operators import monitoring as mon
from marketflow.plans import monitoring as jobs

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
BROKERS = [("b1", "kafka_brokers", "c1"), ("b2", "kafka_brokers", "c1"), ("b3", "kafka_brokers", "c1")]


def at(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


def secs(x):
    """Epoch seconds of a timestamp collected from the UTC session."""
    return None if x is None else int((x.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds())


def log_rows(instance, downs, start=0, end=600, skip=()):
    """One attempt per 15 s from start to end; ``downs`` is a set of failed tick starts."""
    rows = []
    for t in range(start, end + 1, 15):
        if t in skip:
            continue
        rows.append((instance, "kafka_brokers", at(t + 0.4), t not in downs, None))
    return rows


def episodes(spark, folder):
    return sorted(
        (r.instance, secs(r.active_at), secs(r.fired_at), secs(r.resolved_at))
        for r in jobs.instance_down_episodes(spark, folder).collect()
    )


def test_four_down_ticks_do_not_fire(spark, make_tables):
    folder = make_tables(scrape_targets=BROKERS[:1], scrape_log=log_rows("b1", {15, 30, 45, 60}))
    assert episodes(spark, folder) == []


def test_fires_after_a_minute_and_resolves_on_recovery(spark, make_tables):
    folder = make_tables(scrape_targets=BROKERS[:1], scrape_log=log_rows("b1", {0, 15, 30, 45, 60}))
    assert episodes(spark, folder) == [("b1", 0, 60, 75)]


def test_missing_attempts_count_as_down_and_open_runs_stay_open(spark, make_tables):
    rows = log_rows("b1", {540, 555, 570, 585, 600}, skip={300, 315, 330, 345, 360})
    folder = make_tables(scrape_targets=BROKERS[:1], scrape_log=rows)
    assert episodes(spark, folder) == [("b1", 300, 360, 375), ("b1", 540, 600, None)]


def test_two_of_three_brokers_down_is_no_job_outage(spark, make_tables):
    downs = set(range(120, 240, 15))
    folder = make_tables(
        scrape_targets=BROKERS,
        scrape_log=log_rows("b1", downs) + log_rows("b2", downs) + log_rows("b3", set()),
    )
    assert len(episodes(spark, folder)) == 2
    assert jobs.job_outage_episodes(spark, folder).count() == 0


def test_all_brokers_down_is_a_job_outage(spark, make_tables):
    downs = set(range(120, 240, 15))
    folder = make_tables(scrape_targets=BROKERS, scrape_log=sum((log_rows(b, downs) for b, _, _ in BROKERS), []))
    got = [(r.cluster, secs(r.active_at)) for r in jobs.job_outage_episodes(spark, folder).collect()]
    assert got == [("c1", 120)]


def test_notifications_repeat_every_half_hour(spark):
    eps = spark.createDataFrame(
        [("KafkaBrokerDown", "b1", at(60), at(4000))], "alertname string, instance string, fired_at timestamp, resolved_at timestamp"
    )
    changes = mon.group_changes(eps)
    rows = sorted(
        (secs(r.ts), r.status, r.is_repeat, tuple(r.firing), tuple(r.resolved))
        for r in mon.notifications(changes, until_seconds=10000).collect()
    )
    assert rows == [
        (60, "firing", False, ("b1",), ()),
        (1860, "firing", True, ("b1",), ()),
        (3660, "firing", True, ("b1",), ()),
        (4000, "resolved", False, (), ("b1",)),
    ]


def test_group_membership_at_each_change(spark):
    eps = spark.createDataFrame(
        [("A", "b2", at(60), at(7300)), ("A", "b1", at(100), at(200)), ("A", "b3", at(150), None)],
        "alertname string, instance string, fired_at timestamp, resolved_at timestamp",
    )
    got = sorted((secs(r.ts), tuple(r.firing), tuple(r.resolved))
                 for r in mon.group_changes(eps).collect())
    assert got == [
        (60, ("b2",), ()),
        (100, ("b1", "b2"), ()),
        (150, ("b1", "b2", "b3"), ()),
        (200, ("b2", "b3"), ("b1",)),
        (7300, ("b3",), ("b2",)),
    ]


def test_jmx_relabel_rule(spark):
    t = at(0)
    raw = spark.createDataFrame(
        [
            ("kafka.server<type=T, name=N>[c1]Value", "i", t, 1.0),
            ("kafka.server<type=T, name=N><>Count: 3", "i", t, 1.0),
            ("kafka.server<type=ReplicaManager, name=UnderReplicatedPartitions><>Value", "i", t, 2.0),
            ("kafka.server<type=Request, name=Latency 99th>[]Value", "i", t, 3.0),
            ("java.lang<type=Memory><HeapMemoryUsage>used", "i", t, 4.0),
            ("kafka.server<type=T, name=N>[c1]Value", "i", t, 1.0),
            ("kafka.server<type=T, name=M>Value", "i", t, None),
            ("kafka.server<type=T, name=M>Value", "i", at(60), float("nan")),
        ],
        "bean string, instance string, ts timestamp, value double",
    )
    got = sorted((r.metric, r.clientId, r.value if r.value == r.value else "nan") for r in mon.relabel_metrics(raw).collect())
    assert got == [
        ("kafka_server_ReplicaManager_UnderReplicatedPartitions_", None, 2.0),
        ("kafka_server_T_M", None, "nan"),
        ("kafka_server_T_N", "c1", 1.0),
    ]


def test_latest_value_prefers_nan_on_equal_time(spark):
    t = at(0)
    s = spark.createDataFrame(
        [("m", "i", None, t, 1.0), ("m", "i", None, t, float("nan")), ("m", "i", None, at(-60), 5.0)],
        "metric string, instance string, clientId string, ts timestamp, value double",
    )
    r = mon.latest_values(s).first()
    assert r.ts == t.replace(tzinfo=None) and r.value != r.value and r.samples == 2


def test_event_stand_in_reference_values(spark, test_data_dir):
    rows = jobs.event_health_alerts(spark, f"{test_data_dir}/sf0.01").collect()
    assert len(rows) == 27
    assert sum(1 for r in rows if r.resolved_at is None) == 2
    first0 = min((r for r in rows if r.instance == 0), key=lambda r: r.active_at)
    assert (secs(first0.active_at), secs(first0.fired_at), secs(first0.resolved_at)) == (1500, 1560, 4065)


def test_tick_summary_adds_up(spark, test_data_dir):
    df = jobs.target_tick_summary(spark, f"{test_data_dir}/sf0.01")
    bad = df.where(F.col("ok_ticks") + F.col("failed_ticks") + F.col("missed_ticks") != F.col("ticks")).count()
    assert bad == 0


def test_generic_rule_over_labelled_samples(spark):
    rows = []
    for t in range(0, 315, 15):
        rows.append(("up", {"job": "kafka_brokers", "instance": "b1"}, at(t), 0.0 if 30 <= t <= 120 else 1.0))
        rows.append(("up", {"job": "zookeeper", "instance": "z1"}, at(t), 0.0))
        rows.append(("up", {"instance": "b2", "job": "kafka_brokers"}, at(t), 0.0 if t >= 240 else 1.0))
    samples = spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")
    eps = mon.alert_episodes(samples, "up", {"job": "kafka_brokers"}, 0.0, "KafkaBrokerDown",
                             {"severity": "critical"}, {"summary": "broker down"})
    got = sorted((r.labels["instance"], r.labels["severity"], r.annotations["summary"],
                  secs(r.active_at), secs(r.fired_at), secs(r.resolved_at)) for r in eps.collect())
    assert got == [("b1", "critical", "broker down", 30, 90, 135), ("b2", "critical", "broker down", 240, 300, None)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_groups_and_notifications_follow_the_episodes(spark, test_data_dir, scale):
    folder = f"{test_data_dir}/{scale}"
    eps = [(r.instance, secs(r.fired_at), secs(r.resolved_at)) for r in jobs.instance_down_episodes(spark, folder).collect()]
    changes = sorted({f for _, f, _ in eps} | {r for _, _, r in eps if r is not None})
    want_groups = []
    for t in changes:
        firing = sorted({i for i, f, r in eps if f <= t and (r is None or r > t)})
        resolved = sorted({i for i, _, r in eps if r == t})
        want_groups.append((t, tuple(firing), tuple(resolved)))
    got_groups = sorted((secs(r.ts), tuple(r.firing), tuple(r.resolved)) for r in jobs.alert_groups(spark, folder).collect())
    assert got_groups == want_groups

    last_tick = max(secs(r.ts) for r in jobs.target_up_samples(spark, folder).select("ts").distinct().collect())
    want = []
    for k, (t, firing, resolved) in enumerate(want_groups):
        want.append((t, "firing" if firing else "resolved", firing, resolved, False))
        nxt = want_groups[k + 1][0] if k + 1 < len(want_groups) else None
        r = t + 1800
        while firing and r <= last_tick and (nxt is None or r < nxt):
            want.append((r, "firing", firing, (), True))
            r += 1800
    got = sorted((secs(r.ts), r.status, tuple(r.firing), tuple(r.resolved), r.is_repeat)
                 for r in jobs.broker_down_notifications(spark, folder).collect())
    assert got == sorted(want)


def test_bean_with_a_line_end_after_it_is_not_exported(spark):
    bean = "kafka.server<type=BrokerTopicMetrics, name=BytesIn>Value"
    raw = spark.createDataFrame([(bean, "b1", None, 1.0), (bean + "\n", "b1", None, 2.0)],
                                "bean string, instance string, ts timestamp, value double")
    assert [r.value for r in relabel_metrics(raw).collect()] == [1.0]


def test_no_samples_from_an_empty_scrape_log(spark):
    log = spark.createDataFrame([], "instance string, job string, ts timestamp, ok boolean, duration_ms double")
    targets = spark.createDataFrame([("i", "j", "c")], "instance string, job string, cluster string")
    assert up_samples(log, targets, *tick_range(log)).count() == 0


def test_an_empty_log_stops_no_report(spark, make_tables):
    folder = make_tables(scrape_targets=[("b1", "kafka_brokers", "c1")], scrape_log=[])
    assert jobs.target_up_samples(spark, folder).count() == 0
    row = jobs.target_tick_summary(spark, folder).first()
    assert (row.ticks, row.availability) == (0, None)
    assert jobs.hourly_target_availability(spark, folder).count() == 0
