"""Broker monitoring: metric relabelling, target health and alerting.

Scrape attempts become an ``up`` sample per target and 15-second tick (ticks
aligned to the epoch): 1 when a successful scrape falls in the tick, else 0,
including ticks with no attempt at all.  An alert episode is a maximal run of
consecutive down ticks of a series; it fires once the run has held for a
minute (its fifth tick, active_at + 60 s) and resolves at the start of the
first up tick after it, or stays open when the run reaches the last tick.

Episodes are found from the *up* ticks alone: a run of down ticks is the gap
between two consecutive up ticks of a series (or before the first, or after
the last), so the full target x tick grid is never materialised for them.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.operators.sequences import with_neighbors, with_running_max

TICK_SECONDS = 15
HOLD_TICKS = 5  # a minute of down ticks, the fifth fires
TICKS_PER_HOUR = 3600 // TICK_SECONDS
TICKS_PER_BUCKET = 5760  # one day of ticks per sequence bucket
BROKER_JOB = "kafka_brokers"
ALERT_NAME = "KafkaBrokerDown"
SEVERITY = "critical"

# Export rule of the broker metrics agent: the whole bean must match;
# group 1 is the type, group 2 the name, group 4 the optional client id.
JMX_PATTERN = r"(?s)^kafka.server<type=(.+), name=(.+)>(\[(.+)\])?Value\z"
# Characters allowed in a metric name; each run of others becomes one '_'.
METRIC_NAME_INVALID = r"[^a-zA-Z0-9_:]+"


def relabel_metrics(raw: DataFrame) -> DataFrame:
    """Raw JMX readings -> ``(metric, instance, clientId, ts, value)`` samples."""
    bean = F.col("bean")
    keep = (
        bean.rlike(JMX_PATTERN)
        & ~bean.endswith("[]Value")
        & ~bean.endswith("Count")
        & ~bean.endswith("used")
        & F.col("value").isNotNull()
    )
    g1 = F.regexp_extract(bean, JMX_PATTERN, 1)
    g2 = F.regexp_extract(bean, JMX_PATTERN, 2)
    client = F.regexp_extract(bean, JMX_PATTERN, 4)
    metric = F.regexp_replace(F.concat(F.lit("kafka_server_"), g1, F.lit("_"), g2), METRIC_NAME_INVALID, "_")
    out = raw.where(keep).select(
        metric.alias("metric"),
        "instance",
        F.when(client != "", client).alias("clientId"),
        "ts",
        "value",
        "bean",
    )
    # Readings repeating (bean, instance, ts) are identical rows.
    return out.distinct().drop("bean")


def latest_values(samples: DataFrame) -> DataFrame:
    """Latest sample per series (metric, instance, clientId): greatest ts, then
    greatest value (NaN above all), with the count of distinct ts."""
    g = samples.groupBy("metric", "instance", "clientId").agg(
        F.max(F.struct("ts", "value")).alias("_last"),
        F.count_distinct("ts").alias("samples"),
    )
    return g.select("metric", "instance", "clientId", "_last.ts", "_last.value", "samples")


def tick_index(ts: Column) -> Column:
    """Epoch-aligned 15-second tick number of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(TICK_SECONDS * 1_000_000)).cast("long")


def tick_start(idx: Column) -> Column:
    """Start time of a tick number."""
    return F.timestamp_seconds(idx * TICK_SECONDS)


def tick_range(log: DataFrame) -> tuple[int, int]:
    """First and last tick number covered by the scrape log; (0, -1), no tick, if it is empty."""
    row = log.agg(F.min(tick_index(F.col("ts"))).alias("a"), F.max(tick_index(F.col("ts"))).alias("b")).first()
    return (0, -1) if row["a"] is None else (int(row["a"]), int(row["b"]))


def known_attempts(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Attempts of known targets as ``(instance, idx, ok)``."""
    return log.join(targets.select("instance"), "instance", "left_semi").select(
        "instance", tick_index(F.col("ts")).alias("idx"), "ok"
    )


def up_ticks(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct ``(instance, idx)`` ticks with a successful scrape."""
    return known_attempts(log, targets).where(F.col("ok")).select("instance", "idx").distinct()


def up_samples(log: DataFrame, targets: DataFrame, first: int, last: int) -> DataFrame:
    """``(job, instance, ts, up)`` for every target and tick in [first, last]."""
    # Hours first, dealt to many tasks, then their ticks.
    starts = F.sequence(F.lit(first), F.lit(last), F.lit(TICKS_PER_HOUR)) if first <= last else F.array().cast("array<int>")
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hours = targets.select("job", "instance", F.explode(starts).alias("_hour")).repartition(tasks, "instance", "_hour")
    ticks = F.sequence("_hour", F.least(F.col("_hour") + (TICKS_PER_HOUR - 1), F.lit(last)))
    grid = hours.select("job", "instance", F.explode(ticks).alias("idx"))
    ups = up_ticks(log, targets).withColumn("_up", F.lit(1))
    return grid.join(ups, ["instance", "idx"], "left").select(
        "job", "instance", tick_start(F.col("idx")).alias("ts"), F.coalesce("_up", F.lit(0)).alias("up")
    )


def down_runs(series: DataFrame, ups: DataFrame, key: str, first: int, last: int) -> DataFrame:
    """Maximal runs of down ticks per series: ``(key, start, end)`` tick numbers,
    with ``end == last`` for a run that reaches the last tick.

    ``series`` lists every series key once, ``ups`` holds ``(key, idx)`` up
    ticks.  Runs are the gaps between consecutive up ticks, plus the stretch
    before the first and after the last one.
    """
    # Previous up tick of each up tick, found within day-sized buckets of
    # ticks so one series never has to fit in one task.
    prev = with_neighbors(ups, [key], ["idx"], F.floor(F.col("idx") / TICKS_PER_BUCKET), ["idx"], nxt=False)
    gaps = prev.select(
        key,
        (F.coalesce(F.col("prev_idx"), F.lit(first - 1)) + 1).alias("start"),
        (F.col("idx") - 1).alias("end"),
    )
    last_up = series.join(ups.groupBy(key).agg(F.max("idx").alias("_m")), key, "left")
    tails = last_up.select(key, (F.coalesce("_m", F.lit(first - 1)) + 1).alias("start"), F.lit(last).alias("end"))
    runs = gaps.unionByName(tails)
    return runs.where(F.col("end") >= F.col("start"))


def fired_episodes(runs: DataFrame, key: str, last: int, hold_ticks: int = HOLD_TICKS) -> DataFrame:
    """Runs held for ``hold_ticks`` ticks as ``(key, active_at, fired_at, resolved_at)``."""
    held = runs.where(F.col("end") - F.col("start") + 1 >= hold_ticks)
    return held.select(
        key,
        tick_start(F.col("start")).alias("active_at"),
        tick_start(F.col("start") + (hold_ticks - 1)).alias("fired_at"),
        F.when(F.col("end") < last, tick_start(F.col("end") + 1)).alias("resolved_at"),
    )


def instance_episodes(log: DataFrame, targets: DataFrame, first: int, last: int) -> DataFrame:
    """Per-broker episodes with alert name and severity."""
    brokers = targets.where(F.col("job") == BROKER_JOB).select("instance", "job")
    ups = up_ticks(log, brokers)
    runs = down_runs(brokers.select("instance"), ups, "instance", first, last)
    eps = fired_episodes(runs, "instance", last).join(brokers, "instance")
    return eps.select(
        F.lit(ALERT_NAME).alias("alertname"),
        F.lit(SEVERITY).alias("severity"),
        "job",
        "instance",
        "active_at",
        "fired_at",
        "resolved_at",
    )


def cluster_outages(log: DataFrame, targets: DataFrame, first: int, last: int) -> DataFrame:
    """Episodes when every broker of a cluster is down in the same ticks."""
    brokers = targets.where(F.col("job") == BROKER_JOB).select("instance", "cluster")
    ups = up_ticks(log, brokers).join(brokers, "instance").select("cluster", "idx").distinct()
    runs = down_runs(brokers.select("cluster").distinct(), ups, "cluster", first, last)
    return fired_episodes(runs, "cluster", last)


# Width of the time buckets used to join change times with episode intervals.
BUCKET_SECONDS = 3600


def group_changes(episodes: DataFrame) -> DataFrame:
    """Membership of the alert group at each change time.

    Change times are every fired_at and resolved_at.  Each change is matched
    to the episodes firing at it through an equi-join on an hourly time
    bucket plus the interval test, so no change meets episodes of other hours
    and no change x episode product is formed.  The episode table is small
    next to the samples it came from; it is checkpointed once so the steps
    below do not recompute it.
    """
    eps = episodes.select("alertname", "instance", "fired_at", "resolved_at").checkpoint()
    changes = (
        eps.select("alertname", F.col("fired_at").alias("ts"))
        .unionByName(eps.where(F.col("resolved_at").isNotNull()).select("alertname", F.col("resolved_at").alias("ts")))
        .distinct()
    )
    # An open episode covers every later change; its buckets end at the last change.
    last_change = changes.agg(F.max("ts")).first()[0]
    horizon = F.coalesce(F.col("resolved_at"), F.lit(last_change).cast("timestamp"))
    spans = eps.select(
        "alertname", "instance", "fired_at", "resolved_at",
        F.explode(
            F.sequence(
                F.floor(F.unix_seconds("fired_at") / BUCKET_SECONDS),
                F.greatest(F.floor(F.unix_seconds(horizon) / BUCKET_SECONDS), F.floor(F.unix_seconds("fired_at") / BUCKET_SECONDS)),
            )
        ).alias("bucket"),
    )
    ch = changes.withColumn("bucket", F.floor(F.unix_seconds("ts") / BUCKET_SECONDS))
    firing = (
        ch.join(spans, ["alertname", "bucket"])
        .where((F.col("fired_at") <= F.col("ts")) & (F.col("resolved_at").isNull() | (F.col("resolved_at") > F.col("ts"))))
        .groupBy("alertname", "ts")
        .agg(F.array_sort(F.collect_set("instance")).alias("firing"))
    )
    resolved = (
        eps.where(F.col("resolved_at").isNotNull())
        .groupBy("alertname", F.col("resolved_at").alias("ts"))
        .agg(F.array_sort(F.collect_set("instance")).alias("resolved"))
    )
    empty = F.array().cast("array<string>")
    return changes.join(firing, ["alertname", "ts"], "left").join(resolved, ["alertname", "ts"], "left").select(
        "alertname", "ts", F.coalesce("firing", empty).alias("firing"), F.coalesce("resolved", empty).alias("resolved")
    )


def notifications(changes: DataFrame, until_seconds: int, repeat_seconds: int = 1800) -> DataFrame:
    """Rows to send for each alert name: one per change, then repeats every ``repeat_seconds`` while
    firing, strictly before the next change and no later than ``until``."""
    changes = changes.checkpoint()
    hour = F.floor(F.unix_seconds("ts") / BUCKET_SECONDS)
    seg = with_neighbors(changes, ["alertname"], ["ts"], hour, ["ts"], prev=False).withColumnRenamed("next_ts", "_next")
    firing = F.size("firing") > 0
    base = seg.select(
        "alertname",
        "ts",
        F.when(firing, "firing").otherwise("resolved").alias("status"),
        "firing",
        "resolved",
        F.lit(False).alias("is_repeat"),
    )
    t = F.unix_seconds("ts")
    nxt = F.unix_seconds("_next")
    # Last repeat: strictly before the next change and at most until.
    stop = F.least(F.coalesce(nxt - 1, F.lit(until_seconds)), F.lit(until_seconds))
    n = F.floor((stop - t) / repeat_seconds)
    rep = seg.where(firing & (n >= 1)).select(
        "alertname", "firing", "ts", F.explode(F.sequence(F.lit(1), n.cast("int"))).alias("k")
    )
    repeats = rep.select(
        "alertname",
        F.timestamp_seconds(F.unix_seconds("ts") + F.col("k") * repeat_seconds).alias("ts"),
        F.lit("firing").alias("status"),
        "firing",
        F.array().cast("array<string>").alias("resolved"),
        F.lit(True).alias("is_repeat"),
    )
    return base.unionByName(repeats)


def sample_episodes(samples: DataFrame, hold: int | Column = 60, stale_after: int = 300,
                    bucket_seconds: int = 86400) -> DataFrame:
    """Alert episodes over irregular samples ``(instance, t, up)`` (t in seconds).

    A run is a maximal stretch of consecutive down samples with no gap over
    ``stale_after``; it fires at its first sample at least ``hold`` seconds
    after its start.  It resolves at the next sample when that is up and
    within ``stale_after``, at the last down time + ``stale_after`` when the
    series goes silent longer, and stays open when no sample follows.

    Neighbours and run starts are found in time buckets per instance
    (``operators.sequences``), so a series with most of the samples is still
    spread over many tasks; runs are then plain grouped aggregates.
    """
    bucket = F.floor(F.col("t") / bucket_seconds)
    n = with_neighbors(samples, ["instance"], ["t"], bucket, ["t", "up"])
    down = n.where(F.col("up") == 0)
    starts = F.col("prev_t").isNull() | (F.col("prev_up") == 1) | (F.col("t") - F.col("prev_t") > stale_after)
    down = down.withColumn("_start_t", F.when(starts, F.col("t")))
    # Down samples are contiguous within a run, so a sample's run began at
    # the latest run start up to it among the down samples.
    runs = with_running_max(down, ["instance"], ["t"], bucket, "_start_t", "active")
    g = runs.groupBy("instance", "active").agg(
        F.min(F.when(F.col("t") - F.col("active") >= hold, F.col("t"))).alias("fired"),
        F.max("t").alias("last_down"),
        F.max_by("next_t", "t").alias("next_t"),
        F.max_by("next_up", "t").alias("next_up"),
    )
    resolved = (
        F.when(F.col("next_t").isNull(), F.lit(None))
        .when(F.col("next_t") - F.col("last_down") > stale_after, F.col("last_down") + stale_after)
        .when(F.col("next_up") == 1, F.col("next_t"))
    )
    return g.where(F.col("fired").isNotNull()).select(
        "instance",
        F.timestamp_seconds("active").alias("active_at"),
        F.timestamp_seconds("fired").alias("fired_at"),
        F.timestamp_seconds(resolved).alias("resolved_at"),
    )


@dataclass(frozen=True)
class AlertRule:
    """Fires for every series of ``metric`` with the given label values whose samples compare as stated for ``hold`` seconds."""

    alertname: str
    metric: str
    comparison: str
    threshold: float
    hold: int = 60
    severity: str = "warning"
    labels: tuple[tuple[str, str], ...] = ()

    def applies(self) -> Column:
        chosen = F.col("metric") == self.metric
        for label, value in self.labels:
            chosen = chosen & F.col(label).eqNullSafe(value)
        return chosen

    def met(self) -> Column:
        compare = {"=": "eq", "!=": "ne", ">": "gt", ">=": "ge", "<": "lt", "<=": "le"}[self.comparison]
        return ~F.isnan("value") & getattr(operator, compare)(F.col("value"), F.lit(float(self.threshold)))


def rule_episodes(samples: DataFrame, rules: Sequence[AlertRule], stale_after: int = 300) -> DataFrame:
    """``(alertname, severity, instance, clientId, active_at, fired_at, resolved_at)`` of every alert that fired.

    ``samples`` is ``(metric, job, instance, clientId, ts, value)``; all rules
    are evaluated in one pass over it.  NaN and null meet no rule, and samples
    of a series at the same time count as one that meets a rule if any does.
    """
    verdicts = F.array(*[
        F.when(r.applies(), F.struct(F.lit(r.alertname).alias("alertname"), F.lit(r.severity).alias("severity"),
                                     F.lit(r.hold).alias("hold"), F.coalesce(r.met(), F.lit(False)).alias("met")))
        for r in rules
    ])
    judged = samples.select("*", F.explode(F.array_compact(verdicts)).alias("rule"))
    schema = "alertname string, severity string, hold int, metric string, job string, instance string, clientId string"
    # As text, because null labels must be equal too.
    series = F.to_json(F.struct("rule.alertname", "rule.severity", "rule.hold", "metric", "job", "instance", "clientId"))
    seconds = (F.unix_micros("ts").cast("decimal(20,0)") / 1_000_000).cast("decimal(20,6)")
    marked = judged.select(series.alias("instance"), seconds.alias("t"), F.when(F.col("rule.met"), 0).otherwise(1).alias("up"))
    hold = F.get_json_object("instance", "$.hold").cast("int")
    found = sample_episodes(marked.groupBy("instance", "t").agg(F.min("up").alias("up")), hold, stale_after)
    named = found.withColumn("s", F.from_json("instance", schema))
    return named.select("s.alertname", "s.severity", "s.instance", "s.clientId", "active_at", "fired_at", "resolved_at")


def alert_episodes(samples: DataFrame, metric: str, match: dict[str, str], firing_value: float,
                   name: str, labels: dict[str, str], annotations: dict[str, str],
                   hold: int = 60, stale_after: int = 300) -> DataFrame:
    """Alert episodes of a threshold rule over labelled metric samples.

    ``samples`` is ``(metric, labels map<string,string>, ts, value)``.  The
    rule selects samples of ``metric`` whose labels include every ``match``
    pair, and a sample is failing when ``value == firing_value``.  Each label
    set is its own series; an episode fires once failing samples have held
    for ``hold`` seconds, resolves on the first passing sample, or at the last
    failing sample + ``stale_after`` when the series goes silent.  Output:
    ``(alertname, labels, annotations, active_at, fired_at, resolved_at)``,
    with the rule's labels added to the series labels.
    """
    chosen = samples.where(F.col("metric") == metric)
    for k, v in match.items():
        chosen = chosen.where(F.try_element_at(F.col("labels"), F.lit(k)) == F.lit(v))
    # Maps cannot be grouped on; the sorted entries identify a series.
    series = F.to_json(F.array_sort(F.map_entries("labels")))
    s = chosen.select(
        series.alias("instance"),
        F.unix_seconds("ts").alias("t"),
        F.when(F.col("value") == F.lit(firing_value), 0).otherwise(1).alias("up"),
    ).groupBy("instance", "t").agg(F.min("up").alias("up"))
    eps = sample_episodes(s, hold=hold, stale_after=stale_after)
    keys = chosen.select(series.alias("instance"), "labels").dropDuplicates(["instance"])
    rule_labels = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv]) if labels else F.create_map().cast("map<string,string>")
    notes = F.create_map(*[F.lit(x) for kv in annotations.items() for x in kv]) if annotations else F.create_map().cast("map<string,string>")
    return eps.join(keys, "instance").select(
        F.lit(name).alias("alertname"),
        F.map_concat("labels", rule_labels).alias("labels"),
        notes.alias("annotations"),
        "active_at",
        "fired_at",
        "resolved_at",
    )
