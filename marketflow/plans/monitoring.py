"""Broker monitoring jobs: samples, health, episodes and notifications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import monitoring as mon
from marketflow.sources.tables import read_table
from marketflow.workspace import work_root


def _inputs(spark: SparkSession, data_dir: str):
    work_root(spark)  # checkpoint folder for the small intermediate tables
    log = read_table(spark, data_dir, "scrape_log").select("instance", "ts", "ok")
    targets = read_table(spark, data_dir, "scrape_targets")
    first, last = mon.tick_range(log)
    return log, targets, first, last


def jmx_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw broker JMX readings renamed into metric samples."""
    return mon.relabel_metrics(read_table(spark, data_dir, "jmx_readings"))


def metric_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest relabelled sample of every broker metric series."""
    return mon.latest_values(jmx_relabel(spark, data_dir))


def target_up_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """An up sample per target and 15-second tick."""
    log, targets, first, last = _inputs(spark, data_dir)
    return mon.up_samples(log, targets, first, last)


def target_tick_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful, failed and missed ticks and availability per target."""
    log, targets, first, last = _inputs(spark, data_dir)
    ticks = last - first + 1
    per_tick = mon.known_attempts(log, targets).groupBy("instance", "idx").agg(F.max(F.col("ok").cast("int")).alias("ok"))
    per_target = per_tick.groupBy("instance").agg(
        F.count(F.lit(1)).alias("seen"), F.sum("ok").cast("long").alias("ok_ticks")
    )
    t = targets.join(per_target, "instance", "left")
    ok_ticks = F.coalesce("ok_ticks", F.lit(0))
    seen = F.coalesce("seen", F.lit(0))
    return t.select(
        "instance",
        "job",
        F.lit(ticks).cast("long").alias("ticks"),
        ok_ticks.cast("long").alias("ok_ticks"),
        (seen - ok_ticks).cast("long").alias("failed_ticks"),
        (F.lit(ticks) - seen).cast("long").alias("missed_ticks"),
        F.try_divide(ok_ticks, F.lit(ticks)).cast("double").alias("availability"),
    )


def instance_down_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker-down alert episodes per broker instance."""
    log, targets, first, last = _inputs(spark, data_dir)
    return mon.instance_episodes(log, targets, first, last)


def job_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes when every broker of a cluster is down at once."""
    log, targets, first, last = _inputs(spark, data_dir)
    return mon.cluster_outages(log, targets, first, last)


def alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership of the broker-down alert group at every change."""
    return mon.group_changes(instance_down_episodes(spark, data_dir))


def broker_down_notifications(spark: SparkSession, data_dir: str, until=None, repeat_seconds: int = 1800) -> DataFrame:
    """Grouped broker-down notifications, repeats and all-clears."""
    log, targets, first, last = _inputs(spark, data_dir)
    changes = mon.group_changes(mon.instance_episodes(log, targets, first, last))
    until_seconds = int(until) if until is not None else last * mon.TICK_SECONDS
    return mon.notifications(changes, until_seconds, repeat_seconds).drop("alertname")


DEFAULT_RULES = (
    mon.AlertRule(mon.ALERT_NAME, "up", "=", 0, severity=mon.SEVERITY, labels=(("job", mon.BROKER_JOB),)),
    mon.AlertRule("UnderReplicatedPartitions", "kafka_server_ReplicaManager_UnderReplicatedPartitions_", ">", 0),
    mon.AlertRule("ConsumerThrottled", "kafka_server_Fetch_ThrottleTime", ">", 0),
)


def alert_rule_episodes(spark: SparkSession, data_dir: str, rules: Sequence[mon.AlertRule] = DEFAULT_RULES) -> DataFrame:
    """Every alert that fired under ``rules``, over target health and broker metrics."""
    up = target_up_samples(spark, data_dir).select(
        F.lit("up").alias("metric"), "job", "instance", F.lit(None).cast("string").alias("clientId"), "ts",
        F.col("up").cast("double").alias("value"),
    )
    metrics = jmx_relabel(spark, data_dir).withColumn("job", F.lit(None).cast("string"))
    return mon.rule_episodes(up.unionByName(metrics), rules)


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes, open episodes and firing seconds per broker."""
    log, targets, first, last = _inputs(spark, data_dir)
    eps = mon.instance_episodes(log, targets, first, last)
    end = F.timestamp_seconds(F.lit((last + 1) * mon.TICK_SECONDS))
    secs = F.unix_seconds(F.coalesce("resolved_at", end)) - F.unix_seconds("fired_at")
    per = eps.groupBy("instance").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum(F.col("resolved_at").isNull().cast("long")).alias("open_episodes"),
        F.sum(secs).alias("firing_seconds"),
    )
    brokers = targets.where(F.col("job") == mon.BROKER_JOB).select("instance", "cluster")
    return brokers.join(per, "instance", "left").select(
        "instance",
        "cluster",
        F.coalesce("episodes", F.lit(0)).cast("long").alias("episodes"),
        F.coalesce("open_episodes", F.lit(0)).cast("long").alias("open_episodes"),
        F.coalesce("firing_seconds", F.lit(0)).cast("long").alias("firing_seconds"),
    )


# Stand-in health samples built from events: instance = event_id mod 3,
# tick = event_id div 3 at 15 s per tick, down on an error event or when
# tick mod 400 lies in [100 + 20 i, 270 + 10 i].
STANDIN_PERIOD = 400


def event_health_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(instance, t, up)`` stand-in health samples, one per instance and time."""
    ev = read_table(spark, data_dir, "events").select("event_id", "event_type")
    i = F.pmod(F.col("event_id"), F.lit(3))
    tick = F.floor(F.col("event_id") / 3)
    phase = F.pmod(tick, F.lit(STANDIN_PERIOD))
    down = (F.col("event_type") == "error") | phase.between(100 + 20 * i, 270 + 10 * i)
    s = ev.select(i.cast("int").alias("instance"), (tick * 15).alias("t"),
                  F.when(F.coalesce(down, F.lit(False)), 0).otherwise(1).alias("up"))
    return s.groupBy("instance", "t").agg(F.min("up").alias("up"))


def event_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instance-down rule on stand-in health samples built from events."""
    return mon.sample_episodes(event_health_samples(spark, data_dir))



def hourly_target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and UTC hour of the monitoring window: ticks in the hour,
    ticks with a successful scrape, and their ratio.  Hours at the window's
    edges count only the ticks inside the window."""
    log, targets, first, last = _inputs(spark, data_dir)
    ups = mon.up_ticks(log, targets).groupBy("instance", F.floor(F.col("idx") / mon.TICKS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("ok_ticks")
    )
    hours = targets.select(
        "instance", "job",
        F.explode(F.sequence(F.lit(first // mon.TICKS_PER_HOUR), F.lit(last // mon.TICKS_PER_HOUR))).alias("hour"),
    )
    lo = F.greatest(F.col("hour") * mon.TICKS_PER_HOUR, F.lit(first))
    hi = F.least(F.col("hour") * mon.TICKS_PER_HOUR + mon.TICKS_PER_HOUR - 1, F.lit(last))
    ticks = (hi - lo + 1).cast("long")
    ok = F.coalesce("ok_ticks", F.lit(0)).cast("long")
    return hours.where(ticks > 0).join(ups, ["instance", "hour"], "left").select(
        "instance",
        "job",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        ticks.alias("ticks"),
        ok.alias("ok_ticks"),
        F.try_divide(ok, ticks).alias("availability"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests: ticks are epoch-aligned 15-second
# intervals from the earliest to the latest attempt.

TICKS_SQL = """
bounds AS (
  SELECT CAST(floor(MIN(epoch_us(ts)) / 15000000) AS BIGINT) AS first_idx,
         CAST(floor(MAX(epoch_us(ts)) / 15000000) AS BIGINT) AS last_idx
  FROM scrape_log
),
attempts AS (
  SELECT l.instance, CAST(floor(epoch_us(l.ts) / 15000000) AS BIGINT) AS idx, l.ok
  FROM scrape_log l JOIN scrape_targets t USING (instance)
),
grid AS (
  SELECT t.job, t.instance, t.cluster, g.idx
  FROM scrape_targets t, bounds b, range(b.first_idx, b.last_idx + 1) g(idx)
),
up AS (
  SELECT g.job, g.instance, g.cluster, g.idx,
    CASE WHEN EXISTS (SELECT 1 FROM attempts a WHERE a.instance = g.instance AND a.idx = g.idx AND a.ok) THEN 1 ELSE 0 END AS up
  FROM grid g
)
"""

TARGET_UP_SAMPLES_SQL = "WITH " + TICKS_SQL + "SELECT job, instance, to_timestamp(idx * 15) AS ts, up FROM up"

TARGET_TICK_SUMMARY_SQL = (
    "WITH " + TICKS_SQL
    + """, per_tick AS (SELECT instance, idx, MAX(CAST(ok AS INTEGER)) AS ok FROM attempts GROUP BY 1, 2)
SELECT t.instance, t.job, b.last_idx - b.first_idx + 1 AS ticks,
  CAST(COALESCE(SUM(p.ok), 0) AS BIGINT) AS ok_ticks,
  CAST(COUNT(p.idx) - COALESCE(SUM(p.ok), 0) AS BIGINT) AS failed_ticks,
  CAST(b.last_idx - b.first_idx + 1 - COUNT(p.idx) AS BIGINT) AS missed_ticks,
  COALESCE(SUM(p.ok), 0) / (b.last_idx - b.first_idx + 1) AS availability
FROM scrape_targets t CROSS JOIN bounds b LEFT JOIN per_tick p USING (instance)
GROUP BY t.instance, t.job, b.first_idx, b.last_idx"""
)

EPISODES_SQL = (
    TICKS_SQL
    + """, broker_up AS (SELECT * FROM up WHERE job = 'kafka_brokers'),
runs AS (
  SELECT instance, job, idx, up,
    idx - row_number() OVER (PARTITION BY instance, up ORDER BY idx) AS grp
  FROM broker_up
),
episodes AS (
  SELECT r.instance, r.job, MIN(r.idx) AS s, MAX(r.idx) AS e
  FROM runs r WHERE up = 0 GROUP BY r.instance, r.job, r.grp HAVING COUNT(*) >= 5
)
"""
)

INSTANCE_DOWN_EPISODES_SQL = (
    "WITH " + EPISODES_SQL
    + """SELECT 'KafkaBrokerDown' AS alertname, 'critical' AS severity, job, instance,
  to_timestamp(s * 15) AS active_at, to_timestamp((s + 4) * 15) AS fired_at,
  CASE WHEN e < (SELECT last_idx FROM bounds) THEN to_timestamp((e + 1) * 15) END AS resolved_at
FROM episodes"""
)

JOB_OUTAGE_EPISODES_SQL = (
    "WITH " + TICKS_SQL
    + """, cluster_up AS (
  SELECT cluster, idx, MAX(up) AS up FROM up WHERE job = 'kafka_brokers' GROUP BY cluster, idx
), runs AS (
  SELECT cluster, idx, up, idx - row_number() OVER (PARTITION BY cluster, up ORDER BY idx) AS grp FROM cluster_up
), episodes AS (
  SELECT cluster, MIN(idx) AS s, MAX(idx) AS e FROM runs WHERE up = 0 GROUP BY cluster, grp HAVING COUNT(*) >= 5
)
SELECT cluster, to_timestamp(s * 15) AS active_at, to_timestamp((s + 4) * 15) AS fired_at,
  CASE WHEN e < (SELECT last_idx FROM bounds) THEN to_timestamp((e + 1) * 15) END AS resolved_at
FROM episodes"""
)

EPISODE_SUMMARY_SQL = (
    "WITH " + EPISODES_SQL
    + """SELECT t.instance, t.cluster, COUNT(ep.s) AS episodes,
  CAST(COALESCE(SUM(CASE WHEN ep.s IS NOT NULL AND ep.e >= (SELECT last_idx FROM bounds) THEN 1 ELSE 0 END), 0) AS BIGINT) AS open_episodes,
  CAST(COALESCE(SUM(CASE WHEN ep.s IS NULL THEN 0
        WHEN ep.e >= (SELECT last_idx FROM bounds) THEN ((SELECT last_idx FROM bounds) + 1) * 15 - (ep.s + 4) * 15
        ELSE (ep.e + 1) * 15 - (ep.s + 4) * 15 END), 0) AS BIGINT) AS firing_seconds
FROM scrape_targets t LEFT JOIN episodes ep USING (instance)
WHERE t.job = 'kafka_brokers'
GROUP BY t.instance, t.cluster"""
)

JMX_RELABEL_SQL = """
WITH m AS (
  SELECT DISTINCT bean, instance, ts, value,
    regexp_extract(bean, '^kafka.server<type=(.+), name=(.+)>(\\[(.+)\\])?Value$', 1) AS g1,
    regexp_extract(bean, '^kafka.server<type=(.+), name=(.+)>(\\[(.+)\\])?Value$', 2) AS g2,
    regexp_extract(bean, '^kafka.server<type=(.+), name=(.+)>(\\[(.+)\\])?Value$', 4) AS g4
  FROM jmx_readings
  WHERE regexp_full_match(bean, 'kafka.server<type=(.+), name=(.+)>(\\[(.+)\\])?Value')
    AND value IS NOT NULL AND NOT suffix(bean, '[]Value') AND NOT suffix(bean, 'Count') AND NOT suffix(bean, 'used')
)
SELECT regexp_replace('kafka_server_' || g1 || '_' || g2, '[^a-zA-Z0-9_:]+', '_', 'g') AS metric,
  instance, NULLIF(g4, '') AS clientId, ts, value
FROM m
"""

EVENT_HEALTH_ALERTS_SQL = """
WITH s0 AS (
  SELECT CAST(event_id % 3 AS INTEGER) AS instance, (event_id // 3) * 15 AS t,
    CASE WHEN event_type = 'error' OR ((event_id // 3) % 400) BETWEEN 100 + 20 * (event_id % 3) AND 270 + 10 * (event_id % 3)
         THEN 0 ELSE 1 END AS up
  FROM events
),
s AS (SELECT instance, t, MIN(up) AS up FROM s0 GROUP BY 1, 2),
w AS (
  SELECT *, lag(t) OVER (PARTITION BY instance ORDER BY t) AS pt, lag(up) OVER (PARTITION BY instance ORDER BY t) AS pu,
    lead(t) OVER (PARTITION BY instance ORDER BY t) AS nt, lead(up) OVER (PARTITION BY instance ORDER BY t) AS nu
  FROM s
),
d AS (
  SELECT *, SUM(CASE WHEN pt IS NULL OR pu = 1 OR t - pt > 300 THEN 1 ELSE 0 END)
    OVER (PARTITION BY instance ORDER BY t ROWS UNBOUNDED PRECEDING) AS run
  FROM w WHERE up = 0
),
r AS (
  SELECT instance, run, MIN(t) AS active, MAX(t) AS last_down, arg_max(nt, t) AS nt, arg_max(nu, t) AS nu FROM d GROUP BY 1, 2
),
f AS (
  SELECT r.*, (SELECT MIN(d.t) FROM d WHERE d.instance = r.instance AND d.run = r.run AND d.t - r.active >= 60) AS fired FROM r
)
SELECT instance, to_timestamp(active) AS active_at, to_timestamp(fired) AS fired_at,
  CASE WHEN nt IS NULL THEN NULL WHEN nt - last_down > 300 THEN to_timestamp(last_down + 300)
       WHEN nu = 1 THEN to_timestamp(nt) END AS resolved_at
FROM f WHERE fired IS NOT NULL
"""

METRIC_LATEST_VALUES_SQL = (
    "WITH s AS (" + JMX_RELABEL_SQL + """)
SELECT metric, instance, clientId, arg_max(ts, (ts, value)) AS ts, arg_max(value, (ts, value)) AS value,
  COUNT(DISTINCT ts) AS samples
FROM s GROUP BY metric, instance, clientId"""
)

HOURLY_TARGET_AVAILABILITY_SQL = (
    "WITH " + TICKS_SQL
    + """SELECT instance, job, to_timestamp((idx // 240) * 3600) AS hour_start, COUNT(*) AS ticks,
  CAST(SUM(up) AS BIGINT) AS ok_ticks, SUM(up) / COUNT(*) AS availability
FROM up GROUP BY instance, job, idx // 240"""
)

ALERT_RULE_EPISODES_SQL = (
    "WITH health AS (" + TARGET_UP_SAMPLES_SQL + "), metrics AS (" + JMX_RELABEL_SQL
    + """), samples AS (
  SELECT 'up' AS metric, job, instance, CAST(NULL AS VARCHAR) AS clientId, ts, CAST(up AS DOUBLE) AS value FROM health
  UNION ALL SELECT metric, NULL, instance, clientId, ts, value FROM metrics
), judged AS (
  SELECT 'KafkaBrokerDown' AS alertname, 'critical' AS severity, instance, clientId, ts, value = 0 AS met
  FROM samples WHERE metric = 'up' AND job = 'kafka_brokers'
  UNION ALL
  SELECT CASE metric WHEN 'kafka_server_Fetch_ThrottleTime' THEN 'ConsumerThrottled' ELSE 'UnderReplicatedPartitions' END,
    'warning', instance, clientId, ts, value > 0 AND CAST(value AS VARCHAR) <> 'nan'
  FROM samples
  WHERE metric IN ('kafka_server_Fetch_ThrottleTime', 'kafka_server_ReplicaManager_UnderReplicatedPartitions_')
), series AS (
  SELECT alertname, severity, instance, clientId, epoch_us(ts) AS t, bool_or(met) AS met FROM judged GROUP BY ALL
), near AS (
  SELECT *, lag(t) OVER w AS before, lag(met) OVER w AS met_before, lead(t) OVER w AS after
  FROM series WINDOW w AS (PARTITION BY alertname, instance, clientId ORDER BY t)
), runs AS (
  SELECT *, MAX(CASE WHEN met_before AND t - before <= 300000000 THEN NULL ELSE t END)
    OVER (PARTITION BY alertname, instance, clientId ORDER BY t) AS active
  FROM near WHERE met
)
SELECT alertname, severity, instance, clientId, make_timestamptz(active) AS active_at,
  make_timestamptz(MIN(t) FILTER (t - active >= 60000000)) AS fired_at,
  make_timestamptz(CASE WHEN arg_max(COALESCE(after, -1), t) >= 0 THEN least(arg_max(after, t), MAX(t) + 300000000) END) AS resolved_at
FROM runs GROUP BY alertname, severity, instance, clientId, active
HAVING COUNT(*) FILTER (t - active >= 60000000) > 0"""
)
