"""Comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "topic_records", "catalog_lines", "term_list_versions", "client_commands", "scrape_targets",
    "scrape_log", "jmx_readings", "part", "lineitem", "events", "documents",
    "visit_commands", "order_users", "committed_offsets",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def compare(spark_df, sql: str, folder: str) -> None:
    got = norm_rows(tuple(r) for r in spark_df.collect())
    want = norm_rows(run_sql(sql, folder))
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=repr)[:5]
        missing = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
