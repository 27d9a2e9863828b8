"""Jobs that write: file loading, quarantines, publishing and catalog merges."""

import pytest
from pyspark.sql import functions as F

from marketflow.plans import catalog, commands, loads, orders
from marketflow.sources.topics import distinct_positions, topic_rows


def test_catalog_file_lines_are_kept_exactly(spark, tmp_path):
    # A made-up catalog export with a byte order mark, CRLF, blank and comment lines.
    lines = ['﻿{"id":"p1","name":"Lamp"}\r', "", "   ", "# export 2026-03-01", "not json", '{"id":"p1","name":"Lamp"}\r']
    path = tmp_path / "products.json"
    path.write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    out = str(tmp_path / "topics")
    recs = loads.load_catalog_file(spark, str(path), out)
    got = [(r.line_no, r.key, r.value) for r in recs.orderBy("line_no").collect()]
    assert got == [(i + 1, None, v) for i, v in enumerate(lines)]
    written = topic_rows(spark, out, ["products_raw"])
    assert [r.value for r in written.orderBy("offset").collect()] == lines


def test_missing_catalog_file_fails(spark, tmp_path):
    with pytest.raises(Exception):
        loads.load_catalog_file(spark, str(tmp_path / "absent.json"), str(tmp_path / "topics")).count()


def test_checked_catalog_load_splits_lines(spark, test_data_dir, tmp_path):
    folder = f"{test_data_dir}/sf0.001"
    target, quarantine = str(tmp_path / "topics"), str(tmp_path / "quarantine")
    loads.load_checked_catalog(spark, folder, target, quarantine)
    status = catalog.catalog_line_validation(spark, folder)
    ok = status.where(F.col("status") == "ok").count()
    assert topic_rows(spark, target, ["products_raw"]).count() == ok
    assert spark.read.parquet(quarantine).count() == status.count() - ok


def test_order_quarantine_split_is_whole(spark, test_data_dir, tmp_path):
    folder = f"{test_data_dir}/odd"
    q, passed = str(tmp_path / "q"), str(tmp_path / "passed")
    loads.quarantine_orders(spark, folder, q, passed)
    positions = distinct_positions(topic_rows(spark, folder, ["orders"], ["partition", "offset"])).count()
    assert spark.read.parquet(q).count() + topic_rows(spark, passed, ["orders"]).count() == positions
    assert spark.read.parquet(q).count() == orders.order_quarantine(spark, folder).count()


def test_client_totals_through_the_topic(spark, test_data_dir, tmp_path):
    folder = f"{test_data_dir}/sf0.001"
    via = loads.client_totals_via_topic(spark, folder, str(tmp_path / "topics"))
    direct = commands.client_order_totals(spark, folder)
    assert sorted(via.collect(), key=repr) == sorted(direct.collect(), key=repr)


def test_catalog_merge_in_steps_equals_one_merge(spark, test_data_dir, tmp_path):
    folder = f"{test_data_dir}/sf0.01"
    rows = distinct_positions(topic_rows(spark, folder, ["products"]))
    cut = rows.agg(F.expr("percentile_approx(unix_micros(timestamp), 0.5)")).first()[0]
    early = rows.where(F.unix_micros("timestamp") <= cut)
    late = rows.where(F.unix_micros("timestamp") > cut)
    stepwise = str(tmp_path / "stepwise")
    loads.merge_catalog(spark, early, stepwise)
    loads.merge_catalog(spark, late, stepwise)
    once = str(tmp_path / "once")
    loads.merge_catalog(spark, rows, once)
    a = sorted(loads.read_catalog(spark, stepwise).collect(), key=repr)
    b = sorted(loads.read_catalog(spark, once).collect(), key=repr)
    c = sorted(catalog.current_catalog_merge(spark, folder).collect(), key=repr)
    assert a == b == c


def test_command_quarantine(spark, test_data_dir, tmp_path):
    folder = f"{test_data_dir}/odd"
    q = str(tmp_path / "q")
    loads.quarantine_commands(spark, folder, q)
    bad = commands.command_validation(spark, folder).where(F.col("status") != "ok").count()
    assert spark.read.parquet(q).count() == bad


def test_line_numbers_follow_the_file_across_many_splits(spark, tmp_path):
    from marketflow.sources.files import ingest_lines

    lines = [f'{{"id":"p{i}","name":"item {i}"}}' for i in range(400)]
    path = tmp_path / "many.json"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = ingest_lines(spark, str(path))
        assert df.rdd.getNumPartitions() > 1
        got = [(r.line_no, r.value) for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i + 1, v) for i, v in enumerate(lines)]
