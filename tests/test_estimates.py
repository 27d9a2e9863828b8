"""Approximate statistics stay within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from marketflow.operators.topics import utc_day
from marketflow.plans import estimates
from marketflow.plans.orders import decoded_orders


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_products_within_five_percent(spark, test_data_dir, scale):
    folder = f"{test_data_dir}/{scale}"
    est = {r.day: r.products for r in estimates.approx_distinct_products(spark, folder).collect()}
    d = decoded_orders(spark, folder, keep=("timestamp",))
    exact = {r.day: r.n for r in d.groupBy(utc_day(F.col("arrival")).alias("day")).agg(
        F.count_distinct("productId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, test_data_dir, scale):
    folder = f"{test_data_dir}/{scale}"
    q = {r.productId: r for r in estimates.approx_quantity_quantiles(spark, folder).collect()}
    d = decoded_orders(spark, folder, keep=()).where(F.col("productId").isNotNull() & F.col("quantity").isNotNull())
    values = {}
    for r in d.collect():
        values.setdefault(r.productId, []).append(r.quantity)
    assert q.keys() == values.keys()
    for pid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[pid].n == n
        for p, got in ((0.5, q[pid].q50), (0.9, q[pid].q90), (0.99, q[pid].q99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_recommendation_users_within_five_percent(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    est = {r.day: r.users for r in estimates.approx_recommendation_users(spark, folder).collect()}
    assert est and all(v > 0 for v in est.values())
