"""Physical plan checks: pushdown, joins on pieces of terms, no Python on batch paths."""

import pytest

from marketflow.plans import moderation, orders, search, topics


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_totals_prune_columns_and_push_the_topic_filter(spark, test_data_dir):
    p = plan(orders.units_per_product(spark, f"{test_data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,orders)]" in p
    assert "ReadSchema: struct<value:string,topic:string,partition:int,offset:bigint>" in p
    assert "SortAggregate" not in p


@pytest.mark.parametrize(
    "job",
    [orders.units_per_product, moderation.catalog_moderation, search.name_postings, topics.topic_hourly_volume,
     search.part_fuzzy_search],
)
def test_no_python_udf_on_batch_paths(spark, test_data_dir, job):
    p = plan(job(spark, f"{test_data_dir}/sf0.001"))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_top_k_uses_a_group_limit(spark, test_data_dir):
    p = plan(search.documents_bm25_top10(spark, f"{test_data_dir}/sf0.001"))
    assert "WindowGroupLimit" in p


@pytest.mark.parametrize("job", [orders.hourly_order_units, topics.topic_hourly_volume])
def test_hours_do_not_depend_on_the_session_zone(spark, test_data_dir, job):
    from pyspark.sql import functions as F

    folder = f"{test_data_dir}/sf0.001"

    def instants():
        df = job(spark, folder)
        return sorted(map(repr, df.select(*[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c)
                                             for c, t in df.dtypes]).collect()))

    before = instants()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert instants() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
