"""Recommendation answers for the requests on the recommendations topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import with_string_fields
from marketflow.operators import commands as cmd
from marketflow.operators import orders as order_ops
from marketflow.operators import recommend as rec
from marketflow.plans.orders import decoded_orders
from marketflow.sources.tables import read_table
from marketflow.sources.topics import distinct_positions, topic_rows
from marketflow.workspace import work_root


def product_recommendations(spark: SparkSession, data_dir: str, k: int = rec.ANSWER_TOP) -> DataFrame:
    """For every recommendation request on the bus: the k products the user
    is most likely to order, as ``(partition, offset, user, rank, productId, score)``."""
    commands = cmd.distinct_commands(read_table(spark, data_dir, "client_commands"))
    affinity = rec.host_affinity(cmd.order_commands(commands), k)
    hosts = rec.user_hosts(cmd.recommend_commands(commands))
    popular = rec.popularity(order_ops.order_totals(decoded_orders(spark, data_dir, keep=())), k)
    rows = topic_rows(spark, data_dir, ["recommendations"], ["partition", "offset", "value"])
    requests = distinct_positions(
        with_string_fields(rows, {"user": "user"}).select("partition", "offset", "user")
    ).where(F.col("user").isNotNull())
    answers = rec.recommend(requests, affinity, hosts, popular, k)
    return requests.join(answers, "user").select("partition", "offset", "user", "rank", "productId", "score")


def recommendation_backtest(spark: SparkSession, data_dir: str, split: str = "2026-03-25 00:00:00+00:00",
                            k: int = 10) -> DataFrame:
    """Recommendations learned from orders before ``split`` next to the new
    products each user ordered from then on."""
    users = read_table(spark, data_dir, "order_users").where(F.col("user").isNotNull()).distinct()
    orders = decoded_orders(spark, data_dir, keep=("partition", "offset", "timestamp"))
    before = F.col("arrival") < F.lit(split).cast("timestamp")
    history = (
        orders.where(F.col("productId").isNotNull()).join(users, ["partition", "offset"])
        .groupBy("user", "productId")
        .agg(F.count_if(before).alias("orders"))
    )
    work_root(spark)
    history = history.checkpoint()
    known = history.where(F.col("orders") > 0)
    bought = (
        history.where(F.col("orders") == 0).join(known.select("user").distinct(), "user", "left_semi")
        .groupBy("user").agg(F.sort_array(F.collect_list("productId")).alias("bought"))
    )
    best = rec.new_products(known, bought.select("user"), k).groupBy("user").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("_s"), "productId"))).alias("best")
    )
    recommended = F.coalesce(F.col("best.productId"), F.array().cast("array<string>"))
    result = bought.join(best, "user", "left").select("user", "bought", recommended.alias("recommended"))
    return result.withColumn("hits", F.size(F.array_intersect("bought", "recommended")).cast("long"))
