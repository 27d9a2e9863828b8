"""Product recommendations learned from orders and recommendation requests.

Orders carry no user, but the shop client logs the host every command comes
from.  A user's requests tie the user to hosts, and the orders placed from a
host show what is bought there.  A product's score for a user is the best of

* host affinity: over the user's hosts, the share of the user's requests made
  from the host times the share of the host's ordered units going to the
  product, and
* popularity: the product's share of all units on the orders topic, so users
  without history still get an answer.

As the best source decides, a product among a user's k best is among the k
best of a host or overall.  So k products of each are enough, and a busy host
or a hot product never multiplies into all user x product pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Products per answer.
ANSWER_TOP = 5
# Weight of popularity next to host affinity.
POPULARITY_WEIGHT = 0.2


def _top(df: DataFrame, part: str, score: str, k: int) -> DataFrame:
    """k best products per ``part``; the rank filter runs as a WindowGroupLimit."""
    w = Window.partitionBy(part).orderBy(F.col(score).desc(), F.col("productId").asc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def host_affinity(order_commands: DataFrame, k: int = ANSWER_TOP) -> DataFrame:
    """``(host, productId, share)``: each host's top products by ordered units."""
    units = (
        order_commands.where(F.col("productId").isNotNull() & (F.col("quantity") > 0))
        .groupBy("host", "productId")
        .agg(F.sum(F.col("quantity").cast("long")).alias("units"))
    )
    total = F.sum("units").over(Window.partitionBy("host"))
    shares = units.select("host", "productId", (F.col("units") / total).alias("share"))
    return _top(shares, "host", "share", k)


def user_hosts(recommend_commands: DataFrame) -> DataFrame:
    """``(user, host, weight)``: share of a user's requests made from each host."""
    n = recommend_commands.where(F.col("user").isNotNull()).groupBy("user", "host").agg(F.count(F.lit(1)).alias("n"))
    return n.select("user", "host", (F.col("n") / F.sum("n").over(Window.partitionBy("user"))).alias("weight"))


def popularity(totals: DataFrame, k: int = ANSWER_TOP) -> DataFrame:
    """``(productId, share)``: overall top products by units."""
    t = totals.where(F.col("productId").isNotNull() & (F.col("totalQuantity") > 0))
    grand = t.agg(F.sum("totalQuantity").alias("_all")).first()["_all"] or 1
    # A global top-k: TakeOrderedAndProject keeps k rows per task before the merge.
    top = t.orderBy(F.col("totalQuantity").desc(), F.col("productId").asc()).limit(k)
    return top.select("productId", (F.col("totalQuantity") / F.lit(float(grand))).alias("share"))


def recommend(users: DataFrame, affinity: DataFrame, hosts: DataFrame, popular: DataFrame,
              k: int = ANSWER_TOP) -> DataFrame:
    """``(user, rank, productId, score)``: the k best products per user."""
    personal = (
        users.select("user").distinct()
        .join(hosts, "user")
        .join(affinity, "host")
        .groupBy("user", "productId")
        .agg(F.max(F.col("weight") * F.col("share")).alias("score"))
    )
    # Popular products are a short list of k rows; it is
    # attached to each user as a literal array, so every task scores it
    # locally without a join.
    top = [(r["productId"], float(r["share"]) * POPULARITY_WEIGHT) for r in popular.collect()]
    if top:
        entries = F.array(*[F.struct(F.lit(p).alias("productId"), F.lit(v).alias("score")) for p, v in top])
        general = users.select("user").distinct().select("user", F.explode(entries).alias("e")).select(
            "user", "e.productId", "e.score"
        )
        personal = personal.unionByName(general)
    blended = personal.groupBy("user", "productId").agg(F.max("score").alias("score"))
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("productId").asc())
    ranked = blended.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


# Products a user orders most, from which further ones are inferred.
ANCHORS = 3
# Users added to an anchor's count, so that few users prove little.
CAUTION = 5
# Weight of popularity next to what users with the same favourites order.
FALLBACK_WEIGHT = 0.1


def new_products(known: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """``(user, productId, score)``: the k best products per user among those
    the user has not ordered yet; fewer only if fewer exist.

    ``known`` holds ``(user, productId, orders)``, ``users`` the users to
    answer.  A product scores the largest share of users who order it, among
    those with the same favourite product, or a part of its share among all.
    As the best list decides, the first k + n of each list are enough for a
    user with n products, so the work is linear in the orders.
    """
    sizes = known.groupBy("user").agg(F.count(F.lit(1)).alias("products"))
    favourites = Window.partitionBy("user").orderBy(F.col("orders").desc(), F.col("productId"))
    anchors = (
        known.withColumn("_r", F.row_number().over(favourites)).where(F.col("_r") <= ANCHORS)
        .select("user", F.col("productId").alias("anchor"))
    )
    followers = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("users"))
    together = (
        anchors.join(known, "user").where(F.col("anchor") != F.col("productId"))
        .groupBy("anchor", "productId").agg(F.count(F.lit(1)).alias("both"))
    )
    best_first = Window.partitionBy("anchor").orderBy(F.col("score").desc(), F.col("productId"))
    lists = together.join(followers, "anchor").select(
        "anchor", "productId", (F.col("both") / (F.col("users") + CAUTION)).alias("score")
    ).withColumn("place", F.row_number().over(best_first))

    asked = users.join(sizes, "user").select("user", F.explode(F.sequence(F.lit(1), F.col("products") + k)).alias("place"))
    asked = asked.select("user", F.col("place").cast("int").alias("place"))
    personal = asked.join(anchors, "user").join(lists, ["anchor", "place"]).select("user", "productId", "score")

    most, everyone = sizes.agg(F.max("products"), F.count(F.lit(1))).first()
    popular = known.groupBy("productId").agg((F.count(F.lit(1)) / F.lit(max(everyone, 1))).alias("share"))
    order = [F.col("share").desc(), F.col("productId")]
    popular = popular.orderBy(*order).limit((most or 0) + k).withColumn("place", F.row_number().over(Window.orderBy(*order)))
    general = asked.join(popular, "place").select("user", "productId", (F.col("share") * FALLBACK_WEIGHT).alias("score"))

    new = personal.unionByName(general).join(known, ["user", "productId"], "left_anti")
    return _top(new.groupBy("user", "productId").agg(F.max("score").alias("score")), "user", "score", k)
