"""Mix sources to target weights along a training curriculum.

A source's size is its number of words.  Sources share as many words as there
are, by weight; none is used more than ``MAX_PASSES`` times, and what is over
goes to the others by weight.  During training a source's weight moves in a
straight line, so its schedule's integral gives its share and the demand for
its words up to any moment.  The documents of a source stand in one line, which
is read again once it ends.  Inverting the demand at a document's place in the
line gives the moments at which training needs it; sorting all documents by
them gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketflow.llm.common import bucket_sums, saved, with_total_before

MAX_PASSES = 3
#: A source's line is ordered in so many parts, each by one task.
BUCKETS = 4096


def word_count(text: str = "text") -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def default_schedule(place: Column) -> tuple[Column, Column]:
    """Weights at the start and end of training of the source in this place, from 0.

    The means are 1, 2, 3, repeating; the heavier a source, the later it is used.
    """
    mean = place % 3 + 1
    return mean * (3 - mean / 2) / 2, mean * (1 + mean / 2) / 2


def source_targets(sizes: DataFrame, schedule=default_schedule) -> DataFrame:
    """For every source (``_source, source_size``) its ``target`` in words and its ``drift``.

    ``drift`` is how far the weight moves from its mean until the end, relative
    to the mean.  The table has one row per source.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    first, last = schedule(F.col("place"))
    by_need = Window.orderBy("need", "place")
    limit = F.col("source_size") * MAX_PASSES
    # Sources reach their limit in order of need; the level is what the others get per weight.
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum(limit).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    level = left / F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("place", place)
        .withColumns({"weight": (first + last) / 2, "drift": (last - first) / (last + first)})
        .withColumn("need", limit / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("need") > F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit)))
        .select("_source", "source_size", "target", "drift")
    )


def moment(share: Column, drift: Column) -> Column:
    """When a source has met this share of its demand, from 0 to 1.

    Demand up to t is t + drift * (t * t - t); this is its inverse.
    """
    early = 1 - drift
    return F.when(share > 0, 2 * share / (early + F.sqrt(early * early + 4 * drift * share))).otherwise(0.0)


def mix(spark: SparkSession, docs: DataFrame, schedule=default_schedule) -> DataFrame:
    """Every document with ``size, source_size, target, taken`` and ``moments``.

    ``taken`` counts the words the mix takes of the document, repeats included.
    A source's words add up to its target, so that the mix may stop inside one
    document of each source.  ``moments`` holds one time per pass that uses the
    document; documents without words are never used.  The other columns stay,
    except any of those five names, which are replaced.  Null is a source too.
    """
    kept = docs.drop("size", "source_size", "target", "taken", "moments")
    sized = kept.withColumns({
        "size": word_count(),
        "_source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
        "_text": F.xxhash64("text"),
    })
    order = ["doc_id", "_text"]
    sums = saved(spark, bucket_sums(sized, F.col("size"), ["_source"], order, BUCKETS))
    sizes = sums.groupBy("_source").agg(F.sum("_sum").alias("source_size"))
    source = F.when(F.col("_source") != "", F.expr("substring(_source, 2)"))
    targets = saved(spark, source_targets(sizes.withColumn("source", source), schedule))
    placed = with_total_before(sized, "_start", sums.join(targets, "_source").select(sums["*"]), F.col("size"), ["_source"], order, BUCKETS)
    passes = [F.col("_start") + F.col("source_size") * i for i in range(MAX_PASSES)]
    whole = F.floor("target")
    return (
        placed.join(targets, "_source")
        .withColumns({
            "taken": sum(F.greatest(F.lit(0), F.least(whole - p, F.col("size"))) for p in passes),
            "moments": F.filter(
                F.array(*(F.when((p < whole) & (F.col("size") > 0), moment(p / F.col("target"), F.col("drift"))) for p in passes)),
                lambda t: t.isNotNull(),
            ),
        })
        .select(*kept.columns, "size", "source_size", "target", "taken", "moments")
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per use of a document, range-sorted by its ``moment``."""
    return mixed.withColumn("moment", F.explode("moments")).drop("moments").orderBy("moment", "doc_id")
