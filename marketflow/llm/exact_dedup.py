"""Exact deduplication of documents with disk-backed streaming state.

Texts are equal when they are identical once white space (space, tab, line
feed, vertical tab, form feed, carriage return) is deleted; a null text counts
as empty.  A stream of content digests keeps one state entry per digest in
RocksDB, without expiry: how many rows carry it, and which row stays, with the
file that holds it.  Digests with more than one row are then checked on the
full bytes.  Of equal texts the one with the most code points stays, then the
one with the smallest identifier; a null identifier comes last, and of rows
equal in both one stays.

Everything runs as DataFrame operations.  Copies meet only as partial
aggregates, so a text with any number of copies loads no single task.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.common import one_of_repeats, saved
from marketflow.workspace import new_work_dir

WHITE_SPACE = " \t\n\v\f\r"
#: Content hashes fall on so many bits; a text is read again only if its bit is set.
HIT_BITS = 1 << 23
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Each partition has a store of its own, most of them smaller than what is reserved ahead.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def content(text: str = "text") -> Column:
    """The text without white space, empty for null."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")


def sha256(body: Column) -> Column:
    return F.sha2(body.cast("binary"), 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def digest_rows(docs: DataFrame, digest=sha256) -> DataFrame:
    """What the state needs of each document: digest, length, identifier and file."""
    return docs.select(
        digest(content()).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_points"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.input_file_name().alias("file"),
    )


def drain_digests(spark: SparkSession, folder: str, state: str, files_per_batch: int = 10_000) -> None:
    """Take every new file of digest rows in ``folder`` into the state kept under ``state``.

    Running it again after more files arrived, or after a crash, goes on from
    where the state stands; each file counts once.
    """
    with _settings(spark, ROCKSDB):
        query = (
            spark.readStream.schema("digest string, n_points int, doc_id long, file string")
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder)
            .groupBy("digest")
            .agg(
                F.min(F.struct(-F.col("n_points"), F.col("doc_id").isNull(), "doc_id", "file")),
                F.count("*"),
            )
            .writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", state)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def digest_groups(spark: SparkSession, state: str) -> DataFrame:
    """The state as a table: ``digest, keep_id, keep_file, group_size``."""
    entries = spark.read.format("statestore").load(state)
    best, size = (F.col("value")[f.name] for f in entries.schema["value"].dataType.fields)
    best_fields = entries.schema["value"].dataType.fields[0].dataType.names
    return entries.select(
        F.col("key.digest").alias("digest"),
        best[best_fields[2]].alias("keep_id"),
        best[best_fields[3]].alias("keep_file"),
        size.alias("group_size"),
    )


def _with_hit_bit(df: DataFrame) -> DataFrame:
    bit = F.pmod(F.xxhash64("digest"), F.lit(HIT_BITS))
    return df.withColumns({"_page": F.bitmap_bucket_number(bit), "_bit": F.bitmap_bit_position(bit)})


def _possible_hits(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows whose digest may be among ``repeated``; only a bitmap of fixed size is broadcast."""
    pages = _with_hit_bit(repeated).groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_map"))
    byte = F.conv(F.hex(F.expr("substring(_map, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, cast(_bit % 8 as int))")) != 0
    return _with_hit_bit(rows).join(F.broadcast(pages), "_page").filter(is_set).drop("_page", "_bit", "_map")


def mark_copies(spark: SparkSession, docs: DataFrame, digest=sha256) -> DataFrame:
    """Every document with ``digest, keep_id, group_size`` and ``kept``.

    The documents keep their other columns, except any of those four names,
    which are replaced.  ``digest`` is the function that digests a text's bytes.
    """
    docs = docs.drop("digest", "keep_id", "group_size", "kept")
    folder, state = new_work_dir(spark, "digests"), new_work_dir(spark, "digest-state")
    digest_rows(docs, digest).write.parquet(folder)
    drain_digests(spark, folder, state)
    with _settings(spark, ROCKSDB):
        groups = saved(spark, digest_groups(spark, state).filter("group_size > 1").drop("keep_file"))

    bodies = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), content().alias("body"))
    bodies = bodies.withColumn("digest", digest(F.col("body")))
    # A digest stands for one text if its smallest and largest text are the same bytes.
    checked = _possible_hits(bodies, groups).groupBy("digest").agg(F.min("body").alias("a"), F.max("body").alias("b"))
    clashes = saved(spark, checked.filter("a != b").select("digest"))

    marked = docs.withColumn("digest", digest(content()))
    best = F.struct(-F.length("text"), F.col("doc_id").isNull(), F.col("doc_id").cast("long").alias("id"))
    if clashes.isEmpty():
        marked = marked.join(groups, "digest", "left")
    else:
        apart = (
            bodies.join(clashes, "digest", "left_semi")
            .groupBy("digest", "body")
            .agg(F.min(best)["id"].alias("keep_id"), F.count("*").alias("group_size"))
        )
        whole = groups.join(clashes, "digest", "left_anti").withColumn("body", F.lit(None).cast("string"))
        parts = apart.unionByName(whole).withColumnRenamed("digest", "_digest")
        same = (F.col("digest") == F.col("_digest")) & (F.col("body").isNull() | (F.col("body") == content()))
        marked = marked.join(parts, same, "left").drop("_digest", "body")
    own = F.col("doc_id").cast("long")
    marked = marked.withColumns({
        "group_size": F.coalesce("group_size", F.lit(1).cast("long")),
        "keep_id": F.when(F.col("group_size") > 1, F.col("keep_id")).otherwise(own),
    })
    stays = (F.col("group_size") == 1) | own.eqNullSafe(F.col("keep_id"))
    ids_repeat = spark.read.parquet(folder).groupBy("digest", "doc_id").count().filter("count > 1")
    if not ids_repeat.isEmpty():
        stays = one_of_repeats(["digest", "doc_id"], stays, -F.length(F.coalesce("text", F.lit(""))))
    return marked.withColumn("kept", stays)
