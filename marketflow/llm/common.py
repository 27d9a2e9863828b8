"""Helpers that several training-data jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketflow.workspace import new_work_dir, work_root


#: Bits of a map of keys, in pages of 32,768; the map is broadcast, whatever the number of keys.
KEY_BITS = 1 << 26


def saved(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there."""
    work_root(spark)
    return df.checkpoint()


def saved_compressed(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new shared folder as Parquet and read from there, for large ones."""
    folder = new_work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def with_hint(df: DataFrame, name: str, keys: Sequence[str], among: DataFrame) -> DataFrame:
    """Adds ``name``: false if the row's ``keys`` are surely not ``among`` the given ones, which have the same columns.

    Only a map of hashed keys of fixed size is broadcast, so a row may be
    marked without need, the more often the more keys there are.
    """
    bit = F.pmod(F.xxhash64(*keys), F.lit(KEY_BITS))
    pages = among.select(F.bitmap_bucket_number(bit).alias("hint page"), F.bitmap_bit_position(bit).alias("hint bit"))
    pages = pages.groupBy("hint page").agg(F.bitmap_construct_agg("hint bit").alias("hint map"))
    placed = df.withColumns({"hint page": F.bitmap_bucket_number(bit), "hint bit": F.bitmap_bit_position(bit)})
    byte = F.conv(F.hex(F.expr("substring(`hint map`, cast(`hint bit` div 8 as int) + 1, 1)")), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.expr("shiftleft(1, cast(`hint bit` % 8 as int))")) != 0
    marked = placed.join(F.broadcast(pages), "hint page", "left").withColumn(name, F.coalesce(is_set, F.lit(False)))
    return marked.drop("hint page", "hint bit", "hint map")


def in_split(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to one of ``parts`` folds, by the crc32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == part, F.lit(False))


def bucket_sums(df: DataFrame, value: Column, by: Sequence[str], order: Sequence[str], buckets: int) -> DataFrame:
    """Totals of ``value`` per group and hash bucket, and what comes before each bucket.

    Columns: ``by``, ``_bucket``, ``_sum`` and ``_before``, the group's total in
    lower buckets.  The table has at most ``buckets`` rows per group.
    """
    sums = df.groupBy(*by, _bucket(order, buckets).alias("_bucket")).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))


def with_total_before(
    df: DataFrame, name: str, sums: DataFrame, value: Column, by: Sequence[str], order: Sequence[str], buckets: int
) -> DataFrame:
    """Adds column ``name``: the total of ``value`` over the group's rows that come before.

    Rows run in order of their hash bucket, then of the ``order`` columns, so a
    group of any size is spread over many tasks.  ``sums`` is what
    ``bucket_sums`` gave for the same arguments; no ``by`` column may be null.
    """
    keys = [*by, "_bucket"]
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_bucket", _bucket(order, buckets))
        .join(sums.select(*keys, "_before"), keys)
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_bucket", "_before")
    )


def _bucket(order: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int")


def one_of_repeats(keys: Sequence[str], among: Column, best: Column) -> Column:
    """True for one row, the first by ``best``, of those that ``among`` picks and that agree in ``keys``."""
    return among & (F.row_number().over(Window.partitionBy(*keys, among).orderBy(best)) == 1)
