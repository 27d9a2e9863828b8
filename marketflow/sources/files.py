"""Line files, such as the shop's JSON-lines catalog export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

def ingest_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as keyless records ``(line_no, key, value)``.

    Every line is kept exactly as stored (blank, comment and invalid lines,
    byte order mark and carriage returns included); nothing is parsed.  Line
    numbers follow the file without sending it through one task: each input
    split (identified by its file and start byte) counts its lines, a prefix
    sum over the split counts - one row per split - gives each split's first
    number, and rows add their place within the split.  This holds however
    Spark packs splits into tasks.  A missing or unreadable file fails the
    job.  The text reader drops a byte order mark at the start of a file; it
    is put back on line 1 so the record holds the line exactly as stored.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    rows = raw.select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = rows.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"))
    w = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("_file", "_block", "_first_id", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    line_no = (F.col("_start") + F.col("_id") - F.col("_first_id") + 1).cast("long")
    value = F.col("value")
    if _starts_with_bom(spark, path):
        value = F.when(line_no == 1, F.concat(F.lit("\ufeff"), value)).otherwise(value)
    return rows.join(starts, ["_file", "_block"]).select(
        line_no.alias("line_no"),
        F.lit(None).cast("string").alias("key"),
        value.alias("value"),
    )


def _starts_with_bom(spark: SparkSession, path: str) -> bool:
    """Whether a single file begins with the UTF-8 byte order mark (reads 3 bytes)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p) or not fs.getFileStatus(p).isFile():
        return False
    stream = fs.open(p)
    try:
        head = [stream.read() for _ in range(3)]
    finally:
        stream.close()
    return head == [0xEF, 0xBB, 0xBF]
