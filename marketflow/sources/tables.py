"""Table access by name under a data directory.

Every input is a Parquet table ``<data_dir>/<name>.parquet``.  Readers return
lazy DataFrames so that Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one input table with its declared schema.

    The file source needs a directory or a glob, so a single-file table is
    addressed by a one-file glob on its own name.  Subfolders, such as those of
    a job's micro-batches, only hold files and add no columns.
    """
    path = table_path(data_dir, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(glob)
