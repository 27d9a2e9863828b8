"""From raw documents to packed training sequences.

``run(spark, data_dir)`` applies ``STAGES`` in order to the ``documents`` table
of a folder.  Each stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm import exact_dedup, language, mixing, packing, simhash
from marketflow.sources.tables import read_table
from marketflow.workspace import new_work_dir


USED = ["doc_id", "text", "lang", "source"]


def set_aside(docs: DataFrame) -> DataFrame:
    """The columns that stages look at, and all others as one, where no stage's own columns can clash with them."""
    others = [c for c in docs.columns if c not in USED]
    return docs.select(*USED, F.struct(*(others or ["doc_id"])).alias("others"))


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own ``columns`` after ``set_aside``."""
    return rows.select([F.col(c) if c in USED else F.col("others").getField(c).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter, which are in no language."""
    found = language.identify(set_aside(docs), language.learn(spark, docs, F.lit(True)), [*USED, "others"])
    return restored(found.filter(~F.col("lang_pred").eqNullSafe(language.UNKNOWN)), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return restored(exact_dedup.mark_copies(spark, set_aside(docs)).filter("kept"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of each group of near-duplicates."""
    groups = simhash.near_copies(spark, docs)
    gone = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words, in training order."""
    return restored(mixing.training_order(mixing.mix(spark, set_aside(docs))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(spark, docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result; each stage's is written to shared storage and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        folder = new_work_dir(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
