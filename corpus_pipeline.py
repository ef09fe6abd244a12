"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, folder of the tables) and returns the documents it keeps, with
the same columns; the last returns the packed pieces. ``run`` writes every stage's result as Parquet
under the session's checkpoint folder and reads it again, so a lost executor repeats one stage at
most. The filters go by each row's place in the stored table, so documents may lack an id or share one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.llm import context_packing, decontamination, language_id, near_duplicates, secret_scan
from commitlens.session import apply_job_conf, scratch_path
from commitlens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the languages that ``lang`` names."""
    apply_job_conf(spark)
    model = language_id.train(docs)
    if not model.languages:
        return docs
    return language_id.identify_languages(docs, model).where("not rejected").select(*docs.columns)


def _by_place(docs: DataFrame) -> DataFrame:
    """``docs`` with each row's place in the stored table as ``_row``, which no two rows share and none lacks."""
    return docs.withColumn("_row", F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies, the first in the stored table; repeated rows are copies."""
    apply_job_conf(spark)
    rows = _by_place(docs)
    found = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"),
                                            near_duplicates.Settings(percent=80, bands=25, rows=4))
    copies = found.where("not kept").select(F.col("doc_id").alias("_row")).checkpoint()
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    apply_job_conf(spark)
    rows = _by_place(docs)
    copies = decontamination.benchmark_copies(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, base, "benchmark"))
    return rows.join(copies.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace every secret by a mask; all documents stay."""
    apply_job_conf(spark)
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    apply_job_conf(spark)
    return context_packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder ``base``."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, base, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
