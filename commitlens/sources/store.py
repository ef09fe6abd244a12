"""Keyed tables on plain Parquet with merge (upsert) semantics.

Each merge writes a complete new version folder ``v{n}`` and readers take the
highest complete version, so a failed or repeated merge never leaves a half
table behind and the previous version stays readable. The winner per key is
chosen by an explicit ordering, which makes merging the same input twice a
no-op in content.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DONE = "_SUCCESS"


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever store Spark reads it from."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(
                st.getPath(), _DONE)):
            out.append(int(name[1:]))
    return sorted(out)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete version of a keyed table, or None if it has none."""
    versions = _versions(spark, path)
    return spark.read.parquet(os.path.join(path, f"v{versions[-1]}")) if versions else None


def merge_into(spark: SparkSession, path: str, updates: DataFrame, key: list[str], prefer: list[Column]) -> str:
    """Upsert ``updates`` into the table at ``path``: matched keys take the preferred row, new keys are added.

    ``prefer`` orders candidate rows of one key, greatest first (for example
    ``[F.col("file_date"), F.col("row_no")]``); where it leaves a tie, ``updates`` win over
    the stored row. Rows are never deleted.
    """
    current = read_current(spark, path)
    both = updates.withColumn("_merged", F.lit(1))
    if current is not None:
        both = current.withColumn("_merged", F.lit(0)).unionByName(both.select(*current.columns, "_merged"))
    cols = [c for c in both.columns if c not in (*key, "_merged")]
    rank = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(prefer)], "_merged", *[F.col(c) for c in cols])
    merged = both.groupBy(*key).agg(F.max(rank).alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols])
    versions = _versions(spark, path)
    target = os.path.join(path, f"v{(versions[-1] + 1) if versions else 1}")
    merged.write.mode("overwrite").parquet(target)
    return target


# Changelog tables: each micro-batch appends the rows whose values changed under
# its own folder ``batch_id=<n>``. Writing a batch costs only the batch, a
# replayed batch overwrites its own folder (idempotent), and readers take the
# row of the latest batch per key.
BATCH_COLUMN = "batch_id"


def append_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Record one micro-batch of changed rows; replaying the same batch rewrites the same folder."""
    changes.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COLUMN}={batch_id}"))


def read_latest(spark: SparkSession, path: str, key: list[str], schema=None) -> DataFrame:
    """Current table of a changelog: per key, the row from the latest batch."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    cols = [c for c in df.columns if c not in (*key, BATCH_COLUMN)]
    latest = df.groupBy(*key).agg(F.max(F.struct(BATCH_COLUMN, *cols)).alias("_l"))
    return latest.select(*key, *[F.col(f"_l.{c}").alias(c) for c in cols])
