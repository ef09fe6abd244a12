"""Readers for the raw files the input tables are made from.

* ``read_text_lines``: any text files as ``(file_name, line_no, line)``, the
  shape of the ``pattern_lines`` and ``result_lines`` tables.
* ``read_catalog_csv``: catalog CSV files as ``catalog_entries`` rows, cells
  kept as text so ``parse_catalog_rows`` can type and quarantine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.sources.results import read_numbered_lines

# Cells of a catalog file, in column order, all read as text.
CATALOG_CELLS = ["serial_no", "name", "description", "stars", "forks", "last_commit", "repo_url", "commit_number"]


# Stands for an unquoted empty cell, so that a quoted one stays an empty text.
NO_TEXT = "\0"


def read_text_lines(spark: SparkSession, paths: str) -> DataFrame:
    """Lines of text files (path or glob) with their file name and 1-based line number."""
    return read_numbered_lines(spark, paths)


def read_catalog_csv(spark: SparkSession, paths: str) -> DataFrame:
    """Catalog CSV files as ``(file_name, row_no, <cells as text>)``.

    Quoted cells may hold commas, doubled quotes and newlines, so files are read
    whole (multi-line CSV is not splittable): each file is one task, and row
    numbers follow the order of the rows in it. A seven-column file gives a NULL
    commit_number; header lines pasted among the rows stay as rows and are
    dropped by ``parse_catalog_rows``.
    """
    schema = ", ".join(f"{c} STRING" for c in CATALOG_CELLS)
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE").option("nullValue", NO_TEXT).csv(paths)
            .withColumn("file_name", F.col("_metadata.file_name"))
            .withColumn("_id", F.monotonically_increasing_id()))
    first = rows.groupBy("file_name").agg(F.min("_id").alias("_first"))
    return (rows.join(first, "file_name")
            .select("file_name", (F.col("_id") - F.col("_first") + 1).alias("row_no"), *CATALOG_CELLS))
