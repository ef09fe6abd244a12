"""Reading the input tables of the mining workload.

Each table is one Parquet dataset named after the table inside a base folder.
Readers return lazy DataFrames; selecting columns afterwards prunes the scan and
filters are pushed to the Parquet reader by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The tables this library reads, with what each holds.
TABLES = {
    "repo_listing": "repositories as the search service lists them",
    "search_responses": "saved pages of repository searches",
    "catalog_entries": "rows of catalog CSV files, cells as text",
    "commit_log": "commits from history scans, in arrival order",
    "changed_files": "one row per file a commit changes",
    "pattern_lines": "lines of regular-expression pattern files",
    "result_lines": "lines of per-node mining result files",
    "count_lookups": "per-repository commit-count lookups",
    "commit_labels": "manual judgements of commits",
}


def table_path(base: str, name: str) -> str:
    """Location of one table under a base folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table lazily from ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy access to every table of one base folder: ``Tables(spark, base).commit_log``.

    Opening the tables pins the session to UTC: months, years, days and hours in
    every job are UTC calendar units, and Spark resolves them with the session
    time zone when a plan is built.
    """

    def __init__(self, spark: SparkSession, base: str):
        from commitlens.session import apply_job_conf
        apply_job_conf(spark)
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
