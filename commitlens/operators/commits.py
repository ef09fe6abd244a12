"""Commit-level building blocks over scanned history.

A commit is a distinct ``(repo_url, commit_hash)``: URLs are compared verbatim,
so a hash shared by two repositories (a fork) is two commits. Scans deliver some
rows more than once; every operator here collapses such copies.

Aggregations shuffle on the commit key. The key includes the hash, so even a
repository holding a third of all history spreads evenly over partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMIT_KEY = ["repo_url", "commit_hash"]

# Source suffixes of C, C++ and CUDA code that make a commit eligible for mining.
C_FAMILY_SUFFIXES = (".cu", ".cuh", ".c", ".h", ".cpp", ".hpp")
# Suffixes of CUDA source files.
CUDA_SUFFIXES = (".cu", ".cuh")


def ends_with_any(path: Column, suffixes: tuple[str, ...]) -> Column:
    """Case-sensitive suffix test against a list of suffixes."""
    return reduce(lambda acc, s: acc | path.endswith(s), suffixes[1:], path.endswith(suffixes[0]))


def distinct_files(changed_files: DataFrame) -> DataFrame:
    """One row per (repo_url, commit_hash, path), partitioned by the commit key.

    Rows equal in repo_url, commit_hash and path are copies of one change. The
    explicit repartition on the commit key lets this de-duplication and any
    per-commit aggregation that follows share a single shuffle.
    """
    return (changed_files.select(*COMMIT_KEY, "path", "added", "deleted")
            .repartition(*COMMIT_KEY)
            .groupBy(*COMMIT_KEY, "path")
            .agg(F.max("added").alias("added"), F.max("deleted").alias("deleted")))


def commit_file_stats(changed_files: DataFrame, suffixes: tuple[str, ...] = C_FAMILY_SUFFIXES) -> DataFrame:
    """Per commit with files: insertions, deletions, lines_changed, files_changed and
    whether any path ends in one of ``suffixes`` (``touches_suffix``).

    Binary files have NULL line counts and add no lines. A rename counts once.
    """
    files = distinct_files(changed_files)
    stats = files.groupBy(*COMMIT_KEY).agg(
        F.coalesce(F.sum("added"), F.lit(0)).cast("bigint").alias("insertions"),
        F.coalesce(F.sum("deleted"), F.lit(0)).cast("bigint").alias("deletions"),
        F.count(F.lit(1)).alias("files_changed"),
        F.bool_or(ends_with_any(F.col("path"), suffixes)).alias("touches_suffix"),
    )
    return stats.withColumn("lines_changed", F.col("insertions") + F.col("deletions"))


def commit_keys(commit_log: DataFrame) -> DataFrame:
    """Distinct commits of the history."""
    return commit_log.select(*COMMIT_KEY).distinct()


def commit_times(commit_log: DataFrame) -> DataFrame:
    """Per commit: least committed_at and least ingested_at over its rows."""
    return commit_log.groupBy(*COMMIT_KEY).agg(
        F.min("committed_at").alias("committed_at"),
        F.min("ingested_at").alias("ingested_at"))


def earliest_rows(commit_log: DataFrame, *columns: str) -> DataFrame:
    """Per commit, the given columns from its earliest-ingested row.

    Ties on ingested_at are broken by the columns themselves, so the result is
    deterministic even when repeated rows of a commit differ.
    """
    first = F.min(F.struct("ingested_at", *columns)).alias("_first")
    return (commit_log.groupBy(*COMMIT_KEY).agg(first)
            .select(*COMMIT_KEY, *[F.col(f"_first.{c}").alias(c) for c in columns]))


def all_commit_stats(commit_log: DataFrame, changed_files: DataFrame,
                     suffixes: tuple[str, ...] = C_FAMILY_SUFFIXES) -> DataFrame:
    """File statistics for every commit of the history; commits without files get zeros."""
    stats = commit_file_stats(changed_files, suffixes)
    return (commit_keys(commit_log).join(stats, COMMIT_KEY, "left")
            .select(*COMMIT_KEY,
                    F.coalesce("insertions", F.lit(0)).cast("bigint").alias("insertions"),
                    F.coalesce("deletions", F.lit(0)).cast("bigint").alias("deletions"),
                    F.coalesce("lines_changed", F.lit(0)).cast("bigint").alias("lines_changed"),
                    F.coalesce("files_changed", F.lit(0)).cast("bigint").alias("files_changed"),
                    F.coalesce("touches_suffix", F.lit(False)).alias("touches_suffix")))
