"""Mining: find small C-family commits whose messages match pattern sets.

The flagship job answers: which commits that change fewer than ``files_below``
files, at least one of them C, C++ or CUDA source, have a message matching a
set of regular expressions, and how large is each change?

Plan shape: message regexes filter commit_log before its shuffle, so messages
and commits that match nothing never cross the network; only commits that match some
set take part in the join with file statistics; changed_files is shuffled once
on the commit key, and de-duplication, aggregation and the join all reuse that
partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.functions.regex import search_any
from commitlens.operators.commits import C_FAMILY_SUFFIXES, COMMIT_KEY, commit_file_stats
from commitlens.sources.patterns import PatternSet

MATCH_COLUMNS = ["pattern_set", "repo_url", "commit_hash", "project_name", "commit_url",
                 "insertions", "deletions", "lines_changed", "files_changed"]
# The six values a result file holds, in order.
RESULT_VALUES = ["project_name", "commit_url", "insertions", "deletions", "lines_changed", "files_changed"]
# Header of result files: names of exactly the six values written.
RESULT_HEADER = ["Project Name", "Commit URL", "Insertions", "Deletions", "Lines Changed", "Files Changed"]


def matched_set_names(message: Column, sets: list[PatternSet]) -> list[Column]:
    """One boolean per set: does any regex of the set occur in the message."""
    return [search_any(message, list(s.regexes)) for s in sets]


def label_commits(commit_log: DataFrame, sets: list[PatternSet]) -> DataFrame:
    """Per commit matching at least one set: key and the ``sets`` array of matching set names.

    A commit matches a set when any of its rows has a message in which some
    regex of the set is found. Rows that match nothing are dropped before the
    shuffle, and of the others only keys and flags pass it.
    """
    if not sets:
        return commit_log.select(*COMMIT_KEY, F.array().cast("array<string>").alias("sets")).limit(0)
    # One array column, since the optimizer relates every condition to every column name it may stand under.
    found = F.array(*[F.coalesce(flag, F.lit(False)) for flag in matched_set_names(F.col("message"), sets)])
    hits = commit_log.select(*COMMIT_KEY, found.alias("_found")).where(F.array_contains("_found", True))
    per_commit = hits.groupBy(*COMMIT_KEY).agg(*[F.bool_or(F.col("_found")[i]).alias(f"_set{i}") for i in range(len(sets))])
    names = F.array_compact(F.array(*[F.when(F.col(f"_set{i}"), F.lit(s.name)) for i, s in enumerate(sets)]))
    return per_commit.select(*COMMIT_KEY, names.alias("sets")).where(F.size("sets") > 0)


def _labelled_with_stats(commit_log: DataFrame, changed_files: DataFrame, sets: list[PatternSet],
                         suffixes: tuple[str, ...], labelled: DataFrame | None = None) -> DataFrame:
    """Matching commits with their file statistics and least project name.

    The labelled keys filter changed_files and commit_log before their shuffles
    (a broadcast semi join when the matches are small, chosen at run time); the
    three uses of the labelled commits share one exchange, so every message is
    searched once.
    """
    labelled = label_commits(commit_log, sets) if labelled is None else labelled
    keys = labelled.select(*COMMIT_KEY)
    stats = commit_file_stats(changed_files.join(keys, COMMIT_KEY, "left_semi"), suffixes)
    names = (commit_log.select(*COMMIT_KEY, "project_name").join(keys, COMMIT_KEY, "left_semi")
             .groupBy(*COMMIT_KEY).agg(F.min("project_name").alias("project_name")))
    return (labelled.join(stats, COMMIT_KEY, "inner").where(F.col("touches_suffix"))
            .join(names, COMMIT_KEY, "inner"))


def to_match_rows(df: DataFrame) -> DataFrame:
    """Project to the match layout; commit_url is ``{repo_url}/commit/{hash}``."""
    return df.select(
        "pattern_set", *COMMIT_KEY, "project_name",
        F.concat("repo_url", F.lit("/commit/"), "commit_hash").alias("commit_url"),
        F.col("insertions").cast("bigint"), F.col("deletions").cast("bigint"),
        F.col("lines_changed").cast("bigint"), F.col("files_changed").cast("bigint"))


def mine_commits(commit_log: DataFrame, changed_files: DataFrame, sets: list[PatternSet],
                 suffixes: tuple[str, ...] = C_FAMILY_SUFFIXES, files_below: int = 10,
                 labelled: DataFrame | None = None) -> DataFrame:
    """One row per qualifying commit and matching set, with the size of the change.

    A commit qualifies when it changes fewer than ``files_below`` distinct paths
    and some path ends in one of ``suffixes``; commits without files never do.
    ``labelled`` is the result of ``label_commits`` for the same history and sets, where it is at hand.
    """
    joined = _labelled_with_stats(commit_log, changed_files, sets, suffixes, labelled)
    kept = joined.where(F.col("files_changed") < files_below)
    return to_match_rows(kept.withColumn("pattern_set", F.explode("sets")))


def excluded_large_commits(commit_log: DataFrame, changed_files: DataFrame, sets: list[PatternSet],
                           suffixes: tuple[str, ...] = C_FAMILY_SUFFIXES, files_below: int = 10) -> DataFrame:
    """Commits that match a set and touch C-family files but change too many files."""
    joined = _labelled_with_stats(commit_log, changed_files, sets, suffixes)
    return (joined.where(F.col("files_changed") >= files_below)
            .select(F.explode("sets").alias("pattern_set"), *COMMIT_KEY,
                    F.col("files_changed").cast("bigint"), F.col("lines_changed").cast("bigint")))


def write_matches(matches: DataFrame, out_dir: str, run_date: dt.date, detail: bool = False,
                  commit_log: DataFrame | None = None) -> None:
    """Append matches as CSV, kept apart by run date and pattern set.

    Files hold the six result values under a header that names exactly them.
    ``detail=True`` adds hash, message, commit date and author (needs
    ``commit_log``). Each call appends; rerunning a date adds a new set of files.
    """
    cols = [F.col(c).alias(h) for c, h in zip(RESULT_VALUES, RESULT_HEADER)]
    out = matches
    if detail:
        if commit_log is None:
            raise ValueError("detail=True needs commit_log")
        first = (commit_log.groupBy(*COMMIT_KEY)
                 .agg(F.min(F.struct("ingested_at", "message", "committed_at", "author_name")).alias("f")))
        out = out.join(first, COMMIT_KEY, "left")
        cols = cols[:2] + [F.col("commit_hash").alias("Commit Hash"), F.col("f.message").alias("Message"),
                           F.date_format("f.committed_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("Commit Date"),
                           F.col("f.author_name").alias("Author Name")] + cols[2:]
    (out.select(*cols, F.lit(run_date.strftime("%m%d%Y")).alias("run_date"), "pattern_set")
     .write.mode("append").partitionBy("run_date", "pattern_set")
     .option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out_dir))


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Matches written by ``write_matches`` without detail: the six values, run date and pattern set."""
    schema = ("project_name STRING, commit_url STRING, insertions BIGINT, deletions BIGINT, lines_changed BIGINT, "
              "files_changed BIGINT, run_date STRING, pattern_set STRING")
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("multiLine", True)
            .option("nullValue", "\0")  # a quoted empty text is no null
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
