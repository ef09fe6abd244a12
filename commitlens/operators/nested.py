"""History with each commit's files inside its row, and mining that needs no join.

The flat tables meet in a join on the commit key whenever matches are mined. A nested table pays for
that join once, when it is written; after that one scan of it answers what the flat tables answer, and
files never pass a shuffle again. Repeated rows of either table change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.functions.regex import search_any_of
from commitlens.operators.commits import C_FAMILY_SUFFIXES, COMMIT_KEY, ends_with_any
from commitlens.operators.mining import to_match_rows
from commitlens.sources.patterns import PatternSet

FILE_COLUMNS = ["path", "old_path", "added", "deleted", "change_type"]
LEAST_COLUMNS = ["project_name", "author_name", "committed_at", "parent_count", "ingested_at"]


def nest_history(commit_log: DataFrame, changed_files: DataFrame) -> DataFrame:
    """One row per commit with its distinct ``messages`` and its distinct ``files``, both in binary order.

    Other columns take the least value of the commit's rows. Commits without files have an empty array;
    files of unknown commits are left out. Both sides shuffle on the commit key, so a repository with a
    large share of all history is spread like any other.
    """
    commits = commit_log.groupBy(*COMMIT_KEY).agg(
        *[F.min(c).alias(c) for c in LEAST_COLUMNS], F.array_sort(F.collect_set("message")).alias("messages"))
    files = changed_files.groupBy(*COMMIT_KEY).agg(F.array_sort(F.collect_set(F.struct(*FILE_COLUMNS))).alias("files"))
    empty = F.array().cast(files.schema["files"].dataType)
    return (commits.join(files, COMMIT_KEY, "left")
            .select(*COMMIT_KEY, *LEAST_COLUMNS, "messages", F.coalesce("files", empty).alias("files")))


def _file_totals(files: Column) -> Column:
    """Distinct paths and their summed line counts; of rows that share a path the larger counts hold, as in flat mining."""
    zero = F.lit(0).cast("bigint")
    start = F.struct(zero.alias("n"), zero.alias("insertions"), zero.alias("deletions"), zero.alias("added"), zero.alias("deleted"),
                     F.lit(None).cast("string").alias("path"))

    def add(total: Column, file: Column) -> Column:
        again = file.path.eqNullSafe(total.path)
        added, deleted = (F.coalesce(file[c], zero) for c in ("added", "deleted"))
        before_added, before_deleted = (F.when(again, total[c]).otherwise(zero) for c in ("added", "deleted"))
        most_added, most_deleted = F.greatest(added, before_added), F.greatest(deleted, before_deleted)
        return F.struct((total.n + F.when(again, 0).otherwise(1)).alias("n"),
                        (total.insertions + most_added - before_added).alias("insertions"),
                        (total.deletions + most_deleted - before_deleted).alias("deletions"),
                        most_added.alias("added"), most_deleted.alias("deleted"), file.path.alias("path"))

    return F.aggregate(files, start, add)


def mine_nested(history: DataFrame, sets: list[PatternSet], suffixes: tuple[str, ...] = C_FAMILY_SUFFIXES,
                files_below: int = 10) -> DataFrame:
    """The rows of ``mining.mine_commits`` from a nested table alone: one scan, no join and no shuffle.

    Cheap tests come first: commits that change too many files or none of the wanted types are left out
    before their messages are searched.
    """
    paths = F.array_distinct(F.transform("files", lambda f: f.path))
    small = history.where(F.size(paths).between(1, files_below - 1)
                          & F.exists("files", lambda f: F.coalesce(ends_with_any(f.path, suffixes), F.lit(False))))
    names = F.array_compact(F.array(*[F.when(search_any_of(F.col("messages"), list(s.regexes)), F.lit(s.name)) for s in sets]))
    found = small.withColumn("sets", names.cast("array<string>")).where(F.size("sets") > 0)
    sized = found.withColumn("_t", _file_totals(F.col("files"))).select(
        *COMMIT_KEY, "project_name", F.explode("sets").alias("pattern_set"), "_t.insertions", "_t.deletions",
        (F.col("_t.insertions") + F.col("_t.deletions")).alias("lines_changed"), F.col("_t.n").alias("files_changed"))
    return to_match_rows(sized)
