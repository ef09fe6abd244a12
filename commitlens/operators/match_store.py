"""Matches kept for each regex, so that an edited pattern file costs a search for its new regexes only.

The store is a folder with the matches of every regex searched so far, under a digest of the regex, and a
list of these regexes. What a regex finds does not depend on the set or line it stands in, so moving or
removing one needs no search. A store belongs to one history; start a new one when commits are added.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.operators.mining import MATCH_COLUMNS, mine_commits
from commitlens.sources.patterns import PatternSet
from commitlens.sources.store import has_files


def _digest(regex: str) -> str:
    return hashlib.sha256(regex.encode("utf-8", "surrogatepass")).hexdigest()[:32]


def unsearched(spark: SparkSession, store: str, sets: list[PatternSet]) -> list[str]:
    """Regexes of the sets that the store has no matches of."""
    wanted = {_digest(r): r for s in sets for r in s.regexes}
    if has_files(spark, f"{store}/searched"):
        for row in spark.read.parquet(f"{store}/searched").distinct().collect():
            wanted.pop(row.regex_id, None)
    return sorted(wanted.values())


def search_new_regexes(store: str, commit_log: DataFrame, changed_files: DataFrame, sets: list[PatternSet]) -> list[str]:
    """Search the history for regexes that the store lacks, all in one pass, and keep their matches; returns these regexes."""
    spark = commit_log.sparkSession
    new = unsearched(spark, store, sets)
    if new:
        single = [PatternSet(_digest(r), (r,), (0,)) for r in new]
        found = mine_commits(commit_log, changed_files, single).withColumnRenamed("pattern_set", "regex_id")
        found.write.mode("append").partitionBy("regex_id").parquet(f"{store}/matches")
        # Listed last: a run that stops before this searches them again, and readers drop what is double.
        spark.createDataFrame([(_digest(r), r) for r in new], "regex_id string, regex string").coalesce(1).write.mode("append").parquet(f"{store}/searched")
    return new


def stored_matches(spark: SparkSession, store: str, sets: list[PatternSet]) -> DataFrame:
    """The rows of ``mine_commits`` for the sets, from the store alone. All their regexes must have been searched."""
    schema = ", ".join(f"{c} {'string' if c in ('repo_url', 'commit_hash', 'project_name', 'commit_url') else 'bigint'}"
                       for c in MATCH_COLUMNS if c != "pattern_set") + ", regex_id string"
    used = sorted({(s.name, _digest(r)) for s in sets for r in s.regexes})
    names = spark.createDataFrame(used, "pattern_set string, regex_id string")
    rows = spark.read.schema(schema).parquet(f"{store}/matches").where(F.col("regex_id").isin([d for _, d in used]))
    return rows.join(F.broadcast(names), "regex_id").select(*MATCH_COLUMNS).distinct()


def compare_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Matches in either result with ``status``: kept, gained (only in ``new``) or lost (only in ``old``)."""
    key = ["pattern_set", "repo_url", "commit_hash"]
    both = old.select(*key, F.lit(1).alias("side")).union(new.select(*key, F.lit(2).alias("side")))
    sides = both.groupBy(*key).agg(F.bit_or("side").alias("sides"))
    return sides.select(*key, F.when(F.col("sides") == 3, "kept").when(F.col("sides") == 2, "gained").otherwise("lost").alias("status"))


def update_matches(store: str, commit_log: DataFrame, changed_files: DataFrame, old: list[PatternSet], new: list[PatternSet]) -> DataFrame:
    """Bring the store up to date with edited sets and report what the edit changed."""
    search_new_regexes(store, commit_log, changed_files, [*old, *new])
    spark = commit_log.sparkSession
    return compare_matches(stored_matches(spark, store, old), stored_matches(spark, store, new))
