"""Shared inputs of the jobs: validated pattern sets and the mined matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitlens.operators import mining
from commitlens.sources.patterns import PatternSet, collect_pattern_sets, load_pattern_sets
from commitlens.sources.tables import Tables


def pattern_sets(spark: SparkSession, base: str) -> list[PatternSet]:
    """Valid regexes of the pattern files under ``base``, grouped by set.

    Read anew for each job, so that an edited pattern file takes effect at once.
    """
    return collect_pattern_sets(load_pattern_sets(Tables(spark, base).pattern_lines))


def matches(spark: SparkSession, base: str) -> DataFrame:
    """The flagship mining result over the tables under ``base``."""
    t = Tables(spark, base)
    return mining.mine_commits(t.commit_log, t.changed_files, pattern_sets(spark, base))
