"""Jobs that mine commit history with pattern sets.

Each job is a function of a session and the folder holding the input tables and
returns a lazy DataFrame. The SQL constants state the same results for DuckDB
over the same tables and are used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commitlens.operators import mining
from commitlens.plans.common import matches, pattern_sets
from commitlens.sources import patterns
from commitlens.sources.tables import Tables

LOAD_PATTERN_SETS_SQL = r"""
SELECT pattern_set, pattern_id, regex, try(regexp_matches('', regex)) IS NOT NULL AS valid
FROM (
  SELECT regexp_replace(file_name, '\.csv$', '') AS pattern_set,
         CAST(line_no AS INTEGER) AS pattern_id,
         CASE WHEN starts_with(line, '"') AND regexp_matches(line, '^"((?:[^"]|"")*)"')
              THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
              ELSE regexp_extract(line, '^([^,]*)', 1) END AS regex
  FROM pattern_lines)
WHERE length(regex) > 0
"""

# Per commit with files: distinct paths, summed line counts and the C-family test.
COMMIT_FILE_STATS_SQL = r"""
SELECT repo_url, commit_hash,
       CAST(COALESCE(SUM(added), 0) AS BIGINT) AS insertions,
       CAST(COALESCE(SUM(deleted), 0) AS BIGINT) AS deletions,
       CAST(COALESCE(SUM(added), 0) + COALESCE(SUM(deleted), 0) AS BIGINT) AS lines_changed,
       CAST(COUNT(*) AS BIGINT) AS files_changed,
       bool_or(ends_with(path, '.cu') OR ends_with(path, '.cuh') OR ends_with(path, '.c')
               OR ends_with(path, '.h') OR ends_with(path, '.cpp') OR ends_with(path, '.hpp')) AS c_family
FROM (SELECT DISTINCT repo_url, commit_hash, path, added, deleted FROM changed_files)
GROUP BY repo_url, commit_hash
"""

# Commit and set pairs where some valid regex of the set is found in some row's message.
MESSAGE_HITS_SQL = f"""
SELECT DISTINCT c.repo_url, c.commit_hash, p.pattern_set
FROM commit_log c JOIN (SELECT pattern_set, regex FROM ({LOAD_PATTERN_SETS_SQL}) WHERE valid) p
  ON regexp_matches(c.message, p.regex)
"""

MINE_COMMITS_SQL = f"""
SELECT h.pattern_set, h.repo_url, h.commit_hash, m.project_name,
       h.repo_url || '/commit/' || h.commit_hash AS commit_url,
       s.insertions, s.deletions, s.lines_changed, s.files_changed
FROM ({MESSAGE_HITS_SQL}) h
JOIN (SELECT repo_url, commit_hash, MIN(project_name) AS project_name FROM commit_log GROUP BY ALL) m
  USING (repo_url, commit_hash)
JOIN ({COMMIT_FILE_STATS_SQL}) s USING (repo_url, commit_hash)
WHERE s.files_changed < 10 AND s.c_family
"""

EXCLUDED_LARGE_COMMITS_SQL = f"""
SELECT h.pattern_set, h.repo_url, h.commit_hash, s.files_changed, s.lines_changed
FROM ({MESSAGE_HITS_SQL}) h JOIN ({COMMIT_FILE_STATS_SQL}) s USING (repo_url, commit_hash)
WHERE s.files_changed >= 10 AND s.c_family
"""


def load_pattern_sets(spark: SparkSession, base: str) -> DataFrame:
    """Pattern files read into named sets, each regex flagged valid or not."""
    return patterns.load_pattern_sets(Tables(spark, base).pattern_lines)


def mine_commits(spark: SparkSession, base: str) -> DataFrame:
    """Small C-family commits whose messages match a pattern set, with change sizes."""
    return matches(spark, base)


def excluded_large_commits(spark: SparkSession, base: str) -> DataFrame:
    """Matching C-family commits dropped for changing ten or more files."""
    t = Tables(spark, base)
    return mining.excluded_large_commits(t.commit_log, t.changed_files, pattern_sets(spark, base))
