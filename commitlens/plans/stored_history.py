"""Jobs that store scanned history in forms that make later searches cheap."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from commitlens.operators.message_index import add_messages, trigram_counts
from commitlens.operators.nested import mine_nested, nest_history
from commitlens.plans.common import pattern_sets
from commitlens.session import scratch_path
from commitlens.sources.tables import Tables

NESTED_HISTORY_SQL = """
WITH commits AS (
  SELECT repo_url, commit_hash, min(project_name) AS project_name, min(author_name) AS author_name,
         min(committed_at) AS committed_at, min(parent_count) AS parent_count, min(ingested_at) AS ingested_at,
         list_sort(list(DISTINCT message)) AS messages
  FROM commit_log GROUP BY repo_url, commit_hash),
files AS (
  SELECT repo_url, commit_hash, list((path, old_path, added, deleted, change_type) ORDER BY path) AS files
  FROM (SELECT DISTINCT repo_url, commit_hash, path, old_path, added, deleted, change_type FROM changed_files)
  GROUP BY repo_url, commit_hash)
SELECT c.*, coalesce(f.files, []) AS files FROM commits c LEFT JOIN files f USING (repo_url, commit_hash)
"""


def nested_history(spark: SparkSession, base: str) -> DataFrame:
    """History with each commit's messages and files inside its row."""
    t = Tables(spark, base)
    return nest_history(t.commit_log, t.changed_files)


def write_nested_history(spark: SparkSession, base: str, path: str) -> None:
    """Store the nested history as the new table ``path``."""
    nested_history(spark, base).write.parquet(path)


def mine_stored_history(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Matches of the pattern files under ``base`` in the nested history stored at ``path``."""
    return mine_nested(spark.read.parquet(path), pattern_sets(spark, base))


# DuckDB's substrings start anew for every place, so this suits small tables only.
MESSAGE_SEARCH_INDEX_SQL = """
WITH m AS (SELECT DISTINCT repo_url, commit_hash, message FROM commit_log WHERE length(message) > 2),
t AS (SELECT DISTINCT repo_url, commit_hash, unnest(list_transform(range(1, length(message) - 1), lambda i: message[i:i + 2])) AS trigram FROM m)
SELECT trigram, count(*) AS n_commits FROM t GROUP BY trigram
"""


def message_search_index(spark: SparkSession, base: str) -> DataFrame:
    """Index all messages anew and count the commits that hold each trigram."""
    folder = scratch_path(spark, f"messages-{uuid.uuid4().hex}")
    add_messages(Tables(spark, base).commit_log, folder)
    return trigram_counts(spark, folder)
