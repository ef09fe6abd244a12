"""Streaming jobs run over the input tables: each reads its table as a file
stream, processes everything available, and returns the resulting table.

Sinks and checkpoints go under ``spark.checkpoint.dir`` (the shared folder the
cluster names), one fresh folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from commitlens.plans.common import pattern_sets
from commitlens.plans.mining import MINE_COMMITS_SQL
from commitlens.plans.results import VALID_RESULT_ROWS_SQL
from commitlens.sources.store import read_latest
from commitlens.sources.tables import Tables, table_path
from commitlens.session import scratch_path
from commitlens.streaming import jobs


def _run_dir(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, "streams", f"{name}-{uuid.uuid4().hex}")


def _stream(spark: SparkSession, base: str, table: str) -> DataFrame:
    # A glob lets the file source take a table stored as one file or as a folder of files.
    return jobs.read_stream(spark, table_path(base, table) + "*", getattr(Tables(spark, base), table))


def _eligible(spark: SparkSession, base: str, run: str) -> DataFrame:
    """Commits that may match, written once so that no micro-batch reads ``changed_files`` again."""
    jobs.eligible_commits(Tables(spark, base).changed_files).write.parquet(f"{run}/eligible")
    return spark.read.parquet(f"{run}/eligible")


def mine_incrementally(spark: SparkSession, base: str) -> DataFrame:
    """Mine commit_log as a stream into an append-only match table; returns the table."""
    run = _run_dir(spark, "mine")
    jobs.start_incremental_mining(_stream(spark, base, "commit_log"), _eligible(spark, base, run),
                                  pattern_sets(spark, base), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return jobs.read_incremental_matches(spark, f"{run}/out")


def stream_match_counts_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Matches per set and arrival day, kept current as commits stream in."""
    run = _run_dir(spark, "by-day")
    jobs.start_match_counts_by_day(_stream(spark, base, "commit_log"), _eligible(spark, base, run),
                                   pattern_sets(spark, base), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return jobs.read_match_counts_by_day(spark, f"{run}/table").select("pattern_set", "day", "n_matches")


def stream_first_match_alerts(spark: SparkSession, base: str) -> DataFrame:
    """First matching commit per repository and set, alerted once."""
    run = _run_dir(spark, "alerts")
    jobs.start_first_match_alerts(_stream(spark, base, "commit_log"), _eligible(spark, base, run),
                                  pattern_sets(spark, base), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return jobs.read_first_match_alerts(spark, f"{run}/out")


def stream_commit_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The commit stream with repeated deliveries folded into one row per commit."""
    run = _run_dir(spark, "dedup")
    jobs.start_commit_dedup(_stream(spark, base, "commit_log"), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return jobs.read_commits_once(spark, f"{run}/table").select(
        "repo_url", "commit_hash", "first_ingested_at", "deliveries", "message", "committed_at", "author_name")


def stream_commit_counts_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Per-repository commit counts maintained from the commit stream."""
    run = _run_dir(spark, "counts")
    for query in jobs.start_commit_counts_upsert(_stream(spark, base, "commit_log"), f"{run}/table",
                                                 f"{run}/checkpoint"):
        query.awaitTermination()
    return jobs.read_commit_counts(spark, f"{run}/table").select("repo_url", "commit_count", "last_ingested_at")


def stream_ingest_rate_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Commit rows, commits and repositories arriving per hour."""
    run = _run_dir(spark, "hourly")
    for query in jobs.start_ingest_rate_hourly(_stream(spark, base, "commit_log"), f"{run}/table",
                                               f"{run}/checkpoint"):
        query.awaitTermination()
    return jobs.read_ingest_rate_hourly(spark, f"{run}/table").select("hour_start", "rows", "commits", "repos")


def stream_catalog_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """Catalog kept current from arriving search pages, one row per repository URL."""
    run = _run_dir(spark, "pages")
    jobs.start_catalog_from_pages(_stream(spark, base, "search_responses"), f"{run}/table",
                                  f"{run}/checkpoint").awaitTermination()
    return read_latest(spark, f"{run}/table", ["repo_url"]).select(
        "repo_url", "name", "description", "stars", "forks", "pushed_at", "fetch_id")


def stream_result_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Result lines ingested into one deduplicated match table."""
    run = _run_dir(spark, "results")
    for query in jobs.start_result_ingest(_stream(spark, base, "result_lines"), f"{run}/out", f"{run}/quarantine",
                                          f"{run}/checkpoint"):
        query.awaitTermination()
    return spark.read.parquet(f"{run}/out")


# DuckDB statements of the final tables the streams converge to, used by the tests.
STREAM_COMMIT_COUNTS_UPSERT_SQL = """
SELECT repo_url, COUNT(DISTINCT commit_hash) AS commit_count, MAX(ingested_at) AS last_ingested_at
FROM commit_log GROUP BY ALL
"""

STREAM_COMMIT_DEDUP_SQL = """
SELECT repo_url, commit_hash, ingested_at AS first_ingested_at,
       COUNT(*) OVER (PARTITION BY repo_url, commit_hash) AS deliveries, message, committed_at, author_name
FROM commit_log
QUALIFY row_number() OVER (PARTITION BY repo_url, commit_hash
                           ORDER BY ingested_at, message, committed_at, author_name) = 1
"""

STREAM_INGEST_RATE_HOURLY_SQL = """
SELECT date_trunc('hour', ingested_at) AS hour_start, COUNT(*) AS rows,
       COUNT(DISTINCT (repo_url, commit_hash)) AS commits, COUNT(DISTINCT repo_url) AS repos
FROM commit_log GROUP BY ALL
"""

STREAM_MATCH_COUNTS_BY_DAY_SQL = f"""
SELECT m.pattern_set, CAST(a.arrived AS DATE) AS day, COUNT(*) AS n_matches
FROM ({MINE_COMMITS_SQL}) m
JOIN (SELECT repo_url, commit_hash, MIN(ingested_at) AS arrived FROM commit_log GROUP BY ALL) a
  USING (repo_url, commit_hash)
GROUP BY ALL
"""

STREAM_FIRST_MATCH_ALERTS_SQL = f"""
SELECT m.pattern_set, m.repo_url, arg_min(m.commit_hash, (a.arrived, m.commit_hash)) AS commit_hash,
       MIN(a.arrived) AS arrived_at
FROM ({MINE_COMMITS_SQL}) m
JOIN (SELECT repo_url, commit_hash, MIN(ingested_at) AS arrived FROM commit_log GROUP BY ALL) a
  USING (repo_url, commit_hash)
GROUP BY ALL
"""

STREAM_CATALOG_FROM_PAGES_SQL = """
WITH u AS (SELECT * FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM search_responses)
           WHERE status = 200 AND json_type(body, '$.items') = 'ARRAY'),
i AS (SELECT fetch_id, fetched_at, body,
             unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS pos FROM u),
x AS (SELECT fetch_id, fetched_at, pos, json_extract(body, '$.items[' || pos || ']') AS it FROM i)
SELECT it->>'html_url' AS repo_url, it->>'name' AS name, it->>'description' AS description,
       CAST(it->>'stargazers_count' AS BIGINT) AS stars, CAST(it->>'forks_count' AS BIGINT) AS forks,
       try_strptime(it->>'pushed_at', '%Y-%m-%dT%H:%M:%SZ') AS pushed_at, fetch_id
FROM x WHERE it->>'html_url' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY it->>'html_url' ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) = 1
"""

STREAM_RESULT_INGEST_SQL = f"""
SELECT DISTINCT pattern_set, project_name, commit_url, insertions, deletions, lines_changed, files_changed
FROM ({VALID_RESULT_ROWS_SQL})
"""

MINE_INCREMENTALLY_SQL = MINE_COMMITS_SQL
