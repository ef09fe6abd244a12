"""The whole study in one run: pick repositories, share them out, mine them and write all outputs."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.operators import mining
from commitlens.operators.ordering import ntile
from commitlens.plans.catalog import DISCOVER_CATALOG_SQL, discover_catalog
from commitlens.plans.common import pattern_sets
from commitlens.plans.mining import LOAD_PATTERN_SETS_SQL, MINE_COMMITS_SQL
from commitlens.plans.results import VALID_RESULT_ROWS_SQL, distinct_rows, pack_rows, write_parts
from commitlens.sources.catalog import catalog_file_name, write_catalog
from commitlens.sources.patterns import invalid_patterns, load_pattern_sets
from commitlens.sources.results import parse_result_lines
from commitlens.sources.store import has_files
from commitlens.sources.tables import Tables


def sharded_catalog(spark: SparkSession, base: str, shards: int = 9) -> DataFrame:
    """The discovered catalog with the contiguous shard of each row."""
    listed = discover_catalog(spark, base)
    return listed.withColumn("shard", ntile(F.col("serial_no"), F.lit(listed.count()), shards))


def mine_listed(spark: SparkSession, base: str, listed: DataFrame) -> DataFrame:
    """Matches in the repositories of a catalog, with ``is_new``: no result file reports the commit yet."""
    t = Tables(spark, base)
    log = t.commit_log.join(listed.select("repo_url"), "repo_url", "left_semi")
    found = mining.mine_commits(log, t.changed_files, pattern_sets(spark, base))
    reported = parse_result_lines(t.result_lines).select("commit_url").distinct().withColumn("_reported", F.lit(True))
    return found.join(reported, "commit_url", "left").withColumn("is_new", F.col("_reported").isNull()).drop("_reported")


def run_study(spark: SparkSession, base: str) -> DataFrame:
    """Per discovered repository and pattern set: its shard, commits, matches and matches not reported before."""
    listed = sharded_catalog(spark, base)
    return _counts(spark, base, listed, mine_listed(spark, base, listed))


def _counts(spark: SparkSession, base: str, listed: DataFrame, found: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(s.name) for s in pattern_sets(spark, base)]).cast("array<string>")
    commits = (Tables(spark, base).commit_log.join(listed.select("repo_url"), "repo_url", "left_semi")
               .groupBy("repo_url").agg(F.count_distinct("commit_hash").alias("commits")))
    per_set = found.groupBy("repo_url", "pattern_set").agg(
        F.count("*").alias("matches"), F.count_if("is_new").alias("new_matches"))
    counts = (listed.withColumn("pattern_set", F.explode(names)).join(commits, "repo_url", "left")
              .join(per_set, ["repo_url", "pattern_set"], "left"))
    return counts.select("serial_no", "pattern_set", "repo_url", "shard",
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("commits", "matches", "new_matches")])


def write_study(spark: SparkSession, base: str, out: str, run_date: dt.date | None = None) -> str:
    """Run the study and write its outputs into ``out``; returns the folder of this run.

    The run's own folder gets ``invalid_patterns``, the catalog under its language and date, ``shards`` (one file each),
    ``counts`` and ``merged``, the earlier and new results in size-bounded parts. New matches are
    appended to ``out/matches`` by run date and set; those written by an earlier run are left out,
    so running again adds none twice. Nothing that exists is replaced.
    """
    t = Tables(spark, base)
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    run = os.path.join(out, f"run-{run_date:%Y%m%d}-{uuid.uuid4().hex[:8]}")
    store = os.path.join(out, "matches")
    invalid_patterns(load_pattern_sets(t.pattern_lines)).write.option("header", True).option("escape", '"').csv(f"{run}/invalid_patterns")
    listed = sharded_catalog(spark, base).checkpoint()
    write_catalog(listed, run, catalog_file_name("Cuda", run_date))
    write_catalog(listed, run, "shards", partition_by="shard", one_file=True)
    found = mine_listed(spark, base, listed).checkpoint()
    _counts(spark, base, listed, found).write.parquet(f"{run}/counts")
    fresh = found.where("is_new")
    if has_files(spark, store):
        fresh = fresh.join(mining.read_matches(spark, store), ["pattern_set", "commit_url"], "left_anti")
    mining.write_matches(fresh, store, run_date)
    written = mining.read_matches(spark, store).withColumn(
        "file_name", F.concat(F.lit("mining_result_"), "run_date", F.lit("_study_"), "pattern_set", F.lit(".csv")))
    rows = parse_result_lines(t.result_lines).drop("line_no").unionByName(written.drop("run_date"))
    write_parts(pack_rows(distinct_rows(rows)), f"{run}/merged")
    return run


# DuckDB statement of the study's counts, used by the tests.
RUN_STUDY_SQL = f"""
WITH listed AS (SELECT serial_no, repo_url, ntile(9) OVER (ORDER BY serial_no) AS shard FROM ({DISCOVER_CATALOG_SQL})),
     sets AS (SELECT DISTINCT pattern_set FROM ({LOAD_PATTERN_SETS_SQL}) WHERE valid),
     commits AS (SELECT repo_url, count(DISTINCT commit_hash) AS n FROM commit_log GROUP BY repo_url),
     found AS (SELECT repo_url, pattern_set, count(*) AS n,
                      count(*) FILTER (commit_url NOT IN (SELECT commit_url FROM ({VALID_RESULT_ROWS_SQL}))) AS fresh
               FROM ({MINE_COMMITS_SQL}) GROUP BY repo_url, pattern_set)
SELECT l.serial_no, s.pattern_set, l.repo_url, CAST(l.shard AS INTEGER) AS shard, coalesce(c.n, 0) AS commits,
       coalesce(f.n, 0) AS matches, coalesce(f.fresh, 0) AS new_matches
FROM listed l CROSS JOIN sets s LEFT JOIN commits c ON c.repo_url = l.repo_url
LEFT JOIN found f ON f.repo_url = l.repo_url AND f.pattern_set = s.pattern_set
"""
