"""Jobs that plan work: shares of mining work for the workers, and creation windows for the next search."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.functions.shipping import ship_by_value
from commitlens.operators.commits import COMMIT_KEY
from commitlens.operators.ordering import running_sum, with_position
from commitlens.plans.catalog import DISCOVER_CATALOG_SQL, discover_catalog, filter_repos, latest_listing
from commitlens.sources.tables import Tables

ship_by_value(__name__)

SHARD_BY_HISTORY_SQL = f"""
WITH c AS (SELECT repo_url, commit_hash, min(committed_at) AS at FROM commit_log GROUP BY ALL),
u AS (SELECT l.serial_no, l.repo_url, c.commit_hash, row_number() OVER (ORDER BY l.serial_no, c.at, c.commit_hash) - 1 AS u, count(*) OVER () AS t
      FROM ({DISCOVER_CATALOG_SQL}) l LEFT JOIN c USING (repo_url))
SELECT CAST(u * 9 // t + 1 AS INTEGER) AS shard, serial_no, repo_url, count(*) AS units,
       arg_min(commit_hash, u) AS first_commit, arg_max(commit_hash, u) AS last_commit
FROM u GROUP BY ALL
"""


def shard_by_history(spark: SparkSession, base: str, shards: int = 9) -> DataFrame:
    """Equal shares of the catalog's commits, each as stretches of repositories' histories.

    Commits are numbered by running sums of their counts, so no task sees the whole list, and only
    repositories that are cut have their commits ranked. A repository never scanned counts as one commit.
    """
    listed = discover_catalog(spark, base).select("serial_no", "repo_url")
    commits = (Tables(spark, base).commit_log.join(listed.select("repo_url"), "repo_url", "left_semi")
               .groupBy(*COMMIT_KEY).agg(F.min("committed_at").alias("at")))
    place = F.struct("at", "commit_hash")
    known = commits.groupBy("repo_url").agg(F.count("*").alias("n"), F.min(place).alias("oldest"), F.max(place).alias("newest"))
    rows = listed.join(known, "repo_url", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    summed = running_sum(rows, ["serial_no"], F.col("n"), "stop").withColumn("start", F.col("stop") - F.col("n")).checkpoint()
    total = summed.agg(F.max("stop")).first()[0] or 1
    # Shard s has the units from ceil((s - 1) * total / shards) on.
    shard = lambda unit: F.expr(f"cast(({unit}) * {shards} div {total} + 1 as int)")
    limit = lambda s: F.expr(f"(({s}) * {total} + {shards - 1}) div {shards}")
    pieces = (summed.withColumn("shard", F.explode(F.sequence(shard("start"), shard("stop - 1"))))
              .withColumn("from", F.greatest("start", limit("shard - 1")) - F.col("start"))
              .withColumn("to", F.least("stop", limit("shard")) - F.col("start")))
    cut = pieces.where("to - from < n").select("repo_url", F.explode(F.array(F.col("from") + 1, "to")).alias("position")).distinct().checkpoint()
    inner = commits.join(cut.select("repo_url").distinct(), "repo_url", "left_semi")
    ranked = with_position(inner, ["at", "commit_hash"], group=["repo_url"]).join(cut, ["repo_url", "position"], "left_semi")
    first = ranked.select("repo_url", (F.col("position") - 1).alias("from"), F.col("commit_hash").alias("first_commit"))
    last = ranked.select("repo_url", F.col("position").alias("to"), F.col("commit_hash").alias("last_commit"))
    return pieces.join(first, ["repo_url", "from"], "left").join(last, ["repo_url", "to"], "left").select(
        "shard", "serial_no", "repo_url", (F.col("to") - F.col("from")).alias("units"),
        F.coalesce(F.when(F.col("from") == 0, F.col("oldest.commit_hash")), "first_commit").alias("first_commit"),
        F.coalesce(F.when(F.col("to") == F.col("n"), F.col("newest.commit_hash")), "last_commit").alias("last_commit"))


def write_work_files(shares: DataFrame, out: str) -> None:
    """One CSV file per shard that has work, in catalog order, with a header that names its columns."""
    (shares.repartition("shard").sortWithinPartitions("shard", "serial_no").write.partitionBy("shard")
     .option("header", True).option("escape", '"').csv(out))


def longest_windows(counts: dict[dt.date, int], start: dt.date, end: dt.date, cap: int) -> list[tuple[dt.date, dt.date, int]]:
    """Cut the days from start to end into windows, each as long as its sum stays within ``cap``."""
    windows, first, total = [], start, 0
    for day in (start + dt.timedelta(k) for k in range((end - start).days + 1)):
        n = counts.get(day, 0)
        if total + n > cap and day > first:
            windows.append((first, day - dt.timedelta(1), total))
            first, total = day, 0
        total += n
        if total > cap:  # a day that is too large by itself
            windows.append((day, day, total))
            first, total = day + dt.timedelta(1), 0
    if first <= end:
        windows.append((first, end, total))
    return windows


def plan_search_windows(spark: SparkSession, base: str, cap: int = 1000, start: dt.date = dt.date(2010, 1, 1),
                        end: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Creation windows per language that a search capped at ``cap`` results can return in full.

    Repositories are first counted by language and day, so a language has at most one row per day
    when its days are cut into windows.
    """
    repos = filter_repos(latest_listing(Tables(spark, base).repo_listing), language=None)
    days = (repos.where("language is not null").select(F.lower("language").alias("language"), F.to_date("created_at").alias("day"))
            .where(F.col("day").between(start, end)).groupBy("language", "day").agg(F.count("*").alias("n")))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        windows = longest_windows(dict(zip(rows["day"], rows["n"].tolist())), start, end, cap)
        return pd.DataFrame([(rows["language"].iloc[0], *w) for w in windows], columns=["language", "window_start", "window_end", "n_repos"])

    return days.groupBy("language").applyInPandas(cut, "language string, window_start date, window_end date, n_repos long")
