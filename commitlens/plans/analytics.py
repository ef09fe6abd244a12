"""Reports over mined matches: counts, rankings, time series, sizes and terms.

All reports start from the flagship mining result and join back to history only
through the commit key, so they share its plan shape: messages are searched
map-side, and every join and aggregation is keyed by (repo_url, commit_hash) or
by a small grouping key with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.functions.text import message_terms
from commitlens.operators.commits import (COMMIT_KEY, all_commit_stats, commit_times,
                                          distinct_files, earliest_rows)
from commitlens.operators.mining import label_commits
from commitlens.operators.ranking import nearest_rank_percentiles, top_k
from commitlens.plans.common import matches, pattern_sets
from commitlens.plans.mining import COMMIT_FILE_STATS_SQL, MINE_COMMITS_SQL, LOAD_PATTERN_SETS_SQL
from commitlens.sources.tables import Tables

M = f"({MINE_COMMITS_SQL})"
# Per commit: least committed_at, least author_name, earliest-ingested message.
COMMIT_FACTS_SQL = """
SELECT repo_url, commit_hash, MIN(committed_at) AS committed_at, MIN(author_name) AS author_name,
       MIN(ingested_at) AS ingested_at, arg_min(message, (ingested_at, message)) AS message
FROM commit_log GROUP BY repo_url, commit_hash
"""
VALID_SETS_SQL = f"SELECT DISTINCT pattern_set FROM ({LOAD_PATTERN_SETS_SQL}) WHERE valid"


def _valid_set_names(spark: SparkSession, base: str) -> list[str]:
    return [s.name for s in pattern_sets(spark, base)]


MATCH_COUNTS_SQL = f"""
SELECT pattern_set, repo_url, COUNT(DISTINCT commit_hash) AS n_matches FROM {M} GROUP BY ALL
"""


def match_counts(spark: SparkSession, base: str) -> DataFrame:
    """Matches per pattern set and repository."""
    return (matches(spark, base).groupBy("pattern_set", "repo_url")
            .agg(F.count_distinct("commit_hash").alias("n_matches")))


TOP_REPOS_BY_MATCHES_SQL = f"""
SELECT pattern_set, CAST(rank AS INTEGER) AS rank, repo_url, n_matches FROM (
  SELECT *, row_number() OVER (PARTITION BY pattern_set ORDER BY n_matches DESC, repo_url) AS rank
  FROM ({MATCH_COUNTS_SQL})) WHERE rank <= 10
"""


def top_repos_by_matches(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k repositories with the most matches in each set."""
    ranked = top_k(match_counts(spark, base), ["pattern_set"], [F.desc("n_matches"), F.asc("repo_url")], k)
    return ranked.select("pattern_set", F.col("rank").cast("int"), "repo_url", "n_matches")


MATCHES_PER_MONTH_SQL = f"""
SELECT m.pattern_set, CAST(date_trunc('month', f.committed_at) AS DATE) AS month, COUNT(*) AS n_matches
FROM {M} m JOIN ({COMMIT_FACTS_SQL}) f USING (repo_url, commit_hash) GROUP BY ALL
"""


def _log_of(spark: SparkSession, base: str, found: DataFrame) -> DataFrame:
    """Rows of the history that belong to matches, so that only these are aggregated and shuffled."""
    return Tables(spark, base).commit_log.join(found.select(*COMMIT_KEY), COMMIT_KEY, "left_semi")


def matches_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Matching commits per set and UTC calendar month of the commit date."""
    found = matches(spark, base).select("pattern_set", *COMMIT_KEY)
    return (found.join(commit_times(_log_of(spark, base, found)), COMMIT_KEY)
            .groupBy("pattern_set", F.trunc(F.to_date("committed_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_matches")))


TOP_AUTHORS_BY_MATCHES_SQL = f"""
SELECT pattern_set, CAST(rank AS INTEGER) AS rank, author_name, n_matches FROM (
  SELECT *, row_number() OVER (PARTITION BY pattern_set ORDER BY n_matches DESC, author_name) AS rank FROM (
    SELECT m.pattern_set, f.author_name, COUNT(*) AS n_matches
    FROM {M} m JOIN ({COMMIT_FACTS_SQL}) f USING (repo_url, commit_hash) GROUP BY ALL))
WHERE rank <= 20
"""


def top_authors_by_matches(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k authors with the most matching commits in each set."""
    found = matches(spark, base).select("pattern_set", *COMMIT_KEY)
    authors = _log_of(spark, base, found).groupBy(*COMMIT_KEY).agg(F.min("author_name").alias("author_name"))
    counted = (found.join(authors, COMMIT_KEY)
               .groupBy("pattern_set", "author_name").agg(F.count(F.lit(1)).alias("n_matches")))
    ranked = top_k(counted, ["pattern_set"], [F.desc("n_matches"), F.asc("author_name")], k)
    return ranked.select("pattern_set", F.col("rank").cast("int"), "author_name", "n_matches")


SET_OVERLAP_SQL = f"""
SELECT sets, COUNT(*) AS n_commits FROM (
  SELECT repo_url, commit_hash, array_to_string(list_sort(list(pattern_set)), ',') AS sets
  FROM {M} GROUP BY ALL) GROUP BY ALL
"""


def set_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Mined commits per combination of pattern sets."""
    combos = (matches(spark, base).groupBy(*COMMIT_KEY)
              .agg(F.concat_ws(",", F.array_sort(F.collect_set("pattern_set"))).alias("sets")))
    return combos.groupBy("sets").agg(F.count(F.lit(1)).alias("n_commits"))


CHANGE_SIZE_BY_SUFFIX_SQL = f"""
WITH files AS (SELECT DISTINCT repo_url, commit_hash, path, added, deleted FROM changed_files),
seg AS (SELECT *, regexp_extract(path, '[^/]*$') AS last FROM files)
SELECT m.pattern_set,
       CASE WHEN strpos(last, '.') > 0 THEN lower(regexp_extract(last, '[^.]*$')) ELSE '' END AS suffix,
       COUNT(*) AS files, COUNT(*) FILTER (WHERE added IS NULL OR deleted IS NULL) AS binary_files,
       CAST(COALESCE(SUM(added), 0) AS BIGINT) AS added, CAST(COALESCE(SUM(deleted), 0) AS BIGINT) AS deleted
FROM {M} m JOIN seg USING (repo_url, commit_hash) GROUP BY ALL
"""


def file_suffix(path):
    """Text after the last '.' of the final path segment, lower-cased; '' without a '.'."""
    last = F.regexp_extract(path, r"[^/]*$", 0)
    return F.when(F.instr(last, ".") > 0, F.lower(F.substring_index(last, ".", -1))).otherwise(F.lit(""))


def change_size_by_suffix(spark: SparkSession, base: str) -> DataFrame:
    """Files and lines added and deleted by file type within matching commits, per set."""
    m = matches(spark, base).select("pattern_set", *COMMIT_KEY)
    changed = Tables(spark, base).changed_files.join(m.select(*COMMIT_KEY), COMMIT_KEY, "left_semi")
    joined = distinct_files(changed).join(m, COMMIT_KEY)
    return (joined.groupBy("pattern_set", file_suffix(F.col("path")).alias("suffix"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(F.col("added").isNull() | F.col("deleted").isNull(), 1)).alias("binary_files"),
                 F.coalesce(F.sum("added"), F.lit(0)).cast("bigint").alias("added"),
                 F.coalesce(F.sum("deleted"), F.lit(0)).cast("bigint").alias("deleted")))


ALL_COMMIT_STATS_SQL = f"""
SELECT k.repo_url, k.commit_hash, COALESCE(s.lines_changed, 0) AS lines_changed,
       COALESCE(s.files_changed, 0) AS files_changed
FROM (SELECT DISTINCT repo_url, commit_hash FROM commit_log) k
LEFT JOIN ({COMMIT_FILE_STATS_SQL}) s USING (repo_url, commit_hash)
"""

COMMIT_SIZE_HISTOGRAM_SQL = f"""
SELECT population, CAST(floor(log2(lines_changed + 1)) AS INTEGER) AS bucket, COUNT(*) AS n_commits FROM (
  SELECT pattern_set AS population, lines_changed FROM {M}
  UNION ALL SELECT 'all', lines_changed FROM ({ALL_COMMIT_STATS_SQL})) GROUP BY ALL
"""


def power_of_two_bucket(n):
    """floor(log2(n + 1)) computed exactly: the bit length of n + 1, minus one."""
    return (F.length(F.bin(n + F.lit(1))) - 1).cast("int")


def commit_size_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Commits per power-of-two change size, per set and for all commits.

    One aggregation of changed_files serves both populations: the per-set
    rows are the labelled commits that pass the mining filters on those same
    statistics.
    """
    t = Tables(spark, base)
    stats = all_commit_stats(t.commit_log, t.changed_files)
    mined = (label_commits(t.commit_log, pattern_sets(spark, base))
             .join(stats.where(F.col("touches_suffix") & (F.col("files_changed") < 10)), COMMIT_KEY)
             .select(F.explode("sets").alias("population"), "lines_changed"))
    both = mined.unionByName(stats.select(F.lit("all").alias("population"), "lines_changed"))
    return (both.groupBy("population", power_of_two_bucket(F.col("lines_changed")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_commits")))


FILES_PER_COMMIT_DISTRIBUTION_SQL = f"""
SELECT CAST(files_changed AS BIGINT) AS files_changed, COUNT(*) AS n_commits FROM ({ALL_COMMIT_STATS_SQL}) GROUP BY ALL
"""


def files_per_commit_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Commits per number of distinct changed paths, zero included."""
    t = Tables(spark, base)
    return (all_commit_stats(t.commit_log, t.changed_files)
            .groupBy("files_changed").agg(F.count(F.lit(1)).alias("n_commits")))


EXACT_CHANGE_PERCENTILES_SQL = f"""
SELECT pattern_set, COUNT(*) AS n_matches,
       CAST(quantile_disc(lines_changed, 0.5) AS BIGINT) AS p50,
       CAST(quantile_disc(lines_changed, 0.9) AS BIGINT) AS p90,
       CAST(quantile_disc(lines_changed, 0.99) AS BIGINT) AS p99
FROM {M} GROUP BY ALL
"""


def exact_change_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of lines changed per set."""
    return nearest_rank_percentiles(matches(spark, base), "pattern_set", "lines_changed",
                                    {"p50": 50, "p90": 90, "p99": 99})


def approx_change_percentiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of lines changed per set; rank error about 1/accuracy.

    The quantile sketch is merged map-side, so the shuffle carries one sketch
    per set and partition regardless of the number of matches.
    """
    q = F.percentile_approx("lines_changed", [0.5, 0.9, 0.99], accuracy)
    agg = matches(spark, base).groupBy("pattern_set").agg(F.count(F.lit(1)).alias("n_matches"), q.alias("q"))
    return agg.select("pattern_set", "n_matches", *[F.col("q")[i].cast("bigint").alias(n)
                                                    for i, n in enumerate(["p50", "p90", "p99"])])


FIRST_MATCH_PER_REPO_SQL = f"""
SELECT pattern_set, repo_url, arg_min(commit_hash, (committed_at, commit_hash)) AS commit_hash,
       MIN(committed_at) AS committed_at
FROM (SELECT m.pattern_set, m.repo_url, m.commit_hash, f.committed_at
      FROM {M} m JOIN ({COMMIT_FACTS_SQL}) f USING (repo_url, commit_hash)) GROUP BY ALL
"""


def first_match_per_repo(spark: SparkSession, base: str) -> DataFrame:
    """The earliest matching commit of each repository and set."""
    found = matches(spark, base).select("pattern_set", *COMMIT_KEY)
    times = commit_times(_log_of(spark, base, found)).select(*COMMIT_KEY, "committed_at")
    first = (found.join(times, COMMIT_KEY)
             .groupBy("pattern_set", "repo_url").agg(F.min(F.struct("committed_at", "commit_hash")).alias("f")))
    return first.select("pattern_set", "repo_url", "f.commit_hash", "f.committed_at")


HOT_FILES_IN_MATCHES_SQL = f"""
SELECT pattern_set, CAST(rank AS INTEGER) AS rank, repo_url, path, n_commits FROM (
  SELECT *, row_number() OVER (PARTITION BY pattern_set ORDER BY n_commits DESC, repo_url, path) AS rank FROM (
    SELECT m.pattern_set, m.repo_url, f.path, COUNT(*) AS n_commits
    FROM {M} m JOIN (SELECT DISTINCT repo_url, commit_hash, path FROM changed_files) f
      USING (repo_url, commit_hash) GROUP BY ALL))
WHERE rank <= 20
"""


def hot_files_in_matches(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k (repository, path) pairs most often changed by matching commits, per set."""
    m = matches(spark, base).select("pattern_set", *COMMIT_KEY)
    paths = (Tables(spark, base).changed_files.select(*COMMIT_KEY, "path")
             .join(m.select(*COMMIT_KEY).distinct(), COMMIT_KEY, "left_semi").distinct())
    counted = m.join(paths, COMMIT_KEY).groupBy("pattern_set", "repo_url", "path").agg(
        F.count(F.lit(1)).alias("n_commits"))
    ranked = top_k(counted, ["pattern_set"], [F.desc("n_commits"), F.asc("repo_url"), F.asc("path")], k)
    return ranked.select("pattern_set", F.col("rank").cast("int"), "repo_url", "path", "n_commits")


def top_message_terms(spark: SparkSession, base: str, k: int = 30) -> DataFrame:
    """The k terms found in most messages of matching commits, per set."""
    m = matches(spark, base).select("pattern_set", *COMMIT_KEY)
    msgs = earliest_rows(Tables(spark, base).commit_log.join(m.select(*COMMIT_KEY).distinct(), COMMIT_KEY,
                                                             "left_semi"), "message")
    terms = msgs.select(*COMMIT_KEY, F.explode(message_terms(F.col("message"))).alias("term"))
    counted = m.join(terms, COMMIT_KEY).groupBy("pattern_set", "term").agg(F.count(F.lit(1)).alias("n_commits"))
    ranked = top_k(counted, ["pattern_set"], [F.desc("n_commits"), F.asc("term")], k)
    return ranked.select("pattern_set", F.col("rank").cast("int"), "term", "n_commits")


MATCH_RATE_PER_REPO_SQL = f"""
WITH commits AS (SELECT repo_url, COUNT(DISTINCT commit_hash) AS commits FROM commit_log GROUP BY ALL),
sets AS ({VALID_SETS_SQL}),
mc AS ({MATCH_COUNTS_SQL})
SELECT s.pattern_set, c.repo_url, c.commits, COALESCE(mc.n_matches, 0) AS matches,
       COALESCE(mc.n_matches, 0) / c.commits AS rate
FROM sets s, commits c LEFT JOIN mc ON mc.pattern_set = s.pattern_set AND mc.repo_url = c.repo_url
"""


def match_rate_per_repo(spark: SparkSession, base: str) -> DataFrame:
    """Share of each repository's commits that match each set, zero-match repositories included."""
    names = _valid_set_names(spark, base)
    commits = Tables(spark, base).commit_log.groupBy("repo_url").agg(
        F.count_distinct("commit_hash").alias("commits"))
    per_set = commits.select(F.explode(F.array(*[F.lit(n) for n in names]).cast("array<string>"))
                             .alias("pattern_set"), "repo_url", "commits")
    counts = match_counts(spark, base)
    joined = per_set.join(counts, ["pattern_set", "repo_url"], "left")
    return joined.select("pattern_set", "repo_url", "commits",
                         F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("matches"),
                         (F.coalesce("n_matches", F.lit(0)) / F.col("commits")).cast("double").alias("rate"))


REGEX_VS_LABEL_QUALITY_SQL = f"""
WITH labelled AS (SELECT repo_url, commit_hash, bool_or(is_performance) AS label FROM commit_labels GROUP BY ALL),
sets AS ({VALID_SETS_SQL}),
pairs AS (
  SELECT s.pattern_set, l.label,
         EXISTS (SELECT 1 FROM {M} m WHERE m.pattern_set = s.pattern_set AND m.repo_url = l.repo_url
                 AND m.commit_hash = l.commit_hash) AS predicted
  FROM sets s, labelled l),
c AS (SELECT pattern_set, COUNT(*) FILTER (WHERE predicted AND label) AS tp,
             COUNT(*) FILTER (WHERE predicted AND NOT label) AS fp,
             COUNT(*) FILTER (WHERE NOT predicted AND label) AS fn,
             COUNT(*) FILTER (WHERE NOT predicted AND NOT label) AS tn FROM pairs GROUP BY ALL)
SELECT pattern_set, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c
"""


def regex_vs_label_quality(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of each set against manually labelled commits."""
    names = _valid_set_names(spark, base)
    labels = Tables(spark, base).commit_labels.groupBy(*COMMIT_KEY).agg(F.bool_or("is_performance").alias("label"))
    per_set = labels.select(F.explode(F.array(*[F.lit(n) for n in names]).cast("array<string>"))
                            .alias("pattern_set"), *COMMIT_KEY, "label")
    hits = matches(spark, base).select("pattern_set", *COMMIT_KEY, F.lit(True).alias("predicted"))
    joined = per_set.join(hits, ["pattern_set", *COMMIT_KEY], "left").withColumn(
        "predicted", F.coalesce("predicted", F.lit(False)))
    p, lab = F.col("predicted"), F.col("label")
    c = joined.groupBy("pattern_set").agg(
        F.count(F.when(p & lab, 1)).alias("tp"), F.count(F.when(p & ~lab, 1)).alias("fp"),
        F.count(F.when(~p & lab, 1)).alias("fn"), F.count(F.when(~p & ~lab, 1)).alias("tn"))
    sets = c.sparkSession.createDataFrame([(n,) for n in names], "pattern_set string")
    c = sets.join(c, "pattern_set", "left").na.fill(0, ["tp", "fp", "fn", "tn"])
    return c.select("pattern_set", "tp", "fp", "fn", "tn",
                    F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
                    .cast("double").alias("precision"),
                    F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
                    .cast("double").alias("recall"))


def sample_matches_for_review(spark: SparkSession, base: str, k: int = 50, seed: int = 7) -> DataFrame:
    """A uniform sample of min(k, n) matches per set, reproducible for a seed.

    Each match gets a pseudo-random key from a hash of the seed and its key, so
    the sample does not depend on partitioning; the k smallest keys per set are
    kept with a map-side group limit.
    """
    m = matches(spark, base)
    keyed = m.withColumn("_r", F.xxhash64(F.lit(seed), "pattern_set", "repo_url", "commit_hash"))
    ranked = top_k(keyed, ["pattern_set"], [F.asc("_r"), F.asc("repo_url"), F.asc("commit_hash")], k, "_rank")
    return ranked.select(*m.columns)


TOP_MESSAGE_TERMS_SQL = rf"""
WITH t AS (SELECT DISTINCT m.pattern_set, m.repo_url, m.commit_hash,
                  unnest(regexp_extract_all(lower(f.message), '[\p{{L}}\p{{Nd}}]+')) AS term
           FROM {M} m JOIN ({COMMIT_FACTS_SQL}) f USING (repo_url, commit_hash)),
c AS (SELECT pattern_set, term, COUNT(*) AS n_commits FROM t GROUP BY ALL)
SELECT pattern_set, CAST(rank AS INTEGER) AS rank, term, n_commits FROM (
  SELECT *, row_number() OVER (PARTITION BY pattern_set ORDER BY n_commits DESC, term) AS rank FROM c)
WHERE rank <= 30
"""
