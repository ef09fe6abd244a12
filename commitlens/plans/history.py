"""Reports over scanned history: counts, activity, anomalies, text and forks.

These read commit_log and changed_files only. Every aggregation is keyed by
something finer than a repository or pre-aggregates map-side, so a repository
holding a large share of history does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.functions.regex import search
from commitlens.functions.text import message_terms, normalize_message
from commitlens.functions.urls import canonical_url, owner_and_repo
from commitlens.operators.commits import (COMMIT_KEY, CUDA_SUFFIXES, commit_file_stats, commit_times,
                                          distinct_files, earliest_rows)
from commitlens.operators.graph import min_label_components
from commitlens.plans.common import pattern_sets
from commitlens.plans.mining import LOAD_PATTERN_SETS_SQL
from commitlens.sources.tables import Tables


def commit_counts(spark: SparkSession, base: str, cap: int | None = None) -> DataFrame:
    """Distinct commits per repository URL, optionally capped (30 mimics a one-page lookup)."""
    counts = Tables(spark, base).commit_log.groupBy("repo_url").agg(
        F.count_distinct("commit_hash").alias("commit_count"))
    if cap is not None:
        counts = counts.withColumn("commit_count", F.least("commit_count", F.lit(cap)).cast("bigint"))
    return counts


COMMIT_COUNTS_SQL = "SELECT repo_url, COUNT(DISTINCT commit_hash) AS commit_count FROM commit_log GROUP BY ALL"

AUTHOR_REPO_COUNTS_SQL = """
SELECT author_name, COUNT(DISTINCT repo_url) AS repos, COUNT(DISTINCT (repo_url, commit_hash)) AS commits,
       MIN(committed_at) AS first_commit, MAX(committed_at) AS last_commit
FROM commit_log GROUP BY ALL
"""


def author_repo_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per author: repositories and commits touched and the active time span."""
    per_commit = (Tables(spark, base).commit_log.groupBy("author_name", *COMMIT_KEY)
                  .agg(F.min("committed_at").alias("lo"), F.max("committed_at").alias("hi")))
    return per_commit.groupBy("author_name").agg(
        F.count_distinct("repo_url").alias("repos"), F.count(F.lit(1)).alias("commits"),
        F.min("lo").alias("first_commit"), F.max("hi").alias("last_commit"))


REPO_ACTIVITY_BY_YEAR_SQL = """
SELECT repo_url, CAST(year(t) AS INTEGER) AS year, COUNT(*) AS commits
FROM (SELECT repo_url, commit_hash, MIN(committed_at) AS t FROM commit_log GROUP BY ALL) GROUP BY ALL
"""


def repo_activity_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Commits per repository and UTC calendar year of the commit."""
    times = commit_times(Tables(spark, base).commit_log)
    return (times.groupBy("repo_url", F.year("committed_at").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("commits")))


CLOCK_SKEW_COMMITS_SQL = """
SELECT repo_url, commit_hash, c AS committed_at, i AS ingested_at,
       CASE WHEN c < TIMESTAMPTZ '2005-01-01 00:00:00+00' THEN 'too_old' ELSE 'after_ingest' END AS kind
FROM (SELECT repo_url, commit_hash, MIN(committed_at) AS c, MIN(ingested_at) AS i FROM commit_log GROUP BY ALL)
WHERE c < TIMESTAMPTZ '2005-01-01 00:00:00+00' OR c > i
"""


def clock_skew_commits(spark: SparkSession, base: str) -> DataFrame:
    """Commits dated before 2005 or after the scan delivered them."""
    times = commit_times(Tables(spark, base).commit_log)
    too_old = F.col("committed_at") < F.lit("2005-01-01 00:00:00").cast("timestamp")
    kind = F.when(too_old, "too_old").when(F.col("committed_at") > F.col("ingested_at"), "after_ingest")
    return (times.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select(*COMMIT_KEY, "committed_at", "ingested_at", "kind"))


DUPLICATE_COMMIT_ROWS_SQL = """
SELECT repo_url, commit_hash, ingested_at, COUNT(*) AS copies FROM commit_log GROUP BY ALL HAVING COUNT(*) > 1
"""


def duplicate_commit_rows(spark: SparkSession, base: str) -> DataFrame:
    """Commit rows delivered more than once, with their number of copies.

    Copies agree in (repo_url, commit_hash, ingested_at), so grouping on those
    identifies them without shuffling message text.
    """
    return (Tables(spark, base).commit_log.groupBy(*COMMIT_KEY, "ingested_at")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


SHARED_COMMIT_HASHES_SQL = """
SELECT commit_hash, COUNT(*) AS n_repos, list_sort(list(repo_url)) AS repo_urls
FROM (SELECT DISTINCT commit_hash, repo_url FROM commit_log) GROUP BY ALL HAVING COUNT(*) > 1
"""


def shared_commit_hashes(spark: SparkSession, base: str) -> DataFrame:
    """Hashes found under two or more repositories, with the sorted repository list."""
    pairs = Tables(spark, base).commit_log.select("commit_hash", "repo_url").distinct()
    return (pairs.groupBy("commit_hash")
            .agg(F.count(F.lit(1)).alias("n_repos"), F.array_sort(F.collect_list("repo_url")).alias("repo_urls"))
            .where(F.col("n_repos") > 1))


BINARY_FILE_CHANGES_SQL = """
SELECT repo_url, COUNT(*) AS binary_files, COUNT(DISTINCT commit_hash) AS commits_with_binary
FROM (SELECT DISTINCT * FROM changed_files) WHERE added IS NULL OR deleted IS NULL GROUP BY ALL
"""


def binary_file_changes(spark: SparkSession, base: str) -> DataFrame:
    """Per repository, changed files without line counts (binary) and the commits holding them."""
    files = distinct_files(Tables(spark, base).changed_files)
    binary = files.where(F.col("added").isNull() | F.col("deleted").isNull())
    return binary.groupBy("repo_url").agg(F.count(F.lit(1)).alias("binary_files"),
                                          F.count_distinct("commit_hash").alias("commits_with_binary"))


CUDA_COMMITS_BY_YEAR_SQL = """
WITH f AS (SELECT repo_url, commit_hash, bool_or(ends_with(path, '.cu') OR ends_with(path, '.cuh')) AS cuda
           FROM changed_files GROUP BY ALL),
t AS (SELECT repo_url, commit_hash, MIN(committed_at) AS c FROM commit_log GROUP BY ALL)
SELECT CAST(year(c) AS INTEGER) AS year, COUNT(*) AS commits, COUNT(*) FILTER (WHERE cuda) AS cuda_commits,
       (COUNT(*) FILTER (WHERE cuda)) / COUNT(*) AS share
FROM t JOIN f USING (repo_url, commit_hash) GROUP BY ALL
"""


def cuda_commits_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Yearly share of commits with files that touch CUDA sources."""
    t = Tables(spark, base)
    stats = commit_file_stats(t.changed_files, CUDA_SUFFIXES).select(*COMMIT_KEY, "touches_suffix")
    joined = commit_times(t.commit_log).join(stats, COMMIT_KEY)
    agg = joined.groupBy(F.year("committed_at").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("commits"), F.count(F.when(F.col("touches_suffix"), 1)).alias("cuda_commits"))
    return agg.withColumn("share", (F.col("cuda_commits") / F.col("commits")).cast("double"))


SEARCH_MESSAGES_SQL = """
SELECT repo_url, commit_hash, arg_min(committed_at, (ingested_at, author_name, committed_at)) AS committed_at,
       arg_min(author_name, (ingested_at, author_name, committed_at)) AS author_name
FROM commit_log WHERE regexp_matches(message, 'speed-?up') GROUP BY ALL
"""


def search_messages(spark: SparkSession, base: str, regex: str = "speed-?up") -> DataFrame:
    """Commits whose message contains ``regex`` anywhere in history, with no file filters."""
    rows = Tables(spark, base).commit_log.where(search(F.col("message"), regex))
    first = rows.groupBy(*COMMIT_KEY).agg(F.min(F.struct("ingested_at", "author_name", "committed_at")).alias("f"))
    return first.select(*COMMIT_KEY, "f.committed_at", "f.author_name")


REPEATED_MESSAGES_SQL = r"""
WITH m AS (SELECT repo_url, commit_hash, arg_min(message, (ingested_at, message)) AS message FROM commit_log GROUP BY ALL),
n AS (SELECT repo_url, regexp_replace(regexp_replace(lower(message),
        '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
        '^ +| +$', '', 'g') AS normalized FROM m)
SELECT normalized, COUNT(*) AS n_commits, COUNT(DISTINCT repo_url) AS n_repos FROM n GROUP BY ALL HAVING COUNT(*) > 1
"""


def repeated_messages(spark: SparkSession, base: str) -> DataFrame:
    """Normalised messages shared by two or more commits, with commit and repository counts."""
    msgs = earliest_rows(Tables(spark, base).commit_log, "message")
    norm = msgs.select("repo_url", normalize_message(F.col("message")).alias("normalized"))
    return (norm.groupBy("normalized").agg(F.count(F.lit(1)).alias("n_commits"),
                                           F.count_distinct("repo_url").alias("n_repos"))
            .where(F.col("n_commits") > 1))


PATTERN_HIT_COUNTS_SQL = f"""
WITH p AS (SELECT pattern_set, pattern_id, regex FROM ({LOAD_PATTERN_SETS_SQL}) WHERE valid)
SELECT p.pattern_set, p.pattern_id, p.regex,
       (SELECT COUNT(DISTINCT (c.repo_url, c.commit_hash)) FROM commit_log c
        WHERE regexp_matches(c.message, p.regex)) AS n_commits
FROM p
"""


def pattern_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct commits each valid regex matches anywhere in history; zero when none."""
    sets = pattern_sets(spark, base)
    regexes = [(s.name, pid, rx) for s in sets for pid, rx in zip(s.ids, s.regexes)]
    catalog = spark.createDataFrame([(i, *r) for i, r in enumerate(regexes)],
                                    "idx int, pattern_set string, pattern_id int, regex string")
    if not regexes:
        return catalog.select("pattern_set", "pattern_id", "regex", F.lit(0).cast("bigint").alias("n_commits"))
    hit_ids = F.array_compact(F.array(*[F.when(search(F.col("message"), rx), F.lit(i))
                                        for i, (_, _, rx) in enumerate(regexes)]))
    hits = (Tables(spark, base).commit_log.select(*COMMIT_KEY, F.explode(hit_ids).alias("idx"))
            .distinct().groupBy("idx").agg(F.count(F.lit(1)).alias("n_commits")))
    return (catalog.join(hits, "idx", "left")
            .select("pattern_set", "pattern_id", "regex",
                    F.coalesce("n_commits", F.lit(0)).cast("bigint").alias("n_commits")))


def approx_distinct_authors_per_repo(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per repository (relative std. error ``rsd``)."""
    return Tables(spark, base).commit_log.groupBy("repo_url").agg(
        F.approx_count_distinct("author_name", rsd).cast("double").alias("approx_authors"))


def approx_active_repos_per_month(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of repositories with commits per UTC calendar month."""
    month = F.trunc(F.to_date("committed_at"), "month").alias("month")
    return Tables(spark, base).commit_log.groupBy(month).agg(
        F.approx_count_distinct("repo_url", rsd).cast("double").alias("approx_repos"))


def approx_top_message_terms(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The k most frequent terms over all commits, by number of commits containing them.

    Counting is exact: partial aggregation collapses each partition's terms
    before the shuffle, so network volume follows the vocabulary, not the
    history, and the final top-k merges only k rows per partition.
    """
    msgs = earliest_rows(Tables(spark, base).commit_log, "message")
    terms = msgs.select(F.explode(message_terms(F.col("message"))).alias("term"))
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("est_count"))
    return counted.orderBy(F.desc("est_count"), F.asc("term")).limit(k)



FORK_FAMILIES_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT repo_url, commit_hash FROM commit_log),
e AS (SELECT DISTINCT a.repo_url AS s, b.repo_url AS t FROM p a JOIN p b USING (commit_hash) WHERE a.repo_url <> b.repo_url),
r(node, label) AS (SELECT DISTINCT repo_url, repo_url FROM p
                   UNION SELECT e.t, r.label FROM r JOIN e ON e.s = r.node),
f AS (SELECT node AS repo_url, MIN(label) AS family FROM r GROUP BY ALL)
SELECT repo_url, family, COUNT(*) OVER (PARTITION BY family) AS family_size FROM f
"""


def fork_families(spark: SparkSession, base: str) -> DataFrame:
    """Repositories grouped into families connected through shared commit hashes."""
    log = Tables(spark, base).commit_log
    # Repositories that share a hash meet in the least of them, so the rounds run over pairs of
    # repositories instead of commits.
    shared = (log.groupBy("commit_hash").agg(F.min("repo_url").alias("hub"), F.max("repo_url").alias("other"))
              .where("hub < other").select("commit_hash", "hub"))
    edges = log.select("repo_url", "commit_hash").join(shared, "commit_hash").select("repo_url", "hub").distinct()
    labels = min_label_components(edges, "repo_url", "hub")
    repos = log.select("repo_url").distinct()
    fam = repos.join(labels, "repo_url", "left").select(
        "repo_url", F.coalesce("label", "repo_url").alias("family"))
    sizes = fam.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return fam.join(sizes, "family").select("repo_url", "family", "family_size")


# SQL white-space class and canonical-key expression matching functions.urls.
SQL_WHITE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def canonical_url_sql(col: str) -> str:
    """DuckDB expression of the canonical repository key of ``col``."""
    t = f"lower(regexp_replace({col}, '^{SQL_WHITE_SPACE}+|{SQL_WHITE_SPACE}+$', '', 'g'))"
    return (f"CASE WHEN regexp_matches({t}, '^https?://') THEN regexp_replace(regexp_replace(regexp_replace("
            f"{t}, '/tree/.*$', ''), '/+$', ''), '\\.git$', '') END")


NORMALIZE_REPO_URLS_SQL = r"""
WITH u AS (SELECT repo_url FROM repo_listing UNION SELECT repo_url FROM catalog_entries
           UNION SELECT repo_url FROM commit_log),
c AS (SELECT repo_url, lower(regexp_replace(repo_url,
        '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g')) AS t FROM u),
k AS (SELECT repo_url, CASE WHEN regexp_matches(t, '^https?://')
        THEN regexp_replace(regexp_replace(regexp_replace(t, '/tree/.*$', ''), '/+$', ''), '\.git$', '') END AS canonical_url
      FROM c),
p AS (SELECT *, string_split(regexp_replace(regexp_extract(canonical_url, '^[a-z][a-z0-9+.-]*://[^/?#]*([^?#]*)', 1),
        '^/+|/+$', '', 'g'), '/') AS parts FROM k)
SELECT repo_url, canonical_url,
       CASE WHEN len(parts) = 2 AND parts[1] <> '' THEN parts[1] END AS owner,
       CASE WHEN len(parts) = 2 AND parts[1] <> '' THEN parts[2] END AS repo
FROM p
"""


def url_keys(urls: DataFrame) -> DataFrame:
    """Add canonical_url, owner and repo to a DataFrame with a repo_url column."""
    canon = canonical_url(F.col("repo_url"))
    owner, repo = owner_and_repo(canon)
    return urls.select("repo_url", canon.alias("canonical_url")).select(
        "repo_url", "canonical_url", *[c.alias(n) for c, n in zip(owner_and_repo(F.col("canonical_url")),
                                                                   ["owner", "repo"])])


def normalize_repo_urls(spark: SparkSession, base: str) -> DataFrame:
    """Every repository URL spelling in listing, catalogs and history with its canonical key."""
    t = Tables(spark, base)
    urls = (t.repo_listing.select("repo_url").union(t.catalog_entries.select("repo_url"))
            .union(t.commit_log.select("repo_url")).distinct())
    return url_keys(urls)


COUNT_LOOKUP_VS_TRUE_COUNT_SQL = f"""
WITH l AS (SELECT lower(owner) AS owner, lower(repo) AS repo,
                  arg_max(commits_listed, (requested_at, lookup_id)) AS commits_listed
           FROM count_lookups WHERE status = 200 GROUP BY ALL),
n AS ({NORMALIZE_REPO_URLS_SQL}),
t AS (SELECT n.owner, n.repo, COUNT(DISTINCT c.commit_hash) AS true_count
      FROM commit_log c JOIN n USING (repo_url) WHERE n.owner IS NOT NULL GROUP BY ALL)
SELECT l.owner, l.repo, l.commits_listed, COALESCE(t.true_count, 0) AS true_count,
       COALESCE(l.commits_listed = 30 AND COALESCE(t.true_count, 0) > 30, false) AS capped
FROM l LEFT JOIN t USING (owner, repo)
"""


def count_lookup_vs_true_count(spark: SparkSession, base: str) -> DataFrame:
    """Looked-up commit counts (one page, at most 30) against counts from scanned history."""
    t = Tables(spark, base)
    lookups = (t.count_lookups.where(F.col("status") == 200)
               .groupBy(F.lower("owner").alias("owner"), F.lower("repo").alias("repo"))
               .agg(F.max(F.struct("requested_at", "lookup_id", "commits_listed")).alias("l"))
               .select("owner", "repo", F.col("l.commits_listed").alias("commits_listed")))
    # Keys are computed per row rather than joined on repo_url, so a repository
    # holding a large share of history is never gathered into one join task.
    owner, repo = owner_and_repo(canonical_url(F.col("repo_url")))
    true = (t.commit_log.select(owner.alias("owner"), repo.alias("repo"), "commit_hash")
            .where(F.col("owner").isNotNull())
            .groupBy("owner", "repo").agg(F.count_distinct("commit_hash").alias("true_count")))
    joined = lookups.join(true, ["owner", "repo"], "left").withColumn(
        "true_count", F.coalesce("true_count", F.lit(0)).cast("bigint"))
    capped = F.coalesce((F.col("commits_listed") == 30) & (F.col("true_count") > 30), F.lit(False))
    return joined.select("owner", "repo", "commits_listed", "true_count", capped.alias("capped"))


APPROX_TOP_MESSAGE_TERMS_SQL = r"""
WITH m AS (SELECT repo_url, commit_hash, arg_min(message, (ingested_at, message)) AS message FROM commit_log GROUP BY ALL),
t AS (SELECT DISTINCT repo_url, commit_hash, unnest(regexp_extract_all(lower(message), '[\p{L}\p{Nd}]+')) AS term FROM m)
SELECT term, COUNT(*) AS est_count FROM t GROUP BY ALL ORDER BY est_count DESC, term LIMIT 100
"""
