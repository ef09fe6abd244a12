"""Jobs that follow matches up: how long changes last, phrases that regexes miss, fixes that forks lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commitlens.functions.regex import search_any
from commitlens.functions.text import message_words, normalize_message
from commitlens.operators.commits import COMMIT_KEY, commit_times, earliest_rows
from commitlens.plans.common import matches, pattern_sets
from commitlens.plans.history import FORK_FAMILIES_SQL, SQL_WHITE_SPACE, fork_families
from commitlens.plans.mining import LOAD_PATTERN_SETS_SQL, MINE_COMMITS_SQL
from commitlens.sources.tables import Tables

DAY_MICROS = 24 * 60 * 60 * 1_000_000

MATCH_LIFETIMES_SQL = f"""
WITH m AS ({MINE_COMMITS_SQL}),
c AS (SELECT repo_url, commit_hash, MIN(committed_at) AS at FROM commit_log GROUP BY ALL),
t AS (SELECT f.repo_url, f.path, c.at, c.commit_hash
      FROM (SELECT repo_url, commit_hash, path FROM changed_files
            UNION SELECT repo_url, commit_hash, old_path FROM changed_files) f JOIN c USING (repo_url, commit_hash)),
n AS (SELECT m.pattern_set, m.repo_url, m.commit_hash, arg_min(t.commit_hash, (t.at, t.commit_hash)) AS next_hash, MIN(t.at) AS next_at
      FROM m JOIN c USING (repo_url, commit_hash) JOIN changed_files f USING (repo_url, commit_hash)
      JOIN t ON t.repo_url = f.repo_url AND t.path = f.path AND t.at > c.at GROUP BY ALL)
SELECT m.pattern_set, m.repo_url, m.commit_hash, c.at AS committed_at, n.next_hash AS next_commit_hash,
       n.next_at AS next_committed_at, (epoch_us(n.next_at) - epoch_us(c.at)) // {DAY_MICROS} AS days_untouched
FROM m JOIN c USING (repo_url, commit_hash) LEFT JOIN n USING (pattern_set, repo_url, commit_hash)
"""


def match_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """Per match, the next commit of its repository that changes one of its files, and the days until then.

    The changes of a file are put in order of time once, so each finds its successor next to it,
    however often the file changes. Only files that matches change are looked at.
    """
    t = Tables(spark, base)
    found = matches(spark, base).select("pattern_set", *COMMIT_KEY)
    times = commit_times(t.commit_log).select(*COMMIT_KEY, "committed_at")
    timed = found.join(times, COMMIT_KEY)
    own = (t.changed_files.select(*COMMIT_KEY, "path")
           .join(timed.select(*COMMIT_KEY, "committed_at").distinct(), COMMIT_KEY).distinct())
    touched = (t.changed_files.select(*COMMIT_KEY, F.explode(F.array_compact(F.array("path", "old_path"))).alias("path"))
               .join(own.select("repo_url", "path"), ["repo_url", "path"], "left_semi").join(times, COMMIT_KEY))
    moments = touched.groupBy("repo_url", "path", "committed_at").agg(F.min("commit_hash").alias("hash"))
    later = F.lead(F.struct("committed_at", "hash")).over(Window.partitionBy("repo_url", "path").orderBy("committed_at"))
    following = (own.join(moments.withColumn("next", later), ["repo_url", "path", "committed_at"])
                 .groupBy(*COMMIT_KEY).agg(F.min("next").alias("next")))
    days = F.floor((F.unix_micros("next.committed_at") - F.unix_micros("committed_at")) / DAY_MICROS)
    return timed.join(following, COMMIT_KEY, "left").select(
        "pattern_set", *COMMIT_KEY, "committed_at", F.col("next.hash").alias("next_commit_hash"),
        F.col("next.committed_at").alias("next_committed_at"), days.cast("bigint").alias("days_untouched"))


SUGGEST_PATTERNS_SQL = rf"""
WITH c AS (SELECT repo_url, commit_hash, arg_min(message, (ingested_at, message)) AS message FROM commit_log GROUP BY ALL),
l AS (SELECT repo_url, commit_hash, bool_or(is_performance) AS label FROM commit_labels GROUP BY ALL),
h AS (SELECT DISTINCT repo_url, commit_hash FROM c
      JOIN (SELECT regex FROM ({LOAD_PATTERN_SETS_SQL}) WHERE valid) p ON regexp_matches(c.message, p.regex)),
w AS (SELECT c.repo_url, c.commit_hash, l.label, h.repo_url IS NULL AS missed,
             list_transform(regexp_extract_all(c.message, '[\p{{L}}\p{{Nd}}]+'), lambda x: lower(x)) AS words
      FROM c LEFT JOIN l USING (repo_url, commit_hash) LEFT JOIN h USING (repo_url, commit_hash)),
i AS (SELECT *, unnest(range(1, len(words) + 1)) AS i FROM w),
p AS (SELECT DISTINCT repo_url, commit_hash, label, missed, array_to_string(words[i:i + n], ' ') AS phrase
      FROM i, range(3) r(n) WHERE i + n <= len(words))
SELECT phrase, COUNT(*) FILTER (missed AND label) AS missed_true, COUNT(*) FILTER (NOT label) AS labelled_false,
       COUNT(*) FILTER (missed) AS new_hits
FROM p GROUP BY phrase HAVING missed_true > 0
"""


def phrases(message: Column, longest: int = 3) -> Column:
    """Distinct runs of one to ``longest`` words of a message, joined by single spaces."""
    def of_words(words: Column) -> Column:
        def runs(n: int) -> Column:
            return F.transform(words, lambda _, i: F.when(i + n <= F.size(words), F.array_join(F.slice(words, i + 1, F.lit(n)), " ")))

        return F.array_distinct(F.array_compact(F.concat(*[runs(n) for n in range(1, longest + 1)])))

    # As the only element of an array, the words are split once and not again for every phrase.
    return F.transform(F.array(message_words(message)), of_words)[0]


def suggest_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Phrases of labelled performance commits that every regex misses, with what each phrase would add.

    The phrases of the few labelled commits come first; the history's phrases are cut down to them
    before they are counted.
    """
    t = Tables(spark, base)
    regexes = [r for s in pattern_sets(spark, base) for r in s.regexes]
    hit = F.coalesce(search_any(F.col("message"), regexes), F.lit(False)) if regexes else F.lit(False)
    labels = t.commit_labels.groupBy(*COMMIT_KEY).agg(F.bool_or("is_performance").alias("label"))

    def described(log: DataFrame) -> DataFrame:
        return earliest_rows(log, "message").select(*COMMIT_KEY, phrases(F.col("message")).alias("phrases"), (~hit).alias("missed"))

    wanted = (described(t.commit_log.join(labels.where("label"), COMMIT_KEY, "left_semi")).where("missed")
              .select(F.explode("phrases").alias("phrase")).distinct())
    rows = (described(t.commit_log).join(labels, COMMIT_KEY, "left").where("missed or not label")
            .select("missed", "label", F.explode("phrases").alias("phrase")))
    return rows.join(wanted, "phrase", "left_semi").groupBy("phrase").agg(
        F.count_if(F.col("missed") & F.col("label")).alias("missed_true"),
        F.count_if(~F.col("label")).alias("labelled_false"), F.count_if("missed").alias("new_hits"))


UNPORTED_FIXES_SQL = f"""
WITH n AS (SELECT repo_url, commit_hash, committed_at, regexp_replace(regexp_replace(lower(message), '{SQL_WHITE_SPACE}+', ' ', 'g'),
                                                            '^ +| +$', '', 'g') AS message
           FROM (SELECT repo_url, commit_hash, MIN(committed_at) AS committed_at, arg_min(message, (ingested_at, message)) AS message
                 FROM commit_log GROUP BY ALL)),
f AS ({FORK_FAMILIES_SQL}),
h AS (SELECT family, family_size, message, COUNT(DISTINCT repo_url) AS n_have FROM n JOIN f USING (repo_url) GROUP BY ALL),
s AS (SELECT pattern_set, family, message, arg_min(commit_url, (committed_at, commit_url)) AS source_url
      FROM ({MINE_COMMITS_SQL}) m JOIN n USING (repo_url, commit_hash) JOIN f USING (repo_url)
      GROUP BY pattern_set, family, n.message)
SELECT pattern_set, family, message, n_have, family_size - n_have AS n_lack, source_url
FROM s JOIN h USING (family, message) WHERE family_size > n_have
"""


def unported_fixes(spark: SparkSession, base: str) -> DataFrame:
    """Matching commits that only some repositories of a fork family have, told apart by their messages."""
    log = Tables(spark, base).commit_log
    families = fork_families(spark, base).where("family_size > 1")
    commits = (earliest_rows(log, "message").join(families, "repo_url")
               .select(*COMMIT_KEY, "family", "family_size", normalize_message(F.col("message")).alias("message")))
    found = matches(spark, base).select("pattern_set", *COMMIT_KEY, "commit_url")
    fixes = (found.join(commits, COMMIT_KEY).join(commit_times(log).select(*COMMIT_KEY, "committed_at"), COMMIT_KEY)
             .groupBy("pattern_set", "family", "family_size", "message")
             .agg(F.min(F.struct("committed_at", "commit_url")).alias("first")))
    holders = (commits.select("family", "message", "repo_url").distinct()
               .groupBy("family", "message").agg(F.count("*").alias("n_have")))
    return (fixes.join(holders, ["family", "message"]).where("n_have < family_size")
            .select("pattern_set", "family", "message", "n_have", (F.col("family_size") - F.col("n_have")).alias("n_lack"),
                    F.col("first.commit_url").alias("source_url")))
