"""Jobs that judge pattern files: what a regex adds, and ordinary commits to compare its matches with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.functions.regex import search
from commitlens.operators.commits import COMMIT_KEY, commit_file_stats, commit_times
from commitlens.operators.mining import label_commits, mine_commits
from commitlens.operators.ordering import neighbours
from commitlens.plans.common import pattern_sets
from commitlens.plans.mining import COMMIT_FILE_STATS_SQL, LOAD_PATTERN_SETS_SQL, MINE_COMMITS_SQL
from commitlens.sources.tables import Tables

PRUNE_PATTERNS_SQL = f"""
WITH p AS (SELECT pattern_set, pattern_id, regex FROM ({LOAD_PATTERN_SETS_SQL}) WHERE valid),
small AS (SELECT repo_url, commit_hash FROM ({COMMIT_FILE_STATS_SQL}) WHERE c_family AND files_changed < 10),
hits AS (SELECT DISTINCT p.pattern_set, p.pattern_id, c.repo_url, c.commit_hash
         FROM commit_log c JOIN small USING (repo_url, commit_hash) JOIN p ON regexp_matches(c.message, p.regex)),
counted AS (SELECT *, count(*) OVER (PARTITION BY pattern_set, repo_url, commit_hash) = 1 AS sole FROM hits),
judged AS (SELECT repo_url, commit_hash, bool_or(is_performance) AS good FROM commit_labels GROUP BY ALL)
SELECT p.*, count(h.commit_hash) AS matches, count_if(coalesce(h.sole, false)) AS sole_matches,
       count_if(coalesce(h.sole AND j.good, false)) AS sole_true, count_if(coalesce(h.sole AND NOT j.good, false)) AS sole_false
FROM p LEFT JOIN counted h USING (pattern_set, pattern_id) LEFT JOIN judged j USING (repo_url, commit_hash) GROUP BY ALL
"""


def prune_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Per regex: its matches, those that no other regex of its set finds, and how raters judged these.

    One pass searches all regexes; only commits that some regex finds are shuffled, with the numbers of these regexes.
    """
    t = Tables(spark, base)
    regexes = [(i, s.name, n, r) for i, (s, n, r) in enumerate((s, n, r) for s in pattern_sets(spark, base) for n, r in zip(s.ids, s.regexes))]
    listed = spark.createDataFrame(regexes, "i int, pattern_set string, pattern_id int, regex string")
    found = F.array_compact(F.array(*[F.when(search(F.col("message"), r), F.lit(i)) for i, _, _, r in regexes])).cast("array<int>")
    hits = (t.commit_log.select(*COMMIT_KEY, found.alias("found")).where(F.size("found") > 0)
            .groupBy(*COMMIT_KEY).agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found")))
    stats = commit_file_stats(t.changed_files.join(hits.select(*COMMIT_KEY), COMMIT_KEY, "left_semi"))
    kept = hits.join(stats.where("touches_suffix and files_changed < 10").select(*COMMIT_KEY), COMMIT_KEY, "left_semi")
    judged = t.commit_labels.groupBy(*COMMIT_KEY).agg(F.bool_or("is_performance").alias("good"))
    # A regex is alone when none other of its set is among the commit's.
    alone = F.lit(False)
    for name in sorted({name for _, name, _, _ in regexes}):
        own = F.array(*[F.lit(i) for i, s, _, _ in regexes if s == name])
        alone |= F.array_contains(own, F.col("i")) & (F.size(F.array_intersect(own, F.col("found"))) == 1)
    single = kept.join(judged, COMMIT_KEY, "left").select("good", "found", F.explode("found").alias("i")).withColumn("sole", alone)
    counts = single.groupBy("i").agg(F.count("*").alias("matches"), F.count_if("sole").alias("sole_matches"),
                                     F.count_if(F.col("sole") & F.col("good")).alias("sole_true"),
                                     F.count_if(F.col("sole") & ~F.col("good")).alias("sole_false"))
    return listed.join(counts, "i", "left").select("pattern_set", "pattern_id", "regex", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("matches", "sole_matches", "sole_true", "sole_false")])


PAIR_CONTROLS_SQL = f"""
WITH times AS (SELECT repo_url, commit_hash, min(committed_at) AS at FROM commit_log GROUP BY ALL),
hit AS (SELECT DISTINCT c.repo_url, c.commit_hash FROM commit_log c
        JOIN (SELECT regex FROM ({LOAD_PATTERN_SETS_SQL}) WHERE valid) p ON regexp_matches(c.message, p.regex)),
controls AS (SELECT t.*, s.lines_changed FROM times t JOIN ({COMMIT_FILE_STATS_SQL}) s USING (repo_url, commit_hash)
             WHERE s.c_family AND s.files_changed < 10 AND (repo_url, commit_hash) NOT IN (SELECT (repo_url, commit_hash) FROM hit)),
m AS (SELECT * FROM ({MINE_COMMITS_SQL}) JOIN times USING (repo_url, commit_hash)),
near AS (SELECT m.repo_url, m.commit_hash, arg_min((c.commit_hash, c.lines_changed), (abs(epoch_us(c.at) - epoch_us(m.at)), c.commit_hash)) AS c
         FROM m JOIN controls c USING (repo_url) GROUP BY ALL)
SELECT m.pattern_set, m.repo_url, m.commit_hash, m.lines_changed, near.c[1] AS control_hash, near.c[2] AS control_lines_changed
FROM m LEFT JOIN near USING (repo_url, commit_hash)
"""


def pair_controls(spark: SparkSession, base: str) -> DataFrame:
    """Every match with the ordinary commit of its repository that is nearest in time.

    Ordinary commits meet the file rules of mining, but no regex of any set finds them. Matches and controls
    are sorted by repository and time over all partitions, so a repository with a large share of the
    history is not gathered in one task.
    """
    t = Tables(spark, base)
    sets = pattern_sets(spark, base)
    # Messages are searched once, for the matches and for what cannot be a control.
    labelled = label_commits(t.commit_log, sets).checkpoint()
    found = (mine_commits(t.commit_log, t.changed_files, sets, labelled=labelled)
             .select("pattern_set", *COMMIT_KEY, "lines_changed").checkpoint())
    hit = labelled.select(*COMMIT_KEY)
    small = commit_file_stats(t.changed_files).where("touches_suffix and files_changed < 10").select(*COMMIT_KEY, "lines_changed")
    times = commit_times(t.commit_log).select(*COMMIT_KEY, F.col("committed_at").alias("at"))
    # Of controls at one moment only the one with the least hash is ever taken.
    controls = (times.join(small, COMMIT_KEY).join(hit, COMMIT_KEY, "left_anti").groupBy("repo_url", "at")
                .agg(F.min(F.struct("commit_hash", "lines_changed", "at")).alias("control")))
    wanted = times.join(found.select(*COMMIT_KEY), COMMIT_KEY, "left_semi")
    rows = controls.withColumn("commit_hash", F.lit(None).cast("string")).unionByName(
        wanted.withColumn("control", F.lit(None).cast(controls.schema["control"].dataType)))
    placed = neighbours(rows, ["repo_url"], ["at", "commit_hash"], "control").where("commit_hash is not null")
    away = lambda c: F.abs(F.unix_micros(f"{c}.at") - F.unix_micros("at"))
    nearest = F.array_min(F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull(), F.struct(away(c).alias("away"), f"{c}.commit_hash", f"{c}.lines_changed")) for c in ("before", "after")])))
    paired = placed.select(*COMMIT_KEY, nearest.alias("n"))
    return found.join(paired, COMMIT_KEY, "left").select(
        "pattern_set", *COMMIT_KEY, "lines_changed", F.col("n.commit_hash").alias("control_hash"), F.col("n.lines_changed").alias("control_lines_changed"))
