"""Jobs without SQL statements: bounds, round trips and agreement with the batch result."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from commitlens.operators.mining import write_matches
from commitlens.plans import analytics, history, mining, search, streams
from commitlens.plans.common import pattern_sets
from commitlens.sources.tables import Tables
from commitlens.streaming import jobs
from tests.conftest import rows_of


def test_incremental_mining_equals_batch_across_restarts(spark, small_dir):
    t = Tables(spark, small_dir)
    log = t.commit_log
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Land the history as arrival-ordered files, with a second copy of the first file (a repeat delivery).
    ordered = log.withColumn("_half", F.ntile(2).over(Window.orderBy("ingested_at")))
    for half in (1, 2):
        ordered.where(F.col("_half") == half).drop("_half").write.parquet(f"{landing}/part{half}")
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sets = pattern_sets(spark, small_dir)
    eligible = jobs.eligible_commits(t.changed_files)
    os.makedirs(f"{landing}/stream")
    for step, half in enumerate((1, 1, 2)):
        src = spark.read.parquet(f"{landing}/part{half}")
        src.write.parquet(f"{landing}/stream/batch{step}")
        stream = jobs.read_stream(spark, f"{landing}/stream/*", log)
        jobs.start_incremental_mining(stream, eligible, sets, f"{run}/out", f"{run}/ck").awaitTermination()
    got = rows_of(jobs.read_incremental_matches(spark, f"{run}/out"))
    assert got == rows_of(mining.mine_commits(spark, small_dir))


def test_approximations_within_bounds(spark, small_dir):
    log = Tables(spark, small_dir).commit_log
    exact = dict(log.groupBy("repo_url").agg(F.count_distinct("author_name")).collect())
    for r in history.approx_distinct_authors_per_repo(spark, small_dir).collect():
        assert abs(r.approx_authors - exact[r.repo_url]) <= 0.05 * exact[r.repo_url]
    m = mining.mine_commits(spark, small_dir)
    values = {}
    for r in m.select("pattern_set", "lines_changed").collect():
        values.setdefault(r.pattern_set, []).append(r.lines_changed)
    for r in analytics.approx_change_percentiles(spark, small_dir).collect():
        vs, n = values[r.pattern_set], len(values[r.pattern_set])
        assert r.n_matches == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in vs) <= (q + 0.01) * n and sum(x <= v for x in vs) >= (q - 0.01) * n


def test_sample_is_reproducible_and_sized(spark, small_dir):
    a = rows_of(analytics.sample_matches_for_review(spark, small_dir, k=5, seed=3))
    b = rows_of(analytics.sample_matches_for_review(spark, small_dir, k=5, seed=3))
    assert a == b
    n = dict(mining.mine_commits(spark, small_dir).groupBy("pattern_set").count().collect())
    got = {}
    for r in a:
        got[r[0]] = got.get(r[0], 0) + 1
    assert got == {s: min(5, c) for s, c in n.items()}
    assert set(a) <= set(rows_of(mining.mine_commits(spark, small_dir)))


def test_search_catalog_numbering(spark, small_dir):
    cat = search.catalog_from_search_pages(spark, small_dir)
    for run, rows in cat.groupBy("run_id").agg(F.sort_array(F.collect_list("serial_no")).alias("s")).collect():
        assert rows == list(range(1, len(rows) + 1))


def test_fork_families_match_union_find(spark, small_dir):
    log = Tables(spark, small_dir).commit_log.select("repo_url", "commit_hash").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_hash = {}
    for r in log:
        find(r.repo_url)
        if r.commit_hash in by_hash:
            a, b = find(by_hash[r.commit_hash]), find(r.repo_url)
            parent[max(a, b)] = min(a, b)
        else:
            by_hash[r.commit_hash] = r.repo_url
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    got = {r.repo_url: (r.family, r.family_size) for r in history.fork_families(spark, small_dir).collect()}
    assert got == want


def test_top_terms_match_python(spark, small_dir):
    import regex
    m = mining.mine_commits(spark, small_dir).select("pattern_set", "repo_url", "commit_hash").collect()
    first = {}
    for r in Tables(spark, small_dir).commit_log.collect():
        k = (r.repo_url, r.commit_hash)
        if k not in first or (r.ingested_at, r.message) < first[k]:
            first[k] = (r.ingested_at, r.message)
    counts = {}
    for r in m:
        for term in set(t.lower() for t in regex.findall(r"[\p{L}\p{Nd}]+", first[(r.repo_url, r.commit_hash)][1])):
            counts[(r.pattern_set, term)] = counts.get((r.pattern_set, term), 0) + 1
    for r in analytics.top_message_terms(spark, small_dir).collect():
        assert counts[(r.pattern_set, r.term)] == r.n_commits


def test_changelog_streams_survive_restarts(spark, small_dir):
    log = Tables(spark, small_dir).commit_log
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ordered = log.withColumn("_third", F.ntile(3).over(Window.orderBy("ingested_at")))
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    eligible = jobs.eligible_commits(Tables(spark, small_dir).changed_files)
    sets = pattern_sets(spark, small_dir)
    # Deliver thirds in arrival order, with the first third delivered a second time.
    for step, third in enumerate((1, 2, 1, 3)):
        ordered.where(F.col("_third") == third).drop("_third").write.parquet(f"{landing}/stream/batch{step}")
        stream = jobs.read_stream(spark, f"{landing}/stream/*", log, files_per_batch=1)
        for q in jobs.start_commit_counts_upsert(stream, f"{run}/counts", f"{run}/ck_counts"):
            q.awaitTermination()
        for q in jobs.start_ingest_rate_hourly(stream, f"{run}/hourly", f"{run}/ck_hourly"):
            q.awaitTermination()
        jobs.start_match_counts_by_day(stream, eligible, sets, f"{run}/by_day", f"{run}/ck_by_day").awaitTermination()
    by_day = rows_of(jobs.read_match_counts_by_day(spark, f"{run}/by_day"))
    assert by_day == rows_of(streams.stream_match_counts_by_day(spark, small_dir))
    assert sum(r[2] for r in by_day) == mining.mine_commits(spark, small_dir).count()
    counts = rows_of(jobs.read_commit_counts(spark, f"{run}/counts").select("repo_url", "commit_count"))
    assert counts == rows_of(history.commit_counts(spark, small_dir))
    hourly = jobs.read_ingest_rate_hourly(spark, f"{run}/hourly")
    first_third = ordered.where("_third = 1").count()
    assert hourly.agg(F.sum("rows")).first()[0] == log.count() + first_third
    distinct_commits = hourly.agg(F.sum("commits")).first()[0]
    assert distinct_commits == log.select(F.date_trunc("hour", "ingested_at"), "repo_url", "commit_hash").distinct().count()


def test_active_repos_per_month_within_bounds(spark, small_dir):
    log = Tables(spark, small_dir).commit_log
    month = F.trunc(F.to_date("committed_at"), "month")
    exact = dict(log.groupBy(month.alias("m")).agg(F.count_distinct("repo_url")).collect())
    got = history.approx_active_repos_per_month(spark, small_dir).collect()
    assert {r.month for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_repos - exact[r.month]) <= 0.05 * exact[r.month]


def test_incremental_mining_takes_least_project_name_in_a_batch(spark):
    from commitlens.sources.patterns import PatternSet
    import datetime as dt
    # Made-up commit delivered twice in one batch with different project names.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2024, 7, 1)
    commits = spark.createDataFrame(
        [("h1", "https://x/o/r", "zeta", "make it faster.kernel", t0, "a", 1, t0),
         ("h1", "https://x/o/r", "alpha", "make it faster.kernel", t0, "a", 1, t0 + dt.timedelta(hours=1))],
        "commit_hash string, repo_url string, project_name string, message string, committed_at timestamp, "
        "author_name string, parent_count int, ingested_at timestamp")
    commits.write.parquet(f"{folder}/stream/b0")
    files = spark.createDataFrame([("https://x/o/r", "h1", "k.cu", None, 3, 4, "MODIFY")],
                                  "repo_url string, commit_hash string, path string, old_path string, added long, "
                                  "deleted long, change_type string")
    sets = [PatternSet("perf", ("faster.*kernel",), (1,))]
    stream = jobs.read_stream(spark, f"{folder}/stream/*", commits)
    jobs.start_incremental_mining(stream, jobs.eligible_commits(files), sets, f"{folder}/out",
                                  f"{folder}/ck").awaitTermination()
    rows = jobs.read_incremental_matches(spark, f"{folder}/out").collect()
    assert [(r.pattern_set, r.project_name, r.lines_changed, r.files_changed) for r in rows] == [("perf", "alpha", 7, 1)]


def test_match_streams_take_all_rows_of_a_commit_across_restarts(spark):
    from commitlens.sources.patterns import PatternSet
    import datetime as dt
    # Made-up commits: one whose rows differ in message, name and arrival, and a later one of the same repository.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = [dt.datetime(2024, 7, d) for d in range(1, 5)]
    batches = [[("h1", "mid", "no such words", day[1])], [("h1", "zeta", "a faster kernel", day[2])],
               [("h1", "alpha", "no such words", day[0]), ("h2", "beta", "a faster kernel", day[3])]]
    files = spark.createDataFrame([("https://x/o/r", h, "k.cu", None, 3, 4, "MODIFY") for h in ("h1", "h2")],
                                  "repo_url string, commit_hash string, path string, old_path string, added long, "
                                  "deleted long, change_type string")
    sets, eligible = [PatternSet("perf", ("faster.*kernel",), (1,))], jobs.eligible_commits(files)
    for n, batch in enumerate(batches):
        rows = spark.createDataFrame([(h, "https://x/o/r", name, message, at) for h, name, message, at in batch],
                                     "commit_hash string, repo_url string, project_name string, message string, "
                                     "ingested_at timestamp")
        rows.write.parquet(f"{folder}/stream/b{n}")
        stream = jobs.read_stream(spark, f"{folder}/stream/*", rows)
        for start, name in ((jobs.start_incremental_mining, "mined"), (jobs.start_match_counts_by_day, "days"),
                            (jobs.start_first_match_alerts, "alerts")):
            start(stream, eligible, sets, f"{folder}/{name}", f"{folder}/ck-{name}").awaitTermination()
    mined = jobs.read_incremental_matches(spark, f"{folder}/mined").collect()
    assert sorted((r.commit_hash, r.project_name) for r in mined) == [("h1", "alpha"), ("h2", "beta")]
    days = jobs.read_match_counts_by_day(spark, f"{folder}/days").collect()
    assert sorted((r.day.day, r.n_matches) for r in days) == [(1, 1), (4, 1)]
    alerts = jobs.read_first_match_alerts(spark, f"{folder}/alerts").collect()
    assert [(r.commit_hash, r.arrived_at) for r in alerts] == [("h1", day[1])]


def test_result_lines_are_ingested_or_quarantined(spark):
    # Made-up lines: a good one twice, one with a number beyond 64 bits, one too short.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = ["p,u/commit/1,1,2,3,4", "p,u/commit/1,1,2,3,4", "p,u/commit/2,99999999999999999999,2,3,4", "p,u", ""]
    lines = spark.createDataFrame([("mining_result_07012024_h_perf.csv", n, x) for n, x in enumerate(texts, 1)],
                                  "file_name string, line_no long, line string")
    lines.write.parquet(f"{folder}/stream/b0")
    for query in jobs.start_result_ingest(jobs.read_stream(spark, f"{folder}/stream/*", lines), f"{folder}/out",
                                          f"{folder}/bad", f"{folder}/ck"):
        query.awaitTermination()
    assert spark.read.parquet(f"{folder}/out").count() == 1
    assert sorted(r.line_no for r in spark.read.parquet(f"{folder}/bad").collect()) == [3, 4]


def test_commits_are_written_once_whatever_order_they_arrive_in(spark):
    """Three runs of one stream; the earliest delivery comes last, with a tie on its time."""
    schema = "repo_url string, commit_hash string, message string, author_name string, committed_at timestamp, ingested_at timestamp"
    row = lambda repo, key, text, hour: (repo, key, text, "someone", datetime(2024, 1, 1), datetime(2024, 1, 2, hour))
    runs = [[row("r", "a", "late", 9), row("r", "a", "late", 9), row("s", "a", "other repository", 5)],
            [row("r", "a", "later", 10), row("r", None, None, 3)],
            [row("r", "a", "second", 4), row("r", "a", "first", 4), row("r", None, "no hash", 2)]]
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for step, rows in enumerate(runs):
        landed = spark.createDataFrame(rows, schema)
        landed.write.parquet(f"{run}/stream/batch{step}")
        jobs.start_commit_dedup(jobs.read_stream(spark, f"{run}/stream/*", landed), f"{run}/table", f"{run}/ck").awaitTermination()
    found = {(r.repo_url, r.commit_hash): (r.message, r.first_ingested_at.hour, r.deliveries) for r in jobs.read_commits_once(spark, f"{run}/table").collect()}
    assert found == {("r", "a"): ("first", 4, 5), ("s", "a"): ("other repository", 5, 1), ("r", None): ("no hash", 2, 2)}
