"""Inputs that are legal but unusual, and the flagship job on rows written by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F
from commitlens.functions.regex import search
from commitlens.operators.mining import mine_commits
from commitlens.plans.common import pattern_sets
from commitlens.sources.patterns import PatternSet
from commitlens.sources.search_pages import to_catalog_columns, used_page_items
from commitlens.sources.store import merge_into, read_current


@pytest.mark.parametrize("pattern", ["a{,3}b", "[[]x", "(?a)\\w+é", "(a)?(?(1)b|c)", "[x&&y]", "{", "[]a]", "a\\Z", "x{2}", "(?i)É", "[\\w.]+b"])
def test_regexes_agree_with_python(spark, pattern):
    texts = ["aaab", "b", "[x", "é", "wé", "ab", "c", "&", "x", "y", "{", "]", "xx", "a\n", "a", "É é", "", "z.b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(search(F.col("t"), pattern)).collect()] == [bool(re.search(pattern, t)) for t in texts]


def test_a_mistyped_value_costs_only_itself(spark):
    body = json.dumps({"total_count": "many", "items": [{"name": "a", "stargazers_count": "x"}, {"name": "b", "stargazers_count": 7}]})
    now = dt.datetime(2024, 7, 1)
    pages = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), 1, 200, now, body)],
                                  "fetch_id long, run_id long, window_start date, page int, status int, fetched_at timestamp, body string")
    assert [(r.name, r.stars) for r in to_catalog_columns(used_page_items(pages)).orderBy("pos").collect()] == [("a", None), ("b", 7)]


def test_merges_replace_stored_values_and_patterns_are_read_anew(spark, tmp_path):
    for value in (9, 3):
        merge_into(spark, str(tmp_path / "t"), spark.createDataFrame([(1, value)], "k int, v int"), ["k"], [])
    assert [tuple(r) for r in read_current(spark, str(tmp_path / "t")).collect()] == [(1, 3)]
    for regex in ("old", "new"):
        spark.createDataFrame([("p.csv", 1, regex)], "file_name string, line_no int, line string").write.mode("overwrite").parquet(
            str(tmp_path / "pattern_lines.parquet"))
        assert pattern_sets(spark, str(tmp_path))[0].regexes == (regex,)


def test_mined_commits_by_hand(spark):
    log = [("r1", "nine", "p", "make it fast"), ("r1", "ten", "p", "make it fast"), ("r1", "upper", "p", "fast"), ("r1", "binary", "p", "fa\rst"),
           ("r1", "slow", "p", "slow"), ("r2", "nine", "q", "fast"), ("r1", "twice", "z", "other"), ("r1", "twice", "y", "fast"), ("r1", "none", "p", "fast")]
    files = [("r1", "nine", f"f{i}.cu", 1, 2) for i in range(9)] + [("r1", "ten", f"f{i}.cu", 1, 2) for i in range(10)]
    files += [("r1", "upper", "a.CU", 1, 1), ("r1", "binary", "a.c", None, None), ("r1", "slow", "a.c", 1, 1), ("r2", "nine", "b.cpp", 5, 0),
              ("r1", "twice", "a.c", 3, 4), ("r1", "twice", "a.c", 3, 4)]
    commits = spark.createDataFrame(log, "repo_url string, commit_hash string, project_name string, message string")
    changed = spark.createDataFrame(files, "repo_url string, commit_hash string, path string, added long, deleted long")
    changed = changed.withColumns({"old_path": F.lit(None).cast("string"), "change_type": F.lit("MODIFY")})
    found = mine_commits(commits, changed, [PatternSet("s", ("fa.?st",), (1,))]).collect()
    rows = {(r.repo_url, r.commit_hash): (r.project_name, r.insertions, r.deletions, r.files_changed) for r in found}
    assert rows == {("r1", "nine"): ("p", 9, 18, 9), ("r1", "binary"): ("p", 0, 0, 1), ("r2", "nine"): ("q", 5, 0, 1), ("r1", "twice"): ("y", 3, 4, 1)}
