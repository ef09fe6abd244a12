"""Stored forms of the history give what the flat tables give."""

from __future__ import annotations

import tempfile

import pytest

from commitlens.operators.message_index import add_messages, search_index, trigram_counts
from commitlens.operators.mining import mine_commits
from commitlens.operators.nested import mine_nested, nest_history
from commitlens.plans import history, mining, stored_history
from commitlens.sources.patterns import PatternSet
from commitlens.sources.tables import Tables
from tests.conftest import rows_of, sql_rows


def _plain(value):
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


@pytest.mark.parametrize("which", ["small", "odd"])
def test_nested_history(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    assert _plain(rows_of(stored_history.nested_history(spark, base))) == _plain(sql_rows(base, stored_history.NESTED_HISTORY_SQL))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/history"
    stored_history.write_nested_history(spark, base, path)
    found = stored_history.mine_stored_history(spark, base, path)
    assert rows_of(found) == rows_of(mining.mine_commits(spark, base))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_nested_mining_of_repeated_rows(spark):
    # Made-up history: a path whose counts differ between its rows, binary files, a commit without files and one with two messages.
    log = spark.createDataFrame([("r", "a", "p", "fast"), ("r", "a", "o", "slow"), ("r", "b", "p", "fast"), ("r", "c", "p", None), ("r", "d", "p", "abab")],
                                "repo_url string, commit_hash string, project_name string, message string").selectExpr(
        "*", "'me' author_name", "timestamp '2020-01-01' committed_at", "1 parent_count", "timestamp '2024-01-01' ingested_at")
    files = spark.createDataFrame([("r", "a", "x.c", 3, 1), ("r", "a", "x.c", 2, 5), ("r", "a", "y", None, None), ("r", "c", "x.c", 1, 1), ("r", "d", "x.c", 1, 1)],
                                  "repo_url string, commit_hash string, path string, added long, deleted long").selectExpr(
        "*", "cast(null as string) old_path", "'MODIFY' change_type")
    sets = [PatternSet("s", ("fast", r"(ab)\1"), (1, 2)), PatternSet("none", (), ())]
    want = rows_of(mine_commits(log, files, sets))
    assert rows_of(mine_nested(nest_history(log, files), sets)) == want and len(want) == 2
    assert rows_of(mine_nested(nest_history(log.limit(0), files), sets)) == []


@pytest.mark.parametrize("which", ["small", "odd"])
def test_message_index(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    want = sql_rows(base, stored_history.MESSAGE_SEARCH_INDEX_SQL)
    assert rows_of(stored_history.message_search_index(spark, base)) == want
    # Half of the rows first, then all: old messages are not indexed again, and counts and searches see one history.
    log, folder = Tables(spark, base).commit_log, tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert [add_messages(part, folder) for part in (log.where("hash(commit_hash) % 2 = 0"), log, log)] == [0, 1, 1]
    assert rows_of(trigram_counts(spark, folder)) == want
    for regex in ("speed-?up", "(?i)(cuda|gpu).*kernel", r"\bopti\w+", "^.{0,9}$", "race.*condition", "not in any message"):
        assert rows_of(search_index(spark, folder, regex)) == rows_of(history.search_messages(spark, base, regex)), regex


def test_index_of_a_commit_whose_messages_differ(spark):
    # Made-up rows: a second message, the same one seen earlier, accents as one character and as two, a long and a short text.
    columns = "repo_url string, commit_hash string, message string, ingested_at int, author_name string, committed_at int"
    first = [("r", "a", "abcd", 5, "x", 1), ("r", "b", "e\u0301te", 5, "x", 1), ("r", "b", "\u00e9te", 5, "x", 1), ("r", "c", "ab", 1, "x", 1), ("r", "d", None, 1, "x", 1)]
    later = [("r", "a", "abce", 6, "y", 2), ("r", "a", "abcd", 4, "z", 3), ("r", "e", "abcd" * 20_000, 6, "y", 2)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in (first, later):
        add_messages(spark.createDataFrame(rows, columns), folder, part_bytes=50_000)
    assert rows_of(trigram_counts(spark, folder)) == sorted([
        ("abc", 2), ("bcd", 2), ("bce", 1), ("cda", 1), ("dab", 1), ("e\u0301t", 1), ("\u0301te", 1), ("\u00e9te", 1)], key=repr)
    assert rows_of(search_index(spark, folder, "abc")) == [("r", "a", 3, "z"), ("r", "e", 2, "y")]
    assert rows_of(search_index(spark, folder, "^ab$")) == [("r", "c", 1, "x")]


def test_a_part_is_indexed_by_many_tasks(spark):
    # Made-up messages of 20 MB in all: one part, whose files and postings are shared out.
    log = spark.range(2000).selectExpr("'r' repo_url", "cast(id as string) commit_hash", "concat(repeat('fast ', 2000), id % 2) message",
                                       "1 ingested_at", "'x' author_name", "1 committed_at")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    add_messages(log, folder)
    messages, postings = spark.read.parquet(f"{folder}/messages"), spark.read.parquet(f"{folder}/postings")
    assert messages.select("part").distinct().count() == 1 and len(messages.inputFiles()) > 1
    assert postings.count() < 2000
    assert rows_of(trigram_counts(spark, folder)) == sorted([(t, 2000) for t in ("fas", "ast", "st ", "t f", " fa")] + [("t 0", 1000), ("t 1", 1000)], key=repr)
    assert search_index(spark, folder, "t 1$").count() == 1000
