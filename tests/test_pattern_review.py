"""Jobs that judge pattern files, and the store of matches per regex."""

from __future__ import annotations

import random
import tempfile

import pytest

from commitlens.operators import match_store
from commitlens.operators.match_store import compare_matches, search_new_regexes, stored_matches, unsearched
from commitlens.operators.mining import label_commits, mine_commits
from commitlens.plans import pattern_review
from commitlens.plans.common import pattern_sets
from commitlens.sources.patterns import PatternSet
from commitlens.sources.tables import Tables
from tests.conftest import rows_of, sql_rows


@pytest.mark.parametrize("name", ["prune_patterns", "pair_controls"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_reviews_match_sql(spark, small_dir, odd_dir, name, which):
    base = small_dir if which == "small" else odd_dir
    assert rows_of(getattr(pattern_review, name)(spark, base)) == sql_rows(base, getattr(pattern_review, name.upper() + "_SQL"))


def test_an_edit_searches_only_new_regexes(spark, small_dir, monkeypatch):
    t, old = Tables(spark, small_dir), pattern_sets(spark, small_dir)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert search_new_regexes(store, t.commit_log, t.changed_files, old) == sorted({r for s in old for r in s.regexes})
    assert rows_of(stored_matches(spark, store, old)) == rows_of(mine_commits(t.commit_log, t.changed_files, old))
    # One regex is new, one is gone, one moved to a set of its own.
    new = [PatternSet("moved", old[0].regexes[-1:], (1,)), PatternSet(old[1].name, ("(?i)faster", *old[1].regexes[1:]), old[1].ids)]
    assert unsearched(spark, store, new) == ["(?i)faster"]
    searched = []
    monkeypatch.setattr(match_store, "mine_commits", lambda log, files, sets: searched.extend(sets) or mine_commits(log, files, sets))
    changes = match_store.update_matches(store, t.commit_log, t.changed_files, old, new)
    assert [s.regexes for s in searched] == [("(?i)faster",)]
    full = mine_commits(t.commit_log, t.changed_files, new)
    assert rows_of(stored_matches(spark, store, new)) == rows_of(full)
    assert rows_of(changes.where("status != 'lost'").drop("status")) == rows_of(full.select("pattern_set", "repo_url", "commit_hash"))
    assert {r.status for r in compare_matches(full, full).collect()} <= {"kept"}


def test_controls_search_messages_once(spark, small_dir, monkeypatch):
    searched = []
    monkeypatch.setattr(pattern_review, "label_commits", lambda log, sets: searched.append(log) or label_commits(log, sets))
    plan = pattern_review.pair_controls(spark, small_dir)._jdf.queryExecution().analyzed().toString()
    assert len(searched) == 1 and "RLIKE" not in plan
