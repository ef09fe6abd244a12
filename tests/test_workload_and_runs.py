"""Shares of work, search windows, merged parts that grow with each run, and detailed result files."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from commitlens.plans import workload
from tests.conftest import rows_of, sql_rows


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("module, name", [(workload, "shard_by_history")])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_jobs_match_sql(spark, small_dir, odd_dir, module, name, which):
    base = small_dir if which == "small" else odd_dir
    assert rows_of(getattr(module, name)(spark, base)) == sql_rows(base, getattr(module, name.upper() + "_SQL"))


def test_shares_are_equal_and_written(spark, small_dir):
    shares = workload.shard_by_history(spark, small_dir, shards=4).checkpoint()
    loads = [r[1] for r in shares.groupBy("shard").agg(F.sum("units")).collect()]
    assert max(loads) - min(loads) <= 1
    out = new_folder() + "/work"
    workload.write_work_files(shares, out)
    files = glob.glob(f"{out}/shard=*/*.csv")
    assert len(files) == len(loads)
    assert all(open(f).readline() == "serial_no,repo_url,units,first_commit,last_commit\n" for f in files)


def test_search_windows(spark, small_dir):
    day = dt.date(2020, 1, 1)
    counts = {day + dt.timedelta(k): n for k, n in {0: 2, 1: 3, 3: 9, 4: 5, 6: 1}.items()}
    spans = [((a - day).days, (b - day).days, n) for a, b, n in workload.longest_windows(counts, day, day + dt.timedelta(8), 5)]
    assert spans == [(0, 2, 5), (3, 3, 9), (4, 5, 5), (6, 8, 1)]
    found = defaultdict(list)
    for r in workload.plan_search_windows(spark, small_dir, cap=3).orderBy("language", "window_start").collect():
        found[r.language].append(r)
    assert len(found) > 2
    for windows in found.values():
        assert windows[0].window_start == dt.date(2010, 1, 1) and windows[-1].window_end == dt.date(2024, 6, 30)
        assert all(a.window_end + dt.timedelta(1) == b.window_start for a, b in zip(windows, windows[1:]))
        assert all(w.n_repos <= 3 or w.window_start == w.window_end for w in windows)
    whole = workload.plan_search_windows(spark, small_dir, cap=10**6).collect()
    assert {r.language: r.n_repos for r in whole} == {k: sum(w.n_repos for w in v) for k, v in found.items()}
