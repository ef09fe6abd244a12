"""The commands that load raw files and run the whole study, and the packing that the study's parts rely on."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import tempfile

import pytest

from commitlens.__main__ import main
from commitlens.plans.history import search_messages
from commitlens.plans.imports import import_raw_files
from commitlens.plans.mining import mine_commits
from commitlens.plans.study import write_study
from commitlens.sources.tables import read_table


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write(text)


def test_import_counts_rejects_and_replaces_changed_files(spark):
    # Made-up raw files with a broken regex, a row without a star count and a result line that is too short.
    raw, tables = new_folder(), new_folder()
    header = "Serial No,Name,Description,Stars,Forks,Last Commit,Repository URL,CommitNumber\n"
    write(raw, "catalogs/catalog_cuda_01012024.csv", header + '1,a,"x, ""y""\nz",5,1,2020-01-01T00:00:01Z,https://x/o/a,\n'
          "2,b,,,0,2020-01-01T00:00:01Z,https://x/o/b,3\n")
    write(raw, "catalogs/catalog_c_01012024.csv", header)
    write(raw, "patterns/speed.csv", "faster\n\n(broken\n")
    name = "results/mining_result_01022024_n1_speed.csv"
    write(raw, name, "Project Name,Commit URL\np,https://x/o/a/commit/1,1,2,3,1\np,https://x/o/a/commit/2,1\n\n")
    first = import_raw_files(spark, raw, f"{tables}/1")
    assert {tuple(r) for r in first.collect()} == {
        ("catalog", "catalog_cuda_01012024.csv", 1, 1), ("catalog", "catalog_c_01012024.csv", 0, 0),
        ("patterns", "speed.csv", 1, 1), ("results", "mining_result_01022024_n1_speed.csv", 1, 1)}
    assert [(r.line_no, r.line) for r in read_table(spark, f"{tables}/1", "rejected_result_lines").collect()] == [
        (3, "p,https://x/o/a/commit/2,1")]

    changed = new_folder()
    write(changed, name, "p,https://x/o/a/commit/9,1,2,3,1\n")
    main(["import", changed, f"{tables}/2", "--earlier", f"{tables}/1"])
    assert [r.line for r in read_table(spark, f"{tables}/2", "result_lines").collect()] == ["p,https://x/o/a/commit/9,1,2,3,1"]
    assert read_table(spark, f"{tables}/2", "pattern_lines").count() == 3
    assert [tuple(r) for r in read_table(spark, f"{tables}/2", "import_report").collect()] == [
        ("results", "mining_result_01022024_n1_speed.csv", 1, 0)]


def test_study_writes_its_files_and_adds_no_match_twice(spark, small_dir):
    out = new_folder()
    run = write_study(spark, small_dir, out, dt.date(2024, 7, 1))
    counts = spark.read.parquet(f"{run}/counts")
    matches = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/matches")
    written = matches.count()
    per_url = counts.select("repo_url", "pattern_set", "new_matches").distinct().collect()
    assert written == sum(r.new_matches for r in per_url)
    shards = {r.shard for r in counts.select("shard").distinct().collect()}
    assert len(glob.glob(f"{run}/shards/shard=*/*.csv")) == len(shards)
    for path in glob.glob(f"{run}/catalog_cuda_07012024/*.csv"):
        with open(path) as lines:
            assert lines.readline() == "Serial No,Name,Description,Stars,Forks,Last Commit,Repository URL\n"
    merged = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{run}/merged")
    assert merged.columns[:2] == ["pattern_set", "project_name"]
    assert glob.glob(f"{run}/invalid_patterns/*.csv")

    again = write_study(spark, small_dir, out, dt.date(2024, 7, 2))
    assert again != run
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/matches").count() == written
    assert spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{again}/merged").count() == merged.count()


def test_commands_write_single_outputs(spark, small_dir):
    out = new_folder()
    for command in ("write-catalog", "write-search-catalogs", "write-counted-catalogs", "write-shards", "write-matches", "write-work"):
        main([command, small_dir, f"{out}/{command}"])
        assert glob.glob(f"{out}/{command}/**/*.csv", recursive=True), command
    main(["nest-history", small_dir, f"{out}/history"])
    main(["mine-history", small_dir, f"{out}/history", f"{out}/mined"])
    assert spark.read.parquet(f"{out}/mined").count() == mine_commits(spark, small_dir).count()
    main(["index-messages", small_dir, f"{out}/index"])
    main(["find-messages", f"{out}/index", "speed-?up", f"{out}/found"])
    assert spark.read.parquet(f"{out}/found").count() == search_messages(spark, small_dir).count()
