"""Single outputs of the study as files, and merges into tables that stay."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.operators.match_store import update_matches
from commitlens.operators.message_index import add_messages, search_index
from commitlens.operators.mining import write_matches
from commitlens.plans import catalog, results, search
from commitlens.plans.common import matches, pattern_sets
from commitlens.plans.result_runs import add_result_run
from commitlens.plans.stored_history import mine_stored_history, write_nested_history
from commitlens.plans.workload import shard_by_history, write_work_files
from commitlens.sources.catalog import catalog_file_name, write_catalog
from commitlens.sources.files import read_text_lines
from commitlens.sources.patterns import collect_pattern_sets, load_pattern_sets
from commitlens.sources.results import read_result_files
from commitlens.sources.store import has_files, merge_into
from commitlens.sources.tables import Tables


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def write_discovered(spark: SparkSession, tables: str, out: str, language: str = "Cuda") -> str:
    """The discovered catalog, named by language and run date."""
    return write_catalog(catalog.discover_catalog(spark, tables, language), out, catalog_file_name(language, today()))


def write_searched(spark: SparkSession, tables: str, out: str) -> str:
    """One catalog per search run."""
    return write_catalog(search.catalog_from_search_pages(spark, tables), out, "catalogs", partition_by="run_id")


def write_counted(spark: SparkSession, tables: str, out: str) -> str:
    """Every catalog file again, with commit counts as its last column."""
    return write_catalog(catalog.enrich_catalog_commit_counts(spark, tables), out, "catalogs", with_counts=True, partition_by="file_name")


def write_shards(spark: SparkSession, tables: str, out: str) -> str:
    """One catalog file per shard."""
    return write_catalog(catalog.shard_catalog_rows(spark, tables), out, "shards", partition_by="shard", one_file=True)


def write_listed_matches(spark: SparkSession, tables: str, out: str) -> None:
    """Matches in catalogued repositories as result files."""
    write_matches(catalog.mine_catalog_repos(spark, tables), os.path.join(out, "matches"), today())


def write_work(spark: SparkSession, tables: str, out: str) -> None:
    """One work file per shard of equally many commits."""
    write_work_files(shard_by_history(spark, tables), os.path.join(out, "work"))


def merge_catalog(spark: SparkSession, tables: str, store: str) -> str:
    """Merge catalog files into the stored catalog. Rows of newer files win, also over what is merged later."""
    rows = catalog.catalog_upsert(spark, tables)
    return merge_into(spark, store, rows, ["canonical_url"], [F.coalesce(catalog.file_date(F.col("file_name")), F.lit(dt.date(1900, 1, 1))), F.col("file_name"), F.col("row_no")])


def merge_matches(spark: SparkSession, tables: str, store: str) -> str:
    """Merge a fresh mining run into the stored matches, new values over old; a new store starts with the result files' rows."""
    rows = results.matches_upsert(spark, tables) if not has_files(spark, store) else matches(spark, tables).select(
        "pattern_set", "commit_url", "project_name", "insertions", "deletions", "lines_changed", "files_changed", F.lit("new").alias("source"))
    return merge_into(spark, store, rows, ["pattern_set", "commit_url"], [])


def index_messages(spark: SparkSession, tables: str, index: str) -> int:
    """Add the messages of the history to a stored index."""
    return add_messages(Tables(spark, tables).commit_log, index)


def find_messages(spark: SparkSession, index: str, regex: str, out: str) -> None:
    """Write the commits whose message a regex matches, through the index."""
    search_index(spark, index, regex).write.parquet(out)


def mine_history(spark: SparkSession, tables: str, history: str, out: str) -> None:
    """Write the matches found in a stored nested history with the pattern files of a tables folder."""
    mine_stored_history(spark, tables, history).write.parquet(out)


def edited_patterns(spark: SparkSession, tables: str, patterns: str, store: str, out: str) -> None:
    """Take a folder of edited pattern files: search new regexes only, and write what the edit changes."""
    new = collect_pattern_sets(load_pattern_sets(read_text_lines(spark, patterns)))
    t = Tables(spark, tables)
    update_matches(store, t.commit_log, t.changed_files, pattern_sets(spark, tables), new).write.parquet(out)


def add_results(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Add a run's result files to the merged parts."""
    return add_result_run(store, read_result_files(spark, folder))


# Commands by name; the arguments after the session are those of the command line.
COMMANDS = {
    "write-catalog": write_discovered, "write-search-catalogs": write_searched, "write-counted-catalogs": write_counted,
    "write-shards": write_shards, "write-matches": write_listed_matches, "write-work": write_work,
    "merge-catalog": merge_catalog, "merge-matches": merge_matches,
    "nest-history": write_nested_history, "mine-history": mine_history,
    "index-messages": index_messages, "find-messages": find_messages,
    "edit-patterns": edited_patterns, "add-results": add_results,
}
