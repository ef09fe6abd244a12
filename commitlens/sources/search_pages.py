"""Saved pages of repository searches, turned into catalog rows.

A search run covers one query over many 15-day creation windows; each window is
paged, 100 repositories per page, sorted by stars. Page bodies are parsed with
a declared schema, so malformed or truncated JSON yields NULL instead of a
failed job. Only the earliest fetch of a page counts, and within a window the
first page that did not succeed ends the window: later pages are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.sources.catalog import parse_iso_utc

# Declared schema of a search response body. Numbers and flags are read as text and cast one by
# one, so that a single mistyped value costs that value and not its page.
BODY_SCHEMA = ("total_count STRING, incomplete_results STRING, items ARRAY<STRUCT<name: STRING, "
               "full_name: STRING, description: STRING, language: STRING, fork: STRING, "
               "stargazers_count: STRING, forks_count: STRING, created_at: STRING, pushed_at: STRING, "
               "html_url: STRING>>")
PAGE_KEY = ["run_id", "window_start", "page"]


def parsed_body(body):
    """The body parsed with ``BODY_SCHEMA``; NULL for NULL or invalid JSON.

    Spark returns partial values for truncated JSON; the corrupt-record column
    marks such bodies so that they count as unparsable rather than half-read.
    """
    parsed = F.from_json(body, BODY_SCHEMA + ", _corrupt STRING",
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    return F.when(parsed.isNotNull() & parsed["_corrupt"].isNull(), parsed.dropFields("_corrupt"))


def earliest_fetches(pages: DataFrame) -> DataFrame:
    """One row per (run_id, window_start, page): its earliest fetch (fetched_at, then fetch_id)."""
    first = pages.groupBy(*PAGE_KEY).agg(F.min(F.struct("fetched_at", "fetch_id", "status", "body")).alias("f"))
    return first.select(*PAGE_KEY, "f.fetched_at", "f.fetch_id", "f.status", "f.body")


def with_window_cutoff(pages: DataFrame) -> DataFrame:
    """Add ``first_failed_page`` (least non-200 page of the window) and ``used`` per page."""
    failed = (pages.where(F.col("status") != 200).groupBy("run_id", "window_start")
              .agg(F.min("page").alias("first_failed_page")))
    joined = pages.join(failed, ["run_id", "window_start"], "left")
    used = F.col("first_failed_page").isNull() | (F.col("page") < F.col("first_failed_page"))
    return joined.withColumn("used", used)


def used_page_items(pages: DataFrame) -> DataFrame:
    """One row per item of a used page, with its position in the page's items array."""
    used = with_window_cutoff(earliest_fetches(pages)).where("used")
    items = used.select("run_id", "window_start", "page", "fetch_id",
                        F.posexplode(parsed_body(F.col("body")).items).alias("pos", "item"))
    return items


def to_catalog_columns(items: DataFrame) -> DataFrame:
    """Catalog columns from search items; pushed_at parsed as UTC, NULL when unparsable."""
    return items.select(
        "*", F.col("item.name").alias("name"), F.col("item.description").alias("description"),
        F.col("item.stargazers_count").try_cast("bigint").alias("stars"), F.col("item.forks_count").try_cast("bigint").alias("forks"),
        parse_iso_utc(F.col("item.pushed_at")).alias("pushed_at"), F.col("item.html_url").alias("repo_url"))
