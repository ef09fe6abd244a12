"""Jobs over saved search pages: catalogs per run, page audits and window coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.operators.ordering import with_position
from commitlens.sources.search_pages import (PAGE_KEY, earliest_fetches, parsed_body, to_catalog_columns,
                                             used_page_items, with_window_cutoff)
from commitlens.sources.tables import Tables


def catalog_from_search_pages(spark: SparkSession, base: str) -> DataFrame:
    """Numbered catalog per search run from its used pages, in window, page and item order."""
    items = to_catalog_columns(used_page_items(Tables(spark, base).search_responses))
    numbered = with_position(items, ["window_start", "page", "pos"], "serial_no", ["run_id"])
    return numbered.select(F.col("run_id").cast("bigint"), "serial_no", "name", "description", "stars", "forks",
                           "pushed_at", "repo_url")


def search_page_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per run and window: fetches, pages, the first failure, pages used and lost, items kept."""
    pages = Tables(spark, base).search_responses
    fetched = pages.groupBy("run_id", "window_start").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_distinct("page").alias("pages"))
    first = with_window_cutoff(earliest_fetches(pages)).withColumn("items", parsed_body(F.col("body")).items)
    per_window = first.groupBy("run_id", "window_start").agg(
        F.min("first_failed_page").cast("int").alias("first_failed_page"),
        F.count(F.when(F.col("used"), 1)).alias("pages_used"),
        F.count(F.when(~F.col("used") & (F.col("page") > F.col("first_failed_page")) & (F.col("status") == 200),
                       1)).alias("lost_pages"),
        F.coalesce(F.sum(F.when(F.col("used") & F.col("items").isNotNull(), F.size("items")).otherwise(0)),
                   F.lit(0)).cast("bigint").alias("items_used"),
        F.count(F.when(F.col("used") & F.col("items").isNull(), 1)).alias("bad_bodies"))
    out = fetched.join(per_window, ["run_id", "window_start"])
    return out.select("run_id", "window_start", "fetches", "pages", "first_failed_page", "pages_used",
                      "lost_pages", "items_used", "bad_bodies")


def window_coverage(spark: SparkSession, base: str, result_cap: int = 1000) -> DataFrame:
    """Reported total per window against items delivered; flags windows the result cap truncates."""
    pages = Tables(spark, base).search_responses
    ok = (pages.where(F.col("status") == 200).withColumn("b", parsed_body(F.col("body")))
          .where(F.col("b").isNotNull()))
    first = ok.groupBy(*PAGE_KEY).agg(F.min(F.struct("fetched_at", "fetch_id", "b")).alias("f"))
    delivered = first.groupBy("run_id", "window_start").agg(
        F.sum(F.when(F.col("f.b.items").isNotNull(), F.size("f.b.items")).otherwise(0)).cast("bigint").alias("items_delivered"))
    totals = (ok.withColumn("total", F.col("b.total_count").try_cast("bigint")).where("total is not null")
              .groupBy("run_id", "window_start").agg(F.min(F.struct("page", "fetched_at", "fetch_id", "total")).alias("t")))
    return (totals.join(delivered, ["run_id", "window_start"])
            .select(F.col("run_id").cast("bigint"), "window_start", F.col("t.total").alias("total_count"),
                    "items_delivered", (F.col("t.total") > result_cap).alias("saturated")))


# DuckDB statements of the search-page jobs' results, used by the tests.
EARLIEST_FETCH_SQL = """
SELECT *, min(CASE WHEN status <> 200 THEN page END) OVER (PARTITION BY run_id, window_start) AS ff
FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM search_responses
      QUALIFY row_number() OVER (PARTITION BY run_id, window_start, page ORDER BY fetched_at, fetch_id) = 1)
"""

_HAS_ITEMS = "COALESCE(json_type(body, '$.items') = 'ARRAY', false)"
_USED = "(ff IS NULL OR page < ff)"

CATALOG_FROM_SEARCH_PAGES_SQL = f"""
WITH u AS (SELECT * FROM ({EARLIEST_FETCH_SQL}) WHERE {_USED} AND {_HAS_ITEMS}),
i AS (SELECT run_id, window_start, page, body, unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS pos FROM u),
x AS (SELECT run_id, window_start, page, pos, json_extract(body, '$.items[' || pos || ']') AS it FROM i)
SELECT CAST(run_id AS BIGINT) AS run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY window_start, page, pos) AS serial_no,
       it->>'name' AS name, it->>'description' AS description,
       CAST(it->>'stargazers_count' AS BIGINT) AS stars, CAST(it->>'forks_count' AS BIGINT) AS forks,
       try_strptime(it->>'pushed_at', '%Y-%m-%dT%H:%M:%SZ') AS pushed_at, it->>'html_url' AS repo_url
FROM x
"""

SEARCH_PAGE_AUDIT_SQL = f"""
WITH w AS (SELECT run_id, window_start, COUNT(*) AS fetches, COUNT(DISTINCT page) AS pages
           FROM search_responses GROUP BY ALL),
c AS ({EARLIEST_FETCH_SQL})
SELECT w.run_id, w.window_start, w.fetches, w.pages, CAST(MIN(c.ff) AS INTEGER) AS first_failed_page,
       COUNT(*) FILTER (WHERE {_USED}) AS pages_used,
       COUNT(*) FILTER (WHERE c.page > c.ff AND c.status = 200) AS lost_pages,
       CAST(COALESCE(SUM(CASE WHEN {_USED} AND {_HAS_ITEMS} THEN json_array_length(body, '$.items') ELSE 0 END), 0)
            AS BIGINT) AS items_used,
       COUNT(*) FILTER (WHERE {_USED} AND NOT {_HAS_ITEMS}) AS bad_bodies
FROM w JOIN c USING (run_id, window_start)
GROUP BY w.run_id, w.window_start, w.fetches, w.pages
"""

WINDOW_COVERAGE_SQL = """
WITH v AS (SELECT * FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body)
                          FROM search_responses) WHERE status = 200 AND body IS NOT NULL),
e AS (SELECT * FROM v
           QUALIFY row_number() OVER (PARTITION BY run_id, window_start, page ORDER BY fetched_at, fetch_id) = 1),
t AS (SELECT run_id, window_start,
             arg_min(CAST(json_extract(body, '$.total_count') AS BIGINT), (page, fetched_at, fetch_id)) AS total_count
      FROM v WHERE json_type(body, '$.total_count') IN ('BIGINT', 'UBIGINT', 'INTEGER') GROUP BY ALL),
n AS (SELECT run_id, window_start,
             CAST(SUM(CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') ELSE 0 END)
                  AS BIGINT) AS items_delivered
      FROM e GROUP BY ALL)
SELECT CAST(t.run_id AS BIGINT) AS run_id, t.window_start, t.total_count, n.items_delivered,
       t.total_count > 1000 AS saturated
FROM t JOIN n USING (run_id, window_start)
"""
