"""Streaming jobs: mining and monitoring as scanned commits and files arrive.

Sources are file streams (a folder or table that new Parquet files land in).
Every job keeps its progress and operator state in a checkpoint folder, so a
stopped job restarts where it left off: sinks are either the exactly-once file
sink (append) or keyed tables merged per micro-batch, where replaying a batch
after a failure rewrites the same values.

No job uses a watermark on commit time: old commits can arrive at any moment
and must still count, so deduplication state is bounded by the number of
distinct keys (commits or repositories), not by time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commitlens.operators.commits import C_FAMILY_SUFFIXES, COMMIT_KEY, commit_file_stats
from commitlens.operators.mining import MATCH_COLUMNS, matched_set_names, to_match_rows
from commitlens.sources.patterns import PatternSet
from commitlens.sources.results import RESULT_COLUMNS, parse_result_lines, quarantined_result_lines
from commitlens.sources.search_pages import parsed_body
from commitlens.sources.catalog import parse_iso_utc
from commitlens.sources.store import BATCH_COLUMN, append_changes, read_latest


def read_stream(spark: SparkSession, path: str, like: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet files at ``path`` with the schema of ``like``."""
    reader = spark.readStream.schema(like.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def eligible_commits(changed_files: DataFrame, suffixes: tuple[str, ...] = C_FAMILY_SUFFIXES,
                     files_below: int = 10) -> DataFrame:
    """Static side of the mining stream: size statistics of commits that may match."""
    stats = commit_file_stats(changed_files, suffixes)
    return stats.where(F.col("touches_suffix") & (F.col("files_changed") < files_below)).drop("touches_suffix")


def _match_state(commits: DataFrame, eligible: DataFrame, sets: list[PatternSet], value: str) -> DataFrame:
    """Per eligible commit, over all rows seen: the least ``value``, and when each set first matched.

    Times are those of micro-batches, so that a batch can tell what is new in it.
    """
    rows = commits.withColumn("_batch", F.current_timestamp()).join(eligible, COMMIT_KEY)
    least = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("value"), F.col("_batch").alias("since")))
    found = [F.min(F.when(flag, F.col("_batch"))).alias(f"_set{i}")
             for i, flag in enumerate(matched_set_names(F.col("message"), sets))]
    stats = [F.first(c).alias(c) for c in eligible.columns if c not in COMMIT_KEY]
    return rows.groupBy(*COMMIT_KEY).agg(F.min(least).alias("_least"), F.max("_batch").alias("_batch"), *found, *stats)


def _new_in_batch(state: DataFrame, sets: list[PatternSet], value: str, corrections: bool = True) -> DataFrame:
    """One row per commit and set first matched in this batch or, with ``corrections``, whose ``value`` fell in it."""
    fell = (F.coalesce(F.col("_least.since") == F.col("_batch"), F.lit(False)) if corrections else F.lit(False))
    names = [F.when((F.col(f"_set{i}") == F.col("_batch")) | (F.col(f"_set{i}").isNotNull() & fell), F.lit(s.name))
             for i, s in enumerate(sets)]
    return (state.withColumn("pattern_set", F.explode(F.array_compact(F.array(*names).cast("array<string>"))))
            .withColumn(value, F.col("_least.value")))


def _start(state: DataFrame, record: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(record)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_incremental_mining(commits: DataFrame, eligible: DataFrame, sets: list[PatternSet], out_dir: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each (set, commit) match to ``out_dir`` as commits stream in.

    ``eligible`` is static (``eligible_commits``, best written to a table first).
    The least project name over all rows of a commit is kept in checkpointed
    state; when a later batch brings a smaller one, the match is appended again
    with it, and ``read_incremental_matches`` shows the match once. Every batch
    has its own ``batch_id=<n>`` folder, so a replayed batch rewrites the same rows.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        append_changes(to_match_rows(_new_in_batch(batch, sets, "project_name")), out_dir, batch_id)

    return _start(_match_state(commits, eligible, sets, "project_name"), record, checkpoint, available_now)


def read_incremental_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The match table written by ``start_incremental_mining``, each match with its least project name."""
    fixed = [c for c in MATCH_COLUMNS if c != "project_name"]
    return (spark.read.parquet(out_dir).groupBy(*fixed).agg(F.min("project_name").alias("project_name"))
            .select(*MATCH_COLUMNS))


def _changelog_writer(df: DataFrame, table: str, checkpoint: str, available_now: bool):
    """Update-mode writer that appends each batch's changed rows to a changelog table."""
    def record(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, table, batch_id)

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(record)
    return writer.trigger(availableNow=True) if available_now else writer


def start_match_counts_by_day(commits: DataFrame, eligible: DataFrame, sets: list[PatternSet], table: str,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Matches with the earliest arrival of their commit, fed as commits stream in.

    A row that arrives late with an earlier time appends the match again with
    it. ``read_match_counts_by_day`` counts every match once, on its first day.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        new = _new_in_batch(batch, sets, "arrived_at")
        append_changes(new.select("pattern_set", *COMMIT_KEY, "arrived_at"), table, batch_id)

    return _start(_match_state(commits, eligible.select(*COMMIT_KEY), sets, "ingested_at"), record, checkpoint,
                  available_now)


def read_match_counts_by_day(spark: SparkSession, table: str) -> DataFrame:
    """Current matches per set and arrival day written by ``start_match_counts_by_day``."""
    arrivals = spark.read.parquet(table).groupBy("pattern_set", *COMMIT_KEY).agg(F.min("arrived_at").alias("arrived_at"))
    return arrivals.groupBy("pattern_set", F.to_date("arrived_at").alias("day")).agg(F.count(F.lit(1)).alias("n_matches"))


def start_first_match_alerts(commits: DataFrame, eligible: DataFrame, sets: list[PatternSet], out_dir: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One alert per (set, repository) when its first matching commit arrives; never revised.

    A batch takes the earliest of its new matches per set and repository and
    leaves out those that the folders of earlier batches hold, so neither a
    restart nor a replayed batch alerts anybody twice.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        new = (_new_in_batch(batch, sets, "arrived_at", corrections=False).groupBy("pattern_set", "repo_url")
               .agg(F.min(F.struct("arrived_at", "commit_hash")).alias("f"))
               .select("pattern_set", "repo_url", "f.commit_hash", "f.arrived_at"))
        if batch_id > 0:
            alerted = batch.sparkSession.read.parquet(out_dir).where(F.col(BATCH_COLUMN) < batch_id)
            new = new.join(alerted, ["pattern_set", "repo_url"], "left_anti")
        append_changes(new, out_dir, batch_id)

    return _start(_match_state(commits, eligible.select(*COMMIT_KEY), sets, "ingested_at"), record, checkpoint,
                  available_now)


def read_first_match_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerts written by ``start_first_match_alerts``."""
    return spark.read.parquet(out_dir).drop(BATCH_COLUMN)


def _first_delivery(deliveries: Column) -> list[Column]:
    """Aggregates that fold rows of one commit: its first arrival (ties: least message) and the sum of ``deliveries``."""
    first = F.struct("first_ingested_at", "message", "committed_at", "author_name")
    return [F.min(first).alias("first"), F.sum(deliveries).alias("deliveries")]


def start_commit_dedup(commits: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Fold repeated deliveries of a commit within each batch; ``read_commits_once`` folds the batches.

    Both steps take the earliest row and add up counts, so the order of arrival doesn't matter and the stream
    needs no state: its cost and memory follow the batch, however long it runs. A replayed batch replaces its own rows.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumnRenamed("ingested_at", "first_ingested_at")
        append_changes(rows.groupBy(*COMMIT_KEY).agg(*_first_delivery(F.lit(1))).select(*COMMIT_KEY, "first.*", "deliveries"), table, batch_id)

    writer = commits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(record)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_commits_once(spark: SparkSession, table: str) -> DataFrame:
    """One row per commit written by ``start_commit_dedup``, with its first arrival and delivery count."""
    return (spark.read.parquet(table).groupBy(*COMMIT_KEY).agg(*_first_delivery(F.col("deliveries")))
            .select(*COMMIT_KEY, "first.*", "deliveries"))


def start_commit_counts_upsert(commits: DataFrame, table: str, checkpoint: str,
                               available_now: bool = True) -> list[StreamingQuery]:
    """Per-repository distinct commit counts and latest arrival, as two changelog tables.

    Counts come from first deliveries (deduplicated in checkpointed state);
    the latest arrival includes repeats. ``read_commit_counts`` joins the two.
    """
    firsts = commits.dropDuplicates(COMMIT_KEY).groupBy("repo_url").agg(F.count(F.lit(1)).alias("commit_count"))
    latest = commits.groupBy("repo_url").agg(F.max("ingested_at").alias("last_ingested_at"))
    return [_changelog_writer(firsts, f"{table}/counts", f"{checkpoint}/counts", available_now).start(),
            _changelog_writer(latest, f"{table}/latest", f"{checkpoint}/latest", available_now).start()]


def read_commit_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current per-repository counts written by ``start_commit_counts_upsert``."""
    return (read_latest(spark, f"{table}/counts", ["repo_url"])
            .join(read_latest(spark, f"{table}/latest", ["repo_url"]), "repo_url"))


def start_ingest_rate_hourly(commits: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True) -> list[StreamingQuery]:
    """Rows, distinct commits and distinct repositories per UTC hour of arrival, exact.

    Three stateful streams share the source: a plain count, and counts after
    deduplicating (hour, commit) and (hour, repository). Out-of-order rows land
    in their own hour; no watermark drops them.
    """
    hourly = commits.select(F.date_trunc("hour", "ingested_at").alias("hour_start"), *COMMIT_KEY)
    parts = {
        "rows": hourly.groupBy("hour_start").agg(F.count(F.lit(1)).alias("rows")),
        "commits": hourly.dropDuplicates(["hour_start", *COMMIT_KEY]).groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("commits")),
        "repos": hourly.dropDuplicates(["hour_start", "repo_url"]).groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("repos")),
    }
    return [_changelog_writer(df, f"{table}/{name}", f"{checkpoint}/{name}", available_now).start()
            for name, df in parts.items()]


def read_ingest_rate_hourly(spark: SparkSession, table: str) -> DataFrame:
    """Current hourly figures written by ``start_ingest_rate_hourly``."""
    rows = read_latest(spark, f"{table}/rows", ["hour_start"])
    for name in ("commits", "repos"):
        rows = rows.join(read_latest(spark, f"{table}/{name}", ["hour_start"]), "hour_start")
    return rows


def start_catalog_from_pages(pages: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep one catalog row per repository URL with its most recently fetched values."""
    items = (pages.where(F.col("status") == 200)
             .select("fetch_id", "fetched_at", F.posexplode(parsed_body(F.col("body")).items).alias("pos", "item")))
    rows = items.select(F.col("item.html_url").alias("repo_url"), "fetched_at", "fetch_id", "pos",
                        F.col("item.name").alias("name"), F.col("item.description").alias("description"),
                        F.col("item.stargazers_count").try_cast("bigint").alias("stars"),
                        F.col("item.forks_count").try_cast("bigint").alias("forks"),
                        parse_iso_utc(F.col("item.pushed_at")).alias("pushed_at")).where(F.col("repo_url").isNotNull())
    latest = rows.groupBy("repo_url").agg(F.max(F.struct("fetched_at", "fetch_id", "pos", "name", "description",
                                                         "stars", "forks", "pushed_at")).alias("l"))
    out = latest.select("repo_url", "l.name", "l.description", "l.stars", "l.forks", "l.pushed_at", "l.fetch_id")
    return _changelog_writer(out, table, checkpoint, available_now).start()


def start_result_ingest(lines: DataFrame, out_dir: str, quarantine_dir: str, checkpoint: str,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Ingest result lines into one deduplicated match table; malformed lines go to quarantine.

    Two streams run side by side. Seen rows are kept in the checkpointed dedupe
    state, and both sinks take every batch exactly once, so a restart or a file
    delivered twice adds no duplicates to the match table.
    """
    key = ["pattern_set", *RESULT_COLUMNS]
    outputs = {"rows": (parse_result_lines(lines).select(*key).dropDuplicates(key), out_dir),
               "quarantine": (quarantined_result_lines(lines), quarantine_dir)}
    started = []
    for name, (rows, folder) in outputs.items():
        writer = (rows.writeStream.format("parquet").outputMode("append").option("path", folder)
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        started.append((writer.trigger(availableNow=True) if available_now else writer).start())
    return started
