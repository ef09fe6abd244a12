"""Load a folder of raw catalog, pattern and result files into the tables that the jobs read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.sources.catalog import parse_catalog_rows, quarantined_catalog_rows
from commitlens.sources.files import read_catalog_csv, read_text_lines
from commitlens.sources.patterns import invalid_patterns, load_pattern_sets
from commitlens.sources.results import parse_result_lines, quarantined_result_lines
from commitlens.sources.store import has_files
from commitlens.sources.tables import read_table, table_path


def _pattern_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid and rejected regexes with the file that holds them."""
    sets = load_pattern_sets(lines)
    file_name = lines.select("file_name", F.regexp_replace("file_name", r"\.csv$", "").alias("pattern_set")).distinct()
    return sets.where("valid").join(file_name, "pattern_set"), invalid_patterns(sets).join(file_name, "pattern_set")


# Per kind of file: its subfolder, its table, its reader, and what splits the rows into loaded and rejected ones.
KINDS = {
    "catalog": ("catalogs", "catalog_entries", read_catalog_csv,
                lambda rows: (parse_catalog_rows(rows), quarantined_catalog_rows(rows))),
    "patterns": ("patterns", "pattern_lines", read_text_lines, _pattern_rows),
    "results": ("results", "result_lines", read_text_lines,
                lambda rows: (parse_result_lines(rows), quarantined_result_lines(rows))),
}


def import_raw_files(spark: SparkSession, folder: str, out: str, earlier: str | None = None) -> DataFrame:
    """Read ``folder``'s subfolders catalogs, patterns and results into the new tables folder ``out``.

    Returns one row per file: ``kind, file_name, loaded, rejected``. Rejected rows are written to
    ``out/rejected_<table>.parquet`` with their file and line or row number. ``earlier`` is the tables
    folder of an import before: its rows are taken over, except those of files that are read again.
    """
    reports = []
    for kind, (subfolder, table, read, split) in KINDS.items():
        path = os.path.join(folder, subfolder)
        known = read_table(spark, earlier, table) if earlier and has_files(spark, table_path(earlier, table)) else None
        if has_files(spark, path):
            files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_name").alias("file_name"))
            rows = read(spark, path)
            if known is not None:
                rows = known.join(files, "file_name", "left_anti").unionByName(rows)
        elif known is not None:
            files, rows = None, known
        else:
            continue
        rows.write.parquet(table_path(out, table))
        loaded, rejected = split(read_table(spark, out, table))
        rejected.write.parquet(table_path(out, f"rejected_{table}"))
        if files is not None:
            counts = (loaded.select("file_name", F.lit(1).alias("loaded"), F.lit(0).alias("rejected"))
                      .union(read_table(spark, out, f"rejected_{table}").select("file_name", F.lit(0), F.lit(1)))
                      .groupBy("file_name").agg(F.sum("loaded").alias("loaded"), F.sum("rejected").alias("rejected")))
            reports.append(files.join(counts, "file_name", "left").select(
                F.lit(kind).alias("kind"), "file_name", F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
                F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))
    if not reports:
        raise ValueError(f"{folder} has none of the subfolders {', '.join(k[0] for k in KINDS.values())}")
    report = reports[0]
    for more in reports[1:]:
        report = report.union(more)
    return report
