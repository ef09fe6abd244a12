"""Pattern files: named sets of regular expressions, one regex per CSV line.

A pattern file has no header; the first CSV cell of each non-empty line is one
regex, kept verbatim (no trimming; a trailing ``# ...`` remark is part of the
regex, since the format has no comment syntax). The set is named by the file
name without ``.csv``. Each regex is validated before any mining job uses it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions.csvline import first_csv_cell
from commitlens.functions.regex import regex_is_valid

log = logging.getLogger(__name__)


def load_pattern_sets(pattern_lines: DataFrame) -> DataFrame:
    """One row per non-empty first cell: pattern_set, pattern_id, regex, valid."""
    cells = pattern_lines.select(
        F.regexp_replace("file_name", r"\.csv$", "").alias("pattern_set"),
        F.col("line_no").cast("int").alias("pattern_id"),
        first_csv_cell(F.col("line")).alias("regex"),
    )
    cells = cells.where(F.col("regex").isNotNull() & (F.length("regex") > 0))
    return cells.withColumn("valid", regex_is_valid(F.col("regex")))


def invalid_patterns(pattern_sets: DataFrame) -> DataFrame:
    """Report of regexes that do not compile, with their set and line."""
    return pattern_sets.where(~F.col("valid")).select("pattern_set", "pattern_id", "regex")


@dataclass(frozen=True)
class PatternSet:
    """A validated, ordered list of regexes under one name."""

    name: str
    regexes: tuple[str, ...]
    ids: tuple[int, ...]


def collect_pattern_sets(pattern_sets: DataFrame, include_empty: bool = False) -> list[PatternSet]:
    """Valid regexes grouped by set, in set and line order.

    The pattern table is configuration, written by hand; the driver holds it to
    build literal predicates. Sets whose regexes are all invalid are dropped
    unless ``include_empty`` is set (an empty set then matches nothing).
    """
    rows = (pattern_sets.select("pattern_set", "pattern_id", "regex", "valid")
            .orderBy("pattern_set", "pattern_id").collect())
    grouped: dict[str, list] = {}
    for row in rows:
        grouped.setdefault(row.pattern_set, [])
        if row.valid:
            grouped[row.pattern_set].append((row.pattern_id, row.regex))
        else:
            log.warning("pattern set %s, line %s: regex does not compile and is skipped: %r",
                        row.pattern_set, row.pattern_id, row.regex)
    return [PatternSet(name, tuple(r for _, r in items), tuple(i for i, _ in items))
            for name, items in sorted(grouped.items()) if items or include_empty]
