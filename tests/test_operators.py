"""Operators checked on small rows built here, against brute-force Python."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commitlens.functions.csvline import csv_field_count, first_csv_cell
from commitlens.functions.regex import python_regex_is_valid, search, to_java_regex
from commitlens.operators.graph import min_label_components

MESSAGES = ["speed-up\rdone", "lazy\nevaluation", "Lazy evaluation", "THREAD is safe", "x mutex y",
            "ünïcode straße", "", "a b", "fix slow path", "regress perf # old note"]
PATTERNS = ["speed-?up.*done", "lazy.*evaluation", "(?i)thread.*safe", "(?P<prim>mutex|semaphore)",
            "stra(ß|ss)e", "a.b", r"\w+ode\Z", "fix.*slow|regress.*perf # old note", "^$"]


def test_regex_agrees_with_python(spark):
    df = spark.createDataFrame([(m,) for m in MESSAGES], "message string")
    for p in PATTERNS:
        got = [r[0] for r in df.select(search(F.col("message"), p)).collect()]
        want = [re.search(p, m) is not None for m in MESSAGES]
        assert got == want, p


def test_regex_validity_and_translation():
    assert python_regex_is_valid("(?P<x>a)(?P=x)")
    assert not python_regex_is_valid("(unclosed")
    assert to_java_regex("(?P<long_name>a)b") == "(?:a)b"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet='ab,"x ', max_size=12), min_size=1, max_size=4))
def test_csv_cells_match_python_csv(spark, cells):
    import csv
    import io
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(cells)
    line = buf.getvalue()
    got = spark.createDataFrame([(line,)], "line string").select(
        first_csv_cell(F.col("line")), csv_field_count(F.col("line"))).first()
    parsed = next(csv.reader([line])) if line else []
    if line:
        assert got[0] == parsed[0] or (got[0] == "" and parsed[0] == "")
        assert got[1] == len(parsed)


def test_components_match_union_find(spark):
    edges = [("r1", "h1"), ("r2", "h1"), ("r2", "h2"), ("r3", "h2"), ("r4", "h3"), ("r5", "h3"), ("r6", "h9")]
    df = spark.createDataFrame(edges, "repo string, h string")
    got = dict(min_label_components(df, "repo", "h").collect())
    assert got == {"r1": "r1", "r2": "r1", "r3": "r1", "r4": "r4", "r5": "r4", "r6": "r6"}


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="racetonditionspedu -\r\n", max_size=40))
def test_literal_precheck_keeps_results(spark, text):
    from commitlens.functions.regex import required_literal
    pats = ["race.*condition", "speed-?up", "dead-?lock", "on.*it"]
    assert required_literal("race.*condition") == "condition"
    row = spark.createDataFrame([(text,)], "message string").select(
        *[search(F.col("message"), p).alias(f"p{i}") for i, p in enumerate(pats)]).first()
    assert list(row) == [re.search(p, text) is not None for p in pats]
