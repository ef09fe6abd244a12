"""Secrets in texts: known patterns, and tokens that a battery of randomness tests takes for keys.

A token is a run of at least 20 key characters. Its encoding (hexadecimal,
base32, alphanumeric or base64) is inferred from its characters. Three tests ask
whether it could be random in that encoding: chi-squared against a uniform
alphabet, the number of runs above and below the middle, and the correlation of
neighbours. Many tokens are tested, and short ones prove little, so a token that
passes must also be told from ordinary text: its evidence is how much likelier
its characters are under the uniform alphabet than under the character
frequencies of the corpus. Evidence grows with length, and the threshold for it
is set over all tested tokens so that the expected share of false discoveries
stays below a bound, whatever the tokens' dependence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import erfc, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.functions.shipping import ship_by_value
from commitlens.llm import textbatch
from commitlens.session import require_checkpoint_root

ship_by_value(__name__)

# Characters of keys and codes; what else a token holds ends it.
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")
# Encodings from narrow to wide: the first that has all characters of a token is inferred.
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnopqrstuvwxyz0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", KEY_CHARACTERS)


@dataclass(frozen=True)
class Settings:
    """``least_p``: randomness is rejected below it; ``false_share``: bound of the false discovery rate."""

    least_p: float = 0.001
    false_share: float = 0.01


def known_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of assigned secrets of 8 or more characters, access keys of 16 or more and
    hexadecimal runs of 32 or more; positions are code points."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 8]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def randomness(token: str) -> float:
    """The least p-value, times three, of the tests for a random token; 0 for digits only, which are numbers."""
    if token.isdigit():
        return 0.0
    alphabet = next(a for a in ALPHABETS if set(token) <= set(a))
    values = np.array([alphabet.index(c) for c in token], float)
    n, m = len(values), len(alphabet)
    expected = n / m
    chi = float(((np.bincount(values.astype(int), minlength=m) - expected) ** 2).sum() / expected)
    # Wilson and Hilferty: the cube root of chi-squared over its degrees of freedom is nearly normal.
    d = m - 1
    uniform = 0.5 * erfc(((chi / d) ** (1 / 3) - (1 - 2 / (9 * d))) / sqrt(2 / (9 * d)) / sqrt(2))
    high = values >= m / 2
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b:
        return 0.0
    runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
    spread = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    centred = values - values.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / (centred ** 2).sum()) * sqrt(n)
    return min(1.0, 3 * min(uniform, erfc(abs(runs - mean) / spread / sqrt(2)), erfc(abs(serial) / sqrt(2))))


def evidence(token: str, frequency: dict[str, float]) -> float:
    """Log-likelihood of a token's characters as random in its encoding, less that as text of the corpus."""
    alphabet = next(a for a in ALPHABETS if set(token) <= set(a))
    return -len(token) * log(len(alphabet)) - sum(log(frequency[c]) for c in token)


def character_frequencies(docs: DataFrame) -> dict[str, float]:
    """How often each key character occurs in all of ``docs(text)``, relative to the others; none is 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for part in textbatch.text_slices(batches):
            total += np.bincount(textbatch.utf8(part.column("text"))[0], minlength=256)
        yield pa.record_batch([pa.array(np.arange(256)), pa.array(total)], names=["byte", "n"])

    rows = docs.select("text").mapInArrow(count, "byte long, n long").groupBy("byte").agg(F.sum("n")).collect()
    counts = {chr(b): n for b, n in rows}
    total = sum(counts.get(c, 0) + 1 for c in KEY_CHARACTERS)
    return {c: (counts.get(c, 0) + 1) / total for c in KEY_CHARACTERS}


def _candidates(docs: DataFrame, frequency: dict[str, float], s: Settings) -> DataFrame:
    """Per row: known secrets, the number of tokens tested, and start, end and evidence of those that pass."""
    key = np.zeros(256, bool)
    key[[ord(c) for c in KEY_CHARACTERS]] = True
    others = bytes(np.flatnonzero(~key).astype(np.uint8))

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        raw, offsets = textbatch.utf8(part.column("text"))
        starts, ends, counts = textbatch.word_spans(raw, offsets, others)
        long_runs = textbatch.sums_by_text(ends - starts >= 16, counts)
        marks = textbatch.sums_by_text((raw == ord(":")) | (raw == ord("=")), np.diff(offsets))
        known, tested, passed = [[] for _ in counts], np.zeros(len(counts), np.int64), [[] for _ in counts]
        for i in np.flatnonzero((long_runs > 0) | (marks > 0)).tolist():
            text = part.column("text")[i].as_py()
            known[i] = [{"start": a, "kind": k, "end": b} for a, k, b in known_secrets(text)]
            for m in TOKEN.finditer(text):
                tested[i] += 1
                weight = evidence(m[0], frequency)
                if weight > 0 and randomness(m[0]) >= s.least_p:
                    passed[i].append({"start": m.start(), "end": m.end(), "evidence": weight})
        return pa.record_batch([
            part.column("doc_id"),
            pa.array(known, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))),
            pa.array(tested),
            pa.array(passed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())])))],
            names=["doc_id", "known", "tested", "passed"])

    return docs.mapInArrow(textbatch.map_slices(make),
                           "doc_id long, known array<struct<start:long,kind:string,end:long>>, tested long, "
                           "passed array<struct<start:long,end:long,evidence:double>>")


def least_evidence(candidates: DataFrame, s: Settings) -> float:
    """Evidence from which tokens are reported.

    With m tokens tested, the k with most evidence are reported for the largest k such that each has
    a likelihood ratio of m / (k * false_share) or more. Counts per tenth of a unit of evidence suffice.
    """
    tested = candidates.agg(F.sum("tested")).first()[0] or 0
    bins = (candidates.select(F.explode("passed").alias("t"))
            .groupBy(F.least(F.floor(F.col("t.evidence") * 10), F.lit(2000)).alias("b")).count().collect())
    above, least = 0, float("inf")
    for b, n in sorted(bins, reverse=True):
        above += n
        if b / 10 >= log(tested / (above * s.false_share)):
            least = b / 10
    return least


def find_secrets(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Secrets in each row of ``docs(doc_id, text)``: ``doc_id`` and ``spans``, an array of (start, kind, end).

    Kinds are ``assign``, ``access``, ``hex`` and, for tokens found by their randomness, ``random``; the last
    never overlap the others. Spans are in order of start and kind; positions are code points, ends exclusive.
    A null or empty text has none. Rows with equal ids are reported one by one.
    """
    require_checkpoint_root(docs.sparkSession)
    frequency = character_frequencies(docs)
    found = _candidates(docs.select("doc_id", "text"), frequency, settings).checkpoint()
    return found.select("doc_id", _all_spans(least_evidence(found, settings)).alias("spans"))


def _all_spans(least: float) -> Column:
    """Known secrets and those tokens with enough evidence that overlap none of them."""
    fresh = F.filter("passed", lambda t: (t.evidence >= F.lit(least)) & ~F.exists(
        "known", lambda k: (k.start < t.end) & (t.start < k.end)))
    added = F.transform(fresh, lambda t: F.struct(t.start.alias("start"), F.lit("random").alias("kind"), t.end.alias("end")))
    order = F.array(*[F.lit(k) for k in KINDS])
    return F.array_sort(F.concat("known", added), lambda a, b: F.when(a.start != b.start, F.signum(a.start - b.start)).otherwise(
        F.signum(F.array_position(order, a.kind) - F.array_position(order, b.kind))).cast("int"))


def mask_secrets(docs: DataFrame, settings: Settings = Settings(), mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all columns and rows stay."""
    require_checkpoint_root(docs.sparkSession)
    frequency = character_frequencies(docs)
    found = _candidates(docs.select(F.lit(0).cast("long").alias("doc_id"), "text"),
                        frequency, settings).checkpoint()
    least = least_evidence(found, settings)
    schema = docs.schema
    at = schema.names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textbatch.text_slices(batches):
            texts = part.column("text").to_pylist()
            for i, text in enumerate(texts):
                spans = [(a, b) for a, _, b in known_secrets(text or "")]
                spans += [m.span() for m in TOKEN.finditer(text or "") if evidence(m[0], frequency) >= least
                          and randomness(m[0]) >= settings.least_p]
                out, done = [], 0
                for a, b in sorted(spans):
                    if b > done:
                        out += [text[done:a], mask] if a >= done else []
                        done = b
                if spans:
                    texts[i] = "".join(out) + text[done:]
            columns = list(part.columns)
            columns[at] = pa.array(texts, part.schema.field("text").type)
            yield pa.RecordBatch.from_arrays(columns, schema=part.schema)

    return docs.mapInArrow(run, schema)
