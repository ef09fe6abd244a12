"""Document fingerprints from closed syncmers.

A k-mer is ``size`` consecutive code points. It is a closed syncmer when the
least hash among its inner runs of ``inner`` code points belongs to its first or
last run. Whether a k-mer is chosen depends on its own characters alone, so an
edit changes the anchors that overlap it and no others, and equal passages have
the same anchors at the same distances wherever they stand.

A fingerprint holds every anchor of a text with its position. Two texts are
compared by their steps: two anchors that follow each other, and the distance
between them. A passage of a few dozen characters that two texts share shows in
their common steps, however long the texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions.shipping import ship_by_value
from commitlens.llm import textbatch

ship_by_value(__name__)


@dataclass(frozen=True)
class Settings:
    size: int = 12
    inner: int = 4


def anchors(texts: list[str], s: Settings = Settings()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closed syncmers of all texts: the text's number, the position in it and a 32-bit hash of each.

    A text shorter than a k-mer has one anchor, the whole text; an empty one has none.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    n, window = len(points) - s.size + 1, s.size - s.inner + 1
    chosen, runs = np.zeros(0, np.int64), np.zeros(0, np.uint32)
    if n > 0:
        runs = np.zeros(len(points) - s.inner + 1, np.uint32)
        for k in range(s.inner):
            runs = runs * np.uint32(0x01000193) + points[k:k + len(runs)]
        runs = (runs ^ (runs >> np.uint32(15))) * np.uint32(0x9E3779B1)
        runs ^= runs >> np.uint32(13)
        least, width = runs, 1
        while width * 2 <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[window - width:window - width + n])
        chosen = np.flatnonzero((runs[:n] == least) | (runs[window - 1:window - 1 + n] == least))
    text = np.searchsorted(ends, chosen, side="right")
    inside = chosen + s.size <= ends[text] if len(ends) else np.zeros(0, bool)
    chosen, text = chosen[inside], text[inside]
    hashes = np.zeros(len(chosen), np.uint64)
    for k in range(0, s.size, s.inner):  # the k-mer's runs side by side, the last one flush with its end
        hashes = textbatch.mix(hashes * textbatch.PRIME + runs[chosen + min(k, s.size - s.inner)])
    short = np.flatnonzero((lengths > 0) & (lengths < s.size))
    whole = np.array([int.from_bytes(hashlib.blake2b(texts[i].encode("utf-8", "surrogatepass"), digest_size=4).digest())
                      for i in short], np.uint32)
    order = np.argsort(np.concatenate((text, short)), kind="stable")
    return (np.concatenate((text, short))[order], np.concatenate((chosen - starts[text], np.zeros(len(short), np.int64)))[order],
            np.concatenate(((hashes >> np.uint64(32)).astype(np.uint32), whole))[order])


def fingerprints(texts: list[str], s: Settings = Settings()) -> list[np.ndarray]:
    """The position and hash of every anchor of each text, one row each, in order of position."""
    text, places, hashes = anchors(texts, s)
    both = np.stack((places.astype("<u4"), hashes.astype("<u4")), axis=1)
    return np.split(both, np.searchsorted(text, np.arange(1, len(texts)))) if texts else []


def steps(fingerprint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct steps of a fingerprint and how often each occurs. A lone anchor is a step of its own."""
    places, hashes = fingerprint[:, 0].astype(np.uint64), fingerprint[:, 1].astype(np.uint64)
    if len(hashes) > 1:
        ahead = (hashes[1:] << np.uint64(32)) | (places[1:] - places[:-1])
        hashes = textbatch.mix(textbatch.mix(hashes[:-1] + textbatch.PRIME) ^ ahead)
    return np.unique(hashes, return_counts=True)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common steps among all steps of two fingerprints, repeated ones included.

    Two texts without anchors are alike (1); one without is unlike any other (0).
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    (own, times), (other, other_times) = steps(a), steps(b)
    _, i, j = np.intersect1d(own, other, assume_unique=True, return_indices=True)
    common = np.minimum(times[i], other_times[j]).sum()
    return float(common / (times.sum() + other_times.sum() - common))


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows dealt into blocks of consecutive ids, each block followed by a copy of the next block's first row.

    Only ids are read to place the block limits; texts are shuffled once, whatever their order.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))  # null ids come first
    cuts = docs.select(key.alias("k")).approxQuantile("k", [i / (4 * parts) for i in range(1, 4 * parts)], 0.1 / parts)
    cuts = sorted({int(c) for c in cuts})
    group = max(1, int(len(cuts) ** 0.5))
    upper = F.array(*[F.lit(c) for c in cuts[group - 1::group]])
    lower = F.array(*[F.array(*[F.lit(c) for c in cuts[i:i + group]]).cast("array<bigint>")
                      for i in range(0, len(cuts) + 1, group)])
    if cuts:
        # Full groups of cuts at or below the id, then the cuts within the next group.
        coarse = F.size(F.filter(upper.cast("array<bigint>"), lambda c: c <= key))
        block = coarse * group + F.size(F.filter(F.get(lower, coarse), lambda c: c <= key))
    else:
        block = F.lit(0)
    placed = docs.select("doc_id", "text", key.alias("_key"), block.cast("int").alias("_block"))
    firsts = sorted(placed.groupBy("_block").agg(F.min("_key").alias("k")).toPandas().itertuples(index=False, name=None))
    if not firsts:
        return placed.withColumn("_guest", F.lit(0))
    heads = [None] * (max(b for b, _ in firsts) + 1)
    before = [0] * len(heads)
    for i, (b, k) in enumerate(firsts):
        heads[b], before[b] = k, firsts[i - 1][0]
    is_head = F.get(F.array(*[F.lit(h).cast("bigint") for h in heads]), F.col("_block")) == F.col("_key")
    guest = F.struct(F.get(F.array(*[F.lit(b) for b in before]), F.col("_block")).alias("b"), F.lit(1).alias("g"))
    own = F.struct(F.col("_block").alias("b"), F.lit(0).alias("g"))
    dealt = placed.select("doc_id", "text", "_key", F.explode(
        F.when(is_head, F.array(own, guest)).otherwise(F.array(own))).alias("_to"))
    return (dealt.select("doc_id", "text", "_key", F.col("_to.b").alias("_block"), F.col("_to.g").alias("_guest"))
            .repartition("_block").sortWithinPartitions("_block", "_guest", "_key", "text"))


def compare_with_edits(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Fingerprint every text, its edited copy, and measure how alike they are.

    The edited copy has its last quarter of code points (rounded down) replaced by as many from the
    start of the next document in order of ``doc_id`` (the last one takes the first), or by all of it
    if it is shorter. Null texts count as empty, null ids come first, and rows with equal ids are in
    order of their text. A single row is its own next document. ``docs`` needs ``doc_id`` and ``text``.
    Fingerprints are pairs of position and hash, each a little-endian 32-bit number.
    """
    s = settings

    def emit(ids: list, texts: list[str]) -> pa.RecordBatch:
        """All rows but the last, which only serves as the next document."""
        edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts, texts[1:])]
        own, changed = fingerprints(texts, s), fingerprints(edited, s)
        return pa.record_batch([
            pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited], pa.string()),
            pa.array([f.tobytes() for f in own[:-1]], pa.binary()),
            pa.array([f.tobytes() for f in changed], pa.binary()),
            pa.array([likeness(a, b) for a, b in zip(own, changed)], pa.float64()),
            pa.array([likeness(a, b) for a, b in zip(own, own[1:])], pa.float64())],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, last = [], [], None
        for part in textbatch.text_slices(batches):
            for row in zip(*[part.column(c).to_pylist() for c in ("doc_id", "text", "_block", "_guest")]):
                if last is not None and (last[1] or row[2] != last[0]):
                    # Behind a guest row nothing of its block follows but further guests.
                    if row[2] == last[0]:
                        continue
                    if len(ids) > 1:
                        yield emit(ids, texts)
                    ids, texts = [], []
                ids.append(row[0])
                texts.append(row[1] or "")
                last = (row[2], row[3])
            if len(ids) > 1:
                yield emit(ids, texts)
                ids, texts = ids[-1:], texts[-1:]

    return _with_next(docs).select("doc_id", "text", "_block", "_guest").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
             "near_edited double, near_next double")
