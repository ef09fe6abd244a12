"""A stored index of commit messages, so that a new regex reads only messages that can match.

The index is a folder with two tables. ``messages`` holds each distinct message of each commit under a
number, in parts that a search can skip. ``postings`` lists the messages that hold each trigram, that is each
three characters in a row; its files are sorted by trigram, so a search reads few of their row groups.
Frequent trigrams are spread over many files. Adding commits writes a new segment of both tables and indexes
only messages that are not stored yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commitlens.functions.regex import required_texts, search
from commitlens.functions.shipping import ship_by_value
from commitlens.operators.commits import COMMIT_KEY
from commitlens.sources.store import has_files

ship_by_value(__name__)

# Message text per part: what a search reads at least once anything of the part can match.
PART_BYTES = 256 << 20
# Message text per file of a part, so that many tasks write and index a part.
FILE_BYTES = 8 << 20
# Characters whose trigrams are sorted at once; a longer message is taken alone.
SLICE_CHARACTERS = 1 << 20
# Needed trigrams are told apart by the bits of whole numbers.
BITS = 62
_FIRST = ("ingested_at", "author_name", "committed_at")


def distinct_trigrams(texts: list[str], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a trigram, as a number, and the owner of a text that holds it, in this order.

    Trigrams are taken by code point and verbatim; a code point has 21 bits.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    lengths = np.array([len(text) for text in texts], np.int64)
    whole = np.ones(len(points), bool)  # places where a trigram starts that ends in the same text
    ends = np.cumsum(lengths)
    whole[ends[lengths > 0] - 1] = False
    whole[ends[lengths > 1] - 2] = False
    at = np.flatnonzero(whole)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    known, numbers = np.unique(points[at] << 42 | points[at + 1] << 21 | points[at + 2], return_inverse=True)
    n = int(owners.max()) + 1
    pairs = np.unique(numbers * n + np.repeat(owners, lengths)[at])
    return known[pairs // n], pairs % n


def _spelled(trigrams: np.ndarray) -> list[str]:
    points = np.stack([trigrams >> 42, trigrams >> 21 & 0x1FFFFF, trigrams & 0x1FFFFF], axis=1)
    text = points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    return [text[i:i + 3] for i in range(0, len(text), 3)]


def _posted(part: np.ndarray, ids: np.ndarray, messages: list[str], before: list[list[str]]) -> pa.RecordBatch:
    """One row per trigram and part: the messages that hold it, and how many of them are their commit's first to do so."""
    trigram, row = distinct_trigrams(messages, np.arange(len(messages)))
    fresh = np.ones(len(trigram), np.int64)
    if any(before):
        owners = np.repeat(np.arange(len(before)), [len(texts) for texts in before])
        earlier = set(zip(*(x.tolist() for x in distinct_trigrams([text for texts in before for text in texts], owners))))
        again = np.isin(row, owners)
        fresh[again] = [pair not in earlier for pair in zip(trigram[again].tolist(), row[again].tolist())]
    order = np.lexsort((part[row], trigram))
    trigram, row, fresh = trigram[order], row[order], fresh[order]
    new = np.ones(len(trigram), bool)
    new[1:] = (trigram[1:] != trigram[:-1]) | (part[row[1:]] != part[row[:-1]])
    starts = np.flatnonzero(new)
    holders = pa.ListArray.from_arrays(pa.array(np.append(starts, len(row)), pa.int32()), pa.array(ids[row]))
    counts = np.add.reduceat(fresh, starts) if len(starts) else fresh
    return pa.record_batch([pa.array(_spelled(trigram[starts]), pa.string()), pa.array(part[row[starts]], pa.int32()), holders, pa.array(counts)],
                           names=["trigram", "part", "ids", "fresh"])


def _post_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        part, ids = (batch.column(name).to_numpy() for name in ("part", "id"))
        characters = np.cumsum(batch.column("characters").to_numpy())
        start = 0
        while start < batch.num_rows:
            done = characters[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(characters, done + SLICE_CHARACTERS, side="right")))
            some = batch.slice(start, end - start)
            yield _posted(part[start:end], ids[start:end], some.column("message").to_pylist(), some.column("before").to_pylist())
            start = end


def _known_messages(spark: SparkSession, folder: str) -> DataFrame | None:
    return spark.read.parquet(f"{folder}/messages") if has_files(spark, f"{folder}/messages") else None


def _post(spark: SparkSession, folder: str, segment: int) -> None:
    """Write the postings of a segment's messages."""
    written = spark.read.parquet(f"{folder}/messages/segment={segment}")
    characters = F.length("message") + F.aggregate("before", F.lit(0), lambda n, text: n + F.length(text))
    (written.select("part", "id", "message", "before", characters.cast("long").alias("characters"))
     .mapInArrow(_post_batches, "trigram string, part int, ids array<long>, fresh long")
     .repartition("trigram", "part").sortWithinPartitions("trigram", "part")
     .write.parquet(f"{folder}/postings/segment={segment}"))


def add_messages(commit_log: DataFrame, folder: str, part_bytes: int = PART_BYTES) -> int:
    """Index the messages of ``commit_log`` that ``folder`` does not hold yet; returns the number of its latest segment.

    A run that was stopped between the two tables is completed first.

    A message that arrives again with an earlier ``ingested_at`` is stored again, so that searches report
    its earliest row. Null messages are never found and are left out.
    """
    spark = commit_log.sparkSession
    known = _known_messages(spark, folder)
    rows = (commit_log.where("message is not null").groupBy(*COMMIT_KEY, "message")
            .agg(F.min(F.struct(*_FIRST)).alias("first")))
    segment, last = 0, -1
    if known is not None:
        segment, last = known.agg(F.max("segment"), F.max("id")).first()
        if not has_files(spark, f"{folder}/postings/segment={segment}/_SUCCESS"):
            _post(spark, folder, segment)
        stored = known.groupBy(*COMMIT_KEY, "message").agg(F.min("first").alias("_stored"))
        rows = rows.join(stored, [*COMMIT_KEY, "message"], "left").where("_stored is null or first < _stored").drop("_stored")
        if rows.isEmpty():
            return segment
        segment += 1
    # Messages that the commit had before, or that come before this one, have posted their trigrams already.
    each = rows.groupBy(*COMMIT_KEY).agg(F.array_sort(F.collect_list(F.struct("message", "first"))).alias("new"))
    if known is not None:
        each = each.join(known.groupBy(*COMMIT_KEY).agg(F.collect_set("message").alias("old")), COMMIT_KEY, "left")
    else:
        each = each.withColumn("old", F.lit(None).cast("array<string>"))
    single = each.select(*COMMIT_KEY, "old", F.col("new.message").alias("all"), F.posexplode("new").alias("at", "n")).select(
        *COMMIT_KEY, "n.message", "n.first", F.concat(F.coalesce("old", F.array().cast("array<string>")), F.slice("all", 1, F.col("at"))).alias("before"))
    size = commit_log.agg(F.sum(F.octet_length("message"))).first()[0] or 0
    parts = size // part_bytes + 1
    files = min(size, part_bytes) // FILE_BYTES + 1
    # Written first and read again: the numbers must not change while postings are made.
    (single.withColumn("id", F.monotonically_increasing_id() + last + 1).withColumn("part", F.pmod(F.xxhash64(*COMMIT_KEY), F.lit(parts)).cast("int"))
     .repartition(max(1, min(parts * files, 10_000)), "part", F.pmod(F.hash(*COMMIT_KEY), F.lit(files))).write.partitionBy("part").parquet(f"{folder}/messages/segment={segment}"))
    _post(spark, folder, segment)
    return segment


def trigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per trigram of any indexed message, the number of commits that hold it."""
    return (spark.read.parquet(f"{folder}/postings").where("fresh > 0").groupBy("trigram")
            .agg(F.sum("fresh").alias("n_commits")))


def _candidates(spark: SparkSession, folder: str, choices: list[frozenset[str]]) -> DataFrame:
    """Messages that hold every trigram of at least one text of each choice."""
    cut = {t: sorted({t[i:i + 3] for i in range(len(t) - 2)}) for choice in choices for t in choice}
    bits = {trigram: i for i, trigram in enumerate(sorted({x for parts in cut.values() for x in parts}))}
    numbers = F.create_map(*[F.lit(v) for pair in bits.items() for v in pair])
    words = range(len(bits) // BITS + 1)
    posted = (spark.read.parquet(f"{folder}/postings").where(F.col("trigram").isin(list(bits)))
              .select("part", F.explode("ids").alias("id"), numbers[F.col("trigram")].alias("bit")))
    seen = posted.groupBy("part", "id").agg(*[
        F.bit_or(F.when(F.floor(F.col("bit") / BITS) == w, F.expr(f"shiftleft(1L, bit % {BITS})")).otherwise(F.lit(0).cast("long"))).alias(f"w{w}")
        for w in words])

    def holds(text: str) -> Column:
        out = F.lit(True)
        for w in words:
            need = sum(1 << (bits[x] % BITS) for x in cut[text] if bits[x] // BITS == w)
            if need:
                out &= F.col(f"w{w}").bitwiseAND(F.lit(need)) == need
        return out

    condition = F.lit(True)
    for choice in choices:
        some = F.lit(False)
        for text in sorted(choice):
            some |= holds(text)
        condition &= some
    return seen.where(condition).select("part", "id")


def search_index(spark: SparkSession, folder: str, regex: str) -> DataFrame:
    """Commits with a message in which ``regex`` is found: repo_url, commit_hash, committed_at, author_name.

    What every match must contain is read off the regex. Without such a text of three characters or more,
    all messages are searched.
    """
    messages = spark.read.parquet(f"{folder}/messages")
    choices = required_texts(regex)
    if choices:
        candidates = _candidates(spark, folder, choices).checkpoint()
        parts = [r.part for r in candidates.select("part").distinct().collect()]  # at most as many as the table has parts
        messages = messages.where(F.col("part").isin(parts)).join(candidates, ["part", "id"], "left_semi")
    found = messages.where(search(F.col("message"), regex)).groupBy(*COMMIT_KEY).agg(F.min("first").alias("f"))
    return found.select(*COMMIT_KEY, "f.committed_at", "f.author_name")
