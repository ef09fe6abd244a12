"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Each set is reduced to
minima under many hash functions. Bands of full minima propose candidate pairs;
the low bits of all minima, packed into a few words, estimate the similarity of
a candidate by counting equal positions and correcting for positions that agree
by chance; pairs that may reach the threshold are confirmed on the full sets.

No step lists the pairs of a group of copies. Equal sets are one node. In each
band bucket every node is first compared with one member only, a different one
in each band; what these links join is one component. Where a bucket still has
several components, the rest is searched by prefixes: sets at the threshold must
share one of their rarest shingles, early enough in both. Versions of a text that
each have their own changes share none, so they form no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlens.functions.shipping import ship_by_value
from commitlens.llm import textbatch
from commitlens.operators.graph import min_label_components
from commitlens.operators.joins import join_hot_keys
from commitlens.session import require_checkpoint_root

ship_by_value(__name__)

PARITY_BITS = 1024


@dataclass(frozen=True)
class Settings:
    """``percent``: least similarity of a link. With 20 bands of 5 minima a pair at 85 % is missed
    as a candidate once in 100,000 times. ``positions``: minima in all, bands x rows or more;
    ``margin`` is over four standard errors of the estimate from them."""

    percent: int = 85
    words: int = 5
    bands: int = 20
    rows: int = 5
    positions: int = 256
    bits: int = 4
    margin: float = 0.1


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within the text, and their number per text.

    A text with fewer words than a shingle has one shingle, its whole word sequence.
    """
    hashes, counts = textbatch.hashed_words(texts)
    ends = np.cumsum(counts)
    starts = ends - counts
    n_shingles = np.where(counts == 0, 0, np.maximum(counts - words + 1, 1))
    doc = np.repeat(np.arange(len(counts)), n_shingles)
    first = np.arange(len(doc)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + starts[doc]
    padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
    combined = np.zeros(len(doc), np.uint64)
    for k in range(words):
        here = np.where(first + k < ends[doc], padded[first + k], np.uint64(0))
        combined = textbatch.mix(combined * textbatch.PRIME + here)
    order = np.lexsort((combined, doc))
    doc, combined = doc[order], combined[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (combined[1:] != combined[:-1])
    return combined[fresh], np.bincount(doc[fresh], minlength=len(counts))


def minima(values: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """For each text with shingles, the least 32-bit value under each of ``n`` multiply-shift hashes."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    seeds = textbatch.mix(np.arange(1, 2 * n + 1, dtype=np.uint64))
    out = np.empty((len(starts), n), np.uint32)
    for k in range(n if len(starts) else 0):
        hashed = ((values * (seeds[2 * k] | np.uint64(1)) + seeds[2 * k + 1]) >> np.uint64(32)).astype(np.uint32)
        out[:, k] = np.minimum.reduceat(hashed, starts)
    return out


def set_keys(values: np.ndarray, counts: np.ndarray) -> list[bytes | None]:
    """A 128-bit key of each text's set, None for an empty set."""
    parts = []
    for seed in (textbatch.MIX_A, textbatch.MIX_B):
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(textbatch.mix(values ^ seed), dtype=np.uint64)))
        ends = np.cumsum(counts)
        parts.append(total[ends] - total[ends - counts])
    keys = np.stack(parts, axis=1).astype(">u8")
    return [keys[i].tobytes() if counts[i] else None for i in range(len(counts))]


def signatures(docs: DataFrame, s: Settings) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: set size, set key, band keys and packed low bits of the minima."""
    n, per_word = s.positions, 64 // s.bits

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, counts = shingle_hashes(batch.column("text"), s.words)
        least = minima(values, counts, n).astype(np.uint64)
        banded = np.zeros((len(least), s.bands), np.uint64)
        for k in range(s.rows):
            banded = textbatch.mix(banded * textbatch.PRIME + least[:, k::s.rows][:, :s.bands])
        low = least & np.uint64((1 << s.bits) - 1)
        packed = np.zeros((len(least), -(-n // per_word)), np.uint64)
        for k in range(n):
            packed[:, k // per_word] |= low[:, k] << np.uint64(s.bits * (k % per_word))
        full = counts > 0

        def lists(table: np.ndarray) -> pa.Array:
            sizes = np.concatenate(([0], np.cumsum(np.where(full, table.shape[1], 0)))).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(sizes), pa.array(table.reshape(-1).view(np.int64)))

        return pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()),
                                pa.array(set_keys(values, counts), pa.binary()), lists(banded), lists(packed)],
                               names=["doc_id", "n_shingles", "node", "bands", "packed"])

    return docs.mapInArrow(textbatch.map_slices(make),
                           "doc_id long, n_shingles long, node binary, bands array<long>, packed array<long>")


def parities(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``PARITY_BITS`` bits per text, each telling whether an odd number of its shingles fall on it.

    Shingles that two sets share cancel out, so at most as many bits differ as there are shingles in
    one set only: a bound on the similarity that holds for certain, sharp for short and middling texts.
    """
    doc = np.repeat(np.arange(len(counts)), counts)
    places = doc * PARITY_BITS + (values >> np.uint64(64 - PARITY_BITS.bit_length() + 1)).astype(np.int64)
    odd = np.zeros(len(counts) * PARITY_BITS, bool)
    order, times = np.unique(places, return_counts=True)
    odd[order] = times % 2 == 1
    return np.packbits(odd).view(np.int64).reshape(len(counts), PARITY_BITS // 64)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs(text)`` with words: its set key, its whole set of shingle hashes and their parities."""
    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, counts = shingle_hashes(batch.column("text"), words)
        sizes = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(sizes), pa.array(values.view(np.int64)))
        parity = parities(values, counts)
        starts = np.arange(len(counts) + 1, dtype=np.int32) * parity.shape[1]
        return pa.record_batch([pa.array(set_keys(values, counts), pa.binary()), sets,
                                pa.ListArray.from_arrays(pa.array(starts), pa.array(parity.reshape(-1)))],
                               names=["node", "shingles", "parity"])

    return docs.select("text").mapInArrow(textbatch.map_slices(make),
                                          "node binary, shingles array<long>, parity array<long>")


def estimated_similarity(a: Column, b: Column, s: Settings) -> Column:
    """Similarity from two packed signatures: the share of equal positions, less chance agreement.

    XOR leaves zero bits where positions agree; OR-ing the bits of a position into its lowest one
    and counting these gives the positions that differ.
    """
    lowest = sum(1 << (s.bits * k) for k in range(64 // s.bits))
    lowest = lowest - (1 << 64) if lowest >= 1 << 63 else lowest

    def differing(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        folded = d
        for k in range(1, s.bits):
            folded = folded.bitwiseOR(F.shiftrightunsigned(d, k))
        return F.bit_count(folded.bitwiseAND(F.lit(lowest)))

    n = s.positions
    words = -(-n // (64 // s.bits))
    differ = sum((differing(a[k], b[k]) for k in range(1, words)), differing(a[0], b[0]))
    chance = 2.0 ** -s.bits
    return (F.lit(1.0) - differ / n - chance) / (1 - chance)


def _sets(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, s: Settings) -> DataFrame:
    """The full shingle sets of the nodes in ``wanted``."""
    ids = nodes.join(wanted, "node", "left_semi").select("doc_id")
    # Texts without an id cannot be named by one; they are all read and picked by their set.
    texts = docs.join(ids, "doc_id", "left_semi").union(docs.where("doc_id is null"))
    return (shingle_sets(texts, s.words).join(wanted, "node", "left_semi")
            .groupBy("node").agg(F.first("shingles").alias("shingles"), F.first("parity").alias("parity")).checkpoint())


def _confirmed(pairs: DataFrame, sets: DataFrame, s: Settings) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets reach the threshold."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= s.percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def _crossing(apart: DataFrame, sets: DataFrame, s: Settings) -> DataFrame:
    """Pairs of ``apart(node, group, info)`` in different groups that may reach the threshold.

    Shingles are put in one order, rarest first. Two sets at the threshold have a common shingle among
    the first of both, and behind it enough is left for the overlap that the threshold takes.
    """
    members = sets.join(apart.select("node"), "node", "left_semi").withColumn("size", F.size("shingles"))
    single = members.select("node", "size", F.explode("shingles").alias("shingle"))
    often = (single.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("often", F.col("n")).checkpoint())
    known = join_hot_keys(single, often, ["shingle"], "n", spread="node")
    # Shingles of one set only come first in the order; they take up places but match nothing.
    ranked = known.groupBy("node", "size").agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("common"))
    alone = F.col("size") - F.size("common")
    reach = F.col("size") - F.ceil(F.col("size") * s.percent / 100) + 1 - alone
    prefix = (ranked.where(reach > 0)
              .select("node", "size", alone.alias("alone"), F.posexplode(F.slice("common", F.lit(1), reach.cast("int"))).alias("at", "c"))
              .select("node", F.col("c.shingle").alias("shingle"), (F.col("size") - F.col("alone") - F.col("at")).alias("left"))
              .join(apart, "node").join(members.select("node", "parity"), "node").checkpoint())
    one = prefix.select("shingle", F.col("node").alias("a"), F.col("group").alias("group_a"), F.col("left").alias("left_a"), F.col("info").alias("x"), F.col("parity").alias("parity_a"))
    other = prefix.select("shingle", F.col("node").alias("b"), F.col("group").alias("group_b"), F.col("left").alias("left_b"), F.col("info").alias("y"), F.col("parity").alias("parity_b"))
    enough = ((100 + s.percent) * F.least("left_a", "left_b") >= s.percent * (F.col("x.n_shingles") + F.col("y.n_shingles")))
    return (one.join(other, (one.shingle == other.shingle) & (F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b"))
                     & enough & _may_link("x", "y", s) & _few_apart("x", "y", s)).select("a", "b").distinct())


def _few_apart(a: str, b: str, s: Settings) -> Column:
    """Whether the parities of two nodes leave room for a similarity at the threshold."""
    differ = sum((F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(1, PARITY_BITS // 64)),
                 F.bit_count(F.col("parity_a")[0].bitwiseXOR(F.col("parity_b")[0])))
    return (100 + s.percent) * differ <= (100 - s.percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def _may_link(a: str, b: str, s: Settings) -> Column:
    """Whether sizes and packed bits of two nodes leave room for a similarity at the threshold."""
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return ((100 * F.least(x, y) >= s.percent * F.greatest(x, y))
            & (estimated_similarity(F.col(f"{a}.packed"), F.col(f"{b}.packed"), s) >= s.percent / 100 - s.margin))


def near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id, n_shingles, component_id, kept`` per row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links reach from the row, itself included; ``kept``
    marks the row that stands for its group. A null or empty text has no shingles and no links. Rows
    that repeat a ``doc_id`` are documents of their own, and of equal ones all are kept or none.
    A null ``doc_id`` is reported with its group's least id, or null when it is alone.
    """
    s = settings
    require_checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = signatures(docs, s).checkpoint()
    nodes = (signed.where("node is not null").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                  F.first("bands").alias("bands"), F.first("packed").alias("packed")).checkpoint())
    in_bands = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    leaders = (in_bands.groupBy("band", "key")
               .agg(F.count("*").alias("members"), F.min(F.struct(F.xxhash64("node", "band"), "node")).alias("first"))
               .where("members > 1").select("band", "key", "members", F.col("first.node").alias("leader")))
    shared = join_hot_keys(in_bands, leaders, ["band", "key"], "members", spread="node").checkpoint()
    info = nodes.select("node", F.struct("n_shingles", "packed").alias("info"))
    stars = (shared.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
             .join(info.select(F.col("node").alias("a"), F.col("info").alias("x")), "a")
             .join(info.select(F.col("node").alias("b"), F.col("info").alias("y")), "b")
             .where(_may_link("x", "y", s)).select("a", "b").checkpoint())
    sets = _sets(docs, nodes, shared.select("node").distinct(), s)
    links = _confirmed(stars, sets, s).checkpoint()
    groups = _groups(links)

    # What the stars left apart: nodes of buckets with several components.
    grouped = (shared.select("band", "key", "node").join(groups, "node", "left")
               .withColumn("group", F.coalesce("group", "node")))
    mixed = (grouped.groupBy("band", "key").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count("*").alias("members"))
             .withColumn("mixed", F.col("least") != F.col("most")).select("band", "key", "members", "mixed"))
    apart = (join_hot_keys(grouped, mixed, ["band", "key"], "members", spread="node").where("mixed")
             .select("node", "group").distinct().join(info, "node").checkpoint())
    crossing = _crossing(apart, sets, s).join(stars, ["a", "b"], "left_anti").checkpoint()
    if not crossing.isEmpty():
        groups = _groups(links.union(_confirmed(crossing, sets, s)))

    least = (groups.join(nodes.select("node", "doc_id"), "node").groupBy("group")
             .agg(F.min("doc_id").alias("component_id")))
    copies = signed.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"))
    labels = (nodes.select("node", "doc_id").join(groups, "node", "left").join(least, "group", "left")
              .select("node", F.coalesce("component_id", "doc_id").alias("component_id")).join(copies, "node"))
    found = join_hot_keys(signed.select("doc_id", "n_shingles", "node"), labels, ["node"], "copies",
                          spread="doc_id", how="left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _groups(links: DataFrame) -> DataFrame:
    """Component (its least node) of every node that has a link."""
    ends = links.select(F.col("a").alias("node"), F.col("a").alias("hub")).union(links.select("b", "a"))
    return min_label_components(ends, "node", "hub").withColumnRenamed("label", "group")
