"""Find copies of benchmark items in documents, edited ones included.

Smith-Waterman alignment of an item's words with a document's measures copying: the
alignment's score as a share of the item's own. Only places that can reach the least
score are aligned. Every edit breaks at most one more pair of neighbouring words, so a
copy at the least score still has a known number of the item's pairs (``least_pairs``).
Pairs are seeds: the documents' counts say which are rare, an item leaves out its most
common ones, as many as its copies can spare, and a place needs the rest of that number
close together. No copy is lost by this, whether words were replaced, put in or left out.

Items are searched in blocks of bounded size, each against all documents, so
their number is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions.shipping import ship_by_value
from commitlens.llm import textbatch

ship_by_value(__name__)

# All ASCII but letters and digits.
NOT_IN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())


@dataclass(frozen=True)
class Settings:
    """``least_score``: share of an item's own score from which a document counts as a copy; ``block_chars``: text of
    the items searched at once; ``batch_hits``: seeds looked at together, which bounds a task's memory."""

    match: float = 1.0
    mismatch: float = -0.6
    gap: float = -0.6
    least_score: float = 0.5
    block_chars: int = 32_000_000
    batch_hits: int = 2_000_000

    def edits(self, n: np.ndarray) -> np.ndarray:
        """Most edits in a copy of an item of ``n`` words."""
        return np.floor((1 - self.least_score) * self.match * n / -max(self.mismatch, self.gap) + 1e-9).astype(np.int64)

    def least_pairs(self, n: np.ndarray) -> np.ndarray:
        """Fewest pairs of neighbouring words that a copy of an item of ``n`` words keeps.

        ``m`` kept words with ``e`` edits between them hold ``m - e - 1`` pairs or more. The least score bounds ``e``
        by ``m``, so the fewest are left either with all words kept or with just enough of them and no edit.
        """
        kept = np.ceil(self.least_score * n - 1e-9).astype(np.int64)
        return np.maximum(np.minimum(n - self.edits(n), kept) - 1, 1)


PAIR = 2


def ngrams(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the n words from each word on, and whether they lie in one text.

    A text with fewer words has one n-gram, all of its words.
    """
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(hashes))
    padded = np.concatenate((hashes, np.zeros(n, np.uint64)))
    out = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        out = textbatch.mix(out * textbatch.PRIME + np.where(at + k < ends, padded[k:k + len(hashes)], np.uint64(0)))
    return out, (at + n <= ends) | (at == ends - np.repeat(counts, counts))


class Seeds:
    """Sorted n-gram hashes with a bit table that turns most other n-grams away."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.table = np.zeros(1 << 24, bool)
        self.table[self.keys >> np.uint64(40)] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the n-grams that are keys, and the keys' numbers."""
        near = np.flatnonzero(self.table[grams >> np.uint64(40)])
        at = np.minimum(np.searchsorted(self.keys, grams[near]), len(self.keys) - 1)
        same = self.keys[at] == grams[near]
        return near[same], at[same]


def align(item: np.ndarray, text: np.ndarray, s: Settings) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: its share of the item's own score, and its span in ``text``."""
    reach = -s.gap * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1)
    begin = np.arange(len(text) + 1)
    best, span = 0.0, (0, 0)
    for word in item:
        step = row[:-1] + np.where(text == word, s.match, s.mismatch)
        up = row[1:] + s.gap
        new = np.concatenate(([0.0], np.maximum(np.maximum(step, up), 0)))
        origin = np.concatenate(([0], np.where(step >= up, begin[:-1], begin[1:])))
        origin[new == 0] = np.flatnonzero(new == 0)
        # A gap in the item: the best earlier cell of the row, less the way from there.
        ahead = np.maximum.accumulate(new + reach)
        source = np.maximum.accumulate(np.where(new + reach >= ahead, np.arange(len(new)), 0))
        row, begin = ahead - reach, origin[source]
        k = int(row.argmax())
        if row[k] > best:
            best, span = float(row[k]), (int(begin[k]), k)
    return best / (s.match * max(1, len(item))), *span


def _counts(docs: DataFrame, seeds: Seeds) -> np.ndarray:
    """How often each seed occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds.keys), np.int64)
        for part in textbatch.text_slices(batches):
            grams, whole = ngrams(*textbatch.hashed_words(part.column("text"), NOT_IN_WORDS), PAIR)
            at, key = seeds.find(grams)
            np.add.at(total, key[whole[at]], 1)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["seed", "n"])

    found = docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(seeds.keys), np.int64)
    out[found.column("seed").to_numpy()] = found.column("n").to_numpy()
    return out


def benchmark_copies(docs: DataFrame, items: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Pairs of a document and a benchmark item it holds a copy of.

    ``docs(doc_id, text)``, ``items(item_id, text)``; returns ``doc_id, item_id, score`` (0 to 1) and the copy's
    ``first_word`` and ``end_word`` in the document, for the best copy of each pair. Words are runs of letters and
    digits, A-Z lower-cased. Texts without words match nothing; repeated rows are reported once each. A copy of an
    item of six words or fewer must hold two neighbouring words unchanged, an item of one word the whole document.
    """
    s = settings
    items = items.select("item_id", "text").where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // s.block_chars + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        pairs = _copies_of_block(docs, part, s)
        found = pairs if found is None else found.union(pairs)
    return found


def _rare_places(grams: np.ndarray, common: np.ndarray, owners: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Places of all n-grams but each owner's ``spare`` most common ones."""
    order = np.lexsort((grams, -common, owners))
    first = np.searchsorted(owners[order], owners[order])
    return order[np.arange(len(order)) - first >= spare[owners[order]]]


def _copies_of_block(docs: DataFrame, items: pa.Table, s: Settings) -> DataFrame:
    texts = items.column("text").combine_chunks() if items.num_rows else pa.array([], pa.string())
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    item_ids = items.column("item_id").to_pylist()
    words, counts = textbatch.hashed_words(texts, NOT_IN_WORDS)
    starts = np.cumsum(counts) - counts
    grams, whole = ngrams(words, counts, PAIR)
    places = np.flatnonzero(whole)
    seeds, owners = grams[places], np.repeat(np.arange(len(counts)), counts)[places]
    every = Seeds(seeds)
    common = _counts(docs, every)[np.searchsorted(every.keys, seeds)] if len(seeds) else seeds
    spare = (s.least_pairs(counts) - 1) // 2
    needed = s.least_pairs(counts) - spare
    reach = s.edits(counts) + 1
    rare = _rare_places(seeds, common, owners, spare)
    rare = rare[np.argsort(seeds[rare], kind="stable")]
    seeds, owners, places = seeds[rare], owners[rare], places[rare] - starts[owners[rare]]
    wanted = Seeds(seeds)
    lows, highs = np.searchsorted(seeds, wanted.keys), np.searchsorted(seeds, wanted.keys, side="right")
    widest = int((counts + reach).max(initial=0))

    def candidates(at: np.ndarray, key: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, place in the text and place in the item of seeds that have enough others of their item close behind."""
        sizes = highs[key] - lows[key]
        total = np.cumsum(sizes)
        begin = 0
        while begin < len(at):
            end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + s.batch_hits)))
            # Seeds shortly behind the batch belong to copies that begin in it.
            stop = int(np.searchsorted(at, at[end - 1] + widest, side="right"))
            n = sizes[begin:stop]
            posting = np.repeat(lows[key[begin:stop]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            place, item = np.repeat(at[begin:stop], n), owners[posting]
            order = np.lexsort((place, item))
            place, item, posting = place[order], item[order], posting[order]
            other = np.arange(len(item)) + needed[item] - 1
            inside = other < len(item)
            other[~inside] = 0
            near = inside & (item[other] == item) & (place[other] - place < (counts + reach)[item]) & (place <= at[end - 1])
            yield from zip(item[near].tolist(), place[near].tolist(), places[posting[near]].tolist())
            begin = end

    def search(part: pa.RecordBatch) -> pa.RecordBatch:
        own, sizes = textbatch.hashed_words(part.column("text"), NOT_IN_WORDS)
        own_grams, ok = ngrams(own, sizes, PAIR)
        ends = np.cumsum(sizes)
        at, key = wanted.find(own_grams) if len(wanted.keys) else (np.zeros(0, np.int64),) * 2
        best: dict[tuple[int, int], tuple] = {}
        tried: dict[tuple[int, int], int] = {}
        seen: set[tuple[int, int, int]] = set()
        for item, place, inner in candidates(at[ok[at]], key[ok[at]]):
            doc, n = int(np.searchsorted(ends, place, side="right")), int(counts[item])
            begin = place - inner
            if place < tried.get((doc, item), -1) or (doc, item, begin) in seen:
                continue  # lies in a stretch that was aligned already, or the same words were
            seen.add((doc, item, begin))
            first = max(int(ends[doc] - sizes[doc]), begin - int(reach[item]))
            last = min(int(ends[doc]), begin + n + int(reach[item]))
            wording = words[starts[item]:starts[item] + n]
            if np.isin(wording, own[first:last]).sum() < s.least_score * n:
                continue  # no alignment can reach the least score
            score, a, b = align(wording, own[first:last], s)
            if score >= s.least_score - 1e-9:
                tried[doc, item] = first + b
                if score > best.get((doc, item), (0.0,))[0]:
                    offset = first - int(ends[doc] - sizes[doc])
                    best[doc, item] = (score, offset + a, offset + b)
        ids = part.column("doc_id").to_pylist()
        rows = [(ids[d], item_ids[i], *hit) for (d, i), hit in best.items()]
        types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array([r[c] for r in rows], t) for c, t in enumerate(types)],
                               names=["doc_id", "item_id", "score", "first_word", "end_word"])

    return docs.select("doc_id", "text").mapInArrow(
        textbatch.map_slices(search), "doc_id long, item_id long, score double, first_word long, end_word long")
