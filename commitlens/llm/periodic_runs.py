"""Periodic stretches of words in texts, found on a grammar of the text.

A run is a stretch of words that repeats with a smallest period q, at least four times over, and
that no neighbouring word continues. Each text is compressed by Re-Pair: again and again the most
frequent pairs of neighbouring symbols become one new symbol, a nonterminal, until one symbol is
left. Every run crosses the boundary between the two halves of the smallest nonterminal that holds
it, so it is enough to search each distinct nonterminal once for runs across its boundary, to
translate what is found to every place where the nonterminal was put, and to drop stretches that
lie inside larger ones of the same period.

Within a run every stretch of four words occurs at least twice, so the grammar is built only where
that holds; prose mostly repeats nothing and costs a hash per word. numpy works on all texts of a
slice at once. A text is never split: one task needs memory for its longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commitlens.functions.shipping import ship_by_value
from commitlens.llm.textbatch import PRIME, WHITE_SPACE, map_slices, mix, span_hashes, utf8, word_spans

ship_by_value(__name__)

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Words of the stretches that a run must repeat; larger ones need not recur in the shortest runs.
WINDOW = 4
# Candidate periods looked at together, which bounds memory.
CANDIDATES = 1 << 21
# Two primes below 2^31 and bases for hashes of stretches.
MODULI = ((np.uint64(2147483647), np.uint64(911382323)), (np.uint64(2147483629), np.uint64(972663749)))

RUNS_SCHEMA = "doc_id {}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of counts[k] places: k, and the place's number from 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class Stretches:
    """Compares stretches of a sequence by hash, whatever their length."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for modulus, base in MODULI:
            power = np.ones(len(words) + 1, np.uint64)
            step, known = base, 1
            while known < len(power):
                more = min(known, len(power) - known)
                power[known:known + more] = power[:more] * step % modulus
                step, known = step * step % modulus, known + more
            total = np.cumsum(words % modulus * power[:-1] % modulus, dtype=np.uint64)
            self.sums.append(np.concatenate((np.zeros(1, np.uint64), total)))
            self.powers.append(power)

    def repeats(self, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the stretch equals that ``period`` words before it."""
        same = np.ones(len(start), bool)
        for (modulus, _), total, power in zip(MODULI, self.sums, self.powers):
            here = (total[start + length] - total[start]) % modulus
            before = (total[start + length - period] - total[start - period]) % modulus
            same &= here == before * power[period] % modulus
        return same

    def reach(self, at: np.ndarray, period: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those ``period`` words earlier, up to ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = self.repeats(at if forward else at - middle, middle, period)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def repeating_pieces(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that may hold runs: each of their windows recurs in its text."""
    n = len(words)
    if n < LEAST_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    window = text[:n - WINDOW + 1] * PRIME
    for k in range(WINDOW):
        window = (window ^ words[k:n - WINDOW + 1 + k]) * PRIME
        window ^= window >> np.uint64(29)
    # Windows that share a bucket count as equal: that keeps some needless stretches, and loses none.
    bits = max(10, int(n).bit_length() + 2)
    bucket = (window >> np.uint64(64 - bits)).astype(np.int64)
    often = (np.bincount(bucket, minlength=1 << bits) > 1)[bucket] & (text[:n - WINDOW + 1] == text[WINDOW - 1:])
    edge = np.diff(np.concatenate(([0], often.astype(np.int8), [0])))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + WINDOW - 1
    # Neighbouring texts never share a piece, as no window crosses their border.
    long = ends - starts >= LEAST_WORDS
    return starts[long], ends[long]


def repair(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair of pieces laid end to end, until each piece is one symbol.

    Returns for each place where a pair was replaced: the nonterminal (a hash of its two halves), and
    where its first half starts, its second half starts, and its second half ends. Each round replaces
    every pair that is more frequent than the pairs that overlap it; of equal ones in a row, every other.
    """
    symbol, start = words, np.arange(len(words))
    end, last = start + 1, np.zeros(len(words), bool)
    last[np.cumsum(lengths) - 1] = True
    made = []
    while not last.all():
        pair = mix(symbol[:-1] * PRIME + mix(symbol[1:]))
        real = ~last[:-1]
        _, which, often = np.unique(pair[real], return_inverse=True, return_counts=True)
        rank = np.zeros(len(symbol) + 1, np.uint64)  # rank[i + 1] is that of the pair at i; 0: no pair
        rank[1:-1][real] = (often[which].astype(np.uint64) << np.uint64(32)) | (pair[real] >> np.uint64(32))
        mine = rank[1:-1]
        fresh = np.concatenate(([True], mine[1:] != mine[:-1]))
        place = np.arange(len(mine))
        offset = place - np.maximum.accumulate(np.where(fresh, place, 0))
        chosen = np.flatnonzero((mine > 0) & (offset % 2 == 0) & (rank[:-2] <= mine) & (rank[2:] <= mine))
        made.append((pair[chosen], start[chosen], start[chosen + 1], end[chosen + 1]))
        symbol, end, last = symbol.copy(), end.copy(), last.copy()
        symbol[chosen], end[chosen], last[chosen] = pair[chosen], end[chosen + 1], last[chosen + 1]
        keep = np.ones(len(symbol), bool)
        keep[chosen + 1] = False
        symbol, start, end, last = symbol[keep], start[keep], end[keep], last[keep]
    if not made:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    return tuple(np.concatenate(x) for x in zip(*made))


def _squares(words: np.ndarray, stretches: Stretches, first: np.ndarray, middle: np.ndarray, end: np.ndarray,
             left: bool) -> tuple[np.ndarray, np.ndarray]:
    """Nonterminals and periods q with two periods on the left (or right) of the boundary, going on across it."""
    most = np.minimum((middle - first if left else end - middle) // 2, (end - first) // LEAST_PERIODS)
    found = []
    stops = np.searchsorted(np.cumsum(most), np.arange(CANDIDATES, int(most.sum()) + CANDIDATES, CANDIDATES), side="left") + 1
    begin = 0
    for stop in np.unique(np.minimum(stops, len(most))):
        owner, q = ragged(most[begin:stop])
        owner, q = owner + begin, q + 1
        for k in range(4):  # single words rule out most candidates
            k = np.minimum(k, q)
            at = middle[owner] - k if left else middle[owner] + q - 1 + k
            good = words[at] == words[at - q]
            owner, q = owner[good], q[good]
        at = middle[owner] - q if left else middle[owner] + q - 1
        good = stretches.repeats(at, q + 1, q)
        found.append((owner[good], q[good]))
        begin = stop
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def crossing_runs(words: np.ndarray, first: np.ndarray, middle: np.ndarray, end: np.ndarray):
    """All runs across the boundary of each nonterminal [first, end) cut at middle: owner, start, length, period."""
    stretches = Stretches(words)
    found = [_squares(words, stretches, first, middle, end, left) for left in (True, False)]
    owner, q = (np.concatenate(x) for x in zip(*found))
    left = np.arange(len(owner)) < len(found[0][0])
    order = np.lexsort((q, owner))
    owner, q, left = owner[order], q[order], left[order]
    runs = []
    while len(owner):
        # The least period of each nonterminal goes first; it explains its multiples within its run.
        head = np.flatnonzero(np.diff(owner, prepend=-1))
        o, p = owner[head], q[head]
        at = np.where(left[head], middle[o], middle[o] + p - 1)
        until = at + stretches.reach(at, p, end[o] - at, True)
        since = at - stretches.reach(at, p, at - p - first[o], False) - p
        good = until - since >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p)
        runs.append((o[good], since[good], (until - since)[good], p[good]))
        group = np.repeat(np.arange(len(head)), np.diff(np.append(head, len(owner))))
        inside = np.where(left, middle[owner] - since[group], until[group] - middle[owner])
        keep = np.minimum(inside, 2 * q) < p[group] + q
        keep[head] = False
        owner, q, left = owner[keep], q[keep], left[keep]
    return tuple(np.concatenate(x) for x in zip(*runs)) if runs else (np.zeros(0, np.int64),) * 4


def runs_of_words(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of texts given as word hashes end to end: text, start, length and period, by text, start and period."""
    starts, ends = repeating_pieces(words, counts)
    lengths = ends - starts
    piece, k = ragged(lengths)
    source = starts[piece] + k
    inner = words[source]
    symbol, first, middle, end = repair(inner, lengths)
    large = end - first >= LEAST_WORDS
    symbol, first, middle, end = symbol[large], first[large], middle[large], end[large]
    if not len(symbol):
        return (np.zeros(0, np.int64),) * 4
    # One search for each distinct nonterminal, at the first place where it was put.
    _, at, which = np.unique(symbol, return_index=True, return_inverse=True)
    owner, since, length, period = crossing_runs(inner, first[at], middle[at], end[at])
    places = np.argsort(which, kind="stable")
    begin = np.searchsorted(which[places], np.arange(len(at) + 1))
    run, k = ragged(np.diff(begin)[owner])
    place = places[begin[owner[run]] + k]
    start = source[first[place] + since[run] - first[at[owner[run]]]]
    length, period = length[run], period[run]
    limits = np.concatenate(([0], np.cumsum(counts)))
    text = np.searchsorted(limits, start, side="right") - 1
    order = np.lexsort((-length, start, period, text))
    text, start, length, period = text[order], start[order], length[order], period[order]
    # Of the stretches with one period in one text, those that reach no further than an earlier one lie inside it.
    group = np.cumsum((np.diff(text, prepend=-1) != 0) | (np.diff(period, prepend=-1) != 0))
    reach = group * (len(words) + 1) + start + length
    before = np.concatenate(([-1], np.maximum.accumulate(reach)[:-1])) if len(reach) else reach
    largest = reach > before
    text, start, length, period = text[largest], start[largest], length[largest], period[largest]
    order = np.lexsort((period, start, text))
    return text[order], (start - limits[text])[order], length[order], period[order]


def _describe(batch: pa.RecordBatch) -> pa.RecordBatch:
    raw, offsets = utf8(batch.column("text"))
    starts, ends, counts = word_spans(raw, offsets, WHITE_SPACE)
    text, start, length, period = runs_of_words(span_hashes(raw, starts, ends), counts)
    limits = np.concatenate(([0], np.cumsum(counts)))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, limits[text] + start + period, 1)
    np.add.at(change, limits[text] + start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    owner = np.repeat(np.arange(len(counts)), counts)[kept]
    # Kept words stay, each but a text's last with the byte after it, as a space.
    starts, ends = starts[kept], ends[kept]
    edge = np.zeros(len(raw) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    stays = np.cumsum(edge, dtype=np.int8)[:-1].astype(bool)
    gaps = ends[:-1][owner[:-1] == owner[1:]]
    stays[gaps] = True
    spaced = raw.copy()
    spaced[gaps] = 32
    sizes = np.concatenate(([0], np.cumsum(stays)))[offsets].astype(np.int32)
    collapsed = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(sizes), pa.py_buffer(spaced[stays]))
    found = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start, length, period)], fields=list(RUN))
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)), found)
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts.astype(np.int64)), runs, collapsed],
                                      names=["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document: doc_id, n_words, runs (start, length, period; word numbers from 0) and collapsed.

    Words are separated by white space and compared exactly. Runs are ordered by start, then period;
    they may overlap. ``collapsed`` joins by single spaces the words that lie in no run or in the first
    period of every run that holds them. Each row is judged by itself: repeated rows and ids give equal
    rows, null and empty texts have no words, no runs and an empty ``collapsed``; no rows give none.
    Columns other than doc_id and text are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(map_slices(_describe), RUNS_SCHEMA.format(kind))
