"""Pack tokenized documents into training sequences of several lengths.

Documents of at least the longest context fill whole windows. What is left of
them, and every shorter document, goes to the shortest context size that holds
it. Each size is packed on its own, longest pieces first; a gap in a window is
filled with the longest fitting pieces of shorter sizes and then with the head of
one piece cut to measure, so that windows are exactly full. Windows of one size
are dealt out to steps of equal token count so that attention work is even.

A task packs the documents it reads and needs no shuffle. Only the last window
of a task may have padding.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from commitlens.functions.shipping import ship_by_value
from commitlens.llm import textbatch

ship_by_value(__name__)

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "context long, step_id long")


@dataclass(frozen=True)
class Settings:
    """``contexts``: window lengths, longest first. ``end_id`` closes each document."""

    contexts: tuple[int, ...] = (2048, 1024, 512, 256)
    step_tokens: int = 16 * 2048
    end_id: int = 1
    most_words: int = 3_000_000


class WordIds:
    """Token ids of texts, each distinct word tokenized once.

    Holds for tokenizers that drop white space, lower-case, and never join a letter or digit with
    ASCII punctuation behind it. Texts with marks that combine with letters, or with the opening
    of a special token, go through the tokenizer whole.
    """

    def __init__(self, definition: str, most_words: int):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.most_words = most_words
        self.clear()

    def clear(self) -> None:
        # A word's entry is at the low bits of its hash; a newer word takes the place of an older one.
        self.slots = np.zeros(1 << 21, np.uint64)
        self.entries = np.zeros(1 << 21, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # One after another: a batch starts threads whose memory an idle worker keeps, and the model's own
        # ``tokenize`` never frees some of what it takes at each call.
        found = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _learn(self, keys: np.ndarray, words: list[str]) -> np.ndarray:
        """Tokenize new words and return their entries."""
        ids, sizes = self._encode(words)
        slots = (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)
        self.slots[slots] = keys
        entries = np.arange(len(self.starts), len(self.starts) + len(keys), dtype=np.int32)
        self.entries[slots[self.slots[slots] == keys]] = entries[self.slots[slots] == keys]
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes) - sizes))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.ids = np.concatenate((self.ids, ids))
        return entries

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and their number per text."""
        if len(self.starts) > self.most_words:
            self.clear()
        texts = texts.fill_null("")
        raw, offsets = textbatch.utf8(texts)
        marks = textbatch.sums_by_text((raw == 0xCC) | (raw == 0xCD), np.diff(offsets)) > 0
        whole = marks | pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        raw = textbatch.lower_ascii(raw)
        plain, sign = np.zeros(256, bool), np.zeros(256, bool)
        plain[48:58] = plain[97:123] = True
        sign[33:127] = ~plain[33:127]
        sign[ord("'")] = False
        breaks = np.zeros(len(raw), bool)
        breaks[1:] = plain[raw[:-1]] & sign[raw[1:]]
        starts, ends, counts = textbatch.word_spans(raw, offsets, textbatch.WHITE_SPACE, breaks)
        keys = np.maximum(textbatch.span_hashes(raw, starts, ends), np.uint64(1))
        slots = (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)
        at = self.entries[slots]
        new = np.flatnonzero(self.slots[slots] != keys)
        if len(new):
            unseen, first, back = np.unique(keys[new], return_index=True, return_inverse=True)
            data, first = raw.tobytes(), new[first]
            at[new] = self._learn(unseen, [data[a:b].decode("utf-8", "replace")
                                           for a, b in zip(starts[first].tolist(), ends[first].tolist())])[back]
        sizes = self.sizes[at]
        ids = self.ids[np.repeat(self.starts[at] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
        per_text = textbatch.sums_by_text(sizes, counts)
        if whole.any():
            pieces = np.split(ids, np.cumsum(per_text)[:-1])
            for i in np.flatnonzero(whole):
                pieces[i] = self._encode([texts[int(i)].as_py()])[0]
            ids, per_text = np.concatenate(pieces), np.array([len(x) for x in pieces])
        return ids, per_text


def fill_windows(pieces: list[tuple[int, int, int]], s: Settings, last: bool) -> tuple[list, list]:
    """Windows of full length from ``pieces`` (length, document, start), and the pieces left over.

    Returns (context size, pieces in order) per window. With ``last`` nothing is left over: what
    fills no window of the shortest size is a window of its own.
    """
    windows, pool = [], []
    longest = s.contexts[0]
    for length, doc, start in pieces:
        while length >= longest:
            windows.append((longest, [(longest, doc, start)]))
            length, start = length - longest, start + longest
        if length:
            pool.append((length, doc, start))
    pool.sort()
    left = sum(p[0] for p in pool)
    for context, shorter in zip(s.contexts, (*s.contexts[1:], 0)):
        while pool and left >= context and (pool[-1][0] > shorter or last):
            gap, window = context, []
            while gap:
                k = bisect_right(pool, (gap, float("inf"), 0)) - 1
                if k >= 0:
                    piece = pool.pop(k)
                else:  # every piece is longer than the gap: cut the shortest
                    length, doc, start = pool.pop(0)
                    piece = (gap, doc, start)
                    insort(pool, (length - gap, doc, start + gap))
                window.append(piece)
                gap -= piece[0]
            left -= context
            windows.append((context, window))
    if last and pool:
        windows.append((s.contexts[0], pool))
        pool = []
    return windows, pool


def steps(windows: list[tuple[int, list]], s: Settings) -> list[int]:
    """A step number per window: steps hold one context size and equal tokens, and attention work is dealt evenly."""
    out, base = [0] * len(windows), 0
    for context in s.contexts:
        own = [i for i, w in enumerate(windows) if w[0] == context]
        own.sort(key=lambda i: -sum(p[0] ** 2 for p in windows[i][1]))
        n = -(-len(own) // max(1, s.step_tokens // context))
        for k, i in enumerate(own):
            turn, place = divmod(k, n)
            out[i] = base + (place if turn % 2 == 0 else n - 1 - place)
        base += n
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, settings: Settings = Settings()) -> DataFrame:
    """Cut ``docs(doc_id, text)`` into pieces and place each in a sequence.

    Returns per piece its document and ``start`` there, ``length``, its ``ids`` as little-endian
    unsigned 32-bit integers, ``doc_tokens``, the ``sequence_id`` and ``offset`` it has in the sequence, the
    sequence's ``context`` size and ``step_id``. Every document ends with ``end_id``, so a null or empty text
    has one token. Rows with equal ids are documents of their own. The tokenizer (a ``tokenizers`` JSON file,
    by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``) must fit ``WordIds``.
    """
    s = settings
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(definition, s.most_words)  # of this task only, so that idle workers hold none
        first = TaskContext.get().partitionId() << 32
        sequence = step = first
        held: dict[int, tuple] = {}  # documents with pieces that wait for a window
        waiting, n_docs = [], 0

        def place(pieces: list, last: bool) -> tuple[pa.RecordBatch, list]:
            nonlocal sequence, step
            windows, rest = fill_windows(pieces, s, last)
            rows = []
            numbers = steps(windows, s)
            for (context, window), number in zip(windows, numbers):
                offset = 0
                for length, doc, start in window:
                    doc_id, ids = held[doc]
                    rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids), sequence, offset,
                                 context, step + number))
                    offset += length
                sequence += 1
            step += max(numbers, default=-1) + 1
            columns = list(zip(*rows)) or [()] * 9
            return pa.record_batch([pa.array(c, pa.binary() if k == 3 else pa.int64()) for k, c in enumerate(columns)],
                                   names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset",
                                          "context", "step_id"]), rest

        for part in textbatch.text_slices(batches):
            ids, counts = words(part.column("text"))
            ids = np.insert(ids, np.cumsum(counts), s.end_id).astype("<u4")
            ends = np.cumsum(counts + 1)
            for doc_id, end, n in zip(part.column("doc_id").to_pylist(), ends, counts + 1):
                held[n_docs] = (doc_id, ids[end - n:end])
                waiting.append((int(n), n_docs, 0))
                n_docs += 1
            batch, waiting = place(waiting, False)
            held = {doc: (held[doc][0], held[doc][1].copy()) for _, doc, _ in waiting}
            yield batch
        if waiting:
            yield place(waiting, True)[0]
        del words
        pa.system_memory_pool().release_unused()  # else the worker keeps the freed memory while it is idle

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
