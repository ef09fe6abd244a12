"""Whole Arrow batches of texts as numpy arrays.

The text jobs of this package run numpy over all bytes of a batch at once, not
over one text after another. Each helper takes an Arrow array of strings; a null
counts as an empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from commitlens.functions.shipping import ship_by_value

ship_by_value(__name__)

SLICE_BYTES = 1 << 20
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
# Odd 64-bit multipliers of the hashes (splitmix64 and the golden ratio).
PRIME = np.uint64(0x9E3779B97F4A7C15)
MIX_A = np.uint64(0xBF58476D1CE4E5B9)
MIX_B = np.uint64(0x94D049BB133111EB)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text, and one row at least."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets at which texts start."""
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[raw]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def word_spans(raw: np.ndarray, offsets: np.ndarray, separators: bytes,
               breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the maximal runs without a separator, and the number of runs per text.

    ``breaks`` marks bytes before which a run ends too.
    """
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[raw]
    first = np.zeros(len(raw) + 1, bool)
    first[offsets[:-1]] = True
    first = first[:len(raw)]
    if breaks is not None:
        first |= breaks
    before = np.concatenate(([False], word[:-1])) & ~first
    starts = np.flatnonzero(word & ~before)
    after = np.concatenate((word[1:], [False]))
    after[:-1] &= ~first[1:]
    ends = np.flatnonzero(word & ~after) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, ends, counts


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    padded = np.concatenate((raw, np.zeros(8, np.uint8)))
    eight = np.ndarray((len(raw) + 1,), np.dtype("<u8"), padded, strides=(1,))  # the eight bytes from each place on
    masks = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
    lengths = ends - starts
    out = mix((eight[starts] & masks[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * PRIME)
    done, rest = 8, np.flatnonzero(lengths > 8)
    while len(rest):
        part = eight[starts[rest] + done] & masks[np.minimum(lengths[rest] - done, 8)]
        out[rest] = mix(out[rest] * PRIME + part)
        done += 8
        rest = rest[lengths[rest] > done]
    return out


def hashed_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (A-Z lower-cased) of all texts end to end, and the number of words per text."""
    raw, offsets = utf8(texts)
    raw = lower_ascii(raw)
    starts, ends, counts = word_spans(raw, offsets, separators)
    return span_hashes(raw, starts, ends), counts


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each text's consecutive values; 0 for a text without any."""
    ends = np.concatenate(([0], np.cumsum(counts)))
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[ends[1:]] - total[ends[:-1]]


def map_slices(make: Callable[[pa.RecordBatch], pa.RecordBatch], column: str = "text"):
    """A function for ``mapInArrow`` that applies ``make`` to slices of bounded text size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column):
            yield make(part)
    return run
