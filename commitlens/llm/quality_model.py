"""Text quality by a generalised additive model with pairwise interactions.

Every text is described by a few counts over its whole length. The model is a
sum of lookup tables, one per feature and one per chosen pair of features, over
quantile bins. Training goes round the features in turn; each step fits a
shallow tree to what the sum so far leaves unexplained and adds a small part of
it to that feature's table. Pairs are then chosen by how much of the rest a
two-by-two split explains, and boosted likewise. Scoring adds one table entry
per feature and pair, and each entry can be read as that feature's effect.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions.shipping import ship_by_value
from commitlens.llm import textbatch

ship_by_value(__name__)

FEATURES = ("log_bytes", "upper", "digits", "blanks", "line_breaks", "stops", "symbols", "beyond_ascii",
            "word_bytes", "distinct_words", "distinct_lines", "log_words")
STOPS = b".,;:'\"?()-"


@dataclass(frozen=True)
class Settings:
    """``sample_rows`` bounds the labelled rows that are trained on (numbers only, no texts)."""

    sample_rows: int = 20_000
    bins: int = 32
    pair_bins: int = 8
    pairs: int = 4
    rounds: int = 150
    rate: float = 0.2
    least_rows: int = 20


@dataclass(frozen=True)
class Model:
    edges: np.ndarray  # features x (bins - 1)
    tables: np.ndarray  # features x bins
    pairs: list[tuple[int, int]]
    pair_edges: np.ndarray
    pair_tables: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty or null text has zeros."""
    raw, offsets = textbatch.utf8(texts)
    lengths = np.diff(offsets)
    kind = np.full(256, 6, np.int64)
    kind[97:123] = 0
    kind[65:91] = 1
    kind[48:58] = 2
    kind[[9, 32]] = 3
    kind[[10, 13]] = 4
    kind[list(STOPS)] = 5
    kind[128:] = 7
    doc = np.repeat(np.arange(len(lengths)) * 8, lengths)
    counts = np.bincount(doc + kind[raw], minlength=8 * len(lengths)).reshape(len(lengths), 8)
    share = counts / np.maximum(lengths, 1)[:, None]
    words, n_words = textbatch.hashed_words(texts)
    lines, n_lines = textbatch.hashed_words(texts, b"\n")
    in_words = lengths - counts[:, 3] - counts[:, 4]
    return np.column_stack([
        np.log1p(lengths), share[:, 1:], in_words / np.maximum(n_words, 1),
        _distinct(words, n_words) / np.maximum(n_words, 1), _distinct(lines, n_lines) / np.maximum(n_lines, 1),
        np.log1p(n_words)])


def _distinct(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Distinct values per text, told apart by 40 bits of their hashes."""
    doc = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    keys = np.sort((doc << np.uint64(40)) | (hashes >> np.uint64(24)))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(counts))


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``features`` for each row of ``docs(doc_id, text)``."""
    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        table = text_features(batch.column("text"))
        sizes = pa.array(np.arange(len(table) + 1) * len(FEATURES), pa.int32())
        return pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(sizes, pa.array(table.reshape(-1)))],
                               names=["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(textbatch.map_slices(make), "doc_id long, features array<double>")


def train(labelled: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit to ``labelled(features, label)``; null labels are left out. Without any row all scores are 0.5."""
    rows = labelled.where("label is not null and features is not null").select("features", F.col("label").cast("double"))
    n = rows.count()
    if n > settings.sample_rows:
        rows = rows.sample(settings.sample_rows / n, seed=5)
    sample = rows.toArrow()
    x = np.array(sample.column("features").to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(x, sample.column("label").to_numpy(), settings)


def fit(x: np.ndarray, y: np.ndarray, s: Settings) -> Model:
    """Boost the tables on feature rows ``x`` and labels ``y`` of 0 and 1."""
    f = x.shape[1]
    if not len(y):
        return Model(np.zeros((f, s.bins - 1)), np.zeros((f, s.bins)), [], np.zeros((f, s.pair_bins - 1)),
                     np.zeros((0, s.pair_bins, s.pair_bins)), 0.0)
    edges = np.quantile(x, np.arange(1, s.bins) / s.bins, axis=0).T
    pair_edges = np.quantile(x, np.arange(1, s.pair_bins) / s.pair_bins, axis=0).T
    binned = np.column_stack([np.searchsorted(edges[j], x[:, j], side="right") for j in range(f)])
    coarse = np.column_stack([np.searchsorted(pair_edges[j], x[:, j], side="right") for j in range(f)])
    base = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(base / (1 - base)))
    total = np.full(len(y), bias)
    tables = np.zeros((f, s.bins))
    for _ in range(s.rounds):
        for j in range(f):
            p = 1 / (1 + np.exp(-total))
            grad = np.bincount(binned[:, j], y - p, s.bins)
            weight = np.bincount(binned[:, j], p * (1 - p), s.bins)
            rows = np.bincount(binned[:, j], minlength=s.bins)
            step = s.rate * _tree(grad, weight, rows, s.least_rows, depth=2)
            tables[j] += step
            total += step[binned[:, j]]
    size = s.pair_bins

    def cells(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        at = coarse[:, a] * size + coarse[:, b]
        return at, np.bincount(at, y - p, size * size), np.bincount(at, p * (1 - p), size * size)

    gains = {(a, b): _quadrants(*[c.reshape(size, size) for c in cells(a, b)[1:]])[0]
             for a, b in combinations(range(f), 2)}
    pairs = sorted(gains, key=gains.get, reverse=True)[:s.pairs]
    pair_tables = np.zeros((len(pairs), size, size))
    for _ in range(s.rounds // 3):
        for k, (a, b) in enumerate(pairs):
            at, grad, weight = cells(a, b)
            step = s.rate * _quadrants(grad.reshape(size, size), weight.reshape(size, size))[1]
            pair_tables[k] += step
            total += step.reshape(-1)[at]
    return Model(edges, tables, pairs, pair_edges, pair_tables, bias)


def _tree(grad: np.ndarray, weight: np.ndarray, rows: np.ndarray, least: int, depth: int) -> np.ndarray:
    """Leaf values per bin of a tree on one feature, split where the loss falls most."""
    g, w = grad.sum(), weight.sum()
    leaf = np.full(len(grad), g / (w + 1.0))
    if depth == 0 or len(grad) < 2:
        return leaf
    left_g, left_w, left_n = (np.cumsum(v)[:-1] for v in (grad, weight, rows))
    gain = left_g ** 2 / (left_w + 1.0) + (g - left_g) ** 2 / (w - left_w + 1.0) - g ** 2 / (w + 1.0)
    gain[(left_n < least) | (rows.sum() - left_n < least)] = 0
    cut = int(gain.argmax()) + 1
    if gain[cut - 1] <= 1e-9:
        return leaf
    return np.concatenate([_tree(grad[part], weight[part], rows[part], least, depth - 1)
                           for part in (slice(None, cut), slice(cut, None))])


def _quadrants(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of a grid by one cut on each side: its gain and its value per cell."""
    g, w = (np.pad(v.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for v in (grad, weight))

    def parts(v: np.ndarray) -> list[np.ndarray]:
        a = v[1:-1, 1:-1]
        top, left = v[1:-1, -1:], v[-1:, 1:-1]
        return [a, top - a, left - a, v[-1, -1] - top - left + a]

    of = list(zip(parts(g), parts(w)))
    gain = sum(x ** 2 / (y + 1.0) for x, y in of)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, c, d = (x[i, j] / (y[i, j] + 1.0) for x, y in of)
    out = np.empty(grad.shape)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = a, b, c, d
    return float(gain.max()), out


def probabilities(x: np.ndarray, model: Model) -> np.ndarray:
    """Probability of label 1 for each feature row."""
    total = np.full(len(x), model.bias)
    for j in range(x.shape[1]):
        total += model.tables[j][np.searchsorted(model.edges[j], x[:, j], side="right")]
    for (a, b), table in zip(model.pairs, model.pair_tables):
        total += table[np.searchsorted(model.pair_edges[a], x[:, a], side="right"),
                       np.searchsorted(model.pair_edges[b], x[:, b], side="right")]
    return 1 / (1 + np.exp(-total))


def score_quality(described: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (probability of label 1) for each row of ``described(doc_id, features)``."""
    def run(batches):
        for batch in batches:
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            yield pa.record_batch([batch.column("doc_id"), pa.array(probabilities(x, model))], names=["doc_id", "score"])

    return described.select("doc_id", "features").mapInArrow(run, "doc_id long, score double")
