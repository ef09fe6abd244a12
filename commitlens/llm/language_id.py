"""Language of a text from averaged hashed subword embeddings.

Subwords are runs of three and four bytes of the lower-cased text, hashed into
a fixed number of buckets. A text is the mean of its subwords' embeddings, put
through a linear softmax layer. Embeddings and layer are trained by stochastic
gradient descent in numpy on a bounded sample. As both steps are linear, a
trained model folds into one table of bucket scores per language, and a text is
scored by summing table entries over its whole length.

Confidence is calibrated on part of the sample: a temperature makes it match
the share of right answers, and a text is rejected when it is less sure than
nearly all rightly labelled texts of the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions.shipping import ship_by_value
from commitlens.llm import textbatch

ship_by_value(__name__)

UNKNOWN = "und"


@dataclass(frozen=True)
class Settings:
    """``rows_per_language`` bounds the sample that is trained on. ``reject_share`` of the rightly
    labelled calibration texts are less sure than the rejection threshold, which is 0.5 at most."""

    rows_per_language: int = 500
    buckets: int = 1 << 14
    sizes: tuple[int, ...] = (3, 4)
    dimensions: int = 12
    epochs: int = 6
    rate: float = 1.0
    reject_share: float = 0.001


@dataclass(frozen=True)
class Model:
    languages: list[str]
    scores: np.ndarray  # languages x buckets
    bias: np.ndarray
    temperature: float
    least_confidence: float
    settings: Settings


def subword_buckets(texts: pa.Array, s: Settings) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each subword size: the bucket at every byte, and each text's first and end position."""
    raw, offsets = textbatch.utf8(texts)
    letters = np.full(256, 32, np.uint8)
    letters[97:123] = np.arange(97, 123)
    letters[65:91] = np.arange(97, 123)
    letters[128:] = np.arange(128, 256)
    # Each text between two blanks; other runs without letters shrink to one blank.
    spaced = np.insert(letters[raw], offsets, 32)
    edges = offsets + np.arange(len(offsets))
    keep = spaced != 32
    keep[1:] |= spaced[:-1] != 32
    keep[edges] = True
    starts = (np.cumsum(keep) - 1)[edges]
    spaced = spaced[keep]
    padded = np.concatenate((spaced, np.full(max(s.sizes), 32, np.uint8))).astype(np.uint32)
    shift = np.uint32(32 - (s.buckets - 1).bit_length())
    out = []
    for size in s.sizes:
        code = padded[:len(spaced)].copy()
        for k in range(1, size):
            code = code * np.uint32(0x01000193) + padded[k:k + len(spaced)]
        buckets = (code * np.uint32(0x9E3779B1)) >> shift
        out.append((buckets, starts[:-1], np.maximum(starts[1:] - size + 2, starts[:-1])))
    return out


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    raw, offsets = textbatch.utf8(texts)
    ascii_letter = np.zeros(256, bool)
    ascii_letter[65:91] = ascii_letter[97:123] = True
    found = textbatch.sums_by_text(ascii_letter[raw], np.diff(offsets)) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py() or "")
    return found


def train(labelled: DataFrame, settings: Settings = Settings()) -> Model:
    """Fit on a sample of ``labelled(text, lang)``; rows without text or language are left out."""
    s = settings
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, s.rows_per_language / n) for lang, n in counts.items()}
    languages = sorted(counts)
    if not languages:
        return Model([], np.zeros((0, s.buckets), np.float32), np.zeros(0), 1.0, 0.0, s)

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = subword_buckets(batch.column("text"), s)
        ids, weights = [], []
        for i in range(batch.num_rows):
            own, n = np.unique(np.concatenate([b[a[i]:e[i]] for b, a, e in parts]), return_counts=True)
            ids.append(own.astype(np.int32))
            weights.append((n / max(1, n.sum())).astype(np.float32))
        return pa.record_batch([batch.column("lang"), pa.array(ids, pa.list_(pa.int32())),
                                pa.array(weights, pa.list_(pa.float32()))], names=["lang", "ids", "weights"])

    sample = (rows.sampleBy("lang", shares, seed=7)
              .mapInArrow(textbatch.map_slices(features), "lang string, ids array<int>, weights array<float>").toArrow())
    known = {lang: k for k, lang in enumerate(languages)}
    answers = np.array([known[x] for x in sample.column("lang").to_pylist()], np.int64)
    ids = [x.values.to_numpy() for x in sample.column("ids")]
    weights = [x.values.to_numpy() for x in sample.column("weights")]
    return _fit(languages, answers, ids, weights, s)


def _fit(languages: list[str], answers: np.ndarray, ids: list, weights: list, s: Settings) -> Model:
    rng = np.random.default_rng(11)
    order = rng.permutation(len(answers))
    aside, used = order[:len(order) // 5], order[len(order) // 5:]
    embed = rng.normal(0, 0.1, (s.buckets, s.dimensions))
    layer = np.zeros((s.dimensions, len(languages)))
    bias = np.zeros(len(languages))
    steps, step = s.epochs * len(used), 0
    for _ in range(s.epochs):
        for i in rng.permutation(used):
            rate = s.rate * (1 - step / steps)
            step += 1
            hidden = weights[i] @ embed[ids[i]]
            error = _softmax(hidden @ layer + bias)
            error[answers[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            # A subword's share of a text is small, so its step is scaled up by the text's variety.
            embed[ids[i]] -= rate * min(len(ids[i]), 50) * np.outer(weights[i], back)
    scores = embed @ layer
    logits = np.array([weights[i] @ scores[ids[i]] + bias for i in aside]).reshape(len(aside), len(languages))
    temperature, least = 1.0, 0.0
    if len(aside):
        right = answers[aside]
        loss = {t: -np.mean(np.log(_softmax(logits / t)[np.arange(len(aside)), right] + 1e-12))
                for t in np.geomspace(0.25, 4, 33)}
        temperature = min(loss, key=loss.get)
        sure = _softmax(logits / temperature)
        sure = sure.max(axis=1)[sure.argmax(axis=1) == right]
        least = min(0.5, float(np.quantile(sure, s.reject_share))) if len(sure) else 0.0
    return Model(languages, np.ascontiguousarray(scores.T, np.float32), bias, float(temperature), least, s)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def predict(texts: pa.Array, model: Model) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, confidence and rejection of each text."""
    logits = np.zeros((len(texts), len(model.languages)))
    n = np.zeros(len(texts))
    for buckets, starts, ends in subword_buckets(texts, model.settings):
        n += ends - starts
        for k, table in enumerate(model.scores):
            total = np.concatenate(([0.0], np.cumsum(table[buckets], dtype=np.float64)))
            logits[:, k] += total[ends] - total[starts]
    letters = has_letter(texts)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    sure = _softmax((logits / np.maximum(n, 1)[:, None] + model.bias) / model.temperature)
    confidence = np.where(letters, sure.max(axis=1), 0.0)
    names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(sure.argmax(axis=1), letters)]
    return names, confidence, ~letters | (confidence < model.least_confidence)


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` (calibrated confidence, 0 to 1) and ``rejected`` to ``docs(..., text)``.

    A null text, or one without a letter, is ``und`` with score 0 and rejected; so is every text when
    the model has learned no language. Columns of these names in ``docs`` are replaced.
    """
    given = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score", "rejected")]
    schema = docs.select(*[f"`{f.name}`" for f in given]).schema.add("lang_pred", "string").add(
        "score", "double").add("rejected", "boolean")

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, confidence, rejected = predict(batch.column("text"), model)
        return pa.record_batch([*batch.columns, pa.array(names, pa.string()), pa.array(confidence),
                                pa.array(rejected)], names=[*batch.schema.names, "lang_pred", "score", "rejected"])

    return docs.select(*[F.col(f"`{f.name}`") for f in given]).mapInArrow(textbatch.map_slices(make), schema)
