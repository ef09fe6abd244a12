"""The best documents for each of a set of query texts, by shared terms, found with two trees.

The queries form a tree, and so do the documents of each slice. A node holds, for every term, the
largest weight that any text below it gives the term, so the product of a query node and a document
node bounds the score of every pair below them. Where that bound lies under the weakest of the best
scores that the queries below already have, the whole batch of pairs is left out; the result is the
same as if all pairs had been scored.

The documents are read twice, first for the statistics that the weights need. Each task keeps the best
documents of each query, and one more shuffle ranks these. Queries come in blocks of bounded size, so
what goes to the tasks is bounded too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlens.functions.shipping import ship_by_value
from commitlens.llm.textbatch import lower_ascii, span_hashes, text_slices, utf8, word_spans
from commitlens.operators.ranking import top_k

ship_by_value(__name__)

# Every ASCII character but letters and digits separates terms.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
# Bytes of query text that one pass over the documents answers.
BLOCK_BYTES = 4 << 20
LEAF_QUERIES, FAN = 16, 8
# Cells of the table of documents by terms that a task holds.
CELLS = 1 << 22
# Sums of so many weights are exact as doubles; longer queries are added up as integers.
EXACT_TERMS = 100_000


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts end to end, and the number of terms per text."""
    raw, offsets = utf8(texts)
    raw = lower_ascii(raw)
    starts, ends, counts = word_spans(raw, offsets, SEPARATORS)
    return span_hashes(raw, starts, ends), counts


def known_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and place in the sorted vocabulary of every known term, and the number of all terms per text."""
    terms, counts = hashed_terms(texts)
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    hit = vocabulary[at] == terms
    return np.repeat(np.arange(len(counts)), counts)[hit], at[hit], counts


@dataclass
class Node:
    """Queries first to last of the tree's order, with the largest weight of each of their terms."""
    first: int
    last: int
    terms: np.ndarray
    largest: np.ndarray
    children: list[Node] = field(default_factory=list)
    weights: np.ndarray | None = None  # of a leaf: queries by terms


def _above(nodes: list[Node], size: int) -> Node:
    terms = np.unique(np.concatenate([n.terms for n in nodes]))
    largest = np.zeros(len(terms))
    for n in nodes:
        at = np.searchsorted(terms, n.terms)
        largest[at] = np.maximum(largest[at], n.largest)
    return Node(nodes[0].first, nodes[-1].last, terms, largest, nodes)


def query_tree(query: np.ndarray, term: np.ndarray, times: np.ndarray, weight: np.ndarray, size: int) -> Node:
    """A tree over ``size`` queries, given as terms with their number of occurrences and sorted by query."""
    leaves = []
    begin = np.searchsorted(query, np.arange(size + 1))
    for first in range(0, size, LEAF_QUERIES):
        last = min(first + LEAF_QUERIES, size)
        own = slice(begin[first], begin[last])
        terms, column = np.unique(term[own], return_inverse=True)
        kind = np.int64 if np.bincount(query[own] - first, times[own], 1).max(initial=0) > EXACT_TERMS else np.float64
        weights = np.zeros((last - first, len(terms)), kind)
        weights[query[own] - first, column] = times[own] * weight[term[own]]
        leaves.append(Node(first, last, terms, weights.max(0).astype(np.float64), [], weights))
    while len(leaves) > 1:
        leaves = [_above(leaves[k:k + FAN], size) for k in range(0, len(leaves), FAN)]
    return leaves[0]


class Best:
    """The k best documents of each query so far: higher scores first, then lower ids, missing ids last."""

    def __init__(self, queries: int, k: int):
        self.scores = np.zeros((queries, k), np.int64)
        self.ids = np.zeros((queries, k), np.int64)
        self.named = np.zeros((queries, k), bool)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray, named: np.ndarray) -> None:
        scores, ids, named = (np.concatenate(x) for x in ((self.scores[query], scores), (self.ids[query], ids), (self.named[query], named)))
        order = np.lexsort((ids, ~named, -scores))[:self.scores.shape[1]]
        self.scores[query], self.ids[query], self.named[query] = scores[order], ids[order], named[order]


def search_slice(root: Node, table: np.ndarray, ids: np.ndarray, named: np.ndarray, best: Best) -> None:
    """Score documents (rows of term weights) against all queries of the tree, leaving out what cannot count."""
    levels = [table]  # of the document tree: the texts themselves, then maxima of groups of FAN
    while len(levels) < 3 and len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN)))

    def visit(node: Node, level: int, groups: np.ndarray) -> None:
        weakest = max(1, best.scores[node.first:node.last, -1].min())
        if level or node.children:
            bound = levels[level][np.ix_(groups, node.terms)] @ node.largest
            groups = groups[bound * (1 + 1e-9) >= weakest]
            if len(groups) == 0:
                return
            below = groups
            if level:
                below = (groups[:, None] * FAN + np.arange(FAN)).ravel()
                below = below[below < len(levels[level - 1])]
            if not node.children:
                visit(node, level - 1, below)
            for child in node.children:
                visit(child, *((level - 1, below) if level > 1 else (level, groups)))
            return
        scores = node.weights @ table[np.ix_(groups, node.terms)].T.astype(node.weights.dtype)
        least = np.maximum(1, best.scores[node.first:node.last, -1])
        good = scores >= least[:, None]
        for k in np.flatnonzero(good.any(1)):
            docs = groups[good[k]]
            best.add(node.first + k, scores[k][good[k]].astype(np.int64), ids[docs], named[docs])

    visit(root, len(levels) - 1, np.arange(len(levels[-1])))


def _statistics(vocabulary: np.ndarray):
    """Per task: documents with any term (-1), all terms (-2), and for each known term the documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for part in text_slices(batches):
            doc, term, counts = known_terms(part.column("text"), vocabulary)
            held = np.unique(doc * len(vocabulary) + term) % len(vocabulary)
            totals[:-2] += np.bincount(held, minlength=len(vocabulary))
            totals[-1] += (counts > 0).sum()
            totals[-2] += counts.sum()
        some = np.flatnonzero(totals)
        place = np.where(some < len(vocabulary), some, some - len(totals))
        yield pa.record_batch([pa.array(place.astype(np.int64)), pa.array(totals[some])], names=["term", "n"])
    return run


def _best_documents(vocabulary: np.ndarray, root: Node, wide: np.ndarray, documents: int, terms: int, queries: int, k: int):
    """Per task: query, doc_id and score of the k best documents of each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k)
        rows = max(FAN, CELLS // len(vocabulary))
        for part in text_slices(batches):
            for begin in range(0, part.num_rows, rows):
                some = part.slice(begin, rows)
                doc, term, counts = known_terms(some.column("text"), vocabulary)
                # Documents that share their most widespread term lie together, so that maxima stay low.
                common = np.full(some.num_rows, -1)
                np.maximum.at(common, doc, wide[term])
                order = np.argsort(common, kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                times = np.bincount(place[doc] * len(vocabulary) + term, minlength=some.num_rows * len(vocabulary))
                times = times.reshape(some.num_rows, len(vocabulary))
                row, column = np.nonzero(times)
                length = np.array([25 + 75 * int(n) * documents // terms for n in counts[order]], np.int64)
                table = np.zeros(times.shape)
                held = times[row, column]
                table[row, column] = 1_000_000_000 * held // (1000 * held + 8 * length[row])
                ids = some.column("doc_id")
                search_slice(root, table, ids.fill_null(0).to_numpy(zero_copy_only=False)[order],
                             ids.is_valid().to_numpy(zero_copy_only=False)[order], best)
        query, rank = np.nonzero(best.scores)
        yield pa.record_batch([pa.array(query), pa.array(best.ids[query, rank], mask=~best.named[query, rank]),
                               pa.array(best.scores[query, rank])], names=["query", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, ids: list, texts: list, k: int) -> DataFrame | None:
    """Ranks for the queries of one block, or None where none has a term."""
    terms, counts = hashed_terms(pa.array(texts, pa.string()))
    if not len(terms):
        return None
    vocabulary, term = np.unique(terms, return_inverse=True)
    totals = dict(docs.select("text").mapInArrow(_statistics(vocabulary), "term long, n long")
                  .groupBy("term").agg(F.sum("n")).toPandas().itertuples(index=False, name=None))
    documents, all_terms = totals.get(-1, 0), totals.get(-2, 0)
    if not documents:
        return None
    held = np.array([totals.get(t, 0) for t in range(len(vocabulary))])
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    wide = np.argsort(np.argsort(held, kind="stable"), kind="stable")  # rank of each term by how widespread it is
    # Queries that share widespread terms lie together too.
    query = np.repeat(np.arange(len(texts)), counts)
    common = np.full(len(texts), -1)
    np.maximum.at(common, query, wide[term])
    order = np.argsort(common, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    pair, times = np.unique(place[query] * len(vocabulary) + term, return_counts=True)
    root = query_tree(pair // len(vocabulary), pair % len(vocabulary), times, weight, len(texts))
    found = docs.select("doc_id", "text").mapInArrow(
        _best_documents(vocabulary, root, wide, int(documents), int(all_terms), len(texts), k), "query long, doc_id long, score long")
    ranked = top_k(found, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], k, "rank")
    names = docs.sparkSession.createDataFrame([(n, ids[q]) for n, q in enumerate(order.tolist())], "query long, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents with a score above 0 for each row of ``items``: item_id, rank from 1, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; ids are whole numbers and other columns are
    ignored. Terms are runs of letters and digits, where every character beyond ASCII counts as a letter;
    only A-Z are lower-cased. A shared term adds more the rarer it is, the more often the document holds it,
    and the shorter the document. Equal scores are ranked by doc_id, missing ids last. Null and empty texts
    have no terms: they are never found and find nothing. Every row counts by itself, so repeated documents
    take several ranks and a repeated item has its ranks several times. Empty tables give no rows.
    """
    spark = docs.sparkSession
    sized = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = int(sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        ids = [None if i != i else int(i) for i in rows["item_id"].tolist()]
        found.append(_search_block(docs, ids, rows["text"].tolist(), k))
    found = [f for f in found if f is not None]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
