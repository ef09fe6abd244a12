"""Periodic runs, web archives, ranked search and edited copies against plain Python, on made-up rows."""

from __future__ import annotations

import glob
import gzip
import hashlib
import io
import math
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest

from commitlens.llm import periodic_runs, queries, ranked_search, syncmers, web_archive


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs by comparing every word with that q before it, for every q."""
    found, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        same = [i >= q and words[i] == words[i - q] for i in range(n)] + [False]
        i = q
        while i < n:
            j = i
            while same[j]:
                j += 1
            start, length = i - q, j - i + q
            if j > i and length >= max(6, 4 * q) and not any(
                    all(words[k] == words[k - p] for k in range(start + p, j)) for p in range(1, q)):
                found.add((start, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs(spark):
    rng = random.Random(5)
    texts = [None, "", " \t ", "a " * 5, "a " * 6, "x" * 100_000, "a b " * 4000 + "c"]
    for _ in range(150):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 40))]
        block = [rng.choice("ab") for _ in range(rng.randint(1, 7))]
        at = rng.randint(0, len(words))
        texts.append(rng.choice([" ", "\n", "\x0b\x0c"]).join(words[:at] + block * rng.randint(1, 8) + words[at:]))
    rows = [(i % 100 if i else None, t, 7) for i, t in enumerate(texts)]
    found = periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    got = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in found)
    want = Counter()
    for doc_id, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 8000, 2)]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        want[doc_id, len(words), tuple(runs), " ".join(w for i, w in enumerate(words) if i not in dropped)] += 1
    assert got == want and sum(len(k[2]) for k in want) > 100
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_archives_round_trip(spark):
    same, other = "ä" * 60, "b" * 100
    pages = [(5, "http://x/1", same), (3, "http://x/é 2\n", same), (3, None, same), (9, "u", other), (None, "u", other), (None, "u", "z" * 200),
             (None, "v", "z" * 200), (1, "u", None), (2, "u", ""), (4, "u", "b" * 99), (6, "u", "b" * 99), (7, "u", "".join(map(chr, range(32, 9000))) * 400)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, record_type string")
    got = web_archive.archive_pages(table, folder).collect()
    first = {same: 3, other: 9}
    want = Counter()
    for page_id, _, html in pages:
        data, to = (html or "").encode(), first.get(html)
        want[page_id, len(data), hashlib.sha256(data).hexdigest(), *(("revisit", to) if to not in (None, page_id) else ("response", None))] += 1
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == want
    assert all(r.intact for r in got)
    # Any gzip reader sees the records one after another, and the payloads come back when asked for.
    whole = b"".join(gzip.open(f).read() for f in glob.glob(f"{folder}/*.warc.gz"))
    assert whole.count(b"WARC/1.1\r\n") == len(pages)
    payloads = spark.read.format("warc").option("payload", True).load(folder).where("record_type = 'response'").collect()
    assert all(hashlib.sha256(r.payload or b"").hexdigest() == r.payload_digest for r in payloads)
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/none"
    assert web_archive.archive_pages(table.limit(0), empty).count() == 0


def test_damaged_records_are_noticed():
    good = web_archive.packed_record("r", "u", b"payload" * 50_000, hashlib.sha256(b"payload" * 50_000).hexdigest(), None)
    false = web_archive.packed_record("r", "u", b"other", "0" * 64, None)
    read = lambda data: [web_archive.read_record(m, False)["intact"] for m in web_archive.Members(io.BytesIO(data))]
    assert read(good + false + good) == [True, False, True]
    with pytest.raises(ValueError):
        read(good[:-20])


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranks(docs: list, items: list) -> list[tuple]:
    terms = lambda t: Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    held = [(i, terms(t)) for i, t in docs]
    n_docs, total = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 25 + (75 * sum(c.values()) * n_docs) // total
            score = sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
                        for t, k in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, k + 1, s[3], -s[0]) for k, s in enumerate(sorted(scores)[:10])]
    return out


def test_ranked_search_equals_scoring_all_pairs(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "WORD", "word", "naïve"]
    text = lambda n: " ".join(rng.choice(words, n, p=np.arange(65, 0, -1) / 2145))
    docs = [(int(i), text(int(rng.integers(1, 60)))) for i in rng.permutation(700)]
    docs += [(None, docs[0][1]), (docs[1][0], docs[1][1]), (900, None), (901, "?!"), (902, "w1 " * 5000)] + [(1000 + i, docs[2][1]) for i in range(15)]
    items = [(i, text(int(rng.integers(1, 12)))) for i in range(70)] + [(3, "w1-w1/w59"), (None, "word"), (80, None), (81, "absent")]
    frame = lambda rows, name: spark.createDataFrame([(*r, 1) for r in rows], f"{name} long, text string, score int").repartition(3)
    found = ranked_search.rank_documents(frame(docs, "doc_id"), frame(items, "item_id"))
    assert Counter(map(tuple, found.collect())) == Counter(plain_ranks(docs, items))
    assert ranked_search.rank_documents(frame(docs, "doc_id").limit(0), frame(items, "item_id")).count() == 0
    assert ranked_search.rank_documents(frame(docs, "doc_id"), frame(items, "item_id").limit(0)).count() == 0


def test_edited_copies(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i * 3, "".join(rng.choices("abc déß\n", k=rng.choice([0, 1, 5, 400])))) for i in range(40)] + [(7, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_fingerprints(spark, str(tmp_path))
    kinds = dict(found.dtypes)
    assert kinds["fingerprint"] == kinds["edited_fingerprint"] == "string"
    got = {r.doc_id: r for r in found.collect()}
    ordered = sorted((i, t or "") for i, t in rows)
    for (doc_id, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        own, changed, following = syncmers.fingerprints([text, edited, after], syncmers.Settings())
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_edited, r.near_next) == (syncmers.likeness(own, changed), syncmers.likeness(own, following))
