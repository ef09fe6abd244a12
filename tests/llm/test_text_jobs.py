"""The text jobs on small rows, against brute-force versions, exact round trips and held-out accuracy.

All texts, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from commitlens.llm import (context_packing, decontamination, host_reputation, language_id, near_duplicates, personal_data,
                            quality_model, queries, secret_scan, syncmers, tool_calls)

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "nu", "re") for b in ("ba", "de", "fi", "go") for c in ("n", "s", "t", "", "x")]
# Null and repeated ids, null, empty, blank and letterless texts, a repeated row, an extra column named as a result.
ODD = [(1, "one two three four five six"), (1, "one two three four five six"), (2, None), (3, ""), (None, " \t\n"), (None, "?? 12"),
       (4, "ß" * 5000), (5, "a" * 100_000 + "@"), (6, "1" * 50_000)]


def sentence(rng, n: int) -> str:
    return " ".join(rng.choice(WORDS, n))


def table(spark, rows):
    return spark.createDataFrame([(*r, 0.5, "x") for r in rows], "doc_id long, text string, score double, spans string")


@pytest.fixture(scope="module")
def copies():
    rng = np.random.default_rng(1)
    rows = []
    for k in range(12):
        words = sentence(rng, 80).split()
        rows.append(" ".join(words))
        for edits in range(6):
            changed = list(words)
            for i in rng.choice(80, edits, replace=False):
                changed[i] = "zz" + str(rng.integers(1000))
            rows.append(" ".join(changed))
    return list(enumerate(rows + rows[:5]))


def test_near_duplicates_equal_brute_force(spark, copies):
    sets = {k: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for k, t in copies}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, copies)).collect()}
    assert {k: r.component_id for k, r in found.items()} == group
    assert all(r.n_shingles == len(sets[k]) and r.kept == (group[k] == k) for k, r in found.items())


def test_a_document_without_id_links_its_near_copies(spark):
    words = [f"w{k}" for k in range(200)]
    rows = [(1, " ".join(["a", "b", *words[:-12]])), (None, " ".join(words[:-6])), (2, " ".join([*words[14:-6], "c"]))]
    found = near_duplicates.near_duplicates(table(spark, rows)).collect()
    assert [r.component_id for r in found] == [1, 1, 1]


def test_odd_rows_and_empty_tables_keep_every_row(spark):
    weights = language_id.train(spark.createDataFrame([("the cat sat", "en"), ("le chat noir", "fr")] * 9, "text string, lang string"))
    jobs = [near_duplicates.near_duplicates, personal_data.find_personal_data, secret_scan.find_secrets, syncmers.compare_with_edits,
            quality_model.describe, secret_scan.mask_secrets, lambda d: language_id.identify_languages(d, weights)]
    for rows in (ODD, ODD[2:3], []):
        for job in jobs:
            assert job(table(spark, rows)).count() == len(rows)
        items = spark.createDataFrame([(1, "one two three four five"), (2, None), (None, "")], "item_id long, text string")
        hits = decontamination.benchmark_copies(table(spark, rows), items).collect()
        assert [(r.doc_id, r.item_id) for r in hits] == ([(1, 1)] * 2 if len(rows) > 1 else [])
        packed = context_packing.pack_documents(table(spark, rows)).collect()
        assert sum(r.start == 0 for r in packed) == len(rows)


def test_languages(spark):
    rng = np.random.default_rng(2)
    rows = [(" ".join(rng.choice(w, 12)), lang) for lang, w in (("aa", WORDS[:50]), ("bb", WORDS[50:])) for _ in range(80)]
    model = language_id.train(spark.createDataFrame(rows[::2], "text string, lang string"))
    found = language_id.identify_languages(spark.createDataFrame(rows[1::2] + [("12 !", "aa"), (None, "aa")], "text string, lang string"), model)
    *right, digits, null = found.collect()
    assert np.mean([r.lang == r.lang_pred for r in right]) > 0.95 and np.mean([r.rejected for r in right]) < 0.1
    assert digits.lang_pred == null.lang_pred == "und" and digits.rejected and null.score == 0


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((3000, len(quality_model.FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:2000], y[:2000], quality_model.Settings())
    assert np.mean((quality_model.probabilities(x[2000:], model) > 0.5) == y[2000:]) > 0.9


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = np.random.default_rng(4)
    texts = [sentence(rng, n) for n in rng.integers(1, 1500, 60)] + ["It's DON'T... a1b2.c3", "H̱a. é—.", "<|endoftext|>A x\x1cy", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    rows = context_packing.pack_documents(docs).collect()
    for k, text in enumerate(texts):
        own = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start))
        assert np.frombuffer(own, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    lengths = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
    assert sum(n not in (256, 512, 1024, 2048) for n in lengths.values()) <= 2


def test_edited_copies_of_benchmark_items_are_found(spark):
    rng = np.random.default_rng(5)
    items = [(k, sentence(rng, 40)) for k in range(20)]
    docs = []
    for k, text in items:
        words = ["new" if i % 8 == 3 else w for i, w in enumerate(text.split())]
        docs.append((k, " ".join([*("intro " * 30).split(), *words, *("end " * 30).split()])))
    docs += [(100 + k, sentence(rng, 200)) for k in range(20)]
    found = decontamination.benchmark_copies(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(20)}
    assert all(25 <= r.first_word <= 34 and 66 <= r.end_word <= 75 for r in found)


def test_copies_with_every_fourth_word_changed_are_found(spark):
    rng = np.random.default_rng(8)
    items = [(k, " ".join(f"i{n}" for n in rng.integers(0, 10**6, 40))) for k in range(20)]
    docs = [(k, " ".join("new" if i % 4 == 3 else w for i, w in enumerate(text.split()))) for k, text in items]
    found = decontamination.benchmark_copies(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(20)}


def plain_score(item: list[str], text: list[str], s: decontamination.Settings) -> float:
    """Smith-Waterman cell by cell."""
    best, row = 0.0, [0.0] * (len(text) + 1)
    for word in item:
        new = [0.0]
        for k, other in enumerate(text):
            new.append(max(0.0, row[k] + (s.match if word == other else s.mismatch), row[k + 1] + s.gap, new[k] + s.gap))
        row, best = new, max(best, *new)
    return best / len(item)


def test_copies_equal_those_of_a_full_alignment(spark):
    """Words replaced, put in and left out, in even steps and at random, over a small and a large vocabulary."""
    rng = np.random.default_rng(10)
    items = [(k, [f"i{w}" for w in rng.integers(0, 30 if k % 2 else 10**6, int(rng.integers(7, 50)))]) for k in range(16)]
    docs = []
    for _, words in items:
        for step in (1, 2, 3, 4):
            docs.append([w for i, word in enumerate(words) for w in ([word, "new"] if i % step == step - 1 else [word])])
            docs.append(["new" if i % (step + 2) == 0 else word for i, word in enumerate(words)])
            docs.append([word for i, word in enumerate(words) if i % (step + 1)])
            kinds = rng.choice(4, len(words), p=[0.55, 0.15, 0.15, 0.15])
            docs.append([w for word, kind in zip(words, kinds) for w in ([word], ["new"], [], [word, "new"])[kind]])
    docs = [["before"] * int(rng.integers(0, 40)) + d + ["after"] * 5 for d in docs]
    s = decontamination.Settings(batch_hits=50)
    want = {(d, i): plain_score(words, doc, s) for d, doc in enumerate(docs) for i, words in items}
    want = {pair: score for pair, score in want.items() if score >= s.least_score - 1e-9}
    found = decontamination.benchmark_copies(spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)], "doc_id long, text string"),
                                             spark.createDataFrame([(k, " ".join(w)) for k, w in items], "item_id long, text string"), s).collect()
    assert {(r.doc_id, r.item_id): round(r.score, 6) for r in found} == {pair: round(score, 6) for pair, score in want.items()}
    assert len(want) > 100


def test_fingerprints_follow_the_text():
    text, other = (" ".join(np.random.default_rng(k).choice(WORDS, 300)) for k in (6, 7))
    same, near, far = syncmers.fingerprints([text, "x" + text[:-100], other])
    assert syncmers.likeness(same, same) == 1 and syncmers.likeness(same, near) > 0.75 and syncmers.likeness(same, far) < 0.2
    _, places, hashes = syncmers.anchors([text])
    _, moved, again = syncmers.anchors(["qq" + text])
    assert set(zip(places + 2, hashes)) <= set(zip(moved, again))  # anchors depend on their own characters alone


def test_a_short_common_passage_shows_in_long_texts():
    rng = np.random.default_rng(9)
    one, other = ("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), 120_000)) for _ in range(2))
    shared = other[:70_000] + one[5000:5300] + other[70_300:]
    a, b, c, edited = syncmers.fingerprints([one, other, shared, one[:60_000] + "#" + one[60_001:]])
    assert syncmers.likeness(a, b) == 0 < syncmers.likeness(a, c) and 0.99 < syncmers.likeness(a, edited) < 1


def test_secrets_and_personal_data(spark):
    key = "q7Zr2Xw9LkP4tVb8NcM3sYd6"
    text = f'é API_KEY = "{key}" and token={key[::-1]} or Kx8Qp2Vn5Rt7Wz3Lm9Jc4Hb6Fd1 but notasecretjustalongplainword'
    prose = [(k, sentence(np.random.default_rng(k), 200)) for k in range(20)]
    spans = secret_scan.find_secrets(table(spark, [(99, text), *prose])).where("doc_id = 99").first().spans
    assert [s.kind for s in spans] == ["assign", "assign", "random"] and text[spans[2].start:spans[2].end].startswith("Kx8Q")
    masked = secret_scan.mask_secrets(table(spark, [(99, text), *prose])).where("doc_id = 99").first().text
    assert key not in masked and "Kx8Q" not in masked and masked.startswith("é [secret]") and "notasecret" in masked
    weights = personal_data.train()
    for text, want in {"call (555) 010-4567 now": "(555) 010-4567", "mail joe (at) example (dot) com please": "joe (at) example (dot) com",
                       "on 2021-03-04 at 12:30": None}.items():
        found = [text[a:b] for w, before in personal_data.windows(text)
                 for _, a, b in personal_data.decode(text, w, before, weights, personal_data.Settings())]
        assert found == ([want] if want else [])
    assert personal_data.known_spans("@a.b@c.org 1.2.3.4 256.1.1.1, 4111 1111 1111 1111 +44 20 7946 0000") == [
        ("email", 1, 10), ("ip", 11, 18), ("card", 30, 49), ("phone", 50, 66)]


def test_host_reputation(spark):
    rows = [(k, f"http://{'bad' if k % 2 else 'good'}.example.com/p?x", k % 2 == 0) for k in range(200)]
    rows += [(300, "HTTPS://New.Example.COM/en/1#t", None), (301, None, None), (302, "no scheme", False), (303, "http://a.example.net/de/x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    found = {r.page_id: r for r in host_reputation.judge_pages(pages, [("allow", "example.net/de/"), ("block", "net/")]).collect()}
    assert len(found) == len(rows) and found[1].verdict == "block" and found[0].verdict == "allow"
    assert (found[300].host, found[300].path, found[300].verdict) == ("new.example.com", "/en/1", "allow")
    assert (found[301].host, found[301].path) == ("", "") and found[303].rule == "example.net/de/"
    assert host_reputation.judge_pages(pages.limit(0), []).count() == 0


def test_tool_calls(spark):
    tools = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}}}
    calls = [(1, 1, "y", "add", '{"b": [2, 1], "a": {"$result":"x"}}'), (1, 1, "x", "add", '{"a": 1}'), (1, 3, "z", "add", '{"a": "1"}'),
             (1, 3, "p", "add", '{"a": {"$result":"q"}}'), (1, 3, "q", "add", '{"a": {"$result":"p"}}'), (2, 1, None, "sub", "{"), (1, 9, "x", "add", None)]
    results = [(1, 2, "x", "3"), (1, 4, "z", None), (1, 4, "lost", "?"), (None, 1, "x", "5")]
    found = tool_calls.link_tool_calls(spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
                                       spark.createDataFrame(results, "conv_id long, turn long, call_id string, result string"), tools)
    all_rows = found.collect()
    assert [r.status for r in all_rows if (r.conv_id, r.turn, r.call_id) == (1, 9, "x")] == ["no result"]
    rows = {(r.conv_id, r.call_id): r for r in all_rows if r.turn != 9}
    assert len(all_rows) == len(calls) + 2 and len(rows) == 8 and rows[1, "x"].step == 0 and rows[1, "y"].step == 1 and not rows[1, "y"].errors
    assert rows[1, "y"].call == '{"arguments":{"a":{"$result":"x"},"b":[2,1]},"id":"y","name":"add"}'
    assert json.loads(rows[1, "x"].call)["result"] == "3" and rows[1, "z"].errors == ["$.a: not of type integer"]
    assert rows[1, "p"].errors == rows[1, "q"].errors == ["arguments: circle of references"] and rows[1, "p"].step is None
    assert rows[2, None].errors == ["arguments: no valid JSON", "name: unknown tool"]
    assert {k for k, r in rows.items() if r.status == "no call"} == {(1, "lost"), (None, "x")}


def test_equal_numbers_have_one_spelling(spark):
    groups = [["100", "1e2", "100.0", "1E+2", "10000e-2"], ["1.5", "1.50", "15e-1"], ["0", "-0", "0.0", "0e5"], ["10000000", "1e7"], ["0.00001", "1e-5"],
              ["-120", "-1.2e2"], ["100000000000000000000", "1e20"], ["0.1234567890123456789"], ["1e300"], ['"1.0 \\\\\\" 2E5"'], ["true"]]
    rows = [(k, f'{{"a 1.0":[{number},"x"],"b":{number}}}') for k, group in enumerate(groups) for number in group]
    text = F.to_json(F.try_parse_json("t"))
    found = spark.createDataFrame(rows, "k long, t string").select("k", "t", tool_calls.canonical_numbers(text).alias("out")).collect()
    assert len({r.out for r in found}) == len(groups) and all(r.out == rows[i][1] for i, r in enumerate(found) if i == 0 or r.k != found[i - 1].k and r.k != 8)
    assert all(json.loads(r.out) == json.loads(r.t) for r in found)


def test_very_long_arguments(spark):
    """Long strings with many escapes, as a value and as the id of a reference."""
    long = 'x' * 300_000 + '\\"' * 100_000
    text = f'{{"a":{{"$result":"{long}"}},"b":1e1,"c":"{long}"}}'
    calls = spark.createDataFrame([(1, 1, "p", "add", text)], "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, result string")
    found = tool_calls.link_tool_calls(calls, results, {"add": {}}).first()
    assert found.errors == [] and found.call == f'{{"arguments":{text.replace("1e1", "10")},"id":"p","name":"add"}}'


def test_schema_checks(spark):
    schema = {"type": "object", "properties": {
        "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9}, "s": {"type": "string", "minLength": 2, "maxLength": 3},
        "l": {"type": "array", "minItems": 1, "maxItems": 2, "items": {"type": "object", "required": ["x"], "properties": {"x": {"enum": [1, True, "a"]}}}}}}
    cases = {'{"n":1e0,"s":"ab","l":[{"x":1},{"x":true}]}': None, '{"n":null}': None, "{}": None, '{"n":1.5}': "$.n: not of type integer or null",
             '{"n":0}': "$.n: value below 1", '{"n":10}': "$.n: value above 9", '{"s":"a"}': "$.s: length below 2", '{"s":"abcd"}': "$.s: length above 3",
             '{"s":5}': "$.s: not of type string", '{"l":[]}': "$.l: number of elements below 1", '{"l":[{"x":"a"},{}]}': "$.l[].x: missing",
             '{"l":[{"x":"a"},{"x":2}]}': "$.l[].x: not an allowed value", '{"l":[3]}': "$.l[]: not of type object", '{"n":{"$result":"q"}}': None}
    checks = F.array_compact(F.array(*tool_calls.schema_errors(F.try_parse_json("t"), schema)))
    found = spark.createDataFrame([(t,) for t in cases], "t string").select("t", checks.alias("errors")).collect()
    assert {r.t: (r.errors or [None])[0] for r in found} == cases


def test_tool_calls_whose_ids_come_again(spark):
    """Ids numbered anew in each turn: every call and every result is returned once, and meets its own turn's."""
    calls = [(c, t, f"call_{k}", "add", f'{{"a": {t}}}') for c in (1, 2) for t in (1, 3, 5) for k in range(2)] + [(1, 1, "call_0", "add", '{"a": 1}')]
    results = [(c, t + 1, f"call_{k}", f"{c}-{t}-{k}") for c in (1, 2) for t in (1, 5) for k in range(2)] + [(1, 7, "call_0", "late"), (1, 0, "call_0", "early")]
    frame = lambda rows, last: spark.createDataFrame(rows, f"conv_id long, turn long, call_id string, {last}")
    link = lambda a, b: tool_calls.link_tool_calls(frame(a, "name string, arguments string"), frame(b, "result string"), {"add": {"type": "object"}}).collect()
    found = link(calls, results)
    assert len(found) == len(calls) + 2
    for r in found:
        result = json.loads(r.call).get("result")
        if r.name is None:
            assert (r.status, result) in {("repeated result", "late"), ("no call", "early")}
        else:
            assert (r.status, result) == (("no result", None) if r.turn == 3 else ("linked", f"{r.conv_id}-{r.turn}-{r.call_id[-1]}"))
    assert link([], []) == [] and [r.status for r in link([], results[:1])] == ["no call"]


def test_pattern_checksums_on_whole_documents(spark, odd_dir):
    """Counts of the plain patterns agree with the patterns run by Spark on every text."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for job, kind, pattern in ((queries.personal_data, "email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                               (queries.document_secrets, "hex", r"[0-9a-f]{32,}")):
        want = docs.select(F.sum(F.regexp_count("text", F.lit(pattern)))).first()[0]
        assert job(spark, odd_dir).agg(F.sum(f"n_{kind}")).first()[0] == want
        assert re.fullmatch("[0-9a-f]{64}", job(spark, odd_dir).first().base_sha256)


def test_parities_never_differ_by_more_than_the_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        common = rng.integers(0, 1 << 63, size, np.uint64)
        one, other = np.append(common, rng.integers(0, 1 << 63, 7, np.uint64)), np.append(common, np.uint64(3))
        bits = near_duplicates.parities(np.concatenate((one, other)), np.array([len(one), len(other)]))
        assert 0 < np.bitwise_count(bits[0] ^ bits[1]).sum() <= 8


def test_trimming_keeps_brackets_that_belong_to_the_span():
    trim = lambda text: text[slice(*personal_data.trimmed(text, 0, len(text)))]
    assert [trim(t) for t in ('"+(0)123".', "(a@b.c", "[a@b.c]", "<(030) 12>", "a)]", "((", "")] == ["+(0)123", "a@b.c", "[a@b.c]", "(030) 12", "a", "", ""]
    assert trim(")" * 1_000_000) == ""


def plain_posteriors(hosts: dict[str, tuple[int, int]], parents: dict[str, tuple[str, str]]) -> dict[str, float]:
    """Posterior mean of every host's (n, good) in plain loops; ``parents`` has each host's domain and suffix."""
    def totals(name):
        out = {}
        for host, (n, good) in hosts.items():
            a, b = out.get(name(host), (0, 0))
            out[name(host)] = (a + n, b + good)
        return out

    def strength(groups, parent):
        spread = chance = room = 0.0
        for p in {parent(g) for g in groups}:
            own = [v for g, v in groups.items() if parent(g) == p and v[0]]
            if not own:
                continue
            n = sum(v[0] for v in own)
            mean = sum(v[1] for v in own) / n
            spread += sum(v[0] * (v[1] / v[0] - mean) ** 2 for v in own)
            chance += mean * (1 - mean) * (len(own) - 1)
            room += mean * (1 - mean) * (n - sum(v[0] ** 2 for v in own) / n - len(own) + 1)
        return min(max(1 / max((spread - chance) / room, 1e-6) - 1, 0.5), 1000.0) if room > 0 else 10.0

    suffix_of = {domain: suffix for domain, suffix in parents.values()}
    domains, suffixes = totals(lambda h: parents[h][0]), totals(lambda h: parents[h][1])
    weights = strength(suffixes, lambda g: 0), strength(domains, suffix_of.get), strength(hosts, lambda h: parents[h][0])
    drawn = lambda v, prior, weight: (v[1] + prior * weight) / (v[0] + weight)
    mean = sum(v[1] for v in hosts.values()) / sum(v[0] for v in hosts.values())
    of_suffix = {k: drawn(v, mean, weights[0]) for k, v in suffixes.items()}
    of_domain = {k: drawn(v, of_suffix[suffix_of[k]], weights[1]) for k, v in domains.items()}
    return {h: drawn(v, of_domain[parents[h][0]], weights[2]) for h, v in hosts.items()}


def test_host_posteriors_equal_plain_loops(spark):
    rng = np.random.default_rng(11)
    parents = {f"h{k}.site{k % 7}.{suffix}": (f"site{k % 7}.{suffix}", suffix) for k in range(30) for suffix in ("com", "org.uk", "de")}
    parents |= {"": ("", ""), "localhost": ("localhost", "localhost"), "co.uk": ("co.uk", "uk")}
    hosts = {}
    for host, (domain, _) in parents.items():
        n = int(rng.integers(0, 40))
        hosts[host] = (n, int(rng.binomial(n, 0.9 if "site1" in domain else 0.3)))
    found = host_reputation.host_posteriors(spark.createDataFrame([(h, *v) for h, v in hosts.items()], "host string, n long, good long")).collect()
    want = plain_posteriors(hosts, parents)
    assert {r.host: round(r.share, 9) for r in found} == {h: round(v, 9) for h, v in want.items()}
    assert all(r.share <= r.upper <= 1 for r in found)


def test_articles_are_told_from_menus(spark):
    pages = ["<p>" + "word " * 50 + "</p>", "<nav>" + "word " * 50 + "</nav><p>a</p>", "<script>" * 100_000, "<" * 300_000, "", None]
    found = spark.createDataFrame([(p,) for p in pages], "html string").select(host_reputation.has_article("html")).collect()
    assert [r[0] for r in found] == [True, False, False, True, True, None]
