"""Generated regexes and texts: the Java patterns find what Python's ``re`` finds, and required texts are in every match."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from commitlens.functions.regex import python_regex_is_valid, required_texts, search, to_java_regex

LETTERS = ["a", "b", "K", "s", "é", "É", "ſ", "K", "1", "²", "_", "-", " ", "\n", "\r", "\x1c", "\x85", " ", "́", "😀", "&", "[", "]", "^", "."]
ATOMS = ["a", "b", "K", "s", "é", ".", r"\w", r"\W", r"\d", r"\D", r"\s", r"\S", r"\b", r"\B", "^", "$", r"\A", r"\Z", r"\.", r"\101", r"\x61",
         r"\n", r"́", "[ab]", "[^ab]", r"[\w-]", r"[^\W_]", r"[\s\S]", "[a-s]", r"[^\D1]", "[[]", "[]a]", "[a&&b]", r"[\101]", r"[\b]", "(?#note)",
         "(?=a)", "(?!a)", "(?<=a)", "(?<!a)", "{", "{,2}", "&", "-"]
FLAGS = ["", "", "", "(?i)", "(?s)", "(?m)", "(?a)", "(?x)", "(?im)"]


def generated(rng: random.Random, depth: int = 2) -> str:
    parts = []
    for _ in range(rng.randint(1, 4)):
        part = rng.choice(ATOMS)
        if depth and rng.random() < 0.3:
            opening = rng.choice(["(", "(?:", "(?i:", "(?-i:", "(?s:", f"(?P<g{rng.randrange(10**6)}>", "(?>", "(?a:"])
            part = opening + generated(rng, depth - 1) + ("|" + generated(rng, depth - 1) if rng.random() < 0.5 else "") + ")"
        parts.append(part + (rng.choice(["*", "+", "?", "{2}", "{1,2}", "{,2}", "+?", "*+"]) if rng.random() < 0.3 else ""))
    return "".join(parts)


@pytest.mark.filterwarnings("ignore::FutureWarning", "ignore::DeprecationWarning")
def test_generated_regexes_agree_with_python(spark):
    rng = random.Random(7)
    patterns = [p for p in {rng.choice(FLAGS) + generated(rng) for _ in range(8000)} if python_regex_is_valid(p)]
    texts = ["", "\n", "a\n", *("".join(rng.choices(LETTERS, k=rng.randint(1, 8))) for _ in range(30))]
    java = {p: to_java_regex(p) for p in patterns}
    translated = [p for p in patterns if java[p]]
    assert len(translated) > 3000
    rows = spark.createDataFrame([(i, java[p]) for i, p in enumerate(translated)], "i int, java string").repartition(8)
    found = rows.select("i", *[F.rlike(F.lit(t), "java").alias(f"t{k}") for k, t in enumerate(texts)]).collect()
    wrong = [(translated[r.i], java[translated[r.i]], t) for r in found for k, t in enumerate(texts)
             if r[f"t{k}"] != bool(re.search(translated[r.i], t))]
    assert len(found) == len(translated) and not wrong, wrong[:5]
    for p in patterns:
        for t in texts:
            if re.search(p, t):
                assert all(any(x in t for x in choice) for choice in required_texts(p, 1)), (p, t)


@pytest.mark.parametrize("pattern", [r"\w", r"\d", r"\s", "(?i)k", "(?i)[a-z]", "(?i)[^à-ö]", r"(?a)\w", r"(?ia)s"])
def test_classes_hold_the_same_characters(spark, pattern):
    texts = spark.range(0x30000).where("id < 55296 or id >= 57344").select("id", F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("t"))
    found = texts.where(F.rlike("t", F.lit(to_java_regex(pattern)))).agg(F.collect_list("id")).first()[0]
    wanted = re.compile(pattern)
    wrong = set(found) ^ {c for c in range(0x30000) if not 0xD800 <= c < 0xE000 and wanted.search(chr(c))}
    # Characters that only one of the two engines' Unicode versions knows yet.
    assert len(wrong) < 6_000 and not [c for c in wrong if c < 0x250], sorted(wrong)[:10]


def test_what_java_cannot_express_is_searched_by_python(spark):
    texts = ["abab", "ab", "a" * 30_000 + "b", "xyz"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for pattern in (r"(ab)\1", "^(a|b)*$", "(a)?(?(1)b|z)"):
        assert to_java_regex(pattern) is None
        assert [r[0] for r in df.select(search(F.col("t"), pattern)).collect()] == [bool(re.search(pattern, t)) for t in texts]


def test_required_texts():
    assert required_texts("race.*condition") == [{"race"}, {"condition"}]
    assert required_texts("speed-?up") == [{"speed"}]
    assert required_texts("(cach|buffer)ing") == [{"caching", "buffering"}]
    assert required_texts("(fast.*er|slower)") == [{"fast", "slower"}]
    assert required_texts("(?i)gpu") == [{a + b + c for a in "gG" for b in "pP" for c in "uU"}]
    assert required_texts("a.*b|xyz") == required_texts(r"\w+") == []
