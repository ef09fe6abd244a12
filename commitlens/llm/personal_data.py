"""Personal data in texts: known patterns, and spans that a semi-Markov random field labels.

The field looks at stretches of white-space separated tokens that hold a digit or
an address sign. Every run of up to eight tokens is a candidate segment and is
scored as a whole: how many digits it has and in which groups, whether it passes
a card's checksum, whether it has the shape of an address, which word stands
before it. Dynamic programming over segment ends then chooses boundaries and
types together. So it finds a phone number without a plus sign, a card number
with dots, or an address written with "(at)", which the patterns miss.

Weights are fitted by maximum likelihood to examples written by rule: personal
data in many notations, and dates, prices, versions and codes that look alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from commitlens.functions.shipping import ship_by_value
from commitlens.llm import textbatch

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
AT = re.compile(r"@|[(\[]at[)\]]")
ADDRESS = re.compile(r"[\w.%+-]+ ?(?:@|[(\[]at[)\]]) ?[\w-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]+)+")
TOKEN = re.compile(r"\S+")
CUES = {"email": re.compile(r"e?-?mail|contact|write", re.I), "ip": re.compile(r"ip|host|server|address", re.I),
        "card": re.compile(r"card|visa|credit|pay", re.I), "phone": re.compile(r"phone|tel|call|mobile|fax|ring", re.I)}


@dataclass(frozen=True)
class Settings:
    """``most_tokens`` bounds a segment, and with it the work per token."""

    most_tokens: int = 8
    examples: int = 600
    epochs: int = 25
    rate: float = 0.3
    least_margin: float = 1.0


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of a card number."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of plain addresses, IPv4 addresses, card numbers and international phone numbers."""
    found, done = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            done = m.end()
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without quotes, brackets and stops around it; brackets that belong to it stay."""
    opened = text.count("(", start, end) + text.count("[", start, end)
    closed = text.count(")", start, end) + text.count("]", start, end)
    while end > start:
        if text[end - 1] in ")]" and opened < closed:
            closed -= 1
        elif text[end - 1] not in ".,;:!?\"'>":
            break
        end -= 1
    while start < end:
        if text[start] in "([" and opened > closed:
            opened -= 1
        elif text[start] not in "\"'<,;:":
            break
        start += 1
    return start, end


def features(span: str, before: str) -> np.ndarray:
    """What a whole segment looks like, and the word before it."""
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    n = sum(groups)
    digits = re.sub(r"[^0-9]", "", span)
    numeric = bool(re.fullmatch(r"\+?[0-9 ().\-/]+", span))
    dotted = bool(re.fullmatch(r"[0-9]+(?:\.[0-9]+){3}", span)) and all(int(g) <= 255 for g in span.split(".") if len(g) < 5)
    checked = 13 <= n <= 19 and luhn(digits)
    return np.array([
        1, bool(ADDRESS.fullmatch(span)), bool(AT.search(span)), dotted, numeric, numeric and checked, 13 <= n <= 19 and not checked,
        numeric and n in (10, 11, 12), numeric and n in (7, 8, 9), numeric and n < 7, n > 19, span.startswith(("+", "00")),
        numeric and groups[-2:] == [3, 4], "(" in span and numeric, len(groups) > 1 and numeric, len(groups) == 1 and numeric,
        numeric and max(groups, default=0) == 4 and len(groups) >= 4, bool(re.search(r"[0-9][/:][0-9]", span)),
        numeric and bool(re.match(r"(19|20)[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}[.-][0-9]{1,2}[.-](19|20)?[0-9]{2}$", span)),
        *[bool(CUES[k].fullmatch(before.strip(":.,")) or CUES[k].match(before)) for k in KINDS]], float)


N_FEATURES = 23


def segments(text: str, tokens: list[tuple[int, int]], before: str, s: Settings) -> list[tuple[int, int, int, int, np.ndarray]]:
    """Candidate segments: first token, token behind the last, span in the text, features."""
    out = []
    for i in range(len(tokens)):
        word = text[tokens[i - 1][0]:tokens[i - 1][1]] if i else before
        for j in range(i + 1, min(i + s.most_tokens, len(tokens)) + 1):
            a, b = trimmed(text, tokens[i][0], tokens[j - 1][1])
            if a < b and (j == i + 1 or (a < tokens[i][1] and b > tokens[j - 1][0])):
                out.append((i, j, a, b, features(text[a:b], word)))
    return out


def windows(text: str) -> list[tuple[list[tuple[int, int]], str]]:
    """Stretches of tokens with a digit or an address sign, one token on either side, and the word before each."""
    tokens = [m.span() for m in TOKEN.finditer(text)]
    marked = [bool(re.search(r"[0-9@]|[(\[](?:at|dot)[)\]]", text[a:b])) for a, b in tokens]
    near = [any(marked[max(0, i - 1):i + 2]) for i in range(len(tokens))]
    out, start = [], None
    for i, ok in enumerate([*near, False]):
        if ok and start is None:
            start = i
        elif not ok and start is not None:
            out.append((tokens[start:i], text[slice(*tokens[start - 1])] if start else ""))
            start = None
    return out


def decode(text: str, tokens: list, before: str, weights: np.ndarray, s: Settings) -> list[tuple[str, int, int]]:
    """The best division of a window into segments with types and single tokens without."""
    into: dict[int, list] = {}
    for i, j, a, b, f in segments(text, tokens, before, s):
        scores = f @ weights
        k = int(scores.argmax())
        if scores[k] > s.least_margin:
            into.setdefault(j, []).append((i, float(scores[k]), (KINDS[k], a, b)))
    best, back = [0.0] * (len(tokens) + 1), [None] * (len(tokens) + 1)
    for j in range(1, len(tokens) + 1):
        best[j], back[j] = best[j - 1], (j - 1, None)
        for i, score, span in into.get(j, ()):
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (i, span)
    out, j = [], len(tokens)
    while j:
        j, span = back[j]
        if span:
            out.append(span)
    return out[::-1]


def _examples(s: Settings) -> list[tuple[str, str | None, str]]:
    """Made-up examples: the words before, the kind (None for look-alikes) and the notation."""
    rng = np.random.default_rng(3)

    def digits(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def pick(*options: str) -> str:
        return options[rng.integers(len(options))]

    def card() -> str:
        body = digits(15)
        number = next(body + str(d) for d in range(10) if luhn(body + str(d)))
        sep = pick("", " ", "-", ".")
        return sep.join(number[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = str(rng.integers(2, 10)) + digits(2), digits(3), digits(4)
        return pick(f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"+44 {a} {b} {c}", f"+49{a}{b}{c}",
                    f"1-{a}-{b}-{c}", f"00{a} {b} {c}", f"{a}.{b}.{c}")

    def letters(n: int) -> str:
        return "".join(map(chr, rng.integers(97, 123, n)))

    def email() -> str:
        user, host, end = letters(5) + pick("", ".") + pick("", digits(2)) + letters(2), letters(6), pick("com", "org", "net")
        return pick(f"{user}@{host}.{end}", f"{user} (at) {host} (dot) {end}", f"{user} [at] {host}.{end}", f"{user} @ {host}.{end}")

    def number() -> str:
        long = digits(16)
        return pick(digits(rng.integers(1, 7)), f"{rng.integers(1950, 2030)}", f"20{digits(2)}-0{rng.integers(1, 10)}-1{digits(1)}",
                    f"1{digits(1)}.0{rng.integers(1, 10)}.20{digits(2)}", f"{digits(2)}:{digits(2)}:{digits(2)}", f"{digits(1)}.{digits(1)}.{digits(2)}",
                    f"${digits(2)}.{digits(2)}", f"{digits(1)},{digits(3)},{digits(3)}", f"{letters(3)}{digits(8)}{letters(4)}",
                    f"{digits(3)} {digits(2)}", f"@{letters(7)}", long if not luhn(long) else digits(5), digits(22), f"{digits(4)} {digits(4)}",
                    f"{digits(2)} {digits(4)} {digits(1)}")

    cues = {"email": "mail", "ip": "server", "card": "card", "phone": "phone"}
    make = {"email": email, "ip": lambda: ".".join(map(str, rng.integers(0, 256, 4))), "card": card, "phone": phone, None: number}
    out = []
    for _ in range(s.examples):
        kind = (None, None, None, *KINDS)[rng.integers(7)]
        cue = cues[kind] if kind and rng.random() < 0.3 else letters(5)
        out.append((cue, kind, make[kind]()))
    return out


def train(s: Settings = Settings()) -> np.ndarray:
    """Feature weights per kind, by gradient steps on the likelihood of the right division of each example."""
    cases = []
    for cue, kind, span in _examples(s):
        text = f"{cue} {span} {'so' if len(cases) % 2 else 'and then.'}"
        for tokens, before in windows(text):
            found = segments(text, tokens, before, s)
            at = (len(cue) + 1, len(cue) + 1 + len(span))
            right = [(n, KINDS.index(kind)) for n, x in enumerate(found) if kind and x[2:4] == at]
            if right or not kind:
                cases.append((len(tokens), [(x[0], x[1]) for x in found], np.array([x[4] for x in found]), right))
    weights = np.zeros((N_FEATURES, len(KINDS)))
    weights[0] = -2
    squares = np.full_like(weights, 1e-3)
    rng = np.random.default_rng(5)
    for _ in range(s.epochs):
        for c in rng.permutation(len(cases)):
            n, ends, f, right = cases[c]
            scores = np.exp(np.clip(f @ weights, -30, 30))
            total = scores.sum(axis=1)
            ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
            ahead[0] = behind[n] = 1
            by_end = sorted(range(len(ends)), key=lambda k: ends[k][1])
            at = 0
            for j in range(1, n + 1):
                ahead[j] = ahead[j - 1]
                while at < len(by_end) and ends[by_end[at]][1] == j:
                    ahead[j] += ahead[ends[by_end[at]][0]] * total[by_end[at]]
                    at += 1
            for i in range(n - 1, -1, -1):
                behind[i] = behind[i + 1] + sum(total[k] * behind[e[1]] for k, e in enumerate(ends) if e[0] == i)
            share = np.array([ahead[i] * behind[j] for i, j in ends]) / ahead[n]
            error = -scores * share[:, None]
            for k, kind in right:
                error[k, kind] += 1
            step = f.T @ error - 0.002 * weights
            squares += step ** 2
            weights += s.rate * step / np.sqrt(squares)
    return weights


def find_personal_data(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Personal data in each row of ``docs(doc_id, text)``: ``doc_id``, ``known`` and ``spans``.

    Both are arrays of (kind, start, end) by kind (email, ip, card, phone) and start; positions are code points, ends
    exclusive. ``known`` has what the plain patterns match, ``spans`` also what the field adds, which never overlaps
    a known span. A null or empty text has none. Rows with equal ids are reported one by one.
    """
    s = settings
    weights = train(s)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    order = {k: n for n, k in enumerate(KINDS)}

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        raw, offsets = textbatch.utf8(part.column("text"))
        sign = np.zeros(256, bool)
        sign[48:58] = sign[ord("@")] = sign[ord("(")] = sign[ord("[")] = True
        known, spans = [[] for _ in offsets[1:]], [[] for _ in offsets[1:]]
        for i in np.flatnonzero(textbatch.sums_by_text(sign[raw], np.diff(offsets)) > 0).tolist():
            text = part.column("text")[i].as_py()
            base = known_spans(text)
            more = [x for tokens, before in windows(text) for x in decode(text, tokens, before, weights, s)]
            more = [x for x in more if not any(a < x[2] and x[1] < b for _, a, b in base)]
            for out, found in ((known, base), (spans, base + more)):
                out[i] = [dict(zip(("kind", "start", "end"), x)) for x in sorted(found, key=lambda x: (order[x[0]], x[1]))]
        return pa.record_batch([part.column("doc_id"), pa.array(known, span), pa.array(spans, span)],
                               names=["doc_id", "known", "spans"])

    kind = "array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(textbatch.map_slices(make), f"doc_id long, known {kind}, spans {kind}")
