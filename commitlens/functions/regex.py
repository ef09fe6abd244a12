"""Regular expressions written in Python syntax, evaluated by Spark's JVM engine.

Pattern files use Python's regex syntax, while ``rlike`` runs java.util.regex. The two differ in many
small ways: what ``.``, ``$``, ``\\w``, ``\\s`` and ``\\b`` stand for, which letters are equal when case is
ignored, how comments, octal escapes, classes and names are written. So a pattern is not rewritten as
text. It is parsed by Python, and a Java pattern that spells everything out is made from the parse tree,
free of flags. What has no sure equivalent is searched by Python's own engine in a pandas UDF: back
references, conditionals, and groups repeated without a limit, for which Java's stack is too small on
long texts.

Validity follows Python: a pattern is valid when ``re.compile`` accepts it.

Cheap test first: when every match must contain a literal (``condition`` in ``race.*condition``), the
search runs a byte-level ``contains`` before the regex, so most messages never reach the regex engine.
Patterns such as ``a.*b`` backtrack over whole lines wherever ``a`` occurs, so this also bounds their
worst cases in practice.
"""

from __future__ import annotations

import re
from functools import cache, reduce
from itertools import product

try:
    from re import _constants as sre
    from re import _parser as _sre_parser
except ImportError:  # Python before 3.11
    import sre_constants as sre
    import sre_parse as _sre_parser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from commitlens.functions.shipping import ship_by_value

ship_by_value(__name__)


def python_regex_is_valid(pattern: str | None) -> bool:
    """True when Python's ``re`` compiles the pattern."""
    if pattern is None:
        return False
    try:
        re.compile(pattern)
    except (re.error, OverflowError, RecursionError, ValueError):
        return False
    return True


@pandas_udf(BooleanType())
def regex_is_valid(patterns: pd.Series) -> pd.Series:
    """Vectorised validity test for a column of Python-syntax patterns."""
    return patterns.map(python_regex_is_valid).astype(bool)


class NotOnJvm(Exception):
    """The pattern has a part without a sure equivalent in Java."""


# Members of Python's character classes, as members of a Java class: for texts, and with the flag ``a``.
_WORD = {False: r"\p{L}\p{N}_", True: "a-zA-Z0-9_"}
_DIGIT = {False: r"\p{Nd}", True: "0-9"}
_SPACE = {False: r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}",
          True: r"\x09-\x0D\x20"}
_CLASSES = {sre.CATEGORY_WORD: _WORD, sre.CATEGORY_NOT_WORD: _WORD, sre.CATEGORY_DIGIT: _DIGIT,
            sre.CATEGORY_NOT_DIGIT: _DIGIT, sre.CATEGORY_SPACE: _SPACE, sre.CATEGORY_NOT_SPACE: _SPACE}
_NEGATIVE = (sre.CATEGORY_NOT_WORD, sre.CATEGORY_NOT_DIGIT, sre.CATEGORY_NOT_SPACE)
_ANY = r"(?s:.)"
# Whether \\B is found in an empty text, which depends on Python's version.
_EMPTY_HAS_INSIDE = re.search(r"\B", "") is not None
# More repeats of a group may end Java's stack.
_MOST_REPEATS = 200


@cache
def _cased() -> dict[str, set[str]]:
    """Characters that differ in case only, by each of them."""
    groups: dict[str, set[str]] = {}
    for c in map(chr, range(0x110000)):
        # The lower case of a dotted capital I has a second character, which regexes leave out.
        for other in {c.lower()[0], c.upper()} - {c}:
            if len(other) == 1:
                merged = groups.get(c, {c}) | groups.get(other, {other})
                groups.update(dict.fromkeys(merged, merged))
    return groups


@cache
def _equal_characters(code: int, flags: int) -> frozenset[str]:
    """What a literal character matches."""
    c = chr(code)
    if not flags & re.IGNORECASE:
        return frozenset(c)
    literal = re.compile(re.escape(c), flags & (re.IGNORECASE | re.ASCII))
    return frozenset(x for x in _cased().get(c, {c}) | {c} if literal.fullmatch(x))


def _character(c: str) -> str:
    if 0xD800 <= ord(c) < 0xE000:
        raise NotOnJvm("half of a surrogate pair")
    return c if c.isascii() and c.isalnum() else f"\\x{{{ord(c):X}}}"


def _class(items: list, flags: int) -> str:
    """A Java expression for one character of a Python class."""
    negated, members, apart = False, [], []
    for op, arg in items:
        if op is sre.NEGATE:
            negated = True
        elif op is sre.LITERAL:
            members += [_character(c) for c in sorted(_equal_characters(arg, flags))]
        elif op is sre.RANGE:
            low, high = arg
            if low < 0xE000 and high >= 0xD800:  # no text holds what lies between
                members += [f"{_character(chr(a))}-{_character(chr(b))}" for a, b in ((low, 0xD7FF), (0xE000, high)) if a <= b]
            else:
                members.append(f"{_character(chr(low))}-{_character(chr(high))}")
            if flags & re.IGNORECASE:
                more = {x for c in _cased() if low <= ord(c) <= high for x in _equal_characters(ord(c), flags)}
                members += [_character(c) for c in sorted(more) if not low <= ord(c) <= high]
        elif op is sre.CATEGORY and arg in _CLASSES:
            inside = _CLASSES[arg][bool(flags & re.ASCII)]
            if arg in _NEGATIVE:
                apart.append(f"[^{inside}]")
            else:
                members.append(inside)
        else:
            raise NotOnJvm(str(op))
    if not apart:
        return f"[{'^' if negated else ''}{''.join(members)}]"
    choice = "|".join([f"[{''.join(members)}]"] * bool(members) + apart)
    return f"(?:(?!{choice}){_ANY})" if negated else f"(?:{choice})"


def _position(at, flags: int) -> str:
    word = f"[{_WORD[bool(flags & re.ASCII)]}]"
    lines = flags & re.MULTILINE
    if at is sre.AT_BEGINNING:
        return r"(?:\A|(?<=\n))" if lines else r"\A"
    if at is sre.AT_BEGINNING_STRING:
        return r"\A"
    if at is sre.AT_END:
        return r"(?=\n|\z)" if lines else r"(?=\n?\z)"
    if at is sre.AT_END_STRING:
        return r"\z"
    if at is sre.AT_BOUNDARY:
        return f"(?:(?<={word})(?!{word})|(?<!{word})(?={word}))"
    if at is sre.AT_NON_BOUNDARY:
        return ("" if _EMPTY_HAS_INSIDE else r"(?!\A\z)") + f"(?:(?<={word})(?={word})|(?<!{word})(?!{word}))"
    raise NotOnJvm(str(at))


def _within(flags: int, add: int, remove: int) -> int:
    """The flags inside a group that sets or clears some."""
    if add & (re.ASCII | re.UNICODE):
        flags &= ~(re.ASCII | re.UNICODE)
    return (flags | add) & ~remove


def _is_character(tree) -> bool:
    return len(tree) == 1 and tree[0][0] in (sre.LITERAL, sre.NOT_LITERAL, sre.ANY, sre.IN)


def _java(tree, flags: int) -> str:
    out = []
    for op, arg in tree:
        if op is sre.LITERAL:
            equal = sorted(_equal_characters(arg, flags))
            out.append(_character(equal[0]) if len(equal) == 1 else f"[{''.join(map(_character, equal))}]")
        elif op is sre.NOT_LITERAL:
            out.append(f"[^{''.join(map(_character, sorted(_equal_characters(arg, flags))))}]")
        elif op is sre.ANY:
            out.append(_ANY if flags & re.DOTALL else r"[^\n]")
        elif op is sre.IN:
            out.append(_class(arg, flags))
        elif op is sre.AT:
            out.append(_position(arg, flags))
        elif op is sre.BRANCH:
            out.append(f"(?:{'|'.join(_java(x, flags) for x in arg[1])})")
        elif op is sre.SUBPATTERN:
            _, add, remove, inner = arg
            out.append(f"(?:{_java(inner, _within(flags, add, remove))})")
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT, getattr(sre, "POSSESSIVE_REPEAT", None)):
            low, high, inner = arg
            if high > _MOST_REPEATS and not (_is_character(inner) and low < 1 << 20 and (high is sre.MAXREPEAT or high < 1 << 30)):
                raise NotOnJvm("a long repeat")
            times = {(0, sre.MAXREPEAT): "*", (1, sre.MAXREPEAT): "+", (0, 1): "?"}.get(
                (low, high), f"{{{low},{'' if high is sre.MAXREPEAT else high}}}")
            kind = "" if op is sre.MAX_REPEAT else "?" if op is sre.MIN_REPEAT else "+"
            out.append(f"(?:{_java(inner, flags)}){times}{kind}")
        elif op is getattr(sre, "ATOMIC_GROUP", None):
            out.append(f"(?>{_java(arg, flags)})")
        elif op in (sre.ASSERT, sre.ASSERT_NOT):
            sign = "=" if op is sre.ASSERT else "!"
            out.append(f"(?{'<' if arg[0] < 0 else ''}{sign}{_java(arg[1], flags)})")
        else:
            raise NotOnJvm(str(op))
    return "".join(out)


def _parsed(pattern: str):
    tree = _sre_parser.parse(pattern)
    return tree, tree.state.flags


def to_java_regex(pattern: str) -> str | None:
    """A Java pattern that is found in a text exactly when ``pattern`` is, or None where none is sure."""
    try:
        return _java(*_parsed(pattern))
    except (NotOnJvm, RecursionError):
        return None


# Texts of a required choice, at most; longer ones are cut up.
_MOST_TEXTS = 64


def _fixed_texts(tree, flags: int) -> set[str] | None:
    """All texts that a part can match, if they are few; None otherwise."""
    texts = {""}
    for op, arg in tree:
        if op is sre.LITERAL:
            more = _equal_characters(arg, flags)
        elif op is sre.IN and all(o is sre.LITERAL for o, _ in arg):
            more = {c for _, code in arg for c in _equal_characters(code, flags)}
        elif op is sre.SUBPATTERN:
            more = _fixed_texts(arg[3], _within(flags, arg[1], arg[2]))
        elif op is sre.BRANCH:
            each = [_fixed_texts(x, flags) for x in arg[1]]
            more = None if None in each else set().union(*each)
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and arg[0] == arg[1] <= 8:
            more = _fixed_texts(list(arg[2]) * arg[0], flags)
        else:
            more = None
        if more is None or len(texts) * len(more) > _MOST_TEXTS:
            return None
        texts = {a + b for a, b in product(texts, more)}
    return texts


def _required(tree, flags: int) -> list[frozenset[str]]:
    """Choices of texts: every match contains at least one text of each."""
    found, run = [], {""}

    def close() -> None:
        if min(map(len, run)) > 0:
            found.append(frozenset(run))

    for node in tree:
        op, arg = node
        fixed = _fixed_texts([node], flags)
        if fixed is not None and len(run) * len(fixed) <= _MOST_TEXTS:
            run = {a + b for a, b in product(run, fixed)}
            continue
        close()
        run = fixed or {""}
        if fixed is not None:
            continue
        if op is sre.SUBPATTERN:
            found += _required(arg[3], _within(flags, arg[1], arg[2]))
        elif op is sre.BRANCH:
            # One choice of each branch, that with the longest texts, makes a choice of the whole.
            each = [max(_required(x, flags), key=lambda c: min(map(len, c)), default=frozenset()) for x in arg[1]]
            if all(each):
                found.append(frozenset().union(*each))
        elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT, getattr(sre, "POSSESSIVE_REPEAT", None)) and arg[0] > 0:
            found += _required(arg[2], flags)
        elif op is getattr(sre, "ATOMIC_GROUP", None):
            found += _required(arg, flags)
    close()
    return found


def required_texts(pattern: str, least: int = 3) -> list[frozenset[str]]:
    """What every text with a match holds: of each choice at least one text, all of ``least`` characters or more.

    No choices mean that nothing is known. Case counts: where it is ignored, all spellings are listed.
    """
    return [c for c in _required(*_parsed(pattern)) if min(map(len, c)) >= least]


def _python_search(text: Column, pattern: str) -> Column:
    """Search by Python's engine, for patterns that Java cannot express."""
    @pandas_udf(BooleanType())
    def found(texts: pd.Series) -> pd.Series:
        compiled = re.compile(pattern)
        return texts.map(lambda t: t is not None and compiled.search(t) is not None).astype(bool)

    return found(text)


def required_literal(pattern: str) -> str | None:
    """The longest literal every match of ``pattern`` contains, or None."""
    single = [next(iter(c)) for c in required_texts(pattern) if len(c) == 1]
    return max(single, key=len, default=None)


def search(text: Column, pattern: str) -> Column:
    """Unanchored search of one Python-syntax pattern in ``text``."""
    java = to_java_regex(pattern)
    found = _python_search(text, pattern) if java is None else text.rlike(java)
    literal = required_literal(pattern)
    return text.contains(literal) & found if literal else found


def search_any(text: Column, patterns: list[str]) -> Column:
    """True when any pattern is found in ``text``; an empty list matches nothing.

    Patterns are literals, so each is compiled once per task, and ``OR``
    short-circuits at the first hit.
    """
    if not patterns:
        return F.lit(False)
    return reduce(lambda acc, p: acc | search(text, p), patterns[1:], search(text, patterns[0]))


def search_any_of(texts: Column, patterns: list[str]) -> Column:
    """True when any pattern is found in any text of an array column."""
    def found(pattern: str) -> Column:
        if to_java_regex(pattern) is not None:
            return F.exists(texts, lambda t: search(t, pattern))

        @pandas_udf(BooleanType())
        def by_python(arrays: pd.Series) -> pd.Series:
            compiled = re.compile(pattern)
            return arrays.map(lambda a: a is not None and any(t is not None and compiled.search(t) for t in a)).astype(bool)

        return by_python(texts)

    return F.coalesce(reduce(lambda acc, p: acc | found(p), patterns, F.lit(False)), F.lit(False))
