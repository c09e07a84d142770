"""Secret scan: patterns of known forms, and literals that sensitive names are given."""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

from pyspark.sql import DataFrame

from suara.llm.frames import with_text_columns

#: Patterns by kind, with the group that must be long enough and its least length.
PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 0, 32),
}
#: Words of which a text must hold one, in lower case, to match a pattern; looking for them is quick.
HINTS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",), "hex": ("",)}
#: Kind of the literals found by the name they are assigned to.
LITERAL = "literal"

#: How surely a name with this word, or these words in a row, holds a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "secrets": 1.0,
    "private key": 1.0, "api key": 1.0, "apikey": 1.0, "access key": 1.0, "encryption key": 1.0, "signing key": 1.0,
    "token": 0.9, "credential": 0.9, "credentials": 0.9, "bearer": 0.9, "auth": 0.7, "authorization": 0.7, "salt": 0.7,
    "key": 0.4,
}
#: Last words of names that describe a secret and do not hold one.
DESCRIBES = {
    "id", "name", "url", "uri", "path", "file", "type", "length", "size", "count", "field", "label", "hint", "policy",
    "expiry", "expires", "ttl", "hash", "header", "param", "prompt", "env",
}
#: Values that stand for a secret still to be filled in.
PLACEHOLDER = re.compile(
    r"(?i)(.)\1*$|.*(example|change.?me|placeholder|dummy|sample|your[-_ ]|redacted|todo)|[<{$%*].*|(none|null|nil|true|false|undefined)$"
)
#: Bits of a literal, by the frequencies of its characters, from which it is as good as random.
FULL_BITS = 36.0
#: Sensitivity of the name times share of those bits from which a literal is reported.
MIN_SCORE = 0.5

OPERATOR = re.compile(r"(?<![=!<>:+*/%&|^~-])(?::=|=>|=(?![=~])|:(?![:/]))")
VALUE = re.compile(
    r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|`([^`\n]*)`|\$\{?([A-Za-z_][\w.]*)\}?|([^\s"'`,;(){}\[\]<>]+))"""
)
JOINED = re.compile(r"[ \t]*\+[ \t\n]*")
DEFAULT = re.compile(r"[ \t]*=(?!=)")
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

ADDED = "spans array<struct<kind:string,start:long,end:long,name:string,score:double>>"


@lru_cache(maxsize=100_000)
def sensitivity(name: str) -> float:
    """How surely a name holds a secret, from 0 to 1, by its words (``dbPassword``, ``API_KEY``)."""
    words = [w.lower() for w in WORDS.findall(name)]
    if not words or words[-1] in DESCRIBES:
        return 0.0
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return max(SENSITIVE.get(w, 0.0) for w in [*words, *pairs])


def randomness(literal: str) -> float:
    """Share of ``FULL_BITS`` that a literal holds, 0 for placeholders, less for sentences and plain words."""
    if PLACEHOLDER.match(literal):
        return 0.0
    size = len(literal)
    bits = -sum(n * math.log2(n / size) for n in Counter(literal).values())
    plain = literal.isalpha() and (literal.islower() or literal.istitle())
    return min(1.0, bits / FULL_BITS) * (0.3 if " " in literal else 0.5 if plain else 1.0)


def _name_before(text: str, end: int) -> str:
    """The name that ends before an assignment sign; closing quotes and brackets may follow it."""
    while end and text[end - 1] in " \t\"'`])":
        end -= 1
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_.-$"):
        start -= 1
    return text[start:end].strip("$.-")


def assigned_literals(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, name, sensitivity) of each literal that a sensitive name is given.

    Reads ``name = "literal"``, ``"name": "literal"``, ``NAME=literal``, ``name: type = "literal"``
    and the like, with literals joined by ``+``. A value that is a name assigned earlier stands
    for the literals of that name, through any number of steps. Values that a call returns
    are no literals.
    """
    parts: list[list[int]] = []  # of each value, the values it is made of
    spans: list[tuple[int, int] | None] = []  # of each value that is a literal
    best: list[float] = []
    names: list[str] = []
    constants: dict[str, int] = {}

    def value(children: list[int], span: tuple[int, int] | None = None) -> int:
        parts.append(children)
        spans.append(span)
        best.append(0.0)
        names.append("")
        return len(parts) - 1

    for sign in OPERATOR.finditer(text):
        name = _name_before(text, sign.start())
        found = VALUE.match(text, sign.end())
        if not name or not found:
            continue
        if sign[0] == ":" and found[5] and (default := DEFAULT.match(text, found.end())):
            found = VALUE.match(text, default.end())
        children = []
        while found:
            called = text[found.end() : found.end() + 1] in ("(", "[")
            group = found.lastindex
            if group >= 4 and found[group] in constants:
                children.append(constants[found[group]])
            elif group != 4 and not called and found[group]:
                children.append(value([], found.span(group)))
            joined = JOINED.match(text, found.end())
            found = joined and VALUE.match(text, joined.end())
        if not children:
            continue
        made = constants[name] = value(children)
        sure, reached = sensitivity(name), [made]
        while reached:
            at = reached.pop()
            if best[at] < sure:
                best[at], names[at] = sure, name
                reached += parts[at]
    return [(*span, names[i], best[i]) for i, span in enumerate(spans) if span and best[i] > 0]


def scan_text(text: str | None) -> list[dict]:
    """Spans of one text: those of the patterns, then literals that none of them holds."""
    if not text:
        return []
    found, lower = [], text.lower()
    for kind, (pattern, flags, group, least) in PATTERNS.items():
        if any(hint in lower for hint in HINTS[kind]):
            found += [(m.start(), kind, m.end(), None, 1.0) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    more = []
    for start, end, name, sure in assigned_literals(text) if ":" in text or "=" in text else ():
        score = sure * randomness(text[start:end])
        if score >= MIN_SCORE:
            more.append((start, LITERAL, end, name, score))
    if more and found:
        ends = sorted((s, e) for s, _, e, _, _ in found)
        reach, at, kept = 0, 0, []
        for span in sorted(more):
            while at < len(ends) and ends[at][0] <= span[0]:
                reach, at = max(reach, ends[at][1]), at + 1
            if reach < span[2]:
                kept.append(span)
        more = kept
    order = [*PATTERNS, LITERAL]
    rows = sorted(found + more, key=lambda s: (s[0], order.index(s[1])))
    return [{"kind": k, "start": s, "end": e, "name": n, "score": x} for s, k, e, n, x in rows]


def scan_secrets(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``, the places of secrets in each whole text.

    Each span has its ``kind``, ``start`` and ``end`` (code points from 0, end exclusive), the
    ``name`` that a literal was given (else null) and a ``score`` from 0 to 1. Kinds are the
    patterns ``assign`` (a telling word, a sign and a value), ``access`` (access key ids) and
    ``hex`` (32 or more digits), found from left to right without overlap within a kind, and
    ``literal``: values of assignments in source code or configuration whose target's name is
    sensitive, directly or through other names, and which look random enough. A literal that
    a pattern's span holds whole is not repeated. Spans are ordered by start, then kind.

    Null and empty texts have no spans. Repeated rows each get theirs. An input column named
    ``spans`` is replaced.
    """
    return with_text_columns(docs, text_col, ADDED, lambda: lambda texts: {"spans": [*map(scan_text, texts)]}, keep)
