"""Secrets in texts that hold source code or configuration.

Fixed patterns find credential assignments, access keys and long hexadecimal strings. On
top of them, assignments are lexed into name-literal pairs in the usual syntaxes (``name =
"x"``, ``name: x``, ``"name": "x"``, ``name := x``, ``name => x``), with or without a type
(``name: Type = "x"``, ``name Type = "x"``, ``Type name = "x"``). A value that is itself an assigned name takes that name's literal, so ``blob = "..."`` followed by ``db_password =
blob`` reports the first literal. Literals are scored by how sensitive the names they reach
are and by how random they look.

Defined results: a null or empty text holds no secrets; offsets count code points, ends are
exclusive; repeated rows give equal findings.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, functions as F

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGNED_LENGTH = 6
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# A declared name up to its operator, with the second word of "name Type =" and "Type name =".
_DECLARED = re.compile(
    r"""(?<![\w.\-])(?P<name>[A-Za-z_][\w.\-]*+)["']?\]?"""
    r"""(?:(?P<mark>[?!])(?=[ \t]*+:)"""
    r"""|[ \t]++(?:[*&]|\[\d*\])*+(?P<second>[A-Za-z_][\w.\-]*+)(?:\(\d+\)|\[\d*\])?(?=[ \t]*+:?=(?![=>])))?"""
    r"""[ \t]*+(?P<operator>:=|=>|=(?!=)|:(?!:))[ \t]*+""", re.ASCII)
_LITERAL = re.compile(r""""(?P<double>[^"\n]*+)"|'(?P<single>[^'\n]*+)'|(?P<bare>[^\s"',;()\[\]{}]++)""", re.ASCII)

# Pieces of a declared type: a name of words with up to one number each ("uint8") before its
# brackets, what may follow these, the next of several types, and the "=" behind them all.
_TYPE_WORD = r"[A-Za-z_]++(?:\d{1,3}[A-Za-z_]*+)?+(?!\w)"
_TYPE_NAME = re.compile(
    r"""[&*]*+(?:'\w++[ \t]++)?+(?:(?:mut|const|dyn|readonly|unsigned)[ \t]++)?+(?:\[\d*\])*+"""
    rf"""(?:{_TYPE_WORD}(?:(?:\.|::){_TYPE_WORD})*+|["']{_TYPE_WORD}["']|(?=[\[<]))""", re.ASCII)
_TYPE_SUFFIX = re.compile(r"[?!*&]*+")
_TYPE_JOINT = re.compile(r"[ \t]*+[|&][ \t]*+")
_TYPE_END = re.compile(r"""(?:[ \t]++(?==(?![=>]))|(?==[ \t]*+["']))=[ \t]*+""")
_BRACKETS = re.compile(r"(?<![-=])>|[\[\]<\n]")
# Words beside a declared name that can't be the name themselves.
_NO_NAMES = frozenset("string str text char byte bytes rune any object auto var let val const static final private "
                      "public protected export local declare set def".split())
_NAME = re.compile(r"[A-Za-z_][\w.\-]*", re.ASCII)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(r"^(?:<.*>|\$\{.*\}|\{\{.*\}\}|%\(.*|x+|\*+|.*(?:example|changeme|placeholder|your[_-]).*)$",
                          re.IGNORECASE)

# How much a word in a name tells that the value is a secret.
SENSITIVE_WORDS = {
    "password": 3.0, "passwd": 3.0, "passphrase": 3.0, "pwd": 2.5, "pass": 2.0, "secret": 3.0, "token": 2.5,
    "credential": 2.5, "credentials": 2.5, "apikey": 3.0, "private": 1.5, "key": 1.5, "api": 1.0, "access": 1.0,
    "auth": 1.5, "signing": 1.5, "encryption": 1.5, "bearer": 2.0,
}


class Finding(NamedTuple):
    """A secret from ``start`` to ``end``; its value starts at ``value_start``.

    An assignment pattern that met only a declared type has no value: it starts at ``end``.
    """

    kind: str
    start: int
    end: int
    value_start: int


def name_sensitivity(name: str) -> float:
    return sum(SENSITIVE_WORDS.get(word.lower(), 0.0) for word in _NAME_WORDS.findall(name))


def randomness(literal: str) -> float:
    """Bits per character, plus half a point for each kind of character present."""
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    kinds = sum(any(test(c) for c in literal) for test in (str.islower, str.isupper, str.isdigit))
    return entropy + 0.5 * kinds


def _names(match: re.Match) -> list[str]:
    """The names a pair declares; of two words either may be the name, the other its type."""
    words = [match["name"], match["second"]]
    if words[1] is None:
        return words[:1]
    return [word for word in words if word.lower() not in _NO_NAMES] or words[1:]


def _closing_brackets(text: str) -> dict[int, int]:
    """Where each square or angle bracket that opens in ``text`` closes on its line."""
    closes, opened = {}, {"[": [], "<": []}
    for match in _BRACKETS.finditer(text):
        at, bracket = match.start(), match[0]
        if bracket == "\n":
            opened = {"[": [], "<": []}
        elif bracket in opened:
            opened[bracket].append(at)
        elif opened["[" if bracket == "]" else "<"]:
            closes[opened["[" if bracket == "]" else "<"].pop()] = at
    return closes


class _Lexer:
    """Reads the name-literal pairs of a text from left to right."""

    def __init__(self, text: str):
        self.text = text
        self.closes: dict[int, int] | None = None

    def _type_end(self, at: int) -> int | None:
        """The end of a declared type that starts at ``at``, whatever is nested in its brackets."""
        while match := _TYPE_NAME.match(self.text, at):
            at = match.end()
            while self.text[at:at + 1] in ("[", "<"):
                if self.closes is None:
                    self.closes = _closing_brackets(self.text)
                if at not in self.closes:
                    return None
                at = self.closes[at] + 1
            at = _TYPE_SUFFIX.match(self.text, at).end()
            joint = _TYPE_JOINT.match(self.text, at)
            if not joint:
                return at
            at = joint.end()
        return None

    def pairs(self) -> Iterator[tuple[re.Match, re.Match, tuple[int, int] | None]]:
        """Each declaration with its literal and the span of its type, if it has one after a colon."""
        at = 0
        while declared := _DECLARED.search(self.text, at):
            at = declared.end()
            literal = span = None
            if declared["operator"] == ":" and not declared["second"]:
                end = self._type_end(at)
                assigned = _TYPE_END.match(self.text, end) if end else None
                literal = _LITERAL.match(self.text, assigned.end()) if assigned else None
                span = (at, end) if literal else None
            if not literal and not declared["mark"]:
                literal = _LITERAL.match(self.text, at)
            if literal:
                at = literal.end()
                yield declared, literal, span


def _literals(text: str, min_score: float, min_length: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Spans of literals that reach a sensitive name, directly or through other names, and
    spans of declared types."""
    constants: dict[str, tuple[str, tuple[int, int], bool]] = {}
    scores: dict[tuple[int, int], float] = {}

    def score(value: str, span: tuple[int, int]) -> float:
        """How random a literal looks; below every limit if it can't be a secret."""
        if span not in scores:
            possible = len(value) >= min_length and " " not in value and not _PLACEHOLDER.match(value)
            scores[span] = randomness(value) if possible else -math.inf
        return scores[span]

    found, types = set(), []
    for match, literal, declared_type in _Lexer(text).pairs():
        group = literal.lastgroup
        value, span, bare = literal[group], literal.span(group), group == "bare"
        if bare and value in constants and _NAME.fullmatch(value):
            value, span, bare = constants[value]
        if declared_type:
            types.append(declared_type)
        declared = declared_type or match["second"] is not None
        for name in _names(match):
            constants[name] = (value, span, bare)
            sensitivity = name_sensitivity(name)
            if sensitivity > 0 and sensitivity + score(value, span) >= min_score:
                found.add(span)
            elif declared and not bare:  # what the fixed pattern finds where no type is between
                assigned = _ASSIGN.search(f'{name}="{value[:_ASSIGNED_LENGTH]}')
                if assigned and len(assigned[2]) >= _ASSIGNED_LENGTH:
                    found.add(span)
    return sorted(found), types


def _apart(spans: list[tuple[int, int]], others: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``spans`` that overlap none of ``others``."""
    others = sorted(others)
    reach = list(accumulate((end for _, end in others), max))
    return [(start, end) for start, end in spans
            if not (before := bisect_left(others, (end,))) or reach[before - 1] <= start]


def find_secrets(text: str | None, min_score: float = 6.5, min_length: int = 8) -> list[Finding]:
    """Findings ordered by start, then by kind in the order of ``KINDS``."""
    if not text:
        return []
    found = [Finding("assign", m.start(), m.end(), m.start(2)) for m in _ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= _ASSIGNED_LENGTH]
    found += [Finding("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [Finding("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        literals, types = _literals(text, min_score, min_length)
        if types:  # in text order, none within another
            def in_type(at: int) -> bool:
                before = bisect_right(types, (at, math.inf))
                return before > 0 and at < types[before - 1][1]

            found = [f._replace(value_start=f.end) if in_type(f.value_start) else f for f in found]
        found += [Finding("literal", start, end, start)
                  for start, end in _apart(literals, [(f.value_start, f.end) for f in found])]
    return sorted(found, key=lambda f: (f.start, KINDS.index(f.kind)))


def redact(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every secret value replaced by ``mask``; names stay readable."""
    if not text:
        return text
    parts, done = [], 0
    for finding in sorted(find_secrets(text), key=lambda f: f.value_start):
        if finding.value_start == finding.end:
            continue
        if finding.value_start >= done:
            parts += [text[done:finding.value_start], mask]
        done = max(done, finding.end)
    return "".join([*parts, text[done:]])


def secrets(text: Column | str) -> Column:
    """The findings of each text as an array of structs."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int, value_start: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[f._asdict() for f in find_secrets(value)] for value in texts], dtype=object)

    return scan(text)


def redacted(text: Column | str) -> Column:
    """Each text with its secret values masked."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(value) for value in texts], dtype=object)

    return mask(text)
