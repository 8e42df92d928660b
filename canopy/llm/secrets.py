"""Finding secrets with a trigram index in front of the patterns.

Each pattern is turned into a Boolean query over the three-character strings
that any match must contain. For every block of documents an inverted index
lists, for each trigram that some query asks for, the documents that hold it.
Intersecting and uniting these lists gives the documents worth searching; the
pattern itself then decides. A pattern without any such trigram searches all
documents. Blocks are indexed where they are read, so nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.rows import annotate

#: A query is True (anything matches), a trigram, or ("and" | "or", queries).
Query = bool | str | tuple


@dataclass(frozen=True)
class Rule:
    """``kind`` of secret, its ``pattern``, and the least length of the part that
    ``group`` captures (0: the whole match)."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
#: Formats that issuers publish, and private key headers.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES

_MOST_STRINGS = 64


def _join(kind: str, parts: Iterable[Query]) -> Query:
    parts = list(dict.fromkeys(parts))
    if kind == "or" and True in parts:
        return True
    parts = [p for p in parts if p is not True]
    return True if not parts else parts[0] if len(parts) == 1 else (kind, *parts)


def _needs(strings: set[str]) -> Query:
    """The query that holds if one of ``strings`` occurs."""
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2)]) if s.isascii() else True for s in sorted(strings)])


def _sequence(items) -> tuple[set[str] | None, Query]:
    """The few strings that ``items`` match, or None if there are many, and a
    query that every match satisfies besides."""
    run, exact, found = {""}, True, []
    for item in items:
        strings, query = _item(item)
        found.append(query)
        if strings is not None and len(run) * len(strings) <= _MOST_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        found.append(_needs(run))
        run, exact = strings if strings is not None else {""}, False
    if not exact:
        found.append(_needs(run))
    return (run if exact else None), _join("and", found)


def _item(item) -> tuple[set[str] | None, Query]:
    op, value = item
    if op is codes.LITERAL:
        return {chr(value).lower()}, True
    if op is codes.IN and all(o is codes.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}, True
    if op is codes.SUBPATTERN:
        return _sequence(value[-1])
    if op is codes.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*[strings for strings, _ in parts]), _join("or", [q for _, q in parts])
        return None, _join("or", [_join("and", [q, True if s is None else _needs(s)]) for s, q in parts])
    if op in (codes.MAX_REPEAT, codes.MIN_REPEAT):
        low, high, inner = value
        strings, query = _sequence(inner)
        if (low, high) == (0, 1) and strings is not None:
            return strings | {""}, True
        return None, True if low == 0 else _join("and", [query, True if strings is None else _needs(strings)])
    if op is codes.AT:
        return {""}, True
    return None, True


def trigram_query(pattern: str) -> Query:
    """What every match of ``pattern`` contains, in lower case."""
    strings, query = _sequence(parser.parse(pattern))
    return _join("and", [query, True if strings is None else _needs(strings)])


def trigrams(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*[trigrams(q) for q in query[1:]])
    return set() if query is True else {query}


def _code(gram: bytes) -> int:
    return gram[0] << 16 | gram[1] << 8 | gram[2]


class TrigramIndex:
    """For one block of texts, the texts that hold each of the ``wanted`` trigrams."""

    def __init__(self, texts: list[str | None], wanted: set[str]):
        data = [(t or "").encode().lower() + b"\x00\x00" for t in texts]
        self.everything = np.arange(len(texts))
        self.postings = {w: self.everything[:0] for w in wanted}
        ends = np.cumsum(np.fromiter(map(len, data), np.int64, len(data)))
        buffer = np.frombuffer(b"".join(data), np.uint8)
        if not wanted or len(buffer) < 3:
            return
        table = _table(frozenset(wanted))
        grams = buffer[:-2].astype(np.int32) << 16
        grams |= buffer[1:-1].astype(np.int32) << 8
        grams |= buffer[2:]
        hits = np.flatnonzero(table[grams])
        grams, owner = grams[hits], np.searchsorted(ends, hits, "right")
        for w in wanted:
            self.postings[w] = np.unique(owner[grams == _code(w.encode())])

    def candidates(self, query: Query) -> np.ndarray:
        if query is True:
            return self.everything
        if isinstance(query, str):
            return self.postings[query]
        found = [self.candidates(q) for q in query[1:]]
        out = found[0]
        for other in found[1:]:
            out = np.intersect1d(out, other) if query[0] == "and" else np.union1d(out, other)
        return out


_TABLES: dict[frozenset[str], np.ndarray] = {}


def _table(wanted: frozenset[str]) -> np.ndarray:
    if wanted not in _TABLES:
        table = np.zeros(1 << 24, bool)
        table[[_code(w.encode()) for w in wanted]] = True
        _TABLES.clear()
        _TABLES[wanted] = table
    return _TABLES[wanted]


def find_secrets(texts: list[str | None], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """For each text (start, rule number, end) of its secrets in code points, sorted."""
    queries = [trigram_query(r.pattern) for r in rules]
    index = TrigramIndex(texts, set().union(*map(trigrams, queries)) if queries else set())
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for number, (rule, query) in enumerate(zip(rules, queries)):
        search = re.compile(rule.pattern).finditer
        for i in index.candidates(query).tolist():
            found[i] += [(m.start(), number, m.end()) for m in search(texts[i] or "")
                         if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [sorted(f) for f in found]


def describe(spans: list[tuple[int, int, int]], rules: tuple[Rule, ...] = RULES) -> str:
    return ",".join(f"{rules[k].kind}:{start}:{end}" for start, k, end in spans)


def redact(text: str | None, spans: list[tuple[int, int, int]], mark: str = "[redacted]") -> str | None:
    """``text`` with every secret replaced by ``mark``; overlapping ones by one mark."""
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


_FIELDS = T.StructType([*[T.StructField(f"n_{r.kind}", T.LongType()) for r in BASE_RULES],
                        T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])


def scan_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (the ``keep`` columns), counts of the base kinds, and all spans.

    One row for each row of ``docs``. A null text counts as empty; texts
    without secrets have counts of 0 and an empty ``spans``. ``base_sha256``
    is the digest of the spans of the base kinds alone.
    """
    base = len(BASE_RULES)

    def scan(texts: list[str | None]) -> list[list]:
        found = find_secrets(texts)
        own = [[s for s in spans if s[1] < base] for spans in found]
        return [*[[sum(s[1] == k for s in spans) for spans in own] for k in range(base)],
                [hashlib.sha256(describe(spans).encode()).hexdigest() for spans in own],
                [describe(spans) for spans in found]]

    return annotate(docs, keep, ["text"], scan, _FIELDS)


def remove_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the same rows and columns, secrets in ``text`` replaced, and
    ``n_chars``, where there is such a column, counted again for changed texts."""
    def clean(texts: list[str | None]) -> list[list]:
        return [[redact(t, s) for t, s in zip(texts, find_secrets(texts))]]

    rest = [c for c in docs.columns if c != "text"]
    made = annotate(docs, rest, ["text"], clean, T.StructType([T.StructField("text", T.StringType())]))
    columns = {c: F.col(f"row.`{c}`") for c in rest} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), columns["n_chars"])
    return made.select(*[columns[c].alias(c) for c in docs.columns])
