"""Secret scanning with a trigram index.

A regular expression can only match a text that holds certain trigrams. For
each rule these are derived from the pattern as a Boolean query (all of these
groups, in each group any of these). Texts arrive in batches; each batch gets
an inverted index from trigram to texts, the postings are intersected and
united as the query says, and only the texts that remain are searched with the
pattern itself. A rule whose pattern demands no trigram searches every text.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import product
from re import _constants as op
from re import _parser as patterns
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.llm.common import ASCII_UPPER

_LOWER = bytes.maketrans(ASCII_UPPER.encode(), ASCII_UPPER.lower().encode())
#: Alternative strings followed side by side while a pattern is read.
_WIDTH = 64


class Rule(NamedTuple):
    """A match counts when the group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: A private key from its first line to its END line: header fields, then runs
#: of base64, long or filling the rest of a line. Line breaks may be written out
#: as in JSON, and lines quoted as in source code. Without END, the last such run
#: ends it.
_KEY_GAP = r"""(?:\\[nrt]|[\s\\"'+>|#*,;])"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"(?:{_KEY_GAP}*+(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\n\\]*+)*+"
    rf"""(?:{_KEY_GAP}++(?:[A-Za-z0-9+/=]{{16,}}+|[A-Za-z0-9+/=]++(?=[\x20\t\r"'+,;]*(?:[\n\\]|-----END|\Z))))*+"""
    rf"(?:{_KEY_GAP}*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----)?"
)

#: Spans that start together are listed in this order.
DEFAULT_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("forge_token", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"(?:sk|rk)_live_[A-Za-z0-9]{16,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,15}://[^\s/:@]*:[^\s/@]{4,}@[A-Za-z0-9.-]+"),
)

Query = list[frozenset[bytes]]  # all of the groups; of each group, any trigram


@cache
def trigram_query(pattern: str) -> Query:
    """The trigrams (of the lower-cased UTF-8 bytes) that every match holds."""
    groups: Query = []

    def close(strings: set[str]) -> None:
        """No more is known of what follows: each string's trigrams are due."""
        grams = [{b[i : i + 3] for i in range(len(b) - 2)} for b in (s.lower().encode() for s in strings)]
        if all(grams):
            groups.extend({frozenset(c) for c in zip(*map(sorted, grams))} if len(grams) > 1 else {frozenset([g]) for g in grams[0]})

    def read(items, strings: set[str]) -> set[str]:
        """Extend the strings that may end here; a part that can be anything
        closes them and starts anew."""
        for kind, value in items:
            ends: set[str] | None = None
            if kind is op.LITERAL:
                ends = {chr(value)}
            elif kind is op.AT:
                ends = {""}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                ends = {chr(v) for _, v in value}
            elif kind is op.SUBPATTERN:
                ends = plain(value[3])
                if ends is None:
                    strings = read(value[3], strings)
                    continue
            elif kind is op.BRANCH:
                options = [plain(o) for o in value[1]]
                ends = set().union(*options) if all(o is not None for o in options) else None
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1) and (once := plain(value[2])) is not None:
                ends = once | {""}
            if ends is None or len(strings) * len(ends) > _WIDTH:
                close(strings)
                strings = ends if ends is not None and len(ends) <= _WIDTH else {""}
            else:
                strings = {a + b for a, b in product(strings, ends)}
        return strings

    def plain(items) -> set[str] | None:
        """All strings that the part matches, when they are few."""
        before = len(groups)
        strings = {""}
        for item in items:
            more = read([item], {"\0"})
            if len(groups) > before or any(not s.startswith("\0") for s in more):
                del groups[before:]
                return None
            strings = {a + b[1:] for a, b in product(strings, more)}
            if len(strings) > _WIDTH:
                return None
        return strings

    close(read(patterns.parse(pattern), {""}))
    return groups


class TrigramIndex:
    """Postings of the trigrams ``wanted`` over a batch of texts."""

    def __init__(self, texts: list[str], wanted: frozenset[bytes]):
        codes = {int.from_bytes(t, "big"): t for t in wanted}
        due = np.zeros(1 << 24, bool)
        due[list(codes)] = True
        self._texts = len(texts)
        self._postings: dict[bytes, set[int]] = {t: set() for t in wanted}
        for i, text in enumerate(texts):
            b = np.frombuffer(text.encode("utf-8", "replace").translate(_LOWER), np.uint8).astype(np.int32)
            if len(b) > 2:
                grams = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
                for code in set(grams[due[grams]].tolist()):
                    self._postings[codes[code]].add(i)

    def candidates(self, query: Query) -> list[int]:
        found = set(range(self._texts))
        for group in query:
            found &= set().union(*(self._postings[t] for t in group))
        return sorted(found)


def _search(texts: list[str], rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """For each text the spans of its secrets: start, number of the rule, end."""
    queries = [trigram_query(r.pattern) for r in rules]
    index = TrigramIndex(texts, frozenset(t for q in queries for group in q for t in group))
    spans: list[list] = [[] for _ in texts]
    for order, (rule, query) in enumerate(zip(rules, queries)):
        pattern = re.compile(rule.pattern, re.ASCII)
        for i in index.candidates(query):
            for m in pattern.finditer(texts[i]):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    spans[i].append((m.start(), order, m.end()))
    return [sorted(found) for found in spans]


def find_secrets(text: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """For each text an array of ``(kind, start, end)``: its secrets by start,
    then by the rules' order. Positions count characters from 0; the end is
    exclusive. Matches of one rule don't overlap. Null counts as empty."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pd.Series) -> pd.Series:
        found = _search(texts.tolist(), rules)
        return pd.Series([[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in spans] for spans in found], dtype=object)

    return scan(F.coalesce(text, F.lit("")))


def without(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """``text`` with its spans replaced; those that overlap count as one."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(text: Column, rules: tuple[Rule, ...] = DEFAULT_RULES, mark: str = "[secret]") -> Column:
    """A struct for each text: ``text`` with every secret replaced by ``mark``,
    and ``found``, the number of secrets. Null stays null, with none found."""

    @F.pandas_udf("text string, found int")
    def clean(texts: pd.Series) -> pd.DataFrame:
        given = texts.tolist()
        found = _search(given, rules)
        return pd.DataFrame({"text": [without(t, s, mark) if s else t for t, s in zip(given, found)], "found": [len(s) for s in found]})

    none = F.struct(text.alias("text"), F.lit(0).alias("found"))
    return F.when(text.isNull(), none).otherwise(clean(F.coalesce(text, F.lit(""))))
