"""Secrets in texts, found by regular expressions behind a trigram index.

Each rule's pattern is turned into a Boolean query over trigrams that every match
must contain. A block of texts is indexed once: for each trigram that some rule
asks for, the posting list of rows holding it. Intersecting and uniting postings
gives each rule's candidate rows, and only those are searched with the pattern. A
rule without mandatory trigrams, such as a run of hexadecimal digits, reads all rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.llm.store import table
from skyloom.llm.words import row_blocks, text_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``value`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    value: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    # Runs are maximal, so asking for 24 digits finds the same runs as measuring each of them.
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
# A key runs to its END line or, where that is missing, over header fields and base64 lines, a short last one included.
# Line breaks may be written as \n, and lines may be quoted.
_KEY_BREAK = r"""(?:\s|\\[nr]|[>#|"',])"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_KEY_BREAK}*+[A-Z][A-Za-z-]*+: [^\r\n\\]*+)*+(?:{_KEY_BREAK}*+[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++"
    rf"(?:{_KEY_BREAK}++[A-Za-z0-9+/]++(?:={{1,2}}+|(?=[ \t]*(?:[\r\n\\\"']|\Z))))?)?")
FORMAT_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    # A match begins where its run of scheme characters does, so a long run is read once.
    Rule("login_url", r"(?<![a-z0-9+.-])[0-9+.-]*+[a-z][a-z0-9+.-]*+://[^\s/:@]+:([^\s/:@]+)@", 1, 1),
)
RULES = BASE_RULES + FORMAT_RULES

EVERY = ("and", ())  # the query that all rows meet
_WAYS = 64  # different literal strings followed through one pattern


def _trigrams(text: str) -> tuple:
    return ("and", tuple(dict.fromkeys(text[i:i + 3] for i in range(len(text) - 2))))


def _either(queries: list) -> tuple:
    return EVERY if EVERY in queries else ("or", tuple(dict.fromkeys(queries)))


def _needs(items) -> tuple[set[str] | None, tuple]:
    """The strings a parsed pattern can match, if they are few, and the trigram query of its matches."""
    query: list = []
    strings = {""}

    def close() -> None:
        nonlocal strings
        found = _either([_trigrams(s) for s in strings])
        if found != EVERY:
            query.append(found)
        strings = {""}

    exact = True
    for op, value in items:
        op, few, inner = str(op), None, EVERY
        if op == "LITERAL":
            few = {chr(value).lower()}
        elif op == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            few = {chr(v).lower() for _, v in value}
        elif op == "SUBPATTERN":
            few, inner = _needs(value[-1])
        elif op == "BRANCH":
            ways = [_needs(way) for way in value[1]]
            few = set().union(*(w for w, _ in ways)) if all(w is not None for w, _ in ways) else None
            inner = _either([_either([_trigrams(s) for s in w]) if w is not None else q for w, q in ways])
        elif op in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, body = value
            few, inner = _needs(body)
            if few is not None and most <= 5 and len(few) ** most <= _WAYS:
                few = {"".join(p) for n in range(least, most + 1) for p in product(few, repeat=n)}
            else:
                inner = EVERY if not least else _either([_trigrams(s) for s in few]) if few is not None else inner
                few = None
        if few is not None and len(few) * len(strings) <= _WAYS:
            strings = {a + b for a in strings for b in few}
            continue
        exact = False
        close()
        if few is not None:
            strings = few
        elif inner != EVERY:
            query.append(inner)
    if exact:
        return strings, _either([_trigrams(s) for s in strings])
    close()
    return None, ("and", tuple(query))


def trigram_query(pattern: str) -> tuple:
    """("and" | "or", parts) over lower-case trigrams that each match of ``pattern`` contains."""
    return _needs(re._parser.parse(pattern))[1]


def _asked(query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_asked, query[1]))


class TrigramIndex:
    """Posting lists, as bitmaps over the rows of one block, of the trigrams that some rule asks for."""

    def __init__(self, trigrams: set[str]):
        # Bytes after a trigram's first three would only narrow it; code points above 127 ask for nothing.
        self.number = {t: i for i, t in enumerate(sorted(t for t in trigrams if t.isascii()))}
        self.slot = np.full(1 << 21, -1, np.int16)
        for t, i in self.number.items():
            a, b, c = t.encode()
            self.slot[a | b << 7 | c << 14] = i
        self.lower = np.arange(256, dtype=np.int32)
        self.lower[65:91] += 32
        self.lower[128:] = 0

    def read(self, column: pa.Array) -> None:
        data, offsets = text_bytes(column)
        self.rows = len(column)
        self.postings = np.zeros((len(self.number), self.rows), bool)
        low = self.lower.take(data[offsets[0]:offsets[-1]])
        found = self.slot.take(low[:-2] | low[1:-1] << 7 | low[2:] << 14)
        at = np.flatnonzero(found >= 0)
        row = np.searchsorted(offsets, at + offsets[0], "right") - 1
        inside = at + offsets[0] + 3 <= offsets[row + 1]
        self.postings[found[at[inside]], row[inside]] = True

    def match(self, query) -> np.ndarray:
        """Rows that may match, as a bitmap."""
        if isinstance(query, str):
            return self.postings[self.number[query]] if query in self.number else np.ones(self.rows, bool)
        kind, parts = query
        out = np.full(self.rows, kind == "and")
        for part in parts:
            out = out & self.match(part) if kind == "and" else out | self.match(part)
        return out


class Scanner:
    """Finds the spans of all rules in blocks of texts."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        self.index = TrigramIndex(set().union(*(_asked(q) for _, _, q in self.rules)))

    def spans(self, column: pa.Array) -> list[list[tuple[int, int, str, int, int]]]:
        """For each row (start, end, kind, value start, value end), by start, then in the rules' order."""
        self.index.read(column)
        texts = column.to_pylist()
        found: list[list] = [[] for _ in texts]
        for order, (rule, pattern, query) in enumerate(self.rules):
            for row in np.flatnonzero(self.index.match(query)):
                for m in pattern.finditer(texts[row] or ""):
                    if m.end(rule.value) - m.start(rule.value) >= rule.least:
                        found[row].append((m.start(), order, m.end(), rule.kind, *m.span(rule.value)))
        return [[(start, end, kind, a, b) for start, _, end, kind, a, b in sorted(row)] for row in found]


SPAN = "struct<start:int,end:int,kind:string,value_start:int,value_end:int>"


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(key, spans): the secrets of every row's whole text, in code points, ends exclusive.

    Null and empty texts have no spans. Repeated rows give repeated results; other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    names = ["start", "end", "kind", "value_start", "value_end"]
    item = pa.struct([(n, pa.string() if n == "kind" else pa.int32()) for n in names])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            for part in row_blocks(batch, "text"):
                spans = [[dict(zip(names, s)) for s in row] for row in scanner.spans(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, pa.list_(item))], ["key", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, f"key {kind}, spans array<{SPAN}>").withColumnRenamed("key", key)


def masked(text: str, spans: list[tuple], mask: str) -> str:
    """``text`` with the value of each span, overlapping ones as one, replaced by ``mask``."""
    out, at = [], 0
    for start, end in sorted((a, b) for *_, a, b in spans):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows and columns of ``docs``, with the secret values in ``text`` replaced by ``mask``.

    Texts without secrets, null ones included, come back unchanged.
    """
    at = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            for part in row_blocks(batch, text):
                column = part.column(at)
                texts = [masked(t, s, mask) if s else t for t, s in zip(column.to_pylist(), scanner.spans(column))]
                yield part.set_column(at, part.schema.field(at), pa.array(texts, column.type))

    return docs.mapInArrow(clean, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each base kind, a digest of their places, and all spans."""
    found = find_secrets(table(spark, folder, "documents"))
    base = [r.kind for r in BASE_RULES]
    is_kind = lambda kind: lambda span: span.kind == kind
    places = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", is_kind(k))).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(places(F.filter("spans", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"))
