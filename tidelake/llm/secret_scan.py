"""Secrets in texts: known formats, and literals assigned to sensitive names.

Formats with a fixed look are found by pattern. Beyond them, the text is read as source
code or configuration: names and the literals assigned to them, with names that are later
assigned to other names. A literal counts as a secret when a name it reaches is sensitive
and the literal itself looks random enough.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{24,}")   # a run of 24 or more is found whole, from its first digit

# A type between a name and its literal: str, Optional[str], string | null, String?, &'static str. What is in
# brackets may hold anything but a further declaration. All loops are possessive and no two of them can start
# in one run of word characters, so the time grows with the text, however long names and types are.
_TYPE = r"""&?(?:'\w++\x20)?[A-Za-z_][\w.:]*+(?:[<\[](?:[^=:\n"`{]|::|\{[^{}=\n"`]*+\})*+)?[?!]?"""
_TYPED = rf"""[?!]?[\x20\t]*+:[\x20\t]*+(?P<type>{_TYPE}(?:\x20?[|&]\x20?{_TYPE})*+)(?=[\x20\t]*+=[\x20\t]*+["'`]|(?:[\x20\t]++|(?<=[\x20\t]))=[\x20\t]+[A-Za-z_])"""
# name = "literal", "name": 'literal', NAME=literal, name = other.name, name: type = "literal"
_PAIR = re.compile(rf"""(?<![\w.-])[0-9.-]*+(?P<name>[A-Za-z_][\w.-]*+)(?:{_TYPED}|["']?)[\x20\t]*+(?::=|=>|[:=])[\x20\t]*+"""
                   r"""(?:(?P<quote>["'`])(?P<text>[^"'`\n]*+)(?P=quote)|(?P<other>[A-Za-z_][\w.]*+)(?![\w/+=-])|(?P<bare>[^\s"'`,;(){}\[\]]++))""",
                   re.ASCII)
# How strongly a part of a name says that its value is secret.
NAME_WEIGHTS = {
    "password": 3.0, "passwd": 3.0, "pwd": 3.0, "passphrase": 3.0, "secret": 3.0, "credential": 3.0,
    "credentials": 3.0, "token": 2.5, "apikey": 3.0, "auth": 1.5, "private": 1.5, "access": 1.0, "key": 1.0,
    "signature": 1.0, "salt": 1.0, "session": 1.0, "cookie": 1.0,
    "public": -2.0, "example": -2.0, "name": -1.0, "url": -1.0, "file": -1.0, "path": -1.0, "id": -0.5,
}
_API_KEY = re.compile("api[_-]?key", re.IGNORECASE)   # one part, however it is written
MIN_LITERAL_CHARS, MIN_SCORE = 8, 4.0


def _name_score(name: str) -> float:
    parts = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", _API_KEY.sub("apikey", name))
    return sum(NAME_WEIGHTS.get(part.lower(), 0.0) for part in parts)


def _randomness(literal: str) -> float:
    """Bits per character of the literal's own letter frequencies."""
    return -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    literals: dict[str, tuple[int, int]] = {}   # what each name holds at this point of the text
    scores: dict[tuple[int, int], float] = {}
    for pair in _PAIR.finditer(text):
        name = pair["name"]
        if pair["other"] and pair["other"] in literals:
            span = literals[pair["other"]]
        else:
            span = pair.span("text" if pair["quote"] else "other" if pair["other"] else "bare")
        literals[name] = span
        # What looks like a type may be the name itself, as in ``else: password = "literal"``.
        scores[span] = max(scores.get(span, 0.0), _name_score(name), _name_score(pair["type"] or ""))
    return sorted((start, end) for (start, end), score in scores.items()
                  if score > 0 and end - start >= MIN_LITERAL_CHARS and " " not in text[start:end]
                  and score + _randomness(text[start:end]) - 1 >= MIN_SCORE)


def base_secrets(text: str) -> list[tuple[int, int, str]]:
    """Matches of the fixed formats as start, end and kind, by start."""
    found = [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), 1) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda f: (f[0], f[2]))]


def _covered(start: int, end: int, base: list[tuple[int, int, str]]) -> bool:
    """Whether spans in order of their start leave nothing of a stretch of text."""
    for base_start, base_end, _ in base:
        if base_start <= start < base_end:
            start = base_end
    return start >= end


def _spell(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the secrets in its text.

    Spans count code points, end exclusive, and are written ``kind:start:end`` in order of
    their start. Kind ``literal`` is a literal assigned to a sensitive name that fixed formats
    do not cover, or only in part. A null or empty text has none. Each row is read by itself, so repeated
    rows, null ids and other columns change nothing; an empty table gives an empty result.

    Returns ``<id_col>, n_assign, n_access, n_hex, n_literal (long), base_sha256, spans (string)``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                base = base_secrets(text or "")
                more = [(start, end, "literal") for start, end in assigned_secrets(text or "")
                        if not _covered(start, end, base)]
                counts = Counter(kind for _, _, kind in base)
                rows.append((counts["assign"], counts["access"], counts["hex"], len(more),
                             hashlib.sha256(_spell(base).encode()).hexdigest(),
                             _spell(sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2]))))))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["id", "n_assign", "n_access", "n_hex", "n_literal", "base_sha256", "spans"])

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        scan, f"id {id_type}, n_assign long, n_access long, n_hex long, n_literal long, "
              "base_sha256 string, spans string")
    return found.withColumnRenamed("id", id_col)
