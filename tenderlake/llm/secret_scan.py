"""Secret scan with multipart credential linking.

Three kinds of span stand on their own: ``assign`` (a value assigned to a name such as password),
``access`` (a cloud access identifier) and ``hex`` (a long run of hex digits). Three weak kinds are
common in harmless text and count only together: ``login`` (a user name or client id), ``key`` (a long
token of mixed characters) and ``endpoint`` (an address). An interval join within each document's
scopes, ``SCOPE_CHARS`` around a part, reports a login where a secret is near, a key where an
identifier is near, and an endpoint where both are.

The join is by sorted interval edges, so a document with very many parts costs n log n; documents never
meet each other and nothing is shuffled. Null and empty texts have no spans; repeated rows are each
scanned.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.common import map_batches, merged, read
from tenderlake.session import ship_package

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LOGIN = re.compile(r"""\b(?:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""", re.ASCII | re.IGNORECASE)
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[a-z+/_=-]*[A-Z0-9])[A-Za-z0-9+/_=-]{32,}")
ENDPOINT = re.compile(r"""(?<=://)[^\s"'<>/]+""")

BASE, WEAK = ("assign", "access", "hex"), ("login", "key", "endpoint")
SCOPE_CHARS = 500
MIN_ASSIGNED = 6
REDACTED = "[REDACTED]"

Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """(start, end, kind) of the strong kinds, by start, then kind as listed."""
    found = [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    return sorted(found, key=lambda s: (s[0], s[2]))


def mixed_token(token: str) -> bool:
    return any(c.isdigit() for c in token) and any(c.isupper() for c in token) and any(c.islower() for c in token)


def near(part: Span, others: list[Span], scope: int) -> bool:
    """Whether one of ``others`` (by start), lying apart from ``part``, begins within its scope."""
    for k in range(bisect_left(others, (part[0] - scope,)), len(others)):
        if others[k][0] > part[1] + scope:
            return False
        if others[k][1] <= part[0] or others[k][0] >= part[1]:
            return True
    return False


def touches(start: int, end: int, spans: list[Span]) -> bool:
    """Whether one of ``spans``, sorted and apart from each other, shares a place with the interval."""
    k = bisect_left(spans, (end,)) - 1
    return k >= 0 and spans[k][1] > start


def linked_spans(text: str, base: list[Span], scope: int = SCOPE_CHARS) -> list[Span]:
    """The weak parts that complete a credential with parts of another kind nearby."""
    assigned = ":" in text or "=" in text
    logins = [(m.start(), m.end(), 3) for m in LOGIN.finditer(text)] if assigned else []
    access = [s for s in base if s[2] == 1]
    if not (logins or access):
        return []
    keys = [(m.start(), m.end(), 4) for m in KEY.finditer(text) if mixed_token(m[0]) and not touches(m.start(), m.end(), access)]
    identifiers = sorted(logins + access)
    secrets = sorted([s for s in base if s[2] != 1] + keys)
    out = [s for s in logins if near(s, secrets, scope)] + [s for s in keys if near(s, identifiers, scope)]
    if assigned and secrets:
        out += [s for m in ENDPOINT.finditer(text) if near(s := (m.start(), m.end(), 5), secrets, scope) and near(s, identifiers, scope)]
    return out


def named(spans: list[Span]) -> str:
    return ",".join(f"{(*BASE, *WEAK)[kind]}:{start}:{end}" for start, end, kind in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with every reported place replaced by a mark."""
    out, at = [], 0
    for start, end in merged((a, b) for a, b, _ in spans):
        out += [text[at:start], REDACTED]
        at = end
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): spans per base kind, all spans, and the redacted text."""

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            base = base_spans(text or "")
            spans = sorted(base + linked_spans(text or "", base, scope), key=lambda s: (s[0], s[2]))
            counts = [sum(s[2] == k for s in base) for k in range(len(BASE))]
            yield doc_id, *counts, hashlib.sha256(named(base).encode()).hexdigest(), named(spans), redacted(text, spans) if spans else None

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), rows,
                       "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, redacted string")


def redact_secrets(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all rows and columns stay, ``n_chars`` is brought up to date."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for k, text in enumerate(texts):
                if text and (spans := (base := base_spans(text)) + linked_spans(text, base, scope)):
                    texts[k] = redacted(text, spans)
            new = {"text": pa.array(texts, batch.schema.field("text").type)}
            if "n_chars" in batch.schema.names:
                new["n_chars"] = pa.array([None if t is None else len(t) for t in texts], batch.schema.field("n_chars").type)
            yield pa.record_batch([new.get(name, batch.column(k)) for k, name in enumerate(batch.schema.names)], schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets."""
    return scan_secrets(read(spark, folder, "documents")).drop("redacted")
