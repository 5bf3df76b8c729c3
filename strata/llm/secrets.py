"""Credentials in documents, and weak candidates linked by the parts around them.

Values assigned to a telling name, access identifiers and long hexadecimal
strings are secrets by themselves.  A long random-looking string is only a weak
candidate.  It is reported if a complementary part of a credential, an access
identifier or the address of a service, lies in its scope: an interval join of
the candidates, widened by ``SCOPE`` characters, with the other parts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

SCOPE = 200  #: characters before and after a candidate
KINDS = ("assign", "access", "hex", "linked")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_NAMES = ("passw", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(r"""AKIA[A-Z0-9]{16,}|\b(?:client|account|user|key)_?id["']?\x20*[:=]\x20*["']?[\w.@-]{4,}""", re.IGNORECASE | re.ASCII)
_ENDPOINT = re.compile(r"\b[a-z][a-z0-9+.-]{0,30}://[^\s\"'<>]+", re.ASCII)
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the secrets that need no other part."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return spans + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def _random_looking(value: str) -> bool:
    """Capitals, small letters and digits mixed, with few repeats."""
    classes = (str.isupper, str.islower, str.isdigit)
    return all(any(map(test, value)) for test in classes) and len(set(value)) >= 16


def linked_spans(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Weak candidates outside ``found`` that have a complementary part in scope."""
    if "://" not in text and "AKIA" not in text and "id" not in text.lower():
        return []
    parts = sorted(m.span() for pattern in (_IDENTIFIER, _ENDPOINT) for m in pattern.finditer(text))
    if not parts:
        return []
    starts, known = [a for a, _ in parts], sorted(found)
    known_starts, spans = [a for a, _, _ in known], []
    longest, longest_known = (max((b - a for a, b, *_ in x), default=0) for x in (parts, known))

    def meets(start: int, end: int, intervals: list, begins: list[int], reach: int) -> Iterator[tuple]:
        """Intervals that overlap start to end; none is longer than ``reach``."""
        at = bisect_left(begins, start - reach)
        while at < len(begins) and begins[at] < end:
            if intervals[at][1] > start:
                yield intervals[at]
            at += 1

    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        if not _random_looking(m[0]) or any(meets(start, end, known, known_starts, longest_known)):
            continue
        near = meets(start - SCOPE, end + SCOPE, parts, starts, longest)
        if any(b <= start or a >= end for a, b in near):
            spans.append((start, end, "linked"))
    return spans


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, ends, kinds, offsets = [], [], [], [0]
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = base_spans(text)
            spans += linked_spans(text, spans)
            for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))):
                starts.append(start)
                ends.append(end)
                kinds.append(kind)
            offsets.append(len(starts))
        spans = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["kind", "start", "end"])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)], ["id", "spans"])


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` of each row: kind, start and end of every secret.

    Positions count characters from 0; the end is exclusive.  Spans are sorted
    by start and then by kind in the order of ``KINDS``.  Null and empty texts
    have none; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_scan, f"id {id_type}, spans array<struct<kind: string, start: long, end: long>>")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets of each kind and where they stand."""
    base = F.filter("spans", lambda s: s["kind"] != "linked")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return secret_spans(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"),
        *map(count, KINDS),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
