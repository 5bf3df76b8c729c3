"""Words of many texts at once, as flat numpy arrays.

An Arrow text column is one long byte buffer with offsets.  These helpers find
the words of a whole batch in a few array passes and give each word a 64-bit
hash, so tasks that compare word sequences never build Python strings for them.
A batch is cut into runs of whole documents of about ``RUN_BYTES`` each, which
keeps the working memory at a small multiple of the longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 19

#: Bytes of UTF-8 text that belong to words, for the two word rules in use.
#: Letters and digits of ASCII and every other character outside ASCII.
LETTERS_AND_DIGITS = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])
#: Everything but the space and the ASCII control characters from tab to carriage return.
NOT_WHITE_SPACE = np.array([c != 0x20 and not 0x09 <= c <= 0x0D for c in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_CASELESS_VALUES = BYTE_VALUES[LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 2)
_DOWN = _UP


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept between calls."""
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
    return _UP, _DOWN


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of documents ``first_doc`` up to ``first_doc + len(bounds) - 1``."""

    first_doc: int
    data: np.ndarray  #: the documents' bytes
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    hashes: np.ndarray  #: of each word, ASCII letters in lower case
    bounds: np.ndarray  #: words of document i: bounds[i] to bounds[i + 1]

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def text(self, first: int, last: int) -> str:
        """Words first to last - 1 in lower case with single spaces."""
        parts = (LOWER[self.data[s:e]].tobytes() for s, e in zip(self.starts[first:last], self.ends[first:last], strict=True))
        return b" ".join(parts).decode("utf-8", "replace")


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def runs_of_documents(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First document, bytes and offsets of successive runs of whole documents."""
    if not len(column):
        return
    data, offsets = text_buffer(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hash of every span of bytes; equal content has equal hashes wherever it stands."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(column: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """The words of a text column, run by run."""
    for first, data, offsets in runs_of_documents(column):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = word_bytes[data]
        begins, stops = inside.copy(), ~inside
        begins[1:] &= stops[:-1]
        at = offsets[:-1]
        begins[at] = inside[at]  # a word ends with its document
        starts = np.flatnonzero(begins)
        stops[at] = True
        # the first stop after a start ends it; a start that is itself a document's first byte doesn't stop it
        stop_at = np.flatnonzero(stops)
        ends = stop_at[np.searchsorted(stop_at, starts, "right")]
        hashes = span_hashes(data, starts, ends, _CASELESS_VALUES)
        yield Words(first, data, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``width`` words from each word on, and whether they lie in one document."""
    h, n = found.hashes, len(found.hashes)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out[: max(0, n - k)] = (out[: max(0, n - k)] + h[k:]) * np.uint64(_BASE)
    whole = np.arange(n) + width <= np.repeat(found.bounds[1:], np.diff(found.bounds))
    return mix(out + np.uint64(width)), whole
