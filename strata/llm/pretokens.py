"""Pre-tokens of byte-level tokenizers, and values kept for those seen before.

A byte-level tokenizer first cuts a text into short pieces and then encodes each
piece by itself, so the value of a piece (its ids, or their number) can be
looked up once it is known.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable
from functools import cache

#: Characters a worker keeps in one memory of piece values before starting anew.
KEPT_CHARACTERS = 12_000_000


def _class(group: str) -> str:
    """Ranges of all characters whose general category starts with ``group``."""
    ranges, first = [], None
    for c in range(sys.maxunicode + 2):
        inside = c <= sys.maxunicode and unicodedata.category(chr(c)).startswith(group)
        if inside and first is None:
            first = c
        elif not inside and first is not None:
            ranges.append(f"\\U{first:08x}-\\U{c - 1:08x}")
            first = None
    return "".join(ranges)


def _split(letters: str, numbers: str, others: str, white: str, visible: str) -> re.Pattern:
    """The published split of byte-level vocabularies: contractions, letters, numbers, others, white space."""
    return re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?{letters}+| ?{numbers}+| ?{others}+|{white}+(?!{visible})|{white}+")


@cache
def split_patterns() -> tuple[re.Pattern, re.Pattern, re.Pattern]:
    """The split for any text, a faster one, and what a text for the faster one must not hold.

    Python's own classes differ from Unicode's in numbers that aren't decimal
    digits, which begin at U+0900 but for six in Latin-1, and in four control
    characters.
    """
    letters, numbers = _class("L"), _class("N")
    white = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    exact = _split(f"[{letters}]", f"[{numbers}]", f"[^{white}{letters}{numbers}]", f"[{white}]", f"[^{white}]")
    return exact, _split(r"[^\W\d_]", r"\d", r"(?:[^\s\w]|_)", r"\s", r"\S"), re.compile("[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0900-\U0010ffff]")


def special_pattern(tokenizer_json: str) -> re.Pattern | None:
    """Matches the strings that the tokenizer takes out of a text before cutting it."""
    strings = sorted((t["content"] for t in json.loads(tokenizer_json)["added_tokens"]), key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, strings)) + ")") if strings else None


def pieces(text: str, special: re.Pattern | None) -> list[str]:
    """The text's pieces in order; special strings are pieces of their own."""
    exact, fast, unlike = split_patterns()
    find = (exact if unlike.search(text) else fast).findall
    if special is None or not special.search(text):
        return find(text)
    out = []
    for i, part in enumerate(special.split(text)):
        out += [part] if i % 2 else find(part)
    return out


class Known(dict):
    """Numbers known for pieces; unknown pieces count 0 and are remembered in ``new``."""

    def __init__(self) -> None:
        self.new: list[str] = []
        self.room = KEPT_CHARACTERS

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        return 0

    def sums(self, texts: list[list[str]], compute: Callable[[list[str]], list[int]]) -> list[int]:
        """Sum of each text's numbers; ``compute`` gives those of unknown pieces, many at a time."""
        if self.room < 0:
            self.clear()
            self.room = KEPT_CHARACTERS
        out, ends = [], []
        for text in texts:
            out.append(sum(map(self.__getitem__, text)))
            ends.append(len(self.new))
        if self.new:
            learned = list(dict.fromkeys(self.new))
            self.update(zip(learned, compute(learned), strict=True))
            self.room -= sum(map(len, learned)) + 4 * len(learned)
            for i, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
                out[i] += sum(map(self.__getitem__, self.new[a:b]))
            self.new.clear()
        return out


def runs(texts: list[str | None], characters: int = 1 << 18) -> Iterable[list[str]]:
    """The texts in groups of about that many characters; null is empty."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group
