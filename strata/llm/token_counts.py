"""Token counts of whole texts by rank-synchronous merging in numpy.

A byte-pair vocabulary encodes a piece of text by merging, again and again, the
neighbouring symbols whose pair has the lowest rank.  Here all pieces of a batch
lie in one ragged array, and each round applies every piece's lowest-ranked pair
at once.  What is left of a piece when no pair can merge is its token count.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.pretokens import Known, pieces, runs, special_pattern
from strata.sources.tables import read_table

LIMIT = 512  #: tokens beyond which a document is over the limit of the report
_NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in seen else next(rest)) for b in range(256)]


class Merges:
    """The merge ranks of a byte-level vocabulary as arrays."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.size = max(vocab.values()) + 1
        self.of_byte = np.array([vocab[c] for c in byte_letters()], np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; pairs that never merge rank last."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def count(self, strings: list[str]) -> np.ndarray:
        """Symbols left of each non-empty string once no pair of it merges."""
        data = [s.encode("utf-8", "replace") for s in strings]
        owner = np.repeat(np.arange(len(data)), [len(d) for d in data])
        symbols = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        counts = np.zeros(len(data), np.int64)
        ranks = np.full(len(symbols), _NONE)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            firsts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[firsts, len(symbols)])
            lowest = np.minimum.reduceat(ranks, firsts)
            done = lowest == _NONE
            counts[owner[firsts[done]]] = sizes[done]
            at = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & (ranks != _NONE))
            # in a run of equal symbols pairs overlap: every other one merges, from the left
            place = np.arange(len(at))
            begins = np.r_[True, np.diff(at) != 1][: len(at)]
            at = at[(place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.repeat(~done, sizes)
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            # only pairs that hold a merged symbol have a new rank
            changed = np.union1d(at, at[at > 0] - 1) if len(at) else at
            last = (changed + 1 == len(owner)) | (owner[np.minimum(changed + 1, len(owner) - 1)] != owner[changed]) if len(owner) else changed
            ranks[changed[last]] = _NONE
            changed = changed[~last]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return counts


_KNOWN: dict[int, Known] = {}  #: counts known to this worker, by vocabulary


def _count_tokens(tokenizer_json: str) -> Callable:
    special, merges, name = special_pattern(tokenizer_json), Merges(tokenizer_json), hash(tokenizer_json)

    def compute(new: list[str]) -> list[int]:
        return [1 if special and special.fullmatch(s) else n for s, n in zip(new, merges.count(new).tolist(), strict=True)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _KNOWN.setdefault(name, Known())
        for batch in batches:
            counts = []
            for group in runs(batch.column("text").to_pylist()):
                counts += known.sums([pieces(text, special) for text in group], compute)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    return run


def token_counts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole text.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file.  No
    begin or end tokens are added; strings of special tokens inside a text count
    as one token.  Null and empty texts have none.  Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col).cast("long"), F.lit(0).cast("long")).alias("n_bytes"), F.col(text_col).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_count_tokens(tokenizer_json), f"id {id_type}, n_bytes long, n_tokens long")


def token_report(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``LIMIT`` tokens.

    ``tokenizer`` is the path of the tokenizer file, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        found = token_counts(read_table(spark, root, "documents"), file.read())
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
