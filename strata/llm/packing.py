"""Documents packed into sequences of a fixed number of tokens.

Documents longer than a sequence are cut from the end into full sequences, so
only their first piece is shorter.  The shorter pieces, at most one a document,
are dealt at random into groups, and each group is packed by one task: every piece first goes into the fullest
sequence with room for it; then a local search moves pieces between underfull
sequences, one for nothing, one for one or two for one, wherever that increases
the sum of squared fills.  Fuller sequences thus grow at the expense of emptier
ones until those are empty.  A group wastes less than one sequence more than
packing everything together would.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_groups import by_key
from strata.llm.token_counts import byte_letters
from strata.sources.tables import read_table
from strata.sources.workspace import stored

LENGTH = 1024  #: tokens in a sequence
GROUP = 16384  #: short pieces packed together by one task, on average
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE tokenizer file whose ids follow its merge order."""
    content = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    of_letter = {letter: byte for byte, letter in enumerate(byte_letters())}
    ranks = {bytes(map(of_letter.__getitem__, w)): i for w, i in content["model"]["vocab"].items() if w not in special}
    return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


_ENCODERS: dict[int, tiktoken.Encoding] = {}  #: built once per worker


def _token_pieces(tokenizer_json: str, end_id: int, length: int) -> Callable:
    """Each document's pieces: number, start, length and checksum of the ids."""
    name = zlib.crc32(tokenizer_json.encode())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _ENCODERS:
            _ENCODERS[name] = encoder(tokenizer_json)
        encode = _ENCODERS[name].encode_to_numpy
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                first = len(ids) % length or length
                cuts = [0, *range(first, len(ids) + 1, length)]
                rows += [(i, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            table = np.array(rows, np.int64).reshape(-1, 5)
            columns = [batch["id"].take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)), *map(pa.array, table[:, 2:].T)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])

    return run


class Sequences:
    """Pieces in sequences of ``size`` tokens, improved by local search."""

    def __init__(self, lengths: np.ndarray, size: int):
        self.lengths, self.size = lengths.tolist(), size
        self.members: list[list[int]] = []
        self.fill: list[int] = []
        self._best_fit(np.argsort(-lengths, kind="stable").tolist())

    def _best_fit(self, order: list[int]) -> None:
        """Put each piece, longest first, into the fullest sequence with room for it."""
        by_room: list[list[int]] = [[] for _ in range(self.size + 1)]
        rooms = 0  # bit r is set if some sequence has room r
        for piece in order:
            n = self.lengths[piece]
            above = rooms >> n
            if above:
                room = n + (above & -above).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    rooms &= ~(1 << room)
                self.members[at].append(piece)
                self.fill[at] += n
            else:
                at = len(self.members)
                self.members.append([piece])
                self.fill.append(n)
            room = self.size - self.fill[at]
            if room:
                by_room[room].append(at)
                rooms |= 1 << room

    def improve(self) -> None:
        """Exchange pieces until no exchange increases the squared fills or nothing can be saved."""
        least = -(-sum(self.lengths) // self.size)
        while sum(map(bool, self.fill)) > least and self._sweep():
            pass

    def _sweep(self) -> bool:
        """Let each underfull sequence, the emptiest first, hand a piece to a fuller one.

        In return it gets nothing, one shorter piece or two that are shorter
        together.  A sequence takes part in one exchange of a sweep at most.
        """
        lengths, members = self.lengths, self.members
        open_ = [i for i, f in enumerate(self.fill) if 0 < f < self.size]
        units = [(at, -1, -1) for at in open_]
        for at in open_:
            by_length = sorted(members[at], key=lengths.__getitem__)
            # two pieces of a length stand for all others of that length
            own = [p for k, p in enumerate(by_length) if k < 2 or lengths[by_length[k - 2]] != lengths[p]]
            units += [(at, p, -1) for p in own]
            units += [(at, p, q) for k, p in enumerate(own) for q in own[:k]]
        if not units:
            return False
        owner, first, second = np.array(units, np.int64).T
        padded, fill = np.array([*lengths, 0]), np.array(self.fill)
        total = padded[first] + padded[second]
        free, moved = np.ones(len(fill), bool), False
        for donor in sorted(open_, key=lambda i: (self.fill[i], i)):
            if not free[donor]:
                continue
            free[donor] = False
            for piece in sorted(members[donor], key=lengths.__getitem__, reverse=True):
                gain, filled = lengths[piece] - total, fill[owner]
                fits = free[owner] & (gain > 0) & (filled + gain <= self.size) & (filled + gain > fill[donor])
                # the fuller the receiving sequence ends up, the better
                best = int(np.argmax(np.where(fits, filled + gain, -1)))
                if fits[best]:
                    at = int(owner[best])
                    back = [int(p) for p in (first[best], second[best]) if p >= 0]
                    members[donor] = [p for p in members[donor] if p != piece] + back
                    members[at] = [p for p in members[at] if p not in back] + [piece]
                    self.fill[donor] -= int(gain[best])
                    self.fill[at] += int(gain[best])
                    free[at], moved = False, True
                    break
        return moved


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequence and offset of every piece of each group."""
    for table in by_key(batches, ["group"]):
        sequences = Sequences(table.column("length").to_numpy(), LENGTH)
        sequences.improve()
        place = np.zeros((table.num_rows, 2), np.int64)
        for at, members in enumerate(sequences.members):
            offset = 0
            for piece in members:
                place[piece] = at, offset
                offset += sequences.lengths[piece]
        ids = (table.column("group").to_numpy() << 32) + place[:, 0]
        packed = table.drop_columns(["group"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(place[:, 1]))
        yield from packed.combine_chunks().to_batches()


def packed_sequences(docs: DataFrame, tokenizer_json: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document stands in sequences of ``LENGTH`` tokens.

    A document's ids are those of its whole text followed by ``end_id``; a null
    or empty text is ``end_id`` alone.  Returns ``id``, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``.  Every
    row counts as a document of its own, also where ids repeat or are null;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    pieces = stored(texts.mapInArrow(_token_pieces(tokenizer_json, end_id, LENGTH), schema), "packing")
    short = pieces.where(F.col("length") < LENGTH)
    groups = max(1, round(short.count() / GROUP))
    dealt = short.withColumn("group", F.pmod(F.xxhash64("id", "ids_crc32"), F.lit(groups)))
    packed = (
        dealt.repartition(groups, "group")
        .sortWithinPartitions("group", "id", "ids_crc32")
        .mapInArrow(_packed, f"{schema}, sequence_id long, offset long")
    )
    full = pieces.where(F.col("length") == LENGTH)
    return packed.unionByName(
        full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )


def packing_report(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """The whole documents table as training sequences.

    ``tokenizer`` is the path of the tokenizer file, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    return packed_documents(spark, read_table(spark, root, "documents"), root, tokenizer)


def packed_documents(spark: SparkSession, docs: DataFrame, root: str, tokenizer: str | None = None) -> DataFrame:
    """The given documents as training sequences; one row per piece."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return packed_sequences(docs, file.read()).withColumnRenamed("id", "doc_id")
