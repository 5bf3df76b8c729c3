"""Exact top-k inner products over a bit-sliced index.

Vectors are quantised to integers.  A block of the index keeps, for every
component and every binary digit, a bitmap with one bit per row.  A query's
scores are then sums of shifted bitmaps, added for all rows of the block at once
with carry-save adders on machine words.  The sums are bitmaps again, one per
digit, and the best rows are selected from the most significant digit down: rows
with the digit set go ahead while fewer than k have been chosen.  Rows still tied
after the last digit are taken in id order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrow_groups import by_key
from strata.sources.tables import read_table
from strata.sources.workspace import stored

TOP = 20
SCALE = 64  #: a component x counts as floor(SCALE * x)
INDEX_ROWS = 1 << 15  #: rows in a block of the index
QUERY_STEP = 20  #: ids divisible by it are the report's queries


def _add(bitmaps: np.ndarray, rows: list[np.ndarray]) -> list[np.ndarray]:
    """Digits of a sum of bitmaps; ``rows[w]`` names those of weight 2 ** w.

    A full adder turns three bitmaps of one weight into one of that weight and
    a carry of the next; all adders of a weight work side by side, in place.
    """
    digits, weight, words = [], 0, bitmaps.shape[1]
    carried = np.zeros((0, words), np.uint64)
    while weight < len(rows) or len(carried):
        own = rows[weight] if weight < len(rows) else np.zeros(0, np.int64)
        column = np.empty((len(own) + len(carried), words), np.uint64)
        bitmaps.take(own, axis=0, out=column[: len(own)], mode="clip")
        column[len(own) :] = carried
        carried, used, left = np.empty((len(column) // 2 + 1, words), np.uint64), 0, len(column)
        while left > 2:
            n = left // 3
            a, b, c = column[:n], column[n : 2 * n], column[2 * n : 3 * n]
            carry = np.bitwise_and(a, b, out=carried[used : used + n])
            a ^= b
            np.bitwise_and(a, c, out=b)
            carry |= b
            a ^= c
            column[n : n + left - 3 * n] = column[3 * n : left]
            used, left = used + n, left - 2 * n
        if left == 2:
            np.bitwise_and(column[0], column[1], out=carried[used])
            column[0] ^= column[1]
            used += 1
        digits.append(column[0].copy() if left else np.zeros(words, np.uint64))
        carried, weight = carried[:used], weight + 1
    return digits


def _signed_digits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two non-negative arrays whose difference is ``values``, with as few binary ones as possible."""
    size = np.abs(values)
    half = size >> 1
    both = size + half
    changed = half ^ both
    plus, minus = both & changed, half & changed
    return np.where(values < 0, minus, plus), np.where(values < 0, plus, minus)


class SlicedIndex:
    """One block of vectors, by component and binary digit.

    Components are kept as their distance above the block's smallest component,
    so all digits count positively.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        self.low = int(vectors.min())
        span = int(vectors.max()) - self.low
        self.digits = max(1, span.bit_length())
        self.full = (1 << self.digits) - 1
        padded = np.zeros((-(-len(ids) // 64) * 64, vectors.shape[1]), np.int64)
        padded[: len(ids)] = vectors - self.low
        self.rows = self._bitmap(np.arange(len(padded)) < len(ids))
        slices = np.stack([self._bitmap((padded.T >> d) & 1) for d in range(self.digits)])
        #: digit by digit the bitmaps of all components, then the complements of all of them
        self.slices = np.concatenate([slices, ~slices]).reshape(-1, slices.shape[2])

    @staticmethod
    def _bitmap(bits: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.packbits(bits.astype(bool), axis=-1, bitorder="little")).view(np.uint64)

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k rows with the largest inner products, ties to smaller ids."""
        plus, minus = _signed_digits(query)
        weights = np.stack([plus, minus])
        bit, sign, component = np.nonzero((weights >> np.arange(int(weights.max()).bit_length())[:, None, None]) & 1)
        digit = np.arange(self.digits)[:, None]
        row, weight = (component + (sign * self.digits + digit) * len(query)).ravel(), (bit + digit).ravel()
        order = np.argsort(weight, kind="stable")
        digits = _add(self.slices, np.split(row[order], np.cumsum(np.bincount(weight))[:-1]))
        # a complement exceeds the negative of its component by a constant
        offset = self.low * int(query.sum()) - self.full * int(minus.sum())

        chosen, tied, need = np.zeros_like(self.rows), self.rows, k
        for digit in reversed(digits):
            ahead = tied & digit
            n = int(np.bitwise_count(ahead).sum())
            if n > need:
                tied = ahead
            else:
                chosen, tied, need = chosen | ahead, tied & ~digit, need - n
            if not need:
                break
        at = np.concatenate([self._positions(chosen), self._positions(tied)[:need]])
        scores = np.full(len(at), offset)
        for weight, digit in enumerate(digits):
            scores += ((digit[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << weight
        return self.ids[at], scores

    @staticmethod
    def _positions(bitmap: np.ndarray) -> np.ndarray:
        words = np.flatnonzero(bitmap)
        bits = np.unpackbits(bitmap[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        word, bit = np.nonzero(bits)
        return words[word] * 64 + bit


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's ids and vectors as one row of binary data."""
    for table in by_key(batches, ["block"]):
        vectors = table.column("vector").combine_chunks().flatten().to_numpy()
        yield pa.RecordBatch.from_arrays(
            [table.column("block").combine_chunks()[:1], pa.array([table.column("id").to_numpy().tobytes()]), pa.array([vectors.tobytes()])],
            ["block", "ids", "vectors"],
        )


def _blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Rows dealt evenly into blocks of about ``block_rows``, one packed row each."""
    n = max(1, round(rows.count() / block_rows))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)))
    return dealt.repartition(n, "block").sortWithinPartitions("block", "id").mapInArrow(_packed, "block long, ids binary, vectors binary")


def _search(k: int) -> object:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = index = None
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = (np.frombuffer(row[x], np.int64) for x in ("ids", "query_ids"))
                if row["block"] != block:
                    block, index = row["block"], SlicedIndex(ids, np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1))
                out = []
                for query, vector in zip(asked, np.frombuffer(row["queries"], np.int64).reshape(len(asked), -1), strict=True):
                    found, scores = index.top(vector, k + 1)
                    order = np.lexsort((found, -scores))
                    order = order[found[order] != query][:k]
                    out.append((np.full(len(order), query), found[order], scores[order]))
                columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The k best rows of ``vectors`` for each row of ``queries`` by integer inner product.

    Both have ``id`` (bigint, unique) and ``vector`` (array<bigint>, all of one
    length and without nulls).  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; equal scores rank by id, and a query never finds
    its own id.  Fewer rows than k give fewer results, no rows none.
    """
    index = stored(_blocks(vectors, INDEX_ROWS), "top_scores")
    asked = _blocks(queries, INDEX_ROWS).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    # every block of queries visits every block of the index, as one row each
    targets = index.agg(F.collect_set("block")).first()[0]
    visits = asked.select("*", F.explode(F.lit(targets) if targets else F.array().cast("array<long>")).alias("block"))
    found = (
        visits.join(index, "block")
        .repartitionById(max(1, len(targets)), F.col("block").cast("int"))
        .sortWithinPartitions("block")
        .mapInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others.

    Embeddings that are null or hold a null or non-finite component take no
    part, nor do empty ones.  Embeddings of different lengths raise an error.
    """
    rows = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = rows.where("id is not null and embedding is not null").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    finite = finite.where(F.size("embedding") > 0)
    lengths = finite.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"embeddings have between {lengths[0]} and {lengths[1]} components")
    vectors = finite.select("id", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("long")).alias("vector"))
    return top_scores(vectors, vectors.where(F.col("id") % QUERY_STEP == 0))
