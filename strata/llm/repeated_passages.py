"""Passages that documents share, found by content-defined chunking.

A gear hash rolls over each text and depends on the last 16 bytes only.  A chunk
begins where the hash is smaller than everywhere within ``REACH`` bytes, so the
same passage is cut in the same places wherever it stands and whatever was
inserted before it.  Chunks are deduplicated by digest.  Neighbouring repeated
chunks of a document join into a passage, and passages of at least ``SHORTEST``
bytes are reported; shorter ones are common phrases.  A passage is split where
one document is the first to hold a part of it and another the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.key_filter import key_filter
from strata.llm.text_arrays import BYTE_VALUES, runs_of_documents, span_hashes
from strata.sources.tables import read_table
from strata.sources.workspace import stored

REACH = 16  #: bytes on either side within which a chunk's first hash is the smallest; a passage loses a few times as many at its ends
SHORTEST = 128  #: bytes of repeated chunks in a row
_HASHED = 16  #: bytes that a gear hash depends on
_GEAR = (BYTE_VALUES >> np.uint64(31)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Sum of the last 16 bytes' gear values, each shifted by its distance."""
    h = _GEAR[data]
    for width in (1, 2, 4, 8):
        earlier = h[:-width] << np.uint32(width)
        h = h.copy()
        h[width:] += earlier
    return h


def _smallest_within(h: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each value and the ``width - 1`` after it, where there are so many."""
    out, done = h, 1
    while done < width:
        step = min(done, width - done)
        out, done = np.minimum(out[: len(out) - step], out[step:]), done + step
    return out


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every chunk of documents that lie between ``offsets``.

    A document begins a chunk.  Bytes too near to its edges for hashes that
    depend on it alone begin none, nor do bytes inside a character.
    """
    begins = np.zeros(len(data), bool)
    if len(data) > 2 * REACH:
        h = gear_hashes(data)
        least = _smallest_within(h, REACH)
        inner = np.arange(REACH, len(data) - REACH)
        begins[inner] = (h[inner] < least[inner - REACH]) & (h[inner] <= least[inner + 1])
        begins &= (data & 0xC0) != 0x80
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, np.maximum(offsets - REACH, 0), 1)
        np.add.at(edge, np.minimum(offsets + REACH + _HASHED, len(data)), -1)
        begins &= np.cumsum(edge[:-1]) == 0
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def _chunks(present: Callable | None) -> Callable:
    """Chunks of each document, or those whose digest may be ``present``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in runs_of_documents(batch.column("text")):
                starts = chunk_starts(data, offsets)
                ends = np.append(starts[1:], len(data))
                digests = span_hashes(data, starts, ends)
                if present is not None:
                    kept = present(digests)
                    starts, ends, digests = starts[kept], ends[kept], digests[kept]
                doc = np.searchsorted(offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array(first + doc)),
                        pa.array(digests.astype(np.int64)),
                        pa.array((starts - offsets[doc]).astype(np.int64)),
                        pa.array((ends - offsets[doc]).astype(np.int64)),
                    ],
                    ["id", "digest", "start", "end"],
                )

    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages that stand in more than one document.

    Returns ``id``, ``start`` and ``end`` (bytes of the UTF-8 text, end
    exclusive) and ``first``, whether the passage stands nowhere in a document
    of smaller id, so that a corpus without the others still holds it.  Passages
    that differ in ``first`` may adjoin; together they are long enough.  Ids are
    unique bigints; rows without one are ignored, and rows that repeat an id
    count as one document.  Null, empty and short texts hold passages only if
    they are equal as a whole and long enough.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    schema = "id long, digest long, start long, end long"
    repeated = stored(
        texts.mapInArrow(_chunks(None), schema)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id")
        .select("digest", "first_id"),
        "repeated_passages",
    )
    found = texts.mapInArrow(_chunks(key_filter(repeated, "digest")), schema).join(repeated, "digest")
    in_order = Window.partitionBy("id").orderBy("start")
    breaks = (F.col("start") != F.lag("end", 1, -1).over(in_order)).cast("int")
    turns = F.coalesce(F.col("first") != F.lag("first").over(in_order), F.lit(False)).cast("int")
    joined = found.withColumn("first", F.col("id") == F.col("first_id")).withColumn("breaks", breaks).withColumn("turns", turns)
    return (
        joined.withColumn("passage", F.sum("breaks").over(in_order))
        .withColumn("part", F.sum("turns").over(in_order))
        .groupBy("id", "passage", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.first("first").alias("first"))
        .withColumn("whole", F.sum(F.col("end") - F.col("start")).over(Window.partitionBy("id", "passage")))
        .where(F.col("whole") >= SHORTEST)
        .select("id", "start", "end", "first")
    )


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share passages with others: bytes shared, bytes to remove, and where."""
    length = F.col("end") - F.col("start")
    return (
        repeated_passages(read_table(spark, root, "documents"))
        .groupBy(F.col("id").alias("doc_id"))
        .agg(
            F.sum(length).alias("n_repeated"),
            F.sum(F.when(F.col("first"), 0).otherwise(length)).alias("n_removable"),
            F.array_sort(F.collect_list(F.struct("start", "end", "first"))).alias("passages"),
        )
    )
