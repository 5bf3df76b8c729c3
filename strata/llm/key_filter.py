"""A fixed-size bitmap of hashed keys that tasks test before a join.

The bitmap has ``BITS`` bits whatever the number of keys, so it can be sent to
every task.  It never hides a key that is present; keys that only share a bit
are dropped by the join that follows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24
_ROW_BITS = 1 << 15  #: bits in one row of Spark's bitmap aggregation


def key_filter(keys: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """Test of 64-bit hashes against the bigint hashes in ``column``; null keys are ignored."""
    slot = F.pmod(F.col(column), F.lit(BITS))
    rows = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.floor(slot / _ROW_BITS).alias("row"))
        .agg(F.bitmap_construct_agg(F.pmod(slot, F.lit(_ROW_BITS))).alias("bits"))
        .collect()
    )
    bits = np.zeros(BITS // 8, np.uint8)
    for row, part in rows:
        bits[row * _ROW_BITS // 8 : (row + 1) * _ROW_BITS // 8] = np.frombuffer(part, np.uint8)

    def present(hashes: np.ndarray) -> np.ndarray:
        at = (hashes & np.uint64(BITS - 1)).astype(np.int64)
        return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    return present


def probable_rows(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``.

    Only the rest has to be shuffled for the join with ``keys``, which must
    have a column of the same name.
    """
    present = key_filter(keys.select(F.xxhash64(key).alias("hash")), "hash")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            yield batch.drop_columns(["hash"]).filter(pa.array(present(hashes)))

    return rows.withColumn("hash", F.xxhash64(key)).mapInArrow(run, rows.schema)
