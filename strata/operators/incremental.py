"""Incremental loads: delta predicates, the high-water mark, append and merge.

Every delta is a single ``filter`` with literal bounds, so Catalyst pushes it
into the Parquet scan and row groups outside the bound are skipped.  The
high-water mark is the only value taken to the driver: one scalar, read
before anything is written so a lazy plan never sees its own output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ..sources.workspace import delete, exists
from .versions import latest_per_key


def filter_language(df: DataFrame, column: str, language: int = 10) -> DataFrame:
    """Keep one language of a multilingual table (10 Spanish, 4 English)."""
    return df.filter(F.col(column) == F.lit(int(language)))


def filter_process_date(df: DataFrame, column: str, upto) -> DataFrame:
    """Rows landed up to ``upto``, inclusive."""
    return df.filter(F.col(column) <= F.lit(upto))


def filter_condition(df: DataFrame, condition: Column | str) -> DataFrame:
    """Apply a caller-supplied delta predicate; rows where it is unknown are dropped."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.filter(cond)


def audit_columns(df: DataFrame, run_id: str, started_at: dt.datetime) -> DataFrame:
    """Stamp every row with one run id, one run time and its ``yyyyMMdd_HHmmss`` text."""
    ts = F.lit(started_at).cast("timestamp_ntz")
    return df.withColumns(
        {
            "process_id": F.lit(run_id),
            "process_ts": ts,
            "process_ts_text": F.lit(started_at.strftime("%Y%m%d_%H%M%S")),
        }
    )


def high_water_mark_frame(target: DataFrame | None, column: str, default: int = 0) -> DataFrame:
    """One row: the greatest non-NULL ``column`` of ``target``, else ``default``."""
    if target is None:
        raise ValueError("a first run has no target and no mark")
    return target.agg(F.coalesce(F.max(column).cast("long"), F.lit(int(default)).cast("long")).alias("high_water_mark"))


def high_water_mark(target: DataFrame | None, column: str, default: int = 0) -> int | None:
    """The mark as a driver-side scalar, read once; ``None`` on a first run."""
    if target is None:
        return None
    return high_water_mark_frame(target, column, default).first()[0]


def id_predicate(column: str, mark: int | None) -> Column:
    return F.lit(True) if mark is None else (F.col(column) > F.lit(mark))


def date_predicate(column: str, since) -> Column:
    return F.lit(True) if since is None else (F.col(column) >= F.lit(since))


def delta_by_id(src: DataFrame, target: DataFrame | None, column: str, default: int = 0) -> DataFrame:
    """Rows whose id is above the target's mark; every row on a first run.

    With an empty target the mark is ``default`` (0), so id 0 itself never
    loads; pass ``default=-1`` to load it.  NULL ids fail the test.
    """
    mark = high_water_mark(target, column, default)
    if mark is None:
        return src
    return src.filter(id_predicate(column, mark))


def delta_by_date(src: DataFrame, target: DataFrame | None, column: str, since) -> DataFrame:
    """Rows dated on or after ``since``, a passed-in bound; every row on a first run."""
    if target is None:
        return src
    return src.filter(date_predicate(column, since))


def delta_combined(
    src: DataFrame, target: DataFrame | None, id_column: str, date_column: str, since, default: int = 0
) -> DataFrame:
    """Rows passing the id test or the date test, each occurrence once (one OR filter)."""
    mark = high_water_mark(target, id_column, default)
    if mark is None:
        return src
    return src.filter(id_predicate(id_column, mark) | date_predicate(date_column, since))


def late_rows(src: DataFrame, landed: str, bound, id_column: str, mark: int) -> DataFrame:
    """Rows landed at or after ``bound`` that an id delta at ``mark`` skips."""
    return src.filter((F.col(landed) >= F.lit(bound)) & (F.col(id_column) <= F.lit(mark)))


def merge_latest(target: DataFrame, delta: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Upsert: per key the delta's current version replaces the target row whole.

    The delta resolves per key to its greatest ``order``; differing delta rows
    tied on it fail the job.  Target rows of keys the delta does not carry are
    kept unchanged and nothing is deleted.  Target and delta are unioned with
    a source rank and reduced in one aggregation per key, so the merge costs a
    single shuffle; applying the same delta twice gives the same table.
    """
    if target.columns != delta.columns:
        raise ValueError(f"target columns {target.columns} differ from delta columns {delta.columns}")
    src = "_from_delta"
    both = target.withColumn(src, F.lit(0)).unionByName(delta.withColumn(src, F.lit(1)))
    return latest_per_key(both, keys, [src, *order], what="delta rows").drop(src)


# Name of the partition column of a table bucketed by key hash.
BUCKET = "key_bucket"


# Rows that a bucket is meant to hold, and the buckets of small tables.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 16


def buckets_for(landed: DataFrame) -> int:
    """Buckets for a new table that is loaded from ``landed``.

    The count of a stored table comes from its files' footers.  Many buckets keep
    merges cheap: the fewer keys a bucket holds, the fewer buckets a delta touches.
    """
    return max(LEAST_BUCKETS, -(-landed.count() // BUCKET_ROWS))


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a row's key: a hash of the key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(int(buckets))).cast("int")


def _by_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """``df`` with its bucket column, each bucket gathered in one task.

    The tables written this way hold one row per key, so buckets are
    balanced by the key hash and no bucket can hold a hot key's many rows;
    each bucket is then written as one file instead of one per task.
    """
    b = df.withColumn(BUCKET, bucket_of(keys, buckets))
    return b.repartitionById(int(buckets), F.col(BUCKET))


def _keep_layout(spark: SparkSession, path: str, buckets: int | None) -> int:
    """A table's bucket count: recorded beside a new table, read for a stored one; another count is refused."""
    layout = path.rstrip("/") + "_layout"
    if not exists(spark, layout + "/_SUCCESS"):
        if buckets is None:
            raise ValueError(f"a new table at {path} needs a bucket count")
        if exists(spark, path):
            raise ValueError(f"the table at {path} has no recorded bucket count")
        spark.range(1).select(F.lit(int(buckets)).alias("buckets")).write.mode("overwrite").parquet(layout)
    recorded = spark.read.schema("buckets int").parquet(layout).first().buckets
    if buckets not in (None, recorded):
        raise ValueError(f"the table at {path} has {recorded} key buckets, not {buckets}")
    return recorded


def _read_bucketed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A bucketed table with its bucket column; an empty one needs the schema."""
    return spark.read.schema(StructType([*schema, StructField(BUCKET, IntegerType())])).parquet(path)


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Store ``df`` (one row per key) partitioned by key bucket, replacing the table.

    Returns the stored rows without the bucket column.
    """
    _keep_layout(df.sparkSession, path, buckets)
    _by_bucket(df, keys, buckets).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    return _read_bucketed(df.sparkSession, path, df.schema).select(*df.columns)


def merge_buckets(
    delta: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    buckets: int | None = None,
    delta_wins: bool = True,
) -> DataFrame:
    """Merge ``delta`` into the bucketed table at ``path``, rewriting only touched buckets.

    Only the buckets holding a delta key are read (partition pruning) and
    rewritten; the rest of the table is not touched, so a merge costs the
    size of the delta's buckets, not the size of the table.  With
    ``delta_wins`` the delta's row replaces the stored row whole; otherwise
    the greater version wins on either side.  Differing rows tied on the
    order fail the job.  Merging the same delta again changes nothing.

    The merged buckets are first committed to the table's staging folder
    (``<path>_staging``), then swapped in with dynamic partition overwrite, and
    the staging copy is deleted.  A copy that is still there was left by a merge
    that stopped during its swap: the next merge, whoever runs it, finishes that
    swap before it reads the table.  One merge at a time may write a table.

    ``buckets`` is only needed for a table that doesn't exist yet.
    """
    spark = delta.sparkSession
    cols = delta.columns
    staging = path.rstrip("/") + "_staging"

    def swap() -> None:
        (
            _read_bucketed(spark, staging, delta.schema)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(path)
        )

    buckets = _keep_layout(spark, path, buckets)
    # a staging copy without its commit marker was never finished; the table is as it was before
    if exists(spark, staging + "/_SUCCESS"):
        swap()
    if not exists(spark, path):
        merged = latest_per_key(delta, keys, order, what="delta rows")
    else:
        touched = [r[0] for r in delta.select(bucket_of(keys, buckets)).distinct().collect()]
        current = _read_bucketed(spark, path, delta.schema).filter(F.col(BUCKET).isin(touched)).select(*cols)
        if delta_wins:
            merged = merge_latest(current, delta, keys, order)
        else:
            merged = latest_per_key(current.unionByName(delta), keys, order, what="versions")
    _by_bucket(merged, keys, buckets).write.mode("overwrite").partitionBy(BUCKET).parquet(staging)
    swap()
    delete(spark, staging + "/_SUCCESS")  # first, so that a half-deleted copy is never swapped in
    delete(spark, staging)
    return _read_bucketed(spark, path, delta.schema).select(*cols)
