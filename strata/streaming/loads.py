"""Structured Streaming loads: bronze appends, silver upserts, export ingestion.

Each load watches a landing folder of Parquet files and runs until every
file that has landed is processed (``availableNow``), so the same code
serves a scheduled catch-up run and, with another trigger, a continuous
stream.  Progress lives in a checkpoint folder: a restart resumes after
the last committed batch, and a batch that was cut off is replayed.

Exactly-once writes come from the sinks: the file sink commits each batch
in its own log; the export writer stores a batch's output under that
stream's and batch's id with dynamic partition overwrite, so a replayed batch
rewrites its own partition instead of adding rows twice; and the upsert merges each
batch into key buckets, which applying the same batch twice leaves as it
was.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.incremental import merge_buckets
from ..sources.workspace import exists
from ..plans import models as m
from ..sources.bronze import accepted_calls, parse_call_lines, rejected_calls
from ..sources.sinks import overwrite_partitions

# Partition column of tables that a stream writes batch by batch.
LOAD = "load_id"


def _source(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append every landed row, transformed, to the Parquet table at ``target``, once.

    The file sink's commit log makes the append exactly-once across stops
    and restarts.  Returns the table.
    """
    stream = transform(_source(spark, landing, schema, files_per_batch))
    _run(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target))
    return spark.read.schema(stream.schema).parquet(target)


def upsert_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    files_per_batch: int | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Keep the table at ``target`` holding the latest version of each key seen so far.

    The table is bucketed by key hash; each batch is merged into the buckets
    its keys fall in, by version order (an older version never replaces a
    newer one; differing rows tied on the order fail the job).  A batch replayed
    after a stop, or read again by another stream, changes nothing, and the
    result does not depend on how rows are grouped into batches.  Several
    streams may load one table after each other, not at the same time.
    """
    stream = transform(_source(spark, landing, schema, files_per_batch))
    out_schema = stream.schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_buckets(batch, target, keys, order, buckets=buckets, delta_wins=False)

    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
    return _stored_or_empty(spark, target, out_schema)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a running stream keeps in its checkpoint, across restarts."""
    return json.loads(spark.read.text(checkpoint.rstrip("/") + "/metadata").first()[0])["id"]


def call_export_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: str,
    rejects: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest landed export lines into the bronze call table and its reject table.

    Lines are parsed where they land (each line is classified on its own,
    so a file is processed whole in whichever batch holds it).  The names of
    ingested export files are kept in ``<target>_files``; a file that an earlier
    batch of this or another stream took is skipped, so a file delivered again is
    not ingested twice.  Copies of a line within a batch count once.

    All three tables are partitioned by load, which is the stream and its batch: a
    replayed batch rewrites its own partitions and no others.
    """
    stream = _source(spark, landing, schema, files_per_batch)
    accepted_schema = parse_call_lines(stream).select(*m.CALL_COLUMNS).schema
    files = target.rstrip("/") + "_files"
    taken = spark.createDataFrame([], f"file_name string, {LOAD} string").schema

    def ingest(batch: DataFrame, batch_id: int) -> None:
        load = f"{_stream_id(spark, checkpoint)}-{batch_id}"

        def write(rows: DataFrame, path: str) -> None:
            overwrite_partitions(rows.withColumn(LOAD, F.lit(load)), path, [LOAD])

        # the names go first: a batch stopped after this line finds only its own load here and takes its files again
        names = batch.select("file_name").distinct()
        if exists(spark, files):
            earlier = spark.read.schema(taken).parquet(files).filter(F.col(LOAD) != load)
            names = names.join(earlier, "file_name", "left_anti")
        write(names, files)
        own = spark.read.schema(taken).parquet(files).filter(F.col(LOAD) == load).select("file_name")
        parsed = parse_call_lines(batch.join(own, "file_name", "left_semi").dropDuplicates(["file_name", "line_no"])).persist()
        write(accepted_calls(parsed), target)
        write(rejected_calls(parsed), rejects)
        parsed.unpersist()

    _run(stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint))
    return _stored_or_empty(spark, target, accepted_schema)


def _stored_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows stored at ``path``, or no rows when nothing was stored yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stage_contract_rows(df: DataFrame) -> DataFrame:
    return m.stg_contracts(df)


def stage_payment_rows(df: DataFrame) -> DataFrame:
    return m.stg_payments(df)
