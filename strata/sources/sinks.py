"""Storing models: tables, partitioned tables, appends and views.

Every writer returns the stored table read back, so callers continue from
what is on storage (a cut lineage) rather than recomputing the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, *, partition_by: Sequence[str] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back in ``df``'s column order."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Replace the table at ``path``, partitioned by ``column``, with few files in each partition.

    Rows are gathered by partition before they are written; adaptive execution
    splits partitions that are too large for one task.
    """
    return write_table(df.hint("rebalance", F.col(column)), path, partition_by=[column])


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` and return the whole table."""
    return write_table(df, path, mode="append")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Replace only the partitions ``df`` holds rows for; the others stay.

    This is the idempotent rerun of one load: writing the same run again
    replaces its partition instead of adding its rows twice.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` as a temporary view: a model that stores no rows."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
