"""Comparing two generations of a table: as multisets, by key, and by totals.

Each comparison unions the two sides with a side tag and reduces them in one
aggregation: a single shuffle with map-side combining, where a full outer
join would shuffle and sort both sides.  Grouping treats NULL as equal to
NULL, which is the null-safe comparison these reports need.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _tagged(old: DataFrame, new: DataFrame) -> DataFrame:
    if old.columns != new.columns:
        raise ValueError(f"generations have different columns: {old.columns} vs {new.columns}")
    return old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))


# Copies of one differing row produced by one task; more are spread over tasks.
COPIES_PER_TASK = 100_000


def reconcile_rows(old: DataFrame, new: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Rows on only one side, counting multiplicity, tagged ``old_only`` / ``new_only``.

    Rows match when every column is equal, NULL matching NULL.  A row held
    three times in old and once in new appears twice as ``old_only``.

    Each distinct row is reduced to its count difference (partial counts
    are combined before the shuffle).  The copies to output are then made in
    chunks: a row repeated very many times is split into chunks first, the
    chunks are spread over tasks, and each task writes out its chunks, so no
    single task produces all the copies of a hot row.
    """
    cols = old.columns
    both = _tagged(old, new)
    balance = both.groupBy(*cols).agg(F.sum(F.when(F.col("_new"), -1).otherwise(1)).cast("long").alias("_d"))
    diff = balance.filter(F.col("_d") != 0).withColumn("_n", F.abs("_d"))
    per = F.lit(int(copies_per_task)).cast("long")
    chunks = diff.select(
        F.when(F.col("_d") > 0, "old_only").otherwise("new_only").alias("side"),
        *cols,
        "_n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / per).cast("long"))).alias("_chunk"),
    )
    size = F.least(per, F.col("_n") - F.col("_chunk") * per)
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    return spread.select(
        "side", *cols, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_copy")
    ).drop("_copy")


def reconcile_keyed(old: DataFrame, new: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Per key: ``added``, ``removed`` or ``changed`` with the changed column names.

    Each side holds one row per key.  Columns compare null-safe; unchanged keys
    are not output; ``changed_columns`` follows the table's column order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in old.columns if c not in keys]
    both = _tagged(old, new)
    row = F.struct(*cols)
    per_key = both.groupBy(*keys).agg(
        F.max(F.when(~F.col("_new"), row)).alias("_o"),
        F.max(F.when(F.col("_new"), row)).alias("_n"),
    )
    diffs = F.array_compact(F.array(*[F.when(~F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}")), F.lit(c)) for c in cols]))
    status = (
        F.when(F.col("_o").isNull(), "added")
        .when(F.col("_n").isNull(), "removed")
        .when(F.size(diffs) > 0, "changed")
    )
    out = per_key.select(
        *keys,
        status.alias("status"),
        F.when(F.col("_o").isNotNull() & F.col("_n").isNotNull(), F.array_join(diffs, ",")).alias("changed_columns"),
    )
    return out.filter(F.col("status").isNotNull())


def reconcile_totals(
    old: DataFrame, new: DataFrame, by: Mapping[str, Column], measure: str, *, sum_type: str = "decimal(24,2)"
) -> DataFrame:
    """Row counts and exact sums per group on both sides, with their differences.

    ``by`` maps an output group name to its expression.  Groups present on
    either side appear; an absent side counts 0 rows and sums to 0.
    """
    both = _tagged(old, new)
    m = F.col(measure).cast(sum_type)
    zero = F.lit(0).cast(sum_type)
    out = both.groupBy(*[e.alias(n) for n, e in by.items()]).agg(
        F.count_if(~F.col("_new")).cast("long").alias("old_rows"),
        F.count_if(F.col("_new")).cast("long").alias("new_rows"),
        F.coalesce(F.sum(F.when(~F.col("_new"), m)), zero).cast(sum_type).alias("old_amount"),
        F.coalesce(F.sum(F.when(F.col("_new"), m)), zero).cast(sum_type).alias("new_amount"),
    )
    return out.withColumns(
        {
            "row_diff": F.col("new_rows") - F.col("old_rows"),
            "amount_diff": (F.col("new_amount") - F.col("old_amount")).cast(sum_type),
        }
    )
