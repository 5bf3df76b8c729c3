"""Payment totals by group, kept up to date from the payments that change.

A landing that corrects payments moves them between groups or changes their
figures.  Each changed payment is taken out of the group it was in and added to
the group it is in now, so counts and sums follow from the changes alone.  Only a
greatest amount that was taken out has to be looked up again, among the payments of
its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..sources.workspace import delete, exists, stored
from .incremental import merge_buckets, write_bucketed
from .versions import latest_per_key

KEY = "payment_id"
GROUP = ("customer_id", "currency")
FIGURES = ("payments", "unpaid", "amount_total", "largest_amount")


def _group() -> Column:
    """A payment's group as one value, in which NULL parts are equal to each other."""
    return F.struct(*GROUP).alias("group")


def _sums(sign: Column) -> list[Column]:
    """Number, unpaid number and exact sum of payments that are added (1) or taken out (-1)."""
    amount = F.coalesce("amount", F.lit(0).cast("decimal(14,2)")) * sign.cast("decimal(1,0)")
    return [
        F.sum(sign.cast("long")).alias("payments"),
        F.sum(F.when(F.col("paid_at").isNull(), sign).otherwise(0).cast("long")).alias("unpaid"),
        F.sum(amount).cast("decimal(24,2)").alias("amount_total"),
    ]


def payment_totals(payments: DataFrame) -> DataFrame:
    """Number, unpaid number, exact sum and greatest amount of the payments of each group."""
    return payments.groupBy(*GROUP).agg(*_sums(F.lit(1)), F.max("amount").alias("largest_amount"))


def store_totals(payments: DataFrame, path: str, buckets: int) -> DataFrame:
    """Build the stored summary from all payments."""
    return write_bucketed(payment_totals(payments), path, GROUP, buckets)


def _changed_payments(loaded: DataFrame, landed: DataFrame, order: Sequence[str]) -> DataFrame:
    """``payment_id`` with the loaded version (``old``, may be NULL) and the landed one (``new``), where they differ."""
    current = latest_per_key(landed, [KEY], order, what="payment versions")
    new = current.select(KEY, F.struct(*landed.columns).alias("new"))
    old = loaded.select(KEY, F.struct(*landed.columns).alias("old"))
    return new.join(old, KEY, "left").filter(~F.col("new").eqNullSafe(F.col("old")))


def _updated_totals(loaded: DataFrame, summary: DataFrame, changed: DataFrame) -> DataFrame:
    """The new figures of every group that a changed payment leaves or enters, and how they changed."""
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")))
    moves = changed.select(F.inline(sides)).filter("row is not null").select("sign", "row.*")
    moved = moves.groupBy(_group()).agg(
        *_sums(F.col("sign")),
        F.max(F.when(F.col("sign") == 1, F.col("amount"))).alias("added"),
        F.max(F.when(F.col("sign") == -1, F.col("amount"))).alias("removed"),
    )
    before = summary.select(_group(), F.struct(*FIGURES).alias("before"))
    # the greatest amount is lost when it was taken out and nothing as great came in
    out, into = (F.coalesce(F.col(side) >= F.col("before.largest_amount"), F.lit(False)) for side in ("removed", "added"))
    joined = stored(moved.join(before, "group", "left").withColumn("lost", out & ~into), "summaries")
    others = loaded.join(changed.select(KEY), KEY, "left_anti").select(_group(), "amount")
    rest = others.join(joined.filter("lost").select("group"), "group", "left_semi").groupBy("group").agg(F.max("amount").alias("rest"))
    after = F.struct(
        *[(F.coalesce(F.col(f"before.{f}"), F.lit(0)) + F.col(f)).cast(summary.schema[f].dataType).alias(f) for f in FIGURES[:3]],
        F.greatest("added", F.when(F.col("lost"), F.col("rest")).otherwise(F.col("before.largest_amount"))).alias("largest_amount"),
    )
    change = (
        F.when(F.coalesce("before.payments", F.lit(0)) == 0, "new").when(F.col("after").eqNullSafe(F.col("before")), "same").otherwise("changed")
    )
    return joined.join(rest, "group", "left").select("group", after.alias("after"), "before").select("group.*", "after.*", change.alias("change"))


def refresh_totals(
    spark: SparkSession, payments_path: str, summary_path: str, landed: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Merge landed payments into the loaded ones, and bring the stored summary up to date.

    Both tables are bucketed by key, and only buckets with changed rows are
    written.  Returns the summary with ``change``: 'new', 'changed' or 'same'
    against the figures before.  A group left without payments stays stored with
    none and is not returned.

    What a landing changes is written down whole before either table is touched,
    and both are then set to it.  A refresh that stopped in between is finished by
    the next one, and landing the same payments again changes nothing.
    """
    pending = summary_path.rstrip("/") + "_pending"
    schema = StructType([StructField("payment", landed.schema), StructField("totals", spark.read.parquet(summary_path).select(*GROUP, *FIGURES).schema)])

    def apply() -> None:
        noted = spark.read.schema(schema).parquet(pending)
        merge_buckets(noted.filter("payment is not null").select("payment.*"), payments_path, [KEY], order)
        merge_buckets(noted.filter("totals is not null").select("totals.*"), summary_path, GROUP, ["payments"])

    if exists(spark, pending + "/_SUCCESS"):
        apply()
    loaded = spark.read.parquet(payments_path).select(*landed.columns)
    summary = spark.read.parquet(summary_path).select(*GROUP, *FIGURES)
    changed = stored(_changed_payments(loaded, landed, order), "summaries")
    updated = stored(_updated_totals(loaded, summary, changed), "summaries")
    notes = changed.select(F.col("new").alias("payment")).unionByName(updated.select(F.struct(*GROUP, *FIGURES).alias("totals")), allowMissingColumns=True)
    notes.write.mode("overwrite").parquet(pending)
    apply()
    delete(spark, pending + "/_SUCCESS")
    delete(spark, pending)

    current = spark.read.parquet(summary_path).filter("payments > 0").select(_group(), *FIGURES)
    changes = updated.select(_group(), "change")
    return current.join(changes, "group", "left").select("group.*", *FIGURES, F.coalesce("change", F.lit("same")).alias("change"))
