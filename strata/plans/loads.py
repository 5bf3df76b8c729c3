"""Incremental loading jobs: deltas by id and date, appends and keyed merges.

Each job builds the target as it stood after an earlier load (the rows
landed before a bound), stores it, and then applies one incremental load
to it, the way a scheduled run would find and extend the stored table.

Appends are written into a partition per load batch, named after the
high-water mark the batch was selected above.  The mark is read from the
stored table before anything is written, and the batch partition is
overwritten dynamically, so rerunning a load, or restarting it after a
stop, rewrites the same partition instead of adding its rows twice.

Merges compute the merged table as a DataFrame and store it as a new
version beside the old one: a Parquet table cannot be overwritten while
the plan that produces its replacement still reads it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.incremental import (
    buckets_for,
    delta_by_date,
    delta_by_id,
    delta_combined,
    filter_condition,
    filter_process_date,
    high_water_mark,
    high_water_mark_frame,
    late_rows,
    merge_buckets,
    merge_latest,
    write_bucketed,
)
from ..operators.summaries import refresh_totals, store_totals
from ..operators.versions import landed_before, landed_from, latest_per_key
from ..sources.sinks import write_table
from ..sources.tables import read_table
from ..sources.workspace import run_folder
from . import models as m
from .warehouse import STAGE_CONTRACTS_SQL, STAGE_CUSTOMERS_SQL, STAGE_PAYMENTS_SQL

# Landing time before which the example target was loaded, per table.
PAYMENTS_LOADED_BEFORE = dt.datetime(2025, 7, 1)
CONTRACTS_LOADED_BEFORE = dt.datetime(2025, 1, 1)
CUSTOMERS_LOADED_BEFORE = dt.datetime(2025, 1, 1)
CORRECTIONS_LOADED_BEFORE = dt.datetime(2026, 1, 1)
# Due-date bound of the example date delta.
DUE_SINCE = dt.date(2026, 1, 1)
# Processing-date bound of the example extract filter.
PROCESSED_UPTO = dt.datetime(2025, 6, 30)
# The example caller-supplied delta predicate.
EXAMPLE_DELTA_CONDITION = "amount < 0 OR paid_at IS NULL"

BATCH = "load_batch"


def append_batch(delta: DataFrame, path: str, batch: str) -> DataFrame:
    """Store ``delta`` as batch ``batch`` of the table at ``path``; return the whole table.

    The batch partition is replaced if it exists, so writing one batch twice
    leaves it once.
    """
    (
        delta.withColumn(BATCH, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )
    return delta.sparkSession.read.schema(delta.schema).parquet(path).select(*delta.columns)


def load_above_mark(src: DataFrame, path: str, column: str, *, first_run: bool = False) -> DataFrame:
    """Append to the table at ``path`` the rows of ``src`` whose ``column`` is above its mark.

    The mark (the stored table's greatest ``column``, 0 when it has none) is
    read as one scalar before the write.  Rows at or below the mark, and rows
    with a NULL id, are not loaded.  ``first_run`` loads every row into an
    empty table.
    """
    spark = src.sparkSession
    if first_run:
        return append_batch(src, path, "first")
    stored = spark.read.schema(src.schema).parquet(path).select(*src.columns)
    mark = high_water_mark(stored, column)
    return append_batch(delta_by_id(src, stored, column), path, f"above_{mark}")


def _payments_target(spark: SparkSession, root: str) -> DataFrame:
    """The loaded payments of the example target: rows landed before the bound."""
    return landed_before(read_table(spark, root, "payments"), "process_date", PAYMENTS_LOADED_BEFORE)


def fact_payment_incremental_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the staged payments above the fact table's last loaded id.

    Late rows with lower ids than the mark are missed by this rule; see
    :func:`late_rows_missed_by_id_delta`.
    """
    target = target or os.path.join(run_folder(spark, "fact_payment_incremental_load"), "fact_payment")
    staged = m.stg_payments(read_table(spark, root, "payments"))
    append_batch(landed_before(staged, "process_date", PAYMENTS_LOADED_BEFORE), target, "initial")
    return load_above_mark(staged, target, "payment_id")


def payments_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """One row: the greatest payment id of the loaded target, 0 when it has none."""
    return high_water_mark_frame(_payments_target(spark, root), "payment_id")


def payments_delta_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows whose id is above the loaded target's mark."""
    return delta_by_id(read_table(spark, root, "payments"), _payments_target(spark, root), "payment_id")


def payments_delta_by_date(spark: SparkSession, root: str, since: dt.date = DUE_SINCE) -> DataFrame:
    """Payment rows due on or after ``since``, a bound passed in by the caller."""
    return delta_by_date(read_table(spark, root, "payments"), _payments_target(spark, root), "due_date", since)


def payments_delta_combined(spark: SparkSession, root: str, since: dt.date = DUE_SINCE) -> DataFrame:
    """Payment rows above the id mark or due on or after ``since``, each once."""
    src = read_table(spark, root, "payments")
    return delta_combined(src, _payments_target(spark, root), "payment_id", "due_date", since)


def late_rows_missed_by_id_delta(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed after the target's load whose ids are at or below its mark."""
    mark = high_water_mark(_payments_target(spark, root), "payment_id")
    return late_rows(read_table(spark, root, "payments"), "process_date", PAYMENTS_LOADED_BEFORE, "payment_id", mark)


def payments_delta_condition(spark: SparkSession, root: str, condition: str = EXAMPLE_DELTA_CONDITION) -> DataFrame:
    """Payment rows for which a caller-supplied predicate is true."""
    return filter_condition(read_table(spark, root, "payments"), condition)


def contracts_up_to_process_date(spark: SparkSession, root: str, upto: dt.datetime = PROCESSED_UPTO) -> DataFrame:
    """Contract extract rows landed up to ``upto``, inclusive."""
    return filter_process_date(read_table(spark, root, "contract_extracts"), "process_date", upto)


def upsert(
    spark: SparkSession,
    staged: DataFrame,
    keys: list[str],
    order: list[str],
    loaded_before: dt.datetime,
    folder: str,
) -> DataFrame:
    """Build the target from rows landed before the bound, then merge the later rows.

    The target is a table bucketed by key at ``<folder>/table``; the merge
    rewrites only the buckets the later rows touch.
    """
    table = os.path.join(folder, "table")
    write_bucketed(latest_per_key(landed_before(staged, "process_date", loaded_before), keys, order), table, keys, buckets_for(staged))
    delta = landed_from(staged, "process_date", loaded_before)
    return merge_buckets(delta, table, keys, order)


def contract_upsert_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert newly landed contract versions into the silver contract table."""
    folder = target or run_folder(spark, "contract_upsert_load")
    staged = m.stg_contracts(read_table(spark, root, "contract_extracts"))
    return upsert(spark, staged, ["contract_id"], list(m.CONTRACT_VERSION), CONTRACTS_LOADED_BEFORE, folder)


def customer_upsert_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert newly landed customer versions into the silver customer table."""
    folder = target or run_folder(spark, "customer_upsert_load")
    staged = m.stg_customers(read_table(spark, root, "customer_extracts"))
    return upsert(spark, staged, ["customer_id"], list(m.CUSTOMER_VERSION), CUSTOMERS_LOADED_BEFORE, folder)


def payment_corrections_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge newly landed payments and corrections into the loaded payments."""
    folder = target or run_folder(spark, "payment_corrections_merge")
    staged = m.stg_payments(read_table(spark, root, "payments"))
    return upsert(spark, staged, ["payment_id"], list(m.PAYMENT_VERSION), CORRECTIONS_LOADED_BEFORE, folder)


def customer_payment_totals_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every customer's payment totals by currency, brought up to date after a landing of new and corrected payments.

    The loaded payments and their summary are stored first, as an earlier run
    would have left them.
    """
    folder = target or run_folder(spark, "customer_payment_totals_refresh")
    payments, totals = os.path.join(folder, "payments"), os.path.join(folder, "customer_payment_totals")
    staged = m.stg_payments(read_table(spark, root, "payments"))
    order = list(m.PAYMENT_VERSION)
    before = latest_per_key(landed_before(staged, "process_date", CORRECTIONS_LOADED_BEFORE), ["payment_id"], order)
    buckets = buckets_for(staged)
    store_totals(write_bucketed(before, payments, ["payment_id"], buckets), totals, buckets)
    return refresh_totals(spark, payments, totals, landed_from(staged, "process_date", CORRECTIONS_LOADED_BEFORE), order)


def payments_combined_delta_merge(
    spark: SparkSession, root: str, target: str | None = None, since: dt.date = DUE_SINCE
) -> DataFrame:
    """Select payments with the id-or-date delta and merge them on payment id.

    Re-selected rows replace their stored versions instead of duplicating
    them.  The mark is read from the stored target before the merge is written.
    """
    folder = target or run_folder(spark, "payments_combined_delta_merge")
    staged = m.stg_payments(read_table(spark, root, "payments"))
    order = list(m.PAYMENT_VERSION)
    base = latest_per_key(landed_before(staged, "process_date", PAYMENTS_LOADED_BEFORE), ["payment_id"], order)
    table = os.path.join(folder, "table")
    stored = write_bucketed(base, table, ["payment_id"], buckets_for(staged))
    delta = delta_combined(staged, stored, "payment_id", "due_date", since)
    return merge_buckets(delta, table, ["payment_id"], order)


# ---------------------------------------------------------------- reference SQL

_MARK = "(select coalesce(max(payment_id), 0) from payments where process_date < timestamp '2025-07-01')"


def _upsert_sql(staged: str, key: str, order: str, bound: str) -> str:
    return f"""
with s as ({staged}),
t as (select * from s where process_date < timestamp '{bound}'
      qualify row_number() over (partition by {key} order by {order}) = 1),
d as (select * from s where process_date >= timestamp '{bound}'
      qualify row_number() over (partition by {key} order by {order}) = 1)
select * from d
union all
select * from t where not exists (select 1 from d where d.{key} = t.{key})
"""


_STG_CONTRACTS, _STG_CUSTOMERS, _STG_PAYMENTS = STAGE_CONTRACTS_SQL, STAGE_CUSTOMERS_SQL, STAGE_PAYMENTS_SQL

FACT_PAYMENT_INCREMENTAL_LOAD_SQL = f"""
select * from ({_STG_PAYMENTS}) where process_date < timestamp '2025-07-01'
union all
select * from ({_STG_PAYMENTS}) where payment_id > {_MARK}
"""

PAYMENTS_HIGH_WATER_MARK_SQL = f"select {_MARK} high_water_mark"

PAYMENTS_DELTA_BY_ID_SQL = f"select * from payments where payment_id > {_MARK}"

PAYMENTS_DELTA_BY_DATE_SQL = "select * from payments where due_date >= date '2026-01-01'"

PAYMENTS_DELTA_COMBINED_SQL = f"select * from payments where payment_id > {_MARK} or due_date >= date '2026-01-01'"

LATE_ROWS_MISSED_BY_ID_DELTA_SQL = f"""
select * from payments where process_date >= timestamp '2025-07-01' and payment_id <= {_MARK}
"""

PAYMENTS_DELTA_CONDITION_SQL = "select * from payments where amount < 0 or paid_at is null"

CONTRACTS_UP_TO_PROCESS_DATE_SQL = "select * from contract_extracts where process_date <= timestamp '2025-06-30'"

CONTRACT_UPSERT_LOAD_SQL = _upsert_sql(_STG_CONTRACTS, "contract_id", "updated_at desc, process_date desc", "2025-01-01")

CUSTOMER_UPSERT_LOAD_SQL = _upsert_sql(_STG_CUSTOMERS, "customer_id", "updated_at desc, process_date desc", "2025-01-01")

PAYMENT_CORRECTIONS_MERGE_SQL = _upsert_sql(_STG_PAYMENTS, "payment_id", "process_date desc", "2026-01-01")

_TOTALS = """select customer_id, currency, count(*) payments, count(*) filter (where paid_at is null) unpaid,
  cast(sum(coalesce(amount, 0)) as decimal(24,2)) amount_total, max(amount) largest_amount from ({0}) group by all"""

CUSTOMER_PAYMENT_TOTALS_REFRESH_SQL = f"""
with before as ({_TOTALS.format(f"select * from ({_STG_PAYMENTS}) where process_date < timestamp '2026-01-01' "
                                "qualify row_number() over (partition by payment_id order by process_date desc) = 1")}),
     now as ({_TOTALS.format(PAYMENT_CORRECTIONS_MERGE_SQL)})
select n.*, case when b.payments is null then 'new'
  when (b.payments, b.unpaid, b.amount_total) = (n.payments, n.unpaid, n.amount_total)
       and b.largest_amount is not distinct from n.largest_amount then 'same' else 'changed' end change
from now n left join before b on n.customer_id is not distinct from b.customer_id and n.currency is not distinct from b.currency
"""

PAYMENTS_COMBINED_DELTA_MERGE_SQL = f"""
with s as ({_STG_PAYMENTS}),
t as (select * from s where process_date < timestamp '2025-07-01'
      qualify row_number() over (partition by payment_id order by process_date desc) = 1),
d as (select * from s where payment_id > (select coalesce(max(payment_id), 0) from t) or due_date >= date '2026-01-01'
      qualify row_number() over (partition by payment_id order by process_date desc) = 1)
select * from d
union all
select * from t where not exists (select 1 from d where d.payment_id = t.payment_id)
"""
