"""Reconciling two generations of the loaded payments.

A generation is the table as a load at a given time would have left it:
the current version of each payment among the rows landed before then.
Both generations are derived from the same feed, so the comparison reads
it once per side and reduces both sides in a single aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reconcile import reconcile_keyed as by_key
from ..operators.reconcile import reconcile_rows as by_rows
from ..operators.reconcile import reconcile_totals as by_totals
from ..operators.versions import landed_before, latest_per_key
from ..sources.tables import read_table
from . import models as m
from .warehouse import STAGE_PAYMENTS_SQL

# Landing time of the older generation in the example comparison.
OLD_GENERATION_AT = dt.datetime(2026, 1, 1)


def generations(spark: SparkSession, root: str, old_at: dt.datetime = OLD_GENERATION_AT) -> tuple[DataFrame, DataFrame]:
    """(old, new): the loaded payments as of ``old_at`` and as of now."""
    staged = m.stg_payments(read_table(spark, root, "payments"))
    order = list(m.PAYMENT_VERSION)
    old = latest_per_key(landed_before(staged, "process_date", old_at), ["payment_id"], order, what="payment versions")
    new = latest_per_key(staged, ["payment_id"], order, what="payment versions")
    return old, new


def reconcile_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows found in only one generation, counting repeats."""
    return by_rows(*generations(spark, root))


def reconcile_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids added, removed or changed between the generations."""
    return by_key(*generations(spark, root), "payment_id")


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and amount sums per due month in both generations."""
    old, new = generations(spark, root)
    return by_totals(old, new, {"due_month": F.date_format("due_date", "yyyy-MM")}, "amount")


# ---------------------------------------------------------------- reference SQL

def _gen(bound: str | None) -> str:
    where = f"where process_date < timestamp '{bound}'" if bound else ""
    return f"""(select * from ({STAGE_PAYMENTS_SQL}) {where}
  qualify row_number() over (partition by payment_id order by process_date desc) = 1)"""


_OLD, _NEW = _gen("2026-01-01"), _gen(None)

RECONCILE_ROWS_SQL = f"""
(select 'old_only' side, * from (select * from {_OLD} except all select * from {_NEW}))
union all
(select 'new_only' side, * from (select * from {_NEW} except all select * from {_OLD}))
"""

_COLS = ["contract_id", "customer_id", "due_date", "paid_at", "amount", "currency", "method_enum",
         "installment_no", "reference", "process_date"]

RECONCILE_KEYED_SQL = f"""
with o as {_OLD}, n as {_NEW}
select coalesce(o.payment_id, n.payment_id) payment_id,
  case when o.payment_id is null then 'added' when n.payment_id is null then 'removed' else 'changed' end status,
  case when o.payment_id is not null and n.payment_id is not null then
    nullif(concat_ws(',', {", ".join(f"case when o.{c} is distinct from n.{c} then '{c}' end" for c in _COLS)}), '') end changed_columns
from o full join n on o.payment_id = n.payment_id
where o.payment_id is null or n.payment_id is null
   or {" or ".join(f"o.{c} is distinct from n.{c}" for c in _COLS)}
"""

RECONCILE_TOTALS_SQL = f"""
with o as (select strftime(due_date, '%Y-%m') m, count(*) r, coalesce(sum(amount), 0) a from {_OLD} group by 1),
     n as (select strftime(due_date, '%Y-%m') m, count(*) r, coalesce(sum(amount), 0) a from {_NEW} group by 1)
select coalesce(o.m, n.m) due_month, coalesce(o.r, 0) old_rows, coalesce(n.r, 0) new_rows,
  cast(coalesce(o.a, 0) as decimal(24,2)) old_amount, cast(coalesce(n.a, 0) as decimal(24,2)) new_amount,
  coalesce(n.r, 0) - coalesce(o.r, 0) row_diff, cast(coalesce(n.a, 0) - coalesce(o.a, 0) as decimal(24,2)) amount_diff
from o full join n on o.m = n.m
"""
