"""Jobs that apply the legacy dialect's functions to the landed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import compat as L
from ..sources.tables import read_table


def compat_null_functions(spark: SparkSession, root: str) -> DataFrame:
    """Default dealer, notes flag and product group of every contract row."""
    c = read_table(spark, root, "contract_extracts")
    return c.select(
        "contract_id",
        L.nvl("dealer_code", "UNKNOWN").alias("dealer_or_default"),
        L.nvl2("notes", "Y", "N").alias("has_notes"),
        L.decode("product_code", "LEASE", "L", "LOAN", "P", None, "N", default="O").alias("product_group"),
    )


def compat_string_functions(spark: SparkSession, root: str) -> DataFrame:
    """Display name, tax prefix, '@' position and padded id of every customer row."""
    c = read_table(spark, root, "customer_extracts")
    return c.select(
        "customer_id",
        L.concat("full_name", F.lit(" / "), "tax_id").alias("display_name"),
        L.substr("tax_id", 1, 3).alias("tax_prefix"),
        L.instr("email", "@").alias("at_pos"),
        L.lpad("customer_id", 12, "0").alias("id_padded"),
    )


def compat_date_functions(spark: SparkSession, root: str) -> DataFrame:
    """Next due date, month start, days to pay and date text of every payment row."""
    p = read_table(spark, root, "payments")
    return p.select(
        "payment_id",
        L.add_months("due_date", 1).alias("due_plus_1m"),
        L.trunc_month("due_date").alias("due_month_start"),
        L.days_between("paid_at", "due_date").alias("days_to_pay"),
        L.to_char("due_date", "yyyyMMdd").alias("due_text"),
    )


# ---------------------------------------------------------------- reference SQL

COMPAT_NULL_FUNCTIONS_SQL = """
select contract_id, coalesce(nullif(dealer_code, ''), 'UNKNOWN') dealer_or_default,
  case when nullif(notes, '') is not null then 'Y' else 'N' end has_notes,
  case when product_code = 'LEASE' then 'L' when product_code = 'LOAN' then 'P'
       when nullif(product_code, '') is null then 'N' else 'O' end product_group
from contract_extracts
"""

COMPAT_STRING_FUNCTIONS_SQL = """
select customer_id, nullif(coalesce(full_name, '') || ' / ' || coalesce(tax_id, ''), '') display_name,
  nullif(substring(tax_id, 1, 3), '') tax_prefix, cast(instr(email, '@') as integer) at_pos,
  nullif(left(lpad(cast(customer_id as varchar), 12, '0'), 12), '') id_padded
from customer_extracts
"""

COMPAT_DATE_FUNCTIONS_SQL = """
select payment_id,
  cast(case when due_date = last_day(due_date) then last_day(due_date + interval 1 month)
       else due_date + interval 1 month end as date) due_plus_1m,
  cast(date_trunc('month', due_date) as date) due_month_start,
  epoch_us(paid_at - cast(due_date as timestamp)) / 86400000000.0 days_to_pay,
  strftime(due_date, '%Y%m%d') due_text
from payments
"""
