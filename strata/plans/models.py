"""The warehouse models, bronze to gold, as functions of DataFrames.

Staging models are single projections; masters and dimensions take the
current version per key; facts attach dimension keys with -1 for unknown.
No function here reads or writes storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.clean import clean_text, decimal_from_text, lower_clean, stage_columns, upper_clean
from ..operators.dimensional import date_dimension, date_key, date_span, first_per_key, key_or_unknown
from ..operators.incremental import LEAST_BUCKETS
from ..operators.translate import enum_translations
from ..operators.versions import latest_per_key
from ..sources.bronze import ACCEPTED_COLUMNS, accepted_calls, parse_call_lines
from ..sources.workspace import stored

CONTRACT_VERSION = ("updated_at", "process_date")
CUSTOMER_VERSION = ("updated_at", "process_date")
PAYMENT_VERSION = ("process_date",)

# Product codes a contract may carry, as the contract system's code table spells them.
PRODUCT_CODES = ("LEASE", "LOAN", "BALLOON", "RENTING", "FLEET", "OPLEASE", "HIRE", "SUBS")


def stg_contracts(raw: DataFrame) -> DataFrame:
    """Staged contract versions: trimmed, blanks NULL, codes upper-case, typed amount."""
    return stage_columns(
        raw,
        {
            "contract_id": None,
            "contract_no": upper_clean("contract_no"),
            "customer_id": None,
            "dealer_code": clean_text("dealer_code"),
            "product_code": upper_clean("product_code"),
            "status_enum": None,
            "financed_amount": decimal_from_text("financed_amount", 14, 2),
            "term_months": None,
            "start_date": None,
            "updated_at": None,
            "process_date": None,
            "notes": clean_text("notes"),
        },
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Staged customer versions: trimmed, blanks NULL, tax id and segment upper, email lower."""
    return stage_columns(
        raw,
        {
            "customer_id": None,
            "tax_id": upper_clean("tax_id"),
            "full_name": clean_text("full_name"),
            "segment": upper_clean("segment"),
            "province": clean_text("province"),
            "email": lower_clean("email"),
            "created_at": None,
            "updated_at": None,
            "process_date": None,
        },
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    """Staged payment records: currency upper-case and reference trimmed, all else unchanged."""
    rules = {c: None for c in raw.columns}
    rules["currency"] = upper_clean("currency")
    rules["reference"] = clean_text("reference")
    return stage_columns(raw, rules)


def current_contracts(staged: DataFrame) -> DataFrame:
    return latest_per_key(staged, ["contract_id"], CONTRACT_VERSION, what="contract versions")


def current_customers(staged: DataFrame) -> DataFrame:
    return latest_per_key(staged, ["customer_id"], CUSTOMER_VERSION, what="customer versions")


def current_payments(staged: DataFrame) -> DataFrame:
    return latest_per_key(staged, ["payment_id"], PAYMENT_VERSION, what="payment versions")


def product_labels(code_labels: DataFrame, language: int = 10) -> DataFrame:
    """``(code, product_label)``: the least label of each product code in ``language``."""
    return (
        code_labels.filter((F.col("code_type") == "PRODUCT") & (F.col("code_langue") == F.lit(language)))
        .groupBy("code")
        .agg(F.min("label").alias("product_label"))
    )


def mas_contracts(
    contracts: DataFrame,
    customers: DataFrame,
    code_labels: DataFrame,
    enums: DataFrame,
    strings: DataFrame,
    languages: DataFrame,
) -> DataFrame:
    """Current contract widened with its customer, product label and English status label."""
    return master_from_staged(stg_contracts(contracts), stg_customers(customers), code_labels, enums, strings, languages)


def master_from_staged(
    staged_contracts: DataFrame,
    staged_customers: DataFrame,
    code_labels: DataFrame,
    enums: DataFrame,
    strings: DataFrame,
    languages: DataFrame,
) -> DataFrame:
    """The contract master from the staged contracts and customers.

    A status code with several English labels gives one row per label; rows
    are never dropped (all lookups are left joins).  The current customers
    and the status labels are stored first: the planner then knows their size
    when it chooses a join, and can split a customer with very many contracts.
    """
    c = current_contracts(staged_contracts)
    cust = stored(
        current_customers(staged_customers).select(
            F.col("customer_id").alias("_cid"), F.col("full_name").alias("customer_name"), F.col("segment").alias("customer_segment")
        ),
        "lookups",
    )
    prod = product_labels(code_labels)
    status = stored(
        enum_translations(enums, strings, languages, 4).select(
            F.col("sysenumeration_id").alias("_sid"), F.col("description_ml").alias("status_label")
        ),
        "lookups",
    )
    j = (
        c.join(cust, c["customer_id"] == cust["_cid"], "left")
        .join(prod, c["product_code"] == prod["code"], "left")
        .join(status, c["status_enum"] == status["_sid"], "left")
    )
    return j.select(
        "contract_id",
        "contract_no",
        "customer_id",
        "customer_name",
        "customer_segment",
        "dealer_code",
        "product_code",
        "product_label",
        "status_enum",
        "status_label",
        "financed_amount",
        "term_months",
        "start_date",
        "updated_at",
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """One row per customer from its current staged version; no history."""
    return current_customers(stg_customers(customers)).drop("process_date")


def dim_date(spark: SparkSession, payments: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest payment due date."""
    lo, hi = date_span(payments, "due_date")
    if lo is None:
        return date_dimension(spark, dt.date(1970, 1, 2), dt.date(1970, 1, 1))
    return date_dimension(spark, lo, hi)


def fact_payment(payments: DataFrame, contracts: DataFrame, customers: DataFrame, enums: DataFrame) -> DataFrame:
    """Current version of each payment with contract, customer and method keys (-1 unknown)."""
    return fact_from_staged(stg_payments(payments), contracts, customers, enums)


def fact_from_staged(staged: DataFrame, contracts: DataFrame, customers: DataFrame, enums: DataFrame) -> DataFrame:
    """The payment fact from staged payment records and the landed key tables."""
    return fact_from_current(current_payments(staged), contracts, customers, enums)


def fact_from_current(current: DataFrame, contracts: DataFrame, customers: DataFrame, enums: DataFrame) -> DataFrame:
    """The payment fact from the current version of each payment and the landed key tables."""
    p = key_or_unknown(current, "contract_id", contracts.select("contract_id"), "contract_key")
    p = key_or_unknown(p, "customer_id", customers.select("customer_id"), "customer_key")
    p = key_or_unknown(p, "method_enum", enums.select("sysenumeration_id"), "method_key")
    return p.select(
        "payment_id",
        "contract_key",
        "customer_key",
        "method_key",
        date_key("due_date").alias("due_date_key"),
        "paid_at",
        "amount",
        "currency",
        "installment_no",
        "process_date",
    )


def stg_calls(call_lines: DataFrame) -> DataFrame:
    """The accepted call records of the landed exports."""
    return accepted_calls(parse_call_lines(call_lines))


CALL_COLUMNS = ACCEPTED_COLUMNS


def fact_call(call_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per call id (its first landed occurrence) with date and customer keys."""
    return fact_call_from_staged(stg_calls(call_lines), customers)


def fact_call_from_staged(calls: DataFrame, customers: DataFrame) -> DataFrame:
    """The call fact from the accepted call records."""
    first = first_per_key(calls, ["call_id"], ["file_name", "line_no"])
    keyed = key_or_unknown(first, "customer_ref", customers.select("customer_id"), "customer_key")
    return keyed.select(
        "call_id",
        date_key("started_at").alias("call_date_key"),
        "started_at",
        "duration_sec",
        F.upper(F.btrim("direction", F.lit(" "))).alias("direction"),
        "extension",
        "queue",
        "customer_key",
    )


def calls_by_queue_day(calls: DataFrame) -> DataFrame:
    """Calls, inbound calls, calls of known customers and talk time per day and queue."""
    return calls.groupBy("call_date_key", "queue").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("direction") == "IN").alias("inbound"),
        F.count_if(F.col("customer_key") != -1).alias("known_customer"),
        F.coalesce(F.sum(F.col("duration_sec").cast("long")), F.lit(0).cast("long")).alias("talk_seconds"),
    )


def contract_product_labels(contracts: DataFrame, code_labels: DataFrame) -> DataFrame:
    """``(contract_id, product_label)``: one row per current contract with its product label.

    The same label the contract master carries, without the master's
    customer and status lookups, which do not change it.
    """
    c = current_contracts(stg_contracts(contracts)).select("contract_id", "product_code")
    prod = product_labels(code_labels)
    return c.join(prod, c["product_code"] == prod["code"], "left").select("contract_id", "product_label")


def payments_by_product_year(fact: DataFrame, labels: DataFrame) -> DataFrame:
    """Payment counts, exact amounts and paid counts per due year and product label.

    ``labels`` holds one product label per contract; a payment whose
    contract is unknown (-1) or has no label falls in the NULL label group.
    Payments are totalled per contract and year before labels are attached, so
    the join sees one row for each, not one per payment.
    """
    totals = fact.groupBy("contract_key", (F.col("due_date_key") / 10000).cast("int").alias("due_year")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.col("amount").cast("decimal(24,2)")).cast("decimal(24,2)").alias("amount_total"),
        F.count("paid_at").alias("paid"),
    )
    known = F.when(totals["contract_key"] != -1, totals["contract_key"])
    return (
        totals.join(labels, known == labels["contract_id"], "left")
        .groupBy("due_year", "product_label")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("amount_total").cast("decimal(24,2)").alias("amount_total"),
            F.sum("paid").alias("paid"),
        )
    )


def _month_number(date_key: Column) -> Column:
    """Months since year 0 of a ``yyyyMMdd`` key."""
    month = F.floor(date_key / 100)
    return (F.floor(month / 100) * 12 + month % 100 - 1).cast("int")


def contract_balances(fact: DataFrame) -> DataFrame:
    """What each contract had due, had paid and had open at every month end, by currency.

    ``fact`` is a stored payment fact.  A contract's months run from its first
    due month in the currency to the last due month of the whole fact.  Amounts
    are totalled per month first; each month's running totals then hold until
    the next month with payments, which fills the months between without a join
    to a calendar.  A contract with very many payments costs one row a month.
    """
    last = fact.agg(F.max(_month_number(F.col("due_date_key")))).first()[0]
    zero = F.lit(0).cast("decimal(14,2)")
    amount = F.coalesce("amount", zero)
    moves = F.array(
        F.struct(_month_number(F.col("due_date_key")).alias("month"), amount.alias("due"), zero.alias("paid"), F.lit(True).alias("is_due")),
        F.struct(_month_number(date_key("paid_at")).alias("month"), zero.alias("due"), amount.alias("paid"), F.lit(False).alias("is_due")),
    )
    pair = ["contract_key", "currency"]
    months = (
        fact.filter("contract_key <> -1")
        .select(*pair, F.inline(moves))
        .filter(F.col("month").isNotNull())
        .groupBy(*pair, "month")
        .agg(F.sum("due").alias("due"), F.sum("paid").alias("paid"), F.bool_or("is_due").alias("is_due"))
    )
    whole, in_order = Window.partitionBy(*pair), Window.partitionBy(*pair).orderBy("month")
    running = months.select(
        *pair,
        F.greatest("month", F.min(F.when(F.col("is_due"), F.col("month"))).over(whole)).alias("first"),
        F.least(F.lead("month", 1, 1 << 30).over(in_order) - 1, F.lit(last)).alias("last"),
        F.count_if("is_due").over(whole).alias("due_months"),
        F.sum("due").over(in_order).cast("decimal(24,2)").alias("due_total"),
        F.sum("paid").over(in_order).cast("decimal(24,2)").alias("paid_total"),
    )
    filled = running.filter("due_months > 0 and first <= last").withColumn("month", F.explode(F.sequence("first", "last")))
    return filled.select(
        *pair,
        F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))).alias("month_end"),
        "due_total",
        "paid_total",
        (F.col("due_total") - F.col("paid_total")).cast("decimal(24,2)").alias("open_amount"),
    )


def overdue_by_contract(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Arrears per contract: unpaid payments due before ``as_of``.

    One row per contract key with overdue payments: their number, the exact
    sum of their non-NULL amounts and the oldest due date key.  Reversals
    (negative amounts) count as they are.  One aggregation with partial
    aggregation before the shuffle, so a contract holding many payments is
    combined on the map side.
    """
    due_key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    overdue = fact.filter(F.col("paid_at").isNull() & (F.col("due_date_key") < F.lit(due_key)))
    return overdue.groupBy("contract_key").agg(
        F.count(F.lit(1)).alias("overdue_payments"),
        F.sum(F.col("amount").cast("decimal(24,2)")).cast("decimal(24,2)").alias("overdue_amount"),
        F.min("due_date_key").alias("oldest_due_date_key"),
    )


NEVER = dt.datetime(9999, 12, 31)

# Stored payments and calls for each task that lines them up in time.
FACTS_PER_TASK = 200_000


def overdue_at_calls(calls: DataFrame, payments: DataFrame) -> DataFrame:
    """What each call's customer owed when it started, and paid in the seven days after.

    ``calls`` and ``payments`` are the stored facts.  A payment is overdue from
    the day after its due date until it is paid, so the payments overdue at a
    call are the periods begun by then less those ended.  Both facts become
    moments on one time line per customer, and running totals replace a join of
    every call with every payment.  Totals are carried from day to day, so that a
    customer with a large share of all rows is spread over a task per day.
    The number of tasks follows the number of facts, so that a task needs no
    more memory when there are more.  Calls of unknown customers (-1) are left out.
    """
    tasks = max(LEAST_BUCKETS, -(-(payments.count() + calls.count()) // FACTS_PER_TASK))
    tick, week = F.expr("interval 1 microsecond"), F.expr("interval 7 days")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    key = F.col("due_date_key")
    due_date = F.make_date(F.floor(key / 10000).cast("int"), (F.floor(key / 100) % 100).cast("int"), (key % 100).cast("int"))
    periods = (
        payments.filter("customer_key <> -1")
        .select("customer_key", "due_date_key", F.date_add(due_date, 1).cast("timestamp_ntz").alias("since"), F.coalesce("paid_at", F.lit(NEVER).cast("timestamp_ntz")).alias("until"))
        .filter("since <= until")
    )
    # still open a week later: the same period, ending seven days earlier
    lasting = F.when(F.col("until") - week >= F.col("since"), one).otherwise(zero)
    periods = periods.withColumn("lasting", lasting)
    # a due date is the oldest one open from when all earlier ones are paid until its own last payment
    earlier = Window.partitionBy("customer_key").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    dues = (
        periods.groupBy("customer_key", "due_date_key", "since")
        .agg(F.max("until").alias("until"), F.count(F.lit(1)).alias("overdue"), F.sum("lasting").alias("lasting"))
        .repartition(tasks, "customer_key")
        .withColumn("cleared", F.max("until").over(earlier))
    )
    is_oldest = F.col("cleared").isNull() | (F.col("until") > F.col("cleared"))
    begun = F.array(
        F.struct(F.col("since").alias("at"), "overdue", "lasting", F.lit(None).cast("int").alias("oldest")),
        F.struct(F.greatest("since", F.col("cleared") + tick).alias("at"), zero.alias("overdue"), zero.alias("lasting"), F.when(is_oldest, F.col("due_date_key")).alias("oldest")),
    )
    ended = F.array(
        F.struct((F.col("until") + tick).alias("at"), (-one).alias("overdue"), zero.alias("lasting")),
        F.struct((F.col("until") - week + tick).alias("at"), zero.alias("overdue"), (-F.col("lasting")).alias("lasting")),
    )
    moments = (
        dues.select("customer_key", F.inline(begun))
        .unionByName(periods.filter(F.col("until") < F.lit(NEVER)).select("customer_key", F.inline(ended)).withColumn("oldest", F.lit(None).cast("int")))
        .filter("overdue <> 0 or lasting <> 0 or oldest is not null")
        .withColumn("call", F.lit(None).cast("struct<call_id: bigint, direction: string>"))
    )
    asked = calls.filter("customer_key <> -1").select(
        "customer_key", F.col("started_at").alias("at"), zero.alias("overdue"), zero.alias("lasting"), F.lit(None).cast("int").alias("oldest"),
        F.struct("call_id", "direction").alias("call"),
    )
    line = moments.unionByName(asked).withColumn("day", F.to_date("at"))
    totals = [F.sum("overdue").alias("overdue"), F.sum("lasting").alias("lasting"), F.max("oldest").alias("oldest")]
    before = Window.partitionBy("customer_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        line.repartition(tasks, "customer_key", "day")
        .groupBy("customer_key", "day")
        .agg(*totals, F.count("call").alias("calls"))
        .repartition(tasks, "customer_key")
        .select("customer_key", "day", "calls", *[f(c).over(before).alias(c) for f, c in ((F.sum, "overdue"), (F.sum, "lasting"), (F.max, "oldest"))])
        .filter("calls > 0")
        .select("customer_key", "day", F.col("day").cast("timestamp_ntz").alias("at"), "overdue", "lasting", "oldest", F.lit(None).cast(moments.schema["call"].dataType).alias("call"))
    )
    so_far = Window.partitionBy("customer_key", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    overdue, open_later = F.sum("overdue").over(so_far), F.sum("lasting").over(so_far)
    return (
        line.unionByName(carried)
        .repartition(tasks, "customer_key", "day")
        .select("customer_key", "at", "call", overdue.alias("overdue"), (overdue - open_later).alias("paid"), F.max("oldest").over(so_far).alias("oldest"))
        .filter("call is not null")
        .select(
            "call.call_id",
            "customer_key",
            F.col("at").alias("started_at"),
            "call.direction",
            "overdue",
            F.when(F.col("overdue") > 0, F.col("oldest")).alias("oldest_due_date_key"),
            F.col("paid").alias("paid_within_7_days"),
        )
    )
