"""Warehouse jobs, bronze to gold, over a folder of landed tables.

Each job takes ``(spark, root)``: ``root`` holds the landed tables as
``<root>/<table>.parquet``.  Jobs that store models write below the shared
folder the session names in ``spark.checkpoint.dir`` and return the stored
rows read back.  The ``*_SQL`` constants state what a job returns in plain
SQL over views named after the landed tables; tests compare them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.incremental import audit_columns, buckets_for, merge_buckets, write_bucketed
from ..operators.parties import parties
from ..operators.quality import Check, check_accepted_values, check_not_null, check_relationships, check_unique
from ..operators.quality import failing_rows, quality_report
from ..operators.versions import periods, with_value_on_day
from ..sources.bronze import parse_call_lines
from ..sources.sinks import overwrite_partitions, register_view, write_partitioned, write_table
from ..sources.tables import read_table
from ..sources.workspace import run_folder, stored
from . import models as m

# The example run of the landing jobs: its id and start time.
EXAMPLE_RUN_ID = "run-20260701-0001"
EXAMPLE_RUN_TS = dt.datetime(2026, 7, 1, 2, 0, 0)

# Staging models stay views up to this many rows; above it they are stored.
VIEW_ROW_LIMIT = 10_000_000


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- landing


def land_call_logs(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land the telephony exports: the bronze call table, with rejects beside it.

    Every line is parsed once, and accepted and rejected lines are written
    in one pass, partitioned by outcome: ``<target>/lines/outcome=accepted``
    is the bronze call table and ``<target>/lines/outcome=rejected`` the
    reject table (``file_name, line_no, line, reason``).  Headers and blank
    lines are dropped.  Returns the bronze call table.
    """
    target = target or run_folder(spark, "land_call_logs")
    parsed = parse_call_lines(_t(spark, root, "call_log_lines"))
    landed = parsed.filter(F.col("_kind").isin("accepted", "rejected")).select(
        *m.CALL_COLUMNS, "line", "reason", F.col("_kind").alias("outcome")
    )
    landed.write.mode("overwrite").partitionBy("outcome").parquet(os.path.join(target, "lines"))
    return call_table(spark, target)


def call_table(spark: SparkSession, target: str) -> DataFrame:
    """The bronze call table of a landing folder."""
    return _call_lines(spark, target, "accepted").select(*m.CALL_COLUMNS)


def call_rejects(spark: SparkSession, target: str) -> DataFrame:
    """The reject table of a landing folder: ``file_name, line_no, line, reason``."""
    return _call_lines(spark, target, "rejected").select("file_name", "line_no", "line", "reason")


def _call_lines(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    """Lines of one outcome; the schema is declared, since a landing without lines stores no file to take it from."""
    schema = parse_call_lines(spark.createDataFrame([], "file_name string, line_no int, line string")).drop("_kind").schema.add("outcome", "string")
    return spark.read.schema(schema).parquet(os.path.join(target, "lines")).filter(F.col("outcome") == outcome)


def land_contract_extracts(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    run_id: str = EXAMPLE_RUN_ID,
    run_ts: dt.datetime = EXAMPLE_RUN_TS,
) -> DataFrame:
    """Land the contract extracts in bronze, stamped with the run's audit columns.

    The bronze table is partitioned by run id and each run overwrites only
    its own partition, so rerunning a run replaces its rows.  Returns this
    run's landed rows.
    """
    target = target or os.path.join(run_folder(spark, "land_contract_extracts"), "contract_extracts")
    stamped = audit_columns(_t(spark, root, "contract_extracts"), run_id, run_ts)
    stored = overwrite_partitions(stamped, target, ["process_id"])
    return stored.filter(F.col("process_id") == F.lit(run_id))


# ---------------------------------------------------------------- models


def stage_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Silver staging of the contract extracts, one row per landed row."""
    return m.stg_contracts(_t(spark, root, "contract_extracts"))


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Silver staging of the customer extracts, one row per landed row."""
    return m.stg_customers(_t(spark, root, "customer_extracts"))


def stage_payments(spark: SparkSession, root: str) -> DataFrame:
    """Silver staging of the payment feed, one row per landed row."""
    return m.stg_payments(_t(spark, root, "payments"))


def _master(spark: SparkSession, root: str) -> DataFrame:
    return m.mas_contracts(
        _t(spark, root, "contract_extracts"),
        _t(spark, root, "customer_extracts"),
        _t(spark, root, "code_labels"),
        _t(spark, root, "enumerations"),
        _t(spark, root, "translated_strings"),
        _t(spark, root, "languages"),
    )


def master_contracts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The contract master, stored as table ``mas_contracts``."""
    target = target or os.path.join(run_folder(spark, "master_contracts"), "mas_contracts")
    return write_table(_master(spark, root), target)


def dim_customer(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The customer dimension, rebuilt in full as table ``dim_customer``."""
    target = target or os.path.join(run_folder(spark, "dim_customer"), "dim_customer")
    return write_table(m.dim_customer(_t(spark, root, "customer_extracts")), target)


def customer_parties(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The customer ids of each person or company, by the tax ids of all their versions, stored as a table."""
    target = target or os.path.join(run_folder(spark, "customer_parties"), "customer_parties")
    staged = m.stg_customers(_t(spark, root, "customer_extracts"))
    found = parties(staged.select("customer_id"), staged.select(F.col("customer_id").alias("member"), F.col("tax_id").alias("identifier")))
    return write_table(found.toDF("customer_id", "party_id", "customers"), target)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar over the payment due dates."""
    return m.dim_date(spark, _t(spark, root, "payments"))


def _fact_payment(spark: SparkSession, root: str) -> DataFrame:
    return m.fact_payment(
        _t(spark, root, "payments"),
        _t(spark, root, "contract_extracts"),
        _t(spark, root, "customer_extracts"),
        _t(spark, root, "enumerations"),
    )


def fact_payment(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The payment fact, stored partitioned by due month."""
    target = target or os.path.join(run_folder(spark, "fact_payment"), "fact_payment")
    return _by_due_month(_fact_payment(spark, root), target)


def _by_due_month(fact: DataFrame, target: str) -> DataFrame:
    """Store a fact with a ``due_date_key`` partitioned by its month."""
    month = (F.col("due_date_key") / 100).cast("int")
    return write_partitioned(fact.withColumn("due_month", month), target, "due_month").drop("due_month")


def fact_payment_status_at_due(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The payment fact with the status that each contract had on the due date, stored by due month.

    Later changes of a contract never alter the status of its earlier payments.
    Payments of unknown contracts (-1), and those due before their contract's
    first version, have no status.
    """
    target = target or run_folder(spark, "fact_payment_status_at_due")
    fact = fact_payment(spark, root, os.path.join(target, "fact_payment"))
    columns = ["payment_id", "contract_key", "due_date_key", "paid_at", "amount", "currency"]
    history = contract_status_history(spark, root).filter("contract_id <> -1").select("contract_id", "status_enum", F.col("valid_from").alias("status_since"))
    dated = with_value_on_day(fact.select(*columns), "contract_key", "due_date_key", history, "contract_id", "status_since")
    return _by_due_month(dated.select(*columns, "status_enum", "status_since"), os.path.join(target, "fact_payment_status_at_due"))


def fact_contract_balance(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Month-end balances of every contract, stored beside the payment fact they come from."""
    target = target or run_folder(spark, "fact_contract_balance")
    fact = fact_payment(spark, root, os.path.join(target, "fact_payment"))
    return write_table(m.contract_balances(fact), os.path.join(target, "fact_contract_balance"))


def contract_status_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods each contract spent in each status, from all delivered versions."""
    return periods(_t(spark, root, "contract_extracts"), "contract_id", "status_enum", "updated_at", "process_date")


def fact_call(spark: SparkSession, root: str) -> DataFrame:
    """The call fact: one row per landed call id."""
    return m.fact_call(_t(spark, root, "call_log_lines"), _t(spark, root, "customer_extracts"))


def call_overdue_payments(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Each known customer's calls with the payments then overdue, stored beside the two facts that they come from.

    Shows whether calls bring money in: how much was owed, since when, and how
    many of those payments came within a week.
    """
    target = target or run_folder(spark, "call_overdue_payments")
    payments = fact_payment(spark, root, os.path.join(target, "fact_payment"))
    calls = write_table(fact_call(spark, root), os.path.join(target, "fact_call"))
    return write_table(m.overdue_at_calls(calls, payments), os.path.join(target, "call_overdue_payments"))


def calls_by_queue_day(spark: SparkSession, root: str) -> DataFrame:
    """Telephony traffic per day and queue."""
    return m.calls_by_queue_day(fact_call(spark, root))


# Landing time splitting the example incremental load of current payments.
INCREMENTAL_SPLIT = dt.datetime(2025, 7, 1)


def incrementally_loaded_payments(spark: SparkSession, root: str, folder: str, split: dt.datetime = INCREMENTAL_SPLIT) -> DataFrame:
    """The current payments, loaded in two runs: rows landed before ``split``, then the rest.

    The second run merges the later rows into the key buckets they touch,
    the newer version winning, so the table equals a one-shot load.
    """
    landed = _t(spark, root, "payments")
    staged = m.stg_payments(landed)
    table = os.path.join(folder, "current_payments")
    first = m.current_payments(staged.filter(F.col("process_date") < F.lit(split)))
    write_bucketed(first, table, ["payment_id"], buckets_for(landed))
    later = staged.filter(F.col("process_date") >= F.lit(split))
    return merge_buckets(later, table, ["payment_id"], list(m.PAYMENT_VERSION), delta_wins=False)


def payments_by_product_year(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Payments per due year and product label over the incrementally loaded payment fact."""
    folder = target or run_folder(spark, "payments_by_product_year")
    current = incrementally_loaded_payments(spark, root, folder)
    fact = m.fact_from_current(
        current, _t(spark, root, "contract_extracts"), _t(spark, root, "customer_extracts"), _t(spark, root, "enumerations")
    )
    labels = m.contract_product_labels(_t(spark, root, "contract_extracts"), _t(spark, root, "code_labels"))
    return m.payments_by_product_year(fact, labels)


# The date the example arrears report is taken at.
ARREARS_AS_OF = dt.date(2026, 1, 1)


def overdue_by_contract(spark: SparkSession, root: str, as_of: dt.date = ARREARS_AS_OF) -> DataFrame:
    """Unpaid payments past due per contract, from the payment fact."""
    return m.overdue_by_contract(_fact_payment(spark, root), as_of)


# Days after its change in the source past which a version counts as landed late.
LATE_AFTER_DAYS = 30


def late_landings(spark: SparkSession, root: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per extract table and landing month: versions landed, landed late, and the longest delay.

    A version is late when it lands more than ``late_after_days`` days after
    its change in the source (``process_date - updated_at``).  Late versions
    are the ones an incremental load by landing time or id can miss.  One
    aggregation per table, combined before the shuffle.
    """
    parts = []
    for table in ("contract_extracts", "customer_extracts"):
        t = _t(spark, root, table)
        delay = F.timestamp_diff("MICROSECOND", F.col("updated_at"), F.col("process_date")).cast("double") / F.lit(86_400_000_000.0)
        parts.append(
            t.groupBy(F.date_format("process_date", "yyyy-MM").alias("landing_month")).agg(
                F.count(F.lit(1)).alias("versions"),
                F.count_if(delay > F.lit(late_after_days)).alias("late_versions"),
                F.max(delay).alias("max_delay_days"),
            ).select(F.lit(table).alias("table_name"), "landing_month", "versions", "late_versions", "max_delay_days")
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- data tests


def check_not_null_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows without a contract."""
    return check_not_null(_t(spark, root, "payments"), "contract_id")


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids delivered in more than one row, with their row counts."""
    return check_unique(_t(spark, root, "payments"), "payment_id", "occurrences")


def check_accepted_status(spark: SparkSession, root: str) -> DataFrame:
    """Contract rows whose status code is not a contract status."""
    statuses = _t(spark, root, "enumerations").filter(F.col("enum_type") == "CONTRACT_STATUS")
    return check_accepted_values(_t(spark, root, "contract_extracts"), "status_enum", statuses.select("sysenumeration_id"))


def check_orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows whose contract id names no contract."""
    return check_relationships(_t(spark, root, "payments"), "contract_id", _t(spark, root, "contract_extracts"), "contract_id")


# ---------------------------------------------------------------- whole runs

# Every model of the warehouse: the models it reads, in dependency order.
MODEL_INPUTS = {
    "stg_contracts": (),
    "stg_customers": (),
    "stg_payments": (),
    "stg_calls": (),
    "mas_contracts": ("stg_contracts", "stg_customers"),
    "dim_customer": ("stg_customers",),
    "dim_date": ("stg_payments",),
    "fact_payment": ("stg_payments",),
    "fact_call": ("stg_calls",),
}

LAYER_OF_PREFIX = {"stg_": "staging", "mas_": "master", "dim_": "dimension", "fact_": "fact"}


def layer_of(model: str) -> str:
    for prefix, layer in LAYER_OF_PREFIX.items():
        if model.startswith(prefix):
            return layer
    raise ValueError(f"model {model!r} has no layer prefix")


def dependency_order(inputs: dict[str, tuple]) -> list[str]:
    """Models ordered so each follows every model it reads; a cycle raises."""
    done: list[str] = []
    pending = dict(inputs)
    while pending:
        ready = sorted(n for n, deps in pending.items() if all(d in done for d in deps))
        if not ready:
            raise ValueError(f"models on a cycle: {sorted(pending)}")
        done += ready
        for n in ready:
            del pending[n]
    return done


def _build(spark: SparkSession, root: str, name: str, built: dict[str, DataFrame]) -> DataFrame:
    """One model from the landed tables and the models already built."""
    def t(table: str) -> DataFrame:
        return _t(spark, root, table)

    if name == "stg_contracts":
        return m.stg_contracts(t("contract_extracts"))
    if name == "stg_customers":
        return m.stg_customers(t("customer_extracts"))
    if name == "stg_payments":
        return m.stg_payments(t("payments"))
    if name == "stg_calls":
        return m.stg_calls(t("call_log_lines"))
    if name == "mas_contracts":
        return m.master_from_staged(
            built["stg_contracts"], built["stg_customers"], t("code_labels"),
            t("enumerations"), t("translated_strings"), t("languages"),
        )
    if name == "dim_customer":
        return m.current_customers(built["stg_customers"]).drop("process_date")
    if name == "dim_date":
        return m.dim_date(spark, built["stg_payments"])
    if name == "fact_payment":
        return m.fact_from_staged(built["stg_payments"], t("contract_extracts"), t("customer_extracts"), t("enumerations"))
    if name == "fact_call":
        return m.fact_call_from_staged(built["stg_calls"], t("customer_extracts"))
    raise ValueError(f"unknown model {name!r}")


def materialization_of(layer: str, rows: int) -> str:
    if layer == "staging":
        return "table" if rows > VIEW_ROW_LIMIT else "view"
    return "incremental" if layer == "fact" else "table"


# Key of each fact, by which it is stored in buckets for later incremental loads, and the landed table it is loaded from.
FACT_KEYS = {"fact_payment": "payment_id", "fact_call": "call_id"}
FACT_SOURCES = {"fact_payment": "payments", "fact_call": "call_log_lines"}


def _run_models(spark: SparkSession, root: str, target: str, load_fact: Callable) -> DataFrame:
    """Build every model in dependency order; ``load_fact(name, built)`` stores a fact.

    Returns model, layer, materialization, row count and the rows that
    ``load_fact`` inserted and updated.  A failing model raises and stops the
    run there.
    """
    built: dict[str, DataFrame] = {}
    report = []
    for name in dependency_order(MODEL_INPUTS):
        layer, inserted, updated = layer_of(name), None, None
        if layer == "fact":
            df, inserted, updated = load_fact(name, built)
            rows = df.count()
            how = materialization_of(layer, rows)
        else:
            df = _build(spark, root, name, built)
            if layer == "staging":
                rows = df.count()
                how = materialization_of(layer, rows)
                df = write_table(df, os.path.join(target, name)) if how == "table" else register_view(df, name)
            else:
                how = materialization_of(layer, 0)
                df = write_table(df, os.path.join(target, name))
                rows = df.count()
        built[name] = df
        report.append((name, layer, how, rows, inserted, updated))
    schema = "model string, layer string, materialization string, row_count bigint, inserted bigint, updated bigint"
    return spark.createDataFrame(report, schema)


def warehouse_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build every model in dependency order and report what was built.

    Staging models become views unless they exceed the row limit; masters
    and dimensions are stored tables; facts are stored in full, in key buckets
    that ``warehouse_rerun`` loads incrementally.
    """
    target = target or run_folder(spark, "warehouse_run")

    def load_fact(name: str, built: dict[str, DataFrame]) -> tuple[DataFrame, None, None]:
        fact, buckets = _build(spark, root, name, built), buckets_for(_t(spark, root, FACT_SOURCES[name]))
        return write_bucketed(fact, os.path.join(target, name), [FACT_KEYS[name]], buckets), None, None

    return _run_models(spark, root, target, load_fact).drop("inserted", "updated")


def warehouse_rerun(spark: SparkSession, root: str, target: str, landed_from: dt.datetime, files_from: str) -> DataFrame:
    """Run the warehouse of ``target`` again after another landing into ``root``.

    The landing's rows have a ``process_date`` from ``landed_from`` on, its
    call exports a file name from ``files_from`` on.  Facts are not rebuilt:
    only payments and calls that the landing delivers, or whose contract or
    customer it makes known, are built again, and those that differ from the
    stored row are merged.  Repeating a rerun changes nothing.

    Reports as ``warehouse_run`` does, with the rows inserted and updated in each fact.
    """

    def arrived(table: str, key: str, model: str) -> DataFrame:
        """Keys that the earlier run's model doesn't hold; stored, since this run replaces the model."""
        before = spark.read.parquet(os.path.join(target, model)).select(key)
        return stored(_t(spark, root, table).select(key).distinct().join(before, key, "left_anti"), "arrived")

    contracts = arrived("contract_extracts", "contract_id", "mas_contracts")
    customers = arrived("customer_extracts", "customer_id", "dim_customer")

    def touched(name: str, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """The fact's staging model, reduced to every row of the keys to build again."""
        staging, fresh, parents = {
            "fact_payment": (
                "stg_payments",
                ~F.coalesce(F.col("process_date") < F.lit(landed_from), F.lit(False)),
                (("contract_id", contracts), ("customer_id", customers)),
            ),
            "fact_call": ("stg_calls", F.col("file_name") >= F.lit(files_from), (("customer_ref", customers),)),
        }[name]
        rows, key = built[staging], FACT_KEYS[name]
        keys = rows.filter(fresh).select(key)
        for column, parent in parents:
            keys = keys.unionByName(rows.join(parent.toDF(column), column, "left_semi").select(key))
        return built | {staging: rows.join(stored(keys.distinct(), "touched"), key, "left_semi")}

    def load_fact(name: str, built: dict[str, DataFrame]) -> tuple[DataFrame, int, int]:
        path, key = os.path.join(target, name), FACT_KEYS[name]
        fact = _build(spark, root, name, touched(name, built))
        before = spark.read.parquet(path).select(F.col(key).alias("_key"), F.struct(*fact.columns).alias("_before"))
        row = F.struct(*[fact[c] for c in fact.columns])
        compared = fact.join(before, fact[key] == before["_key"], "left").filter(~row.eqNullSafe(F.col("_before")))
        changed = stored(compared.select(*fact.columns, F.col("_key").isNull().alias("_new")), "changed")
        inserted, updated = changed.agg(F.count_if("_new"), F.count_if(~F.col("_new"))).first()
        # a key has one changed row, so any column orders them
        merged = merge_buckets(changed.drop("_new"), path, [key], [key])
        return merged, inserted, updated

    return _run_models(spark, root, target, load_fact)


# The warehouse's data tests, as (test, model, column) with their parameters.
WAREHOUSE_CHECKS = (
    Check("not_null", "fact_payment", "payment_id"),
    Check("unique", "fact_payment", "payment_id"),
    Check("unique", "dim_customer", "customer_id"),
    Check("not_null", "mas_contracts", "customer_id"),
    Check("accepted_values", "mas_contracts", "product_code", values=m.PRODUCT_CODES),
    Check("relationships", "stg_payments", "contract_id", parent="stg_contracts", parent_key="contract_id"),
    Check("not_null", "mas_contracts", "status_label"),
)


def warehouse_tests(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the data tests over the models; failing rows go to a results table.

    The models are built once and stored, and every test reads the stored
    tables.  Returns one row per test with its failure count and status.
    """
    target = target or run_folder(spark, "warehouse_tests")
    stg_contracts = m.stg_contracts(_t(spark, root, "contract_extracts"))
    stg_customers = m.stg_customers(_t(spark, root, "customer_extracts"))
    stg_payments = m.stg_payments(_t(spark, root, "payments"))
    tables = {
        "stg_contracts": stg_contracts,
        "stg_payments": stg_payments,
        "mas_contracts": write_table(
            m.master_from_staged(
                stg_contracts, stg_customers, _t(spark, root, "code_labels"), _t(spark, root, "enumerations"),
                _t(spark, root, "translated_strings"), _t(spark, root, "languages"),
            ),
            os.path.join(target, "mas_contracts"),
        ),
        "dim_customer": write_table(
            m.current_customers(stg_customers).drop("process_date"), os.path.join(target, "dim_customer")
        ),
        "fact_payment": write_table(
            m.fact_from_staged(
                stg_payments, _t(spark, root, "contract_extracts"), _t(spark, root, "customer_extracts"),
                _t(spark, root, "enumerations"),
            ),
            os.path.join(target, "fact_payment"),
        ),
    }
    failures = [failing_rows(c, tables) for c in WAREHOUSE_CHECKS]
    all_failures = failures[0]
    for f in failures[1:]:
        all_failures = all_failures.unionByName(f)
    write_table(all_failures, os.path.join(target, "test_failures"))
    return quality_report(WAREHOUSE_CHECKS, tables)


# ---------------------------------------------------------------- reference SQL

_CLEAN = "nullif(trim({0}, ' '), '')"


def _clean(c: str) -> str:
    return _CLEAN.format(c)


STAGE_CONTRACTS_SQL = f"""
select contract_id, upper({_clean('contract_no')}) contract_no, customer_id, {_clean('dealer_code')} dealer_code,
  upper({_clean('product_code')}) product_code, status_enum,
  case when regexp_full_match({_clean('financed_amount')}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
       then cast(round(cast({_clean('financed_amount')} as decimal(38,18)), 2) as decimal(14,2)) end financed_amount,
  term_months, start_date, updated_at, process_date, {_clean('notes')} notes
from contract_extracts
"""

STAGE_CUSTOMERS_SQL = f"""
select customer_id, upper({_clean('tax_id')}) tax_id, {_clean('full_name')} full_name, upper({_clean('segment')}) segment,
  {_clean('province')} province, lower({_clean('email')}) email, created_at, updated_at, process_date
from customer_extracts
"""

STAGE_PAYMENTS_SQL = f"""
select payment_id, contract_id, customer_id, due_date, paid_at, amount, upper({_clean('currency')}) currency,
  method_enum, installment_no, {_clean('reference')} reference, process_date
from payments
"""

ENUM_LABELS_ENGLISH_SQL = """
select e.sysenumeration_id, coalesce(o.translation, p.translation, e.description) description_ml
from enumerations e
left join translated_strings o on o.multilanguagestring_id = e.description_mlid and o.language_id = 4
left join translated_strings p on p.multilanguagestring_id = e.description_mlid
  and p.language_id = (select parentlanguage_id from languages where language_id = 4)
"""

MASTER_CONTRACTS_SQL = f"""
with c as (select * from ({STAGE_CONTRACTS_SQL}) qualify row_number() over
             (partition by contract_id order by updated_at desc, process_date desc) = 1),
     cu as (select * from ({STAGE_CUSTOMERS_SQL}) qualify row_number() over
             (partition by customer_id order by updated_at desc, process_date desc) = 1),
     pl as (select code, min(label) label from code_labels where code_type = 'PRODUCT' and code_langue = 10 group by code),
     st as ({ENUM_LABELS_ENGLISH_SQL})
select c.contract_id, c.contract_no, c.customer_id, cu.full_name customer_name, cu.segment customer_segment,
  c.dealer_code, c.product_code, pl.label product_label, c.status_enum, st.description_ml status_label,
  c.financed_amount, c.term_months, c.start_date, c.updated_at
from c left join cu on c.customer_id = cu.customer_id
left join pl on c.product_code = pl.code
left join st on c.status_enum = st.sysenumeration_id
"""

DIM_CUSTOMER_SQL = f"""
select customer_id, tax_id, full_name, segment, province, email, created_at, updated_at
from ({STAGE_CUSTOMERS_SQL})
qualify row_number() over (partition by customer_id order by updated_at desc, process_date desc) = 1
"""

DIM_DATE_SQL = """
select cast(year(d) * 10000 + month(d) * 100 + day(d) as integer) date_key, cast(d as date) "date",
  cast(year(d) as integer) "year", cast(quarter(d) as integer) "quarter", cast(month(d) as integer) "month",
  cast(day(d) as integer) "day", cast(isodow(d) as integer) iso_weekday, cast(d as date) = last_day(d) is_month_end
from (select unnest(generate_series(min(due_date)::timestamp, max(due_date)::timestamp, interval 1 day)) d from payments)
"""

FACT_PAYMENT_SQL = f"""
with p as (select * from ({STAGE_PAYMENTS_SQL}) qualify row_number() over
             (partition by payment_id order by process_date desc) = 1)
select payment_id,
  case when contract_id in (select contract_id from contract_extracts) then contract_id else -1 end contract_key,
  case when customer_id in (select customer_id from customer_extracts) then customer_id else -1 end customer_key,
  case when method_enum in (select sysenumeration_id from enumerations) then method_enum else -1 end method_key,
  cast(year(due_date) * 10000 + month(due_date) * 100 + day(due_date) as integer) due_date_key,
  paid_at, amount, currency, installment_no, process_date
from p
"""

CHECK_NOT_NULL_PAYMENTS_SQL = "select * from payments where contract_id is null"

CHECK_UNIQUE_KEYS_SQL = """
select payment_id, count(*) occurrences from payments where payment_id is not null
group by payment_id having count(*) > 1
"""

CHECK_ACCEPTED_STATUS_SQL = """
select * from contract_extracts where status_enum is not null
  and status_enum not in (select sysenumeration_id from enumerations where enum_type = 'CONTRACT_STATUS')
"""

CHECK_ORPHAN_PAYMENTS_SQL = """
select * from payments p where contract_id is not null
  and not exists (select 1 from contract_extracts c where c.contract_id = p.contract_id)
"""

PAYMENTS_BY_PRODUCT_YEAR_SQL = f"""
with f as ({FACT_PAYMENT_SQL}),
     l as (select contract_id, max(product_label) product_label from ({MASTER_CONTRACTS_SQL}) group by contract_id)
select cast(f.due_date_key // 10000 as integer) due_year,
  case when f.contract_key <> -1 then l.product_label end product_label,
  count(*) payments, cast(sum(cast(amount as decimal(24,2))) as decimal(24,2)) amount_total, count(paid_at) paid
from f left join l on f.contract_key = l.contract_id
group by all
"""

WAREHOUSE_TESTS_SQL = f"""
with f as ({FACT_PAYMENT_SQL}), d as ({DIM_CUSTOMER_SQL}), m as ({MASTER_CONTRACTS_SQL}),
     sp as ({STAGE_PAYMENTS_SQL}), sc as ({STAGE_CONTRACTS_SQL}),
     t as (
  select 'not_null' test, 'fact_payment' model, 'payment_id' column_name, count(*) filter (where payment_id is null) failures from f
  union all select 'unique', 'fact_payment', 'payment_id',
    (select count(*) from (select payment_id from f where payment_id is not null group by 1 having count(*) > 1))
  union all select 'unique', 'dim_customer', 'customer_id',
    (select count(*) from (select customer_id from d where customer_id is not null group by 1 having count(*) > 1))
  union all select 'not_null', 'mas_contracts', 'customer_id', (select count(*) from m where customer_id is null)
  union all select 'accepted_values', 'mas_contracts', 'product_code',
    (select count(*) from m where product_code is not null
       and product_code not in ('LEASE', 'LOAN', 'BALLOON', 'RENTING', 'FLEET', 'OPLEASE', 'HIRE', 'SUBS'))
  union all select 'relationships', 'stg_payments', 'contract_id',
    (select count(*) from sp where contract_id is not null and contract_id not in (select contract_id from sc))
  union all select 'not_null', 'mas_contracts', 'status_label', (select count(*) from m where status_label is null))
select test, model, column_name, failures, case when failures = 0 then 'pass' else 'fail' end status from t
"""

OVERDUE_BY_CONTRACT_SQL = f"""
select contract_key, count(*) overdue_payments, cast(sum(cast(amount as decimal(24,2))) as decimal(24,2)) overdue_amount,
  min(due_date_key) oldest_due_date_key
from ({FACT_PAYMENT_SQL}) where paid_at is null and due_date_key < 20260101
group by contract_key
"""

CONTRACT_STATUS_HISTORY_SQL = """
with v as (select contract_id, updated_at, status_enum from contract_extracts qualify row_number() over
             (partition by contract_id, updated_at order by process_date desc nulls last, status_enum desc nulls last) = 1),
     s as (select *, lag(status_enum) over w before, row_number() over w n from v
           window w as (partition by contract_id order by updated_at nulls first))
select contract_id, status_enum, updated_at valid_from,
  lead(updated_at) over (partition by contract_id order by updated_at nulls first) valid_to
from s where n = 1 or status_enum is distinct from before
"""

CUSTOMER_PARTIES_SQL = f"""
with recursive t as (select distinct customer_id, tax_id from ({STAGE_CUSTOMERS_SQL})),
  links as (select distinct a.customer_id a, b.customer_id b from t a join t b using (tax_id)),
  reached(customer_id, other) as (select customer_id, customer_id from t union select r.customer_id, l.b from reached r join links l on r.other = l.a)
select customer_id, min(other) party_id, count(*) customers from reached group by customer_id
"""

FACT_PAYMENT_STATUS_AT_DUE_SQL = f"""
with f as (select *, strptime(cast(due_date_key as varchar), '%Y%m%d') + interval 1 day - interval 1 microsecond day_end from ({FACT_PAYMENT_SQL}))
select payment_id, contract_key, due_date_key, paid_at, amount, currency, status_enum, valid_from status_since
from f asof left join ({CONTRACT_STATUS_HISTORY_SQL}) h on f.contract_key = h.contract_id and f.day_end >= h.valid_from
"""

# Over the two stored facts, not the landed tables.
CALL_OVERDUE_PAYMENTS_SQL = """
with p as (select *, strptime(cast(due_date_key as varchar), '%Y%m%d') due from fact_payment)
select call_id, c.customer_key, started_at, direction, count(due_date_key) overdue, min(due_date_key) oldest_due_date_key,
  count(*) filter (where paid_at < started_at + interval 7 days) paid_within_7_days
from fact_call c left join p on p.customer_key = c.customer_key and due < date_trunc('day', started_at)
  and (paid_at is null or paid_at >= started_at)
where c.customer_key <> -1 group by all
"""

FACT_CONTRACT_BALANCE_SQL = f"""
with f as (select contract_key, currency, coalesce(amount, 0) amount, last_day(cast(paid_at as date)) paid,
             last_day(strptime(cast(due_date_key as varchar), '%Y%m%d')) due from ({FACT_PAYMENT_SQL})),
     spans as (select contract_key, currency, min(due) first_due from f where contract_key <> -1 group by all),
     months as (select contract_key, currency, last_day(unnest(generate_series(
                  date_trunc('month', first_due)::timestamp, (select max(due) from f)::timestamp, interval 1 month))) month_end from spans),
     t as (select m.contract_key, m.currency, m.month_end,
             coalesce(sum(amount) filter (where due <= month_end), 0) due_total,
             coalesce(sum(amount) filter (where paid <= month_end), 0) paid_total
           from months m join f on f.contract_key = m.contract_key and f.currency is not distinct from m.currency group by all)
select contract_key, currency, month_end, due_total, paid_total, due_total - paid_total open_amount from t
"""

LATE_LANDINGS_SQL = "\nunion all\n".join(
    f"""select '{t}' table_name, strftime(process_date, '%Y-%m') landing_month, count(*) versions,
  count(*) filter (where epoch_us(process_date - updated_at) / 86400000000.0 > 30) late_versions,
  max(epoch_us(process_date - updated_at) / 86400000000.0) max_delay_days
from {t} group by 2"""
    for t in ("contract_extracts", "customer_extracts")
)
