"""Incremental loads against plain SQL, and their rerun guarantees."""

from __future__ import annotations

import os

import pytest

from strata.plans import loads as ld
from strata.plans import models as m
from strata.operators.incremental import merge_latest
from strata.sources.tables import read_table

from .sql_compare import assert_same_rows, connect, rows_of_spark

CASES = [
    (ld.fact_payment_incremental_load, ld.FACT_PAYMENT_INCREMENTAL_LOAD_SQL),
    (ld.payments_high_water_mark, ld.PAYMENTS_HIGH_WATER_MARK_SQL),
    (ld.payments_delta_by_id, ld.PAYMENTS_DELTA_BY_ID_SQL),
    (ld.payments_delta_by_date, ld.PAYMENTS_DELTA_BY_DATE_SQL),
    (ld.payments_delta_combined, ld.PAYMENTS_DELTA_COMBINED_SQL),
    (ld.late_rows_missed_by_id_delta, ld.LATE_ROWS_MISSED_BY_ID_DELTA_SQL),
    (ld.payments_delta_condition, ld.PAYMENTS_DELTA_CONDITION_SQL),
    (ld.contracts_up_to_process_date, ld.CONTRACTS_UP_TO_PROCESS_DATE_SQL),
    (ld.contract_upsert_load, ld.CONTRACT_UPSERT_LOAD_SQL),
    (ld.customer_upsert_load, ld.CUSTOMER_UPSERT_LOAD_SQL),
    (ld.payment_corrections_merge, ld.PAYMENT_CORRECTIONS_MERGE_SQL),
    (ld.customer_payment_totals_refresh, ld.CUSTOMER_PAYMENT_TOTALS_REFRESH_SQL),
    (ld.payments_combined_delta_merge, ld.PAYMENTS_COMBINED_DELTA_MERGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), connect(sf), sql)


def test_rerun_of_id_load_adds_nothing(spark, sf, scratch):
    path = scratch + "/fact"
    once = rows_of_spark(ld.fact_payment_incremental_load(spark, sf, target=path))
    staged = m.stg_payments(read_table(spark, sf, "payments"))
    again = rows_of_spark(ld.load_above_mark(staged, path, "payment_id"))
    assert once == again


def test_merge_twice_changes_nothing(spark, sf, scratch):
    merged = ld.contract_upsert_load(spark, sf, target=scratch)
    staged = m.stg_contracts(read_table(spark, sf, "contract_extracts"))
    delta = staged.filter(staged.process_date >= ld.CONTRACTS_LOADED_BEFORE)
    twice = merge_latest(merged, delta, ["contract_id"], list(m.CONTRACT_VERSION))
    assert rows_of_spark(twice) == rows_of_spark(merged)


def test_plan_pushes_delta_filter_to_scan(spark, sf):
    plan = ld.payments_delta_by_date(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "due_date" in plan.split("PushedFilters")[1][:200]


def test_bucket_merge_twice_and_after_interrupted_swap(spark, sf, scratch):
    from strata.operators.incremental import merge_buckets

    merged = rows_of_spark(ld.contract_upsert_load(spark, sf, target=scratch))
    staged = m.stg_contracts(read_table(spark, sf, "contract_extracts"))
    delta = staged.filter(staged.process_date >= ld.CONTRACTS_LOADED_BEFORE)
    table = scratch + "/table"
    def merge():
        return rows_of_spark(merge_buckets(delta, table, ["contract_id"], list(m.CONTRACT_VERSION)))

    assert merge() == merged
    # A merge stopped during its swap leaves its staging copy and a table without some buckets; the next one mends it.
    os.rename(table, table + "_staging")
    os.mkdir(table)
    assert merge() == merged
    assert not os.path.exists(table + "_staging")
