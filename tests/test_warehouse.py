"""Warehouse models against plain SQL over the same landed tables."""

from __future__ import annotations

import pytest

from strata.plans import migration
from strata.plans import warehouse as w

from .sql_compare import assert_same_rows, connect

CASES = [
    (w.stage_contracts, w.STAGE_CONTRACTS_SQL),
    (w.stage_customers, w.STAGE_CUSTOMERS_SQL),
    (w.stage_payments, w.STAGE_PAYMENTS_SQL),
    (w.master_contracts, w.MASTER_CONTRACTS_SQL),
    (w.dim_customer, w.DIM_CUSTOMER_SQL),
    (w.dim_date, w.DIM_DATE_SQL),
    (w.fact_payment, w.FACT_PAYMENT_SQL),
    (w.check_not_null_payments, w.CHECK_NOT_NULL_PAYMENTS_SQL),
    (w.check_unique_keys, w.CHECK_UNIQUE_KEYS_SQL),
    (w.check_accepted_status, w.CHECK_ACCEPTED_STATUS_SQL),
    (w.check_orphan_payments, w.CHECK_ORPHAN_PAYMENTS_SQL),
    (w.payments_by_product_year, w.PAYMENTS_BY_PRODUCT_YEAR_SQL),
    (w.warehouse_tests, w.WAREHOUSE_TESTS_SQL),
    (w.overdue_by_contract, w.OVERDUE_BY_CONTRACT_SQL),
    (w.late_landings, w.LATE_LANDINGS_SQL),
    (w.contract_status_history, w.CONTRACT_STATUS_HISTORY_SQL),
    (w.fact_contract_balance, w.FACT_CONTRACT_BALANCE_SQL),
    (w.customer_parties, w.CUSTOMER_PARTIES_SQL),
    (w.fact_payment_status_at_due, w.FACT_PAYMENT_STATUS_AT_DUE_SQL),
    (migration.vehicle_fees, migration.VEHICLE_FEES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), connect(sf), sql)


TIED = (
    w.master_contracts, w.dim_customer, w.fact_payment, w.payments_by_product_year, w.warehouse_tests, w.overdue_by_contract,
    w.fact_contract_balance, w.fact_payment_status_at_due,
)
ODD_CASES = [c for c in CASES if c[0] not in TIED]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), connect(odd), sql)


@pytest.mark.parametrize("job", TIED)
def test_tied_differing_versions_fail(spark, odd, job):
    # The odd tables hold customers and payments with two different versions
    # on the same version time; choosing either would be arbitrary.
    with pytest.raises(Exception, match="tied on"):
        job(spark, odd).collect()


def test_warehouse_run_reports_each_model_once(spark, sf, scratch):
    report = {r.model: r for r in w.warehouse_run(spark, sf, target=scratch).collect()}
    assert set(report) == set(w.MODEL_INPUTS)
    assert report["stg_payments"].materialization == "view"
    assert report["mas_contracts"].materialization == "table"
    assert report["fact_payment"].materialization == "incremental"
    assert report["fact_payment"].row_count == w.fact_payment(spark, sf).count()
    assert report["stg_calls"].row_count == w.land_call_logs(spark, sf).count()


def test_dependency_order_follows_inputs_and_rejects_cycles():
    order = w.dependency_order(w.MODEL_INPUTS)
    for model, inputs in w.MODEL_INPUTS.items():
        assert all(order.index(i) < order.index(model) for i in inputs)
    with pytest.raises(ValueError):
        w.dependency_order({"a": ("b",), "b": ("a",)})


def test_landing_rerun_of_one_run_replaces_its_rows(spark, sf, scratch):
    import datetime as dt

    target = scratch + "/bronze_contracts"
    once = w.land_contract_extracts(spark, sf, target=target).count()
    again = w.land_contract_extracts(spark, sf, target=target)
    assert again.count() == once == spark.read.parquet(sf + "/contract_extracts.parquet").count()
    other = w.land_contract_extracts(spark, sf, target=target, run_id="run-20260702-0001", run_ts=dt.datetime(2026, 7, 2, 2))
    assert other.count() == once
    assert spark.read.parquet(target).count() == 2 * once
    stamp = again.select("process_id", "process_ts", "process_ts_text").distinct().collect()
    assert [tuple(r) for r in stamp] == [("run-20260701-0001", dt.datetime(2026, 7, 1, 2), "20260701_020000")]
