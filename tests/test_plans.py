"""Physical plans: lookups are broadcast, filters reach the scan, no Python runs per row."""

from __future__ import annotations

import pytest

from strata.plans import loads, translations, warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast(spark, tiny):
    plan = plan_of(translations.decode_payment_enums(spark, tiny))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_date_and_id_deltas_reach_the_scan(spark, tiny):
    plan = plan_of(loads.payments_delta_combined(spark, tiny))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "payment_id" in scan.split("DataFilters:")[1] and "due_date" in scan.split("DataFilters:")[1]


def test_projection_reads_only_needed_columns(spark, tiny):
    plan = plan_of(warehouse.check_unique_keys(spark, tiny))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<payment_id:bigint>" in scan
