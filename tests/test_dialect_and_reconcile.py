"""Legacy-dialect functions and generation reconciliation against plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.functions import compat as L
from strata.operators.reconcile import reconcile_keyed, reconcile_rows
from strata.plans import dialect as d
from strata.plans import reconciliation as r

from .sql_compare import assert_same_rows, connect

CASES = [
    (d.compat_null_functions, d.COMPAT_NULL_FUNCTIONS_SQL),
    (d.compat_string_functions, d.COMPAT_STRING_FUNCTIONS_SQL),
    (d.compat_date_functions, d.COMPAT_DATE_FUNCTIONS_SQL),
    (r.reconcile_rows, r.RECONCILE_ROWS_SQL),
    (r.reconcile_keyed, r.RECONCILE_KEYED_SQL),
    (r.reconcile_totals, r.RECONCILE_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same_rows(job(spark, sf), connect(sf), sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), connect(odd), sql)


def test_month_ends_stay_month_ends(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 2, 29),), (dt.date(2025, 2, 28),), (dt.date(2025, 1, 31),), (dt.date(2025, 1, 30),), (None,)], "d date"
    )
    got = [x[0] for x in df.select(L.add_months("d", 1)).collect()]
    assert got == [dt.date(2024, 3, 31), dt.date(2025, 3, 31), dt.date(2025, 2, 28), dt.date(2025, 2, 28), None]


def test_empty_string_is_null(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("LEASE",)], "x string")
    got = df.select(L.nvl("x", "D"), L.nvl2("x", "Y", "N"), L.decode("x", "LEASE", "L", None, "N", default="O"), L.concat("x", "x")).collect()
    assert [tuple(g) for g in got] == [("D", "N", "N", None), (" ", "Y", "O", "  "), ("D", "N", "N", None), ("LEASE", "Y", "L", "LEASELEASE")]


def test_table_reconciles_with_itself(spark, sf):
    old, _ = r.generations(spark, sf)
    assert reconcile_rows(old, old).count() == 0
    assert reconcile_keyed(old, old, "payment_id").count() == 0


def test_repeats_count_in_row_reconciliation(spark):
    a = spark.createDataFrame([(1, None), (1, None), (1, None)], "k int, v string")
    b = spark.createDataFrame([(1, None)], "k int, v string")
    assert sorted(tuple(x) for x in reconcile_rows(a, b).collect()) == [("old_only", 1, None)] * 2


def test_hot_row_copies_are_made_in_chunks(spark):
    a = spark.range(2500).selectExpr("1 as k", "cast(null as string) as v")
    b = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    got = reconcile_rows(a.selectExpr("cast(k as int) k", "v"), b, copies_per_task=1000)
    counts = {tuple(r[:2]) + (r[2],): r[3] for r in got.groupBy("side", "k", "v").count().collect()}
    assert counts == {("old_only", 1, None): 2499, ("new_only", 2, "x"): 1}
