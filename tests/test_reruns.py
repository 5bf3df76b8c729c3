"""A warehouse loaded in two landings equals one loaded at once; hot keys are split."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from strata.plans import warehouse as w
from strata.sources.tables import read_table, table_path
from tests.sql_compare import assert_same_rows, connect, rows_of_spark

SPLIT, FILE = dt.datetime(2025, 7, 1), "landing/pbx/2025-07-01"


def test_rerun_equals_a_full_load(spark, tiny, scratch):
    first, target = f"{scratch}/first", f"{scratch}/warehouse"
    early = F.col("process_date") < F.lit(SPLIT)
    parts = {"payments": early, "contract_extracts": early, "customer_extracts": early, "call_log_lines": F.col("file_name") < FILE}
    for table in (*parts, "code_labels", "enumerations", "translated_strings", "languages"):
        read_table(spark, tiny, table).filter(parts.get(table, F.lit(True))).write.parquet(table_path(first, table))
    w.warehouse_run(spark, first, target)
    old = {r.payment_id: r for r in spark.read.parquet(f"{target}/fact_payment").drop("key_bucket").collect()}

    report = {r.model: r for r in w.warehouse_rerun(spark, tiny, target, SPLIT, FILE).collect()}
    fact = spark.read.parquet(f"{target}/fact_payment").drop("key_bucket")
    assert_same_rows(fact, connect(tiny), w.FACT_PAYMENT_SQL)
    calls = spark.read.parquet(f"{target}/fact_call").drop("key_bucket")
    assert rows_of_spark(calls) == rows_of_spark(w.fact_call(spark, tiny))
    new = fact.collect()
    assert report["fact_payment"].inserted == sum(r.payment_id not in old for r in new) > 0
    assert report["fact_payment"].updated == sum(r.payment_id in old and old[r.payment_id] != r for r in new) > 0

    again = {r.model: r for r in w.warehouse_rerun(spark, tiny, target, SPLIT, FILE).collect()}
    assert [(again[m].inserted, again[m].updated) for m in w.FACT_KEYS] == [(0, 0), (0, 0)]
    assert [r.row_count for r in again.values()] == [r.row_count for r in report.values()]
