"""Payments overdue at calls, against a join of every call with every payment."""

from __future__ import annotations

import datetime as dt
import random

from strata.plans import models as m
from strata.plans import warehouse as w

from .sql_compare import assert_same_rows, connect


def test_payments_at_calls_match_sql(spark, sf, scratch):
    found = w.call_overdue_payments(spark, sf, target=scratch)
    for fact in ("fact_payment", "fact_call"):
        spark.read.parquet(f"{scratch}/{fact}").coalesce(1).write.parquet(f"{scratch}/sql/{fact}.parquet")
    assert found.filter("paid_within_7_days > 0").count() > 0
    assert_same_rows(found, connect(f"{scratch}/sql"), w.CALL_OVERDUE_PAYMENTS_SQL)


def test_payments_on_the_same_moments_as_calls(spark, scratch):
    """Few customers and times, so that due days, payments and calls often meet exactly."""
    draw, start = random.Random(7), dt.datetime(2025, 1, 30)

    def moment():
        return start + dt.timedelta(days=draw.randint(0, 20), hours=draw.choice([0, 0, 9]), microseconds=draw.choice([0, 0, 1]))

    payments = [(draw.choice([-1, 1, 2]), int(f"{moment():%Y%m%d}"), draw.choice([None, moment(), moment(), moment()])) for _ in range(150)]
    calls = [(n, draw.choice([-1, 1, 2, 3]), None if n == 0 else moment(), draw.choice(["IN", None])) for n in range(400)]
    facts = {
        "fact_payment": spark.createDataFrame(payments, "customer_key long, due_date_key int, paid_at timestamp_ntz"),
        "fact_call": spark.createDataFrame(calls, "call_id long, customer_key long, started_at timestamp_ntz, direction string"),
    }
    for name, rows in facts.items():
        rows.coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    assert_same_rows(m.overdue_at_calls(facts["fact_call"], facts["fact_payment"]), connect(scratch), w.CALL_OVERDUE_PAYMENTS_SQL)
    assert m.overdue_at_calls(facts["fact_call"], facts["fact_payment"].limit(0)).filter("overdue = 0 and oldest_due_date_key is null").count() > 0


def test_more_facts_take_more_tasks(spark, monkeypatch):
    """So that no task's memory grows with the facts, whatever the session's number of shuffle partitions."""
    monkeypatch.setattr(m, "FACTS_PER_TASK", 10)
    payments = spark.range(300).selectExpr("id % 50 as customer_key", "20250101 as due_date_key", "cast(null as timestamp_ntz) as paid_at")
    calls = spark.range(100).selectExpr("id as call_id", "id % 50 as customer_key", "timestamp_ntz'2025-02-01 09:00:00' as started_at", "'IN' as direction")
    found = m.overdue_at_calls(calls, payments)
    assert found.rdd.getNumPartitions() == 40
    assert {(r.overdue, r.oldest_due_date_key, r.paid_within_7_days) for r in found.collect()} == {(6, 20250101, 0)}
