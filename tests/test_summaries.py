"""Payment totals kept up to date by landings, against totals built anew."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from strata.operators import summaries as su
from strata.operators.incremental import write_bucketed

from .sql_compare import rows_of_spark

SCHEMA = "payment_id long, customer_id long, currency string, amount decimal(14,2), paid_at timestamp_ntz, process_date timestamp_ntz"


def _landing(spark, draw, day, ids):
    def row(i):
        amount = draw.choice([None, Decimal(draw.randint(-5, 9))])
        paid = draw.choice([None, dt.datetime(2025, 1, 1)])
        return i, draw.choice([None, 1, 2, 3]), draw.choice([None, "EUR"]), amount, paid, dt.datetime(2025, 1, day)

    return spark.createDataFrame([row(i) for i in ids], SCHEMA)


def _refresh(spark, folder, landed):
    return su.refresh_totals(spark, folder + "/payments", folder + "/totals", landed, ["process_date"])


def _totals(df):
    return rows_of_spark(df.select(*su.GROUP, *su.FIGURES))


def test_landings_leave_the_totals_of_a_full_rebuild(spark, scratch, monkeypatch):
    draw = random.Random(5)
    loaded = write_bucketed(_landing(spark, draw, 1, range(40)), scratch + "/payments", ["payment_id"], 4)
    su.store_totals(loaded, scratch + "/totals", 4)
    for day in (2, 3):
        landed = _landing(spark, draw, day, draw.sample(range(45), 15))
        before = {tuple(r)[:2]: tuple(r)[2:] for r in spark.read.parquet(scratch + "/totals").select(*su.GROUP, *su.FIGURES).collect()}
        got = _refresh(spark, scratch, landed)
        rebuilt = su.payment_totals(spark.read.parquet(scratch + "/payments"))
        assert _totals(got) == _totals(rebuilt)
        for r in got.collect():
            old = before.get(tuple(r)[:2])
            assert r.change == ("new" if not old or not old[0] else "same" if old == tuple(r)[2:6] else "changed")
        again = _refresh(spark, scratch, landed)
        assert _totals(again) == _totals(rebuilt) and {r.change for r in again.collect()} == {"same"}

    # a refresh that stops between its two tables is finished by the next one
    landed, merge = _landing(spark, draw, 4, range(0, 45, 3)), su.merge_buckets

    def stop(delta, path, *args, **kwargs):
        if path.endswith("totals"):
            raise RuntimeError("stopped")
        return merge(delta, path, *args, **kwargs)

    monkeypatch.setattr(su, "merge_buckets", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        _refresh(spark, scratch, landed)
    monkeypatch.setattr(su, "merge_buckets", merge)
    got = _refresh(spark, scratch, landed.limit(0))
    assert _totals(got) == _totals(su.payment_totals(spark.read.parquet(scratch + "/payments")))
