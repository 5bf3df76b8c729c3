"""Generic building blocks on small tables made in the test, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.operators.builds import Lookup, dimension_build, fact_build, mart_summary, master_build
from strata.operators.versions import latest_per_key


def test_master_keeps_every_base_row(spark):
    base = spark.createDataFrame([(1, "a"), (2, None), (3, "zz")], "id long, code string")
    labels = spark.createDataFrame([("a", "Alpha")], "code string, label string")
    out = master_build(base, [Lookup(labels, "code", "code", {"label": "label"})], {"n": F.length("code")})
    assert sorted(tuple(r) for r in out.select("id", "label", "n").collect()) == [(1, "Alpha", 1), (2, None, None), (3, None, 2)]


def test_dimension_fails_on_conflicting_attributes(spark):
    ok = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y")], "k long, a string")
    assert dimension_build(ok, "k", ["a"]).count() == 1
    bad = spark.createDataFrame([(1, "x"), (1, "y")], "k long, a string")
    with pytest.raises(ValueError):
        dimension_build(bad, "k", ["a"])


def test_fact_unknown_keys_are_minus_one(spark):
    fact = spark.createDataFrame([(1, 10), (None, 5), (7, 1)], "cid long, amount long")
    dim = spark.createDataFrame([(1,), (1,)], "cid long")
    out = fact_build(fact, {"customer_key": (dim, "cid")}, ["amount"])
    assert sorted(tuple(r) for r in out.collect()) == [(-1, 1), (-1, 5), (1, 10)]
    summary = mart_summary(out, ["customer_key"], {"total": F.sum("amount")})
    assert sorted(tuple(r) for r in summary.collect()) == [(-1, 6), (1, 10)]


def test_latest_version_ignores_identical_repeats_and_fails_on_ties(spark):
    rows = [(1, 5, "a"), (1, 5, "a"), (1, 3, "b"), (2, None, "c")]
    df = spark.createDataFrame(rows, "k long, v long, x string")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], ["v"]).collect()) == [(1, 5, "a"), (2, None, "c")]
    tied = spark.createDataFrame([(1, 5, "a"), (1, 5, "b")], "k long, v long, x string")
    with pytest.raises(Exception, match="tied"):
        latest_per_key(tied, ["k"], ["v"]).collect()


def test_latest_version_ignores_session_time_zone_gaps(spark):
    import datetime as dt

    # 02:30 does not exist on this day in Madrid; as wall-clock times the two
    # versions differ by an hour and the later one wins without a tie.
    rows = [(1, dt.datetime(2025, 3, 30, 2, 30), "gap"), (1, dt.datetime(2025, 3, 30, 3, 30), "after")]
    df = spark.createDataFrame(rows, "k long, v timestamp_ntz, x string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        got = [tuple(r) for r in latest_per_key(df, ["k"], ["v"]).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(1, dt.datetime(2025, 3, 30, 3, 30), "after")]


def test_parties_follow_long_chains(spark):
    from strata.operators.parties import parties

    # a chain of 40 ids, an identifier that 30 ids share, and an id with no identifier
    chain = [(i, f"c{j}") for i in range(40) for j in (i, i + 1)]
    hub = [(100 + i, "hub") for i in range(30)] + [(100, "hub")]
    links = spark.createDataFrame([*chain, *hub, (200, None), (None, "c0")], "member long, identifier string")
    found = {r.member: (r.party, r.members) for r in parties(links.select("member"), links).collect()}
    assert found == {i: (0, 40) for i in range(40)} | {100 + i: (100, 30) for i in range(30)} | {200: (200, 1)}
