"""Streaming loads over landing folders that receive files in waves, with restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from strata.streaming import loads as st

SCHEMA = "k long, v timestamp_ntz, x string"


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def ts(day):
    return dt.datetime(2025, 1, day)


def test_append_is_exactly_once_across_restarts(spark, scratch):
    landing, table, cp = scratch + "/landing", scratch + "/table", scratch + "/cp"
    land(spark, [(1, ts(1), "a"), (1, ts(1), "a")], landing)
    first = st.append_stream(spark, landing, spark.read.parquet(landing).schema, table, cp)
    assert first.count() == 2
    # A restart with nothing new adds nothing; a new file adds its rows once.
    again = st.append_stream(spark, landing, first.schema, table, cp)
    assert again.count() == 2
    land(spark, [(2, ts(2), "b")], landing)
    assert st.append_stream(spark, landing, first.schema, table, cp).count() == 3


def test_upsert_keeps_newest_whatever_the_arrival_order(spark, scratch):
    landing, table, cp = scratch + "/landing", scratch + "/table", scratch + "/cp"
    land(spark, [(1, ts(5), "newer"), (2, ts(1), "only")], landing)
    schema = spark.read.parquet(landing).schema
    st.upsert_stream(spark, landing, schema, table, cp, ["k"], ["v"], buckets=4)
    land(spark, [(1, ts(3), "older"), (3, ts(2), "late")], landing)
    got = st.upsert_stream(spark, landing, schema, table, cp, ["k"], ["v"], buckets=4)
    assert sorted(tuple(r) for r in got.collect()) == [(1, ts(5), "newer"), (2, ts(1), "only"), (3, ts(2), "late")]


def test_upsert_fails_on_different_rows_tied_on_version(spark, scratch):
    landing = scratch + "/landing"
    land(spark, [(1, ts(5), "a"), (1, ts(5), "b")], landing)
    schema = spark.read.parquet(landing).schema
    with pytest.raises(Exception, match="tied"):
        st.upsert_stream(spark, landing, schema, scratch + "/table", scratch + "/cp", ["k"], ["v"], buckets=4)


def test_export_file_delivered_again_is_not_ingested_twice(spark, scratch):
    landing, cp = scratch + "/landing", scratch + "/cp"
    # Made-up export lines: a header and one record per file.
    header = "CallId;StartedAt;DurationSec;Direction;Extension;4pQueue;CallerNumber;CustomerRef"
    lines = "file_name string, line_no int, line string"
    f1 = [("f1", 1, header), ("f1", 2, "1;2025-01-01 10:00:00;5;IN;1;Q;600;7")]
    spark.createDataFrame(f1, lines).coalesce(1).write.mode("append").parquet(landing)
    schema = spark.read.parquet(landing).schema
    calls, rejects = scratch + "/calls", scratch + "/rejects"
    assert st.call_export_stream(spark, landing, schema, calls, rejects, cp).count() == 1
    f2 = [("f2", 1, header), ("f2", 2, "2;2025-01-01 11:00:00;;in;1;Q;600;"), ("f2", 3, "bad")]
    spark.createDataFrame(f1 + f2, lines).coalesce(1).write.mode("append").parquet(landing)
    got = st.call_export_stream(spark, landing, schema, calls, rejects, cp)
    assert sorted((r.file_name, r.call_id) for r in got.collect()) == [("f1", 1), ("f2", 2)]
    assert [(r.file_name, r.line_no) for r in spark.read.parquet(rejects).collect()] == [("f2", 3)]


def test_second_stream_loses_no_upserted_row(spark, scratch):
    table = scratch + "/table"
    for n in (1, 2):
        landing = f"{scratch}/landing{n}"
        land(spark, [(n, ts(1), "own"), (9, ts(4 - n), f"from {n}")], landing)
        got = st.upsert_stream(spark, landing, spark.read.parquet(landing).schema, table, f"{scratch}/cp{n}", ["k"], ["v"], buckets=4)
    assert sorted(tuple(r) for r in got.collect()) == [(1, ts(1), "own"), (2, ts(1), "own"), (9, ts(3), "from 1")]
    assert not os.path.exists(table + "_staging")


def test_second_call_stream_loses_no_call(spark, scratch):
    # Made-up export lines; the second stream's landing repeats the first stream's file.
    header = "CallId;StartedAt;DurationSec;Direction;Extension;4pQueue;CallerNumber;CustomerRef"
    calls = {f"f{n}": [(f"f{n}", 1, header), (f"f{n}", 2, f"{n};2025-01-01 10:00:00;5;IN;1;Q;600;7")] for n in (1, 2)}
    for n, files in enumerate((["f1"], ["f1", "f2"])):
        landing = f"{scratch}/landing{n}"
        rows = [line for name in files for line in calls[name]]
        spark.createDataFrame(rows, "file_name string, line_no int, line string").coalesce(1).write.parquet(landing)
        got = st.call_export_stream(spark, landing, spark.read.parquet(landing).schema, scratch + "/calls", scratch + "/rejects", f"{scratch}/cp{n}")
    assert sorted((r.file_name, r.call_id) for r in got.collect()) == [("f1", 1), ("f2", 2)]
