"""Call-log landing against a plain Python reading of the export format."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd

from strata.plans import warehouse as w
from strata.sources.sinks import write_table

from .sql_compare import rows_of_spark

INT = re.compile(r"-?[0-9]+")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def split_fields(line: str) -> list[str]:
    out, i, n = [], 0, len(line)
    while True:
        j = line.find('"', i + 1) if i < n and line[i] == '"' else -1
        if j != -1 and (j + 1 == n or line[j + 1] == ";"):
            out.append(line[i + 1 : j])
            i = j + 1
        else:
            k = line.find(";", i)
            k = n if k == -1 else k
            out.append(line[i:k])
            i = k
        if i >= n:
            return out
        i += 1


def as_int(text: str, bits: int):
    if not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def as_ts(text: str):
    if not TS.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def expected(lines: pd.DataFrame):
    accepted, rejected = [], []
    for r in lines.itertuples(index=False):
        if r.line_no == 1 or r.line.replace(" ", "") == "":
            continue
        f = split_fields(r.line)
        ok = len(f) == 8
        if ok:
            call_id, started = as_int(f[0], 64), as_ts(f[1])
            dur = None if f[2] == "" else as_int(f[2], 32)
            cust = None if f[7] == "" else as_int(f[7], 64)
            ok = call_id is not None and started is not None and (f[2] == "" or dur is not None) and (
                f[7] == "" or cust is not None
            )
        if ok:
            accepted.append((r.file_name, r.line_no, call_id, started, dur, f[3], f[4], f[5], f[6], cust))
        else:
            rejected.append((r.file_name, r.line_no))
    return accepted, rejected


def test_land_call_logs_matches_plain_reading(spark, sf, scratch):
    lines = pd.read_parquet(os.path.join(sf, "call_log_lines.parquet"))
    acc, rej = expected(lines)
    got = w.land_call_logs(spark, sf, target=scratch)
    assert sorted(rows_of_spark(got).elements(), key=repr) == sorted(acc, key=repr)
    rejects = w.call_rejects(spark, scratch)
    assert sorted((r.file_name, r.line_no) for r in rejects.collect()) == sorted(rej)
    assert rejects.filter("reason is null").count() == 0


def test_quoted_field_keeps_separator(spark, scratch):
    # Made-up export lines covering quoting, blanks, a BOM and bad values.
    rows = [
        ("f1", 1, "﻿CallId;StartedAt;DurationSec;Direction;Extension;4pQueue;CallerNumber;CustomerRef"),
        ("f1", 2, '7;2025-01-02 10:00:00;30;in;101;"Sales; Spain";600111222;42'),
        ("f1", 3, "   "),
        ("f1", 4, "8;02/01/2025 10:00;30;IN;101;Q;600;42"),
        ("f1", 5, "9;2025-01-02 10:00:00;;Int ;101;Q;anonymous;"),
        ("f1", 6, "10;2025-02-30 10:00:00;5;IN;101;Q;600;1"),
        ("f1", 7, "x;y"),
    ]
    path = scratch + "/lines"
    write_table(spark.createDataFrame(rows, "file_name string, line_no int, line string"), path + "/call_log_lines.parquet")
    got = {r.line_no: r for r in w.land_call_logs(spark, path, target=scratch + "/out").collect()}
    assert set(got) == {2, 5}
    assert got[2].queue == "Sales; Spain" and got[2].direction == "in"
    assert got[5].duration_sec is None and got[5].customer_ref is None and got[5].direction == "Int "
    rejects = {r.line_no for r in w.call_rejects(spark, scratch + "/out").collect()}
    assert rejects == {4, 6, 7}


def test_call_fact_and_traffic_match_plain_reading(spark, sf):
    lines = pd.read_parquet(os.path.join(sf, "call_log_lines.parquet"))
    customers = set(pd.read_parquet(os.path.join(sf, "customer_extracts.parquet"))["customer_id"])
    acc, _ = expected(lines)
    first = {}
    for a in sorted(acc, key=lambda r: (r[2], r[0], r[1])):
        first.setdefault(a[2], a)
    fact = set()
    for fn, ln, cid, started, dur, direction, ext, queue, caller, cust in first.values():
        key = int(started.strftime("%Y%m%d"))
        fact.add((cid, key, started, dur, direction.strip(" ").upper(), ext, queue, cust if cust in customers else -1))
    assert set(rows_of_spark(w.fact_call(spark, sf))) == fact
    traffic = {}
    for cid, key, started, dur, direction, ext, queue, ckey in fact:
        c, i, k, t = traffic.get((key, queue), (0, 0, 0, 0))
        traffic[(key, queue)] = (c + 1, i + (direction == "IN"), k + (ckey != -1), t + (dur or 0))
    want = {(k, q) + v for (k, q), v in traffic.items()}
    assert set(rows_of_spark(w.calls_by_queue_day(spark, sf))) == want


def test_landing_without_lines(spark, scratch):
    spark.createDataFrame([], "file_name string, line_no int, line string").write.parquet(scratch + "/call_log_lines.parquet")
    assert w.land_call_logs(spark, scratch, scratch + "/bronze").count() == 0
    assert w.call_rejects(spark, scratch + "/bronze").count() == 0
