"""Keyed merges that meet empty input, unreadable files or another bucket count."""

from __future__ import annotations

import glob

import pytest
from strata.operators.incremental import merge_buckets

SCHEMA = "id long, version int, value string"


def _merge(delta, folder, buckets=4):
    return merge_buckets(delta, f"{folder}/table", ["id"], ["version"], buckets=buckets)


def test_empty_first_load_and_empty_delta(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    assert _merge(empty, scratch).count() == 0
    assert _merge(spark.createDataFrame([(i, 1, "a") for i in range(40)], SCHEMA), scratch).count() == 40
    assert _merge(empty, scratch).count() == 40


def test_another_bucket_count_is_refused(spark, scratch):
    rows = spark.createDataFrame([(i, 1, "a") for i in range(40)], SCHEMA)
    _merge(rows, scratch)
    with pytest.raises(ValueError, match="4 key buckets"):
        _merge(rows, scratch, buckets=8)


def test_unreadable_file_stops_the_merge(spark, scratch):
    _merge(spark.createDataFrame([(i, 1, "a") for i in range(40)], SCHEMA), scratch)
    root = scratch.removeprefix("file:")
    files = sorted(glob.glob(f"{root}/table/*/part-*.parquet"))
    # deliberately corrupted for the test
    with open(files[0], "wb") as file:
        file.write(b"not a parquet file")
    with pytest.raises(Exception, match="(?i)parquet|corrupt|CANNOT_READ"):
        _merge(spark.createDataFrame([(i, 2, "b") for i in range(40)], SCHEMA), scratch).count()
    assert sorted(glob.glob(f"{root}/table/*/part-*.parquet")) == files
