"""Profiles of landings against exact figures, and files whose columns change."""

from __future__ import annotations

import datetime as dt

import pytest


def test_names_that_differ_only_in_case_are_refused(spark):
    from strata.sources.evolution import common_schema
    from pyspark.sql.types import IntegerType, StructField, StructType

    with pytest.raises(ValueError, match="only in case"):
        common_schema([StructType([StructField("a", IntegerType()), StructField("A", IntegerType())])])
