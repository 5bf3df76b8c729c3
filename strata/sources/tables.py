"""Access to the landed tables of one warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Landed tables of the warehouse, in the order the row-count list reports them.
LANDED_TABLES = (
    "payments",
    "contract_extracts",
    "customer_extracts",
    "call_log_lines",
    "etl_files",
    "languages",
    "enumerations",
    "translated_strings",
    "code_labels",
    "registry",
    "exclusions",
    "source_catalog",
)


def table_path(root: str, name: str) -> str:
    """Location of a landed table below ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
