"""Preserved custom functions of the legacy SQL, made callable from Spark SQL models.

A preserved function keeps its name and arguments, so migrated model SQL
calls it unchanged.  Each is registered as a SQL function, whose body is an
expression that Catalyst inlines into the calling query: it stays inside
whole-stage code generation and runs in the executors with no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def preserved_definitions(definitions: DataFrame, registry: DataFrame) -> DataFrame:
    """``name``, ``signature`` and ``body`` of the functions that the registry marks ``preserve``.

    A definition of a function with another mark is left out: its calls are
    rewritten, or Spark has the function already.
    """
    kept = registry.filter((F.col("kind") == "function") & (F.col("value") == "preserve")).select("name")
    parameters = F.array_join(F.zip_with("param_names", "param_types", lambda n, t: F.concat_ws(" ", n, t)), ", ")
    signature = F.concat("name", F.lit("("), parameters, F.lit(") RETURNS "), "return_type")
    return definitions.join(kept, "name", "left_semi").select("name", signature.alias("signature"), "body")


def register_functions(spark: SparkSession, preserved: DataFrame) -> list[str]:
    """Register each preserved function for this session; returns their names."""
    rows = preserved.orderBy("name").collect()
    for row in rows:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {row.signature} RETURN {row.body}")
    return [row.name for row in rows]
