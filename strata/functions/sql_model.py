"""Models written in Spark SQL, run over named tables with bound parameters.

Parameters are bound as values with named markers (``:name``) and never
spliced into the text, so a value holding quotes or ``${`` is only a
value.  Text holding ``${`` is rejected: Spark's variable substitution
would silently replace an unknown ``${NAME}`` by nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_model(spark: SparkSession, text: str, inputs: Mapping[str, DataFrame], params: Mapping[str, object] | None = None) -> DataFrame:
    """Run ``text`` with each input registered as a view under its name."""
    if "${" in text:
        raise ValueError("model text holds an unresolved ${...} variable")
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(params or {}))
