"""Column profiles and table row counts.

A profile is two aggregations over the table (statistics, then distinct
counts), turned into one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def type_name(dtype: T.DataType) -> str:
    """The SQL name of a column type, zone-less timestamps written as ``timestamp``."""
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return dtype.simpleString()


def _sketch_input(f: T.StructField):
    """The value a distinct-count sketch takes for a column.

    Integers go in as they are; other values as text behind a fixed first
    character, because the sketch skips empty strings and '' is a value.
    """
    c = F.col(f.name)
    if isinstance(f.dataType, (T.IntegerType, T.LongType)):
        return c
    return F.concat(F.lit("\u0001"), c.cast("string"))


def column_profile(df: DataFrame, *, approx: bool = False, lg_config_k: int = 14) -> DataFrame:
    """Per column: ``data_type``, ``nulls``, ``distinct_values``, ``min_value``, ``max_value``.

    Minimum and maximum are written as text (strings in binary order, decimals
    with their scale, dates ``yyyy-MM-dd``, timestamps without trailing zeros of
    the fraction).  With ``approx`` the distinct count is a HyperLogLog
    sketch estimate (``hll_sketch_agg`` with 2^14 buckets: about 0.8%
    relative error, so a 5% bound is six deviations away); each task merges
    one compact sketch per column and no value is shuffled.

    NULL counts, minima and maxima come from one aggregation; the distinct
    counts from a second one.  Kept apart, each runs as a plain hash
    aggregation: mixed with the other aggregates, exact distinct counts would
    expand every row once per column and carry every column along.
    """
    fields = df.schema.fields
    stats = df.agg(
        *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
        *[F.min(f.name).cast("string").alias(f"lo{i}") for i, f in enumerate(fields)],
        *[F.max(f.name).cast("string").alias(f"hi{i}") for i, f in enumerate(fields)],
    )
    if approx:
        counts = [F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(f), lg_config_k)) for f in fields]
    else:
        counts = [F.count_distinct(F.col(f.name)) for f in fields]
    distinct = df.agg(*[c.alias(f"d{i}") for i, c in enumerate(counts)])
    one_row = stats.withColumn("_one", F.lit(1)).join(distinct.withColumn("_one", F.lit(1)), "_one")
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(type_name(f.dataType)).alias("data_type"),
                F.col(f"n{i}").cast("long").alias("nulls"),
                F.col(f"d{i}").cast("long").alias("distinct_values"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return one_row.select(F.inline(rows))


def table_row_counts(tables: Mapping[str, DataFrame], schema_name: str = "bronze") -> DataFrame:
    """``(schema_name, table_name, row_count)`` for every table, repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(schema_name).alias("schema_name"), F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Size of the sketches: medians are off by under 0.5% of the rows, counts of values by under 0.2%.
QUANTILE_SIZE = 1000
TRACKED_VALUES = 1000


def landing_sketches(df: DataFrame, landing: str) -> DataFrame:
    """What to keep of each landing to compare it with others later, one row per landing and column.

    ``landing`` names the column that tells landings apart.  Holds exact row and
    NULL counts, a quantile sketch of numbers (``quantiles``, of a few kilobytes)
    and one of the values as text (``values``).  Sketches of several landings merge
    into those of all their rows.
    """
    fields = [f for f in df.schema.fields if f.name != landing]
    aggregates = []
    for i, f in enumerate(fields):
        if isinstance(f.dataType, (T.DecimalType, T.IntegerType, T.DoubleType, T.FloatType)):
            aggregates.append(F.kll_sketch_agg_double(F.col(f.name).cast("double"), QUANTILE_SIZE).alias(f"q{i}"))
        else:
            aggregates.append(F.lit(None).cast("binary").alias(f"q{i}"))
        aggregates.append(F.count(f.name).alias(f"n{i}"))
        aggregates.append(F.expr(f"approx_top_k_accumulate(cast(`{f.name}` as string), {TRACKED_VALUES})").alias(f"v{i}"))
    wide = df.groupBy(landing).agg(F.count(F.lit(1)).alias("landed"), *aggregates)
    rows = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), (F.col("landed") - F.col(f"n{i}")).alias("nulls"), F.col(f"q{i}").alias("quantiles"), F.col(f"v{i}").alias("values"))
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(landing, "landed", F.inline(rows))


def _read_sketches(rows: str, quantiles: str, values: str) -> tuple[Column, Column]:
    """The median and the frequent values: all held by 2% of the rows and none held by less than 1%."""
    median = F.when(F.kll_sketch_get_n_double(quantiles) > 0, F.kll_sketch_get_quantile_double(quantiles, F.lit(0.5)))
    counted = F.expr(f"if({rows} > 0, approx_top_k_estimate({values}, 100), null)")
    frequent = F.transform(F.filter(counted, lambda v: v["item"].isNotNull() & (v["count"] >= F.col(rows) * 0.015)), lambda v: v["item"])
    return median, F.coalesce(frequent, F.array().cast("array<string>"))


def compare_landings(sketches: DataFrame, landing: str) -> DataFrame:
    """Each landing's profile beside that of all earlier landings together, per column.

    Reads only what ``landing_sketches`` kept.
    """
    in_order = Window.partitionBy("column_name").orderBy(landing)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        "landed_before": F.sum("landed"),
        "nulls_before": F.sum("nulls"),
        "quantiles_before": F.kll_merge_agg_double("quantiles"),
        "values_before": F.call_function("approx_top_k_combine", F.col("values"), F.lit(TRACKED_VALUES)),
    }
    merged = sketches.withColumns({name: total.over(so_far) for name, total in totals.items()})
    before = merged.withColumns({name: F.lag(name).over(in_order) for name in totals})
    median, frequent = _read_sketches("landed", "quantiles", "values")
    median_before, frequent_before = _read_sketches("landed_before", "quantiles_before", "values_before")
    return before.fillna(0, ["landed_before", "nulls_before"]).select(
        landing, "column_name", "landed", "nulls", median.alias("median"), frequent.alias("frequent"),
        "landed_before", "nulls_before", median_before.alias("median_before"), frequent_before.alias("frequent_before"),
    )
