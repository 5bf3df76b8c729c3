"""Choosing the current version of each key among delivered versions.

The choice is one hash aggregation per key (partial aggregation runs before
the shuffle), not a window sort, so a key holding a large share of the rows
is combined on the map side instead of landing whole in one task.

Two aggregates are taken per key over the row packed as a struct: the
greatest ``(order..., row)`` and the least ``(-order..., row)``.  Both carry
the greatest order; the first holds the greatest tied row, the second the
least.  They differ exactly when tied rows differ, which fails the job from
inside the plan, without a second pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.workspace import stored
from .dimensional import date_key

_LAST = 9223372036854775807


def _descending(c: Column, dtype: T.DataType) -> Column:
    """A value that orders ``c`` descending, with NULL last (as ``max`` sees it)."""
    if isinstance(dtype, T.TimestampNTZType):
        # Microseconds of the wall-clock time from its parts: no session time zone
        # is involved, so times in a daylight-saving gap keep distinct values.
        seconds = F.date_part(F.lit("SECOND"), c)
        num = (
            F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
            + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long")
        )
    elif isinstance(dtype, T.TimestampType):
        num = F.unix_micros(c)
    elif isinstance(dtype, T.DateType):
        num = F.unix_date(c).cast("long")
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        num = c.cast("long")
    elif isinstance(dtype, (T.DecimalType, T.FloatType, T.DoubleType)):
        return F.coalesce(-c.cast("double"), F.lit(float("inf")))
    else:
        raise TypeError(f"cannot order versions by a column of type {dtype.simpleString()}")
    return F.coalesce(-num, F.lit(_LAST))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    what: str = "rows",
) -> DataFrame:
    """One row per key: the greatest ``order`` (compared left to right, NULL lowest).

    Identical repeated rows count once.  Different rows tied on every order
    column fail the job with a message naming the key.  Rows whose keys are
    all NULL are kept as one group, like any other key value.
    """
    cols = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    row = F.struct(*[F.col(c) for c in cols])
    hi = F.max(F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], row.alias("r")))
    lo = F.min(F.struct(*[_descending(F.col(o), types[o]).alias(f"o{i}") for i, o in enumerate(order)], row.alias("r")))
    agg = df.groupBy(*keys).agg(hi.alias("_hi"), lo.alias("_lo"))
    key_text = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    chosen = F.when(
        F.col("_hi.r").eqNullSafe(F.col("_lo.r")), F.col("_hi.r")
    ).otherwise(F.raise_error(F.concat(F.lit(f"differing {what} tied on {', '.join(order)} for key "), key_text)))
    return agg.select(chosen.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def periods(df: DataFrame, key: str, value: str, changed: str, landed: str) -> DataFrame:
    """The periods each key spent at each ``value``: key, value, ``valid_from``, ``valid_to``.

    Versions follow each other by ``changed``, whatever order they landed in.
    Of versions changed at the same time the last landed counts, then the one
    with the greatest value (NULL lowest).  A run of versions with one value
    is one period; it ends where the next begins, and the last has no end.
    """
    versions = df.groupBy(key, changed).agg(F.max(F.struct(landed, value)).alias("_v")).select(key, changed, f"_v.{value}")
    in_order = Window.partitionBy(key).orderBy(changed)
    before = versions.withColumn("_before", F.lag(F.struct(value)).over(in_order))
    starts = before.filter(F.col("_before").isNull() | ~F.col(f"_before.{value}").eqNullSafe(F.col(value)))
    return starts.select(key, value, F.col(changed).alias("valid_from"), F.lead(changed).over(in_order).alias("valid_to"))


def with_value_on_day(facts: DataFrame, key: str, day: str, periods: DataFrame, period_key: str, valid_from: str) -> DataFrame:
    """Add to each fact row the columns of its key's last period that began by its day.

    ``day`` holds ``yyyyMMdd`` keys; a period counts from the day of its
    ``valid_from`` on, whatever the time.  All other columns of ``periods`` are
    added, NULL where the key has no period yet or is NULL.

    A key has at most one question and one answer per day, however many facts and
    periods it has.  So both sides are reduced to days first, and are then lined
    up by one sort per key; no fact is compared with all periods of its key.
    """
    values = F.struct(valid_from, *[c for c in periods.columns if c not in (period_key, valid_from)])
    answers = periods.groupBy(F.col(period_key).alias("_key"), date_key(valid_from).alias("_day")).agg(F.max(values).alias("_held"))
    asked = facts.select(F.col(key).alias("_key"), F.col(day).alias("_day")).distinct()
    lined_up = answers.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("_key").orderBy("_day", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = lined_up.withColumn("_held", F.last("_held", ignorenulls=True).over(so_far)).filter("_asked and _held is not null")
    # stored, so that a key with very many facts can be split beside its few days
    table = stored(found.select("_key", "_day", "_held.*"), "values_on_days")
    return facts.join(table, (facts[key] == table["_key"]) & (facts[day] == table["_day"]), "left").drop("_key", "_day")


def landed_before(df: DataFrame, column: str, bound) -> DataFrame:
    """Rows landed strictly before ``bound`` (a pushed-down range filter)."""
    return df.filter(F.col(column) < F.lit(bound))


def landed_from(df: DataFrame, column: str, bound) -> DataFrame:
    """Rows landed at or after ``bound``."""
    return df.filter(F.col(column) >= F.lit(bound))


def as_of(df: DataFrame, keys: Sequence[str], order: Sequence[str], landed: str, bound) -> DataFrame:
    """The table as it stood before ``bound``: the current version of each key
    among the rows landed before it."""
    return latest_per_key(landed_before(df, landed, bound), keys, order)
