"""Bringing files with different columns to common ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _by_lower_name(schema: T.StructType) -> dict[str, T.StructField]:
    fields: dict[str, T.StructField] = {}
    for f in schema:
        if f.name.lower() in fields:
            raise ValueError(f"columns {fields[f.name.lower()].name!r} and {f.name!r} differ only in case")
        fields[f.name.lower()] = f
    return fields


def common_type(one: T.DataType, other: T.DataType) -> T.DataType:
    """The narrowest type that keeps every value of both, text if there is no other."""
    if one == other:
        return one
    kinds = {type(one), type(other)}
    if kinds <= set(_WHOLE):
        return max(one, other, key=lambda t: _WHOLE.index(type(t)))
    if kinds == {T.FloatType, T.DoubleType}:
        return T.DoubleType()
    if kinds == {T.DateType, T.TimestampNTZType}:
        return T.TimestampNTZType()
    if kinds <= {T.DecimalType, *_WHOLE}:
        parts = [(t.precision - t.scale, t.scale) if isinstance(t, T.DecimalType) else (_DIGITS[type(t)], 0) for t in (one, other)]
        whole, scale = (max(p) for p in zip(*parts, strict=True))
        if whole + scale <= 38:
            return T.DecimalType(whole + scale, scale)
    return T.StringType()


def common_schema(schemas: Sequence[T.StructType]) -> T.StructType:
    """The columns of all schemas together in lower case, in the order they first appear."""
    types: dict[str, T.DataType] = {}
    for schema in schemas:
        for name, f in _by_lower_name(schema).items():
            types[name] = common_type(types.get(name, f.dataType), f.dataType)
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


def as_common_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema``; NULL where it has none of that name."""
    own = _by_lower_name(df.schema)
    return df.select(*[(F.col(f"`{own[f.name].name}`") if f.name in own else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def column_changes(schemas: Mapping[int, T.StructType]) -> list[tuple]:
    """File, column, change and both types, of every column 'added', 'missing' or 'retyped' since the file before."""
    found, before = [], None
    for number, schema in sorted(schemas.items()):
        now = {name: f.dataType.simpleString() for name, f in _by_lower_name(schema).items()}
        for name in sorted(now.keys() | (before or now).keys()):
            old, new = (before or now).get(name), now.get(name)
            if old != new:
                found.append((number, name, "added" if old is None else "missing" if new is None else "retyped", old, new))
        before = now
    return found
