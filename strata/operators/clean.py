"""Bronze-to-staging cleaning: trimming, blanks to NULL, case, typed amounts.

Everything is one projection of built-in expressions, so staging stays inside
whole-stage code generation and never changes the row count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional '.' and digits.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def clean_text(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only and read '' as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.btrim(c, F.lit(" ")), F.lit(""))


def upper_clean(col: Column | str) -> Column:
    return F.upper(clean_text(col))


def lower_clean(col: Column | str) -> Column:
    return F.lower(clean_text(col))


def decimal_from_text(col: Column | str, precision: int = 14, scale: int = 2) -> Column:
    """Cleaned text read as a '.'-decimal, rounded half up; anything else is NULL."""
    c = clean_text(col)
    wide = c.try_cast(f"decimal(38,{min(18, 38 - precision)})")
    rounded = F.round(wide, scale).try_cast(f"decimal({precision},{scale})")
    return F.when(c.rlike(DECIMAL_TEXT), rounded)


def stage_columns(df: DataFrame, rules: Mapping[str, Column | None]) -> DataFrame:
    """Project ``df`` through per-column rules, in the order given.

    ``rules`` maps an output name to an expression; ``None`` passes the column
    through unchanged.  One ``select``: no shuffle, row count kept.
    """
    return df.select(*[F.col(n) if e is None else e.alias(n) for n, e in rules.items()])


def snake_case(col: Column | str) -> Column:
    """Lower-case identifier convention for mixed-case or digit-leading names.

    '_' before an upper-case letter that follows a lower-case letter or digit,
    lower-case, runs of other characters to '_', no '_' at either end, and a
    'c_' prefix for a name that would start with a digit.
    """
    c = F.col(col) if isinstance(col, str) else col
    split = F.regexp_replace(c, r"(?<=[\p{Ll}0-9])(?=\p{Lu})", "_")
    flat = F.regexp_replace(F.lower(split), r"[^a-z0-9]+", "_")
    core = F.regexp_replace(flat, r"^_+|_+$", "")
    return F.when(core.rlike(r"^[0-9]"), F.concat(F.lit("c_"), core)).otherwise(core)


def normalize_identifiers(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to the snake-case convention; raise on collisions."""
    names = [snake_case_text(n) for n in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalize to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def snake_case_text(name: str) -> str:
    """The same convention as :func:`snake_case`, for a column name held by the driver."""
    import re

    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
    s = re.sub(r"[^a-z0-9]+", "_", s).strip("_")
    return "c_" + s if s[:1].isdigit() else s


def fail_on_collisions(names: DataFrame, column: str, message: str) -> DataFrame:
    """Pass ``names`` through, failing the job when two rows share ``column``."""
    w = Window.partitionBy(column)
    n = F.count(F.lit(1)).over(w)
    return names.withColumn(
        column,
        F.when(n > 1, F.raise_error(F.concat(F.lit(message + ": "), F.col(column)))).otherwise(F.col(column)),
    )


def header_fields(headers: DataFrame, column: str, sep: str = ";") -> DataFrame:
    """One row per field of each header line: ``position`` from 1 and ``source_name``."""
    no_bom = F.regexp_replace(F.col(column), "^﻿", "")
    return headers.select(F.posexplode(F.split(no_bom, sep, -1)).alias("pos", "source_name")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "source_name"
    )
