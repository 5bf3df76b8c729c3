"""Column functions with the legacy SQL dialect's semantics, on Spark columns.

Models migrated from the legacy dialect expect its rules: '' is NULL,
concatenation skips NULL, positions count from 1 with 0 for "absent", and
adding months to a month end stays on a month end.  Each function here is
a composition of built-in expressions, so it stays inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def legacy_null(x: Column | str) -> Column:
    """The value, with '' read as NULL."""
    return F.nullif(_c(x), F.lit(""))


def nvl(x: Column | str, default: Column | str | int | float) -> Column:
    """``x`` unless it is NULL or '', else ``default``."""
    d = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(legacy_null(x), d)


def nvl2(x: Column | str, if_present, if_absent) -> Column:
    """``if_present`` when ``x`` is neither NULL nor '', else ``if_absent``."""
    a = if_present if isinstance(if_present, Column) else F.lit(if_present)
    b = if_absent if isinstance(if_absent, Column) else F.lit(if_absent)
    return F.when(legacy_null(x).isNotNull(), a).otherwise(b)


def decode(x: Column | str, *pairs, default=None) -> Column:
    """Map ``x`` through (search, result) pairs; a NULL search matches NULL and ''.

    ``pairs`` alternate search values and results; the first match wins and
    no match gives ``default``.
    """
    if len(pairs) % 2:
        raise ValueError("decode takes search and result values in pairs")
    v = legacy_null(x)
    out = None
    for search, result in zip(pairs[0::2], pairs[1::2]):
        cond = v.isNull() if search is None else v.eqNullSafe(F.lit(search))
        res = result if isinstance(result, Column) else F.lit(result)
        out = F.when(cond, res) if out is None else out.when(cond, res)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)


def concat(*parts: Column | str) -> Column:
    """Concatenation that reads NULL as ''; an empty result is NULL."""
    return legacy_null(F.concat(*[F.coalesce(_c(p), F.lit("")) for p in parts]))


def substr(x: Column | str, position: int, length: int | None = None) -> Column:
    """Characters from ``position`` (1-based; 0 counts as 1; negative from the end); '' is NULL."""
    pos = 1 if position == 0 else position
    s = F.substring(_c(x), pos, length if length is not None else 2**31 - 1)
    return legacy_null(s)


def instr(x: Column | str, search: str) -> Column:
    """1-based position of the first ``search`` in ``x``, 0 when absent, NULL for NULL."""
    return F.locate(search, _c(x)).cast("int")


def lpad(x: Column | str, width: int, pad: str = " ") -> Column:
    """Left-pad to ``width`` characters, cutting longer text to its first ``width``; '' is NULL."""
    return legacy_null(F.lpad(_c(x).cast("string"), width, pad))


def add_months(d: Column | str, months: int) -> Column:
    """``d`` plus ``months``; a month's last day maps to the target month's last day."""
    day = _c(d)
    moved = F.add_months(day, months)
    return F.when(day == F.last_day(day), F.last_day(moved)).otherwise(moved)


def trunc_month(d: Column | str) -> Column:
    """The first day of ``d``'s month."""
    return F.trunc(_c(d), "month")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in days as a fractional number (dates count from midnight)."""
    a = _c(later).cast("timestamp_ntz")
    b = _c(earlier).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", b, a).cast("double") / F.lit(86_400_000_000.0)


def to_char(d: Column | str, pattern: str = "yyyyMMdd") -> Column:
    """Date or time as text in a Spark datetime pattern."""
    return F.date_format(_c(d), pattern)
