"""Generic dimensional builds: masters, dimensions, facts and gold summaries.

These are the shapes the warehouse models follow, for models beyond the
ones in ``strata.plans.models``: a base table widened through many-to-one
lookups, a dimension with one row per business key, a fact with dimension
keys (-1 when unknown), and grouped totals over a fact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dimensional import key_or_unknown
from .quality import check_unique, fail_if_any


@dataclass(frozen=True)
class Lookup:
    """A many-to-one lookup: ``table`` joined where ``table[key] == base[on]``, adding ``columns``."""

    table: DataFrame
    on: str
    key: str
    columns: Mapping[str, str]


def master_build(base: DataFrame, lookups: Sequence[Lookup], derived: Mapping[str, Column] | None = None) -> DataFrame:
    """Widen ``base`` through left lookups and add derived columns; no base row is lost.

    Each lookup side is reduced to its key and the added columns, so small
    ones are broadcast and a model with 25 or more lookups stays a chain of
    map-side joins over one scan of the base.
    """
    out = base
    for i, lk in enumerate(lookups):
        k = f"_lk{i}"
        side = lk.table.select(F.col(lk.key).alias(k), *[F.col(src).alias(dst) for dst, src in lk.columns.items()])
        out = out.join(side, out[lk.on] == side[k], "left").drop(k)
    return out.withColumns(dict(derived or {}))


def dimension_build(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row per non-NULL business key; keys with conflicting attributes fail the build."""
    rows = df.filter(F.col(key).isNotNull()).select(key, *attributes).distinct()
    return fail_if_any(rows, check_unique(rows, key), f"conflicting attributes for keys of {key}")


def fact_build(df: DataFrame, dimensions: Mapping[str, tuple[DataFrame, str]], measures: Sequence[str]) -> DataFrame:
    """The input's grain with a key per dimension (-1 when unknown) and the measures.

    ``dimensions`` maps an output key name to ``(dimension, column)``: the
    fact column and the dimension's key share the name ``column``.
    """
    out = df
    for name, (dim, col) in dimensions.items():
        out = key_or_unknown(out, col, dim.select(col), name)
    return out.select(*dimensions.keys(), *measures)


def mart_summary(fact: DataFrame, by: Sequence[Column | str], measures: Mapping[str, Column]) -> DataFrame:
    """Grouped totals over a fact (partial aggregation before the shuffle)."""
    return fact.groupBy(*by).agg(*[e.alias(n) for n, e in measures.items()])
