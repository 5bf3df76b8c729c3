"""Edge cases of translation fallback, deltas and merges on small tables made here."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.incremental import delta_by_id, high_water_mark, merge_latest


@pytest.fixture()
def lookups(spark):
    languages = spark.createDataFrame(
        [(4, 1, "en-GB", "English UK"), (1, 10, "en", "English"), (10, None, "es", "Spanish"), (7, 99, "xx", "Orphan")],
        "language_id int, parentlanguage_id int, iso_code string, name string",
    )
    enums = spark.createDataFrame(
        [(1, "S", "base one", 100), (2, "S", "base two", 200), (3, "S", None, 300), (4, "S", "base four", None), (5, "S", "five", 500)],
        "sysenumeration_id long, enum_type string, description string, description_mlid long",
    )
    strings = spark.createDataFrame(
        [
            (100, 4, "own one"),
            (200, 4, None),
            (200, 1, "parent two"),
            (300, 10, "grandparent three"),
            (500, 4, ""),
            (500, 1, "parent five"),
        ],
        "multilanguagestring_id long, language_id int, translation string",
    )
    return enums, strings, languages


def labels(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_empty_target_mark_is_zero_so_id_zero_does_not_load(spark):
    src = spark.createDataFrame([(0,), (1,), (None,)], "id long")
    empty = src.limit(0)
    assert high_water_mark(empty, "id") == 0
    assert sorted(r.id for r in delta_by_id(src, empty, "id").collect()) == [1]
    assert delta_by_id(src, None, "id").count() == 3
    assert sorted(r.id for r in delta_by_id(src, empty, "id", default=-1).collect()) == [0, 1]


rows = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 3), st.sampled_from(["a", "b", None])), max_size=12
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, delta=rows)
def test_merge_is_idempotent_and_keeps_untouched_keys(spark, target, delta):
    schema = "k int, v int, x string"
    # Distinct versions per key, so no tie can arise within one side.
    t = {k: (k, v, x) for k, v, x in target}
    d = {}
    for k, v, x in delta:
        if k not in d or v > d[k][1]:
            d[k] = (k, v, x)
    t_df = spark.createDataFrame(list(t.values()), schema)
    d_df = spark.createDataFrame(list(d.values()), schema)
    once = merge_latest(t_df, d_df, ["k"], ["v"])
    twice = merge_latest(once, d_df, ["k"], ["v"])
    got = [tuple(r) for r in once.collect()]
    assert sorted(got, key=repr) == sorted((tuple(r) for r in twice.collect()), key=repr)
    want = {**t, **d}
    assert len(got) == len(want) and set(got) == set(want.values())
