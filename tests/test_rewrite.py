"""Rewritten ETL SQL, missing columns, manual materializations and preserved functions on small inputs."""

from __future__ import annotations

from decimal import Decimal

import pytest

from strata.functions.custom import preserved_definitions, register_functions
from strata.operators import rewrite

STEP = "project string, entity string, file_name string, step_no int, sql string, error string"
REGISTRY = "name string, kind string, prefix string, layer string, value string, status string"


@pytest.fixture(scope="module")
def registry(spark):
    rows = [
        ("CORE", "external", "CR", "source", None, "active"),
        ("STAGE", "internal", None, "staging", None, "active"),
        ("RATE", "parameter", None, None, "7", "active"),
        ("EMPTY", "parameter", None, None, None, "active"),
        ("TWICE", "function", None, None, "preserve", "active"),
        ("OTHER", "function", None, None, "expand", "active"),
    ]
    return spark.createDataFrame(rows, REGISTRY)


def _steps(spark, *sqls):
    return spark.createDataFrame([("p", "e", "f.ktr", i + 1, sql, None) for i, sql in enumerate(sqls)], STEP)


def test_sql_is_translated_and_open_variables_listed(spark, registry):
    steps = _steps(
        spark,
        "select get_label_ml(a.X, 4), GET_LABEL_ML(${CORE}.T,4), GET_LABEL_ML(a.X,  4) -- ${GONE}\nfrom ${STAGE}.S a where r = '${RATE}' and $1",
        "select ${EMPTY}, ${NEW}.T, ${AB}, GET_LABEL_ML(a.X, 10)",
        "",
        None,
    )
    found = {r.step_no: r for r in rewrite.translate_sql(steps, registry).collect()}
    assert found[1].translated_sql == "select e.description_ml, e2.description_ml, e.description_ml \nfrom S a where r = '7' and $1"
    assert found[1].join_to_add == (
        "LEFT JOIN enum_translations e ON a.X = e.sysenumeration_id\nLEFT JOIN enum_translations e2 ON CR_T = e2.sysenumeration_id"
    )
    assert found[1].open_variables is None
    assert found[2].translated_sql == "select ${EMPTY}, ${NEW}.T, ${AB}, GET_LABEL_ML(a.X, 10)"
    assert found[2].join_to_add is None and found[2].open_variables == "AB,EMPTY,NEW"
    assert found[3].translated_sql == "" and set(found) == {1, 2, 3}


def test_columns_missing_from_declared_tables(spark, registry):
    catalog = spark.createDataFrame(
        [("CR", "T", ["ID", "Name"]), ("CR", "U", None)], "schema_prefix string, table_name string, columns array<string>"
    )
    steps = _steps(
        spark,
        "select a.id, A.name, a.gone, b.any, 'a.text' from ${CORE}.T AS a join ${CORE}.U b on b.x = a.id /* a.note */",
        "select a.other, s.x from ${STAGE}.T a, ${CORE}.T\n s",
    )
    found = rewrite.missing_columns(steps, registry, catalog)
    assert sorted((r.physical_name, r.column_name) for r in found.collect()) == [("CR_T", "GONE"), ("CR_T", "X")]


def test_manual_materialization_follows_the_first_entity(spark):
    models = spark.createDataFrame([("p", "a", "table"), ("p", "b", "view")], "project string, file_name string, materialization string")
    files = spark.createDataFrame([("p", "y", "a"), ("p", "x", "a"), ("p", "z", "b")], "project string, entity string, file_name string")
    found = rewrite.planned_materialization(models, files, {"y": "table", "x": "view"}).collect()
    assert {(r.file_name, r.materialization, r.overridden) for r in found} == {("a", "view", True), ("b", "view", False)}


def test_preserved_functions_are_called_with_values(spark, registry):
    definitions = spark.createDataFrame(
        [("TWICE", ["x"], ["DECIMAL(8,2)"], "DECIMAL(8,1)", "x * 2"), ("OTHER", ["x"], ["INT"], "INT", "x")],
        "name string, param_names array<string>, param_types array<string>, return_type string, body string",
    )
    assert register_functions(spark, preserved_definitions(definitions, registry)) == ["TWICE"]
    assert spark.sql("select TWICE(1.25) x").first().x == Decimal("2.5")
