"""Translations and catalog jobs against plain SQL, plus their failure cases."""

from __future__ import annotations

import pytest

from .sql_compare import connect


def test_bound_parameter_is_only_a_value(spark, sf):
    from strata.functions.sql_model import sql_model

    df = sql_model(spark, "SELECT :v AS v", {}, {"v": "x' OR '1'='1 ${LEDGER_SCHEMA}"})
    assert df.first().v == "x' OR '1'='1 ${LEDGER_SCHEMA}"
    with pytest.raises(ValueError):
        sql_model(spark, "SELECT * FROM ${LEDGER_SCHEMA}.PAYMENTS", {})
