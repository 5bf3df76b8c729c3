"""Corpus analyses and lineage against a plain-Python reading of the same files."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest

from strata.operators import corpus as c
from strata.plans import migration as mg

from . import corpus_reference as ref


@pytest.fixture(scope="module", params=["sf", "odd"])
def corpus(request, sf, odd):
    root = sf if request.param == "sf" else odd
    files = pd.read_parquet(os.path.join(root, "etl_files.parquet"))
    registry = pd.read_parquet(os.path.join(root, "registry.parquet"))
    exclusions = pd.read_parquet(os.path.join(root, "exclusions.parquet"))
    st = ref.steps(files)
    excluded = {(r.entity, r.file_name) for r in exclusions.itertuples(index=False)}
    kept = {s[:3] for s in st if (s[1], s[2]) not in excluded}
    return root, st, registry, kept


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_steps(spark, corpus):
    root, st, _, _ = corpus
    assert rows(mg.etl_steps(spark, root)) == sorted(st, key=repr)


def test_variable_usage(spark, corpus):
    root, st, _, _ = corpus
    assert rows(mg.variable_usage(spark, root)) == sorted((k + (n,) for k, n in ref.usage(st).items()), key=repr)


def test_table_classify(spark, corpus):
    root, st, registry, _ = corpus
    assert rows(mg.table_classify(spark, root)) == sorted(ref.refs(st, registry), key=repr)


def test_function_census(spark, corpus):
    root, st, registry, _ = corpus
    assert rows(mg.function_census(spark, root)) == sorted(ref.census(st, registry), key=repr)


def test_complexity(spark, corpus):
    root, st, _, _ = corpus
    assert rows(mg.complexity_score(spark, root)) == sorted(ref.complexity(st), key=repr)


def test_similar_pairs_equal_all_pairs(spark, corpus):
    root, st, registry, _ = corpus
    got = {tuple(r)[:4] + (round(r.jaccard, 9),) for r in mg.similar_transformations(spark, root).collect()}
    assert got == ref.jaccard_pairs(st, registry)


def test_lineage(spark, corpus):
    root, st, registry, kept = corpus
    models, edges = ref.lineage(st, registry, kept)
    assert set(rows(mg.lineage_edges(spark, root))) == edges
    cycle, _ = ref.components(edges)
    assert set(rows(mg.lineage_cycles(spark, root))) == {k + (v,) for k, v in cycle.items()}
    assert set(rows(mg.lineage_levels(spark, root))) == ref.levels(models, edges)


@pytest.fixture(scope="module")
def more(corpus):
    root, st, registry, kept = corpus
    catalog = pd.read_parquet(os.path.join(root, "source_catalog.parquet"))
    all_keys = {s[:3] for s in st}
    return catalog, all_keys


def test_variable_resolve_and_suggest(spark, corpus):
    root, st, registry, _ = corpus
    assert set(rows(mg.variable_resolve(spark, root))) == ref.resolve(st, registry)
    got = {tuple(r)[:3] + (round(r.score, 9),) for r in mg.variable_suggest(spark, root).collect()}
    assert got == ref.suggest(st, registry)


def test_naming_sharing_and_advice(spark, corpus, more):
    root, st, registry, kept = corpus
    catalog, all_keys = more
    assert set(rows(mg.model_naming(spark, root))) == ref.naming(all_keys)
    assert set(rows(mg.shared_models(spark, root))) == ref.shared(kept)
    assert set(rows(mg.materialization_advice(spark, root))) == ref.advice(st, registry, catalog, all_keys)


def test_missing_sources_and_impact(spark, corpus, more):
    root, st, registry, kept = corpus
    catalog, _ = more
    assert set(rows(mg.missing_sources(spark, root))) == ref.missing(st, registry, catalog, kept)
    assert set(rows(mg.lineage_impact(spark, root))) == ref.impact(st, registry, catalog, kept)


def test_dependency_graph_and_readiness(spark, corpus, more):
    root, st, registry, kept = corpus
    catalog, _ = more
    assert set(rows(mg.corpus_dependency_graph(spark, root))) == ref.graph_report(st, registry, kept)
    assert set(rows(mg.migration_readiness(spark, root))) == ref.readiness(st, registry, catalog, kept)


def test_analysis_summary(spark, corpus, more):
    root, st, registry, kept = corpus
    catalog, _ = more
    assert set(rows(mg.corpus_analysis_job(spark, root))) == ref.analysis(st, registry, catalog, kept)


def test_whole_run_stores_and_reports_every_stage(spark, corpus, more, scratch):
    root, st, registry, kept = corpus
    catalog, _ = more
    files = pd.read_parquet(os.path.join(root, "etl_files.parquet"))

    def table(path):
        return rows(spark.read.parquet(f"{scratch}/{path}"))

    mg.migration_run(spark, root, target=scratch)
    report = {r.stage: (r.stage_no, r.result_rows, r.open_rows) for r in mg.migration_run(spark, root, target=scratch).collect()}
    steps = [s for s in st if s[:3] in kept]
    analyzed = ref.analysis(st, registry, catalog, kept)
    nodes = ref.graph_report(st, registry, kept)
    generated = ref.generation(st, registry, catalog, kept, files, mg.MATERIALIZATION_OVERRIDES, mg.MODELS_BUILT_AT)
    ready = ref.readiness(st, registry, catalog, kept)
    translated = mg.sql_translation_job(spark, root).collect()
    assert table("parse/etl_steps") == sorted(steps, key=repr)
    assert table("analyze/analyzed_models") == sorted(analyzed, key=repr)
    assert table("dependencies/nodes") == sorted(nodes, key=repr)
    assert table("translate/translated_sql") == sorted(map(tuple, translated), key=repr)
    assert table("generate/generation_report") == sorted(generated, key=repr)
    assert table("validate/validation_report") == sorted(ready, key=repr)
    assert report == {
        "parse": (1, len(steps), sum(s[-1] is not None for s in steps)),
        "analyze": (2, len(analyzed), sum(a[5] > 0 or a[6] > 0 or bool(a[9]) for a in analyzed)),
        "dependencies": (3, len(nodes), sum(n[3] for n in nodes)),
        "translate": (4, len(translated), sum(r.open_variables is not None for r in translated)),
        "generate": (5, len(generated), sum(x[-1] in ("cyclic", "blocked", "undecided") for x in generated)),
        "validate": (6, len(ready), sum(not r[-1] for r in ready)),
    }


@pytest.mark.parametrize("job,sql", [
    (mg.exclude_files, mg.EXCLUDE_FILES_SQL),
    (mg.model_naming, mg.MODEL_NAMING_SQL),
    (mg.shared_models, mg.SHARED_MODELS_SQL),
], ids=["exclude_files", "model_naming", "shared_models"])
def test_file_level_jobs_match_sql(spark, corpus, job, sql):
    from .sql_compare import assert_same_rows, connect

    root = corpus[0]
    assert_same_rows(job(spark, root), connect(root), sql)


def test_steps_at_any_depth_and_whole_documents_only(spark):
    # Made-up files.
    step = "<step><name>a &amp; b</name><sql>select 1 &lt; 2</sql><field>x</field><field/></step>"
    texts = {
        "flat": f"<t>{step}{step}</t>", "nested": f"<t><steps><group>{step}</group></steps><step><name/>{step}</step></t>", "root": step,
        "text after": f"<t>{step}</t> tail", "second root": f"<t>{step}</t><t/>", "cut": f"<t>{step}", "none": "<t><name>n</name></t>",
        "declared": f"<?xml version='1.0' encoding='ISO-8859-1'?><!-- é --><t>{step}</t>", "null": None, "empty": "",
    }
    rows = spark.createDataFrame([("p", "e", name, xml) for name, xml in texts.items()], "project string, entity string, file_name string, xml string")
    found = {}
    for r in c.parse_steps(rows).orderBy("file_name", "step_no").collect():
        found.setdefault(r.file_name, []).append(r.error or (r.step_no, r.step_name, r.sql, r.fields))
    full = ("a & b", "select 1 < 2", "x,")
    assert found == {
        "flat": [(1, *full), (2, *full)], "nested": [(1, *full), (2, "", None, None), (3, *full)], "root": [(1, *full)], "declared": [(1, *full)],
        "text after": ["malformed"], "second root": ["malformed"], "cut": ["malformed"], "null": ["malformed"], "empty": ["malformed"], "none": ["no steps"],
    }


def test_similar_pairs_are_settled_where_they_meet(spark):
    """Dissimilar files that share a token are dropped in the join and never shuffled."""
    draw = random.Random(3)
    files = {(f"p{n % 3}", f"f{n}"): {f"t{int(draw.random() ** 2 * 14)}" for _ in range(draw.randint(1, 12))} for n in range(150)}
    tokens = spark.createDataFrame([(*file, token) for file, held in files.items() for token in held], "project string, file_name string, token string")
    for threshold in (0.4, 0.7, 1.0):
        found = c.similar_pairs(tokens, threshold)
        want = {(*a, *b, len(x & y) / len(x | y)) for a, x in files.items() for b, y in files.items() if a < b and len(x & y) / len(x | y) >= threshold}
        assert sorted(map(tuple, found.collect())) == sorted(want)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan[: plan.index("Join")]
