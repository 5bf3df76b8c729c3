"""Migration-analysis jobs over the corpus of legacy ETL definitions.

The stages of a migration, as Spark jobs over the ``etl_files`` table:
parse (steps and parse errors), analyze (variables, tables, functions,
complexity, naming, materialization), dependencies (lineage graph, cycles,
levels, impact of missing sources) and validate (readiness per entity).
Each job takes ``(spark, root)`` and any number of projects at once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import corpus as c
from ..operators import lineage as g
from ..operators import rewrite
from ..functions.custom import preserved_definitions, register_functions
from ..functions.sql_model import sql_model
from ..sources.sinks import write_table
from ..sources.tables import read_table
from ..sources.workspace import run_folder, stored


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "etl_files")


def _kept_files(spark: SparkSession, root: str) -> DataFrame:
    return c.exclude_files(_files(spark, root), read_table(spark, root, "exclusions"))


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry")


def etl_steps(spark: SparkSession, root: str) -> DataFrame:
    """Every step of every ETL file; unreadable files give one error row."""
    return c.parse_steps(_files(spark, root))


def exclude_files(spark: SparkSession, root: str) -> DataFrame:
    """The ETL files not excluded from migration."""
    return _kept_files(spark, root)


def corpus_parse_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Parse stage: skip excluded files, parse the rest, store steps and parse errors.

    Exclusions are applied before parsing, so excluded files are never read
    past their key columns.
    """
    target = target or run_folder(spark, "corpus_parse_job")
    steps = write_table(c.parse_steps(_kept_files(spark, root)), os.path.join(target, "etl_steps"))
    write_table(steps.filter(F.col("error").isNotNull()), os.path.join(target, "parse_errors"))
    return steps


def _steps(spark: SparkSession, root: str) -> DataFrame:
    """The steps of every file, parsed once and stored for all readers of a job."""
    return stored(c.parse_steps(_files(spark, root)), "steps")


#: The steps of every file and of the kept files, stored.
Steps = tuple[DataFrame, DataFrame]


def _stored_steps(spark: SparkSession, root: str, folder: str) -> Steps:
    """(steps of every file, steps of the kept files), parsed once and stored.

    Jobs that read the steps several times parse the XML a single time; the
    kept files' steps are the stored steps semi-joined with the kept keys.
    """
    steps = write_table(c.parse_steps(_files(spark, root)), os.path.join(folder, "steps"))
    kept = _kept_files(spark, root).select(*c.FILE_KEY).distinct()
    return steps, steps.join(kept, list(c.FILE_KEY), "left_semi")


def variable_usage(spark: SparkSession, root: str) -> DataFrame:
    """Uses of each ``${NAME}`` variable per file."""
    return c.variable_usage(_steps(spark, root))


def variable_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Each used variable classed by the registry, with usage totals."""
    return c.variable_resolve(c.variable_usage(_steps(spark, root)), _registry(spark, root))


def variable_suggest(spark: SparkSession, root: str) -> DataFrame:
    """The three nearest registered names of each unknown variable."""
    reg = _registry(spark, root)
    return c.variable_suggest(c.variable_resolve(c.variable_usage(_steps(spark, root)), reg), reg)


def table_classify(spark: SparkSession, root: str) -> DataFrame:
    """Every table each file reads or writes, with its physical name and layer."""
    return c.table_classify(c.table_refs(_steps(spark, root), _registry(spark, root)))


def function_census(spark: SparkSession, root: str) -> DataFrame:
    """Function calls across the ETL SQL, classed by the registry."""
    return c.function_census(c.function_calls(_steps(spark, root)), _registry(spark, root))


def complexity_score(spark: SparkSession, root: str) -> DataFrame:
    """Steps, joins and variables per file; files with many joins need review."""
    steps = _steps(spark, root)
    return c.complexity(steps, c.variable_usage(steps))


def model_naming(spark: SparkSession, root: str) -> DataFrame:
    """Target model name and layer of each file."""
    return c.model_naming(_files(spark, root))


def shared_models(spark: SparkSession, root: str) -> DataFrame:
    """Models that several entities of one project use."""
    return c.shared_models(c.model_naming(_kept_files(spark, root)))


def materialization_advice(spark: SparkSession, root: str) -> DataFrame:
    """View, table, incremental or undecided per model."""
    refs = c.table_refs(_steps(spark, root), _registry(spark, root))
    return c.materialization_advice(c.model_naming(_files(spark, root)), refs, read_table(spark, root, "source_catalog"))


def _kept_refs(refs: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    kept = _kept_files(spark, root).select(*c.FILE_KEY).distinct()
    return refs.join(kept, list(c.FILE_KEY), "left_semi")


def missing_sources(spark: SparkSession, root: str) -> DataFrame:
    """Table references that would fail the build."""
    refs = c.table_refs(_steps(spark, root), _registry(spark, root))
    return c.missing_sources(
        c.table_classify(refs), c.table_classify(_kept_refs(refs, spark, root)), read_table(spark, root, "source_catalog")
    )


def similar_transformations(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of files using nearly the same tables and variables (Jaccard >= 0.7)."""
    steps = _steps(spark, root)
    refs = c.table_classify(c.table_refs(steps, _registry(spark, root)))
    return c.similar_pairs(c.file_tokens(refs, c.variable_usage(steps)), threshold)


# ---------------------------------------------------------------- lineage


def _models_and_edges(
    spark: SparkSession, root: str, kept_steps: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(models, edges, kept table references) of the kept files."""
    if kept_steps is None:
        kept_steps = stored(c.parse_steps(_kept_files(spark, root)), "steps")
    refs = c.table_classify(c.table_refs(kept_steps, _registry(spark, root)))
    models = c.good_steps(kept_steps).select("project", "file_name").distinct()
    internal = refs.filter(F.col("kind") == "internal")
    w = internal.filter(F.col("access") == "write").select("project", F.col("file_name").alias("upstream"), "physical_name")
    r = internal.filter(F.col("access") == "read").select("project", F.col("file_name").alias("downstream"), "physical_name")
    edges = w.join(r, ["project", "physical_name"]).select("project", "upstream", "downstream").distinct()
    return models, edges, refs


def lineage_edges(spark: SparkSession, root: str) -> DataFrame:
    """Writer-to-reader edges through internal tables, within each project."""
    return _models_and_edges(spark, root)[1]


def lineage_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Edges lying on a cycle, grouped by their strongly connected component."""
    _, edges, _ = _models_and_edges(spark, root)
    return g.cycle_edges(g._cut(edges))


def cycle_break_points(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every edge on a cycle, and whether to break it so that all models can be put in order.

    Stores the choice, and the run level that every model has once the edges are broken.
    """
    target = target or run_folder(spark, "cycle_break_points")
    models, edges, _ = _models_and_edges(spark, root)
    edges = g._cut(edges)
    cycles = g._cut(g.cycle_edges(edges))
    key = ["project", "upstream", "downstream"]
    broken = g._cut(g.break_points(cycles))
    marked = cycles.join(broken.withColumn("_broken", F.lit(True)), key, "left")
    chosen = write_table(marked.select(*key, "cycle_id", F.coalesce("_broken", F.lit(False)).alias("break_here")), os.path.join(target, "break_points"))
    ordered = edges.join(broken, key, "left_anti")
    write_table(g.levels(models, ordered, cycles.limit(0)), os.path.join(target, "run_levels"))
    return chosen


def lineage_levels(spark: SparkSession, root: str) -> DataFrame:
    """Run level of every model; NULL on or below a cycle."""
    models, edges, _ = _models_and_edges(spark, root)
    edges = g._cut(edges)
    return g.levels(models, edges, g.cycle_edges(edges))


def lineage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Models downstream of models reading an undeclared source, with distances."""
    return _impact(spark, root)


def _impact(spark: SparkSession, root: str, kept_steps: DataFrame | None = None) -> DataFrame:
    models, edges, refs = _models_and_edges(spark, root, kept_steps)
    problems = c.missing_sources(refs, refs, read_table(spark, root, "source_catalog"))
    seeds = problems.filter(F.col("problem") == "undeclared source").select("project", "file_name").distinct()
    seeds = seeds.join(models, ["project", "file_name"], "left_semi")
    return g.reach_from(seeds, g._cut(edges))


def _graph_report(
    spark: SparkSession, root: str, kept_steps: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(node report, edges, cycle edges) of the dependency stage."""
    models, edges, _ = _models_and_edges(spark, root, kept_steps)
    edges = g._cut(edges)
    cycles = g._cut(g.cycle_edges(edges))
    lv = g.levels(models, edges, cycles)
    in_cycle = g.nodes_of(cycles).withColumn("in_cycle", F.lit(True))
    ups = edges.groupBy("project", F.col("downstream").alias("file_name")).agg(F.count_distinct("upstream").alias("upstreams"))
    downs = edges.groupBy("project", F.col("upstream").alias("file_name")).agg(F.count_distinct("downstream").alias("downstreams"))
    report = (
        lv.join(in_cycle, ["project", "file_name"], "left")
        .join(ups, ["project", "file_name"], "left")
        .join(downs, ["project", "file_name"], "left")
        .select(
            "project",
            "file_name",
            "level",
            F.coalesce("in_cycle", F.lit(False)).alias("in_cycle"),
            F.coalesce("upstreams", F.lit(0)).cast("int").alias("upstreams"),
            F.coalesce("downstreams", F.lit(0)).cast("int").alias("downstreams"),
        )
    )
    return report, edges, cycles


def corpus_dependency_graph(spark: SparkSession, root: str, target: str | None = None, parsed: Steps | None = None) -> DataFrame:
    """Dependency stage: store the edge and node tables and the halted projects.

    A project with a cycle is recorded as halted: its models cannot be
    ordered until an edge of the cycle is broken.  ``parsed`` saves parsing the
    files again, here and in the stages below.
    """
    target = target or run_folder(spark, "corpus_dependency_graph")
    report, edges, cycles = _graph_report(spark, root, parsed[1] if parsed else None)
    write_table(edges, os.path.join(target, "edges"))
    nodes = write_table(report, os.path.join(target, "nodes"))
    halted = cycles.select("project").distinct().withColumn("status", F.lit("halted: dependency cycle"))
    write_table(halted, os.path.join(target, "halted_projects"))
    return nodes


# ---------------------------------------------------------------- analyze and validate


def corpus_analysis_job(spark: SparkSession, root: str, target: str | None = None, parsed: Steps | None = None) -> DataFrame:
    """Analyze stage: one summary row per kept model, stored as a table."""
    target = target or run_folder(spark, "corpus_analysis_job")
    reg = _registry(spark, root)
    kept = _kept_files(spark, root)
    all_steps, steps = parsed or _stored_steps(spark, root, target)
    usage = c.variable_usage(steps)
    resolved = c.variable_resolve(c.variable_usage(all_steps), reg)
    calls = c.function_calls(steps)
    census = c.function_census(c.function_calls(all_steps), reg)
    refs = c.table_classify(c.table_refs(steps, reg))
    all_refs = c.table_classify(c.table_refs(all_steps, reg))
    naming = c.model_naming(kept).select("project", "file_name", "model_name", "layer").distinct()
    cx = c.complexity(steps, usage)
    advice = c.materialization_advice(c.model_naming(_files(spark, root)), all_refs, read_table(spark, root, "source_catalog"))
    unknown_vars = (
        usage.join(resolved.filter(F.col("kind") == "unknown").select("variable"), "variable", "left_semi")
        .groupBy("project", "file_name").agg(F.count_distinct("variable").alias("unknown_variables"))
    )
    unknown_fns = (
        calls.join(census.filter(F.col("class") == "unknown").select("function"), "function", "left_semi")
        .groupBy("project", "file_name").agg(F.count_distinct("function").alias("unknown_functions"))
    )
    tables = refs.filter((F.col("access") == "read") & F.col("physical_name").isNotNull()).groupBy("project", "file_name").agg(
        F.count_distinct("physical_name").alias("tables_read")
    )
    key = ["project", "file_name"]
    out = (
        cx.join(naming, key, "left")
        .join(unknown_vars, key, "left")
        .join(unknown_fns, key, "left")
        .join(tables, key, "left")
        .join(advice.select(*key, "materialization"), key, "left")
        .select(
            "project",
            "file_name",
            "model_name",
            "layer",
            "variables",
            F.coalesce("unknown_variables", F.lit(0)).cast("int").alias("unknown_variables"),
            F.coalesce("unknown_functions", F.lit(0)).cast("int").alias("unknown_functions"),
            F.coalesce("tables_read", F.lit(0)).cast("int").alias("tables_read"),
            "joins",
            "needs_review",
            "materialization",
        )
    )
    return write_table(out, os.path.join(target, "analyzed_models"))


def migration_readiness(
    spark: SparkSession, root: str, target: str | None = None, parsed: Steps | None = None, nodes: DataFrame | None = None
) -> DataFrame:
    """Validate stage: per project and entity, what blocks migration, stored as a report.

    ``nodes`` is the dependency stage's result, where it is stored already.
    """
    target = target or run_folder(spark, "migration_readiness")
    reg = _registry(spark, root)
    kept = _kept_files(spark, root)
    all_steps, steps = parsed or _stored_steps(spark, root, target)
    files = kept.select(*c.FILE_KEY).distinct()
    broken = steps.filter(F.col("error").isin("malformed", "no steps")).select(*c.FILE_KEY).distinct()
    resolved = c.variable_resolve(c.variable_usage(all_steps), reg)
    census = c.function_census(c.function_calls(all_steps), reg)
    unknown_vars = c.variable_usage(steps).join(resolved.filter(F.col("kind") == "unknown").select("variable"), "variable", "left_semi")
    unknown_fns = c.function_calls(steps).join(census.filter(F.col("class") == "unknown").select("function"), "function", "left_semi")
    all_refs = c.table_refs(all_steps, reg)
    problems = c.missing_sources(
        c.table_classify(all_refs),
        c.table_classify(all_refs.join(files, list(c.FILE_KEY), "left_semi")),
        read_table(spark, root, "source_catalog"),
    )
    problems_by_entity = problems.join(files, ["project", "file_name"])
    if nodes is None:
        nodes = _graph_report(spark, root, steps)[0]
    cyclic = files.join(nodes.filter("in_cycle").select("project", "file_name"), ["project", "file_name"], "left_semi")
    pe = ["project", "entity"]
    counts = [
        files.groupBy(*pe).agg(F.count_distinct("file_name").alias("files")),
        broken.groupBy(*pe).agg(F.count_distinct("file_name").alias("broken_files")),
        unknown_vars.groupBy(*pe).agg(F.count_distinct("variable").alias("unknown_variables")),
        unknown_fns.groupBy(*pe).agg(F.count_distinct("function").alias("unknown_functions")),
        problems_by_entity.groupBy(*pe).agg(F.count_distinct("file_name", "problem", "reference").alias("missing_sources")),
        cyclic.groupBy(*pe).agg(F.count_distinct("file_name").alias("cyclic_models")),
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.join(part, pe, "left")
    names = ["broken_files", "unknown_variables", "unknown_functions", "missing_sources", "cyclic_models"]
    out = out.select(
        *pe, F.col("files").cast("long"), *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names]
    ).withColumn("ready", F.expr(" AND ".join(f"{n} = 0" for n in names)))
    return write_table(out, os.path.join(target, "validation_report"))


# Manual materializations of the example generation run, by entity, and the time its models were last built.
MATERIALIZATION_OVERRIDES = {"dim_branch": "view", "fact_quote": "table"}
MODELS_BUILT_AT = dt.datetime(2025, 7, 1)


def model_generation_job(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    overrides: dict[str, str] = MATERIALIZATION_OVERRIDES,
    built_at: dt.datetime = MODELS_BUILT_AT,
    parsed: Steps | None = None,
    nodes: DataFrame | None = None,
) -> DataFrame:
    """Generate stage: which models to create and how to materialize each, stored as a report.

    Shared models that exist already (their file is older than ``built_at``)
    are reused.  Models on a cycle, below a missing source or without a
    materialization are named as such and not created.  ``nodes`` is the
    dependency stage's result, where it is stored already.
    """
    target = target or run_folder(spark, "model_generation_job")
    kept = _kept_files(spark, root)
    all_steps, steps = parsed or _stored_steps(spark, root, target)
    key = ["project", "file_name"]
    if nodes is None:
        nodes = _graph_report(spark, root, steps)[0]
    levels = nodes.select(*key, "level")
    refs = c.table_refs(all_steps, _registry(spark, root))
    advice = c.materialization_advice(c.model_naming(_files(spark, root)), refs, read_table(spark, root, "source_catalog"))
    planned = rewrite.planned_materialization(levels.join(advice, key), kept, overrides)

    older = _files(spark, root).filter(F.col("modified_at") < F.lit(built_at).cast("timestamp_ntz"))
    name = ["project", "model_name"]
    shared = c.shared_models(c.model_naming(kept)).select(*name)
    reusable = c.model_naming(older).select(*name).distinct().join(shared, name, "left_semi").withColumn("_exists", F.lit(True))
    blocked = _impact(spark, root, steps).select(*key).distinct().withColumn("_blocked", F.lit(True))
    action = (
        F.when(F.col("_exists"), "reuse")
        .when(F.col("level").isNull(), "cyclic")
        .when(F.col("_blocked"), "blocked")
        .when(F.col("materialization") == "undecided", "undecided")
        .otherwise("create")
    )
    report = planned.join(reusable, name, "left").join(blocked, key, "left").select(
        *key, "model_name", "layer", "level", "materialization", "overridden", action.alias("action")
    )
    return write_table(report, os.path.join(target, "generation_report"))


def sql_translation_job(spark: SparkSession, root: str, target: str | None = None, parsed: Steps | None = None) -> DataFrame:
    """Translate stage: the kept files' SQL with physical names, values and label joins, stored."""
    target = target or run_folder(spark, "sql_translation_job")
    steps = parsed[1] if parsed else corpus_parse_job(spark, root, os.path.join(target, "parsed"))
    return write_table(rewrite.translate_sql(steps, _registry(spark, root)), os.path.join(target, "translated_sql"))


# What a migration run's stages leave open, in the order that they run.
OPEN_ROWS = {
    "parse": "error is not null",
    "analyze": "unknown_variables > 0 or unknown_functions > 0 or needs_review",
    "dependencies": "in_cycle",
    "translate": "open_variables is not null",
    "generate": "action in ('cyclic', 'blocked', 'undecided')",
    "validate": "not ready",
}


def migration_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """All stages over every uploaded file; reports how many rows each stage gives and leaves open.

    Each stage stores its tables in a folder of its name below ``target``, and
    later stages read them: files are parsed, and models put in order, once.
    A stage that fails ends the run; running again replaces all tables.
    """
    target = target or run_folder(spark, "migration_run")

    def folder(stage: str) -> str:
        return os.path.join(target, stage)

    steps = corpus_parse_job(spark, root, folder("parse"))
    # excluded files aren't migrated, but the tables they write still count as internal ones
    excluded = _files(spark, root).join(_kept_files(spark, root).select(*c.FILE_KEY), list(c.FILE_KEY), "left_anti")
    parsed = steps.unionByName(write_table(c.parse_steps(excluded), folder("excluded_steps"))), steps
    results = {"parse": steps, "analyze": corpus_analysis_job(spark, root, folder("analyze"), parsed)}
    nodes = results["dependencies"] = corpus_dependency_graph(spark, root, folder("dependencies"), parsed)
    results["translate"] = sql_translation_job(spark, root, folder("translate"), parsed)
    results["generate"] = model_generation_job(spark, root, folder("generate"), parsed=parsed, nodes=nodes)
    results["validate"] = migration_readiness(spark, root, folder("validate"), parsed, nodes)
    report = None
    for number, (stage, is_open) in enumerate(OPEN_ROWS.items(), 1):
        row = results[stage].agg(F.count(F.lit(1)).alias("result_rows"), F.count_if(F.expr(is_open)).alias("open_rows"))
        row = row.select(F.lit(number).alias("stage_no"), F.lit(stage).alias("stage"), "result_rows", "open_rows")
        report = row if report is None else report.unionByName(row)
    return write_table(report.coalesce(1), folder("report"))


def missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns that the ETL SQL reads but the declared source tables don't have."""
    steps = c.parse_steps(_files(spark, root))
    return rewrite.missing_columns(steps, _registry(spark, root), read_table(spark, root, "source_catalog"))


def _preserved(spark: SparkSession, root: str) -> DataFrame:
    return preserved_definitions(read_table(spark, root, "function_definitions"), _registry(spark, root))


def preserved_function(spark: SparkSession, root: str) -> DataFrame:
    """Register the preserved functions and report where the ETL SQL calls them.

    One row per function the registry marks ``preserve``: its calls and files
    in the corpus and the signature it is registered with, NULL when it has no
    definition and models that call it can't run yet.
    """
    preserved = _preserved(spark, root)
    register_functions(spark, preserved)
    census = c.function_census(c.function_calls(_steps(spark, root)), _registry(spark, root))
    marked = c.function_class(_registry(spark, root)).filter(F.col("class") == "preserve").select("function")
    return (
        marked.join(census.drop("class"), "function", "left")
        .join(preserved.withColumnRenamed("name", "function"), "function", "left")
        .select("function", F.coalesce("calls", F.lit(0)).alias("calls"), F.coalesce("files", F.lit(0)).alias("files"), "signature")
    )


VEHICLE_FEES_MODEL = """
select vehicle_id, contract_id, FMT_PLATE(plate, 4) plate, CALC_NET_FEE(dealer_fee, :discount) net_fee, process_date
from vehicles
"""


def vehicle_fees(spark: SparkSession, root: str, discount: int = 4) -> DataFrame:
    """Plate and net dealer fee of every vehicle record, by the preserved functions."""
    register_functions(spark, _preserved(spark, root))
    return sql_model(spark, VEHICLE_FEES_MODEL, {"vehicles": read_table(spark, root, "vehicles")}, {"discount": discount})


# ---------------------------------------------------------------- reference SQL

EXCLUDE_FILES_SQL = """
select * from etl_files f
where not exists (select 1 from exclusions x where x.entity = f.entity and x.file_name = f.file_name)
"""

_NAMING = """
select project, entity, file_name,
  case when starts_with(base, 'adq_') then 'stg_' || substr(base, 5) else base end model_name,
  case when starts_with(base, 'adq_') then 'staging' when starts_with(base, 'mas_') then 'master'
       when starts_with(base, 'd_') then 'dimension' when starts_with(base, 'f_') then 'fact' end layer
from (select distinct project, entity, file_name, lower(regexp_replace(file_name, '\\.[^.]*$', '')) base from {files})
"""

MODEL_NAMING_SQL = _NAMING.format(files="etl_files")

SHARED_MODELS_SQL = f"""
select project, model_name, count(distinct entity) entities, string_agg(distinct entity, ',' order by entity) entity_list
from ({_NAMING.format(files="(" + EXCLUDE_FILES_SQL + ")")})
group by project, model_name having count(distinct entity) >= 2
"""

VEHICLE_FEES_SQL = """
with v as (select *, upper(replace(replace(plate, ' ', ''), '-', '')) p from vehicles)
select vehicle_id, contract_id, substr(p, 1, 4) || '-' || substr(p, 5) plate, cast(round(dealer_fee * 96 * 0.01, 2) as decimal(14,2)) net_fee,
  process_date
from v
"""
