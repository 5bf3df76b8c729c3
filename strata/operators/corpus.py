"""Analyses over a corpus of legacy ETL definitions, one row per file.

Files are parsed as XML trees in the executors, next to the data, since steps may
stand at any depth; all else is built-in functions.
SQL text is scanned with regular expressions after comments (and, for
function calls, string literals) are stripped; it is not parsed, so the
results describe what the text mentions.  Every analysis is a projection,
``explode``, join or aggregation; no step loops over files on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import stored

FILE_KEY = ("project", "entity", "file_name")
# Files whose steps a task holds at a time.
FILES_AT_ONCE = 256

STEP_COLUMNS = (
    "step_no int, step_name string, step_type string, sql string, target_schema string, target_table string, fields string, error string"
)

# A '--' comment to the end of its line, or a '/*' comment to the next '*/' (or the end).
COMMENT = r"--[^\n]*|/\*(?s:.*?)(?:\*/|\z)"
# A string literal: from a single quote to the next single quote.
LITERAL = r"'[^']*'"
# A use of a variable: ${NAME}.
VARIABLE = r"\$\{([A-Za-z0-9_.]+)\}"
# A table read through a schema variable: ${VAR}.NAME.
TABLE_READ = r"\$\{([A-Za-z0-9_.]+)\}\.([A-Za-z0-9_]+)"
# A function call: an identifier followed by optional spaces and '('.
CALL = r"([A-Za-z_][A-Za-z0-9_]*) *\("
# Keywords that may precede '(' without being a function call.
NOT_FUNCTIONS = (
    "SELECT", "FROM", "WHERE", "AND", "OR", "NOT", "IN", "EXISTS", "AS", "ON",
    "JOIN", "VALUES", "OVER", "CASE", "WHEN", "THEN", "ELSE",
)
# The word JOIN in any case, as a whole word.
JOIN_WORD = r"(?i)\bjoin\b"


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per (project, entity, file_name): repeated uploads count once."""
    return files.dropDuplicates(list(FILE_KEY))


def exclude_files(files: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the files listed in ``exclusions``, matched on entity and file name together."""
    ex = exclusions.select("entity", "file_name").distinct()
    return files.join(ex, ["entity", "file_name"], "left_anti").select(*files.columns)


def _steps_of(xml: str) -> Iterator[tuple]:
    """The rows of one file, without its key."""
    try:
        root = ElementTree.fromstring(xml)
    except ElementTree.ParseError:
        yield (*[None] * 7, "malformed")
        return
    number = 0
    for number, step in enumerate(root.iter("step"), 1):
        texts: dict[str, list[str]] = {}
        for child in step:
            texts.setdefault(child.tag, []).append("".join(child.itertext()))
        first = [texts.get(tag, [None])[0] for tag in ("name", "type", "sql", "schema", "table")]
        yield (number, *first, ",".join(texts["field"]) if "field" in texts else None, None)
    if not number:
        yield (*[None] * 7, "no steps")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = [part.split() for part in STEP_COLUMNS.split(", ")]
    schema = pa.schema([(name, pa.int32() if kind == "int" else pa.string()) for name, kind in columns])
    for batch in batches:
        for start in range(0, batch.num_rows, FILES_AT_ONCE):
            files = batch.slice(start, FILES_AT_ONCE)
            found = [(i, row) for i, xml in enumerate(files.column("xml").to_pylist()) for row in _steps_of(xml or "")]
            at = pa.array([i for i, _ in found], pa.int64())
            keys = [files.column(k).take(at) for k in FILE_KEY]
            values = [pa.array(c, field.type) for c, field in zip(zip(*[row for _, row in found], strict=True), schema, strict=True)]
            yield pa.RecordBatch.from_arrays([*keys, *values], [*FILE_KEY, *schema.names])


def parse_steps(files: DataFrame) -> DataFrame:
    """One row per ``<step>`` of each file, at any depth, in document order.

    A file that is not one well-formed XML document gives one row with ``error``
    'malformed' (NULL and empty texts too); one without steps gives 'no steps'.
    """
    keys = ", ".join(f"{k} string" for k in FILE_KEY)
    return distinct_files(files).select(*FILE_KEY, "xml").mapInArrow(_parse, f"{keys}, {STEP_COLUMNS}")


def good_steps(steps: DataFrame) -> DataFrame:
    return steps.filter(F.col("error").isNull())


def strip_comments(sql: Column | str) -> Column:
    c = F.col(sql) if isinstance(sql, str) else sql
    return F.regexp_replace(c, COMMENT, "")


def strip_literals(sql: Column) -> Column:
    return F.regexp_replace(sql, LITERAL, "")


def variable_usage(steps: DataFrame) -> DataFrame:
    """``(project, entity, file_name, variable, uses)``: each ``${NAME}`` use per file.

    The scanned text is the SQL without comments plus the written schema,
    table and field values.
    """
    text = F.concat_ws(
        "\n", strip_comments(F.coalesce("sql", F.lit(""))), "target_schema", "target_table", "fields"
    )
    uses = good_steps(steps).select(*FILE_KEY, F.explode(F.regexp_extract_all(text, F.lit(VARIABLE), 1)).alias("variable"))
    return uses.groupBy(*FILE_KEY, "variable").agg(F.count(F.lit(1)).alias("uses"))


def _registry_kinds(registry: DataFrame) -> DataFrame:
    return registry.select("name", "kind", "prefix", "layer", "value", "status")


def variable_resolve(usage: DataFrame, registry: DataFrame) -> DataFrame:
    """Each used variable classed by the registry, with its value and usage totals.

    A file filed under several entities counts once: its uses are taken per
    (project, file_name) before they are summed.
    """
    per_file = usage.groupBy("project", "file_name", "variable").agg(F.max("uses").alias("uses"))
    totals = per_file.groupBy("variable").agg(
        F.count(F.lit(1)).alias("files"), F.sum("uses").cast("long").alias("uses")
    )
    reg = _registry_kinds(registry)
    j = totals.join(reg, totals["variable"] == reg["name"], "left")
    k = F.col("kind")
    kind = (
        F.when(k.isin("external", "internal"), "schema")
        .when(k.isin("parameter", "process_metadata"), "parameter")
        .when(k == "incremental", "incremental")
        .when((k == "connection") & (F.col("status") == "deprecated"), "deprecated")
        .when(k == "connection", "connection")
        .otherwise("unknown")
    )
    value = (
        F.when(k == "external", F.col("prefix"))
        .when(k == "internal", F.col("layer"))
        .when(k.isin("parameter", "process_metadata", "incremental"), F.col("value"))
    )
    return j.select("variable", kind.alias("kind"), value.alias("value"), F.col("files").cast("long"), "uses")


# Registered names that one task compares a variable with at a time.
NAMES_PER_BLOCK = 4096


def variable_suggest(resolved: DataFrame, registry: DataFrame, k: int = 3) -> DataFrame:
    """For each unknown variable, the ``k`` nearest registered names.

    score = 1 - Levenshtein distance / the longer length; ties go to the
    name first in binary order.  The registry's non-function names are held
    in blocks; every unknown variable visits each block and leaves with its
    best ``k`` there, so a variable costs ``k`` rows a block however many
    names are registered.
    """
    names = registry.filter((F.col("kind") != "function") & F.col("name").isNotNull()).select("name").distinct()
    n_blocks = max(1, -(-names.count() // NAMES_PER_BLOCK))
    blocks = stored(
        names.groupBy(F.pmod(F.xxhash64("name"), F.lit(n_blocks)).alias("_block")).agg(F.collect_list("name").alias("_names")), "variable_suggest"
    )
    unknown = resolved.filter(F.col("kind") == "unknown").select("variable").distinct()
    visits = unknown.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    v = F.col("variable")
    scored = F.transform(
        "_names",
        lambda n: F.struct(
            (F.levenshtein(v, n).cast("double") / F.greatest(F.length(v), F.length(n)).cast("double")).alias("d"), n.alias("suggestion")
        ),
    )
    near = visits.join(blocks, "_block").select("variable", F.slice(F.array_sort(scored), 1, k).alias("_near"))
    best = near.groupBy("variable").agg(F.slice(F.array_sort(F.flatten(F.collect_list("_near"))), 1, k).alias("_best"))
    return best.select("variable", F.posexplode("_best").alias("_pos", "_s")).select(
        "variable",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_s.suggestion").alias("suggestion"),
        (F.lit(1.0) - F.col("_s.d")).alias("score"),
    )


def table_refs(steps: DataFrame, registry: DataFrame) -> DataFrame:
    """Every table each file reads or writes, classed by its schema variable.

    Reads are ``${VAR}.NAME`` in the SQL without comments; writes are steps
    with a target table, whose schema text is exactly ``${VAR}``.  Keeps the
    entity, so callers can apply exclusions before dropping it.
    """
    good = good_steps(steps)
    reads = good.select(
        *FILE_KEY, F.explode(F.regexp_extract_all(strip_comments(F.coalesce("sql", F.lit(""))), F.lit(TABLE_READ), 0)).alias("_m")
    ).select(
        *FILE_KEY,
        F.lit("read").alias("access"),
        F.regexp_extract("_m", TABLE_READ, 1).alias("variable"),
        F.regexp_extract("_m", TABLE_READ, 2).alias("table_name"),
    )
    schema_var = F.regexp_extract("target_schema", r"^\$\{([A-Za-z0-9_.]+)\}$", 1)
    writes = good.filter(F.col("target_table").isNotNull()).select(
        *FILE_KEY,
        F.lit("write").alias("access"),
        F.when(schema_var != "", schema_var).alias("variable"),
        F.col("target_table").alias("table_name"),
    )
    refs = reads.unionByName(writes).distinct()
    reg = _registry_kinds(registry).filter(F.col("kind").isin("external", "internal"))
    j = refs.join(reg, refs["variable"] == reg["name"], "left")
    kind = F.coalesce(F.col("kind"), F.lit("unknown"))
    physical = (
        F.when(F.col("kind") == "external", F.concat(F.col("prefix"), F.lit("_"), F.col("table_name")))
        .when(F.col("kind") == "internal", F.col("table_name"))
    )
    return j.select(
        *FILE_KEY, "access", "variable", "table_name", kind.alias("kind"), physical.alias("physical_name"), "layer"
    )


def table_classify(refs: DataFrame) -> DataFrame:
    """The table references per (project, file_name), entity dropped."""
    return refs.drop("entity").distinct()


def function_calls(steps: DataFrame) -> DataFrame:
    """``(project, entity, file_name, function, calls)`` from SQL without comments and literals."""
    text = strip_literals(strip_comments(F.coalesce("sql", F.lit(""))))
    calls = good_steps(steps).select(
        *FILE_KEY, F.explode(F.regexp_extract_all(text, F.lit(CALL), 1)).alias("_id")
    ).select(*FILE_KEY, F.upper("_id").alias("function"))
    calls = calls.filter(~F.col("function").isin(*NOT_FUNCTIONS))
    return calls.groupBy(*FILE_KEY, "function").agg(F.count(F.lit(1)).alias("calls"))


def function_class(registry: DataFrame) -> DataFrame:
    """``(function, class)`` of the registry's function rows."""
    return registry.filter(F.col("kind") == "function").select(F.col("name").alias("function"), F.col("value").alias("class"))


def function_census(calls: DataFrame, registry: DataFrame) -> DataFrame:
    """Calls and files per function, each (project, file_name) counted once, with its class."""
    per_file = calls.groupBy("project", "file_name", "function").agg(F.max("calls").alias("calls"))
    totals = per_file.groupBy("function").agg(
        F.sum("calls").cast("long").alias("calls"), F.count(F.lit(1)).cast("long").alias("files")
    )
    cls = function_class(registry)
    return totals.join(cls, "function", "left").select(
        "function", F.coalesce("class", F.lit("unknown")).alias("class"), "calls", "files"
    )


def complexity(steps: DataFrame, usage: DataFrame, review_joins: int = 25) -> DataFrame:
    """Steps, JOINs and distinct variables per (project, file_name); many joins need review.

    A file filed under several entities is the same file: its figures are
    taken from one of its entries.
    """
    joins = F.regexp_count(strip_comments(F.coalesce("sql", F.lit(""))), F.lit(JOIN_WORD))
    per_entry = good_steps(steps).groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("steps"), F.sum(joins).alias("joins")
    )
    per_file = per_entry.groupBy("project", "file_name").agg(F.max("steps").alias("steps"), F.max("joins").alias("joins"))
    variables = usage.groupBy("project", "file_name").agg(F.count_distinct("variable").alias("variables"))
    j = per_file.join(variables, ["project", "file_name"], "left")
    return j.select(
        "project",
        "file_name",
        F.col("steps").cast("int"),
        F.col("joins").cast("int"),
        F.coalesce("variables", F.lit(0)).cast("int").alias("variables"),
        (F.col("joins") >= review_joins).alias("needs_review"),
    )


def model_naming(files: DataFrame) -> DataFrame:
    """Target model name and layer of each file from its name's prefix."""
    base = F.lower(F.regexp_replace("file_name", r"\.[^.]*$", ""))
    layer = (
        F.when(base.startswith("adq_"), "staging")
        .when(base.startswith("mas_"), "master")
        .when(base.startswith("d_"), "dimension")
        .when(base.startswith("f_"), "fact")
    )
    name = F.when(base.startswith("adq_"), F.concat(F.lit("stg_"), F.substring(base, 5, 1 << 30))).otherwise(base)
    return files.select(*FILE_KEY).distinct().select(*FILE_KEY, name.alias("model_name"), layer.alias("layer"))


def shared_models(naming: DataFrame) -> DataFrame:
    """Models filed under at least two entities of one project, with those entities."""
    g = naming.groupBy("project", "model_name").agg(F.array_sort(F.collect_set("entity")).alias("_e"))
    return g.filter(F.size("_e") >= 2).select(
        "project", "model_name", F.size("_e").cast("long").alias("entities"), F.array_join("_e", ",").alias("entity_list")
    )


def catalog_names(catalog: DataFrame) -> DataFrame:
    """``(physical_name, row_count, columns)`` of the declared source tables."""
    return catalog.select(
        F.concat(F.col("schema_prefix"), F.lit("_"), F.col("table_name")).alias("physical_name"), "row_count", "columns"
    )


def materialization_advice(naming: DataFrame, refs: DataFrame, catalog: DataFrame, view_limit: int = 10_000_000) -> DataFrame:
    """View, table, incremental or undecided per model, by layer and source size."""
    models = naming.filter(F.col("layer").isNotNull()).select("project", "file_name", "model_name", "layer").distinct()
    ext = refs.filter((F.col("access") == "read") & (F.col("kind") == "external")).select(
        "project", "file_name", "physical_name"
    ).distinct()
    sizes = ext.join(catalog_names(catalog), "physical_name").groupBy("project", "file_name").agg(
        F.max("row_count").alias("source_rows")
    )
    j = models.join(sizes, ["project", "file_name"], "left")
    rows = F.when(F.col("layer") == "staging", F.col("source_rows"))
    how = (
        F.when(F.col("layer") == "staging",
               F.when(rows.isNull(), "undecided").when(rows > view_limit, "table").otherwise("view"))
        .when(F.col("layer").isin("master", "dimension"), "table")
        .when(F.col("layer") == "fact", "incremental")
    )
    return j.select("project", "file_name", "model_name", "layer", rows.cast("long").alias("source_rows"), how.alias("materialization"))


def missing_sources(refs: DataFrame, kept_refs: DataFrame, catalog: DataFrame) -> DataFrame:
    """References that would fail a build: unknown schemas, undeclared sources, unwritten tables.

    ``kept_refs`` are the references of files not excluded; only their
    writes count as producing an internal table.
    """
    reads = refs.filter(F.col("access") == "read")
    unknown = reads.filter(F.col("kind") == "unknown").select(
        "project", "file_name", F.lit("unknown schema").alias("problem"),
        F.concat(F.lit("${"), F.col("variable"), F.lit("}."), F.col("table_name")).alias("reference"),
    )
    declared = catalog_names(catalog).select("physical_name").distinct()
    undeclared = reads.filter(F.col("kind") == "external").join(declared, "physical_name", "left_anti").select(
        "project", "file_name", F.lit("undeclared source").alias("problem"), F.col("physical_name").alias("reference")
    )
    written = kept_refs.filter(F.col("access") == "write").select("project", "physical_name").distinct()
    unwritten = reads.filter(F.col("kind") == "internal").join(written, ["project", "physical_name"], "left_anti").select(
        "project", "file_name", F.lit("missing model").alias("problem"), F.col("physical_name").alias("reference")
    )
    return unknown.unionByName(undeclared).unionByName(unwritten).distinct()


def file_tokens(refs: DataFrame, usage: DataFrame) -> DataFrame:
    """``(project, file_name, token)``: the tables and variables each file uses."""
    table_token = F.concat(
        F.lit("t:"),
        F.coalesce(F.col("physical_name"), F.concat(F.lit("${"), F.col("variable"), F.lit("}."), F.col("table_name"))),
    )
    t = refs.select("project", "file_name", table_token.alias("token"))
    v = usage.select("project", "file_name", F.concat(F.lit("v:"), F.col("variable")).alias("token"))
    return t.unionByName(v).filter(F.col("token").isNotNull()).distinct()


def similar_pairs(tokens: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of files whose token sets have Jaccard similarity of at least ``threshold``.

    Exact, without comparing all pairs.  Tokens are ordered by how few files
    hold them (then by text); two sets with similarity >= t must share a
    token among the first ``n - ceil(t * n) + 1`` tokens of each (prefix
    filtering).  Files meet at these tokens with their whole sets, so each pair
    is settled where it meets and only similar ones leave the join.  A pair
    counts at the first token that both files hold.
    """
    df = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("_df"))
    files = (
        tokens.join(df, "token")
        .groupBy("project", "file_name")
        .agg(F.sort_array(F.collect_list(F.struct("_df", "token"))).getField("token").alias("tokens"))
        .withColumn("n", F.size("tokens"))
    )
    margin = 1e-9  # products such as 0.7 * 10 may be rounded up
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - margin).cast("int") + 1
    prefix = files.select(F.explode(F.slice("tokens", F.lit(1), prefix_len)).alias("token"), F.struct("project", "file_name", "n", "tokens").alias("file"))
    a, b = (prefix.withColumnRenamed("file", side) for side in "ab")
    common = F.array_intersect("a.tokens", "b.tokens")
    both = F.size(common)
    jaccard = both.cast("double") / (F.col("a.n") + F.col("b.n") - both).cast("double")
    return (
        a.join(b, "token")
        .filter((F.col("a.project") < F.col("b.project")) | ((F.col("a.project") == F.col("b.project")) & (F.col("a.file_name") < F.col("b.file_name"))))
        .filter(F.least("a.n", "b.n") >= F.lit(threshold) * F.greatest("a.n", "b.n") - margin)
        .filter(jaccard >= F.lit(threshold))
        .filter(F.get(common, F.lit(0)) == F.col("token"))
        .select(
            F.col("a.project").alias("project_a"),
            F.col("a.file_name").alias("file_a"),
            F.col("b.project").alias("project_b"),
            F.col("b.file_name").alias("file_b"),
            jaccard.alias("jaccard"),
        )
    )
