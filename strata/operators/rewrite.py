"""Rewriting the SQL of legacy ETL steps: physical names, parameter values, label lookups.

The text is cut at its ``${NAME}`` uses, the pieces are joined with what the
registry says about each name, and the text is put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .corpus import FILE_KEY, TABLE_READ, VARIABLE, good_steps, strip_comments, strip_literals

# A use of a variable with the table name that may follow, or the text up to the next one.
PIECE = r"\$\{[A-Za-z0-9_.]+\}(?:\.[A-Za-z0-9_]+)?|\$|[^$]+"
# A label lookup for English, its first argument free of commas.
LABEL_CALL = r"(?i)\bGET_LABEL_ML\(([^,]*),\s*4\)"
# A table read with the alias that follows it.
ALIASED_READ = TABLE_READ + r"\s+(?:(?i:AS)\s+)?([A-Za-z_][A-Za-z0-9_]*)"
# A column read through an alias.
COLUMN_USE = r"(?<![A-Za-z0-9_.{])[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*"


def _resolved(steps: DataFrame, registry: DataFrame) -> DataFrame:
    """``steps`` with ``text``: their SQL with known tables and parameters written out."""
    step = [*FILE_KEY, "step_no"]
    pieces = steps.select(*step, F.posexplode_outer(F.regexp_extract_all(strip_comments("sql"), F.lit(PIECE), 0)).alias("_at", "_piece"))
    pieces = pieces.withColumns({"_name": F.regexp_extract("_piece", VARIABLE, 1), "_table": F.regexp_extract("_piece", TABLE_READ, 2)})
    known = registry.select(F.col("name").alias("_name"), "kind", "prefix", "value")
    # what follows a parameter stays
    rest = F.regexp_replace("_piece", r"^\$\{[A-Za-z0-9_.]+\}", "")
    written = (
        F.when((F.col("kind") == "external") & (F.col("_table") != ""), F.concat("prefix", F.lit("_"), "_table"))
        .when((F.col("kind") == "internal") & (F.col("_table") != ""), F.col("_table"))
        .when(F.col("kind") == "parameter", F.concat("value", rest))
    )
    piece = F.struct("_at", F.coalesce(written, "_piece", F.lit("")).alias("text"))
    texts = pieces.join(known, "_name", "left").groupBy(*step).agg(F.array_sort(F.collect_list(piece)).alias("_pieces"))
    return texts.select(*step, F.array_join("_pieces.text", "").alias("text"))


def _alias(number: Column) -> Column:
    """``e``, ``e2``, ``e3`` and so on."""
    return F.concat(F.lit("e"), F.when(number > 1, number.cast("string")).otherwise(""))


def translate_sql(steps: DataFrame, registry: DataFrame) -> DataFrame:
    """Each step's SQL for the new warehouse, the joins to add to it, and the variables left open.

    Tables get their physical names and parameters their values.  A lookup of
    an English label becomes a column of the label table, joined once for each
    distinct code.
    """
    text = _resolved(good_steps(steps).filter(F.col("sql").isNotNull()), registry)
    calls = text.withColumn("_codes", F.regexp_extract_all("text", F.lit(LABEL_CALL), 1))
    codes = calls.withColumn("_joined", F.array_distinct("_codes"))
    between = F.split("text", LABEL_CALL, -1)
    label = F.transform("_codes", lambda code: F.concat(_alias(F.array_position("_joined", code)), F.lit(".description_ml")))
    translated = F.array_join(F.zip_with(between, label, lambda part, name: F.concat(part, F.coalesce(name, F.lit("")))), "")
    joins = F.transform(
        "_joined",
        lambda code, i: F.concat(
            F.lit("LEFT JOIN enum_translations "), _alias(i + 1), F.lit(" ON "), code, F.lit(" = "), _alias(i + 1), F.lit(".sysenumeration_id")
        ),
    )
    out = codes.select(*FILE_KEY, "step_no", translated.alias("translated_sql"), F.when(F.size("_joined") > 0, F.array_join(joins, "\n")).alias("join_to_add"))
    left_open = F.array_sort(F.array_distinct(F.regexp_extract_all("translated_sql", F.lit(VARIABLE), 1)))
    return out.withColumn("open_variables", F.when(F.size(left_open) > 0, F.array_join(left_open, ",")))


def missing_columns(steps: DataFrame, registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Columns that steps read from declared source tables which don't have them.

    Only tables with declared columns are checked.  A step's column uses travel
    with each of its tables, so they meet without a join.
    """
    text = strip_literals(strip_comments("sql"))
    tables = good_steps(steps).select(
        "project",
        "file_name",
        F.array_distinct(F.regexp_extract_all(F.upper(text), F.lit(COLUMN_USE), 0)).alias("_uses"),
        F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ALIASED_READ), 0))).alias("_read"),
    )
    sources = registry.filter(F.col("kind") == "external").select(F.col("name").alias("_variable"), F.col("prefix").alias("schema_prefix"))
    named = tables.select(
        "project",
        "file_name",
        "_uses",
        F.regexp_extract("_read", ALIASED_READ, 1).alias("_variable"),
        F.regexp_extract("_read", ALIASED_READ, 2).alias("table_name"),
        F.upper(F.regexp_extract("_read", ALIASED_READ, 3)).alias("_alias"),
    )
    declared = catalog.filter(F.col("columns").isNotNull()).select("schema_prefix", "table_name", F.transform("columns", F.upper).alias("_columns"))
    uses = F.filter("_uses", lambda use: F.substring_index(use, ".", 1) == F.col("_alias"))
    read = F.transform(uses, lambda use: F.substring_index(use, ".", -1))
    return (
        named.join(sources, "_variable")
        .join(declared, ["schema_prefix", "table_name"])
        .select(
            "project",
            "file_name",
            F.concat("schema_prefix", F.lit("_"), "table_name").alias("physical_name"),
            F.explode(F.array_except(read, "_columns")).alias("column_name"),
        )
        .distinct()
    )


def planned_materialization(models: DataFrame, kept_files: DataFrame, overrides: dict[str, str]) -> DataFrame:
    """``models`` with manual choices in place of the advised materialization, and ``overridden``.

    ``overrides`` gives a materialization by entity.  A file kept under several
    such entities follows the first by name.
    """
    chosen = F.coalesce(*[F.when(F.col("entity") == entity, F.lit(how)) for entity, how in overrides.items()], F.lit(None).cast("string"))
    first = Window.partitionBy("project", "file_name").orderBy("entity")
    by_file = (
        kept_files.select(*FILE_KEY, chosen.alias("_chosen"))
        .distinct()
        .filter(F.col("_chosen").isNotNull())
        .withColumn("_nth", F.row_number().over(first))
        .filter("_nth = 1")
        .select("project", "file_name", "_chosen")
    )
    return models.join(by_file, ["project", "file_name"], "left").withColumns(
        {"materialization": F.coalesce("_chosen", "materialization"), "overridden": F.col("_chosen").isNotNull()}
    ).drop("_chosen")
