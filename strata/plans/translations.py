"""Translation jobs: English code labels, decoding payment codes, coverage.

Labels come from three small lookup tables joined by key; the label table
of one language holds at most a few rows per code, so it is broadcast
after a size check and decoding a fact is a map-side join with no shuffle
of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.translate import enum_decode, enum_translations, translation_coverage as coverage
from ..sources.tables import read_table

ENGLISH = 4


def _labels(spark: SparkSession, root: str, language: int) -> DataFrame:
    return enum_translations(
        read_table(spark, root, "enumerations"),
        read_table(spark, root, "translated_strings"),
        read_table(spark, root, "languages"),
        language,
    )


def enum_labels_english(spark: SparkSession, root: str) -> DataFrame:
    """Every enumeration code with its English label, falling back one language hop."""
    return _labels(spark, root, ENGLISH)


def decode_payment_enums(spark: SparkSession, root: str) -> DataFrame:
    """Every payment row with the English label of its method code."""
    payments = read_table(spark, root, "payments")
    return enum_decode(payments, _labels(spark, root, ENGLISH), {"method_enum": "method_label"})


def translation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per language, how many label rows come from its own, its parent's or the base text."""
    return coverage(
        read_table(spark, root, "enumerations"),
        read_table(spark, root, "translated_strings"),
        read_table(spark, root, "languages"),
    )


def registry_parameter(registry: DataFrame, name: str) -> str:
    """The value of one registry parameter; an unknown name raises."""
    row = registry.filter((F.col("name") == name) & (F.col("kind") == "parameter")).select("value").first()
    if row is None:
        raise KeyError(f"registry has no parameter {name!r}")
    return row[0]


def code_labels_language(spark: SparkSession, root: str, parameter: str = "LANG_FILTER") -> DataFrame:
    """The code table rows of the language the registry's LANG_FILTER names.

    The parameter row is semi-joined rather than read by the driver, so a
    missing or NULL value selects no rows, as the SQL comparison would.
    """
    registry = read_table(spark, root, "registry")
    chosen = registry.filter((F.col("name") == parameter) & (F.col("kind") == "parameter")).select(
        F.col("value").try_cast("int").alias("_language")
    )
    labels = read_table(spark, root, "code_labels")
    return labels.join(F.broadcast(chosen), labels["code_langue"] == chosen["_language"], "left_semi")


# ---------------------------------------------------------------- reference SQL

ENUM_LABELS_ENGLISH_SQL = """
select e.sysenumeration_id, coalesce(o.translation, p.translation, e.description) description_ml
from enumerations e
left join translated_strings o on o.multilanguagestring_id = e.description_mlid and o.language_id = 4
left join translated_strings p on p.multilanguagestring_id = e.description_mlid
  and p.language_id = (select parentlanguage_id from languages where language_id = 4)
"""

DECODE_PAYMENT_ENUMS_SQL = f"""
select p.*, l.description_ml method_label
from payments p left join ({ENUM_LABELS_ENGLISH_SQL}) l on p.method_enum = l.sysenumeration_id
"""

TRANSLATION_COVERAGE_SQL = """
select l.language_id,
  count(*) filter (where o.translation is not null) own,
  count(*) filter (where o.translation is null and p.translation is not null) parent,
  count(*) filter (where o.translation is null and p.translation is null and e.description is not null) base,
  count(*) filter (where o.translation is null and p.translation is null and e.description is null) missing
from languages l cross join enumerations e
left join translated_strings o on o.multilanguagestring_id = e.description_mlid and o.language_id = l.language_id
left join translated_strings p on p.multilanguagestring_id = e.description_mlid and p.language_id = l.parentlanguage_id
group by l.language_id
"""

CODE_LABELS_LANGUAGE_SQL = """
select * from code_labels
where code_langue = (select cast(value as integer) from registry where name = 'LANG_FILTER')
"""
