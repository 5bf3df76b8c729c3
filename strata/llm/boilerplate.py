"""Lines that appear on many sites, removed from the documents that hold them.

Each line's hash gathers a HyperLogLog sketch of the sites it stands on; sketches
merge by aggregation, so a line on a third of all pages costs one row per task.
Lines clearly above the threshold are boilerplate, lines clearly below are not,
and the lines in between have their distinct sites counted exactly.

The lines of a page that many sites copy are on many sites too, but they are its
text.  So each group of copies, exact or slightly changed, counts once: each of
its texts weighs as much as its share of the group, divided among the text's
sites, and no site counts for more than one.  The size of a group is read from
the word runs that its texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table
from strata.sources.workspace import stored

SITES = 10  #: distinct sites from which on a line is boilerplate
ERROR = 0.1  #: relative standard deviation of the sketches
DOUBT = 5 * ERROR  #: relative distance from the threshold at which sketches decide
RUN = 3  #: words in a run
RUNS = 8  #: runs compared per line, those of the smallest hashes
OWN = 0.05  #: share of a page in short lines of its own that tells it from a copy (a changed date is less); one line of ``RUNS`` runs does too


def _lines(text: Column) -> Column:
    """Lines of a text; blank ones are never boilerplate and left out."""
    return F.filter(F.split(text, "\n"), lambda line: ~_blank(line))


def _blank(line: Column) -> Column:
    """Whether a line holds nothing but white space, such as the carriage return of a Windows line end."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c")) == ""


def _widespread_lines(placed: DataFrame, sites: int) -> DataFrame:
    """``line_hash`` of every line that stands on at least ``sites`` distinct sites, copies included."""
    spread = stored(
        placed.groupBy("line_hash")
        .agg(F.approx_count_distinct("site", ERROR).alias("about"))
        .where(F.col("about") >= sites * (1 - DOUBT)),
        "boilerplate",
    )
    unsure = spread.where(F.col("about") <= sites * (1 + DOUBT)).select("line_hash")
    counted = placed.select("site", "line_hash").join(unsure, "line_hash").distinct().groupBy("line_hash").agg(F.count("site").alias("exact"))
    return spread.where(F.col("about") > sites * (1 + DOUBT)).select("line_hash").unionByName(
        counted.where(F.col("exact") >= sites).select("line_hash")
    )


def _runs(line: Column) -> Column:
    """Hashes of a line's word runs, the smallest ``RUNS``; a line of fewer words is one run."""

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - RUN, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, RUN)))

    # the words as a lambda's variable: an expression would be split anew for every run
    hashes = F.transform(F.array(F.split(F.trim(F.lower(line)), r"\s+")), hashed)[0]
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, RUNS)


def _group_sizes(texts: DataFrame) -> DataFrame:
    """``print`` and ``copies`` of each text: about how many texts are copies of it, itself included.

    A line is as common as its runs, all but an eighth of which may have changed.
    A text is as common as its rarest line, where that is long enough to tell.
    """
    lines = texts.select("print", F.posexplode(F.array_distinct(_lines(F.col("text")))).alias("line", "words"))
    runs = stored(
        lines.select("print", "line", F.octet_length("words").alias("length"), _runs(F.col("words")).alias("runs")).select(
            "print", "line", "length", (F.size("runs") == RUNS).alias("long"), F.explode("runs").alias("run")
        ),
        "boilerplate",
    )
    common = stored(runs.groupBy("run").agg(F.count("*").alias("texts")).where("texts > 1"), "boilerplate")
    by_line = (
        runs.join(common, "run", "left")
        .groupBy("print", "line", "length", "long")
        .agg(F.sort_array(F.collect_list(F.coalesce("texts", F.lit(1))), asc=False).alias("texts"))
        .select("print", "length", "long", F.get("texts", F.floor(F.size("texts") / 8).cast("int")).alias("copies"))
    )
    by_text = by_line.groupBy("print").agg(
        F.array_sort(F.collect_list(F.struct("copies", "length", "long"))).alias("lines"), F.sum("length").alias("length")
    )
    none = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("long").alias("copies"))

    def rarest(found: Column, line: Column) -> Column:
        seen = found["seen"] + line["length"]
        tells = line["long"] | (seen >= F.col("length") * OWN)
        return F.struct(seen.alias("seen"), F.coalesce(found["copies"], F.when(tells, line["copies"])).alias("copies"))

    return by_text.select("print", F.aggregate("lines", none, rarest)["copies"].alias("copies"))


def boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text", sites: int = SITES) -> DataFrame:
    """``line_hash`` (xxhash64) of every line that stands on at least ``sites`` distinct sites.

    A group of copied pages counts for one site.  Null sites, null texts and
    blank lines don't count.
    """
    pages = docs.select(F.col(site_col).alias("site"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text")).where("site is not null")
    placed = pages.select("site", "print", F.explode(_lines(F.col("text"))).alias("line")).select("site", "print", F.xxhash64("line").alias("line_hash"))
    widespread = stored(_widespread_lines(placed, sites), "boilerplate")
    held = stored(placed.join(widespread, "line_hash").distinct(), "boilerplate")
    on_sites = held.select("print", "site").distinct().groupBy("print").agg(F.count("*").alias("on_sites"))
    # one page of each text, before the join: exact copies are compared once and never meet in one task
    texts = pages.groupBy("print").agg(F.first("text").alias("text")).join(on_sites.select("print"), "print", "left_semi")
    weights = stored(
        _group_sizes(texts).join(on_sites, "print").select("print", (1 / (F.col("copies") * F.col("on_sites"))).alias("weight")), "boilerplate"
    )
    return (
        held.join(weights, "print")
        .groupBy("line_hash", "site")
        .agg(F.least(F.lit(1.0), F.sum("weight")).alias("weight"))
        .groupBy("line_hash")
        # a part of a site left over means that one more copied page has a site of its own
        .agg(F.ceil(F.sum("weight") - 1e-6).alias("sites"))
        .where(F.col("sites") >= sites)
        .select("line_hash")
    )


def without_boilerplate(
    docs: DataFrame, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text", sites: int = SITES, counted_as: str | None = "removed_lines"
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text.

    Adds ``counted_as`` (unless it is None), the number of lines taken out.  They
    go whatever share of the document they make up; one that has no other lines
    becomes empty.  Null and empty texts and blank lines stay as they are.  Rows
    may repeat ids; an added column must not exist already.
    """
    spread = stored(boilerplate_lines(docs, site_col, text_col, sites), "boilerplate")
    held = (
        docs.select(F.col(id_col).alias("held_id"), F.xxhash64(text_col).alias("held_print"), F.explode(_lines(F.col(text_col))).alias("line"))
        .select("held_id", "held_print", F.xxhash64("line").alias("line_hash"))
        .join(spread, "line_hash")
        .groupBy("held_id", "held_print")
        .agg(F.collect_set("line_hash").alias("held_lines"))
    )
    same = docs[id_col].eqNullSafe(held["held_id"]) & (F.xxhash64(docs[text_col]) == held["held_print"])
    lines = F.split(docs[text_col], "\n")
    kept = F.filter(lines, lambda line: _blank(line) | ~F.array_contains(held["held_lines"], F.xxhash64(line)))
    # one row per document with such lines: never small enough to broadcast for sure
    joined = docs.join(held.hint("merge"), same, "left")
    takes_out = held["held_lines"].isNotNull()
    removed = F.when(takes_out, F.size(lines) - F.size(kept)).otherwise(0).cast("long")
    return joined.select(
        *[F.when(takes_out, F.array_join(kept, "\n")).otherwise(docs[c]).alias(c) if c == text_col else docs[c] for c in docs.columns],
        *([removed.alias(counted_as)] if counted_as else []),
    )


def boilerplate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that at least ten sources share."""
    return without_boilerplate(read_table(spark, root, "documents")).select("doc_id", "removed_lines", "text")


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without boilerplate lines, with ``n_chars`` of the texts left.

    No document goes; all other columns, whatever their names, stay as they are.
    """
    return without_boilerplate(docs, counted_as=None).withColumn("n_chars", F.char_length("text").cast("long"))
