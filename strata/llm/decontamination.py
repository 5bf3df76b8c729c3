"""Benchmark passages inside training documents.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole item
if it is shorter.  A document is searched for every place where all words of a
window stand in a row.

Windows are sets of short shingles, and a place matches when it contains all of
them, so it must contain the rarest one.  The search counts how often benchmark
shingles occur in the corpus, takes each window's rarest shingle as its prefix,
joins documents and windows on prefixes alone, drops places where the window
would not fit into the document, and compares the words of the places left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.key_filter import key_filter
from strata.llm.text_arrays import LETTERS_AND_DIGITS, Words, shingles, words
from strata.sources.tables import read_table
from strata.sources.workspace import stored

WINDOW = 13  #: words
SHINGLE = 3  #: words; windows of fewer words are one shingle
CONTAMINATED_SHARE = 20  #: a document is contaminated if at least one word in so many is hit


def _item_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window's word hashes and every shingle in it with its place."""
    for batch in batches:
        ids, rows = batch.column("item_id"), []
        for found in words(batch.column("text"), LETTERS_AND_DIGITS):
            by_width = {k: shingles(found, k)[0].astype(np.int64) for k in range(1, SHINGLE + 1)}
            for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
                size = min(WINDOW, b - a)
                width = min(SHINGLE, size)
                for start in range(a, b - size + 1 if size else a):
                    window = found.hashes[start : start + size].tobytes()
                    item = ids[found.first_doc + i].as_py()
                    rows += [(item, window, size, width, int(by_width[width][start + k]), k) for k in range(size - width + 1)]
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        types = [pa.string(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
        names = ["item_id", "window", "size", "width", "shingle", "place"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _occurring(found: Words, widths: list[int], present: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the document shingles that the filter lets pass."""
    at, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for width in widths:
        h, whole = shingles(found, width)
        hit = np.flatnonzero(present(h) & whole)
        at.append(hit)
        hashes.append(h[hit])
    return np.concatenate(at), np.concatenate(hashes)


def _counts(widths: list[int], present: Callable) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [_occurring(found, widths, present)[1] for found in words(batch.column("text"), LETTERS_AND_DIGITS)]
            values, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), pa.array(n)], ["shingle", "n"])

    return run


def _prefix_places(widths: list[int], present: Callable) -> Callable:
    """Per document its word count and the places of prefix shingles, each with the words around it."""
    reach = WINDOW - 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_places, at, keys, around = [], [], [], [], []
            for found in words(batch.column("text"), LETTERS_AND_DIGITS):
                positions, hashes = _occurring(found, widths, present)
                order = np.argsort(positions, kind="stable")
                positions, hashes = positions[order], hashes[order]
                doc = np.searchsorted(found.bounds, positions, "right") - 1
                padded = np.concatenate([np.zeros(reach, np.uint64), found.hashes, np.zeros(WINDOW, np.uint64)])
                near = padded[positions[:, None] + np.arange(reach + WINDOW)]
                n_words.append(np.diff(found.bounds))
                n_places.append(np.bincount(doc, minlength=len(found.bounds) - 1))
                at.append(positions - found.bounds[doc])
                keys.append(hashes.astype(np.int64))
                around += [x.tobytes() for x in near]
            if not n_words:
                continue
            places = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(at), pa.int64()), pa.array(np.concatenate(keys)), pa.array(around, pa.binary())],
                ["at", "shingle", "around"],
            )
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(n_places))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["print"], pa.array(np.concatenate(n_words), pa.int64()), pa.ListArray.from_arrays(offsets, places)],
                ["id", "print", "n_words", "places"],
            )

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much of each document stands in benchmark items.

    ``benchmark`` has ``item_id`` and ``text``.  Returns one row per row of
    ``docs``: ``id``, ``print`` (xxhash64 of the text, which tells rows that
    share an id apart), ``n_words``, ``n_hit`` (words inside any window's
    occurrence), ``item_ids`` (items with occurring windows, sorted as text)
    and ``contaminated``.  Other columns are ignored.  Null and empty texts have
    no words and hit nothing; items without words or id are ignored; an empty
    benchmark hits nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null")
    schema = "item_id string, window binary, size int, width int, shingle long, place int"
    parts = stored(items.mapInArrow(_item_windows, schema), "decontamination")
    widths = [r.width for r in parts.select("width").distinct().collect()]

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"))
    seen = texts.select("text").mapInArrow(_counts(widths, key_filter(parts, "shingle")), "shingle long, n long")
    rarity = seen.groupBy("shingle").agg(F.sum("n").alias("n"))
    # a window with a shingle that no document holds occurs nowhere: the inner join of its rarest part drops it
    prefixes = stored(
        parts.join(rarity, "shingle", "left")
        .groupBy("window", "size")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("rarest"))
        .where("rarest.n > 0")
        .select("window", "size", "rarest.shingle", "rarest.place"),
        "decontamination",
    )

    id_type = texts.schema["id"].dataType.simpleString()
    found = stored(
        texts.mapInArrow(
            _prefix_places(widths, key_filter(prefixes, "shingle")),
            f"id {id_type}, print long, n_words long, places array<struct<at: long, shingle: long, around: binary>>",
        ),
        "decontamination",
    )
    start, end = F.col("at") - F.col("place"), F.col("at") - F.col("place") + F.col("size")
    matches = stored(
        found.select("id", "print", "n_words", F.explode("places").alias("p"))
        .select("id", "print", "n_words", "p.*")
        .join(prefixes, "shingle")
        .where((start >= 0) & (end <= F.col("n_words")))
        .where(F.expr(f"substring(around, 1 + 8 * ({WINDOW - 1} - place), 8 * size) = window"))
        .select("id", "print", start.alias("start"), end.alias("end"), "window")
        .distinct(),
        "decontamination",
    )
    key = ["id", "print"]
    before = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
    covered = matches.select(*key, fresh.alias("fresh")).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    # both sides are stored tables, so that a very common window can be split
    owners = stored(parts.select("window", "item_id").distinct(), "decontamination")
    hit_items = (
        matches.select(*key, "window")
        .join(owners, "window")
        .groupBy(*key)
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        found.select(*key, "n_words")
        .join(covered.join(hit_items, key), key, "left")
        .select(
            *key,
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            ((n_hit > 0) & (n_hit * CONTAMINATED_SHARE >= F.col("n_words"))).alias("contaminated"),
        )
    )


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words that stand in benchmark items, and the items found."""
    found = benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are not contaminated by the benchmark table.

    Rows are told apart by id and text.  Those without an id or words stay.
    """
    found = benchmark_hits(docs, read_table(spark, root, "benchmark"))
    hit = found.where("contaminated").select(F.col("id").alias("hit_id"), F.col("print").alias("hit_print")).distinct()
    same = (docs["doc_id"] == hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["hit_print"])
    return docs.join(hit.hint("merge"), same, "left_anti")
