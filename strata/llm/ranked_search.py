"""The best documents for every query text, by exact lexical scores.

The search keeps, for a block of documents, the list of documents of each term
with the term's impact there.  A query reads its lists from the heaviest term to
the lightest.  Once the terms left can't lift an unread document into the k best,
their lists are only looked up for the documents still in the race (MaxScore).

What the terms left can add is usually taken as the sum of their largest impacts.
That is too much for terms that never stand in one document, so neighbouring
terms of a query are also intersected beforehand, and each pair keeps the largest
impact that both have together.  The bound of a query combines pairs and single
terms in the cheapest way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.key_filter import key_filter
from strata.llm.text_arrays import LETTERS_AND_DIGITS, words
from strata.sources.tables import read_table
from strata.sources.workspace import stored

TOP = 50
BLOCK_POSTINGS = 1 << 21  #: terms of documents in a block of the index


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Item and hash of each of its words."""
    for batch in batches:
        for found in words(batch.column("text"), LETTERS_AND_DIGITS):
            item = pa.array(found.doc_of_word() + found.first_doc)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(item), pa.array(found.hashes.view(np.int64))], ["item_id", "term"])


def _document_terms(wanted: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """Each document's number of words, and its distinct wanted terms with their occurrences."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column("text"), LETTERS_AND_DIGITS):
                chosen = wanted(found.hashes)
                doc, term = found.doc_of_word()[chosen], found.hashes[chosen].view(np.int64)
                order = np.lexsort((term, doc))
                doc, term = doc[order], term[order]
                first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])][: len(doc)])
                lengths = np.diff(found.bounds)
                offsets = pa.array(np.searchsorted(doc[first], np.arange(len(lengths) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(found.first_doc, len(lengths)),
                        pa.array(lengths.astype(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array(term[first])),
                        pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.r_[first, len(doc)]).astype(np.int64))),
                    ],
                    ["id", "n_words", "terms", "numbers"],
                )

    return run


class Postings:
    """A block of documents: for each term the documents holding it and its saturation there.

    A term's impact in a document is its saturation times its weight.
    """

    def __init__(self, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, n_docs: int, n_words: int):
        self.size = len(lengths)
        doc = np.repeat(np.arange(self.size), sizes)
        relative = 50 + 50 * lengths * n_docs // n_words
        order = np.argsort(terms, kind="stable")
        terms, self.docs, times = terms[order], doc[order], times[order]
        self.saturation = 1_000_000_000 * times // (1000 * times + 20 * relative[self.docs])
        starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][: len(terms)])
        largest = np.maximum.reduceat(self.saturation, starts) if len(starts) else starts
        ends = np.r_[starts[1:], len(terms)]
        self.lists = dict(zip(terms[starts].tolist(), zip(starts.tolist(), ends.tolist(), largest.tolist(), strict=True), strict=True))
        self.pairs: dict[tuple[int, int], int] = {}
        self.scores = np.zeros(self.size, np.int64)

    def known(self, terms: np.ndarray, weights: np.ndarray) -> list[tuple[int, int]]:
        """The terms that a document of the block holds, heaviest first, with their weights."""
        order = np.lexsort((terms, -weights))
        return [(t, w) for t, w in zip(terms[order].tolist(), weights[order].tolist(), strict=True) if t in self.lists and w]

    def intersect(self, queries: Iterable[list[tuple[int, int]]]) -> None:
        """Keep the largest joint impact of all terms that follow each other in a query."""
        self.pairs.clear()
        for (a, weight_a), (b, weight_b) in {pair for query in queries for pair in pairwise(query)}:
            (start_a, end_a, top_a), (start_b, end_b, top_b) = self.lists[a], self.lists[b]
            docs_a, docs_b = self.docs[start_a:end_a], self.docs[start_b:end_b]
            at = np.searchsorted(docs_b, docs_a)
            both = np.flatnonzero(docs_b[np.minimum(at, len(docs_b) - 1)] == docs_a)
            joint = weight_a * self.saturation[start_a + both] + weight_b * self.saturation[start_b + at[both]]
            self.pairs[a, b] = max(weight_a * top_a, weight_b * top_b, int(joint.max(initial=0)))

    def bounds(self, query: list[tuple[int, int]]) -> list[int]:
        """The most that the terms from each place on can add to a document."""
        left = [0] * (len(query) + 2)
        for i in range(len(query) - 1, -1, -1):
            term, weight = query[i]
            left[i] = weight * self.lists[term][2] + left[i + 1]
            if i + 1 < len(query):
                left[i] = min(left[i], self.pairs[term, query[i + 1][0]] + left[i + 2])
        return left

    def best(self, query: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best documents; equal scores go by place."""
        left, scores, least, i = self.bounds(query), self.scores, 1, 0
        scores[:] = 0
        for i, (term, weight) in enumerate(query):
            start, end, _ = self.lists[term]
            if 8 * (end - start) > self.size > k:  # a list worth skipping
                least = max(least, int(np.partition(scores, self.size - k)[self.size - k]))
            if left[i] < least:
                break
            scores[self.docs[start:end]] += weight * self.saturation[start:end]
        else:
            i = len(query)
        running = np.flatnonzero(scores + left[i] >= least)
        reached = scores[running]
        for j, (term, weight) in enumerate(query[i:], i):
            start, end, _ = self.lists[term]
            docs = self.docs[start:end]
            at = np.minimum(np.searchsorted(docs, running), len(docs) - 1)
            reached = reached + np.where(docs[at] == running, weight * self.saturation[start + at], 0)
            if len(running) > k:
                least = max(least, int(np.partition(reached, len(reached) - k)[len(reached) - k]))
            stays = reached + left[j + 1] >= least
            running, reached = running[stays], reached[stays]
        order = np.lexsort((running, -reached))[:k]
        order = order[reached[order] > 0]
        return running[order], reached[order]


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def _search(k: int, n_docs: int, n_words: int) -> Callable:
    """Answers of each block; its documents come first, then the queries, batch by batch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index, ids = None, [], None, None
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for number in np.unique(blocks):
                own = batch.filter(pa.array(blocks == number))
                if number != block:
                    block, held, index = number, [], None
                asked = own.column("asked").to_numpy(zero_copy_only=False)
                if not asked.all():
                    held.append(own.filter(pa.array(~asked)))
                queries = own.filter(pa.array(asked))
                if not queries.num_rows or not held and index is None:
                    continue
                if index is None:
                    docs = pa.Table.from_batches(held)
                    held, ids = [], docs.column("id").to_numpy()
                    sizes = docs.column("terms").combine_chunks().value_lengths().to_numpy()
                    index = Postings(docs.column("n_words").to_numpy(), sizes, _flat(docs.column("terms")), _flat(docs.column("numbers")), n_docs, n_words)
                asking = [
                    index.known(t.values.to_numpy(), w.values.to_numpy())
                    for t, w in zip(queries.column("terms"), queries.column("numbers"), strict=True)
                ]
                index.intersect(asking)
                found = [index.best(query, k) for query in asking]
                item = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
                places, scores = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [queries.column("item_id").take(pa.array(item)), pa.array(ids[places]), pa.array(scores)], ["item_id", "doc_id", "score"]
                )

    return run


def best_documents(docs: DataFrame, items: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The k highest-scoring documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` (bigint), ``score``.

    ``items`` has ``item_id`` and ``text``.  Rare terms weigh more; further
    occurrences of a term add less and less, the less so in long documents.
    Equal scores rank by id.

    Every document is scored against every item, block by block; no item sees
    only a part of the corpus.  Null and texts without words hold no terms: as
    documents they are never found, as items they find nothing, like items
    without a common term.  Rows without an id are left out.  Items that share an
    id are one item with the terms of all; documents that share an id rank each
    for itself.  Other columns are ignored.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    asked = items.where("item_id is not null").select("item_id", "text")
    item_terms = stored(asked.mapInArrow(_item_terms, f"item_id {item_type}, term long").distinct(), "ranked_search")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    schema = "id long, n_words long, terms array<long>, numbers array<long>"
    found = texts.mapInArrow(_document_terms(key_filter(item_terms, "term")), schema)
    index = stored(found.where("n_words > 0").withColumn("spread", F.rand(7)), "ranked_search")
    totals = index.agg(F.count(F.lit(1)).alias("docs"), F.sum("n_words").alias("words"), F.sum(F.size("terms")).alias("postings")).first()
    blocks = max(1, -(-(totals.postings or 0) // BLOCK_POSTINGS))

    holding = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("holding"))
    weight = F.floor(1000 * F.log((2.0 * totals.docs + 2) / (2 * F.col("holding") + 1))).cast("long")
    queries = (
        item_terms.join(holding, "term")
        .groupBy("item_id")
        .agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("held"))
        .select("item_id", F.col("held.term").alias("terms"), F.col("held.weight").alias("numbers"))
    )
    # every item visits every block, after the block's documents
    visits = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asked"), "item_id", F.lit(None).cast("long").alias("id"),
        F.lit(None).cast("long").alias("n_words"), "terms", "numbers",
    )
    held = index.where(F.size("terms") > 0).select(
        F.floor(F.col("spread") * blocks).cast("int").alias("block"), F.lit(False).alias("asked"), F.lit(None).cast(item_type).alias("item_id"),
        "id", "n_words", "terms", "numbers",
    )
    answers = (
        held.unionByName(visits)
        .repartitionById(blocks, F.col("block"))
        .sortWithinPartitions("block", "asked", "id")
        .mapInArrow(_search(k, totals.docs, totals.words), f"item_id {item_type}, doc_id long, score long")
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return answers.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def benchmark_search_report(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
