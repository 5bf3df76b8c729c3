"""Hard negatives: rows of other labels that score close to an anchor's positives, but below them.

Vectors are packed into R-trees by sorting and tiling: rows are cut along one
coordinate after the other until a leaf holds few of them, and every node keeps
the smallest box around its rows.  For an anchor, a box gives each coordinate's
product an interval, and their sums bound the scores of all rows inside.  The
search opens the most promising box first, skips boxes that lie outside the wanted
scores, and stops when no box can improve on what was found.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.tables import read_table
from strata.sources.workspace import stored

POSITIVES = 5  #: per anchor
NEGATIVES = 10  #: per positive
SHARES = (30, 90)  #: least and greatest score of a negative, in hundredths of the positive's
SCALE = 256  #: a component x counts as floor(SCALE * x)
ANCHOR_STEP = 100  #: ids divisible by it are the report's anchors

LEAF = 256  #: rows in a leaf
FANOUT = 8  #: nodes below a node
TREE_VALUES = 1 << 21  #: components of all vectors in one tree
ANY = 1 << 62  #: beyond every score


class PackedTree:
    """An R-tree over the rows of one block."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        if vectors.size and float(np.abs(vectors).max()) < 2**22:
            vectors = vectors.astype(np.float64)  # products and sums stay exact and are faster
        order = self._tiled(ids, vectors)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF)
        low, high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        #: from the leaves to the root: lower and upper corners of the boxes and their smallest ids
        self.levels = [(low, high, np.minimum.reduceat(self.ids, starts))]
        while len(low) > 1:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high, np.minimum.reduceat(self.levels[-1][2], starts)))

    @staticmethod
    def _tiled(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Order of the rows in which each run of ``LEAF`` is a tile; equal rows stay in id order."""
        coordinates = np.argsort(-vectors.var(0), kind="stable")
        order = np.argsort(ids, kind="stable")
        slabs = [(0, len(ids), 0)]
        while slabs:
            start, end, depth = slabs.pop()
            leaves = -(-(end - start) // LEAF)
            if leaves < 2:
                continue
            part = order[start:end]
            order[start:end] = part[np.argsort(vectors[part, coordinates[depth % len(coordinates)]], kind="stable")]
            # with c coordinates left, each is cut into the c-th root of the number of leaves
            cuts = max(2, round(leaves ** (1 / max(1, len(coordinates) - depth))))
            width = -(-leaves // cuts) * LEAF
            slabs += [(at, min(at + width, end), depth + 1) for at in range(start, end, width)]
        return order

    def intervals(self, queries: np.ndarray) -> list[tuple[list, list]]:
        """Per level the least and greatest score that each query can have with a row of each node."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return [((up @ low.T + down @ high.T).tolist(), (up @ high.T + down @ low.T).tolist()) for low, high, _ in self.levels]

    def best(self, scores: Callable, least: list, greatest: list, low: int, high: int, k: int) -> list[tuple[int, int]]:
        """The k best (negative score, id) between ``low`` and ``high``; ``scores`` gives a leaf's candidates."""
        top = len(self.levels) - 1
        first = [self.levels[level][2] for level in range(top + 1)]
        queue, found = [(-min(greatest[top][0], high), int(first[top][0]), top, 0)], []
        while queue:
            bound, first_id, level, node = heapq.heappop(queue)
            if -bound < low or len(found) == k and (bound, first_id) > found[-1]:
                break
            if level == 0:
                reached, ids = scores(node)
                fits = (reached >= low) & (reached <= high)
                if len(found) == k:
                    fits &= reached >= -found[-1][0]
                if fits.any():
                    reached, ids = reached[fits], ids[fits]
                    chosen = np.lexsort((ids, -reached))[:k]
                    found = sorted(found + list(zip((-reached[chosen]).tolist(), ids[chosen].tolist(), strict=True)))[:k]
                continue
            below, above = least[level - 1], greatest[level - 1]
            for child in range(node * FANOUT, min((node + 1) * FANOUT, len(above))):
                if above[child] >= low and below[child] <= high:
                    heapq.heappush(queue, (-min(above[child], high), int(first[level - 1][child]), level - 1, child))
        return found

    def search(self, ids: list, labels: list, queries: np.ndarray, windows: list, same_label: bool, k: int) -> Iterator[tuple[int, int, int, int]]:
        """Query's place, window's place, row and score, for every window of every query."""
        queries = queries.astype(self.vectors.dtype)
        bounds = self.intervals(queries)
        for q, (own, label) in enumerate(zip(ids, labels, strict=True)):
            known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

            def scores(leaf: int) -> tuple[np.ndarray, np.ndarray]:
                if leaf not in known:
                    rows = slice(leaf * LEAF, (leaf + 1) * LEAF)
                    fits = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != own)
                    known[leaf] = (self.vectors[rows] @ queries[q])[fits], self.ids[rows][fits]
                return known[leaf]

            least, greatest = ([level[side][q] for level in bounds] for side in (0, 1))
            for w, (low, high) in enumerate(windows[q]):
                for score, row in self.best(scores, least, greatest, low, high, k):
                    yield q, w, row, -int(score)


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(rows, -1)


def _search(same_label: bool, k: int) -> Callable:
    """Answers of each tree; its rows come first, then the queries, batch by batch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, tree = None, [], None
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for number in np.unique(blocks):
                own = batch.filter(pa.array(blocks == number))
                if number != block:
                    block, held, tree = number, [], None
                asked = own.column("asked").to_numpy(zero_copy_only=False)
                if not asked.all():
                    held.append(own.filter(pa.array(~asked)))
                queries = own.filter(pa.array(asked))
                if not queries.num_rows or not held and tree is None:
                    continue
                if tree is None:
                    rows = pa.Table.from_batches(held)
                    held, tree = [], PackedTree(rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"), len(rows)))
                windows = [[(w["low"], w["high"]) for w in x] for x in queries.column("windows").to_pylist()]
                ids, labels = queries.column("id").to_pylist(), queries.column("label").to_pylist()
                found = list(tree.search(ids, labels, _matrix(queries.column("vector"), len(ids)), windows, same_label, k))
                place, window, row, score = (np.array(x, np.int64) for x in (zip(*found, strict=True) if found else [()] * 4))
                yield pa.RecordBatch.from_arrays(
                    [queries.column("id").take(pa.array(place)), pa.array(window), pa.array(row), pa.array(score)], ["anchor_id", "window", "row_id", "score"]
                )

    return run


def _nearest(packed: DataFrame, blocks: int, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The k best rows in every window of every query: ``anchor_id``, ``window``, ``rank``, ``row_id``, ``score``."""
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    visits = queries.select(every.alias("block"), F.lit(True).alias("asked"), "id", "label", "vector", "windows")
    windows = F.lit(None).cast("array<struct<low: long, high: long>>")
    found = (
        packed.select("block", F.lit(False).alias("asked"), "id", "label", "vector", windows.alias("windows"))
        .unionByName(visits)
        .repartitionById(blocks, F.col("block"))
        .sortWithinPartitions("block", "asked", "id")
        .mapInArrow(_search(same_label, k), "anchor_id long, window long, row_id long, score long")
    )
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, shares: tuple[int, int] = SHARES
) -> DataFrame:
    """The best negatives of every anchor and positive.

    ``rows`` has ``id`` (bigint, unique), ``label`` (bigint) and ``vector``
    (array<bigint> without nulls), none of them null; ``anchors`` says which rows
    are anchors.  An anchor's positives are the rows of its label with the highest
    inner products.  A positive's negatives are the rows of other labels whose
    product lies within ``shares`` of the positive's.  Equal products go by id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Anchors that are alone with their
    label and positives without rows in range give no row.  All rows are searched
    for every anchor.  Empty vectors take no part; vectors of different lengths
    raise an error.
    """
    rows = rows.where(F.size("vector") > 0)
    sizes = rows.agg(F.count(F.lit(1)).alias("rows"), F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    if sizes.least != sizes.most:
        raise ValueError(f"vectors have between {sizes.least} and {sizes.most} components")
    wanted = max(1, -(-sizes.rows * (sizes.most or 1) // TREE_VALUES))
    # neighbours along the first coordinate share a tree; rows with equal vectors are spread by id
    spread = rows.select("id", "label", "vector").repartitionByRange(wanted, F.get("vector", F.lit(0)), "id")
    sorted_rows = stored(spread.withColumn("part", F.spark_partition_id()), "hard_negatives")
    parts = (sorted_rows.agg(F.max("part")).first()[0] or 0) + 1
    blocks = min(wanted, parts)
    packed = sorted_rows.withColumn("block", F.floor(F.col("part") * blocks / parts).cast("int"))

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))

    asked = packed.where(anchors).select("id", "label", "vector")
    everything = F.array(window(F.lit(-ANY), F.lit(ANY)))
    near = stored(_nearest(packed, blocks, asked.withColumn("windows", everything), True, positives), "hard_negatives")

    low = -F.floor(-F.col("score") * shares[0] / F.lit(100).cast("decimal(3,0)"))
    high = F.floor(F.col("score") * shares[1] / F.lit(100).cast("decimal(3,0)"))
    windows = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", window(low, high).alias("w")))).alias("all"))
    queries = asked.join(windows.select(F.col("anchor_id").alias("id"), F.col("all.w").alias("windows")), "id")
    found = _nearest(packed, blocks, queries, False, negatives)
    positive = near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every 100th embedding, with some rows relabelled as the next label.

    Rows without an id, label or vector and those holding null or non-finite
    components take no part.
    """
    embedding = F.col("embedding").cast("array<double>")
    whole = read_table(spark, root, "embeddings").select("vec_id", "label", embedding.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long")
    vector = F.transform("embedding", lambda x: F.floor(x * SCALE).cast("long"))
    rows = whole.select(F.col("vec_id").cast("long").alias("id"), label.alias("label"), vector.alias("vector"))
    return hard_negatives(rows, F.col("id") % ANCHOR_STEP == 0)
