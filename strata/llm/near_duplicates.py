"""Groups of nearly identical documents, found with SetSketch registers.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; documents connected by links form one group.

1. Each document's set gets a digest and a SetSketch: registers that hold
   exponentially spaced, truncated minima of hashed shingles.  Documents with
   equal sets collapse to the smallest id, so thousands of copies cost one row.
2. Bands of registers put similar sets into common buckets.  Within a bucket
   the likelihood of the joint register counts discards pairs that can't reach
   the threshold; the rest are connected into clusters.
3. Each cluster's full sets are compared exactly, and only links that hold
   there join documents.

Buckets and clusters are searched breadth first for a spanning set of links:
a group of n documents emits at most n links, never all its pairs.  Groups of
more than ``BLOCK`` documents are spread over tasks as pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_groups import by_key
from strata.llm.components import components
from strata.llm.key_filter import probable_rows
from strata.llm.text_arrays import NOT_WHITE_SPACE, shingles, words
from strata.sources.tables import read_table
from strata.sources.workspace import stored

BASE = 1.001  #: ratio of neighbouring register values
RATE = 20.0  #: rate of the exponential values, which keeps registers of small sets above zero
TOP = (1 << 16) - 1  #: largest register value
ROWS = 4  #: registers in a band
MISSED = 1e-5  #: chance that a pair just at the threshold shares no bucket
BLOCK = 1024  #: documents compared within one task
DOUBT = 8.0  #: log-likelihood by which a similarity must be worse than the best to be ruled out


def bands_for(similarity: float) -> int:
    """Bands after which a pair of that similarity is missed with chance ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity**ROWS))


def register_values(lowest: np.ndarray) -> np.ndarray:
    """Register values of the smallest 32-bit hashes: -log_BASE of their exponential, truncated."""
    smallest = -np.log1p(-(lowest + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / math.log(BASE)), 0, TOP).astype(np.uint16)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First document, shingle hashes and bounds of successive documents.

    A document of fewer words than ``width`` has its whole word sequence as its
    only shingle; one without words has none.
    """
    for found in words(column, NOT_WHITE_SPACE):
        n_words = np.diff(found.bounds)
        hashes, whole = shingles(found, width)
        for k in range(1, width):
            short = found.bounds[:-1][n_words == k]
            if len(short):
                hashes[short], whole[short] = shingles(found, k)[0][short], True
        yield found.first_doc, hashes[whole], np.concatenate([[0], np.cumsum(whole)])[found.bounds]


def profiles(width: int, registers: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Set size, digest and sketch of each document's shingle set."""
    factors = np.random.default_rng(7).integers(1, 2**31, registers, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, sketches = [], [], []
            for _, hashes, bounds in shingle_sets(batch.column("text"), width):
                full = np.flatnonzero(np.diff(bounds))
                lowest = np.zeros((len(bounds) - 1, registers), np.uint32)
                if len(full):
                    low = (hashes >> np.uint64(32)).astype(np.uint32)
                    for k, factor in enumerate(factors):
                        lowest[full, k] = np.minimum.reduceat(low * factor, bounds[full])
                values = register_values(lowest)
                for i in range(len(bounds) - 1):
                    own = np.unique(hashes[bounds[i] : bounds[i + 1]])
                    sizes.append(len(own))
                    digests.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                    sketches.append(values[i].tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                ["node", "n_shingles", "digest", "sketch"],
            )

    return run


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links (member, first member) that connect what ``near(i, others)`` connects."""
    links, rest = [], np.arange(n)
    while len(rest):
        first, rest = int(rest[0]), rest[1:]
        queue = [first]
        while queue and len(rest):
            hit = near(queue.pop(), rest)
            joined = rest[hit].tolist()
            links += [(j, first) for j in joined]
            queue += joined
            rest = rest[~hit]
    return links


def may_reach(similarity: float, registers: np.ndarray, sizes: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Test whether sketched sets can have that similarity, by joint likelihood.

    With u and v the sets' shares of their summed sizes, a register of the first
    set is the larger one with chance p(u - v * J), and of the second with
    p(v - u * J), where J is the similarity.
    """
    grid = np.linspace(0, 1, 21) * similarity
    m = registers.shape[1]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * (BASE - 1) / BASE) / math.log(BASE)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        larger, smaller = np.maximum(sizes[i], sizes[others]), np.minimum(sizes[i], sizes[others])
        hit = smaller >= similarity * larger * (1 - 1e-9)
        at = others[hit]
        if len(at):
            first = (registers[i] > registers[at]).sum(1)[:, None]
            second = (registers[i] < registers[at]).sum(1)[:, None]
            u = (sizes[i] / (sizes[i] + sizes[at]))[:, None]
            p = np.clip(chance(np.maximum(u - (1 - u) * grid, 0)), 1e-9, 1)
            q = np.clip(chance(np.maximum(1 - u - u * grid, 0)), 1e-9, 1)
            fit = first * np.log(p) + second * np.log(q) + (m - first - second) * np.log(np.maximum(1 - p - q, 1e-9))
            hit[hit] = fit[:, -1] >= fit.max(1) - DOUBT
        return hit

    return near


def exactly_similar(percent: int, hashes: np.ndarray, bounds: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Test whether full sets reach ``percent`` Jaccard similarity; bounds delimit distinct hashes per set."""
    _, ids = np.unique(hashes, return_inverse=True)
    sizes = np.diff(bounds)
    marked = np.zeros(len(ids) + 1, np.int64)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        own = ids[bounds[i] : bounds[i + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[ids], bounds[:-1])[others]
        marked[own] = 0
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

    return near


def _links(table: pa.Table, links: list[tuple[int, int]]) -> pa.RecordBatch:
    nodes = table.column("node").to_numpy()
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(nodes[pairs[:, 0]]), pa.array(nodes[pairs[:, 1]])], ["node", "other"])


def _bucket_links(similarity: float) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_key(batches, ["bucket", "low", "high"]):
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(table.num_rows, -1)
            sizes = table.column("n_shingles").to_numpy()
            if found := spanning_links(table.num_rows, may_reach(similarity, sketches, sizes)):
                yield _links(table, found)

    return run


def _cluster_links(percent: int, width: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_key(batches, ["bucket", "low", "high"]):
            sets = [
                np.unique(hashes[a:b])
                for _, hashes, bounds in shingle_sets(table.column("text").combine_chunks(), width)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            # an id may come with another text that has no words
            full = [i for i, own in enumerate(sets) if len(own)]
            table, sets = table.take(full), [sets[i] for i in full]
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int64)
            if len(sets) > 1 and (found := spanning_links(len(sets), exactly_similar(percent, np.concatenate(sets), bounds))):
                yield _links(table, found)

    return run


def _in_blocks(members: DataFrame) -> DataFrame:
    """Rows of buckets with at least two members, keyed by pairs of blocks.

    A bucket of up to ``BLOCK`` members is one block.  A larger one is split,
    and every pair of its blocks is a key of its own.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (
        members.join(sizes, "bucket")
        .withColumn("blocks", F.ceil(F.col("members") / BLOCK))
        .withColumn("own", own)
        .withColumn("mate", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("bucket", F.least("own", "mate").alias("low"), F.greatest("own", "mate").alias("high"), "node")
    )


def _searched(rows: DataFrame, search: Callable) -> DataFrame:
    """Run a per-group search over rows keyed by bucket and block pair."""
    keys = ["bucket", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "node long, other long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group id of every document, by links of at least ``percent`` % similarity.

    Words are separated by ASCII white space and compare without ASCII case; a
    set holds the distinct runs of ``width`` words.  Returns one row per input
    row: ``node`` (its id), ``n_shingles`` and ``component``, the smallest id
    its links reach, itself included.  Null, empty and blank texts have no
    shingles and stay alone; a null id stays alone with a null component.  Rows
    that share an id count as one document, linked by any of their texts.  Other
    columns are ignored.
    """
    similarity = percent / 100
    bands = bands_for(similarity)
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    found = stored(
        texts.mapInArrow(profiles(width, bands * ROWS), "node long, n_shingles long, digest binary, sketch binary"), "near_duplicates"
    )
    sets = stored(
        found.where("digest is not null and node is not null")
        .groupBy("digest", "n_shingles", "sketch")
        .agg(F.min("node").alias("node")),
        "near_duplicates",
    )
    size = 2 * ROWS
    keys = [F.xxhash64(F.lit(i), F.substring("sketch", 1 + i * size, size)) for i in range(bands)]
    buckets = _in_blocks(sets.select("node", F.explode(F.array(*keys)).alias("bucket")))
    likely = components(_searched(buckets.join(sets.select("node", "n_shingles", "sketch"), "node"), _bucket_links(similarity)))
    members = likely.select("node", F.col("component").alias("bucket")).unionByName(
        likely.select(F.col("component").alias("node"), F.col("component").alias("bucket")).distinct()
    )
    links = _searched(_in_blocks(members).join(probable_rows(texts, "node", members), "node"), _cluster_links(percent, width))
    groups = sets.join(components(links), "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return found.join(groups, "digest", "left").select("node", "n_shingles", F.coalesce("component", "node").alias("component"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Documents sharing at least 85 % of their three-word shingles, grouped.

    Per document: set size, smallest id of its group, and whether the document
    is that one, which a deduplicated corpus keeps.
    """
    found = near_duplicate_groups(read_table(spark, root, "documents"), width=3, percent=85)
    return found.select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("node") == F.col("component")).alias("kept"),
    )


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows without an id and texts without words stay.  Rows that share an id are one
    document and stay or go together.
    """
    found = near_duplicate_groups(docs)
    dropped = found.where("node <> component").select(F.col("node").alias("dropped_id")).distinct()
    # as many as there are copies: never small enough to broadcast for sure
    return docs.join(dropped.hint("merge"), docs["doc_id"] == dropped["dropped_id"], "left_anti")
