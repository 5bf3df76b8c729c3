"""Connected components of a large graph by repeated star contraction.

Every round hangs each node's neighbours onto the smallest one, once over the
larger and once over the smaller neighbours, until nothing moves.  A round is
two aggregations and joins over the remaining edges, whatever the shape of the
components, and rounds grow with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.workspace import stored


def _star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them.

    ``edges`` holds (node, other) with other < node.
    """
    lowest = edges.groupBy("node").agg(F.min("other").alias("low"))
    hung = edges.join(lowest, "node").where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return lowest.select("node", F.col("low").alias("other")).unionByName(hung).distinct()


def _larger_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour, or to itself."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return (
        both.where("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """Smallest member of each node's component.

    ``edges`` has two bigint columns ``node`` and ``other``; direction, repeats
    and self-links don't matter, and links with a null end are ignored.  Returns
    ``node`` and ``component`` for every node that is not its component's
    smallest member; an empty input gives an empty result.
    """
    edges = edges.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    edges, before = stored(edges.distinct(), "components"), None
    while True:
        # every node hangs on one other node, and none of those hangs on a third: finished
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("other").alias("component"))
        before = state
        edges = stored(_star(_larger_star(edges)), "components")
