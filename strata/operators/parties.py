"""Ids that belong to one party, linked through identifiers they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import stored


def parties(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``member``, ``party`` and ``members`` of every id: the least id it is linked to, and how many share it.

    ``ids`` has one column with all ids; ``links`` has ``member`` and
    ``identifier``.  Ids with a common identifier belong together, directly or
    through others.  NULL identifiers link nobody.

    An identifier with very many ids costs one row for each of them: all take the
    least party among them, never a link to each other.  Each round also lets ids
    follow the party that their own party joined, so rounds grow with the logarithm
    of the longest chain.
    """
    links = stored(links.filter("member is not null and identifier is not null").distinct(), "parties")
    held = stored(links.select("member").distinct().withColumn("party", F.col("member")), "parties")
    while True:
        least = links.join(held, "member").groupBy("identifier").agg(F.min("party").alias("near"))
        near = links.join(least, "identifier").groupBy("member").agg(F.min("near").alias("near"))
        # the party an id was in joins what its ids have come near to
        joined = held.join(near, "member").groupBy("party").agg(F.min("near").alias("joins"))
        moved = stored(held.join(joined, "party").select("member", F.col("joins").alias("party"), (F.col("joins") < F.col("party")).alias("moved")), "parties")
        held = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            break
    every = ids.toDF("member").filter("member is not null").distinct().join(held, "member", "left").withColumn("party", F.coalesce("party", "member"))
    sizes = stored(every.groupBy("party").agg(F.count(F.lit(1)).alias("members")), "parties")
    return every.join(sizes, "party").select("member", "party", "members")
