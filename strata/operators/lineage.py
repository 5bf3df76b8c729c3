"""Graph analyses over an edge table ``(project, upstream, downstream)``.

Nodes are ``(project, file_name)``; projects never connect.  Every
analysis is an iteration of joins over DataFrames: each round's result is
stored in the shared folder, which cuts the growing plan
and survives the loss of an executor.  The driver only reads one count per
round to decide whether to go on.  No analysis builds the full transitive
closure, and every loop ends with the round that finds nothing new.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import stored


def _cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared folder and continue from it.

    Unlike a checkpointed plan, a stored table has its real size, so the estimates
    of a loop's joins don't multiply from round to round.
    """
    return stored(df, "lineage")


def nodes_of(edges: DataFrame) -> DataFrame:
    """Every node that is an end of an edge."""
    up = edges.select("project", F.col("upstream").alias("file_name"))
    down = edges.select("project", F.col("downstream").alias("file_name"))
    return up.unionByName(down).distinct()


def reach_from(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """``(project, file_name, distance)``: every node reachable from a seed, seeds at 0.

    Breadth-first: each round follows the edges out of the newest frontier
    and keeps only nodes not seen before, so each node is visited once with
    its shortest distance and cycles end the walk.
    """
    e = edges.select("project", F.col("upstream").alias("file_name"), "downstream")
    seen = _cut(seeds.select("project", "file_name").distinct().withColumn("distance", F.lit(0)))
    frontier = seen
    for step in count(1):
        nxt = (
            frontier.join(e, ["project", "file_name"])
            .select("project", F.col("downstream").alias("file_name"))
            .distinct()
            .join(seen.select("project", "file_name"), ["project", "file_name"], "left_anti")
            .withColumn("distance", F.lit(step))
        )
        nxt = _cut(nxt)
        if nxt.isEmpty():
            return seen.withColumn("distance", F.col("distance").cast("int"))
        # A union of stored pieces: the plan grows by one leaf a round.
        seen = seen.unionByName(nxt)
        frontier = nxt


def _trim(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop, round by round, nodes with no incoming or no outgoing edge.

    Such nodes lie on no cycle; what remains is every cycle plus the paths
    that join them.
    """
    n, e = nodes, edges
    size = n.count()
    while True:
        has_in = e.select("project", F.col("downstream").alias("file_name")).distinct()
        has_out = e.select("project", F.col("upstream").alias("file_name")).distinct()
        kept = _cut(n.join(has_in, ["project", "file_name"], "left_semi").join(has_out, ["project", "file_name"], "left_semi"))
        kept_size = kept.count()
        if kept_size == size:
            return kept, e
        n, size = kept, kept_size
        e = _cut(
            e.join(n.withColumnRenamed("file_name", "upstream"), ["project", "upstream"], "left_semi").join(
                n.withColumnRenamed("file_name", "downstream"), ["project", "downstream"], "left_semi"
            )
        )


def _min_label_forward(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(project, file_name, color)``: the least node that reaches each node (itself included)."""
    color = _cut(nodes.withColumn("color", F.col("file_name")))
    while True:
        pushed = (
            color.join(edges.withColumnRenamed("upstream", "file_name"), ["project", "file_name"])
            .select("project", F.col("downstream").alias("file_name"), "color")
            .groupBy("project", "file_name")
            .agg(F.min("color").alias("_in"))
        )
        new = color.join(pushed, ["project", "file_name"], "left").select(
            "project", "file_name", F.least("color", F.coalesce("_in", "color")).alias("color"), F.col("color").alias("_old")
        )
        new = _cut(new)
        if new.filter(F.col("color") != F.col("_old")).isEmpty():
            return new.drop("_old")
        color = new.drop("_old")


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(project, file_name, component)``: strongly connected components of the graph.

    ``component`` is the least file name of the component.  Nodes lying on
    no cycle are trimmed first; the rest is labelled by min-label colouring:
    the least node reaching a node is its colour, a node whose colour is
    itself is a root, and the root's component is the nodes of its colour
    that reach it backwards within that colour.  Found components are
    removed and the rest coloured again.
    """
    n, e = _trim(nodes, edges)
    found = None
    while True:
        if n.isEmpty():
            break
        color = _min_label_forward(n, e)
        same = (
            e.join(color.withColumnRenamed("file_name", "upstream").withColumnRenamed("color", "cu"), ["project", "upstream"])
            .join(color.withColumnRenamed("file_name", "downstream").withColumnRenamed("color", "cd"), ["project", "downstream"])
            .filter(F.col("cu") == F.col("cd"))
            .select("project", "upstream", "downstream", F.col("cu").alias("color"))
        )
        roots = color.filter(F.col("file_name") == F.col("color"))
        comp = _cut(roots.select("project", "file_name", F.col("color").alias("component")))
        frontier = comp
        while True:
            back = (
                frontier.join(same.withColumnRenamed("downstream", "file_name"), ["project", "file_name"])
                .filter(F.col("color") == F.col("component"))
                .select("project", F.col("upstream").alias("file_name"), "component")
                .distinct()
                .join(comp.select("project", "file_name"), ["project", "file_name"], "left_anti")
            )
            back = _cut(back)
            if back.isEmpty():
                break
            comp = comp.unionByName(back)
            frontier = back
        comp = _cut(comp)
        found = comp if found is None else found.unionByName(comp)
        n = _cut(n.join(comp.select("project", "file_name"), ["project", "file_name"], "left_anti"))
        e = _cut(
            e.join(n.withColumnRenamed("file_name", "upstream"), ["project", "upstream"], "left_semi").join(
                n.withColumnRenamed("file_name", "downstream"), ["project", "downstream"], "left_semi"
            )
        )
    if found is None:
        return nodes.limit(0).withColumn("component", F.col("file_name"))
    return _cut(found)


def cycle_edges(edges: DataFrame) -> DataFrame:
    """Edges on a cycle, ``cycle_id`` the least file name of their component.

    An edge lies on a cycle exactly when both its ends are in the same
    strongly connected component; a self-edge always does.
    """
    comp = components(nodes_of(edges), edges)
    up = comp.select("project", F.col("file_name").alias("upstream"), F.col("component").alias("cu"))
    down = comp.select("project", F.col("file_name").alias("downstream"), F.col("component").alias("cd"))
    on = edges.join(up, ["project", "upstream"]).join(down, ["project", "downstream"]).filter(F.col("cu") == F.col("cd"))
    return on.select("project", "upstream", "downstream", F.col("cu").alias("cycle_id"))


def break_points(cycles: DataFrame) -> DataFrame:
    """The edges to break, out of the edges that ``cycle_edges`` found: ``project, upstream, downstream``.

    Without them no cycle is left, and each of them would close one again.

    Every component gets a first node, and the edges that lead back to it are
    broken.  What remains of the component may hold smaller ones, which are treated
    alike.  The first node of a smaller component is one that the rest of the
    larger one leads into, so each first node still reaches its whole component,
    and each broken edge would close a cycle.  Of the nodes that qualify, the one
    with the fewest edges to break is taken.
    """
    key = ["project", "upstream", "downstream"]
    broken = [cycles.filter("upstream = downstream").select(*key)]
    inner = _cut(cycles.filter("upstream <> downstream"))
    into = inner.select("project", "downstream").distinct()
    while not inner.isEmpty():
        degree = inner.groupBy("project", "cycle_id", "downstream").agg(F.count(F.lit(1)).alias("edges"))
        first = degree.join(into, ["project", "downstream"], "left_semi").groupBy("project", "cycle_id").agg(F.min(F.struct("edges", "downstream")).alias("first"))
        back = _cut(inner.join(first, ["project", "cycle_id"]).filter("downstream = first.downstream").select(*key))
        broken.append(back)
        left = _cut(inner.select(*key).join(back, key, "left_anti"))
        inner = _cut(cycle_edges(left))
        member = inner.select("project", F.col("upstream").alias("node"), "cycle_id").distinct()
        ends = left.join(member.toDF("project", "downstream", "to_cycle"), ["project", "downstream"])
        ends = ends.join(member.toDF("project", "upstream", "from_cycle"), ["project", "upstream"], "left")
        into = _cut(ends.filter("from_cycle is distinct from to_cycle").select("project", "downstream").distinct())
    out = broken[0]
    for part in broken[1:]:
        out = out.unionByName(part)
    return out


def levels(nodes: DataFrame, edges: DataFrame, on_cycle: DataFrame) -> DataFrame:
    """``(project, file_name, level)``: longest distance from a node with no upstream.

    Nodes on a cycle, and every node reachable from one, get NULL.  The rest
    is peeled in rounds: a round's nodes are those with no remaining
    upstream, and their level is the round number.
    """
    cyclic = nodes_of(on_cycle.select("project", "upstream", "downstream"))
    below = reach_from(cyclic, edges).select("project", "file_name")
    n = _cut(nodes.select("project", "file_name").distinct().join(below, ["project", "file_name"], "left_anti"))
    e = edges.join(n.withColumnRenamed("file_name", "upstream"), ["project", "upstream"], "left_semi").join(
        n.withColumnRenamed("file_name", "downstream"), ["project", "downstream"], "left_semi"
    )
    e = _cut(e)
    done = None
    for level in count():
        if n.isEmpty():
            break
        ready = _cut(
            n.join(e.select("project", F.col("downstream").alias("file_name")).distinct(), ["project", "file_name"], "left_anti")
            .withColumn("level", F.lit(level))
        )
        if ready.isEmpty():
            raise RuntimeError("a cycle remained among the nodes to level")
        done = ready if done is None else done.unionByName(ready)
        n = _cut(n.join(ready.select("project", "file_name"), ["project", "file_name"], "left_anti"))
        e = _cut(e.join(ready.select("project", F.col("file_name").alias("upstream")), ["project", "upstream"], "left_anti"))
    leveled = done if done is not None else nodes.limit(0).withColumn("level", F.lit(0))
    out = nodes.select("project", "file_name").distinct().join(leveled, ["project", "file_name"], "left")
    return out.select("project", "file_name", F.col("level").cast("int"))
