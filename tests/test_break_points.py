"""Edges to break in circular dependencies: no cycle stays, and no break is needless."""

from __future__ import annotations

import os
import random

from strata.operators import lineage as g
from strata.plans import migration as mg


def _reaches(edges, start, end):
    seen, todo = set(), [start]
    while todo:
        node = todo.pop()
        if node == end:
            return True
        if node not in seen:
            seen.add(node)
            todo += [b for a, b in edges if a == node]
    return False


def _check(edges, broken):
    kept = edges - broken
    assert broken <= edges
    assert not any(_reaches(kept, b, a) for a, b in kept)
    assert all(_reaches(kept, b, a) for a, b in broken)


def test_random_graphs(spark):
    draw = random.Random(8)
    graphs = {"ring": {(f"n{i}", f"n{(i + 1) % 6}") for i in range(6)}, "loop": {("a", "a"), ("a", "b")}, "none": {("a", "b"), ("b", "c")}}
    for k in range(12):
        nodes = [f"n{i}" for i in range(draw.randint(3, 6))]
        graphs[f"g{k}"] = {(draw.choice(nodes), draw.choice(nodes)) for _ in range(draw.randint(4, 12))}
    edges = spark.createDataFrame([(p, a, b) for p, found in graphs.items() for a, b in found], "project string, upstream string, downstream string")
    broken = {p: set() for p in graphs}
    for r in g.break_points(g.cycle_edges(g._cut(edges))).collect():
        broken[r.project].add((r.upstream, r.downstream))
    for p, found in graphs.items():
        _check(found, broken[p])
    assert len(broken["ring"]) == 1 and broken["loop"] == {("a", "a")} and not broken["none"]


def test_models_can_be_ordered_after_the_breaks(spark, sf, scratch):
    rows = mg.cycle_break_points(spark, sf, scratch).collect()
    edges = {tuple(r) for r in mg.lineage_edges(spark, sf).collect()}
    assert {tuple(r)[:4] for r in rows} == {tuple(r) for r in mg.lineage_cycles(spark, sf).collect()}
    for project in {r.project for r in rows}:
        broken = {(r.upstream, r.downstream) for r in rows if r.project == project and r.break_here}
        _check({(a, b) for p, a, b in edges if p == project}, broken)
    assert spark.read.parquet(os.path.join(scratch, "run_levels")).filter("level is null").count() == 0
