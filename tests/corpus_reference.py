"""A plain-Python reading of the corpus analyses, to test the Spark jobs against.

It parses each file with the standard library's XML parser and walks the
results with ordinary loops; it is slow and single-machine on purpose.
"""

from __future__ import annotations

import math
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pandas as pd

COMMENT = re.compile(r"--[^\n]*|/\*.*?(?:\*/|\Z)", re.S)
LITERAL = re.compile(r"'[^']*'")
VARIABLE = re.compile(r"\$\{([A-Za-z0-9_.]+)\}")
TABLE_READ = re.compile(r"\$\{([A-Za-z0-9_.]+)\}\.([A-Za-z0-9_]+)")
CALL = re.compile(r"([A-Za-z_][A-Za-z0-9_]*)\s*\(")
JOIN = re.compile(r"\bjoin\b", re.I)
KEYWORDS = {"SELECT", "FROM", "WHERE", "AND", "OR", "NOT", "IN", "EXISTS", "AS", "ON", "JOIN", "VALUES", "OVER", "CASE", "WHEN", "THEN", "ELSE"}


def steps(files: pd.DataFrame) -> list[tuple]:
    out = []
    for r in files.drop_duplicates(["project", "entity", "file_name"]).itertuples(index=False):
        key = (r.project, r.entity, r.file_name)
        try:
            root = ET.fromstring(r.xml.encode("utf-8"))
        except ET.ParseError:
            out.append(key + (None, None, None, None, None, None, None, "malformed"))
            continue
        found = list(root.iter("step"))
        if not found:
            out.append(key + (None, None, None, None, None, None, None, "no steps"))
        for i, s in enumerate(found, 1):
            def text(tag):
                e = s.find(tag)
                return None if e is None else (e.text or "")
            fields = [f.text or "" for f in s.findall("field")]
            out.append(key + (i, text("name"), text("type"), text("sql"), text("schema"), text("table"),
                              ",".join(fields) if fields else None, None))
    return out


def good(st):
    return [s for s in st if s[-1] is None]


def strip(sql):
    return COMMENT.sub("", sql or "")


def usage(st):
    u = defaultdict(int)
    for s in good(st):
        text = "\n".join(x for x in (strip(s[6]), s[7], s[8], s[9]) if x is not None)
        for v in VARIABLE.findall(text):
            u[s[:3] + (v,)] += 1
    return dict(u)


def refs(st, registry: pd.DataFrame):
    reg = {r.name: r for r in registry.itertuples(index=False) if r.kind in ("external", "internal")}
    out = set()
    for s in good(st):
        found = [("read", v, t) for v, t in TABLE_READ.findall(strip(s[6]))]
        if s[8] is not None:
            m = re.fullmatch(r"\$\{([A-Za-z0-9_.]+)\}", s[7] or "")
            found.append(("write", m.group(1) if m else None, s[8]))
        for access, v, t in found:
            r = reg.get(v)
            kind = r.kind if r is not None else "unknown"
            phys = f"{r.prefix}_{t}" if kind == "external" else (t if kind == "internal" else None)
            out.add((s[0], s[2], access, v, t, kind, phys, r.layer if r is not None else None))
    return out


def calls(st):
    c = defaultdict(int)
    for s in good(st):
        for ident in CALL.findall(LITERAL.sub("", strip(s[6]))):
            if ident.upper() not in KEYWORDS:
                c[(s[0], s[2], ident.upper())] += 1
    return dict(c)


def census(st, registry):
    cls = {r.name: r.value for r in registry.itertuples(index=False) if r.kind == "function"}
    per = defaultdict(dict)
    for (p, f, fn), n in calls(st).items():
        per[fn][(p, f)] = n
    return {(fn, cls.get(fn, "unknown"), sum(d.values()), len(d)) for fn, d in per.items()}


def jaccard_pairs(st, registry, threshold=0.7):
    tokens = defaultdict(set)
    for p, f, access, v, t, kind, phys, layer in refs(st, registry):
        tokens[(p, f)].add("t:" + (phys if phys is not None else "${%s}.%s" % (v, t)))
    for (p, e, f, v) in usage(st):
        tokens[(p, f)].add("v:" + v)
    keys = sorted(k for k in tokens if tokens[k])
    out = set()
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            j = len(tokens[a] & tokens[b]) / len(tokens[a] | tokens[b])
            if j >= threshold:
                out.add(a + b + (round(j, 9),))
    return out


def lineage(st, registry, kept_keys):
    kept = [s for s in st if s[:3] in kept_keys]
    r = refs(kept, registry)
    models = {(s[0], s[2]) for s in good(kept)}
    writes = defaultdict(set)
    reads = defaultdict(set)
    for p, f, access, v, t, kind, phys, layer in r:
        if kind == "internal":
            (writes if access == "write" else reads)[(p, phys)].add(f)
    edges = set()
    for key, ups in writes.items():
        for u in ups:
            for d in reads.get(key, ()):
                edges.add((key[0], u, d))
    return models, edges


def components(edges):
    """Strongly connected components by mutual reachability (small graphs only)."""
    succ = defaultdict(set)
    for p, u, d in edges:
        succ[(p, u)].add((p, d))

    def reach(n):
        seen, todo = set(), [n]
        while todo:
            x = todo.pop()
            for y in succ[x]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return seen

    nodes = {(p, u) for p, u, d in edges} | {(p, d) for p, u, d in edges}
    r = {n: reach(n) for n in nodes}
    cycle = {}
    for p, u, d in edges:
        if (p, u) in r[(p, d)] or u == d:
            comp = [m for m in nodes if m in r[(p, u)] and (p, u) in r[m]] or [(p, u)]
            cycle[(p, u, d)] = min(m[1] for m in comp + [(p, u)])
    return cycle, r


def levels(models, edges):
    cycle, r = components(edges)
    cyclic = {(p, u) for p, u, d in cycle} | {(p, d) for p, u, d in cycle}
    below = set(cyclic)
    for n in cyclic:
        below |= r[n]
    ups = defaultdict(set)
    for p, u, d in edges:
        ups[(p, d)].add((p, u))
    memo = {}

    def level(n):
        if n in below:
            return None
        if n not in memo:
            memo[n] = 0 if not ups[n] else 1 + max(level(u) for u in ups[n])
        return memo[n]

    return {n + (level(n),) for n in models}


def complexity(st):
    per = {}
    for s in good(st):
        k = (s[0], s[1], s[2])
        steps_, joins = per.get(k, (0, 0))
        per[k] = (steps_ + 1, joins + len(JOIN.findall(strip(s[6]))))
    u = defaultdict(set)
    for (p, e, f, v) in usage(st):
        u[(p, f)].add(v)
    out = {}
    for (p, e, f), (n, j) in per.items():
        out[(p, f)] = (p, f, n, j, len(u[(p, f)]), j >= 25)
    return set(out.values())


def ceil_div(a, b):
    return math.ceil(a / b)


def resolve(st, registry):
    per = {}
    for (p, e, f, v), n in usage(st).items():
        per[(p, f, v)] = max(per.get((p, f, v), 0), n)
    reg = {r.name: r for r in registry.itertuples(index=False)}
    out = set()
    for v in {k[2] for k in per}:
        items = [n for (p, f, x), n in per.items() if x == v]
        r = reg.get(v)
        k = r.kind if r is not None else None
        kind = {"external": "schema", "internal": "schema", "parameter": "parameter", "process_metadata": "parameter",
                "incremental": "incremental"}.get(k)
        if k == "connection":
            kind = "deprecated" if r.status == "deprecated" else "connection"
        kind = kind or "unknown"
        value = r.prefix if k == "external" else r.layer if k == "internal" else (
            r.value if k in ("parameter", "process_metadata", "incremental") else None)
        out.add((v, kind, value, len(items), sum(items)))
    return out


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def suggest(st, registry, k=3):
    names = [r.name for r in registry.itertuples(index=False) if r.kind != "function"]
    out = set()
    for v, kind, *_ in resolve(st, registry):
        if kind != "unknown":
            continue
        scored = sorted(((1 - levenshtein(v, n) / max(len(v), len(n)), n) for n in names), key=lambda x: (-x[0], x[1]))
        for rank, (score, n) in enumerate(scored[:k], 1):
            out.add((v, rank, n, round(score, 9)))
    return out


def naming(keys):
    out = set()
    for p, e, f in keys:
        base = re.sub(r"\.[^.]*$", "", f).lower()
        layer = next((l for pre, l in (("adq_", "staging"), ("mas_", "master"), ("d_", "dimension"), ("f_", "fact"))
                      if base.startswith(pre)), None)
        out.add((p, e, f, "stg_" + base[4:] if base.startswith("adq_") else base, layer))
    return out


def shared(kept_keys):
    ents = defaultdict(set)
    for p, e, f, name, layer in naming(kept_keys):
        ents[(p, name)].add(e)
    return {(p, n, len(es), ",".join(sorted(es))) for (p, n), es in ents.items() if len(es) >= 2}


def advice(st, registry, catalog, all_keys):
    counts = defaultdict(list)
    for r in catalog.itertuples(index=False):
        counts[f"{r.schema_prefix}_{r.table_name}"].append(r.row_count)
    reads = defaultdict(set)
    for p, f, access, v, t, kind, phys, layer in refs(st, registry):
        if access == "read" and kind == "external":
            reads[(p, f)].add(phys)
    out = set()
    for p, e, f, name, layer in naming(all_keys):
        if layer is None:
            continue
        rows = None
        if layer == "staging":
            vals = [c for ph in reads[(p, f)] for c in counts.get(ph, []) if c is not None and not (isinstance(c, float) and math.isnan(c))]
            rows = int(max(vals)) if vals else None
            how = "undecided" if rows is None else ("table" if rows > 10_000_000 else "view")
        else:
            how = "table" if layer in ("master", "dimension") else "incremental"
        out.add((p, f, name, layer, rows, how))
    return out


def missing(st, registry, catalog, kept_keys):
    declared = {f"{r.schema_prefix}_{r.table_name}" for r in catalog.itertuples(index=False)}
    all_refs = refs(st, registry)
    kept_refs = refs([s for s in st if s[:3] in kept_keys], registry)
    written = {(p, phys) for p, f, a, v, t, kind, phys, layer in kept_refs if a == "write" and kind == "internal"}
    out = set()
    for p, f, a, v, t, kind, phys, layer in all_refs:
        if a != "read":
            continue
        if kind == "unknown":
            out.add((p, f, "unknown schema", "${%s}.%s" % (v, t)))
        elif kind == "external" and phys not in declared:
            out.add((p, f, "undeclared source", phys))
        elif kind == "internal" and (p, phys) not in written:
            out.add((p, f, "missing model", phys))
    return out


def impact(st, registry, catalog, kept_keys):
    models, edges = lineage(st, registry, kept_keys)
    seeds = {(p, f) for p, f, prob, ref in missing(st, registry, catalog, kept_keys) if prob == "undeclared source"} & models
    succ = defaultdict(set)
    for p, u, d in edges:
        succ[(p, u)].add((p, d))
    dist = {s: 0 for s in seeds}
    frontier = list(seeds)
    while frontier:
        nxt = []
        for n in frontier:
            for m in succ[n]:
                if m not in dist:
                    dist[m] = dist[n] + 1
                    nxt.append(m)
        frontier = nxt
    return {n + (d,) for n, d in dist.items()}


def graph_report(st, registry, kept_keys):
    models, edges = lineage(st, registry, kept_keys)
    cycle, _ = components(edges)
    in_cycle = {(p, u) for p, u, d in cycle} | {(p, d) for p, u, d in cycle}
    lv = {(p, f): l for p, f, l in levels(models, edges)}
    ups, downs = defaultdict(set), defaultdict(set)
    for p, u, d in edges:
        ups[(p, d)].add(u)
        downs[(p, u)].add(d)
    return {(p, f, lv[(p, f)], (p, f) in in_cycle, len(ups[(p, f)]), len(downs[(p, f)])) for p, f in models}


def readiness(st, registry, catalog, kept_keys):
    res = {v: kind for v, kind, *_ in resolve(st, registry)}
    cls = {fn: c for fn, c, *_ in census(st, registry)}
    kept = [s for s in st if s[:3] in kept_keys]
    problems = missing(st, registry, catalog, kept_keys)
    cyclic = {(p, f) for p, f, l, c, u, d in graph_report(st, registry, kept_keys) if c}
    u = usage(kept)
    calls_ = defaultdict(set)
    for s in good(kept):
        for ident in CALL.findall(LITERAL.sub("", strip(s[6]))):
            if ident.upper() not in KEYWORDS:
                calls_[s[:3]].add(ident.upper())
    out = set()
    for p, e in {(k[0], k[1]) for k in kept_keys}:
        keys = {k for k in kept_keys if k[:2] == (p, e)}
        files = {k[2] for k in keys}
        broken = {s[2] for s in kept if s[:2] == (p, e) and s[-1] in ("malformed", "no steps")}
        uv = {v for (pp, ee, f, v) in u if (pp, ee) == (p, e) and res.get(v) == "unknown"}
        uf = {fn for k in keys for fn in calls_[k] if cls.get(fn) == "unknown"}
        ms = {(f, prob, ref) for pp, f, prob, ref in problems if pp == p and f in files}
        cy = {f for f in files if (p, f) in cyclic}
        counts = (len(broken), len(uv), len(uf), len(ms), len(cy))
        out.add((p, e, len(files)) + counts + (all(c == 0 for c in counts),))
    return out


def analysis(st, registry, catalog, kept_keys):
    kept = [s for s in st if s[:3] in kept_keys]
    cx = {(p, f): (n, j, v, r) for p, f, n, j, v, r in complexity(kept)}
    names = {(p, f): (name, layer) for p, e, f, name, layer in naming(kept_keys)}
    kinds = {v: kind for v, kind, *_ in resolve(st, registry)}
    classes = {fn: c for fn, c, *_ in census(st, registry)}
    advice_of = {(p, f): how for p, f, name, layer, rows, how in advice(st, registry, catalog, {s[:3] for s in st})}
    uv, uf, tr = defaultdict(set), defaultdict(set), defaultdict(set)
    for (p, e, f, v) in usage(kept):
        if kinds.get(v) == "unknown":
            uv[(p, f)].add(v)
    for (p, f, fn) in calls(kept):
        if classes.get(fn) == "unknown":
            uf[(p, f)].add(fn)
    for p, f, access, v, t, kind, phys, layer in refs(kept, registry):
        if access == "read" and phys is not None:
            tr[(p, f)].add(phys)
    out = set()
    for (p, f), (n, j, v, r) in cx.items():
        name, layer = names[(p, f)]
        out.add((p, f, name, layer, v, len(uv[(p, f)]), len(uf[(p, f)]), len(tr[(p, f)]), j, r, advice_of.get((p, f))))
    return out


def generation(st, registry, catalog, kept_keys, files, overrides, built_at):
    models, edges = lineage(st, registry, kept_keys)
    level = {(p, f): l for p, f, l in levels(models, edges)}
    entities = defaultdict(list)
    for p, e, f in kept_keys:
        entities[(p, f)].append(e)
    older = {(r.project, r.entity, r.file_name) for r in files.itertuples(index=False) if r.modified_at < built_at}
    reusable = {(p, name) for p, _, _, name, _ in naming(older)} & {(p, name) for p, name, *_ in shared(kept_keys)}
    blocked = {(p, f) for p, f, _ in impact(st, registry, catalog, kept_keys)}
    out = set()
    for p, f, name, layer, _, how in advice(st, registry, catalog, {s[:3] for s in st}):
        if (p, f) not in level:
            continue
        chosen = [overrides[e] for e in sorted(entities[(p, f)]) if e in overrides]
        how = chosen[0] if chosen else how
        states = (((p, name) in reusable, "reuse"), (level[(p, f)] is None, "cyclic"), ((p, f) in blocked, "blocked"), (how == "undecided", "undecided"))
        out.add((p, f, name, layer, level[(p, f)], how, bool(chosen), next((a for holds, a in states if holds), "create")))
    return out
