"""Ranked search, the url filter and hard negatives against plain-Python versions of the same rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives, ranked_search, url_filter


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranking(docs, items, k):
    """Every document scored against every item."""
    counts = [(i, Counter(_terms(t))) for i, t in docs if i is not None and _terms(t)]
    n_docs, n_words = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(_terms(text))
    for item, terms in wanted.items():
        scores = []
        for i, c in counts:
            relative = 50 + 50 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * relative)) for w in terms if c[w])
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("block", [1 << 21, 300])
def test_ranked_search_equals_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_POSTINGS", block)
    draw = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "ÄRGER", "3d"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(longest):
        return " ".join(draw.choices(words, weights, k=draw.randint(0, longest)))

    docs = [(i, text(40)) for i in range(300)] + [(300 + i, "w1 w2, W2") for i in range(90)] + [(400, None), (401, " .. "), (None, "w1"), (402, text(9000))]
    items = [(f"i{k}", text(25)) for k in range(20)] + [("i0", "w5"), ("none", None), ("new", "unseen"), (None, "w1")]
    corpus = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, block int, terms string")
    found = ranked_search.best_documents(corpus, spark.createDataFrame(items, "item_id string, text string"), 7)
    assert {tuple(r) for r in found.collect()} == set(_ranking(docs, items, 7))
    assert ranked_search.best_documents(corpus.limit(0), spark.createDataFrame(items, "item_id string, text string")).count() == 0


def test_pairs_of_terms_tighten_the_bound():
    # two terms that never meet: together they add no more than the better one
    index = ranked_search.Postings(np.array([5, 5]), np.array([1, 1]), np.array([7, 8]), np.array([1, 1]), 2, 10)
    query = index.known(np.array([7, 8]), np.array([30, 20]))
    index.intersect([query])
    assert index.bounds(query)[0] == 30 * index.lists[7][2]


PAGES = [
    (1, "https://WWW.Example.com/en/a?x=/fr/"), (2, "http://shop.example.com/en/"), (3, "http://example.com"), (4, "http://a.net/es/1#/fr/"),
    (5, "http://a.net/de/"), (6, None), (7, "no address"), (8, "http://a.net?/es/"), (9, "ftp://notexample.com/en/"), (10, "http://spam.org/1"), (10, "http://spam.org/1"),
]


def test_rules_take_the_longest_match(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, spark.createDataFrame([], "page_id long, bad boolean")).collect()}
    assert found == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 2: ("shop.example.com", "/en/", "example.com/en/", "block"),
        3: ("example.com", "", None, "allow"), 4: ("a.net", "/es/1", "net/es/", "block"), 5: ("a.net", "/de/", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("a.net", "", None, "allow"), 9: ("notexample.com", "/en/", "com/", "allow"), 10: ("spam.org", "/1", None, "allow"),
    }
    assert url_filter.judge_pages(pages.limit(0), spark.createDataFrame([], "page_id long, bad boolean")).count() == 0


def test_reputation_needs_evidence(spark):
    # hosts whose pages are all bad, a host with one bad page, and many clean ones
    hosts = {"spam.org": 30, "bad.spam.org": 20, "new.spam.org": 0, "once.com": 1} | {f"good{i}.com": 20 for i in range(20)}
    pages, outcomes, number = [], [], 0
    for host, labelled in hosts.items():
        for k in range(max(labelled, 1)):
            number += 1
            pages.append((number, f"https://{host}/{k}"))
            if labelled:
                outcomes.append((number, not host.startswith("good")))
    outcomes += [(1, None), (10**6, True)]
    frames = spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "page_id long, bad boolean")
    found = {r.host: (r.verdict, r.bad_share) for r in url_filter.judge_pages(*frames, rules=[]).collect()}
    assert {h for h, (verdict, _) in found.items() if verdict == "block"} >= {"spam.org", "bad.spam.org"}
    assert found["once.com"][0] == "allow" and all(found[f"good{i}.com"][0] == "allow" for i in range(20))
    # a host without labelled pages takes after its domain
    assert found["new.spam.org"][1] > 0.5 > found["once.com"][1]


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    monkeypatch.setattr(hard_negatives, "TREE_VALUES", 1500)
    draw = np.random.default_rng(2)
    vectors, labels = draw.integers(-6, 12, (500, 5)), draw.integers(0, 4, 500)
    vectors[100:220] = vectors[7]  # one very common vector
    labels[0] = 9  # alone with its label
    data = [(i, int(label), v.tolist(), "x") for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    rows = spark.createDataFrame([*data, (900, 1, [], "x")], "id long, label long, vector array<long>, block string")
    want = set()
    for a in range(0, 500, 50):
        scores = (vectors @ vectors[a]).tolist()
        order = sorted((i for i in range(500) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:3]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            want |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:4], 1)}
    found = hard_negatives.hard_negatives(rows, F.col("id") % 50 == 0, 3, 4)
    assert {tuple(r) for r in found.collect()} == want
    assert hard_negatives.hard_negatives(rows.limit(0), F.col("id") % 50 == 0).count() == 0
    with pytest.raises(ValueError, match="components"):
        hard_negatives.hard_negatives(spark.createDataFrame([(1, 1, [1]), (2, 1, [1, 2])], "id long, label long, vector array<long>"), F.lit(True))
