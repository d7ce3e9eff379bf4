"""Ranked search against a plain version that scores every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from vintage.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, queries, k):
    counted = [(i, Counter(TERM.findall((t or "").translate(SMALL)))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_all = len(counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    out = []
    for query, text in set(queries):
        scored = []
        for i, c in counted:
            m = 25 + 75 * c.total() * n_docs // n_all
            score = 0
            for term in TERM.findall((text or "").translate(SMALL)):
                if c[term]:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(query, at + 1, i, -score) for at, (score, _, i) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("segment", [7, 400, 10**6])
def test_equals_scoring_every_document(spark, make_docs, segment):
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Straße", "ÄRGER", "日本"]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    text = lambda n: " ".join(rng.choice(vocabulary, n, p=weights / weights.sum()))
    rows = [(i, text(int(rng.integers(1, 40)))) for i in range(300)]
    # Ties, repeated rows, a missing id, texts without terms and a very long one.
    rows += [(1000, "w3 w4"), (999, "W3, w4!"), (998, "w3\x00w4"), (5, rows[5][1]), (None, "w3 w4"), (997, None), (996, ""), (995, "?!"), (994, text(20_000))]
    queries = [("a", "w3 w4"), ("b", text(30)), ("b", text(3)), ("c", "W0 w0 ärger w59"), ("d", None), ("e", "unseen"), ("a", "w3 w4"), (None, "日本")]
    docs, asked = make_docs(rows).repartition(5), spark.createDataFrame(queries, "item_id string, text string")
    got = search.search(docs, asked, k=7, segment_postings=segment, block_terms=20)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_search(rows, queries, 7)


def test_reads_only_the_top_of_the_lists():
    # One list with impacts 100, 99, …; only the first places have to be read for the best three documents.
    impact = np.arange(1000, 0, -1)
    segment = search.Segment(np.arange(1000), np.zeros(1000, np.int64), impact, 1000, 1)
    looked_up, real = [], segment._look_up
    segment._look_up = lambda docs: looked_up.extend(docs) or real(docs)
    docs, scores = segment.search(np.array([0]), np.array([2]), 3)
    assert docs.tolist() == [0, 1, 2] and scores.tolist() == [2000, 1998, 1996] and len(looked_up) < 100


def test_empty_tables(spark, make_docs):
    asked = spark.createDataFrame([("a", "w")], "item_id string, text string")
    assert search.search(make_docs([]), asked).count() == 0
    assert search.search(make_docs([(1, "w")]), asked.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert search.search(make_docs([(1, "w")]), asked.limit(0)).count() == 0
