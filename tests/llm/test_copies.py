"""Exact copies, near copies, repeated passages and lines against plain Python versions."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from vintage.llm import exact_dedup, repeated_lines, repeated_passages, simhash
from vintage.llm.components import components

VOCABULARY = [f"w{i}" for i in range(400)]


def made_up(seed, n):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def test_exact_copies(make_docs):
    rows = [(1, "a b"), (2, "ab "), (3, " a\tb"), (4, None), (5, ""), (6, "\n"), (7, "abc"), (8, "x" * 300 + "1"), (9, "x" * 300 + "2"), (7, "abc"), (None, "ab")]
    got = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(make_docs(rows)).collect())
    assert got == [
        (0, 3, 4, False), (1, 3, 4, False), (2, 3, 4, False), (3, 3, 4, True), (4, 6, 3, False), (5, 6, 3, False), (6, 6, 3, True),
        (7, 7, 2, True), (7, 7, 2, True), (8, 8, 1, True), (9, 9, 1, True),
    ]
    docs = make_docs(rows)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {None, 3, 6, 7, 8, 9}


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(runs))


def test_near_copies(make_docs):
    base = made_up(1, 400)
    rows = [(i, base.replace(" ", f" e{i} ", 1)) for i in range(10, 16)]
    rows += [(1, None), (2, ""), (3, "É a"), (4, "é A"), (5, base), (5, base), (6, made_up(2, 90)), (7, made_up(3, 20_000)), (None, base)]
    got = simhash.near_copies(make_docs(rows)).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] for r in got) and len(got) == len(rows)
    groups = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for member in groups[a]:
                    groups[member] = groups[a]
    assert all(r.component_id == min(x for x in groups[r.doc_id] if x is not None) for r in got)


@pytest.mark.parametrize("distance", [1, 3, 4, 6])
def test_files_connect_all_close_fingerprints(distance):
    rng = np.random.default_rng(distance)
    centres = rng.integers(-(1 << 63), (1 << 63) - 1, 40)
    fps = np.unique([c ^ np.int64(sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 4), False))) for c in centres for _ in range(70)])
    bits = np.unpackbits(fps.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(float)
    masks = simhash.plan_masks(len(fps), bits.T @ bits, distance)
    root = {int(x): int(x) for x in fps}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for mask in masks:
        order = np.argsort(fps & mask, kind="stable")
        found = simhash.links_in_files(np.zeros(len(fps)), (fps & mask)[order], fps[order], distance)
        for a, b in found.itertuples(index=False):
            assert (int(a) ^ int(b)).__and__((1 << 64) - 1).bit_count() <= distance
            root[find(int(a))] = find(int(b))
    for a in fps:
        for b in fps[np.bitwise_count((fps ^ a).view(np.uint64)) <= distance]:
            assert find(int(a)) == find(int(b))


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(40, 30), (30, 40), (50, 50)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {30: 30, 40: 30}


def test_repeated_passages(make_docs):
    a, b = made_up(5, 70), made_up(6, 120)
    rows = [(3, a), (1, "one two " + a), (2, b), (4, b[:300] + " x " + a + " y " + b), (5, a + " " + a), (6, None), (7, made_up(7, 49)), (8, made_up(7, 49))]
    rows += [(9, "the " * 200), (10, "the " * 60), (11, made_up(8, 3000)), (12, "z " + made_up(8, 3000)[2000:9000]), (None, a)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.remove_repeats(make_docs(rows)).collect()}
    seen = set()
    for i, text in sorted(rows[:-1]):
        words = (text or "").split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        assert got[i] == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)), i
    assert got[None] == (70, 0, a)


def test_repeated_lines(make_docs):
    block = "\n".join(f"line {i}" for i in range(40))
    rows = [(1, "own\n" + block), (2, block + "\nother\nmore"), (3, None), (4, "one line"), (5, "one line"), (6, "\n\n\n\n")]
    got = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(make_docs(rows)).collect()}
    assert got[1].n_removed == 0 and got[1].text == rows[0][1]
    assert got[2].n_removed == 40 and got[2].text == "other\nmore"
    assert got[2].n_lines - got[2].n_removed == got[2].text.count("\n") + 1
    assert [got[i].n_removed for i in (3, 4, 5, 6)] == [0] * 4 and got[6].text == "\n\n\n\n"


def test_every_repeated_group_of_lines_goes(make_docs):
    rng = random.Random(12)
    lines = [f"row {i}" for i in range(60)]
    rows = [(1, "a\na\na\na\na"), (2, "b\n\nc"), (3, "x\nb\n\nc\ny"), (4, "b\nc"), (5, "b\n\nz")]
    for i in range(6, 60):
        start, n = rng.randrange(58), rng.randint(1, 5)
        rows.append((i, "\n".join([f"own {i}", *lines[start : start + n], f"more {i}"])))
    first, want = {}, {}
    for i, text in rows:
        all_lines = text.split("\n")
        filled = [k for k, line in enumerate(all_lines) if line]
        gone = set()
        for a, b in zip(filled, filled[1:]):
            doc, end = first.setdefault(tuple(all_lines[a : b + 1]), (i, b))
            if doc < i or a > end:
                gone |= set(range(a, b + 1))
        want[i] = (len(gone), "\n".join(line for k, line in enumerate(all_lines) if k not in gone))
    assert want[1] == (3, "a\na") and want[3] == (3, "x\ny") and want[4][0] == want[5][0] == 0
    assert {r.doc_id: (r.n_removed, r.text) for r in repeated_lines.remove_repeated_lines(make_docs(rows)).collect()} == want


def test_empty_tables(make_docs):
    none = make_docs([])
    for operator in (
        exact_dedup.mark_copies, exact_dedup.drop_copies, simhash.near_copies, simhash.drop_near_copies,
        repeated_passages.remove_repeats, repeated_lines.remove_repeated_lines,
    ):
        assert operator(none).count() == 0, operator
