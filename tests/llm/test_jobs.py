"""The reports over whole tables, column by column, against plain versions on a small saved table."""

import hashlib
import re
from collections import defaultdict

import pytest
import tiktoken
from xxhash import xxh64_intdigest

from vintage.llm import bpe, jobs

sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()
PASSAGE = " ".join(f"w{i}" for i in range(60))
# Made-up documents: personal data, copies, a shared passage, benchmark words, missing values, repeated and missing ids.
DOCS = [
    (1, "Write to ann@example.org, 10.0.0.1 or +44 20 7946 0000; card 4111 1111 1111 1111."),
    (2, "same text  here"),
    (3, "same text here"),
    (3, "another text under a used id"),
    (None, "same texthere"),
    (None, "no id at all"),
    (4, f"start {PASSAGE} end"),
    (5, f"{PASSAGE} other end"),
    (6, "ΑΒΓΣ.ΔΕΖΣ.ΗΘΙΣ"),
    (7, None),
    (8, ""),
    (9, " ".join(f"user{i}@example.org" for i in range(3000))),
]
BENCHMARK = [("i1", "ΑΒΓΣ ΔΕΖΣ ΗΘΙΣ"), ("i2", None), ("i3", "never seen")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(DOCS, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def test_exact_copies(spark, folder):
    groups = defaultdict(list)
    for i, text in DOCS:
        groups[re.sub(r"[ \t-\r]+", "", text or "")].append((-len(text or ""), i is None, i))
    expected = []
    for bare, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        expected += [(i, keep, len(members), i == keep, sha(bare)) for _, _, i in members]
    assert rows(jobs.exact_copies(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected, key=repr)


def test_personal_data(spark, folder):
    got = {r.doc_id: r for r in jobs.personal_data_report(spark, folder).collect()}
    one, text = got[1], DOCS[0][1]
    assert (one.n_email, one.n_ip, one.n_card, one.n_phone) == (1, 1, 1, 1)
    places = [("email", "ann@example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0000")]
    spans = ",".join(f"{kind}:{text.index(value)}:{text.index(value) + len(value)}" for kind, value in places)
    assert one.spans == spans and one.base_sha256 == sha(spans)
    many = ",".join(f"email:{m.start()}:{m.end()}" for m in re.finditer(r"\S+", DOCS[-1][1]))
    assert got[9].n_email == 3000 and got[9].base_sha256 == sha(many)
    assert got[7].spans == got[8].spans == "" and got[7].base_sha256 == sha("")


def test_benchmark_words_that_end_in_a_capital_sigma(spark, folder):
    got = {r.doc_id: r for r in jobs.benchmark_leaks(spark, folder).collect() if r.doc_id}
    assert (got[6].n_words, got[6].n_hit, got[6].n_items, got[6].items_sha256, got[6].contaminated) == (3, 3, 1, sha("i1"), True)
    assert (got[1].n_hit, got[1].items_sha256, got[7].n_words, got[7].contaminated) == (0, sha(""), 0, False)


def test_byte_tokens(spark, folder, ranks):
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    expected = []
    for i, text in DOCS:
        ids = plain.encode_ordinary(text or "")
        expected.append((i, len(ids), sha(b"".join(n.to_bytes(4, "little") for n in ids)), sha(text or "")))
    assert rows(jobs.byte_tokens(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected, key=repr)


def test_near_copies(spark, folder):
    def fingerprint(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxh64_intdigest(" ".join(words[at : at + 4]), 42) for at in range(max(len(words) - 3, 1))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [(i, fingerprint(text)) for i, text in DOCS]
    root = list(range(len(prints)))
    for _ in prints:  # the smallest place that can be reached, one link further each time
        root = [min(root[b] for b, (_, g) in enumerate(prints) if (f ^ g).bit_count() <= 4) for _, f in prints]
    first = {r: min((i for (i, _), s in zip(prints, root) if s == r and i is not None), default=None) for r in root}
    expected = sorted(((i, f"{f:016x}", first[r]) for (i, f), r in zip(prints, root)), key=repr)
    assert rows(jobs.near_copies(spark, folder), "doc_id", "fingerprint", "component_id") == expected


def test_repeated_passages(spark, folder):
    got = {r.doc_id: r for r in jobs.repeated_passages_removed(spark, folder).collect() if r.doc_id}
    assert (got[4].n_words, got[4].n_removed) == (62, 0)
    assert (got[5].n_words, got[5].n_removed, got[5].kept_sha256) == (62, 60, sha("other end"))
    assert (got[7].n_words, got[7].kept_sha256) == (0, sha(""))


def test_search_and_alignment_cover_every_row(spark, folder):
    assert [(r.item_id, r["rank"], r.doc_id) for r in jobs.benchmark_search(spark, folder).collect()] == [("i1", 1, 6)]
    aligned = jobs.aligned_tokens(spark, folder).collect()
    assert len(aligned) == len(DOCS) and {r.groups_sha256 for r in aligned if r.doc_id in (7, 8)} == {""}
