"""Alignment of two tokenizers against a plain version on whole texts."""

import os
from collections import Counter
from functools import reduce
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from vintage.llm import token_alignment as ta
from vintage.llm.bpe import parse_ranks

TEXTS = [
    "The quick brown fox",
    " leading and  double   spaces ",
    "tabs\tand\nlines \n and\r\n more\x85 next",
    "unbelievably antidisestablishmentarian straße ①ﬁ 日本語のテキスト é é",
    "<|endoftext|> is text, isn't it? 12345 67.8",
    "a▁b has the piece mark",
    "x",
    " ",
    "\n",
    "",
    None,
]


@pytest.fixture(scope="module")
def aligner():
    return ta.Aligner(*ta.read_tokenizers())


@pytest.fixture(scope="module")
def plain():
    """(n_a, n_b, groups, links) of a text, from both tokenizers' own encodings."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_bytes = {i: t for t, i in parse_ranks(ta.read_tokenizers()[0]).items()}
    b_bytes = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()

    def align(text):
        if not text:
            return 0, 0, "", {}
        a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
        if b"".join(map(b_bytes, b)) != (" " + text).encode():
            return 0, 0, "", {}
        ends_a, ends_b = list(accumulate(len(a_bytes[i]) for i in a)), list(accumulate(len(b_bytes(i)) for i in b))
        groups, start = [], 0
        for end in sorted({*ends_a} & {*ends_b}):
            within = lambda ids, ends, start=start, end=end: ",".join(str(i) for i, e in zip(ids, ends) if start < e <= end)
            groups.append(f"{within(a, ends_a)}|{within(b, ends_b)}")
            start = end
        spans = lambda ends: zip([0, *ends], ends)
        links = Counter(
            i << 32 | j for i, (s, e) in zip(a, spans(ends_a)) for j, (t, f) in zip(b, spans(ends_b)) if s < f and t < e
        )
        return len(a), len(b), ";".join(groups), dict(links)

    return align


def as_tuple(groups):
    return (groups.n_a, groups.n_b, groups.text, groups.links) if groups.aligned else (0, 0, "", {})


def test_fragments_join_in_any_order(aligner, plain):
    for text in filter(None, TEXTS):
        whole = " " + text
        for size in (1, 3, 10):
            parts = [aligner.fragment(whole[at : at + size]) for at in range(0, len(whole), size)]
            forwards = reduce(aligner.join, parts)
            backwards = reduce(lambda right, left: aligner.join(left, right), reversed(parts))
            assert as_tuple(aligner.finish(forwards)) == as_tuple(aligner.finish(backwards)) == plain(text)


def test_words_met_again_after_they_were_forgotten(monkeypatch, plain):
    monkeypatch.setattr(ta, "REMEMBERED_WORDS", 6)
    aligner = ta.Aligner(*ta.read_tokenizers())
    # Made-up words: one text has more than are remembered, one word has more links than there is room for.
    texts = ["one two three", "one two four five", "six seven eight nine ten eleven twelve one", "one " + "qzx7-" * 50, "two one two"]
    for text in texts * 2:
        assert as_tuple(aligner.closed(" " + text)) == plain(text)


def test_documents_short_and_long(make_docs, plain):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id"), (50, " ".join(TEXTS[:5]) * 40)]
    for range_chars in (100, 100_000):
        got = ta.align(make_docs(rows), ta.read_tokenizers(), range_chars=range_chars).collect()
        found = sorted(((r.doc_id, r.n_a, r.n_b, r.groups, dict(zip(r.pairs, r.times))) for r in got), key=repr)
        assert found == sorted(((i, *plain(t)) for i, t in rows), key=repr)
    assert ta.align(make_docs([]), ta.read_tokenizers()).count() == 0


@pytest.mark.parametrize("frequent_pairs", [1, 500_000])
def test_link_counts_by_hand(spark, frequent_pairs):
    pair = lambda a, b: a << 32 | b
    # Pair (1, 1) is in three rows, (1, 2) in one, (2, 1) and (2, 2) in one each.
    rows = [
        (1, [pair(1, 1), pair(1, 2)], [2, 1]),
        (2, [pair(1, 1)], [1]),
        (2, [pair(1, 1), pair(2, 1), pair(2, 2)], [1, 5, 1]),
        (None, [], []),
    ]
    aligned = spark.createDataFrame(rows, "doc_id long, pairs array<long>, times array<long>")
    got = ta.with_link_counts(aligned, frequent_pairs)
    expected = [(1, 3, 2, 7), (2, 1, 1, 3), (2, 7, 7, 9), (None, 0, 0, 0)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
