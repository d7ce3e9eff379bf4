"""Quality, personal data, benchmark leaks, page texts and tokens. All texts are made up."""

import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from vintage.llm import bpe, decontaminate, personal_data, quality, token_counts, web_text


def test_quality_separates_held_out_texts(make_docs, spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(300)]

    def text(good):
        chosen = rng.choices(words, k=rng.randint(30, 200))
        return " ".join(chosen) + "." if good else " | ".join(w.upper() + "!!" for w in chosen)

    rows = [(i, text(i % 3 > 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(700, None), (None, 1)], "doc_id long, quality int")
    model = quality.train(make_docs(rows), labels)
    docs = make_docs([*rows[400:], (900, None), (901, ""), (902, "word " * 50_000)])
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[900] == scores[901]
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)) >= 190
    unknown = quality.train(make_docs([]), labels.limit(0))
    assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), unknown)).collect()} == {1.0}


# Made-up addresses and numbers; the card numbers are the usual test numbers.
PERSONAL = [
    (1, "a@b.c_d@e.f x@y@z.w 1.2.3.4.5.6.7.8 300.1.1.1 0255.1.01.1"),
    (2, None),
    (3, ""),
    (4, "é😀 a.b@c.d, +1 (555) 123-4567; 4111 1111 1111 1111, 4111111111111112"),
    (5, "a." * 30_000 + "@x"),
    (6, "+12 +123456789012345678 +1 555 0100 99"),
    (6, "+12 +123456789012345678 +1 555 0100 99"),
]
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "card":
        luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")), "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_spans(make_docs):
    got = personal_data.find_personal_data(make_docs(PERSONAL)).collect()
    want = {i: [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, t or "") if valid(k, m[0])] for i, t in PERSONAL}
    assert len(got) == len(PERSONAL)
    assert all([(s.kind, s.start, s.end) for s in r.spans] == want[r.doc_id] for r in got)
    assert personal_data.find_personal_data(make_docs([])).count() == 0


def test_terms_that_occur_beside_one_address_only_are_sanitised(make_docs):
    rng = random.Random(2)
    word = lambda: rng.choice(["green", "table", "walks", "seven", "under", "light", "often"]) + str(rng.randint(0, 9))
    rows = [(i, f"{word()} {word()} zorbak {word()} ann@example.org {word()} {word()}") for i in range(12)]
    rows += [(i, " ".join(word() for _ in range(30))) for i in range(12, 300)]
    rows += [(500, "Nobody but Zorbak was there"), *((i, "quibble same copy bob@example.org every time") for i in range(600, 640))]
    got = {r.doc_id: r.text for r in personal_data.sanitise(make_docs(rows)).collect()}
    assert got[500] == "Nobody but  was there"
    assert got[600] == "quibble same copy [EMAIL] every time"
    assert got[20] == rows[20][1]


def test_terms_in_a_fixed_phrase_are_sanitised(make_docs):
    # Made-up names and addresses.
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randint(0, 3000)}" for _ in range(n)]
    rows = [(i, " ".join([*text(40), "Contact Zorbak at ann@example.org for details", *text(40)])) for i in range(30)]
    base = [*text(100), "quibble bob@example.org", *text(100)]
    for i in range(100, 200):  # near copies: each has one word of its own
        at = rng.randrange(100)
        rows.append((i, " ".join([*base[:at], f"own{i}", *base[at + 1 :]])))
    rows += [(i, " ".join(["contact at for details", *text(60)])) for i in range(300, 700)]
    got = {r.doc_id: r.text for r in personal_data.sanitise(make_docs(rows)).collect()}
    assert all("Contact  at [EMAIL] for details" in got[i] for i in range(30))
    assert all("quibble [EMAIL]" in got[i] for i in range(100, 200))


def test_benchmark_leaks(make_docs, spark):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices([f"t{i}" for i in range(900)], k=n))
    items = [text(40), text(15), "Short item", None, "", "the the the the the the the the the the the the the the the", text(13)]
    cut = items[0].split()
    rows = [
        (1, "pre " + items[0].upper() + ", post"), (2, text(3000) + " " + items[1]), (3, " ".join(cut[25:]) + " " + text(10)), (4, " ".join(cut[:12])),
        (5, "a short ITEM!"), (6, None), (7, "the " * 40), (8, text(400) + " short-item"), (9, " ".join([*cut[:20], "odd", *cut[20:]])), (10, "É t1"), (10, "É t1"),
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    got = decontaminate.contamination(make_docs(rows), benchmark).collect()
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, t in rows:
        words, hit, found = split(t), set(), set()
        for item, item_words in ((k, split(x)) for k, x in enumerate(items)):
            n = min(13, len(item_words))
            windows = {tuple(item_words[a : a + n]) for a in range(len(item_words) - n + 1)} if n else set()
            for a in range(len(words) - n + 1):
                if tuple(words[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found.add(str(item))
        want[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == want[r.doc_id], r
    near = decontaminate.find_matches(make_docs([(1, " ".join([*cut[:7], "odd", *cut[7:12]]))]), benchmark).collect()
    assert {(r["item"], r["kind"]) for r in near} <= {(0, "near")}
    short = items[6].split()
    near = decontaminate.find_matches(make_docs([(1, " ".join([*short[:6], "changed", *short[7:]]))]), benchmark.filter("item_id = 6")).collect()
    assert [(r["item"], r["kind"]) for r in near] == [(6, "near")]
    assert decontaminate.contamination(make_docs([]), benchmark).count() == 0
    assert not any(r.contaminated for r in decontaminate.contamination(make_docs(rows), benchmark.limit(0)).collect())


TEXTS = ["Hello  world's 123\n\n x", "", None, "é" * 50 + " 日本語 😀 ok", "a b\n" * 400, " " * 3000 + "x", "y" * 2000, "<|endoftext|>"]


def test_encoding_round_trip(make_docs, ranks):
    rows = [*enumerate(TEXTS), (4, TEXTS[4])]
    reference = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    for part_chars in (100, 100_000):
        encoded = bpe.encode(make_docs(rows), ranks, part_chars=part_chars, with_decoded=True)
        got = encoded.select("*", bpe.decode(F.col("token_ids"), ranks).alias("bytes")).collect()
        assert len(got) == len(rows)
        for r in got:
            text = TEXTS[r.doc_id] or ""
            ids = [int.from_bytes(r.token_ids[k : k + 4], "little") for k in range(0, len(r.token_ids), 4)]
            assert ids == reference.encode_ordinary(text) and r.n_tokens == len(ids) and bytes(r.bytes) == bytes(r.decoded) == text.encode()
    gap = " " * 1_500_000 + "x"
    assert len(bpe.encode_text(gap, ranks)) > 4
    assert bpe.encode(make_docs([]), ranks).count() == 0
    assert bpe.encode(make_docs(rows), ranks).columns == ["doc_id", "n_tokens", "token_ids"]


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(1)
    for _ in range(40):
        vocabulary = {bytes(rng.choices(b"abc ", k=rng.randint(1, 6))) for _ in range(12)}
        counter = token_counts.PieceCounter(vocabulary)
        for _ in range(40):
            rest = word = bytes(rng.choices(b"abcd ", k=rng.randint(0, 14)))
            n = 0
            while rest:
                rest = rest[max((k for k in range(1, len(rest) + 1) if rest[:k] in vocabulary), default=1) :]
                n += 1
            assert counter.count(word) == n


def test_piece_count_column(make_docs, ranks):
    got = make_docs(enumerate(TEXTS)).select("doc_id", token_counts.count_pieces(F.col("text"), ranks).alias("n")).collect()
    assert {r.doc_id: r.n for r in got}[1] == 0 and {r.doc_id: r.n for r in got}[2] == 0 and all(r.n > 0 for r in got if r.doc_id > 2)


LONG = "A sentence of the article that goes on for a while, with commas and more words. " * 3


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<p>&lt;b&gt; &amp;\n  more", "<b> & more"),
        (f"<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p><b>{LONG}<br><p>Sh.</article><footer>(c)</footer>", f"Title\n\n{LONG.strip()}\n\nSh."),
        (
            f"<div id=top class='site-menu'><a>x</a></div><div class=c1><h2>T</h2><p>{LONG}</p><script>var a='</p>'</script><p>{LONG}</p>"
            f"<form><p>Mail</p></form></div><div class='comments'><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><aside>{LONG}</aside>",
            f"T\n\n{LONG.strip()}\n\n{LONG.strip()}",
        ),
        *(
            (f"<div class='ad'>Buy</div>{start}<h1>T</h1><p>{LONG}</p><div class='sidebar'><p>Side</p></div><p>{LONG}</p>{end}", f"T\n\n{LONG.strip()}\n\n{LONG.strip()}")
            for start, end in [
                ("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='site has-sidebar'><article>", "</article></div>"),
                ("<div class='elementor-widget'><div>", "</div></div>"), ("<form id=f>", "</form>"), ("<div class='post comments-open'>", "</div>"),
            ]
        ),
        (f"<div class='ad'>{LONG}</div><article><h1>T</h1><p>Short.</p></article>", "T\n\nShort."),
        (f"<body><article><h1>T</h1><p>{LONG}</p><p>{LONG}</p></article><p>{LONG}</p><p>(c)</p></body>", "\n\n".join(["T", *[LONG.strip()] * 3])),
        ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
        ("a < b <3 <!-- no --> c </x> <p title='>'>d", "a < b <3 c\n\nd"),
    ],
)
def test_main_text(page, text):
    assert web_text.main_text(page) == text
