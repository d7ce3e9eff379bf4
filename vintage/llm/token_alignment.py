"""Where the tokens of two tokenizers line up.

Both tokenizers cut the same bytes. Offsets where tokens of both end divide a text into *groups*; within a
group, tokens whose byte ranges overlap are *linked*.

Alignment works on *fragments*, the aligned form of a stretch of text that may begin and end anywhere::

    open prefix | closed groups | open suffix

Groups close for certain between a printable character and a space, where tokens of both always end. What
comes before the first such place of a stretch and after the last one stays open, as text. Joining two
fragments closes what is between them, and the order in which neighbours are joined makes no difference. So
the ranges of a very long document are aligned by different tasks and joined as a tree, while a short
document is one fragment. Words return often, so each worker remembers the groups of those it has met.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.bpe import encode_text, parse_ranks

#: Longer documents are cut into ranges of so many characters.
RANGE_CHARS = 100_000
#: Fragments joined by one task in each round of the tree.
FAN_IN = 8
REMEMBERED_WORDS = 200_000
#: At most so many id pairs are broadcast with their counts.
FREQUENT_PAIRS = 500_000
# Between a printable character and a space.
_CUT = re.compile(r"(?<=[^\s\x85])(?= )")
_GROUPS = {
    "aligned": "boolean",
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "groups": "string",
    "pairs": "array<long>",
    "times": "array<long>",
}
_FRAGMENT = {"id": "string", "row": "long", "part": "int", "head": "string", "closed": "boolean", "tail": "string"} | _GROUPS


@dataclass(slots=True)
class Groups:
    """Closed groups: their tokens as text (see :func:`align`), how many tokens and groups there are, and how
    often each pair of ids is linked. A pair is one number, id a * 2**32 + id b."""

    text: str = ""
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    links: dict[int, int] = field(default_factory=dict)
    #: False where the tokens of the two don't stand for the same bytes.
    aligned: bool = True

    def __add__(self, other: Groups) -> Groups:
        links = Counter(self.links)
        links.update(other.links)
        return Groups(
            ";".join(filter(None, (self.text, other.text))),
            self.n_a + other.n_a,
            self.n_b + other.n_b,
            self.n_groups + other.n_groups,
            links,
            self.aligned and other.aligned,
        )


@dataclass
class Fragment:
    """A stretch of text: ``head``, closed groups and ``tail``. Without ``groups`` all of it is open, in ``head``."""

    head: str = ""
    groups: Groups | None = None
    tail: str = ""


class Aligner:
    """Aligns texts of two tokenizers and remembers the groups of words.

    ``ranks`` is the content of a byte-level rank file, ``pieces`` that of a sentence-piece model. A word
    is what lies between two places to cut, so it begins with a space.
    """

    def __init__(self, ranks: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self.ranks = ranks
        self.sizes_a = np.array([len(token) for _, token in sorted((rank, token) for token, rank in parse_ranks(ranks).items())])
        self.model = SentencePieceProcessor(model_proto=pieces)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces that go on after a space can't be aligned word by word")
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
        self.sizes_b = np.array([len(piece) for piece in self.bytes_b])
        self.space = self.model.piece_to_id("▁")
        #: Ids as text with what may follow them: another id of the group, its second side, another group, another word.
        self.n_ids = max(len(self.sizes_a), len(names))
        self.id_texts = [f"{i}{end}" for end in ",|;\n" for i in range(self.n_ids)]
        self._forget()

    def _forget(self) -> None:
        """Words are numbered. The links of word i are those from ``first[i]`` on, in one array for all words."""
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        #: First link, number of links, tokens of either side and groups of each word.
        self.sizes = np.zeros((REMEMBERED_WORDS, 5), np.int64)
        self.links, self.n_links = np.empty(REMEMBERED_WORDS, np.int64), 0

    def _learn(self, words: list[str]) -> bool:
        """Align ``words``, encoded together; False when their tokens don't stand for the same bytes."""
        text = "".join(words)
        a = np.frombuffer(encode_text(text, self.ranks), "<u4").astype(np.int64)
        # The model puts a space before what it is given.
        b = self.model.encode(text[1:]) or [self.space]
        if b"".join(map(self.bytes_b.__getitem__, b)) != text.encode("utf-8", "replace"):
            return False
        b = np.array(b)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        ends_at = np.zeros((2, ends_a[-1] + 1), bool)
        ends_at[0, ends_a] = ends_at[1, ends_b] = True
        # Between two neighbouring ends lies what one token of each has in common, so each such stretch is a link.
        ends = np.flatnonzero(ends_at.any(axis=0))
        ended = ends_at[:, ends]
        both = ended.all(axis=0)
        done = np.cumsum([*ended, both], axis=1)
        links = a[done[0] - ended[0]] << 32 | b[done[1] - ended[1]]
        words_end = np.searchsorted(ends, np.cumsum([len(word.encode("utf-8", "replace")) for word in words]))

        # In the text, the tokens of a group's second side follow those of its first.
        done_a, done_b = done[:2, both]
        follow = np.empty(len(a) + len(b), np.int64)
        in_a, in_b = np.diff(done_a, prepend=0), np.diff(done_b, prepend=0)
        a, b = a.copy(), b.copy()
        a[done_a - 1] += self.n_ids
        b[done_b - 1] += 2 * self.n_ids
        b[done[1, words_end] - 1] += self.n_ids
        follow[np.arange(len(a)) + np.repeat(done_b - in_b, in_a)] = a
        follow[np.arange(len(b)) + np.repeat(done_a, in_b)] = b
        texts = "".join(map(self.id_texts.__getitem__, follow.tolist())).split("\n")

        first, n_links = len(self.known), self.n_links + len(links)
        if first + len(words) > len(self.sizes):
            self.sizes = np.concatenate([self.sizes, np.zeros((len(words), 5), np.int64)])
        if n_links > len(self.links):
            self.links = np.concatenate([self.links[: self.n_links], np.empty(n_links, np.int64)])
        self.links[self.n_links : n_links] = links
        sizes = np.diff(np.stack([words_end + 1, *done[:, words_end]]), prepend=0)
        self.sizes[first : first + len(words)] = np.stack([self.n_links + words_end + 1 - sizes[0], *sizes], axis=1)
        self.n_links = n_links
        self.known.update(zip(words, range(first, first + len(words)), strict=True))
        self.texts += texts[:-1]
        return True

    def closed(self, text: str) -> Groups:
        """The groups of a text that begins with a space and after which tokens of both end."""
        words = _CUT.split(text)
        numbers = list(map(self.known.get, words))
        if None in numbers:
            new = list(dict.fromkeys(word for word, number in zip(words, numbers, strict=True) if number is None))
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self._forget()
                new = list(dict.fromkeys(words))
            if not self._learn(new):
                return Groups(aligned=False)
            numbers = list(map(self.known.__getitem__, words))
        first, n_links, *n = self.sizes[numbers].T
        links = self.links[np.repeat(first - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())]
        pairs, times = np.unique(links, return_counts=True)
        n_a, n_b, n_groups = (int(part.sum()) for part in n)
        return Groups(";".join(map(self.texts.__getitem__, numbers)), n_a, n_b, n_groups, dict(zip(pairs.tolist(), times.tolist(), strict=True)))

    def fragment(self, text: str) -> Fragment:
        """The fragment of any stretch of text."""
        first = _CUT.search(text)
        if first is None:
            return Fragment(text)
        # The last place to cut is where the last word begins.
        last = text.rfind(" ")
        while not _CUT.match(text, last):
            last = text.rfind(" ", 0, last)
        return Fragment(text[: first.start()], self.closed(text[first.start() : last]) if last > first.start() else Groups(), text[last:])

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches; an associative operation."""
        if left.groups is None and right.groups is None:
            return self.fragment(left.head + right.head)
        between = (left.head if left.groups is None else left.tail) + right.head
        if left.groups is not None and right.groups is not None:
            return Fragment(left.head, left.groups + self.closed(between) + right.groups, right.tail)
        some = self.fragment(between)
        if left.groups is None:  # the beginning stays open
            closed = right.groups if some.groups is None else some.groups + self.closed(some.tail) + right.groups
            return Fragment(some.head, closed, right.tail)
        if some.groups is None:
            return Fragment(left.head, left.groups, between)
        return Fragment(left.head, left.groups + self.closed(some.head) + some.groups, some.tail)

    def finish(self, whole: Fragment) -> Groups:
        """The groups of a fragment that is a whole text, beginning with a space."""
        if whole.groups is None:
            return self.closed(whole.head)
        return (self.closed(whole.head) if whole.head else Groups()) + whole.groups + self.closed(whole.tail)


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def read_tokenizers(tokenizer_dir: str | None = None) -> tuple[bytes, bytes]:
    """The two vocabularies in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return contents[0], contents[1]


def _columns(found: list[Groups]) -> dict[str, pa.Array]:
    """The groups of several texts as columns; those of a text that isn't aligned are empty."""
    kept = [g if g.aligned else Groups(aligned=False) for g in found]
    ends = pa.array(np.concatenate(([0], np.cumsum([len(g.links) for g in kept]))), pa.int32())
    lists = [np.fromiter((x for g in kept for x in part(g.links)), np.int64, ends[-1].as_py()) for part in (dict.keys, dict.values)]
    return {
        "aligned": pa.array([g.aligned for g in kept], pa.bool_()),
        "n_a": pa.array([g.n_a for g in kept], pa.int64()),
        "n_b": pa.array([g.n_b for g in kept], pa.int64()),
        "n_groups": pa.array([g.n_groups for g in kept], pa.int64()),
        "groups": pa.array([g.text for g in kept], pa.string()),
        "pairs": pa.ListArray.from_arrays(ends, lists[0]),
        "times": pa.ListArray.from_arrays(ends, lists[1]),
    }


def _fragment_rows(keys: dict[str, list], found: list[Fragment]) -> pa.RecordBatch:
    columns = {
        "id": pa.array(keys["id"], pa.string()),
        "row": pa.array(keys["row"], pa.int64()),
        "part": pa.array(keys["part"], pa.int32()),
        "head": pa.array([f.head for f in found], pa.string()),
        "closed": pa.array([f.groups is not None for f in found], pa.bool_()),
        "tail": pa.array([f.tail for f in found], pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns | _columns([f.groups or Groups() for f in found]))


def _fragment(row: dict) -> Fragment:
    """The fragment that a row of :func:`_fragment_rows` holds."""
    links = dict(zip(row["pairs"], row["times"], strict=True))
    groups = Groups(row["groups"], row["n_a"], row["n_b"], row["n_groups"], links, row["aligned"])
    return Fragment(row["head"], groups if row["closed"] else None, row["tail"])


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _align_long(rows: DataFrame, tokenizers: tuple[bytes, bytes], range_chars: int) -> DataFrame:
    """The groups of very long texts (id, text), whose ranges are aligned side by side and joined as a tree."""

    @F.pandas_udf("array<string>")
    def ranges(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [t[at : at + range_chars] for at in range(0, len(t), range_chars)])

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers)
        for batch in batches:
            keys = batch.to_pydict()
            yield _fragment_rows(keys, [aligner.fragment(text) for text in keys["text"]])

    def joined(table: pa.Table) -> pa.Table:
        aligner, whole = _aligner(*tokenizers), None
        rows = sorted(table.to_pylist(), key=lambda row: row["part"])
        for row in rows:
            whole = _fragment(row) if whole is None else aligner.join(whole, _fragment(row))
        keys = {"id": [rows[0]["id"]], "row": [rows[0]["row"]], "part": [rows[0]["part"] // FAN_IN]}
        return pa.Table.from_batches([_fragment_rows(keys, [whole])])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers)
        for batch in batches:
            found = _columns([aligner.finish(_fragment(row)) for row in batch.to_pylist()])
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), **found})

    parts = (
        rows.select(F.col("id").cast("string").alias("id"), F.monotonically_increasing_id().alias("row"), ranges("text").alias("ranges"))
        .select("id", "row", F.posexplode("ranges").alias("part", "text"))
        .repartition("row", "part")
        .mapInArrow(fragments, _schema(_FRAGMENT))
        .checkpoint()
    )
    while parts.filter("part > 0").limit(1).count():
        parts = parts.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(joined, _schema(_FRAGMENT)).checkpoint()
    return parts.mapInArrow(finished, _schema({"id": "string"} | _GROUPS))


def align(
    docs: DataFrame,
    tokenizers: tuple[bytes, bytes],
    id_col: str = "doc_id",
    text_col: str = "text",
    range_chars: int = RANGE_CHARS,
) -> DataFrame:
    """One row per document: id, aligned, n_a, n_b, n_groups, groups, pairs and times.

    Both tokenizers encode the text with a space before it. ``groups`` is text such as ``a1,a2|b1;a3|b2,b3``:
    the ids of either side in order. ``pairs`` lists the linked id pairs, each once as the number
    ``a * 2**32 + b``, and ``times`` how many links each has. Null and empty texts, and those whose tokens don't
    stand for the same bytes in both, are not ``aligned``; they have no tokens. Rows that repeat an id are
    aligned each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > range_chars
    kind = rows.schema["id"].dataType

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*tokenizers)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column("text").to_pylist()
                found = [aligner.closed(f" {text}") if text else Groups(aligned=False) for text in texts]
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), **_columns(found)})

    short = rows.filter(~is_long).mapInArrow(whole, _schema({"id": kind.simpleString()} | _GROUPS))
    long = _align_long(rows.filter(is_long).withColumn("text", F.concat(F.lit(" "), "text")), tokenizers, range_chars)
    return short.unionByName(long.withColumn("id", F.col("id").cast(kind))).withColumnRenamed("id", id_col)


def with_link_counts(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of ``pairs`` and ``times``.

    A pair's count is the number of rows that hold it. ``n_links`` counts a row's links, ``n_best`` those whose
    pair has the highest count of its id a, ties included, and ``count_sum`` adds up the counts of all links.

    Most links belong to few pairs. Those that hold more than a ``frequent_pairs``-th of all counts are at most
    that many, and are broadcast; only links of rare pairs are shuffled.
    """
    rows = aligned.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("_row", "x.pairs", "x.times")
    counts = links.groupBy("pairs").agg(F.count("*").alias("n")).withColumn("a", F.shiftright("pairs", 32))
    counts = counts.checkpoint()
    # One row per token of the first vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("highest")))
    counts = counts.join(highest, "a").select("pairs", "n", (F.col("n") == F.col("highest")).alias("best"))
    least = (counts.agg(F.sum("n")).first()[0] or 0) // frequent_pairs + 1
    known = links.join(F.broadcast(counts.filter(F.col("n") >= least)), "pairs", "left")
    rare = known.filter("n is null").select("_row", "pairs", "times").join(counts.filter(F.col("n") < least), "pairs")
    sums = (
        known.filter("n is not null")
        .unionByName(rare)
        .groupBy("_row")
        .agg(
            F.sum("times").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("n")).alias("count_sum"),
        )
    )
    filled = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    return rows.join(sums, "_row", "left").select(*kept, *filled)
