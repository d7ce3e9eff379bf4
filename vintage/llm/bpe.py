"""Byte-level BPE: texts to token ids and back.

Short texts are encoded where they are read. Texts longer than ``part_chars`` are cut into parts
that are dealt out over the cluster and encoded side by side, then put together again. A cut may
only fall where the split pattern always ends a match, whatever precedes it: between a printable
character and the space or line feed after it. Each part therefore reaches up to the first such
place, nothing overlaps, and the ids equal those of the uncut text. What has no such place stays in
one part, however long it is.

Token ids are kept as bytes, four per id, little-endian.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a text is split before merging, for the byte-level vocabularies this module reads.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_CHARS = 100_000
# A printable character, then a space or line feed.
_CUT = re.compile(r"(?<=[^\s\x85])(?=[ \n])")
# The tokenizer's own splitter runs out of stack on white space much longer than this.
_LONG_GAP = re.compile(r"\s{100000}")


def read_ranks(path: str) -> bytes:
    """The content of a rank file (lines of base64 token and rank), read once by the caller.

    It is sent to the tasks with the code, so only the caller needs the file. Such vocabularies
    take about a megabyte.
    """
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})


@lru_cache(maxsize=2)
def _pieces(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(ranks).items()}


def encode_text(text: str, ranks: bytes) -> bytes:
    """The token ids of one text."""
    import numpy as np
    import regex

    tokenizer = _tokenizer(ranks)
    if len(text) > 100_000 and _LONG_GAP.search(text):
        matches = regex.findall(SPLIT_PATTERN, text)
        return np.asarray([i for m in matches for i in tokenizer._encode_single_piece(m)], "<u4").tobytes()
    return tokenizer.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


def cut_text(text: str, part_chars: int) -> list[str]:
    """``text`` in parts of ``part_chars`` characters or more, cut only where tokens always end."""
    parts, start = [], 0
    while len(text) - start > part_chars:
        cut = _CUT.search(text, start + part_chars)
        if cut is None:
            break
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


def decode_ids(token_ids: bytes, ranks: bytes) -> bytes:
    """The raw bytes of one document's token ids."""
    import numpy as np

    return b"".join(map(_pieces(ranks).__getitem__, np.frombuffer(token_ids, "<u4").tolist()))


def encode(
    docs: DataFrame,
    ranks: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_chars: int = PART_CHARS,
    with_decoded: bool = False,
) -> DataFrame:
    """One row per document: id, n_tokens and token_ids (binary).

    ``with_decoded`` adds the bytes that the ids decode to as column decoded. The ids are then
    decoded by the Python workers that made them, which takes half the workers of a later
    :func:`decode`. A null or empty text has no tokens. Rows that repeat an id are encoded each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > part_chars
    results = ["token_ids", "decoded"] if with_decoded else ["token_ids"]

    @F.pandas_udf(", ".join(f"{name} binary" for name in results))
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            columns = {"token_ids": [encode_text(t, ranks) for t in batch]}
            if with_decoded:
                columns["decoded"] = [decode_ids(ids, ranks) for ids in columns["token_ids"]]
            yield pd.DataFrame(columns, dtype=object)
            pa.default_memory_pool().release_unused()  # several workers share an executor's memory

    @F.pandas_udf("array<string>")
    def parts_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: cut_text(t, part_chars))

    whole = rows.filter(~is_long).select("id", encoded("text").alias("result"))
    parts = (
        rows.filter(is_long)
        .select("id", F.xxhash64("text").alias("hash"), F.posexplode(parts_of("text")).alias("part", "text"))
        .repartition("id", "part")
        .select("id", "hash", "part", encoded("text").alias("result"))
    )
    # Rows that repeat an id and its text bring the same parts several times.
    joined = (
        parts.groupBy("id", "hash")
        .agg(
            F.array_sort(
                F.collect_set(F.struct("part", *[F.hex(f"result.{name}").alias(name) for name in results]))
            ).alias("parts"),
            F.count(F.when(F.col("part") == 0, 1)).cast("int").alias("copies"),
        )
        .select(
            "id",
            F.struct(*[F.unhex(F.array_join(f"parts.{name}", "")).alias(name) for name in results]).alias("result"),
            "copies",
        )
        .select("id", F.explode(F.array_repeat("result", F.col("copies"))).alias("result"))
    )
    return (
        whole.unionByName(joined)
        .select("id", "result.*")
        .select(F.col("id").alias(id_col), (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), *results)
    )


def decode(token_ids: Column, ranks: bytes) -> Column:
    """The raw bytes that ``token_ids`` stand for; null for null."""

    @F.pandas_udf("binary")
    def bytes_of(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            yield pd.Series([None if x is None else decode_ids(x, ranks) for x in batch], dtype=object)
            pa.default_memory_pool().release_unused()

    return bytes_of(token_ids)
