"""Exact copies by progressive refinement.

Documents are first grouped by the length and a hash of the beginning of their normalised text
(both come out of one scan). Only documents whose group has company get their whole content
hashed; the others are unique already. No text is shuffled: rows that travel hold an id,
lengths and a hash.

Two texts are copies when they are equal after removing every ASCII white-space character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.llm.bitmaps import key_filter, passes

PREFIX_CHARS = 256


def without_spaces(text: Column) -> Column:
    """``text`` without its ASCII white space; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_hash: bool = False) -> DataFrame:
    """One row per document: id, keep_id, group_size and kept.

    Of equal texts the one with the most characters before normalisation stays, then the one
    with the smallest id; ``keep_id`` names it for the whole group. Null and blank texts are
    equal to each other. A row without an id can stay only if all its copies lack one too. Rows
    that repeat an id are members of their group each, and share their fate. ``with_hash`` adds the SHA-256 of
    the normalised text as ``text_hash`` (binary), which then has to be computed for texts without copies too.
    """
    bare = without_spaces(F.col(text_col))
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
        F.length(bare).alias("bare_chars"),
        F.xxhash64(F.substring(bare, 1, PREFIX_CHARS)).alias("start_hash"),
        bare.alias("bare"),
    )
    crowded = sized.groupBy("bare_chars", "start_hash").count().filter("count > 1")
    refined = passes(
        sized, [F.col("bare_chars"), F.col("start_hash")], key_filter(crowded.drop("count")), "crowded"
    ).select(
        "id", "chars", "bare_chars", "crowded", F.when(F.col("crowded") | F.lit(with_hash), F.unhex(F.sha2("bare", 256))).alias("hash")
    )
    refined = refined.checkpoint()

    hashed = refined.filter("crowded")
    best = F.min_by("id", F.struct(-F.col("chars"), F.col("id").isNull(), "id"))
    groups = hashed.groupBy("hash").agg(
        best.alias("keep_id"), F.count("*").alias("group_size"), F.first("bare_chars").alias("bare_chars")
    )
    # The length is a second join key so that both sides are dealt anew, and adaptive execution
    # can split the members of a text that makes up much of the table.
    members = hashed.join(groups, ["hash", "bare_chars"]).select("id", "keep_id", "group_size", "hash")
    alone = refined.filter("not crowded").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "hash"
    )
    return members.unionByName(alone).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *[F.col("hash").alias("text_hash")] * with_hash,
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of copies, all columns unchanged.

    Rows without an id are never dropped, as nothing names them.
    """
    gone = mark_copies(docs, id_col, text_col).filter(~F.col("kept")).select(F.col(id_col).alias("_gone_id"))
    return docs.join(gone, docs[id_col] == gone["_gone_id"], "left_anti")
