"""Repeated groups of lines, removed from all but their first place.

A group is two lines or more that follow each other, blank lines between them aside. Every group is
covered by its *pairs*: a line, the next one that is not blank, and what is between them. So a line
goes exactly when one of its pairs already stands in an earlier place, however short or long the
block is that was pasted and wherever it starts. Pairs are found by hash and compared byte by byte
with the first of them before they go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.bitmaps import key_filter, passes


def _pairs(rows: DataFrame) -> DataFrame:
    """(id, line, end, pair) of every pair of ``rows`` (id, text): its first and last line and its text."""
    # Columns of their own, so that a text is split once and not once per line. A filter on them, also
    # the one that explode() brings along, would be moved below and split again for every line.
    lines = rows.select("id", F.split("text", "\n", -1).alias("lines"))
    filled = F.filter(F.transform("lines", lambda line, at: F.when(F.trim(line) != "", at)), lambda at: at.isNotNull())
    spans = F.transform("filled", lambda at, k: F.struct(at.alias("line"), F.get("filled", k + 1).alias("end")))
    pair = F.transform(
        F.slice("spans", 1, F.greatest(F.size("spans") - 1, F.lit(0))),
        lambda x: x.withField("pair", F.array_join(F.slice("lines", x["line"] + 1, x["end"] - x["line"] + 1), "\n")),
    )
    placed = lines.withColumn("filled", filled).withColumn("spans", spans)
    return placed.select("id", F.explode_outer(pair).alias("p")).select("id", "p.*").filter("pair is not null")


def repeated_pairs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line, end) of every pair of lines that already stands in an earlier place.

    Places are ordered by id, then line; one that overlaps the first place is not another. Rows
    without an id are left out; rows that repeat an id and its text count once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    pairs = _pairs(rows.filter(F.contains("text", F.lit("\n")))).withColumn("hash", F.xxhash64("pair"))
    several = pairs.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1")
    shared = passes(pairs, [F.col("hash")], key_filter(several.select("hash")), "shared").filter("shared").drop("shared").checkpoint()
    # Equal hashes are not trusted: the group is the text itself. Written out, so that the join deals both
    # sides anew and can split a frequent pair.
    origins = shared.groupBy("hash", "pair").agg(F.min(F.struct("id", "line", "end")).alias("origin")).checkpoint()
    later = (F.col("id") > F.col("origin.id")) | ((F.col("id") == F.col("origin.id")) & (F.col("line") > F.col("origin.end")))
    return shared.join(origins, ["hash", "pair"]).filter(later).select(F.col("id").alias(id_col), "line", "end").distinct()


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_lines, n_removed and the text that is left (empty for null)."""
    gone = (
        repeated_pairs(docs, id_col, text_col)
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.flatten(F.collect_list(F.sequence("line", "end"))).alias("gone"))
    )
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("gone", F.array().cast("array<int>")))
    return (
        docs.select(F.col(id_col).alias("id"), lines.alias("lines"))
        .join(gone, "id", "left")
        .withColumn("kept", kept)
        .select(
            F.col("id").alias(id_col),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
            F.array_join(F.transform("kept", lambda at: F.get("lines", at)), "\n").alias(text_col),
        )
    )
