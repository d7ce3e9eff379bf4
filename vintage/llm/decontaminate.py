"""Benchmark passages in documents, found through a positional inverted index.

A *window* is a run of ``width`` consecutive words of a benchmark item (an item with fewer
words is one window). The search goes from rare to certain:

1. count how often every benchmark word occurs in the documents;
2. for each window take the two rarest of its words that do occur, and index only those: one posting
   (word, document, position) per occurrence;
3. shift postings by the word's place in the item. Two rare words of an item that agree on the
   shift point to a phrase; two that nearly agree, to a *proximity* match;
4. read the documents with phrase candidates once more and compare the windows word by word.

Words are compared after lower-casing A-Z; see :func:`words`. The benchmark is broadcast only
while it has at most :data:`BROADCAST_WORDS` words; a larger one is joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from vintage.llm.bitmaps import key_filter, passes

#: What separates words: every ASCII character that is no letter or digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_WORDS = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS, -1), "")


def words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case; none for null."""
    return _split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER))


def _one_case(text: Column) -> Column:
    # A capital sigma becomes one of two small letters, depending on what follows it.
    return F.translate(F.lower(text), "ς", "σ")


def _folded(text: Column) -> Column:
    # Folds the case of all letters, which is faster and never separates equal words: good for
    # finding candidates, which are then compared by words().
    return _split(_one_case(F.coalesce(text, F.lit(""))))


def benchmark_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, item_words) of every item that has words; rows that repeat an item count once."""
    return (
        benchmark.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("item_words"))
        .filter((F.size("item_words") > 0) & F.col("item").isNotNull())
        .distinct()
    )


def rarest_words(docs: DataFrame, items: DataFrame, width: int, small: bool) -> DataFrame:
    """The index terms: (word, item, place, item_size), the two rarest words of every window.

    Words that no document has are passed over: their window can't occur as a phrase, but nearly.
    """
    hint = F.broadcast if small else (lambda side: side)
    placed = items.select(
        "item", "item_words", F.posexplode(F.transform("item_words", _one_case)).alias("place", "word")
    )
    counts = (
        docs.select(F.explode(_folded(F.col("text"))).alias("word"))
        .join(hint(placed.select("word").distinct()), "word", "left_semi")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    ranked = (
        placed.join(hint(counts) if small else counts, "word", "left")
        .groupBy("item", "item_words")
        .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("w"))
    )
    size = F.size("w")
    windows = ranked.select(
        "item",
        size.alias("item_size"),
        F.explode(
            F.transform(F.sequence(F.lit(1), F.greatest(size - width + 1, F.lit(1))), lambda at: F.slice("w", at, width))
        ).alias("window"),
    )
    by_count = F.array_sort(F.transform("window", lambda x: F.struct(x["n"].alias("n"), x["place"].alias("place"), x["word"].alias("word"))))
    return (
        windows.select("item", "item_size", by_count.alias("window"))
        .withColumn("window", F.filter("window", lambda x: x["n"] > 0))
        .filter(F.size("window") >= F.least("item_size", F.lit(2)))
        .select("item", "item_size", F.explode(F.slice("window", 1, 2)).alias("x"))
        .select("x.word", "item", "x.place", "item_size")
        .distinct()
    )


def postings(docs: DataFrame, terms: DataFrame, small: bool) -> DataFrame:
    """Where the index terms occur: (doc, item, item_size, place, shift), shift being the word's
    position in the document less its place in the item."""
    found = docs.select("doc", F.posexplode(_folded(F.col("text"))).alias("position", "word"))
    return found.join(F.broadcast(terms) if small else terms, "word").select(
        "doc", "item", "item_size", "place", (F.col("position") - F.col("place")).alias("shift")
    )


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 13,
    slop: int = 3,
) -> DataFrame:
    """Phrase and proximity matches: (doc, item, kind, positions).

    ``kind`` is ``phrase`` when a whole window of the item occurs in the document; ``positions``
    then lists the document's word positions inside the occurrences. It is ``near`` when only
    two of the item's rare words occur, at most ``slop`` words away from their distance in the
    item; ``positions`` is null. An item has one ``near`` row per document at most, and none
    beside a phrase. Null and empty texts match nothing. Rows without an id are left out; rows
    that repeat an id are searched as one document each.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).filter(F.col("doc").isNotNull())
    items = benchmark_items(benchmark)
    small = (items.agg(F.sum(F.size("item_words"))).first()[0] or 0) <= BROADCAST_WORDS
    terms = rarest_words(docs, items, width, small).checkpoint()

    ordered = W.partitionBy("doc", "item").orderBy("shift", "place")
    gap = F.when(F.col("item_size") == 1, F.lit(0)).otherwise(F.lead("shift").over(ordered) - F.col("shift"))
    pairs = (
        postings(docs, terms, small)
        .withColumn("gap", gap)
        .filter(F.col("gap") <= slop)
        .groupBy("doc", "item", F.when(F.col("gap") == 0, F.col("shift")).alias("shift"))
        .agg(F.first("item_size").alias("item_size"))
        .checkpoint()
    )

    candidates = pairs.filter(F.col("shift").isNotNull())
    read = passes(docs, [F.col("doc")], key_filter(candidates.select("doc")), "wanted").filter("wanted")
    aligned = (
        read.select("doc", words(F.col("text")).alias("doc_words"))
        .join(candidates.select("doc", "item", "shift"), "doc")
        .join(F.broadcast(items) if small else items, "item")
    )
    length = F.least(F.lit(width), F.size("item_words"))
    first, last = F.greatest(F.lit(0), -F.col("shift")), F.size("item_words") - length
    same = F.filter(
        F.sequence(first, last),
        lambda at: F.slice("doc_words", at + F.col("shift") + 1, length) == F.slice("item_words", at + 1, length),
    )
    phrases = (
        aligned.filter(first <= last)
        .select("doc", "item", "shift", length.alias("length"), same.alias("starts"))
        .filter(F.size("starts") > 0)
        .select(
            "doc",
            "item",
            F.array_distinct(
                F.flatten(
                    F.transform("starts", lambda at: F.sequence(at + F.col("shift"), at + F.col("shift") + F.col("length") - 1))
                )
            ).alias("positions"),
        )
        .checkpoint()
    )
    near = (
        pairs.select("doc", "item")
        .distinct()
        .join(phrases.select("doc", "item"), ["doc", "item"], "left_anti")
        .select("doc", "item", F.lit("near").alias("kind"), F.lit(None).cast("array<int>").alias("positions"))
    )
    return phrases.select("doc", "item", F.lit("phrase").alias("kind"), "positions").unionByName(near)


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: int = 20, **options
) -> DataFrame:
    """One row per document: id, n_words, n_hit, items, n_near and contaminated.

    ``n_hit`` counts the words inside benchmark windows, ``items`` lists the items they come from
    (as text, sorted), ``n_near`` counts items matched by proximity only. A document is
    contaminated when at least one word in ``share`` is hit.
    """
    matches = find_matches(docs, benchmark, id_col, text_col, **options)
    hits = (
        matches.select("doc", "item", "kind", F.explode_outer("positions").alias("position"))
        .groupBy("doc")
        .agg(
            F.count_distinct("position").alias("n_hit"),
            F.array_sort(F.collect_set(F.when(F.col("kind") == "phrase", F.col("item").cast("string")))).alias("items"),
            F.count(F.when(F.col("kind") == "near", 1)).alias("n_near"),
        )
    )
    sizes = docs.select(F.col(id_col).alias("doc"), F.size(_folded(F.col(text_col))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return sizes.join(hits, "doc", "left").select(
        F.col("doc").alias(id_col),
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated documents, all columns unchanged; rows without an id stay."""
    gone = contamination(docs, benchmark, id_col, text_col).filter("contaminated").select(F.col(id_col).alias("_gone_id"))
    return docs.join(gone, docs[id_col] == gone["_gone_id"], "left_anti")
