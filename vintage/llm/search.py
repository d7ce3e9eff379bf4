"""Ranked lexical search with the Best Position Algorithm.

Documents are ranked by a BM25-like score in whole numbers. A term t that ``df`` of N documents hold weighs
``w = floor(1000 ln((2N + 2) / (2 df + 1)))``. In a document of n terms that holds it tf times it adds
``w * (10**9 tf div (1000 tf + 8 m))``, where ``m = 25 + (75 n N div L)`` and L counts all terms of the corpus.

Every task indexes its documents in *segments* of bounded size. A segment keeps two views of its postings: an
impact list per term, best documents first, and the terms of each document. For a query, the lists are read
from the top. Each document met there is looked up in all lists at once, which marks its place in every
one of them. The *best position* of a list is where its unbroken run of marked places ends, so no unmarked
document can add more there than the next place does. Once these bounds add up to strictly less than the
k-th score, the rest of the segment is skipped; no tie can be lost. A task carries its k-th scores along, so
later segments stop sooner.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Queries are searched in blocks with about so many different terms, each block in one pass.
BLOCK_TERMS = 50_000
#: Postings in one segment of the index.
SEGMENT_POSTINGS = 1_000_000
_FIRST_STEP = 32
# Lower-cases A-Z and blanks every other ASCII character that is no letter or digit.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """The terms of ``text`` in UTF-8: runs of ASCII letters and digits (A-Z lower-cased) and of all other
    characters beyond ASCII. None for null."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _blocks(queries: Iterator, block_terms: int) -> Iterator[list[tuple[object, Counter]]]:
    """(query id, terms) in lists that have about ``block_terms`` different terms each."""
    block, known = [], set()
    for row in queries:
        counted = Counter(terms(row["text"]))
        if counted:
            block.append((row["query"], counted))
            known.update(counted)
        if len(known) >= block_terms:
            yield block
            block, known = [], set()
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc, n_terms, terms, counts) per row of ``docs`` (doc, text) that has a term.

    ``n_terms`` counts all terms. ``terms`` lists those in ``vocabulary`` by number, ``counts`` how often
    each occurs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, ends = [], [], [0]
            for text in batch.column("text"):
                words = terms(text.as_py())
                numbers = [n for n in map(vocabulary.get, words) if n is not None]
                sizes.append(len(words))
                found.append(np.unique(np.array(numbers, np.int32), return_counts=True))
                ends.append(ends[-1] + len(found[-1][0]))
            if not found:
                continue
            numbers, counts = (np.concatenate(column).astype(np.int32) for column in zip(*found, strict=True))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)) for values in (numbers, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), *lists], names=["doc", "n_terms", "terms", "counts"]
            )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc {kind}, n_terms long, terms array<int>, counts array<int>").filter("n_terms > 0")


class Segment:
    """Some documents' postings, by document and by impact.

    ``doc``, ``term`` and ``impact`` have one element per posting, documents in ascending order; documents
    are numbered from 0 in the order in which ties are broken.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        self.term, self.impact = term, impact
        self.first = np.searchsorted(doc, np.arange(n_docs + 1))
        order = np.lexsort((-impact, term))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.listed_doc, self.listed_impact = doc[order], impact[order]
        self.list_first = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.weight = np.zeros(n_terms, np.int64)

    def _look_up(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The scores of ``docs`` and the places of their postings in the lists of the query."""
        sizes = self.first[docs + 1] - self.first[docs]
        starts = np.cumsum(sizes) - sizes
        postings = np.repeat(self.first[docs] - starts, sizes) + np.arange(sizes.sum())
        weights = self.weight[self.term[postings]]
        return np.add.reduceat(weights * self.impact[postings], starts), self.place[postings[weights > 0]]

    def search(self, query: np.ndarray, weights: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``k`` best for the terms ``query``, best first.

        Only documents that score above 0 and at least ``floor`` are sure to be found.
        """
        some = (weights > 0) & (self.list_first[query + 1] > self.list_first[query])
        query, weights = query[some], weights[some]
        self.weight[query] = weights
        at, end = self.list_first[query], self.list_first[query + 1]
        met = np.zeros(len(self.first) - 1, bool)
        marked = np.zeros(len(self.place) + 1, bool)  # one more, which stays unmarked
        best_docs, best_scores, step = np.empty(0, np.int64), np.empty(0, np.int64), _FIRST_STEP
        while len(query):
            sizes = np.minimum(end - at, step)
            read = np.repeat(at - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            docs = np.unique(self.listed_doc[read])
            docs = docs[~met[docs]]
            met[docs] = True
            scores, places = self._look_up(docs)
            marked[places] = True
            best_docs, best_scores = np.concatenate((best_docs, docs)), np.concatenate((best_scores, scores))
            top = np.lexsort((best_docs, -best_scores))[:k]
            best_docs, best_scores = best_docs[top], best_scores[top]
            # The unbroken runs go on past what was read, as look-ups mark places anywhere.
            at = np.array([_run_end(marked, a, e) for a, e in zip((at + sizes).tolist(), end.tolist(), strict=True)], np.int64)
            left = at < end
            query, weights, at, end = query[left], weights[left], at[left], end[left]
            kth = int(best_scores[-1]) if len(best_scores) == k else 0
            if int((weights * self.listed_impact[at]).sum()) < max(kth, floor):
                break
            step *= 2
        self.weight[:] = 0
        return best_docs, best_scores


def _run_end(marked: np.ndarray, at: int, end: int) -> int:
    """The first unmarked place from ``at`` on, at most ``end``."""
    step = 64
    while at < end:
        chunk = marked[at : min(at + step, end)]
        gap = int(chunk.argmin())
        if not chunk[gap]:
            return at + gap
        at, step = at + len(chunk), step * 4
    return end


def _impacts(counts: np.ndarray, n_terms: np.ndarray, n_docs: int, n_all: int) -> np.ndarray:
    m = 25 + 75 * n_terms * n_docs // n_all
    return 1_000_000_000 * counts // (1000 * counts + 8 * m)


def _segments(batches: Iterator[pa.RecordBatch], postings: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of about ``postings`` postings."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            held.append(part)
            size += len(part.column("terms").flatten())
            if size >= postings:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def _best_documents(counted: DataFrame, block: list, vocabulary: dict[bytes, int], k: int, segment_postings: int) -> DataFrame:
    """(query, doc, score): at least the ``k`` best documents of each query of ``block``, by its number."""
    n_docs, n_all = counted.agg(F.count("*"), F.sum("n_terms")).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        df[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    queries = []
    for _, counted_terms in block:
        numbers = np.array([vocabulary[t] for t in counted_terms], np.int64)
        queries.append((numbers, weight[numbers] * np.array(list(counted_terms.values()), np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kth = [[0] * k for _ in queries]  # the best scores so far of each query, in ascending order
        for rows in _segments(batches, segment_postings):
            ids = rows.column("doc").to_pandas()
            # Documents are numbered by id, those without one last.
            rows = rows.take(pa.array(ids.argsort(kind="stable") if ids.notna().all() else ids.sort_values(kind="stable").index))
            terms_of = rows.column("terms").combine_chunks()
            sizes = np.diff(terms_of.offsets.to_numpy())
            counts = rows.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            impact = _impacts(counts, np.repeat(rows.column("n_terms").to_numpy(), sizes), n_docs, n_all)
            doc = np.repeat(np.arange(len(sizes)), sizes)
            segment = Segment(doc, terms_of.flatten().to_numpy(), impact, len(sizes), len(vocabulary))
            found = []
            for number, (numbers, weights) in enumerate(queries):
                docs, scores = segment.search(numbers, weights, k, kth[number][0])
                good = scores >= max(kth[number][0], 1)
                found.append((np.full(good.sum(), number), docs[good], scores[good]))
                kth[number] = sorted([*kth[number], *scores.tolist()])[-k:]
            query, docs, scores = (np.concatenate(column) for column in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), rows.column("doc").take(pa.array(docs)).combine_chunks(), pa.array(scores)],
                names=["query", "doc", "score"],
            )

    kind = counted.schema["doc"].dataType.simpleString()
    return counted.mapInArrow(search, f"query long, doc {kind}, score long")


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_col: str = "item_id",
    query_text_col: str = "text",
    block_terms: int = BLOCK_TERMS,
    segment_postings: int = SEGMENT_POSTINGS,
) -> DataFrame:
    """The ``k`` best documents of every query: (query id, rank from 1, document id, score).

    Only scores above 0 count; equal ones rank by ascending id, documents without an id last. Null texts have
    no terms. Queries that repeat an id and its text are searched once; those that share only the id, each
    for itself. Documents that repeat an id are ranked each.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text")).distinct()
    kind = asked.schema["query"].dataType
    spark, results = docs.sparkSession, None
    for block in _blocks(asked.toLocalIterator(), block_terms):
        vocabulary = {term: n for n, term in enumerate(dict.fromkeys(t for _, counted in block for t in counted))}
        counted = term_counts(rows, vocabulary).checkpoint()
        best = _best_documents(counted, block, vocabulary, k, segment_postings)
        order = W.partitionBy("query").orderBy(F.desc("score"), F.col("doc").asc_nulls_last())
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = spark.createDataFrame([(n, query) for n, (query, _) in enumerate(block)], f"query long, id {kind.simpleString()}")
        found = ranked.join(F.broadcast(names), "query").select(F.col("id").alias(query_col), "rank", F.col("doc").alias(id_col), "score")
        results = found if results is None else results.unionByName(found)
    if results is None:
        return rows.limit(0).select(
            F.lit(None).cast(kind).alias(query_col), F.lit(0).alias("rank"), F.col("doc").alias(id_col), F.lit(0).cast("long").alias("score")
        )
    return results
