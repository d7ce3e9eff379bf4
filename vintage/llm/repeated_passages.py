"""Passages that repeat across documents, removed from all but the first document.

A *window* is a run of ``width`` consecutive words. A word goes when it lies in a window that also
occurs in a document with a smaller id. Comparing all windows of a corpus would move several
times its text, so the search narrows down:

1. Each window is filed under its *anchor*, the run of ``ANCHOR_WORDS`` words in it with the
   smallest hash. Equal windows have equal anchors. Neighbouring windows mostly share theirs and
   form one *stretch*, the unit that is compared: about one row per twenty words.
2. If a stretch occurs in an earlier document, all its windows do.
3. What is left are stretches in the first document that has them. Their windows are compared one
   by one, but only where other stretches have the same anchor.

Everything is compared by 64-bit hashes of word sequences together with the anchor's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.llm.bitmaps import key_filter, passes

WIDTH = 50
ANCHOR_WORDS = 10
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` elements: a polynomial modulo 2**64, then mixed."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(inverse, len(hashes)), dtype=np.uint64)))
    return _mixed((sums[width:] - sums[:-width]) * _powers(_BASE, len(hashes) - width + 1))


def stretches(text: str, width: int = WIDTH) -> tuple[np.ndarray, ...] | None:
    """The stretches of a text: anchor hash, stretch hash, first window and number of windows, and
    the hashes of all windows. None for a text with fewer words than a window."""
    from xxhash import xxh3_64_intdigest

    words = text.encode("utf-8", "replace").split()
    if len(words) < width:
        return None
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    short = min(ANCHOR_WORDS, width)
    runs, windows = _rolling(hashes, short), _rolling(hashes, width)
    span = width - short + 1
    anchor = np.empty(len(windows), np.int64)
    for at in range(0, len(windows), 1 << 15):
        view = np.lib.stride_tricks.sliding_window_view(runs[at : at + (1 << 15) + span - 1], span)
        anchor[at : at + len(view)] = view.argmin(axis=1) + np.arange(at, at + len(view))
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    count = np.diff(np.append(first, len(windows)))
    whole = _mixed(windows[first] ^ _mixed(windows[first + count - 1] + count.astype(np.uint64)))
    return runs[anchor[first]].view(np.int64), whole.view(np.int64), first, count, windows.view(np.int64)


def stretch_rows(docs: DataFrame, width: int, with_windows: bool = False) -> DataFrame:
    """The stretches of ``docs`` (doc, text): doc, anchor, stretch, first, count and, on demand, the
    hashes of their windows."""
    from pyspark.sql.pandas.types import to_arrow_type

    kind = docs.schema["doc"].dataType
    arrow_kind = to_arrow_type(kind)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc"), []
            for at, text in enumerate(batch.column("text")):
                if one := stretches(text.as_py(), width):
                    found.append((np.full(len(one[0]), at), *one))
            if not found:
                continue
            at, anchor, stretch, first, count, windows = (np.concatenate(column) for column in zip(*found, strict=True))
            columns = {
                "doc": ids.take(pa.array(at)).cast(arrow_kind),
                "anchor": pa.array(anchor),
                "stretch": pa.array(stretch),
                "first": pa.array(first.astype(np.int32)),
                "count": pa.array(count.astype(np.int32)),
            }
            if with_windows:
                ends = np.concatenate(([0], np.cumsum(count))).astype(np.int32)
                columns["windows"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(windows))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc {kind.simpleString()}, anchor long, stretch long, first int, count int"
    return docs.mapInArrow(rows, schema + ", windows array<long>" * with_windows)


def repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc, first, count): runs of windows in ``docs`` (doc, text) that an earlier document has too."""
    rows = stretch_rows(docs, width).checkpoint()
    shared_anchors = rows.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a < b")
    rows = passes(rows, [F.col("anchor")], key_filter(shared_anchors.select("anchor")), "shared").filter("shared").drop("shared")

    earliest = rows.groupBy("anchor", "stretch").agg(F.min("doc").alias("first_doc")).checkpoint()
    later = rows.join(earliest, ["anchor", "stretch"]).filter("doc > first_doc").select("doc", "first", "count")

    # Written out, so that the join deals both sides anew and can split a frequent anchor.
    varied = earliest.groupBy("anchor").count().filter("count > 1").select("anchor").checkpoint()
    holders = earliest.join(varied, "anchor").select(F.col("first_doc").alias("doc"), "anchor", "stretch").checkpoint()
    read = passes(docs, [F.col("doc")], key_filter(holders.select("doc")), "holds").filter("holds").select("doc", "text")
    key = ["doc", "anchor", "stretch"]
    windows = (
        passes(stretch_rows(read, width, with_windows=True), [F.col(c) for c in key], key_filter(holders.select(*key)), "wanted")
        .filter("wanted")
        .select("doc", "anchor", "first", F.posexplode("windows").alias("step", "window"))
        .select("doc", "anchor", "window", (F.col("first") + F.col("step")).alias("first"))
        .checkpoint()
    )
    origins = windows.groupBy("anchor", "window").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a < b").checkpoint()
    single = windows.join(origins, ["anchor", "window"]).filter("doc > a").select("doc", "first", F.lit(1).alias("count"))
    return later.unionByName(single)


def _without(text: Column, runs: Column, width: int) -> Column:
    """A struct of n_words, n_removed and text: ``text`` without the words under ``runs`` of windows."""

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(texts: pd.Series, firsts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        out = []
        for text, first, count in zip(texts, firsts, counts, strict=True):
            words = text.encode("utf-8", "replace").split()
            edges = np.zeros(len(words) + 1, np.int64)
            if first is not None and len(first):
                np.add.at(edges, first, 1)
                np.add.at(edges, np.asarray(first) + np.asarray(count) + width - 1, -1)
            stays = np.cumsum(edges[:-1]) == 0
            kept = b" ".join(w for w, stay in zip(words, stays.tolist(), strict=True) if stay)
            out.append((len(words), len(words) - int(stays.sum()), kept.decode("utf-8")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "text"])

    return cut(text, runs["first"], runs["count"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """One row per document: id, n_words, n_removed and the text that is left.

    Words are what ASCII white space separates, and those kept are joined by one space. A
    passage within one document, or in texts shorter than ``width`` words, is no repeat. Ids
    are expected to be unique: rows that share an id lose the words that either of them repeats.
    Rows without an id lose nothing.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    runs = (
        repeated_windows(rows.filter(F.col("doc").isNotNull()), width)
        .groupBy("doc")
        .agg(F.collect_set(F.struct("first", "count")).alias("runs"))
        .checkpoint()
    )
    split = passes(rows, [F.col("doc")], key_filter(runs.select("doc")), "repeats")
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+", -1), "")
    whole = split.filter(~F.col("repeats")).select(
        "doc", F.size(words).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.array_join(words, " ").alias("text")
    )
    cut = (
        split.filter("repeats")
        .join(runs, "doc", "left")
        .select("doc", _without(F.col("text"), F.col("runs"), width).alias("left"))
        .select("doc", "left.*")
    )
    return whole.unionByName(cut).withColumnRenamed("doc", id_col)
