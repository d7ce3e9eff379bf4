"""Near copies by SimHash, found with the generalised pigeonhole principle.

A text's fingerprint has 64 bits: each is the majority vote of that bit over the hashes of all
runs of ``shingle`` words. Texts link when their fingerprints differ in at most ``distance`` bits.

Comparing all fingerprints is avoided by cutting the 64 bits into parts with a threshold each.
If the thresholds t add up so that ``sum(t + 1) = distance + 1``, two linked fingerprints differ in
at most t bits of some part. Bits that vary together share a part, and a dynamic programme picks
the thresholds with the least estimated work for the fingerprints at hand. Every fingerprint is
then filed under its part values with t bits blanked out, and only fingerprints in the same file
are compared, in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.llm.components import components

BITS = 64
SEED = 42
#: Work of filing a fingerprint once, in comparisons.
FILING_COST = 300.0
_BLOCK = 1 << 15
_SMALL = 48


def fingerprint(text: str, shingle: int = 4) -> int:
    """The fingerprint of one text as a signed 64-bit integer; 0 when it has no words.

    A-Z are lower-cased and words are separated by ASCII white space. A text with fewer words
    than ``shingle`` is one run.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle + 1, 1)
    starts, ends = starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    votes = np.zeros(BITS, np.int64)
    for at in range(0, last, _BLOCK):
        runs = zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK], strict=True)
        hashes = np.array([xxh64_intdigest(data[a:b], SEED) for a, b in runs], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """:func:`fingerprint` of a column; null reads as empty."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return of(F.coalesce(text, F.lit("")))


def _moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how often each pair of bits is set together."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            x = np.unpackbits(batch["fp"].to_numpy(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total, n = total + x.T @ x, n + len(x)
        yield pd.DataFrame({"at": np.arange(BITS * BITS + 1), "n": np.append(total.ravel(), n)})

    sums = prints.select("fp").mapInPandas(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    values = np.zeros(BITS * BITS + 1)
    values[sums["at"]] = sums["n"]
    return int(values[-1]), values[:-1].reshape(BITS, BITS)


def _grouped(likeness: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in ``parts`` groups of about equal size, most alike together."""
    left, groups = set(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), parts)):
        group = [max(sorted(left), key=lambda b: likeness[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: likeness[b, group].sum()))
            left.discard(group[-1])
        groups.append(group)
    return groups


def plan_masks(n: int, together: np.ndarray, distance: int) -> list[int]:
    """The bit masks to file ``n`` fingerprints under, as signed 64-bit integers.

    ``together`` counts how often two bits are set together.
    """
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    likeness = ((together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)) ** 2
    np.fill_diagonal(likeness, 0)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = _grouped(likeness, parts)
        # plans[k]: the cheapest thresholds so far that spend k of the distance + 1 units.
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            size = len(group)
            alike = likeness[np.ix_(group, group)].sum() / max(size * (size - 1), 1)
            informative = size / (1 + (size - 1) * alike)
            equal = float(np.mean(share[group] ** 2 + (1 - share[group]) ** 2))
            new = dict(plans)  # a part may go unused
            for spent, (cost, chosen) in plans.items():
                for t in range(min(distance - spent, 3) + 1):
                    files = comb(size, t)
                    work = files * n * (FILING_COST + n / 2 * equal ** max(informative - t, 0))
                    if cost + work < new.get(spent + t + 1, (float("inf"),))[0]:
                        new[spent + t + 1] = (cost + work, [*chosen, (group, t)])
            plans = new
        if distance + 1 in plans:
            best = min(best, plans[distance + 1], key=lambda p: p[0])
    masks = []
    for group, t in best[1]:
        for blank in combinations(group, t):
            mask = sum(1 << (BITS - 1 - bit) for bit in group if bit not in blank)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Counting the bits of a signed number would count those of its absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64))


def _close(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever lies within ``distance`` in one large file: each fingerprint
    reached takes its unreached neighbours along, so there are fewer links than fingerprints."""
    found, left = [], fps
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _differing(left, one) <= distance
            if near.any():
                found.append((np.full(int(near.sum()), one), left[near]))
                reached.extend(left[near])
                left = left[~near]
    return found


def links_in_files(mask: np.ndarray, value: np.ndarray, fps: np.ndarray, distance: int) -> pd.DataFrame:
    """Links between fingerprints that are filed together; the rows are sorted by mask and value."""
    first = np.flatnonzero(np.concatenate(([True], (mask[1:] != mask[:-1]) | (value[1:] != value[:-1]))))
    sizes = np.diff(np.append(first, len(fps)))
    small = np.repeat(sizes <= _SMALL, sizes)
    file = np.repeat(np.arange(len(first)), sizes)[small]
    some, found = fps[small], []
    for step in range(1, min(_SMALL, len(some))):
        near = (file[step:] == file[:-step]) & (_differing(some[step:], some[:-step]) <= distance)
        found.append((some[:-step][near], some[step:][near]))
    for at, size in zip(first[sizes > _SMALL], sizes[sizes > _SMALL], strict=True):
        found += _close(fps[at : at + size], distance)
    a, b = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in (0, 1))
    return pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def find_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column fp) that connect all pairs within ``distance``."""
    masks = plan_masks(*_moments(prints), distance)
    filed = prints.select("fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask", "bits")).select(
        "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("value"), "fp"
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            last = (batch["mask"] == batch["mask"].iloc[-1]) & (batch["value"] == batch["value"].iloc[-1])
            # A file may go on in the next batch.
            done = int(len(batch) - last.sum())
            goes_on = held and done == 0 and tuple(held[-1].iloc[-1][["mask", "value"]]) == tuple(batch.iloc[0][["mask", "value"]])
            if held and not goes_on:
                full = pd.concat([*held, batch.iloc[:done]])
                held = []
                yield links_in_files(full["mask"].to_numpy(), full["value"].to_numpy(), full["fp"].to_numpy(), distance)
            elif done:
                yield links_in_files(*(batch[c].to_numpy()[:done] for c in ("mask", "value", "fp")), distance)
            held.append(batch.iloc[done:])
        if held:
            full = pd.concat(held)
            yield links_in_files(full["mask"].to_numpy(), full["value"].to_numpy(), full["fp"].to_numpy(), distance)

    return filed.repartition("mask", "value").sortWithinPartitions("mask", "value").mapInPandas(link, "a long, b long")


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """One row per document: id, fingerprint (signed 64-bit) and component_id.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. Texts without words share fingerprint 0, which links like any other. Rows without
    an id belong to a component but never name it; rows that repeat an id are members each.
    """
    rows = docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("fp")).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("id").alias("first_id")).checkpoint()
    roots = components(find_links(prints, distance))
    rooted = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    # Both are written out, so that the joins deal both sides anew and can split a large component or a
    # frequent fingerprint.
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    named = rooted.join(names, "root").select("fp", "component_id").checkpoint()
    return rows.join(named, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document of each component, all columns unchanged; rows without an id stay."""
    gone = near_copies(docs, id_col, text_col, **options).filter(F.col(id_col) != F.col("component_id"))
    gone = gone.select(F.col(id_col).alias("_gone_id"))
    return docs.join(gone, docs[id_col] == gone["_gone_id"], "left_anti")
