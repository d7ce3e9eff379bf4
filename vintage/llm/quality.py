"""Text quality from compression with two dictionaries.

A dictionary built from good text shortens good text most, one built from bad text shortens bad
text most. Each document is compressed with both; the difference of the two sizes, relative to
their sum, and how far the text shrinks at all are calibrated into the chance that the text is
good.

Training reads a bounded sample of labelled documents: at most ``rows_per_class`` for each label
and none longer than ``max_chars``. Two thirds of them make the dictionaries, the rest the
calibration. Scoring reads whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 16 * 1024
LEVEL = 3
FEWEST = 10


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the weights that turn compressed sizes into a chance.

    ``prior`` is the share of good labels; it is the score of every text when the labels were
    too few to build dictionaries.
    """

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    prior: float


def _compressor(dictionary: bytes):
    import zstandard

    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _features(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    by_good, by_bad = _compressor(good), _compressor(bad)
    out = np.empty((len(texts), 4))
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        a, b = len(by_good.compress(data)), len(by_bad.compress(data))
        out[row] = 1.0, 10 * (b - a) / (a + b), math.log(b / (len(data) + 16)), math.log(len(data) + 16) / 10
    return out


def _dictionary(texts: list[str]) -> bytes:
    import zstandard

    samples = [t.encode("utf-8", "replace") for t in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use the text itself
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression by Newton steps."""
    w, ridge = np.zeros(x.shape[1]), 1e-2 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ w
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return tuple(w)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    rows_per_class: int = 2000,
    max_chars: int = 20_000,
) -> CompressionModel:
    """Fit dictionaries and calibration to ``labels`` (1: good, 0: bad; others are ignored)."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).filter("label in (0, 1) and id is not null")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    total = sum(counts.values())
    prior = counts.get(1, 0) / total if total else 1.0
    chosen = [known.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(rows_per_class) for k in (0, 1)]
    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .filter(F.length("text").between(1, max_chars))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
        .orderBy(F.xxhash64("id", F.lit(1)), "id")
        .toPandas()
    )
    sides = [sample[sample["label"] == k].drop_duplicates("text")["text"].tolist() for k in (0, 1)]
    if min(map(len, sides)) < FEWEST:
        return CompressionModel(b"", b"", (), prior)
    cuts = [2 * len(s) // 3 for s in sides]
    bad, good = (_dictionary(s[:cut]) for s, cut in zip(sides, cuts, strict=True))
    rest = [s[cut:] for s, cut in zip(sides, cuts, strict=True)]
    y = np.repeat([0.0, 1.0], [len(r) for r in rest])
    weight = np.where(y == 1, prior / len(rest[1]), (1 - prior) / len(rest[0])) * len(y)
    return CompressionModel(good, bad, _fit(_features([*rest[0], *rest[1]], good, bad), y, weight), prior)


def quality_score(text: Column, model: CompressionModel) -> Column:
    """The chance, 0 to 1, that ``text`` is good; null reads as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            if not model.weights:
                yield pd.Series(np.full(len(batch), model.prior))
                continue
            x = _features(batch.tolist(), model.good, model.bad)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30))))

    return score(F.coalesce(text, F.lit("")))
