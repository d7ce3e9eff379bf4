"""Series as ordered arrays, for the per-series numerics that run on executors.

Each series becomes one row holding its times and values in time order. A series is bounded
by the calendar span of the data (one value per month), not by the size of the data, so the
arrays stay small however many series there are; the number of rows is what scales.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_arrays(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """One row per series: ``keys, times, values`` with values cast to double, in time order.

    NULL values are skipped; a series without any value has empty arrays.
    """
    point = F.struct(F.col(time).alias("t"), F.col(value).cast("double").alias("v"))
    packed = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(), point))).alias("_a"))
    return packed.select(*keys, F.col("_a.t").alias("times"), F.col("_a.v").alias("values"))


def side_by_side(lines: Sequence[np.ndarray]) -> np.ndarray:
    """Arrays of several lengths as the lines of one, filled up with NaN at their end."""
    filled = np.full((len(lines), max(map(len, lines))), np.nan)
    for line, values in zip(filled, lines, strict=True):
        line[: len(values)] = values
    return filled
