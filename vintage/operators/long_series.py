"""Positions and running totals along one sequence that is too long for one task.

The rows are dealt out by ranges of their order, so that every task holds a stretch of the sequence. Each
stretch is numbered and added up on its own; then it is moved on by what all stretches before it hold. Only one
row per stretch is ever put in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows of one stretch, about, which bounds a task's memory.
STRETCH = 200_000


def running_totals(
    df: DataFrame, order: Sequence[Column], value: str, position: str = "position", total: str = "total", parts: int | None = None
) -> DataFrame:
    """``df`` with the 1-based ``position`` of each row in ``order`` and the ``total`` of non-null ``value`` so far.

    ``order`` should tell all rows apart, else equal rows are numbered in any order. ``total`` is 0 while all
    values are NULL. The sequence is cut into ``parts`` stretches, by default as many as there are shuffle
    partitions, or more where these would exceed :data:`STRETCH` rows; what is dealt out is written to the checkpoint
    folder, so that a repeated task finds the same rows.
    """
    if parts is None:
        parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // STRETCH + 1)
    dealt = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("_part").agg(F.count("*").alias("n"), F.sum(value).alias("sum"))
    offsets = sums.select("_part", F.sum("n").over(before).alias("_n"), F.sum("sum").over(before).alias("_sum"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # As many tasks as stretches, however many rows there are.
    counted = dealt.repartition(parts, "_part").withColumn("_at", F.count("*").over(inside)).withColumn("_so_far", F.sum(value).over(inside))
    zero = F.lit(0)
    return counted.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (F.coalesce("_n", zero) + F.col("_at")).alias(position),
        (F.coalesce("_sum", zero) + F.coalesce("_so_far", zero)).alias(total),
    )
