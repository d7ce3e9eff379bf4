"""A key filter of fixed size, for skipping rows before costly work.

Keys are hashed to one of ``2**25`` bits, so the whole filter is at most 4 MB (1,024 pieces of
4 KB) whatever the number of keys, and may be broadcast. A key that was put in always passes;
others pass as often as the share of set bits, so callers treat it as a first sieve only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 25
PIECE_BITS = 1 << 15


def _slot(keys: list[Column]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS))


def key_filter(keys: DataFrame) -> DataFrame:
    """The filter of all rows of ``keys``: (piece, bits), at most 1,024 rows."""
    slot = _slot([keys[c] for c in keys.columns])
    return (
        keys.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 15).alias("piece"))
        .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(PIECE_BITS - 1)).alias("bits"))
    )


def passes(rows: DataFrame, keys: list[Column], bits: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a boolean column ``flag``: whether its ``keys`` may be in the filter ``bits``."""
    names = rows.columns
    rows = rows.withColumn("_slot", _slot(keys)).withColumn("_piece", F.shiftright("_slot", 15))
    bits = F.broadcast(bits.select(F.col("piece").alias("_piece"), F.col("bits").alias("_bits")))
    at = F.col("_slot").bitwiseAND(PIECE_BITS - 1)
    byte = F.conv(F.hex(F.substr("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), at.bitwiseAND(7))), F.lit(2)) == 1
    return rows.join(bits, "_piece", "left").select(*names, F.coalesce(is_set, F.lit(False)).alias(flag))
