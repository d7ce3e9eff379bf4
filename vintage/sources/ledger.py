"""The payment ledger: explicit schema, current rows, and as-of views.

The raw table is a log of deliveries. A payment can arrive more than once (exact
re-deliveries) and can be corrected later by a row with the same ``payment_id`` and a later
``loaded_at``. Rows equal in ``payment_id`` and ``loaded_at`` are identical, so "the row with
the latest ``loaded_at``" is a well-defined current version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("payment_usd", T.DecimalType(28, 6)),
        T.StructField("payment_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("memo", T.StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read raw ledger deliveries from parquet with the ledger's explicit schema."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
    T.DoubleType, T.DecimalType, T.DateType, T.TimestampType, T.TimestampNTZType,
)


def latest_version(df: DataFrame, keys: list[str], version: str, columns: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``.

    Rows that tie on keys and version must be identical (a promise of the raw tables), so
    the pick is deterministic and can be made column by column. When every payload column
    has a fixed-width type, ``max_by`` per column runs as a hash aggregation with map-side
    partial aggregation (exact re-deliveries collapse before the shuffle, and no sort is
    needed). Otherwise (e.g. free-text columns) one window sort per key is used, which
    costs a single sort rather than the two of a sort-based aggregation.
    """
    payload = [c for c in columns if c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in payload):
        aggs = [F.max_by(c, F.col(version)).alias(c) for c in payload if c != version]
        if version in payload:
            aggs.append(F.max(version).alias(version))
        return df.groupBy(*keys).agg(*aggs).select(*columns)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    ranked = df.select(*columns, F.row_number().over(w).alias("_rank"))
    return ranked.where(F.col("_rank") == 1).select(*columns)


# The columns that cohort and tier reports need: everything except the free-text memo.
REPORT_COLUMNS = ["payment_id", "account_id", "payment_usd", "payment_date", "loaded_at"]


def current_ledger(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current ledger: per ``payment_id`` the delivery with the latest ``loaded_at``.

    Pass ``columns`` (which must include ``payment_id`` and ``loaded_at``) to reduce only
    the columns a job reads; the scan then skips the rest.
    """
    columns = list(columns or LEDGER_COLUMNS)
    return latest_version(raw.select(*columns), ["payment_id"], "loaded_at", columns)


def _as_timestamp(cutoff: str | dt.datetime | Column) -> Column:
    if isinstance(cutoff, Column):
        return cutoff
    if isinstance(cutoff, dt.datetime):
        cutoff = cutoff.isoformat(sep=" ")
    return F.lit(cutoff).cast("timestamp_ntz")


def ledger_as_of(raw: DataFrame, cutoff: str | dt.datetime | Column) -> DataFrame:
    """Raw deliveries that had arrived before ``cutoff`` (strictly earlier ``loaded_at``).

    The predicate is on a scan column, so it reaches the parquet reader as a pushed filter.
    """
    return raw.where(F.col("loaded_at") < _as_timestamp(cutoff))


def ledger_then_and_now(raw: DataFrame, cutoff: str | dt.datetime | Column) -> DataFrame:
    """The ledger as it stood at ``cutoff`` and the current one, from a single scan.

    Columns: ``payment_id, is_now, account_id, payment_usd, payment_date``. A payment has a row
    with ``is_now`` true and, if it had arrived before the cutoff, one with ``is_now`` false.
    """
    columns = ["account_id", "payment_usd", "payment_date"]
    arrived = F.when(F.col("loaded_at") < _as_timestamp(cutoff), F.col("loaded_at"))
    both = raw.groupBy("payment_id").agg(
        *[F.max_by(c, "loaded_at").alias(f"{c}_now") for c in columns],
        *[F.max_by(c, arrived).alias(f"{c}_then") for c in columns],
        F.min(arrived).isNotNull().alias("had_arrived"),
    )

    def version(name: str) -> Column:
        return F.struct(F.lit(name == "now").alias("is_now"), *[F.col(f"{c}_{name}").alias(c) for c in columns])

    versions = F.when(F.col("had_arrived"), F.array(version("now"), version("then"))).otherwise(F.array(version("now")))
    return both.select("payment_id", F.inline(versions))


def scan_transactions(
    df: DataFrame,
    account: str = "account_id",
    amount: str = "payment_usd",
    date: str = "payment_date",
    payment: str | None = "payment_id",
) -> DataFrame:
    """Map any table of payments onto ledger columns (account, payment, amount, date).

    Amounts are cast to ``decimal(28,6)`` so that sums are exact and order-independent.
    """
    cols = [
        F.col(account).cast("long").alias("account_id"),
        F.col(amount).cast("decimal(28,6)").alias("payment_usd"),
        F.to_date(F.col(date)).alias("payment_date"),
    ]
    if payment is not None:
        cols.insert(0, F.col(payment).cast("long").alias("payment_id"))
    return df.select(*cols)
