"""Data-quality views of the payment ledger: validation, load monitoring, late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.functions.dates import month_start

LATE_AFTER_DAYS = 7
VALIDATION_REASONS = ("null_account", "null_date", "null_amount")
QUALITY_CHECKS = (
    "raw_rows",
    "exact_repeats",
    "superseded",
    "current_rows",
    "null_account",
    "null_date",
    "null_amount",
    "zero_amount",
    "negative_amount",
    "late",
)


def day_start(date: Column | str = "payment_date") -> Column:
    """Midnight at the start of a date, as ``timestamp_ntz``."""
    return F.col(date).cast("timestamp_ntz") if isinstance(date, str) else date.cast("timestamp_ntz")


def is_late(days: int = LATE_AFTER_DAYS) -> Column:
    """Loaded at least ``days`` days after the start of the payment date."""
    return F.col("loaded_at") >= day_start() + F.make_dt_interval(F.lit(days))


def validation_reasons() -> Column:
    """Array of the checks a ledger row fails (empty when it can enter cohort reports)."""
    checks = F.array(
        F.when(F.col("account_id").isNull(), F.lit("null_account")),
        F.when(F.col("payment_date").isNull(), F.lit("null_date")),
        F.when(F.col("payment_usd").isNull(), F.lit("null_amount")),
    )
    return F.filter(checks, lambda r: r.isNotNull())


def validate(current: DataFrame) -> DataFrame:
    """Current rows with their failed checks and a ``quality`` of 'clean' or 'quarantine'."""
    return current.withColumn("reasons", validation_reasons()).withColumn(
        "quality", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    )


def quarantine_reasons(validated: DataFrame) -> DataFrame:
    """One row per quarantined payment and failed check."""
    return validated.select("payment_id", F.explode("reasons").alias("reason"))


def same_day_payments(current: DataFrame) -> DataFrame:
    """Accounts with two or more payments on one day."""
    return (
        current.where(F.col("account_id").isNotNull() & F.col("payment_date").isNotNull())
        .groupBy("account_id", "payment_date")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_usd").alias("total_usd"))
        .where(F.col("payments") >= 2)
    )


def monthly_totals(current: DataFrame) -> DataFrame:
    """Company-wide payments, distinct paying accounts and revenue per calendar month."""
    return (
        current.where(F.col("payment_date").isNotNull())
        .groupBy(month_start("payment_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("account_id").alias("accounts"),
            F.sum("payment_usd").alias("revenue"),
        )
    )


def late_arrivals(current: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per payment month: late current payments, their revenue and the longest delay in days."""
    delay = F.expr("timestampdiff(DAY, cast(payment_date as timestamp_ntz), loaded_at)")
    return (
        current.where(F.col("payment_date").isNotNull() & is_late(days))
        .groupBy(month_start("payment_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("late_payments"),
            F.sum("payment_usd").alias("late_usd"),
            F.max(delay).cast("long").alias("max_delay_days"),
        )
    )


def quality_summary(raw: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Row counts per data-quality check, raw and current, for monitoring each load.

    Rows equal in ``payment_id`` and ``loaded_at`` are identical, so distinct rows are the
    distinct (payment_id, loaded_at) pairs. One aggregation per payment (with partial
    aggregation) gives its current row, its version count and its raw row count; a single
    global aggregation then counts every check in one pass.
    """
    versions = raw.groupBy("payment_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("account_id").alias("account_id"),
        F.first("payment_usd").alias("payment_usd"),
        F.first("payment_date").alias("payment_date"),
    )
    per_payment = versions.groupBy("payment_id").agg(
        F.sum("copies").alias("raw"),
        F.count(F.lit(1)).alias("versions"),
        *[F.max_by(c, "loaded_at").alias(c) for c in ("account_id", "payment_usd", "payment_date")],
        F.max("loaded_at").alias("loaded_at"),
    )

    def n(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")

    totals = per_payment.agg(
        F.coalesce(F.sum("raw"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("current_rows"),
        n(F.col("account_id").isNull()).alias("null_account"),
        n(F.col("payment_date").isNull()).alias("null_date"),
        n(F.col("payment_usd").isNull()).alias("null_amount"),
        n(F.col("payment_usd") == 0).alias("zero_amount"),
        n(F.col("payment_usd") < 0).alias("negative_amount"),
        n(F.col("payment_date").isNotNull() & is_late(days)).alias("late"),
    )
    counts = totals.select(
        "raw_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("exact_repeats"),
        (F.col("distinct_rows") - F.col("current_rows")).alias("superseded"),
        "current_rows",
        "null_account",
        "null_date",
        "null_amount",
        "zero_amount",
        "negative_amount",
        "late",
    )
    return counts.unpivot([], list(QUALITY_CHECKS), "check", "rows")
