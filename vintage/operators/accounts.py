"""Account-level views of a current ledger: first months, spend profiles, tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.functions.money import average_monthly_pay
from vintage.functions.tiers import DEFAULT_TIER_BOUNDS
from vintage.operators.cohorts import account_facts, accounts_in_tier, is_active, tier_transactions

TIER_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def account_profiles(ledger: DataFrame, bounds: tuple[float, float] = DEFAULT_TIER_BOUNDS) -> DataFrame:
    """One row per non-null account: cohort, first active month, total, month count, average, tier.

    Built from account-months (already one row per account and month), so a busy account
    costs no more than a quiet one.
    """
    facts = account_facts(ledger, bounds)
    return facts.groupBy("account_id").agg(
        F.first("first_payment_month").alias("first_payment_month"),
        F.min(F.when(is_active(), F.col("payment_month"))).alias("first_active_month"),
        F.first("total_usd").alias("total_usd"),
        F.first("month_count").alias("month_count"),
        F.first("tier").alias("tier"),
    ).withColumn("avg_monthly_usd", average_monthly_pay("total_usd", "month_count"))


def account_first_months(ledger: DataFrame) -> DataFrame:
    """Accounts with a dated row: cohort month and first month with a non-zero total."""
    return (
        account_profiles(ledger)
        .where(F.col("first_payment_month").isNotNull())
        .select("account_id", "first_payment_month", "first_active_month")
    )


def spend_profile(ledger: DataFrame, bounds: tuple[float, float] = DEFAULT_TIER_BOUNDS) -> DataFrame:
    """Lifetime total, payment months, average monthly pay and spend tier per account."""
    return account_profiles(ledger, bounds).select(
        "account_id",
        "total_usd",
        F.col("month_count").cast("long").alias("month_count"),
        "avg_monthly_usd",
        "tier",
    )


def tier_counts(ledger: DataFrame, bounds: tuple[float, float] = DEFAULT_TIER_BOUNDS) -> DataFrame:
    """Number of accounts in each spend tier."""
    return spend_profile(ledger, bounds).groupBy("tier").agg(F.count(F.lit(1)).alias("accounts"))


def tier_payments(
    ledger: DataFrame, tier: str = "small", bounds: tuple[float, float] = DEFAULT_TIER_BOUNDS
) -> DataFrame:
    """Current payments of the accounts in ``tier``, columns unchanged.

    The tier uses each account's whole history; see :func:`tier_transactions` for the join.
    """
    return tier_transactions(ledger, accounts_in_tier(spend_profile(ledger, bounds), tier))


def spend_quantiles(
    ledger: DataFrame, quantiles: tuple[float, ...] = TIER_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of average monthly pay across accounts (``q, value``).

    ``percentile_approx`` keeps a bounded sketch per partition and merges them, so the rank
    error is at most ``N / accuracy`` and no account list is gathered anywhere.
    """
    avg = F.col("total_usd").cast("double") / F.col("month_count")
    accounts = account_profiles(ledger).where(
        F.col("total_usd").isNotNull() & (F.col("month_count") > 0)
    )
    sketch = accounts.agg(
        F.percentile_approx(avg, list(quantiles), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return sketch.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value")
    )


def tier_drift(versions: DataFrame, bounds: tuple[float, float] = DEFAULT_TIER_BOUNDS) -> DataFrame:
    """Accounts present in both ledgers whose spend tier differs: ``tier_then, tier_now``.

    ``versions`` holds the earlier and the present ledger, told apart by ``is_now``.
    """
    tiers = account_facts(versions, bounds, ("is_now",)).groupBy("account_id").agg(
        F.max(F.when(~F.col("is_now"), F.col("tier"))).alias("tier_then"),
        F.max(F.when(F.col("is_now"), F.col("tier"))).alias("tier_now"),
    )
    return tiers.where(F.col("tier_then") != F.col("tier_now"))
