"""Jobs over the payment ledger: cohort reports, tiers, account views and ledger checks."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.functions.dates import month_label
from vintage.functions.money import round_money
from vintage.operators import accounts as acct
from vintage.operators import arima, cohorts, ledger_checks, long_series
from vintage.operators import series as ser
from vintage.operators import stationarity as st
from vintage.sources.ledger import REPORT_COLUMNS, current_ledger, ledger_as_of, ledger_then_and_now, read_ledger
from vintage.sources.tables import read_table, table_path, write_table

# Load time of the past report that the as-of, restatement and drift jobs compare with.
PAST_CUTOFF = "2024-07-01 00:00:00"


def raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger deliveries of ``data_dir`` read with the explicit ledger schema."""
    return read_ledger(spark, posixpath.join(data_dir, "payment_ledger.parquet"))


def ledger(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Current ledger of ``data_dir``: one row per payment, its latest delivery.

    Without ``full`` the free-text memo is left unread, which is all that reports need.
    """
    return current_ledger(raw_ledger(spark, data_dir), None if full else REPORT_COLUMNS)


def _publish(spark: SparkSession, df: DataFrame, name: str, source: str, partition_by=None) -> DataFrame:
    path = table_path(spark, name, source)
    write_table(df, path, partition_by)
    return read_table(spark, path)


def cohort_ltv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort report, written as a table (replaced on rerun) and returned sorted."""
    report = cohorts.cohort_ltv(ledger(spark, data_dir))
    return cohorts.sort_report(_publish(spark, report, "cohort_ltv_report", data_dir))


def cohort_ltv_small_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort report of the small spend tier's accounts."""
    return cohorts.cohort_ltv_by_tier(ledger(spark, data_dir), tier="small")


def cohort_ltv_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort reports of all three tiers in one run, written as one table partitioned by tier."""
    report = cohorts.cohort_ltv_by_tier(ledger(spark, data_dir))
    published = _publish(spark, report, "cohort_ltv_by_tier", data_dir, partition_by=["tier"])
    return cohorts.sort_report(published.select("tier", *cohorts.REPORT_COLUMNS), ("tier",))


def cohort_ltv_as_of(spark: SparkSession, data_dir: str, cutoff: str = PAST_CUTOFF) -> DataFrame:
    """The cohort report as it stood at ``cutoff``: only rows loaded before it count."""
    return cohorts.cohort_ltv(current_ledger(ledger_as_of(raw_ledger(spark, data_dir), cutoff), REPORT_COLUMNS))


def cohort_restatement(versions: DataFrame) -> DataFrame:
    """Cohort-months whose unrounded revenue differs between an earlier and the present ledger.

    ``versions`` holds both, told apart by ``is_now``. A cohort-month that only one of them has
    counts as 0 in the other.
    """
    activity = cohorts.cohort_activity(cohorts.account_facts(versions, by=("is_now",)), ("is_now",))
    months = activity.groupBy("first_payment_month", "payment_month").agg(
        F.max(F.when(~F.col("is_now"), F.col("revenue"))).alias("then"),
        F.max(F.when(F.col("is_now"), F.col("revenue"))).alias("now"),
    )
    zero = F.lit(0).cast("decimal(38,6)")
    then, now = F.coalesce("then", zero), F.coalesce("now", zero)
    return months.where(~F.col("then").eqNullSafe(F.col("now"))).select(
        month_label("first_payment_month").alias("first_payment_month"),
        month_label("payment_month").alias("payment_month"),
        round_money(then).alias("pay_as_of"),
        round_money(now).alias("pay_now"),
        round_money(now - then).alias("change"),
    )


def cohort_ltv_restatement(spark: SparkSession, data_dir: str, cutoff: str = PAST_CUTOFF) -> DataFrame:
    """How late rows and corrections changed each cohort-month's revenue since ``cutoff``."""
    return cohort_restatement(ledger_then_and_now(raw_ledger(spark, data_dir), cutoff))


def cohort_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of each spend tier in every cohort, active or not."""
    profiles = acct.account_profiles(ledger(spark, data_dir))
    return (
        profiles.where(F.col("first_payment_month").isNotNull())
        .groupBy("first_payment_month", "tier")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ever-active accounts per cohort."""
    return cohorts.cohort_sizes(cohorts.account_facts(ledger(spark, data_dir)))


def cohort_sizes_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Ever-active accounts per cohort from a HyperLogLog++ sketch (relative error ``rsd``).

    Each task keeps a fixed-size sketch per cohort and sketches merge in the shuffle, so
    the cost does not depend on how many accounts a cohort holds.
    """
    active = cohorts.active_months(cohorts.account_facts(ledger(spark, data_dir)))
    return active.groupBy("first_payment_month").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts")
    )


def cohort_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts and unrounded revenue per cohort and payment month."""
    activity = cohorts.cohort_activity(cohorts.account_facts(ledger(spark, data_dir)))
    return activity.select(
        "first_payment_month",
        "payment_month",
        F.col("active_accounts").cast("long").alias("active_accounts"),
        "revenue",
    )


def account_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total payments per account and calendar month."""
    return cohorts.monthly_revenue(ledger(spark, data_dir))


def account_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort month of each account and its first month with non-zero revenue."""
    return acct.account_first_months(ledger(spark, data_dir))


def active_account_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-months with non-zero revenue, tagged with the account's cohort month."""
    active = cohorts.active_months(cohorts.account_facts(ledger(spark, data_dir)))
    return active.select("account_id", "payment_month", "monthly_usd", "first_payment_month")


def account_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime total, months, average monthly pay and tier per account."""
    return acct.spend_profile(ledger(spark, data_dir))


def account_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of average monthly pay across accounts."""
    return acct.spend_quantiles(ledger(spark, data_dir))


def account_tier_drift(spark: SparkSession, data_dir: str, cutoff: str = PAST_CUTOFF) -> DataFrame:
    """Accounts whose tier changed because of rows loaded after ``cutoff``."""
    return acct.tier_drift(ledger_then_and_now(raw_ledger(spark, data_dir), cutoff))


def tier_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of accounts in each spend tier."""
    return acct.tier_counts(ledger(spark, data_dir))


def tier_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current payments of the small tier's accounts."""
    return acct.tier_payments(ledger(spark, data_dir, full=True), "small")


def ledger_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-wide payments, paying accounts and revenue per month."""
    return ledger_checks.monthly_totals(ledger(spark, data_dir))


def account_same_day_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts paying more than once on the same day."""
    return ledger_checks.same_day_payments(ledger(spark, data_dir))


def ledger_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late current payments and their revenue per payment month."""
    return ledger_checks.late_arrivals(ledger(spark, data_dir))


def ledger_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and current row counts by data-quality check."""
    return ledger_checks.quality_summary(raw_ledger(spark, data_dir))


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate current rows in one pass into a table partitioned by ``quality``.

    The ``quality=clean`` partition is the clean table; ``quality=quarantine`` holds the
    failing rows with their reasons. Returns one row per quarantined payment and reason.
    """
    validated = ledger_checks.validate(ledger(spark, data_dir, full=True))
    path = table_path(spark, "ledger_validated", data_dir)
    write_table(validated, path, partition_by=["quality"])
    quarantine = read_table(spark, path).where(F.col("quality") == "quarantine")
    return ledger_checks.quarantine_reasons(quarantine)


def revenue_panel(current: DataFrame) -> DataFrame:
    """Monthly revenue per spend tier: ``tier, month, revenue`` (dated rows, known accounts)."""
    facts = cohorts.account_facts(current)
    return (
        facts.where(F.col("payment_month").isNotNull())
        .groupBy("tier", F.col("payment_month").alias("month"))
        .agg(F.sum("monthly_usd").alias("revenue"))
    )


def revenue_series_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per spend tier as a keyed series panel."""
    return revenue_panel(ledger(spark, data_dir))


def ledger_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current ledger itself (all six columns)."""
    return ledger(spark, data_dir, full=True)


def revenue_series_adf(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF test of each tier's log-differenced monthly revenue."""
    x = ser.log_difference_rows(revenue_series_panel(spark, data_dir), ["tier"], "month", "revenue")
    return st.adf_test(x, ["tier"], "month", "x")


def account_monthly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's paying accounts and revenue by new, returned, retained and lapsed accounts."""
    return cohorts.monthly_movements(cohorts.monthly_revenue(ledger(spark, data_dir)))


def cohort_ltv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and lifetime value by months since first payment, over all cohorts old enough."""
    return cohorts.ltv_curve(cohorts.cohort_activity(cohorts.account_facts(ledger(spark, data_dir))))


def cohort_ltv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future cumulative revenue and lifetime value of each cohort, from how older cohorts grew at the same age."""
    return cohorts.ltv_forecast(cohorts.cohort_activity(cohorts.account_facts(ledger(spark, data_dir))))


def revenue_series_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tier's monthly revenue rebuilt from the ARIMA model that fits its logs best."""
    return arima.arima_reconstruction(revenue_series_panel(spark, data_dir), ["tier"], "month", "revenue")


def ledger_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current payment numbered in date order, with the company's revenue up to and including it."""
    payments = ledger(spark, data_dir).select("payment_id", "account_id", "payment_date", "payment_usd")
    order = [F.col("payment_date").asc_nulls_last(), F.col("payment_id").asc()]
    numbered = long_series.running_totals(payments, order, "payment_usd", total="running_usd")
    return numbered.select("position", *payments.columns, F.col("running_usd").cast("decimal(38,6)").alias("running_usd"))
