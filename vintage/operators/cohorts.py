"""Cohort lifetime-value reports.

Semantics, on a current ledger (one row per payment):

- An account-month total is the sum of the non-null amounts of the account's rows in that
  month (NULL when every amount is NULL). Undated rows form one NULL month per account.
- An account's cohort is its earliest dated month with any row, even a zero or NULL total;
  it is assigned *before* zero months are dropped. Accounts with no dated row, and rows with
  a NULL account, never enter a report.
- A month is active for an account when its total is neither NULL nor zero. Negative months
  stay; a charge and an equal refund cancel.
- ``cohort_size_fixed`` counts the cohort's accounts that are ever active;
  ``cohort_size_changing`` those active in the month. The running revenue is summed
  unrounded over the cohort's months (the NULL month last) and rounded once at the end.

Plan shape: one aggregation to account-months, one window over each account (cohort, tier,
first active month), one aggregation to cohort-months and one window over each cohort. There
is no join, so a very large account or cohort cannot skew a join; each window partition holds
at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.functions.dates import month_label, month_start, months_since
from vintage.functions.money import round_money
from vintage.functions.tiers import DEFAULT_TIER_BOUNDS, size_tier

REPORT_COLUMNS = [
    "first_payment_month",
    "payment_month",
    "months_since_first",
    "cohort_size_fixed",
    "cohort_size_changing",
    "cohort_monthly_pay",
    "cumm_sum",
]


def monthly_revenue(ledger: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Account-months: ``by, account_id, payment_month, monthly_usd, payments``.

    NULL accounts are dropped; undated rows form a NULL ``payment_month``. ``monthly_usd``
    is an exact decimal sum. Partial aggregation collapses a busy account's many payments
    before the shuffle.
    """
    return (
        ledger.where(F.col("account_id").isNotNull())
        .groupBy(*by, "account_id", month_start("payment_date").alias("payment_month"))
        .agg(
            F.sum("payment_usd").alias("monthly_usd"),
            F.count(F.lit(1)).alias("payments"),
        )
    )


def is_active(monthly_usd: Column | str = "monthly_usd") -> Column:
    """A month counts as active when its total is neither NULL nor zero."""
    c = F.col(monthly_usd) if isinstance(monthly_usd, str) else monthly_usd
    return c.isNotNull() & (c != 0)


def account_month_facts(
    account_months: DataFrame, bounds: tuple[float, float] = DEFAULT_TIER_BOUNDS, by: tuple[str, ...] = ()
) -> DataFrame:
    """Add account-level facts to every account-month with one window over the account (and ``by``).

    Adds ``first_payment_month`` (cohort), ``first_active_month``, ``total_usd``,
    ``month_count`` (distinct dated months with any row), ``tier``, ``active`` and
    ``first_active`` (true on exactly one active row of each ever-active account: its
    earliest dated active month, else its active NULL month).
    """
    acct = Window.partitionBy("account_id", *by)
    active = is_active()
    first_active_dated = F.min(F.when(active, F.col("payment_month"))).over(acct)
    facts = account_months.select(
        "*",
        F.min("payment_month").over(acct).alias("first_payment_month"),
        first_active_dated.alias("first_active_month"),
        F.sum("monthly_usd").over(acct).alias("total_usd"),
        F.count("payment_month").over(acct).alias("month_count"),
        active.alias("active"),
    )
    return facts.select(
        "*",
        size_tier("total_usd", "month_count", bounds).alias("tier"),
        (
            F.col("active")
            & (
                (F.col("payment_month") == F.col("first_active_month"))
                | (F.col("payment_month").isNull() & F.col("first_active_month").isNull())
            )
        ).alias("first_active"),
    )


def account_facts(
    ledger: DataFrame, bounds: tuple[float, float] = DEFAULT_TIER_BOUNDS, by: tuple[str, ...] = ()
) -> DataFrame:
    """Account-months of a current ledger with their account facts (see above).

    ``by`` names columns that tell several ledgers in one table apart.
    """
    return account_month_facts(monthly_revenue(ledger, by), bounds, by)


def active_months(facts: DataFrame) -> DataFrame:
    """Active account-months of accounts that have a cohort."""
    return facts.where(F.col("active") & F.col("first_payment_month").isNotNull())


def cohort_activity(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per cohort (and ``by``) and payment month: active accounts, new ever-active accounts,
    and unrounded revenue.

    Rows are already unique per account and month, so a plain count is an exact distinct
    count.
    """
    return (
        active_months(facts)
        .groupBy(*by, "first_payment_month", "payment_month")
        .agg(
            F.count(F.lit(1)).alias("active_accounts"),
            F.sum(F.col("first_active").cast("long")).alias("new_accounts"),
            F.sum("monthly_usd").alias("revenue"),
        )
    )


def cohort_sizes(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Accounts per cohort that are ever active: ``first_payment_month, cohort_size_fixed``."""
    return (
        active_months(facts)
        .where("first_active")
        .groupBy(*by, "first_payment_month")
        .agg(F.count(F.lit(1)).alias("cohort_size_fixed"))
    )


def nonzero_months(account_months: DataFrame) -> DataFrame:
    """Account-months whose total is neither zero nor NULL (the active months)."""
    return account_months.where(is_active())


def first_payment_month(account_months: DataFrame) -> DataFrame:
    """Per account its earliest dated month with any row: ``account_id, first_payment_month``.

    The month is taken before zero months are dropped; an account with only undated rows
    gets NULL.
    """
    return account_months.groupBy("account_id").agg(F.min("payment_month").alias("first_payment_month"))


def attach_cohort(account_months: DataFrame) -> DataFrame:
    """Add each account's cohort (``first_payment_month``) to its account-months.

    A window over the account replaces the join of the account-months with their own
    minimum: the partition holds at most one row per month, so no account can skew it.
    """
    return account_months.withColumn(
        "first_payment_month", F.min("payment_month").over(Window.partitionBy("account_id"))
    )


def attach_cohort_size(facts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Active account-months with their cohort's fixed size (``cohort_size_fixed``).

    The size table has one row per cohort (and ``by`` value), so it is bounded by the
    calendar span of the data and is broadcast; the large side is never shuffled for it.
    """
    sizes = cohort_sizes(facts, by)
    return active_months(facts).join(F.broadcast(sizes), [*by, "first_payment_month"])


def cumulative_revenue(revenue: Column | str = "revenue", by: tuple[str, ...] = ()) -> Column:
    """Running sum of ``revenue`` within each cohort (and ``by``), months in order, NULL month last."""
    c = F.col(revenue) if isinstance(revenue, str) else revenue
    running = (
        Window.partitionBy(*by, "first_payment_month")
        .orderBy(F.col("payment_month").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(c).over(running)


def account_totals(ledger: DataFrame) -> DataFrame:
    """Per non-null account: lifetime ``total_usd`` and ``month_count``, its distinct dated
    months with any row (zero and NULL totals included)."""
    return monthly_revenue(ledger).groupBy("account_id").agg(
        F.sum("monthly_usd").alias("total_usd"),
        F.count("payment_month").alias("month_count"),
    )


def accounts_in_tier(profiles: DataFrame, tier: str) -> DataFrame:
    """Rows of an account table (with a ``tier`` column) in the spend tier ``tier``."""
    return profiles.where(F.col("tier") == tier)


def tier_transactions(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """The ledger rows of the accounts listed in ``accounts`` (an ``account_id`` column).

    A left-semi join returns each payment once and adds no columns. The account side grows
    with the number of accounts, so the strategy is left to adaptive execution, which
    broadcasts it only when its measured size is small and splits a skewed account's
    partition otherwise.
    """
    keep = accounts.select("account_id")
    return ledger.where(F.col("account_id").isNotNull()).join(keep, "account_id", "left_semi").select(
        *ledger.columns
    )


def report_from_activity(activity: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Turn cohort-month activity into the report columns, with the running revenue.

    The cohort window holds one row per month of one cohort, so it stays small however
    large the ledger grows. The month order puts the NULL month last.
    """
    cohort = Window.partitionBy(*by, "first_payment_month")
    return activity.select(
        *by,
        month_label("first_payment_month").alias("first_payment_month"),
        month_label("payment_month").alias("payment_month"),
        months_since("payment_month", "first_payment_month").alias("months_since_first"),
        F.sum("new_accounts").over(cohort).cast("long").alias("cohort_size_fixed"),
        F.col("active_accounts").cast("long").alias("cohort_size_changing"),
        round_money("revenue").alias("cohort_monthly_pay"),
        round_money(cumulative_revenue("revenue", by)).alias("cumm_sum"),
    )


def sort_report(report: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Ascending sort on the key columns and the first six report columns, NULLs last."""
    order = [*by, *REPORT_COLUMNS[:6]]
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in order])


def cohort_ltv(ledger: DataFrame, bounds: tuple[float, float] = DEFAULT_TIER_BOUNDS) -> DataFrame:
    """The cohort report of a current ledger (see module docstring), sorted."""
    facts = account_facts(ledger, bounds)
    return sort_report(report_from_activity(cohort_activity(facts)))


def cohort_ltv_by_tier(
    ledger: DataFrame,
    tier: str | None = None,
    bounds: tuple[float, float] = DEFAULT_TIER_BOUNDS,
) -> DataFrame:
    """The cohort report restricted to one spend tier, or to every tier with a ``tier`` column.

    The tier uses the account's whole history, so restricting to a tier keeps whole
    accounts; cohorts and activity are then exactly those of the tier's accounts.
    """
    facts = account_facts(ledger, bounds)
    if tier is not None:
        facts = facts.where(F.col("tier") == tier)
        return sort_report(report_from_activity(cohort_activity(facts)))
    by = ("tier",)
    return sort_report(report_from_activity(cohort_activity(facts, by), by), by)


def monthly_movements(account_months: DataFrame) -> DataFrame:
    """Per calendar month the accounts that are new, retained, returned and lapsed, with their money.

    An account is active in a month with a non-zero total. ``lapsed_usd`` and the subtrahend of
    ``retained_change_usd`` are totals of the month before. Months without an active account are
    listed between the first and the last active one.
    """
    acct = Window.partitionBy("account_id").orderBy("payment_month")
    usd = F.col("monthly_usd")
    active = account_months.where(is_active() & F.col("payment_month").isNotNull()).select(
        F.col("payment_month").alias("month"),
        usd.alias("usd"),
        F.lag("payment_month").over(acct).alias("last_month"),
        F.lag("monthly_usd").over(acct).alias("last_usd"),
        F.lead("payment_month").over(acct).alias("next_month"),
    )
    kind = (
        F.when(F.col("last_month").isNull(), "new")
        .when(F.col("last_month") == F.add_months("month", -1), "retained")
        .otherwise("returned")
    )
    after = F.add_months("month", 1)
    moves = active.select(
        F.explode(
            F.array(
                F.struct("month", kind.alias("kind"), F.col("usd"), F.col("last_usd").alias("last_usd")),
                F.when(
                    ~F.col("next_month").eqNullSafe(after),
                    F.struct(after.alias("month"), F.lit("lapsed").alias("kind"), F.col("usd"), F.col("last_usd").alias("last_usd")),
                ),
            )
        ).alias("m")
    ).select("m.*")

    def accounts(name: str) -> Column:
        return F.count(F.when(F.col("kind") == name, 1))

    def money(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast("decimal(38,6)")

    now = F.col("kind") != "lapsed"
    retained = F.col("kind") == "retained"
    sums = moves.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.when(now, 1)).alias("active_accounts"),
        *[accounts(name).alias(f"{name}_accounts") for name in ("new", "retained", "returned", "lapsed")],
        money(now, F.col("usd")).alias("revenue"),
        money(F.col("kind") == "new", F.col("usd")).alias("new_usd"),
        money(F.col("kind") == "returned", F.col("usd")).alias("returned_usd"),
        (money(retained, F.col("usd")) - money(retained, F.col("last_usd"))).cast("decimal(38,6)").alias("retained_change_usd"),
        money(F.col("kind") == "lapsed", F.col("usd")).alias("lapsed_usd"),
    )
    span = active.agg(F.min("month").alias("a"), F.max("month").alias("b")).where(F.col("a").isNotNull())
    calendar = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias("month"))
    return calendar.join(sums, "month", "left").na.fill(0)


def _revenue_by_age(activity: DataFrame) -> DataFrame:
    """Every cohort at every age up to the last payment month: ``first_payment_month, accounts, age,
    active_accounts, to_date``, the last two NULL where there is nothing (yet)."""
    cohort = Window.partitionBy("first_payment_month")
    sized = activity.withColumn("accounts", F.sum("new_accounts").over(cohort)).where(F.col("payment_month").isNotNull())
    age = F.months_between("payment_month", "first_payment_month").cast("long")
    # One row per cohort and per cohort and month: bounded by the calendar.
    last = sized.agg(F.max("payment_month").alias("last"))
    cohorts = sized.groupBy("first_payment_month").agg(F.first("accounts").alias("accounts")).join(F.broadcast(last))
    ages = cohorts.select(
        "first_payment_month",
        "accounts",
        F.explode(F.sequence(F.lit(0).cast("long"), F.months_between("last", "first_payment_month").cast("long"))).alias("age"),
    )
    seen = sized.select("first_payment_month", age.alias("age"), "active_accounts", "revenue")
    to_date = F.sum("revenue").over(cohort.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ages.join(seen, ["first_payment_month", "age"], "left").withColumn("to_date", to_date)


def ltv_curve(activity: DataFrame) -> DataFrame:
    """Retention and lifetime value per months since first payment, from :func:`cohort_activity`.

    Each age pools the cohorts that have reached it by the last payment month; a cohort without a
    payment at an age counts with no active accounts.
    """
    pooled = (
        _revenue_by_age(activity)
        .groupBy("age")
        .agg(
            F.count("*").alias("cohorts"),
            F.sum("accounts").alias("accounts"),
            F.coalesce(F.sum("active_accounts"), F.lit(0)).alias("active_accounts"),
            F.coalesce(F.sum("to_date"), F.lit(0)).cast("decimal(38,6)").alias("revenue_to_date"),
        )
    )
    return pooled.select(
        F.col("age").alias("months_since_first"),
        F.floor(F.col("age") / 12).cast("int").alias("age_years"),
        (F.col("age") % 12).cast("int").alias("age_months"),
        "cohorts",
        "accounts",
        "active_accounts",
        (F.col("active_accounts") / F.col("accounts")).alias("retention"),
        "revenue_to_date",
        (F.col("revenue_to_date").cast("double") / F.col("accounts")).alias("ltv"),
    )


def ltv_forecast(activity: DataFrame) -> DataFrame:
    """Future revenue of each cohort from how older cohorts grew at the same age, from :func:`cohort_activity`.

    The growth of an age is what all cohorts that have reached it had earned by then, over what the same
    cohorts had earned a month before (the chain-ladder method). A cohort's revenue to date is carried on by the
    growth of every age it has yet to reach, up to the age of the oldest cohort. Forecasts are NULL from the first
    age on whose growth would divide by zero or less. Undated payments do not count.

    ``activity`` is used twice and small (a row per cohort and month), so it is checkpointed.
    """
    ages = _revenue_by_age(activity.checkpoint())
    zero = F.lit(0).cast("decimal(38,6)")
    cohort = Window.partitionBy("first_payment_month").orderBy("age")
    earned = ages.select(
        "first_payment_month", "accounts", "age", F.coalesce("to_date", zero).alias("earned")
    ).withColumn("before", F.lag("earned").over(cohort))
    growth = earned.where("age > 0").groupBy("age").agg(
        F.when(F.sum("before") > 0, F.sum("earned").cast("double") / F.sum("before").cast("double")).alias("growth")
    )
    now = earned.groupBy("first_payment_month").agg(
        F.first("accounts").alias("accounts"), F.max("age").alias("age_now"), F.max_by("earned", "age").alias("earned")
    )
    oldest = now.agg(F.max("age_now").alias("oldest"))
    ahead = now.join(F.broadcast(oldest)).where("age_now < oldest")
    ahead = ahead.select("*", F.explode(F.sequence(F.col("age_now") + 1, F.col("oldest"))).alias("age")).join(growth, "age")
    known = F.count(F.when(F.col("growth").isNull(), 1)).over(cohort) == 0
    revenue = F.when(known, F.col("earned").cast("double") * F.product("growth").over(cohort))
    return ahead.withColumn("revenue", revenue).select(
        month_label("first_payment_month").alias("first_payment_month"),
        F.col("age").alias("months_since_first"),
        month_label(F.add_months("first_payment_month", F.col("age").cast("int"))).alias("payment_month"),
        "age_now",
        F.col("accounts").cast("long").alias("cohort_size_fixed"),
        F.col("earned").cast("decimal(38,6)").alias("revenue_to_date"),
        F.col("revenue").alias("forecast_revenue"),
        (F.col("revenue") / F.col("accounts")).alias("forecast_ltv"),
    )
