"""Keyed series transforms on a panel: many series in one DataFrame, processed in parallel.

A panel has key columns (``keys``), a time column and a value column, with at most one row
per key and time (see :func:`vintage.sources.panel.current_panel`). Lags are *positional*:
the previous row of the same series in time order, whatever its calendar distance, so a
missing month is spanned silently. Every operator uses windows partitioned by the keys, so a
series is one window partition; series are bounded by the calendar span of the data, never
by the number of series, which is what grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vintage.functions.stats import exp_transform, positive_log
from vintage.operators.long_series import running_totals


def by_series(keys: Sequence[str]) -> WindowSpec:
    """Window over each series, unordered (a single series when ``keys`` is empty)."""
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def in_order(keys: Sequence[str], time: str) -> WindowSpec:
    """Window over each series in time order."""
    return by_series(keys).orderBy(time)


def as_series(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Select a panel's key, time and value columns and add its 1-based ``position``.

    Without ``keys`` all rows are one series, which is numbered by many tasks.
    """
    if not keys:
        return running_totals(df.select(time, value), [F.col(time)], value).drop("total")
    return df.select(*keys, time, value, F.row_number().over(in_order(keys, time)).alias("position"))


def drop_missing(df: DataFrame, value: str) -> DataFrame:
    """Remove observations whose value is missing."""
    return df.where(F.col(value).isNotNull())


def shift(value: str, keys: Sequence[str], time: str, periods: int = 1) -> Column:
    """Value ``periods`` positions earlier in the same series (NULL at the start)."""
    return F.lag(value, periods).over(in_order(keys, time))


def difference(value: str, keys: Sequence[str], time: str) -> Column:
    """Value minus the previous position's value."""
    return F.col(value) - shift(value, keys, time)


def lagged(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Each row with the previous position's time and value: ``prev_<time>, prev_<value>``."""
    w = in_order(keys, time)
    return df.select(
        *keys,
        time,
        F.lag(time).over(w).alias(f"prev_{time}"),
        F.lag(value).over(w).alias(f"prev_{value}"),
    )


def log_transform(df: DataFrame, keys: Sequence[str], time: str, value: str, out: str) -> DataFrame:
    """Natural log of every value (NULL for NULL, zero or negative)."""
    return df.select(*keys, time, positive_log(value).alias(out))


def detrend_table(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Values, their logs and log-differences: the data behind trend and de-trending charts."""
    logged = df.select(*keys, time, value, positive_log(value).alias("log_value"))
    return logged.select(
        *keys, time, value, "log_value",
        (F.col("log_value") - shift("log_value", keys, time)).alias("log_diff"),
    )


def log_differences(df: DataFrame, keys: Sequence[str], time: str, value: str, out: str = "x") -> DataFrame:
    """The de-trended series: ``ln v_t - ln v_{t-1}`` over consecutive positions.

    Differences involving a NULL or non-positive value are NULL and dropped; the remaining
    values keep their order, so later lags are positions in this shorter series.
    """
    table = detrend_table(df, keys, time, value)
    return table.where(F.col("log_diff").isNotNull()).select(*keys, time, F.col("log_diff").alias(out))


def log_difference_rows(df: DataFrame, keys: Sequence[str], time: str, value: str, out: str = "x") -> DataFrame:
    """Like :func:`log_differences`, but with the rows whose difference is NULL, so that series
    without any difference stay visible."""
    return detrend_table(df, keys, time, value).select(*keys, time, F.col("log_diff").alias(out))


def series_head(df: DataFrame, keys: Sequence[str], time: str, n: int = 5) -> DataFrame:
    """First ``n`` rows of every series with their ``position`` 1..n."""
    pos = F.row_number().over(in_order(keys, time))
    return df.withColumn("position", pos.cast("int")).where(F.col("position") <= n)


def series_tail(df: DataFrame, keys: Sequence[str], time: str, n: int = 5) -> DataFrame:
    """Last ``n`` rows of every series, ``position`` 1 for the latest."""
    pos = F.row_number().over(by_series(keys).orderBy(F.col(time).desc()))
    return df.withColumn("position", pos.cast("int")).where(F.col("position") <= n)


def running_total(df: DataFrame, keys: Sequence[str], time: str, value: str, out: str) -> DataFrame:
    """Sum of non-null values up to and including each row (0 while all are NULL)."""
    return df.select(*keys, time, F.coalesce(cumulative_sum(value, keys, time), F.lit(0)).cast("long").alias(out))


def series_length(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Number of non-missing observations per series."""
    return df.groupBy(*keys).agg(F.count(value).alias("n"))


def panel_totals(df: DataFrame, time: str, value: str) -> DataFrame:
    """Across all series per time: total, series present, series with a value."""
    return df.groupBy(time).agg(
        F.sum(value).alias(value),
        F.count(F.lit(1)).alias("series"),
        F.count(value).alias("reporting"),
    )


def panel_profile(current: DataFrame, raw: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Coverage and quality per series: span, rows, gaps, NULL and zero counts, revised months.

    Revised months (more than one distinct delivery) come from the raw deliveries, counted
    per key and month first, so no raw row is gathered per series.
    """
    prof = current.groupBy(*keys).agg(
        F.min(time).alias("first_month"),
        F.max(time).alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.sum(F.when(F.col(value).isNull(), 1).otherwise(0)).cast("long").alias("null_counts"),
        F.sum(F.when(F.col(value) == 0, 1).otherwise(0)).cast("long").alias("zero_counts"),
    )
    revised = (
        raw.groupBy(*keys, time)
        .agg(F.count_distinct("loaded_at").alias("deliveries"))
        .where(F.col("deliveries") > 1)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("revised_months"))
    )
    span = F.months_between("last_month", "first_month").cast("long") + 1
    return prof.join(revised, list(keys), "left").select(
        *keys,
        "first_month",
        "last_month",
        "months",
        (span - F.col("months")).alias("missing_months"),
        "null_counts",
        "zero_counts",
        F.coalesce("revised_months", F.lit(0)).cast("long").alias("revised_months"),
    )


def revision_deltas(raw: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """First and latest delivered value of every revised key and time.

    Rows equal in key, time and ``loaded_at`` are identical, so distinct deliveries are
    distinct load times; ``min_by``/``max_by`` pick the earliest and latest in one
    aggregation with partial aggregation.
    """
    return (
        raw.groupBy(*keys, time)
        .agg(
            F.count_distinct("loaded_at").alias("deliveries"),
            F.min_by(value, "loaded_at").alias("first_value"),
            F.max_by(value, "loaded_at").alias("latest_value"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            *keys, time, "first_value", "latest_value",
            (F.col("latest_value") - F.col("first_value")).alias("delta"),
        )
    )


def cumulative_sum(value: Column | str, keys: Sequence[str], time: str) -> Column:
    """Running sum of ``value`` within each series, in time order (NULLs add nothing)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.sum(c).over(in_order(keys, time).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def anchor_first(value: Column | str, keys: Sequence[str], time: str) -> Column:
    """The series' first observation of ``value`` (NULL if that is NULL), repeated on every row."""
    c = F.col(value) if isinstance(value, str) else value
    return F.first(c).over(in_order(keys, time).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _aligned(a: DataFrame, b: DataFrame, keys: Sequence[str], time: str, a_value: str, b_value: str) -> DataFrame:
    left = a.select(*keys, time, F.col(a_value).alias("_a"))
    right = b.select(*keys, time, F.col(b_value).alias("_b"))
    return left.join(right, [*keys, time], "full_outer")


def align_subtract(
    a: DataFrame, b: DataFrame, keys: Sequence[str], time: str, a_value: str, b_value: str, out: str = "value"
) -> DataFrame:
    """``a - b`` matched on keys and time; a time present on one side only gives NULL.

    The full outer join shuffles both sides on the series keys and time; each side has at
    most one row per key and time, so the join emits at most one row per pair.
    """
    return _aligned(a, b, keys, time, a_value, b_value).select(*keys, time, (F.col("_a") - F.col("_b")).alias(out))


def align_add(
    a: DataFrame, b: DataFrame, keys: Sequence[str], time: str, a_value: str, b_value: str,
    out: str = "value", fill: float = 0,
) -> DataFrame:
    """``a + b`` matched on keys and time, a missing side counted as ``fill``; NULL only when
    both sides are missing."""
    both_missing = F.col("_a").isNull() & F.col("_b").isNull()
    total = F.coalesce(F.col("_a"), F.lit(fill)) + F.coalesce(F.col("_b"), F.lit(fill))
    return _aligned(a, b, keys, time, a_value, b_value).select(
        *keys, time, F.when(~both_missing, total).alias(out)
    )


def back_transform(df: DataFrame, keys: Sequence[str], time: str, value: str, fitted: str, out: str) -> DataFrame:
    """Undo a log-difference: ``exp(ln v_0 + sum of fitted differences up to t)``.

    ``fitted`` is the fitted difference at each row (NULL counts as 0, and the first row
    adds nothing), so ``out`` equals ``value`` at the first row. Errors accumulate; there is
    no bias correction.
    """
    is_first = F.row_number().over(in_order(keys, time)) == 1
    step = F.when(is_first, F.lit(0.0)).otherwise(F.coalesce(F.col(fitted), F.lit(0.0)))
    anchor = anchor_first(positive_log(value), keys, time)
    stepped = df.select("*", step.alias("_step"), anchor.alias("_anchor"))
    return stepped.select(
        *[c for c in df.columns],
        exp_transform(F.col("_anchor") + cumulative_sum("_step", keys, time)).alias(out),
    )


def drift_reconstruction(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Reconstruct values from the drift model of the log-differences (ARIMA(0,1,0) + constant).

    The fitted difference is the mean of the series' log-differences at every row that has
    one, else 0. Series with no log-difference, or whose first value is NULL or not positive,
    give no rows.
    """
    table = detrend_table(df, keys, time, value)
    k = by_series(keys)
    first_value = F.first(value).over(in_order(keys, time).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    withmu = table.select(
        "*",
        F.avg("log_diff").over(k).alias("_mu"),
        first_value.alias("_first"),
    ).where(F.col("_mu").isNotNull() & (F.col("_first") > 0))
    fitted = withmu.select(
        *keys, time, value,
        F.when(F.col("log_diff").isNotNull(), F.col("_mu")).alias("_fitted"),
    )
    return back_transform(fitted, keys, time, value, "_fitted", "predicted").select(
        *keys, time, F.col(value).alias("actual"), "predicted"
    )


__all__ = [
    "align_add",
    "align_subtract",
    "anchor_first",
    "as_series",
    "back_transform",
    "by_series",
    "cumulative_sum",
    "detrend_table",
    "difference",
    "drift_reconstruction",
    "drop_missing",
    "in_order",
    "lagged",
    "log_difference_rows",
    "log_differences",
    "log_transform",
    "panel_profile",
    "panel_totals",
    "revision_deltas",
    "running_total",
    "series_head",
    "series_length",
    "series_tail",
    "shift",
]
