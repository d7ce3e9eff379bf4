"""Jobs over the monthly count panel: current panel, transforms, correlograms, unit roots."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.operators import arima, order_search, seasonal
from vintage.operators import correlation as corr
from vintage.operators import series as ser
from vintage.operators import stationarity as st
from vintage.operators.regression import ar2_least_squares, compare_autoregressions
from vintage.sources.panel import current_panel, read_monthly_counts
from vintage.sources.tables import read_table, table_path, write_table
from vintage.streaming.delivery_log import append, next_number, read_log
from vintage.streaming.jobs import merge_panel, read_panel

KEYS = ["series_id"]
TIME = "month"
VALUE = "passengers"
#: Months from here on are checked against models of the months before.
NEW_MONTHS = dt.date(2023, 1, 1)
MODEL_SCHEMA = (
    T.StructType()
    .add("series_id", "string")
    .add("ma", "double")
    .add("seasonal_ma", "double")
    .add("sigma2", "double")
    .add("n_used", "integer")
    .add("status", "string")
)


def raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw monthly count deliveries of ``data_dir``."""
    return read_monthly_counts(spark, posixpath.join(data_dir, "monthly_counts.parquet"))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current panel: one row per series and month, revisions applied."""
    return current_panel(raw_counts(spark, data_dir))


def log_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-differences ``x`` of every series (NULL differences dropped, order kept)."""
    return ser.log_differences(panel(spark, data_dir), KEYS, TIME, VALUE, "x")


def log_diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-differences ``x`` with their NULLs, so that every series has rows."""
    return ser.log_difference_rows(panel(spark, data_dir), KEYS, TIME, VALUE)


def series_panel_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered counts into the panel table and return it: one current count per series and month."""
    log = table_path(spark, "series_panel_current", data_dir)
    merge_panel(spark, raw_counts(spark, data_dir), log)
    return read_panel(spark, log)


def series_log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.log_transform(panel(spark, data_dir), KEYS, TIME, VALUE, "log_passengers")


def series_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.lagged(panel(spark, data_dir), KEYS, TIME, VALUE)


def series_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return p.select(*KEYS, TIME, ser.difference(VALUE, KEYS, TIME).alias("diff"))


def series_detrend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.detrend_table(panel(spark, data_dir), KEYS, TIME, VALUE)


def series_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.series_length(panel(spark, data_dir), KEYS, VALUE)


def series_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.series_head(panel(spark, data_dir).select(*KEYS, TIME, VALUE), KEYS, TIME, 5)


def series_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.series_tail(panel(spark, data_dir).select(*KEYS, TIME, VALUE), KEYS, TIME, 5)


def series_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.running_total(panel(spark, data_dir), KEYS, TIME, VALUE, "running_total")


def series_panel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.panel_totals(panel(spark, data_dir), TIME, VALUE)


def series_panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_counts(spark, data_dir)
    return ser.panel_profile(current_panel(raw), raw, KEYS, TIME, VALUE)


def series_revision_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.revision_deltas(raw_counts(spark, data_dir), KEYS, TIME, VALUE)


def series_drift_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.drift_reconstruction(panel(spark, data_dir), KEYS, TIME, VALUE)


def series_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF of the raw counts up to lag 40."""
    return corr.acf(panel(spark, data_dir), KEYS, TIME, VALUE, 40)


def series_raw_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF of the raw counts with white-noise bands and flags, up to lag 40."""
    cg = corr.correlogram(panel(spark, data_dir), KEYS, TIME, VALUE, 40, with_pacf=False)
    return cg.select(*KEYS, "lag", "acf", "lower", "upper", F.col("acf_significant").alias("significant"))


def series_log_diff_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.acf(log_diffs(spark, data_dir), KEYS, TIME, "x", 20)


def series_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.pacf(log_diffs(spark, data_dir), KEYS, TIME, "x", 20)


def log_diff_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.correlogram(log_diffs(spark, data_dir), KEYS, TIME, "x", 20)


def series_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    cg = log_diff_correlogram(spark, data_dir)
    return cg.select(*KEYS, "lag", "acf", "pacf", "lower", "upper", "acf_significant", "pacf_significant")


def series_order_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    cg = log_diff_correlogram(spark, data_dir).where(F.col("n") >= 2)
    return corr.suggest_order(cg, KEYS)


def series_seasonal_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return corr.seasonal_peak(corr.correlogram(log_diffs(spark, data_dir), KEYS, TIME, "x", 20, with_pacf=False), KEYS)


def series_adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.adf_test(log_diff_rows(spark, data_dir), KEYS, TIME, "x")


def series_adf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.adf_report(series_adf_test(spark, data_dir), KEYS)


def series_stationarity_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stationarity_verdict(series_adf_test(spark, data_dir), KEYS)


def series_ar_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    return ar2_least_squares(log_diff_rows(spark, data_dir), KEYS, TIME, "x")


def series_regression_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift, AR(1) and AR(2) least-squares models of each series' log-differences, ranked by AIC."""
    return compare_autoregressions(log_diff_rows(spark, data_dir), KEYS, TIME, "x")


def series_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three ARIMA models of every series with their coefficients, ranked by residual sum of squares."""
    return arima.arima_models(panel(spark, data_dir), KEYS, TIME, VALUE)


def series_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and fitted log-differences of every month under each of the three ARIMA models."""
    return arima.fit_table(panel(spark, data_dir), KEYS, TIME, VALUE)


def series_arima_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every series rebuilt from its best ARIMA model, in original units."""
    return arima.arima_reconstruction(panel(spark, data_dir), KEYS, TIME, VALUE)


def series_order_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ARIMA order with the lowest AIC of every series, p and q from 0 to 2, with its coefficients."""
    return order_search.best_orders(panel(spark, data_dir), KEYS, TIME, VALUE)


def series_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, yearly cycle, seasonally adjusted counts and remainder of every series."""
    return seasonal.decompose(panel(spark, data_dir), KEYS, TIME, VALUE)


def seasonal_arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and shock variance of every series' seasonal model."""
    models = seasonal.seasonal_models(panel(spark, data_dir), KEYS, TIME, VALUE)
    return models.select(*KEYS, "ma", "seasonal_ma", "sigma2", "n_used", "status")


def series_forecast_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 12 months of every series, with intervals, from a seasonal model."""
    return seasonal.seasonal_forecasts(panel(spark, data_dir), KEYS, TIME, VALUE)


def series_new_month_check(spark: SparkSession, data_dir: str, since: dt.date = NEW_MONTHS) -> DataFrame:
    """Counts from ``since`` on against what each series' stored seasonal model expects, unusual ones flagged.

    Models are fitted to the months before ``since`` and stored. Later runs fit only series that have none.
    """
    counts = panel(spark, data_dir).checkpoint()
    log = table_path(spark, f"seasonal_models_{since:%Y%m}", data_dir)
    stored = read_log(spark, log, MODEL_SCHEMA)
    unknown = counts.where(F.col(TIME) < F.lit(since)).join(stored, KEYS, "left_anti")
    if not unknown.isEmpty():
        models = seasonal.seasonal_models(unknown, KEYS, TIME, VALUE).select(*MODEL_SCHEMA.names)
        append(spark, models, log, next_number(spark, log))
    return seasonal.check_new_months(counts, read_log(spark, log, MODEL_SCHEMA), KEYS, TIME, VALUE, since)


def series_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of seasonal and two simple forecasts over every series' last 12 months.

    The panel is used by both the forecasts and the counts they are held against, so it is
    checkpointed.
    """
    return seasonal.backtest(panel(spark, data_dir).checkpoint(), KEYS, TIME, VALUE)


def series_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One screening row per series, written as a table replaced on every run.

    The log-differences are written once and read back, so that the correlogram and the ADF
    test share one computation of the current panel.
    """
    x_path = table_path(spark, "series_log_diffs", data_dir)
    write_table(log_diffs(spark, data_dir), x_path)
    x = read_table(spark, x_path)
    shapes = corr.correlogram(x, KEYS, TIME, "x", 20).groupBy(*KEYS).agg(
        F.first("n").cast("long").alias("n"),
        corr.significant_run("pacf_significant").alias("p"),
        corr.significant_run("acf_significant").alias("q"),
        corr.highest_peak()["lag"].alias("seasonal_lag"),
    )
    verdict = st.stationarity_verdict(st.adf_test(x, KEYS, TIME, "x"), KEYS, keep=["statistic"])
    out = shapes.join(verdict, KEYS, "left").select(
        *KEYS, "n", "statistic", "p_value", "status", "stationary", "p", "q", "seasonal_lag"
    )
    path = table_path(spark, "series_diagnostics", data_dir)
    write_table(out, path)
    return read_table(spark, path)
