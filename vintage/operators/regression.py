"""Least-squares autoregressions of order 0 to 2, computed entirely with Spark aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.operators.series import align_subtract, back_transform, in_order, log_difference_rows

MIN_ROWS = 4
#: Sums of squares up to here are rounding errors of log-differences that are all alike.
ZERO = 1e-18


def _models(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """``keys, n, models``: per series the number of values and, for p = 0, 1, 2, the regression of
    ``x_t`` on a constant and ``x_{t-1} … x_{t-p}`` over positions t = 3 … n.

    The normal equations are solved from covariances, which need one pass with partial
    aggregation. NULL values are skipped; every series of ``df`` gets a row. Coefficients are NULL
    when the regressors depend on each other.
    """
    w = in_order(keys, time)
    values = df.where(F.col(value).isNotNull())
    lagged = values.select(*keys, F.col(value).alias("y"), F.lag(value, 1).over(w).alias("l1"), F.lag(value, 2).over(w).alias("l2"))

    def used(c: str) -> Column:
        return F.when(F.col("l2").isNotNull(), F.col(c))

    moments = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(used(c)).alias(m) for c, m in (("y", "m0"), ("l1", "m1"), ("l2", "m2"))],
        *[F.var_pop(used(c)).alias(v) for c, v in (("y", "v0"), ("l1", "v1"), ("l2", "v2"))],
        F.covar_pop(used("l1"), used("l2")).alias("c12"),
        F.covar_pop(used("y"), used("l1")).alias("c01"),
        F.covar_pop(used("y"), used("l2")).alias("c02"),
    )
    m0, m1, m2, v0, v1, v2, c12, c01, c02 = map(F.col, ("m0", "m1", "m2", "v0", "v1", "v2", "c12", "c01", "c02"))
    det, no = v1 * v2 - c12 * c12, F.lit(None).cast("double")
    single, double = v1 > ZERO, (v1 > ZERO) & (det > 1e-12 * v1 * v2)
    b1 = F.when(single, c01 / v1)
    a1, a2 = F.when(double, (c01 * v2 - c02 * c12) / det), F.when(double, (c02 * v1 - c01 * c12) / det)

    def model(p: int, const: Column, ar1: Column, ar2: Column, left: Column) -> Column:
        rss = F.when(left.isNotNull(), F.greatest(F.lit(0.0), (F.col("n") - 2) * left))
        return F.struct(F.lit(p).alias("p"), const.alias("const"), ar1.alias("ar1"), ar2.alias("ar2"), rss.alias("rss"))

    models = F.array(
        model(0, m0, no, no, v0),
        model(1, m0 - b1 * m1, b1, no, v0 - b1 * c01),
        model(2, m0 - a1 * m1 - a2 * m2, a1, a2, v0 - a1 * c01 - a2 * c02),
    )
    return df.select(*keys).distinct().join(moments.select(*keys, "n", models.alias("models")), list(keys), "left")


def ar2_least_squares(df: DataFrame, keys: Sequence[str], time: str, value: str, min_rows: int = MIN_ROWS) -> DataFrame:
    """Conditional least squares of ``x_t`` on ``1, x_{t-1}, x_{t-2}`` per series.

    One row per series of ``df``: ``const, ar1, ar2, rss, sigma2, n_used, status`` where
    ``n_used = n - 2``; ``too_short`` when fewer than ``min_rows`` rows are usable,
    ``degenerate`` when the design is singular.
    """
    m, n_used = F.col("models")[2], F.coalesce("n", F.lit(0)) - 2
    status = F.when(n_used < min_rows, "too_short").when(m["ar1"].isNull(), "degenerate").otherwise("ok")
    fits = _models(df, keys, time, value).select(*keys, m.alias("m"), n_used.cast("int").alias("n_used"), status.alias("status"))
    ok = F.col("status") == "ok"
    return fits.select(
        *keys,
        *[F.when(ok, F.col("m")[c]).alias(c) for c in ("const", "ar1", "ar2", "rss")],
        F.when(ok, F.col("m")["rss"] / (F.col("n_used") - 3)).alias("sigma2"),
        "n_used",
        "status",
    )


def compare_autoregressions(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """The models with p = 0 (drift only), 1 and 2 of every series, ranked by AIC.

    Returns ``keys, p, const, ar1, ar2, n_used, rss, aic, rank, status``, three rows per series of
    ``df``. All models use the same rows, so their AICs compare; the smaller p wins ties. Models
    that are ``too_short`` or ``degenerate`` (dependent regressors, or nothing left to explain)
    have no numbers and no rank.
    """
    fits = _models(df, keys, time, value).select(
        *keys,
        F.greatest(F.coalesce("n", F.lit(0)) - 2, F.lit(0)).cast("int").alias("n_used"),
        "models",
        F.explode(F.array(*map(F.lit, range(3)))).alias("p"),
    )
    m, n_used = F.get("models", F.col("p")), F.col("n_used")
    status = (
        F.when(n_used < MIN_ROWS, "too_short").when(F.coalesce(m["rss"], F.lit(0.0)) <= ZERO, "degenerate").otherwise("ok")
    )
    fits = fits.select(*keys, "p", "n_used", m.alias("m"), status.alias("status"))
    ok = F.col("status") == "ok"
    numbers = fits.select(*keys, "p", "n_used", "status", *[F.when(ok, F.col("m")[c]).alias(c) for c in ("const", "ar1", "ar2", "rss")])
    scored = numbers.withColumn("aic", n_used * F.log(F.col("rss") / n_used) + 2 * (F.col("p") + 1))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("aic").asc_nulls_last(), "p"))
    return scored.select(
        *keys, "p", "const", "ar1", "ar2", "n_used", "rss", "aic", F.when(ok, rank).alias("rank"), "status"
    )


def fitted_values(df: DataFrame, models: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """``keys, time, fitted`` for position 3 on, from one model per series (``const, ar1, ar2``)."""
    w = in_order(keys, time)
    lagged = df.where(F.col(value).isNotNull()).select(
        *keys, time, F.lag(value, 1).over(w).alias("l1"), F.lag(value, 2).over(w).alias("l2")
    )
    part = [F.coalesce(F.col(a) * F.col(x), F.lit(0.0)) for a, x in (("ar1", "l1"), ("ar2", "l2"))]
    used = lagged.where(F.col("l2").isNotNull()).join(models.select(*keys, "const", "ar1", "ar2"), list(keys))
    return used.select(*keys, time, (F.col("const") + part[0] + part[1]).alias("fitted"))


def residual_sum_of_squares(actual: DataFrame, fitted: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """``keys, rss``: squared differences of ``fitted`` and ``value``, over the times that have both."""
    residual = align_subtract(fitted, actual, keys, time, "fitted", value, "residual")
    return residual.groupBy(*keys).agg(F.sum(F.col("residual") * F.col("residual")).alias("rss"))


def reconstruct(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """``keys, time, actual, predicted, p``: values rebuilt from the best-ranked regression of their
    log-differences, accumulated from the first value.

    ``predicted`` and ``p`` are NULL for series without a usable model.
    """
    x = log_difference_rows(df, keys, time, value)
    best = compare_autoregressions(x, keys, time, "x").where("rank = 1")
    fitted = fitted_values(x, best, keys, time, "x")
    rows = df.select(*keys, time, value).join(fitted, [*keys, time], "left").join(best.select(*keys, "p"), list(keys), "left")
    rebuilt = back_transform(rows, keys, time, value, "fitted", "predicted")
    return rebuilt.select(*keys, time, F.col(value).alias("actual"), F.when(F.col("p").isNotNull(), F.col("predicted")).alias("predicted"), "p")
