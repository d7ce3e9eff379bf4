"""Three small ARIMA models of every series, fitted by regressions alone.

The models describe log-differences x with mean μ, ``z_t = x_t - μ``, and shocks e:

- (2,1,0): ``z_t = a1 z_{t-1} + a2 z_{t-2} + e_t``, by least squares;
- (0,1,1): ``z_t = e_t + m1 e_{t-1}``, by the innovations recursion on the autocovariances;
- (1,1,1): ``z_t = a1 z_{t-1} + e_t + m1 e_{t-1}``, by least squares in two stages: a long
  autoregression estimates the shocks, then z is regressed on its own last value and the last shock.

Both moving averages are then refined: each step regresses the one-step errors on how they react to the
coefficients, which leads to the least sum of squared errors.

Each series is one row with its values as an array in time order, so it is sorted once for all models. The
arrays are bounded by the months that the data span; the number of series is what grows. First guesses and
predictions are Spark column expressions; the steps that refine a moving average run on many series at once, as
one NumPy array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.operators.arrays import ordered_arrays, side_by_side
from vintage.operators.series import back_transform, log_difference_rows
from vintage.session import ship_package

#: Lags of the long autoregression and steps of the innovations recursion.
LAGS = 13
#: Series with fewer log-differences get no model.
MIN_VALUES = 3 * LAGS
ORDERS = ((2, 1, 0), (0, 1, 1), (1, 1, 1))
#: Steps that refine a moving average.
STEPS = 12
#: Series refined at once, which bounds a task's memory.
TOGETHER = 500
#: Variances up to here are rounding errors of log-differences that are all alike.
ZERO = 1e-18
_NUMBERS = "array<double>"


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def autocovariances(z: Column, lags: int = LAGS) -> Column:
    """``sum(z_t z_{t-k}) / n`` for k = 0 … ``lags``; ``z`` is centred and has more values than that."""
    n = F.size(z)
    return F.transform(
        F.sequence(F.lit(0), F.lit(lags)), lambda k: _dot(F.slice(z, k + 1, n - k), F.slice(z, F.lit(1), n - k)) / n
    )


def long_autoregression(gamma: Column, lags: int = LAGS) -> Column:
    """Coefficients of lag 1 … ``lags`` from the autocovariances, by the Levinson–Durbin recursion."""
    start = F.struct(F.array().cast(_NUMBERS).alias("a"), gamma[0].alias("v"))

    def step(done: Column, k: Column) -> Column:
        new = (F.get(gamma, k) - _dot(done["a"], F.reverse(F.slice(gamma, F.lit(2), k - 1)))) / done["v"]
        return _with(
            new,
            lambda c: F.struct(
                F.concat(F.zip_with(done["a"], F.reverse(done["a"]), lambda x, y: x - c * y), F.array(c)).alias("a"),
                (done["v"] * (1 - c * c)).alias("v"),
            ),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(lags)), start, step)["a"]


def innovations(gamma: Column, steps: int = LAGS) -> Column:
    """Moving-average coefficients of lag 1 … ``steps`` from the autocovariances.

    Row n of the recursion holds how the prediction of value n weighs the errors of values 0 … n - 1; the
    last row, read backwards, estimates the coefficients.
    """
    start = F.struct(F.array(gamma[0]).alias("v"), F.array(F.array().cast(_NUMBERS)).alias("rows"))

    def weigh(done: Column, n: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), n - 1),
            F.array().cast(_NUMBERS),
            lambda row, k: F.concat(
                row,
                F.array(
                    (F.get(gamma, n - k) - _dot(F.zip_with(F.get(done["rows"], k), row, lambda x, y: x * y), F.slice(done["v"], F.lit(1), k)))
                    / F.get(done["v"], k)
                ),
            ),
        )

    def step(done: Column, n: Column) -> Column:
        return _with(
            weigh(done, n),
            lambda row: F.struct(
                F.concat(done["v"], F.array(gamma[0] - _dot(F.transform(row, lambda x: x * x), done["v"]))).alias("v"),
                F.concat(done["rows"], F.array(row)).alias("rows"),
            ),
        )

    return F.reverse(F.element_at(F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["rows"], -1))


def _two_coefficients(y: Column, a: Column, b: Column) -> Column:
    """Least squares of ``y`` on ``a`` and ``b`` without a constant; null when they depend on each other."""
    sums = F.struct(*[_dot(*p).alias(n) for n, p in {"aa": (a, a), "bb": (b, b), "ab": (a, b), "ya": (y, a), "yb": (y, b)}.items()])

    def solve(s: Column) -> Column:
        det = s["aa"] * s["bb"] - s["ab"] * s["ab"]
        found = F.array((s["ya"] * s["bb"] - s["yb"] * s["ab"]) / det, (s["yb"] * s["aa"] - s["ya"] * s["ab"]) / det)
        return F.when(det > 1e-12 * s["aa"] * s["bb"], found)

    return _with(sums, solve)


def _invertible(ma: Column) -> Column:
    # A moving average of m and one of 1/m have the same autocorrelations; shocks can be told from one only.
    return F.when(F.abs(ma) > 1, 1 / ma).otherwise(ma)


def _errors_and_slopes(z: np.ndarray, a1: np.ndarray, m1: np.ndarray) -> np.ndarray:
    """One-step errors of each column of ``z`` and how fast they fall with a1 and m1: (3, time, series)."""
    found = np.zeros((3, len(z) + 1, z.shape[1]))
    past = np.concatenate([np.zeros((1, z.shape[1])), z])
    for t in range(1, len(past)):
        found[0, t] = past[t] - a1 * past[t - 1]
        found[1, t] = past[t - 1]
        found[2, t] = found[0, t - 1]
        found[:, t] -= m1 * found[:, t - 1]
    return found[:, 1:]


def refined(z: np.ndarray, a1: np.ndarray, m1: np.ndarray, with_a1: bool, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best of ``steps`` Gauss–Newton estimates of a1 and m1, the start included, and its sum of squared errors.

    Each column of ``z`` is a series, filled up with NaN at its end. Without ``with_a1`` the autoregressive
    coefficient stays as it is.
    """
    known, values = ~np.isnan(z), np.nan_to_num(z)
    a1, m1 = np.clip(a1, -0.99, 0.99), np.clip(m1, -0.99, 0.99)
    best, least = np.stack([a1, m1]), np.full(z.shape[1], np.inf)
    for _ in range(steps + 1):
        e, da, dm = _errors_and_slopes(values, a1, m1) * known
        rss, aa, bb, ab, ea, eb = ((x * y).sum(axis=0) for x, y in ((e, e), (da, da), (dm, dm), (da, dm), (e, da), (e, dm)))
        better = rss < least
        best, least = np.where(better, (a1, m1), best), np.where(better, rss, least)
        if with_a1:
            det = aa * bb - ab * ab
            usable = det > 1e-12 * aa * bb
            det = np.where(usable, det, 1)
            by_a, by_m = (ea * bb - eb * ab) / det, (eb * aa - ea * ab) / det
        else:
            usable = bb > 0
            by_a, by_m = 0.0, eb / np.where(usable, bb, 1)
        a1 = np.where(usable, np.clip(a1 + by_a, -0.99, 0.99), a1)
        m1 = np.where(usable, np.clip(m1 + by_m, -0.99, 0.99), m1)
    return *best, least


def _moving_averages(z: Column, ma: Column, a1: Column, m1: Column) -> Column:
    """Refined coefficients of (0,1,1) and (1,1,1) from the values of each series and first guesses (ma, a1, m1)."""

    @F.pandas_udf("ma double, a1 double, m1 double")
    def refine(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty((0, 3))]
            for at in range(0, len(batch[0]), TOGETHER):
                lines, ma, a1, m1 = (part.iloc[at : at + TOGETHER].to_numpy() for part in batch)
                z, zero = side_by_side(lines).T, np.zeros(len(lines))
                ma = refined(z, zero, ma, with_a1=False)[1]
                # The sum of squares can have several dips. The second start makes sure that the larger model fits
                # no worse than the smaller one, the third follows an oscillating series.
                starts = (a1, m1), (zero, ma), (zero - 0.5, zero + 0.5)
                ends = np.stack([refined(z, *start, with_a1=True) for start in starts])
                first = np.lexsort((ends[:, 1], ends[:, 0], ends[:, 2]), axis=0)[0]
                found.append(np.column_stack([ma, ends[first, :2, np.arange(len(lines))]]))
            yield pd.DataFrame(np.concatenate(found), columns=["ma", "a1", "m1"])

    return refine(z, ma, a1, m1)


def filtered(z: Column, a1: Column, a2: Column, m1: Column) -> Column:
    """One-step predictions of ``z``, each shock carried on to the next value. What precedes is taken as 0."""
    start = F.struct(*[F.lit(0.0).alias(n) for n in ("z1", "z2", "e1")], F.array().cast(_NUMBERS).alias("fitted"))

    def step(past: Column, now: Column) -> Column:
        return _with(
            a1 * past["z1"] + a2 * past["z2"] + m1 * past["e1"],
            lambda fit: F.struct(
                now.alias("z1"), past["z1"].alias("z2"), (now - fit).alias("e1"), F.concat(past["fitted"], F.array(fit)).alias("fitted")
            ),
        )

    return F.aggregate(z, start, step)["fitted"]


def _fits(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Per series and order: ``keys, times, x, n_used, p, d, q, mean, a1, a2, m1, fitted, rss, status``."""
    ship_package(df.sparkSession)
    # A stated number of partitions keeps few but costly series from being put into one task.
    df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    rows = ordered_arrays(log_difference_rows(df, keys, time, value), keys, time, "x").withColumnRenamed("values", "x")
    n, long_enough = F.size("x"), F.size("x") >= MIN_VALUES
    rows = rows.withColumn("mean", F.aggregate("x", F.lit(0.0), lambda total, v: total + v) / F.when(n > 0, n))
    rows = rows.withColumn("z", F.transform("x", lambda v: v - F.col("mean")))
    rows = rows.withColumn("gamma", F.when(long_enough, autocovariances(F.col("z"))))
    usable = F.col("gamma")[0] > ZERO
    z, zero = F.col("z"), F.lit(0.0)
    rows = rows.withColumn("long_ar", F.when(usable, F.reverse(long_autoregression(F.col("gamma")))))
    # The first shock is that of value LAGS + 1.
    shocks = F.transform(
        F.sequence(F.lit(1), n - LAGS), lambda at: F.get(z, at + LAGS - 1) - _dot(F.slice(z, at, LAGS), F.col("long_ar"))
    )
    rows = rows.withColumn("shocks", F.when(F.col("long_ar").isNotNull(), shocks))
    from_value = lambda first, last: F.slice(z, F.lit(first), n - first + 1 - last)
    ar = _two_coefficients(from_value(3, 0), from_value(2, 1), from_value(1, 2))
    mixed = _two_coefficients(
        from_value(LAGS + 2, 0), from_value(LAGS + 1, 1), F.slice("shocks", 1, F.size("shocks") - 1)
    )
    rows = (
        rows.withColumn("ar", F.when(usable, ar))
        .withColumn("ma", F.when(usable, innovations(F.col("gamma"))[0]))
        .withColumn("mixed", F.when(usable, mixed))
    )
    guesses = _invertible(F.col("ma")), F.col("mixed")[0], _invertible(F.col("mixed")[1])
    best = _moving_averages(z, *guesses)
    rows = rows.withColumn("best", best)
    rows = rows.withColumn("ma", F.when(F.col("ma").isNotNull(), F.col("best.ma")))
    rows = rows.withColumn("mixed", F.when(F.col("mixed").isNotNull(), F.struct("best.a1", "best.m1")))
    def model(order: tuple[int, int, int], a1: Column, a2: Column, m1: Column) -> Column:
        numbers = [F.lit(k).alias(name) for name, k in zip("pdq", order, strict=True)]
        return F.struct(*numbers, a1.alias("a1"), a2.alias("a2"), m1.alias("m1"))

    models = F.array(
        model(ORDERS[0], F.col("ar")[0], F.col("ar")[1], zero),
        model(ORDERS[1], zero, zero, F.col("ma")),
        model(ORDERS[2], F.col("mixed.a1"), zero, F.col("mixed.m1")),
    )
    each = rows.select(*keys, "times", "x", "z", "mean", n.alias("n_used"), usable.alias("usable"), F.explode(models).alias("m"))
    each = each.select(*keys, "times", "x", "z", "mean", "n_used", "usable", "m.*")
    stationary = (F.abs("a2") < 1) & (F.col("a1") + F.col("a2") < 1) & (F.col("a2") - F.col("a1") < 1)
    status = (
        F.when(F.col("n_used") < MIN_VALUES, "too_short")
        .when(~F.coalesce("usable", F.lit(False)) | F.col("a1").isNull() | F.col("m1").isNull(), "degenerate")
        .when(~stationary, "not_stationary")
        .otherwise("ok")
    )
    each = each.withColumn("status", status)
    fitted = F.when(F.col("status") == "ok", filtered(F.col("z"), F.col("a1"), F.col("a2"), F.col("m1")))
    each = each.withColumn("fitted", fitted)
    errors = F.zip_with("z", "fitted", lambda v, f: v - f)
    return each.withColumn("rss", F.when(F.col("fitted").isNotNull(), _with(errors, lambda e: _dot(e, e))))


def arima_models(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """The three models of every series: ``keys, p, d, q, mean, ar, ma, sigma2, n_used, rss, rank, status``.

    ``ar`` and ``ma`` list the coefficients, ``rss`` is the sum of squared one-step errors of the
    log-differences, and ``rank`` orders a series' models by it. A model without numbers says why in
    ``status``: ``too_short`` (fewer than :data:`MIN_VALUES` log-differences), ``degenerate`` (nothing to
    explain) or ``not_stationary``.
    """
    ok = F.col("status") == "ok"
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("rss").asc_nulls_last(), "p", "q"))
    return _fits(df, keys, time, value).select(
        *keys,
        "p",
        "d",
        "q",
        F.when(ok, F.col("mean")).alias("mean"),
        F.when(ok, F.slice(F.array("a1", "a2"), F.lit(1), F.col("p"))).alias("ar"),
        F.when(ok, F.slice(F.array("m1"), F.lit(1), F.col("q"))).alias("ma"),
        (F.col("rss") / F.col("n_used")).alias("sigma2"),
        "n_used",
        "rss",
        F.when(ok, rank).alias("rank"),
        "status",
    )


def fit_table(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Actual and fitted log-differences of every usable model: ``keys, p, d, q, time, actual_diff,
    fitted_diff, residual``."""
    point = F.arrays_zip("times", "x", "fitted")
    rows = _fits(df, keys, time, value).filter("status = 'ok'").select(*keys, "p", "d", "q", "mean", F.explode(point).alias("at"))
    fitted = F.col("mean") + F.col("at.fitted")
    return rows.select(
        *keys, "p", "d", "q",
        F.col("at.times").alias(time),
        F.col("at.x").alias("actual_diff"),
        fitted.alias("fitted_diff"),
        (F.col("at.x") - fitted).alias("residual"),
    )


def arima_reconstruction(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """``keys, time, actual, predicted, p, d, q``: values rebuilt from the model with the least squared errors.

    Its fitted log-differences are accumulated from the first value and taken back to original units.
    ``predicted`` and the order are NULL for series without a usable model.
    """
    usable = _fits(df, keys, time, value).filter("status = 'ok'")
    best = usable.groupBy(*keys).agg(
        F.min_by(F.struct("p", "d", "q", "mean", "times", "fitted"), F.struct("rss", "p", "q")).alias("m")
    )
    steps = best.select(*keys, F.explode(F.arrays_zip("m.times", "m.fitted")).alias("at"), F.col("m.mean").alias("mean"))
    steps = steps.select(*keys, F.col("at.times").alias(time), (F.col("mean") + F.col("at.fitted")).alias("fitted_step"))
    rows = df.select(*keys, time, value).join(steps, [*keys, time], "left").join(best.select(*keys, "m.p", "m.d", "m.q"), list(keys), "left")
    rebuilt = back_transform(rows, keys, time, value, "fitted_step", "predicted")
    predicted = F.when(F.col("p").isNotNull(), F.col("predicted"))
    return rebuilt.select(*keys, time, F.col(value).alias("actual"), predicted.alias("predicted"), "p", "d", "q")
