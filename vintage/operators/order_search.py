"""The best ARIMA order of every series, without fitting all orders.

The candidates are ARIMA(p,1,q) on log values with p and q from 0 to 2. An order is a special case of
those with a larger p and q, so it cannot have less squared error than they. The smallest order and all
mixed ones are fitted first. Another one is fitted only if it would win on AIC with the squared error of
the worst of the larger ones. What is left out could not have won, provided that the fits of the larger
ones have found their least squares.

Every (series, order) pair is a row of its own, dealt out over the tasks. A task fits its rows together,
as one NumPy array with a line for each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.operators.arima import MIN_VALUES, ZERO
from vintage.operators.arrays import ordered_arrays, side_by_side
from vintage.operators.series import log_difference_rows
from vintage.session import ship_package

FIRST = ((0, 0), (1, 1), (2, 1), (1, 2), (2, 2))
REST = ((1, 0), (0, 1), (2, 0), (0, 2))
#: Where fits start: two partial autocorrelations for each side of the model.
STARTS = ((0.5, 0.1, -0.2, 0.1), (-0.5, 0.1, 0.2, 0.1), (0.1, 0.1, 0.6, -0.1), (0.8, -0.3, -0.6, 0.2))
STEPS = 25
#: Rows fitted at once, few enough for the processor's cache.
ROWS = 200
_LIMIT = np.arctanh(0.99)
_FIT = "coefficients array<double>, rss double"


def coefficients(u: np.ndarray) -> np.ndarray:
    """(a1, a2, m1, m2) for any four real numbers, always stationary and invertible."""
    r = np.tanh(u)
    return np.stack([r[..., 0] * (1 - r[..., 1]), r[..., 1], -r[..., 2] * (1 - r[..., 3]), -r[..., 3]], axis=-1)


def _changes(u: np.ndarray) -> np.ndarray:
    """How fast each coefficient (second axis) changes with each of the four numbers (third axis)."""
    r = np.tanh(u)
    r0, r1, r2, r3 = r.T
    d0, d1, d2, d3 = (1 - r**2).T
    found = np.zeros((len(u), 4, 4))
    found[:, 0, 0], found[:, 0, 1], found[:, 1, 1] = d0 * (1 - r1), -r0 * d1, d1
    found[:, 2, 2], found[:, 2, 3], found[:, 3, 3] = -d2 * (1 - r3), r2 * d3, -d3
    return found


def _undo(x: np.ndarray, m1: np.ndarray, m2: np.ndarray) -> np.ndarray:
    """The shocks whose moving average is ``x`` (time, series), after two rows of 0 for what precedes them."""
    shocks, part = np.zeros((len(x) + 2, x.shape[1])), np.empty(x.shape[1])
    for t, now in enumerate(shocks[2:]):
        np.multiply(m1, shocks[t + 1], out=part)
        np.subtract(x[t], part, out=now)
        np.multiply(m2, shocks[t], out=part)
        now -= part
    return shocks


def _regressed(x: np.ndarray, a1: np.ndarray, a2: np.ndarray) -> np.ndarray:
    """What the two values before leave of each value of ``x``, whose first two rows only precede the others."""
    return x[2:] - a1 * x[1:-1] - a2 * x[:-2]


def one_step_errors(z: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Errors of predicting each value of every line of ``z``; what precedes a line counts as 0.

    Lines are filled up with NaN at their end, where errors are 0.
    """
    a1, a2, m1, m2 = c.T
    values = np.pad(np.nan_to_num(z).T, ((2, 0), (0, 0)))
    return _undo(_regressed(values, a1, a2), m1, m2)[2:].T * ~np.isnan(z)


def _squares(z: np.ndarray, u: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of squared errors of each column of ``z``, and the equations of the best step from ``u``: the products of
    the slopes of its errors with each other and with the errors.

    Columns are filled up with 0 at their beginning, which leaves errors and slopes as they are.
    """
    a1, a2, m1, m2 = coefficients(u).T
    # An error falls with a1 and a2 as the shocks behind the values did one and two months before, with m1 and m2 as
    # those behind the errors did.
    behind = _undo(z, m1, m2)
    errors = _regressed(behind, a1, a2)
    slopes = [behind[1:-1], behind[:-2]]
    if free[:, 2:].any():
        again = _undo(errors, m1, m2)
        slopes += [again[1:-1], again[:-2]]
    dot = lambda x, y: np.einsum("ts,ts->s", x, y)
    square, slope = np.zeros((len(u), 4, 4)), np.zeros((len(u), 4))
    for i, x in enumerate(slopes):
        if free[:, i].any():
            slope[:, i] = -dot(x, errors)
            for j, y in enumerate(slopes[: i + 1]):
                square[:, i, j] = square[:, j, i] = dot(x, y)
    change = _changes(u) * free[:, None, :]
    turned = change.transpose(0, 2, 1)
    return dot(errors, errors), turned @ square @ change, (turned @ slope[:, :, None])[:, :, 0]


def least_squares(z: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and sum of squared errors of each line of ``z``; only those ``free`` differ from 0.

    Damped Gauss–Newton steps from each of :data:`STARTS`, of which the best end counts.
    """
    ends = np.zeros(z.shape[::-1])
    for k, line in enumerate(z):
        values = line[~np.isnan(line)]
        ends[len(ends) - len(values) :, k] = values
    # All starts of all lines are columns of one array.
    ends, free = np.tile(ends, len(STARTS)), np.tile(free, (len(STARTS), 1))
    u = np.arctanh(np.repeat(STARTS, len(z), axis=0)) * free
    trial, rss, damping = u, np.full(len(u), np.inf), np.full(len(u), 1e-3)
    square, slope = np.zeros((len(u), 4, 4)), np.zeros((len(u), 4))
    for _ in range(STEPS):
        total, *equations = _squares(ends, trial, free)
        better = total < rss
        u, rss = np.where(better[:, None], trial, u), np.where(better, total, rss)
        square[better], slope[better] = (part[better] for part in equations)
        damping = np.clip(np.where(better, damping / 5, damping * 5), 1e-9, 1e9)
        scale = np.einsum("rii->ri", square)
        scale = damping[:, None] * scale + 1e-12 * scale.max(axis=1, keepdims=True) + 1e-300
        step = np.linalg.solve(square + scale[:, :, None] * np.eye(4), slope[:, :, None])[:, :, 0]
        trial = np.clip(u - step, -_LIMIT, _LIMIT) * free
    first = np.argmin(rss.reshape(len(STARTS), -1), axis=0)
    best = coefficients(u.reshape(len(STARTS), -1, 4)[first, np.arange(len(z))])
    return best, (one_step_errors(z, best) ** 2).sum(axis=1)


def _fit(z: Column, p: Column, q: Column) -> Column:
    @F.pandas_udf(_FIT)
    def fit(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for lines, ps, qs in batches:
            found, free = np.empty((len(lines), 5)), np.stack([ps > 0, ps > 1, qs > 0, qs > 1], axis=1)
            # Rows of one order and about the same length share their work best.
            rows = np.lexsort((lines.map(len), qs, ps))
            for at in range(0, len(rows), ROWS):
                part = rows[at : at + ROWS]
                found[part] = np.column_stack(least_squares(side_by_side(lines.iloc[part].to_numpy()), free[part]))
            yield pd.DataFrame({"coefficients": list(found[:, :4]), "rss": found[:, 4]})

    return fit(z, p, q)


def best_orders(df: DataFrame, keys: Sequence[str], time: str, value: str, fit_all: bool = False) -> DataFrame:
    """The order with the lowest AIC: ``keys, p, d, q, mean, ar, ma, sigma2, aic, n_used, n_fitted, status``.

    One row per series. ``n_fitted`` tells how many of the nine orders were fitted; ``fit_all`` fits them
    all. The smaller model wins ties. Series with fewer than :data:`~vintage.operators.arima.MIN_VALUES`
    log-differences are ``too_short``, those whose log-differences are all alike ``degenerate``; neither has numbers.
    """
    ship_package(df.sparkSession)
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda done, v: done + v)
    n = F.col("n_used")
    series = ordered_arrays(log_difference_rows(df, keys, time, value), keys, time, "x").withColumn("n_used", F.size("values"))
    series = series.withColumn("mean", F.when(n > 0, total(F.col("values")) / n))
    series = series.select(*keys, "n_used", "mean", F.transform("values", lambda v: v - F.col("mean")).alias("z"))
    spread = total(F.transform("z", lambda v: v * v))
    status = F.when(n < MIN_VALUES, "too_short").when(spread <= ZERO * n, "degenerate").otherwise("ok")
    # Both rounds of fits and the result start from the series.
    series = series.withColumn("status", status).checkpoint()

    def fits(rows: DataFrame, orders: Sequence[tuple[int, int]], wanted: Column) -> DataFrame:
        choices = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(q).alias("q")) for p, q in orders])
        pairs = rows.withColumn("order", F.explode(choices)).select("*", "order.*").filter(wanted)
        # A stated number of partitions keeps few but costly rows from being put into one task.
        pairs = pairs.select(*keys, "n_used", "z", "p", "q").repartition(partitions, *keys, "p", "q")
        fitted = pairs.select(*keys, "n_used", "p", "q", _fit(F.col("z"), F.col("p"), F.col("q")).alias("m"))
        return fitted.select(*keys, "n_used", "p", "q", "m.*").withColumn("aic", aic(F.col("rss")))

    def aic(rss: Column) -> Column:
        return n * F.log(rss / n) + 2 * (F.col("p") + F.col("q") + 1)

    usable = series.filter("status = 'ok'")
    first = fits(usable, FIRST, F.lit(True)).checkpoint()
    known = first.groupBy(*keys).agg(F.collect_list(F.struct("p", "q", "rss")).alias("known"), F.min("aic").alias("to_beat"))
    larger = F.filter("known", lambda m: (m["p"] >= F.col("p")) & (m["q"] >= F.col("q")))
    could_win = F.lit(True) if fit_all else aic(F.array_max(F.transform(larger, lambda m: m["rss"]))) <= F.col("to_beat")
    rest = fits(usable.join(known, list(keys)), REST, could_win)
    best = first.unionByName(rest).groupBy(*keys).agg(
        F.min_by(F.struct("p", "q", "coefficients", "rss", "aic"), F.struct("aic", F.col("p") + F.col("q"), "p")).alias("m"),
        F.count("*").cast("int").alias("n_fitted"),
    )
    c = F.col("m.coefficients")
    return series.join(best, list(keys), "left").select(
        *keys,
        "m.p",
        F.when(F.col("m").isNotNull(), 1).alias("d"),
        "m.q",
        F.when(F.col("m").isNotNull(), F.col("mean")).alias("mean"),
        F.slice(c, F.lit(1), F.col("m.p")).alias("ar"),
        F.slice(c, F.lit(3), F.col("m.q")).alias("ma"),
        (F.col("m.rss") / n).alias("sigma2"),
        "m.aic",
        "n_used",
        F.coalesce("n_fitted", F.lit(0)).alias("n_fitted"),
        "status",
    )
