"""Augmented Dickey–Fuller unit-root test with a constant and the lag chosen by AIC.

For a series ``x`` of ``n`` values: regress ``Δx_t`` on a constant, ``x_{t−1}`` and
``Δx_{t−1} … Δx_{t−k}``. With ``maxlag = min(ceil(12 (n/100)^¼), floor(n/2) − 2)``, every
``k = 0 … maxlag`` is fitted on the same last ``m = n − 1 − maxlag`` rows and the lowest
``m ln(RSS/m) + 2(k + 2)`` wins (the smaller ``k`` on ties). That ``k`` is refitted on all
``n − 1 − k`` usable rows; the statistic is the t-ratio of the ``x_{t−1}`` coefficient with
residual variance ``RSS / (n_obs − k − 2)``. p-values (MacKinnon 1994) and critical values
(MacKinnon 2010) are column expressions.

Series shorter than 10 values are ``too_short``; a singular regression or a zero RSS is
``degenerate``. Such rows carry NULL numbers instead of failing the job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.functions.stats import adf_significance
from vintage.operators.arrays import ordered_arrays
from vintage.session import ship_package

MIN_LENGTH = 10
ADF_COLUMNS = ["statistic", "p_value", "lags_used", "n_obs", "crit_1", "crit_5", "crit_10", "status"]
ADF_LABELS = {
    "statistic": "Test Statistic",
    "p_value": "p-value",
    "lags_used": "#Lags Used",
    "n_obs": "Number of Observations Used",
    "crit_1": "Critical Value (1%)",
    "crit_5": "Critical Value (5%)",
    "crit_10": "Critical Value (10%)",
}


def _design(x: np.ndarray, dx: np.ndarray, k: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``i = start … n−2`` of Δx: target ``dx[i]``, regressors 1, ``x[i]``, ``dx[i−1..i−k]``."""
    idx = np.arange(start, len(dx))
    cols = [np.ones(len(idx)), x[idx]]
    cols += [dx[idx - j] for j in range(1, k + 1)]
    return np.column_stack(cols), dx[idx]


def _ols(X: np.ndarray, y: np.ndarray):
    if np.linalg.matrix_rank(X) < X.shape[1]:
        return None
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, float(resid @ resid)


def adf_kernel(values) -> tuple:
    """ADF on one series: ``(statistic, lags_used, n_obs, status)``."""
    x = np.asarray(values, dtype=float)
    n = len(x)
    if n < MIN_LENGTH:
        return (None, None, None, "too_short")
    maxlag = min(math.ceil(12.0 * (n / 100.0) ** 0.25), n // 2 - 2)
    dx = np.diff(x)
    m = n - 1 - maxlag
    best_k, best_aic = None, None
    for k in range(maxlag + 1):
        X, y = _design(x, dx, k, maxlag)
        fit = _ols(X, y)
        if fit is None or fit[1] == 0:
            return (None, None, None, "degenerate")
        aic = m * math.log(fit[1] / m) + 2 * (k + 2)
        if best_aic is None or aic < best_aic:
            best_k, best_aic = k, aic
    X, y = _design(x, dx, best_k, best_k)
    fit = _ols(X, y)
    if fit is None or fit[1] == 0:
        return (None, None, None, "degenerate")
    beta, rss = fit
    n_obs = len(y)
    dof = n_obs - best_k - 2
    if dof <= 0:
        return (None, None, None, "degenerate")
    sigma2 = rss / dof
    cov = sigma2 * np.linalg.inv(X.T @ X)
    se = math.sqrt(cov[1, 1])
    if se == 0 or not math.isfinite(se):
        return (None, None, None, "degenerate")
    return (float(beta[1] / se), int(best_k), int(n_obs), "ok")


ADF_KERNEL_TYPE = T.StructType(
    [
        T.StructField("statistic", T.DoubleType()),
        T.StructField("lags_used", T.IntegerType()),
        T.StructField("n_obs", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)


@F.pandas_udf(ADF_KERNEL_TYPE)
def _adf_udf(values: pd.Series) -> pd.DataFrame:
    rows = [adf_kernel(v) for v in values]
    return pd.DataFrame(rows, columns=["statistic", "lags_used", "n_obs", "status"])


def adf_test(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """ADF result per series: ``keys, statistic, p_value, lags_used, n_obs, crit_1, crit_5,
    crit_10, status`` (NULL numbers unless status is 'ok').

    NULL values are skipped. Every series of ``df`` gets a row, also one without any value."""
    ship_package(df.sparkSession)
    arrays = ordered_arrays(df, keys, time, value)
    res = arrays.select(*keys, _adf_udf("values").alias("_r")).select(*keys, "_r.*")
    ok = F.col("status") == "ok"
    sig = {name: F.when(ok, c).alias(name) for name, c in adf_significance("statistic", "n_obs").items()}
    return res.select(
        *keys, "statistic", sig["p_value"], "lags_used", "n_obs",
        sig["crit_1"], sig["crit_5"], sig["crit_10"], "status",
    )


def adf_report(adf: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Seven labelled rows per series with status 'ok': ``keys, label, value``."""
    ok = adf.where(F.col("status") == "ok").select(
        *keys, *[F.col(c).cast("double").alias(label) for c, label in ADF_LABELS.items()]
    )
    return ok.unpivot(list(keys), list(ADF_LABELS.values()), "label", "value")


def stationarity_verdict(adf: DataFrame, keys: Sequence[str], alpha: float = 0.05, keep: Sequence[str] = ()) -> DataFrame:
    """Stationary when the p-value is below ``alpha``; NULL unless the test ran ('ok').

    ``keep`` names further columns of ``adf`` to carry along."""
    return adf.select(
        *keys,
        *keep,
        "p_value",
        "status",
        F.when(F.col("status") == "ok", F.col("p_value") < alpha).alias("stationary"),
    )
