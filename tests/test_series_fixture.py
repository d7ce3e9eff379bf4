"""Series operators on tiny hand-checked inputs."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from vintage.operators import series as ser
from vintage.operators import stationarity as st

SCHEMA = "series_id string, ts date, value double"


def series(spark, values, sid="a"):
    rows = [(sid, dt.date(2000 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def by_lag(df, col):
    return [r[col] for r in df.orderBy("lag").collect()]


def test_difference(spark):
    df = series(spark, [1, 2, 3, 4, 5])
    got = [r.d for r in df.select("ts", ser.difference("value", ["series_id"], "ts").alias("d")).orderBy("ts").collect()]
    assert got == [None, 1, 1, 1, 1]


def test_short_series_status(spark):
    adf = st.adf_test(series(spark, [1.0]), ["series_id"], "ts", "value").collect()[0]
    assert adf.status == "too_short" and adf.p_value is None


def test_log_of_non_positive_is_null(spark):
    df = series(spark, [4, 0, -1])
    got = [r.lv for r in ser.log_transform(df, ["series_id"], "ts", "value", "lv").orderBy("ts").collect()]
    assert got[0] == pytest.approx(math.log(4)) and got[1:] == [None, None]


def test_back_transform_accumulates_from_the_first_value(spark):
    df = series(spark, [100, 150, 90]).withColumn("f", F.lit(math.log(1.1)))
    got = [r.p for r in ser.back_transform(df, ["series_id"], "ts", "value", "f", "p").orderBy("ts").collect()]
    assert got == pytest.approx([100, 110, 121])


def test_back_transform_of_true_differences_returns_the_input(spark):
    vals = [112, 118, 132, 129, 121, 135, 148, 148]
    x = ser.detrend_table(series(spark, vals), ["series_id"], "ts", "value")
    back = ser.back_transform(x, ["series_id"], "ts", "value", "log_diff", "p")
    assert [r.p for r in back.orderBy("ts").collect()] == pytest.approx(vals)


def test_adf_matches_explicit_normal_equations():
    rng = np.random.default_rng(11)
    x = rng.normal(size=143) * 0.1 + np.sin(np.arange(143) / 3.0)
    stat, lags, nobs, status = st.adf_kernel(x)
    assert status == "ok"
    n = len(x)
    dx = np.diff(x)
    rows = range(lags, n - 1)
    X = np.array([[1.0, x[i]] + [dx[i - j] for j in range(1, lags + 1)] for i in rows])
    y = np.array([dx[i] for i in rows])
    beta = np.linalg.solve(X.T @ X, X.T @ y)
    resid = y - X @ beta
    s2 = resid @ resid / (len(y) - lags - 2)
    t = beta[1] / math.sqrt(s2 * np.linalg.inv(X.T @ X)[1, 1])
    assert nobs == n - 1 - lags
    assert stat == pytest.approx(t, rel=1e-9)


def test_normal_cdf_matches_erf(spark):
    from vintage.functions.stats import normal_cdf

    xs = [-40.0, -8.0, -3.3, -1.0, -0.2, 0.0, 0.7, 2.5, 6.9, 7.2, 12.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.p for r in df.select(normal_cdf(F.col("x")).alias("p")).collect()]
    for x, p in zip(xs, got):
        assert p == pytest.approx(0.5 * math.erfc(-x / math.sqrt(2)), rel=1e-12, abs=1e-15)
