"""Decomposition, seasonal forecasts and their backtest against plain Python versions."""

import datetime as dt
import math

import numpy as np
import pytest
from vintage.plans import series_jobs
from vintage.sources.panel import COUNTS_SCHEMA
from vintage.sources.tables import table_path
from tests.test_published_figures import AIRLINE

KEYS = ["series_id"]


def month(number):
    return dt.date(1949 + number // 12, number % 12 + 1, 1)


@pytest.fixture(scope="module")
def panel(spark):
    """The airline series whole, with gaps, too short, without any March, and an exact pattern."""
    series = {
        "air": dict(enumerate(AIRLINE)),
        "gaps": {k: None if k == 50 else 0 if k == 71 else v for k, v in enumerate(AIRLINE) if k not in (3, 60, 61, 140)},
        "short": dict(enumerate(AIRLINE[:35])),
        "no_march": {k: v for k, v in enumerate(AIRLINE) if k % 12 != 2},
        "fixed": {k: 100 + k % 12 for k in range(60)},
        "one": {7: None},
    }
    rows = [(s, month(k), v) for s, values in series.items() for k, v in values.items()]
    return series, spark.createDataFrame(rows, "series_id string, month date, passengers long").repartition(5)


def kriged(y, model=None):
    """Forecasts from covariance matrices of the levels themselves, by maximum likelihood or a given model."""
    n, seen = len(y) + 12, np.flatnonzero(~np.isnan(y))
    base = np.column_stack([np.arange(n) / 12, *(np.arange(n) % 12 == m for m in range(12))]).astype(float)
    differences = np.zeros((n - 13, n))
    for row in range(n - 13):
        differences[row, [row + 13, row + 12, row + 1, row]] = 1, -1, -1, 1
    levels = np.vstack([np.zeros((13, n - 13)), np.linalg.inv(differences[:, 13:])])
    contrasts = np.linalg.qr(base[seen], mode="complete")[0][:, 13:]

    def covariance(a, b):
        shocks = np.zeros((n - 13, n))
        for row in range(n - 13):
            shocks[row, [row + 13, row + 12, row + 1, row]] = 1, a, b, a * b
        return levels @ shocks @ shocks.T @ levels.T

    def deviance(a, b):
        v = contrasts.T @ covariance(a, b)[np.ix_(seen, seen)] @ contrasts
        z = contrasts.T @ y[seen]
        return len(z) * np.log(z @ np.linalg.solve(v, z) / len(z)) + np.linalg.slogdet(v)[1], z @ np.linalg.solve(v, z) / len(z)

    a, b, width = (model.ma, model.seasonal_ma, 0.0) if model else (0.0, 0.0, 1.0)
    while width > 1e-3:
        near = [(x, z) for x in np.clip(a + width * np.linspace(-1, 1, 7), -1, 1) for z in np.clip(b + width * np.linspace(-1, 1, 7), -1, 1)]
        a, b = min(near, key=lambda p: deviance(*p)[0])
        width /= 2
    v, future = covariance(a, b), np.arange(n - 12, n)
    bordered = np.block([[v[np.ix_(seen, seen)], base[seen]], [base[seen].T, np.zeros((13, 13))]])
    right = np.vstack([v[np.ix_(seen, future)], base[future].T])
    weights = np.linalg.solve(bordered, right)
    spread = np.diag(v)[future] - np.sum(right * weights, axis=0)
    return weights[: len(seen)].T @ y[seen], np.sqrt((model.sigma2 if model else deviance(a, b)[1]) * spread)


def test_stored_models_are_not_fitted_again(spark, scratch):
    loaded = dt.datetime(2024, 1, 1)

    def deliver(name, factor=1.0, version=0):
        first = dt.date(2023, 1, 1).year * 12 - 142
        days = [dt.date(k // 12, k % 12 + 1, 1) for k in range(first, first + 144)]
        rows = [(name, d, round(v * (factor if d.year < 2023 else 1)), loaded + dt.timedelta(version)) for d, v in zip(days, AIRLINE, strict=True)]
        spark.createDataFrame(rows, COUNTS_SCHEMA).write.mode("append").parquet(f"{scratch}/monthly_counts.parquet")

    def run():
        spark.catalog.clearCache()
        rows = series_jobs.series_new_month_check(spark, scratch).collect()
        models = spark.read.option("recursiveFileLookup", True).parquet(table_path(spark, "seasonal_models_202301", scratch))
        return {(r.series_id, r.month.month): r for r in rows}, {r.series_id: r.sigma2 for r in models.collect()}

    deliver("a")
    got, models = run()
    assert sorted(got) == [("a", 1), ("a", 2)] and got["a", 1].status == "ok" and got["a", 2].expected > 0
    assert run() == (got, models)
    deliver("a", 2.0, 1)  # the years before are restated
    deliver("b")
    again, now = run()
    assert now["a"] == models["a"] and sorted(now) == ["a", "b"] and len(again) == 4
    assert again["b", 1].expected == pytest.approx(got["a", 1].expected)
    assert again["a", 1].unusual
