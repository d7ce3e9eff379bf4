"""ARIMA models: hand-worked steps, coefficients of simulated series, and series without a model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintage.operators import arima


def value_of(spark, column):
    return spark.range(1).select(column.alias("x")).first().x


def numbers(*values):
    return F.array(*[F.lit(float(v)) for v in values])


def simulated(a1, a2, m1, seed, n=600):
    """Made-up values whose log-differences follow the given coefficients around a mean of 0.01."""
    shocks, z = np.random.default_rng(seed).normal(0, 0.1, n + 1), [0.0, 0.0]
    for t in range(1, n):
        z.append(a1 * z[-1] + a2 * z[-2] + shocks[t] + m1 * shocks[t - 1])
    return np.exp(np.cumsum(np.array(z[1:]) + 0.01)).tolist()


@pytest.fixture(scope="module")
def panel(spark):
    series = {f"ar{k}": simulated(0.5, -0.3, 0, k) for k in range(8)}
    series |= {f"ma{k}": simulated(0, 0, 0.4, 20 + k) for k in range(8)}
    series |= {f"both{k}": simulated(0.6, 0, 0.3, 40 + k) for k in range(8)}
    series |= {"short": [1.0, 2.0, 4.0], "flat": [7.0] * 60, "empty": [None]}
    rows = [(name, t, v) for name, values in series.items() for t, v in enumerate(values)]
    return spark.createDataFrame(rows, "s string, t int, v double").repartition(5)


def test_autocovariances_by_hand(spark):
    # 2, -1, -2, 1: squares add up to 10, neighbours to -2 + 2 - 2 = -2, next neighbours to -4 - 1 = -5.
    assert value_of(spark, arima.autocovariances(numbers(2, -1, -2, 1), 2)) == [2.5, -0.5, -1.25]


def test_innovations_by_hand(spark):
    # For 1.25, 0.5, 0 (a moving average of 0.5): 0.5 / 1.25 = 0.4, then 0.5 / (1.25 - 0.4 * 0.5) = 0.476190.
    assert value_of(spark, arima.innovations(numbers(1.25, 0.5), 1)) == pytest.approx([0.4])
    assert value_of(spark, arima.innovations(numbers(1.25, 0.5, 0), 2)) == pytest.approx([0.476190, 0], abs=1e-6)


def test_long_autoregression_solves_the_yule_walker_equations(spark):
    gamma = [2.0, 1.1, 0.3, -0.4]
    expected = np.linalg.solve([[gamma[abs(i - j)] for j in range(3)] for i in range(3)], gamma[1:])
    assert value_of(spark, arima.long_autoregression(numbers(*gamma), 3)) == pytest.approx(expected)


def test_shocks_are_carried_to_the_next_month(spark):
    # With coefficients 0.5 and 0.4, six months by hand: fit = 0.5 * last value + 0.4 * last error.
    z, fitted, error, last = [1.0, 2.0, 0.0, -1.0, 1.0, 0.5], [], 0.0, 0.0
    for now in z:
        fitted.append(0.5 * last + 0.4 * error)
        error, last = now - fitted[-1], now
    assert fitted[:3] == pytest.approx([0, 0.9, 1.44])
    assert value_of(spark, arima.filtered(numbers(*z), F.lit(0.5), F.lit(0.0), F.lit(0.4))) == pytest.approx(fitted)


def test_models_recover_the_coefficients_of_simulated_series(panel):
    models = arima.arima_models(panel, ["s"], "t", "v").toPandas()
    of = lambda name, p, q: models[models.s.str.match(rf"{name}\d") & (models.p == p) & (models.q == q)]
    assert np.mean([*of("ar", 2, 0).ar], axis=0) == pytest.approx([0.5, -0.3], abs=0.05)
    assert np.mean([*of("ma", 0, 1).ma]) == pytest.approx(0.4, abs=0.05)
    assert np.mean([*of("both", 1, 1).ar]) == pytest.approx(0.6, abs=0.05)
    assert np.mean([*of("both", 1, 1).ma]) == pytest.approx(0.3, abs=0.05)
    assert of("both", 1, 1)["mean"].mean() == pytest.approx(0.01, abs=0.01)
    assert set(models[models.s == "short"].status) == set(models[models.s == "empty"].status) == {"too_short"}
    assert set(models[models.s == "flat"].status) == {"degenerate"}
    assert models[models.status != "ok"][["rss", "rank"]].isna().all(axis=None)


def test_fit_table_and_reconstruction_agree_with_the_models(panel):
    fitted = arima.fit_table(panel, ["s"], "t", "v")
    sums = {(r.s, r.p, r.q): r.rss for r in fitted.groupBy("s", "p", "q").agg(F.sum(F.col("residual") ** 2).alias("rss")).collect()}
    models = {(r.s, r.p, r.q): r for r in arima.arima_models(panel, ["s"], "t", "v").collect()}
    assert set(sums) == {key for key, r in models.items() if r.status == "ok"}
    assert all(sums[key] == pytest.approx(models[key].rss) for key in sums)

    rebuilt = arima.arima_reconstruction(panel, ["s"], "t", "v").filter("s = 'ar0'").orderBy("t").collect()
    best = next(r for key, r in models.items() if key[0] == "ar0" and r["rank"] == 1)
    steps = [r.fitted_diff for r in fitted.filter(f"s = 'ar0' and p = {best.p} and q = {best.q}").orderBy("t").collect()]
    expected = rebuilt[0].actual * np.exp(np.cumsum([0.0, *steps]))
    assert [r.predicted for r in rebuilt] == pytest.approx(expected.tolist())


def test_series_of_several_lengths_are_refined_together():
    rng = np.random.default_rng(5)
    lines = [rng.normal(0, 0.1, n) for n in (80, 60)]
    z, starts = arima.side_by_side(lines).T, np.zeros(2)
    a1, m1, least = arima.refined(z, starts, starts + 0.2, with_a1=False)
    assert a1.tolist() == [0, 0]
    for line, m, rss in zip(lines, m1, least, strict=True):

        def squares(m):
            error = total = 0.0
            for now in line:
                error = now - m * error
                total += error**2
            return total

        assert rss == pytest.approx(squares(m)) and rss <= min(map(squares, np.linspace(-0.99, 0.99, 199))) + 1e-9
