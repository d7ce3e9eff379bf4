"""The search for the best ARIMA order: errors by hand, known orders, and the same choice as fitting all."""

import numpy as np
import pytest

from vintage.operators import arima, order_search


def simulated(ar, ma, seed, n):
    """Made-up values whose log-differences follow the given coefficients."""
    shocks, z = np.random.default_rng(seed).normal(0, 0.1, n + 2), [0.0, 0.0]
    for t in range(2, n):
        z.append(ar[0] * z[-1] + ar[1] * z[-2] + shocks[t] + ma[0] * shocks[t - 1] + ma[1] * shocks[t - 2])
    return np.exp(np.cumsum(np.array(z[2:]) + 0.01)).tolist()


MODELS = {"noise": ((0, 0), (0, 0)), "ar": ((0.5, -0.4), (0, 0)), "ma": ((0, 0), (0.7, 0)), "both": ((0.7, 0), (0.5, 0))}


@pytest.fixture(scope="module")
def panel(spark):
    series = {f"{name}{k}": simulated(*m, 10 * i + k, 300 + 7 * k) for i, (name, m) in enumerate(MODELS.items()) for k in range(6)}
    series |= {"short": [1.0, 2.0, 4.0], "flat": [7.0] * 60, "empty": [None], "zeros": [0.0] * 50}
    rows = [(name, t, v) for name, values in series.items() for t, v in enumerate(values)]
    return spark.createDataFrame(rows, "s string, t int, v double").repartition(5)


@pytest.fixture(scope="module")
def found(panel):
    return order_search.best_orders(panel, ["s"], "t", "v").toPandas().set_index("s")


def test_errors_by_hand():
    # Coefficients 0.5 and 0.4: 1, then 2 - 0.5 - 0.4 = 1.1, then 0 - 1 - 0.44 = -1.44; the shorter line ends with 0.
    z, c = np.array([[1.0, 2.0, 0.0], [1.0, 2.0, np.nan]]), np.array([[0.5, 0, 0.4, 0]] * 2)
    assert order_search.one_step_errors(z, c) == pytest.approx(np.array([[1, 1.1, -1.44], [1, 1.1, 0]]))


def test_equations_of_a_step_match_small_changes():
    """Exact slopes take two runs through each series, where small changes of four coefficients took five."""
    rng = np.random.default_rng(3)
    z, u, free = rng.normal(0, 0.1, (60, 3)), rng.normal(0, 0.5, (3, 4)), np.array([[1, 1, 1, 1], [1, 0, 1, 0], [0, 0, 1, 1]], bool)
    z[:20, 1] = 0  # a shorter series
    u *= free
    errors = lambda u: order_search.one_step_errors(z.T, order_search.coefficients(u))
    slopes = np.stack([(errors(u + h) - errors(u - h)) / 2e-5 for h in 1e-5 * np.eye(4)], axis=1) * free[:, :, None]
    total, square, slope = order_search._squares(z, u, free)
    assert total == pytest.approx((errors(u) ** 2).sum(axis=1))
    assert square == pytest.approx(slopes @ slopes.transpose(0, 2, 1), abs=1e-7)
    assert slope == pytest.approx((slopes @ errors(u)[:, :, None])[:, :, 0], abs=1e-7)


def test_orders_left_out_would_not_have_won(panel, found):
    full = order_search.best_orders(panel, ["s"], "t", "v", fit_all=True).toPandas().set_index("s").loc[found.index]
    usable = full.status == "ok"
    assert (full.n_fitted[usable] == 9).all()
    assert found.n_fitted[usable].mean() < 9
    assert found[["p", "q"]][usable].equals(full[["p", "q"]][usable])
    assert found.aic[usable].tolist() == pytest.approx(full.aic[usable].tolist())


@pytest.mark.parametrize(
    ("name", "free", "expected"),
    [("ar", (1, 1, 0, 0), (0.5, -0.4, 0, 0)), ("ma", (0, 0, 1, 0), (0, 0, 0.7, 0)), ("both", (1, 0, 1, 0), (0.7, 0, 0.5, 0))],
)
def test_coefficients_of_simulated_series_come_back(name, free, expected):
    z = np.array([np.diff(np.log(simulated(*MODELS[name], seed, 500))) - 0.01 for seed in range(8)])
    found, _ = order_search.least_squares(z, np.tile(np.array(free, bool), (8, 1)))
    assert found.mean(axis=0) == pytest.approx(expected, abs=0.05)


def test_no_fixed_order_fits_better(panel, found):
    """The three models fitted by regressions have the same sum of squares to minimise."""
    for r in arima.arima_models(panel, ["s"], "t", "v").filter("status = 'ok'").collect():
        aic = r.n_used * np.log(r.rss / r.n_used) + 2 * (r.p + r.q + 1)
        assert found.aic[r.s] <= aic + 1e-3


def test_series_without_a_model(found):
    assert found.status[["short", "flat", "empty", "zeros"]].tolist() == ["too_short", "degenerate", "too_short", "too_short"]
    assert found.loc[["short", "flat", "empty", "zeros"], ["p", "d", "q", "mean", "ar", "ma", "sigma2", "aic"]].isna().all(axis=None)
