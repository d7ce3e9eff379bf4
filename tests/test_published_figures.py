"""Published figures of the classic airline-passenger series: the unit-root test on its
log-differences and its least-squares autoregressions."""

import datetime as dt

import numpy as np
import pytest

from vintage.operators import arima
from vintage.operators import series as ser
from vintage.operators import stationarity as st
from vintage.operators.regression import compare_autoregressions, fitted_values, residual_sum_of_squares

# Monthly international airline passengers (thousands), 1949-01 to 1960-12, in month order
# (Box and Jenkins, series G).
AIRLINE = [
    112, 118, 132, 129, 121, 135, 148, 148, 136, 119, 104, 118,
    115, 126, 141, 135, 125, 149, 170, 170, 158, 133, 114, 140,
    145, 150, 178, 163, 172, 178, 199, 199, 184, 162, 146, 166,
    171, 180, 193, 181, 183, 218, 230, 242, 209, 191, 172, 194,
    196, 196, 236, 235, 229, 243, 264, 272, 237, 211, 180, 201,
    204, 188, 235, 227, 234, 264, 302, 293, 259, 229, 203, 229,
    242, 233, 267, 269, 270, 315, 364, 347, 312, 274, 237, 278,
    284, 277, 317, 313, 318, 374, 413, 405, 355, 306, 271, 306,
    315, 301, 356, 348, 355, 422, 465, 467, 404, 347, 305, 336,
    340, 318, 362, 348, 363, 435, 491, 505, 404, 359, 310, 337,
    360, 342, 406, 396, 420, 472, 548, 559, 463, 407, 362, 405,
    417, 391, 419, 461, 472, 535, 622, 606, 508, 461, 390, 432,
]


def test_adf_on_log_differences_of_the_airline_series(spark):
    rows = [("air", dt.date(1949 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(AIRLINE)]
    df = spark.createDataFrame(rows, "series_id string, month date, passengers double")
    x = ser.log_differences(df, ["series_id"], "month", "passengers", "x")
    (r,) = st.adf_test(x, ["series_id"], "month", "x").collect()
    assert r.status == "ok"
    assert r.statistic == pytest.approx(-2.7171, abs=1e-4)
    assert round(r.p_value, 2) == 0.07
    assert (r.lags_used, r.n_obs) == (14, 128)


def test_ar2_residual_sum_of_squares_of_the_airline_series(spark):
    rows = [("air", dt.date(1949 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(AIRLINE)]
    df = spark.createDataFrame(rows, "series_id string, month date, passengers double")
    x = ser.log_difference_rows(df, ["series_id"], "month", "passengers")
    models = compare_autoregressions(x, ["series_id"], "month", "x")
    got = {r.p: r for r in models.collect()}
    z = np.diff(np.log(np.asarray(AIRLINE, dtype=float)))
    for p in range(3):
        design = np.column_stack([np.ones(len(z) - 2), *[z[2 - k : len(z) - k] for k in range(1, p + 1)]])
        beta, rss, *_ = np.linalg.lstsq(design, z[2:], rcond=None)
        assert got[p].const == pytest.approx(beta[0]) and got[p].rss == pytest.approx(float(rss[0]))
    fitted = fitted_values(x, models.where("p = 2"), ["series_id"], "month", "x")
    (total,) = residual_sum_of_squares(x, fitted, ["series_id"], "month", "x").collect()
    assert total.rss == pytest.approx(got[2].rss)


def test_arima_models_of_the_airline_series(spark):
    rows = [("air", dt.date(1949 + i // 12, i % 12 + 1, 1), float(v)) for i, v in enumerate(AIRLINE)]
    df = spark.createDataFrame(rows, "series_id string, month date, passengers double")
    got = {(r.p, r.d, r.q): r for r in arima.arima_models(df, ["series_id"], "month", "passengers").collect()}
    assert got[2, 1, 0].rss == pytest.approx(1.502, abs=1e-3)
    best = got[1, 1, 1]
    assert best["rank"] == 1 and best.rss == pytest.approx(1.45, abs=0.01)
    assert best.ar[0] == pytest.approx(-0.58, abs=0.01) and best.ma[0] == pytest.approx(0.85, abs=0.01)
