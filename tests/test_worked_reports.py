"""Reports over made-up payments and counts whose results are worked out by hand."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from vintage.plans import ledger_jobs as lj
from vintage.plans import series_jobs as sj
from vintage.sources.ledger import LEDGER_SCHEMA
from vintage.sources.panel import COUNTS_SCHEMA

# payment, account, amount, paid, loaded. Reports of the past count what was loaded before 2024-07-01.
DELIVERIES = [
    (1, 1, "500", "2024-01-05", "2024-01-06"),
    (1, 1, "500", "2024-01-05", "2024-01-06"),  # delivered twice
    (2, 1, "700", "2024-01-05", "2024-01-06"),
    (3, 2, "900", "2024-02-10", "2024-02-11"),
    (3, 2, "1000", "2024-02-10", "2024-08-01"),  # a correction that lifts account 2 to the medium tier
    (4, 3, "5000", "2024-01-20", "2024-01-21"),
    (5, None, "50", "2024-03-01", "2024-03-02"),
    (6, 4, None, None, "2024-03-02"),
    (7, 3, "-100", "2024-03-03", "2024-07-01"),  # loaded at the cutoff, so not part of the past
    (8, 5, "0", "2024-02-01", "2024-02-08"),  # seven days to the minute: late
]
EARLY, LATE = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
COUNTS = [("a", 1, 100), ("a", 2, 200), ("a", 4, None), ("a", 5, 0), ("a", 6, 8), ("a", 6, 8), ("a", 7, 9), ("b", 2, 5)]
JAN, FEB, MAR, APR, MAY, JUN, JUL = (dt.date(2020, m, 1) for m in range(1, 8))


def day(text):
    return dt.date.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data = str(tmp_path_factory.mktemp("worked"))
    ledger = [
        (payment, account, Decimal(usd) if usd else None, day(paid), dt.datetime.fromisoformat(loaded), None)
        for payment, account, usd, paid, loaded in DELIVERIES
    ]
    counts = [(s, dt.date(2020, m, 1), n, EARLY) for s, m, n in COUNTS] + [("a", FEB, 300, LATE)]
    # Doubling and halving in turn, and growth that follows x_t = ln 2 - x_{t-1} - x_{t-2} exactly.
    for name, values in (("swing", [1, 2] * 6 + [1]), ("steps", [1, 2, 2, 2, 4, 4, 4, 8])):
        counts += [(name, dt.date(2001 + i // 12, i % 12 + 1, 1), n, EARLY) for i, n in enumerate(values)]
    spark.createDataFrame(ledger, LEDGER_SCHEMA).write.parquet(os.path.join(data, "payment_ledger.parquet"))
    spark.createDataFrame(counts, COUNTS_SCHEMA).write.parquet(os.path.join(data, "monthly_counts.parquet"))
    return data


M1, M2, M3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (lj.cohort_ltv_as_of, {("2024-01", "2024-01", 0, 2, 2, 6200, 6200), ("2024-02", "2024-02", 0, 1, 1, 900, 900)}),
        (lj.cohort_ltv_restatement, {("2024-01", "2024-03", 0, -100, -100), ("2024-02", "2024-02", 900, 1000, 100)}),
        (lj.account_tier_drift, {(2, "small", "medium"), (3, "large", "medium")}),
        (lj.cohort_tier_mix, {(M1, "medium", 2), (M2, "medium", 1), (M2, "small", 1)}),
        (lj.tier_account_counts, {("small", 1), ("medium", 3), ("large", 1)}),
        (lj.ledger_monthly_totals, {(M1, 3, 2, 6200), (M2, 2, 2, 1000), (M3, 2, 1, -50)}),
        (lj.account_same_day_payments, {(1, dt.date(2024, 1, 5), 2, 1200)}),
        (lj.ledger_late_arrivals, {(M2, 2, 1000, 173), (M3, 1, -100, 120)}),
        (lj.ledger_validation, {(5, "null_account"), (6, "null_date"), (6, "null_amount")}),
        (lj.revenue_series_panel, {("medium", M1, 6200), ("medium", M2, 1000), ("medium", M3, -100), ("small", M2, 0)}),
        (lj.cohort_sizes_approx, {(M1, 2), (M2, 1)}),
        (lj.account_spend_quantiles, {(0.1, 0), (0.25, 0), (0.5, 1000), (0.75, 1200), (0.9, 2450), (0.99, 2450)}),
        (
            lj.ledger_quality_summary,
            {("raw_rows", 10), ("exact_repeats", 1), ("superseded", 1), ("current_rows", 8), ("null_account", 1)}
            | {("null_date", 1), ("null_amount", 1), ("zero_amount", 1), ("negative_amount", 1), ("late", 3)},
        ),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_ledger_report(spark, folder, job, rows):
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert len(got) == len(rows) and set(got) == rows


@pytest.mark.parametrize(
    ("job", "columns", "rows"),
    [
        (sj.series_length, "series_id n", {("a", 5), ("b", 1)}),
        (
            sj.series_lag,
            "series_id month prev_month prev_passengers",
            {("a", JAN, None, None), ("a", FEB, JAN, 100), ("a", APR, FEB, 300), ("a", MAY, APR, None)}
            | {("a", JUN, MAY, 0), ("a", JUL, JUN, 8), ("b", FEB, None, None)},
        ),
        (sj.series_head, "series_id month passengers", {("a", JAN, 100), ("a", FEB, 300), ("a", APR, None), ("a", MAY, 0), ("a", JUN, 8), ("b", FEB, 5)}),
        (sj.series_tail, "series_id month passengers", {("a", FEB, 300), ("a", APR, None), ("a", MAY, 0), ("a", JUN, 8), ("a", JUL, 9), ("b", FEB, 5)}),
        (
            sj.series_running_total,
            "series_id month running_total",
            {("a", JAN, 100), ("a", FEB, 400), ("a", APR, 400), ("a", MAY, 400), ("a", JUN, 408), ("a", JUL, 417), ("b", FEB, 5)},
        ),
        (
            sj.series_panel_profile,
            "series_id first_month last_month months missing_months null_counts zero_counts revised_months",
            {("a", JAN, JUL, 6, 1, 1, 1, 1), ("b", FEB, FEB, 1, 0, 0, 0, 0)},
        ),
        (sj.series_revision_deltas, "series_id month first_value latest_value delta", {("a", FEB, 200, 300, 100)}),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_series_report(spark, folder, job, columns, rows):
    got = [tuple(r) for r in job(spark, folder).where("series_id in ('a', 'b')").select(*columns.split()).collect()]
    assert len(got) == len(rows) and set(got) == rows


def test_panel_totals(spark, folder):
    got = sj.series_panel_totals(spark, folder).where("month >= '2020-01-01'").select("month", "passengers", "series", "reporting")
    assert {tuple(r) for r in got.collect()} == {(JAN, 100, 1, 1), (FEB, 305, 2, 2), (APR, None, 1, 0), (MAY, 0, 1, 1), (JUN, 8, 1, 1), (JUL, 9, 1, 1)}


def test_drift_reconstruction(spark, folder):
    got = {r.month: r.predicted for r in sj.series_drift_reconstruction(spark, folder).where("series_id in ('a', 'b')").collect()}
    # Two differences, ln 3 and ln 9/8; each step multiplies by the root of their product.
    step = math.sqrt(3 * 9 / 8)
    assert got == pytest.approx({JAN: 100, **dict.fromkeys((FEB, APR, MAY, JUN), 100 * step), JUL: 337.5})


def test_raw_correlogram(spark, folder):
    got = {(r.series_id, r.lag): r for r in sj.series_raw_correlogram(spark, folder).collect()}
    assert [lag for series, lag in sorted(got) if series == "a"] == [0, 1, 2, 3, 4]
    assert got["a", 1].acf == pytest.approx(-2570.76 / 65367.2) and not got["a", 1].significant
    assert got["a", 0].upper == pytest.approx(1.96 / math.sqrt(5)) and got["a", 0].significant
    assert (got["b", 0].acf, got["b", 0].significant) == (None, None)


def test_seasonal_peak_and_order(spark, folder):
    assert [(r.series_id, r.lag, round(r.acf, 9)) for r in sj.series_seasonal_peak(spark, folder).collect()] == [("swing", 2, round(10 / 12, 9))]
    orders = {r.series_id: r.q for r in sj.series_order_suggestion(spark, folder).collect()}
    # acf_k of the swing is (12 - k) / 12 in size, above 1.96 / sqrt(12) up to lag 5.
    assert orders["swing"] == 5 and orders["steps"] == 0


def test_least_squares(spark, folder):
    got = {r.series_id: r for r in sj.series_ar_least_squares(spark, folder).collect()}
    assert {k: r.status for k, r in got.items()} == {"a": "too_short", "b": "too_short", "swing": "degenerate", "steps": "ok"}
    steps = got["steps"]
    assert (steps.const, steps.ar1, steps.ar2, steps.rss) == pytest.approx((math.log(2), -1, -1, 0), abs=1e-9) and steps.n_used == 5
