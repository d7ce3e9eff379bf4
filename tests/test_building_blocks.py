"""Small composable operators and column functions, checked against brute force on tiny
inputs that include NULLs, zero months, negative intervals and one-sided dates."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintage.functions import (
    adf_critical_value,
    adf_p_value,
    adf_significance,
    age_parts,
    average_monthly_pay,
    exp_transform,
    month_start,
    parse_month,
)
from vintage.operators import cohorts as co
from vintage.operators import series as ser

D = dt.date
LEDGER = "payment_id bigint, account_id bigint, payment_usd decimal(28,6), payment_date date"


def ledger(spark):
    rows = [
        (1, 10, Decimal("5"), D(2020, 1, 3)),
        (2, 10, Decimal("-5"), D(2020, 1, 9)),  # cancels: a zero month that still fixes the cohort
        (3, 10, Decimal("7.5"), D(2020, 3, 1)),
        (4, 11, None, D(2020, 2, 2)),  # NULL total: not active, but the cohort month
        (5, 11, Decimal("3000"), D(2020, 4, 2)),
        (6, 12, Decimal("1"), None),  # undated only: no cohort
        (7, None, Decimal("9"), D(2020, 1, 1)),  # no account: never counted
        (8, 13, Decimal("2"), D(2020, 2, 28)),
        (9, 13, Decimal("2"), D(2020, 2, 1)),
    ]
    return spark.createDataFrame(rows, LEDGER)


def brute_account_months(rows):
    out = {}
    for _, acct, usd, day in rows:
        if acct is None:
            continue
        key = (acct, None if day is None else day.replace(day=1))
        prev = out.get(key, "missing")
        if prev == "missing":
            out[key] = usd
        elif usd is not None:
            out[key] = usd if prev is None else prev + usd
    return out


def test_age_parts_and_parse_month(spark):
    df = spark.createDataFrame(
        [(D(2021, 3, 1), D(2019, 1, 1)), (D(2019, 1, 1), D(2021, 3, 1)), (D(2020, 5, 1), D(2020, 5, 1)), (None, D(2020, 1, 1))],
        "later date, earlier date",
    )
    years, months = age_parts("later", "earlier")
    got = [tuple(r) for r in df.select(years, months).collect()]
    assert got == [(2, 2), (-2, -2), (0, 0), (None, None)]
    text = spark.createDataFrame([("1949-01",), ("1960-12",), ("1960-13",), ("junk",), (None,)], "s string")
    assert [r[0] for r in text.select(parse_month("s")).collect()] == [D(1949, 1, 1), D(1960, 12, 1), None, None, None]


def test_average_monthly_pay_and_exp(spark):
    df = spark.createDataFrame([(Decimal("10"), 4), (Decimal("10"), 0), (None, 3)], "t decimal(28,6), m bigint")
    assert [r[0] for r in df.select(average_monthly_pay("t", "m")).collect()] == [2.5, None, None]
    one = spark.createDataFrame([(0.0,), (math.log(5.0),), (None,)], "x double")
    got = [r[0] for r in one.select(exp_transform("x")).collect()]
    assert got[:2] == pytest.approx([1.0, 5.0]) and got[2] is None


def test_adf_significance_matches_its_parts(spark):
    df = spark.createDataFrame([(-3.5, 120), (-1.0, 40), (None, 10)], "s double, n int")
    sig = adf_significance("s", "n")
    got = df.select(*[c.alias(k) for k, c in sig.items()]).collect()
    want = df.select(
        adf_p_value("s"), adf_critical_value("n", "1%"), adf_critical_value("n", "5%"), adf_critical_value("n", "10%")
    ).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert got[0]["p_value"] < 0.05 < got[1]["p_value"]


def test_account_month_building_blocks(spark):
    raw = ledger(spark)
    rows = [tuple(r) for r in raw.collect()]
    months = brute_account_months(rows)
    am = co.monthly_revenue(raw)
    got = {(r.account_id, r.payment_month): r.monthly_usd for r in am.collect()}
    assert got == months

    active = {(r.account_id, r.payment_month) for r in co.nonzero_months(am).collect()}
    assert active == {k for k, v in months.items() if v is not None and v != 0}

    firsts = {}
    for (acct, month) in months:
        if month is not None:
            firsts[acct] = min(firsts.get(acct, month), month)
    got_first = {r.account_id: r.first_payment_month for r in co.first_payment_month(am).collect()}
    assert got_first == {a: firsts.get(a) for a in {k[0] for k in months}}
    attached = {(r.account_id, r.payment_month): r.first_payment_month for r in co.attach_cohort(am).collect()}
    assert attached == {k: firsts.get(k[0]) for k in months}

    totals = {r.account_id: (r.total_usd, r.month_count) for r in co.account_totals(raw).collect()}
    for acct in {k[0] for k in months}:
        vals = [v for (a, m), v in months.items() if a == acct and v is not None]
        n = sum(1 for (a, m) in months if a == acct and m is not None)
        assert totals[acct] == (sum(vals) if vals else None, n)


def test_cohort_size_join_matches_window_report(spark):
    facts = co.account_facts(ledger(spark))
    joined = co.attach_cohort_size(facts)
    sizes = {r.first_payment_month: r.cohort_size_fixed for r in joined.collect()}
    # Account 10: cohort 2020-01, active in March; 11: cohort 2020-02; 13: cohort 2020-02.
    assert sizes == {D(2020, 1, 1): 1, D(2020, 2, 1): 2}
    report = co.cohort_ltv(ledger(spark)).collect()
    assert {(r.first_payment_month, r.cohort_size_fixed) for r in report} == {("2020-01", 1), ("2020-02", 2)}


def test_cumulative_revenue_puts_null_month_last(spark):
    df = spark.createDataFrame(
        [(D(2020, 1, 1), None, Decimal("4")), (D(2020, 1, 1), D(2020, 1, 1), Decimal("1")),
         (D(2020, 1, 1), D(2020, 2, 1), Decimal("2")), (D(2020, 2, 1), D(2020, 2, 1), Decimal("8"))],
        "first_payment_month date, payment_month date, revenue decimal(28,6)",
    )
    got = {(r[0], r[1]): r[2] for r in df.select("first_payment_month", "payment_month", co.cumulative_revenue()).collect()}
    assert got == {
        (D(2020, 1, 1), D(2020, 1, 1)): Decimal("1"),
        (D(2020, 1, 1), D(2020, 2, 1)): Decimal("3"),
        (D(2020, 1, 1), None): Decimal("7"),
        (D(2020, 2, 1), D(2020, 2, 1)): Decimal("8"),
    }


def test_tier_transactions_keeps_whole_accounts(spark):
    raw = ledger(spark)
    profiles = spark.createDataFrame([(10, "small"), (11, "medium"), (13, "small")], "account_id bigint, tier string")
    small = co.accounts_in_tier(profiles, "small")
    got = sorted(r.payment_id for r in co.tier_transactions(raw, small).collect())
    assert got == [1, 2, 3, 8, 9]
    assert co.tier_transactions(raw, small).columns == raw.columns


def test_align_subtract_and_add(spark):
    a = spark.createDataFrame([("s", 1, 5.0), ("s", 2, 7.0), ("s", 3, None), ("t", 1, 1.0)], "k string, t int, v double")
    b = spark.createDataFrame([("s", 2, 2.0), ("s", 3, 4.0), ("s", 4, 1.0), ("u", 9, None)], "k string, t int, w double")
    sub = {(r.k, r.t): r.value for r in ser.align_subtract(a, b, ["k"], "t", "v", "w").collect()}
    assert sub == {("s", 1): None, ("s", 2): 5.0, ("s", 3): None, ("s", 4): None, ("t", 1): None, ("u", 9): None}
    add = {(r.k, r.t): r.value for r in ser.align_add(a, b, ["k"], "t", "v", "w").collect()}
    assert add == {("s", 1): 5.0, ("s", 2): 9.0, ("s", 3): 4.0, ("s", 4): 1.0, ("t", 1): 1.0, ("u", 9): None}


def test_cumulative_sum_and_anchor_first(spark):
    df = spark.createDataFrame(
        [("a", 3, 1.0), ("a", 1, None), ("a", 2, 2.0), ("b", 1, 4.0), ("b", 2, 5.0)], "k string, t int, v double"
    )
    got = {(r.k, r.t): (r.c, r.f) for r in df.select(
        "k", "t", ser.cumulative_sum("v", ["k"], "t").alias("c"), ser.anchor_first("v", ["k"], "t").alias("f")
    ).collect()}
    assert got == {("a", 1): (None, None), ("a", 2): (2.0, None), ("a", 3): (3.0, None), ("b", 1): (4.0, 4.0), ("b", 2): (9.0, 4.0)}
