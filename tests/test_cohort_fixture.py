"""Cohort semantics on a small hand-built ledger whose expected reports are worked out by hand.

All rows are made up for the test. Each exercises one rule: a zero first month sets the
cohort, refunds cancel, NULL amounts and accounts, half-cent rounding, strict tier bounds.
"""

import datetime as dt
from decimal import Decimal

import pytest

from vintage.operators import cohorts
from vintage.sources.ledger import LEDGER_SCHEMA, current_ledger

LOADED = dt.datetime(2022, 6, 1)

EDGE_ROWS = [
    # account, payment, amount, date
    (1, 1, "100", "2021-11-05"),
    (1, 2, "50", "2021-11-20"),
    (1, 3, "200", "2022-01-10"),
    (2, 4, "0", "2021-11-30"),
    (2, 5, "2000", "2021-12-01"),
    (2, 6, "1000", "2022-01-20"),
    (3, 7, "0", "2021-11-15"),
    (4, 8, "4000", "2021-12-31"),
    (5, 9, "300", "2021-12-02"),
    (5, 10, "-300", "2021-12-09"),
    (5, 11, "-25", "2022-02-01"),
    (6, 12, None, "2022-01-03"),
    (None, 13, "999", "2022-01-04"),
    (7, 14, "10.005", "2022-01-15"),
    (7, 15, "10.005", "2022-02-15"),
    (8, 16, "0", "2022-02-10"),
    (8, 17, "1500", "2022-03-10"),
]

EXPECTED = {
    "all": [
        ("2021-11", "2021-11", 0, 2, 1, "150.00", "150.00"),
        ("2021-11", "2021-12", 1, 2, 1, "2000.00", "2150.00"),
        ("2021-11", "2022-01", 2, 2, 2, "1200.00", "3350.00"),
        ("2021-12", "2021-12", 0, 2, 1, "4000.00", "4000.00"),
        ("2021-12", "2022-02", 2, 2, 1, "-25.00", "3975.00"),
        ("2022-01", "2022-01", 0, 1, 1, "10.01", "10.01"),
        ("2022-01", "2022-02", 1, 1, 1, "10.01", "20.01"),
        ("2022-02", "2022-03", 1, 1, 1, "1500.00", "1500.00"),
    ],
    "small": [
        ("2021-11", "2021-11", 0, 1, 1, "150.00", "150.00"),
        ("2021-11", "2022-01", 2, 1, 1, "200.00", "350.00"),
        ("2021-12", "2022-02", 2, 1, 1, "-25.00", "-25.00"),
        ("2022-01", "2022-01", 0, 1, 1, "10.01", "10.01"),
        ("2022-01", "2022-02", 1, 1, 1, "10.01", "20.01"),
        ("2022-02", "2022-03", 1, 1, 1, "1500.00", "1500.00"),
    ],
    "medium": [
        ("2021-11", "2021-12", 1, 1, 1, "2000.00", "2000.00"),
        ("2021-11", "2022-01", 2, 1, 1, "1000.00", "3000.00"),
    ],
    "large": [
        ("2021-12", "2021-12", 0, 1, 1, "4000.00", "4000.00"),
    ],
}


def ledger(spark, rows):
    data = [
        (pid, acct, Decimal(amt) if amt is not None else None,
         dt.date.fromisoformat(day) if day else None, LOADED, None)
        for acct, pid, amt, day in rows
    ]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def as_tuples(df, by=()):
    return [
        tuple(r[c] for c in (*by, *cohorts.REPORT_COLUMNS))
        for r in df.collect()
    ]


def fmt(rows):
    return [(*r[:-2], str(r[-2]), str(r[-1])) for r in rows]


def test_report_matches_hand_worked_rows(spark):
    report = cohorts.cohort_ltv(ledger(spark, EDGE_ROWS))
    assert fmt(as_tuples(report)) == EXPECTED["all"]


@pytest.mark.parametrize("tier", ["small", "medium", "large"])
def test_single_tier_reports(spark, tier):
    report = cohorts.cohort_ltv_by_tier(ledger(spark, EDGE_ROWS), tier=tier)
    assert fmt(as_tuples(report)) == EXPECTED[tier]


def test_all_tiers_in_one_run(spark):
    report = cohorts.cohort_ltv_by_tier(ledger(spark, EDGE_ROWS))
    got = fmt(as_tuples(report, ("tier",)))
    expected = sorted((t, *r) for t in ("small", "medium", "large") for r in EXPECTED[t])
    assert sorted(got) == expected


def test_undated_payment_forms_a_null_month_last(spark):
    rows = EDGE_ROWS + [(1, 18, "5", None), (9, 19, "5", None)]
    got = fmt(as_tuples(cohorts.cohort_ltv(ledger(spark, rows))))
    assert got[:4] == EXPECTED["all"][:3] + [("2021-11", None, None, 2, 1, "5.00", "3355.00")]
    assert len(got) == len(EXPECTED["all"]) + 1


def test_corrections_and_repeats_reduce_to_current_rows(spark):
    later = dt.datetime(2022, 7, 1)
    base = ledger(spark, EDGE_ROWS)
    # A correction of payment 8 (4000 -> 3000) and an exact re-delivery of payment 1.
    extra = spark.createDataFrame(
        [(8, 4, Decimal("3000"), dt.date(2021, 12, 31), later, None),
         (1, 1, Decimal("100"), dt.date(2021, 11, 5), LOADED, None)],
        LEDGER_SCHEMA,
    )
    report = cohorts.cohort_ltv(current_ledger(base.unionByName(extra)))
    rows = {(r[0], r[1]): r for r in as_tuples(report)}
    assert rows[("2021-12", "2021-12")][5] == Decimal("3000.00")
    assert rows[("2021-11", "2021-11")][5] == Decimal("150.00")


def test_tier_reports_add_up_to_the_whole(spark):
    from pyspark.sql import functions as F

    facts = cohorts.account_facts(ledger(spark, EDGE_ROWS))
    whole = cohorts.cohort_activity(facts).select("first_payment_month", "payment_month", "revenue", "active_accounts")
    parts = (
        cohorts.cohort_activity(facts, ("tier",))
        .groupBy("first_payment_month", "payment_month")
        .agg(F.sum("revenue").alias("revenue"), F.sum("active_accounts").alias("active_accounts"))
    )
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, parts.collect()))
