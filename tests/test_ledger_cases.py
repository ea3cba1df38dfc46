"""Boundary, null and empty cases of the ledger analytics on a small ledger built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from tallyframe.operators import ledger as L
from tallyframe.operators import quality as Q
from tallyframe.schemas import EXPENSE_ENTRIES

T0 = dt.datetime(2026, 2, 1, 12, 0, tzinfo=dt.timezone.utc)

# (amount, category, entry_date): month boundaries, case variants, a refund,
# nulls in every column.
ROWS = [
    (D("60000.00"), "rent", dt.date(2025, 1, 1)),
    (D("35000.00"), "travel", dt.date(2025, 1, 31)),
    (D("60000.00"), "rent", dt.date(2025, 2, 1)),
    (D("35000.01"), "food", dt.date(2025, 2, 28)),
    (D("100500.00"), "tuition", dt.date(2025, 3, 10)),
    (D("-500.00"), "tuition", dt.date(2025, 3, 11)),
    (D("100000.01"), "Rent", dt.date(2025, 4, 30)),
    (D("35000.00"), "health", dt.date(2026, 1, 15)),
    (D("12.50"), None, dt.date(2026, 1, 16)),
    (None, "food", dt.date(2026, 1, 17)),
    (D("7.48"), "food", None),
]


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(1, a, c, d, 7, T0) for a, c, d in ROWS]
    return spark.createDataFrame(rows, EXPENSE_ENTRIES)


def test_statistics(ledger):
    r = L.statistics(ledger).first()
    assert (r.entries, r.amounts) == (11, 10)
    assert r.total == D("425020.00")
    assert r.average == pytest.approx(42502.0)
    assert (r.minimum, r.maximum) == (D("-500.00"), D("100500.00"))


def test_empty_ledger_gives_zeros(spark, ledger):
    r = L.statistics(ledger.where(F.lit(False)), by=()).first()
    assert (r.entries, r.total, r.average, r.minimum, r.maximum) == (0, 0, 0.0, 0, 0)


def test_monthly_budget_status_boundaries(ledger):
    got = [(r.month, r.total, r.status) for r in L.monthly_budget_status(ledger).collect()]
    assert got == [
        (None, D("7.48"), "within"),
        (dt.date(2025, 1, 1), D("95000.00"), "within"),
        (dt.date(2025, 2, 1), D("95000.01"), "approaching"),
        (dt.date(2025, 3, 1), D("100000.00"), "approaching"),
        (dt.date(2025, 4, 1), D("100000.01"), "exceeded"),
        (dt.date(2026, 1, 1), D("35012.50"), "within"),
    ]


def test_category_order_breaks_ties_by_category(ledger):
    ranked = L.rank_categories(L.category_totals(ledger)).orderBy("rank").collect()
    assert [(r.category, r.total) for r in ranked] == [
        ("rent", D("120000.00")), ("Rent", D("100000.01")), ("tuition", D("100000.00")),
        ("food", D("35007.49")), ("health", D("35000.00")), ("travel", D("35000.00")), (None, D("12.50")),
    ]


def test_month_without_entries_totals_zero(ledger):
    r = L.budget_check(ledger, dt.date(2025, 6, 15)).first()
    assert (r.total, r.status) == (0, "within")
    assert r.message == "Your expenses of ₹0.00 are within your budget of ₹100000.00."


def test_current_month_includes_later_days(ledger):
    assert L.month_total(ledger, dt.date(2025, 4, 1)).first().total == D("100000.01")


def test_items_with_total_adds_one_row_per_ledger(ledger):
    rows = L.items_with_total(ledger.unionByName(ledger)).collect()
    assert len(rows) == 23
    assert rows[-1].section == "total" and rows[-1].amount == D("850040.00")


def test_preview_is_limited_and_ordered(ledger):
    rows = L.preview(ledger, 3).orderBy("pos").collect()
    assert [r.entry_date for r in rows] == [None, dt.date(2025, 1, 1), dt.date(2025, 1, 31)]


def test_month_over_month_skips_gaps(ledger):
    got = {r.month: (r.previous_total, r.change) for r in L.month_over_month(ledger).collect()}
    assert got[dt.date(2025, 2, 1)] == (D("95000.00"), D("0.01"))
    assert got[dt.date(2026, 1, 1)] == (None, None)


def test_validation_counts(spark, ledger):
    doubled = ledger.unionByName(spark.createDataFrame([(1, *ROWS[0], 7, T0)], EXPENSE_ENTRIES))
    checks = {r.check: r.flagged for r in Q.ledger_checks(doubled, dt.date(2025, 12, 31)).collect()}
    assert checks == {
        "null_amount": 1, "null_category": 1, "null_date": 1, "empty_category": 0,
        "sentinel_amount": 0, "future_date": 3, "repeated_row": 1,
    }


def test_spelling_variants(spark):
    # NFC and NFD spellings of one word, outer blanks and case.
    cats = ["café", "café", " Café", "tea", None, "  "]
    df = spark.createDataFrame([(1, D("1.00"), c) for c in cats], "ledger_id long, amount decimal(18,2), category string")
    got = sorted((r.canonical, r.variant) for r in Q.spelling_variants(df).collect())
    assert got == [("café", " Café"), ("café", "café"), ("café", "café")]
