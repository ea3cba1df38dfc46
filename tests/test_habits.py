"""Recurring and unusual expenses, suggested categories and breached waits, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallyframe.operators import habits, weather
from tallyframe.plans import ledger_jobs
from tallyframe.schemas import EXPENSE_ENTRIES
from tallyframe.sources.tables import read_table

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def entries_of(spark, rows):
    return spark.createDataFrame([(*r, 1, AT) for r in rows], EXPENSE_ENTRIES)


def test_runs_go_over_the_end_of_a_year_and_stop_at_refunds(spark):
    months = [(2024, 11), (2024, 12), (2025, 1), (2025, 3), (2025, 5), (2025, 6), (2025, 7), (2025, 8)]
    rows = [(1, D("10.00"), "rent", dt.date(y, m, 28)) for y, m in months]
    rows += [(1, D("-10.00"), "rent", dt.date(2025, 5, 1)), (1, D("5.00"), None, dt.date(2025, 4, 1)), (1, None, "rent", dt.date(2025, 2, 1))]
    found = sorted((str(r.first_month), str(r.last_month), r.months, r.total) for r in habits.recurring(entries_of(spark, rows)).collect())
    assert found == [("2024-11-01", "2025-01-01", 3, D("30.00")), ("2025-06-01", "2025-08-01", 3, D("30.00"))]


def test_usual_amounts_are_lower_medians(spark):
    draw = random.Random(3)
    amounts = {c: [D(draw.choice([1, 5, 99, 10_000, 10**15])) * draw.randrange(1, 30) / 100 for _ in range(n)]
               for c, n in {"a": 1, "b": 2, "": 7, "d": 400, "e": 401}.items()}
    rows = [(1, a.quantize(D("0.01")), c, None) for c, own in amounts.items() for a in own]
    rows += [(1, D("-5.00"), "a", None), (1, None, "a", None)]
    found = {r.category: (r.usual, r.rows) for r in habits.usual_amounts(entries_of(spark, rows)).collect()}
    wanted = {}
    for c in amounts:
        own = [r[1] for r in rows if r[2] == c and r[1] is not None and r[1] > 0]
        wanted[c] = (statistics.median_low(own), len(own))
    assert found == wanted


def test_suggestions_are_better_than_a_constant_guess(spark, sf):
    found = ledger_jobs.category_suggestion_accuracy(spark, sf).first()
    assert found.tested > 1000 and found.accuracy > found.constant + 0.02


def test_every_entry_without_a_category_gets_a_known_one(spark, odd):
    entries = read_table(spark, odd, "expense_entries")
    blank = entries.where("category IS NULL OR category NOT RLIKE '(?U)\\\\S'")
    found = ledger_jobs.missing_category_suggestion(spark, odd)
    copied = ["ledger_id", "amount", "entry_date", "session_id", "entered_at"]
    assert found.select(copied).exceptAll(blank.select(copied)).count() == 0 and found.count() == blank.count()
    known = entries.where("category RLIKE '(?U)\\\\S'").select(F.col("category").alias("suggestion"))
    assert found.select("suggestion").subtract(known).count() == 0
    assert found.distinct().count() == found.select(copied).distinct().count()


def test_no_suggestion_where_nothing_is_categorised(spark):
    found = habits.missing_categories(entries_of(spark, [(1, D("1.00"), " ", None), (1, None, None, None)])).collect()
    assert [r.suggestion for r in found] == [None, None]


def test_waits_that_overlap_count_a_request_once(spark):
    day = dt.date(2026, 1, 1)

    def request(i, second, status=200, ms=1000, *waits):
        headers = [("RETRY-after", w) for w in waits] + [("Other", "5")]
        return (i, day, "Oslo", "NO", 1, AT + dt.timedelta(seconds=second), ms, status, headers)

    rows = [
        request(1, 0, 429, 1000, " 10 ", "soon"), request(2, 0.5), request(3, 1), request(4, 5, 429, 1000, "3", "900"),
        request(5, 10.9), request(6, 905), request(7, 906), request(7, 906), request(8, 2000, 429, None, "50"), request(9, 2001),
    ]
    schema = ("request_id long, run_date date, city string, country string, attempt int, sent_at timestamp, "
              "duration_ms long, status int, headers array<struct<name: string, value: string>>")
    found = weather.rate_limit_breaches(spark.createDataFrame(rows, schema)).first()
    assert tuple(found) == (day, 9, 3, 4)  # requests 3, 4, 5 and 6
