"""Filling and cleaning stored data: missed runs, missing temperatures, category spellings, late alerts."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import ledger, quality, weather
from tallyframe.plans import ledger_jobs, weather_jobs
from tallyframe.schemas import CITIES, EXPENSE_ENTRIES, HISTORY, RESPONSES
from tallyframe.sources.tables import read_table
from tallyframe.sources.versioned import VersionedTable

UTC = dt.timezone.utc


def response(city, day, temperature, text="sun"):
    """A made-up stored response of the weather service."""
    body = json.dumps({"main": {"temp": temperature}, "weather": [{"description": text}]})
    return (city, "NO", dt.date(2026, 1, day), 1, 200, body, None, dt.datetime(2026, 1, day, 9, tzinfo=UTC))


def test_backfill_appends_missing_runs_whole_and_once(spark, tmp_path):
    path = f"{tmp_path}/history"
    kept = [("Oslo", "NO", 1, 5.0, "snow", dt.datetime(2026, 1, 1, 23, 59, tzinfo=UTC))]
    spark.createDataFrame(kept, HISTORY).write.parquet(path)
    cities = spark.createDataFrame([("Oslo", "NO", 1), ("Oslo", "NO", 1), ("Lima", "PE", 2)], CITIES)
    stored = [response("Oslo", 1, 1), response("Oslo", 2, 2), response("Oslo", 3, 3, "x" * 101), response("Lima", 3, 20)]
    stored = spark.createDataFrame(stored, RESPONSES)
    added = sorted(map(tuple, weather_jobs.backfill_history(cities, stored, path).drop("created_at").collect()), key=repr)
    assert added == [("Lima", "PE", 2, None, None), ("Oslo", "NO", 1, 2.0, "sun"), ("Oslo", "NO", 1, 2.0, "sun")]
    assert weather_jobs.backfill_history(cities, stored, path).count() == 0
    assert spark.read.parquet(path).count() == 4
    assert {r.run_date.day for r in spark.read.parquet(f"{path}_left_out").collect()} == {3}
    with pytest.raises(quality.EmptyInputError):
        weather_jobs.backfill_history(cities.where("false"), stored, path)


def test_backfill_creates_the_history(spark, tmp_path):
    cities = spark.createDataFrame([("Oslo", "NO", 1)], CITIES)
    stored = spark.createDataFrame([response("Oslo", 2, 2)], RESPONSES)
    found = weather_jobs.backfill_history(cities, stored, f"{tmp_path}/new")
    assert [(r.temperature, r.created_at) for r in found.collect()] == [(2.0, dt.datetime(2026, 1, 2))]


def test_estimates_beat_the_average_of_the_place(spark, sf):
    errors = weather_jobs.temperature_estimate_errors(spark, sf).first()
    assert errors.tested > 100 and errors.estimate_error < 0.8 * errors.average_error


def test_estimates_use_near_days_and_else_the_average(spark):
    def row(day, temperature, country=None, city="Oslo"):
        return (city, country, 1, temperature, None, dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(days=day))

    rows = [row(0, 1.0), row(2, 3.0), row(1, None), row(1, None), row(60, None), row(90, 11.0), row(1, float("nan")),
            row(1, None, "NO"), row(1, None, city=None)]
    found = weather.missing_temperatures(spark.createDataFrame(rows, HISTORY)).collect()
    assert sorted((r.country or "", r.created_at.day, r.estimate) for r in found) == [
        ("", 2, 2.0), ("", 2, 2.0), ("", 2, 5.0), ("NO", 2, None),
    ]


def test_cleaned_ledgers_keep_their_rows_and_totals(spark, odd, tmp_path):
    entries = read_table(spark, odd, "expense_entries")
    cleaned = ledger_jobs.ledger_category_cleanup(spark, odd, str(tmp_path))
    same = [c for c in entries.columns if c != "category"]
    assert cleaned.select(same).exceptAll(entries.select(same)).count() == 0 and cleaned.count() == entries.count()
    assert quality.spelling_variants(cleaned).count() == 0 == quality.standard_spellings(cleaned).count()
    assert VersionedTable(spark, str(tmp_path)).read_extra("replaced").count() > 0


def test_alerts_tell_when_a_month_had_closed(spark):
    def entry(amount, entered):
        return (1, D(amount), "a", dt.date(2025, 1, 5), 1, entered.replace(tzinfo=UTC))

    first, closed = dt.datetime(2025, 1, 6), dt.datetime(2025, 2, 1)
    rows = [entry("60000.00", first), entry("36000.00", first), entry("-50000.00", dt.datetime(2025, 1, 7)), entry("60000.00", closed)]
    found = ledger.budget_alerts(spark.createDataFrame(rows, EXPENSE_ENTRIES))
    found = found.withColumn("reached_at", F.date_format("reached_at", "yyyy-MM-dd")).collect()
    assert sorted((r.status, r.reached_at, r.total, r.missed) for r in found) == [
        ("approaching", "2025-01-06", D("96000.00"), False), ("exceeded", "2025-02-01", D("106000.00"), True),
    ]
