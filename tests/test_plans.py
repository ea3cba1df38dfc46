"""Physical plans: filters reach the Parquet scan, scans read only the needed
columns, per-ledger limits run before the shuffle, and no Python runs in the
plans that do not need it."""

from __future__ import annotations

import datetime as dt
import re

from tallyframe.functions.dates import in_month
from tallyframe.operators import habits
from tallyframe.plans import ledger_jobs, weather_jobs
from tallyframe.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_is_pushed_to_the_scan(spark, sf):
    df = read_table(spark, sf, "expense_entries").where(in_month("entry_date", dt.date(1998, 3, 15)))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(entry_date), GreaterThanOrEqual(entry_date,1998-03-01), LessThan(entry_date,1998-04-01)]" in p


def test_budget_check_reads_three_columns_in_one_aggregation(spark, sf):
    p = plan(ledger_jobs.budget_status_current_month(spark, sf))
    assert "ReadSchema: struct<ledger_id:bigint,amount:decimal(18,2),entry_date:date>" in p
    assert p.count("Exchange") == 1
    assert not any(n in p for n in PYTHON_NODES)


def test_preview_limits_each_ledger_before_the_shuffle(spark, sf):
    p = plan(ledger_jobs.ledger_preview(spark, sf))
    exchange = p.index("Exchange hashpartitioning(ledger_id")
    assert "WindowGroupLimit" in p[exchange:], p


def test_run_date_reaches_the_responses_scan(spark, sf):
    p = plan(weather_jobs.city_weather_enrich(spark, sf))
    assert "EqualTo(run_date,2026-06-30)" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_weather_and_ledger_jobs_stay_in_the_jvm(spark, sf):
    for job in (weather_jobs.weather_observations, weather_jobs.weather_rejects, weather_jobs.row_counts,
                ledger_jobs.monthly_budget_status, ledger_jobs.ledger_validation, ledger_jobs.category_totals):
        p = plan(job(spark, sf))
        assert not any(n in p for n in PYTHON_NODES), job.__name__


def test_numbering_uses_no_window_over_rows(spark, sf):
    from tallyframe.operators.numbering import number_within

    rows = read_table(spark, sf, "expense_entries").select("ledger_id", "entry_date", "category", "amount")
    p = plan(number_within(rows, ["ledger_id"], ["entry_date", "category", "amount"]))
    assert "Window " not in p and "WindowGroupLimit" not in p, p


def test_recurring_costs_are_found_in_more_tasks_for_more_entries(spark, sf, monkeypatch):
    e = read_table(spark, sf, "expense_entries")
    monkeypatch.setattr(habits, "TASK_ROWS", -(-e.count() // 37))
    shuffles = re.findall(r"hashpartitioning\((.*), (\d+)\)", plan(habits.recurring(e)))
    assert len(shuffles) == 2 and {n for _, n in shuffles} == {"37"}


def test_categories_are_learned_in_more_tasks_for_more_entries(spark, sf, monkeypatch):
    e = read_table(spark, sf, "expense_entries")
    monkeypatch.setattr(habits, "TASK_ROWS", -(-e.count() // 37))
    assert re.search(r"hashpartitioning\(ledger_id#\d+L?, size#\d+L?, 37\)", plan(habits.missing_categories(e)))
