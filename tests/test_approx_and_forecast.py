"""Approximate aggregates stay within their stated error against brute force,
and forecasts equal their formulas computed directly."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
import pytest

from tallyframe.operators import forecast as FC
from tallyframe.operators import ledger as L
from tallyframe.sources.tables import read_table


@pytest.fixture(scope="module")
def entries(spark, sf):
    return read_table(spark, sf, "expense_entries")


@pytest.fixture(scope="module")
def pdf(entries):
    return entries.toPandas()


def _rank_ok(values, v, q, n):
    lo, hi = sum(x < v for x in values) + 1, sum(x <= v for x in values)
    return v in values and hi >= math.ceil((q - 0.01) * n) and lo <= math.ceil((q + 0.01) * n)


def test_amount_quantiles_within_rank_error(entries, pdf):
    got = L.amount_quantiles(entries).toPandas().set_index("ledger_id")
    for lid, grp in pdf.dropna(subset=["amount"]).groupby("ledger_id"):
        values = sorted(grp["amount"].tolist())
        row = got.loc[lid]
        assert row["amounts"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, row[col], q, len(values)), (lid, col)


def test_amount_quantiles_keep_every_digit(spark):
    amounts = [Decimal("1234567890123456.78"), Decimal("-9999999999999999.99")]
    for amount in amounts:
        entries = spark.createDataFrame([(1, amount), (1, None)], "ledger_id long, amount decimal(18,2)")
        assert tuple(L.amount_quantiles(entries).first()) == (1, 1, amount, amount, amount)


def test_distinct_categories_within_five_percent(entries, pdf):
    got = L.distinct_categories_approx(entries).toPandas().set_index("ledger_id")["categories"]
    exact = pdf.groupby("ledger_id")["category"].nunique()
    for lid, e in exact.items():
        assert abs(got[lid] - e) <= max(0.05 * e, 1), lid


def _month(d):
    return pd.Timestamp(d).to_period("M")


def test_monthly_forecast_matches_direct_fit(entries, pdf):
    as_of = dt.date(2026, 6, 15)
    got = FC.monthly_forecast(entries, as_of, 6).toPandas().set_index("ledger_id")
    target = pd.Period("2026-07", "M")
    dated = pdf.dropna(subset=["entry_date", "amount"]).copy()
    dated["m"] = dated["entry_date"].map(_month)
    for lid in got.index[:60]:
        ys = [float(dated[(dated.ledger_id == lid) & (dated.m == target - 6 + i)]["amount"].sum()) for i in range(6)]
        xs = list(range(6))
        mx, my = sum(xs) / 6, sum(ys) / 6
        slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
        expect = max(my + slope * (6 - mx), 0.0)
        assert got.loc[lid, "forecast"] == pytest.approx(expect, rel=1e-6, abs=1e-6)


def test_breach_prediction_matches_formula(entries, pdf):
    as_of = dt.date(2026, 6, 10)
    got = FC.breach_prediction(entries, as_of, 3).toPandas().set_index("ledger_id")
    d = pdf.dropna(subset=["entry_date", "amount"])
    for lid in got.index[:60]:
        mine = d[d.ledger_id == lid]
        spent = float(mine[(mine.entry_date >= dt.date(2026, 6, 1)) & (mine.entry_date <= as_of)]["amount"].sum())
        base = float(mine[(mine.entry_date >= dt.date(2026, 3, 1)) & (mine.entry_date < dt.date(2026, 6, 1))]["amount"].sum()) / 3
        assert got.loc[lid, "projected_total"] == pytest.approx(spent + base * 20 / 30, rel=1e-9, abs=1e-6)


def test_temperature_quantiles_within_rank_error(spark, sf):
    from tallyframe.operators import weather as W
    from tallyframe.plans import weather_jobs

    obs = W.observations(read_table(spark, sf, "weather_responses")).toPandas()
    got = weather_jobs.city_temperature_quantiles_approx(spark, sf).toPandas()
    for _, row in got.iterrows():
        mask = obs["country"].isna() if row["country"] is None else obs["country"] == row["country"]
        values = sorted(obs[mask]["temperature"].tolist())
        assert row["observations"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(values, row[col], q, len(values)), (row["country"], col)
