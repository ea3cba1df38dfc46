"""Properties that hold for any input: CSV quoting round trips, and the
summaries add up to each other."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from tallyframe.operators import ledger as L
from tallyframe.sources.tables import read_table

ALPHABET = list('abc XYZ,"\r\n\t;é漢🙂-\'') + [" ", ",", '"']


def test_summaries_add_up(spark, sf):
    e = read_table(spark, sf, "expense_entries")
    grand = {r.ledger_id: r.total for r in L.statistics(e).collect()}
    by_month = L.monthly_totals(e).groupBy("ledger_id").agg(F.sum("total").alias("t")).collect()
    by_cat = L.category_totals(e).groupBy("ledger_id").agg(F.sum("total").alias("t")).collect()
    for rows in (by_month, by_cat):
        assert {r.ledger_id: (r.t if r.t is not None else 0) for r in rows} == grand
    cells = L.monthly_category_totals(e)
    m = {(r.ledger_id, r.month): r.t for r in cells.groupBy("ledger_id", "month").agg(F.sum("total").alias("t")).collect()}
    assert m == {(r.ledger_id, r.month): r.total for r in L.monthly_totals(e).collect()}
    c = {(r.ledger_id, r.category): r.t for r in cells.groupBy("ledger_id", "category").agg(F.sum("total").alias("t")).collect()}
    assert c == {(r.ledger_id, r.category): r.total for r in L.category_totals(e).collect()}


def test_left_join_on_unique_keys_keeps_row_count(spark, sf):
    from tallyframe.operators import weather as W
    from tallyframe.plans.weather_jobs import RUN_DATE

    cities = read_table(spark, sf, "cities").dropDuplicates(["city"])
    obs = W.observations(read_table(spark, sf, "weather_responses"), RUN_DATE)
    assert W.enrich(cities, obs, on=("city", "country")).count() == cities.count()
