"""Streams equal the batch result under any split of the input into files and
across a stop and restart."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from tallyframe.operators import ledger as L
from tallyframe.schemas import EXPENSE_ENTRIES
from tallyframe.streaming import ledger_streams as LS

BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

ROWS = [
    (1, D("60000.00"), "rent", dt.date(2025, 1, 1)),
    (1, D("35000.00"), "travel", dt.date(2025, 1, 31)),
    (1, D("60000.00"), "rent", dt.date(2025, 2, 1)),
    (1, D("35000.01"), "food", dt.date(2025, 2, 28)),
    (2, D("100500.00"), "tuition", dt.date(2025, 3, 10)),
    (2, D("-500.00"), "tuition", dt.date(2025, 3, 11)),
    (2, D("100000.01"), "Rent", dt.date(2025, 4, 30)),
    (1, D("35000.00"), "health", dt.date(2026, 1, 15)),
    (1, D("12.50"), None, dt.date(2026, 1, 16)),
    (1, None, "food", dt.date(2026, 1, 17)),
    (2, D("7.48"), "food", None),
]


def _entries(spark, rows, offset):
    return spark.createDataFrame(
        [(*r, 1, BASE + dt.timedelta(minutes=offset + i)) for i, r in enumerate(rows)], EXPENSE_ENTRIES
    )


def test_budget_and_category_streams_equal_batch_across_restart(spark):
    root = tempfile.mkdtemp(prefix="tallyframe-stream-")
    inbox = f"{root}/inbox"
    # Newer dates first, as two deliveries with a restart in between.
    first, second = ROWS[6:], ROWS[:6]
    _entries(spark, first, 0).repartition(2).write.mode("append").parquet(inbox)
    LS.budget_status_updates(spark, inbox, f"{root}/budget", f"{root}/ck_budget", max_files_per_trigger=1)
    LS.category_total_updates(spark, inbox, f"{root}/cat", f"{root}/ck_cat", max_files_per_trigger=1)
    _entries(spark, second, 100).repartition(3).write.mode("append").parquet(inbox)
    LS.budget_status_updates(spark, inbox, f"{root}/budget", f"{root}/ck_budget", max_files_per_trigger=2)
    LS.category_total_updates(spark, inbox, f"{root}/cat", f"{root}/ck_cat", max_files_per_trigger=2)

    everything = _entries(spark, first, 0).unionByName(_entries(spark, second, 100))
    batch = {(r.ledger_id, r.month): (r.total, r.status) for r in L.monthly_budget_status(everything).collect()}
    stream = {(r.ledger_id, r.month): (r.total, r.status) for r in LS.budget_status_state(spark, f"{root}/budget").collect()}
    assert stream == batch
    cats = {(r.ledger_id, r.category): (r.entries, r.total) for r in L.category_totals(everything).collect()}
    scats = {(r.ledger_id, r.category): (r.entries, r.total) for r in LS.category_totals_state(spark, f"{root}/cat").collect()}
    assert scats == cats


def test_weather_observation_stream_handles_late_and_repeated_responses(spark):
    from tallyframe.operators import weather as W
    from tallyframe.schemas import RESPONSES
    from tallyframe.streaming import weather_streams as WS

    ok = '{{"main":{{"temp":{t}}},"weather":[{{"description":"{d}"}}]}}'
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    # Made-up stored responses: a failure then its retry stored a day late.
    early = [
        ("Oslo", "NO", d1, 1, None, None, "Timeout", BASE),
        ("Lima", "PE", d1, 1, 200, ok.format(t=20, d="sun"), None, BASE),
        ("Lima", "PE", d2, 1, 200, ok.format(t=21, d="sun"), None, BASE + dt.timedelta(days=1)),
    ]
    late = [
        ("Oslo", "NO", d1, 2, 200, ok.format(t=-4, d="snow"), None, BASE + dt.timedelta(days=1, hours=2)),
        ("Lima", "PE", d1, 1, 200, ok.format(t=20, d="sun"), None, BASE),
    ]
    root = tempfile.mkdtemp(prefix="tallyframe-wstream-")
    inbox = f"{root}/inbox"
    spark.createDataFrame(early, RESPONSES).write.mode("append").parquet(inbox)
    WS.observation_updates(spark, inbox, f"{root}/out", f"{root}/ck")
    spark.createDataFrame(late, RESPONSES).write.mode("append").parquet(inbox)
    WS.observation_updates(spark, inbox, f"{root}/out", f"{root}/ck")
    stream = sorted(tuple(r) for r in WS.observation_state(spark, f"{root}/out").collect())
    batch = sorted(tuple(r) for r in W.observations(spark.createDataFrame(early + late, RESPONSES)).collect())
    assert stream == batch
    assert (d1, "Oslo", "NO", -4.0, "snow") in stream
    assert len(WS.observation_quarantine(spark, f"{root}/out").collect()) == 1
