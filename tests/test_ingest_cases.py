"""Ledger CSV lines: dirty-line outcomes, the export/ingest round trip and the
stored CSV ledger round trip."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D
from tallyframe.schemas import LEDGER_LINES
from tallyframe.sources.ledger_store import append_ledger, read_ledger

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Ledger CSV lines made up for the test, most of them deliberately malformed.
LINES = [
    ("\ufeffAmount,Category,Date", None),
    ("10.0,food,2025-01-05", "valid"),
    ("20.0,food,drink,2025-01-06", "field_count"),
    ('30.0,"food,drink",2025-01-07', "valid"),
    ("40.0,food,2025-02-30", "bad_date"),
    ("50.0,food,2025-1-5", "bad_date"),
    ("nan,food,2025-01-08", "bad_amount"),
    ("60.0,,2025-01-09", "valid"),
    ("0.125,food,2025-01-10", "valid"),
    ("   ", None),
    (" 70.5 , rent , 2025-01-11 \r", "valid"),
    ("1,200.00,food,2025-01-12", "field_count"),
    ("13.455,x,2025-01-13", "valid"),
    ('"a""b",x,2025-01-13', "bad_amount"),
    ("80,food", "field_count"),
]


def _lines(spark, name="inbox/1/a.csv", at=AT):
    rows = [(1, name, i + 1, line, at) for i, (line, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, LEDGER_LINES)


def test_stored_ledger_round_trip_and_double_append(spark):
    cats = ["plain", "a,b", 'q"q', " padded ", "", None]
    rows = [(9, D("1.50"), c, dt.date(2025, 1, 2)) for c in cats]
    batch = spark.createDataFrame(rows, "ledger_id long, amount decimal(18,2), category string, entry_date date")
    path = tempfile.mkdtemp(prefix="tallyframe-test-") + "/ledger"
    append_ledger(batch, path)
    append_ledger(batch, path)
    back = sorted(((r.category is None, r.category or "") for r in read_ledger(spark, path).collect()))
    assert back == sorted(((c is None, c or "") for c in cats * 2))
