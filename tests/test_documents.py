"""Publishing one document per ledger: whole files, one current version, reports read back."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyframe.plans import ledger_jobs
from tallyframe.schemas import EXPENSE_ENTRIES

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def entries_of(spark, rows):
    return spark.createDataFrame([(*r, 1, AT) for r in rows], EXPENSE_ENTRIES)


def test_result_does_not_depend_on_the_cutoff(spark, odd):
    found = [
        sorted(map(tuple, ledger_jobs.expense_reports_publish(spark, odd, cutoff=dt.datetime(year, 1, 1)).collect()))
        for year in (2000, 2100)
    ]
    assert found[0] == found[1]
