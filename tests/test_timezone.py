"""Results do not depend on the session time zone: UTC buckets are computed
from instants, not from the session's wall clock."""

from __future__ import annotations

import pytest

from tallyframe.plans import ledger_jobs, weather_jobs
from tests.sql_check import assert_same, duck


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("mod,job", [
    (ledger_jobs, "back_dated_entries"),
    (weather_jobs, "city_temperature_monthly_stats"),
    (weather_jobs, "history_rerun_snapshots"),
    (weather_jobs, "city_weather_history_dedup"),
    (weather_jobs, "city_weather_daily_run"),
])
def test_same_result_in_another_time_zone(far_zone, sf, mod, job):
    assert_same(getattr(mod, job)(far_zone, sf), duck(sf), getattr(mod, f"{job.upper()}_SQL"))
