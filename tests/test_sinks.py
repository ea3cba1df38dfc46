"""Stored outputs: history appends, versioned current-state tables, JDBC
delivery and HTTP lookups through an injected transport."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import weather_jobs
from tallyframe.schemas import CITIES
from tallyframe.sources import jdbc
from tallyframe.sources.weather_http import HttpTransport, lookup, lookup_with_retries
from tallyframe.operators import weather as W
from tallyframe.sources.tables import read_table

AS_OF = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def test_current_state_upserts_are_idempotent(spark, sf):
    root = tempfile.mkdtemp(prefix="tallyframe-cur-")
    for job in (weather_jobs.cities_current, weather_jobs.city_weather_current, weather_jobs.weather_current):
        first = sorted(map(tuple, job(spark, sf, f"{root}/{job.__name__}").collect()), key=repr)
        second = sorted(map(tuple, job(spark, sf, f"{root}/{job.__name__}").collect()), key=repr)
        assert first == second


def test_jdbc_round_trip_keeps_nulls(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    df = spark.createDataFrame([("Oslo", "NO", 1, 2.5, None)], "city string, country string, population long, temperature double, weather_description string")
    jdbc.deliver(df, "city_weather", url, props)
    jdbc.deliver(df, "city_weather", url, props)
    back = jdbc.read_back(spark, "city_weather", url, props).collect()
    row = {k.lower(): v for k, v in back[0].asDict().items()}
    assert len(back) == 2 and row["weather_description"] is None and row["temperature"] == 2.5


class Flaky:
    """A made-up weather service: 'Lima' fails on the first attempt only,
    'Nowhere' is never found, everyone else gets 10 degrees."""

    def __init__(self, attempt):
        self.attempt = attempt

    def get(self, query):
        if query.startswith("Nowhere"):
            return 404, "{}", None
        if query.startswith("Lima") and self.attempt == 1:
            return None, None, "ConnectionError"
        return 200, json.dumps({"main": {"temp": 10}, "weather": [{"description": "fine"}]}), None


def test_lookups_with_retries(spark):
    cities = spark.createDataFrame([("Oslo", "NO", 1), ("Lima", "PE", 2), ("Nowhere", None, 3), ("Oslo", "NO", 1)], CITIES)
    requests = W.lookup_requests(cities)
    once = lookup(requests, Flaky, dt.date(2026, 1, 1), partitions=2).collect()
    assert len(once) == 3
    store = tempfile.mkdtemp(prefix="tallyframe-lk-") + "/r"
    responses = lookup_with_retries(requests, Flaky, dt.date(2026, 1, 1), store, max_attempts=3)
    per_attempt = responses.groupBy("attempt").count().orderBy("attempt").collect()
    assert [(r.attempt, r["count"]) for r in per_attempt] == [(1, 3), (2, 2), (3, 1)]
    obs = W.observations(responses).where(F.col("city") == "Lima").collect()
    assert obs[0].temperature == 10.0


def test_cities_csv_keeps_na_country(spark):
    from tallyframe.sources.tables import read_cities_csv

    path = tempfile.mkdtemp(prefix="tallyframe-csv-") + "/cities.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("city,country,population\nWindhoek,NA,\nOslo,NO,700000\n")
    rows = {r.city: (r.country, r.population) for r in read_cities_csv(spark, path).collect()}
    assert rows == {"Windhoek": ("NA", None), "Oslo": ("NO", 700000)}


def test_missing_csv_path_raises_file_not_found(spark):
    from tallyframe.sources.tables import read_csv_inferred

    with pytest.raises(FileNotFoundError):
        read_csv_inferred(spark, "/nonexistent/folder/x.csv")


def test_daily_job_from_csv_with_lookups(spark):
    from tallyframe.plans.weather_jobs import daily_job

    root = tempfile.mkdtemp(prefix="tallyframe-daily-")
    with open(f"{root}/cities.csv", "w", encoding="utf-8") as f:
        f.write("city,country,population\nOslo,NO,700000\nLima,PE,9000000\nNowhere,,1\nOslo,NO,700000\n")
    run = dt.date(2026, 1, 1)
    rows = daily_job(spark, f"{root}/cities.csv", f"{root}/responses", f"{root}/history", run, AS_OF, Flaky, 3).collect()
    assert len(rows) == 4
    assert sorted((r.city, r.temperature) for r in rows if r.temperature is not None) == [("Lima", 10.0), ("Oslo", 10.0), ("Oslo", 10.0)]
    again = daily_job(spark, f"{root}/cities.csv", f"{root}/responses", f"{root}/history", run, AS_OF)
    assert again.count() == 4 and spark.read.parquet(f"{root}/history").count() == 8


def test_history_dedup_is_idempotent(spark, sf):
    from tallyframe.operators.weather import last_load_per_day
    from tallyframe.sources.tables import read_table

    once = last_load_per_day(read_table(spark, sf, "city_weather"))
    twice = last_load_per_day(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.count() < read_table(spark, sf, "city_weather").count()


def test_jdbc_snapshot_delivered_again_leaves_each_row_once(spark):
    """From many partitions, with equal rows, beside an earlier snapshot that stays."""
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    cities = spark.createDataFrame([(f"c{i // 2}", "NO", i // 2) for i in range(40)], CITIES).repartition(8)
    for as_of in (AS_OF, AS_OF + dt.timedelta(days=1), AS_OF + dt.timedelta(days=1)):
        jdbc.deliver_snapshot(cities, "city_weather", url, props, as_of)
    back = [tuple(r)[:3] for r in jdbc.read_back(spark, "city_weather", url, props).collect()]
    assert sorted(back) == sorted(2 * [tuple(r) for r in cities.collect()])


def test_lookups_refuse_plain_http_and_a_missing_key(monkeypatch):
    """The key is made up for the test."""
    monkeypatch.setenv("MADE_UP_KEY", "k")
    with pytest.raises(ValueError):
        HttpTransport("http://weather.example/data", "MADE_UP_KEY")
    with pytest.raises(ValueError):
        HttpTransport("https://weather.example/data", "UNSET_MADE_UP_KEY")
    assert HttpTransport("https://weather.example/data", "MADE_UP_KEY").key == "k"


@pytest.mark.parametrize("key", ["name", "city_name"])
def test_daily_run_takes_responses_under_other_key_names(spark, odd, tmp_path, key):
    read_table(spark, odd, "cities").write.parquet(f"{tmp_path}/cities.parquet")
    renamed = read_table(spark, odd, "weather_responses").withColumnRenamed("city", key)
    renamed.write.parquet(f"{tmp_path}/weather_responses.parquet")
    found = weather_jobs.city_weather_daily_run(spark, str(tmp_path))
    assert found.exceptAll(weather_jobs.city_weather_daily_run(spark, odd)).count() == 0
    assert found.where("temperature IS NOT NULL").count() > 0


def test_calculator_runs_write_new_versions(spark):
    import os

    from tallyframe.plans import ledger_jobs

    root = tempfile.mkdtemp(prefix="tallyframe-calc-")
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = sorted(map(tuple, ledger_jobs.expense_calculator_run(spark, data, root).collect()), key=repr)
    ledger_jobs.expense_calculator_run(spark, data, root).count()
    versions = sorted(os.listdir(root))
    assert versions == ["v=00000001", "v=00000002"]
    for v in versions:
        assert sorted(os.listdir(f"{root}/{v}")) == ["batches", "category_totals", "monthly_totals", "reports"]
    reports = [d for d in os.listdir(f"{root}/v=00000001/reports") if d.startswith("ledger_id=")]
    assert len(reports) == len(first)
