"""Weather payload extraction, rejects and the city join on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyframe.operators import quality as Q
from tallyframe.operators import weather as W
from tallyframe.plans import weather_jobs
from tallyframe.schemas import CITIES, RESPONSES
from tallyframe.session import temporary_root
from tallyframe.sources.tables import read_cities_csv

RUN = dt.date(2026, 1, 5)
AT = dt.datetime(2026, 1, 5, 6, 0, tzinfo=dt.timezone.utc)

# Made-up lookup results: two usable bodies, an HTTP error, a transport error
# and three unusable bodies.
RESPONSE_ROWS = [
    ("Oslo", "NO", 200, '{"main":{"temp":-3.5},"weather":[{"description":"snow"},{"description":"mist"}]}', None),
    ("São Paulo", "BR", 200, '{"name":"Other","main":{"temp":24},"weather":[{"description":"haze"}]}', None),
    ("Nowhere", "ZZ", 404, '{"cod":"404"}', None),
    ("Lima", "PE", None, None, "ConnectionError"),
    ("Accra", "GH", 200, "oops", None),
    ("Hanoi", "VN", 200, '{"main":{"temp":30},"weather":[]}', None),
    ("Quito", "EC", 200, "{}", None),
    ("Bern", "CH", 200, '{"main":{"temp":"12"},"weather":[{"description":"fog"}]}', None),
]


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(c, k, RUN, 1, s, b, e, AT) for c, k, s, b, e in RESPONSE_ROWS]
    return spark.createDataFrame(rows, RESPONSES)


@pytest.fixture(scope="module")
def cities(spark):
    rows = [(c, k, 1000) for c, k, *_ in RESPONSE_ROWS]
    return spark.createDataFrame(rows, CITIES)


def test_observations_from_usable_bodies(responses):
    got = {(r.city, r.temperature, r.weather_description) for r in W.observations(responses).collect()}
    assert got == {("Oslo", -3.5, "snow"), ("São Paulo", 24.0, "haze")}


def test_reject_reasons(responses):
    got = {r.city: r.reason for r in W.rejects(responses).collect()}
    assert got == {
        "Nowhere": "http_status", "Lima": "transport_error", "Accra": "not_json",
        "Hanoi": "missing_field", "Quito": "missing_field", "Bern": "missing_field",
    }


def test_enrich_keeps_every_city(cities, responses):
    out = W.enrich(cities, W.observations(responses)).collect()
    assert len(out) == 8 and sum(r.temperature is not None for r in out) == 2


def test_enrich_on_name_alone_multiplies_shared_names(spark):
    cities = spark.createDataFrame([("Paris", "FR", 1), ("Paris", "US", 2), (None, "XX", 3)], CITIES)
    obs = spark.createDataFrame([("Paris", "FR", 10.0, "a"), ("Paris", "US", 20.0, "b"), (None, "XX", 1.0, "c")],
                                "city string, country string, temperature double, weather_description string")
    assert W.enrich(cities, obs).count() == 5
    by_country = W.enrich(cities, obs, on=("city", "country")).collect()
    assert len(by_country) == 3
    assert {(r.country, r.temperature) for r in by_country} == {("FR", 10.0), ("US", 20.0), ("XX", None)}


def test_missing_observations_give_null_weather(cities):
    out = W.enrich(cities, None).collect()
    assert len(out) == 8 and all(r.temperature is None for r in out)


def test_observation_key_is_normalised(spark):
    for cols, expect in [(["name"], "city"), (["city_name"], "city"), (["name", "city_name"], "city")]:
        df = spark.createDataFrame([tuple("x" for _ in cols)], ", ".join(f"{c} string" for c in cols))
        assert expect in Q.normalize_key(df).columns
    assert Q.normalize_key(spark.createDataFrame([("a", "b")], "name string, city_name string")).columns[0] == "city"
    with pytest.raises(KeyError):
        Q.normalize_key(spark.createDataFrame([("x",)], "town string"))


def test_city_list_guards(spark):
    with pytest.raises(Q.EmptyInputError):
        Q.require_rows(spark.createDataFrame([], CITIES))
    with pytest.raises(KeyError):
        Q.require_columns(spark.createDataFrame([("x",)], "town string"), ["city"])


def test_lookup_requests_are_distinct_pairs(spark):
    rows = [("Oslo", "NO", 1), ("Oslo", "NO", 1), ("Oslo ", "NO", 1), ("Lima", None, 1), (None, "XX", 1)]
    got = {(r.city, r.country, r.query) for r in W.lookup_requests(spark.createDataFrame(rows, CITIES)).collect()}
    assert got == {("Oslo", "NO", "Oslo,NO"), ("Oslo ", "NO", "Oslo ,NO"), ("Lima", None, "Lima")}


def test_failure_rates_and_run_counts(spark):
    ok = '{"main":{"temp":1},"weather":[{"description":"x"}]}'
    # Made-up lookups of one run: Paris in two countries, a retried failure that
    # recovers, and a city that never answers.
    rows = [
        ("Paris", "FR", RUN, 1, 200, ok, None, AT),
        ("Paris", "US", RUN, 1, 200, ok, None, AT),
        ("Lima", "PE", RUN, 1, None, None, "Timeout", AT),
        ("Lima", "PE", RUN, 2, 200, ok, None, AT),
        ("Quito", "EC", RUN, 1, 500, "oops", None, AT),
        ("Quito", "EC", RUN, 2, 500, "oops", None, AT),
    ]
    responses = spark.createDataFrame(rows, RESPONSES)
    cities = spark.createDataFrame(
        [("Paris", "FR", 1), ("Paris", "FR", 1), ("Lima", "PE", 2), ("Quito", "EC", 3), (None, "XX", 4)], CITIES
    )
    r = W.failure_rates(responses).first()
    assert (r.pairs, r.retried, r.observed, r.failed) == (4, 2, 3, 1)
    assert r.failure_rate == pytest.approx(0.25)
    c = W.run_counts(cities, responses).first()
    # Each Paris row matches both Paris observations: 2 x 2 rows, plus Lima, Quito and the null city.
    assert (c.cities_rows, c.lookups, c.observations, c.rejected, c.joined_rows, c.with_weather) == (5, 4, 3, 3, 7, 5)
    assert W.enrich(cities, W.observations(responses)).count() == 7


def _body(temperature: float) -> str:
    return f'{{"main":{{"temp":{temperature}}},"weather":[{{"description":"made up"}}]}}'


def test_late_first_attempt_never_replaces_a_retry(spark, tmp_path):
    """Made-up responses: the retry is stored first, the first attempt arrives after it."""
    retry = [("Oslo", "NO", RUN, 2, 200, _body(2.0), None, AT)]
    late = [("Oslo", "NO", RUN, 1, 200, _body(1.0), None, AT + dt.timedelta(days=1))]
    for name, rows in (("first", retry), ("second", late)):
        spark.createDataFrame(rows, RESPONSES).write.parquet(f"{tmp_path}/{name}/weather_responses.parquet")
        got = weather_jobs.weather_current(spark, f"{tmp_path}/{name}", f"{tmp_path}/current")
        assert [(r.temperature, r.created_at.day) for r in got.collect()] == [(2.0, AT.day)]
    assert "attempt" not in got.columns


def test_runs_without_stored_responses_and_reruns(spark, cities, tmp_path):
    cities.write.parquet(f"{tmp_path}/cities.parquet")
    assert {r.temperature for r in weather_jobs.city_weather_enrich(spark, str(tmp_path)).collect()} == {None}
    for loads in (1, 2):
        added = weather_jobs.city_weather_daily_run(spark, str(tmp_path), RUN, AT, f"{tmp_path}/history")
        assert added.count() == cities.count()
        assert spark.read.parquet(f"{tmp_path}/history").count() == loads * cities.count()


def test_city_csv_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "cities.csv"
    path.write_text("Population,country,city\n100,NA,Windhoek\nmany,NO,Oslo\n")
    assert sorted(map(tuple, read_cities_csv(spark, str(path)).collect())) == [("Oslo", "NO", None), ("Windhoek", "NA", 100)]
    path.write_text("town,country\nOslo,NO\n")
    with pytest.raises(KeyError, match="city"):
        Q.require_columns(read_cities_csv(spark, str(path)), ["city"], "city list")


def test_only_local_sessions_get_a_temporary_folder():
    assert temporary_root("local[8]")
    for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            temporary_root(master)
