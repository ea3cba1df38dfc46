"""City weather jobs over ``cities``, ``weather_responses`` and ``city_weather``.

A daily run is split in two: the lookups store their responses (see
``tallyframe.sources.weather_http``), and everything here works from the
stored responses, so retrying a load never repeats an HTTP request.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyframe.operators import quality as Q
from tallyframe.operators.keyed import latest_per_key, upsert_replace
from tallyframe.operators import weather as W
from tallyframe.schemas import CITIES, HISTORY, HISTORY_LIMITS, RESPONSES
from tallyframe.session import work_dir
from tallyframe.sources.history import append_history, check_lengths, ensure_history, stamped
from tallyframe.sources.tables import is_missing_path, read_table, table_path
from tallyframe.sources.versioned import VersionedTable

RUN_DATE = dt.date(2026, 6, 30)
LOAD_TIME = dt.datetime(2026, 6, 30, 18, 0, 0, tzinfo=dt.timezone.utc)
RECENT_DAYS = 7


def cities_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city list with its fixed schema; fails on an empty list or one
    without a city column.  'NA' stays a country code."""
    raw = read_table(spark, data_dir, "cities")
    Q.require_columns(raw, ["city"], "city list")
    columns = [
        F.col(f.name).cast(f.dataType) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in CITIES.fields
    ]
    return Q.require_rows(raw.select(*columns), "city list")


CITIES_LOAD_SQL = "SELECT city, country, population FROM cities"


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def run_responses(spark: SparkSession, data_dir: str, run_date: dt.date) -> DataFrame:
    """A run's stored responses (see :func:`stored_responses`)."""
    return stored_responses(spark, table_path(data_dir, "weather_responses"), run_date)


def stored_responses(spark: SparkSession, path: str, run_date: dt.date) -> DataFrame:
    """A run's responses in a store; none when no lookup was ever stored, so that cities get null
    weather.  The looked-up city may be called ``city``, ``name`` or ``city_name``."""
    try:
        found = Q.normalize_key(spark.read.parquet(path))
    except AnalysisException as exc:
        if not is_missing_path(exc):
            raise
        found = spark.createDataFrame([], RESPONSES)
    return found.where(F.col("run_date") == F.lit(run_date))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_weather")


def _reason_sql(source: str) -> str:
    """The usability test and refusal reason of a stored response, in SQL."""
    return f"""SELECT *,
  CASE WHEN error IS NOT NULL THEN 'transport_error'
       WHEN status IS NULL OR status < 200 OR status > 399 THEN 'http_status'
       WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
       WHEN json_type(body::JSON) <> 'OBJECT' THEN 'not_json'
       WHEN coalesce(json_type(body::JSON, '$.main.temp'), '') NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         OR coalesce(json_type(body::JSON, '$.weather[0].description'), '') <> 'VARCHAR' THEN 'missing_field'
  END AS reason
FROM {source}"""


def _observations_sql(where: str = "TRUE") -> str:
    return f"""(SELECT run_date, city, country, temperature, weather_description FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, city, country
         ORDER BY attempt DESC, fetched_at DESC, temperature DESC, weather_description DESC) AS rn
  FROM (SELECT run_date, city, country, attempt, fetched_at,
               CAST(json_extract(body::JSON, '$.main.temp') AS DOUBLE) AS temperature,
               json_extract_string(body::JSON, '$.weather[0].description') AS weather_description
        FROM ({_reason_sql('weather_responses')}) WHERE reason IS NULL AND {where}))
 WHERE rn = 1)"""


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and description per run, city and country from usable responses."""
    return W.observations(responses(spark, data_dir))


WEATHER_OBSERVATIONS_SQL = f"SELECT * FROM {_observations_sql()}"


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored responses that yield no observation, with the reason."""
    return W.rejects(responses(spark, data_dir))


WEATHER_REJECTS_SQL = f"""
SELECT run_date, city, country, attempt, status, fetched_at, reason
FROM ({_reason_sql('(SELECT DISTINCT * FROM weather_responses)')}) WHERE reason IS NOT NULL
"""


def weather_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lookup per distinct city and country of the city list, with its query text."""
    return W.lookup_requests(cities_load(spark, data_dir))


WEATHER_LOOKUP_REQUESTS_SQL = """
SELECT city, country, CASE WHEN country IS NULL THEN city ELSE city || ',' || country END AS query
FROM (SELECT DISTINCT city, country FROM cities WHERE city IS NOT NULL)
"""


def weather_lookup_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lookups per run that yield no usable weather, retries counted."""
    return W.failure_rates(responses(spark, data_dir))


WEATHER_LOOKUP_FAILURE_RATES_SQL = f"""
WITH p AS (
  SELECT run_date, city, country, bool_or(attempt = 2) AS retried, bool_or(reason IS NULL) AS observed
  FROM ({_reason_sql('weather_responses')}) GROUP BY ALL)
SELECT run_date, count(*) AS pairs, count(*) FILTER (WHERE retried) AS retried,
       count(*) FILTER (WHERE observed) AS observed, count(*) - count(*) FILTER (WHERE observed) AS failed,
       (count(*) - count(*) FILTER (WHERE observed)) / count(*) AS failure_rate
FROM p GROUP BY run_date
"""


def enriched(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE, on=("city",)) -> DataFrame:
    cities = cities_load(spark, data_dir)
    obs = W.observations(run_responses(spark, data_dir, run_date))
    return W.enrich(cities, obs, on)


def city_weather_enrich(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The city list left-joined to one run's observations on the city name alone."""
    return enriched(spark, data_dir, run_date)


_RUN_OBS = _observations_sql(f"run_date = DATE '{RUN_DATE.isoformat()}'")

CITY_WEATHER_ENRICH_SQL = f"""
SELECT c.city, c.country, c.population, o.temperature, o.weather_description
FROM cities c LEFT JOIN {_RUN_OBS} o ON c.city = o.city
"""


def city_weather_enrich_by_country(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The city list left-joined to one run's observations on city and country."""
    return enriched(spark, data_dir, run_date, on=("city", "country"))


CITY_WEATHER_ENRICH_BY_COUNTRY_SQL = f"""
SELECT c.city, c.country, c.population, o.temperature, o.weather_description
FROM cities c LEFT JOIN {_RUN_OBS} o ON c.city = o.city AND c.country IS NOT DISTINCT FROM o.country
"""


def country_weather_summary(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Per country: cities with weather in the run, mean and population-weighted temperature."""
    return W.country_summary(enriched(spark, data_dir, run_date))


COUNTRY_WEATHER_SUMMARY_SQL = f"""
SELECT country, count(*) AS city_rows, count(temperature) AS with_weather,
       CAST(sum(CAST(temperature AS DECIMAL(20,10))) AS DOUBLE) / count(temperature) AS mean_temp,
       sum(CASE WHEN temperature IS NOT NULL AND population > 0 THEN population * temperature END)
       / sum(CASE WHEN temperature IS NOT NULL AND population > 0 THEN population END) AS weighted_temp
FROM ({CITY_WEATHER_ENRICH_SQL}) GROUP BY country
"""


def cities_without_recent_weather(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE,
                                  days: int = RECENT_DAYS) -> DataFrame:
    """Lookup pairs with no usable weather in the ``days`` runs up to ``as_of``."""
    requests = W.lookup_requests(cities_load(spark, data_dir))
    obs = W.observations(responses(spark, data_dir))
    return W.last_observed(requests, obs, as_of, days)


CITIES_WITHOUT_RECENT_WEATHER_SQL = f"""
WITH r AS (SELECT DISTINCT city, country FROM cities WHERE city IS NOT NULL),
l AS (SELECT city, country, max(run_date) AS last_observed FROM {_observations_sql()}
      WHERE run_date <= DATE '{RUN_DATE.isoformat()}' GROUP BY ALL)
SELECT r.city, r.country, l.last_observed
FROM r LEFT JOIN l ON r.city = l.city AND r.country IS NOT DISTINCT FROM l.country
WHERE l.last_observed IS NULL OR l.last_observed < DATE '{RUN_DATE.isoformat()}' - {RECENT_DAYS - 1}
"""


def city_temperature_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day temperature change per city and country across runs."""
    return W.temperature_change(W.observations(responses(spark, data_dir)))


CITY_TEMPERATURE_CHANGE_SQL = f"""
SELECT city, country, run_date, temperature, lag(run_date) OVER w AS previous_run_date,
       temperature - lag(temperature) OVER w AS change
FROM {_observations_sql()} WINDOW w AS (PARTITION BY city, country ORDER BY run_date)
"""


def city_temperature_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile temperature per country (rank error 1/accuracy)."""
    obs = W.observations(responses(spark, data_dir))
    agg = obs.groupBy("country").agg(
        F.count(F.lit(1)).alias("observations"),
        F.percentile_approx("temperature", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("country", "observations", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each stage of every daily run handles."""
    return W.run_counts(cities_load(spark, data_dir), responses(spark, data_dir))


ROW_COUNTS_SQL = f"""
WITH o AS {_observations_sql()},
rj AS (SELECT run_date, count(*) AS rejected FROM ({WEATHER_REJECTS_SQL}) GROUP BY run_date),
ob AS (SELECT run_date, count(*) AS observations FROM o GROUP BY run_date),
lk AS (SELECT run_date, count(*) AS lookups FROM (SELECT DISTINCT run_date, city, country FROM weather_responses) GROUP BY run_date),
j AS (SELECT r.run_date, count(*) AS joined_rows, count(o.temperature) AS with_weather
      FROM (SELECT DISTINCT run_date FROM weather_responses) r CROSS JOIN cities c
      LEFT JOIN o ON o.run_date = r.run_date AND o.city = c.city GROUP BY r.run_date)
SELECT lk.run_date, (SELECT count(*) FROM cities) AS cities_rows, lk.lookups,
       coalesce(ob.observations, 0) AS observations, coalesce(rj.rejected, 0) AS rejected,
       j.joined_rows, j.with_weather
FROM lk LEFT JOIN ob USING (run_date) LEFT JOIN rj USING (run_date) LEFT JOIN j USING (run_date)
"""


def weather_lookup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily run: how long lookups took and how many responses were stored late."""
    return W.lookup_latency(read_table(spark, data_dir, "weather_requests"), responses(spark, data_dir))


WEATHER_LOOKUP_LATENCY_SQL = """
WITH q AS (SELECT run_date, count(*) AS requests, count(*) FILTER (WHERE status IS NULL) AS unanswered,
                  quantile_disc(duration_ms, 0.5) AS median_ms, quantile_disc(duration_ms, 0.95) AS p95_ms,
                  max(duration_ms) AS max_ms
           FROM (SELECT DISTINCT * FROM weather_requests) GROUP BY run_date),
r AS (SELECT run_date, count(*) FILTER (WHERE late) AS late_stored,
             (max(epoch_us(fetched_at)) FILTER (WHERE NOT late) - min(epoch_us(fetched_at)) FILTER (WHERE NOT late)) / 1000000
               AS fetch_spread_s
      FROM (SELECT DISTINCT *, CAST(timezone('UTC', fetched_at) AS DATE) > run_date AS late FROM weather_responses)
      GROUP BY run_date)
SELECT run_date, coalesce(requests, 0) AS requests, coalesce(unanswered, 0) AS unanswered, median_ms, p95_ms, max_ms,
       coalesce(late_stored, 0) AS late_stored, fetch_spread_s
FROM q FULL JOIN r USING (run_date)
"""


def weather_rate_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily run: lookups sent while the weather service had asked it to wait."""
    return W.rate_limit_breaches(read_table(spark, data_dir, "weather_requests"))


WEATHER_RATE_LIMIT_BREACHES_SQL = """
WITH q AS (SELECT DISTINCT * FROM weather_requests),
h AS (SELECT run_date, epoch_us(sent_at) + duration_ms * 1000 AS begins, unnest(headers) AS header
      FROM q WHERE status = 429 AND duration_ms IS NOT NULL),
w AS (SELECT run_date, begins, begins + CAST(trim(header.value, ' ') AS BIGINT) * 1000000 AS ends
      FROM h WHERE lower(header.name) = 'retry-after' AND regexp_full_match(trim(header.value, ' '), '[0-9]{1,9}'))
SELECT run_date, count(*) AS requests, count(*) FILTER (WHERE status = 429) AS limited,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM w WHERE w.run_date = q.run_date
                                      AND epoch_us(q.sent_at) >= begins AND epoch_us(q.sent_at) < ends)) AS breaches
FROM q GROUP BY run_date
"""


def cities_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven checks of the city list before a run."""
    return Q.city_checks(read_table(spark, data_dir, "cities"))


CITIES_VALIDATION_SQL = """
WITH g AS (SELECT city, country, population, count(*) AS n FROM cities GROUP BY ALL),
s AS (SELECT city FROM cities WHERE city IS NOT NULL GROUP BY city
      HAVING count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) >= 2),
p AS (SELECT
  CAST(coalesce(sum(n) FILTER (WHERE city IS NULL), 0) AS BIGINT) AS null_city,
  CAST(coalesce(sum(n) FILTER (WHERE country IS NULL), 0) AS BIGINT) AS null_country,
  CAST(coalesce(sum(n) FILTER (WHERE population IS NULL), 0) AS BIGINT) AS null_population,
  CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS repeated_row,
  CAST(coalesce(sum(n) FILTER (WHERE city IN (SELECT city FROM s)), 0) AS BIGINT) AS shared_name,
  CAST(coalesce(sum(n) FILTER (WHERE country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z]{2}')), 0) AS BIGINT) AS bad_country,
  CAST(coalesce(sum(n) FILTER (WHERE city IS NOT NULL AND regexp_matches(city, '^\\s|\\s$')), 0) AS BIGINT) AS outer_blanks
  FROM g)
UNPIVOT p ON null_city, null_country, null_population, repeated_row, shared_name, bad_country, outer_blanks
INTO NAME "check" VALUE flagged
"""


def city_temperature_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperature statistics per city and country from the history."""
    return W.monthly_temperature_stats(history(spark, data_dir))


CITY_TEMPERATURE_MONTHLY_STATS_SQL = """
SELECT city, country, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month,
       count(temperature) AS observations, min(temperature) AS min_temp, max(temperature) AS max_temp,
       CAST(sum(CAST(temperature AS DECIMAL(20,10))) AS DOUBLE) / count(temperature) AS avg_temp
FROM (SELECT DISTINCT * FROM city_weather) GROUP BY ALL
"""


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load of the history: rows, rows with weather, share."""
    return W.coverage(history(spark, data_dir))


WEATHER_COVERAGE_SQL = """
SELECT created_at, count(*) AS rows, count(temperature) AS with_weather, count(temperature) / count(*) AS share
FROM city_weather GROUP BY created_at
"""


def history_rerun_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the history received more than one load."""
    return W.rerun_days(history(spark, data_dir))


HISTORY_RERUN_SNAPSHOTS_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS load_day, count(DISTINCT created_at) AS loads, count(*) AS rows,
       min(created_at) AS first_load, max(created_at) AS last_load
FROM city_weather GROUP BY 1 HAVING count(DISTINCT created_at) >= 2
"""


def city_weather_history_dedup(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Rewrite the history keeping only each day's last load, as a new version."""
    table = VersionedTable(spark, table_root or work_dir(spark, "city_weather_dedup"))
    return table.commit(W.last_load_per_day(history(spark, data_dir)))


CITY_WEATHER_HISTORY_DEDUP_SQL = """
SELECT c.* FROM city_weather c
JOIN (SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, max(created_at) AS last FROM city_weather GROUP BY 1) m
  ON CAST(timezone('UTC', c.created_at) AS DATE) = m.d AND c.created_at = m.last
"""


def _latest_sql(source: str, keys: str, order: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn FROM {source}) WHERE rn = 1"""


def cities_current(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the city list into a current-state table keyed on the city name."""
    table = VersionedTable(spark, table_root or work_dir(spark, "cities_current"))
    latest = latest_per_key(cities_load(spark, data_dir).where(F.col("city").isNotNull()), ["city"], [])
    return table.commit(upsert_replace(table.read(), latest, ["city"]))


CITIES_CURRENT_SQL = _latest_sql(
    "(SELECT * FROM cities WHERE city IS NOT NULL)", "city",
    "country DESC NULLS LAST, population DESC NULLS LAST",
)


def city_weather_current(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the history into a current-state table: the latest snapshot row per city wins."""
    table = VersionedTable(spark, table_root or work_dir(spark, "city_weather_current"))
    hist = history(spark, data_dir).where(F.col("city").isNotNull())
    current = table.read()
    merged = hist if current is None else current.unionByName(hist)
    return table.commit(latest_per_key(merged, ["city"], ["created_at"]))


CITY_WEATHER_CURRENT_SQL = _latest_sql(
    "(SELECT * FROM city_weather WHERE city IS NOT NULL)", "city",
    "created_at DESC, country DESC NULLS LAST, population DESC NULLS LAST, temperature DESC NULLS LAST, "
    "weather_description DESC NULLS LAST",
)


def weather_current(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert observations into a current-state table keyed on city and country:
    a newer run's observation is never replaced by a late response for an older run."""
    table = VersionedTable(spark, table_root or work_dir(spark, "weather_current"))
    fresh = W.current_weather(responses(spark, data_dir))
    current = table.read()
    merged = fresh if current is None else current.unionByName(fresh)
    order = ["run_date", "attempt", "created_at"]
    return table.commit(latest_per_key(merged, ["city", "country"], order)).drop("attempt")


WEATHER_CURRENT_SQL = f"""
SELECT city, country, temperature, weather_description, run_date, fetched_at AS created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY city, country
         ORDER BY run_date DESC, attempt DESC, fetched_at DESC, temperature DESC, weather_description DESC) AS rn
  FROM (SELECT run_date, city, country, attempt, fetched_at,
               CAST(json_extract(body::JSON, '$.main.temp') AS DOUBLE) AS temperature,
               json_extract_string(body::JSON, '$.weather[0].description') AS weather_description
        FROM ({_reason_sql('weather_responses')}) WHERE reason IS NULL))
WHERE rn = 1
"""


def city_weather_daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = RUN_DATE,
    as_of: dt.datetime = LOAD_TIME,
    history_path: str | None = None,
) -> DataFrame:
    """The daily job from stored responses: validate the city list, take the
    run's observations (rejects quarantined), join on city and append the
    snapshot to the history with the load time.  Returns the appended rows."""
    path = history_path or work_dir(spark, "city_weather_history")
    cities = cities_load(spark, data_dir)
    return _load_run(cities, run_responses(spark, data_dir, run_date), path, run_date, as_of)


def _load_run(cities: DataFrame, stored: DataFrame, history_path: str, run_date: dt.date, as_of: dt.datetime) -> DataFrame:
    """Append a run's snapshot to the history and its rejects beside it; returns the appended rows.

    The snapshot is computed once and stored, so checks, history and result share its rows."""
    spark = cities.sparkSession
    snapshot_path = work_dir(spark, "city_weather_snapshot")
    W.enrich(cities, W.observations(stored)).write.parquet(snapshot_path)
    snapshot = spark.read.parquet(snapshot_path)
    check_lengths(stamped(snapshot, as_of))  # fail before the history or its rejects change
    W.rejects(stored).write.mode("append").parquet(f"{history_path}_rejects/run_date={run_date.isoformat()}")
    return append_history(snapshot, history_path, as_of)


CITY_WEATHER_DAILY_RUN_SQL = f"""
SELECT *, TIMESTAMPTZ '{LOAD_TIME.isoformat()}' AS created_at FROM ({CITY_WEATHER_ENRICH_SQL})
"""


def daily_job(
    spark: SparkSession,
    cities_path: str,
    responses_store: str,
    history_path: str,
    run_date: dt.date,
    as_of: dt.datetime | None = None,
    make_transport=None,
    max_attempts: int = 2,
) -> DataFrame:
    """The whole daily run from a city list file to the history.

    Reads and validates the city list (fixed schema, at least one row, a city
    column); when ``make_transport`` is given, looks up each distinct
    (city, country) pair, retrying failures, and stores the responses under
    ``responses_store``; then takes the run's observations from the stored
    responses only (a retried load repeats no lookup), quarantines unusable
    responses, joins on the city name and appends the snapshot to the history
    with the load time.  Returns the appended rows."""
    from tallyframe.sources.tables import read_cities_csv
    from tallyframe.sources.weather_http import lookup_with_retries

    cities = read_cities_csv(spark, cities_path) if cities_path.endswith(".csv") else spark.read.parquet(cities_path)
    Q.require_columns(cities, ["city"], "city list")
    Q.require_rows(cities, "city list")
    if make_transport is not None:
        lookup_with_retries(W.lookup_requests(cities), make_transport, run_date, responses_store, max_attempts)
    stored = stored_responses(spark, responses_store, run_date)
    return _load_run(cities, stored, history_path, run_date, as_of or dt.datetime.now(dt.timezone.utc))


def missing_temperature_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate for each temperature that the weather history lacks."""
    return W.missing_temperatures(history(spark, data_dir))


def temperature_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far such estimates are off on held-out temperatures, beside the place's average."""
    return W.estimate_errors(history(spark, data_dir))


def backfill_history(cities: DataFrame, stored: DataFrame, history_path: str) -> DataFrame:
    """Append the daily runs that never reached the history, from their stored responses.

    A run is missing when no history row was loaded on its day (UTC); its rows get midnight of
    that day as load time.  A run with a value over the history's length limits is left out
    whole and listed under ``<history_path>_left_out``.  All runs are appended by one write, so a
    job that stops early appends none, and a second job nothing more.  Returns the appended rows."""
    spark = cities.sparkSession
    Q.require_rows(cities, "city list")
    loaded = ensure_history(spark, history_path).select(F.to_date(F.to_utc_timestamp("created_at", F.current_timezone())).alias("run_date"))
    missing = stored.select("run_date").distinct().join(loaded.distinct(), "run_date", "left_anti")
    days = [row.run_date for row in missing.orderBy("run_date").collect()]  # one for each day at most
    found = W.observations(stored.where(F.col("run_date").isin(days)))
    runs = cities.withColumn("run_date", F.explode(F.array(*map(F.lit, days)).cast("array<date>")))
    path = work_dir(spark, "backfill")
    runs.join(found.drop("country"), ["run_date", "city"], "left").write.parquet(path)
    rows = spark.read.parquet(path)
    too_long = reduce(or_, [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in HISTORY_LIMITS.items()])
    left_out = rows.where(too_long).select("run_date").distinct()
    left_out.write.mode("append").parquet(f"{history_path}_left_out")
    kept = rows.join(left_out, "run_date", "left_anti")
    loads = kept.withColumn("created_at", F.timestamp_seconds(F.unix_date("run_date").cast("long") * 86_400))
    loads = loads.select(*[f.name for f in HISTORY.fields])
    loads.write.mode("append").parquet(history_path)
    return loads


CITY_WEATHER_BACKFILL_SQL = f"""
WITH runs AS (SELECT DISTINCT run_date FROM weather_responses
              WHERE run_date NOT IN (SELECT CAST(timezone('UTC', created_at) AS DATE) FROM city_weather)),
r AS (SELECT runs.run_date, c.city, c.country, c.population, o.temperature, o.weather_description
      FROM runs CROSS JOIN cities c LEFT JOIN {_observations_sql()} o ON o.run_date = runs.run_date AND o.city = c.city)
SELECT city, country, population, temperature, weather_description, timezone('UTC', CAST(run_date AS TIMESTAMP)) AS created_at
FROM r WHERE run_date NOT IN (
  SELECT run_date FROM r WHERE length(city) > 100 OR length(country) > 2 OR length(weather_description) > 100)
"""
