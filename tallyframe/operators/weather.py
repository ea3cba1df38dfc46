"""City-weather operators over stored lookup responses, the city list and the
city weather history.

Responses are parsed once into typed columns (``with_payload``); every
observation, reject and statistic derives from that.  Per-key choices
("highest attempt, then latest fetch") are ``max`` aggregates over structs,
which combine map-side, rather than windows that gather a key in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import utc_date, utc_month
from tallyframe.functions.weather_json import parsed_body, payload_columns, rejection_reason
from tallyframe.operators.keyed import latest_struct
from tallyframe.operators.quality import normalize_key

RESPONSE_COLUMNS = ["city", "country", "run_date", "attempt", "status", "body", "error", "fetched_at"]
PAIR = ["city", "country"]


def with_payload(responses: DataFrame) -> DataFrame:
    """Responses with ``temperature``, ``weather_description`` and ``reason``
    (null for a usable response)."""
    # Parse each body once into a VARIANT column; every field derives from it.
    parsed = responses.withColumn("_payload", parsed_body("body"))
    p = payload_columns("_payload", is_parsed=True)
    return parsed.select(
        *responses.columns,
        F.when(p["complete"], p["temperature"]).alias("temperature"),
        F.when(p["complete"], p["weather_description"]).alias("weather_description"),
        rejection_reason(F.col("error"), F.col("status"), p["is_object"], p["complete"]).alias("reason"),
    )


def usable(responses: DataFrame) -> DataFrame:
    return with_payload(responses).where(F.col("reason").isNull())


def observations(responses: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """One observation per run, city and country (null country is a value):
    from the usable response with the highest attempt, then the latest fetch."""
    if run_date is not None:
        responses = responses.where(F.col("run_date") == F.lit(run_date))
    best = usable(responses).groupBy("run_date", "city", "country").agg(
        latest_struct(["attempt", "fetched_at"], ["temperature", "weather_description"]).alias("_best")
    )
    return best.select("run_date", "city", "country", "_best.temperature", "_best.weather_description")


def rejects(responses: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Distinct stored responses that yield no observation, with the first reason."""
    if run_date is not None:
        responses = responses.where(F.col("run_date") == F.lit(run_date))
    distinct = responses.select(*RESPONSE_COLUMNS).distinct()
    return (
        with_payload(distinct)
        .where(F.col("reason").isNotNull())
        .select("run_date", "city", "country", "attempt", "status", "fetched_at", "reason")
    )


def lookup_requests(cities: DataFrame) -> DataFrame:
    """One lookup per distinct (city, country) with a city; the query text is
    ``city,country`` or the city alone.  No key or credential is in any column."""
    pairs = cities.where(F.col("city").isNotNull()).select(*PAIR).distinct()
    query = F.when(F.col("country").isNull(), F.col("city")).otherwise(F.concat_ws(",", "city", "country"))
    return pairs.withColumn("query", query)


def enrich(cities: DataFrame, weather: DataFrame | None, on: tuple[str, ...] = ("city",)) -> DataFrame:
    """Left join of the city list to observations.

    Every city row survives; exact text equality on ``city`` (a null city
    matches nothing) and, when ``country`` is in ``on``, null-safe equality on
    country.  Missing observations give every city null weather.  The join
    strategy is left to adaptive execution, which switches to a broadcast
    join when the observed side is small at run time."""
    if weather is None or not weather.columns:
        weather = cities.sparkSession.createDataFrame([], "city string, temperature double, weather_description string")
    weather = normalize_key(weather)
    keep = [c for c in on] + ["temperature", "weather_description"]
    w = weather.select(*[F.col(c).alias(f"_w_{c}") for c in keep])
    cond = F.col("city") == F.col("_w_city")
    for c in on:
        if c != "city":
            cond = cond & F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    joined = cities.join(w, cond, "left")
    return joined.select(
        "city", "country", "population",
        F.col("_w_temperature").alias("temperature"),
        F.col("_w_weather_description").alias("weather_description"),
    )


def failure_rates(responses: DataFrame) -> DataFrame:
    """Per run: pairs looked up, pairs retried, pairs observed, failures and rate."""
    p = with_payload(responses)
    per_pair = p.groupBy("run_date", *PAIR).agg(
        F.max(F.col("attempt") == 2).alias("_retried"),
        F.max(F.col("reason").isNull()).alias("_observed"),
    )
    out = per_pair.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("_retried").alias("retried"),
        F.count_if("_observed").alias("observed"),
    )
    out = out.withColumn("failed", F.col("pairs") - F.col("observed"))
    return out.withColumn("failure_rate", F.col("failed") / F.col("pairs"))


def temperature_change(obs: DataFrame) -> DataFrame:
    """Change against the pair's previous observed run (missing runs skipped).

    The window spans one pair's observations, one per run, so its size is
    bounded by the number of runs."""
    w = Window.partitionBy("city", "country").orderBy("run_date")
    out = obs.select(
        "city", "country", "run_date", "temperature",
        F.lag("run_date").over(w).alias("previous_run_date"),
        F.lag("temperature").over(w).alias("_prev"),
    )
    return out.withColumn("change", F.col("temperature") - F.col("_prev")).drop("_prev")


def country_summary(enriched: DataFrame) -> DataFrame:
    """Per country: city rows, rows with weather, mean and population-weighted temperature."""
    has_t = F.col("temperature").isNotNull()
    weighted = has_t & F.col("population").isNotNull() & (F.col("population") > 0)
    return enriched.groupBy("country").agg(
        F.count(F.lit(1)).alias("city_rows"),
        F.count("temperature").alias("with_weather"),
        F.avg("temperature").alias("mean_temp"),
        (
            F.sum(F.when(weighted, F.col("population") * F.col("temperature")))
            / F.sum(F.when(weighted, F.col("population")))
        ).alias("weighted_temp"),
    )


def last_observed(requests: DataFrame, obs: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Lookup pairs without an observation in the ``days`` runs up to ``as_of``."""
    latest = (
        obs.where(F.col("run_date") <= F.lit(as_of))
        .groupBy(*PAIR)
        .agg(F.max("run_date").alias("last_observed"))
        .select(F.col("city").alias("_c"), F.col("country").alias("_k"), "last_observed")
    )
    cond = (F.col("city") == F.col("_c")) & F.col("country").eqNullSafe(F.col("_k"))
    joined = requests.join(latest, cond, "left").select("city", "country", "last_observed")
    cutoff = F.date_sub(F.lit(as_of), days - 1)
    return joined.where(F.col("last_observed").isNull() | (F.col("last_observed") < cutoff))


def current_weather(responses: DataFrame) -> DataFrame:
    """The most recent usable observation per (city, country): latest run, then
    highest attempt, then latest fetch.  ``created_at`` is that response's fetch time;
    ``attempt`` lets a stored table compare it with responses that come later."""
    best = usable(responses).groupBy(*PAIR).agg(
        latest_struct(["run_date", "attempt", "fetched_at"], ["temperature", "weather_description"]).alias("_b")
    )
    return best.select(
        "city", "country", "_b.temperature", "_b.weather_description", "_b.run_date",
        F.col("_b.fetched_at").alias("created_at"), "_b.attempt",
    )


def lookup_latency(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """How long each run's lookups took, and how its responses were stored.

    Requests and responses stored twice count once.  Durations are whole milliseconds
    below the client's time limit, so the exact percentiles need only a count for each
    value.  Only late responses are compared in full to find copies."""
    ran = requests.distinct().groupBy("run_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").isNull()).alias("unanswered"),
        *[F.expr(f"CAST(percentile_disc({p}) WITHIN GROUP (ORDER BY duration_ms) AS bigint)").alias(name)
          for p, name in ((0.5, "median_ms"), (0.95, "p95_ms"))],
        F.max("duration_ms").alias("max_ms"),
    )
    is_late = utc_date("fetched_at") > F.col("run_date")
    late = responses.where(is_late).distinct().groupBy("run_date").agg(F.count(F.lit(1)).alias("late_stored"))
    fetched = F.unix_micros("fetched_at")
    spread = responses.where(~is_late).groupBy("run_date").agg(
        ((F.max(fetched) - F.min(fetched)) / 1_000_000).alias("fetch_spread_s")
    )
    counts = ["requests", "unanswered", "late_stored"]
    joined = ran.join(late, "run_date", "full").join(spread, "run_date", "full").fillna(0, counts)
    return joined.select("run_date", "requests", "unanswered", "median_ms", "p95_ms", "max_ms", "late_stored", "fetch_spread_s")


def run_counts(cities: DataFrame, responses: DataFrame) -> DataFrame:
    """Rows handled by each stage of every run: cities, lookups, observations,
    rejects, joined rows and joined rows with weather.

    Responses are parsed once into per-(run, city, country) flags, which give
    lookups, observations and per-name match counts; the rejects need their own
    distinct pass.  Every city row gets max(1, matches) joined rows, so the
    joined counts come from an equi-join of two aggregates, never a
    city-by-run product."""
    cities_rows = cities.count()
    city_rows = cities.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("_rows"))
    pairs = with_payload(responses).groupBy("run_date", *PAIR).agg(F.max(F.col("reason").isNull()).alias("_obs"))
    per_run = pairs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("lookups"), F.count_if("_obs").alias("observations")
    )
    matches = pairs.where("_obs").groupBy("run_date", "city").agg(F.count(F.lit(1)).alias("_m"))
    joined = matches.join(city_rows, "city").groupBy("run_date").agg(
        F.sum(F.col("_rows") * F.col("_m")).alias("_with"),
        F.sum(F.col("_rows") * (F.col("_m") - 1)).alias("_extra"),
    )
    n_rej = rejects(responses).groupBy("run_date").agg(F.count(F.lit(1)).alias("rejected"))
    out = per_run.join(n_rej, "run_date", "left").join(joined, "run_date", "left")
    return out.select(
        "run_date",
        F.lit(cities_rows).cast("bigint").alias("cities_rows"),
        "lookups",
        F.col("observations").cast("bigint").alias("observations"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        (F.lit(cities_rows) + F.coalesce("_extra", F.lit(0))).cast("bigint").alias("joined_rows"),
        F.coalesce("_with", F.lit(0)).cast("bigint").alias("with_weather"),
    )


# ---- the city weather history ------------------------------------------------

def monthly_temperature_stats(history: DataFrame) -> DataFrame:
    """Per city, country and UTC month of the load: observations and min/max/avg
    temperature, counting rows equal in all columns once."""
    distinct = history.distinct()
    return distinct.groupBy("city", "country", utc_month("created_at").alias("month")).agg(
        F.count("temperature").alias("observations"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.avg("temperature").alias("avg_temp"),
    )


def coverage(history: DataFrame) -> DataFrame:
    """Per load (distinct created_at): rows, rows with weather and their share."""
    out = history.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("rows"), F.count("temperature").alias("with_weather")
    )
    return out.withColumn("share", F.col("with_weather") / F.col("rows"))


def rerun_days(history: DataFrame) -> DataFrame:
    """UTC days with more than one load, with the loads' count and time span."""
    per_day = history.groupBy(utc_date("created_at").alias("load_day")).agg(
        F.count_distinct("created_at").alias("loads"),
        F.count(F.lit(1)).alias("rows"),
        F.min("created_at").alias("first_load"),
        F.max("created_at").alias("last_load"),
    )
    return per_day.where(F.col("loads") >= 2)


BROADCAST_ROW_LIMIT = 1_000_000


def last_load_per_day(history: DataFrame) -> DataFrame:
    """Keep only rows of each UTC day's last load (repeated rows included).

    The per-day maximum has one row per day of history; it is counted and
    broadcast when within ``BROADCAST_ROW_LIMIT`` rows, else joined by a shuffle."""
    day = utc_date("created_at")
    last = history.groupBy(day.alias("_day")).agg(F.max("created_at").alias("_last"))
    side = F.broadcast(last) if last.count() <= BROADCAST_ROW_LIMIT else last
    joined = history.join(side, (day == F.col("_day")) & (F.col("created_at") == F.col("_last")))
    return joined.select(*history.columns)


#: Microseconds of a run that are swept together.
SWEPT = 600_000_000


def rate_limit_breaches(requests: DataFrame) -> DataFrame:
    """Per run: its requests, those refused as too many, and those sent while a refusal of the
    same run had asked to wait (its Retry-After header, in seconds from the response on).

    Beginnings and ends of waits and the requests are put in order of time, and a running sum
    tells how many waits are open.  It starts anew every ten minutes from the sums of the
    stretches before, so a run of any size is spread over many tasks."""
    once = requests.distinct()
    sent, refused = F.unix_micros("sent_at"), F.col("status") == 429
    named = F.filter("headers", lambda h: F.lower(h["name"]) == "retry-after")
    asked = F.transform(named, lambda h: F.when(F.trim(h["value"]).rlike("^[0-9]{1,9}$"), F.trim(h["value"]).try_cast("long")))
    waits = once.where(refused & F.col("duration_ms").isNotNull()).select(
        "run_date", (sent + F.col("duration_ms") * 1000).alias("begin"), F.array_max(asked).alias("seconds")
    ).where("seconds > 0")
    edges = waits.select("run_date", F.inline(F.array(
        F.struct(F.col("begin").alias("time"), F.lit(1).alias("opened")),
        F.struct((F.col("begin") + F.col("seconds") * 1_000_000).alias("time"), F.lit(-1).alias("opened")),
    )))
    sends = once.select("run_date", sent.alias("time"), F.lit(0).alias("opened"), refused.alias("limited"), F.lit(1).alias("request"))
    events = sends.unionByName(edges, allowMissingColumns=True).withColumn("stretch", F.floor(F.col("time") / SWEPT))
    before = Window.partitionBy("run_date").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("run_date", "stretch").agg(F.sum("opened").alias("change")).select(
        "run_date", "stretch", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried")
    )
    # All edges at a time count before the requests sent at it, whatever their order.
    so_far = Window.partitionBy("run_date", "stretch").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    swept = events.join(carried, ["run_date", "stretch"]).withColumn("open", F.col("carried") + F.sum("opened").over(so_far))
    return swept.where("request = 1").groupBy("run_date").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("limited").alias("limited"), F.count_if(F.col("open") > 0).alias("breaches")
    )


#: Days before and after a gap whose temperatures estimate it.
NEAR_DAYS = 10
PLACE = ["city", "country"]


def _daily(history: DataFrame) -> DataFrame:
    """Sum and number of a place's temperatures on each UTC day; a null country is a value."""
    finite = F.when(F.abs("temperature") < float("inf"), F.col("temperature"))
    return history.where("city IS NOT NULL").groupBy(*PLACE, utc_date("created_at").alias("day")).agg(
        F.sum(finite).alias("sum"), F.count(finite).alias("count")
    )


def estimated_days(history: DataFrame) -> DataFrame:
    """For each place and UTC day of the history the ``estimate`` of its temperature, the mean of
    the days around it, and the ``average`` of the place, which serves where those have none.

    Windows run over days, not rows: a place has one of each, however often runs were loaded."""
    place = Window.partitionBy(*PLACE)
    near = place.orderBy(F.unix_date("day")).rangeBetween(-NEAR_DAYS, NEAR_DAYS)

    def mean(window) -> Column:
        return F.try_divide(F.sum("sum").over(window), F.sum("count").over(window))

    means = _daily(history).select(*PLACE, "day", mean(near).alias("near"), mean(place).alias("average"))
    return means.select(*PLACE, "day", F.coalesce("near", "average").alias("estimate"), "average")


def _with_estimates(rows: DataFrame, days: DataFrame) -> DataFrame:
    days = days.withColumnsRenamed({"city": "_city", "country": "_country", "day": "_day"})
    same = (F.col("city") == F.col("_city")) & F.col("country").eqNullSafe(F.col("_country"))
    return rows.join(days, same & (utc_date("created_at") == F.col("_day")), "left")


def missing_temperatures(history: DataFrame) -> DataFrame:
    """Every history row of a city without a temperature, with an estimate of it."""
    missing = history.where("city IS NOT NULL AND temperature IS NULL").select(*PLACE, "created_at")
    return _with_estimates(missing, estimated_days(history)).select(*PLACE, "created_at", "estimate")


def estimate_errors(history: DataFrame) -> DataFrame:
    """Mean absolute error in degrees of the estimates, and of the place's average, on a tenth of
    the places' days held out from both: tested, estimate_error and average_error."""
    held = F.pmod(F.xxhash64(*PLACE, utc_date("created_at")), F.lit(10)) == 0
    hidden = history.withColumn("temperature", F.when(~held, F.col("temperature")))
    known = history.where(held & F.col("city").isNotNull() & (F.abs("temperature") < float("inf")))
    both = _with_estimates(known, estimated_days(hidden)).where("average IS NOT NULL")
    return both.agg(
        F.count(F.lit(1)).alias("tested"), F.avg(F.abs(F.col("estimate") - F.col("temperature"))).alias("estimate_error"),
        F.avg(F.abs(F.col("average") - F.col("temperature"))).alias("average_error"),
    )
