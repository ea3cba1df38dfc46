"""Weather lookups over HTTP, run on executors.

Requests are the distinct (city, country) pairs of the city list (see
``operators.weather.lookup_requests``), spread over ``partitions`` tasks with
``mapInPandas``; within a task a small thread pool keeps ``concurrency``
requests in flight, so the partition count times the pool size bounds the
load on the service.  Each response (status and body) or transport error is
stored with its attempt number; later stages read only the stored table, so an
action or task retry downstream never repeats a request.

The transport is injectable: anything with ``get(query) -> (status, body,
error)``.  ``HttpTransport`` calls a JSON weather endpoint over HTTPS with
metric units and a timeout; its API key comes from an environment variable and
never enters a column, log line or error text.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.weather import with_payload
from tallyframe.schemas import RESPONSES
from tallyframe.session import checkpoint_root, ship_package


class HttpTransport:
    """GET ``base_url?q=<query>&appid=<key>&units=metric`` with a timeout.

    Use ``lambda attempt: HttpTransport(url)`` as the transport factory.  The request holds
    the key, so the address must be an ``https`` one, and the key must be set."""

    def __init__(self, base_url: str, key_variable: str = "WEATHER_API_KEY", timeout: float = 10.0):
        if not base_url.lower().startswith("https://"):
            raise ValueError("The weather service's address must start with https://")
        self.base_url = base_url
        self.key = os.environ.get(key_variable, "")
        if not self.key:
            raise ValueError(f"The variable {key_variable} holds no key for the weather service")
        self.timeout = timeout

    def get(self, query: str) -> tuple[int | None, str | None, str | None]:
        params = urllib.parse.urlencode({"q": query, "appid": self.key, "units": "metric"})
        try:
            with urllib.request.urlopen(f"{self.base_url}?{params}", timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), None
        except Exception as exc:
            # The error text names the failure kind only; the URL holds the key.
            return None, None, type(exc).__name__


def _fetcher(make_transport: Callable[[int], object], run_date: dt.date, attempt: int,
             concurrency: int, min_interval: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport(attempt)

        def one(query: str):
            if min_interval:
                time.sleep(min_interval)
            status, body, error = transport.get(query)
            return status, body, error, pd.Timestamp.now(tz="UTC")

        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                results = list(pool.map(one, pdf["query"].tolist()))
                yield pd.DataFrame({
                    "city": pdf["city"],
                    "country": pdf["country"],
                    "run_date": run_date,
                    "attempt": attempt,
                    "status": pd.array([r[0] for r in results], dtype="Int32"),
                    "body": [r[1] for r in results],
                    "error": [r[2] for r in results],
                    "fetched_at": [r[3] for r in results],
                })

    return fetch


def lookup(requests: DataFrame, make_transport: Callable[[int], object], run_date: dt.date,
           attempt: int = 1, partitions: int = 8, concurrency: int = 4, min_interval: float = 0.0) -> DataFrame:
    """Responses for ``requests`` (city, country, query), one row per request.

    ``make_transport(attempt)`` builds a transport inside each task.  Lazy:
    write the result out once (``store_responses``) before using it."""
    ship_package(requests.sparkSession)
    fetch = _fetcher(make_transport, run_date, attempt, concurrency, min_interval)
    spread = requests.select("city", "country", "query").repartition(partitions)
    return spread.mapInPandas(fetch, RESPONSES)


def store_responses(responses: DataFrame, path: str) -> DataFrame:
    """Append responses to the stored table and return what was stored."""
    responses.write.mode("append").parquet(path)
    return responses.sparkSession.read.parquet(path)


def lookup_with_retries(requests: DataFrame, make_transport: Callable[[int], object], run_date: dt.date,
                        store: str, max_attempts: int = 3, delay_seconds: float = 0.0,
                        partitions: int = 8, concurrency: int = 4) -> DataFrame:
    """Look up every request, then repeat the lookups that gave no usable
    weather, in rounds with a delay, until all have weather or ``max_attempts``
    is reached.  Every round's responses are stored (under a new folder of
    ``store`` for this call) before the next round reads them, so no request
    is ever sent twice for the same attempt.  Returns this call's responses."""
    spark = requests.sparkSession
    checkpoint_root(spark)
    call_dir = f"{store.rstrip('/')}/call={uuid.uuid4().hex}"
    pending = requests.select("city", "country", "query")
    for attempt in range(1, max_attempts + 1):
        path = f"{call_dir}/round={attempt}"
        lookup(pending, make_transport, run_date, attempt, partitions, concurrency).write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
        failed = with_payload(stored).where(F.col("reason").isNotNull()).select("city", "country")
        if attempt == max_attempts or failed.isEmpty():
            break
        cond = (pending["city"] == failed["city"]) & pending["country"].eqNullSafe(failed["country"])
        pending = pending.join(failed, cond, "left_semi").checkpoint(eager=True)
        if delay_seconds:
            time.sleep(delay_seconds)
    responses = spark.read.parquet(call_dir)
    return responses.select(*[c.name for c in RESPONSES.fields])
