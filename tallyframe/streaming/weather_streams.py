"""Streaming weather observations from stored responses as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.operators import weather as W
from tallyframe.schemas import RESPONSES
from tallyframe.streaming.common import batch_writer, keyed_state, read_batches, read_stream, run, without_batch

#: What an observation is of.
OBSERVED = ["run_date", "city", "country"]


def observation_updates(spark: SparkSession, inbox: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> None:
    """Observations per run, city and country, kept current as responses arrive.

    A late-stored response updates its own run; the highest attempt, then the
    latest fetch, wins, and repeated responses change nothing (the pick is a
    maximum).  Unusable responses go to ``out_dir/quarantine`` once each."""
    responses = read_stream(spark, inbox, RESPONSES, max_files_per_trigger)
    best = W.usable(responses).groupBy(*OBSERVED).agg(
        F.max(F.struct("attempt", "fetched_at", "temperature", "weather_description")).alias("_b")
    )
    obs = best.select("run_date", "city", "country", "_b.temperature", "_b.weather_description")
    write = batch_writer({f"{out_dir}/observations": lambda b: b}, OBSERVED)
    run(obs, write, f"{checkpoint}/observations", "update", state_partitions)

    rejected = W.with_payload(responses.dropDuplicates(W.RESPONSE_COLUMNS)).where(F.col("reason").isNotNull())
    quarantine = rejected.select("run_date", "city", "country", "attempt", "status", "fetched_at", "reason")
    run(quarantine, batch_writer({f"{out_dir}/quarantine": lambda b: b}), f"{checkpoint}/quarantine", "append",
        state_partitions)


def observation_state(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType().add("run_date", "date").add("city", "string").add("country", "string") \
        .add("temperature", "double").add("weather_description", "string")
    return keyed_state(spark, f"{out_dir}/observations", schema, OBSERVED).drop("batch_id")


def observation_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType().add("run_date", "date").add("city", "string").add("country", "string") \
        .add("attempt", "integer").add("status", "integer").add("fetched_at", "timestamp").add("reason", "string")
    return without_batch(read_batches(spark, f"{out_dir}/quarantine", schema))
