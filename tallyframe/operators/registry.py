"""Connection registry maintenance: validation, latest-wins upsert, masked display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tallyframe.operators.quality import missing_fields
from tallyframe.operators.keyed import latest_per_key, upsert_replace

NOT_SET = "NOT SET"
CONNECTION_TYPE = "snowflake"

# Keys of the connection's extra JSON, in order, with the update columns they come from.
EXTRA_FIELDS = [
    ("account", "account"), ("user", "user_name"), ("password", "password"),
    ("warehouse", "warehouse"), ("database", "database_name"), ("schema", "schema_name"),
    ("role", "role_name"),
]


def checked_updates(updates: DataFrame) -> DataFrame:
    """Distinct update records with the required fields they lack and a validity flag."""
    distinct = updates.distinct()
    return distinct.withColumn("missing", missing_fields(distinct)).withColumn(
        "valid", F.size("missing") == 0
    )


def extra_json():
    """JSON object of the connection settings, keys with null or empty values left out."""
    entries = F.array(*[F.struct(F.lit(k).alias("key"), F.col(c).alias("value")) for k, c in EXTRA_FIELDS])
    kept = F.filter(entries, lambda e: e["value"].isNotNull() & (e["value"] != ""))
    return F.to_json(F.map_from_entries(kept))


def as_connections(updates: DataFrame) -> DataFrame:
    """Registry rows from update records."""
    return updates.select(
        "conn_id",
        F.lit(CONNECTION_TYPE).alias("conn_type"),
        F.col("account").alias("host"),
        F.col("user_name").alias("login"),
        "password",
        F.col("database_name").alias("schema_name"),
        extra_json().alias("extra"),
        F.col("loaded_at").alias("updated_at"),
    )


def refresh(connections: DataFrame | None, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The registry after applying the latest valid update per connection id, and
    the quarantined invalid records.  Idempotent: applying the same updates to
    the result changes nothing."""
    checked = checked_updates(updates)
    valid = checked.where("valid").drop("missing", "valid")
    latest = latest_per_key(valid, ["conn_id"], ["loaded_at"])
    state = upsert_replace(connections, as_connections(latest), ["conn_id"])
    rejected = checked.where(~F.col("valid")).select("conn_id", "loaded_at", "account", "user_name", "missing")
    return state, rejected


def extra_setting(key: str):
    return F.get_json_object(F.col("extra"), f"$.{key}")
