"""Connection registry jobs over ``connections`` and ``connection_updates``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import registry as R
from tallyframe.session import work_dir
from tallyframe.sources.tables import read_table
from tallyframe.sources.versioned import VersionedTable


def credential_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct credential record with the required fields it lacks."""
    checked = R.checked_updates(read_table(spark, data_dir, "connection_updates"))
    return checked.select("conn_id", "loaded_at", "account", "user_name", "missing", "valid")


CREDENTIAL_MISSING_FIELDS_SQL = """
SELECT conn_id, loaded_at, account, user_name,
       list_filter([CASE WHEN user_name IS NULL THEN 'user' END, CASE WHEN password IS NULL THEN 'password' END,
                    CASE WHEN account IS NULL THEN 'account' END], lambda x: x IS NOT NULL) AS missing,
       user_name IS NOT NULL AND password IS NOT NULL AND account IS NOT NULL AS valid
FROM (SELECT DISTINCT * FROM connection_updates)
"""


def _extra_sql(key: str) -> str:
    return f"CASE WHEN json_valid(extra) THEN json_extract_string(extra, '$.{key}') END"


CREDENTIAL_DISPLAY_MASKED_SQL = f"""
SELECT conn_id, coalesce(host, 'NOT SET') AS account, coalesce(login, 'NOT SET') AS user_name,
       CASE WHEN password IS NULL THEN 'NOT SET'
            WHEN length(password) > 4 THEN substr(password, 1, 2) || '***' || substr(password, length(password) - 1, 2)
            ELSE '***' END AS password_masked,
       coalesce({_extra_sql('warehouse')}, 'NOT SET') AS warehouse,
       coalesce(schema_name, 'NOT SET') AS database_name,
       coalesce({_extra_sql('schema')}, 'NOT SET') AS schema_name,
       coalesce({_extra_sql('role')}, 'NOT SET') AS role_name
FROM connections
"""


def connection_registry_refresh(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Validate loaded credentials and upsert the latest valid record per
    connection id into the registry, written as a new version; invalid records
    are quarantined with their missing fields."""
    root = (table_root or work_dir(spark, "connection_registry")).rstrip("/")
    table = VersionedTable(spark, root)
    current = table.read()
    if current is None:
        current = read_table(spark, data_dir, "connections")
    state, rejected = R.refresh(current, read_table(spark, data_dir, "connection_updates"))
    return table.commit(state, extras={"quarantine": rejected})


_EXTRA_JSON_SQL = "'{' || array_to_string(list_filter([" + ", ".join(
    f"CASE WHEN {c} IS NOT NULL AND {c} <> '' THEN '\"{k}\":' || to_json({c}) END" for k, c in R.EXTRA_FIELDS
) + "], lambda x: x IS NOT NULL), ',') || '}'"

CONNECTION_REGISTRY_REFRESH_SQL = f"""
WITH v AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY conn_id ORDER BY loaded_at DESC, account DESC NULLS LAST,
           user_name DESC NULLS LAST, password DESC NULLS LAST, warehouse DESC NULLS LAST,
           database_name DESC NULLS LAST, schema_name DESC NULLS LAST, role_name DESC NULLS LAST) AS rn
    FROM connection_updates WHERE account IS NOT NULL AND user_name IS NOT NULL AND password IS NOT NULL)
  WHERE rn = 1),
u AS (
  SELECT conn_id, 'snowflake' AS conn_type, account AS host, user_name AS login, password,
         database_name AS schema_name, {_EXTRA_JSON_SQL} AS extra, loaded_at AS updated_at FROM v)
SELECT * FROM connections WHERE conn_id NOT IN (SELECT conn_id FROM u)
UNION ALL SELECT * FROM u
"""
