"""Delivery of a snapshot to an external SQL database over JDBC.

Connection settings come from environment variables (``<PREFIX>_URL``,
``<PREFIX>_USER``, ``<PREFIX>_PASSWORD``, ``<PREFIX>_DRIVER``), never from
data, and are never logged.  Many tasks fill a staging table of the run's own.
One database transaction then copies it to the table, so readers find all rows
of a delivery or none, and a delivery that is repeated leaves each row once.
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import ship_package, work_dir

#: Columns of a staging table that tell its rows, and the task attempts that stored them, apart.
ROW, ATTEMPT = "delivery_row", "delivery_attempt"


def settings_from_env(prefix: str) -> tuple[str, dict[str, str]]:
    url = os.environ[f"{prefix}_URL"]
    props = {}
    for key, var in (("user", "USER"), ("password", "PASSWORD"), ("driver", "DRIVER")):
        value = os.environ.get(f"{prefix}_{var}")
        if value:
            props[key] = value
    return url, props


def _attempts(rows: pd.Series) -> pd.Series:
    """The number of the task attempt that stores these rows."""
    return pd.Series(TaskContext.get().taskAttemptId(), index=rows.index)


_attempts.__annotations__ = {"rows": pd.Series, "return": pd.Series}


def deliver(df: DataFrame, table: str, url: str, properties: dict[str, str], replaced_by: str | None = None) -> None:
    """Append ``df`` to ``table``, creating the table (Spark's default column types for the
    database) when it is absent.

    With ``replaced_by``, rows of the table that have a value of that column in common with
    ``df`` go; other earlier rows are untouched.  A task that runs again after its rows were
    stored adds them to the staging table once more, so of each row only one attempt is copied."""
    spark = df.sparkSession
    ship_package(spark)
    path = work_dir(spark, "delivery")
    df.write.parquet(path)
    rows = spark.read.parquet(path).withColumn(ROW, F.monotonically_increasing_id())
    rows = rows.withColumn(ATTEMPT, F.pandas_udf(_attempts, "long")(ROW))
    df.limit(0).write.jdbc(url, table, mode="append", properties=properties)
    staging = f"{table}_{uuid.uuid4().hex[:12]}"
    rows.write.jdbc(url, staging, mode="error", properties=properties)

    quoted = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    columns, row, attempt = ", ".join(map(quoted, df.columns)), quoted(ROW), quoted(ATTEMPT)
    first = f"SELECT MIN(other.{attempt}) FROM {staging} other WHERE other.{row} = run.{row}"
    statements = [
        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging} run WHERE run.{attempt} = ({first})",
        f"DROP TABLE {staging}",
    ]
    if replaced_by:
        key = quoted(replaced_by)
        statements.insert(0, f"DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {staging})")
    _transact(spark, url, properties, statements)


def _transact(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    settings = jvm.java.util.Properties()
    for name, value in properties.items():
        settings.setProperty(name, value)
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def read_back(spark: SparkSession, table: str, url: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)


def deliver_snapshot(snapshot: DataFrame, table: str, url: str, properties: dict[str, str], as_of) -> DataFrame:
    """Deliver one enriched snapshot to the database's history table.

    The rows are put in history column order with ``created_at = as_of`` and
    checked against the history's column-length limits before anything is
    sent.  A repeated delivery of the same load time replaces the earlier one.
    Returns the rows delivered."""
    from tallyframe.sources.history import check_lengths, stamped

    rows = stamped(snapshot, as_of)
    check_lengths(rows)
    deliver(rows, table, url, properties, replaced_by="created_at")
    return rows
