"""The stored ledger as CSV files.

Each append adds part files, each with one header line
``ledger_id,Amount,Category,Date``; fields are quoted where needed, with
doubled inner quotes, so a category holding a comma, quote or newline reads
back unchanged.  Appends never de-duplicate: equal rows are separate expenses.
An append writes the batch as it is partitioned (no shuffle) into a few large
files; one calculator file per ledger is the export job's output
(``plans.ingest_jobs.ledger_csv_export``), not the storage layout, because
millions of per-ledger folders would swamp the file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.schemas import LEDGER_CSV

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# A null is written as an empty field and an empty text as a quoted empty field
# (""), so the two stay apart.  Spark's reader maps both to its null value
# unless the quoted form gets a value of its own: a NUL marker, turned back
# into the empty text after reading.
_EMPTY_MARK = "\u0000"
_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""', "lineSep": "\n"}
_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}


def append_ledger(batch: DataFrame, ledger_dir: str) -> None:
    """Append entries (``ledger_id, amount, category, entry_date``) to the ledger."""
    out = batch.select(
        "ledger_id",
        F.col("amount").cast("decimal(18,2)").alias("Amount"),
        F.col("category").alias("Category"),
        F.col("entry_date").alias("Date"),
    )
    out.write.mode("append").options(**_WRITE_OPTIONS).csv(ledger_dir)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The whole ledger with its fixed schema (no inference)."""
    schema = StructType([StructField("ledger_id", LongType())] + LEDGER_CSV.fields)
    df = spark.read.options(**_READ_OPTIONS).schema(schema).csv(ledger_dir)
    return df.select(
        "ledger_id",
        F.col("Amount").alias("amount"),
        F.when(F.col("Category") == _EMPTY_MARK, F.lit("")).otherwise(F.col("Category")).alias("category"),
        F.col("Date").alias("entry_date"),
    )
