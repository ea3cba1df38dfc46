"""Streaming ledger jobs: CSV line ingestion, running budget status and
running category totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.functions.dates import month_start
from tallyframe.functions.money import DEFAULT_BUDGET, DEFAULT_MARGIN, budget_status
from tallyframe.operators.ledger import exact_sum, zero
from tallyframe.schemas import EXPENSE_ENTRIES, LEDGER_LINES
from tallyframe.sources.csv_files import numbered, stream_inbox
from tallyframe.sources.ingest_store import IngestStore
from tallyframe.streaming.common import batch_writer, keyed_state, read_stream, run


def ingest_lines(spark: SparkSession, inbox: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> None:
    """Ingest ledger CSV lines as their files arrive, in ``arrived_at`` order.

    Each batch goes to the ingest store in ``out_dir`` (see ``IngestStore``), whose log of
    files decides what is new.  The stream itself keeps no state: the log has one row per
    file, however many lines arrive."""
    lines = read_stream(spark, inbox, LEDGER_LINES, max_files_per_trigger)

    def add(batch: DataFrame, batch_id: int) -> None:
        IngestStore(batch.sparkSession, out_dir).add(batch, batch_id)

    run(lines, add, checkpoint, "append", state_partitions)


def import_files(spark: SparkSession, inbox: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Import ledger CSV files as they arrive in an inbox (see ``sources.csv_files.read_inbox``).

    The ingest store in ``out_dir`` keeps what ``import_ledger_files`` keeps."""

    def add(batch: DataFrame, batch_id: int) -> None:
        IngestStore(batch.sparkSession, out_dir, keep_deliveries=True).add(numbered(batch), batch_id)

    run(stream_inbox(spark, inbox, max_files_per_trigger), add, checkpoint)


def budget_status_updates(spark: SparkSession, inbox: str, out_dir: str, checkpoint: str,
                          budget=DEFAULT_BUDGET, margin=DEFAULT_MARGIN,
                          max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> None:
    """Keep monthly totals per ledger and emit, per batch, the months it changed
    with their new total and budget status.  No watermark: a back-dated entry
    of any age updates its month, and the state is one row per ledger-month."""
    entries = read_stream(spark, inbox, EXPENSE_ENTRIES, max_files_per_trigger)
    totals = entries.groupBy("ledger_id", month_start("entry_date").alias("month")).agg(
        F.coalesce(exact_sum(), zero()).alias("total")
    )

    def project(batch: DataFrame) -> DataFrame:
        return batch.withColumn("status", budget_status("total", budget, margin))

    run(totals, batch_writer({out_dir: project}, ["ledger_id", "month"]), checkpoint, "update", state_partitions)


def budget_status_state(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType().add("ledger_id", "long").add("month", "date").add("total", "decimal(28,2)").add("status", "string")
    return keyed_state(spark, out_dir, schema, ["ledger_id", "month"]).drop("batch_id")


def category_total_updates(spark: SparkSession, inbox: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> None:
    """Keep per-ledger category totals; each batch emits only the groups it changed."""
    entries = read_stream(spark, inbox, EXPENSE_ENTRIES, max_files_per_trigger)
    totals = entries.groupBy("ledger_id", "category").agg(
        F.count(F.lit(1)).alias("entries"), exact_sum().alias("total")
    )
    run(totals, batch_writer({out_dir: lambda b: b}, ["ledger_id", "category"]), checkpoint, "update", state_partitions)


def category_totals_state(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType().add("ledger_id", "long").add("category", "string").add("entries", "long").add("total", "decimal(28,2)")
    return keyed_state(spark, out_dir, schema, ["ledger_id", "category"]).drop("batch_id")
