"""Expense-ledger analytics.

Every operator takes an entries DataFrame with at least ``ledger_id, amount,
category, entry_date`` and works per ledger.  Amounts are decimal(18,2); sums
are exact decimal(28,2), so results do not depend on partitioning.  Ledgers
are skewed in size (one can hold a third of all rows), so grouping is always a
hash aggregate with a map-side partial step, and windows run only over
already aggregated rows or behind a per-group limit.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import in_month, month_of, month_start, utc_date
from tallyframe.functions.money import (
    DEFAULT_BUDGET,
    DEFAULT_MARGIN,
    budget_message,
    budget_status,
    currency,
)
from tallyframe.schemas import MONEY_SUM

def zero():
    """An exact decimal(28,2) zero."""
    return F.lit(0).cast(MONEY_SUM)


def exact_sum(c: str = "amount"):
    """Exact decimal(28,2) sum; null when the group has no non-null value."""
    return F.sum(c).cast(MONEY_SUM)


def statistics(entries: DataFrame, by: tuple[str, ...] = ("ledger_id",)) -> DataFrame:
    """Entry count, amount count, total, average, minimum and maximum per group.

    When a group has no non-null amount the four figures are 0.  One aggregate
    computes them all, so the ledger is scanned once."""
    agg = entries.groupBy(*by).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("amount").alias("amounts"),
        exact_sum().alias("_total"),
        F.min("amount").alias("_minimum"),
        F.max("amount").alias("_maximum"),
    )
    return agg.select(
        *by,
        "entries",
        "amounts",
        F.coalesce("_total", zero()).alias("total"),
        F.when(F.col("amounts") > 0, F.col("_total").cast("double") / F.col("amounts")).otherwise(F.lit(0.0)).alias("average"),
        F.coalesce("_minimum", F.lit(0).cast("decimal(18,2)")).alias("minimum"),
        F.coalesce("_maximum", F.lit(0).cast("decimal(18,2)")).alias("maximum"),
    )


def with_month(entries: DataFrame) -> DataFrame:
    return entries.withColumn("month", month_start("entry_date"))


def monthly_totals(entries: DataFrame) -> DataFrame:
    """Rows and exact total per ledger and calendar month; a null date is its own
    month.  Unsorted, so that a stream can reuse it; see ``by_month``."""
    return with_month(entries).groupBy("ledger_id", "month").agg(
        F.count(F.lit(1)).alias("entries"), exact_sum().alias("total")
    )


def by_month(totals: DataFrame) -> DataFrame:
    """Ledgers in order, months ascending with the undated group first."""
    return totals.orderBy(F.col("ledger_id").asc(), F.col("month").asc_nulls_first())


def with_status(df: DataFrame, total: str = "total", budget=DEFAULT_BUDGET, margin=DEFAULT_MARGIN) -> DataFrame:
    return df.withColumn("status", budget_status(total, budget, margin))


def monthly_budget_status(entries: DataFrame, budget=DEFAULT_BUDGET, margin=DEFAULT_MARGIN) -> DataFrame:
    """Each ledger-month's total (0 without amounts) and its budget status, ordered."""
    totals = monthly_totals(entries).select("ledger_id", "month", F.coalesce("total", zero()).alias("total"))
    return by_month(with_status(totals, "total", budget, margin))


def category_totals(entries: DataFrame) -> DataFrame:
    """Rows and exact total per ledger and exact category text (null is a group)."""
    return entries.groupBy("ledger_id", "category").agg(
        F.count(F.lit(1)).alias("entries"), exact_sum().alias("total")
    )


def rank_categories(totals: DataFrame, k: int | None = None) -> DataFrame:
    """Rank a ledger's categories: largest total first, null totals last, ties by
    category in code-point order with null last.  With ``k``, keep ranks 1..k;
    Spark then limits each group before the shuffle (WindowGroupLimit)."""
    w = Window.partitionBy("ledger_id").orderBy(
        F.col("total").desc_nulls_last(), F.col("category").asc_nulls_last()
    )
    ranked = totals.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def top_categories(entries: DataFrame, k: int = 3) -> DataFrame:
    totals = category_totals(entries).where(F.col("total").isNotNull())
    return rank_categories(totals, k).select("ledger_id", "rank", "category", "total")


def monthly_category_totals(entries: DataFrame) -> DataFrame:
    return with_month(entries).groupBy("ledger_id", "month", "category").agg(
        F.count(F.lit(1)).alias("entries"), exact_sum().alias("total")
    )


def month_total(entries: DataFrame, as_of: dt.date) -> DataFrame:
    """Every ledger's total for the calendar month containing ``as_of`` (0 if none).

    A conditional sum in the same pass that lists the ledgers, so no join is
    needed to keep ledgers without entries in that month."""
    in_range = in_month("entry_date", as_of)
    return entries.groupBy("ledger_id").agg(
        F.coalesce(F.sum(F.when(in_range, F.col("amount"))).cast(MONEY_SUM), zero()).alias("total")
    ).select("ledger_id", F.lit(month_of(as_of)).alias("month"), "total")


def budget_check(entries: DataFrame, as_of: dt.date, budget=DEFAULT_BUDGET, margin=DEFAULT_MARGIN) -> DataFrame:
    """Current-month total, status and alert sentence for every ledger."""
    totals = with_status(month_total(entries, as_of), "total", budget, margin)
    return totals.withColumn("message", budget_message("status", "total", budget))


def calculator_summary(entries: DataFrame, as_of: dt.date, budget=DEFAULT_BUDGET, margin=DEFAULT_MARGIN) -> DataFrame:
    """The calculator's per-ledger figures: statistics, the month's total, status
    and message, all from one aggregation over the ledger."""
    in_range = in_month("entry_date", as_of)
    agg = entries.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("amount").alias("amounts"),
        exact_sum().alias("_total"),
        F.min("amount").alias("_minimum"),
        F.max("amount").alias("_maximum"),
        F.sum(F.when(in_range, F.col("amount"))).cast(MONEY_SUM).alias("_month_total"),
    )
    out = agg.select(
        "ledger_id",
        "entries",
        F.coalesce("_total", zero()).alias("total"),
        F.when(F.col("amounts") > 0, F.col("_total").cast("double") / F.col("amounts")).otherwise(F.lit(0.0)).alias("average"),
        F.coalesce("_minimum", F.lit(0).cast("decimal(18,2)")).alias("minimum"),
        F.coalesce("_maximum", F.lit(0).cast("decimal(18,2)")).alias("maximum"),
        F.lit(month_of(as_of)).alias("month"),
        F.coalesce("_month_total", zero()).alias("month_total"),
    )
    out = out.withColumn("status", budget_status("month_total", budget, margin))
    return out.withColumn("message", budget_message("status", "month_total", budget))


def items(entries: DataFrame) -> DataFrame:
    """Unaggregated entries: the data behind the report and the per-entry chart."""
    return entries.select("ledger_id", "category", "amount", "entry_date")


REPORT_ORDER = ("entry_date", "category", "amount")


def items_with_total(entries: DataFrame) -> DataFrame:
    """Every entry, then one grand-total row per ledger.

    A union, not a rollup, so equal entries stay separate.  The result is
    sorted by ledger, section and the report order; the sort keys below the
    ledger let the range partitioner split a very large ledger."""
    item_rows = entries.select(
        "ledger_id",
        F.lit("item").alias("section"),
        "category",
        F.col("amount").cast(MONEY_SUM).alias("amount"),
        "entry_date",
    )
    totals = entries.groupBy("ledger_id").agg(F.coalesce(exact_sum(), zero()).alias("amount")).select(
        "ledger_id",
        F.lit("total").alias("section"),
        F.lit(None).cast("string").alias("category"),
        "amount",
        F.lit(None).cast("date").alias("entry_date"),
    )
    both = item_rows.unionByName(totals)
    return both.orderBy(
        "ledger_id",
        (F.col("section") == "total").asc(),
        *[F.col(c).asc_nulls_first() for c in REPORT_ORDER],
    )


def with_amount_text(entries: DataFrame) -> DataFrame:
    return entries.select("ledger_id", "session_id", "amount", currency("amount").alias("amount_text"))


def preview(entries: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` entries of each ledger in a total, repeatable order.

    ``row_number() <= n`` lets Spark cut each group to ``n`` rows per partition
    before the shuffle, so a very large ledger moves only ``n`` rows per task."""
    order = [F.col(c).asc_nulls_first() for c in ("entry_date", "category", "amount", "session_id", "entered_at")]
    w = Window.partitionBy("ledger_id").orderBy(*order)
    return (
        entries.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= n)
        .select("ledger_id", "pos", "entry_date", "category", "amount", "session_id", "entered_at")
    )


def month_over_month(entries: DataFrame) -> DataFrame:
    """Each dated month's total against the calendar month just before it.

    The window runs over monthly aggregates (a few hundred rows per ledger), so
    ledger skew does not reach it."""
    monthly = (
        with_month(entries)
        .where(F.col("month").isNotNull())
        .groupBy("ledger_id", "month")
        .agg(F.coalesce(exact_sum(), zero()).alias("total"))
    )
    w = Window.partitionBy("ledger_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.lag("total").over(w)
    out = monthly.withColumn(
        "previous_total", F.when(prev_month == F.add_months("month", -1), prev_total)
    )
    return out.withColumn("change", (F.col("total") - F.col("previous_total")).cast("decimal(29,2)"))


def month_to_date(entries: DataFrame) -> DataFrame:
    """Day totals and the running month-to-date figure per ledger.

    Aggregated to one row per ledger and day first; the running sum then spans
    at most 31 rows per ledger-month."""
    daily = (
        entries.where(F.col("entry_date").isNotNull())
        .groupBy("ledger_id", "entry_date")
        .agg(F.coalesce(exact_sum(), zero()).alias("day_total"))
    )
    w = (
        Window.partitionBy("ledger_id", month_start("entry_date"))
        .orderBy("entry_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date", F.sum("day_total").over(w).cast(MONEY_SUM))


BACK_DATED, FUTURE_DATED = "back_dated", "future_dated"


def late_entries(entries: DataFrame) -> DataFrame:
    """Entries made after their month closed, or dated after the day they were entered."""
    entered_on = utc_date("entered_at")
    kind = (
        F.when(month_start("entry_date") < month_start(entered_on), F.lit(BACK_DATED))
        .when(F.col("entry_date") > entered_on, F.lit(FUTURE_DATED))
    )
    flagged = entries.where(F.col("entry_date").isNotNull()).withColumn("kind", kind).where(F.col("kind").isNotNull())
    return with_month(flagged).groupBy("ledger_id", "kind", "month").agg(
        F.count(F.lit(1)).alias("entries"), exact_sum().alias("total")
    )


def amount_quantiles(entries: DataFrame, k: int = 2000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per ledger.

    A mergeable quantile sketch per group, so no ledger is ever sorted or gathered in one
    task.  It holds whole cents, hence returns one of the ledger's amounts to the last digit.
    A larger ``k`` makes it larger and finer; 2000 keeps the rank error near 0.2%."""
    cents = (F.col("amount") * 100).cast("bigint")
    agg = entries.where(F.col("amount").isNotNull()).groupBy("ledger_id").agg(
        F.count("amount").alias("amounts"),
        F.kll_sketch_agg_bigint(cents, k).alias("_sketch"),
    )

    def amount(rank: float) -> Column:
        found = F.kll_sketch_get_quantile_bigint("_sketch", F.lit(rank))
        return (found.cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")

    return agg.select(
        "ledger_id", "amounts", amount(0.5).alias("p50"), amount(0.9).alias("p90"), amount(0.99).alias("p99")
    )


def distinct_categories_approx(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct category texts per ledger (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    return entries.groupBy("ledger_id").agg(F.approx_count_distinct("category", rsd).alias("categories"))


def category_shares(entries: DataFrame) -> DataFrame:
    """Each category's share of its ledger's spending in a dated month.

    The month totals are a window over the (ledger, month) category groups,
    which are already aggregated, so no ledger is gathered in one task."""
    per_cat = (
        with_month(entries)
        .where(F.col("month").isNotNull())
        .groupBy("ledger_id", "month", "category")
        .agg(F.coalesce(exact_sum(), zero()).alias("total"))
    )
    w = Window.partitionBy("ledger_id", "month")
    out = per_cat.withColumn("month_total", F.sum("total").over(w).cast(MONEY_SUM))
    return out.withColumn(
        "share",
        F.when(F.col("month_total") != 0, F.col("total").cast("double") / F.col("month_total").cast("double")),
    )


def session_summary(entries: DataFrame) -> DataFrame:
    """What each entry session appended: rows, exact total (null without
    amounts), the span of entry dates and of append times."""
    return entries.groupBy("ledger_id", "session_id").agg(
        F.count(F.lit(1)).alias("entries"),
        exact_sum().alias("total"),
        F.min("entry_date").alias("first_entry_date"),
        F.max("entry_date").alias("last_entry_date"),
        F.min("entered_at").alias("first_entered_at"),
        F.max("entered_at").alias("last_entered_at"),
    )


def budget_alerts(entries: DataFrame, budget=DEFAULT_BUDGET, margin=DEFAULT_MARGIN) -> DataFrame:
    """When each month of a ledger first came close to and over budget, as entries were appended,
    and whether the month had closed by then (``missed``).

    Running sums go over the times at which entries of a month were appended, not over entries."""
    group = ["ledger_id", "month"]
    dated = entries.where(F.col("entry_date").isNotNull())
    steps = dated.groupBy("ledger_id", month_start("entry_date").alias("month"), "entered_at").agg(exact_sum().alias("added"))
    so_far = F.sum("added").over(Window.partitionBy(*group).orderBy("entered_at"))
    totals = steps.select(*group, "entered_at", F.coalesce(so_far, zero()).cast("decimal(28,2)").alias("total"))
    reached = with_status(totals, "total", budget, margin).where("status <> 'within'").groupBy(*group, "status").agg(
        F.min("entered_at").alias("reached_at"), F.min_by("total", "entered_at").alias("total")
    )
    closed = F.unix_date(F.add_months("month", 1)).cast("long") * 86_400_000_000
    return reached.withColumn("missed", F.unix_micros("reached_at") >= closed)
