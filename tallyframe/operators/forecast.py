"""Spending forecasts per ledger from monthly history.

Both forecasts are closed-form statistics of a few monthly totals, computed
with conditional sums in one aggregation over the ledger: no window, no
zero-filled calendar and no per-ledger Python.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_of, next_month
from tallyframe.functions.money import DEFAULT_BUDGET, DEFAULT_MARGIN, budget_status


def _add_months(d: dt.date, k: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + k, 12)
    return dt.date(y, m + 1, 1)


def monthly_forecast(entries: DataFrame, as_of: dt.date, history_months: int = 6,
                     budget=DEFAULT_BUDGET, margin=DEFAULT_MARGIN) -> DataFrame:
    """Forecast each ledger's total for the month after ``as_of``'s month.

    A least-squares line through the last ``history_months`` complete months
    (months without entries count as 0), evaluated one month ahead and floored
    at 0; also the plain average of those months.  ``status`` is the budget
    status the forecast would have.  With x = 0..n-1 the month index and y the
    totals, the fit needs only sum(y) and sum(x*y), which are conditional sums."""
    n = history_months
    target = next_month(month_of(as_of))
    first = _add_months(target, -n)
    month = F.trunc("entry_date", "month")
    in_window = (F.col("entry_date") >= F.lit(first)) & (F.col("entry_date") < F.lit(target))
    x = (F.year(month) * 12 + F.month(month)) - F.lit(first.year * 12 + first.month)
    y = F.col("amount")
    # Exact decimal sums, converted once: the fit does not depend on partitioning.
    agg = entries.groupBy("ledger_id").agg(
        F.coalesce(F.sum(F.when(in_window, y)), F.lit(0)).cast("double").alias("_sy"),
        F.coalesce(F.sum(F.when(in_window, x * y)), F.lit(0)).cast("double").alias("_sxy"),
        F.count(F.when(in_window & F.col("amount").isNotNull(), 1)).alias("_entries"),
    )
    sx, sxx = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    slope = (F.lit(n) * F.col("_sxy") - F.lit(sx) * F.col("_sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("_sy") - slope * F.lit(sx)) / F.lit(n)
    forecast = F.greatest(intercept + slope * F.lit(n), F.lit(0.0))
    out = agg.select(
        "ledger_id",
        F.lit(target).alias("month"),
        F.lit(n).alias("history_months"),
        F.col("_entries").alias("history_entries"),
        (F.col("_sy") / F.lit(n)).alias("recent_average"),
        slope.alias("trend"),
        forecast.alias("forecast"),
    )
    return out.withColumn("status", budget_status(F.col("forecast").cast("decimal(38,2)"), budget, margin))


def breach_prediction(entries: DataFrame, as_of: dt.date, baseline_months: int = 3,
                      budget=DEFAULT_BUDGET, margin=DEFAULT_MARGIN) -> DataFrame:
    """Predict, on day ``as_of``, each ledger's status at the end of that month.

    Projected total = spent so far this month (entries dated up to ``as_of``)
    + the share of the month still ahead times the ledger's average monthly
    total over the previous ``baseline_months`` months (0 for months without
    entries).  The projection's budget status is the prediction."""
    start = month_of(as_of)
    days = calendar.monthrange(as_of.year, as_of.month)[1]
    remaining = (days - as_of.day) / days
    base_start = _add_months(start, -baseline_months)
    d = F.col("entry_date")
    so_far = (d >= F.lit(start)) & (d <= F.lit(as_of))
    base = (d >= F.lit(base_start)) & (d < F.lit(start))
    agg = entries.groupBy("ledger_id").agg(
        F.coalesce(F.sum(F.when(so_far, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("spent_to_date"),
        (F.coalesce(F.sum(F.when(base, F.col("amount"))), F.lit(0)).cast("double") / F.lit(baseline_months)).alias("baseline"),
    )
    projected = F.col("spent_to_date").cast("double") + F.lit(remaining) * F.col("baseline")
    out = agg.select(
        "ledger_id", F.lit(start).alias("month"), F.lit(as_of).alias("as_of"),
        "spent_to_date", "baseline", projected.alias("projected_total"),
    )
    return out.withColumn(
        "predicted_status", budget_status(F.col("projected_total").cast("decimal(38,2)"), budget, margin)
    )


def breach_backtest(entries: DataFrame, first_month: dt.date, last_month: dt.date, day: int = 10,
                    baseline_months: int = 3, budget=DEFAULT_BUDGET, margin=DEFAULT_MARGIN) -> DataFrame:
    """Held-out check of ``breach_prediction`` over many months in one pass.

    For every ledger and month from ``first_month`` to ``last_month`` in which
    the ledger has a dated entry: the prediction made on ``day`` of that month
    (spent in days 1..day, plus the rest of the month at the average rate of
    the ``baseline_months`` calendar months before it) against the status the
    month actually ended with.  Monthly and early-month sums come from one
    aggregation; the baseline is a range window over the ledger's month index,
    which spans only that ledger's months."""
    d = F.col("entry_date")
    monthly = entries.where(d.isNotNull()).groupBy("ledger_id", F.trunc("entry_date", "month").alias("month")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("actual_total"),
        F.coalesce(F.sum(F.when(F.dayofmonth(d) <= day, F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("spent_to_date"),
    )
    index = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("ledger_id").orderBy(index).rangeBetween(-baseline_months, -1)
    days = F.dayofmonth(F.last_day("month"))
    out = monthly.withColumn(
        "baseline", F.coalesce(F.sum("actual_total").over(w).cast("double"), F.lit(0.0)) / F.lit(baseline_months)
    ).where((F.col("month") >= F.lit(first_month)) & (F.col("month") <= F.lit(last_month)))
    projected = F.col("spent_to_date").cast("double") + (days - F.lit(day)) / days * F.col("baseline")
    out = out.withColumn("projected_total", projected)
    return out.select(
        "ledger_id", "month", "spent_to_date", "baseline", "projected_total",
        budget_status(F.col("projected_total").cast("decimal(38,2)"), budget, margin).alias("predicted_status"),
        "actual_total",
        budget_status("actual_total", budget, margin).alias("actual_status"),
    )
