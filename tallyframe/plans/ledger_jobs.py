"""Expense-ledger jobs over the ``expense_entries`` table.

Parameters default to the calculator's values: a budget of 100,000 with an
approaching margin of 5,000, and an ``as_of`` day that fixes the current
month so results are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_of, next_month
from tallyframe.functions.money import DEFAULT_BUDGET, DEFAULT_MARGIN
from tallyframe.operators import habits as H
from tallyframe.operators import ledger as L
from tallyframe.operators import quality as Q
from tallyframe.sources.documents import write_documents
from tallyframe.sources.reports import current_report_totals, framed_report_lines, publish_html_reports
from tallyframe.sources.tables import read_table
from tallyframe.session import work_dir
from tallyframe.sources.versioned import VersionedTable

AS_OF = dt.date(2026, 6, 15)
PUBLISH_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
BUDGET = DEFAULT_BUDGET
MARGIN = DEFAULT_MARGIN
PREVIEW_ROWS = 10
TOP_K = 3

_MONTH = month_of(AS_OF).isoformat()
_NEXT = next_month(month_of(AS_OF)).isoformat()


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "expense_entries")


def expense_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, average, minimum and maximum per ledger over its whole history."""
    return L.statistics(entries(spark, data_dir))


EXPENSE_STATISTICS_SQL = """
SELECT ledger_id, count(*) AS entries, count(amount) AS amounts,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) ELSE 0.0 END AS average,
       CAST(coalesce(min(amount), 0) AS DECIMAL(18,2)) AS minimum,
       CAST(coalesce(max(amount), 0) AS DECIMAL(18,2)) AS maximum
FROM expense_entries GROUP BY ledger_id
"""


def expense_statistics_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same four figures over the whole table, as for a single ledger."""
    return L.statistics(entries(spark, data_dir), by=())


EXPENSE_STATISTICS_OVERALL_SQL = """
SELECT count(*) AS entries, count(amount) AS amounts,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) ELSE 0.0 END AS average,
       CAST(coalesce(min(amount), 0) AS DECIMAL(18,2)) AS minimum,
       CAST(coalesce(max(amount), 0) AS DECIMAL(18,2)) AS maximum
FROM expense_entries
"""


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total per ledger and calendar month, undated group first."""
    return L.by_month(L.monthly_totals(entries(spark, data_dir)))


MONTHLY_TOTALS_SQL = """
SELECT ledger_id, CAST(date_trunc('month', entry_date) AS DATE) AS month, count(*) AS entries,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM expense_entries GROUP BY ALL ORDER BY ledger_id, month NULLS FIRST
"""


def monthly_budget_status(spark: SparkSession, data_dir: str, budget=BUDGET, margin=MARGIN) -> DataFrame:
    """Which months of which ledgers went over budget or came close."""
    return L.monthly_budget_status(entries(spark, data_dir), budget, margin)


def _status_sql(total: str) -> str:
    return (
        f"CASE WHEN {total} > {BUDGET} THEN 'exceeded' "
        f"WHEN {total} > {BUDGET - MARGIN} THEN 'approaching' ELSE 'within' END"
    )


def _message_sql(status: str, total: str) -> str:
    t = f"('₹' || CAST({total} AS VARCHAR))"
    b = f"'₹{BUDGET}.00'"
    return (
        f"CASE {status} WHEN 'exceeded' THEN 'Alert: your expenses of ' || {t} || ' have exceeded your budget of ' || {b} || '.' "
        f"WHEN 'approaching' THEN 'Alert: your expenses of ' || {t} || ' are approaching your budget of ' || {b} || '.' "
        f"ELSE 'Your expenses of ' || {t} || ' are within your budget of ' || {b} || '.' END"
    )


MONTHLY_BUDGET_STATUS_SQL = f"""
WITH m AS (
  SELECT ledger_id, CAST(date_trunc('month', entry_date) AS DATE) AS month,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total
  FROM expense_entries GROUP BY ALL)
SELECT ledger_id, month, total, {_status_sql('total')} AS status
FROM m ORDER BY ledger_id, month NULLS FIRST
"""


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per exact category text per ledger, ranked largest first (rows
    sorted by ledger and rank; the sort runs on aggregated rows)."""
    ranked = L.rank_categories(L.category_totals(entries(spark, data_dir)))
    return ranked.select("ledger_id", "category", "entries", "total", "rank").orderBy("ledger_id", "rank")


CATEGORY_TOTALS_SQL = """
SELECT ledger_id, category, entries, total,
       CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY total DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT ledger_id, category, count(*) AS entries, CAST(sum(amount) AS DECIMAL(28,2)) AS total
      FROM expense_entries GROUP BY ALL)
"""


def top_categories_per_ledger(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` categories each ledger spends most on, by ledger and rank."""
    return L.top_categories(entries(spark, data_dir), k).orderBy("ledger_id", "rank")


TOP_CATEGORIES_PER_LEDGER_SQL = f"""
SELECT * FROM (
  SELECT ledger_id,
         CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY total DESC, category ASC NULLS LAST) AS INTEGER) AS rank,
         category, total
  FROM (SELECT ledger_id, category, CAST(sum(amount) AS DECIMAL(28,2)) AS total
        FROM expense_entries GROUP BY ALL HAVING sum(amount) IS NOT NULL))
WHERE rank <= {TOP_K}
"""


def monthly_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending per ledger, month and category."""
    return L.monthly_category_totals(entries(spark, data_dir))


MONTHLY_CATEGORY_TOTALS_SQL = """
SELECT ledger_id, CAST(date_trunc('month', entry_date) AS DATE) AS month, category, count(*) AS entries,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM expense_entries GROUP BY ALL
"""


def current_month_total(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every ledger's spending in the month containing the ``as_of`` day."""
    return L.month_total(entries(spark, data_dir), as_of)


CURRENT_MONTH_TOTAL_SQL = f"""
SELECT ledger_id, DATE '{_MONTH}' AS month,
       CAST(coalesce(sum(amount) FILTER (WHERE entry_date >= DATE '{_MONTH}' AND entry_date < DATE '{_NEXT}'), 0) AS DECIMAL(28,2)) AS total
FROM expense_entries GROUP BY ledger_id
"""


def budget_status_current_month(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                                budget=BUDGET, margin=MARGIN) -> DataFrame:
    """Each ledger's current-month status and alert sentence."""
    return L.budget_check(entries(spark, data_dir), as_of, budget, margin).select(
        "ledger_id", "month", "total", "status", "message"
    )


BUDGET_STATUS_CURRENT_MONTH_SQL = f"""
WITH t AS ({CURRENT_MONTH_TOTAL_SQL}), s AS (SELECT *, {_status_sql('total')} AS status FROM t)
SELECT ledger_id, month, total, status, {_message_sql('status', 'total')} AS message FROM s
"""


def budget_message(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, budget=BUDGET, margin=MARGIN) -> DataFrame:
    """The alert sentence the calculator prints, per ledger."""
    return L.budget_check(entries(spark, data_dir), as_of, budget, margin).select("ledger_id", "status", "message")


BUDGET_MESSAGE_SQL = f"""
SELECT ledger_id, status, message FROM ({BUDGET_STATUS_CURRENT_MONTH_SQL})
"""


def ledger_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry, unaggregated."""
    return L.items(entries(spark, data_dir))


LEDGER_ITEMS_SQL = "SELECT ledger_id, category, amount, entry_date FROM expense_entries"


def items_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every ledger followed by its grand-total row."""
    return L.items_with_total(entries(spark, data_dir))


ITEMS_WITH_TOTAL_SQL = """
SELECT ledger_id, 'item' AS section, category, CAST(amount AS DECIMAL(28,2)) AS amount, entry_date FROM expense_entries
UNION ALL
SELECT ledger_id, 'total', NULL, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)), NULL FROM expense_entries GROUP BY ledger_id
"""


def format_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amount as rupee text."""
    return L.with_amount_text(entries(spark, data_dir))


FORMAT_CURRENCY_SQL = """
SELECT ledger_id, session_id, amount, '₹' || CAST(amount AS VARCHAR) AS amount_text FROM expense_entries
"""


def ledger_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` entries of each ledger in a repeatable order, by ledger and position."""
    return L.preview(entries(spark, data_dir), n).orderBy("ledger_id", "pos")


LEDGER_PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT ledger_id,
         CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY entry_date NULLS FIRST, category NULLS FIRST,
              amount NULLS FIRST, session_id NULLS FIRST, entered_at NULLS FIRST) AS INTEGER) AS pos,
         entry_date, category, amount, session_id, entered_at
  FROM expense_entries)
WHERE pos <= {PREVIEW_ROWS}
"""


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger-month's total against the previous calendar month."""
    return L.month_over_month(entries(spark, data_dir))


MONTH_OVER_MONTH_CHANGE_SQL = """
WITH m AS (
  SELECT ledger_id, CAST(date_trunc('month', entry_date) AS DATE) AS month,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total
  FROM expense_entries WHERE entry_date IS NOT NULL GROUP BY ALL)
SELECT a.ledger_id, a.month, a.total, b.total AS previous_total, CAST(a.total - b.total AS DECIMAL(29,2)) AS change
FROM m a LEFT JOIN m b ON a.ledger_id = b.ledger_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""


def month_to_date_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running spending within each month, day by day."""
    return L.month_to_date(entries(spark, data_dir))


MONTH_TO_DATE_SPEND_SQL = """
WITH d AS (
  SELECT ledger_id, entry_date, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS day_total
  FROM expense_entries WHERE entry_date IS NOT NULL GROUP BY ALL)
SELECT ledger_id, entry_date, day_total,
       CAST(sum(day_total) OVER (PARTITION BY ledger_id, date_trunc('month', entry_date) ORDER BY entry_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS month_to_date
FROM d
"""


def back_dated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries made after their month closed, or dated after the day they were entered."""
    return L.late_entries(entries(spark, data_dir))


BACK_DATED_ENTRIES_SQL = """
WITH e AS (
  SELECT *, CAST(timezone('UTC', entered_at) AS DATE) AS entered_on FROM expense_entries WHERE entry_date IS NOT NULL),
k AS (
  SELECT *, CASE WHEN date_trunc('month', entry_date) < date_trunc('month', entered_on) THEN 'back_dated'
                 WHEN entry_date > entered_on THEN 'future_dated' END AS kind FROM e)
SELECT ledger_id, kind, CAST(date_trunc('month', entry_date) AS DATE) AS month, count(*) AS entries,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM k WHERE kind IS NOT NULL GROUP BY ALL
"""


def repeated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored more than once, with their copy count; nothing is removed."""
    return Q.repeated_rows(entries(spark, data_dir))


REPEATED_ENTRIES_SQL = """
SELECT ledger_id, amount, category, entry_date, session_id, entered_at, count(*) AS copies
FROM expense_entries GROUP BY ALL HAVING count(*) >= 2
"""


def ledger_validation(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Seven data-quality counts per ledger; dates after ``as_of`` count as future."""
    return Q.ledger_checks(entries(spark, data_dir), as_of)


LEDGER_VALIDATION_SQL = f"""
WITH g AS (
  SELECT ledger_id, amount, category, entry_date, session_id, entered_at, count(*) AS n
  FROM expense_entries GROUP BY ALL),
p AS (
  SELECT ledger_id,
    CAST(sum(CASE WHEN amount IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_amount,
    CAST(sum(CASE WHEN category IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_category,
    CAST(sum(CASE WHEN entry_date IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_date,
    CAST(sum(CASE WHEN category IS NOT NULL AND regexp_replace(category, '\\s', '', 'g') = '' THEN n ELSE 0 END) AS BIGINT) AS empty_category,
    CAST(sum(CASE WHEN amount = -1.00 THEN n ELSE 0 END) AS BIGINT) AS sentinel_amount,
    CAST(sum(CASE WHEN entry_date > DATE '{AS_OF.isoformat()}' THEN n ELSE 0 END) AS BIGINT) AS future_date,
    CAST(sum(n - 1) AS BIGINT) AS repeated_row
  FROM g GROUP BY ledger_id)
UNPIVOT p ON null_amount, null_category, null_date, empty_category, sentinel_amount, future_date, repeated_row
INTO NAME "check" VALUE flagged
"""


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category texts that differ only in case, outer blanks or Unicode form."""
    return Q.spelling_variants(entries(spark, data_dir))


CATEGORY_SPELLING_VARIANTS_SQL = """
WITH t AS (
  SELECT category, count(*) AS entries, CAST(sum(amount) AS DECIMAL(28,2)) AS total
  FROM expense_entries WHERE category IS NOT NULL GROUP BY category),
c AS (SELECT lower(trim(nfc_normalize(category))) AS canonical, category, entries, total FROM t WHERE lower(trim(nfc_normalize(category))) <> '')
SELECT canonical, category AS variant, entries, total FROM c
WHERE canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
"""


def expense_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per ledger."""
    return L.amount_quantiles(entries(spark, data_dir))


def ledger_distinct_categories_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct category texts per ledger."""
    return L.distinct_categories_approx(entries(spark, data_dir))


def expense_report_html(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render each ledger's itemised report, write it as one UTF-8 HTML document
    per ledger (a new version under ``out_dir`` replaces the previous reports)
    and return the table lines: one row per entry, then the total."""
    return publish_html_reports(entries(spark, data_dir), VersionedTable(spark, out_dir or work_dir(spark, "reports")))


_ESCAPED_CATEGORY = (
    "replace(replace(replace(replace(replace(category, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
    "'\"', '&quot;'), '''', '&#39;')"
)

EXPENSE_REPORT_HTML_SQL = f"""
SELECT ledger_id,
       row_number() OVER (PARTITION BY ledger_id ORDER BY entry_date NULLS FIRST, category NULLS FIRST, amount NULLS FIRST) AS line_no,
       '<tr><td>' || coalesce({_ESCAPED_CATEGORY}, '') || '</td><td>' || coalesce('₹' || CAST(amount AS VARCHAR), '')
       || '</td><td>' || coalesce(CAST(entry_date AS VARCHAR), '') || '</td></tr>' AS html
FROM expense_entries
UNION ALL
SELECT ledger_id, count(*) + 1,
       '<tr><td>Total</td><td>₹' || CAST(CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS VARCHAR) || '</td><td></td></tr>'
FROM expense_entries GROUP BY ledger_id
"""


def expense_reports_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            cutoff: dt.datetime = PUBLISH_CUTOFF) -> DataFrame:
    """Publish every ledger's report twice, first over the entries appended before ``cutoff``
    and then over all, and return what the current reports say: one row per ledger with its
    number of entry lines and its total.  Each run replaces all reports at once."""
    store, e = VersionedTable(spark, out_dir or work_dir(spark, "published")), entries(spark, data_dir)
    publish_html_reports(e.where(F.col("entered_at") < F.lit(cutoff)), store)
    publish_html_reports(e, store)
    return current_report_totals(store)


EXPENSE_REPORTS_PUBLISH_SQL = """
SELECT ledger_id, count(*) AS entry_lines,
       '₹' || CAST(CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS VARCHAR) AS total
FROM expense_entries GROUP BY ledger_id
"""


def expense_calculator_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           as_of: dt.date = AS_OF, budget=BUDGET, margin=MARGIN) -> DataFrame:
    """The calculator's run for every ledger.

    Writes monthly totals and category totals (Parquet) and one HTML report per
    ledger into a new version folder under ``out_dir`` (a fresh folder under
    the checkpoint root when not given), so a run replaces the previous run's
    reports without deleting them; returns the per-ledger statistics, month
    total and status."""
    e = entries(spark, data_dir)
    store = VersionedTable(spark, out_dir or work_dir(spark, "calculator"))
    out = store.next_path()
    L.monthly_totals(e).write.mode("errorifexists").parquet(f"{out}/monthly_totals")
    L.rank_categories(L.category_totals(e)).write.mode("errorifexists").parquet(f"{out}/category_totals")
    write_documents(framed_report_lines(e)[0], f"{out}/reports", "html")
    store.complete(out)
    return L.calculator_summary(e, as_of, budget, margin)


EXPENSE_CALCULATOR_RUN_SQL = f"""
WITH a AS (
  SELECT ledger_id, count(*) AS entries, count(amount) AS amounts, sum(amount) AS s, min(amount) AS mn, max(amount) AS mx,
         sum(amount) FILTER (WHERE entry_date >= DATE '{_MONTH}' AND entry_date < DATE '{_NEXT}') AS ms
  FROM expense_entries GROUP BY ledger_id),
b AS (
  SELECT ledger_id, entries, CAST(coalesce(s, 0) AS DECIMAL(28,2)) AS total,
         CASE WHEN amounts > 0 THEN CAST(s AS DOUBLE) / amounts ELSE 0.0 END AS average,
         CAST(coalesce(mn, 0) AS DECIMAL(18,2)) AS minimum, CAST(coalesce(mx, 0) AS DECIMAL(18,2)) AS maximum,
         DATE '{_MONTH}' AS month, CAST(coalesce(ms, 0) AS DECIMAL(28,2)) AS month_total FROM a),
c AS (SELECT *, {_status_sql('month_total')} AS status FROM b)
SELECT *, {_message_sql('status', 'month_total')} AS message FROM c
"""


def monthly_spend_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                           history_months: int = 6, budget=BUDGET, margin=MARGIN) -> DataFrame:
    """Each ledger's forecast total for the month after the ``as_of`` month, with
    the budget status it would reach."""
    from tallyframe.operators.forecast import monthly_forecast

    return monthly_forecast(entries(spark, data_dir), as_of, history_months, budget, margin)


def budget_breach_prediction(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                             baseline_months: int = 3, budget=BUDGET, margin=MARGIN) -> DataFrame:
    """Early-month prediction (on day ``as_of``) of each ledger's end-of-month budget status."""
    from tallyframe.operators.forecast import breach_prediction

    return breach_prediction(entries(spark, data_dir), as_of, baseline_months, budget, margin)


BACKTEST_FIRST = dt.date(2025, 6, 1)
BACKTEST_LAST = dt.date(2026, 5, 1)
BACKTEST_DAY = 10


def budget_breach_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual end-of-month status for every ledger-month of the
    twelve months before the ``as_of`` month, predictions made on day 10."""
    from tallyframe.operators.forecast import breach_backtest

    return breach_backtest(entries(spark, data_dir), BACKTEST_FIRST, BACKTEST_LAST, BACKTEST_DAY, 3, BUDGET, MARGIN)


BUDGET_BREACH_BACKTEST_SQL = f"""
WITH m AS (
  SELECT ledger_id, CAST(date_trunc('month', entry_date) AS DATE) AS month,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS actual_total,
         CAST(coalesce(sum(amount) FILTER (WHERE day(entry_date) <= {BACKTEST_DAY}), 0) AS DECIMAL(28,2)) AS spent_to_date
  FROM expense_entries WHERE entry_date IS NOT NULL GROUP BY ALL),
b AS (
  SELECT *, coalesce(CAST(sum(actual_total) OVER (PARTITION BY ledger_id ORDER BY year(month) * 12 + month(month)
              RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING) AS DOUBLE), 0.0) / 3 AS baseline FROM m),
p AS (
  SELECT *, CAST(spent_to_date AS DOUBLE) + (day(last_day(month)) - {BACKTEST_DAY}) / day(last_day(month)) * baseline AS projected_total
  FROM b WHERE month BETWEEN DATE '{BACKTEST_FIRST.isoformat()}' AND DATE '{BACKTEST_LAST.isoformat()}')
SELECT ledger_id, month, spent_to_date, baseline, projected_total,
       {_status_sql('CAST(projected_total AS DECIMAL(38,2))')} AS predicted_status,
       actual_total, {_status_sql('actual_total')} AS actual_status
FROM p
"""


def ledger_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of its ledger's spending per dated month."""
    return L.category_shares(entries(spark, data_dir))


LEDGER_CATEGORY_SHARE_SQL = """
WITH c AS (
  SELECT ledger_id, CAST(date_trunc('month', entry_date) AS DATE) AS month, category,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total
  FROM expense_entries WHERE entry_date IS NOT NULL GROUP BY ALL),
t AS (SELECT *, CAST(sum(total) OVER (PARTITION BY ledger_id, month) AS DECIMAL(28,2)) AS month_total FROM c)
SELECT *, CASE WHEN month_total <> 0 THEN CAST(total AS DOUBLE) / CAST(month_total AS DOUBLE) END AS share FROM t
"""


def ledger_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger and entry session: rows appended, their total and time spans."""
    return L.session_summary(entries(spark, data_dir))


LEDGER_SESSION_SUMMARY_SQL = """
SELECT ledger_id, session_id, count(*) AS entries, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
       min(entry_date) AS first_entry_date, max(entry_date) AS last_entry_date,
       min(entered_at) AS first_entered_at, max(entered_at) AS last_entered_at
FROM expense_entries GROUP BY ALL
"""


def _forecast_sql(as_of: dt.date, n: int) -> str:
    from tallyframe.operators.forecast import _add_months

    target = next_month(month_of(as_of))
    first = _add_months(target, -n)
    sx, sxx = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    window = f"entry_date >= DATE '{first.isoformat()}' AND entry_date < DATE '{target.isoformat()}'"
    x = f"(year(entry_date) * 12 + month(entry_date) - {first.year * 12 + first.month})"
    slope = f"(({n} * sxy - {sx!r} * sy) / {n * sxx - sx * sx!r})"
    intercept = f"((sy - {slope} * {sx!r}) / {n})"
    return f"""
WITH a AS (
  SELECT ledger_id,
         CAST(coalesce(sum(amount) FILTER (WHERE {window}), 0) AS DOUBLE) AS sy,
         CAST(coalesce(sum({x} * amount) FILTER (WHERE {window}), 0) AS DOUBLE) AS sxy,
         count(amount) FILTER (WHERE {window}) AS history_entries
  FROM expense_entries GROUP BY ledger_id),
f AS (
  SELECT ledger_id, DATE '{target.isoformat()}' AS month, {n} AS history_months, history_entries,
         sy / {n} AS recent_average, {slope} AS trend, greatest({intercept} + {slope} * {n}, 0.0) AS forecast
  FROM a)
SELECT *, {_status_sql('CAST(forecast AS DECIMAL(38,2))')} AS status FROM f
"""


MONTHLY_SPEND_FORECAST_SQL = _forecast_sql(AS_OF, 6)


def _prediction_sql(as_of: dt.date, baseline_months: int) -> str:
    import calendar

    from tallyframe.operators.forecast import _add_months

    start = month_of(as_of)
    days = calendar.monthrange(as_of.year, as_of.month)[1]
    remaining = (days - as_of.day) / days
    base_start = _add_months(start, -baseline_months)
    return f"""
WITH a AS (
  SELECT ledger_id,
         CAST(coalesce(sum(amount) FILTER (WHERE entry_date >= DATE '{start.isoformat()}' AND entry_date <= DATE '{as_of.isoformat()}'), 0) AS DECIMAL(28,2)) AS spent_to_date,
         CAST(coalesce(sum(amount) FILTER (WHERE entry_date >= DATE '{base_start.isoformat()}' AND entry_date < DATE '{start.isoformat()}'), 0) AS DOUBLE) / {baseline_months} AS baseline
  FROM expense_entries GROUP BY ledger_id),
p AS (
  SELECT ledger_id, DATE '{start.isoformat()}' AS month, DATE '{as_of.isoformat()}' AS as_of, spent_to_date, baseline,
         CAST(spent_to_date AS DOUBLE) + {remaining!r} * baseline AS projected_total
  FROM a)
SELECT *, {_status_sql('CAST(projected_total AS DECIMAL(38,2))')} AS predicted_status FROM p
"""


BUDGET_BREACH_PREDICTION_SQL = _prediction_sql(AS_OF, 3)


def recurring_expenses(spark: SparkSession, data_dir: str, min_months: int = 3) -> DataFrame:
    """Rent, subscriptions and other categories with spending in several months in a row."""
    return H.recurring(entries(spark, data_dir), min_months)


RECURRING_EXPENSES_SQL = """
WITH m AS (SELECT ledger_id, category, CAST(date_trunc('month', entry_date) AS DATE) AS month, sum(amount) AS s
           FROM expense_entries WHERE category IS NOT NULL AND entry_date IS NOT NULL GROUP BY ALL HAVING sum(amount) > 0),
r AS (SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY ledger_id, category ORDER BY month) AS run FROM m)
SELECT ledger_id, category, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       CAST(sum(s) AS DECIMAL(28,2)) AS total
FROM r GROUP BY ledger_id, category, run HAVING count(*) >= 3
"""


def unusual_expenses(spark: SparkSession, data_dir: str, factor: int = 10, min_rows: int = 5) -> DataFrame:
    """Likely typing errors: expenses far above what the ledger usually spends in the category."""
    columns = ["ledger_id", "amount", "category", "entry_date", "session_id", "entered_at"]
    return H.unusual(entries(spark, data_dir).select(columns), factor, min_rows)


UNUSUAL_EXPENSES_SQL = """
WITH g AS (SELECT ledger_id, category, amount, count(*) OVER (PARTITION BY ledger_id, category) AS n,
                  count(*) OVER (PARTITION BY ledger_id, category ORDER BY amount) AS up_to
           FROM expense_entries WHERE amount > 0 AND category IS NOT NULL),
u AS (SELECT ledger_id, category, min(amount) AS usual FROM g WHERE 2 * up_to >= n AND n >= 5 GROUP BY ALL)
SELECT ledger_id, amount, category, entry_date, session_id, entered_at, usual
FROM expense_entries JOIN u USING (ledger_id, category) WHERE amount > 10 * usual
"""


def missing_category_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested category for every expense stored without one."""
    columns = ["ledger_id", "amount", "entry_date", "session_id", "entered_at", "category"]
    return H.missing_categories(entries(spark, data_dir).select(columns))


def category_suggestion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good those suggestions are on held-out entries, beside a constant guess."""
    return H.suggestion_accuracy(entries(spark, data_dir))


def budget_alert_history(spark: SparkSession, data_dir: str, budget=BUDGET, margin=MARGIN) -> DataFrame:
    """When each month came close to or over budget, and which alerts came after it had closed."""
    return L.budget_alerts(entries(spark, data_dir), budget, margin)


BUDGET_ALERT_HISTORY_SQL = f"""
WITH t AS (SELECT DISTINCT ledger_id, CAST(date_trunc('month', entry_date) AS DATE) AS month, entered_at,
             CAST(coalesce(sum(amount) OVER (PARTITION BY ledger_id, date_trunc('month', entry_date) ORDER BY entered_at), 0)
                  AS DECIMAL(28,2)) AS total
           FROM expense_entries WHERE entry_date IS NOT NULL),
s AS (SELECT *, {_status_sql('total')} AS status FROM t)
SELECT ledger_id, month, status, min(entered_at) AS reached_at, arg_min(total, entered_at) AS total,
       timezone('UTC', min(entered_at)) >= month + INTERVAL 1 MONTH AS missed
FROM s WHERE status <> 'within' GROUP BY ledger_id, month, status
"""


def ledger_category_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger with one spelling per category as a new version of the table in
    ``out_dir``, with the list of replaced spellings beside it (``replaced``), and return it."""
    e = entries(spark, data_dir)
    standards = Q.standard_spellings(e)
    cleaned = e.join(standards, "category", "left").withColumn("category", F.coalesce("standard", "category"))
    return VersionedTable(spark, out_dir or work_dir(spark, "cleaned")).commit(
        cleaned.select(*e.columns), extras={"replaced": standards}
    )


LEDGER_CATEGORY_CLEANUP_SQL = """
WITH c AS (SELECT category, count(*) AS n,
             lower(regexp_replace(nfc_normalize(category), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS form
           FROM expense_entries WHERE category IS NOT NULL GROUP BY category),
s AS (SELECT category, first_value(category) OVER (PARTITION BY form ORDER BY n DESC, category) AS standard FROM c WHERE form <> '')
SELECT ledger_id, amount, coalesce(s.standard, e.category) AS category, entry_date, session_id, entered_at
FROM expense_entries e LEFT JOIN s ON e.category = s.category
"""
