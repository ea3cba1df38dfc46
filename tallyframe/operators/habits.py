"""What ledgers usually spend: recurring costs, unusual amounts and likely categories.

One ledger may hold a third of all rows, so groups are combined to counts or monthly sums
before any window, and no window runs over a group's entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.dates import month_start
from tallyframe.operators.ledger import exact_sum

GROUP = ["ledger_id", "category"]
#: Contexts a category is learned in, the most telling first, and the entries each needs.
CONTEXTS = ((("ledger_id", "size"), 8), (("size",), 1), (("all",), 1))
#: Entries that one task groups, on average.
TASK_ROWS = 500_000


def _tasks(entries: DataFrame) -> int:
    """In how many partitions to group entries, so that a task's memory doesn't grow with the table."""
    return max(entries.sparkSession.sparkContext.defaultParallelism, -(-entries.count() // TASK_ROWS))


def recurring(entries: DataFrame, min_months: int = 3) -> DataFrame:
    """Runs of at least ``min_months`` calendar months in a row in which a ledger spent on a
    category: first_month, last_month, months and total.  Refunds count against spending."""
    tasks = _tasks(entries)
    dated = entries.where("category IS NOT NULL AND entry_date IS NOT NULL").withColumn("month", month_start("entry_date"))
    by_month = dated.repartition(tasks, *GROUP, "month").groupBy(*GROUP, "month")
    months = by_month.agg(exact_sum().alias("total")).where("total > 0").repartition(tasks, *GROUP)
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy("month"))
    # Months in a row differ from their places by the same number.
    number = F.year("month") * 12 + F.month("month")
    runs = months.withColumn("run", number - place).groupBy(*GROUP, "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("months"),
        exact_sum("total").alias("total"),
    )
    return runs.where(F.col("months") >= min_months).drop("run")


def _sized(amount: Column) -> Column:
    """Equal for amounts of one sign that differ by less than about a tenth."""
    size = F.floor(F.log2(F.abs(amount).cast("double") + 1) * 8)
    return F.when(amount < 0, -size - 1).otherwise(size)


def usual_amounts(entries: DataFrame) -> DataFrame:
    """Per ledger and category the lower median of the positive amounts, and how many there are.

    The median's range of amounts is found from counts by size, and the median itself from the
    counts of the amounts in that range."""
    positive = entries.where("amount > 0 AND category IS NOT NULL").withColumn("size", _sized(F.col("amount")))
    amounts = positive.groupBy(*GROUP, "size", "amount").agg(F.count(F.lit(1)).alias("times"))
    sizes = amounts.groupBy(*GROUP, "size").agg(F.sum("times").alias("times"))
    group = Window.partitionBy(*GROUP)
    ranged = sizes.select(
        *GROUP, "size", F.sum("times").over(group).alias("rows"), F.sum("times").over(group.orderBy("size")).alias("up_to"),
        "times",
    ).where("up_to * 2 >= rows AND (up_to - times) * 2 < rows")
    inside = amounts.join(ranged.select(*GROUP, "size", "rows", (F.col("up_to") - F.col("times")).alias("below")), [*GROUP, "size"])
    up_to = F.col("below") + F.sum("times").over(group.orderBy("amount"))
    reached = inside.withColumn("up_to", up_to).where("up_to * 2 >= rows")
    return reached.groupBy(*GROUP).agg(F.min("amount").alias("usual"), F.first("rows").alias("rows"))


def unusual(entries: DataFrame, factor: int = 10, min_rows: int = 5) -> DataFrame:
    """Entries of more than ``factor`` times what their ledger usually spends in their category,
    where it has at least ``min_rows`` positive amounts."""
    usual = usual_amounts(entries).where(F.col("rows") >= min_rows).drop("rows")
    found = entries.where("amount > 0").join(usual, GROUP).where(F.col("amount") > F.col("usual") * factor)
    return found.select(*entries.columns, "usual")


def _categorised() -> Column:
    return F.coalesce(F.col("category").rlike(r"(?U)\S"), F.lit(False))


def suggest_categories(learned: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add to each row of ``wanted`` the ``suggestion`` of a category.

    It is the most frequent category of ``learned`` among entries of the same ledger and about
    the same amount; where they are few, among such amounts in all ledgers; else among all."""
    key = F.coalesce(_sized(F.col("amount")), F.lit(-(1 << 20)))
    tasks = _tasks(learned)
    learned = learned.where(_categorised()).withColumn("size", key).repartition(tasks, "ledger_id", "size")
    counts = learned.groupBy("ledger_id", "size", "category").agg(F.count(F.lit(1)).alias("times")).withColumn("all", F.lit(0))
    found = wanted.withColumns({"size": key, "all": F.lit(0)})
    for i, (context, needed) in enumerate(CONTEXTS):
        times = counts.groupBy(*context, "category").agg(F.sum("times").alias("times"))
        best = times.groupBy(*context).agg(F.max_by("category", F.struct("times", "category")).alias(f"best{i}"), F.sum("times").alias("times"))
        best = best.where(F.col("times") >= needed).drop("times")
        # But for the first context there is a row for each size, of which there are under a thousand.
        found = found.join(F.broadcast(best) if i else best, list(context), "left")
    best = F.coalesce(*[F.col(f"best{i}") for i in range(len(CONTEXTS))])
    return found.select(*wanted.columns, best.alias("suggestion"))


def missing_categories(entries: DataFrame) -> DataFrame:
    """Every entry without a category, with a suggestion learned from all that have one."""
    return suggest_categories(entries, entries.where(~_categorised())).drop("category")


def suggestion_accuracy(entries: DataFrame) -> DataFrame:
    """How often suggestions are right on a fifth of the categorised entries, held out from
    learning, and how often the most frequent category is: tested, accuracy and constant."""
    others = [c for c in entries.columns if c != "category"]
    known = entries.where(_categorised()).withColumn("held", F.pmod(F.xxhash64(*others), F.lit(5)) == 0)
    learned, held = known.where("NOT held").drop("held"), known.where("held").drop("held")
    top = learned.groupBy("category").count().agg(F.max_by("category", F.struct("count", "category"))).first()[0]
    return suggest_categories(learned, held).agg(
        F.count(F.lit(1)).alias("tested"), F.avg((F.col("suggestion") == F.col("category")).cast("int")).alias("accuracy"),
        F.avg((F.col("category") == F.lit(top)).cast("int")).alias("constant"),
    )
