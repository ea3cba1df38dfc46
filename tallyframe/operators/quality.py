"""Data-quality operators: repeats, missing values, spelling variants, input guards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import canonical_category
from tallyframe.operators.ledger import exact_sum
from tallyframe.session import ship_package

LEDGER_COLUMNS = ("ledger_id", "amount", "category", "entry_date", "session_id", "entered_at")


class EmptyInputError(ValueError):
    """A job's required input has no rows."""


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Fail when the DataFrame has no rows (one-row probe, not a count)."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows")
    return df


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"{what} lacks column(s) {missing}; it has {df.columns}")
    return df


def normalize_key(df: DataFrame, key: str = "city", alternatives=("name", "city_name")) -> DataFrame:
    """Make sure the join key is called ``key``: an existing ``key`` wins, else the
    first present alternative is renamed; none present is an error."""
    if key in df.columns:
        return df
    for alt in alternatives:
        if alt in df.columns:
            return df.withColumnRenamed(alt, key)
    raise KeyError(f"no {key!r} column (nor {list(alternatives)}) in {df.columns}")


def repeated_rows(df: DataFrame, columns=LEDGER_COLUMNS) -> DataFrame:
    """Each combination of ``columns`` stored two or more times, with its copy count.

    Grouping treats nulls as equal, which is what "the same row" means here."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def unpivot_checks(df: DataFrame, keys: list[str], checks: list[str]) -> DataFrame:
    """Turn one column per check into rows ``(keys..., check, flagged)``."""
    return df.unpivot(keys, checks, "check", "flagged")


LEDGER_CHECKS = [
    "null_amount", "null_category", "null_date", "empty_category",
    "sentinel_amount", "future_date", "repeated_row",
]


def ledger_checks(entries: DataFrame, as_of: dt.date) -> DataFrame:
    """Seven counts per ledger: missing values, blank categories, the -1 sentinel,
    dates after ``as_of`` and repeated rows.

    Rows are first grouped on all six columns (so repeats cost nothing extra);
    every check is then a weighted sum over those groups."""
    groups = entries.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def flagged(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("bigint")

    per_ledger = groups.groupBy("ledger_id").agg(
        flagged(F.col("amount").isNull()).alias("null_amount"),
        flagged(F.col("category").isNull()).alias("null_category"),
        flagged(F.col("entry_date").isNull()).alias("null_date"),
        flagged(F.col("category").isNotNull() & (F.regexp_replace("category", r"(?U)\s", "") == "")).alias("empty_category"),
        flagged(F.col("amount") == F.lit(-1).cast("decimal(18,2)")).alias("sentinel_amount"),
        flagged(F.col("entry_date") > F.lit(as_of)).alias("future_date"),
        F.sum(n - 1).cast("bigint").alias("repeated_row"),
    )
    return unpivot_checks(per_ledger, ["ledger_id"], LEDGER_CHECKS)


def spelling_variants(entries: DataFrame) -> DataFrame:
    """Category texts that share a canonical form with another text.

    Aggregates to one row per distinct text first, so the Unicode
    normalisation (a pandas UDF) runs once per distinct text, not per row."""
    ship_package(entries.sparkSession)
    texts = entries.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("entries"), exact_sum().alias("total")
    )
    canon = texts.withColumn("canonical", canonical_category("category")).where(F.col("canonical") != "")
    w = Window.partitionBy("canonical")
    return (
        canon.withColumn("_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_variants") >= 2)
        .select("canonical", F.col("category").alias("variant"), "entries", "total")
    )


def standard_spellings(entries: DataFrame) -> DataFrame:
    """Category texts to replace and, for each, the spelling most entries of its canonical form
    have (of equally frequent ones the first by code point): category and standard."""
    ship_package(entries.sparkSession)
    texts = entries.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("entries"))
    forms = texts.withColumn("canonical", canonical_category("category")).where(F.col("canonical") != "")
    most = F.min_by("category", F.struct(-F.col("entries"), "category")).over(Window.partitionBy("canonical"))
    return forms.select("category", most.alias("standard")).where(F.col("category") != F.col("standard"))


CITY_CHECKS = [
    "null_city", "null_country", "null_population", "repeated_row",
    "shared_name", "bad_country", "outer_blanks",
]


def city_checks(cities: DataFrame) -> DataFrame:
    """Seven counts over the city list; every check is always reported."""
    groups = cities.groupBy("city", "country", "population").agg(F.count(F.lit(1)).alias("_n"))
    # Countries per name, null counted as a country of its own.
    per_name = groups.where(F.col("city").isNotNull()).groupBy("city").agg(
        (F.count_distinct("country") + F.max(F.col("country").isNull().cast("int"))).alias("_countries")
    )
    shared = per_name.where(F.col("_countries") >= 2).select("city", F.lit(True).alias("_shared"))
    g = groups.join(shared, "city", "left")
    n = F.col("_n")

    def flagged(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    totals = g.agg(
        flagged(F.col("city").isNull()).alias("null_city"),
        flagged(F.col("country").isNull()).alias("null_country"),
        flagged(F.col("population").isNull()).alias("null_population"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
        flagged(F.col("_shared").isNotNull()).alias("shared_name"),
        flagged(F.col("country").isNotNull() & ~F.col("country").rlike("^[A-Z]{2}$")).alias("bad_country"),
        flagged(F.col("city").isNotNull() & F.col("city").rlike(r"(?U)^\s|\s$")).alias("outer_blanks"),
    )
    return totals.unpivot([], CITY_CHECKS, "check", "flagged")


# Required credential fields, in the order they are reported, with their columns.
REQUIRED_CREDENTIALS = [("user", "user_name"), ("password", "password"), ("account", "account")]


def missing_fields(df: DataFrame, required=REQUIRED_CREDENTIALS) -> Column:
    """Names of the required fields that are null, in declared order.  An empty
    string counts as present."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for name, c in required]))
