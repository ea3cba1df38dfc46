"""Reading the stored tables and arbitrary CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tallyframe.schemas import CITIES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table by name.  Projections and filters applied later
    reach the scan as ``ReadSchema`` and ``PushedFilters``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_missing_path(exc: Exception) -> bool:
    """Whether a Spark error says the input path does not exist."""
    return isinstance(exc, AnalysisException) and ("PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Any CSV file or folder with a header line, column types inferred.

    Inference costs an extra pass over the input and is kept for ad-hoc
    inspection only; the jobs read with fixed schemas.  A missing path raises
    ``FileNotFoundError`` whatever the file system (globs and remote paths work)."""
    try:
        return spark.read.csv(path, header=True, inferSchema=True)
    except AnalysisException as exc:
        if is_missing_path(exc):
            raise FileNotFoundError(path) from exc
        raise


def read_cities_csv(spark: SparkSession, path: str) -> DataFrame:
    """A city list CSV with the columns ``city, country, population``, found by name in any order and case.

    No inference: the text 'NA' stays a country code and a blank population
    is null while the column stays an integer.  An absent country or population
    is null; an absent city column stays absent, for the caller to refuse."""
    raw = spark.read.option("header", "true").csv(path)
    named = {c.strip().lower(): F.col(f"`{c}`") for c in raw.columns}
    return raw.select(*[
        named.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name)
        for f in CITIES.fields if f.name != "city" or "city" in named
    ])
