"""Extraction of the weather payload from stored response bodies.

Bodies are parsed once into Spark's VARIANT type, which keeps the JSON type of
every value; that tells a JSON number from a quoted one, which a plain
``from_json`` into a double cannot.  Everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a stored response yields no observation, in the order they are tested.
TRANSPORT_ERROR, HTTP_STATUS, NOT_JSON, MISSING_FIELD = "transport_error", "http_status", "not_json", "missing_field"

_NUMERIC_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def parsed_body(body: Column | str = "body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(b)


def payload_columns(parsed: Column | str = "body", is_parsed: bool = False) -> dict[str, Column]:
    """Column expressions for the parts of a response body the pipeline uses.

    Pass an already parsed VARIANT column with ``is_parsed=True`` so the body
    is parsed once, not once per derived field."""
    if is_parsed:
        v = F.col(parsed) if isinstance(parsed, str) else parsed
    else:
        v = parsed_body(parsed)
    temp = F.try_variant_get(v, "$.main.temp", "variant")
    desc = F.try_variant_get(v, "$.weather[0].description", "variant")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    temp_is_number = F.coalesce(F.schema_of_variant(temp).rlike(_NUMERIC_TYPE), F.lit(False))
    desc_is_text = F.coalesce(F.schema_of_variant(desc) == "STRING", F.lit(False))
    return {
        "is_object": is_object,
        "complete": temp_is_number & desc_is_text,
        "temperature": F.try_variant_get(v, "$.main.temp", "double"),
        "weather_description": F.try_variant_get(v, "$.weather[0].description", "string"),
    }


def status_ok(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & (s >= 200) & (s <= 399)


def rejection_reason(error: Column, status: Column, is_object: Column, complete: Column) -> Column:
    """The first reason that applies, or null for a usable response."""
    return (
        F.when(error.isNotNull(), F.lit(TRANSPORT_ERROR))
        .when(~status_ok(status), F.lit(HTTP_STATUS))
        .when(~is_object, F.lit(NOT_JSON))
        .when(~complete, F.lit(MISSING_FIELD))
    )
