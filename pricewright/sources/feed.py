"""Landed responses of the daily contract report.

Each response body is a JSON envelope whose ``query_result.data.rows`` array
holds the report elements. Bodies are parsed with an explicit schema; every
element becomes a ``map<string, string>`` of its keys to their values as text
(JSON strings unchanged, other values as their JSON text, JSON null as NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The envelope, down to the rows array. Elements are kept as raw JSON text
# first, so that one element that is not an object cannot void the others.
ENVELOPE_SCHEMA = "struct<query_result:struct<data:struct<rows:array<string>>>>"
ELEMENT_SCHEMA = "map<string, string>"

RESPONSE_COLUMNS = ["response_id", "requested_at", "date_from", "date_to"]


def is_json(body: Column) -> Column:
    """Whether the whole text is one JSON value.

    The parser stops at the end of the first value, so the text is read as the
    member of an array and of an object: text that follows it breaks at least one."""
    in_array = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")
    in_object = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "map<string, string>")
    return in_array.isNotNull() & in_object.isNotNull()


def with_rows(responses: DataFrame) -> DataFrame:
    """Add ``rows`` (array of element maps, NULL when there is no rows array) and
    ``reason`` ('unparseable', 'no_rows', 'empty', or NULL for a usable response)."""
    # Columns of their own, so that validity and envelope are worked out once per body.
    parsed = (responses.withColumn("_valid", is_json(F.col("body")))
              .withColumn("_envelope", F.when(F.col("_valid"), F.from_json("body", ENVELOPE_SCHEMA))))
    raw = F.col("_envelope.query_result.data.rows")
    reason = (F.when(F.size(raw) > 0, F.lit(None).cast("string"))
              .when(raw.isNotNull(), F.lit("empty"))
              .when(F.col("_valid"), F.lit("no_rows"))
              .otherwise(F.lit("unparseable")))
    rows = F.transform(raw, lambda e: F.from_json(e, ELEMENT_SCHEMA))
    return parsed.withColumns({"rows": rows, "reason": reason}).drop("_valid", "_envelope")


def feed_elements(responses: DataFrame) -> DataFrame:
    """One row per report element of every usable response, in arrival order:
    response columns, ``position`` (0-based index in the array) and ``fields``."""
    # Responses without rows have no elements. Outer, as the plan would else look for rows before it parses.
    elements = with_rows(responses).select(*RESPONSE_COLUMNS, F.posexplode_outer("rows").alias("position", "fields"))
    return elements.filter(F.col("position").isNotNull())


def bad_responses(responses: DataFrame) -> DataFrame:
    """Responses that carry no usable rows, with the reason."""
    return (with_rows(responses).filter(F.col("reason").isNotNull())
            .select("response_id", "requested_at", "reason"))
