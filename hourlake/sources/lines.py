"""Parse JSON lines from hourly files and validate them against the declared schema."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from hourlake.functions.payload import json_entries, with_column_evaluated_once
from hourlake.functions.time import parse_iso_timestamp
from hourlake.schema import EVENT_SCHEMA

VALID = "good"
BLANK = "blank"
NOT_AN_OBJECT = "not_an_object"
WRONG_TYPE = "wrong_type"

# Explicit options also stop Catalyst from pruning the schema to the selected fields, which would
# hide type mismatches in the other fields.
_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "failed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_lines(
    lines: DataFrame, with_payload: bool = True, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Parse the `line` column, adding a validation `verdict` and the event fields declared in `schema`.

    The verdict is VALID for exactly one strict JSON object whose declared fields are absent, null or
    correctly typed, BLANK for only spaces and tabs, and otherwise identifies the error. Event fields
    are meaningful only on valid lines. Undeclared keys are dropped, except inside the payload.
    Any payload is valid, so `with_payload=False` gives the same verdicts at a lower cost.
    """
    fields = [field for field in schema if with_payload or field.name != "payload"]
    read_fields = [
        StructField(field.name, StringType()) if field.name == "created_at" else field
        for field in fields
    ]
    wrapper_schema = StructType(
        [
            StructField("values", ArrayType(StructType(read_fields))),
            StructField("failed", StringType()),
        ]
    )
    line = F.col("line")

    parsed = with_column_evaluated_once(
        lines,
        "frame",
        F.from_json(_wrap_with_checksum(line), wrapper_schema, _STRICT_JSON_OPTIONS),
    )
    event = F.get("frame.values", 0)
    sentinel = F.get("frame.values", 1)
    with_timestamp = with_column_evaluated_once(
        parsed, "instant", parse_iso_timestamp(event["created_at"])
    )
    is_well_formed = (
        F.col("frame.failed").isNull()
        & event.isNotNull()
        & (sentinel["id"] == _line_checksum(line))
        & (event["created_at"].isNull() | F.col("instant").isNotNull())
    )
    verdict = (
        F.when(is_well_formed, VALID)
        .when(F.btrim(line, F.lit(" \t")) == "", BLANK)
        .when(_is_single_json_object(line), WRONG_TYPE)
        .otherwise(NOT_AN_OBJECT)
    )
    event_columns = {field.name: event[field.name] for field in fields} | {
        "created_at": F.col("instant")
    }
    if with_payload:
        event_columns["payload"] = _payload_json(line, event["payload"])
    validated = with_column_evaluated_once(with_timestamp, "verdict", verdict)
    return validated.select(
        *lines.columns,
        "verdict",
        *(column.alias(name) for name, column in event_columns.items())
    )


def is_valid() -> Column:
    return F.col("verdict") == VALID


def is_malformed() -> Column:
    return F.col("verdict").isin(NOT_AN_OBJECT, WRONG_TYPE)


def collect_source_days(df: DataFrame) -> list[date]:
    """Collect the distinct `source_date` values of lines or raw rows, in ascending order."""
    return sorted(
        row.source_date for row in df.select("source_date").distinct().collect()
    )


def _line_checksum(line: Column) -> Column:
    return F.xxhash64(line).cast("string")


def _wrap_with_checksum(line: Column) -> Column:
    """Wrap the line in a JSON array, followed by a checksum sentinel that the line cannot spoof.

    Spark stops parsing after the first JSON value and would accept `{...} junk`. The sentinel is
    the second element only if the line is exactly one value.
    """
    return F.concat(
        F.lit('{"values":['),
        line,
        F.lit(',{"id":"'),
        _line_checksum(line),
        F.lit('"}]}'),
    )


def _is_single_json_object(line: Column) -> Column:
    wrapper = F.try_parse_json(_wrap_with_checksum(line))
    checksum_matches = F.try_variant_get(
        wrapper, "$.values[1].id", "string"
    ) == _line_checksum(line)
    return (
        checksum_matches
        & json_entries(F.try_variant_get(wrapper, "$.values[0]", "variant")).isNotNull()
    )


def _payload_json(line: Column, payload_text: Column) -> Column:
    """Return the payload as JSON text, restoring the quotes that Spark strips from string payloads.

    A line is reparsed only if the payload key is followed by a quote or may contain Unicode escapes.
    """
    may_be_string = (
        line.rlike(r'"payload"\s*:\s*"')
        | line.contains("\\u006")
        | line.contains("\\u007")
    )
    variant = F.from_json(line, "payload variant")["payload"]
    quoted = F.when(
        may_be_string,
        F.when(F.schema_of_variant(variant) == "STRING", F.to_json(variant)),
    )
    return F.coalesce(quoted, payload_text)
