"""Typed accessors for the schemaless payload.

A field that is missing or has a different JSON type is read as null. Spark's casts are more lenient:
they would coerce the string "12" to a number, and the number 12 to a string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines a regular column's expression into each filter on it, which would re-parse a JSON
    string for every field tested. Wrapping the expression in a generator prevents that inlining.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def with_parsed_payload(events_df: DataFrame) -> DataFrame:
    """Parse the `payload` JSON string into a variant for use with the accessors below."""
    parsed_df = with_column_evaluated_once(
        events_df, "parsed", F.try_parse_json("payload")
    )
    return parsed_df.drop("payload").withColumnRenamed("parsed", "payload")


def _typed(value: Column | str, path: str, variant_type: str, sql_type: str) -> Column:
    field = F.try_variant_get(value, f"$.{path}", "variant")
    return F.when(
        F.schema_of_variant(field) == variant_type,
        F.try_variant_get(field, "$", sql_type),
    )


def json_string(path: str, value: Column | str = "payload") -> Column:
    return _typed(value, path, "STRING", "string")


def json_integer(path: str, value: Column | str = "payload") -> Column:
    return _typed(value, path, "BIGINT", "bigint")


def json_boolean(path: str, value: Column | str = "payload") -> Column:
    return _typed(value, path, "BOOLEAN", "boolean")


def json_elements(path: str, value: Column | str = "payload") -> Column:
    """Return a JSON array as an array of variants."""
    return F.try_variant_get(value, f"$.{path}", "array<variant>")


def json_entries(value: Column | str = "payload") -> Column:
    """Return a JSON object as a map from keys to variants."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    sql_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    return (
        F.when(sql_type == "VOID", "null")
        .when(sql_type.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(sql_type))
        .otherwise("number")
    )
