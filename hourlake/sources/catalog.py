"""Catalog helpers for building DDL, registering external tables and validating existing entries."""

import hashlib
import json
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_DEFINITION_PROPERTY = "definition.digest"


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def comment_sql(text: str | None) -> str:
    return f" COMMENT {quote_sql_string(text)}" if text else ""


def columns_ddl(schema: StructType, comments: Mapping[str, str] | None = None) -> str:
    comments = comments or {}
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}{comment_sql(comments.get(f.name))}"
        for f in schema
    )


def describe_owned_table(
    spark: SparkSession, name: str, is_owned: Callable[[dict], bool]
) -> dict | None:
    """Return a table's catalog entry, or None if the table does not exist.

    Raises ValueError if the name belongs to an unrelated table, since a write could destroy its data.
    """
    if not spark.catalog.tableExists(name):
        return None
    entry = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])
    entry["location"] = unquote(entry.get("location", ""))
    if entry["type"] != "EXTERNAL" or not is_owned(entry):
        raise ValueError(
            f"{name} already names a table with another location or layout"
        )
    return entry


def matches_definition(entry: dict | None, definition: str) -> bool:
    """Return whether a catalog entry matches the columns, options and comments in `definition`."""
    return bool(entry) and entry.get("table_properties", {}).get(
        _DEFINITION_PROPERTY
    ) == _digest(definition)


def register_external_table(
    spark: SparkSession, name: str, definition: str, location: str, entry: dict | None
) -> None:
    """Register an external table, replacing its existing catalog `entry` if any. Data files are not modified."""
    if entry:
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {definition} LOCATION {quote_sql_string(location)} "
        f"TBLPROPERTIES ('{_DEFINITION_PROPERTY}' = '{_digest(definition)}')"
    )


def _digest(definition: str) -> str:
    return hashlib.sha256(definition.encode()).hexdigest()[:16]
