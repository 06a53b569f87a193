"""Staging layer: flatten raw rows into events with UTC time dimensions.

Only rows with a null id, type or timestamp are dropped. Duplicates, empty strings, unknown types and
non-public events are all kept, so downstream counts reflect what the source delivered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.descriptions import PUBLISHED_TABLES
from hourlake.functions.time import utc_date_sql, utc_hour_sql, utc_weekday_sql
from hourlake.schema import REQUIRED_FIELDS
from hourlake.sources.catalog import comment_sql
from hourlake.sources.dataset import read_table
from hourlake.sources.warehouse import STAGING, Warehouse

STAGING_VIEW = "stage_events"

_IS_EVENT = " AND ".join(f"{field} IS NOT NULL" for field in REQUIRED_FIELDS)


def is_event() -> Column:
    """Return the staging filter, which is true when all required fields of a raw row are non-null."""
    return F.expr(_IS_EVENT)


def _staged_columns(raw_columns: Sequence[str]) -> dict[str, str]:
    # Pass a stored event_date through so that filters on it can prune the raw table's partitions.
    event_date = (
        "event_date" if "event_date" in raw_columns else utc_date_sql("created_at")
    )
    expressions = {
        "event_id": "id",
        "event_type": "type",
        "actor_id": "actor.id",
        "actor_login": "actor.login",
        "repo_id": "repo.id",
        "repo_name": "repo.name",
        "org_login": "org.login",
        "created_at": "created_at",
        "event_date": event_date,
        "event_hour": utc_hour_sql("created_at"),
        "event_day_of_week": utc_weekday_sql("created_at"),
        "public": "public",
    }
    return {name: f"{expression} AS {name}" for name, expression in expressions.items()}


def stage(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert a raw batch or stream to staged events, passing through any `extra_columns`."""
    return raw.filter(is_event()).selectExpr(
        *_staged_columns(raw.columns).values(), *extra_columns
    )


def read_events(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the raw events from a data directory and stage them."""
    return stage(read_table(spark, data_dir, "raw_events"), *extra_columns)


def publish_staging(warehouse: Warehouse, raw_table: str) -> DataFrame:
    """Create or replace the staging view over `raw_table`, with view and column comments, and return it."""
    spark = warehouse.spark
    view = warehouse.relation(STAGING, STAGING_VIEW)
    columns = _staged_columns(spark.table(raw_table).columns)
    description = PUBLISHED_TABLES[STAGING_VIEW]
    columns_ddl = ", ".join(
        name + comment_sql(description.columns[name]) for name in columns
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} ({columns_ddl}){comment_sql(description.summary)} "
        f"AS SELECT {', '.join(columns.values())} FROM {raw_table} WHERE {_IS_EVENT}"
    )
    return spark.table(view)
