"""Data quality checks that run after every build, and diagnostic queries for their failures."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hourlake.operators.checks import (
    ACCEPTED_VALUES,
    ERROR,
    NOT_NULL,
    UNIQUE,
    WARN,
    Check,
    check_report,
    is_unaccepted,
    null_violations,
)
from hourlake.plans.marts import DAILY, TYPES
from hourlake.plans.staging import STAGING_VIEW
from hourlake.schema import ACCEPTED_TYPES, REQUIRED_FIELDS
from hourlake.session import create_local_df
from hourlake.sources.warehouse import STAGING, Warehouse

log = logging.getLogger(__name__)

STAGING_MODEL = "staging"
# Maps each model name used in the checks to its relation.
CHECKED_RELATIONS = {
    STAGING_MODEL: STAGING_VIEW,
    "daily": DAILY.name,
    "type_summary": TYPES.name,
}

# Redelivered ids and new event types are expected from the source, so those two checks only warn.
CHECKS = (
    Check("staging", "event_id", NOT_NULL),
    Check("staging", "event_id", UNIQUE, WARN),
    Check("staging", "event_type", NOT_NULL),
    Check("staging", "event_type", ACCEPTED_VALUES, WARN, ACCEPTED_TYPES),
    Check("staging", "created_at", NOT_NULL),
    Check("staging", "event_date", NOT_NULL),
    Check("daily", "event_date", NOT_NULL),
    Check("daily", "event_date", UNIQUE),
    Check("daily", "total_events", NOT_NULL),
    Check("type_summary", "event_type", NOT_NULL),
    Check("type_summary", "event_type", UNIQUE),
    Check("type_summary", "event_count", NOT_NULL),
)


class ChecksFailed(RuntimeError):
    """Raised when a check with severity `error` fails. `report` holds the results of all checks."""

    def __init__(self, report: Sequence[Row]):
        self.report = list(report)
        super().__init__(
            "; ".join(_format_failure(row) for row in report if row.status == ERROR)
        )


def _format_failure(row: Row) -> str:
    return (
        f"{row.check_name} on {row.model}.{row.column_name} has {row.failures} failures"
    )


def run_checks(warehouse: Warehouse, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Run all checks on the published relations, and return the report or raise ChecksFailed.

    The marts stay published even on failure so that the cause can be investigated.
    """
    events = warehouse.spark.table(warehouse.relation(STAGING, STAGING_VIEW))
    return enforce_checks(
        check_report({STAGING_MODEL: events} | published_marts(warehouse), checks)
    )


def published_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the checked marts by model. Each has only one row per day or type, so is coalesced to avoid a shuffle."""
    mart_names = {
        model: name
        for model, name in CHECKED_RELATIONS.items()
        if model != STAGING_MODEL
    }
    return {
        model: warehouse.mart(name).read().coalesce(1)
        for model, name in mart_names.items()
    }


def enforce_checks(report: DataFrame) -> DataFrame:
    """Materialize and return a check report, logging its warnings. Raise ChecksFailed on any error."""
    results = report.collect()
    for row in results:
        if row.status == WARN:
            log.warning(_format_failure(row))
    if any(row.status == ERROR for row in results):
        raise ChecksFailed(results)
    return create_local_df(report.sparkSession, results, report.schema.toDDL())


def find_rows_missing_fields(
    raw: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return the raw rows that staging drops, with one output row per missing required field."""
    return null_violations(raw, required).select(
        "column_name",
        "id",
        "type",
        "created_at",
        "source_date",
        F.col("actor.login").alias("actor_login"),
        F.col("repo.name").alias("repo_name"),
    )


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return duplicate event ids. A single version indicates a redelivery; multiple versions indicate a conflict."""
    versions = events.groupBy(
        "event_id", "event_type", "created_at", "actor_login", "repo_name"
    ).agg(
        F.count("*").alias("copies"),
        F.min("source_date").alias("first"),
        F.max("source_date").alias("last"),
    )
    id_stats = versions.groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        F.min("first").alias("first_source_date"),
        F.max("last").alias("last_source_date"),
        F.count("*").alias("versions"),
    )
    return id_stats.filter(F.col("copies") > 1)


def find_unaccepted_types(
    events: DataFrame, accepted: Sequence[str] = ACCEPTED_TYPES
) -> DataFrame:
    """Return the event types not in `accepted`, with their event counts and first and last seen dates."""
    return (
        events.filter(is_unaccepted("event_type", accepted))
        .groupBy("event_type")
        .agg(
            F.count("*").alias("events"),
            F.min("event_date").alias("first_seen_date"),
            F.max("event_date").alias("last_seen_date"),
        )
    )
