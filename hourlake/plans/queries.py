"""Pipeline jobs exposed as queries over a data directory.

Queries that write tables use their own scratch warehouse and return the results read back from it.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.payload import json_string, with_parsed_payload
from hourlake.plans import (
    audits,
    dimensions,
    incremental,
    landing,
    loading,
    maintenance,
    marts,
    profiling,
    quality,
)
from hourlake.plans.dictionary import (
    RAW_RELATION,
    build_data_dictionary,
    published_relations,
)
from hourlake.plans.payload_tables import field_summary, publish_payload_tables
from hourlake.plans.purging import purge, purge_report
from hourlake.plans.running import catch_up
from hourlake.plans.staging import publish_staging, read_events, stage
from hourlake.schema import ACCEPTED_TYPES, REQUIRED_FIELDS
from hourlake.sources.dataset import read_table, table_path
from hourlake.sources.lines import parse_lines
from hourlake.sources.warehouse import RAW, Warehouse

# Incremental queries treat rows loaded before this date as history, and the rest as a new batch.
BATCH_START = date(2026, 3, 1)


def _create_scratch_warehouse(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[Warehouse, str]:
    """Create a scratch warehouse with the directory's raw table attached. Return the warehouse and the table name."""
    warehouse = Warehouse.scratch(spark, label)
    return warehouse, warehouse.attach_raw_files(table_path(data_dir, "raw_events"))


def _create_warehouse_with_mart(
    spark: SparkSession, data_dir: str, mart: marts.Mart
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, mart.name)
    mart.build(warehouse, read_events(spark, data_dir))
    return warehouse


def _split_history_and_batch(
    rows: DataFrame, batch_start: date
) -> tuple[DataFrame, DataFrame]:
    is_history = F.col("source_date") < batch_start
    return rows.filter(is_history), rows.filter(~is_history)


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view over the raw table and return it."""
    return publish_staging(*_create_scratch_warehouse(spark, data_dir, "staging"))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart: totals, distinct actors and repositories, counts by type and a rolling mean."""
    return marts.DAILY.read(_create_warehouse_with_mart(spark, data_dir, marts.DAILY))


def event_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the type mart: event count, distinct actors and repos, first and last date, and share of all events."""
    return marts.TYPES.read(_create_warehouse_with_mart(spark, data_dir, marts.TYPES))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap mart: events and distinct actors by hour of day and weekday."""
    return marts.HOURLY.read(_create_warehouse_with_mart(spark, data_dir, marts.HOURLY))


def distribution_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per type from the stored type mart."""
    return marts.distribution_feed(
        _create_warehouse_with_mart(spark, data_dir, marts.TYPES)
    )


def trend_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per day from the stored daily mart."""
    return marts.trend_feed(_create_warehouse_with_mart(spark, data_dir, marts.DAILY))


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view and all marts without the latest load, rebuild with it, and return totals for reconciliation."""
    warehouse, raw_table = _create_scratch_warehouse(spark, data_dir, "marts")
    earlier_loads = warehouse.relation(RAW, "earlier_loads")
    spark.sql(
        f"CREATE VIEW {earlier_loads} AS SELECT * FROM {raw_table} "
        f"WHERE source_date < (SELECT max(source_date) FROM {raw_table})"
    )
    marts.build_marts(warehouse, earlier_loads)
    marts.build_marts(warehouse, raw_table)
    return marts.published_totals(warehouse)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view and the daily and type marts, then run the twelve data quality checks."""
    warehouse, raw_table = _create_scratch_warehouse(spark, data_dir, "quality")
    marts.build_marts(warehouse, raw_table, [marts.DAILY, marts.TYPES])
    return quality.run_checks(warehouse)


def check_not_null(
    spark: SparkSession, data_dir: str, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """List the raw rows that are missing a required field."""
    return quality.find_rows_missing_fields(
        read_table(spark, data_dir, "raw_events"), required
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate event ids, distinguishing redeliveries from conflicts."""
    return quality.find_duplicate_ids(read_events(spark, data_dir, "source_date"))


def check_accepted_values(
    spark: SparkSession, data_dir: str, accepted: Sequence[str] = ACCEPTED_TYPES
) -> DataFrame:
    """List the event types that are not accepted."""
    return quality.find_unaccepted_types(read_events(spark, data_dir), accepted)


def hourly_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the requested runs into 24 hourly files per source date."""
    return landing.hourly_manifest(
        landing.requested_days(read_table(spark, data_dir, "run_requests"))
    )


def _read_file_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "lake_files"), read_table(
        spark, data_dir, "source_files"
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested files missing from the lake, and whether they are available at the source."""
    return landing.pending_files(
        hourly_manifest(spark, data_dir), *_read_file_listings(spark, data_dir)
    )


def landing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each requested day's existing, fetchable and missing files."""
    return landing.landing_coverage(
        hourly_manifest(spark, data_dir), *_read_file_listings(spark, data_dir)
    )


def lake_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unexpected and corrupt objects in the lake."""
    return landing.find_lake_integrity_issues(*_read_file_listings(spark, data_dir))


def expired_files(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 4, 15, 6, 4, tzinfo=UTC),
    retention_days: int = landing.RETENTION_DAYS,
) -> DataFrame:
    """Select the lake objects that have reached the retention age."""
    return landing.expired_files(
        read_table(spark, data_dir, "lake_files"), as_of, retention_days
    )


def bad_record_budget(
    spark: SparkSession, data_dir: str, budget: int = loading.MALFORMED_LINE_BUDGET
) -> DataFrame:
    """Count each day's valid, blank and malformed lines, and apply the malformed-line budget."""
    return loading.audit_lines(
        parse_lines(read_table(spark, data_dir, "archive_lines"), with_payload=False),
        budget,
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every malformed line with its source file and rejection reason."""
    lines = read_table(spark, data_dir, "archive_lines")
    quarantine = audits.quarantine_bad_lines(
        Warehouse.scratch(spark, "quarantine"), lines
    )
    return quarantine.read().select(*lines.columns, "reason")


def unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the undeclared keys that a load drops, to detect schema drift at the source."""
    return audits.unknown_fields(read_table(spark, data_dir, "archive_lines"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days whose stored rows are missing, incomplete or duplicated."""
    lines = read_table(spark, data_dir, "archive_lines")
    raw = read_table(spark, data_dir, "raw_events")
    return audits.reconcile_loads(lines, raw)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and distinct values of the staged fields for each loaded day."""
    return profiling.column_profile(read_table(spark, data_dir, "raw_events"))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys of each event type."""
    return profiling.payload_key_profile(read_events(spark, data_dir, "payload"))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive hours with no events."""
    return profiling.missing_hours(read_events(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days between event date and arrival."""
    return profiling.arrival_lateness(read_events(spark, data_dir, "source_date"))


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate ids inflate each day's total."""
    return profiling.duplicate_inflation(read_events(spark, data_dir))


def rename_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much counting logins and repo names, rather than ids, inflates the type mart's distinct counts."""
    return profiling.rename_inflation(read_events(spark, data_dir))


def daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each date's total grew after it was first published, and when it last changed."""
    return profiling.daily_restatements(read_events(spark, data_dir, "source_date"))


def raw_table_append(
    spark: SparkSession, data_dir: str, batch_start: date = date(2026, 2, 1)
) -> DataFrame:
    """Append the raw rows to a table in two batches, redeclaring the table between them."""
    warehouse = Warehouse.scratch(spark, "append")
    for batch in _split_history_and_batch(
        read_table(spark, data_dir, "raw_events"), batch_start
    ):
        table = warehouse.raw_table(load_key=None)
        table.append_events(batch)
    return maintenance.raw_table_summary(spark.table(table.name))


def day_and_type_scan(
    spark: SparkSession,
    data_dir: str,
    event_type: str = "PullRequestEvent",
    first_day: date = date(2026, 2, 1),
    last_day: date = date(2026, 2, 7),
) -> DataFrame:
    """Write the raw table, then scan one event type over a date range and extract each payload's action."""
    table = Warehouse.scratch(spark, "scan").raw_table(load_key=None)
    table.append_events(read_table(spark, data_dir, "raw_events"))
    events = with_parsed_payload(
        stage(table.scan(event_type, first_day, last_day), "payload")
    )
    return events.select(
        "event_id",
        "actor_login",
        "repo_name",
        "created_at",
        json_string("action").alias("action"),
    )


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of events deduplicated by event id."""
    events = read_events(spark, data_dir, "source_date")
    return (
        maintenance.deduplicate_events(Warehouse.scratch(spark, "unique"), events)
        .read()
        .drop("event_date")
    )


def merge_events_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive lines into the stored raw table by event id, and label each row with its origin."""
    table = Warehouse.scratch(spark, "merge").raw_table(load_key=None)
    table.append_events(read_table(spark, data_dir, "raw_events"))
    lines = read_table(spark, data_dir, "archive_lines")
    origins = maintenance.merge_events(table, maintenance.latest_deliveries(lines))
    return maintenance.with_origins(table.read(), origins, lines).select(
        "id",
        "type",
        F.col("actor.login").alias("actor_login"),
        F.col("repo.name").alias("repo_name"),
        "created_at",
        "source_date",
        "origin",
    )


def merge_into_running_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history once, upsert the archive lines by event id, and return the incrementally updated marts."""
    warehouse = Warehouse.scratch(spark, "merged")
    table = warehouse.raw_table(load_key=None)
    table.append_events(read_table(spark, data_dir, "raw_events"))
    catch_up(warehouse, table)
    maintenance.merge_events(
        table,
        maintenance.latest_deliveries(read_table(spark, data_dir, "archive_lines")),
    )
    catch_up(warehouse, table)
    return marts.union_marts(warehouse)


def incremental_daily_activity(
    spark: SparkSession, data_dir: str, batch_start: date = BATCH_START
) -> DataFrame:
    """Build the daily mart from history, then recompute only the dates affected by a new batch."""
    warehouse = Warehouse.scratch(spark, "daily")
    events = read_events(spark, data_dir, "source_date")
    history, batch = _split_history_and_batch(events, batch_start)
    marts.DAILY.build(warehouse, history)
    affected_dates = incremental.get_affected_dates(batch)
    incremental.refresh_daily_mart(warehouse, events, affected_dates)
    return marts.DAILY.read(warehouse).withColumn(
        "touched", F.col("event_date").isin(affected_dates)
    )


def incremental_type_summary(
    spark: SparkSession, data_dir: str, batch_start: date = BATCH_START
) -> DataFrame:
    """Build the type mart from history, then update it using only a new batch and stored state."""
    warehouse = Warehouse.scratch(spark, "types")
    history, batch = _split_history_and_batch(
        read_events(spark, data_dir, "source_date"), batch_start
    )
    incremental.apply_to_type_summary(warehouse, history, "history")
    return incremental.apply_to_type_summary(
        warehouse, batch, batch_start.isoformat()
    ).read()


def incremental_quality_report(
    spark: SparkSession, data_dir: str, batch_start: date = BATCH_START
) -> DataFrame:
    """Check the history once, then update the marts and all twelve checks from a new batch and stored counts."""
    warehouse = Warehouse.scratch(spark, "running")
    table = warehouse.raw_table(load_key=None)
    history, batch = _split_history_and_batch(
        read_table(spark, data_dir, "raw_events"), batch_start
    )
    table.append_events(history)
    catch_up(warehouse, table)
    table.append_once(table.admitted(batch), batch_start.isoformat())
    return catch_up(warehouse, table)


def actor_dimension(
    spark: SparkSession, data_dir: str, batch_start: date = BATCH_START
) -> DataFrame:
    """Build the actor dimension (accounts and their current logins) from history, then upsert a new batch."""
    warehouse = Warehouse.scratch(spark, "actors")
    history, batch = _split_history_and_batch(
        read_events(spark, data_dir, "source_date"), batch_start
    )
    dimensions.apply_to_actor_dimension(warehouse, history, "history")
    return dimensions.apply_to_actor_dimension(
        warehouse, batch, batch_start.isoformat()
    ).read()


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each repository's name history with validity intervals."""
    warehouse = Warehouse.scratch(spark, "repos")
    return dimensions.build_repo_name_history(
        warehouse, read_events(spark, data_dir)
    ).read()


def purge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table, purge the accounts labelled as bots, rebuild the marts, and report counts per day."""
    warehouse = Warehouse.scratch(spark, "purge")
    table = warehouse.raw_table(load_key=None)
    table.append_events(read_table(spark, data_dir, "raw_events"))
    deleted_counts = purge(
        warehouse, table, read_table(spark, data_dir, "actor_labels").filter("is_bot")
    )
    return purge_report(warehouse, table, deleted_counts)


def payload_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payloads as eight typed tables, and summarize the completeness of each field."""
    warehouse, raw_table = _create_scratch_warehouse(spark, data_dir, "payloads")
    publish_payload_tables(warehouse, raw_table)
    return field_summary(warehouse)


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the view and the marts twice, and return the catalog metadata for them and the required raw fields."""
    warehouse = Warehouse.scratch(spark, "dictionary")
    table = warehouse.raw_table(load_key=None)
    table.append_events(read_table(spark, data_dir, "raw_events"))
    for _ in range(2):
        marts.build_marts(warehouse, table.name)
    is_optional_field = (F.col("relation") == RAW_RELATION) & ~F.col(
        "column_name"
    ).isin(list(REQUIRED_FIELDS))
    return build_data_dictionary(
        spark, published_relations(warehouse, table.name)
    ).filter(~is_optional_field.eqNullSafe(True))
