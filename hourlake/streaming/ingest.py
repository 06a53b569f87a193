"""Append-only streams for ingesting hourly files and deduplicating events by ID."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hourlake.plans.ledger import Ledger
from hourlake.plans.loading import append_files, reload_in_doubt_days
from hourlake.plans.staging import is_event, stage
from hourlake.sources.lake import Lake
from hourlake.sources.raw import RawTable
from hourlake.sources.tables import PartitionedTable
from hourlake.sources.warehouse import RAW, STAGING, Warehouse
from hourlake.streaming.distinct import deduplicate_stream
from hourlake.streaming.runner import resumable

FIRST_SEEN_EVENTS = "first_seen_events"


def stream_quarantine_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table for malformed lines. One partition per file makes reprocessing idempotent."""
    schema = StructType.fromDDL(
        "line string, reason string, source_date date, source_hour int"
    )
    return warehouse.partitioned(
        RAW, "quarantined_by_stream", schema, ["source_date", "source_hour"]
    )


def start_ingest_stream(
    lake: Lake,
    warehouse: Warehouse,
    files_per_batch: int = 24,
    every: str | None = None,
    first_day: date = date.min,
    follow: Callable[[RawTable], object] = lambda table: None,
) -> StreamingQuery:
    """Ingest hourly files into the raw table as they arrive, quarantining malformed lines.

    The raw table and its ledger are shared with the daily job. The stream loads every intact file not yet in the
    table, regardless of age, so restarts, reloads and repairs never drop or duplicate lines.
    Corrupt files are skipped and recorded. Once replaced, they are loaded on the next start or micro-batch.

    `first_day` excludes earlier files, for history written outside the loader and not yet adopted into the ledger.
    `follow` is called with the raw table at startup and whenever it has changed after a micro-batch.
    """
    raw_table, quarantine_table = warehouse.raw_table(), stream_quarantine_table(
        warehouse
    )
    last_notified_revision = None

    def quarantine_malformed(malformed_df: DataFrame) -> None:
        quarantine_table.overwrite(malformed_df.withColumn("reason", F.col("verdict")))

    def notify_if_changed() -> None:
        nonlocal last_notified_revision
        if last_notified_revision != raw_table.revision():
            follow(raw_table)
            last_notified_revision = raw_table.revision()

    def ingest_pending_files(new_paths: Sequence[str]) -> None:
        objects_df = lake.hourly_objects().filter(
            F.col("source_date") >= F.lit(first_day.isoformat()).cast("date")
        )
        with Ledger.for_loading(raw_table) as ledger:
            reload_in_doubt_days(lake, ledger)
            notify_if_changed()
            pending_paths = ledger.awaited(objects_df, new_paths)
            for start in range(0, len(pending_paths), files_per_batch):
                append_files(
                    lake,
                    ledger,
                    pending_paths[start : start + files_per_batch],
                    quarantine_malformed,
                )
                notify_if_changed()

    # Spark's file source emits each path only once, so a repaired file does not trigger a new micro-batch.
    ingest_pending_files([])
    with resumable(
        lake.stream_files(files_per_batch), warehouse, "load_files", every
    ) as writer:
        return writer.foreachBatch(
            lambda df, _: ingest_pending_files([row.lake_path for row in df.collect()])
        ).start()


def summarize_ingestion(warehouse: Warehouse) -> DataFrame:
    """Count loaded, quarantined and staged rows per source date, plus rows whose event date differs from it."""
    date_mismatch = (F.col("event_date") != F.col("source_date")).alias("off_day")
    loaded_df = (
        warehouse.raw_table()
        .read()
        .select("source_date", is_event().alias("is_event"), date_mismatch)
    )
    quarantined_df = (
        stream_quarantine_table(warehouse).read().select("source_date", "reason")
    )
    return (
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("source_date")
        .agg(
            F.count("is_event").alias("rows_loaded"),
            F.count("reason").alias("bad_lines"),
            F.count_if("is_event").alias("staged_rows"),
            F.count_if("off_day").alias("off_day_rows"),
        )
    )


def deduplicate_events(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events by ID and append them to a table, regardless of how late duplicates arrive.

    The state store tracks seen IDs, and Spark's file sink commits each micro-batch exactly once.
    """
    events_df = stage(raw).select(
        "event_id", "event_type", "actor_login", "repo_name", "created_at"
    )
    with resumable(
        deduplicate_stream(events_df, ["event_id"]), warehouse, FIRST_SEEN_EVENTS, every
    ) as writer:
        table = warehouse.relation(STAGING, FIRST_SEEN_EVENTS)
        location = warehouse.location(STAGING, FIRST_SEEN_EVENTS)
        return writer.toTable(table, format="parquet", path=location)


def read_first_seen_events(warehouse: Warehouse) -> DataFrame:
    """Read the events that `deduplicate_events` has committed so far."""
    table = warehouse.relation(STAGING, FIRST_SEEN_EVENTS)
    warehouse.spark.catalog.refreshTable(table)
    return warehouse.spark.table(table)
