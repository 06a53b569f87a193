"""Repair the lake by re-downloading objects that differ from the source and reloading the affected days.

Landing skips existing objects by name, so a truncated or modified copy would otherwise never be replaced.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.naming import lake_path_of_source
from hourlake.plans.loading import LOADED, DayLoad, load_days
from hourlake.plans.runs import DailyJob
from hourlake.session import checkpoint, get_shuffle_partitions, create_local_df
from hourlake.sources.lake import Lake
from hourlake.sources.transfer import RETRY_DELAYS, checksum_batches, refetch_batches
from hourlake.sources.warehouse import STATE

INTACT = "sound"
REPAIRED = "repaired"
UNAVAILABLE = "not_offered"


@dataclass(frozen=True)
class RepairResult:
    """The outcome for each hourly object, the load result for each reloaded day, and the data quality report."""

    objects: DataFrame
    loads: list[DayLoad]
    checks: DataFrame


def audit_lake(lake: Lake, source_listing: DataFrame) -> DataFrame:
    """Return each hourly object with the source's `file_name`, `size_bytes` and `sha256`, and a `damaged` flag.

    Checksums are computed on the executors, which read only the objects whose size matches the source.
    """
    source_files = source_listing.select("file_name", "size_bytes", "sha256")
    source_files = source_files.withColumn(
        "lake_path", lake_path_of_source("file_name")
    )
    objects = (
        lake.hourly_objects()
        .withColumnRenamed("size_bytes", "bytes_before")
        .join(source_files, "lake_path", "left")
    )
    objects = objects.withColumn(
        "comparable", F.col("bytes_before").eqNullSafe(F.col("size_bytes"))
    )
    with_checksums = objects.repartition(get_shuffle_partitions(lake.spark)).mapInArrow(
        partial(checksum_batches, lake.root),
        f"{objects.schema.toNullable().toDDL()}, found_sha256 string",
    )
    is_damaged = F.col("file_name").isNotNull() & ~F.col("found_sha256").eqNullSafe(
        F.col("sha256")
    )
    return checkpoint(
        with_checksums.withColumn("damaged", is_damaged).drop(
            "comparable", "found_sha256"
        )
    )


def repair_lake(
    job: DailyJob, source_listing: DataFrame, pauses: Sequence[float] = RETRY_DELAYS
) -> RepairResult:
    """Re-download damaged objects from the source, reload the affected days, then rebuild and check the marts.

    Pending days are persisted before the first download and cleared after the load, so an interrupted run is
    completed by the next one. If no objects are damaged, nothing is downloaded and no rows change.
    """
    spark = job.lake.spark
    audit = audit_lake(job.lake, source_listing)
    damaged_objects = audit.filter("damaged")
    pending_days = job.warehouse.snapshot(STATE, "days_to_reload")
    pending_days.replace(
        pending_days.with_stored(damaged_objects.select("source_date")).distinct()
    )

    files_to_fetch = damaged_objects.select(
        "file_name", "lake_path", "sha256"
    ).repartition(get_shuffle_partitions(spark))
    fetch = partial(refetch_batches, job.archive, job.lake.root, pauses)
    fetch_results = checkpoint(
        files_to_fetch.mapInArrow(fetch, "lake_path string, repaired boolean")
    )
    days = [row.source_date for row in pending_days.read().collect()]
    loads = load_days(job.lake, job.warehouse.raw_table(), days, job.budget)
    pending_days.replace(pending_days.read().limit(0))

    is_repaired = F.coalesce("repaired", F.lit(False))
    is_intact = F.col("file_name").isNotNull() & ~F.col("damaged")
    objects = audit.join(fetch_results, "lake_path", "left").select(
        "source_date",
        "source_hour",
        F.when(is_repaired, REPAIRED)
        .when(is_intact, INTACT)
        .otherwise(UNAVAILABLE)
        .alias("outcome"),
        "bytes_before",
        F.when(is_repaired, F.col("size_bytes"))
        .otherwise(F.col("bytes_before"))
        .alias("bytes_after"),
    )
    return RepairResult(objects, loads, job.publish())


def repair_report(job: DailyJob, result: RepairResult) -> DataFrame:
    """Report each object's repair outcome, with the reload status and raw table row count for its day."""
    statuses = [
        (load.source_date, "reloaded" if load.status == LOADED else load.status)
        for load in result.loads
    ]
    day_statuses = create_local_df(
        job.lake.spark, statuses, "source_date date, day_status string"
    )
    row_counts = (
        job.warehouse.raw_table()
        .read()
        .groupBy("source_date")
        .agg(F.count("*").alias("day_rows"))
    )
    report = result.objects.join(day_statuses, "source_date", "left").join(
        row_counts, "source_date", "left"
    )
    return report.fillna({"day_status": "untouched", "day_rows": 0})
