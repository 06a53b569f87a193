"""Landing: determine the hourly files a run needs and copy those missing from the lake."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.naming import (
    data_day,
    lake_path,
    lake_path_of_source,
    partition_id,
    source_file_name,
)
from hourlake.functions.time import MICROS_PER_DAY
from hourlake.session import checkpoint, create_local_df
from hourlake.sources.lake import Lake
from hourlake.sources.transfer import Archive, copy_batches

HOURS_PER_DAY = 24
RETENTION_DAYS = 90

EXISTING = "existing"
COPIED = "copied"
MISSING = "missing"


def requested_days(run_requests: DataFrame) -> DataFrame:
    """Return the distinct data days covered by the run requests, as `source_date`."""
    return run_requests.select(data_day("run_date").alias("source_date")).distinct()


def hourly_manifest(days: DataFrame) -> DataFrame:
    """Return one row per hour of each `source_date`, with its source file name and lake path."""
    hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))).alias(
        "source_hour"
    )
    return days.select("source_date", hours).withColumns(
        {
            "file_name": source_file_name("source_date", "source_hour"),
            "lake_path": lake_path("source_date", "source_hour"),
            "partition_id": partition_id("source_date"),
        }
    )


def _with_lake_presence(manifest: DataFrame, lake_files: DataFrame) -> DataFrame:
    """Add `in_lake` based on an exact path match, regardless of the object's size."""
    existing = lake_files.select("lake_path", F.lit(True).alias("in_lake"))
    return manifest.join(existing, "lake_path", "left").fillna(False, "in_lake")


def _with_source_availability(
    manifest: DataFrame, source_files: DataFrame
) -> DataFrame:
    available = source_files.select(
        "file_name", "size_bytes", F.lit(True).alias("offered")
    )
    return manifest.join(available, "file_name", "left").fillna(False, "offered")


def pending_files(
    manifest: DataFrame, lake_files: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Return the manifest files missing from the lake, with their availability at the source."""
    pending = _with_source_availability(
        manifest.join(lake_files, "lake_path", "left_anti"), source_files
    )
    return pending.select(
        "source_date", "source_hour", "file_name", "lake_path", "offered", "size_bytes"
    )


def landing_coverage(
    manifest: DataFrame, lake_files: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Return each day's expected file coverage after landing. A day is `ok` if it has at least one file."""
    in_lake = F.col("in_lake")
    in_source = F.col("offered")
    coverage = (
        _with_source_availability(
            _with_lake_presence(manifest, lake_files), source_files
        )
        .groupBy("source_date")
        .agg(
            F.count_if(in_lake).alias("files_existing"),
            F.count_if(~in_lake & in_source).alias("files_new"),
            F.count_if(~in_lake & ~in_source).alias("files_missing"),
            F.count_if(in_lake | in_source).alias("files_available"),
        )
    )
    return coverage.withColumn("ok", F.col("files_available") > 0)


def land_files(archive: Archive, lake: Lake, days: Sequence[date]) -> DataFrame:
    """Copy the files for `days` that are missing from the lake, and return the `status` of every hour.

    Files are copied on the executors. A file that is not in the archive is marked `missing`; any other
    error fails the job. `day_ok` is false for a day that ends up with no files.

    The lake listing is checkpointed before copying starts, so a retried task cannot mistake its own
    earlier copies for files that already existed.
    """
    spark = lake.spark
    manifest = hourly_manifest(
        create_local_df(
            spark, [(day,) for day in sorted(set(days))], "source_date date"
        )
    )
    hourly_files = checkpoint(
        _with_lake_presence(manifest.drop("partition_id"), lake.listing(days))
    )
    num_partitions = max(
        1, min(HOURS_PER_DAY * len(days), spark.sparkContext.defaultParallelism)
    )
    landed = hourly_files.repartition(num_partitions).mapInArrow(
        partial(copy_batches, archive, lake.root),
        f"{hourly_files.schema.toDDL()}, landed boolean",
    )
    status = (
        F.when(F.col("in_lake"), EXISTING)
        .when(F.col("landed"), COPIED)
        .otherwise(MISSING)
    )
    day_ok = F.bool_or("landed").over(Window.partitionBy("source_date"))
    return checkpoint(
        landed.select(
            "source_date",
            "source_hour",
            "lake_path",
            status.alias("status"),
            day_ok.alias("day_ok"),
        )
    )


def with_copied_line_counts(landing_results: DataFrame, lake: Lake) -> DataFrame:
    """Add `line_count` for newly copied files by reading them back from the lake."""
    is_copied = F.col("status") == COPIED
    paths = [
        row.lake_path
        for row in landing_results.filter(is_copied).select("lake_path").collect()
    ]
    counts = (
        lake.read_files(paths)
        .groupBy("source_date", "source_hour")
        .agg(F.count("*").alias("line_count"))
    )
    joined = landing_results.join(counts, ["source_date", "source_hour"], "left")
    line_count = F.when(is_copied, F.coalesce("line_count", F.lit(0))).alias(
        "line_count"
    )
    return joined.select(
        "source_date", "source_hour", "lake_path", "status", line_count, "day_ok"
    )


def expired_files(
    lake_files: DataFrame, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return the objects written at least `retention_days` before `as_of`, without deleting them."""
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    age = F.unix_micros(F.lit(as_of)) - F.unix_micros("created_at")
    expired = lake_files.filter(age >= retention_days * MICROS_PER_DAY)
    return expired.select(
        "lake_path",
        "size_bytes",
        "created_at",
        F.call_function("div", age, F.lit(MICROS_PER_DAY)).alias("age_days"),
    )


def find_lake_integrity_issues(
    lake_files: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Find unexpected objects and size mismatches with the source. Landing skips existing paths, so fixes neither."""
    expected = source_files.select(
        lake_path_of_source("file_name").alias("lake_path"),
        F.col("size_bytes").alias("source_bytes"),
    )
    actual = lake_files.select("lake_path", F.col("size_bytes").alias("lake_bytes"))
    issues = actual.join(expected, "lake_path", "left").filter(
        ~F.col("lake_bytes").eqNullSafe(F.col("source_bytes"))
    )
    issue_type = F.when(F.col("source_bytes").isNull(), "unexpected").otherwise(
        "size_mismatch"
    )
    return issues.select(
        "lake_path", issue_type.alias("fault"), "lake_bytes", "source_bytes"
    )
