"""The data lake: unmodified copies of the hourly files, stored at `raw/YYYY/MM/DD/HH.json.gz`."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.naming import (
    FILE_SUFFIX,
    LAKE_PREFIX,
    day_of_lake_file,
    hour_of_lake_file,
    lake_path,
)
from hourlake.session import listing_on_driver, create_local_df
from hourlake.sources.dataset import TABLE_SCHEMAS
from hourlake.sources.storage import Folder
from hourlake.sources.transfer import list_batches, split_listing, verify_batches

# Match only the 24 canonical file names. A file such as `3.json.gz` would load the same hour twice.
_HOURLY_FILE_GLOB = "{[01][0-9],2[0-3]}" + FILE_SUFFIX
# A full lake listing is parallelized across the directories at this depth, `raw/YYYY/MM`.
_MONTH_DEPTH = 3
_PATH_LENGTH = len(f"{LAKE_PREFIX}/YYYY/MM/DD/HH{FILE_SUFFIX}")


class LakeFile(NamedTuple):
    """Hourly file metadata read by an executor. The size and timestamp (in microseconds) identify the file version."""

    lake_path: str
    size_bytes: int
    landed_micros: int
    intact: bool

    @property
    def source_date(self) -> date:
        return date(*map(int, self.lake_path.split("/")[1:4]))


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri

    def listing(self, days: Sequence[date] | None = None) -> DataFrame:
        """List each object's `lake_path`, `size_bytes` and `created_at`, for the given days or the whole lake.

        Directories are listed on executors. Spark's `binaryFile` source would skip empty and hidden
        objects, which audits need to see.
        """
        if days is None:
            folders = split_listing(self.root, _MONTH_DEPTH)
        else:
            folders = [(_day_folder(day), True) for day in sorted(set(days))]
        folders_df = create_local_df(
            self.spark, folders, "folder string, recursive boolean"
        )
        return folders_df.mapInArrow(
            partial(list_batches, self.root), TABLE_SCHEMAS["lake_files"]
        )

    def hourly_objects(self) -> DataFrame:
        """List the objects that have a canonical hourly path, adding `source_date` and `source_hour`."""
        path = F.col("lake_path")
        source_columns = {
            "source_date": day_of_lake_file(path),
            "source_hour": hour_of_lake_file(path),
        }
        is_canonical = F.col("source_hour").between(0, 23) & (
            path == lake_path("source_date", "source_hour")
        )
        return self.listing().withColumns(source_columns).filter(is_canonical)

    def inspect(self, lake_paths: Sequence[str]) -> list[LakeFile]:
        """Return metadata for the given files that exist. Executors decompress each one to verify its integrity."""
        files = create_local_df(
            self.spark, [(path,) for path in lake_paths], "lake_path string"
        ).mapInArrow(
            partial(verify_batches, self.root),
            f"{TABLE_SCHEMAS['lake_files']}, intact boolean",
        )
        return sorted(
            map(
                LakeFile._make,
                files.withColumn("created_at", F.unix_micros("created_at")).collect(),
            )
        )

    def inspect_days(self, days: Sequence[date]) -> list[LakeFile]:
        return self.inspect(
            [
                f"{_day_folder(day)}/{hour:02}{FILE_SUFFIX}"
                for hour in range(24)
                for day in days
            ]
        )

    def read_lines(self, days: Sequence[date]) -> DataFrame:
        """Read the available files for the given days as rows of `source_date`, `source_hour` and `line`."""
        return self.read_files(
            [
                _day_folder(day)
                for day in sorted(set(days))
                if self._folder.has(_day_folder(day))
            ]
        )

    def read_files(self, lake_paths: Sequence[str]) -> DataFrame:
        """Read the given files or day directories as rows of `source_date`, `source_hour` and `line`."""
        if not lake_paths:
            return create_local_df(
                self.spark, [], "source_date date, source_hour int, line string"
            )
        reader = self.spark.read.option("pathGlobFilter", _HOURLY_FILE_GLOB)
        with listing_on_driver(self.spark):
            return _with_source_columns(
                reader.text([f"{self.root}/{path}" for path in lake_paths])
            )

    def stream_files(self, files_per_batch: int) -> DataFrame:
        """Stream the `lake_path` of each hourly file once, regardless of its age on arrival.

        The source never opens files, so a corrupt one cannot fail it. An empty file triggers a batch but yields no row.
        """
        options = {
            "pathGlobFilter": _HOURLY_FILE_GLOB,
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": "36500d",
        }
        reader = self.spark.readStream.format("binaryFile").options(**options)
        reader = reader.schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        files = reader.load(f"{self.root}/{LAKE_PREFIX}/*/*/*")
        return files.select(
            F.substring("path", -_PATH_LENGTH, _PATH_LENGTH).alias("lake_path")
        )


def _day_folder(day: date) -> str:
    return f"{LAKE_PREFIX}/{day.isoformat().replace('-', '/')}"


def _with_source_columns(lines: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    return lines.select(
        day_of_lake_file(path).alias("source_date"),
        hour_of_lake_file(path).alias("source_hour"),
        F.col("value").alias("line"),
    )
