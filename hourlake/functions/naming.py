"""Naming conventions for hourly files at the source and in the lake.

The source leaves the hour unpadded (`2026-01-07-3.json.gz`). The lake zero-pads it, so a day's
files sort chronologically (`raw/2026/01/07/03.json.gz`).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LAKE_PREFIX = "raw"
FILE_SUFFIX = ".json.gz"

_SOURCE_NAME_PATTERN = r"^(\d{4})-(\d\d)-(\d\d)-(1?\d|2[0-3])\.json\.gz\z"


def data_day(run_date: str) -> Column:
    """Return the date a run processes: the day before the run date, which is the last complete day."""
    return F.date_sub(run_date, 1)


def _format_date(date_column: str, separator: str) -> Column:
    return F.replace(F.col(date_column).cast("string"), F.lit("-"), F.lit(separator))


def source_file_name(date_column: str, hour_column: str) -> Column:
    return F.format_string(
        f"%s-%d{FILE_SUFFIX}", _format_date(date_column, "-"), hour_column
    )


def lake_path(date_column: str, hour_column: str) -> Column:
    return F.format_string(
        f"{LAKE_PREFIX}/%s/%02d{FILE_SUFFIX}",
        _format_date(date_column, "/"),
        hour_column,
    )


def partition_id(date_column: str) -> Column:
    return _format_date(date_column, "")


def lake_path_of_source(file_name: str) -> Column:
    """Map a source file name to its lake path, or to null if it does not match the hourly file pattern."""
    year, month, day, hour = (
        F.regexp_extract(file_name, _SOURCE_NAME_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    path = F.format_string(
        f"{LAKE_PREFIX}/%s/%s/%s/%s{FILE_SUFFIX}",
        year,
        month,
        day,
        F.lpad(hour, 2, "0"),
    )
    return F.when(F.col(file_name).rlike(_SOURCE_NAME_PATTERN), path)


def _extract_date_hour(path: Column) -> Column:
    """Extract the trailing `YYYY/MM/DD/HH` from a lake file path."""
    return F.substring(path, -len("YYYY/MM/DD/HH" + FILE_SUFFIX), len("YYYY/MM/DD/HH"))


def day_of_lake_file(path: Column) -> Column:
    return F.replace(
        F.substring(_extract_date_hour(path), 1, 10), F.lit("/"), F.lit("-")
    ).try_cast("date")


def hour_of_lake_file(path: Column) -> Column:
    return F.substring(_extract_date_hour(path), -2, 2).try_cast("int")
