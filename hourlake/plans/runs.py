"""The end-to-end daily job: land files, load the raw table, build the marts and run the checks.

Every step is idempotent, so the scheduler needs no state of its own: an interrupted run, a
late-arriving file and a corrected source are all handled by rerunning the same day.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.time import days_between
from hourlake.plans.landing import COPIED, land_files
from hourlake.plans.loading import LOADED, MALFORMED_LINE_BUDGET, DayLoad, load_days
from hourlake.plans.marts import DAILY, MARTS, build_marts
from hourlake.plans.quality import run_checks
from hourlake.plans.running import catch_up
from hourlake.session import create_local_df
from hourlake.sources.lake import Lake
from hourlake.sources.transfer import Archive
from hourlake.sources.warehouse import Warehouse


class DayFailed(RuntimeError):
    """Raised when a daily run finds no files, a corrupt file or too many malformed lines. No table is modified."""

    def __init__(self, load: DayLoad):
        self.load = load
        super().__init__(
            f"{load.source_date} is {load.status}: {load.files} files, {load.bad_lines} malformed lines"
        )


@dataclass(frozen=True)
class RunResult:
    """The landing status for each hour, the load result for each day, and the data quality report."""

    landing: DataFrame
    loads: list[DayLoad]
    checks: DataFrame


@dataclass(frozen=True)
class DailyJob:
    """The daily pipeline. If `incremental`, it updates the marts and checks from changed rows, not the full history."""

    archive: Archive
    lake: Lake
    warehouse: Warehouse
    budget: int = MALFORMED_LINE_BUDGET
    threads: int = len(MARTS)
    incremental: bool = False

    def run(self, run_date: date) -> RunResult:
        """Process the day before `run_date`, stopping at the first step that fails."""
        landing, loads = self.ingest([run_date - timedelta(days=1)])
        if loads[0].status != LOADED:
            raise DayFailed(loads[0])
        return RunResult(landing, loads, self.publish())

    def backfill(self, first_day: date, last_day: date) -> RunResult:
        """Process an inclusive range of source dates, building the marts once.

        The resulting tables match those from running each day separately, in any order. A failed day is
        reported, keeps its existing rows and does not block the others.
        """
        landing, loads = self.ingest(days_between(first_day, last_day))
        return RunResult(landing, loads, self.publish())

    def ingest(self, days: Sequence[date]) -> tuple[DataFrame, list[DayLoad]]:
        """Land any missing files for the given days, then reload each day from all of its lake files."""
        landing = land_files(self.archive, self.lake, days)
        return landing, load_days(
            self.lake, self.warehouse.raw_table(), days, self.budget
        )

    def publish(self) -> DataFrame:
        """Refresh the staging view and marts from the raw table and check them. Blocks streaming writes until done."""
        table = self.warehouse.raw_table()
        if self.incremental:
            return catch_up(self.warehouse, table)
        with table.exclusively():
            build_marts(self.warehouse, table.name, threads=self.threads)
            return run_checks(self.warehouse)


def ingest_report(
    warehouse: Warehouse, landing: DataFrame, loads: Sequence[DayLoad]
) -> DataFrame:
    """Report the files copied, load result and current raw table row count for each day, ordered by date."""
    load_results = create_local_df(
        warehouse.spark,
        [(load.source_date, load.files, load.bad_lines, load.status) for load in loads],
        "source_date date, files bigint, bad_lines bigint, status string",
    )
    copied_counts = landing.groupBy("source_date").agg(
        F.count_if(F.col("status") == COPIED).alias("files_copied")
    )
    raw = (
        warehouse.raw_table()
        .read()
        .filter(F.col("source_date").isin([load.source_date for load in loads]))
    )
    row_counts = raw.groupBy("source_date").agg(F.count("*").alias("rows_stored"))
    report = load_results.join(copied_counts, "source_date", "left").join(
        row_counts, "source_date", "left"
    )
    return report.fillna(0).orderBy("source_date")


def run_report(warehouse: Warehouse, result: RunResult) -> DataFrame:
    """Return the ingest report with each date's event total from the rebuilt daily mart."""
    totals = (
        warehouse.mart(DAILY.name)
        .read()
        .select(F.col("event_date").alias("source_date"), "total_events")
    )
    report = ingest_report(warehouse, result.landing, result.loads).join(
        totals, "source_date", "left"
    )
    return report.fillna(0).orderBy("source_date")
