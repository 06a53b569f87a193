"""Load landed files into the raw table, either by overwriting whole days or by appending individual files.

Both modes check and update the table's ledger, so each line is stored exactly once whichever order they run in.
"""

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.functions.time import count_distinct_hours
from hourlake.plans.changes import ChangeFeed
from hourlake.plans.ledger import (
    BATCH,
    LOADED,
    NO_FILES,
    OVER_BUDGET,
    STREAM,
    UNREADABLE,
    DayLoad,
    Ledger,
    Load,
)
from hourlake.schema import EVENT_SCHEMA
from hourlake.sources.lake import Lake, LakeFile
from hourlake.sources.lines import BLANK, is_valid, is_malformed, parse_lines
from hourlake.sources.raw import RawTable, with_event_date

log = logging.getLogger(__name__)

MALFORMED_LINE_BUDGET = 100
_DAYS_PER_WRITE = 31


def audit_lines(parsed: DataFrame, budget: float = MALFORMED_LINE_BUDGET) -> DataFrame:
    """Count valid, blank and malformed lines per day. The malformed-line budget applies per day, not per file."""
    line_counts = parsed.groupBy("source_date").agg(
        count_distinct_hours("source_hour").alias("files"),
        F.count("*").alias("total_lines"),
        F.count_if(F.col("verdict") == BLANK).alias("blank_lines"),
        F.count_if(is_valid()).alias("good_lines"),
        F.count_if(is_malformed()).alias("bad_lines"),
    )
    within_budget = F.col("bad_lines") <= budget
    return line_counts.withColumns(
        {
            "within_budget": within_budget,
            "rows_loaded": F.when(within_budget, F.col("good_lines")).otherwise(0),
        }
    )


def select_valid_rows(
    parsed: DataFrame, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return parsed.filter(is_valid()).select(*schema.names, "source_date")


def load_days(
    lake: Lake,
    table: RawTable,
    days: Sequence[date],
    budget: int = MALFORMED_LINE_BUDGET,
) -> list[DayLoad]:
    """Overwrite each day in the raw table with the valid lines from its landed files.

    File integrity and the malformed-line budget are checked before writing. A day that has no files, has a
    corrupt file or exceeds the budget does not block the others. The load is idempotent. Days are batched up
    to a month per scan and write, which bounds executor disk usage without affecting the results.
    """
    results = []
    with Ledger.for_loading(table) as ledger:
        for batch in batch_days(days):
            load = Load.start(BATCH, lake.inspect_days(batch))
            unreadable_days = {
                file.source_date for file in load.files if not file.intact
            }
            readable_files = [
                file for file in load.files if file.source_date not in unreadable_days
            ]
            results += _run_load(lake, ledger, load, batch, readable_files, budget)
    return results


def batch_days(days: Sequence[date]) -> list[list[date]]:
    """Deduplicate and sort the days, then split them into batches that each share one scan."""
    days = sorted(set(days))
    return [
        days[start : start + _DAYS_PER_WRITE]
        for start in range(0, len(days), _DAYS_PER_WRITE)
    ]


def load_day(
    lake: Lake, table: RawTable, day: date, budget: int = MALFORMED_LINE_BUDGET
) -> DayLoad:
    return load_days(lake, table, [day], budget)[0]


def append_files(
    lake: Lake,
    ledger: Ledger,
    lake_paths: Sequence[str],
    on_malformed: Callable[[DataFrame], None],
) -> list[DayLoad]:
    """Append the valid lines of files that the ledger reports as pending, with no malformed-line budget.

    A corrupt file is quarantined in full without blocking the others. `on_malformed` receives the malformed lines
    before any rows are written, and is called again if an interrupted load is retried.
    """
    load = Load.start(STREAM, lake.inspect(lake_paths))
    days = sorted({file.source_date for file in load.files})
    readable_files = [file for file in load.files if file.intact]
    return _run_load(lake, ledger, load, days, readable_files, math.inf, on_malformed)


def reload_in_doubt_days(lake: Lake, ledger: Ledger) -> None:
    """Reload in-doubt days from their intact files. They already passed the interrupted load's budget check."""
    for day in ledger.unsettled_days():
        load = Load.start(BATCH, lake.inspect_days([day]))
        if readable_files := [file for file in load.files if file.intact]:
            _run_load(lake, ledger, load, [day], readable_files, math.inf)


def _run_load(
    lake: Lake,
    ledger: Ledger,
    load: Load,
    days: Sequence[date],
    readable_files: Sequence[LakeFile],
    budget: float,
    on_malformed: Callable[[DataFrame], None] | None = None,
) -> Sequence[DayLoad]:
    table = ledger.table
    with _parse_and_materialize(lake, readable_files, table.event_schema) as parsed:
        load = replace(
            load,
            days=list(
                _plan_day_loads(table, parsed, days, load.files, readable_files, budget)
            ),
        )
        if on_malformed and any(day.bad_lines for day in load.days):
            on_malformed(parsed.filter(is_malformed()))
        if accepted_days := load.days_with(LOADED):
            ledger.announce(load)
            valid_rows = select_valid_rows(parsed, table.event_schema)
            if load.kind == BATCH:
                # Most reloads of streamed data change no rows, so the stream's running counts need no correction.
                revision_context = (
                    table.keeping_revision(accepted_days)
                    if ledger.has_streamed()
                    else nullcontext()
                )
                with ChangeFeed(table).reloading(accepted_days), revision_context:
                    row_counts = table.replace_source_days(valid_rows, accepted_days)
            else:
                row_counts = table.append_to_source_days(
                    valid_rows, accepted_days, load.id
                )
            load = replace(
                load,
                days=[
                    replace(day, rows_loaded=row_counts.get(day.source_date, 0))
                    for day in load.days
                ],
            )
    ledger.record(load)
    for day in load.days:
        log.info("%s", day)
    if corrupt_paths := [file.lake_path for file in load.files if not file.intact]:
        log.warning("Damaged files: %s", ", ".join(corrupt_paths))
    return load.days


@contextmanager
def _parse_and_materialize(
    lake: Lake, files: Sequence[LakeFile], schema: StructType
) -> Iterator[DataFrame]:
    """Parse the files and persist the result for reuse, retaining the raw text only for malformed lines.

    Gzip files are not splittable, so when there are fewer files than cores the lines are rebalanced before
    the expensive parsing step. Cached blocks lost to an executor failure are recomputed from the lake.
    """
    lines = lake.read_files([file.lake_path for file in files])
    needs_rebalance = len(files) < lake.spark.sparkContext.defaultParallelism
    parsed = parse_lines(
        lines.hint("rebalance") if needs_rebalance else lines, schema=schema
    )
    parsed = parsed.withColumn("line", F.when(is_malformed(), F.col("line")))
    parsed.persist(StorageLevel.DISK_ONLY)
    try:
        yield parsed
    finally:
        parsed.unpersist()


def _plan_day_loads(
    table: RawTable,
    parsed: DataFrame,
    days: Sequence[date],
    files: Sequence[LakeFile],
    readable_files: Sequence[LakeFile],
    budget: float,
) -> Iterator[DayLoad]:
    """Yield the planned status and expected row count for each day."""
    audits = {row.source_date: row for row in audit_lines(parsed, budget).collect()}
    erased = table.erased_accounts()
    events = with_event_date(parsed.filter(is_valid()))
    blocked_counts = (
        erased.count_barred(events, "source_date", "event_date").collect()
        if erased.exists()
        else []
    )
    for day in days:
        day_files = [file for file in files if file.source_date == day]
        day_load = DayLoad(
            day,
            LOADED,
            len(day_files),
            damaged_files=sum(not file.intact for file in day_files),
        )
        if set(day_files).isdisjoint(readable_files):
            yield replace(day_load, status=UNREADABLE if day_files else NO_FILES)
        elif day not in audits:
            yield day_load
        elif not audits[day].within_budget:
            yield replace(day_load, status=OVER_BUDGET, bad_lines=audits[day].bad_lines)
        else:
            blocked = tuple(
                (row.event_date, row.rows)
                for row in blocked_counts
                if row.source_date == day
            )
            row_count = audits[day].good_lines - sum(count for _, count in blocked)
            yield replace(
                day_load,
                bad_lines=audits[day].bad_lines,
                rows_loaded=row_count,
                blocked=blocked,
            )
