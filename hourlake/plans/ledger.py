"""Load ledger shared by batch and streaming ingestion, tracking a raw table's source files and load history.

The ledger consists of two regular tables next to the raw table, `<table>_files` and `<table>_loads`. Each load saves a
write-ahead marker before writing rows and is recorded afterwards. If it fails in between, the next load recovers it:

- A streaming micro-batch is appended atomically, so the raw table can report whether it was committed.
- A batch load may have partially overwritten a day. Its files are marked IN_DOUBT until the day is reloaded.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.descriptions import LOAD_HISTORY, LOADED_FILES
from hourlake.session import run_concurrently, create_local_df, make_unique_name
from hourlake.sources.lake import LakeFile
from hourlake.sources.raw import RawTable
from hourlake.sources.tables import SnapshotTable

# Load kinds: batch overwrites whole days, stream appends individual files, and adoption registers already loaded files.
BATCH = "batch"
STREAM = "stream"
ADOPTION = "adoption"

# Per-day load outcomes.
LOADED = "loaded"
NO_FILES = "no_files"
OVER_BUDGET = "over_budget"
UNREADABLE = "unreadable"
INTERRUPTED = "interrupted"
MISMATCHED = "mismatched"

# File statuses, indicating whether a file's lines are in the raw table.
STORED = "stored"
QUARANTINED = "set_aside"
IN_DOUBT = "unsettled"

_LOADING_MARKER = "_LOADING"
_FILES_SCHEMA = (
    "lake_path string, source_date date, size_bytes bigint, landed_at timestamp, intact boolean, status string, "
    "load_id string"
)
_HISTORY_SCHEMA = (
    "load_id string, kind string, started_at timestamp, source_date date, outcome string, files bigint, "
    "damaged_files bigint, bad_lines bigint, rows_written bigint, rows_blocked bigint, "
    "blocked_by_date array<struct<event_date: date, rows: bigint>>"
)


@dataclass(frozen=True)
class DayLoad:
    """The load result for one source day. Unless the status is LOADED, the day keeps its existing rows.

    `blocked` holds (event date, count) pairs for valid lines that belong to erased accounts.
    """

    source_date: date
    status: str
    files: int = 0
    bad_lines: int = 0
    rows_loaded: int = 0
    damaged_files: int = 0
    blocked: tuple[tuple[date | None, int], ...] = ()


@dataclass(frozen=True)
class Load:
    """A single write to the raw table, with its input files and per-day results."""

    id: str
    kind: str
    started_at: datetime
    files: Sequence[LakeFile]
    days: Sequence[DayLoad] = ()

    @classmethod
    def start(cls, kind: str, files: Sequence[LakeFile]) -> "Load":
        return cls(make_unique_name(kind), kind, datetime.now(UTC), files)

    @classmethod
    def from_json(cls, data: dict) -> "Load":
        def parse_day_load(day: dict) -> DayLoad:
            blocked = tuple(
                (iso_date and date.fromisoformat(iso_date), count)
                for iso_date, count in day["blocked"]
            )
            return DayLoad(
                **day
                | {
                    "source_date": date.fromisoformat(day["source_date"]),
                    "blocked": blocked,
                }
            )

        files = list(map(LakeFile._make, data["files"]))
        days = list(map(parse_day_load, data["days"]))
        return cls(
            data["id"],
            data["kind"],
            datetime.fromisoformat(data["started_at"]),
            files,
            days,
        )

    def to_json(self) -> dict:
        return vars(self) | {"days": [vars(day) for day in self.days]}

    def days_with(self, status: str) -> list[date]:
        return [day.source_date for day in self.days if day.status == status]


class Ledger:
    """The load ledger for one raw table. Its two tables grow with elapsed time, not with event volume."""

    def __init__(self, table: RawTable):
        self.table = table
        self._files = table.companion("files", LOADED_FILES)
        self._history = table.companion("loads", LOAD_HISTORY)

    @classmethod
    @contextmanager
    def for_loading(cls, table: RawTable) -> Iterator["Ledger"]:
        """Acquire the table's write lock, recover any interrupted load, and yield the ledger."""
        with table.exclusively():
            ledger = cls(table)
            ledger._settle()
            yield ledger

    def files(self) -> DataFrame:
        """Return every file that a load has stored or quarantined."""
        return _read_or_empty(self._files, _FILES_SCHEMA)

    def history(self) -> DataFrame:
        """Return the load history, with one row per load and source day."""
        return _read_or_empty(self._history, _HISTORY_SCHEMA)

    def has_streamed(self) -> bool:
        return (
            self._history.exists()
            and not self.history().filter(F.col("kind") == STREAM).isEmpty()
        )

    def unsettled_days(self) -> list[date]:
        in_doubt_days = (
            self.files().filter(F.col("status") == IN_DOUBT).select("source_date")
        )
        return sorted({row.source_date for row in in_doubt_days.collect()})

    def awaited(self, objects: DataFrame, arrived_paths: Collection[str]) -> list[str]:
        """Return the paths among the lake's hourly `objects` that are pending streaming ingestion.

        These are untracked files that are empty or in `arrived_paths`, plus previously quarantined files, except for
        corrupt files that have not changed since.
        """
        tracked = (
            self.files()
            .drop("source_date")
            .withColumnRenamed("size_bytes", "known_bytes")
        )
        is_new = F.col("status").isNull() & (
            F.col("lake_path").isin(list(arrived_paths)) | (F.col("size_bytes") == 0)
        )
        is_modified = (F.col("size_bytes") != F.col("known_bytes")) | (
            F.col("created_at") != F.col("landed_at")
        )
        should_retry = (F.col("status") == QUARANTINED) & (
            F.col("intact") | is_modified
        )
        pending = objects.join(tracked, "lake_path", "left").filter(
            is_new | should_retry
        )
        return sorted(row.lake_path for row in pending.select("lake_path").collect())

    def announce(self, load: Load) -> None:
        """Save a write-ahead marker describing what the load is about to write."""
        self.table.confirm_turn()
        self.table.folder.overwrite_json(_LOADING_MARKER, load.to_json())

    def record(self, load: Load) -> None:
        """Record a finished load and clear the write-ahead marker. This is idempotent."""
        self.table.confirm_turn()
        tasks = [partial(self._enter_files, load), partial(self._enter_days, load)]
        run_concurrently(self.table.spark, tasks, threads=len(tasks))
        self.table.folder.overwrite_json(_LOADING_MARKER, {})

    def _settle(self) -> None:
        if marker := self.table.folder.read_json(_LOADING_MARKER):
            load = Load.from_json(marker)
            if not self.table.has_applied(load.id):
                interrupted_fields = {
                    "status": INTERRUPTED,
                    "rows_loaded": 0,
                    "blocked": (),
                }
                days = [
                    replace(day, **interrupted_fields) if day.status == LOADED else day
                    for day in load.days
                ]
                load = replace(load, days=days)
            self.record(load)

    def _enter_files(self, load: Load) -> None:
        in_load_days = F.col("source_date").isin([day.source_date for day in load.days])
        existing = (
            self.files()
            .filter(in_load_days)
            .withColumn("landed_at", F.unix_micros("landed_at"))
        )
        entries = {row.lake_path: row.asDict() for row in existing.collect()}
        loaded_days = load.days_with(LOADED)
        in_doubt_days = load.days_with(INTERRUPTED) if load.kind == BATCH else []

        for file in load.files:
            # An intact file from a failed day needs no entry: the stream ingests it like any other new file.
            if (
                file.lake_path in entries
                or not file.intact
                or file.source_date in loaded_days + in_doubt_days
            ):
                defaults = {
                    "lake_path": file.lake_path,
                    "source_date": file.source_date,
                    "status": QUARANTINED,
                }
                metadata = {
                    "size_bytes": file.size_bytes,
                    "landed_at": file.landed_micros,
                    "intact": file.intact,
                }
                entries[file.lake_path] = (
                    entries.get(file.lake_path, defaults | {"load_id": load.id})
                    | metadata
                )

        stored_paths = {
            file.lake_path
            for file in load.files
            if file.intact and file.source_date in loaded_days
        }
        for path, entry in entries.items():
            if path in stored_paths:
                entry.update(status=STORED, load_id=load.id)
            elif entry["source_date"] in in_doubt_days:
                entry.update(status=IN_DOUBT, load_id=load.id)
            elif entry["source_date"] in loaded_days and load.kind == BATCH:
                entry.update(status=QUARANTINED, load_id=load.id)
        rows = [
            [entry[name] for name in existing.columns] for entry in entries.values()
        ]
        _replace_rows(self._files, _FILES_SCHEMA, in_load_days, rows)

    def _enter_days(self, load: Load) -> None:
        rows = [
            (
                load.id,
                load.kind,
                load.started_at,
                day.source_date,
                day.status,
                day.files,
                day.damaged_files,
            )
            + (
                day.bad_lines,
                day.rows_loaded,
                sum(count for _, count in day.blocked),
                day.blocked,
            )
            for day in load.days
        ]
        _replace_rows(self._history, _HISTORY_SCHEMA, F.col("load_id") == load.id, rows)


def day_states(ledger: Ledger) -> DataFrame:
    """Return `rows_stored`, `files_stored` and `files_damaged` for each source day with rows or tracked files."""
    rows = ledger.table.read().select("source_date", F.lit(True).alias("is_row"))
    return (
        rows.unionByName(
            ledger.files().select("source_date", "status", "intact"),
            allowMissingColumns=True,
        )
        .groupBy("source_date")
        .agg(
            F.count("is_row").alias("rows_stored"),
            F.count_if(F.col("status") == STORED).alias("files_stored"),
            F.count_if(~F.col("intact")).alias("files_damaged"),
        )
    )


def load_totals(ledger: Ledger) -> DataFrame:
    """Aggregate the load history by source day, load kind and outcome, regardless of micro-batch boundaries."""
    sums = (
        F.sum(name).alias(name)
        for name in ("files", "damaged_files", "bad_lines", "rows_written")
    )
    return ledger.history().groupBy("source_date", "kind", "outcome").agg(*sums)


def _read_or_empty(table: SnapshotTable, schema: str) -> DataFrame:
    return table.read() if table.exists() else create_local_df(table.spark, [], schema)


def _replace_rows(
    table: SnapshotTable, schema: str, predicate: Column, rows: Sequence[Sequence]
) -> None:
    table.replace(
        _read_or_empty(table, schema)
        .filter(~predicate)
        .union(create_local_df(table.spark, rows, schema))
        .coalesce(1)
    )
