"""The raw table: all loaded events, partitioned by UTC event date and clustered by type."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from hourlake.descriptions import RAW_TABLE, TableDescription
from hourlake.functions.time import utc_date
from hourlake.schema import EVENT_SCHEMA, with_fields
from hourlake.session import create_local_df, make_unique_name
from hourlake.sources.catalog import columns_ddl
from hourlake.sources.erased import ErasedAccounts
from hourlake.sources.storage import Folder
from hourlake.sources.tables import (
    COMPRESSION_OPTIONS,
    PartitionedTable,
    SnapshotTable,
    WriteStats,
)

# Merges look up rows by id, and purges by account. Files sorted by type have no useful statistics for either.
LOOKUP_FIELDS = ("id", "actor.login", "actor.id")

_BLOOM_FILTER_OPTIONS = {
    # Size each Bloom filter to its row group, using the smallest of ten candidates that is large enough.
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(2**19),
    **{f"parquet.bloom.filter.enabled#{field}": "true" for field in LOOKUP_FIELDS},
    **{
        f"parquet.bloom.filter.candidates.number#{field}": "10"
        for field in LOOKUP_FIELDS
    },
}
_ADDED_FIELDS = "_fields"
_LAST_WRITE_MARKER = "_LAST_WRITE"


class RawTable(PartitionedTable):
    """The raw events table, optionally subpartitioned by the unit in which rows are loaded.

    Hourly files also contain late-arriving events from other days, so the event date alone cannot identify
    the rows that a reload must replace. `load_key` names the partition column that does:

    - "source_date" for daily and streaming loads, which replace a whole day at a time;
    - None for a table that is only appended to, merged into and compacted.

    All methods that accept new events filter out those from erased accounts.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        load_key: str | None = "source_date",
    ):
        if load_key not in ("source_date", None):
            raise ValueError(f"Unknown load key {load_key!r}")
        self.load_key = load_key
        self._writer = f"{spark.sparkContext.applicationId}/{name}"
        self._additions = Folder(spark, f"{location}/{_ADDED_FIELDS}")
        self.event_schema = self._stored_event_schema()
        partition_by = ["event_date", load_key] if load_key else ["event_date"]
        schema = _row_schema(self.event_schema)
        options = COMPRESSION_OPTIONS | _BLOOM_FILTER_OPTIONS
        super().__init__(
            spark,
            name,
            location,
            schema,
            partition_by,
            ["type"],
            options=options,
            description=RAW_TABLE,
        )

    def companion(
        self, suffix: str, description: TableDescription = TableDescription()
    ) -> SnapshotTable:
        """Return a small auxiliary table that uses this table's name and location with `suffix` appended."""
        return SnapshotTable(
            self.spark,
            f"{self.name}_{suffix}",
            f"{self.folder.uri}_{suffix}",
            description,
        )

    def erased_accounts(self) -> ErasedAccounts:
        return ErasedAccounts(
            self.companion(
                "erased", TableDescription("The logins and ids that loads leave out.")
            )
        )

    def add_fields(self, fields: Mapping[str, str]) -> None:
        """Declare further fields by path and type, such as `{"repo.topics": "array<string>"}`.

        No file is rewritten: stored rows read null in the new fields until their days are loaded again. Later loads
        fill them, and count a line as malformed if one has another type. Adding a field twice changes nothing.
        """
        with self.exclusively():
            if with_fields(self.event_schema, fields) != self.event_schema:
                self._additions.write_json(
                    f"{len(self._additions.visible_names()):06}.json", dict(fields)
                )
                self._adopt_added_fields()

    def recover(self) -> None:
        """Pick up fields and partitions added by other applications, then run the base table recovery."""
        self._adopt_added_fields()
        if self._last_write().get("writer", self._writer) != self._writer:
            self.discover_partitions()
        super().recover()

    def admitted(self, events: DataFrame) -> DataFrame:
        """Prepare events for storage: add `event_date`, null-fill missing added fields and drop erased accounts."""
        self._adopt_added_fields()
        df = with_event_date(events)
        if self.event_schema != EVENT_SCHEMA:
            df = create_local_df(self.spark, [], columns_ddl(self.schema)).unionByName(
                df, allowMissingColumns=True
            )
        return self.erased_accounts().allowed(df.select(*self.schema.names))

    def append_events(self, events: DataFrame) -> None:
        with self.exclusively():
            self.append(self.admitted(events))

    def append_to_source_days(
        self, events: DataFrame, days: Collection[date], batch_id: str
    ) -> dict[date, int]:
        """Append events from the source `days`, at most once per `batch_id`. Return the rows written per day."""
        return _row_counts_by_day(
            self.append_once(
                self._from_days(events, days), batch_id, _day_counters(days)
            ),
            days,
        )

    def replace_source_days(
        self, events: DataFrame, days: Collection[date]
    ) -> dict[date, int]:
        """Overwrite the source `days` with `events`, across all event dates. Return the rows written per day."""
        if self.load_key != "source_date":
            raise ValueError(f"{self.name} is not partitioned by source_date")
        self.recover()
        folders = {f"source_date={day.isoformat()}" for day in days}
        old_partitions = [
            name for name in self.partitions() if name.split("/")[-1] in folders
        ]
        return _row_counts_by_day(
            self.replace(
                self._from_days(events, days), old_partitions, _day_counters(days)
            ),
            days,
        )

    def scan(self, event_type: str, first_day: date, last_day: date) -> DataFrame:
        """Read one event type over an inclusive date range, using partition pruning and Parquet page skipping."""
        in_range = F.col("event_date").between(first_day, last_day)
        return self.read().filter(in_range & (F.col("type") == event_type))

    def revision(self) -> str:
        """Return the table's revision ID, which changes before its rows do. Only the table's writer may call this."""
        if not self._last_write():
            self.renew_revision()
        return self._last_write()["revision"]

    def renew_revision(self) -> None:
        """Assign a new revision ID, invalidating anything computed from the previous revision."""
        self._note_write(make_unique_name("write"))

    def appended_since(self, revision: str) -> DataFrame | None:
        """Read the last batch from its files if it is the only change since `revision`; otherwise return None."""
        last_write = self._last_write()
        return (
            self.read_files(last_write["files"])
            if last_write.get("after") == revision
            else None
        )

    @contextmanager
    def keeping_revision(self, days: Collection[date]) -> Iterator[None]:
        """Restore the revision ID on exit if the block replaced the source `days` with identical rows."""
        revision = self.revision()
        old_checksum = self._checksum(days)
        yield
        if self._checksum(days) == old_checksum:
            self._note_write(revision)

    def _checksum(self, days: Collection[date]) -> Row:
        # Treat a corrupt file as a checksum mismatch, since it must not fail the reload that would repair it.
        df = self.spark.read.option("ignoreCorruptFiles", True).table(self.name)
        # Hash the JSON because a struct's hash does not capture which fields are null.
        row_hash = F.xxhash64(
            F.to_json(F.struct(*self.schema.names)), "created_at"
        ).cast("decimal(20, 0)")
        return (
            df.filter(F.col("source_date").isin(list(days)))
            .select(F.count("*"), F.sum(row_hash))
            .first()
        )

    def _last_write(self) -> dict:
        return self.folder.read_json(_LAST_WRITE_MARKER) or {}

    def _note_write(self, revision: str, **batch_metadata: object) -> None:
        self.folder.overwrite_json(
            _LAST_WRITE_MARKER,
            {"revision": revision, "writer": self._writer, **batch_metadata},
        )

    def _from_days(self, events: DataFrame, days: Collection[date]) -> DataFrame:
        return self.admitted(events.filter(F.col("source_date").isin(list(days))))

    def _stored_event_schema(self) -> StructType:
        schema = EVENT_SCHEMA
        for name in self._additions.visible_names():
            schema = with_fields(schema, self._additions.read_json(name))
        return schema

    def _adopt_added_fields(self) -> None:
        if (stored_schema := self._stored_event_schema()) != self.event_schema:
            self.event_schema = stored_schema
            self._declare(_row_schema(stored_schema))

    def _insert(
        self,
        df: DataFrame,
        overwrite: bool,
        counters=None,
        file_counts=None,
        arranged=False,
    ) -> WriteStats:
        # Only compaction passes `file_counts`. It preserves every row, but not the last batch's files.
        self._note_write(self.revision() if file_counts else make_unique_name("write"))
        return super()._insert(df, overwrite, counters, file_counts, arranged)

    def _move_in(
        self, source: Folder, partitions: Collection[str], batch_id: str
    ) -> None:
        if (old_revision := self.revision()) != batch_id:
            files = [
                f"{name}/{file}"
                for name in partitions
                for file in source.child(name).visible_names()
            ]
            self._note_write(batch_id, after=old_revision, files=files)
        super()._move_in(source, partitions, batch_id)


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("created_at"))


def _row_schema(event_schema: StructType) -> StructType:
    return StructType(
        [
            *event_schema,
            StructField("source_date", DateType()),
            StructField("event_date", DateType()),
        ]
    )


def _day_counters(days: Collection[date]) -> dict[str, Column]:
    return {day.isoformat(): F.col("source_date") == day for day in days}


def _row_counts_by_day(
    write_stats: WriteStats, days: Collection[date]
) -> dict[date, int]:
    return {day: write_stats.counts.get(day.isoformat(), 0) for day in days}
