"""Named Parquet tables with crash-safe writes.

Both table types are external and their files are the source of truth, so a session with an empty
catalog registers them simply by opening them. Each table expects one writer at a time.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.descriptions import TableDescription
from hourlake.session import (
    listing_on_driver,
    session_settings,
    get_shuffle_partitions,
    create_local_df,
)
from hourlake.sources.catalog import (
    columns_ddl,
    comment_sql,
    register_external_table,
    describe_owned_table,
    matches_definition,
    quote_sql_string,
)
from hourlake.sources.locking import WriterLock
from hourlake.sources.storage import Folder, TempDirectory

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SLOTS = ("a", "b")

# Hashing a few dozen dates into one task per core causes skew: some tasks get twice the average load.
_MIN_WRITE_BUCKETS = 128
_FILE_SIZE_SAMPLE_COUNT = 32

# Event files are about 30% smaller than with Spark's default codec.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Unshuffled rows are sorted by the task that reads them, and take ten times their on-disk size in memory.
_UNSHUFFLED_SPLIT_BYTES = 2**25
# A whole input split fits in one row group, so staging a small file in the journal does not split it in two.
_JOURNAL_OPTIONS = {
    **COMPRESSION_OPTIONS,
    "parquet.block.size": str(2 * _UNSHUFFLED_SPLIT_BYTES),
}


def cache_file_listing(table_df: DataFrame) -> list[str]:
    """Warm the session's file listing cache for a table, so concurrent readers do not each rebuild it."""
    spark = table_df.sparkSession
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return table_df.inputFiles()


def estimate_mean_file_bytes(spark: SparkSession, files: Sequence[str]) -> float:
    """Estimate the mean file size from an evenly spaced sample. Return 0 if there are no files."""
    sample = files[:: len(files) // _FILE_SIZE_SAMPLE_COUNT + 1]
    return sum(Folder(spark, unquote(uri)).size_bytes() for uri in sample) / max(
        len(sample), 1
    )


@dataclass(frozen=True)
class _CommitMarker:
    """Commit metadata for a fully written version of a snapshot table."""

    version: int
    columns: str
    batches: list[str]
    note: str | None = None

    @property
    def slot(self) -> str:
        return _SLOTS[self.version % len(_SLOTS)]


class SnapshotTable:
    """A table that is fully replaced on every write, such as a mart.

    Writes alternate between two directories, and the catalog location switches only after a commit.
    Readers never see partial results, a failed write leaves the previous version in place, and the
    new version may be derived from the old one. A running scan survives one replacement. Applied
    batch IDs are committed together with the data, so an update can check whether it has already
    run.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        description: TableDescription = TableDescription(),
    ):
        self.spark = spark
        self.name = name
        self.description = description
        self._folder = Folder(spark, location)
        if self._publish_latest():
            # Another application may have rewritten both directories since this session cached its file listing.
            spark.catalog.refreshTable(name)

    def exists(self) -> bool:
        return self._latest() is not None

    def applied_batches(self) -> list[str]:
        latest = self._latest()
        return latest.batches if latest else []

    def next_version(self) -> int:
        """Return the next version number, which counts committed replacements but not interrupted ones."""
        latest = self._latest()
        return latest.version + 1 if latest else 0

    def note(self) -> str | None:
        """Return the note committed with the current version, such as a description of its inputs."""
        latest = self._latest()
        return latest.note if latest else None

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(
        self, rows: DataFrame, batch_id: str | None = None, note: str | None = None
    ) -> None:
        previous = self._publish_latest() or _CommitMarker(-1, "", [])
        batch_ids = (
            previous.batches if batch_id is None else [*previous.batches, batch_id]
        )
        commit = _CommitMarker(
            previous.version + 1, columns_ddl(rows.schema), batch_ids, note
        )
        rows.write.mode("overwrite").parquet(f"{self._folder.uri}/{commit.slot}")
        self._folder.write_json(f"{commit.slot}/_COMMIT", asdict(commit))
        self._publish_latest()

    def forget_previous(self) -> None:
        """Purge the previous version's data, which would otherwise remain until the next replacement."""
        if (latest := self._publish_latest()) and latest.version:
            inactive_slot = _SLOTS[(latest.version + 1) % len(_SLOTS)]
            self.read().limit(0).write.mode("overwrite").parquet(
                f"{self._folder.uri}/{inactive_slot}"
            )

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Union `rows` with the same columns of the stored table, if it exists."""
        return (
            self.read().select(*rows.columns).unionByName(rows)
            if self.exists()
            else rows
        )

    def merged(self, changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows with `changes_df` upserted by key.

        `changes_df` must have one row per key. It is evaluated only once, as a stateful micro-batch requires.
        """
        if not self.exists():
            return changes_df
        value_columns = [name for name in changes_df.columns if name not in keys]
        stored_df = (
            self.read().select(*changes_df.columns).withColumn("is_new", F.lit(False))
        )
        combined_df = stored_df.unionByName(
            changes_df.withColumn("is_new", F.lit(True))
        )
        latest_df = combined_df.groupBy(*keys).agg(
            F.max_by(F.struct(*value_columns), "is_new").alias("latest")
        )
        return latest_df.select(*keys, "latest.*").select(*changes_df.columns)

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], batch_id: str | None = None
    ) -> None:
        self.replace(self.merged(changes_df, keys), batch_id)

    def _latest(self) -> _CommitMarker | None:
        markers = (self._folder.read_json(f"{slot}/_COMMIT") for slot in _SLOTS)
        commits = [_CommitMarker(**marker) for marker in markers if marker]
        return max(commits, key=lambda commit: commit.version, default=None)

    def _publish_latest(self) -> _CommitMarker | None:
        """Point the catalog entry at the latest committed version if needed, and return that version's marker."""
        slot_uris = {slot: f"{self._folder.uri}/{slot}" for slot in _SLOTS}
        catalog_entry = describe_owned_table(
            self.spark, self.name, lambda entry: entry["location"] in slot_uris.values()
        )
        if latest := self._latest():
            columns = columns_ddl(
                StructType.fromDDL(latest.columns), self.description.columns
            )
            definition = (
                f"({columns}) USING parquet{comment_sql(self.description.summary)}"
            )
            if not matches_definition(catalog_entry, definition):
                register_external_table(
                    self.spark,
                    self.name,
                    definition,
                    slot_uris[latest.slot],
                    catalog_entry,
                )
            elif catalog_entry["location"] != slot_uris[latest.slot]:
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(slot_uris[latest.slot])}"
                )
        return latest


@dataclass(frozen=True)
class BucketSpec:
    """Spark bucketing: each partition has one file per hash bucket of `columns`, so joins can avoid a shuffle."""

    count: int
    columns: Sequence[str]


@dataclass(frozen=True)
class WriteStats:
    """Metrics observed during a write: the partitions written and the row count for each named condition."""

    partitions: Sequence[str] = ()
    counts: Mapping[str, int] = field(default_factory=dict)


class PartitionedTable:
    """A large table that is updated a few partitions at a time, with its files sorted by `cluster_by`.

    Opening the table registers it if needed and preserves existing data. Partitions are identified by directory
    name, such as `event_date=2026-01-07`; partition columns are dates or integers. `options` are passed to Parquet.

    Opening and reading never write data. Every write first recovers interrupted writes from the journal. Jobs
    that may run concurrently, such as a stream and a reload, must acquire the writer lock with `exclusively`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str],
        cluster_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        options: Mapping[str, str] | None = None,
        description: TableDescription = TableDescription(),
    ):
        self.spark = spark
        self.name = name
        self.partition_by = tuple(partition_by)
        self.cluster_by = tuple(cluster_by)
        self.buckets = buckets
        self.options = {"partitionOverwriteMode": "dynamic", **(options or {})}
        self.description = description
        self.folder = Folder(spark, location)
        self._lock = WriterLock.at(self.folder.child("_writers"))
        self._journal = self.folder.child("_journal")
        self._declare(schema)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.filter(self.partition_name().isin(list(partitions)))
        )

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read specific data files, given their paths relative to the table directory."""
        if not paths:
            return self.read().limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder.uri)
        with listing_on_driver(self.spark):
            return reader.parquet(*(f"{self.folder.uri}/{path}" for path in paths))

    def discover_partitions(self) -> None:
        """Sync the catalog with partitions written or cleared by an application that uses another catalog."""
        if self.folder.exists():
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition directory name."""
        values = {
            name: F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION))
            for name in self.partition_by
        }
        return F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), value) for name, value in values.items())
        )

    def partitions(self) -> list[str]:
        return [
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        partitions_df = (
            rows.select(*self.partition_by).distinct().select(self.partition_name())
        )
        return [row[0] for row in partitions_df.collect()]

    def files(self) -> DataFrame:
        """Return each data file's partition columns, `partition` and `size_bytes`, using only the file listing."""
        partition_uris = [f"{self.folder.uri}/{name}" for name in self.partitions()]
        listing_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(partition_uris)
        )
        partition_values = (
            F.regexp_extract("path", f".*/{column}=([^/]*)/", 1)
            .try_cast(self.schema[column].dataType)
            .alias(column)
            for column in self.partition_by
        )
        files_df = listing_df.select(
            *partition_values, F.col("length").alias("size_bytes")
        )
        return files_df.withColumn("partition", self.partition_name())

    @contextmanager
    def exclusively(self) -> Iterator[None]:
        """Hold the writer lock, which is exclusive across threads and applications, and run recovery on entry."""
        with self._lock:
            self.recover()
            yield

    def confirm_turn(self) -> None:
        """Raise LeaseLost if this writer stalled and another took over the lock. Called before every write."""
        self._lock.confirm()

    def append(self, rows: DataFrame) -> None:
        self.recover()
        self._insert(rows, overwrite=False)

    def append_once(
        self,
        rows: DataFrame,
        batch_id: str,
        counters: Mapping[str, Column] | None = None,
    ) -> WriteStats:
        """Append `rows` idempotently by batch ID. Files are staged in the journal, then moved into the table."""
        if self.has_applied(batch_id):
            return WriteStats()
        entry = TempDirectory(self.spark, self._journal.uri, "append")

        def write_to_journal(writer: DataFrameWriter) -> None:
            writer.options(**self.options).partitionBy(*self.partition_by).parquet(
                f"{entry.uri}/rows"
            )

        stats = self._write(self._arranged(rows), write_to_journal, counters or {})
        self._commit(entry, {"appended": stats.partitions, "batch_id": batch_id})
        return stats

    def has_applied(self, batch_id: str) -> bool:
        """Return whether this batch has been applied. Runs recovery, so only the table's writer may call this."""
        self.recover()
        return self.folder.has(_batch_marker(batch_id))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`. Old files remain until all new files are written."""
        self.recover()
        self._insert(rows, overwrite=True)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        counters: Mapping[str, Column] | None = None,
    ) -> WriteStats:
        """Overwrite the partitions present in `rows`, and clear any of `partitions` that receive no rows."""
        self.recover()
        stats = self._insert(rows, overwrite=True, counters=counters or {})
        self._clear_unwritten(stats, partitions)
        return stats

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        file_counts: Mapping[str, int] | None = None,
        batch_id: str | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Replace `partitions` with rows derived from them, writing at most `file_counts` files per partition.

        Spark swaps partitions one at a time, so a crash during the swap could lose the only copy of
        their data. The rows are therefore staged in a journal first, which the next writer can
        replay. Call `recover` before reading the rows to be rewritten.

        `kept` holds additional rows read directly from the partitions' files through a filter or broadcast join. They
        are already grouped and skip the shuffle, so they roughly retain their file count regardless of `file_counts`.
        """
        entry = TempDirectory(self.spark, self._journal.uri, "rewrite")
        rows = rows.select(*self.schema.names)
        arranged = kept is not None
        if arranged:
            rows = self._arranged(rows).union(kept.select(*self.schema.names))
        with self._splits(arranged):
            rows.write.options(**_JOURNAL_OPTIONS).parquet(f"{entry.uri}/rows")
        plan = {
            "partitions": sorted(partitions),
            "file_counts": file_counts,
            "arranged": arranged,
        }
        self._commit(entry, plan | {"batch_id": batch_id})

    def recover(self) -> None:
        """Replay any write interrupted after its plan was saved. Only the table's writer may call this."""
        self.confirm_turn()
        for entry in map(self._journal.child, self._journal.names()):
            if entry.has("_PLAN") and not entry.has("_APPLIED"):
                self._apply(entry)

    def _declare(self, schema: StructType) -> None:
        data_fields = [
            column for column in schema if column.name not in self.partition_by
        ]
        self.schema = StructType(
            [*data_fields, *(schema[column] for column in self.partition_by)]
        )
        options_sql = ", ".join(
            f"{quote_sql_string(key)} {quote_sql_string(value)}"
            for key, value in self.options.items()
        )
        definition = (
            f"({columns_ddl(self.schema, self.description.columns)}) USING parquet OPTIONS ({options_sql}) "
            f"PARTITIONED BY ({', '.join(self.partition_by)}){comment_sql(self.description.summary)}"
        )
        if self.buckets:
            bucket_columns = ", ".join(self.buckets.columns)
            sort_columns = ", ".join(self.cluster_by)
            definition += f" CLUSTERED BY ({bucket_columns}) SORTED BY ({sort_columns}) INTO {self.buckets.count} BUCKETS"
        if not matches_definition(
            catalog_entry := describe_owned_table(
                self.spark, self.name, self._is_laid_out_as_here
            ),
            definition,
        ):
            register_external_table(
                self.spark, self.name, definition, self.folder.uri, catalog_entry
            )
            if self.folder.visible_names():
                self.discover_partitions()

    def _is_laid_out_as_here(self, catalog_entry: dict) -> bool:
        return (
            catalog_entry["location"] == self.folder.uri
            and tuple(catalog_entry.get("partition_columns", ())) == self.partition_by
            and catalog_entry.get("storage_properties", {}).get(
                "partitionOverwriteMode"
            )
            == "dynamic"
        )

    def _commit(self, entry: TempDirectory, plan: dict) -> None:
        self.confirm_turn()
        entry.write_json("_PLAN", plan)
        self._apply(entry)
        entry.discard()

    def _apply(self, entry: Folder) -> None:
        plan = entry.read_json("_PLAN")
        if "appended" in plan:
            self._move_in(entry.child("rows"), plan["appended"], plan["batch_id"])
        else:
            staged_df = self.spark.read.schema(self.schema).parquet(f"{entry.uri}/rows")
            with self._splits(arranged := plan.get("arranged", False)):
                stats = self._insert(
                    staged_df,
                    overwrite=True,
                    counters={},
                    file_counts=plan["file_counts"],
                    arranged=arranged,
                )
            self._clear_unwritten(stats, plan["partitions"])
        if plan.get("batch_id") is not None:
            self.folder.settle(_batch_marker(plan["batch_id"]), "")
        entry.write_text("_APPLIED", "")

    def _splits(self, arranged: bool) -> AbstractContextManager[None]:
        """Return a context that caps the split size for `arranged` (pre-grouped) rows, so tasks can sort in memory."""
        split_conf = {"spark.sql.files.maxPartitionBytes": str(_UNSHUFFLED_SPLIT_BYTES)}
        return session_settings(self.spark, split_conf) if arranged else nullcontext()

    def _move_in(
        self, source: Folder, partitions: Collection[str], batch_id: str
    ) -> None:
        for name in partitions:
            source.child(name).move_files(self.folder.child(name))
        if partitions:
            specs = " ".join(
                f"PARTITION ({_partition_spec(name)})" for name in partitions
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(self.name)

    def _insert(
        self,
        rows: DataFrame,
        overwrite: bool,
        counters: Mapping[str, Column] | None = None,
        file_counts: Mapping[str, int] | None = None,
        arranged: bool = False,
    ) -> WriteStats:
        save = partial(
            DataFrameWriter.insertInto, tableName=self.name, overwrite=overwrite
        )
        stats = self._write(
            rows if arranged else self._arranged(rows, file_counts), save, counters
        )
        # A micro-batch writes through a cloned session, which would leave this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        return stats

    def _write(
        self,
        rows: DataFrame,
        save: Callable[[DataFrameWriter], None],
        counters: Mapping[str, Column] | None,
    ) -> WriteStats:
        """Sort and write rows. Unless `counters` is None, write tasks collect metrics, so a retried task counts once."""
        sort_columns = (*self.partition_by, *self.cluster_by)
        if counters is None:
            save(rows.sortWithinPartitions(*sort_columns).write)
            return WriteStats()
        observation = Observation()
        partitions = F.concat_ws(" ", F.collect_set(self.partition_name()))
        counts = (
            F.count_if(condition).alias(name) for name, condition in counters.items()
        )
        save(
            rows.observe(observation, partitions.alias("partitions"), *counts)
            .sortWithinPartitions(*sort_columns)
            .write
        )
        metrics = observation.get
        return WriteStats(sorted(metrics.pop("partitions").split()), metrics)

    def _arranged(
        self, rows: DataFrame, file_counts: Mapping[str, int] | None = None
    ) -> DataFrame:
        if self.buckets:
            # Repartitioning and bucketing use the same hash, so each task writes one file per partition.
            shuffled_df = rows.repartition(self.buckets.count, *self.buckets.columns)
        elif file_counts:
            # A row's position in its journal file is stable across retries and differs between duplicate rows.
            position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
            keyed_df = rows.withColumns(
                {"partition": self.partition_name(), "position": position_hash}
            )
            # Safe to broadcast: there is only one row per partition.
            counts_df = F.broadcast(
                create_local_df(
                    self.spark, file_counts.items(), "partition string, files int"
                )
            )
            salt = F.pmod("position", "files")
            shuffled_df = keyed_df.join(counts_df, "partition", "left").repartition(
                sum(file_counts.values()), "partition", salt
            )
        else:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            num_partitions = max(get_shuffle_partitions(self.spark), _MIN_WRITE_BUCKETS)
            shuffled_df = rows.select(*self.schema.names).hint(
                "rebalance", num_partitions, *self.partition_by
            )
        return shuffled_df.select(*self.schema.names)

    def _clear_unwritten(self, stats: WriteStats, partitions: Collection[str]) -> None:
        null_columns = ", ".join(["NULL"] * (len(self.schema) - len(self.partition_by)))
        for name in set(partitions) - set(stats.partitions):
            spec = _partition_spec(name)
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({spec}) SELECT {null_columns} WHERE false"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({spec})")


def _partition_spec(name: str) -> str:
    pairs = (part.split("=") for part in name.split("/"))
    return ", ".join(
        f"{key} = {'NULL' if value == NULL_PARTITION else repr(value)}"
        for key, value in pairs
    )


def _batch_marker(batch_id: str) -> str:
    return f"_batches/{quote(batch_id, safe='')}.applied"
