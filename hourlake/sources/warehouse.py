"""The warehouse namespaces that jobs publish to, and their storage locations."""

import re
import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hourlake.descriptions import PUBLISHED_TABLES, TableDescription
from hourlake.schema import RAW_SCHEMA
from hourlake.session import get_shared_dir, get_shuffle_partitions, make_unique_name
from hourlake.sources.catalog import columns_ddl, quote_sql_string
from hourlake.sources.keyed import BATCH_COLUMN, KeyedTable
from hourlake.sources.raw import RawTable
from hourlake.sources.storage import Folder
from hourlake.sources.tables import BucketSpec, PartitionedTable, SnapshotTable

RAW = "raw"
STAGING = "staging"
MARTS = "marts"
STATE = "state"

BUCKETS_SETTING = "spark.hourlake.keyBuckets"


class Warehouse:
    """A warehouse with one namespace per layer, named `<name>_<layer>` and stored at `<root>/<layer>`.

    `raw` holds ingested rows, `staging` the cleaned events, `marts` the dashboard tables, and `state`
    the data that incremental and streaming jobs persist between runs.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "events"):
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"{name!r} cannot name a namespace")
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.name = name
        self._layers: set[str] = set()
        self._creating = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Warehouse":
        """Create an empty warehouse in the shared directory, for a run that must be isolated from others."""
        name = make_unique_name(prefix)
        return cls(spark, f"{get_shared_dir(spark)}/{name}", name)

    def relation(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view, creating its namespace if needed."""
        namespace = f"{self.name}_{layer}"
        with self._creating:
            if layer not in self._layers:
                location = quote_sql_string(f"{self.root}/{layer}")
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}"
                )
                self._layers.add(layer)
        return f"{namespace}.{name}"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def holds(self, layer: str, name: str) -> bool:
        """Return whether the table's directory exists, even if the table is incomplete or not in the catalog."""
        return Folder(self.spark, self.location(layer, name)).exists()

    def raw_table(
        self, load_key: str | None = "source_date", name: str = "events"
    ) -> RawTable:
        return RawTable(
            self.spark, self.relation(RAW, name), self.location(RAW, name), load_key
        )

    def attach_raw_files(self, path: str, name: str = "events") -> str:
        """Register existing raw Parquet files as an external table, without copying them."""
        table_name = self.relation(RAW, name)
        location = quote_sql_string(Folder(self.spark, path).uri)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl(RAW_SCHEMA)}) USING parquet LOCATION {location}"
        )
        return table_name

    def snapshot(self, layer: str, name: str) -> SnapshotTable:
        description = PUBLISHED_TABLES.get(name, TableDescription())
        return SnapshotTable(
            self.spark,
            self.relation(layer, name),
            self.location(layer, name),
            description,
        )

    def mart(self, name: str) -> SnapshotTable:
        return self.snapshot(MARTS, name)

    def partitioned(
        self,
        layer: str,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
        cluster_by: Sequence[str] = (),
    ) -> PartitionedTable:
        table_name = self.relation(layer, name)
        location = self.location(layer, name)
        return PartitionedTable(
            self.spark, table_name, location, schema, partition_by, cluster_by
        )

    def keyed(
        self,
        layer: str,
        name: str,
        schema_ddl: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] | None = None,
    ) -> KeyedTable:
        """Open `<name>_changes`, a table upserted by key. For marts, also publish a view `name` of its latest rows.

        The table is bucketed by `bucket_by`, which defaults to all keys. The bucket count is fixed on first use.
        """
        location = self.location(layer, name)
        schema = StructType.fromDDL(f"{schema_ddl}, {BATCH_COLUMN} int")
        configured_buckets = self.spark.conf.get(
            BUCKETS_SETTING, str(get_shuffle_partitions(self.spark))
        )
        buckets = BucketSpec(
            int(Folder(self.spark, location).settle("_BUCKETS", configured_buckets)),
            bucket_by or keys,
        )
        table_name = self.relation(layer, f"{name}_changes")
        changes_table = PartitionedTable(
            self.spark, table_name, location, schema, [BATCH_COLUMN], keys, buckets
        )
        if sorted(changes_table.partitions()) != changes_table.folder.visible_names():
            changes_table.discover_partitions()
        table = KeyedTable(changes_table, keys)
        if layer == MARTS:
            table.publish(self.relation(layer, name))
        return table

    def sightings(self, name: str, key_schema: StructType) -> KeyedTable:
        """Open the state table used by `update_key_counts` for the given key schema."""
        return self.keyed(
            STATE,
            name,
            f"{columns_ddl(key_schema)}, sightings bigint, sightings_before bigint",
            key_schema.names,
        )

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location for a streaming job's offsets and state."""
        return f"{self.root}/streams/{name}"
