"""Merge-on-read tables: upserts are appended, and reads return the latest row per key.

Changes are stored in a Spark bucketed table with one partition per batch. An upsert therefore writes only the
changed rows, and neither deduplication nor key lookups shuffle the stored data.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.operators.pruning import build_pruning_predicate
from hourlake.session import checkpoint
from hourlake.sources.tables import PartitionedTable

BATCH_COLUMN = "batch"
# An upsert that would exceed this many batches compacts some of the earlier ones.
MAX_BATCHES = 16

_BROADCAST_BYTES = 2**24
_HASHED_BYTES_PER_BUCKET = 2**26
# Hash table overhead per key, excluding the key's text.
_BYTES_PER_KEY = 48


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts by key.

    `table` is partitioned by BATCH_COLUMN, bucketed by a prefix of `keys`, and sorted by all of `keys`.

    Batches are numbered sequentially. A caller that commits batches externally passes the batch `number` itself.
    Reads then see only earlier batches, and writes replace anything an interrupted attempt left under that number.
    """

    table: PartitionedTable
    keys: Sequence[str]

    def read(self) -> DataFrame:
        return self._latest(self.table.read())

    def publish(self, view: str) -> None:
        """Create or replace a SQL view of the latest row per key."""
        columns = ", ".join(map(self._latest_sql, self._columns()))
        self.table.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {self.table.name} GROUP BY {', '.join(self.keys)}"
        )

    def rows_for(self, lookup_keys: DataFrame, number: int | None = None) -> DataFrame:
        """Return the latest rows matching `lookup_keys`, whose columns must be a prefix of the table's keys.

        `lookup_keys` is evaluated several times, so it should be a scan or a checkpoint. Its measured size selects
        a broadcast, shuffle hash or sort-merge join. The stored rows are not shuffled unless `lookup_keys` is too
        large to broadcast and lacks a bucket column.
        """
        stored = self.table.read(
            _batch_partition_names(batches := self._batches(number))
        )
        if not batches:
            return stored.drop(BATCH_COLUMN)
        size_bytes = _estimate_broadcast_bytes(lookup_keys)
        fits_buckets = size_bytes <= self.table.buckets.count * _HASHED_BYTES_PER_BUCKET
        strategy = (
            "broadcast"
            if size_bytes <= _BROADCAST_BYTES
            else "shuffle_hash" if fits_buckets else "merge"
        )
        candidates = stored.filter(
            build_pruning_predicate(self.keys[0], lookup_keys.select(self.keys[0]))
        )
        return self._latest(
            candidates.join(
                lookup_keys.hint(strategy), lookup_keys.columns, "left_semi"
            )
        )

    def upsert(
        self, changes: DataFrame, batch_id: str | None = None, number: int | None = None
    ) -> DataFrame:
        """Append `changes` (one row per key), superseding earlier rows for those keys. Return the rows as stored.

        `changes` is evaluated once, as a stateful micro-batch requires. Any `batch_id` is committed with the rows.
        """
        self.table.recover()
        number = self._next_number() if number is None else number
        rows = changes.withColumn(BATCH_COLUMN, F.lit(number))
        batch_partitions = _batch_partition_names([number])
        if batch_id is None:
            self.table.replace(
                rows, batch_partitions if number in self._batches() else []
            )
        else:
            self.table.rewrite(rows, [], batch_id=batch_id)
        if len(earlier_batches := self._batches(number)) >= MAX_BATCHES:
            self._merge(self._newest_of_like_size(earlier_batches))
        return self.table.read(batch_partitions).drop(BATCH_COLUMN)

    def replace(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Overwrite the table with `rows` and return them as stored. Earlier rows are physically deleted."""
        self.table.recover()
        number = self._next_number() if number is None else number
        self.table.replace(
            rows.withColumn(BATCH_COLUMN, F.lit(number)), self.table.partitions()
        )
        return self.table.read().drop(BATCH_COLUMN)

    def compact(self) -> None:
        """Merge all batches into one, leaving a single stored row per key."""
        self.table.recover()
        self._merge(self._batches())

    def _columns(self) -> list[str]:
        return [name for name in self.table.schema.names if name != BATCH_COLUMN]

    def _latest_sql(self, name: str) -> str:
        return (
            name if name in self.keys else f"max_by({name}, {BATCH_COLUMN}) AS {name}"
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(self._latest_sql(name))
            for name in self._columns()
            if name not in self.keys
        )
        return rows.groupBy(*self.keys).agg(*agg_exprs).select(*self._columns())

    def _batches(self, before: int | None = None) -> list[int]:
        numbers = (
            int(name.partition("=")[2]) for name in self.table.folder.visible_names()
        )
        return sorted(number for number in numbers if before is None or number < before)

    def _next_number(self) -> int:
        return max(self._batches(), default=-1) + 1

    def _newest_of_like_size(self, batches: Sequence[int]) -> list[int]:
        """Select batches for size-tiered compaction.

        Take the newest two, then add older batches while each is at most twice the total size selected so far.
        A large old batch is rewritten only once the newer ones approach its size, which limits write amplification.
        """
        selected, total_bytes = [], 0
        for number in reversed(batches):
            size_bytes = self.table.folder.child(
                *_batch_partition_names([number])
            ).size_bytes()
            if len(selected) >= 2 and size_bytes > 2 * total_bytes:
                break
            selected = [number, *selected]
            total_bytes = total_bytes + size_bytes
        return selected

    def _merge(self, batches: Sequence[int]) -> None:
        if len(batches) > 1:
            latest = self._latest(self.table.read(_batch_partition_names(batches)))
            self.table.rewrite(
                latest.withColumn(BATCH_COLUMN, F.lit(batches[-1])),
                _batch_partition_names(batches),
            )


def update_key_counts(
    state: KeyedTable,
    counts: DataFrame,
    number: int,
    afresh: bool,
    enough: int | None = 1,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add a batch's per-key `count` to the running counts in `state`, capped at `enough`.

    This state supports exact running counts of distinct or duplicate values. Only keys whose count changes are
    written, and they are returned with their `sightings` and `sightings_before`. `counts` has one row per non-null
    key and should be a scan or a checkpoint. With `afresh`, the batch replaces all earlier state.

    Negative counts are retractions and require `totals`, a lazy DataFrame of every key's full `count` after the batch.
    It is evaluated only for decremented keys that had reached the cap, since the state lacks their true count.

    With `enough=None`, counts are uncapped and retractions do not need `totals`. The last `afresh` batch and every
    batch since must then also have been uncapped.
    """

    def apply_cap(column_name: str) -> Column:
        return (
            F.col(column_name)
            if enough is None
            else F.least(column_name, F.lit(enough))
        )

    keys = list(state.keys)
    old_count = apply_cap("sightings")
    if afresh:
        counts = counts.withColumn("sightings", F.lit(0))
    else:
        counts = counts.join(
            state.rows_for(counts.select(*keys), number), keys, "left"
        ).fillna(0, "sightings")
    is_count_known = (
        F.lit(True) if enough is None else (F.col("count") >= 0) | (old_count < enough)
    )
    counts = counts.select(
        *keys,
        "sightings",
        F.when(is_count_known, old_count + F.col("count")).alias("count"),
    )
    if totals is not None:
        counts = _fill_missing_counts(checkpoint(counts), totals, keys)
    new_count = apply_cap("count").cast("long")
    changed = counts.filter(new_count != old_count).select(
        *keys, new_count.alias("sightings"), old_count.alias("sightings_before")
    )
    return (
        state.replace(changed, number)
        if afresh
        else state.upsert(changed, number=number)
    )


def filter_totals_by_keys(totals: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Filter an aggregate to the keys in `lookup_keys`, which should be a scan or a checkpoint.

    Key sets small enough to broadcast are applied before the aggregate's shuffle, and the smallest are pushed down
    to its scan. Larger sets are joined after aggregation, where a hot key is a single row.
    """
    for key in dict.fromkeys([lookup_keys.columns[0], lookup_keys.columns[-1]]):
        totals = totals.filter(build_pruning_predicate(key, lookup_keys.select(key)))
    strategy = (
        "broadcast"
        if _estimate_broadcast_bytes(lookup_keys) <= _BROADCAST_BYTES
        else "merge"
    )
    return totals.join(lookup_keys.hint(strategy), lookup_keys.columns, "left_semi")


def _fill_missing_counts(
    counts: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill each null `count` from `totals`, using 0 for keys that no longer appear there."""
    missing = counts.filter(F.isnull("count")).drop("count")
    if missing.isEmpty():
        return counts
    filled = missing.join(
        filter_totals_by_keys(totals, missing.select(*keys)), keys, "left"
    ).fillna(0, "count")
    return counts.dropna(subset="count").unionByName(filled)


def _estimate_broadcast_bytes(keys: DataFrame) -> int:
    return (
        keys.select(
            F.sum(F.octet_length(F.concat_ws("", *keys.columns)) + _BYTES_PER_KEY)
        ).first()[0]
        or 0
    )


def _batch_partition_names(batches: Iterable[int]) -> list[str]:
    return [f"{BATCH_COLUMN}={number}" for number in batches]
