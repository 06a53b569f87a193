"""Jobs that rewrite stored events: removing repeats, merging by id, and compacting small files."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.operators.pruning import build_pruning_predicate
from hourlake.operators.ranking import top_per_group
from hourlake.operators.skew import HotKeys, lookup_join
from hourlake.plans.changes import ChangeFeed
from hourlake.plans.loading import select_valid_rows
from hourlake.schema import EVENT_SCHEMA
from hourlake.session import checkpoint
from hourlake.sources.lines import is_valid, parse_lines
from hourlake.sources.raw import RawTable, with_event_date
from hourlake.sources.tables import PartitionedTable
from hourlake.sources.warehouse import STAGING, Warehouse

TARGET_FILE_BYTES = 256 * 1024 * 1024
UNIQUE_EVENTS = "unique_events"

# Bounds the replaced ids that a merge broadcasts, counting what a hash table spends on each besides its text.
_BROADCAST_BYTES = 2**24
_BYTES_PER_ID = 48


def deduplicate_by_id(events: DataFrame) -> DataFrame:
    """One row per id: the copy delivered first, and how many `copies` there were.

    Ties are broken by content, so the order of the input does not matter. As an aggregate rather
    than a window, it reduces a much-repeated id before the shuffle.
    """
    order = [F.col("source_date"), F.col("created_at"), F.col("event_type")]
    for nullable in ("actor_login", "repo_name"):
        order += [F.isnull(nullable).alias(f"no_{nullable}"), F.col(nullable)]
    kept = events.groupBy("event_id").agg(
        F.min(F.struct(*order)).alias("copy"), F.count("*").alias("copies")
    )
    fields = ("event_type", "actor_login", "repo_name", "created_at", "source_date")
    return kept.select("event_id", *(f"copy.{field}" for field in fields), "copies")


def deduplicate_events(warehouse: Warehouse, events: DataFrame) -> PartitionedTable:
    """Rebuild the table that has each event id once, partitioned by event day."""
    rows = with_event_date(deduplicate_by_id(events))
    table = warehouse.partitioned(
        STAGING, UNIQUE_EVENTS, rows.schema, ["event_date"], cluster_by=["event_type"]
    )
    table.replace(rows, table.partitions())
    return table


def latest_deliveries(lines: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """The last well-formed line of each id, as a raw row with these event fields."""
    delivered = (
        parse_lines(lines, schema=schema)
        .filter(is_valid() & F.col("id").isNotNull())
        .drop("line")
    )
    newest_first = [F.desc("source_date"), F.desc("source_hour"), F.desc("line_id")]
    return select_valid_rows(top_per_group(delivered, ["id"], newest_first, 1), schema)


def stored_matches(table: RawTable, ids: DataFrame) -> DataFrame:
    """Each of `ids` that the table holds, with its partitions. Only the matches are aggregated.

    A few ids also reach the scan as a filter, for which the Bloom filters skip most row groups.
    """
    stored = (
        table.read()
        .select("id", *table.partition_by)
        .filter(build_pruning_predicate("id", ids))
    )
    # Both sides come straight from storage, so adaptive execution can split a much-repeated id.
    return stored.join(ids, "id", "left_semi").distinct()


def _find_hot_partitions(table: RawTable, matches: DataFrame) -> list[str]:
    """The partitions with the most `matches`, without which the ids of all the others fit into one broadcast."""
    sizes = matches.groupBy(*table.partition_by).agg(
        F.sum(F.octet_length("id") + _BYTES_PER_ID).alias("size")
    )
    ascending = sorted(sizes.select("size", table.partition_name()).collect())
    totals = accumulate(size for size, _ in ascending)
    return [
        name
        for (_, name), total in zip(ascending, totals, strict=True)
        if total > _BROADCAST_BYTES
    ]


def merge_events(table: RawTable, changes: DataFrame) -> DataFrame:
    """Upsert raw rows with unique ids, and return each `id` with its `origin`: 'updated' or 'inserted'.

    A change replaces every stored row of its id, on whichever day. The ids alone are scanned to find
    those days, and only partitions that gain or lose a row are rewritten. Changes of erased accounts are left out.
    The net effect is saved for the running marts and checks, if there are any, so they need not start over.

    A few replaced rows can touch every day of the history. Such days are filtered where they lie, and the only whole
    rows to be shuffled are the changes and those of the days that lose the most.
    """
    with table.exclusively():
        changes = checkpoint(table.admitted(changes))
        changed_ids = changes.select("id")
        matches = checkpoint(stored_matches(table, changed_ids))
        if touched := table.partitions_of(
            matches.unionByName(changes.select(*matches.columns))
        ):
            crowded = _find_hot_partitions(table, matches)
            dense = table.read(crowded)
            sparse = table.read(set(touched) - set(crowded))
            is_crowded = table.partition_name().isin(crowded)
            many = matches.filter(is_crowded).select("id")
            few = F.broadcast(matches.filter(~is_crowded).select("id"))
            by_id = HotKeys.find(dense, ["id"])
            replaced = by_id.join(dense, many, "left_semi").unionByName(
                sparse.join(few, "id", "left_semi")
            )
            with ChangeFeed(table).replacing(lambda: replaced, lambda: changes):
                shuffled = by_id.join(dense, many, "left_anti").unionByName(changes)
                table.rewrite(
                    shuffled, touched, kept=sparse.join(few, "id", "left_anti")
                )
    updated = matches.select("id", F.lit("updated").alias("origin")).distinct()
    return changed_ids.join(updated, "id", "left").fillna("inserted", "origin")


def with_origins(
    merged: DataFrame, origins: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Add to a merged table's rows the `origin` that the merge returned for their id, or else 'kept'.

    A change carries the `source_date` of its line among the `deliveries`, so only those days' rows are looked up.
    """
    may_be_change = F.isnull("source_date") | build_pruning_predicate(
        "source_date", deliveries.select("source_date")
    )
    looked_up = lookup_join(merged.filter(may_be_change), origins, ["id"], "left")
    return looked_up.unionByName(
        merged.filter(~may_be_change), allowMissingColumns=True
    ).fillna("kept", "origin")


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite the partitions that have more files than their size calls for.

    No row changes, and sound partitions are not read. Returns the partition columns with
    `files_before`.
    """
    with table.exclusively():
        sizes = checkpoint(
            table.files()
            .groupBy(*table.partition_by, "partition")
            .agg(
                F.count("*").alias("files_before"),
                F.sum("size_bytes").alias("size_bytes"),
            )
        )
        file_counts = {}
        for partition in sizes.collect():
            wanted = math.ceil(partition.size_bytes / target_bytes)
            if wanted < partition.files_before:
                file_counts[partition.partition] = wanted
        if file_counts:
            table.rewrite(table.read(file_counts), file_counts, file_counts)
    return sizes.select(*table.partition_by, "files_before")


def compaction_report(table: RawTable, before: DataFrame) -> DataFrame:
    """What each event day holds after a compaction, with its number of files before and after."""
    days = (
        table.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_distinct("type").alias("distinct_types"),
        )
    )
    earlier = before.groupBy(F.col("event_date").alias("day")).agg(
        F.sum("files_before").alias("files_before")
    )
    now = (
        table.files()
        .groupBy(F.col("event_date").alias("day"))
        .agg(F.count("*").alias("files_after"))
    )
    for files in (earlier, now):
        days = days.join(files, F.col("event_date").eqNullSafe(F.col("day"))).drop(
            "day"
        )
    return days


def raw_table_summary(raw: DataFrame) -> DataFrame:
    """What the raw table holds for each event day and type."""
    return raw.groupBy("event_date", "type").agg(
        F.count("*").alias("row_count"),
        *(
            F.count(struct).alias(f"with_{struct}")
            for struct in ("actor", "repo", "org")
        ),
        F.count_distinct("source_date").alias("source_days"),
    )
