"""Permanently delete accounts from the raw table and its derived tables, and block them from future loads.

Lake files stay unchanged until they expire. Payloads and quarantined lines are not searched.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.time import utc_date
from hourlake.operators.pruning import build_pruning_predicate
from hourlake.plans.derived import refresh_derived
from hourlake.plans.dimensions import actor_table
from hourlake.plans.ledger import Ledger
from hourlake.plans.marts import DAILY
from hourlake.session import checkpoint
from hourlake.sources.raw import RawTable
from hourlake.sources.tables import cache_file_listing
from hourlake.sources.warehouse import STAGING, Warehouse


def purge(warehouse: Warehouse, table: RawTable, logins: DataFrame) -> DataFrame:
    """Delete rows for the given `actor_login`s and their associated actor ids. Return `rows_deleted` by `event_date`.

    The accounts are added to the table's blocklist first, so future loads exclude them and an interrupted purge is
    completed by the next one. Only the actor columns are scanned to find matching rows, and for a short list the Bloom
    filters skip most row groups. Only the affected partitions are rewritten, then the derived tables are rebuilt.
    """
    with table.exclusively():
        cache_file_listing(table.read())
        blocklist, logins = table.erased_accounts(), checkpoint(
            logins.select("actor_login").dropna().distinct()
        )
        blocklist.add(logins, ids_of(table, logins))
        deleted_counts = checkpoint(
            blocklist.count_barred(table.read(), *table.partition_by)
        )
        all_dates = checkpoint(
            table.read().select("event_date", F.lit(0).alias("rows")).distinct()
        )
        if affected_partitions := table.partitions_of(deleted_counts):
            table.rewrite(
                blocklist.allowed(table.read(affected_partitions)), affected_partitions
            )
        refresh_derived(warehouse, table)
    return _combine_counts_by_date(
        all_dates, deleted_counts.select("event_date", "rows")
    ).withColumnRenamed("rows", "rows_deleted")


def ids_of(table: RawTable, logins: DataFrame) -> DataFrame:
    """Return the `actor_id`s associated with any of the given logins in the raw table."""
    actors = (
        table.read()
        .filter(build_pruning_predicate("actor.login", logins))
        .select("actor.login", "actor.id")
        .distinct()
    )
    return (
        actors.toDF("actor_login", "actor_id")
        .join(logins, "actor_login", "left_semi")
        .select("actor_id")
    )


def purge_report(
    warehouse: Warehouse, table: RawTable, deleted_counts: DataFrame
) -> DataFrame:
    """Report deleted and remaining rows per date, along with the counts from the rebuilt daily mart."""
    daily = (
        warehouse.mart(DAILY.name)
        .read()
        .select("event_date", "total_events", "unique_actors")
    )
    return _combine_counts_by_date(
        deleted_counts,
        table.read().select("event_date", F.lit(1).alias("rows_left")),
        daily,
    )


def erasure_report(
    warehouse: Warehouse, table: RawTable, deleted_counts: DataFrame
) -> DataFrame:
    """Report rows erased, blocked in later loads and still stored per date, plus counts from three derived tables."""
    blocked_counts = (
        Ledger(table)
        .history()
        .select(F.inline("blocked_by_date"))
        .toDF("event_date", "rows_blocked")
    )
    pushes = warehouse.snapshot(STAGING, "pushes").read()
    actors = actor_table(warehouse).read()
    return _combine_counts_by_date(
        deleted_counts.filter("rows_deleted > 0").withColumnRenamed(
            "rows_deleted", "rows_erased"
        ),
        blocked_counts,
        table.read().select("event_date", F.lit(1).alias("rows_stored")),
        warehouse.mart(DAILY.name).read().select("event_date", "total_events"),
        pushes.select(
            utc_date("created_at").alias("event_date"), F.lit(1).alias("pushes")
        ),
        actors.select(
            utc_date("first_seen").alias("event_date"), F.lit(1).alias("new_actors")
        ),
    )


def _combine_counts_by_date(*count_dfs: DataFrame) -> DataFrame:
    """Sum every input's count columns by `event_date`. Uses a union instead of a join so null dates group together."""
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    ).fillna(0)
    return combined.groupBy("event_date").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
