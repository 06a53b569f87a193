"""Incrementally keep the three marts and their checks in sync with the raw table, processing only new batches.

Each batch's totals and failure counts are added to the stored ones. To keep distinct and duplicate counts exact,
previously seen values are stored in bucketed state tables, which can be looked up without shuffling them. Historical
events are not read.

A reload or merge is processed as a batch of inserted and deleted events (see `changes`). The initial build and every
such batch store the full count of each value, so deletes are simply subtracted. An append-only batch writes only new
values. If a login, repo name or duplicate id is deleted after that, only the affected values are recounted from the
raw table.

Each result is committed with the raw table's revision. An untracked change to the table since then, such as a purge,
triggers a full refresh.
"""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.operators.checks import (
    NOT_NULL,
    UNIQUE,
    Check,
    check_report,
    report_from_failure_counts,
    count_candidate_violations,
)
from hourlake.plans import marts
from hourlake.plans.changes import COPIES, ChangeFeed, stage_with_copies
from hourlake.plans.quality import (
    CHECKS,
    STAGING_MODEL,
    enforce_checks,
    published_marts,
)
from hourlake.plans.staging import publish_staging, stage
from hourlake.session import checkpoint, run_concurrently
from hourlake.sources.keyed import update_key_counts
from hourlake.sources.raw import RawTable
from hourlake.sources.warehouse import STATE, Warehouse

# Table holding the latest data quality report, stored alongside the marts.
REPORT = "quality_report"

MART_COUNTS = "mart_counts"
CHECK_FAILURES = "check_failures"
CHECKED_VALUES = "checked_values"
MEMBER_TABLES = {mart.name: f"{mart.name}_members" for mart in marts.MARTS}

# Number of trailing characters dropped to get an id's prefix. Ids increase over time, so those in one batch share
# prefixes, and a prefix lookup lets the scan skip older ids.
_STEM_CUT = 7
# Snapshot note prefix indicating that the state holds the full count of every value.
_IN_FULL = "="


@dataclass(frozen=True)
class _StateUpdate:
    """An update that writes `events`, weighted by COPIES, as state batch `number`, or replaces the state if `afresh`.

    If there are deletes and full counts are unavailable (not `in_full`), `remaining` holds all events in the raw table.
    """

    events: DataFrame
    number: int
    afresh: bool = False
    in_full: bool = False
    remaining: DataFrame | None = None

    def count(
        self,
        warehouse: Warehouse,
        state: str,
        value_counts: DataFrame,
        recount: Callable[[DataFrame], DataFrame],
        enough: int = 1,
    ) -> DataFrame:
        """Merge `value_counts` into the `state` table. `recount` computes the same counts from other events."""
        state_table = warehouse.sightings(state, value_counts.drop("count").schema)
        totals = None if self.remaining is None else recount(self.remaining)
        return update_key_counts(
            state_table,
            value_counts,
            self.number,
            self.afresh,
            None if self.in_full else enough,
            totals,
        )


def catch_up(
    warehouse: Warehouse, table: RawTable, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Incrementally update the marts from the raw table and check them. Return the report or raise ChecksFailed.

    The marts and report match a full rebuild, and the report is published as REPORT even if checks fail. The call is
    idempotent, including after an interrupted run.
    """
    spark = warehouse.spark
    staging_checks = [check for check in checks if check.model == STAGING_MODEL]

    def update_marts() -> None:
        compute_increments = partial(_mart_increments, warehouse)
        marts.publish_counts(
            warehouse,
            _update_running_totals(
                warehouse,
                change_feed,
                revision,
                MART_COUNTS,
                marts.GROUP_COLUMNS,
                compute_increments,
            ),
        )

    def count_failures() -> DataFrame:
        # The state identifies checks by list index, so changing the list forces a full refresh.
        rules_hash = str(zlib.crc32(repr(staging_checks).encode()))
        compute_increments = partial(_failure_increments, warehouse, staging_checks)
        return _update_running_totals(
            warehouse,
            change_feed,
            revision,
            CHECK_FAILURES,
            ["check"],
            compute_increments,
            rules_hash,
        )

    with table.exclusively():
        revision = table.revision()
        change_feed = ChangeFeed(table)
        publish_staging(warehouse, table.name)
        _, failures = run_concurrently(spark, [update_marts, count_failures], threads=2)
        change_feed.mark_counted()
        mart_report = check_report(
            published_marts(warehouse),
            [check for check in checks if check not in staging_checks],
        )
        report_table = warehouse.mart(REPORT)
        report_table.replace(
            report_from_failure_counts(
                failures.coalesce(1), staging_checks
            ).unionByName(mart_report)
        )
        return enforce_checks(report_table.read())


def has_state(warehouse: Warehouse) -> bool:
    """Return whether the warehouse has any state for running counts."""
    return any(
        warehouse.holds(STATE, name)
        for name in (CHECKED_VALUES, *MEMBER_TABLES.values())
    )


def member_totals(mart: marts.Mart, events: DataFrame) -> DataFrame:
    """Count each login and repo name per mart group. A filter on `member` is pushed down to both scans."""
    logins, repo_names = (
        events.select(
            *mart.keys,
            F.lit(column == "actor_login").alias("is_actor"),
            F.col(column).alias("member"),
        )
        for column in ("actor_login", "repo_name")
    )
    return logins.union(repo_names).groupBy(*logins.columns).count()


def _update_running_totals(
    warehouse: Warehouse,
    change_feed: ChangeFeed,
    revision: str,
    name: str,
    keys: Sequence[str],
    compute_increments: Callable[[_StateUpdate], DataFrame],
    rules_hash: str = "",
) -> DataFrame:
    """Apply unprocessed raw table changes to the stored totals `name`, and return the updated totals."""
    table = change_feed.table
    totals = warehouse.snapshot(STATE, name)
    note = totals.note() or ""
    stored_rules_hash, _, stored_revision = note.removeprefix(_IN_FULL).partition("@")
    if stored_revision and stored_rules_hash != rules_hash:
        # Clear the note before replacing the state, so the old rules cannot resume from it after an interruption.
        totals.replace(totals.read())
        stored_revision = ""
    if stored_revision != revision:
        if change := change_feed.since(stored_revision):
            has_full_counts = note.startswith(_IN_FULL) and change.has_reloads
            remaining = (
                stage(table.read())
                if change.has_losses and not has_full_counts
                else None
            )
            step = _StateUpdate(
                change.events,
                totals.next_version(),
                in_full=has_full_counts,
                remaining=remaining,
            )
        else:
            step = _StateUpdate(
                stage_with_copies(table.read()),
                totals.next_version(),
                afresh=True,
                in_full=True,
            )
        counts = (
            compute_increments(step)
            if step.afresh
            else totals.with_stored(compute_increments(step))
        )
        count_columns = [column for column in counts.columns if column not in keys]
        updated_totals = counts.groupBy(*keys).agg(
            *(F.sum(column).alias(column) for column in count_columns)
        )
        # Drop groups that no longer have any events.
        nonempty_totals = updated_totals.filter(
            F.array_max(F.array(*count_columns)) > 0
        )
        totals.replace(
            nonempty_totals,
            note=f"{_IN_FULL if step.in_full else ''}{rules_hash}@{revision}",
        )
    return totals.read()


def _mart_increments(warehouse: Warehouse, step: _StateUpdate) -> DataFrame:
    """Compute each mart group's change in event count and in distinct actor and repository counts."""
    batch_counts = checkpoint(marts.tallies(step.events, marts.MARTS, COPIES))

    def update_distinct_counts(mart: marts.Mart) -> DataFrame:
        is_actor = F.col("actor_login").isNotNull()
        member = F.coalesce("actor_login", "repo_name")
        members = batch_counts.select(
            *mart.keys, is_actor.alias("is_actor"), member.alias("member"), "count"
        ).dropna()
        changed = step.count(
            warehouse, MEMBER_TABLES[mart.name], members, partial(member_totals, mart)
        )
        delta = _threshold_crossing_delta(1)
        actor_flag = F.col("is_actor").cast("long")
        delta_columns = (delta * actor_flag).alias("actors"), (
            delta * (1 - actor_flag)
        ).alias("repos")
        return changed.select(*mart.keys, F.lit(0).alias("events"), *delta_columns)

    event_deltas = batch_counts.select(
        *marts.GROUP_COLUMNS,
        "events",
        F.lit(0).alias("actors"),
        F.lit(0).alias("repos"),
    )
    distinct_deltas = run_concurrently(
        warehouse.spark,
        [partial(update_distinct_counts, mart) for mart in marts.MARTS],
        len(marts.MARTS),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        distinct_deltas,
        event_deltas,
    )


def _failure_increments(
    warehouse: Warehouse, checks: Sequence[Check], step: _StateUpdate
) -> DataFrame:
    """Compute each check's change in failure count from added or removed null, unaccepted and duplicate values."""

    def has_rule(rule: str) -> Column:
        return F.col("check").isin(
            [index for index, check in enumerate(checks) if check.rule == rule]
        )

    def with_prefixes(candidates: DataFrame) -> DataFrame:
        prefix = F.left("value", F.length("value") - _STEM_CUT).alias("stem")
        return candidates.filter(~has_rule(NOT_NULL)).select(
            prefix, "check", "value", "count"
        )

    def recount(events: DataFrame) -> DataFrame:
        return with_prefixes(count_candidate_violations(events, checks))

    candidates = checkpoint(count_candidate_violations(step.events, checks, COPIES))
    changed = step.count(
        warehouse, CHECKED_VALUES, with_prefixes(candidates), recount, enough=2
    )
    null_failures = candidates.filter(has_rule(NOT_NULL)).select(
        "check", F.col("count").alias("failures")
    )
    return null_failures.union(
        changed.select(
            "check",
            F.when(has_rule(UNIQUE), _threshold_crossing_delta(2)).otherwise(
                _threshold_crossing_delta(1)
            ),
        )
    )


def _threshold_crossing_delta(threshold: int) -> Column:
    """Return 1 if a value's count has just reached `threshold`, -1 if it has just dropped below it, and 0 otherwise."""
    return (F.col("sightings") >= threshold).cast("long") - (
        F.col("sightings_before") >= threshold
    ).cast("long")
