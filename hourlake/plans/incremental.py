"""Update the marts incrementally after a load. The results match a full rebuild."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.plans.marts import (
    DAILY,
    daily_counts,
    with_rolling_mean,
    with_share_of_total,
)
from hourlake.plans.members import unpivot_members, unique_actors, unique_repos
from hourlake.session import checkpoint
from hourlake.sources.keyed import update_key_counts
from hourlake.sources.tables import SnapshotTable
from hourlake.sources.warehouse import Warehouse

RUNNING_TYPES = "running_type_summary"


def get_affected_dates(events: DataFrame) -> list[date]:
    """Return the distinct event dates in a batch, including those of late-arriving events."""
    return sorted(
        row.event_date for row in events.select("event_date").distinct().collect()
    )


def filter_by_dates(events: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter events to `dates`. Consecutive dates are also expressed as timestamp ranges for predicate pushdown."""
    dates, one_day = set(dates), timedelta(days=1)
    range_starts = sorted(
        day for day in dates if day == date.min or day - one_day not in dates
    )
    range_ends = sorted(
        day for day in dates if day == date.max or day + one_day not in dates
    )
    range_predicates = (
        F.col("created_at").between(
            _utc_timestamp_literal(start, time.min),
            _utc_timestamp_literal(end, time.max),
        )
        for start, end in zip(range_starts, range_ends, strict=True)
    )
    return events.filter(
        F.col("event_date").isin(sorted(dates))
        & reduce(or_, range_predicates, F.lit(False))
    )


def _utc_timestamp_literal(day: date, time_of_day: time) -> Column:
    return F.lit(datetime.combine(day, time_of_day, UTC).isoformat()).cast("timestamp")


def refresh_daily_mart(
    warehouse: Warehouse, events: DataFrame, dates: Collection[date]
) -> SnapshotTable:
    """Recompute `dates` from all `events`, keep the other stored rows, and recalculate every rolling mean.

    Reads only the partitions or row groups for those dates. If a load replaced rows, include
    the dates of the old rows too; dates with no remaining events are removed. Counts are overwritten
    rather than incremented, so the refresh is idempotent.
    """
    mart = warehouse.mart(DAILY.name)
    is_affected = F.col("event_date").isin(list(dates))
    counts = daily_counts(filter_by_dates(events, dates))
    if mart.exists():
        counts = counts.unionByName(
            mart.read().filter(~is_affected).select(*counts.columns)
        )
    mart.replace(with_rolling_mean(counts))
    return mart


def apply_to_type_summary(
    warehouse: Warehouse, batch: DataFrame, batch_id: str, afresh: bool = False
) -> SnapshotTable:
    """Apply a batch of new events to the running type summary at most once, without reading older events.

    To keep distinct counts exact, a bucketed state table holds the logins and names seen for each type.
    Each batch writes its new keys to a new partition, which takes effect only once the summary records the
    batch ID; a partition left by an interrupted attempt is ignored and overwritten. With `afresh` (a full
    refresh), the batch must contain all events and replaces the existing totals and state.
    """
    summary = warehouse.mart(RUNNING_TYPES)
    if batch_id in summary.applied_batches():
        return summary
    members = unpivot_members(batch, ["event_type"]).dropna()
    state = warehouse.sightings("running_type_members", members.schema)
    distinct_counts = (
        update_key_counts(
            state,
            checkpoint(members.groupBy(*members.columns).count()),
            summary.next_version(),
            afresh,
        )
        .groupBy("event_type")
        .agg(
            unique_actors().alias("unique_actors"), unique_repos().alias("unique_repos")
        )
    )
    event_counts = batch.groupBy("event_type").agg(
        F.count("*").alias("event_count"),
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_seen_date"),
    )
    metrics = event_counts.join(distinct_counts, "event_type", "left").fillna(0)
    metrics = metrics.withColumns(
        {"events_added": F.col("event_count"), "actors_added": F.col("unique_actors")}
    )
    if summary.exists() and not afresh:
        existing = summary.read().withColumns(
            {"events_added": F.lit(0), "actors_added": F.lit(0)}
        )
        metrics = metrics.unionByName(existing.drop("pct_of_total"))
    totals = metrics.groupBy("event_type").agg(
        *(
            F.sum(name).alias(name)
            for name in ("event_count", "unique_actors", "unique_repos")
        ),
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
        *(F.sum(name).alias(name) for name in ("events_added", "actors_added")),
    )
    columns = [*totals.columns[:-2], "pct_of_total", *totals.columns[-2:]]
    summary.replace(with_share_of_total(totals).select(*columns), batch_id)
    return summary
