"""The dashboard's three data marts and the chart feeds derived from them.

Actors and repositories use exact distinct counts by login and name. Distinct counts shuffle on the
counted value, so a high-volume day or type is spread across all tasks; the windows then run over one row
per day or type. All three marts sum the same kind of partial aggregates, which can be updated incrementally.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.shares import (
    rounded_percent,
    sum_if,
    sum_or_zero,
    weighted_count,
)
from hourlake.plans.staging import STAGING_VIEW, publish_staging
from hourlake.schema import TYPE_COUNTERS
from hourlake.session import checkpoint, run_concurrently
from hourlake.sources.tables import cache_file_listing, estimate_mean_file_bytes
from hourlake.sources.warehouse import STAGING, Warehouse

ROLLING_ROWS = 7

_SMALL_FILE_BYTES = 2**16

# Data types of the marts' grouping columns and distinct-count columns.
_GROUP_TYPES = {
    "event_date": "date",
    "event_type": "string",
    "event_hour": "bigint",
    "event_day_of_week": "bigint",
}
_MEMBER_TYPES = {"actor_login": "string", "repo_name": "string"}
GROUP_COLUMNS = tuple(_GROUP_TYPES)


def type_counters(
    event_count: Column, counters: Mapping[str, str] = TYPE_COUNTERS
) -> list[Column]:
    """Build one aggregate per type in `counters`. Other types and variant spellings count only toward the total."""
    return [
        sum_if(F.col("event_type") == event_type, event_count).alias(name)
        for name, event_type in counters.items()
    ]


def tallies(
    events: DataFrame, marts: Sequence["Mart"], weight: str | None = None
) -> DataFrame:
    """Compute partial `events`, `actors` and `repos` counts in one scan, to be summed over GROUP_COLUMNS.

    Each row is a (date, type) pair, or a distinct login or name within a date, type or hour of the week; columns outside
    its grouping set are null. Regular distinct counts would shuffle every other aggregate with each login and name.
    `count` is the number of events in the group, or the sum of their `weight` column if one is given.
    """
    grouping_sets = list(
        dict.fromkeys(columns for mart in marts for columns in mart.tallied)
    )
    dtypes = _GROUP_TYPES | _MEMBER_TYPES
    keys = [
        name for name in dtypes if any(name in columns for columns in grouping_sets)
    ]
    counts = events.groupingSets(grouping_sets, *keys).agg(
        weighted_count(weight).alias("count")
    )
    counts = counts.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in dtypes.items()
            if name not in keys
        }
    )
    is_event_count = (
        F.isnotnull("event_date") & F.isnotnull("event_type")
    ) | F.isnotnull("event_hour")
    return counts.select(
        *dtypes,
        "count",
        F.when(is_event_count, F.col("count")).otherwise(0).alias("events"),
        F.isnotnull("actor_login").cast("long").alias("actors"),
        F.isnotnull("repo_name").cast("long").alias("repos"),
    )


def _total_aggregates(events: str) -> list[Column]:
    return [
        F.sum("events").alias(events),
        F.sum("actors").alias("unique_actors"),
        F.sum("repos").alias("unique_repos"),
    ]


def _aggregate_by_date(counts: DataFrame) -> DataFrame:
    by_date = counts.dropna(subset="event_date").groupBy("event_date")
    return by_date.agg(
        *_total_aggregates("total_events"), *type_counters(F.col("events"))
    )


def _aggregate_by_type(counts: DataFrame) -> DataFrame:
    date_bounds = F.min("event_date").alias("first_seen_date"), F.max(
        "event_date"
    ).alias("last_seen_date")
    by_type = counts.dropna(subset="event_type").groupBy("event_type")
    return with_share_of_total(
        by_type.agg(*_total_aggregates("event_count"), *date_bounds)
    )


def _aggregate_by_hour(counts: DataFrame) -> DataFrame:
    by_hour = counts.dropna(subset="event_hour").groupBy(
        "event_hour", "event_day_of_week"
    )
    return by_hour.agg(*_total_aggregates("total_events")).drop("unique_repos")


def daily_counts(events: DataFrame) -> DataFrame:
    """Compute the daily mart's metrics that do not depend on other dates."""
    return _aggregate_by_date(tallies(events, [DAILY]))


def with_rolling_mean(counts: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Add or refresh the rolling mean over the last `rows` rows. Dates without events have no row and are skipped."""
    rolling_window = Window.orderBy("event_date").rowsBetween(
        1 - rows, Window.currentRow
    )
    return counts.withColumn(
        "total_events_7d_avg", F.avg("total_events").over(rolling_window)
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Return event counts, distinct actors and repositories, per-type counts and a rolling mean for each UTC date."""
    return with_rolling_mean(daily_counts(events))


def with_share_of_total(counts: DataFrame) -> DataFrame:
    total = F.sum("event_count").over(Window.partitionBy())
    return counts.withColumn(
        "pct_of_total", rounded_percent(F.col("event_count"), total)
    )


def event_type_summary(events: DataFrame) -> DataFrame:
    """Return each type's all-time event count, distinct actors and repositories, date range and share of events."""
    return TYPES.compute(events)


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count events and distinct actors by hour of day and weekday for the heatmap."""
    return HOURLY.compute(events)


@dataclass(frozen=True)
class Mart:
    """An aggregate table with one row per combination of `keys`, sorted on read as specified by `ascending`.

    `sum_up` builds it from the partial aggregates for the grouping sets in `tallied`, or from any subtotals of them.
    """

    name: str
    keys: Sequence[str]
    tallied: Sequence[tuple[str, ...]]
    sum_up: Callable[[DataFrame], DataFrame]
    count_column: str
    ascending: Mapping[str, bool]

    def compute(self, events: DataFrame) -> DataFrame:
        return self.sum_up(tallies(events, [self]))

    def build(self, warehouse: Warehouse, events: DataFrame) -> None:
        warehouse.mart(self.name).replace(self.compute(events))

    def read(self, warehouse: Warehouse) -> DataFrame:
        # Marts are small (one row per day, type or heatmap cell), so sort in a single partition to avoid a shuffle.
        df = warehouse.mart(self.name).read().coalesce(1)
        return df.orderBy(list(self.ascending), ascending=list(self.ascending.values()))


DAILY = Mart(
    "daily_activity",
    ["event_date"],
    [
        ("event_date", "event_type"),
        ("event_date", "actor_login"),
        ("event_date", "repo_name"),
    ],
    lambda counts: with_rolling_mean(_aggregate_by_date(counts)),
    "total_events",
    {"event_date": True},
)
TYPES = Mart(
    "event_type_summary",
    ["event_type"],
    [
        ("event_date", "event_type"),
        ("event_type", "actor_login"),
        ("event_type", "repo_name"),
    ],
    _aggregate_by_type,
    "event_count",
    {"event_count": False, "event_type": True},
)
HOURLY = Mart(
    "hourly_activity",
    ["event_hour", "event_day_of_week"],
    [("event_hour", "event_day_of_week", "actor_login")],
    _aggregate_by_hour,
    "total_events",
    {"event_day_of_week": True, "event_hour": True},
)
MARTS = (DAILY, TYPES, HOURLY)


def build_marts(
    warehouse: Warehouse,
    raw_table: str,
    marts: Sequence[Mart] = MARTS,
    threads: int = len(MARTS),
) -> None:
    """Publish the staging view for the named raw table and rebuild the marts from it.

    Three narrow aggregations are faster than one wide one, so each mart scans the table separately. The marts
    share one scan only when the files are so small that opening them costs more than processing their rows.
    """
    spark = warehouse.spark
    events = publish_staging(warehouse, raw_table)
    if (
        estimate_mean_file_bytes(spark, cache_file_listing(spark.table(raw_table)))
        < _SMALL_FILE_BYTES
    ):
        sums = (F.sum(name).alias(name) for name in ("events", "actors", "repos"))
        publish_counts(
            warehouse,
            checkpoint(tallies(events, marts).groupBy(*GROUP_COLUMNS).agg(*sums)),
            marts,
            threads,
        )
    else:
        run_concurrently(
            spark, [partial(mart.build, warehouse, events) for mart in marts], threads
        )


def publish_counts(
    warehouse: Warehouse,
    counts: DataFrame,
    marts: Sequence[Mart] = MARTS,
    threads: int = len(MARTS),
) -> None:
    """Overwrite the marts from partial aggregates summed by GROUP_COLUMNS (roughly one row per date and type)."""

    def publish(mart: Mart) -> None:
        warehouse.mart(mart.name).replace(mart.sum_up(counts.coalesce(1)))

    run_concurrently(
        warehouse.spark, [partial(publish, mart) for mart in marts], threads
    )


def published_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and totals for the staging view and each mart. All `events` values match if they reconcile."""
    view = warehouse.spark.table(warehouse.relation(STAGING, STAGING_VIEW))
    relations = [(STAGING_VIEW, "view", view, F.count("*"), F.lit(None).cast("long"))]
    for mart in MARTS:
        df = warehouse.mart(mart.name).read()
        relations.append(
            (
                mart.name,
                "table",
                df,
                sum_or_zero(mart.count_column),
                sum_or_zero("unique_actors"),
            )
        )
    totals = (
        df.agg(
            F.lit(name).alias("relation"),
            F.lit(kind).alias("kind"),
            F.count("*").alias("row_count"),
            event_total.alias("events"),
            actor_total.alias("actor_total"),
        )
        for name, kind, df, event_total, actor_total in relations
    )
    return reduce(DataFrame.unionByName, totals)


def distribution_feed(warehouse: Warehouse) -> DataFrame:
    """Return event counts per type in descending order for the pie chart."""
    return TYPES.read(warehouse).select("event_type", "event_count")


def trend_feed(warehouse: Warehouse) -> DataFrame:
    """Return daily event counts in date order for the time-series chart."""
    return DAILY.read(warehouse).select("event_date", "total_events")


def union_marts(warehouse: Warehouse) -> DataFrame:
    """Union the three marts, keeping their grouping keys and the two metrics they have in common."""
    daily, types, hourly = (
        warehouse.mart(mart.name).read() for mart in (DAILY, TYPES, HOURLY)
    )
    combined = daily.select(
        F.lit("daily").alias("mart"), "event_date", "total_events", "unique_actors"
    )
    types = types.select(
        F.lit("type_summary").alias("mart"),
        "event_type",
        "event_count",
        "unique_actors",
    )
    for df in (
        types.withColumnRenamed("event_count", "total_events"),
        hourly.withColumn("mart", F.lit("hourly")),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.select(
        "mart",
        "event_date",
        "event_type",
        "event_hour",
        "event_day_of_week",
        "total_events",
        "unique_actors",
    )
