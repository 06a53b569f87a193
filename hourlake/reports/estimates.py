"""Approximate reports with known error, computed from bounded-size sketches and from samples."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.shares import percent
from hourlake.operators.sampling import repeatable_sample
from hourlake.reports.actors import filter_non_null_logins
from hourlake.reports.trends import ROLLUP_KEY, expand_grouping_sets, with_periods
from hourlake.sources.tables import PartitionedTable
from hourlake.sources.warehouse import MARTS, Warehouse

# HyperLogLog with 2^14 registers: at most 16 KiB, and a standard error of 0.8%.
SKETCH_BITS = 14

_QUANTILE_ACCURACY = 10_000
_MERGE_GROUPS = 256


def _distinct_sketch(column: str) -> Column:
    # Hash values first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def approx_daily_uniques(events: DataFrame) -> DataFrame:
    """Estimate the daily mart's distinct counts, shuffling sketches instead of logins or repository names."""
    return events.groupBy("event_date").agg(
        F.count("*").alias("total_events"),
        F.hll_sketch_estimate(_distinct_sketch("actor_login")).alias("approx_actors"),
        F.hll_sketch_estimate(_distinct_sketch("repo_name")).alias("approx_repos"),
    )


def store_daily_summaries(warehouse: Warehouse, events: DataFrame) -> PartitionedTable:
    """Write an event count and actor sketch per date and type, overwriting the date partitions in `events`."""
    summaries = events.groupBy("event_date", "event_type").agg(
        F.count("*").alias("events"), _distinct_sketch("actor_login").alias("actors")
    )
    table = warehouse.partitioned(
        MARTS, "daily_actor_sketches", summaries.schema, ["event_date"]
    )
    table.overwrite(summaries)
    return table


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Merge daily summaries into weekly, monthly and all-time event totals and distinct actor estimates."""
    expanded = expand_grouping_sets(with_periods(summaries), "events", "actors")
    return expanded.groupBy(*ROLLUP_KEY).agg(
        F.sum("events").alias("total_events"),
        F.hll_sketch_estimate(F.hll_union_agg("actors")).alias("approx_actors"),
    )


def approx_actor_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of events per actor per active day, by event type. Rank error is at most 0.01%."""
    actor_days = (
        filter_non_null_logins(events)
        .groupBy("event_type", "actor_login", "event_date")
        .count()
    )
    quantiles = F.percentile_approx(
        "count", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return actor_days.groupBy("event_type").agg(
        F.count("*").alias("actor_days"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("count").alias("max_events"),
    )


def heavy_hitters(
    events: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every actor and repository with at least `share` of all events, and none below `share - error`.

    Frequent-item sketches are built in a single pass, with a count error below `error / 2` times the
    number of events. They are merged in two stages so that no task receives a sketch from every partition.
    """
    if not 0 < error < share:
        raise ValueError("The error must be positive and smaller than the share")
    cutoff = share - error / 2
    max_items_tracked = F.lit(math.ceil(8 / error))
    top_k = F.lit(math.ceil(1 / (share - error)) + 1)

    def build_sketch(column: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(column), max_items_tracked
        )

    partial_sketches = events.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(
        F.count("*").alias("events"),
        build_sketch("actor_login").alias("actor"),
        build_sketch("repo_name").alias("repo"),
    )
    merged_sketches = (
        partial_sketches.unpivot("events", ["actor", "repo"], "dimension", "sketch")
        .groupBy("dimension")
        .agg(
            F.sum("events").alias("total_events"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    top_items = merged_sketches.select(
        "*", F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k))
    )
    return top_items.filter(
        F.col("item").isNotNull() & (F.col("count") >= cutoff * F.col("total_events"))
    ).select(
        "dimension",
        F.col("item").alias("name"),
        F.col("count").alias("estimated_events"),
        "total_events",
    )


def sampled_type_shares(events: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Estimate each event type's total count and share from a deterministic sample."""
    sample_count = F.col("sampled_events")
    sample = repeatable_sample(events.select("event_id", "event_type"), fraction, seed)
    type_counts = sample.groupBy("event_type").agg(F.count("*").alias("sampled_events"))
    return type_counts.withColumns(
        {
            "estimated_events": F.round(sample_count / fraction).cast("long"),
            "estimated_pct": percent(
                sample_count, F.sum(sample_count).over(Window.partitionBy())
            ),
        }
    )
