"""Streaming jobs that incrementally update marts. Late-arriving rows update the day or window they belong to.

Each job consumes a stream of raw rows and maintains one of the mart tables named below.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hourlake.functions.payload import json_integer, json_string
from hourlake.functions.time import utc_date
from hourlake.operators.checks import is_unaccepted
from hourlake.operators.skew import lookup_join
from hourlake.plans.marts import type_counters, with_rolling_mean
from hourlake.plans.members import unpivot_members, unique_actors, unique_repos
from hourlake.plans.staging import is_event, stage
from hourlake.reports.repos import star_events
from hourlake.reports.workflow import parsed_repo_events
from hourlake.schema import ACCEPTED_TYPES
from hourlake.session import checkpoint
from hourlake.sources.keyed import KeyedTable
from hourlake.sources.tables import PartitionedTable
from hourlake.sources.warehouse import MARTS, STATE, Warehouse
from hourlake.streaming.distinct import deduplicate_stream
from hourlake.streaming.runner import start_update_stream

DAILY_ACTIVITY = "live_daily_activity"
HOURLY_TYPE_COUNTS = "live_hourly_type_counts"
QUALITY_COUNTERS = "live_quality_counters"
STAR_BURSTS = "live_star_bursts"
PULL_REQUEST_BACKLOG = "live_pull_request_backlog"


def _start_upsert_stream(
    warehouse: Warehouse, name: str, df: DataFrame, keys: list[str], every: str | None
) -> StreamingQuery:
    table = warehouse.mart(name)
    return start_update_stream(
        df, warehouse, name, lambda updates_df: table.upsert(updates_df, keys), every
    )


def daily_activity(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain DAILY_ACTIVITY, the daily mart with exact distinct counts.

    Structured Streaming does not support distinct aggregations, so logins and repository names are deduplicated
    per date and then counted. Cost scales with the micro-batch size, not the total size of the affected dates.
    """
    events_df = stage(raw)
    distinct_members_df = deduplicate_stream(
        unpivot_members(events_df, ["event_date"]).dropna(),
        ["event_date", "is_actor", "member"],
    )
    daily_counts_df = (
        events_df.select("event_date", "event_type")
        .unionByName(distinct_members_df, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            F.count("event_type").alias("total_events"),
            unique_actors().alias("unique_actors"),
            unique_repos().alias("unique_repos"),
            *type_counters(F.lit(1)),
        )
    )
    mart = warehouse.mart(DAILY_ACTIVITY)

    def upsert_batch(updates_df: DataFrame) -> None:
        mart.replace(with_rolling_mean(mart.merged(updates_df, ["event_date"])))

    return start_update_stream(
        daily_counts_df, warehouse, DAILY_ACTIVITY, upsert_batch, every
    )


def hourly_type_counts(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain HOURLY_TYPE_COUNTS: event counts by type and UTC hour, including the current partial hour."""
    counts_df = (
        stage(raw)
        .groupBy(F.window("created_at", "1 hour"), "event_type")
        .agg(F.count("*").alias("events"), F.max("created_at").alias("last_event_at"))
        .select(
            F.col("window.start").alias("window_start"),
            "event_type",
            "events",
            "last_event_at",
        )
    )
    return _start_upsert_stream(
        warehouse, HOURLY_TYPE_COUNTS, counts_df, ["window_start", "event_type"], every
    )


def quality_counters(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain QUALITY_COUNTERS: counts per source date of rows that staging drops or quality checks flag."""
    counters_df = raw.groupBy("source_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("id")).alias("null_ids"),
        F.count_if(F.isnull("type")).alias("null_types"),
        F.count_if(F.isnull("created_at")).alias("null_times"),
        F.count_if(~is_event()).alias("dropped_rows"),
        F.count_if(is_unaccepted("type", ACCEPTED_TYPES)).alias("unaccepted_rows"),
    )
    return _start_upsert_stream(
        warehouse, QUALITY_COUNTERS, counters_df, ["source_date"], every
    )


def star_bursts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the STAR_BURSTS table, keyed by repository and window."""
    schema_ddl = "repo_name string, window_start timestamp, window_end timestamp, stargazers bigint"
    return warehouse.keyed(
        MARTS, STAR_BURSTS, schema_ddl, ["repo_name", "window_start"]
    )


def stars_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the star history table used to compute STAR_BURSTS. It is append-only, so compact it periodically."""
    schema_ddl = (
        "repo_name string, actor_login string, created_at timestamp, event_date date"
    )
    return warehouse.partitioned(
        STATE, "stars", StructType.fromDDL(schema_ddl), ["event_date"], ["repo_name"]
    )


def backlog_table(warehouse: Warehouse) -> KeyedTable:
    """Return the PULL_REQUEST_BACKLOG table, bucketed by repository."""
    schema_ddl = "repo_id bigint, open_count bigint, closed_count bigint, oldest_open_since timestamp"
    return warehouse.keyed(MARTS, PULL_REQUEST_BACKLOG, schema_ddl, ["repo_id"])


def star_bursts(
    raw: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    min_stargazers: int = 5,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain STAR_BURSTS: sliding windows in which at least `min_stargazers` distinct logins starred a repository.

    Each star is stored once in a date-partitioned table instead of once per window in streaming state.
    A micro-batch appends its stars and recomputes the affected windows, reading only their date partitions.
    Replays append duplicates, which do not affect distinct login counts. Counts never decrease, so a qualifying
    window never needs to be retracted, and only the bursts affected by the micro-batch are upserted.
    """
    keys = ["repo_name", "window_start", "window_end"]
    history_table = stars_table(warehouse)
    bursts_table = star_bursts_table(warehouse)

    def assign_windows(stars_df: DataFrame) -> DataFrame:
        windowed_df = stars_df.select(
            "repo_name", F.window("created_at", length, slide), "actor_login"
        )
        return windowed_df.select("repo_name", "window.*", "actor_login").toDF(
            *keys, "actor_login"
        )

    def update_bursts(stars_df: DataFrame) -> None:
        stars_df = checkpoint(stars_df.distinct())
        history_table.append(stars_df)
        affected_windows_df = assign_windows(stars_df).select(*keys).distinct()
        dates = F.explode(
            F.sequence(utc_date("window_start"), utc_date("window_end"))
        ).alias("event_date")
        history_df = assign_windows(
            history_table.read(
                history_table.partitions_of(affected_windows_df.select(dates))
            )
        )
        window_groups = lookup_join(
            history_df, affected_windows_df, keys, "left_semi"
        ).groupBy(*keys)
        counts_df = window_groups.agg(
            F.count_distinct("actor_login").alias("stargazers")
        )
        bursts_table.upsert(counts_df.filter(F.col("stargazers") >= min_stargazers))

    return start_update_stream(
        star_events(stage(raw)).select(*history_table.schema.names),
        warehouse,
        STAR_BURSTS,
        update_bursts,
        every,
    )


def pull_request_backlog(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain PULL_REQUEST_BACKLOG: open and closed pull request counts per repository.

    A pull request's state is its latest open and close timestamps, which are independent of arrival order.
    The backlog is aggregated from a persisted copy of that state, because closing the oldest open pull request
    requires looking up the next oldest. Each micro-batch recomputes only the affected repositories
    and upserts only the changed pull requests and their repositories.
    """
    keys = ["repo_id", "number"]
    pr_events_df = parsed_repo_events(stage(raw, "payload"), "PullRequestEvent").select(
        "repo_id",
        json_integer("number").alias("number"),
        json_string("action").alias("action"),
        "created_at",
    )
    is_close_event = F.col("action") == "closed"
    pr_state_df = (
        pr_events_df.filter(
            F.col("number").isNotNull()
            & F.col("action").isin("opened", "reopened", "closed")
        )
        .groupBy(*keys)
        .agg(
            F.max(F.when(~is_close_event, F.col("created_at"))).alias("last_opening"),
            F.max(F.when(is_close_event, F.col("created_at"))).alias("last_closing"),
        )
    )
    schema_ddl = (
        "repo_id bigint, number bigint, last_opening timestamp, last_closing timestamp"
    )
    pr_state_table = warehouse.keyed(STATE, "pull_requests", schema_ddl, keys)
    mart = backlog_table(warehouse)
    is_open = F.coalesce(
        F.col("last_opening") > F.col("last_closing"), F.isnull("last_closing")
    )

    def upsert_batch(updates_df: DataFrame) -> None:
        affected_repos_df = (
            pr_state_table.upsert(updates_df).select("repo_id").distinct()
        )
        mart.upsert(
            pr_state_table.rows_for(affected_repos_df)
            .groupBy("repo_id")
            .agg(
                F.count_if(is_open).alias("open_count"),
                F.count_if(~is_open).alias("closed_count"),
                F.min(F.when(is_open, F.col("last_opening"))).alias(
                    "oldest_open_since"
                ),
            )
        )

    return start_update_stream(
        pr_state_df, warehouse, PULL_REQUEST_BACKLOG, upsert_batch, every
    )
