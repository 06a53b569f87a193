"""Data profiling for loaded events: column statistics, payload keys, gaps, late arrivals and duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampType

from hourlake.functions.payload import json_entries, json_type, with_parsed_payload
from hourlake.functions.shares import percent, sum_if
from hourlake.functions.time import MICROS_PER_HOUR, time_bucket_start, time_bucket

STAGED_FIELDS = (
    "id",
    "type",
    "actor.id",
    "actor.login",
    "repo.id",
    "repo.name",
    "org.login",
    "public",
    "created_at",
)


def column_profile(raw: DataFrame, fields: Sequence[str] = STAGED_FIELDS) -> DataFrame:
    """Count nulls, empty strings and exact distinct values per source day and field in one scan."""
    dtypes = [field.dataType for field in raw.select(*fields).schema]
    value_structs = F.array(
        *(
            _profile_value_struct(name, dtype)
            for name, dtype in zip(fields, dtypes, strict=True)
        )
    )
    value_counts = (
        raw.select("source_date", F.posexplode(value_structs).alias("field", "cell"))
        .groupBy("source_date", "field", "cell.text", "cell.number")
        .count()
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    profile = value_counts.groupBy("source_date", "field").agg(
        F.sum("count").alias("row_count"),
        sum_if(is_null, "count").alias("null_count"),
        sum_if(F.col("text") == "", "count").alias("empty_count"),
        F.count_if(~is_null).alias("distinct_count"),
    )
    column_name = F.lit(list(fields))[F.col("field")].alias("column_name")
    return profile.select(
        "source_date",
        column_name,
        "row_count",
        "null_count",
        "empty_count",
        "distinct_count",
    )


def _profile_value_struct(field: str, dtype: DataType) -> Column:
    """Wrap a profiled value in a common struct type, avoiding the cost and precision loss of string formatting."""
    text, number = F.lit(None), F.lit(None)
    if isinstance(dtype, StringType):
        text = F.col(field)
    else:
        number = (
            F.unix_micros(field) if isinstance(dtype, TimestampType) else F.col(field)
        )
    return F.struct(
        text.cast("string").alias("text"), number.cast("long").alias("number")
    )


def payload_key_profile(events: DataFrame) -> DataFrame:
    """Return the top-level payload keys of each event type, with their JSON types and frequencies."""
    entries = with_parsed_payload(events).select(
        "event_type",
        "event_date",
        F.explode(json_entries()).alias("payload_key", "value"),
    )
    key_stats = entries.groupBy(
        "event_type", "payload_key", json_type(F.col("value")).alias("value_kind")
    ).agg(
        F.count("*").alias("events"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    type_totals = events.groupBy("event_type").agg(F.count("*").alias("type_events"))
    pct_of_type = percent(F.col("events"), F.col("type_events")).alias("pct_of_type")
    return key_stats.join(type_totals, "event_type").select(
        "event_type",
        "payload_key",
        "value_kind",
        "events",
        pct_of_type,
        "first_date",
        "last_date",
    )


def events_per_hour(events: DataFrame) -> DataFrame:
    """Count events per `hour`, numbered from the epoch. Hours without events are omitted."""
    return events.groupBy(time_bucket("created_at", MICROS_PER_HOUR).alias("hour")).agg(
        F.count("*").alias("events")
    )


def missing_hours(events: DataFrame) -> DataFrame:
    """Find gaps of consecutive hours without events, with the event counts of the hours just before and after."""
    hour_window = Window.orderBy("hour")
    hourly_counts = events_per_hour(events).withColumns(
        {
            "next_hour": F.lead("hour").over(hour_window),
            "next_events": F.lead("events").over(hour_window),
        }
    )
    gap_start_hour = F.col("hour") + 1
    return hourly_counts.filter(F.col("next_hour") > gap_start_hour).select(
        time_bucket_start(gap_start_hour, MICROS_PER_HOUR).alias("gap_start"),
        time_bucket_start(F.col("next_hour"), MICROS_PER_HOUR).alias("gap_end"),
        (F.col("next_hour") - gap_start_hour).alias("gap_hours"),
        F.col("events").alias("events_before"),
        F.col("next_events").alias("events_after"),
    )


def arrival_lateness(events: DataFrame) -> DataFrame:
    """Return the distribution of arrival lag in days, which determines the lookback window for reloads."""
    lag = F.date_diff("source_date", "event_date").cast("long").alias("lag_days")
    counts = events.groupBy(lag).agg(
        F.count("*").alias("events"), F.count_distinct("event_date").alias("event_days")
    )
    total = F.sum("events").over(Window.partitionBy())
    running_total = F.sum("events").over(Window.orderBy("lag_days"))
    return counts.withColumns(
        {
            "pct": percent(F.col("events"), total),
            "cumulative_pct": percent(running_total, total),
        }
    )


def duplicate_inflation(events: DataFrame) -> DataFrame:
    """Measure how much duplicates inflate each day's total. An id counts as distinct on its earliest event date."""
    totals = events.groupBy("event_date").agg(F.count("*").alias("total_events"))
    first_seen = events.groupBy("event_id").agg(F.min("event_date").alias("event_date"))
    distinct_counts = first_seen.groupBy("event_date").agg(
        F.count("*").alias("distinct_events")
    )
    daily = totals.join(distinct_counts, "event_date", "left").fillna(
        0, "distinct_events"
    )
    duplicates = F.col("total_events") - F.col("distinct_events")
    return daily.withColumns(
        {
            "surplus_events": duplicates,
            "surplus_pct": percent(duplicates, F.col("total_events")),
        }
    )


def rename_inflation(events: DataFrame) -> DataFrame:
    """Compare distinct logins and names, as counted by the type mart, with distinct ids for each event type.

    A rename adds a name without adding an id, and a login reused by another account does the
    opposite. Only events that have both an id and a name are compared.
    """
    entity_columns = {
        "actor": ("actor_id", "actor_login"),
        "repo": ("repo_id", "repo_name"),
    }
    entity_structs = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(id_column).alias("id"),
            F.col(name_column).alias("name"),
        )
        for kind, (id_column, name_column) in entity_columns.items()
    )
    id_name_pairs = events.select(
        "event_type", F.inline(F.array(*entity_structs))
    ).dropna()
    counts = id_name_pairs.groupBy("event_type", "kind").agg(
        F.count_distinct("name").alias("by_name"), F.count_distinct("id").alias("by_id")
    )
    return counts.withColumn(
        "inflation_pct", percent(F.col("by_name") - F.col("by_id"), F.col("by_id"))
    )


def daily_restatements(events: DataFrame) -> DataFrame:
    """Report how late-arriving rows changed each date's total after it first appeared on the dashboard.

    `first_total` counts the events delivered on or before their event date, and `settled_on` is the last
    source date that changed the total.
    """
    is_on_time = F.col("source_date") <= F.col("event_date")
    daily = events.groupBy("event_date").agg(
        F.count_if(is_on_time).alias("first_total"),
        F.count("*").alias("final_total"),
        F.count_distinct(F.when(~is_on_time, F.col("source_date"))).alias(
            "restatements"
        ),
        F.max("source_date").alias("settled_on"),
    )
    return daily.withColumn(
        "late_pct",
        percent(F.col("final_total") - F.col("first_total"), F.col("final_total")),
    )
