"""Actor reports: active users, retention, activity concentration, sessions and streaks.

An actor is identified by login. Windows partitioned by login run over distinct days or weeks, so
partition size is bounded by the date range, even for the most active bot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.shares import sum_if
from hourlake.functions.time import MICROS_PER_MINUTE, week_start
from hourlake.operators.calendar import fill_missing_dates, fill_missing_steps
from hourlake.operators.sessions import sessionize


def filter_non_null_logins(events: DataFrame) -> DataFrame:
    return events.filter(F.col("actor_login").isNotNull())


def rolling_active_actors(
    events: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new actors and exact distinct actors over the trailing `window_sizes` days for each date.

    Each active day counts an actor until the window expires or their next active day, whichever is first.
    These intervals are encoded as +1/-1 deltas and summed cumulatively, which avoids exploding each row
    into every window that contains it.
    """
    actor_window = Window.partitionBy("actor_login").orderBy("event_date")
    is_actor = F.col("actor_login").isNotNull()
    days_to_next = F.date_diff(F.lead("event_date").over(actor_window), "event_date")
    interval_counts = (
        events.select("actor_login", "event_date")
        .distinct()
        .select(
            "event_date",
            F.least(days_to_next, F.lit(max(window_sizes))).alias("reach"),
            is_actor.alias("is_actor"),
            (is_actor & F.lag("event_date").over(actor_window).isNull()).alias(
                "is_new"
            ),
        )
        .groupBy("event_date", "reach")
        .agg(
            F.count_if("is_actor").alias("actors"),
            F.count_if("is_new").alias("new_actors"),
        )
    )

    def build_delta(counter: str, day: Column, delta: Column) -> Column:
        return F.struct(
            day.alias("event_date"),
            F.lit(counter).alias("counter"),
            delta.alias("change"),
        )

    day = F.col("event_date")
    actor_count = F.col("actors")
    counters = {f"actors_{size}d": size for size in window_sizes}
    deltas = [build_delta("new_actors", day, F.col("new_actors"))]
    for counter, size in counters.items():
        deltas += [
            build_delta(counter, day, actor_count),
            build_delta(counter, day + F.least("reach", F.lit(size)), -actor_count),
        ]
    daily_deltas = (
        interval_counts.select(F.inline(F.array(*deltas)))
        .groupBy("event_date")
        .agg(
            F.count_if(F.col("counter") == "new_actors").alias("visits"),
            *(
                sum_if(F.col("counter") == name, "change").alias(name)
                for name in (*counters, "new_actors")
            ),
        )
    )
    date_window = Window.orderBy("event_date")
    last_event_day = F.max(F.when(F.col("visits") > 0, F.col("event_date"))).over(
        Window.partitionBy()
    )
    totals = fill_missing_dates(daily_deltas, "event_date").select(
        "event_date",
        *(F.sum(counter).over(date_window).alias(counter) for counter in counters),
        "new_actors",
        last_event_day.alias("last_event_day"),
    )
    return totals.filter(F.col("event_date") <= F.col("last_event_day")).drop(
        "last_event_day"
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of actors, grouped by the week they were first seen."""
    actor_weeks = events.select(
        "actor_login", week_start("event_date").alias("week")
    ).distinct()
    first_week = F.when(
        F.col("actor_login").isNotNull(),
        F.min("week").over(Window.partitionBy("actor_login")),
    )
    active_counts = (
        actor_weeks.withColumn("cohort_week", first_week)
        .groupBy("cohort_week", "week")
        .count()
    )

    def weeks_since_cohort(week: Column) -> Column:
        return (F.date_diff(week, "cohort_week") / 7).cast("long")

    # Events with a null login have no cohort but still determine the latest week, so filter them afterwards.
    cohorts = active_counts.select(
        "cohort_week",
        weeks_since_cohort(F.col("week")).alias("weeks_since"),
        weeks_since_cohort(F.max("week").over(Window.partitionBy())).alias("latest"),
        F.col("count").alias("active_actors"),
    ).filter(F.col("cohort_week").isNotNull())
    cohort_size = F.max("active_actors").over(Window.partitionBy("cohort_week"))
    return fill_missing_steps(
        cohorts, "weeks_since", by=["cohort_week"], until="latest"
    ).select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_actors",
        (F.col("active_actors") / cohort_size).alias("retention"),
    )


def activity_concentration(events: DataFrame) -> DataFrame:
    """Measure how concentrated each event type is among its actors.

    Reports the Gini coefficient of events per actor, the share of events from the top 1% of actors,
    and the minimum number of actors that account for half of the events.

    Actors with equal counts are interchangeable, so all three metrics come from a histogram of the counts.
    The histogram has fewer than sqrt(2T) rows for T events and avoids sorting individual actors.
    """
    actor_counts = (
        filter_non_null_logins(events)
        .groupBy("event_type", "actor_login")
        .agg(F.count("*").alias("each"))
    )
    histogram = actor_counts.groupBy("event_type", "each").agg(
        F.count("*").alias("tied")
    )
    events_per_actor = F.col("each")
    bin_size = F.col("tied")
    type_window = Window.partitionBy("event_type")
    cumulative_window = type_window.orderBy(F.desc("each"))
    cumulative_histogram = histogram.withColumns(
        {
            "actors": F.sum(bin_size).over(type_window),
            "events": F.sum(events_per_actor * bin_size).over(type_window),
            "actors_above": F.sum(bin_size).over(cumulative_window) - bin_size,
            "events_above": F.sum(events_per_actor * bin_size).over(cumulative_window)
            - events_per_actor * bin_size,
        }
    )
    total_actors = F.col("actors")
    total_events = F.col("events")
    actors_above = F.col("actors_above")

    def clamp_to_bin_size(actor_count: Column) -> Column:
        return F.greatest(F.least(actor_count, bin_size), F.lit(0))

    gini_term = (events_per_actor * bin_size).cast("decimal(18, 0)") * (
        total_actors - 2 * actors_above - bin_size
    ).cast("decimal(18, 0)")
    return cumulative_histogram.groupBy("event_type", "actors", "events").agg(
        (F.sum(gini_term).cast("double") / total_actors / total_events).alias("gini"),
        (
            F.sum(
                clamp_to_bin_size(F.ceil(total_actors / 100) - actors_above)
                * events_per_actor
            )
            / total_events
        ).alias("top_percent_share"),
        F.sum(
            clamp_to_bin_size(
                F.ceil((total_events / 2 - F.col("events_above")) / events_per_actor)
            )
        ).alias("actors_for_half"),
    )


def actor_sessions(events: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Sessionize events by actor. A gap of exactly `max_gap_minutes` does not start a new session."""
    sessions = sessionize(
        filter_non_null_logins(events),
        "actor_login",
        "created_at",
        "repo_name",
        max_gap_minutes * MICROS_PER_MINUTE,
    )
    return sessions.withColumnsRenamed({"rows": "events", "items": "unique_repos"})


def actor_streaks(events: DataFrame) -> DataFrame:
    """Return each actor's active day count, streak count and longest streak of consecutive days.

    Ties for the longest streak are broken by the earliest start date.
    """
    actor_days = (
        filter_non_null_logins(events).select("actor_login", "event_date").distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("actor_login").orderBy("event_date")
    )
    streaks = (
        actor_days.withColumn("streak", F.unix_date("event_date") - row_number)
        .groupBy("actor_login", "streak")
        .agg(F.count("*").alias("days"), F.min("event_date").alias("start"))
    )
    actor_stats = streaks.groupBy("actor_login").agg(
        F.sum("days").alias("active_days"),
        F.count("*").alias("streaks"),
        F.max("days").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("days"), "start")).alias("streak_start"),
    )
    return actor_stats.withColumn(
        "streak_end",
        F.date_add("streak_start", (F.col("longest_streak") - 1).cast("int")),
    )
