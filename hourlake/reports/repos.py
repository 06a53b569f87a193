"""Repository and organization reports: activity rankings, trends and similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.shares import percent
from hourlake.functions.time import month_start
from hourlake.operators.neighbours import nearest_sets
from hourlake.operators.ranking import most_frequent, top_per_group, top_rows
from hourlake.operators.similarity import similar_sets
from hourlake.plans.members import (
    member_counts,
    total_events,
    unique_actors,
    unique_repos,
)
from hourlake.reports.trends import is_declared_bot


def star_events(events: DataFrame) -> DataFrame:
    """Return star events (`WatchEvent`) with a non-null login and repository name."""
    return events.filter(F.col("event_type") == "WatchEvent").dropna(
        subset=["actor_login", "repo_name"]
    )


def exclude_bot_and_anonymous_events(events: DataFrame) -> DataFrame:
    """Filter out events from declared bots and events with a null login."""
    return events.filter(~is_declared_bot())


def memberships(events: DataFrame) -> DataFrame:
    """Return non-null (repository, login) pairs as `item` and `member` columns for set similarity."""
    return events.select(
        F.col("repo_name").alias("item"), F.col("actor_login").alias("member")
    ).dropna()


def org_activity(events: DataFrame) -> DataFrame:
    """Return each organization's monthly event count, distinct counts, top repository and share of events."""
    events = events.withColumn("month_start", month_start("event_date"))
    group_keys = ["org_login", "month_start"]
    org_stats = (
        member_counts(events.filter(F.col("org_login").isNotNull()), group_keys)
        .groupBy(*group_keys)
        .agg(
            total_events().alias("events"),
            unique_actors().alias("unique_actors"),
            unique_repos().alias("unique_repos"),
            most_frequent(
                F.when(~F.col("is_actor"), F.col("member")), F.col("events")
            ).alias("top_repo"),
        )
    )
    monthly_totals = events.groupBy("month_start").agg(
        F.count("*").alias("month_events")
    )
    share = percent(F.col("events"), F.col("month_events")).alias("pct_of_month")
    return org_stats.join(monthly_totals, "month_start").select(
        *org_stats.columns, share
    )


def top_repos_daily(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` repositories by event count for each day."""
    daily_counts = (
        events.filter(F.col("repo_name").isNotNull())
        .groupBy("event_date", "repo_name")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("actor_login").alias("unique_actors"),
        )
    )
    top_repos = top_per_group(
        daily_counts, ["event_date"], [F.desc("events"), "repo_name"], top_n
    )
    return top_repos.select(
        "event_date", "place", "repo_name", "events", "unique_actors"
    )


def trending_repos(
    events: DataFrame, top_n: int = 100, period_days: int = 7
) -> DataFrame:
    """Return the `top_n` repositories by increase in new stars from the previous period to the latest.

    Stars are deduplicated by repository and actor, keeping the earliest date.
    """
    stars = (
        star_events(events)
        .groupBy("repo_name", "actor_login")
        .agg(F.min("event_date").alias("starred_on"))
    )
    latest_day = events.agg(F.max("event_date")).scalar()
    age = F.col("age")
    star_counts = (
        stars.withColumn("age", F.date_diff(latest_day, "starred_on"))
        .filter(age < 2 * period_days)
        .groupBy("repo_name")
        .agg(
            F.count_if(age < period_days).alias("recent_stars"),
            F.count_if(age >= period_days).alias("previous_stars"),
        )
        .withColumn("gain", F.col("recent_stars") - F.col("previous_stars"))
    )
    top_repos = top_rows(
        star_counts.filter(F.col("gain") > 0), [F.desc("gain"), "repo_name"], top_n
    )
    return top_repos.select("place", *star_counts.columns)


def related_repos(events: DataFrame, top_n: int = 5, min_shared: int = 2) -> DataFrame:
    """Return each repository's `top_n` related repositories by Jaccard similarity of their stargazers."""
    nearest = nearest_sets(memberships(star_events(events)), top_n, min_shared)
    related = nearest.select("item", "place", "partner", "shared", "jaccard")
    return related.toDF(
        "repo_name", "place", "related_name", "shared_actors", "jaccard"
    )


def similar_repos(
    events: DataFrame, threshold: Fraction = Fraction(1, 2), min_actors: int = 3
) -> DataFrame:
    """Return repository pairs whose actor sets meet the Jaccard `threshold`, with no false negatives."""
    pairs = similar_sets(
        memberships(exclude_bot_and_anonymous_events(events)), threshold, min_actors
    )
    return pairs.toDF("repo_a", "repo_b", "shared_actors", "jaccard")
