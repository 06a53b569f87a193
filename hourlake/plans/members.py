"""Unpivot actors and repositories into a common schema so jobs can count both in a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.functions.shares import sum_if


def unpivot_members(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each event into two `member` rows: its actor login (`is_actor` is true) and its repository name."""
    unpivoted = events.unpivot(
        list(keys), ["actor_login", "repo_name"], "kind", "member"
    )
    return unpivoted.select(
        *keys, (F.col("kind") == "actor_login").alias("is_actor"), "member"
    )


def member_counts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count events per key and member. Null members are kept, so actor and repo rows each sum to the key's total."""
    return (
        unpivot_members(events, keys)
        .groupBy(*keys, "is_actor", "member")
        .agg(F.count("*").alias("events"))
    )


def total_events() -> Column:
    return sum_if(F.col("is_actor"), "events")


def unique_actors() -> Column:
    return F.count_if(F.col("is_actor") & F.col("member").isNotNull())


def unique_repos() -> Column:
    return F.count_if(~F.col("is_actor") & F.col("member").isNotNull())
