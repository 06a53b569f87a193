"""Graph reports: fork lineage, connected components, PageRank and community detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.payload import json_integer
from hourlake.functions.time import week_start
from hourlake.operators.bipartite import LEFT, RIGHT, page_rank
from hourlake.operators.calendar import fill_missing_steps
from hourlake.operators.communities import detect_communities
from hourlake.operators.components import connected_components
from hourlake.operators.forest import find_roots
from hourlake.operators.ranking import most_frequent
from hourlake.operators.skew import lookup_join
from hourlake.reports.repos import exclude_bot_and_anonymous_events
from hourlake.reports.workflow import parsed_repo_events
from hourlake.session import checkpoint

# 1970-01-05, in days since the Unix epoch.
_FIRST_MONDAY = 4


def fork_lineage(events: DataFrame) -> DataFrame:
    """Return each fork's parent, root repository, depth and fork network size.

    If a fork appears in multiple events, the earliest determines its parent. A fork whose ancestry
    contains a cycle has no root.
    """
    fork_events = parsed_repo_events(events, "ForkEvent").select(
        json_integer("forkee.id").alias("node"), "created_at", "repo_id"
    )
    parent_edges = (
        fork_events.filter(F.col("node") != F.col("repo_id"))
        .groupBy("node")
        .agg(F.min(F.struct("created_at", "repo_id"))["repo_id"].alias("parent"))
    )
    forks = find_roots(parent_edges)
    network_sizes = forks.groupBy("root").agg(F.count("*").alias("network_size"))
    return (
        lookup_join(forks, network_sizes, ["root"], "left")
        .select("node", "parent", "root", "depth", "network_size")
        .toDF("fork_id", "parent_id", "root_id", "depth", "network_size")
    )


def collaboration_components(events: DataFrame) -> DataFrame:
    """Assign each contributor to a connected component of actors linked by shared repositories.

    To avoid generating contributor pairs, each actor's repositories are linked to one representative
    repository (the lowest id), and the actor is assigned to that repository's component.
    """
    contributions = exclude_bot_and_anonymous_events(events).filter(
        F.col("event_type").isin("PushEvent", "PullRequestEvent")
    )
    actor_repos = checkpoint(
        contributions.select("actor_login", "repo_id").dropna().distinct()
    )
    representatives = checkpoint(
        actor_repos.groupBy("actor_login").agg(F.min("repo_id").alias("node"))
    )
    edges = (
        lookup_join(actor_repos, representatives, ["actor_login"])
        .select("repo_id", "node")
        .toDF("a", "b")
    )
    repo_components = connected_components(edges)

    actor_components = checkpoint(
        lookup_join(representatives, repo_components, ["node"])
    )
    component_stats = (
        actor_components.groupBy("component")
        .agg(F.min("actor_login").alias("name"), F.count("*").alias("component_actors"))
        .join(
            repo_components.groupBy("component").agg(
                F.count("*").alias("component_repos")
            ),
            "component",
        )
    )
    return lookup_join(actor_components, component_stats, ["component"]).select(
        "actor_login",
        F.col("name").alias("component"),
        "component_actors",
        "component_repos",
    )


def actor_repo_edges(events: DataFrame) -> DataFrame:
    """Return actor-repository edges, excluding declared bots, which would connect unrelated repositories."""
    return (
        exclude_bot_and_anonymous_events(events)
        .select(F.col("actor_login").alias(LEFT), F.col("repo_name").alias(RIGHT))
        .dropna()
    )


def repo_influence_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Score repositories by PageRank on the actor-repository graph.

    An actor's score is split across their repositories, so actors with fewer contribute more to each.
    """
    return page_rank(actor_repo_edges(events), iterations).toDF(
        "repo_name", "actors", "score"
    )


def with_community(repos: DataFrame, events: DataFrame) -> DataFrame:
    """Add the `actors` count and `community` for each `repo_name`.

    A community is named after its repository with the most actors. A repository with only bot or
    anonymous activity forms a singleton community.
    """
    labels = detect_communities(actor_repo_edges(events)).labels.withColumnRenamed(
        RIGHT, "repo_name"
    )
    community_names = labels.groupBy("label").agg(
        most_frequent(F.col("repo_name"), F.col("degree")).alias("community")
    )
    assignments = lookup_join(labels, community_names, ["label"]).select(
        "repo_name", "community", F.col("degree").alias("actors")
    )
    joined = (
        repos.dropna(subset="repo_name")
        .join(assignments, "repo_name", "left")
        .fillna(0, "actors")
    )
    return joined.withColumn("community", F.coalesce("community", "repo_name"))


def repo_communities(events: DataFrame, period_days: int = 7) -> DataFrame:
    """Return each repository's community, with community event totals for the latest and previous periods."""
    latest_day = events.agg(F.max("event_date")).scalar()
    age = F.col("age")
    activity = (
        events.withColumn("age", F.date_diff(latest_day, "event_date"))
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("events"),
            F.count_if(age < period_days).alias("recent"),
            F.count_if(age.between(period_days, 2 * period_days - 1)).alias("previous"),
        )
    )
    repos = checkpoint(with_community(activity, events))
    totals = repos.groupBy("community").agg(
        F.count("*").alias("community_repos"),
        F.sum("events").alias("community_events"),
        F.sum("recent").alias("community_recent_events"),
        F.sum("previous").alias("community_previous_events"),
    )
    repos_with_totals = lookup_join(repos, totals, ["community"])
    return repos_with_totals.select("repo_name", "actors", "events", *totals.columns)


def community_weekly_trend(events: DataFrame) -> DataFrame:
    """Return weekly event and active repository counts per community, with the previous week's event count.

    Missing weeks are zero-filled from a community's first week through the latest week in the data,
    so drops to zero are visible.
    """
    week_index = F.floor(
        (F.unix_date(week_start("event_date")) - _FIRST_MONDAY) / 7
    ).alias("week")
    weekly_counts = (
        with_community(events.groupBy("repo_name", week_index).count(), events)
        .groupBy("community", "week")
        .agg(F.sum("count").alias("events"), F.count("*").alias("active_repos"))
    )
    trend = fill_missing_steps(
        weekly_counts.withColumn("latest", events.agg(F.max(week_index)).scalar()),
        "week",
        ["community"],
        "latest",
    )
    return trend.select(
        "community",
        F.date_from_unix_date((F.col("week") * 7 + _FIRST_MONDAY).cast("int")).alias(
            "week_start"
        ),
        "events",
        "active_repos",
        F.lag("events", 1, 0)
        .over(Window.partitionBy("community").orderBy("week"))
        .alias("previous_events"),
    )
