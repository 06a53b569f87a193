"""Query entry points that run each report on the events in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hourlake.plans.staging import read_events
from hourlake.reports import actors, estimates, network, repos, trends, workflow
from hourlake.sources.warehouse import Warehouse


def calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily event counts with a 7-day moving average and a week-over-week ratio."""
    return trends.calendar_trend(read_events(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, monthly and all-time activity with exact distinct counts."""
    return trends.activity_rollup(read_events(spark, data_dir))


def weekly_type_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's weekly share and rank, with its share in the previous week."""
    return trends.weekly_type_shift(read_events(spark, data_dir))


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly spikes and dips relative to the median for the same hour of the week."""
    return trends.hourly_anomalies(read_events(spark, data_dir))


def bot_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily breakdown of events by declared bots and other accounts."""
    return trends.bot_share_daily(read_events(spark, data_dir))


def rolling_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active actors, and first-time actors."""
    return actors.rolling_active_actors(read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly cohort of new actors that is active in later weeks."""
    return actors.cohort_retention(read_events(spark, data_dir))


def activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each event type is among its actors."""
    return actors.activity_concentration(read_events(spark, data_dir))


def actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each actor's events, splitting on gaps of more than 30 minutes."""
    return actors.actor_sessions(read_events(spark, data_dir))


def actor_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's longest streak of consecutive active days."""
    return actors.actor_streaks(read_events(spark, data_dir))


def org_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's monthly activity, top repository and share of the month's events."""
    return repos.org_activity(read_events(spark, data_dir))


def top_repos_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most active repositories for each day."""
    return repos.top_repos_daily(read_events(spark, data_dir))


def trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 repositories with the largest week-over-week increase in new stars."""
    return repos.trending_repos(read_events(spark, data_dir))


def related_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar repositories for each repository, by stargazer overlap."""
    return repos.related_repos(read_events(spark, data_dir))


def approx_similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository pairs whose actor sets have a Jaccard similarity of at least 0.5."""
    return repos.similar_repos(read_events(spark, data_dir))


def push_commit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pushes, commits and commit authors per repository."""
    return workflow.push_commit_activity(read_events(spark, data_dir, "payload"))


def pull_request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request's open time, review count, final state and time to close."""
    return workflow.pull_request_lifecycle(read_events(spark, data_dir, "payload"))


def issue_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's time to first comment from a non-bot actor other than its author."""
    return workflow.issue_first_response(read_events(spark, data_dir, "payload"))


def issue_label_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue count, closed issue count and mean time to close for each label."""
    return workflow.issue_label_resolution(read_events(spark, data_dir, "payload"))


def language_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each programming language's weekly share of opened pull requests."""
    return workflow.language_trend(read_events(spark, data_dir, "payload"))


def contribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each repository's stargazers go on to fork it and then open a pull request."""
    return workflow.contribution_funnel(read_events(spark, data_dir, "payload"))


def approx_daily_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct actor and repository counts in bounded memory."""
    return estimates.approx_daily_uniques(read_events(spark, data_dir))


def mergeable_unique_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily actor sketches and merge them into weekly, monthly and all-time estimates."""
    summaries = estimates.store_daily_summaries(
        Warehouse.scratch(spark, "sketches"), read_events(spark, data_dir)
    )
    return estimates.roll_up_summaries(summaries.read())


def approx_actor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of events per actor per active day, by event type."""
    return estimates.approx_actor_quantiles(read_events(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which actors and repositories account for at least 0.5% of all events."""
    return estimates.heavy_hitters(read_events(spark, data_dir))


def sampled_type_shares(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the event type distribution from a sample that depends only on the rows and the seed."""
    return estimates.sampled_type_shares(read_events(spark, data_dir), fraction, seed)


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each fork to its root repository."""
    return network.fork_lineage(read_events(spark, data_dir, "payload"))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of contributors linked by shared repositories."""
    return network.collaboration_components(read_events(spark, data_dir))


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories by PageRank on the actor-repository graph."""
    return network.repo_influence_rank(read_events(spark, data_dir))


def repo_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into communities by shared actors, with each community's recent trend."""
    return network.repo_communities(read_events(spark, data_dir))


def community_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly activity for each repository community."""
    return network.community_weekly_trend(read_events(spark, data_dir))
