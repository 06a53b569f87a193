"""Reports derived from event payloads: commits, pull requests, issues and contributions.

Inputs are staged events with a `payload` column. Event histories are aggregated with `min` and `max`
where possible, so results are unaffected by duplicates or arrival order, and high-volume issues and
pull requests are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.payload import (
    json_boolean,
    json_elements,
    json_integer,
    json_string,
    with_parsed_payload,
)
from hourlake.functions.shares import percent, sum_if
from hourlake.functions.time import hours_between, week_start
from hourlake.operators.skew import lookup_join
from hourlake.reports.trends import is_declared_bot
from hourlake.session import checkpoint

_THREAD_KEY = ["repo_id", "number"]


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _created_at_if(condition: Column) -> Column:
    return F.when(condition, F.col("created_at"))


def parsed_repo_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Filter to events of `event_types` with a non-null `repo_id`, then parse only those payloads."""
    return with_parsed_payload(
        events.filter(
            F.col("event_type").isin(*event_types) & F.col("repo_id").isNotNull()
        )
    )


def push_commit_activity(events: DataFrame) -> DataFrame:
    """Count pushes, commits and commit authors per repository. Payloads truncate long commit lists."""
    pushes = with_parsed_payload(
        events.filter(_is_event_type("PushEvent") & F.col("repo_name").isNotNull())
    )
    commit_arrays = pushes.select(
        "repo_name",
        json_integer("size").alias("size"),
        json_elements("commits").alias("commits"),
    )
    commits = commit_arrays.select(
        "repo_name", "size", F.posexplode_outer("commits").alias("position", "commit")
    )
    is_first_push_row = F.coalesce("position", F.lit(0)) == 0
    return commits.groupBy("repo_name").agg(
        F.count_if(is_first_push_row).alias("pushes"),
        sum_if(is_first_push_row, "size").alias("declared_commits"),
        F.count("position").alias("listed_commits"),
        F.count_distinct(json_string("sha", "commit")).alias("distinct_commits"),
        F.count_distinct(json_string("author.name", "commit")).alias("authors"),
    )


def pull_request_lifecycle(events: DataFrame) -> DataFrame:
    """Return the final state, time to close and review metrics for each opened pull request.

    The latest action determines the state. Timestamp ties are broken by precedence: merged, closed, reopened.
    """
    is_review = _is_event_type("PullRequestReviewEvent")
    pr_events = parsed_repo_events(
        events, "PullRequestEvent", "PullRequestReviewEvent"
    ).select(
        "repo_id",
        "created_at",
        F.when(is_review, json_integer("pull_request.number"))
        .otherwise(json_integer("number"))
        .alias("number"),
        F.when(~is_review, json_string("action")).alias("action"),
        json_boolean("pull_request.merged").alias("merged"),
        F.when(is_review, F.col("event_id")).alias("review_id"),
    )
    action = F.col("action")
    pull_requests = pr_events.groupBy(*_THREAD_KEY).agg(
        F.min(_created_at_if(action == "opened")).alias("opened_at"),
        F.max(_created_at_if(action.isin("opened", "reopened"))).alias("last_opening"),
        F.max(_created_at_if(action == "closed")).alias("last_closing"),
        F.max(_created_at_if((action == "closed") & F.col("merged"))).alias(
            "last_merge"
        ),
        F.count_distinct("review_id").alias("reviews"),
        F.min(_created_at_if(F.col("review_id").isNotNull())).alias("first_review_at"),
    )
    closed_at = F.when(
        F.col("last_closing") >= F.col("last_opening"), F.col("last_closing")
    )
    state = (
        F.when(closed_at == F.col("last_merge"), "merged")
        .when(closed_at.isNotNull(), "closed")
        .otherwise("open")
    )
    return (
        pull_requests.dropna(subset=["number", "opened_at"])
        .withColumns({"state": state, "closed_at": closed_at})
        .withColumn("hours_to_close", hours_between("opened_at", "closed_at"))
        .select(
            *_THREAD_KEY,
            "opened_at",
            "state",
            "closed_at",
            "hours_to_close",
            "reviews",
            "first_review_at",
        )
    )


def issue_first_response(events: DataFrame) -> DataFrame:
    """Return each issue's time to first comment from a non-bot actor other than its author."""
    is_opening = _is_event_type("IssuesEvent")
    issue_events = checkpoint(
        parsed_repo_events(
            events.filter(is_opening | ~is_declared_bot()),
            "IssuesEvent",
            "IssueCommentEvent",
        )
        .filter(~is_opening | (json_string("action") == "opened"))
        .withColumn("number", json_integer("issue.number"))
        .select(
            *_THREAD_KEY,
            "event_id",
            "actor_login",
            "created_at",
            is_opening.alias("is_opening"),
        )
        .dropna(subset="number")
    )
    first_open_event = F.min(
        F.struct(
            "created_at", F.isnull("actor_login").alias("anonymous"), "actor_login"
        )
    )
    issues = (
        issue_events.filter("is_opening")
        .groupBy(*_THREAD_KEY)
        .agg(
            first_open_event["actor_login"].alias("author"),
            first_open_event["created_at"].alias("opened_at"),
        )
    )
    responses = (
        lookup_join(issue_events.filter(~F.col("is_opening")), issues, _THREAD_KEY)
        .filter(
            (F.col("created_at") >= F.col("opened_at"))
            & ~F.col("actor_login").eqNullSafe(F.col("author"))
        )
        .groupBy(*_THREAD_KEY)
        .agg(
            F.count_distinct("event_id").alias("responses"),
            F.min("created_at").alias("first_response_at"),
        )
    )
    issue_stats = issues.join(responses, _THREAD_KEY, "left").fillna(0, "responses")
    return issue_stats.withColumn(
        "wait_hours", hours_between("opened_at", "first_response_at")
    )


def issue_label_resolution(events: DataFrame) -> DataFrame:
    """Return the opened issue count, closed issue count and mean time to close for each label.

    An issue counts toward every label it has ever had. As with pull requests, the latest action
    determines the state, and a close takes precedence on timestamp ties.
    """
    issue_events = (
        parsed_repo_events(events, "IssuesEvent")
        .select(
            "repo_id",
            "created_at",
            json_integer("issue.number").alias("number"),
            json_string("action").alias("action"),
            F.explode_outer(json_elements("issue.labels")).alias("entry"),
        )
        .withColumn("label", json_string("name", "entry"))
        .dropna(subset="number")
    )
    action = F.col("action")
    issue_labels = issue_events.groupBy(*_THREAD_KEY, "label").agg(
        F.min(_created_at_if(action == "opened")).alias("opened_at"),
        F.max(_created_at_if(action.isin("opened", "reopened"))).alias("last_opening"),
        F.max(_created_at_if(action == "closed")).alias("last_closing"),
    )
    # Each window partition covers a single issue and has only one row per label.
    issue_window = Window.partitionBy(*_THREAD_KEY)
    labelled_issues = issue_labels.select(
        "repo_id",
        "label",
        F.min("opened_at").over(issue_window).alias("opened_at"),
        *(
            F.max(name).over(issue_window).alias(name)
            for name in ("last_opening", "last_closing")
        ),
    ).dropna(subset=["label", "opened_at"])
    hours_to_close = F.when(
        F.col("last_closing") >= F.col("last_opening"),
        hours_between("opened_at", "last_closing"),
    )
    return labelled_issues.groupBy("label").agg(
        F.count("*").alias("issues"),
        F.count_distinct("repo_id").alias("repos"),
        F.count(hours_to_close).alias("closed_issues"),
        F.avg(hours_to_close).alias("mean_hours_to_close"),
    )


def language_trend(events: DataFrame) -> DataFrame:
    """Return each programming language's weekly share of opened pull requests."""
    opened_prs = (
        parsed_repo_events(events, "PullRequestEvent")
        .filter(json_string("action") == "opened")
        .select(
            week_start("event_date").alias("week_start"),
            F.coalesce(
                json_string("pull_request.base.repo.language"), F.lit("(unknown)")
            ).alias("language"),
            "repo_id",
            json_integer("number").alias("number"),
            "actor_login",
        )
        .dropna(subset="number")
    )
    language_counts = opened_prs.groupBy("week_start", "language").agg(
        F.count_distinct(*_THREAD_KEY).alias("pull_requests"),
        F.count_distinct("repo_id").alias("repos"),
        F.count_distinct("actor_login").alias("authors"),
    )
    week_total = F.sum("pull_requests").over(Window.partitionBy("week_start"))
    return language_counts.withColumn(
        "pct_of_week", percent(F.col("pull_requests"), week_total)
    )


def contribution_funnel(events: DataFrame) -> DataFrame:
    """Count actors per repository at each funnel stage: starred, then forked, then opened a pull request."""
    key_cols = ["repo_id", "actor_login"]
    funnel_events = events.filter(
        F.col("event_type").isin("WatchEvent", "ForkEvent", "PullRequestEvent")
    ).dropna(subset=key_cols)
    funnel_events = with_parsed_payload(
        funnel_events.withColumn(
            "payload", F.when(_is_event_type("PullRequestEvent"), F.col("payload"))
        )
    )
    # Keep every fork time to compare with the first star. Aggregate other events to one row per (repo, actor).
    funnel_times = checkpoint(
        funnel_events.groupBy(
            *key_cols, _created_at_if(_is_event_type("ForkEvent")).alias("fork_time")
        ).agg(
            F.min(_created_at_if(_is_event_type("WatchEvent"))).alias("starred_at"),
            F.max(_created_at_if(json_string("action") == "opened")).alias(
                "last_proposal"
            ),
        )
    )
    stars = funnel_times.drop("fork_time").dropna(subset="starred_at")
    forks_after_star = (
        lookup_join(
            funnel_times.select(*key_cols, "fork_time").dropna(), stars, key_cols
        )
        .filter(F.col("fork_time") >= F.col("starred_at"))
        .groupBy(*key_cols)
        .agg(F.bool_or(F.col("last_proposal") >= F.col("fork_time")).alias("proposed"))
        .withColumn("forked", F.lit(True))
    )
    funnel_stages = stars.unionByName(forks_after_star, allowMissingColumns=True)
    return funnel_stages.groupBy("repo_id").agg(
        F.count("starred_at").alias("starred"),
        F.count("forked").alias("forked"),
        F.count_if("proposed").alias("proposed"),
    )
