SELECT
    event_date,
    count(*) AS total_events,
    count(DISTINCT actor_login) AS unique_actors,
    count(DISTINCT repo_name) AS unique_repos,
    count(*) FILTER (event_type = 'PushEvent') AS push_events,
    count(*) FILTER (event_type = 'PullRequestEvent') AS pr_events,
    count(*) FILTER (event_type = 'IssuesEvent') AS issue_events,
    count(*) FILTER (event_type = 'WatchEvent') AS watch_events,
    count(*) FILTER (event_type = 'ForkEvent') AS fork_events,
    count(*) FILTER (event_type = 'CreateEvent') AS create_events,
    count(*) FILTER (event_type = 'IssueCommentEvent') AS issue_comment_events,
    count(*) FILTER (event_type = 'PullRequestReviewEvent') AS pr_review_events,
    avg(count(*)) OVER (ORDER BY event_date ROWS 6 PRECEDING) AS total_events_7d_avg
FROM staged_rows
GROUP BY event_date
