WITH counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY month_start) AS month_events,
        count(*) OVER (PARTITION BY month_start, org_login, repo_name) AS repo_events
    FROM (SELECT *, date_trunc('month', event_date)::DATE AS month_start FROM staged_rows)
)
SELECT
    org_login,
    month_start,
    count(*) AS events,
    count(DISTINCT actor_login) AS unique_actors,
    count(DISTINCT repo_name) AS unique_repos,
    first(repo_name ORDER BY repo_events DESC, repo_name) FILTER (repo_name IS NOT NULL) AS top_repo,
    100::DOUBLE * count(*) / any_value(month_events) AS pct_of_month
FROM counted
WHERE org_login IS NOT NULL
GROUP BY org_login, month_start
