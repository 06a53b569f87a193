SELECT
    grain, period_start, event_type,
    count(*) AS total_events, count(DISTINCT actor_login) AS unique_actors, count(DISTINCT repo_name) AS unique_repos
FROM (
    SELECT
        *,
        unnest(['week', 'month', 'all']) AS grain,
        unnest([date_trunc('week', event_date)::DATE, date_trunc('month', event_date)::DATE, NULL]) AS period_start
    FROM staged_rows
)
GROUP BY grain, period_start, ROLLUP (event_type)
