WITH pauses AS (
    SELECT *, epoch_us(created_at) - lag(epoch_us(created_at))
        OVER (PARTITION BY actor_login ORDER BY created_at) AS pause
    FROM staged_rows
    WHERE actor_login IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY actor_login ORDER BY created_at) AS session
    FROM pauses
)
SELECT
    actor_login, min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS events, count(DISTINCT repo_name) AS unique_repos
FROM numbered
GROUP BY actor_login, session
