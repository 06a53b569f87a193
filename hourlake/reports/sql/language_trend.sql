WITH counts AS (
    SELECT
        date_trunc('week', event_date)::DATE AS week_start,
        coalesce(payload_fields.language, '(unknown)') AS language,
        count(DISTINCT (repo_id, number)) AS pull_requests,
        count(DISTINCT repo_id) AS repos,
        count(DISTINCT actor_login) AS authors
    FROM payload_fields
    WHERE event_type = 'PullRequestEvent' AND action = 'opened' AND repo_id IS NOT NULL AND number IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100::DOUBLE * pull_requests / sum(pull_requests) OVER (PARTITION BY week_start) AS pct_of_week FROM counts
