SELECT
    event_id, actor_login, repo_name, created_at,
    CASE WHEN json_type(payload, '$.action') = 'VARCHAR' THEN payload ->> '$.action' END AS action
FROM staged_rows
WHERE event_type = 'PullRequestEvent' AND event_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-07'
