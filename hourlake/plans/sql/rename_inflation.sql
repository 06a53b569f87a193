WITH identities AS (
    SELECT event_type, 'actor' AS kind, actor_id AS id, actor_login AS name FROM staged_rows
    UNION ALL
    SELECT event_type, 'repo', repo_id, repo_name FROM staged_rows
)
SELECT
    event_type,
    kind,
    count(DISTINCT name) AS by_name,
    count(DISTINCT id) AS by_id,
    100::DOUBLE * (by_name - by_id) / by_id AS inflation_pct
FROM identities
WHERE id IS NOT NULL AND name IS NOT NULL
GROUP BY event_type, kind
