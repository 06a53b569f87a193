SELECT
    event_id,
    count(*) AS copies,
    min(source_date) AS first_source_date,
    max(source_date) AS last_source_date,
    count(DISTINCT (event_type, created_at, actor_login, repo_name)) AS versions
FROM staged_rows
GROUP BY event_id
HAVING count(*) > 1
