SELECT event_id, event_type, actor_login, repo_name, created_at, source_date,
    count(*) OVER (PARTITION BY event_id) AS copies
FROM staged_rows
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY source_date, created_at, event_type, actor_login NULLS LAST, repo_name NULLS LAST
) = 1
