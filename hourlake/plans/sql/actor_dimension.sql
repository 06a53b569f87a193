SELECT
    actor_id,
    first(actor_login ORDER BY created_at DESC, actor_login DESC) FILTER (actor_login IS NOT NULL) AS current_login,
    count(DISTINCT actor_login) AS login_count,
    min(created_at) AS first_seen,
    max(created_at) AS last_seen,
    count(*) AS events
FROM staged_rows
WHERE actor_id IS NOT NULL
GROUP BY actor_id
