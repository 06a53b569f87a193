SELECT
    event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, repo_name) AS place,
    repo_name,
    count(*) AS events,
    count(DISTINCT actor_login) AS unique_actors
FROM staged_rows
WHERE repo_name IS NOT NULL
GROUP BY event_date, repo_name
QUALIFY place <= 10
