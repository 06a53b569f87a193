WITH acts AS (SELECT * FROM payload_fields WHERE repo_id IS NOT NULL AND actor_login IS NOT NULL),
starring AS (
    SELECT *, min(created_at) FILTER (event_type = 'WatchEvent') OVER (PARTITION BY repo_id, actor_login) AS star
    FROM acts
), forking AS (
    SELECT *, min(created_at) FILTER (event_type = 'ForkEvent' AND created_at >= star)
        OVER (PARTITION BY repo_id, actor_login) AS fork
    FROM starring
)
SELECT
    repo_id,
    count(DISTINCT actor_login) AS starred,
    count(DISTINCT actor_login) FILTER (fork IS NOT NULL) AS forked,
    count(DISTINCT actor_login) FILTER (event_type = 'PullRequestEvent' AND action = 'opened' AND created_at >= fork)
        AS proposed
FROM forking
WHERE star IS NOT NULL
GROUP BY repo_id
