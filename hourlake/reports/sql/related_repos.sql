WITH sized AS (SELECT *, count(*) OVER (PARTITION BY repo_name) AS size FROM first_stars),
pairs AS (
    SELECT a.repo_name, b.repo_name AS related_name, count(*) AS shared_actors,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sized AS a JOIN sized AS b ON a.actor_login = b.actor_login AND a.repo_name <> b.repo_name
    GROUP BY a.repo_name, b.repo_name, a.size, b.size
    HAVING count(*) >= 2
)
SELECT
    repo_name, row_number() OVER (PARTITION BY repo_name ORDER BY jaccard DESC, related_name) AS place,
    related_name, shared_actors, jaccard
FROM pairs
QUALIFY place <= 5
