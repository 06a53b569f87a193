WITH crews AS (SELECT *, count(*) OVER (PARTITION BY repo_name) AS size FROM people_on_repos QUALIFY size >= 3)
SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, count(*) AS shared_actors,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM crews AS a JOIN crews AS b ON a.actor_login = b.actor_login AND a.repo_name < b.repo_name
GROUP BY a.repo_name, b.repo_name, a.size, b.size
HAVING 3 * count(*) >= a.size + b.size
