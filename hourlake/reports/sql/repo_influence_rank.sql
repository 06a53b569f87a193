WITH RECURSIVE arcs AS (
    SELECT 'actor ' || actor_login AS source, 'repo ' || repo_name AS target FROM people_on_repos
    UNION ALL
    SELECT 'repo ' || repo_name, 'actor ' || actor_login FROM people_on_repos
), nodes AS (
    SELECT source, count(*) AS degree, count(*) OVER () AS n FROM arcs GROUP BY source
), scores AS (
    SELECT 0 AS iteration, source, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score / degree)
    FROM scores JOIN nodes USING (source) JOIN arcs USING (source)
    WHERE iteration < 20
    GROUP BY iteration, target, n
)
SELECT source[6:] AS repo_name, degree AS actors, score
FROM scores JOIN nodes USING (source)
WHERE iteration = 20 AND starts_with(source, 'repo ')
