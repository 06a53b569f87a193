WITH pushes AS (SELECT * FROM payload_fields WHERE event_type = 'PushEvent' AND repo_name IS NOT NULL),
listed AS (SELECT repo_name, unnest(commits) AS entry FROM pushes),
contents AS (
    SELECT
        repo_name,
        count(DISTINCT entry ->> '$.sha') FILTER (json_type(entry, '$.sha') = 'VARCHAR') AS shas,
        count(DISTINCT entry ->> '$.author.name') FILTER (json_type(entry, '$.author.name') = 'VARCHAR') AS names
    FROM listed
    GROUP BY repo_name
)
SELECT
    repo_name,
    count(*) AS pushes,
    coalesce(sum(size), 0)::BIGINT AS declared_commits,
    coalesce(sum(len(commits)), 0)::BIGINT AS listed_commits,
    coalesce(any_value(shas), 0) AS distinct_commits,
    coalesce(any_value(names), 0) AS authors
FROM pushes LEFT JOIN contents USING (repo_name)
GROUP BY repo_name
