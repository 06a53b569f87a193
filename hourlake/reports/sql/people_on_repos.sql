-- Who acted on which repository, without declared bots.
SELECT DISTINCT actor_login, repo_name
FROM staged_rows
WHERE NOT ends_with(actor_login, '[bot]') AND repo_name IS NOT NULL
