-- Each login's star on each repository, dated by its first occurrence.
SELECT actor_login, repo_name, min(event_date) AS starred_on
FROM staged_rows
WHERE event_type = 'WatchEvent' AND actor_login IS NOT NULL AND repo_name IS NOT NULL
GROUP BY ALL
