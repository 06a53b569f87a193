SELECT column_name, id, type, created_at, source_date, actor.login AS actor_login, repo.name AS repo_name
FROM raw_events
JOIN (VALUES ('id'), ('type'), ('created_at')) AS required (column_name)
    ON CASE column_name WHEN 'id' THEN id IS NULL WHEN 'type' THEN type IS NULL ELSE created_at IS NULL END
