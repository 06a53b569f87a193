-- Staged events with the raw columns that some queries carry along.
SELECT
    id AS event_id, type AS event_type, actor.id AS actor_id, actor.login AS actor_login,
    repo.id AS repo_id, repo.name AS repo_name, org.login AS org_login, created_at,
    timezone('UTC', created_at)::DATE AS event_date,
    hour(timezone('UTC', created_at)) AS event_hour,
    dayofweek(timezone('UTC', created_at)) + 1 AS event_day_of_week,
    public, source_date, payload
FROM raw_events
WHERE id IS NOT NULL AND type IS NOT NULL AND created_at IS NOT NULL
