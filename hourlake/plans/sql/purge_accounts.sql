WITH logins AS (SELECT actor_login FROM actor_labels WHERE is_bot),
ids AS (SELECT actor.id FROM raw_events WHERE actor.login IN (SELECT * FROM logins)),
judged AS (
    SELECT
        timezone('UTC', created_at)::DATE AS event_date,
        actor.login,
        id IS NOT NULL AND type IS NOT NULL AND created_at IS NOT NULL AS is_event,
        coalesce(actor.login IN (SELECT * FROM logins) OR actor.id IN (SELECT * FROM ids), false) AS is_listed
    FROM raw_events
)
SELECT
    event_date,
    count(*) FILTER (is_listed) AS rows_deleted,
    count(*) FILTER (NOT is_listed) AS rows_left,
    count(*) FILTER (is_event AND NOT is_listed) AS total_events,
    count(DISTINCT login) FILTER (is_event AND NOT is_listed) AS unique_actors
FROM judged GROUP BY ALL
