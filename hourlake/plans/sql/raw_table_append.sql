SELECT
    timezone('UTC', created_at)::DATE AS event_date,
    type,
    count(*) AS row_count,
    count(actor) AS with_actor,
    count(repo) AS with_repo,
    count(org) AS with_org,
    count(DISTINCT source_date) AS source_days
FROM raw_events
GROUP BY ALL
