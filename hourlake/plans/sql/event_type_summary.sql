SELECT
    event_type,
    count(*) AS event_count,
    count(DISTINCT actor_login) AS unique_actors,
    count(DISTINCT repo_name) AS unique_repos,
    min(event_date) AS first_seen_date,
    max(event_date) AS last_seen_date,
    ((count(*) * 20000 + any_value(everything)) // (2 * any_value(everything))) / 100::DOUBLE AS pct_of_total
FROM (SELECT *, count(*) OVER () AS everything FROM staged_rows)
GROUP BY event_type
