SELECT event_hour, event_day_of_week, count(*) AS total_events, count(DISTINCT actor_login) AS unique_actors
FROM staged_rows
GROUP BY ALL
