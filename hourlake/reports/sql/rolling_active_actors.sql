WITH visits AS (
    SELECT DISTINCT actor_login, event_date, min(event_date) OVER (PARTITION BY actor_login) AS first_date
    FROM staged_rows
)
SELECT
    day AS event_date,
    count(DISTINCT actor_login) FILTER (visits.event_date = day) AS actors_1d,
    count(DISTINCT actor_login) FILTER (visits.event_date > day - 7) AS actors_7d,
    count(DISTINCT actor_login) AS actors_28d,
    count(DISTINCT actor_login) FILTER (first_date = day) AS new_actors
FROM calendar_days LEFT JOIN visits ON visits.event_date BETWEEN day - 27 AND day
GROUP BY day
