WITH days AS (SELECT DISTINCT actor_login, event_date FROM staged_rows WHERE actor_login IS NOT NULL),
islands AS (
    SELECT *, event_date - (row_number() OVER (PARTITION BY actor_login ORDER BY event_date))::INT AS island FROM days
),
runs AS (
    SELECT actor_login, count(*) AS length, min(event_date) AS first_day, max(event_date) AS last_day
    FROM islands
    GROUP BY actor_login, island
)
SELECT
    actor_login,
    sum(length)::BIGINT AS active_days,
    count(*) AS streaks,
    max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS streak_start,
    first(last_day ORDER BY length DESC, first_day) AS streak_end
FROM runs
GROUP BY actor_login
