WITH weeks AS (SELECT DISTINCT actor_login, date_trunc('week', event_date)::DATE AS week FROM staged_rows),
cohorts AS (SELECT actor_login, min(week) AS cohort_week FROM weeks WHERE actor_login IS NOT NULL GROUP BY ALL),
grid AS (SELECT *, unnest(range(((SELECT max(week) FROM weeks) - cohort_week) // 7 + 1)) AS weeks_since FROM cohorts)
SELECT
    cohort_week, weeks_since, count(*) AS cohort_size, count(week) AS active_actors, count(week) / count(*) AS retention
FROM grid LEFT JOIN weeks ON grid.actor_login = weeks.actor_login AND week = cohort_week + (7 * weeks_since)::INT
GROUP BY cohort_week, weeks_since
