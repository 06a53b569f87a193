SELECT
    event_date,
    count(*) FILTER (ends_with(actor_login, '[bot]')) AS bot_events,
    count(actor_login) - bot_events AS other_events,
    count(*) - count(actor_login) AS anonymous_events,
    100::DOUBLE * bot_events / count(*) AS bot_pct,
    first(actor_login ORDER BY login_events DESC, actor_login) FILTER (actor_login IS NOT NULL) AS top_login,
    max(login_events) FILTER (actor_login IS NOT NULL) AS top_login_events
FROM (SELECT *, count(*) OVER (PARTITION BY event_date, actor_login) AS login_events FROM staged_rows)
GROUP BY event_date
