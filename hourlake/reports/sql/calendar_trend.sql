WITH days AS (
    SELECT day AS event_date, count(event_id) AS total_events
    FROM calendar_days LEFT JOIN staged_rows ON day = staged_rows.event_date
    GROUP BY day
)
SELECT
    *,
    (SELECT avg(total_events) FROM days WHERE event_date BETWEEN today.event_date - 6 AND today.event_date) AS avg_7d,
    (SELECT sum(total_events) FROM days WHERE event_date <= today.event_date)::BIGINT AS running_total,
    (SELECT total_events FROM days WHERE event_date = today.event_date - 7) AS week_ago_events,
    total_events / nullif((SELECT total_events FROM days WHERE event_date = today.event_date - 7), 0) AS week_ratio
FROM days AS today
