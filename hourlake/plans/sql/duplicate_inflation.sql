SELECT
    event_date,
    count(*) AS total_events,
    count(*) FILTER (copy_number = 1) AS distinct_events,
    total_events - distinct_events AS surplus_events,
    100::DOUBLE * surplus_events / total_events AS surplus_pct
FROM (SELECT event_date, row_number() OVER (PARTITION BY event_id ORDER BY created_at) AS copy_number FROM staged_rows)
GROUP BY event_date
