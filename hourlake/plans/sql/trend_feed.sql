SELECT event_date, count(*) AS total_events FROM staged_rows GROUP BY ALL
